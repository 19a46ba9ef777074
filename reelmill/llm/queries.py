"""Corpus queries: the operators as functions of ``(spark, data_dir)``, with production parameters.

``data_dir`` contains the Parquet tables ``documents``, ``labels``, ``pages``, ``embeddings`` and ``conversations``.
Queries expressible in SQL are followed by a DuckDB reference query, which the tests compare them against.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, octet_length, sha1, when

from reelmill.llm import warc
from reelmill.llm.archive import Archive
from reelmill.llm.boilerplate import MAX_RATIO, MIN_PAGES, remove_boilerplate
from reelmill.llm.columns import word_count
from reelmill.llm.exact_search import exact_top_k, quantize
from reelmill.llm.mixing import cyclic_weights, plan_mix
from reelmill.llm.multi_index import VectorIndex
from reelmill.llm.near_duplicates import find_duplicate_clusters
from reelmill.llm.packing import plan_batches
from reelmill.llm.quality import QualityModel, fit_quality_model
from reelmill.llm.tokens import BytePairTokenizer
from reelmill.llm.url_rules import ALLOW, BLOCK, evaluate_url_rules, create_rule_table
from reelmill.operators.joins import lookup_join
from reelmill.runtime.filesystem import HadoopPath
from reelmill.runtime.scratch import Checkpoint, materialize, scratch_folder
from reelmill.sources.tables import table_path

# Mixing weights, assigned round-robin to the sources in name order.
SOURCE_WEIGHTS = (1, 2, 3)

# The crawl policy, as (verdict, host, path) rules.
URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out() -> Column:
    """Return true for documents in the holdout set, the third of the corpus excluded from training."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def train_quality_classifier(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the classifier on labelled documents outside the holdout set. Conflicting labels are ignored."""
    labels = Checkpoint(
        read_corpus_table(spark, data_dir, "labels")
        .filter(~is_held_out())
        .groupBy("doc_id")
        .agg(
            when(F.min("quality") == F.max("quality"), F.min("quality")).alias(
                "quality"
            )
        )
    )
    texts = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return fit_quality_model(lookup_join(texts, labels, ["doc_id"]))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label."""
    docs = read_corpus_table(spark, data_dir, "documents")
    score = train_quality_classifier(spark, data_dir).score(spark, "text")
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines from each document, using ``source`` as the site key."""
    cleaned = remove_boilerplate(
        read_corpus_table(spark, data_dir, "documents"), "source"
    )
    return cleaned.select("doc_id", "source", "text", "lines_removed")


TEXTS_WITHOUT_BOILERPLATE_SQL = f"""
WITH pages AS (
    SELECT row_number() OVER () AS page, count(*) OVER (PARTITION BY source) AS site_pages, doc_id, source,
           string_split(text, chr(10)) AS lines
    FROM documents
), lines AS (
    SELECT DISTINCT page, source, site_pages, trim(unnest(lines), ' ' || chr(9) || chr(13)) AS line FROM pages
), frequent AS (
    SELECT source, line FROM lines WHERE line <> '' GROUP BY source, site_pages, line
    HAVING count(*) >= {MIN_PAGES} AND count(*) / site_pages > {MAX_RATIO}
), sites AS (
    SELECT source, list(line) AS boilerplate FROM frequent GROUP BY source
), cleaned AS (
    SELECT doc_id, p.source, lines, list_filter(lines,
           lambda line: NOT list_contains(coalesce(boilerplate, []), trim(line, ' ' || chr(9) || chr(13)))) AS kept
    FROM pages p LEFT JOIN sites s ON p.source IS NOT DISTINCT FROM s.source
)
SELECT doc_id, source, CASE WHEN lines IS NOT NULL THEN coalesce(array_to_string(kept, chr(10)), '') END AS text,
       coalesce(len(lines) - len(kept), 0)::INTEGER AS lines_removed
FROM cleaned
"""


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, identified by its smallest document id."""
    return find_duplicate_clusters(
        read_corpus_table(spark, data_dir, "documents")
    ).select("doc_id", "class_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to the weighted mix, with its source's size and target."""
    docs = read_corpus_table(spark, data_dir, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    plan = plan_mix(doc_sizes, "size", cyclic_weights(SOURCE_WEIGHTS))
    sampled_word_count = (col("copies") * col("size")).alias("taken")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_word_count,
        "source",
        "copies",
    )


def length_bucket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a length bucket, batch and slot to every BPE token sequence of each document."""
    return plan_batches(
        read_corpus_table(spark, data_dir, "documents"),
        BytePairTokenizer(spark).count("text"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, best matching crawl policy rule and verdict."""
    return evaluate_url_rules(
        read_corpus_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )


URL_VERDICTS_SQL = f"""
WITH rules(verdict, host, path) AS (VALUES {", ".join(map(str, URL_RULES))}),
urls AS (
    SELECT row_number() OVER () AS page, page_id,
           translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM urls u LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page ORDER BY length(r.host || r.path) DESC) = 1
"""


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC files, ingest them into an archive, and return metadata for the records read back."""
    warc_dir = scratch_folder(spark, "warc")
    warc.write_warc_files(
        warc.pages_to_warc_records(read_corpus_table(spark, data_dir, "pages")),
        warc_dir,
    )
    archive = Archive(spark, scratch_folder(spark, "archive"))
    archive.ingest(warc_dir)
    HadoopPath(spark, warc_dir).delete()
    return archive.captures().select(
        warc.header_field(warc.PAGE_ID_FIELD).cast("long").alias("page_id"),
        octet_length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        warc.header_field("WARC-Type").alias("record_type"),
        warc.header_field(warc.PAGE_ID_FIELD, "original_header")
        .cast("long")
        .alias("refers_to"),
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY coalesce(html, '')) AS latest
    FROM pages
), records AS (
    SELECT *, strlen(payload) >= 1000 AND page_id IS DISTINCT FROM latest AS is_revisit FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       CASE WHEN is_revisit THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN is_revisit THEN latest END AS refers_to
FROM records
"""


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5 approximate nearest neighbours by cosine similarity for every 50th embedding."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return VectorIndex.build(embeddings).nearest(
        embeddings.filter(col("vec_id") % 50 == 0), k=5
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 matches by inner product of the quantised vectors for every 20th embedding."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return exact_top_k(
        embeddings.filter(col("vec_id") % 20 == 0),
        embeddings,
        k=20,
        vector=quantize("embedding", 64),
    )


TOP_INNER_PRODUCTS_SQL = """
WITH quantised AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM quantised q JOIN quantised c ON q.vec_id <> c.vec_id WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores QUALIFY rank <= 20
"""
