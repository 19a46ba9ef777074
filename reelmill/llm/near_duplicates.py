"""Near-duplicate document clustering: generate candidates with Order MinHash and verify them by banded alignment.

Two texts are *similar* if ``1 - edit distance / longer word count`` meets the threshold, with edit distance
measured over lower-cased words. A cluster is a connected component of similar texts. Texts that share a sketch
form a *bucket*. No similar pair in a bucket is missed, whatever its size, yet pairs are never expanded into rows:

1. Texts with identical word sequences are linked by digest and deduplicated before the remaining steps.
2. Each text is compared within the candidate group (``pool``) of its most frequent bucket representative
   (``leader``). This clusters a group of near duplicates in linear time.
3. Buckets that still span several clusters are pooled by their largest cluster and searched exhaustively,
   skipping pairs within that cluster. Large pools are first pruned of texts with too many unique trigrams
   to be similar to any other member.

Each pool is partitioned into *bands* of bounded size, and a task processes one *tile*: a band or a pair of bands.
Step 3 is still quadratic in the number of bands for texts that mostly consist of a shared passage but fall below
the threshold, so remove boilerplate first.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    greatest,
    inline,
    isnull,
    least,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from reelmill.llm import arrays
from reelmill.llm.alignment import find_spanning_edges
from reelmill.llm.columns import as_column, row_struct
from reelmill.llm.order_minhash import OrderMinHash, word_sequences
from reelmill.operators.graph.components import label_components, relabel
from reelmill.operators.joins import lookup_join
from reelmill.operators.ranking import first_per_group
from reelmill.runtime.scratch import (
    Checkpoint,
    Measured,
    checkpoint_and_clean_up,
    materialize,
)
from reelmill.runtime.settings import Setting

# Target number of words per band. Actual sizes vary because bands are hash-partitioned.
BAND_WORDS = Setting("spark.reelmill.llm.bandWords", 1_000_000)

DEFAULT_SKETCH = OrderMinHash()

# Minimum word count assumed per text when sizing bands. This also bounds the number of texts per band.
_MIN_LOAD = 250

# Counting a pool's trigrams costs about as much as replicating each of its texts to this many tiles.
_BANDS_WORTH_SIFTING = 4
_GRAM_WORDS = 3

_TILE = ("pool", "low_band", "high_band")


def find_duplicate_clusters(
    docs: DataFrame,
    doc_id: Column | str = "doc_id",
    text: Column | str = "text",
    *,
    similarity: float = 0.8,
    sketch: OrderMinHash = DEFAULT_SKETCH,
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (its cluster's smallest id) and ``class_size`` (cluster row count).

    Null, empty and blank texts are duplicates of each other. Rows that share an id are treated as one document,
    which can match on any of their texts. Rows with a null id are excluded from matching and get a null
    ``class_id``. Other columns are not read.
    """
    texts = _select_texts(docs, doc_id, text)
    return lookup_join(
        texts.select("node"),
        _find_duplicates(texts, similarity, sketch),
        ["node"],
        "left",
    ).select(
        col("node").alias("doc_id"),
        coalesce("class_id", "node").alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    doc_id: Column | str = "doc_id",
    text: Column | str = "text",
    *,
    similarity: float = 0.8,
    sketch: OrderMinHash = DEFAULT_SKETCH,
) -> DataFrame:
    """Keep the row with the smallest id in each cluster (see ``find_duplicate_clusters``) and all rows with a null id.

    Columns are unchanged. If several rows share the smallest id, a content hash breaks the tie.
    """
    duplicates = _find_duplicates(_select_texts(docs, doc_id, text), similarity, sketch)
    rows = lookup_join(
        docs.select(row_struct(), as_column(doc_id).cast("long").alias("node")),
        duplicates,
        ["node"],
        "left",
    )
    deduped = rows.filter(isnull("class_id") | (col("class_id") == col("node")))
    if duplicates.metrics["repeated_ids"]:
        has_duplicate_id = coalesce("nb_rows", lit(1)) > 1
        first_per_id = first_per_group(
            deduped.filter(has_duplicate_id), ["node"], [xxhash64(to_json("row"))]
        )
        deduped = deduped.filter(~has_duplicate_id).unionByName(first_per_id)
    return deduped.select("row.*")


def _select_texts(
    docs: DataFrame, doc_id: Column | str, text: Column | str
) -> DataFrame:
    return docs.select(
        as_column(doc_id).cast("long").alias("node"),
        make_valid_utf8(text).alias("text"),
    )


def _find_duplicates(
    texts: DataFrame, similarity: float, sketch: OrderMinHash
) -> Checkpoint:
    """Return ``node``, ``nb_rows``, ``class_id`` and ``class_size`` for ids in clusters with more than one row."""
    if not 0 < similarity <= 1:
        raise ValueError("similarity must be above 0 and at most 1.")
    valid_texts = texts.dropna(subset="node")
    repeated_ids = count_if(col("nb_rows") > 1)
    return checkpoint_and_clean_up(
        lambda: _cluster_texts(valid_texts, similarity, sketch),
        repeated_ids=repeated_ids,
    )


def _cluster_texts(
    texts: DataFrame, similarity: float, sketch: OrderMinHash
) -> DataFrame:
    sketched = materialize(
        texts.select("node", sketch.describe("text").alias("about")).select(
            "node", "about.*"
        )
    )
    ids = Checkpoint(
        sketched.groupBy("node").agg(count("*").alias("nb_rows")),
        most_rows=F.max("nb_rows"),
    )

    shared_digests = _find_shared_values(sketched, "digest")
    sketched = lookup_join(sketched, shared_digests, ["digest"], "left")
    if not shared_digests.fits_broadcast():
        # Materialize the join so that each read below does not shuffle the sketches again.
        sketched = materialize(sketched.drop("digest"))
    exact_edges = sketched.select("leader", "node")
    deduped = sketched.filter(coalesce("leader", "node") == col("node"))

    entries = deduped.select("node", "nb_words", explode("sketches").alias("bucket"))
    entries = materialize(
        lookup_join(entries, _find_shared_values(entries, "bucket"), ["bucket"])
    )
    entries = entries.withColumn("label", col("node"))

    # Join the full corpus only once. Later steps read just the candidate texts.
    texts = lookup_join(
        texts, Checkpoint(entries.select("node").distinct()), ["node"], "semi"
    )
    texts = materialize(
        texts.distinct() if (ids.metrics["most_rows"] or 0) > 1 else texts
    )

    first_pass = label_components(
        exact_edges.union(
            _align(texts, _assign_bands_by_representative(entries), similarity)
        )
    )
    members = _prune_unmatchable_texts(
        texts, ids, _group_candidate_buckets(relabel(entries, first_pass)), similarity
    )
    second_pass = label_components(
        _align(texts, _seats_for_all_meetings(members), similarity)
    )

    labelled = materialize(
        relabel(
            relabel(ids.frame.withColumn("label", col("node")), first_pass), second_pass
        )
    )
    clusters = labelled.groupBy("label").agg(
        F.min("node").alias("class_id"), F.sum("nb_rows").alias("class_size")
    )
    return lookup_join(
        labelled, Checkpoint(clusters.filter(col("class_size") > 1)), ["label"]
    ).drop("label")


def _find_shared_values(df: DataFrame, column: str) -> Checkpoint:
    """Return the values of ``column`` shared by several nodes, each with its smallest node as ``leader``."""
    node_bounds = df.groupBy(column).agg(
        F.min("node").alias("leader"), F.max("node").alias("last")
    )
    return Checkpoint(node_bounds.filter(col("leader") != col("last")).drop("last"))


def _assign_bands_by_representative(entries: DataFrame) -> DataFrame:
    """Assign each text to one band in the pool of its most frequent representative.

    The representative is replicated to every band of its pool.
    """
    member_entries = entries.filter(col("node") != col("leader"))
    bucket_counts = member_entries.groupBy(
        "node", "nb_words", col("leader").alias("pool")
    ).count()
    members = materialize(
        first_per_group(bucket_counts, ["node"], [desc("count"), "pool"])
    )
    pools = Checkpoint(
        members.groupBy("pool").agg(_nb_bands(members, lit(True)).alias("nb_bands"))
    )
    member_bands = lookup_join(members, pools, ["pool"]).select(
        "node", "pool", _hash_to_band(col("nb_bands")).alias("band")
    )
    representative_bands = pools.frame.select(
        "pool", "pool", explode(sequence(lit(0), col("nb_bands") - 1))
    )
    assignments = member_bands.union(representative_bands)
    return assignments.withColumns(
        {"label": col("node"), "meets_from": col("band"), "meets_to": col("band")}
    )


def _group_candidate_buckets(entries: DataFrame) -> DataFrame:
    """Return ``pool``, ``node``, ``label`` and ``nb_words`` for texts in buckets that span several clusters.

    The pool key is the bucket's largest cluster, with ties broken by shortest text. Buckets produced by the same
    group of duplicates or shared passage therefore tend to share a pool, and each text is sent to it only once.
    """
    clusters = entries.groupBy("bucket", "label").agg(
        count("*").alias("size"), F.min("nb_words").alias("shortest")
    )
    largest_cluster = F.min(struct(-col("size"), "shortest", "label"))["label"]
    mixed_buckets = Checkpoint(
        clusters.groupBy("bucket")
        .agg(largest_cluster.alias("pool"), count("*").alias("nb_classes"))
        .filter(col("nb_classes") > 1)
    )
    return materialize(
        lookup_join(entries, mixed_buckets, ["bucket"])
        .select("pool", "node", "label", "nb_words")
        .distinct()
    )


def _prune_unmatchable_texts(
    texts: DataFrame, ids: Measured, members: DataFrame, similarity: float
) -> DataFrame:
    """Prune large pools, in linear time, of texts that provably cannot match another member.

    An edit changes at most three trigrams, so a text cannot match if more than three trigrams per allowed edit
    occur in no other text of the pool. The bound also holds against longer texts: they allow a few more edits,
    but each extra word is an insertion, which changes only two trigrams.
    """

    def hash_trigrams(text_slice: pa.Array) -> pa.Array:
        words = word_sequences(text_slice)
        hashes, offsets = arrays.ngram_hashes(
            words.values.to_numpy(), words.offsets.to_numpy(), _GRAM_WORDS
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), hashes.view(np.int64))

    band_counts = members.groupBy("pool").agg(
        _nb_bands(members, col("label") != col("pool")).alias("nb_bands")
    )
    large_pools = Checkpoint(band_counts.filter(col("nb_bands") > _BANDS_WORTH_SIFTING))
    max_unique_ratio = _GRAM_WORDS * (1 - similarity) + 1e-9
    if not large_pools.rows or max_unique_ratio >= 1:
        return members
    node_pools = Checkpoint(
        lookup_join(members, large_pools, ["pool"])
        .groupBy("node")
        .agg(collect_set("pool").alias("pools"))
    )
    trigrams = arrow_udf(
        lambda batch: arrays.map_text_slices(hash_trigrams, batch), "array<long>"
    )("text")
    # Use explode_outer: Spark infers a filter from explode and would hash every text's trigrams to evaluate it.
    unique_counts = Checkpoint(
        lookup_join(texts, node_pools, ["node"])
        .select("node", "pools", trigrams.alias("grams"))
        .withColumn("pool", explode("pools"))
        .withColumn("gram", explode_outer("grams"))
        .groupBy("pool", "gram")
        .agg(
            F.min("node").alias("node"),
            F.max("node").alias("last"),
            count("*").alias("count"),
        )
        .filter(col("node") == col("last"))
        .groupBy("pool", "node")
        .agg(F.sum("count").alias("nb_own"))
    )
    member_stats = lookup_join(
        lookup_join(members, unique_counts, ["pool", "node"], "left"), ids, ["node"]
    )
    # The count for a duplicate id may cover several texts, so it cannot be used for pruning.
    is_unmatchable = (zeroifnull("nb_own") > max_unique_ratio * col("nb_words")) & (
        col("nb_rows") == 1
    )
    return materialize(member_stats.filter(~is_unmatchable).select(members.columns))


def _seats_for_all_meetings(members: DataFrame) -> DataFrame:
    """Assign each pool's texts to bands so that every pair from different clusters shares a tile.

    In a multi-band pool, the core cluster (whose label is the pool key) gets the last bands exclusively.
    These bands are not compared with each other.
    """
    in_core = col("label") == col("pool")
    pools = Checkpoint(
        members.groupBy("pool")
        .agg(
            _nb_bands(members, lit(True)).alias("nb_bands"),
            _nb_bands(members, in_core).alias("core_bands"),
            _nb_bands(members, ~in_core).alias("other_bands"),
        )
        .filter((col("nb_bands") > 1) | (col("other_bands") == 0))
    )
    core_bands = col("core_bands")
    other_bands = col("other_bands")
    band = when(in_core, other_bands + _hash_to_band(core_bands)).otherwise(
        _hash_to_band(other_bands)
    )
    last_compared_band = (
        when(in_core, other_bands).otherwise(other_bands + core_bands) - 1
    )
    candidates = lookup_join(members, pools, ["pool"], "left").filter(
        ~other_bands.eqNullSafe(0)
    )
    return candidates.withColumns(
        {
            "band": zeroifnull(band),
            "meets_from": lit(0),
            "meets_to": zeroifnull(last_compared_band),
        }
    )


def _nb_bands(members: DataFrame, condition: Column) -> Column:
    total_words = F.sum(when(condition, greatest("nb_words", lit(_MIN_LOAD))))
    return least(
        ceil(total_words / BAND_WORDS.of(members.sparkSession)), count_if(condition)
    )


def _hash_to_band(nb_bands: Column) -> Column:
    return pmod(xxhash64("node"), nb_bands)


def _align(texts: DataFrame, seats: DataFrame, similarity: float) -> DataFrame:
    """Return edges between the labels of similar texts that share a tile.

    Each row of ``seats`` assigns a ``node`` and its ``label`` to a ``band`` of a ``pool``, to be compared with
    bands ``meets_from`` through ``meets_to``. Assignments are grouped by node first so each text is fetched once.
    """

    def find_tile_edges(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        _, low_band, high_band = key
        sequences = arrays.map_text_slices(
            word_sequences, tile["text"].combine_chunks()
        )
        order = np.argsort(pc.list_value_length(sequences).to_numpy())
        sequences = sequences.take(order)
        sides = order if low_band == high_band else tile["band"].to_numpy()[order]
        words = sequences.values.to_numpy()
        offsets = sequences.offsets.to_numpy()
        edges = find_spanning_edges(
            words, offsets, tile["label"].to_numpy()[order], sides, similarity
        )
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), names=["a", "b"]
        )

    assignment = struct("label", "pool", "band", "meets_from", "meets_to")
    node_assignments = Checkpoint(
        seats.groupBy("node").agg(collect_list(assignment).alias("seats"))
    )
    assigned_texts = lookup_join(texts, node_assignments, ["node"]).select(
        "text", inline("seats")
    )
    band_pairs = assigned_texts.withColumn(
        "met", explode(sequence("meets_from", "meets_to"))
    )
    tiles = band_pairs.withColumns(
        {"low_band": least("band", "met"), "high_band": greatest("band", "met")}
    )
    return (
        tiles.select(*_TILE, "band", "label", "text")
        .groupBy(*_TILE)
        .applyInArrow(find_tile_edges, "a long, b long")
    )
