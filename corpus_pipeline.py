"""Build training batches from raw documents: filter, clean, deduplicate, mix and pack.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages
except the last preserve the input columns. Handling of nulls, empty text and duplicate rows follows the
underlying operator. Every stage returns an empty DataFrame for empty input.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from reelmill.llm.boilerplate import remove_boilerplate
from reelmill.llm.columns import row_struct, word_count
from reelmill.llm.mixing import cyclic_weights, materialize_mix, plan_mix
from reelmill.llm.near_duplicates import drop_near_duplicates
from reelmill.llm.packing import plan_batches
from reelmill.llm.quality import filter_high_quality_documents
from reelmill.llm.queries import (
    SOURCE_WEIGHTS,
    train_quality_classifier,
    read_corpus_table,
)
from reelmill.llm.tokens import BytePairTokenizer
from reelmill.runtime.scratch import checkpoint_and_clean_up, clear_scratch


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on ``labels``. Keep all documents if there are no labels."""
    return filter_high_quality_documents(docs, train_quality_classifier(spark, sf_dir))


def remove_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove each source's boilerplate lines and recompute ``n_chars`` for changed documents. No rows are dropped."""
    cleaned = remove_boilerplate(docs.select(row_struct(), "source", "text"), "source")
    num_chars = when(col("lines_removed") > 0, length("text")).otherwise(
        col("row.n_chars")
    )
    updated_cols = {"text": col("text"), "n_chars": num_chars}
    return cleaned.select(
        [updated_cols.get(name, col("row")[name]).alias(name) for name in docs.columns]
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of words. Repeated documents keep their id."""
    sized_docs = docs.select(
        row_struct(), "doc_id", "source", word_count("text").alias("size")
    )
    return materialize_mix(
        plan_mix(sized_docs, "size", cyclic_weights(SOURCE_WEIGHTS))
    ).select("row.*")


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign all tokens of every row to batches of similar-length sequences."""
    return plan_batches(docs, BytePairTokenizer(spark).count("text"))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", remove_boilerplate_lines),
    ("near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each result is checkpointed as Parquet under ``spark.checkpoint.dir`` and deleted once the next stage completes.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_checkpoint = None
    for _, stage in STAGES:
        checkpoint = checkpoint_and_clean_up(partial(stage, spark, docs, sf_dir))
        if previous_checkpoint:
            previous_checkpoint.discard()
        docs = checkpoint.frame
        previous_checkpoint = checkpoint
    return docs


def main() -> None:
    """Write the batch plan, then clean up intermediate tables."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new Parquet folder")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    try:
        run(spark, args.data_dir).write.parquet(args.output)
    finally:
        clear_scratch(spark)


if __name__ == "__main__":
    main()
