"""Streaming totals of numeric entries, counting each entry once even if it is redelivered."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from reelmill.jobs.upserts import StoredTotals
from reelmill.plans.triplets import VALUE_COLUMNS, with_ratio
from reelmill.sinks.tables import StoredTable
from reelmill.streaming.dedup import deduplicate_stream
from reelmill.streaming.job import StreamJob


def track_totals(entries: DataFrame, output_dir: str) -> StreamJob:
    """Maintain running sums and their ratio per id, starting from empty state. Entries with a null id are ignored."""
    sums = (
        deduplicate_stream(entries.filter(col("id").isNotNull()), "entry_id")
        .groupBy("id")
        .agg(
            *[F.sum(zeroifnull(name)).alias(name) for name in VALUE_COLUMNS],
            count("*").alias("nb_entries"),
            F.max("sent_at").alias("last_sent_at"),
        )
    )
    totals = with_ratio(sums).select(
        "id", *VALUE_COLUMNS, "ratio", "nb_entries", "last_sent_at"
    )
    table = StoredTable(
        entries.sparkSession, f"{output_dir}/totals", totals.schema, key="id"
    )
    return StreamJob(totals, "update", output_dir, table.upsert, table.read)


def follow_entries(
    triplets: DataFrame, entries: DataFrame, output_dir: str
) -> StreamJob:
    """Apply a stream of entries to ``StoredTotals`` initialized from ``triplets``."""
    totals = StoredTotals(entries.sparkSession, output_dir)
    totals.start_from(triplets)
    return StreamJob(
        entries,
        "append",
        output_dir,
        lambda batch, _tag: totals.apply(batch),
        totals.read,
    )
