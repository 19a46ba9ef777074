"""Ranking and top-k selection within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dense_rank,
    desc,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from reelmill.operators.joins import lookup_join
from reelmill.runtime.scratch import Checkpoint, materialize


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    *,
    keep_ties: bool = False,
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their ``rank``.

    ``keep_ties`` uses a dense rank, so a group can return more than ``k`` rows. Spark limits each
    task's rows to ``k`` ranks before the shuffle, which prevents a large group from overloading
    a single task.
    """
    rank = dense_rank() if keep_ties else row_number()
    window = Window.partitionBy(*group_cols).orderBy(*order_by)
    return df.withColumn("rank", rank.over(window)).filter(col("rank") <= k)


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group according to ``order_by``."""
    return top_per_group(df, group_cols, order_by, 1).drop("rank")


def top_scores_per_group(
    df: DataFrame, group_cols: Sequence[str], score_col: str, k: int
) -> DataFrame:
    """Return all rows with one of their group's ``k`` highest scores, along with the score's ``rank``.

    Scales to any number of ties: only the distinct scores are ranked, and the ranks are then
    attached to the rows with a lookup join.
    """
    df = materialize(df)
    scores = df.select(*group_cols, score_col).distinct()
    top_scores = top_per_group(scores, group_cols, [desc(score_col)], k)
    return lookup_join(df, Checkpoint(top_scores), [*group_cols, score_col]).select(
        *df.columns, "rank"
    )


def number_rows(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's zero-based ``position`` within its group, and the ``group_size``.

    A window would sort a whole group in one task. Range partitioning instead spreads a large
    group across many tasks, and only the per-partition row counts are exchanged. Group
    keys must not be null.
    """
    # Break ties by input partition ID so that rows with equal sort keys can still be split across partitions.
    sorted_df = materialize(
        df.withColumn("_share", spark_partition_id())
        .orderBy(*group_cols, *order_by, "_share")
        .withColumns(
            {"_share": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    group_window = Window.partitionBy(*group_cols)
    preceding_rows = F.sum("length").over(group_window.orderBy("_share")) - col(
        "length"
    )
    partition_offsets = (
        sorted_df.groupBy(*group_cols, "_share")
        .agg(count("*").alias("length"), F.min("_serial").alias("first_serial"))
        .select(
            *group_cols,
            "_share",
            (preceding_rows - col("first_serial")).alias("_shift"),
            F.sum("length").over(group_window).alias("group_size"),
        )
    )
    return lookup_join(
        sorted_df, Checkpoint(partition_offsets), [*group_cols, "_share"]
    ).select(
        *df.columns, (col("_serial") + col("_shift")).alias("position"), "group_size"
    )
