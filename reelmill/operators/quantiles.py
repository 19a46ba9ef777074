"""Nearest-rank quantiles: the value at rank ``ceil(probability * n)`` among n sorted values."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from reelmill.runtime.scratch import materialize
from reelmill.runtime.settings import SINGLE_TASK_ROWS

# Rank error of the quantile sketch, relative to the number of values.
SKETCH_ERROR = 1e-4


def approximate_quantile(
    df: DataFrame, column: str, probability: float, relative_error: float = SKETCH_ERROR
) -> float | None:
    """Estimate the quantile to within ``relative_error * n`` ranks in one pass, or return None if there are no values."""
    return next(iter(df.approxQuantile(column, [probability], relative_error)), None)


def exact_quantile(df: DataFrame, column: str, fraction: float) -> float | None:
    """Compute the exact quantile at probability ``fraction`` for a double column of any cardinality.

    A sketch gives two pivots near the target rank, and a count per segment shows which segment
    contains that rank. Each iteration shrinks the search by a factor of about 2,500, until the
    remainder is small enough to sort. Ignores nulls and NaN, and returns None if no values remain.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    values = df.select(col(column).cast("double").alias("value")).dropna()
    rank = None
    while pivots := values.approxQuantile(
        "value", _quantile_bounds(fraction), SKETCH_ERROR
    ):
        segment = _segment(col("value"), pivots)
        summary = values.groupBy(segment.alias("segment")).agg(
            count("*"), F.min("value"), F.max("value")
        )
        segments = sorted(summary.collect())
        if rank is None:
            rank = max(
                1,
                math.ceil(
                    Fraction(str(fraction)) * sum(size for _, size, _, _ in segments)
                ),
            )
        for _, size, min_value, max_value in segments:
            if rank <= size:
                break
            rank -= size
        if min_value == max_value:
            return min_value
        values = values.filter(col("value").between(min_value, max_value))
        if size <= SINGLE_TASK_ROWS.of(df.sparkSession):
            return values.orderBy("value").offset(rank - 1).first().value
        values = materialize(values)
        fraction = rank / size
    return None


def filter_at_least(df: DataFrame, column: str, threshold: float | None) -> DataFrame:
    """Return the rows at or above ``threshold``, or no rows if it is None."""
    return df.filter(col(column) >= lit(threshold))


def quantile_filter(df: DataFrame, column: str, fraction: float = 0.5) -> DataFrame:
    """Return the rows at or above the exact quantile of ``column``, including all ties."""
    return filter_at_least(df, column, exact_quantile(df, column, fraction))


def describe_groups(df: DataFrame, group_cols: Sequence[str], column: str) -> DataFrame:
    """Compute the ``count``, ``min``, exact lower ``median``, ``mean`` and ``max`` of each group.

    Rows are first aggregated into a histogram, so the cost per group scales with its distinct
    values rather than its row count. Intended for discrete measures such as minutes. Nulls are ignored.
    """
    value = col(column)
    frequency = col("frequency")
    histogram = (
        df.groupBy(*group_cols, column)
        .agg(count(column).alias("frequency"))
        .filter(frequency > 0)
    )
    group_window = Window.partitionBy(*group_cols)
    reaches_median = 2 * F.sum(frequency).over(group_window.orderBy(column)) >= F.sum(
        frequency
    ).over(group_window)
    return (
        histogram.withColumn("past_middle", reaches_median)
        .groupBy(*group_cols)
        .agg(
            F.sum(frequency).alias("count"),
            F.min(value).alias("min"),
            F.min(when(col("past_middle"), value)).alias("median"),
            (F.sum(value.cast("double") * frequency) / F.sum(frequency)).alias("mean"),
            F.max(value).alias("max"),
        )
    )


def _quantile_bounds(fraction: float) -> list[float]:
    return [
        max(0.0, fraction - 2 * SKETCH_ERROR),
        min(1.0, fraction + 2 * SKETCH_ERROR),
    ]


def _segment(value: Column, pivots: Sequence[float]) -> Column:
    """Return a segment index that is monotonic in ``value``, with a separate segment for each pivot."""
    return sum(
        (value >= pivot).cast("int") + (value > pivot).cast("int") for pivot in pivots
    )
