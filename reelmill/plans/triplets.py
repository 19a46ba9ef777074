"""Transformations for numeric tables with an ``id``, a numerator ``value1`` and a denominator ``value2``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullifzero

from reelmill.operators.merging import add_tables, add_tables_skewed
from reelmill.operators.quantiles import (
    approximate_quantile,
    filter_at_least,
    quantile_filter,
)
from reelmill.operators.scaling import minmax_normalize
from reelmill.runtime.scratch import materialize
from reelmill.sources.random_tables import random_columns, random_table

VALUE_COLUMNS = ("value1", "value2")


def with_ratio(triplets: DataFrame) -> DataFrame:
    """Set ``ratio`` to ``value1 / value2``, or null when the denominator is 0."""
    return triplets.withColumn("ratio", col("value1") / nullifzero("value2"))


def add_ratio(triplets: DataFrame) -> DataFrame:
    """Drop rows with a zero or null denominator and add the ``ratio`` column."""
    return with_ratio(triplets.filter(col("value2") != 0))


def median_filter(triplets: DataFrame) -> DataFrame:
    """Keep rows whose ratio is at or above the exact lower median."""
    return quantile_filter(add_ratio(triplets), "ratio", 0.5)


def approximate_median_filter(entries: DataFrame) -> DataFrame:
    """Deduplicate entries and keep those at or above the approximate median ratio, added as ``threshold``."""
    ratios_df = materialize(
        add_ratio(entries.select("entry_id", "id", *VALUE_COLUMNS).distinct())
    )
    threshold = approximate_quantile(ratios_df, "ratio", 0.5)
    return filter_at_least(ratios_df, "ratio", threshold).withColumn(
        "threshold", lit(threshold).cast("double")
    )


def transform(triplets: DataFrame) -> DataFrame:
    """Min-max normalize ``value1`` over all rows, then keep rows at or above the median ratio."""
    return median_filter(minmax_normalize(triplets, "value1"))


def merge(left: DataFrame, right: DataFrame) -> DataFrame:
    """Sum the values of two tables by id and recompute the ratio. Unmatched ids keep their values."""
    return with_ratio(add_tables(left, right, "id", VALUE_COLUMNS))


def merge_entries(entries: DataFrame, triplets: DataFrame) -> DataFrame:
    """Run a skew-aware ``merge`` on raw ``entries`` with duplicate or null ids, keeping one row per entry."""
    return with_ratio(add_tables_skewed(entries, triplets, "id", VALUE_COLUMNS))


def random_merge(spark: SparkSession, nb_rows: int, seed: int) -> DataFrame:
    """Generate two random tables, ``transform`` the first and ``merge`` them, including the original values."""
    seeds = {table_name: f"{seed}/{table_name}" for table_name in ("first", "second")}
    first_df, second_df = (
        random_table(spark, nb_rows, table_seed) for table_seed in seeds.values()
    )
    # The generated values are deterministic per id, so recompute them to avoid a join.
    input_columns = [
        column.alias(f"{table_name}_{name}")
        for table_name, table_seed in seeds.items()
        for name, column in random_columns(table_seed).items()
    ]
    return merge(second_df, transform(first_df)).select(
        "id", *input_columns, *VALUE_COLUMNS, "ratio"
    )
