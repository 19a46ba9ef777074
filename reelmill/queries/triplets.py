"""Queries that generate, scale, filter and merge numeric tables."""

from pyspark.sql import DataFrame, SparkSession

from reelmill.operators import scaling
from reelmill.plans import triplets
from reelmill.sources import random_tables
from reelmill.sources.tables import read_table

SEED = 42


def random_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a reproducible random table with the same row count as ``triplets_a``."""
    return random_tables.random_table(
        spark, read_table(spark, data_dir, "triplets_a").count(), SEED
    )


def random_merge_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate two random tables the size of ``triplets_a``, transform the first and merge it into the second."""
    return triplets.random_merge(
        spark, read_table(spark, data_dir, "triplets_a").count(), SEED
    )


def minmax_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed with ``value1`` min-max normalized to [0, 1]."""
    return scaling.minmax_normalize(_read_entries(spark, data_dir), "value1")


_SCALED_VALUE = "(value1 - min(value1) OVER ()) / nullif(max(value1) OVER () - min(value1) OVER (), 0)"

MINMAX_NORMALIZE_SQL = (
    f"SELECT entry_id, id, {_SCALED_VALUE} AS value1, value2 FROM triplet_feed"
)


def add_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a ``ratio`` column to the feed, dropping rows with a null or zero divisor."""
    return triplets.add_ratio(_read_entries(spark, data_dir))


ADD_RATIO_SQL = "SELECT entry_id, id, value1, value2, value1 / value2 AS ratio FROM triplet_feed WHERE value2 <> 0"


def median_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed rows at or above the exact median ratio."""
    return triplets.median_filter(_read_entries(spark, data_dir))


MEDIAN_FILTER_SQL = f"SELECT * FROM ({ADD_RATIO_SQL}) QUALIFY ratio >= quantile_disc(ratio, 0.5) OVER ()"


def approx_median_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct feed entries at or above the approximate median ratio."""
    return triplets.approximate_median_filter(_read_entries(spark, data_dir))


def transformation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize ``value1`` in ``triplets_a`` to [0, 1] and keep the rows at or above the median ratio."""
    return triplets.transform(read_table(spark, data_dir, "triplets_a"))


TRANSFORMATION_SQL = f"""
SELECT *, value1 / value2 AS ratio
FROM (SELECT id, {_SCALED_VALUE} AS value1, value2 FROM triplets_a)
WHERE value2 <> 0
QUALIFY ratio >= quantile_disc(ratio, 0.5) OVER ()
"""


def merge_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the two numeric tables on id, summing their values and recomputing the ratio."""
    return triplets.merge(
        read_table(spark, data_dir, "triplets_a"),
        read_table(spark, data_dir, "triplets_b"),
    )


_MERGE = """
SELECT *, value1 / nullif(value2, 0) AS ratio
FROM (SELECT id, coalesce(a.value1, 0) + coalesce(b.value1, 0) AS value1,
             coalesce(a.value2, 0) + coalesce(b.value2, 0) AS value2
      FROM {left} a FULL JOIN {right} b USING (id))
"""

MERGE_SUM_SQL = _MERGE.format(left="triplets_a", right="triplets_b")


def merge_sum_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw feed, which has duplicate and null ids, with ``triplets_a``, summing their values."""
    return triplets.merge_entries(
        _read_entries(spark, data_dir), read_table(spark, data_dir, "triplets_a")
    )


MERGE_SUM_RAW_SQL = _MERGE.format(left="triplet_feed", right="triplets_a")


def merge_transformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge ``triplets_b`` with the normalized, median-filtered ``triplets_a``."""
    return triplets.merge(
        read_table(spark, data_dir, "triplets_b"), transformation(spark, data_dir)
    )


MERGE_TRANSFORMED_SQL = _MERGE.format(
    left="triplets_b", right=f"({TRANSFORMATION_SQL})"
)


def _read_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "triplet_feed").drop("sent_at")
