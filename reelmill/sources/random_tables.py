"""Reproducible random tables of any size."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

# Inclusive (min, max) bounds for each value column of a triplet table.
TRIPLET_RANGES = {"value1": (0, 50), "value2": (0, 5)}


def random_table(
    spark: SparkSession,
    nb_rows: int,
    seed: int | str,
    ranges: Mapping[str, tuple[int, int]] = TRIPLET_RANGES,
) -> DataFrame:
    """Generate ids ``0 .. nb_rows - 1``, each with a uniform random integer for every column in ``ranges``."""
    if nb_rows < 0:
        raise ValueError(f"nb_rows must not be negative, but is {nb_rows}")
    return spark.range(nb_rows).withColumns(random_columns(seed, ranges))


def random_columns(
    seed: int | str, ranges: Mapping[str, tuple[int, int]] = TRIPLET_RANGES
) -> dict[str, Column]:
    """Return pseudorandom column expressions derived from ``id``.

    Each value is a hash of the seed, the column name and the id. Unlike ``rand``, it is
    deterministic regardless of partitioning and task retries.
    """
    return {
        name: low + pmod(xxhash64(lit(str(seed)), lit(name), "id"), lit(high - low + 1))
        for name, (low, high) in ranges.items()
    }
