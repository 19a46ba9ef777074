"""Additive merges of keyed tables. Null values and missing rows are both treated as 0."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, zeroifnull

from reelmill.operators.joins import lookup_join
from reelmill.runtime.scratch import measure


def add_tables(
    left: DataFrame, right: DataFrame, key: str, value_columns: Sequence[str]
) -> DataFrame:
    """Sum the ``value_columns`` of rows that match on ``key``, keeping unmatched rows from both sides.

    This is a full outer join: duplicate keys multiply rows and null keys never match. If one side
    has heavily duplicated keys, ``add_tables_skewed`` returns the same rows without the skew.
    """
    return _sum_value_columns(
        left.select(key, *value_columns).join(
            _prefix_value_columns(right, key, value_columns), key, "full"
        ),
        key,
        value_columns,
    )


def add_tables_skewed(
    skewed: DataFrame, lookup: DataFrame, key: str, value_columns: Sequence[str]
) -> DataFrame:
    """Compute ``add_tables`` for a ``skewed`` table with hot or null keys and a ``lookup`` table with unique keys.

    A full outer join supports neither broadcasting nor skew splitting, so it is rewritten as the union
    of a left lookup join and the unmatched ``lookup`` rows.
    """
    joined = lookup_join(
        skewed.select(key, *value_columns),
        measure(_prefix_value_columns(lookup, key, value_columns)),
        [key],
        "left",
    )
    unmatched = lookup.join(skewed.select(key).distinct(), key, "anti")
    unmatched_filled = unmatched.select(
        key, *[zeroifnull(name).alias(name) for name in value_columns]
    )
    return _sum_value_columns(joined, key, value_columns).unionByName(unmatched_filled)


def _prefix_value_columns(
    df: DataFrame, key: str, value_columns: Sequence[str]
) -> DataFrame:
    return df.select(
        key, *[col(name).alias(f"_other_{name}") for name in value_columns]
    )


def _sum_value_columns(
    joined: DataFrame, key: str, value_columns: Sequence[str]
) -> DataFrame:
    return joined.select(
        key,
        *[
            (zeroifnull(name) + zeroifnull(f"_other_{name}")).alias(name)
            for name in value_columns
        ],
    )
