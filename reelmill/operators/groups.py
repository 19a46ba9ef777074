"""Groups of members, such as the cast of a title, used as input to the pair and graph operators.

A *groups* table has the columns ``group`` (a unique ID), ``members`` (a sorted array),
``size`` and ``weight`` (the number of input rows with exactly these members). A *memberships* table has one
row per group and ``member``. Both scale with the number of members rather than the number of pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    shiftright,
    sort_array,
    xxhash64,
)

from reelmill.runtime.scratch import compact_tables, materialize


@compact_tables()
def distinct_groups(frame: DataFrame, members: Column) -> DataFrame:
    """Build a groups table from an array column, deduplicating member lists and counting occurrences in ``weight``."""
    groups = frame.groupBy(sort_array(members).alias("members")).agg(
        count("*").alias("weight")
    )
    groups_with_ids = groups.select(
        monotonically_increasing_id().alias("group"),
        "members",
        array_size("members").alias("size"),
        "weight",
    )
    # Materialize to keep the IDs stable, since they would change if a lost partition were recomputed.
    return materialize(groups_with_ids).filter(col("size") > 0)


def explode_memberships(groups: DataFrame) -> DataFrame:
    """Return one row per group and member, preserving the group's other columns."""
    return groups.withColumn("member", explode("members")).drop("members")


def unordered_hash(*columns: str) -> Column:
    """Return an aggregate expression for a 126-bit hash of ``columns`` that is independent of row order.

    Row hashes are summed in 21-bit slices, so the sums do not overflow even with trillions of rows.
    """
    hashes = [xxhash64(lit(seed), *columns) for seed in range(2)]
    sums = [
        F.sum(shiftright(row_hash, shift).bitwiseAND(2**21 - 1))
        for row_hash in hashes
        for shift in (0, 21, 42)
    ]
    return array(*sums)
