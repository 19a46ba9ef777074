"""Joins that keep partitions balanced when the join keys are skewed."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from reelmill.runtime.scratch import Checkpoint, Measured
from reelmill.runtime.settings import HOT_KEY_ROWS, TILE_ROWS

LookupType = Literal["inner", "left", "semi", "anti"]

# Any key ranked below this cutoff accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1000

# Size of the frequent-item sketches used to detect hot keys, and the number of tasks that merge them.
_SKETCH_ENTRIES = 4000
_SKETCH_MERGE_TASKS = 64


def lookup_join(
    df: DataFrame, lookup: Measured, keys: Sequence[str], how: LookupType = "inner"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a ``lookup`` table that has one row per key.

    The lookup table is broadcast if it fits within the broadcast limit. Otherwise, only its hot-key
    rows are broadcast and the remaining keys use a shuffle join. Unlike salting by row content,
    this also distributes exact duplicates across tasks. ``df`` may be read more than once.
    """
    keys = list(keys)
    if lookup.fits_broadcast():
        return df.join(broadcast(lookup.frame), keys, how)
    is_hot = hot_key_test(df, keys)
    if is_hot is None:
        return shuffle_join(df, lookup.frame, keys, how)
    hot_joined = df.filter(is_hot).join(
        broadcast(lookup.frame.filter(is_hot)), keys, how
    )
    return shuffle_join(df.filter(~is_hot), lookup.frame, keys, how).unionByName(
        hot_joined
    )


def hot_key_test(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate that matches the hot keys of ``df``, or None if there are none.

    Key frequencies are approximate. They affect only the join strategy for a row, never the result.
    """
    # Cast first: int and bigint hash differently, and the predicate is applied to both sides of the join.
    key_hash = xxhash64(
        *[col(key).try_cast(df.schema[key].dataType.simpleString()) for key in keys]
    )
    sketches = (
        df.select(
            key_hash.alias("key_hash"),
            pmod(spark_partition_id(), _SKETCH_MERGE_TASKS).alias("merger"),
        )
        .groupBy("merger")
        .agg(
            expr(f"approx_top_k(key_hash, {_MAX_HOT_KEYS}, {_SKETCH_ENTRIES})").alias(
                "frequent"
            )
        )
    )
    hot_keys = (
        sketches.select(inline("frequent"))
        .groupBy("item")
        .agg(F.sum("count").alias("nb_rows"))
        .filter(col("nb_rows") >= HOT_KEY_ROWS.of(df.sparkSession))
        .orderBy(desc("nb_rows"))
        .take(_MAX_HOT_KEYS)
    )
    return key_hash.isin([row.item for row in hot_keys]) if hot_keys else None


def shuffle_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two tables that both scale with the input.

    The merge hint is needed because Spark estimates an exploded table at the size of its source,
    and would otherwise broadcast it based on that underestimate.
    """
    return left.join(right.hint("merge"), list(keys), how)


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, counts: DataFrame | None = None
) -> DataFrame:
    """Run a many-to-many inner join, salting skewed keys so that no task gets more than one tile of any key.

    Rows of a skewed key are hashed into buckets on both sides, and each pair of left and right buckets
    (a *tile*) gets its own join key. Detecting skewed keys takes an extra scan of both inputs, unless ``counts``
    provides the row counts ``nb_left`` and ``nb_right`` for at least the keys that exceed the tile size.
    """
    tile_rows = TILE_ROWS.of(left.sparkSession)
    if counts is None:
        tagged_keys = left.select(key, lit(True).alias("is_left")).union(
            right.select(key, lit(False))
        )
        counts = tagged_keys.groupBy(key).agg(
            count_if("is_left").alias("nb_left"),
            count_if(~col("is_left")).alias("nb_right"),
        )
    bucket_counts = [
        ceil(col(f"nb_{side}") / tile_rows).alias(f"{side}_bands")
        for side in ("left", "right")
    ]
    skewed_keys = Checkpoint(
        counts.select(key, *bucket_counts).filter(
            greatest("left_bands", "right_bands") > 1
        )
    )
    if not skewed_keys.rows:
        return shuffle_join(left, right, [key])

    def add_salt_columns(df: DataFrame, this_side: str, other_side: str) -> DataFrame:
        num_buckets, num_other_buckets = (
            greatest(f"{name}_bands", lit(1)) for name in (this_side, other_side)
        )
        return lookup_join(df, skewed_keys, [key], "left").select(
            *df.columns,
            pmod(xxhash64(*df.columns), num_buckets).alias(f"{this_side}_band"),
            explode(sequence(lit(0), num_other_buckets - 1)).alias(
                f"{other_side}_band"
            ),
        )

    join_keys = [key, "left_band", "right_band"]
    joined = shuffle_join(
        add_salt_columns(left, "left", "right"),
        add_salt_columns(right, "right", "left"),
        join_keys,
    )
    return joined.drop("left_band", "right_band")
