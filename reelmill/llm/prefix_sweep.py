"""A sort-merge range join that matches keys to their prefixes, running entirely in the JVM.

The keys that start with a prefix form an interval, and any two such intervals are nested or disjoint. A single
sweep over the sorted keys and interval endpoints pushes each prefix when its interval opens and pops it when it
closes, so at every key the stack holds exactly the matching prefixes.

The key space is partitioned into *ranges* with similar prefix counts, and each range is salted (the ``lane``
column) according to its row count. Each salted partition sweeps a hashed subset of the range's keys against all
prefixes that overlap the range. Nothing is broadcast, and skew is spread proportionally: a key with a third of
the rows gets a third of the salted partitions.
"""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    desc,
    explode,
    get,
    inline,
    last,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from reelmill.llm.columns import count_at_most, row_struct
from reelmill.runtime.scratch import Checkpoint, Measured
from reelmill.runtime.settings import HOT_KEY_ROWS

_MAX_RANGES = 4096
_SALTS_PER_PARTITION = 4

# UTF-8 never uses this byte, so a prefix followed by it sorts after every key that starts with the prefix.
_UTF8_UPPER_BOUND = b"\xff"

_OPEN, _PROBE, _CLOSE = 1, 0, -1


def with_matching_prefixes(
    df: DataFrame, key: Column, prefixes: DataFrame
) -> DataFrame:
    """Add a ``stack`` array with the ``value`` of each ``prefix`` that ``key`` starts with, shortest prefix first.

    ``prefixes`` must have one row per prefix. Neither keys nor prefixes may be null.
    """
    probes = Checkpoint(df.select(row_struct(), _as_bytes(key).alias("key")))
    intervals = Checkpoint(
        prefixes.select(_as_bytes(col("prefix")).alias("key"), "value")
    )
    range_bounds = _sample_range_bounds(intervals)

    def find_range(position: Column) -> Column:
        return count_at_most(lit(range_bounds).cast("array<binary>"), position)

    start = col("key")
    end = concat("key", lit(_UTF8_UPPER_BOUND))
    bounds = [
        struct(pos.alias("key"), lit(step).alias("step"))
        for pos, step in ((start, _OPEN), (end, _CLOSE))
    ]
    endpoints = intervals.frame.withColumn(
        "range", explode(sequence(find_range(start), find_range(end)))
    )
    endpoints = endpoints.select("range", "value", inline(array(*bounds)))
    (max_depth,) = (
        endpoints.select(F.sum("step").over(_sweep("range")).alias("depth"))
        .agg(F.max("depth"))
        .first()
    )

    probe_events = probes.frame.withColumns(
        {"range": find_range(col("key")), "step": lit(_PROBE)}
    )
    nb_salts = get(
        lit(_compute_salt_counts(probe_events, probes.rows, len(range_bounds) + 1)),
        "range",
    )
    events = probe_events.withColumn(
        "lane", pmod(xxhash64("row"), nb_salts)
    ).unionByName(
        endpoints.withColumn("lane", explode(sequence(lit(0), nb_salts - 1))),
        allowMissingColumns=True,
    )

    window = _sweep("range", "lane")
    depth = col("depth")
    last_pushed = [
        last(
            when((col("step") == _OPEN) & (depth == level), col("value")),
            ignorenulls=True,
        ).over(window)
        for level in range(1, (max_depth or 1) + 1)
    ]
    sweep_state = events.withColumn("depth", F.sum("step").over(window).cast("int"))
    sweep_state = sweep_state.withColumn(
        "stack", F.slice(array(*last_pushed), 1, depth)
    )
    return sweep_state.filter(col("step") == _PROBE).select("row.*", "stack")


def _as_bytes(text: Column) -> Column:
    return make_valid_utf8(text).cast("binary")


def _sweep(*partition_cols: str) -> WindowSpec:
    """Return a cumulative window ordered by key, in which a prefix opens before an equal key is probed."""
    window = Window.partitionBy(*partition_cols).orderBy("key", desc("step"))
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _sample_range_bounds(intervals: Measured) -> list[bytes]:
    """Return the lower bound of every range except the first, taken from a hash-based sample of the prefixes."""
    nb_ranges = min(
        _MAX_RANGES,
        math.ceil(intervals.rows / HOT_KEY_ROWS.of(intervals.frame.sparkSession)),
    )
    sample = (
        intervals.frame.select("key")
        .orderBy(xxhash64("key"))
        .take(max(nb_ranges - 1, 0))
    )
    return sorted(bytes(row.key) for row in sample)


def _compute_salt_counts(
    probe_events: DataFrame, nb_rows: int, nb_ranges: int
) -> list[int]:
    """Return the number of salts each range needs to keep salted partitions small and use every shuffle partition."""
    spark = probe_events.sparkSession
    target_salts = _SALTS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    rows_per_salt = min(HOT_KEY_ROWS.of(spark), nb_rows // target_salts + 1)
    range_sizes = dict(probe_events.groupBy("range").count().collect())
    return [
        math.ceil(range_sizes.get(range_idx, 1) / rows_per_salt)
        for range_idx in range(nb_ranges)
    ]
