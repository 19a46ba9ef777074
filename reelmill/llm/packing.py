"""Length-bucketed batching: choose bucket boundaries that minimise padding, then fill batches to a token budget."""

from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    get,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from reelmill.llm.columns import as_column, count_at_most
from reelmill.llm.copies import replicate_rows
from reelmill.operators.joins import tiled_join
from reelmill.operators.ranking import first_per_group, number_rows
from reelmill.runtime.scratch import materialize


def plan_batches(
    docs: DataFrame,
    nb_tokens: Column | str,
    doc_id: Column | str = "doc_id",
    *,
    max_length: int = 4096,
    nb_buckets: int = 16,
    token_budget: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Assign every token of every document to a batch, returning one row per sequence.

    Each document is split into sequences of ``max_length`` tokens plus any remainder, described by ``doc_id``,
    ``token_start`` and ``length``. A sequence is padded to the ``padded_length`` of its ``bucket``. Sequences are
    shuffled using ``seed`` and assigned a ``batch_id`` and ``slot``. A batch holds as many padded sequences from
    one bucket as fit in ``token_budget``. Only the last batch of a bucket can be partial.

    A document with a zero or null token count produces one row of length 0 with no bucket or batch.
    Duplicate rows are numbered in ``copy`` and shuffled independently. A null id is treated like any other id.
    Other columns are not read.
    """
    if not 0 < max_length <= token_budget or nb_buckets < 1:
        raise ValueError(
            "There must be a bucket, and the token budget must hold a sequence of max_length."
        )
    counts = docs.select(
        as_column(doc_id).alias("doc_id"),
        as_column(nb_tokens).cast("long").alias("total"),
    )
    counts = replicate_rows(
        materialize(counts.groupBy("doc_id", "total").agg(F.count("*").alias("copies")))
    )
    last_token = greatest(col("total") - 1, lit(0))
    length = least(greatest(col("total") - col("token_start"), lit(0)), lit(max_length))
    starts = counts.withColumn(
        "token_start", explode(sequence(lit(0), last_token, lit(max_length)))
    )
    sequences = starts.select(
        "doc_id", "token_start", length.cast("int").alias("length"), "copy"
    )
    non_empty = sequences.filter(col("length") > 0)

    # Safe to collect: the histogram has at most max_length rows, regardless of corpus size.
    histogram = dict(non_empty.groupBy("length").count().collect())
    boundaries = optimal_boundaries(histogram, nb_buckets) or [max_length]
    capacities = [token_budget // boundary for boundary in boundaries]
    sizes = [
        sum(count for length, count in histogram.items() if low < length <= high)
        for low, high in zip([0, *boundaries], boundaries, strict=False)
    ]
    batch_offsets = [
        0,
        *accumulate(
            -(-size // capacity)
            for size, capacity in zip(sizes, capacities, strict=True)
        ),
    ]

    def get_by_bucket(values: list[int]) -> Column:
        return get(lit(values), "bucket")

    bucketed = non_empty.withColumn(
        "bucket", count_at_most(lit(boundaries), col("length") - 1)
    )
    sort_keys = [xxhash64(lit(seed), *sequences.columns), *sequences.columns]
    assignments = number_rows(bucketed, ["bucket"], sort_keys).select(
        *bucketed.columns,
        get_by_bucket(boundaries).alias("padded_length"),
        (
            get_by_bucket(batch_offsets)
            + call_function("div", col("position"), get_by_bucket(capacities))
        ).alias("batch_id"),
        (col("position") % get_by_bucket(capacities)).cast("int").alias("slot"),
    )
    return assignments.unionByName(
        sequences.filter(col("length") == 0), allowMissingColumns=True
    )


def materialize_batches(
    plan: DataFrame,
    docs: DataFrame,
    token_ids: Column | str,
    pad_id: int,
    doc_id: Column | str = "doc_id",
) -> DataFrame:
    """Build one row per planned ``batch_id``, with ``doc_ids``, ``lengths`` and padded ``input_ids`` in slot order.

    Tokens are joined by id, so rows that share an id (including null) must have the same tokens.
    """
    # Wrap the join key in a struct to make the join null-safe.
    tokens = docs.select(
        struct(as_column(doc_id).alias("doc_id")).alias("key"),
        as_column(token_ids).alias("ids"),
    )
    tokens = materialize(first_per_group(tokens, ["key"], ["ids"]))
    sequences = plan.filter(col("length") > 0).withColumn("key", struct("doc_id"))
    token_slice = F.slice("ids", col("token_start").cast("int") + 1, col("length"))
    padded = concat(
        token_slice, array_repeat(lit(pad_id), col("padded_length") - col("length"))
    )
    slots = sort_array(
        collect_list(struct("slot", "doc_id", "length", padded.alias("ids")))
    )
    batches = (
        tiled_join(sequences, tokens, "key")
        .groupBy("batch_id")
        .agg(slots.alias("slots"))
    )
    return batches.select(
        "batch_id",
        col("slots.doc_id").alias("doc_ids"),
        col("slots.length").alias("lengths"),
        col("slots.ids").alias("input_ids"),
    )


def optimal_boundaries(histogram: dict[int, int], nb_buckets: int) -> list[int]:
    """Return the upper bounds of at most ``nb_buckets`` buckets that minimise padding for a length histogram.

    Uses dynamic programming: ``min_cost[b, j]`` is the minimum token count, including padding, for the ``j``
    shortest lengths in up to ``b`` buckets. The last bucket ends at the ``j``-th length, and its start is chosen
    to minimise the cost.
    """
    lengths = sorted(histogram)
    cumulative_counts = np.array(
        [0, *accumulate(histogram[length] for length in lengths)], np.float64
    )
    min_cost = np.full((nb_buckets + 1, len(lengths) + 1), np.inf)
    min_cost[:, 0] = 0
    starts = np.zeros(min_cost.shape, np.int64)
    for end, length in enumerate(lengths, 1):
        costs = min_cost[:-1, :end] + length * (
            cumulative_counts[end] - cumulative_counts[:end]
        )
        starts[1:, end] = costs.argmin(axis=1)
        min_cost[1:, end] = costs.min(axis=1)

    boundaries, end = [], len(lengths)
    while end:
        boundaries.append(lengths[end - 1])
        end = starts[nb_buckets + 1 - len(boundaries), end]
    return boundaries[::-1]
