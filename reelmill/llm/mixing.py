"""Mix sources to target weights by upsampling or downsampling their documents. Runs entirely in the JVM."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from reelmill.llm.columns import as_column, uniform_draw, row_struct
from reelmill.operators.joins import lookup_join
from reelmill.operators.ranking import number_rows
from reelmill.runtime.scratch import Checkpoint, materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]

_PLAN_COLUMNS = ("size", "source_size", "target", "copies")

# Accept a draw if the source's sampled size is within this relative tolerance of its target.
_TARGET_TOLERANCE = 0.01


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name, using ``default`` for unlisted sources."""
    cases = [
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", coalesce(*cases, lit(float(default)))
    )


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` round-robin to the sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        weight_array = array(*[lit(float(weight)) for weight in weights])
        numbered = number_rows(sources, [], [asc_nulls_last("source")])
        return numbered.withColumn(
            "weight", get(weight_array, (col("position") % len(weights)).cast("int"))
        )

    return assign_weights


def plan_mix(
    docs: DataFrame,
    size: Column | str,
    weighting: Weighting,
    *,
    source: Column | str = "source",
    doc_id: Column | str = "doc_id",
    total: float | None = None,
    max_repeats: float = 3.0,
    seed: int = 0,
    max_draws: int = 32,
) -> DataFrame:
    """Add each document's ``size``, its source's ``source_size`` and ``target``, and its number of ``copies``.

    A budget of ``total`` tokens, by default the corpus size, is allocated to the sources in proportion to their
    weights. Each target is capped at ``max_repeats`` times the source's size; the excess is redistributed to the
    other sources by weight. At a sampling rate of ``target / source_size`` a document gets ``floor(rate)`` copies,
    plus one with probability equal to the fractional part, based on a hash of its id and ``seed``.

    Sampling variance can leave a source with few documents far from its target. A source that is off by over 1% is
    resampled with the next seed, and the closest draw is used if all ``max_draws`` miss. This biases the sampling
    of documents that make up a large part of their source; with ``max_draws=1`` all are sampled independently.

    A null size counts as 0, and null is treated as its own source. A source with no tokens or no positive
    weight gets no copies. Rows with equal ids, including null, get the same random values. The four added columns
    replace any existing columns of the same name.
    """
    if max_draws < 1:
        raise ValueError("max_draws must be at least 1.")
    # Wrap the join key in a struct for null-safe equality.
    key = struct("source").alias("key")
    sized = docs.select(
        row_struct(),
        as_column(source).alias("source"),
        greatest(as_column(size).cast("long"), lit(0)).alias("size"),
        xxhash64(doc_id).alias("id_hash"),
    )
    doc_sizes = materialize(sized.drop("row"))
    source_sizes = materialize(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    sources = materialize(
        weighting(source_sizes).withColumn("weight", greatest("weight", lit(0.0)))
    )

    token_cap = float(max_repeats) * col("source_size")
    target = least(
        _solve_tokens_per_weight(sources, token_cap, total) * col("weight"), token_cap
    )
    rate = least(zeroifnull(try_divide(target, "source_size")), lit(float(max_repeats)))
    rates = Checkpoint(
        sources.select(key, "source_size", target.alias("target"), rate.alias("rate"))
    )
    by_source = lookup_join(doc_sizes.select("*", key), rates, ["key"]).groupBy(
        *rates.frame.columns
    )
    rates = rates.succeed(by_source.agg(_select_draw(seed, max_draws).alias("draw")))

    planned = lookup_join(sized.select("*", key), rates, ["key"]).withColumn(
        "copies", _sample_copy_count(seed, col("draw"))
    )
    row = col("row")
    for name in _PLAN_COLUMNS:
        row = row.withField(name, col(name))
    return planned.select(row.alias("row")).select("row.*")


def materialize_mix(plan: DataFrame) -> DataFrame:
    """Repeat each row of ``plan`` according to its ``copies``, adding a zero-based ``copy`` index."""
    return plan.filter(col("copies") > 0).withColumn(
        "copy", explode(sequence(lit(0), col("copies") - 1))
    )


def _sample_copy_count(seed: int, draw: Column) -> Column:
    """Stochastically round ``rate``: take its floor and add one with probability equal to the fractional part."""
    base_copies = floor("rate")
    return base_copies + (
        uniform_draw(seed, "id_hash", draw) < col("rate") - base_copies
    ).cast("long")


def _select_draw(seed: int, max_draws: int) -> Column:
    """Build a per-source aggregate for the index of the first draw within tolerance, or else the closest draw."""
    totals = [
        F.sum(_sample_copy_count(seed, lit(draw)) * col("size"))
        for draw in range(max_draws)
    ]
    errors = array(
        *[
            greatest(F.abs(size - col("target")), _TARGET_TOLERANCE * col("target"))
            for size in totals
        ]
    )
    return (array_position(errors, array_min(errors)) - 1).cast("int")


def _solve_tokens_per_weight(
    sources: DataFrame, token_cap: Column, total: float | None
) -> float:
    """Find the tokens per unit of weight at which the capped targets sum to ``total``, or all are capped.

    Uses water-filling: each iteration fixes the sources capped at the current level and reallocates the remaining
    budget. The level only rises, so the loop ends once no new source is capped. Each iteration collects one row.
    """
    level = 0.0
    while True:
        is_capped = level * col("weight") >= token_cap
        corpus_size, capped_tokens, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, token_cap)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if not uncapped_weight:
            return level
        next_level = (
            (corpus_size if total is None else total) - (capped_tokens or 0.0)
        ) / uncapped_weight
        if next_level <= level:
            return level
        level = next_level
