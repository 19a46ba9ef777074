"""Exact top-k search, pruned by segment means and standard deviations (Hwang, Han and Ahn, 2012).

Over a segment of ``n`` components, the squared distance between two vectors is at least ``n`` times the sum of the
squared differences of their means and standard deviations. Each pair is tested with progressively shorter segments
and pruned once this lower bound shows that it cannot enter the query's top k. Remaining candidates are scored
exactly. The same bound applies to inner products, since ``2 * dot(q, x) = |q|^2 + |x|^2 - |q - x|^2``.
"""

from typing import Literal

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, transform, when
from pyspark.sql.types import IntegralType

from reelmill.llm.vectors import (
    Block,
    TopKScores,
    iter_pair_batches,
    is_finite_vector,
    pair_inner_products,
    search_in_tiles,
    select_valid_vectors,
)

Metric = Literal["inner_product", "squared_distance"]

_REFINEMENT = 4
_MAX_ROWS_AT_ONCE = 2048

# Above this fraction of remaining pairs, a dense matrix product is cheaper than gathering individual pairs.
_DENSE_SHARE = 0.03

# Relax bounds by this fraction of the squared norms so that rounding errors cannot prune a valid pair.
_SLACK = 1e-9

_MAX_LONG = 2**63 - 1


def quantize(vector: Column | str, scale: int) -> Column:
    """Compute ``floor(scale * x)`` per component in double precision. Null unless the whole vector is finite."""
    return when(
        is_finite_vector(vector),
        transform(vector, lambda x: floor(scale * x.cast("double"))),
    )


def exact_top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    vec_id: Column | str = "vec_id",
    vector: Column | str = "embedding",
    *,
    metric: Metric = "inner_product",
) -> DataFrame:
    """Find up to ``k`` nearest neighbours per query, by largest inner product or smallest squared distance.

    Returns ``query_id``, a one-based ``rank``, ``vec_id`` and ``score``; ties go to the smaller id. Rows with the
    query's own id are excluded. For integer vectors the score is an exact long, clamped to that type's
    range on overflow. Otherwise it is a double.

    Rows with a null id, a null vector or a null or non-finite component are ignored. Short vectors are
    zero-padded. Duplicate corpus rows are separate candidates, while queries are deduplicated by id, keeping
    the smallest vector. Other columns are not read.
    """
    if metric not in ("inner_product", "squared_distance"):
        raise ValueError(f"Unknown metric: {metric}")
    inputs = [select_valid_vectors(df, vec_id, vector) for df in (queries, corpus)]
    is_integral = all(
        isinstance(df.schema["vector"].dataType.elementType, IntegralType)
        for df in inputs
    )
    element_type = "long" if is_integral else "double"
    queries, corpus = (
        df.withColumn("vector", col("vector").cast(f"array<{element_type}>"))
        for df in inputs
    )
    results = search_in_tiles(
        queries,
        corpus,
        lambda shard: SegmentSearch(shard, k, metric).search,
        k,
        element_type,
    )
    return (
        results
        if metric == "inner_product"
        else results.withColumn("score", F.abs("score"))
    )


def build_segment_pyramid(matrix: np.ndarray) -> list[np.ndarray]:
    """Build coarse-to-fine summaries of the vectors, ending with the vectors themselves.

    A summary holds each segment's mean and standard deviation, scaled so that the distance between two summaries
    is a lower bound on the distance between their vectors. It has the same norm as its vector.
    """
    matrix = matrix.astype(np.float64)
    levels, segment_length = [matrix], _REFINEMENT
    while segment_length < matrix.shape[1] * _REFINEMENT:
        starts = np.arange(0, matrix.shape[1], segment_length)
        sizes = np.diff(starts, append=matrix.shape[1])
        means = np.add.reduceat(matrix, starts, axis=1) / sizes
        squared_deviations = np.add.reduceat(
            (matrix - np.repeat(means, sizes, axis=1)) ** 2, starts, axis=1
        )
        levels.append(np.hstack([means * np.sqrt(sizes), np.sqrt(squared_deviations)]))
        segment_length *= _REFINEMENT
    return levels[::-1]


class SegmentSearch:
    """Top-k search over one shard's segment pyramid. Distances are negated so a higher score is always better."""

    def __init__(self, shard: Block, k: int, metric: Metric) -> None:
        self._shard = shard
        self._k = k
        self._metric = metric
        self._pyramid = build_segment_pyramid(shard.matrix)
        self._squares = (self._pyramid[-1] ** 2).sum(axis=1)

    def search(self, queries: Block) -> TopKScores:
        """Scan the shard in growing chunks, so that the first few rows establish a pruning threshold."""
        pyramid = build_segment_pyramid(queries.matrix)
        query_sq_norms = (pyramid[-1] ** 2).sum(axis=1)
        top_k = TopKScores(len(queries.ids), self._k, queries.matrix.dtype)
        start = 0
        while start < len(self._shard.ids):
            chunk = slice(start, start + min(start + self._k + 1, _MAX_ROWS_AT_ONCE))
            squares = query_sq_norms[:, None] + self._squares[chunk]
            max_distance = (
                self._largest_useful_distance(squares, top_k.to_beat[:, None])
                + _SLACK * squares
            )
            is_candidate = queries.ids[:, None] != self._shard.ids[chunk]
            for query_level, row_level in zip(pyramid, self._pyramid, strict=True):
                _drop_distant(
                    is_candidate, query_level, row_level[chunk], squares, max_distance
                )
            query_idx, row_idx = np.nonzero(is_candidate)
            top_k.offer(
                query_idx,
                row_idx + start,
                self._scores(queries.matrix, query_idx, row_idx + start, squares.max()),
            )
            start = chunk.stop
        return top_k

    def _largest_useful_distance(
        self, squares: np.ndarray, threshold: np.ndarray
    ) -> np.ndarray:
        return (
            squares - 2 * threshold if self._metric == "inner_product" else -threshold
        )

    def _scores(
        self,
        queries: np.ndarray,
        query_idx: np.ndarray,
        row_idx: np.ndarray,
        max_squares: float,
    ) -> np.ndarray:
        may_overflow = queries.dtype == np.int64 and max_squares > _MAX_LONG / 4
        scores = []
        for left, right in iter_pair_batches(
            queries, self._shard.matrix, query_idx, row_idx
        ):
            if may_overflow:
                left = left.astype(object)
                right = right.astype(object)
            exact = (
                left * right
                if self._metric == "inner_product"
                else -((left - right) ** 2)
            ).sum(axis=1)
            scores.append(
                np.clip(exact, -_MAX_LONG, _MAX_LONG).astype(np.int64)
                if may_overflow
                else exact
            )
        return np.concatenate(scores)


def _drop_distant(
    alive: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    squares: np.ndarray,
    reach: np.ndarray,
) -> None:
    """Clear the ``alive`` mask in place for pairs whose squared distance at this level exceeds ``reach``."""
    if np.count_nonzero(alive) > _DENSE_SHARE * alive.size:
        alive &= ~(squares - 2 * (left @ right.T) > reach)
    else:
        pairs = np.nonzero(alive)
        alive[pairs] = ~(
            squares[pairs] - 2 * pair_inner_products(left, right, *pairs) > reach[pairs]
        )
