"""Shared utilities for exact and approximate vector search: validation, bounded tiling and a running top-k.

Corpus rows are hash-partitioned into shards and queries into blocks. Each task searches one shard for one
block and returns only the top ``k`` per query, so neither side is broadcast and no other pairs become rows.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    count,
    desc,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from reelmill.llm import arrays
from reelmill.llm.columns import as_column
from reelmill.operators.joins import hot_key_test
from reelmill.operators.ranking import first_per_group, top_per_group
from reelmill.runtime.settings import HOT_KEY_ROWS, Setting

# Maximum vector components per shard and per query block. Approximate, as hash partitions vary in size.
TILE_COMPONENTS = Setting("spark.reelmill.llm.tileComponents", 2_000_000)

_MIN_SHARDS = 8
_QUERIES_PER_BATCH = 128
_GATHER_BATCH_COMPONENTS = 1 << 17


@dataclass(frozen=True)
class Block:
    """A matrix of row vectors sorted by id, together with their source Arrow table."""

    ids: np.ndarray
    matrix: np.ndarray
    table: pa.Table

    @classmethod
    def of(cls, table: pa.Table, dim: int) -> "Block":
        table = table.sort_by("id")
        return cls(
            table["id"].to_numpy(),
            as_matrix(table["vector"].combine_chunks(), dim),
            table,
        )

    def chunks(self) -> Iterator["Block"]:
        for start in range(0, len(self.ids), _QUERIES_PER_BATCH):
            batch_slice = slice(start, start + _QUERIES_PER_BATCH)
            yield Block(
                self.ids[batch_slice], self.matrix[batch_slice], self.table[batch_slice]
            )


class TopKScores:
    """The running top ``k`` scores per query, as three parallel arrays. Ties go to the lowest row index."""

    def __init__(self, num_queries: int, k: int, score_type: np.dtype) -> None:
        self._k = k
        self.queries = np.empty(0, np.int64)
        self.rows = np.empty(0, np.int64)
        self.scores = np.empty(0, score_type)
        self.to_beat = np.full(num_queries, -np.inf)

    def offer(self, queries: np.ndarray, rows: np.ndarray, scores: np.ndarray) -> None:
        """Merge in candidate pairs and update each query's ``to_beat`` threshold. Offer each pair only once."""
        meets_threshold = scores >= self.to_beat[queries]
        queries = np.concatenate([self.queries, queries[meets_threshold]])
        rows = np.concatenate([self.rows, rows[meets_threshold]])
        scores = np.concatenate([self.scores, scores[meets_threshold]])
        order = np.lexsort((rows, -scores, queries))
        ranks = arrays.run_positions(queries[order])
        top_indices = order[ranks < self._k]
        kth_indices = order[ranks == self._k - 1]
        self.queries, self.rows, self.scores = (
            queries[top_indices],
            rows[top_indices],
            scores[top_indices],
        )
        self.to_beat[queries[kth_indices]] = scores[kth_indices]


# Preprocesses a shard and returns a function that searches it for a batch of queries.
ShardSearch = Callable[[Block], Callable[[Block], TopKScores]]


def is_finite_vector(vector: Column | str) -> Column:
    """Return false or null if the vector is null or contains a null, NaN or infinite component."""
    return forall(vector, lambda component: F.abs(component.cast("double")) < math.inf)


def select_valid_vectors(
    df: DataFrame, vec_id: Column | str, vector: Column | str
) -> DataFrame:
    """Select ``id`` and ``vector`` from the rows with a non-null id and a finite vector."""
    vectors = df.select(
        as_column(vec_id).cast("long").alias("id"), as_column(vector).alias("vector")
    )
    return vectors.filter(isnotnull("id") & is_finite_vector("vector"))


def search_in_tiles(
    queries: DataFrame,
    corpus: DataFrame,
    make_searcher: ShardSearch,
    k: int,
    score_type: str,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches across shards."""
    if k < 1:
        raise ValueError("k must be at least 1.")
    (num_queries, query_dim), (num_rows, corpus_dim) = (
        df.agg(count("*"), F.max(array_size("vector"))).first()
        for df in (queries, corpus)
    )
    dim = max(query_dim or 1, corpus_dim or 1)
    rows_per_tile = max(1, TILE_COMPONENTS.of(corpus.sparkSession) // dim)
    partition_counts = {
        "block": num_queries // rows_per_tile + 1,
        "shard": max(_MIN_SHARDS, num_rows // rows_per_tile + 1),
    }

    def assign_tiles(
        df: DataFrame, row_hash: Column, partition_col: str, replica_col: str
    ) -> DataFrame:
        replica_id = explode(sequence(lit(0), lit(partition_counts[replica_col] - 1)))
        return df.select(
            "*",
            pmod(row_hash, partition_counts[partition_col]).alias(partition_col),
            replica_id.alias(replica_col),
        )

    def search_tile(query_table: pa.Table, shard_table: pa.Table) -> pa.Table:
        return _search_shard(
            Block.of(query_table, dim),
            Block.of(shard_table, dim),
            make_searcher,
            score_type,
        )

    unique_queries = first_per_group(queries, ["id"], ["vector"])
    blocks = assign_tiles(unique_queries, F.hash("id"), "block", "shard").groupBy(
        "shard", "block"
    )
    shards = assign_tiles(
        corpus, _shard_hash(corpus, num_rows), "shard", "block"
    ).groupBy("shard", "block")
    candidates = blocks.cogroup(shards).applyInArrow(
        search_tile, f"query_id long, vec_id long, score {score_type}"
    )
    top_k = top_per_group(candidates, ["query_id"], [desc("score"), "vec_id"], k)
    return top_k.select("query_id", "rank", "vec_id", "score")


def as_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Convert vectors to a matrix (int64 for integer types, otherwise float64), zero-padding short vectors."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros(
        (len(vectors), dim),
        np.int64 if pa.types.is_integer(vectors.type.value_type) else np.float64,
    )
    matrix[np.arange(dim) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def iter_pair_batches(
    left: np.ndarray, right: np.ndarray, left_rows: np.ndarray, right_rows: np.ndarray
) -> Iterable[tuple[np.ndarray, np.ndarray]]:
    """Yield the vectors of the given row pairs in batches that fit in CPU cache. Yields at least one batch."""
    batch_size = max(1, _GATHER_BATCH_COMPONENTS // left.shape[1])
    for start in range(0, max(len(left_rows), 1), batch_size):
        yield left[left_rows[start : start + batch_size]], right[
            right_rows[start : start + batch_size]
        ]


def pair_inner_products(
    left: np.ndarray, right: np.ndarray, left_rows: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the inner product of each row pair. Identical pairs give identical results regardless of position."""
    return np.concatenate(
        [
            (a * b).sum(axis=1)
            for a, b in iter_pair_batches(left, right, left_rows, right_rows)
        ]
    )


def _shard_hash(corpus: DataFrame, num_rows: int) -> Column:
    """Hash the id. Hot ids are salted with the vector and, as their rows may be identical, the input partition id."""
    is_hot = (
        hot_key_test(corpus, ["id"])
        if num_rows >= HOT_KEY_ROWS.of(corpus.sparkSession)
        else None
    )
    if is_hot is None:
        return F.hash("id")
    return when(is_hot, F.hash("id", "vector", spark_partition_id())).otherwise(
        F.hash("id")
    )


def _search_shard(
    queries: Block, shard: Block, make_searcher: ShardSearch, score_type: str
) -> pa.Table:
    arrow_score_type = pa.int64() if score_type == "long" else pa.float64()
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": arrow_score_type}
    )
    batches = []
    if len(shard.ids) and len(queries.ids):
        search_shard = make_searcher(shard)
        for chunk in queries.chunks():
            top_k = search_shard(chunk)
            batches.append(
                pa.record_batch(
                    [chunk.ids[top_k.queries], shard.ids[top_k.rows], top_k.scores],
                    schema=schema,
                )
            )
    return pa.Table.from_batches(batches, schema)
