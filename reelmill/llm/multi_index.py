"""Approximate nearest neighbour search by cosine similarity, using multi-index hashing of learned binary codes.

Vectors are encoded with a rotation learned by iterative quantisation (Gong and Lazebnik, 2011). The codes are
split into ``m`` substrings, each with its own hash table (Norouzi, Punjani and Fleet, 2012). Two codes within
Hamming distance ``r`` have a substring that differs in at most ``r // m`` bits, so probing the tables to that
radius finds every code within ``r``. These candidates are then ranked by exact cosine similarity.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, exists, lit, xxhash64

from reelmill.llm import arrays
from reelmill.llm.vectors import (
    Block,
    TopKScores,
    as_matrix,
    pair_inner_products,
    search_in_tiles,
    select_valid_vectors,
)
from reelmill.runtime.scratch import materialize

_WORD_BITS = 64
_SUBSTRING_BITS = (4, 16)
_ROTATION_STEPS = 30


@dataclass(frozen=True)
class BinaryCoder:
    """Encodes a vector as sign bits after normalising it, subtracting ``centre`` and applying ``rotation``."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, bits: int, seed: int) -> "BinaryCoder":
        """Fit the coder by alternately quantising the rotated sample and solving for the best-fitting rotation."""
        unit_vectors = _directions(sample)
        centre = unit_vectors.sum(axis=0) / max(len(sample), 1)
        centred = unit_vectors - centre
        rotation = _nearest_rotation(
            np.random.default_rng(seed).standard_normal((sample.shape[1], bits))
        )
        for _ in range(_ROTATION_STEPS):
            # The small regularisation term preserves directions in which the sample has no variance.
            rotation = _nearest_rotation(
                centred.T @ np.sign(centred @ rotation) + 1e-6 * rotation
            )
        return cls(centre, rotation)

    def code(self, vector: Column | str) -> Column:
        """Encode ``vector`` as an array of 64-bit words, ignoring components beyond the fitted dimension."""

        def binary_code(batch: pa.Array) -> pa.Array:
            dim = len(self.centre)
            unit_vectors = _directions(as_matrix(pc.list_slice(batch, 0, dim), dim))
            words = np.packbits(
                (unit_vectors - self.centre) @ self.rotation > 0, axis=1
            ).view(np.int64)
            return pa.FixedSizeListArray.from_arrays(
                words.ravel(), words.shape[1]
            ).cast(pa.list_(pa.int64()))

        return arrow_udf(binary_code, "array<long>")(vector)


@dataclass(frozen=True)
class VectorIndex:
    """Indexed ``rows`` with columns ``id``, ``vector`` and ``code``, and the ``coder`` that encoded them.

    A new index is stored in the scratch directory. Call ``save`` to reuse it in later jobs.
    """

    rows: DataFrame
    coder: BinaryCoder

    @classmethod
    def build(
        cls,
        rows: DataFrame,
        vec_id: Column | str = "vec_id",
        vector: Column | str = "embedding",
        *,
        bits: int = 128,
        sample_rows: int = 10_000,
        seed: int = 0,
    ) -> "VectorIndex":
        """Fit a coder on a hash-based sample of at most ``sample_rows`` rows, then encode every row.

        Rows with a null id, a null or zero vector, or a null or non-finite component are skipped. Short
        vectors are treated as zero-padded. Rows are not deduplicated. Other columns are not read.
        """
        if bits < 1 or bits % _WORD_BITS:
            raise ValueError(f"bits must be a positive multiple of {_WORD_BITS}.")
        valid_rows = _filter_nonzero_vectors(rows, vec_id, vector)
        sampled = valid_rows.orderBy(xxhash64(lit(seed), "id"), "vector").limit(
            sample_rows
        )
        sample_vectors = sampled.select("vector").toArrow()["vector"].combine_chunks()
        dim = pc.max(pc.list_value_length(sample_vectors)).as_py() or 1
        coder = BinaryCoder.fit(as_matrix(sample_vectors, dim), bits, seed)
        return cls(
            materialize(valid_rows.withColumn("code", coder.code("vector"))), coder
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "VectorIndex":
        """Load an index written by ``save``."""
        coder = spark.read.parquet(f"{path}/coder").first()
        return cls(
            spark.read.parquet(f"{path}/rows"),
            BinaryCoder(np.array(coder.centre), np.array(coder.rotation)),
        )

    def save(self, path: str) -> None:
        """Write two Parquet tables to a new directory, the coder last so that a partial index cannot be loaded."""
        self.rows.write.parquet(f"{path}/rows")
        coder = pa.table(
            {
                "centre": [self.coder.centre.tolist()],
                "rotation": [self.coder.rotation.tolist()],
            }
        )
        self.rows.sparkSession.createDataFrame(coder).write.parquet(f"{path}/coder")

    def nearest(
        self,
        queries: DataFrame,
        k: int,
        vec_id: Column | str = "vec_id",
        vector: Column | str = "embedding",
        *,
        confidence: float = 0.95,
        radius: int | None = None,
    ) -> DataFrame:
        """Find each query's top ``k`` rows by cosine similarity within a Hamming radius of its code.

        Unless ``radius`` is set, each query's radius grows until it would include, with the given ``confidence``,
        a row as close as the current k-th neighbour. A query then gets ``k`` rows whenever that many exist.

        Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact ``score``; ties go to the smaller id.
        Rows with the query's own id are excluded. Queries are filtered like indexed rows and deduplicated by id.
        """
        coder = self.coder
        encoded = _filter_nonzero_vectors(queries, vec_id, vector).withColumn(
            "code", coder.code("vector")
        )
        return search_in_tiles(
            encoded,
            self.rows,
            lambda shard: _CodeSearch(shard, coder, k, confidence, radius).search,
            k,
            "double",
        )


class SubstringTables:
    """Substring hash tables for one shard. Substrings have about log2(rows) bits, so a bucket holds about one row."""

    def __init__(self, codes: np.ndarray) -> None:
        self.bits = codes.shape[1] * _WORD_BITS
        nb_tables = math.ceil(
            self.bits / np.clip(int(math.log2(len(codes))), *_SUBSTRING_BITS)
        )
        self._words = np.ascontiguousarray(codes.T).view(np.uint64)
        self._cuts = np.arange(nb_tables + 1) * self.bits // nb_tables
        self._tables = [
            (
                np.argsort(keys, kind="stable"),
                arrays.lengths_to_offsets(np.bincount(keys, minlength=1 << width)),
            )
            for keys, width in zip(
                self._substrings(codes), np.diff(self._cuts), strict=True
            )
        ]

    def within(
        self, codes: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield arrays of query and row indices, listing each pair within the query's Hamming radius once.

        Increasing the radius by one needs an extra bit flip in only one table, so tables are probed round-robin.
        The caller may reduce ``radii`` in place between yields.
        """
        substrings = self._substrings(codes)
        words = np.ascontiguousarray(codes.T).view(np.uint64)
        is_unseen = np.ones((len(codes), self._words.shape[1]), bool)
        for radius in range(self.bits + 1):
            active = np.flatnonzero(radii >= radius)
            if not len(active):
                return
            nb_flips, table_idx = divmod(radius, len(self._tables))
            bucket_rows, offsets = self._tables[table_idx]
            masks = np.flatnonzero(
                np.bitwise_count(np.arange(len(offsets) - 1)) == nb_flips
            )
            buckets = substrings[table_idx][active, None] ^ masks
            sizes = offsets[buckets + 1] - offsets[buckets]
            query_idx = np.repeat(active, sizes.sum(axis=1))
            row_idx = bucket_rows[
                arrays.concat_ranges(offsets[buckets].ravel(), sizes.ravel())
            ]

            distances = np.zeros(len(row_idx), np.int32)
            for query_words, row_words in zip(words, self._words, strict=True):
                distances += np.bitwise_count(
                    query_words[query_idx] ^ row_words[row_idx]
                )
            is_hit = (distances <= radii[query_idx]) & is_unseen[query_idx, row_idx]
            query_idx = query_idx[is_hit]
            row_idx = row_idx[is_hit]
            is_unseen[query_idx, row_idx] = False
            yield query_idx, row_idx

    def _substrings(self, codes: np.ndarray) -> list[np.ndarray]:
        bits = np.unpackbits(np.ascontiguousarray(codes).view(np.uint8), axis=1)
        return [
            part @ (1 << np.arange(part.shape[1]))
            for part in np.split(bits, self._cuts[1:-1], axis=1)
        ]


class _CodeSearch:
    """Top-k search over one shard using its substring hash tables."""

    def __init__(
        self,
        shard: Block,
        coder: BinaryCoder,
        k: int,
        confidence: float,
        radius: int | None,
    ) -> None:
        self._ids = shard.ids
        self._directions = _directions(shard.matrix)
        self._tables = SubstringTables(_extract_codes(shard))
        self._centre = coder.centre
        self._k = k
        self._radius = radius
        self._deviations = NormalDist().inv_cdf(confidence)

    def search(self, queries: Block) -> TopKScores:
        unit_vectors = _directions(queries.matrix)
        centre_distances = np.linalg.norm(
            unit_vectors[:, : len(self._centre)] - self._centre, axis=1
        )
        top_k = TopKScores(len(queries.ids), self._k, np.float64)
        radii = np.full(
            len(queries.ids),
            self._tables.bits if self._radius is None else self._radius,
        )
        for query_idx, row_idx in self._tables.within(_extract_codes(queries), radii):
            ids_differ = queries.ids[query_idx] != self._ids[row_idx]
            query_idx = query_idx[ids_differ]
            row_idx = row_idx[ids_differ]
            top_k.offer(
                query_idx,
                row_idx,
                pair_inner_products(unit_vectors, self._directions, query_idx, row_idx),
            )
            if self._radius is None:
                np.minimum(
                    radii,
                    self._radius_holding(top_k.to_beat, centre_distances),
                    out=radii,
                )
        return top_k

    def _radius_holding(
        self, cosines: np.ndarray, centre_distances: np.ndarray
    ) -> np.ndarray:
        """Estimate the Hamming radius that covers each cosine similarity at the configured confidence.

        Each bit differs between two codes with probability angle / pi, with the angle measured at the centre.
        """
        half_chords = np.sqrt(np.maximum(0.5 - 0.5 * cosines, 0))
        flip_prob = (
            2
            * np.arcsin(
                np.minimum(half_chords / np.maximum(centre_distances, 1e-12), 1)
            )
            / np.pi
        )
        mean_distance = self._tables.bits * flip_prob
        return np.ceil(
            mean_distance + self._deviations * np.sqrt(mean_distance * (1 - flip_prob))
        ).astype(np.int64)


def _filter_nonzero_vectors(
    df: DataFrame, vec_id: Column | str, vector: Column | str
) -> DataFrame:
    return select_valid_vectors(df, vec_id, vector).filter(
        exists("vector", lambda component: component != 0)
    )


def _directions(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row, first scaling by a power of two to avoid overflow or underflow when squaring."""
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    scaled = np.ldexp(matrix, -exponents)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 0.5)


def _nearest_rotation(matrix: np.ndarray) -> np.ndarray:
    u, _, vt = np.linalg.svd(matrix, full_matrices=False)
    return u @ vt


def _extract_codes(block: Block) -> np.ndarray:
    return (
        block.table["code"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(block.ids), -1)
    )
