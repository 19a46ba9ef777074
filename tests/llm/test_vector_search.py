import math

import numpy as np
import pytest

from reelmill.llm import exact_search
from reelmill.llm.exact_search import (
    SegmentSearch,
    exact_top_k,
    quantize,
    build_segment_pyramid,
)
from reelmill.llm.multi_index import BinaryCoder, SubstringTables, VectorIndex
from reelmill.llm.queries import approximate_neighbours
from reelmill.llm.vectors import TILE_COMPONENTS, Block, search_in_tiles
from reelmill.runtime.settings import HOT_KEY_ROWS
from tests.llm.support import table, with_conflicting_columns
from tests.support import as_multiset, read_rows, session_settings

DOUBLE_VECTOR_SCHEMA = "vec_id long, embedding array<double>"
LONG_VECTOR_SCHEMA = "vec_id long, embedding array<long>"
INVALID_VECTORS = [
    (901, None),
    (902, [1.0, None]),
    (903, [math.nan, 1.0]),
    (904, [math.inf, 1.0]),
    (None, [1.0, 1.0]),
]


def brute_force_top_k(queries, rows, k, score_fn):
    ranked = []
    for query_id, query in queries:
        scored = sorted(
            (-score_fn(query, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        ranked += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        ]
    return ranked


def inner_product(left, right):
    return sum(a * b for a, b in zip(left, right, strict=False))


def cosine(left, right):
    return inner_product(left, right) / math.hypot(*left) / math.hypot(*right)


def recall(actual, expected):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def make_clustered_vectors(num_rows, width, seed):
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(20, width // 8)).repeat(8, axis=1)
    return centroids[rng.integers(20, size=num_rows)] + 0.3 * rng.normal(
        size=(num_rows, width)
    )


@pytest.mark.parametrize("width", [1, 5, 64, 70])
def test_lower_bounds_tighten_per_level_and_reach_exact_distance(width):
    matrix = np.random.default_rng(width).normal(size=(40, width))
    distances = [
        ((level[:, None] - level) ** 2).sum(axis=2)
        for level in build_segment_pyramid(matrix)
    ]
    assert (np.diff(distances, axis=0) > -1e-9).all()
    assert np.allclose(distances[-1], ((matrix[:, None] - matrix) ** 2).sum(axis=2))


def test_lower_bounds_prune_most_pairs(monkeypatch):
    matrix = make_clustered_vectors(4000, 64, seed=1)
    candidate_counts = []
    drop_distant = exact_search._drop_distant

    def spy_drop_distant(candidate_mask, left, *args):
        candidate_counts.append(candidate_mask.sum() if left.shape[1] == 64 else 0)
        drop_distant(candidate_mask, left, *args)

    monkeypatch.setattr(exact_search, "_drop_distant", spy_drop_distant)
    ids = np.arange(len(matrix))
    SegmentSearch(Block(ids, matrix, None), 5, "squared_distance").search(
        Block(ids[:50], matrix[:50], None)
    )
    assert 0 < sum(candidate_counts) < 0.1 * 50 * len(matrix)


@pytest.mark.parametrize("tile_components", [TILE_COMPONENTS.default, 200])
def test_exact_search_matches_brute_force_with_many_ties(spark, tile_components):
    rows = list(
        enumerate(np.random.default_rng(2).integers(-2, 3, size=(400, 10)).tolist())
    )
    rows += [(vec_id, [2] * 10) for vec_id in range(400, 600)] + [
        (600, []),
        (601, [3]),
        rows[5],
    ]
    queries = rows[:602:20]
    dfs = [
        with_conflicting_columns(table(spark, LONG_VECTOR_SCHEMA, data))
        for data in (queries + queries[:1], rows)
    ]

    def neg_squared_distance(left, right):
        return (
            2 * inner_product(left, right)
            - inner_product(left, left)
            - inner_product(right, right)
        )

    with session_settings(spark, {TILE_COMPONENTS.key: tile_components}):
        assert as_multiset(exact_top_k(*dfs, 7)) == as_multiset(
            brute_force_top_k(queries, rows, 7, inner_product)
        )
        expected = [
            (*row[:3], -row[3])
            for row in brute_force_top_k(queries, rows, 7, neg_squared_distance)
        ]
        assert as_multiset(
            exact_top_k(*dfs, 7, metric="squared_distance")
        ) == as_multiset(expected)


def test_exact_search_on_doubles(spark):
    rows = list(enumerate(make_clustered_vectors(1500, 32, seed=3).tolist()))
    actual = sorted(
        exact_top_k(
            table(spark, DOUBLE_VECTOR_SCHEMA, rows[:20]),
            table(spark, DOUBLE_VECTOR_SCHEMA, rows + INVALID_VECTORS),
            3,
        ).collect()
    )
    assert list(map(tuple, actual)) == [
        pytest.approx(row)
        for row in brute_force_top_k(rows[:20], rows, 3, inner_product)
    ]


def test_quantized_scores_are_exact_beyond_double_precision_and_clamp_to_long_range(
    spark,
):
    vectors_df = table(
        spark,
        DOUBLE_VECTOR_SCHEMA,
        [
            (0, [2.0**24, -0.01]),
            (1, [2.0**25, 0.02]),
            (2, [1e30, 0.0]),
            *INVALID_VECTORS,
        ],
    )
    actual = exact_top_k(
        vectors_df.filter("vec_id IN (0, 903)"),
        vectors_df,
        20,
        vector=quantize("embedding", 64),
    )
    assert as_multiset(actual) == as_multiset(
        [(0, 1, 2, 2**63 - 1), (0, 2, 1, 2**61 - 1)]
    )


@pytest.mark.parametrize(
    ("nb_rows", "radius"), [(3, 128), (300, 0), (300, 50), (5000, 57)]
)
def test_probing_returns_exactly_the_codes_within_hamming_radius(nb_rows, radius):
    codes = np.random.default_rng(4).integers(-(2**63), 2**63, size=(nb_rows, 2))
    actual = [
        pair
        for hits in SubstringTables(codes).within(codes[:3], np.full(3, radius))
        for pair in zip(*hits)
    ]
    distances = np.bitwise_count((codes[:3, None] ^ codes).view(np.uint64)).sum(axis=2)
    assert as_multiset(actual) == as_multiset(np.argwhere(distances <= radius))


def test_learned_rotation_quantizes_better_than_random_rotation():
    sample = make_clustered_vectors(1000, 64, seed=5)
    coder = BinaryCoder.fit(sample, 64, seed=0)
    centred = sample / np.linalg.norm(sample, axis=1, keepdims=True) - coder.centre
    random_rotation = np.linalg.qr(np.random.default_rng(0).normal(size=(64, 64))).Q
    assert np.allclose(coder.rotation.T @ coder.rotation, np.eye(64))
    assert (
        np.abs(centred @ coder.rotation).sum()
        > 1.05 * np.abs(centred @ random_rotation).sum()
    )


@pytest.mark.parametrize(
    "matrix",
    [
        np.random.default_rng(6).normal(size=(3000, 64)),
        make_clustered_vectors(3000, 64, seed=7) + 2,
        make_clustered_vectors(1000, 200, seed=8),
    ],
    ids=["even", "off centre", "wide"],
)
def test_recall_is_at_least_90_percent_and_scores_are_exact(spark, matrix):
    rows = list(enumerate(matrix.tolist()))
    actual = (
        VectorIndex.build(table(spark, DOUBLE_VECTOR_SCHEMA, rows))
        .nearest(table(spark, DOUBLE_VECTOR_SCHEMA, rows[::100]), 5)
        .collect()
    )
    assert recall(actual, brute_force_top_k(rows[::100], rows, 5, cosine)) >= 0.9
    assert all(
        row.score
        == pytest.approx(cosine(matrix[row.query_id], matrix[row.vec_id]), 1e-12)
        for row in actual
    )


def test_recall_on_sample_embeddings(spark, data_dir):
    rows = [
        (row["vec_id"], row["embedding"]) for row in read_rows(data_dir, "embeddings")
    ]
    expected = brute_force_top_k(
        [row for row in rows if row[0] % 50 == 0], rows, 5, cosine
    )
    assert recall(approximate_neighbours(spark, data_dir).collect(), expected) >= 0.9


def test_small_index_returns_all_neighbours_and_skips_invalid_vectors(spark):
    rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 0.0]),
        (2, [1e200, 0.0]),
        (4, [-1.0]),
        (5, [0.0, 1.0, 0.0]),
        (3, [2.0, 0.0]),
    ]
    vectors_df = with_conflicting_columns(
        table(
            spark,
            DOUBLE_VECTOR_SCHEMA,
            [*rows, (6, [0.0, 0.0]), (7, []), *INVALID_VECTORS],
        )
    )
    actual = VectorIndex.build(vectors_df).nearest(
        vectors_df.filter("vec_id IN (0, 6, 902)"), 9
    )
    assert as_multiset(actual) == as_multiset(
        [
            (0, 1, 2, 1.0),
            (0, 2, 3, 1.0),
            (0, 3, 3, 1.0),
            (0, 4, 5, 0.0),
            (0, 5, 4, -1.0),
        ]
    )
    assert {
        row.vec_id
        for row in VectorIndex.build(vectors_df)
        .nearest(vectors_df.limit(1), 9, radius=0)
        .collect()
    } == {2, 3}


def test_hot_id_is_distributed_across_shards(spark):
    ids_df = spark.range(1800, numPartitions=24).selectExpr(
        "if(id % 3 = 0, -1, id) AS id"
    )
    vectors_df = ids_df.selectExpr("id", "array(pmod(id, 1000), 1L) AS vector")

    def build_searcher(shard):
        if np.count_nonzero(shard.ids == -1) > 300:
            raise ValueError("One shard holds most rows of the hot id.")
        return SegmentSearch(shard, 4, "inner_product").search

    with session_settings(spark, {HOT_KEY_ROWS.key: 100}):
        actual = search_in_tiles(
            vectors_df.filter("id = 1"), vectors_df, build_searcher, 4, "long"
        )
        assert as_multiset(actual) == as_multiset(
            brute_force_top_k([(1, [1, 1])], vectors_df.collect(), 4, inner_product)
        )


def test_reloaded_index_returns_same_neighbours(spark, tmp_path):
    vectors_df = table(
        spark,
        DOUBLE_VECTOR_SCHEMA,
        list(enumerate(make_clustered_vectors(200, 16, seed=9).tolist())),
    )
    index = VectorIndex.build(vectors_df)
    queries_df = vectors_df.filter("vec_id < 5")
    index.save(str(tmp_path / "index"))
    loaded = VectorIndex.load(spark, str(tmp_path / "index"))
    assert np.array_equal(loaded.coder.rotation, index.coder.rotation)
    assert as_multiset(loaded.nearest(queries_df, 3)) == as_multiset(
        index.nearest(queries_df, 3)
    )
