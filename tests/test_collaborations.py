import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit

from reelmill.operators import similarity
from reelmill.operators.similarity import find_similar_sets
from reelmill.plans import collaborations
from reelmill.queries import actors as queries
from reelmill.runtime import scratch
from reelmill.runtime.settings import BROADCAST_BYTES, TILE_ROWS
from tests.networks import (
    compute_edge_weights,
    make_edge_case_casts,
    make_community_casts,
)
from tests.support import (
    NO_COALESCE_SETTINGS,
    as_multiset,
    frame,
    largest_task_share,
    read_rows,
    session_settings,
    shows_with_casts,
)


def pair_counts(casts):
    return Counter(
        pair
        for cast in casts
        for pair in combinations(sorted(cast or []), 2)
        if pair[0] != pair[1]
    )


def brute_force_top_pairs(casts, k):
    rows = [(*pair, count) for pair, count in pair_counts(casts).items()]
    return sorted(rows, key=lambda row: (-row[2], row))[:k]


def make_decoy_casts():
    """Return casts with 1,100 frequent actors who rarely co-occur and two less frequent actors who always do."""
    solo_casts = [[f"solo{i}"] for i in range(1100) for _ in range(9)]
    return [
        *solo_casts,
        *[["solo1", "solo2"]] * 2,
        *[["Quiet", "Shy"]] * 4,
        ["Bo", "Ann", "Ann", "Ann"],
        *make_edge_case_casts(),
    ]


@pytest.mark.parametrize(
    "top_pairs", [collaborations.top_actor_pairs, collaborations.top_actor_pairs_by_id]
)
def test_top_pairs_include_less_frequent_actors(spark, top_pairs):
    casts = make_decoy_casts()
    assert top_pairs(
        shows_with_casts(spark, casts), 6
    ).collect() == brute_force_top_pairs(casts, 6)


def test_top_pairs_with_fewer_than_k_pairs(spark):
    shows = shows_with_casts(spark, [["Bo", "Ann", "Ann"], ["Cy"]])
    assert collaborations.top_actor_pairs(shows).collect() == [("Ann", "Bo", 2)]


def test_large_cast_avoids_pair_explosion(spark):
    """Enumerating the 1.8 billion pairs of a 60,000-actor cast would take many minutes."""
    large_cast = [f"extra{i:05}" for i in range(60_000)]
    shows = shows_with_casts(spark, [*make_community_casts(), large_cast])
    assert collaborations.top_actor_pairs(shows).collect() == brute_force_top_pairs(
        make_community_casts(), 10
    )
    partners = collaborations.top_partners(shows).filter("actor = 'extra59999'")
    assert as_multiset(partners) == as_multiset(
        ("extra59999", large_cast[i], i + 1, 1, 59_999) for i in range(3)
    )


def test_duplicate_large_casts_break_ties_without_pair_explosion(spark):
    large_cast = [f"extra{i:05}" for i in range(60_000)]
    shows = shows_with_casts(spark, [large_cast, large_cast, large_cast[-2:]])
    expected = [
        (*large_cast[-2:], 3),
        *[(large_cast[0], partner, 2) for partner in large_cast[1:10]],
    ]
    assert collaborations.top_actor_pairs(shows).collect() == expected


def test_near_duplicate_large_casts_avoid_pair_explosion(spark):
    large_cast = [f"extra{i:05}" for i in range(60_000)]
    shows = shows_with_casts(spark, [[*large_cast, "Ann"], [*large_cast, "Bo"]])
    expected = [(large_cast[0], partner, 2) for partner in large_cast[1:11]]
    assert collaborations.top_actor_pairs(shows).collect() == expected
    assert collaborations.top_actor_pairs_by_id(shows).collect() == expected

    partners = collaborations.top_partners(shows, k=2).filter(
        "actor IN ('Ann', 'extra00001')"
    )
    shared_actor_rows = [
        (large_cast[1], large_cast[0], 1, 2, 60_001),
        (large_cast[1], large_cast[2], 2, 2, 60_001),
    ]
    assert as_multiset(partners) == as_multiset(
        [
            ("Ann", large_cast[0], 1, 1, 60_000),
            ("Ann", large_cast[1], 2, 1, 60_000),
            *shared_actor_rows,
        ]
    )


def test_approximate_pairs_stay_within_error_bound(spark):
    casts = make_decoy_casts()
    true_counts = pair_counts(set(cast or []) - {""} for cast in casts)
    actual = collaborations.approximate_top_actor_pairs(
        shows_with_casts(spark, casts), k=1, error=0.01
    ).collect()
    assert [true_counts[row[:2]] for row in actual] == [actual[0].approx_collaborations]
    assert (
        max(true_counts.values()) - actual[0].approx_collaborations
        <= 0.01 * true_counts.total()
    )


def test_approximate_pairs_on_sample_tables(spark, data_dir):
    rows = (
        row
        for row in read_rows(data_dir, "titles")
        if row["type"] in ("Movie", "TV Show") and row["cast_list"]
    )
    true_counts = pair_counts(set(row["cast_list"].split(", ")) - {""} for row in rows)
    actual = {
        row[:2]: row.approx_collaborations
        for row in queries.approx_actor_pairs(spark, data_dir).collect()
    }
    assert len(actual) == 10
    assert all(true_counts[pair] == count for pair, count in actual.items())
    max_omitted_count = max(
        count for pair, count in true_counts.items() if pair not in actual
    )
    assert max_omitted_count - min(actual.values()) <= 4e-6 * true_counts.total()


@pytest.mark.usefixtures("either_limits")
def test_top_partners_match_brute_force(spark):
    casts = make_community_casts() + make_edge_case_casts()
    expected = [
        (actor, partner, rank, count, len(partners))
        for actor, partners in compute_edge_weights(casts).items()
        for rank, (partner, count) in enumerate(
            sorted(partners.items(), key=lambda item: (-item[1], item[0]))[:4], 1
        )
    ]
    assert as_multiset(
        collaborations.top_partners(shows_with_casts(spark, casts), k=4)
    ) == as_multiset(expected)


@pytest.mark.parametrize(
    ("min_shared", "min_similarity"), [(1, 0.3), (3, 0.5), (2, 0.7), (1, 1)]
)
def test_similar_sets_match_brute_force(spark, min_shared, min_similarity):
    rng = random.Random(11)
    sets = {
        key: {int(rng.paretovariate(0.6)) for _ in range(rng.randint(1, 12))}
        for key in range(150)
    }
    rows = [(key, item) for key, items in sets.items() for item in items]
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sets, 2)
    ]
    entries = frame(
        spark, "key int, item bigint", [*rows, *rows[:30], (None, 1), (1, None)]
    )
    assert as_multiset(
        find_similar_sets(entries, "key", "item", min_shared, min_similarity)
    ) == as_multiset(
        row for row in expected if row[2] >= min_shared and row[3] >= min_similarity
    )


@pytest.mark.usefixtures("either_limits")
def test_identical_sets_are_deduplicated_for_comparison_without_losing_pairs(
    spark, monkeypatch
):
    item_ranges = [range(10), range(2, 12), range(20, 25), range(2)]
    count_shared = similarity._count_shared
    candidate_counts = []
    sets = {key: set(item_ranges[key % 4]) for key in range(60)} | {60: set(range(9))}
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sets, 2)
    ]

    def spy_count_shared(candidates, entries):
        candidate_counts.append(candidates.count())
        return count_shared(candidates, entries)

    monkeypatch.setattr(similarity, "_count_shared", spy_count_shared)
    entries = frame(
        spark,
        "key int, item int",
        [(key, item) for key, items in sets.items() for item in items],
    )
    actual = find_similar_sets(entries, "key", "item", 3, 0.5)
    assert as_multiset(actual) == as_multiset(
        row for row in expected if row[2] >= 3 and row[3] >= 0.5
    )
    assert candidate_counts == [3]


def test_actors_in_every_title_generate_no_candidate_pairs(spark):
    """Enumerating all pairs of the 40,000 titles that share two actors would take many minutes."""
    casts = [["Star", "Diva", f"a{i}", f"b{i}"] for i in range(40_000)] + [
        ["Star", "Diva", "a0"]
    ]
    assert collaborations.similar_titles(shows_with_casts(spark, casts)).collect() == [
        ("s0", "s40000", 3, 0.75)
    ]


def test_sets_sharing_one_item_are_pruned_before_comparison(spark, monkeypatch):
    count_shared = similarity._count_shared
    candidate_counts = []

    def spy_count_shared(candidates, entries):
        candidate_counts.append(candidates.count())
        return count_shared(candidates, entries)

    monkeypatch.setattr(similarity, "_count_shared", spy_count_shared)
    rows = [
        (key, item)
        for item, pair in enumerate(combinations(range(20), 2))
        for key in pair
    ]
    rows += [(20, item) for item in range(18)]
    assert find_similar_sets(
        frame(spark, "key int, item int", rows), "key", "item", 3, 0.5
    ).collect() == [(0, 20, 18, 18 / 19)]
    assert candidate_counts == [1]


def test_similar_set_entries_are_written_once_and_read_four_times(spark, monkeypatch):
    rows = [(key, 3 * key + offset) for key in range(200) for offset in range(10)]
    original_write = scratch._write
    row_counts = {}
    read_counts = Counter()

    def spy_write(df, folder):
        read_counts.update({file.split("/")[-2] for file in df.inputFiles()})
        written_df = original_write(df, folder)
        if {"key", "item"} <= set(written_df.columns):
            row_counts[folder.split("/")[-1]] = written_df.count()
        return written_df

    monkeypatch.setattr(scratch, "_write", spy_write)
    monkeypatch.setattr(
        "reelmill.operators.joins.hot_key_test",
        lambda *_: pytest.fail("an extra pass for hot keys"),
    )
    rows += [(200, item) for item in range(6)]
    with session_settings(spark, {BROADCAST_BYTES.key: 1000}):
        actual = find_similar_sets(
            frame(spark, "key int, item int", rows), "key", "item", 3, 0.6
        )
        assert actual.collect() == [(0, 200, 6, 0.6)]
    assert [
        read_counts[name]
        for name, row_count in row_counts.items()
        if row_count == len(rows)
    ] == [4]


@pytest.mark.usefixtures("either_limits")
def test_similar_titles_merge_duplicate_ids_and_ignore_missing_ids_and_names(spark):
    names = [f"a{i}" for i in range(30)]
    casts = [(f"s{size}", names[:size]) for size in (2, 3, 6, 7, 8, 9, 16, 30)]
    casts += [
        ("pooled", names[:4]),
        ("pooled", [*names[3:10], "own"]),
        ("pooled", None),
        ("s6", names[:6]),
    ]
    casts += [
        (None, names[:6]),
        ("", ["a0", "", "a1", "a1", "a2"]),
        ("no cast", None),
        ("blank", ["", "", ""]),
    ]
    sets = {
        key: {
            name
            for other_key, cast in casts
            if other_key == key
            for name in cast or []
            if name
        }
        for key, _ in casts
    }
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets.keys() - {None}), 2)
        if len(sets[a] & sets[b]) >= 3
    ]
    shows = frame(
        spark,
        "show_id string, cast_list string",
        [(key, cast and ", ".join(cast)) for key, cast in casts],
    )
    assert as_multiset(collaborations.similar_titles(shows)) == as_multiset(
        row for row in expected if row[3] >= 0.5
    )


def test_hot_items_and_large_sets_are_distributed_across_partitions(spark):
    ids_df = spark.range(4000, numPartitions=8)
    hot_key = lit(1).cast("long")
    with session_settings(spark, NO_COALESCE_SETTINGS | {TILE_ROWS.key: 100}):
        hot_item_df = similarity._with_frequency(
            ids_df.select(col("id").alias("key"), hot_key.alias("item"))
        )
        assert largest_task_share(hot_item_df.filter("frequency = 4000")) < 0.3

        large_set_df = ids_df.select(
            hot_key.alias("key"),
            col("id").alias("item"),
            (hot_key + 1).alias("frequency"),
        )
        prefixes = similarity._build_prefixes(
            large_set_df,
            scratch.measure(large_set_df.select("key").distinct()),
            3,
            Fraction(1, 2),
        )
        assert largest_task_share(prefixes.filter("size = 4000")) < 0.6
