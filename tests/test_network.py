import random
from collections import Counter

import numpy as np
import pytest

from reelmill.operators.graph import communities as propagation
from reelmill.operators.graph.suggestions import suggest_partners
from reelmill.plans import collaborations, network
from reelmill.runtime import scratch
from reelmill.runtime.settings import HOT_KEY_ROWS
from tests.networks import (
    make_chain_casts,
    shortest_path_lengths,
    compute_edge_weights,
    make_edge_case_casts,
    make_community_casts,
)
from tests.support import (
    NO_COALESCE_SETTINGS,
    as_multiset,
    frame,
    largest_task_share,
    list_scratch_tables,
    session_settings,
    shows_with_casts,
)


@pytest.mark.usefixtures("either_limits")
def test_connected_components_match_brute_force(spark):
    casts = make_community_casts(3) + make_chain_casts(80) + make_edge_case_casts()
    weights = compute_edge_weights(casts)
    reachable = {actor: shortest_path_lengths(weights, actor) for actor in weights}
    expected = [
        (actor, min(component), len(component))
        for actor, component in reachable.items()
    ]
    assert as_multiset(
        network.actor_components(shows_with_casts(spark, casts))
    ) == as_multiset(expected)


def assert_separation_equals_brute_force(spark, casts, hub):
    weights = compute_edge_weights(casts)
    distances = shortest_path_lengths(weights, hub)
    expected = [(actor, hub, distances.get(actor)) for actor in weights]
    assert as_multiset(
        network.actor_separation(shows_with_casts(spark, casts))
    ) == as_multiset(expected)


@pytest.mark.usefixtures("either_limits")
def test_separation_matches_brute_force(spark):
    assert_separation_equals_brute_force(
        spark,
        make_community_casts(3)
        + make_chain_casts(4, "extra00")
        + make_edge_case_casts(),
        "Star",
    )


def test_separation_has_no_depth_limit(spark):
    assert_separation_equals_brute_force(spark, make_chain_casts(3000), "c1")


def test_separation_handles_long_paths_with_branches_cycles_and_dense_subgraphs(spark):
    rng = random.Random(4)
    chain_casts = [
        [f"c{i + offset}" for offset in {0, 1, rng.randint(1, 4)}] for i in range(150)
    ]
    distant_casts = [
        [f"far{actor_id}" for actor_id in rng.sample(range(20), 5)] for _ in range(15)
    ]
    casts = [
        *[["Hub", "c0"]] * 9,
        *[["Hub"]] * 9,
        *chain_casts,
        ["c70", "c130"],
        ["c100", *distant_casts[0]],
        *distant_casts,
    ]
    assert_separation_equals_brute_force(spark, casts + make_edge_case_casts(), "Hub")


def test_separation_from_isolated_hub(spark):
    assert_separation_equals_brute_force(
        spark, [["Solo"], ["Solo"], ["Ann", "Bo"]], "Solo"
    )


@pytest.mark.usefixtures("either_limits")
def test_influence_is_within_one_percent_of_exact_pagerank(spark):
    casts = (
        make_community_casts(3)
        + make_chain_casts(9, "Star")
        + make_edge_case_casts()
        + [["Star", f"fan{i}"] for i in range(200)]
    )
    weights = {
        actor: partners
        for actor, partners in compute_edge_weights(casts).items()
        if partners
    }
    adjacency = np.array(
        [[partners[other] for other in weights] for partners in weights.values()],
        dtype=float,
    )
    exact_scores = np.linalg.solve(
        np.eye(len(adjacency)) - 0.85 * adjacency / adjacency.sum(axis=0),
        np.full(len(adjacency), 0.15),
    )

    rows = network.actor_influence(shows_with_casts(spark, casts)).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (actor, partners.total()) for actor, partners in weights.items()
    )
    assert {row.actor: row.score for row in rows} == pytest.approx(
        dict(zip(weights, exact_scores, strict=True)), rel=0.01
    )


@pytest.mark.usefixtures("either_limits")
def test_community_detection_recovers_planted_communities(spark):
    casts = make_community_casts() + make_edge_case_casts()
    rows = network.actor_communities(shows_with_casts(spark, casts)).collect()
    assert sorted(row.actor for row in rows) == sorted(compute_edge_weights(casts))
    sizes = Counter(row.community for row in rows)
    assert all(
        row.community_size == sizes[row.community] and row.community <= row.actor
        for row in rows
    )

    overlap_counts = Counter(
        (row.actor[:2], row.community) for row in rows if row.actor.startswith("t")
    )
    best_matches = overlap_counts.most_common(8)
    assert (
        len({true_label for (true_label, _), _ in best_matches})
        == len({community for (_, community), _ in best_matches})
        == 8
    )
    assert sum(count for _, count in best_matches) >= 0.95 * overlap_counts.total()


def test_label_propagation_converges_without_hub_skew_or_scratch_table_leaks(
    spark, monkeypatch
):
    original_sweep = propagation._sweep
    table_counts = []

    def instrumented_sweep(incidence, labels):
        labels = original_sweep(incidence, labels)
        table_counts.append(len(list_scratch_tables(spark)))
        if not labels.metrics["changed"]:
            members_df = incidence.by_group.select("member").distinct()
            assert largest_task_share(incidence.with_member_values(members_df)) < 0.18
            converged_labels = as_multiset(labels.frame.select("group", "label"))
            labels = original_sweep(incidence, labels)
            assert (
                as_multiset(labels.frame.select("group", "label")) == converged_labels
            )
            table_counts.append("settled")
        return labels

    monkeypatch.setattr(propagation, "_sweep", instrumented_sweep)
    hub_casts = [["Star", f"fan{i}"] for i in range(900)]
    with session_settings(spark, {**NO_COALESCE_SETTINGS, HOT_KEY_ROWS.key: 500}):
        rows = network.actor_communities(
            shows_with_casts(spark, make_community_casts(30, 12) + hub_casts)
        ).collect()
    assert table_counts[-1] == "settled"
    assert len(set(table_counts[:-1])) == 1
    assert max(row.community_size for row in rows) < 100


def test_iterations_recover_from_loss_of_cached_blocks_and_shuffle_files(
    spark, monkeypatch
):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    original_write = scratch._write

    def write_after_executor_loss(*args):
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in list(spark._jsc.getPersistentRDDs()):
            spark_env.blockManager().removeRdd(rdd_id)
        return original_write(*args)

    monkeypatch.setattr(scratch, "_write", write_after_executor_loss)
    scores = (
        network.actor_influence(shows_with_casts(spark, make_chain_casts(2)))
        .orderBy("actor")
        .collect()
    )
    assert [row.score for row in scores] == pytest.approx(
        [57 / 74, 108 / 74, 57 / 74], rel=0.01
    )


def test_community_profiles_for_two_bridged_triangles(spark):
    casts = [*map(list, ["abc", "ab", "bc", "xyz", "xy", "yz", "cx"]), ["Loner"], None]
    profiles = sorted(
        network.community_profiles(shows_with_casts(spark, casts)).collect()
    )
    triangle_metrics = (pytest.approx(10 / 11), pytest.approx(10 / 22 - 0.25))
    assert profiles == [
        ("Loner", 1, 1, "Loner", None, 0.0),
        ("a", 3, 8, "b", *triangle_metrics),
        ("x", 3, 8, "x", *triangle_metrics),
    ]


@pytest.mark.usefixtures("either_limits")
def test_suggestions_are_top_scoring_non_collaborators(spark):
    casts = make_community_casts(4) + make_edge_case_casts()
    weights = compute_edge_weights(casts)
    labels = {actor: actor[:2] for actor in weights}
    title_counts = Counter(name for cast in casts for name in set(cast or []) - {""})

    expected = []
    for actor, partners in weights.items():
        members = [other for other in weights if labels[other] == labels[actor]]
        internal_weight = sum(weights[src][dst] for src in members for dst in members)
        cohesion = (internal_weight + 1) / (
            sum(weights[member].total() for member in members) + 2
        )
        scores = {
            candidate: cohesion
            * (candidate in members)
            * title_counts[candidate]
            / sum(title_counts[member] for member in members)
            + (1 - cohesion) * title_counts[candidate] / title_counts.total()
            for candidate in weights.keys() - partners.keys() - {actor}
        }
        top_candidates = sorted(
            scores, key=lambda candidate, scores=scores: (-scores[candidate], candidate)
        )[:3]
        expected += [
            (actor, candidate, pytest.approx(scores[candidate]), rank)
            for rank, candidate in enumerate(top_candidates, 1)
        ]

    communities_df = frame(spark, "member string, label string", labels.items())
    suggestions_df = suggest_partners(
        collaborations.build_cast_groups(shows_with_casts(spark, casts)),
        scratch.measure(communities_df),
        3,
    )
    assert sorted(suggestions_df.collect()) == sorted(expected)


def test_suggestions_outperform_popularity_baseline_on_held_out_collaborations(spark):
    train_casts = make_community_casts(12, 14, seed=1)
    held_out_weights = compute_edge_weights(make_community_casts(12, 14, seed=2))
    weights = compute_edge_weights(train_casts)
    suggestions = network.collaboration_suggestions(
        shows_with_casts(spark, train_casts)
    ).collect()
    assert Counter(row.actor for row in suggestions) == dict.fromkeys(weights, 3)

    actors_by_popularity = sorted(weights, key=lambda actor: -weights[actor].total())
    baseline = [
        (actor, candidate)
        for actor in weights
        for candidate in [
            name
            for name in actors_by_popularity
            if name != actor and name not in weights[actor]
        ][:3]
    ]
    hits, baseline_hits = (
        sum(row[1] in held_out_weights.get(row[0], ()) for row in rows)
        for rows in (suggestions, baseline)
    )
    assert hits > 0.35 * len(suggestions)
    assert hits > 2 * baseline_hits
