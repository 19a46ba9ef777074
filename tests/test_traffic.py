"""Tests that graph operators limit shuffle and write volume, and that results are independent of block size."""

from collections import Counter, defaultdict
from contextlib import suppress
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest

from reelmill.operators.graph import communities
from reelmill.operators.graph.blocks import cached_network
from reelmill.operators.parcels import Inbox, make_message
from reelmill.plans import collaborations, network
from reelmill.runtime import scratch
from reelmill.runtime.settings import BLOCK_ROWS
from tests.networks import make_edge_case_casts, make_community_casts
from tests.support import assert_same_rows, session_settings, shows_with_casts


@pytest.fixture
def bytes_per_credit(spark, monkeypatch):
    """Return a function that measures the bytes a plan shuffles and writes per cast credit on a synthetic catalog."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    original_write, file_sizes = scratch._write, {}

    def record_file_sizes(folders, pattern):
        for file in (
            file for folder in folders for file in Path(folder).rglob(pattern)
        ):
            try:
                file_sizes[file] = file.stat().st_size
            except FileNotFoundError:
                continue

    def instrumented_write(df, folder):
        result = original_write(df, folder)
        record_file_sizes([urlparse(folder).path], "*.parquet")
        record_file_sizes(local_dirs, "shuffle_*.data")
        return result

    def measure_plan(plan):
        casts = make_community_casts(1000, 10)
        record_file_sizes(local_dirs, "shuffle_*.data")
        existing_files = set(file_sizes)
        scratch.materialize(plan(shows_with_casts(spark, casts)))
        return sum(
            file_sizes[file] for file in file_sizes.keys() - existing_files
        ) / sum(map(len, casts))

    monkeypatch.setattr(scratch, "_write", instrumented_write)
    return measure_plan


def assert_same_in_small_blocks(spark, plan):
    shows_df = shows_with_casts(spark, make_community_casts(3) + make_edge_case_casts())
    expected = plan(shows_df).toArrow()
    with session_settings(spark, {BLOCK_ROWS.key: 150}):
        assert_same_rows(plan(shows_df).toArrow(), expected)


def test_actor_in_every_cast_is_stored_once_per_block(spark):
    shows_df = shows_with_casts(spark, [["Star", f"fan{i}"] for i in range(1000)])
    with session_settings(spark, {BLOCK_ROWS.key: 200}), cached_network(
        collaborations.build_cast_groups(shows_df)
    ) as blocks:
        num_slots, num_oversized = blocks.member_totals(
            lambda block: (len(block.members), len(block.members) // 200)
        )
        assert (num_slots, num_oversized) == (1000 + blocks.groups.count, 0)


def test_suggestions_stay_within_io_budget(bytes_per_credit):
    assert bytes_per_credit(network.collaboration_suggestions) < 200


def test_suggestions_are_independent_of_block_size(spark):
    assert_same_in_small_blocks(spark, network.collaboration_suggestions)


def test_influence_stays_within_io_budget(bytes_per_credit):
    assert bytes_per_credit(network.actor_influence) < 150


def test_influence_converges_with_small_blocks_at_minimum_tolerance(spark):
    with session_settings(spark, {BLOCK_ROWS.key: 2}):
        scores_df = network.actor_influence(
            shows_with_casts(spark, [["a", "b"], ["b", "c"]]), 0.5, 1e-9
        ).orderBy("actor")
        assert [row.score for row in scores_df.collect()] == pytest.approx(
            [5 / 6, 4 / 3, 5 / 6], rel=1e-9
        )


def test_top_partners_stay_within_io_budget(bytes_per_credit):
    assert bytes_per_credit(collaborations.top_partners) < 120


def test_top_partners_are_independent_of_block_size(spark):
    assert_same_in_small_blocks(spark, collaborations.top_partners)


def test_community_profiles_stay_within_io_budget(bytes_per_credit):
    assert bytes_per_credit(network.community_profiles) < 120


def test_converged_sweep_has_minimal_shuffle_and_caches_are_released(
    spark, monkeypatch
):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    original_sweep = communities._sweep
    shuffle_sizes = []
    initial_rdd_ids = set(spark._jsc.getPersistentRDDs())

    def find_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).rglob("shuffle_*.data")
        }

    def instrumented_sweep(*args):
        existing_files = find_shuffle_files()
        shuffle_bytes = 0
        labels = original_sweep(*args)
        for file in find_shuffle_files() - existing_files:
            with suppress(FileNotFoundError):
                shuffle_bytes += file.stat().st_size
        shuffle_sizes.append(shuffle_bytes)
        return labels

    monkeypatch.setattr(communities, "_sweep", instrumented_sweep)
    network.community_profiles(shows_with_casts(spark, make_community_casts(500, 10)))
    assert shuffle_sizes[-1] < 0.2 * max(shuffle_sizes)
    assert set(spark._jsc.getPersistentRDDs()) <= initial_rdd_ids


def test_incremental_profiles_with_small_blocks_match_fully_recomputed_communities(
    spark, monkeypatch
):
    casts = make_community_casts(8, 10) + make_edge_case_casts()
    shows_df = shows_with_casts(spark, casts)
    actors_by_community = defaultdict(list)
    credit_counts = Counter(actor for cast in casts for actor in set(cast or []))
    monkeypatch.setattr(communities, "_MAX_DRIFT", 0)
    for row in sorted(network.actor_communities(shows_df).collect()):
        actors_by_community[row.community].append(row.actor)

    monkeypatch.setattr(communities, "_MAX_DRIFT", 1)
    with session_settings(spark, {BLOCK_ROWS.key: 150}):
        profiles = network.community_profiles(shows_df).collect()
    assert sorted(row[:4] for row in profiles) == [
        (
            community,
            len(actors),
            sum(map(credit_counts.get, actors)),
            max(actors, key=credit_counts.get),
        )
        for community, actors in actors_by_community.items()
    ]


@pytest.mark.parametrize(
    "values",
    [[], [0], [-1, 1], [-128, 127], [128], [-129], [2**31], [-(2**63), 2**63 - 1]],
)
def test_messages_round_trip_integers_of_any_width(values):
    (decoded,) = Inbox(
        pa.Table.from_pylist(
            [make_message("numbers", 0, 0, np.array(values, np.int64))._asdict()]
        )
    )["numbers"]
    assert (decoded.tolist(), decoded.dtype) == (values, np.int64)


def test_communities_stay_within_io_budget(bytes_per_credit):
    assert bytes_per_credit(network.actor_communities) < 120


def test_separation_stays_within_io_budget(bytes_per_credit):
    assert bytes_per_credit(network.actor_separation) < 55


def test_separation_is_independent_of_block_size(spark):
    assert_same_in_small_blocks(spark, network.actor_separation)
