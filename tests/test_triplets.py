import math
import random
from collections import Counter

import numpy as np
import pytest

from reelmill.operators.quantiles import exact_quantile
from reelmill.operators.scaling import minmax_normalize
from reelmill.plans import triplets
from reelmill.queries import triplets as queries
from reelmill.sources.random_tables import random_table
from tests.support import as_multiset, frame, read_rows, session_settings


def assert_uniform(values, max_value):
    expected = len(values) / (max_value + 1)
    counts = Counter(values)
    assert set(counts) == set(range(max_value + 1))
    assert all(
        abs(count - expected) <= 6 * (1 + math.sqrt(expected))
        for count in counts.values()
    )


def assert_uncorrelated(columns):
    correlations = np.corrcoef(columns) - np.eye(len(columns))
    assert np.abs(correlations).max() < 6 / math.sqrt(len(columns[0]))


def test_random_table_is_uniform_and_independent(spark, data_dir):
    ids, value1, value2 = zip(
        *queries.random_table(spark, data_dir).collect(), strict=True
    )
    assert sorted(ids) == list(range(len(read_rows(data_dir, "triplets_a"))))
    assert_uniform(value1, 50)
    assert_uniform(value2, 5)
    assert_uncorrelated([ids, value1, value2])


def test_random_table_depends_on_seed_not_partitioning(spark):
    with session_settings(spark, {"spark.sql.leafNodeDefaultParallelism": 1}):
        single_partition_rows = as_multiset(random_table(spark, 500, seed=1))
    assert (
        as_multiset(random_table(spark, 500, seed=1))
        == single_partition_rows
        != as_multiset(random_table(spark, 500, seed=2))
    )


def test_random_merge_is_consistent_with_generated_inputs(spark, data_dir):
    rows = queries.random_merge_report(spark, data_dir).collect()
    assert sorted(row.id for row in rows) == list(
        range(len(read_rows(data_dir, "triplets_a")))
    )
    assert_uncorrelated(list(zip(*rows, strict=True))[:5])

    ratios = {
        row.id: row.first_value1 / 50 / row.first_value2
        for row in rows
        if row.first_value2
    }
    median = sorted(ratios.values())[math.ceil(len(ratios) / 2) - 1]
    for row in rows:
        passes_filter = ratios.get(row.id, -1) >= median
        value1 = row.second_value1 + passes_filter * row.first_value1 / 50
        value2 = row.second_value2 + passes_filter * row.first_value2
        assert (row.value1, row.value2, row.ratio) == (
            value1,
            value2,
            value1 / value2 if value2 else None,
        )


@pytest.mark.usefixtures("either_limits")
@pytest.mark.parametrize("share_tied", [0, 0.45, 0.9])
def test_exact_quantile_matches_sorted_reference(spark, share_tied):
    rng = random.Random(3)
    values = [
        1.0 if rng.random() < share_tied else rng.gauss(0, 1e6) for _ in range(30_000)
    ]
    df = frame(
        spark, "x double", [(value,) for value in [*values, None, math.nan]]
    ).repartition(5)
    for quantile, rank in [(0, 1), (0.07, 2100), (0.5, 15_000), (1, 30_000)]:
        assert exact_quantile(df, "x", quantile) == sorted(values)[rank - 1]


def test_median_filter_uses_lower_median(spark):
    null_ratio_rows = [(5, 9, 0), (6, None, 1), (7, 9, None)]
    df = frame(
        spark,
        "triplets_a",
        [(1, 1, 1), (2, 2, 1), (3, 3, 1), (4, 4, 1), *null_ratio_rows],
    )
    assert sorted(row.id for row in triplets.median_filter(df).collect()) == [2, 3, 4]


def test_approx_median_filter_keeps_entries_at_or_above_threshold(
    spark, data_dir, awkward_dir
):
    for input_dir in (data_dir, awkward_dir):
        valid_rows = (
            row
            for row in read_rows(input_dir, "triplet_feed")
            if row["value1"] is not None and row["value2"]
        )
        ratios = {row["entry_id"]: row["value1"] / row["value2"] for row in valid_rows}
        filtered_rows = queries.approx_median_filter(spark, input_dir).collect()
        (threshold,) = {row.threshold for row in filtered_rows}
        assert threshold in ratios.values()
        assert (
            sum(ratio < threshold for ratio in ratios.values())
            <= 0.501 * len(ratios) + 1
        )
        assert (
            sum(ratio > threshold for ratio in ratios.values())
            <= 0.501 * len(ratios) + 1
        )
        expected = [
            (entry_id, ratio)
            for entry_id, ratio in ratios.items()
            if ratio >= threshold
        ]
        assert as_multiset(
            (row.entry_id, row.ratio) for row in filtered_rows
        ) == as_multiset(expected)


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([-10, 0, 30, None], [0.0, 0.25, 1.0, None]),
        ([2**62, 2**62 + 1, 2**62 + 4], [0.0, 0.25, 1.0]),
        ([-(2**63), 0, 2**63 - 1], [0.0, 0.5, 1.0]),
        ([7, 7, None], [None, None, None]),
    ],
)
def test_minmax_normalize(spark, values, expected):
    scaled_df = minmax_normalize(
        frame(spark, "x bigint", [(value,) for value in values]), "x"
    )
    assert [row.x for row in scaled_df.collect()] == expected


def test_transform_returns_no_rows_for_constant_column(spark):
    assert (
        triplets.transform(frame(spark, "triplets_a", [(1, 7, 1), (2, 7, 2)])).count()
        == 0
    )


@pytest.mark.usefixtures("either_sql_mode")
def test_merge_is_commutative_and_treats_missing_values_as_zero(spark):
    left_df = frame(spark, "triplets_a", [(1, 10, 2), (2, 5, 0)])
    right_df = frame(spark, "triplets_a", [(1, 2, 2), (3, None, 4)])
    expected = as_multiset([(1, 12, 4, 3.0), (2, 5, 0, None), (3, 0, 4, 0.0)])
    for merge in (triplets.merge, triplets.merge_entries):
        assert (
            as_multiset(merge(left_df, right_df))
            == as_multiset(merge(right_df, left_df))
            == expected
        )
