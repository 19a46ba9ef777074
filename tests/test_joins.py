import pytest
from pyspark.sql.functions import assert_true, col, desc, when

from reelmill.operators.joins import lookup_join, tiled_join
from reelmill.operators.ranking import number_rows, top_per_group, top_scores_per_group
from reelmill.runtime.scratch import measure
from reelmill.runtime.settings import TILE_ROWS
from tests.support import (
    NO_COALESCE_SETTINGS,
    as_multiset,
    frame,
    largest_task_share,
    physical_plan,
    session_settings,
)


@pytest.mark.usefixtures("either_limits")
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_builtin_join(spark, how):
    keys = (
        ["hot"] * 20 + ["hot and absent"] * 20 + [None] * 20 + ["a", "b", "b", "absent"]
    )
    df = frame(
        spark, "key string, number int", [(key, i % 3) for i, key in enumerate(keys)]
    )
    lookup_df = frame(
        spark,
        "key string, value int",
        [("hot", 1), ("a", 2), ("b", None), ("unused", 4), (None, 5)],
    )
    assert as_multiset(
        lookup_join(df, measure(lookup_df), ["key"], how)
    ) == as_multiset(df.join(lookup_df, "key", how))


@pytest.mark.usefixtures("large_table_limits")
def test_lookup_join_matches_hot_key_across_numeric_types(spark):
    df = frame(spark, "id int", [(7,)] * 20)
    lookup_df = frame(spark, "id bigint", [(7,), (2**40,)])
    assert lookup_join(df, measure(lookup_df), ["id"]).count() == 20


@pytest.mark.usefixtures("large_table_limits")
def test_lookup_join_mitigates_skew_from_duplicate_rows(spark):
    skewed_df = spark.range(8000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id) AS id"
    )
    with session_settings(spark, NO_COALESCE_SETTINGS):
        assert largest_task_share(skewed_df.join(spark.range(8000), "id")) > 0.5
        assert (
            largest_task_share(
                lookup_join(skewed_df, measure(spark.range(8000)), ["id"])
            )
            < 0.1
        )


@pytest.mark.usefixtures("large_table_limits")
def test_lookup_join_does_not_broadcast_table_above_threshold(spark, capsys):
    assert "Broadcast" not in physical_plan(
        lookup_join(spark.range(100), measure(spark.range(100)), ["id"]), capsys
    )


@pytest.mark.usefixtures("either_limits")
def test_tiled_join_matches_builtin_join(spark):
    left_df = frame(
        spark,
        "key string, x int",
        [(key, x // 2) for key in ("both", "left", None) for x in range(20)],
    )
    right_df = frame(
        spark,
        "key string, y int",
        [("both", y) for y in range(13)] + [("left", 1), ("right", 2), (None, 3)],
    )
    assert as_multiset(tiled_join(left_df, right_df, "key")) == as_multiset(
        left_df.join(right_df, "key")
    )


def test_tiled_join_distributes_hot_key_across_tasks(spark):
    skewed_df = spark.range(400).withColumn("key", col("id") * 0)
    with session_settings(spark, {**NO_COALESCE_SETTINGS, TILE_ROWS.key: 20}):
        assert (
            largest_task_share(
                tiled_join(skewed_df, skewed_df.withColumnRenamed("id", "other"), "key")
            )
            < 0.2
        )


def test_tiled_join_with_precomputed_counts_distributes_hot_key_without_eager_scan(
    spark,
):
    left_df = spark.range(400).withColumn("key", col("id") * 0)
    right_df = left_df.withColumnRenamed("id", "other")
    counts_df = frame(
        spark, "key bigint, nb_left bigint, nb_right bigint", [(0, 400, 400)]
    )
    with session_settings(spark, {**NO_COALESCE_SETTINGS, TILE_ROWS.key: 20}):
        fail_on_scan_df = left_df.filter(assert_true(col("id") < 0).isNull())
        assert tiled_join(fail_on_scan_df, right_df, "key", counts_df).columns == [
            "key",
            "id",
            "other",
        ]
        joined_df = tiled_join(left_df, right_df, "key", counts_df)
        assert joined_df.count() == 400 * 400
        assert largest_task_share(joined_df) < 0.2


def test_top_per_group_uses_dense_rank_for_ties(spark):
    rows = [(1, "a", 5), (1, "b", 5), (1, "c", 4), (1, "d", 3), (1, "e", 2)]
    scores_df = frame(spark, "team int, name string, n int", rows)
    expected = as_multiset(
        [(1, "a", 5, 1), (1, "b", 5, 1), (1, "c", 4, 2), (1, "d", 3, 3)]
    )
    assert (
        as_multiset(top_per_group(scores_df, ["team"], [desc("n")], 3, keep_ties=True))
        == expected
    )
    assert as_multiset(top_scores_per_group(scores_df, ["team"], "n", 3)) == expected


@pytest.mark.usefixtures("either_limits")
def test_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(300).withColumn(
        "team", when(col("id") < 250, "large").otherwise("small")
    )
    with session_settings(spark, NO_COALESCE_SETTINGS):
        numbered = as_multiset(number_rows(df, ["team"], [desc("id")]))
    assert numbered == as_multiset(
        (n, "large", 249 - n, 250) if n < 250 else (n, "small", 299 - n, 50)
        for n in range(300)
    )
