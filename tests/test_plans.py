"""Test physical plan properties that cannot be verified from query results on small tables."""

import re

import pytest

from reelmill.queries import all_queries
from reelmill.sources import tables
from tests.support import physical_plan

QUERIES = all_queries()

# Query name -> (expected scanned columns, maximum number of shuffles).
PLAN_BUDGETS = {
    "clean_catalog": ({"type", "date_added", "duration", "listed_in"}, 0),
    "top_countries": ({"type", "country"}, 2),
    "actor_stats": ({"show_id", "type", "cast_list", "listed_in"}, 2),
    "yearly_trend": ({"type", "date_added"}, 2),
    "monthly_catalog_growth": ({"type", "date_added"}, 2),
    "category_duration_profile": ({"type", "duration", "listed_in"}, 2),
    "approx_actors_per_country": ({"type", "cast_list", "country"}, 1),
    "standardize_features": ({"show_id", "cast_list", "release_year", "duration"}, 0),
    "top_years": ({"release_date"}, 1),
    "top_genre_per_decade": ({"release_date", "genres"}, 4),
    "title_remakes": ({"id", "original_title", "release_date"}, 3),
    "transformation": ({"id", "value1", "value2"}, 0),
}


@pytest.mark.parametrize("name", PLAN_BUDGETS)
def test_plan_has_single_pruned_scan_and_no_joins_or_python_udfs(
    spark, data_dir, capsys, monkeypatch, name
):
    # Disable repartitioning: we want the plan for a large table, whose scan is never repartitioned.
    monkeypatch.setattr(tables, "use_all_cores", lambda df: df)
    plan = physical_plan(QUERIES[name](spark, data_dir), capsys)
    expected_columns, max_shuffles = PLAN_BUDGETS[name]
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert set(re.findall(r"(\w+):", read_schema)) == expected_columns
    assert plan.count("Exchange") <= max_shuffles
    assert not re.search("Join|Cartesian|Python|Pandas|Arrow", plan)


def test_type_filter_is_pushed_down_and_rank_limit_applies_before_shuffle(
    spark, data_dir, capsys
):
    plan = physical_plan(QUERIES["top_countries"](spark, data_dir), capsys)
    assert "PushedFilters: [In(type" in plan
    assert re.search("WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize(
    "name", ["parse_genres", "genre_frequency", "top_genre_per_decade", "sql_views"]
)
def test_genre_text_is_parsed_once(spark, data_dir, capsys, name):
    assert physical_plan(QUERIES[name](spark, data_dir), capsys).count("from_json") == 1


def test_scan_is_repartitioned_only_when_it_has_too_few_partitions(spark):
    num_cores = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(1000, numPartitions=num_cores)
    assert tables.use_all_cores(partitioned_df) is partitioned_df
    assert (
        tables.use_all_cores(spark.range(1000, numPartitions=1)).rdd.getNumPartitions()
        == num_cores
    )
