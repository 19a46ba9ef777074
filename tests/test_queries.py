"""Compare each query that has a SQL equivalent with the result of running that SQL in DuckDB."""

import pytest

from reelmill.queries import all_queries, get_equivalent_sql
from tests.support import assert_same_rows, run_sql, write_tables

QUERIES = all_queries()
STATED_IN_SQL = [name for name, query in QUERIES.items() if get_equivalent_sql(query)]
ORDERED_QUERIES = {
    "actor_pairs",
    "actor_pairs_join",
    "duplicate_titles",
    "genre_frequency",
    "sql_views",
    "top_genre_per_decade",
    "top_years",
    "yearly_trend",
}
ROWS_FROM_EMPTY_TABLES = {
    "approx_actors_per_country": 1,
    "avg_annual_releases": 1,
    "catalog_quality_report": 8,
}


def assert_matches_sql(spark, folder, query_name):
    expected = run_sql(folder, get_equivalent_sql(QUERIES[query_name]))
    assert expected.num_rows > 0
    assert_same_rows(
        QUERIES[query_name](spark, folder).toArrow(),
        expected,
        ordered=query_name in ORDERED_QUERIES,
    )


@pytest.mark.parametrize("name", STATED_IN_SQL)
def test_matches_sql_on_sample_tables(spark, data_dir, name):
    assert_matches_sql(spark, data_dir, name)


@pytest.mark.usefixtures("large_table_limits")
@pytest.mark.parametrize("name", STATED_IN_SQL)
def test_matches_sql_on_edge_case_tables_treated_as_large(spark, awkward_dir, name):
    assert_matches_sql(spark, awkward_dir, name)


@pytest.mark.parametrize("name", QUERIES)
def test_runs_on_empty_tables(spark, tmp_path, name):
    assert len(
        QUERIES[name](spark, write_tables(tmp_path)).collect()
    ) == ROWS_FROM_EMPTY_TABLES.get(name, 0)
