"""Catalog tests with hand-computed expected results, independent of the reference SQL."""

from collections import Counter
from datetime import date

import pytest

from reelmill.plans import actors, genres, growth, movie_views, movies
from reelmill.plans.cleaning import clean_catalog
from reelmill.queries.movies import DUPLICATE_TITLES_SQL
from reelmill.sources.tables import read_table
from tests.support import as_multiset, frame, run_sql


def make_catalog(spark, *rows):
    return clean_catalog(
        frame(spark, "titles", [{"type": "Movie", **row} for row in rows])
    )


def make_rows_added_in(*years):
    return [{"date_added": f"May 3, {year}", "listed_in": "Docs"} for year in years]


def test_duplicate_name_increases_credit_count_but_not_title_count(spark):
    shows = make_catalog(
        spark,
        {"show_id": "s1", "cast_list": "Ann, Ann"},
        {"cast_list": "Bo", "listed_in": ""},
    )
    assert as_multiset(actors.actor_stats(shows)) == as_multiset(
        [("Ann", 1, 2, 0, None), ("Bo", 0, 1, 0, 1)]
    )


def test_genre_diversity_is_exact_at_high_cardinality(spark):
    rows = [
        {"cast_list": "Ann", "listed_in": f"g{i}, g{(i + 1) % 150}"} for i in range(150)
    ]
    assert actors.actor_stats(make_catalog(spark, *rows)).first().genre_diversity == 150


@pytest.mark.parametrize(
    ("years", "expected"),
    [
        ([2018, 2019, 2019, *[2021] * 4], [(2018, 1, 1), (2019, 2, 2), (2021, 4, 4)]),
        ([2020] * 3, [(2020, 3, 3)]),
    ],
)
def test_trend_skips_empty_years_and_is_flat_for_single_year(spark, years, expected):
    trend = growth.yearly_trend(make_catalog(spark, *make_rows_added_in(*years)))
    assert trend.collect() == [pytest.approx(row) for row in expected]


def test_backtest_holds_out_latest_year(spark):
    (row,) = growth.additions_forecast(
        make_catalog(spark, *make_rows_added_in(2018, 2019, 2019, *[2020] * 9))
    ).collect()
    assert row == ("Docs", 2020, 9, pytest.approx(3), pytest.approx(12))


def test_empty_months_carry_forward_running_total(spark):
    shows = make_catalog(
        spark, {"date_added": "December 31, 2019"}, {"date_added": "February 1, 2020"}
    )
    expected = [
        (date(2019, 12, 1), 1, 1),
        (date(2020, 1, 1), 0, 1),
        (date(2020, 2, 1), 1, 2),
    ]
    assert as_multiset(growth.monthly_growth(shows).drop("type")) == as_multiset(
        expected
    )


def test_duplicates_count_linearly_by_row_and_quadratically_by_id(spark):
    """A row-level join of the 100,000 duplicates would produce ten billion rows."""
    duplicates_df = spark.range(100_000).selectExpr(
        "1 AS id",
        "'Kite' AS original_title",
        "'1999' AS release_date",
        "\"[{'name': 'Spy'}]\" AS genres",
    )
    assert genres.top_genre_per_decade(duplicates_df).collect() == [
        (1990, "Spy", 10**5)
    ]
    movie_views.register_movie_views(duplicates_df)
    assert movie_views.top_genre_per_decade_by_id(spark).collect() == [
        (1990, "Spy", 10**10)
    ]


def test_null_genre_ranks_last_in_ties(spark):
    rows = [
        (1, "Kite", "1999", "[{'id': 1}, {'name': 'Spy'}]"),
        (2, "Tide", "2001", "[{'id': 1}]"),
    ]
    movies_df = frame(spark, "movies", rows)
    movie_views.register_movie_views(movies_df)
    for top_genres in (
        genres.top_genre_per_decade(movies_df),
        movie_views.top_genre_per_decade_by_id(spark),
    ):
        assert top_genres.collect() == [(1990, "Spy", 1), (2000, None, 1)]


def test_pages_contain_exactly_the_ids_of_each_duplicate_title(spark, awkward_dir):
    pages = movies.duplicate_title_pages(
        read_table(spark, awkward_dir, "movies"), page_size=2
    ).collect()
    actual = [
        ((*row[:2], movie_id), count)
        for row in pages
        for movie_id, count in zip(row.ids, row.copies, strict=True)
    ]
    reference_rows = run_sql(awkward_dir, DUPLICATE_TITLES_SQL).to_pylist()
    expected = Counter(
        (row["original_title"], row["nb_versions"], movie_id)
        for row in reference_rows
        for movie_id in row["ids_list"]
    )
    assert as_multiset(actual) == as_multiset(expected.items())
    assert max(len(row.ids) for row in pages) < max(
        len(set(row["ids_list"])) for row in reference_rows
    )
