"""End-to-end query tests on small inputs with ties, nulls and duplicates. Expected results are computed by hand."""

import pytest

from reelmill.queries import actors, catalog, movies
from tests.support import as_multiset, write_tables


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, columns="", titles=(), films=()):
        """Run ``query`` on the given rows. ``titles`` tuples follow ``columns``, and ``type`` defaults to "Movie"."""
        rows = [
            {"type": "Movie", **dict(zip(columns.split(), row, strict=True))}
            for row in titles
        ]
        result = query(
            spark, write_tables(tmp_path, titles=rows, movies=films)
        ).collect()
        return as_multiset(
            [round(value, 6) if isinstance(value, float) else value for value in row]
            for row in result
        )

    return run_query


def test_quality_checks_are_independent_and_fail_on_nulls(run):
    titles = [
        ("s1", "Movie", " MAY 3, 2011 ", "90 min", "1999", "Ann, Bo"),
        ("s1", "movie", "February 30, 2011", "min", "1999.0", "Ann, Bo, Ann"),
        ("s1 ", "TV Show", "May 3, 2011", "2 Seasons", "07", ""),
        (None,) * 6,
        (None, "Movie", "May 3, 2011", "90", "1999", ", "),
    ]
    failure_counts = {
        "missing_id": 2,
        "repeated_id": 2,
        "unknown_type": 2,
        "bad_date": 2,
        "bad_duration": 3,
    }
    failure_counts |= {"bad_release_year": 2, "missing_cast": 2, "repeated_actor": 2}
    report = run(
        catalog.catalog_quality_report,
        "show_id type date_added duration release_year cast_list",
        titles,
    )
    assert report == as_multiset(
        (check_name, count, 5) for check_name, count in failure_counts.items()
    )


def test_key_conflicts_treat_nulls_as_equal_but_distinct_from_empty_strings(run):
    titles = [
        ("s1", None),
        ("s1", None),
        ("s1", ""),
        ("S1", None),
        (None, "a"),
        (None, "a"),
    ]
    films = [(2**40, "Kite", None, None)] * 2 + [(7, "Tide", None, None)]
    conflicts = run(catalog.key_conflicts, "show_id title", titles, films)
    assert conflicts == as_multiset(
        [("titles", "s1", 3, 2), ("movies", "1099511627776", 2, 1)]
    )


def test_top_actors_use_dense_rank_for_ties(run):
    casts = {
        "s1": "A, B, C, D, E, A, ",
        "s2": "A, B, C, D",
        "s3": "A, B, C",
        "s4": "A",
        None: "E",
    }
    titles = [
        (show_id, cast, "Peru, Peru, ") for show_id, cast in casts.items()
    ] * 2 + [("s5", "E", None)]
    ranking = run(catalog.top_actors_per_country, "show_id cast_list country", titles)
    assert ranking == as_multiset(
        [
            ("Peru", "A", 4, 1),
            ("Peru", "B", 3, 2),
            ("Peru", "C", 3, 2),
            ("Peru", "D", 2, 3),
        ]
    )


def test_coproduction_overlap_is_jaccard_similarity(run):
    countries = [
        "Peru, Chad",
        "Peru, Chad",
        "Chad, Peru, Chad, ",
        "Chad",
        "peru, Peru",
        None,
    ]
    pairs = run(catalog.country_coproductions, "country", zip(countries))
    assert pairs == as_multiset([("Chad", "Peru", 3, 0.6), ("Peru", "peru", 1, 0.25)])


def test_country_trends_skip_missing_years_and_fit_single_point_exactly(run):
    titles = [
        ("Movie", "Peru", f"May 3, {year}")
        for year in (2010, 2011, 2011, 2011, 2013, 2013)
    ]
    titles += [
        ("TV Show", "Peru, Peru", "May 3, 2012"),
        ("Movie", "Peru", "soon"),
        ("Movie", None, "May 3, 2012"),
    ]
    # The least-squares fit for (0, 1), (1, 3) and (3, 2) is y = 12/7 + 3/14 x.
    trend_points = [(2010, 1, 1.714286), (2011, 3, 1.928571), (2013, 2, 2.357143)]
    expected = [("Movie", "Peru", *point) for point in trend_points] + [
        ("TV Show", "Peru", 2012, 1, 1.0)
    ]
    assert run(
        catalog.country_trends, "type country date_added", titles
    ) == as_multiset(expected)


def test_career_peak_breaks_ties_by_earliest_year(run):
    titles = [
        ("s1", "1990", "Ann, Bo"),
        ("s2", "1992", "Ann"),
        ("s3", "1992", "Ann"),
        ("s4", "2001", "Ann, Ann"),
    ]
    titles += [("s5", "2001", "Ann")] * 3 + [
        (None, "1950", "Ann"),
        ("s6", " 1950", "Bo"),
        ("s7", "1950", None),
    ]
    careers = run(actors.actor_careers, "show_id release_year cast_list", titles)
    assert careers == as_multiset(
        [("Ann", 1990, 2001, 3, 9, 1992), ("Bo", 1990, 1990, 1, None, 1990)]
    )


def test_null_and_padded_release_years_are_grouped_separately(run):
    titles = [
        (year, "May 3, 2011")
        for year in ("1999", "1999", "1999", " 1999", "n/a", None, None)
    ] + [("1950", None)]
    assert run(
        catalog.avg_annual_releases, "release_year date_added", titles
    ) == as_multiset([(1.75,)])


def test_category_profile_uses_lower_median_of_durations_valid_for_type(run):
    titles = [
        ("Movie", f"{minutes} min", "Docs, Docs, ") for minutes in (10, 20, 90, 90)
    ]
    titles += [
        ("Movie", "2 Seasons", "Docs"),
        ("TV Show", "2 Seasons", "Docs"),
        ("Movie", "5 min", None),
    ]
    profile = run(catalog.category_duration_profile, "type duration listed_in", titles)
    assert profile == as_multiset(
        [("Movie", "Docs", 4, 10, 20, 52.5, 90), ("TV Show", "Docs", 1, 2, 2, 2.0, 2)]
    )


def test_long_movies_include_median_and_normalize_before_filtering(run):
    titles = [
        ("s1", "1999", "20 min"),
        ("s2", "1999", "40 min"),
        (None, "1999", "40 min"),
        ("s4", "1999", "100 min"),
    ]
    titles += [("s5", "2000", "7 min"), ("s6", "2000", None), ("s7", None, "9 min")]
    expected_1999 = [
        ("s2", 1999, 40, 40, 0.25),
        (None, 1999, 40, 40, 0.25),
        ("s4", 1999, 100, 40, 1.0),
    ]
    long_movies = run(
        catalog.long_movies_per_year, "show_id release_year duration", titles
    )
    assert long_movies == as_multiset([*expected_1999, ("s5", 2000, 7, 7, None)])


def test_genre_shares_count_movies_without_genres_and_compare_only_consecutive_decades(
    run,
):
    spy_genre = "{'name': 'Spy'}"
    releases = [
        ("1970", f"[{spy_genre}, {spy_genre}, {{'id': 1}}]"),
        ("1979", None),
        ("1980", spy_genre),
        ("2001", spy_genre),
        (None, spy_genre),
    ]
    shares = run(
        movies.genre_share_by_decade,
        films=[(1, "Kite", *release) for release in releases],
    )
    assert shares == as_multiset(
        [
            (1970, "Spy", 1, 0.5, None),
            (1980, "Spy", 1, 1.0, 0.5),
            (2000, "Spy", 1, 1.0, None),
        ]
    )


def test_remakes_ignore_case_whitespace_and_unicode_normalization_form(run):
    films = [
        (1, "Café Noir", "1950"),
        (1, "Café Noir", "1950"),
        (2, " CAFÉ\tnoir ", "1950-02-03"),
    ]
    films += [
        (None, "café noir", "1984"),
        (3, "Once", "1950"),
        (4, " ", "1950"),
        (5, "", "1960"),
        (6, None, "1960"),
    ]
    remakes = run(movies.title_remakes, films=[(*film, None) for film in films])
    assert remakes == as_multiset(
        [("café noir", 1950, 1, 2, None), ("café noir", 1984, 2, 0, 34)]
    )


@pytest.mark.usefixtures("either_limits")
def test_ambiguous_match_uses_smallest_id_and_null_join_keys_never_match(run):
    films = [
        (9, "KITE", "1999-01-02"),
        (9, "Kite", "1999"),
        (4, "kite ", "1999"),
        (None, "Kite", "1999"),
    ]
    films += [(5, "Kite", "2000"), (6, None, "1999"), (7, "", "1999")]
    titles = [("s1", "Kite", "1999")] * 2 + [
        ("s2", "Kite", None),
        ("s3", None, "1999"),
        (None, "", "1999"),
    ]
    matches = run(
        movies.catalog_movie_match,
        "show_id title release_year",
        titles,
        [(*film, None) for film in films],
    )
    unmatched = [("s2", "Kite", 0, None), ("s3", None, 0, None), (None, "", 0, None)]
    assert matches == as_multiset([("s1", "Kite", 2, 4)] * 2 + unmatched)
