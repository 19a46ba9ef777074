"""End-to-end tests of the batch jobs, from input files to stored tables. All data, valid or malformed, is synthetic."""

import os
import random
from datetime import date
from pathlib import Path

import pytest

from reelmill.jobs.loads import run_catalog_load, run_movie_load
from reelmill.jobs.reports import run_catalog_report, run_movie_report
from reelmill.jobs.upserts import StoredCatalog, StoredTotals
from reelmill.queries.streams import CATALOG_UPSERT_SQL, TRIPLET_TOTALS_UPSERT_SQL
from reelmill.sinks import tables
from reelmill.sinks.results import read_result
from reelmill.sources.tables import MOVIE_COLUMNS, TITLE_COLUMNS, read_table
from tests.stops import stopped_at
from tests.support import (
    assert_same_rows,
    as_multiset,
    csv_text,
    frame,
    read_rows,
    run_sql,
)

TITLES = [
    (
        "s1",
        "Movie",
        "Kite",
        "Ann, Bo",
        "Peru",
        "May 3, 2011",
        "2001",
        "90 min",
        "Dramas",
    ),
    (
        "s2",
        "TV Show",
        "Tide",
        "Ann, Bo, Cy",
        "Chad, Peru",
        "June 1, 2013",
        "2012",
        "2 Seasons",
        "Quiz, Docs",
    ),
    ("s3", "Special", "Gala", "Di", "Fiji", "soon", "n/a", "45 min", "Docs"),
]
DRAMA = "{'id': 7, 'name': 'Drama'}"
SPY = "{'name': 'Spy'}"
MOVIES = [
    ("1", "Kite", "1999-01-02", f"[{DRAMA}, {SPY}, {SPY}]"),
    ("2", "Kite", "2004", f"[{DRAMA}]"),
]


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    return landing_dir


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


def nb_versions(output_dir):
    return {
        result_dir.name: len(list(result_dir.glob("*/_SUCCESS")))
        for result_dir in output_dir.iterdir()
    }


def test_catalog_report_resumes_and_writes_each_result_once(spark, landing, output):
    (landing / "all.csv").write_text(csv_text([TITLE_COLUMNS, *TITLES]))
    with stopped_at("actor_stats"):
        run_catalog_report(spark, str(landing), str(output))
    results = run_catalog_report(spark, str(landing), str(output))

    assert len(results) == 6
    assert nb_versions(output) == dict.fromkeys(results, 1)
    assert as_multiset(results["actor_stats"]) == as_multiset(
        [("Ann", 2, 1, 1, 3), ("Bo", 2, 1, 1, 3), ("Cy", 1, 0, 1, 2)]
    )
    assert results["cluster_contents"].count() == 3
    assert set(results["clean_catalog"].columns) == {
        *TITLE_COLUMNS,
        "duration_min",
        "duration_season",
    }


def test_catalog_report_resolves_columns_by_header(spark, landing, output):
    header = [
        "director",
        *["cast" if name == "cast_list" else name for name in TITLE_COLUMNS],
    ]
    (landing / "export.csv").write_text(
        csv_text([header, *[("Someone", *title) for title in TITLES[:2]]], "\r\n")
    )
    results = run_catalog_report(spark, str(landing), str(output), by_header=True)
    assert ("Ann", "Bo", 2) in results["actor_pairs_join"].collect()
    assert as_multiset(
        results["cluster_contents"].select("release_year")
    ) == as_multiset([(2001.0,), (2012.0,)])


def test_movie_report_refreshes_only_when_input_changes(spark, landing, output):
    (landing / "first.csv").write_text(csv_text([MOVIE_COLUMNS, MOVIES[0]]))
    for _run in range(2):
        results = run_movie_report(spark, str(landing), str(output))
    assert nb_versions(output) == dict.fromkeys(results, 1)

    (landing / "second.csv").write_text(csv_text([MOVIE_COLUMNS, MOVIES[1]]))
    run_movie_report(spark, str(landing), str(output))
    assert read_result(spark, str(output), "duplicate_titles").collect() == [
        ("Kite", 2, ["1", "2"])
    ]
    years_df = spark.sql("SELECT year FROM movies JOIN movies_with_year USING (id)")
    assert as_multiset(years_df) == as_multiset([("1999",), ("2004",)])

    paged_results = run_movie_report(spark, str(landing), str(output), paged_ids=True)
    assert paged_results["duplicate_titles"].collect() == [
        ("Kite", 2, 0, ["1", "2"], [1, 1])
    ]


def test_catalog_load_keeps_latest_valid_record_and_quarantines_invalid_records(
    spark, landing, output
):
    def make_record(title):
        return ("s1", "Movie", title, *TITLES[0][3:])

    newer_records = [
        make_record("Second"),
        make_record("Last"),
        make_record("Short")[:4],
        ("", *TITLES[1][1:]),
    ]
    for name, mtime, records in [
        ("a.csv", 2000, newer_records),
        ("z.csv", 1000, [make_record("First")]),
    ]:
        (landing / name).write_text(csv_text([TITLE_COLUMNS, *records]))
        os.utime(landing / name, (mtime, mtime))
    with stopped_at("catalog"):
        run_catalog_load(spark, str(landing), str(output))
    results = run_catalog_load(spark, str(landing), str(output))

    assert results["catalog"].select(
        "title", "date_added", "duration_min"
    ).collect() == [("Last", date(2011, 5, 3), 90)]
    quarantined = [
        (row.file.rsplit("/")[-1], row.reason, row.title)
        for row in results["quarantine"].collect()
    ]
    assert sorted(quarantined) == [
        ("a.csv", "missing_id", "Tide"),
        ("a.csv", "wrong_field_count", "Short"),
    ]


def test_movie_load_writes_normalized_tables_and_quarantine(spark, landing, output):
    valid_records = [
        *MOVIES,
        MOVIES[0],
        ("003", "Bare", "", ""),
        ("4", "Lone", "", "{'id': 5, 'name': 'Drama'}"),
    ]
    invalid_records = [
        ("5", "Short"),
        ("6.0", "Float", "", "[]"),
        ("7", "Cut", "", "[{'id': 1, 'name': 'Drama'}"),
    ]
    invalid_records.append(("8", "Junk", "", f"[{DRAMA}], 'x': 1"))
    (landing / "all.csv").write_text(
        csv_text([MOVIE_COLUMNS, *valid_records, *invalid_records])
    )
    with stopped_at("movie_genres"):
        run_movie_load(spark, str(landing), str(output))
    results = run_movie_load(spark, str(landing), str(output))

    assert nb_versions(output) == dict.fromkeys(results, 1)
    assert sorted(row.movie_id for row in results["movies"].collect()) == [1, 2, 3, 4]
    assert as_multiset(results["genres"]) == as_multiset([("Drama", 5), ("Spy", None)])
    assert as_multiset(results["movie_genres"]) == as_multiset(
        [(1, "Drama", 5), (1, "Spy", None), (2, "Drama", 5), (4, "Drama", 5)]
    )
    expected_reasons = [
        ("5", "wrong_field_count"),
        ("6.0", "bad_id"),
        ("7", "bad_genres"),
        ("8", "bad_genres"),
    ]
    assert as_multiset(results["quarantine"].select("id", "reason")) == as_multiset(
        expected_reasons
    )


def test_load_by_header_accepts_extra_and_reordered_columns(spark, landing, output):
    (landing / "wide.csv").write_text(
        csv_text([("budget", *MOVIE_COLUMNS), ("9", *MOVIES[0])])
    )
    (landing / "turned.csv").write_text(
        csv_text([MOVIE_COLUMNS[::-1], MOVIES[1][::-1]])
    )
    results = run_movie_load(spark, str(landing), str(output), by_header=True)
    assert as_multiset(results["movies"]) == as_multiset(
        [(1, "Kite", "1999-01-02"), (2, "Kite", "2004")]
    )
    assert results["quarantine"].collect() == []


def shuffled_batches(spark, folder, table_name):
    rows = read_rows(folder, table_name)
    random.Random(2).shuffle(rows)
    return [
        frame(spark, table_name, batch_rows)
        for batch_rows in (rows[:10], rows[10:90], [], rows[70:])
    ]


def test_catalog_upsert_handles_out_of_order_changes_replays_and_interruptions(
    spark, awkward_dir, output
):
    catalog = StoredCatalog(spark, str(output))
    catalog.start_from(read_table(spark, awkward_dir, "titles"))
    batches = shuffled_batches(spark, awkward_dir, "title_feed")
    with stopped_at("catalog"):
        catalog.apply(batches[1])
    for batch_df in batches:
        catalog.apply(batch_df)
    catalog.table.compact()
    catalog.start_from(read_table(spark, awkward_dir, "titles"))
    catalog.apply(batches[1])

    assert_same_rows(catalog.read().toArrow(), run_sql(awkward_dir, CATALOG_UPSERT_SQL))
    null_id_rows = run_sql(
        awkward_dir, "SELECT DISTINCT * FROM title_feed WHERE show_id IS NULL"
    )
    assert_same_rows(catalog.quarantine.read().toArrow(), null_id_rows)


@pytest.mark.parametrize(
    ("table", "after_writing"), [("ledger", False), ("totals", False), ("totals", True)]
)
def test_entries_are_counted_exactly_once_after_interrupted_batch(
    spark, awkward_dir, output, table, after_writing
):
    totals = StoredTotals(spark, str(output))
    totals.start_from(read_table(spark, awkward_dir, "triplets_a"))
    batches = shuffled_batches(spark, awkward_dir, "triplet_feed")
    with stopped_at(table, after_writing=after_writing):
        totals.apply(batches[1])
    for batch_df in reversed(batches):
        totals.apply(batch_df)

    assert_same_rows(
        totals.read().toArrow(), run_sql(awkward_dir, TRIPLET_TOTALS_UPSERT_SQL)
    )
    null_id_rows = run_sql(
        awkward_dir, "SELECT DISTINCT * FROM triplet_feed WHERE id IS NULL"
    )
    assert_same_rows(totals.quarantine.read().toArrow(), null_id_rows)


def test_ledger_directory_count_stays_bounded_across_batches(
    spark, output, monkeypatch
):
    monkeypatch.setattr(tables, "_MAX_PARTIAL_WRITES", 2)
    totals = StoredTotals(spark, str(output))
    for batch_id in range(6):
        totals.apply(
            frame(
                spark,
                "triplet_feed",
                [(entry_id, None, 1, 10, 1) for entry_id in (0, batch_id)],
            )
        )
        assert (
            len({Path(file).parent for file in totals.ledger.read().inputFiles()}) <= 3
        )
    assert totals.read().collect() == [(1, 60, 6, 10.0)]
