"""Tests for streaming jobs that are interrupted mid-batch, restarted, and given new input."""

import os
from functools import partial

import pyarrow.parquet as pq
import pytest

from reelmill.queries import streams
from reelmill.sinks.results import read_result
from reelmill.sources.arrivals import create_file_stream_reader
from reelmill.sources.csv_files import stream_records
from reelmill.sources.tables import (
    MOVIE_COLUMNS,
    SCHEMAS,
    TITLE_COLUMNS,
    read_table,
    replay_table,
    stream_table,
    table_path,
)
from reelmill.streaming.catalog import (
    ingest_catalog_files,
    track_actor_stats,
    track_top_countries,
)
from reelmill.streaming.changes import (
    score_changes,
    track_daily_changes,
    track_live_categories,
)
from reelmill.streaming.movies import flag_duplicate_titles, track_decade_winners
from reelmill.streaming.totals import track_totals
from tests.stops import stopped_at
from tests.support import (
    assert_same_rows,
    read_rows,
    run_sql,
    session_settings,
    write_tables,
)


class LandingFolder:
    """A streaming source directory that receives a table in three parts."""

    def __init__(self, spark, data_dir, name, folder):
        self.spark = spark
        self.name = name
        self.folder = folder
        self.table = pq.read_table(table_path(data_dir, name))
        self.part_size = len(self.table) // 3 + 1
        folder.mkdir()

    def receive(self, *parts):
        for part in parts:
            rows = self.table.slice(part * self.part_size, self.part_size)
            if "csv_text" not in rows.column_names:
                pq.write_table(rows, self.folder / f"part{part}.parquet")
                continue
            for row in rows.to_pylist():
                delivery_dir = (
                    self.folder / f"delivery=2024-01-31T09_15_00@{row['file_id']}"
                )
                delivery_dir.mkdir()
                (delivery_dir / "records.csv").write_bytes(row["csv_text"].encode())

    def stream(self):
        columns = {"title_files": TITLE_COLUMNS, "movie_files": MOVIE_COLUMNS}.get(
            self.name
        )
        if columns:
            return stream_records(self.spark, str(self.folder), columns, self.part_size)
        return stream_table(self.spark, str(self.folder), self.name, files_per_batch=1)


def run_with_restart(landing, build_job, output_dir, interruption):
    landing.receive(2, 0)
    with interruption:
        build_job(landing.stream(), output_dir).catch_up()
    landing.receive(1)
    return build_job(landing.stream(), output_dir).catch_up()


@pytest.mark.parametrize(
    ("build_job", "source", "stored_table", "after_writing", "statement"),
    [
        (
            track_top_countries,
            "titles",
            "top_countries",
            True,
            streams.STREAM_TOP_COUNTRIES_SQL,
        ),
        (
            track_actor_stats,
            "titles",
            "actor_stats",
            True,
            streams.STREAM_ACTOR_STATS_SQL,
        ),
        (
            track_daily_changes,
            "title_feed",
            "daily_changes",
            False,
            streams.STREAM_DAILY_CHANGES_SQL,
        ),
        (
            track_live_categories,
            "title_feed",
            "titles",
            False,
            streams.STREAM_LIVE_CATEGORIES_SQL,
        ),
        (
            track_live_categories,
            "title_feed",
            "titles",
            True,
            streams.STREAM_LIVE_CATEGORIES_SQL,
        ),
        (
            flag_duplicate_titles,
            "movies",
            "duplicate_titles",
            False,
            streams.STREAM_DUPLICATE_TITLES_SQL,
        ),
        (
            track_decade_winners,
            "movie_files",
            "decade_winners",
            False,
            streams.STREAM_GENRE_DECADES_SQL,
        ),
        (track_totals, "triplet_feed", "totals", True, streams.STREAM_MERGE_SUM_SQL),
    ],
    ids=lambda value: "sql" if isinstance(value, str) and "SELECT" in value else None,
)
def test_restarted_job_processes_records_exactly_once(
    spark,
    awkward_dir,
    tmp_path,
    build_job,
    source,
    stored_table,
    after_writing,
    statement,
):
    landing = LandingFolder(spark, awkward_dir, source, tmp_path / "inbox")
    interruption = stopped_at(stored_table, 2, after_writing=after_writing)
    with session_settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        result = run_with_restart(
            landing, build_job, str(tmp_path / "output"), interruption
        ).toArrow()
    assert_same_rows(result, run_sql(awkward_dir, statement))


def test_every_ingested_record_is_stored_or_quarantined_once(
    spark, awkward_dir, tmp_path
):
    landing = LandingFolder(spark, awkward_dir, "title_files", tmp_path / "inbox")
    output_dir = str(tmp_path / "output")
    audit_df = run_with_restart(
        landing, ingest_catalog_files, output_dir, stopped_at("quarantine", 2)
    ).drop("file")
    assert_same_rows(
        audit_df.toArrow(), run_sql(awkward_dir, streams.STREAM_CATALOG_FILES_SQL)
    )
    num_records, num_loaded = audit_df.groupBy().sum("nb_records", "nb_loaded").first()
    assert read_result(spark, output_dir, "titles").count() == num_loaded
    assert (
        read_result(spark, output_dir, "quarantine").count() == num_records - num_loaded
    )


def test_scoring_reuses_saved_model_after_restart(spark, awkward_dir, tmp_path):
    landing = LandingFolder(spark, awkward_dir, "title_feed", tmp_path / "inbox")
    output_dir = tmp_path / "output"
    build_job = partial(score_changes, read_table(spark, awkward_dir, "titles"))
    scores = run_with_restart(
        landing, build_job, str(output_dir), stopped_at("scores", 2, after_writing=True)
    ).collect()
    change_ids = {
        row["change_id"]
        for row in read_rows(awkward_dir, "title_feed")
        if not row["removed"]
    }
    assert sorted(row.change_id for row in scores) == sorted(change_ids)
    assert len(list((output_dir / "model").iterdir())) == 1


def test_actor_stats_exclude_common_genres_from_deduplication_state(spark, tmp_path):
    titles = [
        {
            "show_id": f"s{i}",
            "type": "Movie",
            "cast_list": f"a{i}, b{i}",
            "listed_in": "x, y, z",
        }
        for i in range(30)
    ]
    data_dir = write_tables(tmp_path, titles=titles)
    job = track_actor_stats(
        replay_table(spark, data_dir, "titles"), str(tmp_path / "output")
    )
    query = job.start(availableNow=True)
    query.awaitTermination()
    state_operators = [
        op for progress in query.recentProgress for op in progress.stateOperators
    ]
    assert sum(
        op.numRowsUpdated for op in state_operators if op.operatorName == "dedupe"
    ) == 2 * len(titles)
    assert_same_rows(
        job.read().toArrow(), run_sql(data_dir, streams.STREAM_ACTOR_STATS_SQL)
    )


def test_actor_stats_count_rare_late_and_edge_case_genres_once_after_restart(
    spark, tmp_path
):
    def make_title(show_id, cast_list, listed_in, title_type="Movie"):
        return {
            "show_id": show_id,
            "type": title_type,
            "cast_list": cast_list,
            "listed_in": listed_in,
        }

    def make_batch(first_genre):
        return [
            make_title(
                f"s{first_genre}",
                "a, b",
                ", ".join(f"g{first_genre + offset}" for offset in range(100)),
            ),
            make_title("again", "a, a, , c", f"g{first_genre}, , g0, g0", "TV Show"),
            make_title(None, "a, d", "g50"),
            make_title("no genres", "e", None),
            make_title("no cast", None, "g1"),
            make_title("", "", ""),
            make_title("no type", "a, f", "other", None),
        ]

    data_dir = write_tables(
        tmp_path, titles=make_batch(0) + make_batch(80) + make_batch(40)
    )
    landing = LandingFolder(spark, data_dir, "titles", tmp_path / "inbox")
    stats_df = run_with_restart(
        landing,
        track_actor_stats,
        str(tmp_path / "output"),
        stopped_at("actor_stats", 2),
    )
    assert_same_rows(
        stats_df.toArrow(), run_sql(data_dir, streams.STREAM_ACTOR_STATS_SQL)
    )
    assert len(list((tmp_path / "output" / "common_genres").iterdir())) == 1


@pytest.mark.parametrize("first_start", ["on an empty inbox", "without saving genres"])
def test_actor_stats_started_without_common_genres_restart_correctly(
    spark, awkward_dir, tmp_path, first_start
):
    landing = LandingFolder(spark, awkward_dir, "titles", tmp_path / "inbox")
    output_dir = str(tmp_path / "output")
    with pytest.MonkeyPatch.context() as patch:
        if first_start == "without saving genres":
            patch.setattr("reelmill.streaming.catalog._common_genres", lambda *_: [])
        job = track_actor_stats(landing.stream(), output_dir)
    landing.receive(0)
    job.catch_up()
    landing.receive(1, 2)
    stats_df = track_actor_stats(landing.stream(), output_dir).catch_up()
    assert_same_rows(
        stats_df.toArrow(), run_sql(awkward_dir, streams.STREAM_ACTOR_STATS_SQL)
    )


def test_common_genre_selection_does_not_archive_source_files(
    spark, awkward_dir, tmp_path
):
    landing = LandingFolder(spark, awkward_dir, "titles", tmp_path / "inbox")
    landing.receive(0, 1, 2)
    reader = create_file_stream_reader(spark, 1).options(
        cleanSource="archive", sourceArchiveDir=str(tmp_path / "archive")
    )
    with session_settings(
        spark, {"spark.sql.streaming.fileSource.cleaner.numThreads": 0}
    ):
        track_actor_stats(
            reader.schema(SCHEMAS["titles"]).parquet(str(landing.folder)),
            str(tmp_path / "output"),
        )
    assert len(list(landing.folder.iterdir())) == 3
    assert not spark.streams.active


def test_processes_late_file_with_old_modification_time(spark, awkward_dir, tmp_path):
    landing = LandingFolder(spark, awkward_dir, "titles", tmp_path / "inbox")
    output_dir = str(tmp_path / "output")
    landing.receive(0, 1)
    track_top_countries(landing.stream(), output_dir).catch_up()
    landing.receive(2)
    os.utime(landing.folder / "part2.parquet", (1000, 1000))
    ranking_df = track_top_countries(landing.stream(), output_dir).catch_up()
    assert_same_rows(
        ranking_df.toArrow(), run_sql(awkward_dir, streams.STREAM_TOP_COUNTRIES_SQL)
    )


def test_replay_runs_multiple_batches_and_preserves_session_config(
    spark, awkward_dir, tmp_path
):
    original_conf = spark.conf.getAll
    query = track_totals(
        replay_table(spark, awkward_dir, "triplet_feed"), str(tmp_path)
    ).start(availableNow=True)
    query.awaitTermination()
    assert sum(progress.numInputRows > 0 for progress in query.recentProgress) == 3
    assert spark.conf.getAll == original_conf
