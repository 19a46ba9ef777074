"""Streaming and upsert jobs, backfilled by replaying a full table in micro-batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelmill.queries import actors, catalog, movies
from reelmill.queries.inputs import restore_deliveries
from reelmill.queries.shared_sql import MOVIE_RECORDS, TITLE_RECORDS, distinct_names_sql
from reelmill.runtime.scratch import scratch_folder
from reelmill.sources.csv_files import CsvStream, stream_records
from reelmill.sources.tables import (
    MOVIE_COLUMNS,
    TITLE_COLUMNS,
    read_table,
    replay_batch_size,
    replay_table,
)
from reelmill.streaming.catalog import (
    ingest_catalog_files,
    track_actor_stats,
    track_top_countries,
)
from reelmill.streaming.changes import (
    follow_catalog_changes,
    score_changes,
    track_daily_changes,
    track_live_categories,
)
from reelmill.streaming.movies import flag_duplicate_titles, track_decade_winners
from reelmill.streaming.totals import follow_entries, track_totals


def stream_top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the top countries per type from the catalog stream."""
    return track_top_countries(
        replay_table(spark, data_dir, "titles"), _new_output_dir(spark)
    ).catch_up()


STREAM_TOP_COUNTRIES_SQL = catalog.TOP_COUNTRIES_SQL


def stream_actor_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute title, credit and genre counts per actor from the catalog stream."""
    return track_actor_stats(
        replay_table(spark, data_dir, "titles"), _new_output_dir(spark)
    ).catch_up()


STREAM_ACTOR_STATS_SQL = actors.ACTOR_STATS_SQL


def stream_catalog_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest catalog files as they arrive and count the loaded and quarantined records per file."""
    csv_stream = _replay_deliveries(spark, data_dir, "title_files", TITLE_COLUMNS)
    return (
        ingest_catalog_files(csv_stream, _new_output_dir(spark)).catch_up().drop("file")
    )


STREAM_CATALOG_FILES_SQL = f"""
SELECT file_id, count(*) AS nb_records, count(show_id) FILTER (well_formed) AS nb_loaded,
       count(*) FILTER (NOT well_formed) AS nb_malformed,
       count(*) FILTER (well_formed AND show_id IS NULL) AS nb_missing_id
FROM ({TITLE_RECORDS}) GROUP BY file_id
"""


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all inserts, updates and deletes in micro-batches and return the stored catalog."""
    titles = read_table(spark, data_dir, "titles")
    changes = replay_table(spark, data_dir, "title_feed")
    return follow_catalog_changes(titles, changes, _new_output_dir(spark)).catch_up()


_LATEST_CHANGES = """
latest AS (
    SELECT * FROM title_feed WHERE show_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY show_id ORDER BY changed_at DESC, change_id DESC) = 1
)"""

CATALOG_UPSERT_SQL = f"""
WITH {_LATEST_CHANGES}
SELECT {", ".join(TITLE_COLUMNS)}, change_id FROM latest WHERE removed IS NOT TRUE
UNION ALL SELECT *, NULL FROM titles ANTI JOIN latest USING (show_id)
"""


def stream_live_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active titles per category, retracting earlier counts when a title is updated or deleted."""
    return track_live_categories(
        replay_table(spark, data_dir, "title_feed"), _new_output_dir(spark)
    ).catch_up()


STREAM_LIVE_CATEGORIES_SQL = f"""
WITH {_LATEST_CHANGES}
SELECT type, category, count(*) AS nb_titles
FROM latest, unnest({distinct_names_sql("listed_in")}) c(category)
WHERE removed IS NOT TRUE AND type IN ('Movie', 'TV Show')
GROUP BY type, category
"""


def stream_daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate catalog changes by event date from a stream with late and duplicate events."""
    return track_daily_changes(
        replay_table(spark, data_dir, "title_feed"), _new_output_dir(spark)
    ).catch_up()


STREAM_DAILY_CHANGES_SQL = """
SELECT changed_at::DATE AS day, count(*) AS nb_changes, count(*) FILTER (removed) AS nb_removals,
       count(*) FILTER (received_at > changed_at + INTERVAL 24 HOURS) AS nb_late, count(DISTINCT show_id) AS nb_titles
FROM (SELECT DISTINCT * FROM title_feed) GROUP BY day
"""


def stream_cluster_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each streamed insert or update to one of the catalog's four saved clusters."""
    titles = read_table(spark, data_dir, "titles")
    changes = replay_table(spark, data_dir, "title_feed")
    return score_changes(titles, changes, _new_output_dir(spark)).catch_up()


def stream_genre_decades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the top genre per decade as movie files arrive."""
    csv_stream = _replay_deliveries(spark, data_dir, "movie_files", MOVIE_COLUMNS)
    return track_decade_winners(csv_stream, _new_output_dir(spark)).catch_up()


STREAM_GENRE_DECADES_SQL = f"WITH movies AS ({MOVIE_RECORDS}) SELECT * FROM ({movies.TOP_GENRE_PER_DECADE_SQL})"


def stream_duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag a movie title as a duplicate as soon as it appears with two distinct ids."""
    return flag_duplicate_titles(
        replay_table(spark, data_dir, "movies"), _new_output_dir(spark)
    ).catch_up()


STREAM_DUPLICATE_TITLES_SQL = """
SELECT original_title, count(DISTINCT id) AS nb_ids, min(id) AS min_id, max(id) AS max_id
FROM movies WHERE original_title IS NOT NULL GROUP BY original_title HAVING nb_ids > 1
"""


def stream_merge_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals and their ratio per id from a stream of numeric entries."""
    return track_totals(
        replay_table(spark, data_dir, "triplet_feed"), _new_output_dir(spark)
    ).catch_up()


_SUMS_AND_RATIO = """
    sum(coalesce(e.value1, 0))::BIGINT AS value1, sum(coalesce(e.value2, 0))::BIGINT AS value2,
    sum(coalesce(e.value1, 0)) / nullif(sum(e.value2), 0) AS ratio"""
_COUNTED_ENTRIES = "(SELECT DISTINCT * FROM triplet_feed WHERE id IS NOT NULL)"

STREAM_MERGE_SUM_SQL = f"""
SELECT id, {_SUMS_AND_RATIO}, count(*) AS nb_entries, max(sent_at) AS last_sent_at FROM {_COUNTED_ENTRIES} e GROUP BY id
"""


def triplet_totals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each feed entry to the stored totals exactly once, in micro-batches, and return the table."""
    triplets = read_table(spark, data_dir, "triplets_a")
    entries = replay_table(spark, data_dir, "triplet_feed")
    return follow_entries(triplets, entries, _new_output_dir(spark)).catch_up()


TRIPLET_TOTALS_UPSERT_SQL = f"""
SELECT id, {_SUMS_AND_RATIO}
FROM (SELECT * FROM triplets_a UNION ALL SELECT id, value1, value2 FROM {_COUNTED_ENTRIES}) e GROUP BY id
"""


def _replay_deliveries(
    spark: SparkSession, data_dir: str, archive: str, columns: Sequence[str]
) -> CsvStream:
    files_per_batch = replay_batch_size(read_table(spark, data_dir, archive).count())
    return stream_records(
        spark, restore_deliveries(spark, data_dir, archive), columns, files_per_batch
    )


def _new_output_dir(spark: SparkSession) -> str:
    return scratch_folder(spark, "stream")
