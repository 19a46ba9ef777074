"""Streaming jobs for catalog rows and catalog files."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from reelmill.plans.actors import (
    build_actor_facts,
    most_common_genres,
    aggregate_actor_facts,
)
from reelmill.plans.cleaning import clean_catalog, filter_types
from reelmill.plans.countries import count_countries, rank_countries
from reelmill.plans.validation import (
    MISSING_ID,
    WRONG_FIELD_COUNT,
    get_valid_records,
    get_rejected_records,
    validate_titles,
)
from reelmill.runtime.concurrency import run_concurrently
from reelmill.sinks.tables import StoredTable
from reelmill.sources.csv_files import CsvStream
from reelmill.sources.deliveries import with_delivery_metadata
from reelmill.sources.tables import TITLE_COLUMNS
from reelmill.streaming.dedup import deduplicate_stream
from reelmill.streaming.job import StreamJob, cached, has_started, preview_first_batch

_FILE_STATS_SCHEMA = "file string, file_id long, nb_records long, nb_loaded long, nb_malformed long, nb_missing_id long"


def track_top_countries(titles: DataFrame, output_dir: str, k: int = 3) -> StreamJob:
    """Maintain the top ``k`` countries per type. Each batch overwrites the ranking, so no stale rows remain."""
    schema = "type string, country string, nb_titles bigint, rank int"
    ranking_table = StoredTable(
        titles.sparkSession, f"{output_dir}/top_countries", schema
    )

    def write_batch(counts: DataFrame, tag: str) -> None:
        ranking_table.replace(rank_countries(counts, k), tag)

    return StreamJob(
        count_countries(filter_types(titles)),
        "complete",
        output_dir,
        write_batch,
        ranking_table.read,
    )


def track_actor_stats(titles: DataFrame, output_dir: str) -> StreamJob:
    """Maintain per-actor counts, upserting only the actors that appear in each batch.

    The state holds one small entry per (actor, title) or (actor, rare genre) rather than a set per actor,
    so a hot key's state is distributed across all tasks. Common genres are encoded in the credit rows.
    """
    shows = filter_types(clean_catalog(titles))
    facts = build_actor_facts(shows, _common_genres(shows, output_dir))
    new_values = deduplicate_stream(
        facts.select("actor", "is_title", "value"), "actor", "is_title", "value"
    )
    credits = facts.filter("is_title").drop("value")
    stats = aggregate_actor_facts(
        new_values.unionByName(credits, allowMissingColumns=True)
    )
    table = StoredTable(
        titles.sparkSession, f"{output_dir}/actor_stats", stats.schema, key="actor"
    )
    return StreamJob(stats, "update", output_dir, table.upsert, table.read)


def ingest_catalog_files(files: CsvStream, output_dir: str) -> StreamJob:
    """Append valid records to ``titles``, rejected records to ``quarantine`` and per-file statistics to ``files``.

    The job's result is the ``files`` table.
    """
    spark = files.lines.sparkSession
    titles_table, quarantine_table = (
        StoredTable(spark, f"{output_dir}/{name}") for name in ("titles", "quarantine")
    )
    file_stats_table = StoredTable(spark, f"{output_dir}/files", _FILE_STATS_SCHEMA)

    def write_batch(lines: DataFrame, tag: str) -> None:
        with cached(
            validate_titles(with_delivery_metadata(files.records(lines)))
        ) as batch:
            writes = {
                "titles": partial(
                    titles_table.append,
                    get_valid_records(batch).select("file_id", *TITLE_COLUMNS),
                    tag,
                ),
                "quarantine": partial(
                    quarantine_table.append,
                    get_rejected_records(batch, TITLE_COLUMNS),
                    tag,
                ),
                "files": partial(
                    file_stats_table.append, _compute_file_stats(batch), tag
                ),
            }
            run_concurrently(spark, writes)

    return StreamJob(
        files.lines, "append", output_dir, write_batch, file_stats_table.read
    )


def _common_genres(shows: DataFrame, output_dir: str) -> list[str]:
    """Return the most common genres in the job's first batch. The choice affects performance, not results.

    The state references them by index, so they are selected once and persisted alongside it. The list is
    empty if no batch is available at that point, or if the folder already has state built without them.
    """
    spark = shows.sparkSession
    genres_table = StoredTable(
        spark, f"{output_dir}/common_genres", "genres array<string>"
    )
    if genres_table.last_tag() is None and not has_started(spark, output_dir):
        preview_first_batch(
            shows.select("listed_in"),
            lambda batch: genres_table.replace(most_common_genres(batch)),
        )
    if genres_table.last_tag() is None:
        genres_table.replace(spark.createDataFrame([([],)], genres_table.schema))
    return genres_table.read().first().genres


def _compute_file_stats(validated_records: DataFrame) -> DataFrame:
    """Count records per file by validation outcome. A file never spans batches, so the counts are final."""
    reason = col("reason")
    return validated_records.groupBy("file", "file_id").agg(
        count("*").alias("nb_records"),
        count_if(reason.isNull()).alias("nb_loaded"),
        count_if(reason == WRONG_FIELD_COUNT).alias("nb_malformed"),
        count_if(reason == MISSING_ID).alias("nb_missing_id"),
    )
