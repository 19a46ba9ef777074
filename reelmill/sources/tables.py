"""The Parquet tables that the queries read, each stored as ``<data_dir>/<name>.parquet``."""

import math

from pyspark.sql import DataFrame, SparkSession

from reelmill.runtime.concurrency import use_all_cores
from reelmill.runtime.scratch import scratch_folder
from reelmill.sources.arrivals import create_file_stream_reader

TITLE_COLUMNS = (
    "show_id",
    "type",
    "title",
    "cast_list",
    "country",
    "date_added",
    "release_year",
    "duration",
    "listed_in",
)
MOVIE_COLUMNS = ("id", "original_title", "release_date", "genres")

_TITLES = ", ".join(f"{name} string" for name in TITLE_COLUMNS)
_TRIPLETS = "id bigint, value1 bigint, value2 bigint"
_DELIVERIES = "file_id bigint, received_at timestamp_ntz, csv_text string"

SCHEMAS = {
    "titles": _TITLES,
    "title_files": _DELIVERIES,
    "title_feed": f"change_id bigint, changed_at timestamp_ntz, received_at timestamp_ntz, removed boolean, {_TITLES}",
    "movies": "id bigint, original_title string, release_date string, genres string",
    "movie_files": _DELIVERIES,
    "triplets_a": _TRIPLETS,
    "triplets_b": _TRIPLETS,
    "triplet_feed": f"entry_id bigint, sent_at timestamp_ntz, {_TRIPLETS}",
}

REPLAY_BATCHES = 3
_MIN_FILES_PER_BATCH = 3
_MAX_FILES_PER_BATCH = 10_000


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read one of the tables in ``SCHEMAS`` with its declared schema.

    ``spread`` repartitions even a small table across all cores, which helps when per-row processing is expensive.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    return use_all_cores(df) if spread else df


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files that arrive in ``folder``, using the schema of table ``name``."""
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[name])
        .parquet(folder)
    )


def replay_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Replay a whole table as several micro-batches, for backfilling a streaming job.

    Micro-batches consist of whole files, so a table with too few files is first repartitioned into a scratch copy.
    """
    folder = table_path(data_dir, name)
    df = read_table(spark, data_dir, name)
    if len(df.inputFiles()) < REPLAY_BATCHES:
        folder = scratch_folder(spark, "replay")
        df.repartition(REPLAY_BATCHES * _MIN_FILES_PER_BATCH).write.parquet(folder)
        df = spark.read.schema(df.schema).parquet(folder)
    return stream_table(spark, folder, name, replay_batch_size(len(df.inputFiles())))


def replay_batch_size(num_files: int) -> int:
    """Return the number of files per batch that splits a backlog into several micro-batches of bounded size."""
    return max(1, min(math.ceil(num_files / REPLAY_BATCHES), _MAX_FILES_PER_BATCH))
