"""Streaming jobs for movie rows and movie files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from reelmill.plans.genres import count_decade_genres, decade_winners, with_decade
from reelmill.sinks.tables import StoredTable
from reelmill.sources.csv_files import CsvStream
from reelmill.streaming.dedup import deduplicate_stream
from reelmill.streaming.job import StreamJob


def track_decade_winners(files: CsvStream, output_dir: str) -> StreamJob:
    """Maintain the top genre per decade, using stored counts to which each batch is added exactly once."""
    spark = files.lines.sparkSession
    schema = "decade int, genre string, nb_films bigint"
    counts_table, top_genres_table = (
        StoredTable(spark, f"{output_dir}/decade_{name}", schema)
        for name in ("counts", "winners")
    )

    def write_batch(lines: DataFrame, tag: str) -> None:
        batch_counts = count_decade_genres(
            with_decade(files.records(lines)).withColumn("copies", lit(1))
        )
        totals = (
            batch_counts.unionByName(counts_table.read())
            .groupBy("decade", "genre")
            .agg(F.sum("nb_films").alias("nb_films"))
        )
        counts_table.replace(totals, tag)
        top_genres_table.replace(decade_winners(counts_table.read()), tag)

    return StreamJob(
        files.lines, "append", output_dir, write_batch, top_genres_table.read
    )


def flag_duplicate_titles(movies: DataFrame, output_dir: str) -> StreamJob:
    """Flag a title as soon as it appears with two distinct ids, and keep a running count of its ids."""
    title_ids = deduplicate_stream(
        movies.select("original_title", "id").dropna(), "original_title", "id"
    )
    duplicate_titles = (
        title_ids.groupBy("original_title")
        .agg(
            count("*").alias("nb_ids"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )
        .filter(col("nb_ids") > 1)
    )
    table = StoredTable(
        movies.sparkSession,
        f"{output_dir}/duplicate_titles",
        duplicate_titles.schema,
        key="original_title",
    )
    return StreamJob(duplicate_titles, "update", output_dir, table.upsert, table.read)
