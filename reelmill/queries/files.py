"""Queries that run the CSV batch jobs on archived source files."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from reelmill.jobs.loads import run_catalog_load, run_movie_load
from reelmill.jobs.reports import run_catalog_report, run_movie_report
from reelmill.operators.profiling import infer_column_types
from reelmill.queries import actors, catalog, movies
from reelmill.queries.inputs import restore_deliveries
from reelmill.queries.shared_sql import (
    CATALOG,
    MOVIE_RECORDS,
    PARSED_MOVIES,
    TITLE_RECORDS,
    csv_records_sql,
)
from reelmill.runtime.scratch import scratch_folder
from reelmill.sources.csv_files import read_csv
from reelmill.sources.deliveries import with_delivery_metadata
from reelmill.sources.tables import MOVIE_COLUMNS, read_table


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all movie CSV records as string columns, along with their source file id."""
    schema = ", ".join(f"{name} string" for name in MOVIE_COLUMNS)
    records_df = read_csv(
        spark, restore_deliveries(spark, data_dir, "movie_files"), schema
    )
    return with_delivery_metadata(records_df).select("file_id", *MOVIE_COLUMNS)


CSV_SCAN_SQL = (
    f"SELECT file_id, id, original_title, release_date, genres FROM ({MOVIE_RECORDS})"
)


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types per source file to show where invalid values force a fallback to string."""
    archive_dfs = (
        read_table(spark, data_dir, name).select(
            lit(name).alias("source"), "file_id", "csv_text"
        )
        for name in ("title_files", "movie_files")
    )
    return infer_column_types(reduce(DataFrame.union, archive_dfs), "csv_text")


CSV_TYPE_INFERENCE_SQL = f"""
WITH cells AS (
    SELECT source, file_id, record_no, unnest(fields) AS cell, generate_subscripts(fields, 1)::INT AS column_no
    FROM (SELECT 'title_files' AS source, * FROM ({csv_records_sql("title_files")})
          UNION ALL SELECT 'movie_files', * FROM ({csv_records_sql("movie_files")}))
), types AS (
    SELECT source, file_id, column_no, count(*) AS nb_values,
           CASE WHEN bool_and(cell SIMILAR TO '-?[0-9]+' AND try_cast(cell AS INT) IS NOT NULL) THEN 'int'
                WHEN bool_and(cell SIMILAR TO '-?[0-9]+' AND try_cast(cell AS BIGINT) IS NOT NULL) THEN 'bigint'
                WHEN bool_and(cell SIMILAR TO '-?[0-9]+([.][0-9]+)?') THEN 'double'
                WHEN bool_and(cell SIMILAR TO '[0-9]{{4}}(-[0-9]{{2}}){{2}}' AND try_cast(cell AS DATE) IS NOT NULL)
                    THEN 'date' END AS inferred_type
    FROM cells WHERE record_no > 1 AND cell IS NOT NULL GROUP BY source, file_id, column_no
)
SELECT source, file_id, column_no, cell AS column_name, coalesce(inferred_type, 'string') AS inferred_type,
       coalesce(nb_values, 0) AS nb_values
FROM cells LEFT JOIN types USING (source, file_id, column_no) WHERE record_no = 1
"""


def catalog_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the catalog load job on the source files and return the typed catalog, deduplicated by ``show_id``."""
    landing_dir = restore_deliveries(spark, data_dir, "title_files")
    return run_catalog_load(spark, landing_dir, scratch_folder(spark, "catalog-load"))[
        "catalog"
    ]


CATALOG_LOAD_SQL = f"""
WITH titles AS ({TITLE_RECORDS}), {CATALOG}
SELECT show_id, type, title, cast_list, country, date_added, release_year, duration_min, duration_season, listed_in,
       file_id
FROM catalog
WHERE well_formed AND show_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY show_id ORDER BY received_at DESC, file_id DESC, record_no DESC) = 1
"""


def movie_genre_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the movie load job on the source files and return the movie-genre bridge table."""
    landing_dir = restore_deliveries(spark, data_dir, "movie_files")
    return run_movie_load(spark, landing_dir, scratch_folder(spark, "movie-load"))[
        "movie_genres"
    ]


MOVIE_GENRE_LOAD_SQL = f"""
WITH movies AS ({MOVIE_RECORDS}), {PARSED_MOVIES}
SELECT DISTINCT id::BIGINT AS movie_id, entry.name AS genre, min(entry.id) OVER (PARTITION BY entry.name) AS genre_id
FROM parsed, unnest(entries) e(entry)
WHERE well_formed AND regexp_full_match(id, '[0-9]{{1,18}}') AND entry.name IS NOT NULL
"""


def catalog_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the catalog report on the source files and return key metrics from its six output tables."""
    landing_dir = restore_deliveries(spark, data_dir, "title_files")
    outputs = run_catalog_report(
        spark, landing_dir, scratch_folder(spark, "catalog-report")
    )
    metrics = {
        "clean_catalog": outputs["clean_catalog"]
        .groupBy("type")
        .agg(count("date_added")),
        "top_countries": outputs["top_countries"].select(
            "type", "country", "nb_titles"
        ),
        "actor_stats": outputs["actor_stats"].select("actor", "total_contents"),
        "actor_pairs_join": outputs["actor_pairs_join"],
        "yearly_trend": outputs["yearly_trend"].select("year", "regression_trend"),
        "cluster_contents": outputs["cluster_contents"].groupBy("type").count(),
    }
    return _union_metrics(metrics, "double")


CATALOG_REPORT_SQL = f"""
WITH titles AS ({TITLE_RECORDS})
SELECT 'clean_catalog' AS result, type AS label_1, NULL::TEXT AS label_2, count(date_added)::DOUBLE AS value
FROM ({catalog.CLEAN_CATALOG_SQL}) GROUP BY type
UNION ALL SELECT 'top_countries', type, country, nb_titles FROM ({catalog.TOP_COUNTRIES_SQL})
UNION ALL SELECT 'actor_stats', actor, NULL, total_contents FROM ({actors.ACTOR_STATS_SQL})
UNION ALL SELECT 'actor_pairs_join', * FROM ({actors.ACTOR_PAIRS_JOIN_SQL})
UNION ALL SELECT 'yearly_trend', year::TEXT, NULL, regression_trend FROM ({catalog.YEARLY_TREND_SQL})
UNION ALL SELECT 'cluster_contents', type, NULL, count(*) FROM titles GROUP BY type
"""


def movie_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the movie report on the source files and return key metrics from its five output tables."""
    landing_dir = restore_deliveries(spark, data_dir, "movie_files")
    outputs = run_movie_report(
        spark, landing_dir, scratch_folder(spark, "movie-report")
    )
    return _union_metrics(
        {**outputs, "duplicate_titles": outputs["duplicate_titles"].drop("ids_list")},
        "bigint",
    )


MOVIE_REPORT_SQL = f"""
WITH movies AS ({MOVIE_RECORDS})
SELECT 'genre_frequency' AS result, genre AS label_1, NULL::TEXT AS label_2, count AS value
FROM ({movies.GENRE_FREQUENCY_SQL})
UNION ALL SELECT 'multi_genre_marker', id, original_title, nb_genres::BIGINT FROM ({movies.MULTI_GENRE_MARKER_SQL})
UNION ALL SELECT 'top_years', year, NULL, nb_films FROM ({movies.TOP_YEARS_SQL})
UNION ALL SELECT 'sql_views', decade::TEXT, genre, nb_films FROM ({movies.SQL_VIEWS_SQL})
UNION ALL SELECT 'duplicate_titles', original_title, NULL, nb_versions FROM ({movies.DUPLICATE_TITLES_SQL})
"""


def _union_metrics(metrics: Mapping[str, DataFrame], value_type: str) -> DataFrame:
    """Union named DataFrames, each with one or two label columns followed by a value column."""

    def build_projection(name: str, df: DataFrame) -> list[Column]:
        first_label, *other_labels, value = map(col, df.columns)
        second_label = other_labels[0] if other_labels else lit(None)
        return [
            lit(name),
            first_label.cast("string"),
            second_label.cast("string"),
            value.cast(value_type),
        ]

    combined_df = reduce(
        DataFrame.union,
        (df.select(build_projection(name, df)) for name, df in metrics.items()),
    )
    return combined_df.toDF("result", "label_1", "label_2", "value")
