"""Load jobs that ingest CSV deliveries into typed tables and quarantine invalid records.

Columns are matched by position. Set ``by_header`` to match by name when files have extra or reordered columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, inline

from reelmill.operators.joins import lookup_join
from reelmill.operators.ranking import first_per_group
from reelmill.plans.cleaning import clean_catalog
from reelmill.plans.validation import (
    get_valid_records,
    get_rejected_records,
    validate_movies,
    validate_titles,
)
from reelmill.runtime.scratch import materialize, measure
from reelmill.sinks.results import ResultFolder
from reelmill.sources.csv_files import compute_fingerprint, read_records
from reelmill.sources.deliveries import with_delivery_metadata
from reelmill.sources.tables import MOVIE_COLUMNS, TITLE_COLUMNS

_CATALOG_COLUMNS = (
    "show_id",
    "type",
    "title",
    "cast_list",
    "country",
    "date_added",
    "release_year",
    "duration_min",
    "duration_season",
    "listed_in",
    "file_id",
)


def run_catalog_load(
    spark: SparkSession, input_dir: str, output_dir: str, *, by_header: bool = False
) -> dict[str, DataFrame]:
    """Write the latest valid record per title to the typed ``catalog`` table and rejected records to ``quarantine``.

    Files that do not follow the delivery naming convention are ordered by modification time.
    """
    results = ResultFolder(
        spark, output_dir, f"{compute_fingerprint(spark, input_dir)}_{by_header:d}"
    )
    raw_records = with_delivery_metadata(
        read_records(spark, input_dir, TITLE_COLUMNS, by_header=by_header)
    )
    records = materialize(validate_titles(raw_records))
    return results.store_all(
        {
            "catalog": lambda: _get_latest_titles(get_valid_records(records)),
            "quarantine": lambda: get_rejected_records(records, TITLE_COLUMNS),
        }
    )


def run_movie_load(
    spark: SparkSession, input_dir: str, output_dir: str, *, by_header: bool = False
) -> dict[str, DataFrame]:
    """Write the deduplicated ``movies``, their ``genres``, the ``movie_genres`` bridge table and the ``quarantine``.

    Genres are keyed by name, and each takes the smallest id found for it in the valid records.
    """
    results = ResultFolder(
        spark, output_dir, f"{compute_fingerprint(spark, input_dir)}_{by_header:d}"
    )
    raw_records = with_delivery_metadata(
        read_records(spark, input_dir, MOVIE_COLUMNS, by_header=by_header)
    )
    records = materialize(validate_movies(raw_records))
    movies = get_valid_records(records).withColumn(
        "movie_id", col("id").try_cast("bigint")
    )
    movie_genres = movies.select(
        "movie_id", inline("genres_parsed").alias("genre_id", "genre")
    ).dropna(subset="genre")
    tables = results.store_all(
        {
            "movies": lambda: movies.select(
                "movie_id", "original_title", "release_date"
            ).distinct(),
            "genres": lambda: movie_genres.groupBy("genre").agg(
                F.min("genre_id").alias("genre_id")
            ),
            "quarantine": lambda: get_rejected_records(records, MOVIE_COLUMNS),
        }
    )
    return {
        **tables,
        "movie_genres": results.store(
            "movie_genres",
            lambda: _build_movie_genre_links(movie_genres, tables["genres"]),
        ),
    }


def _get_latest_titles(records: DataFrame) -> DataFrame:
    latest_first = [
        desc(name)
        for name in ("received_at", "file_id", "modified_at", "file", "record_order")
    ]
    return clean_catalog(first_per_group(records, ["show_id"], latest_first)).select(
        *_CATALOG_COLUMNS
    )


def _build_movie_genre_links(movie_genres: DataFrame, genres: DataFrame) -> DataFrame:
    links = lookup_join(
        movie_genres.select("movie_id", "genre").distinct(), measure(genres), ["genre"]
    )
    return links.select("movie_id", "genre", "genre_id")
