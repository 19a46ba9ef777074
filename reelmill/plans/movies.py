"""Movie release years, duplicate titles, remakes and catalog matching."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc,
    lag,
    row_number,
    zeroifnull,
)

from reelmill.functions.dates import exact_year, leading_year, leading_year_text
from reelmill.functions.text import comparison_key
from reelmill.operators.duplicates import (
    PAGE_SIZE,
    collect_duplicate_ids,
    paginate_duplicate_ids,
)
from reelmill.operators.joins import lookup_join
from reelmill.plans.cleaning import MOVIE, filter_types
from reelmill.runtime.scratch import Checkpoint, materialize


def extract_year(movies: DataFrame) -> DataFrame:
    """Extract the four leading digits of ``release_date`` as the string ``year``, empty if absent."""
    return movies.select(
        "id", "original_title", leading_year_text("release_date").alias("year")
    )


def top_years(movies: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` years with the most releases, breaking ties by earliest year."""
    counts = (
        extract_year(movies)
        .filter(col("year") != "")
        .groupBy("year")
        .agg(count("*").alias("nb_films"))
    )
    return counts.orderBy(desc("nb_films"), "year").limit(k)


def duplicate_titles(movies: DataFrame) -> DataFrame:
    """Return exact duplicate titles with all their ids, most frequent first."""
    duplicates = collect_duplicate_ids(movies, "original_title", "id").toDF(
        "original_title", "nb_versions", "ids_list"
    )
    return duplicates.orderBy(desc("nb_versions"), asc_nulls_last("original_title"))


def duplicate_title_pages(movies: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Like ``duplicate_titles``, but paginated to limit row size.

    Each row holds one page of distinct ``ids``, with their occurrence counts in ``copies``.
    """
    return paginate_duplicate_ids(movies, "original_title", "id", page_size).select(
        "original_title",
        col("nb_rows").alias("nb_versions"),
        "page",
        col("entries.id").alias("ids"),
        col("entries.copies").alias("copies"),
    )


def title_remakes(movies: DataFrame) -> DataFrame:
    """Find titles released in multiple years, ignoring case and spacing, with the gaps between releases."""
    releases = _aggregate_releases(movies).select("title_key", "year", "nb_ids")
    title_window = Window.partitionBy("title_key")
    ordered_window = title_window.orderBy("year")
    return (
        releases.withColumn("nb_years", count("*").over(title_window))
        .filter(col("nb_years") > 1)
        .select(
            "title_key",
            "year",
            row_number().over(ordered_window).alias("release_no"),
            "nb_ids",
            (col("year") - lag("year").over(ordered_window)).alias(
                "years_since_previous"
            ),
        )
    )


def match_catalog(titles: DataFrame, movies: DataFrame) -> DataFrame:
    """Match each catalog movie to the metadata on normalized title and year.

    ``nb_matches`` is 0 for unmatched movies and greater than 1 for ambiguous matches, in which case
    ``movie_id`` is the minimum candidate id.
    """
    catalog_movies = filter_types(titles, [MOVIE]).select(
        "show_id",
        "title",
        comparison_key("title").alias("title_key"),
        exact_year("release_year").alias("year"),
    )
    releases = Checkpoint(_aggregate_releases(movies))
    # A non-broadcast lookup scans its input several times, and the join keys are expensive to recompute.
    catalog_movies = (
        catalog_movies if releases.fits_broadcast() else materialize(catalog_movies)
    )
    return lookup_join(catalog_movies, releases, ["title_key", "year"], "left").select(
        "show_id",
        "title",
        zeroifnull("nb_ids").alias("nb_matches"),
        col("first_id").alias("movie_id"),
    )


def _aggregate_releases(movies: DataFrame) -> DataFrame:
    """Return the distinct id count and minimum id for each non-empty title key and non-null year."""
    return (
        movies.withColumns(
            {
                "title_key": comparison_key("original_title"),
                "year": leading_year("release_date"),
            }
        )
        .filter((col("title_key") != "") & col("year").isNotNull())
        .groupBy("title_key", "year")
        .agg(count_distinct("id").alias("nb_ids"), F.min("id").alias("first_id"))
    )
