"""Movie genres, which arrive as JSON-like text such as ``[{'id': 1, 'name': 'Drama'}]``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    asc_nulls_last,
    broadcast,
    col,
    count,
    desc,
    explode,
)

from reelmill.functions.dates import decade, leading_year
from reelmill.functions.records import parse_records
from reelmill.functions.text import count_occurrences
from reelmill.operators.ranking import first_per_group
from reelmill.operators.rules import association_rules

# Schema of a genre entry, and the key that appears once per entry in the raw string.
GENRE_TYPE = "struct<id:int,name:string>"
GENRE_MARKER = "name"


def genre_entries() -> Column:
    """Parse ``genres`` into an array of structs, preserving order. Return null if missing or malformed."""
    return parse_records("genres", GENRE_TYPE)


def parse_genres(movies: DataFrame) -> DataFrame:
    """Add ``genres_parsed``: the ``genres`` string parsed into an array of structs."""
    return movies.withColumn("genres_parsed", genre_entries())


def genre_frequency(movies: DataFrame) -> DataFrame:
    """Count entries per genre, most frequent first. Entries without a name are grouped under null."""
    counts = (
        _explode_genres(_count_by_genre_text(movies))
        .groupBy("genre")
        .agg(F.sum("copies").alias("count"))
    )
    return counts.orderBy(desc("count"), asc_nulls_last("genre"))


def multi_genre_movies(movies: DataFrame, min_genres: int = 3) -> DataFrame:
    """Return movies with at least ``min_genres`` genre entries, with the count in ``nb_genres``."""
    # Every entry starts with a brace, so prefiltering on the brace count avoids parsing most rows.
    candidates = movies.filter(count_occurrences("genres", "{") >= min_genres)
    return _filter_by_min_genres(candidates, array_size(genre_entries()), min_genres)


def multi_genre_movies_by_marker(movies: DataFrame, min_genres: int = 3) -> DataFrame:
    """Like ``multi_genre_movies``, but count occurrences of ``GENRE_MARKER`` in the raw string.

    This includes unparseable lists and double-counts genres that contain the marker, such as Tournament.
    """
    return _filter_by_min_genres(
        movies, count_occurrences("genres", GENRE_MARKER).cast("double"), min_genres
    )


def top_genre_per_decade(movies: DataFrame) -> DataFrame:
    """Return the most frequent genre per decade, using each row's own release date."""
    return decade_winners(
        count_decade_genres(_count_by_genre_text(with_decade(movies), "decade"))
    )


def with_decade(movies: DataFrame) -> DataFrame:
    """Add the release ``decade``, dropping movies whose release date does not start with a year."""
    return movies.withColumn("decade", decade(leading_year("release_date"))).filter(
        col("decade").isNotNull()
    )


def count_decade_genres(movies: DataFrame) -> DataFrame:
    """Count movies per decade and genre. Requires ``decade`` and ``copies``. Supports streaming input."""
    return (
        _explode_genres(movies)
        .groupBy("decade", "genre")
        .agg(F.sum("copies").alias("nb_films"))
    )


def decade_winners(counts: DataFrame) -> DataFrame:
    """Select the genre with the most movies per decade, breaking ties by name ascending, nulls last."""
    return first_per_group(
        counts, ["decade"], [desc("nb_films"), asc_nulls_last("genre")]
    ).orderBy("decade")


def genre_share_by_decade(movies: DataFrame) -> DataFrame:
    """Compute each genre's share of movies per decade, along with its share in the previous decade."""
    movies_with_decade = with_decade(movies)
    # Years have four digits, so there are at most 1,000 rows to broadcast.
    decade_totals = broadcast(
        movies_with_decade.groupBy("decade").agg(count("*").alias("nb_released"))
    )
    shares = (
        _count_by_genre_text(movies_with_decade, "decade")
        .select("decade", "copies", explode(_genre_set()).alias("genre"))
        .groupBy("decade", "genre")
        .agg(F.sum("copies").alias("nb_films"))
        .join(decade_totals, "decade")
        .select(
            "decade",
            "genre",
            "nb_films",
            (col("nb_films") / col("nb_released")).alias("share"),
        )
    )
    previous_decade_window = (
        Window.partitionBy("genre").orderBy("decade").rangeBetween(-10, -10)
    )
    return shares.withColumn(
        "previous_share", F.max("share").over(previous_decade_window)
    )


def genre_rules(
    movies: DataFrame, min_support: float = 0.01, min_confidence: float = 0.5
) -> DataFrame:
    """Mine association rules that predict an additional genre from a set of genres."""
    return association_rules(
        movies, _genre_set(), min_support, min_confidence
    ).withColumnRenamed("count", "nb_films")


def _filter_by_min_genres(
    movies: DataFrame, nb_genres: Column, min_genres: int
) -> DataFrame:
    return movies.select("id", "original_title", nb_genres.alias("nb_genres")).filter(
        col("nb_genres") >= min_genres
    )


def _genre_set() -> Column:
    return array_distinct(array_compact(genre_entries()["name"]))


def _count_by_genre_text(movies: DataFrame, *keys: str) -> DataFrame:
    """Count rows per ``keys`` and raw genre string as ``copies``.

    Pre-aggregating is much cheaper than parsing every row.
    """
    return movies.groupBy(*keys, "genres").agg(count("*").alias("copies"))


def _explode_genres(movies: DataFrame) -> DataFrame:
    return movies.withColumn("genre", explode(genre_entries()["name"]))
