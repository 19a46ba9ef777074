"""Temporary views for querying the movie metadata with Spark SQL."""

from pyspark.sql import DataFrame, SparkSession

from reelmill.plans.genres import parse_genres
from reelmill.plans.movies import extract_year

# The join on id is many-to-many. Both sides are pre-aggregated and their counts multiplied,
# so k duplicates of a movie do not fan out to k squared rows.
_TOP_GENRE_PER_DECADE_BY_ID_SQL = """
WITH listed AS (
    SELECT id, genre, count(*) AS nb_entries
    FROM movies_with_genres LATERAL VIEW explode(transform(genres_parsed, entry -> entry.name)) AS genre
    WHERE id IS NOT NULL
    GROUP BY id, genre
), released AS (
    SELECT id, try_cast(left(year, 3) AS int) * 10 AS decade, count(*) AS nb_rows
    FROM movies_with_year
    WHERE id IS NOT NULL AND year != ''
    GROUP BY ALL
), credited AS (
    SELECT /*+ MERGE(listed) */ decade, genre, sum(nb_entries * nb_rows) AS nb_films
    FROM listed JOIN released USING (id)
    GROUP BY decade, genre
)
SELECT decade, min_by(genre, (-nb_films, genre IS NULL, genre)) AS genre, max(nb_films) AS nb_films
FROM credited
GROUP BY decade
ORDER BY decade
"""


def register_movie_views(movies: DataFrame) -> None:
    """Register the ``movies``, ``movies_with_year`` and ``movies_with_genres`` temporary views.

    The views are session-scoped, are not materialized and replace existing views with the same names.
    """
    movies.createOrReplaceTempView("movies")
    extract_year(movies).createOrReplaceTempView("movies_with_year")
    parse_genres(movies).select(
        "id", "genres", "genres_parsed"
    ).createOrReplaceTempView("movies_with_genres")


def top_genre_per_decade_by_id(spark: SparkSession) -> DataFrame:
    """Query the registered views for the top genre per decade, joining genres to years on movie id."""
    return spark.sql(_TOP_GENRE_PER_DECADE_BY_ID_SQL)
