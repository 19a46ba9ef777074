"""Release year, genre and duplicate title queries for the movie metadata."""

from pyspark.sql import DataFrame, SparkSession

from reelmill.plans import genres, movie_views, movies
from reelmill.queries.shared_sql import PARSED_MOVIES, title_key_sql
from reelmill.sources.tables import read_table


def extract_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each movie's release year from a loosely formatted date string."""
    return movies.extract_year(read_table(spark, data_dir, "movies"))


EXTRACT_YEAR_SQL = "SELECT id, original_title, regexp_extract(release_date, '^[0-9]{4}') AS year FROM movies"


def top_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five years with the most movie releases."""
    return movies.top_years(read_table(spark, data_dir, "movies"))


TOP_YEARS_SQL = f"""
SELECT year, count(*) AS nb_films FROM ({EXTRACT_YEAR_SQL}) WHERE year <> ''
GROUP BY year ORDER BY nb_films DESC, year LIMIT 5
"""


def parse_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each movie's genre string into an array of structs."""
    parsed_df = genres.parse_genres(read_table(spark, data_dir, "movies", spread=True))
    return parsed_df.select("id", "original_title", "genres_parsed")


PARSE_GENRES_SQL = f"WITH {PARSED_MOVIES} SELECT id, original_title, entries AS genres_parsed FROM parsed"


def genre_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each genre, most frequent first."""
    return genres.genre_frequency(read_table(spark, data_dir, "movies"))


GENRE_FREQUENCY_SQL = f"""
WITH {PARSED_MOVIES}
SELECT genre, count(*) AS count FROM parsed, unnest(names) g(genre) GROUP BY genre ORDER BY count DESC, genre NULLS LAST
"""


def multi_genre_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movies whose parsed genre array has at least three entries."""
    return genres.multi_genre_movies(read_table(spark, data_dir, "movies"))


MULTI_GENRE_MOVIES_SQL = f"""
WITH {PARSED_MOVIES} SELECT id, original_title, len(entries)::INT AS nb_genres FROM parsed WHERE nb_genres >= 3
"""


def multi_genre_marker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movies with at least three genres, counting ``name`` in the raw string to include malformed lists."""
    return genres.multi_genre_movies_by_marker(read_table(spark, data_dir, "movies"))


MULTI_GENRE_MARKER_SQL = """
SELECT id, original_title, len(regexp_extract_all(genres, 'name'))::DOUBLE AS nb_genres FROM movies WHERE nb_genres >= 3
"""


def top_genre_per_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent genre per decade, using each row's own release date."""
    return genres.top_genre_per_decade(read_table(spark, data_dir, "movies"))


_WINNERS_OF_DATED = """
SELECT decade, genre, count(*) AS nb_films
FROM dated, unnest(names) g(genre)
WHERE decade IS NOT NULL
GROUP BY decade, genre
QUALIFY row_number() OVER (PARTITION BY decade ORDER BY nb_films DESC, genre NULLS LAST) = 1
ORDER BY decade
"""

TOP_GENRE_PER_DECADE_SQL = f"WITH {PARSED_MOVIES}, dated AS (SELECT decade, names FROM parsed) {_WINNERS_OF_DATED}"


def sql_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register SQL views and query the top genre per decade, joining genres to years on movie id."""
    movie_views.register_movie_views(read_table(spark, data_dir, "movies", spread=True))
    return movie_views.top_genre_per_decade_by_id(spark)


SQL_VIEWS_SQL = f"""
WITH {PARSED_MOVIES}, dated AS (SELECT b.decade, a.names FROM parsed a JOIN parsed b USING (id)) {_WINNERS_OF_DATED}
"""


def genre_share_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each genre's share of movie releases per decade, along with its share in the previous decade."""
    return genres.genre_share_by_decade(read_table(spark, data_dir, "movies"))


GENRE_SHARE_BY_DECADE_SQL = f"""
WITH {PARSED_MOVIES}, shares AS (
    SELECT decade, genre, count(*) AS nb_films, count(*) / any_value(nb_released) AS share
    FROM (SELECT decade, names, count(*) OVER (PARTITION BY decade) AS nb_released FROM parsed),
         unnest(list_distinct(names)) g(genre)
    WHERE decade IS NOT NULL
    GROUP BY decade, genre
)
SELECT later.*, earlier.share AS previous_share
FROM shares later LEFT JOIN shares earlier ON earlier.genre = later.genre AND earlier.decade = later.decade - 10
"""


def genre_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules between genres, with their confidence and lift."""
    return genres.genre_rules(read_table(spark, data_dir, "movies", spread=True))


GENRE_RULES_SQL = f"""
WITH {PARSED_MOVIES},
baskets AS (SELECT list_sort(list_distinct(names)) AS basket FROM parsed WHERE list_unique(names) > 0),
subsets AS (
    SELECT list_filter(basket, lambda name, place: (mask >> (place - 1)) & 1 = 1) AS items, count(*) AS n
    FROM baskets, unnest(range(1 << len(basket))) m(mask) GROUP BY items
),
rules AS (
    SELECT list_filter(items, lambda name: name <> consequent) AS antecedent, consequent, n AS nb_films
    FROM subsets, unnest(items) c(consequent)
)
SELECT rules.*, nb_films / a.n AS confidence, confidence / (c.n / (SELECT count(*) FROM baskets)) AS lift
FROM rules JOIN subsets a ON a.items = antecedent JOIN subsets c ON c.items = [consequent]
WHERE len(antecedent) > 0 AND nb_films * 100 >= (SELECT count(*) FROM baskets) AND nb_films * 2 >= a.n
"""


def duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate movie titles with their version counts and all their ids."""
    return movies.duplicate_titles(read_table(spark, data_dir, "movies"))


DUPLICATE_TITLES_SQL = """
SELECT original_title, count(*) AS nb_versions, coalesce(list(id ORDER BY id) FILTER (id IS NOT NULL), []) AS ids_list
FROM movies GROUP BY original_title HAVING nb_versions > 1 ORDER BY nb_versions DESC, original_title NULLS LAST
"""


def duplicate_title_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate the ids of duplicate movie titles to bound the array size for very common titles."""
    return movies.duplicate_title_pages(read_table(spark, data_dir, "movies"))


def title_remakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movie titles released in multiple years, with the gap between consecutive releases."""
    return movies.title_remakes(read_table(spark, data_dir, "movies"))


_RELEASES = f"""
releases AS (
    SELECT {title_key_sql("original_title")} AS title_key, year, count(DISTINCT id) AS nb_ids, min(id) AS first_id
    FROM ({EXTRACT_YEAR_SQL}) WHERE title_key <> '' AND year <> '' GROUP BY ALL
)"""

TITLE_REMAKES_SQL = f"""
WITH {_RELEASES}
SELECT title_key, year::INT AS year, row_number() OVER in_order::INT AS release_no, nb_ids,
       year::INT - lag(year::INT) OVER in_order AS years_since_previous
FROM releases
WINDOW in_order AS (PARTITION BY title_key ORDER BY year)
QUALIFY count(*) OVER (PARTITION BY title_key) > 1
"""


def catalog_movie_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join catalog movies to the metadata on normalized title and year, keeping unmatched and ambiguous rows."""
    return movies.match_catalog(
        read_table(spark, data_dir, "titles"), read_table(spark, data_dir, "movies")
    )


CATALOG_MOVIE_MATCH_SQL = f"""
WITH {_RELEASES}
SELECT show_id, title, coalesce(nb_ids, 0) AS nb_matches, first_id AS movie_id
FROM titles LEFT JOIN releases ON title_key = {title_key_sql("title")} AND year = release_year
WHERE type = 'Movie'
"""
