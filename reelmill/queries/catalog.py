"""Cleaning, data quality, country, growth and duration queries for the title catalog."""

from pyspark.sql import DataFrame, SparkSession

from reelmill.plans import cleaning, countries, durations, growth, quality
from reelmill.queries.inputs import read_catalog, read_shows
from reelmill.queries.shared_sql import CATALOG
from reelmill.sources.tables import read_table


def parse_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each title's duration string into minutes and season counts."""
    parsed_df = cleaning.parse_duration(read_table(spark, data_dir, "titles"))
    return parsed_df.select("show_id", "duration", "duration_min", "duration_season")


PARSE_DURATION_SQL = f"WITH {CATALOG} SELECT show_id, duration, duration_min, duration_season FROM catalog"


def parse_date_added(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ``date_added`` as a date, keeping the raw string in ``date_text``."""
    df = read_table(spark, data_dir, "titles")
    return cleaning.parse_date_added(
        df.select("show_id", df.date_added.alias("date_text"), "date_added")
    )


PARSE_DATE_ADDED_SQL = (
    f"WITH {CATALOG} SELECT show_id, date_text, date_added FROM catalog"
)


def split_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each title's categories into an array."""
    return cleaning.split_categories(read_table(spark, data_dir, "titles")).select(
        "show_id", "listed_in"
    )


SPLIT_CATEGORIES_SQL = (
    "SELECT show_id, string_split(listed_in, ', ') AS listed_in FROM titles"
)


def clean_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all catalog rows with parsed durations, dates and categories."""
    catalog_df = read_catalog(spark, data_dir)
    return catalog_df.select(
        "type", "duration", "duration_min", "duration_season", "date_added", "listed_in"
    )


CLEAN_CATALOG_SQL = f"""
WITH {CATALOG} SELECT type, duration, duration_min, duration_season, date_added, listed_in FROM catalog
"""


def filter_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the raw catalog to movies and TV shows."""
    return cleaning.filter_types(read_table(spark, data_dir, "titles"))


FILTER_TYPES_SQL = "SELECT * FROM titles WHERE type IN ('Movie', 'TV Show')"


def catalog_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw catalog rows that fail each of eight data quality checks."""
    return quality.quality_report(read_table(spark, data_dir, "titles"))


CATALOG_QUALITY_REPORT_SQL = f"""
WITH {CATALOG}, checked AS (
    SELECT show_id IS NULL AS missing_id,
           count(show_id) OVER (PARTITION BY show_id) > 1 AS repeated_id,
           (type IN ('Movie', 'TV Show')) IS NOT TRUE AS unknown_type,
           date_added IS NULL AS bad_date,
           (regexp_matches(duration, '[0-9]') AND regexp_matches(duration, 'min|Season')) IS NOT TRUE AS bad_duration,
           regexp_full_match(release_year, '[0-9]+') IS NOT TRUE AS bad_release_year,
           coalesce(cast_list, '') = '' AS missing_cast,
           (list_unique(cast_items) < len(cast_items)) IS TRUE AS repeated_actor
    FROM catalog
)
SELECT check_name, count(*) FILTER (failed) AS nb_failed, count(*) AS nb_rows
FROM (UNPIVOT checked ON COLUMNS(*) INTO NAME check_name VALUE failed)
GROUP BY check_name
"""


def key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate catalog and movie ids, covering both exact duplicates and conflicting records."""
    keys = {"titles": "show_id", "movies": "id"}
    return quality.key_conflicts(
        {name: (read_table(spark, data_dir, name), key) for name, key in keys.items()}
    )


KEY_CONFLICTS_SQL = """
SELECT 'titles' AS source, show_id AS key_value, count(*) AS nb_rows, count(DISTINCT t) AS nb_variants
FROM titles t GROUP BY show_id HAVING count(show_id) > 1
UNION ALL
SELECT 'movies', id::TEXT, count(*), count(DISTINCT m) FROM movies m GROUP BY id HAVING count(id) > 1
"""


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the countries with the three highest title counts, separately for movies and TV shows."""
    return countries.top_countries(read_shows(spark, data_dir))


TOP_COUNTRIES_SQL = """
SELECT type, country, count(*) AS nb_titles, dense_rank() OVER (PARTITION BY type ORDER BY count(*) DESC)::INT AS rank
FROM (SELECT type, unnest(string_split(country, ', ')) AS country FROM titles WHERE type IN ('Movie', 'TV Show'))
GROUP BY type, country
QUALIFY rank <= 3
"""


def top_actors_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actors with the three highest title counts per production country."""
    return countries.top_actors_per_country(read_shows(spark, data_dir, spread=True))


TOP_ACTORS_PER_COUNTRY_SQL = f"""
WITH {CATALOG}
SELECT c.country, actor, count(DISTINCT show_id) AS nb_titles,
       dense_rank() OVER (PARTITION BY c.country ORDER BY nb_titles DESC)::INT AS rank
FROM shows, unnest(countries) c(country), unnest(actors) a(actor)
WHERE show_id IS NOT NULL
GROUP BY c.country, actor
QUALIFY rank <= 3
"""


def country_coproductions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shared title count and Jaccard similarity for each pair of co-producing countries."""
    return countries.coproductions(read_shows(spark, data_dir))


COUNTRY_COPRODUCTIONS_SQL = f"""
WITH {CATALOG},
totals AS (SELECT name, count(*) AS total FROM shows, unnest(countries) c(name) GROUP BY name),
pairs AS (
    SELECT country_1, country_2, count(*) AS nb_titles
    FROM shows, unnest(countries) a(country_1), unnest(countries) b(country_2)
    WHERE country_1 < country_2 GROUP BY ALL
)
SELECT pairs.*, nb_titles / (a.total + b.total - nb_titles) AS overlap
FROM pairs JOIN totals a ON a.name = country_1 JOIN totals b ON b.name = country_2
"""


def approx_actors_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct actor count per country and for the whole catalog."""
    return countries.approximate_actors_per_country(
        read_shows(spark, data_dir, spread=True)
    )


def avg_annual_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean number of titles per release year, excluding rows with a null ``date_added``."""
    return growth.average_annual_releases(read_shows(spark, data_dir))


AVG_ANNUAL_RELEASES_SQL = f"""
WITH {CATALOG}
SELECT avg(n) AS avg_productions
FROM (SELECT count(*) AS n FROM shows WHERE date_added IS NOT NULL GROUP BY release_year)
"""


def yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count titles added per year and fit a least-squares linear trend."""
    return growth.yearly_trend(read_shows(spark, data_dir))


_LINE_OVER_SERIES = """if(count(*) OVER series = 1, nb_added,
    regr_intercept(nb_added, year) OVER series + regr_slope(nb_added, year) OVER series * year)"""

YEARLY_TREND_SQL = f"""
WITH {CATALOG}
SELECT *, {_LINE_OVER_SERIES} AS regression_trend
FROM (SELECT year(date_added)::INT AS year, count(*) AS nb_added FROM shows WHERE date_added IS NOT NULL GROUP BY ALL)
WINDOW series AS ()
ORDER BY year
"""


def country_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count yearly additions and fit a linear trend per type and production country."""
    return growth.country_trends(read_shows(spark, data_dir))


COUNTRY_TRENDS_SQL = f"""
WITH {CATALOG}
SELECT *, {_LINE_OVER_SERIES} AS regression_trend
FROM (SELECT type, c.country, year(date_added)::INT AS year, count(*) AS nb_added
      FROM shows, unnest(countries) c(country) WHERE date_added IS NOT NULL GROUP BY ALL)
WINDOW series AS (PARTITION BY type, country)
"""


def additions_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next year's additions for each category, with a backtest on its latest year."""
    return growth.additions_forecast(read_shows(spark, data_dir))


ADDITIONS_FORECAST_SQL = f"""
WITH {CATALOG}, points AS (
    SELECT category, year(date_added)::INT AS x, count(*) AS y, max(x) OVER (PARTITION BY category) AS last_year,
           nullif(x, last_year) AS earlier_x
    FROM shows, unnest(categories) c(category) WHERE date_added IS NOT NULL GROUP BY category, x
)
SELECT category, last_year, arg_max(y, x) AS nb_added,
       if(count(earlier_x) = 1, regr_avgy(y, earlier_x),
          regr_intercept(y, earlier_x) + regr_slope(y, earlier_x) * last_year) AS backtest,
       if(count(*) = 1, avg(y), regr_intercept(y, x) + regr_slope(y, x) * (last_year + 1)) AS forecast
FROM points GROUP BY category, last_year
"""


def monthly_catalog_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly additions and cumulative catalog size, separately for movies and TV shows."""
    return growth.monthly_growth(read_shows(spark, data_dir))


MONTHLY_CATALOG_GROWTH_SQL = f"""
WITH {CATALOG},
added AS (SELECT type, date_trunc('month', date_added)::DATE AS month, count(*) AS n FROM shows GROUP BY ALL),
months AS (
    SELECT type, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM added GROUP BY type
)
SELECT type, month, coalesce(n, 0) AS nb_added, sum(n) OVER (PARTITION BY type ORDER BY month)::BIGINT AS catalog_size
FROM months LEFT JOIN added USING (type, month)
"""


def category_duration_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max, mean and exact median of movie durations and season counts per category."""
    return durations.category_duration_profile(read_catalog(spark, data_dir))


CATEGORY_DURATION_PROFILE_SQL = f"""
WITH {CATALOG}
SELECT type, category, count(*) AS nb_titles, min(length) AS min_length, quantile_disc(length, 0.5) AS median_length,
       avg(length) AS mean_length, max(length) AS max_length
FROM (SELECT type, unnest(categories) AS category, if(type = 'Movie', duration_min, duration_season) AS length
      FROM shows)
WHERE length IS NOT NULL
GROUP BY type, category
"""


def long_movies_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movies at or above the median duration for their release year."""
    return durations.long_movies_per_year(read_catalog(spark, data_dir))


LONG_MOVIES_PER_YEAR_SQL = f"""
WITH {CATALOG}
SELECT show_id, exact_year AS release_year, duration_min, quantile_disc(duration_min, 0.5) OVER peers AS median_min,
       (duration_min - min(duration_min) OVER peers)
           / nullif(max(duration_min) OVER peers - min(duration_min) OVER peers, 0) AS scaled_duration
FROM catalog
WHERE type = 'Movie' AND duration_min IS NOT NULL AND exact_year IS NOT NULL
WINDOW peers AS (PARTITION BY exact_year)
QUALIFY duration_min >= median_min
"""


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of movie duration per production country."""
    return durations.approximate_duration_quantiles(read_catalog(spark, data_dir))
