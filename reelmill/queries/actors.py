"""Queries for actor statistics, collaborations and graph analysis."""

from pyspark.sql import DataFrame, SparkSession

from reelmill.plans import actors, collaborations, network
from reelmill.queries.inputs import read_shows
from reelmill.queries.shared_sql import CATALOG


def actor_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct titles, movie credits, TV credits and distinct genres per actor."""
    return actors.actor_stats(read_shows(spark, data_dir, spread=True))


ACTOR_STATS_SQL = f"""
WITH {CATALOG}
SELECT actor, count(DISTINCT show_id) AS total_contents,
       count(*) FILTER (type = 'Movie') AS nb_movies, count(*) FILTER (type = 'TV Show') AS nb_tv_shows,
       nullif(list_unique(flatten(list(listed_in))), 0)::BIGINT AS genre_diversity
FROM shows, unnest(cast_items) a(actor)
GROUP BY actor
"""


def actor_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each actor's first, last and peak release year, number of active years and longest gap."""
    return actors.actor_careers(read_shows(spark, data_dir, spread=True))


ACTOR_CAREERS_SQL = f"""
WITH {CATALOG}, years AS (
    SELECT actor, exact_year AS year, count(DISTINCT show_id) AS nb_titles,
           year - lag(year) OVER (PARTITION BY actor ORDER BY year) AS gap
    FROM shows, unnest(actors) a(actor)
    WHERE show_id IS NOT NULL AND exact_year IS NOT NULL
    GROUP BY actor, year
)
SELECT actor, min(year) AS first_year, max(year) AS last_year, count(*) AS nb_active_years, max(gap) AS longest_gap,
       first(year ORDER BY nb_titles DESC, year) AS peak_year
FROM years GROUP BY actor
"""


def actor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent actor pairs, treating each catalog row as a separate title."""
    return collaborations.top_actor_pairs(read_shows(spark, data_dir))


ACTOR_PAIRS_SQL = f"""
WITH {CATALOG}
SELECT actor_1, actor_2, count(*) AS nb_collaborations
FROM shows, unnest(cast_items) a(actor_1), unnest(cast_items) b(actor_2)
WHERE actor_1 < actor_2
GROUP BY ALL ORDER BY nb_collaborations DESC, actor_1, actor_2 LIMIT 10
"""


def actor_pairs_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent actor pairs, treating rows with the same ``show_id`` as one title."""
    return collaborations.top_actor_pairs_by_id(
        read_shows(spark, data_dir, spread=True)
    )


ACTOR_PAIRS_JOIN_SQL = f"""
WITH {CATALOG}, credits AS (SELECT show_id, unnest(cast_items) AS actor FROM shows)
SELECT a.actor AS actor_1, b.actor AS actor_2, count(*) AS nb_collaborations
FROM credits a JOIN credits b ON a.show_id = b.show_id AND a.actor < b.actor
GROUP BY ALL ORDER BY nb_collaborations DESC, actor_1, actor_2 LIMIT 10
"""


def approx_actor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the ten most frequent actor pairs using a search with early stopping."""
    return collaborations.approximate_top_actor_pairs(read_shows(spark, data_dir))


def actor_top_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each actor's three most frequent collaborators and total collaborator count."""
    return collaborations.top_partners(read_shows(spark, data_dir))


ACTOR_TOP_PARTNERS_SQL = f"""
WITH {CATALOG}
SELECT actor, partner, row_number() OVER (PARTITION BY actor ORDER BY count(*) DESC, partner)::INT AS rank,
       count(*) AS nb_collaborations, count(*) OVER (PARTITION BY actor) AS nb_partners
FROM shows, unnest(actors) a(actor), unnest(actors) b(partner)
WHERE actor <> partner
GROUP BY actor, partner
QUALIFY rank <= 3
"""


def similar_titles_by_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find title pairs with at least three shared actors and a cast Jaccard similarity of at least 0.5."""
    return collaborations.similar_titles(read_shows(spark, data_dir, spread=True))


SIMILAR_TITLES_BY_CAST_SQL = f"""
WITH {CATALOG}, credits AS (
    SELECT show_id, actor, count(*) OVER (PARTITION BY show_id) AS size
    FROM shows, unnest(actors) a(actor) GROUP BY show_id, actor
)
SELECT a.show_id AS show_id_1, b.show_id AS show_id_2, count(*) AS nb_shared,
       nb_shared / (a.size + b.size - nb_shared) AS similarity
FROM credits a JOIN credits b ON a.actor = b.actor AND a.show_id < b.show_id
GROUP BY a.show_id, b.show_id, a.size, b.size
HAVING nb_shared >= 3 AND similarity >= 0.5
"""


def actor_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the collaboration graph, where shared titles link actors."""
    return network.actor_components(read_shows(spark, data_dir))


def actor_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each actor's PageRank in the weighted collaboration graph, to within 1%."""
    return network.actor_influence(read_shows(spark, data_dir))


def actor_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each actor's degrees of separation from the most active actor."""
    return network.actor_separation(read_shows(spark, data_dir))


def actor_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each actor to a community, a densely connected group in the collaboration graph."""
    return network.actor_communities(read_shows(spark, data_dir))


def community_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each community's size, most active actor, cohesion and modularity contribution."""
    return network.community_profiles(read_shows(spark, data_dir))


def collaboration_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the three most likely new collaborators for each actor."""
    return network.collaboration_suggestions(read_shows(spark, data_dir))
