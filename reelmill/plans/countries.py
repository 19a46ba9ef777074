"""Statistics by production country. A title counts toward every country it lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_remove,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode_outer,
    zeroifnull,
)

from reelmill.functions.text import split_list
from reelmill.operators.groups import distinct_groups, explode_memberships
from reelmill.operators.joins import lookup_join
from reelmill.operators.pairs import pair_counts
from reelmill.operators.ranking import top_per_group, top_scores_per_group
from reelmill.plans.cleaning import split_distinct_names
from reelmill.runtime.scratch import Checkpoint

# 2**14 HyperLogLog registers give a standard error of 0.8% in at most 16 KB per country.
_SKETCH_PRECISION = 14


def top_countries(shows: DataFrame, k: int = 3) -> DataFrame:
    """Return the countries with the ``k`` highest title counts per type. Ties share a rank."""
    return rank_countries(count_countries(shows), k)


def count_countries(shows: DataFrame) -> DataFrame:
    """Count titles per type and country from the raw country lists. Supports streaming input."""
    title_countries = shows.select(
        "type", explode(split_list("country")).alias("country")
    )
    return title_countries.groupBy("type", "country").agg(count("*").alias("nb_titles"))


def rank_countries(counts: DataFrame, k: int = 3) -> DataFrame:
    """Rank the output of ``count_countries`` and keep rows with the ``k`` highest counts per type."""
    return top_per_group(counts, ["type"], [desc("nb_titles")], k, keep_ties=True)


def top_actors_per_country(shows: DataFrame, k: int = 3) -> DataFrame:
    """Return the actors with the ``k`` highest distinct title counts per country, including ties."""
    counts = (
        shows.filter(col("show_id").isNotNull())
        .select(
            "show_id",
            "cast_list",
            explode(split_distinct_names("country")).alias("country"),
        )
        .select(
            "show_id",
            "country",
            explode(split_distinct_names("cast_list")).alias("actor"),
        )
        .groupBy("country", "actor")
        .agg(count_distinct("show_id").alias("nb_titles"))
    )
    return top_scores_per_group(counts, ["country"], "nb_titles", k)


def coproductions(shows: DataFrame) -> DataFrame:
    """Return co-producing country pairs with their shared title count and Jaccard similarity."""
    memberships = explode_memberships(
        distinct_groups(shows, split_distinct_names("country"))
    )
    totals = Checkpoint(
        memberships.groupBy("member").agg(F.sum("weight").alias("total"))
    )
    pairs = pair_counts(memberships.withColumn("occurrences", lit(1)), totals.rows)
    for side in ("1", "2"):
        pairs = lookup_join(
            pairs, totals.renamed(f"member_{side}", f"total_{side}"), [f"member_{side}"]
        )
    nb_shared = col("count")
    return pairs.select(
        col("member_1").alias("country_1"),
        col("member_2").alias("country_2"),
        nb_shared.alias("nb_titles"),
        (nb_shared / (col("total_1") + col("total_2") - nb_shared)).alias("overlap"),
    )


def approximate_actors_per_country(shows: DataFrame) -> DataFrame:
    """Compute exact title counts and approximate distinct actor counts per country.

    The row with a null country holds the grand total. Only fixed-size sketches are shuffled,
    not actor names.
    """
    grouping_keys = array_append(
        coalesce(split_distinct_names("country"), array()), lit(None)
    )
    credits = (
        shows.select(
            "country", array_remove(split_list("cast_list"), "").alias("actors")
        )
        .select("actors", explode(grouping_keys).alias("country"))
        .select("country", posexplode_outer("actors").alias("billing", "actor"))
    )
    # Guarantee a grand total even for an empty catalog. This row counts as neither a title nor an actor.
    placeholder_row = shows.sparkSession.range(1, numPartitions=1).select(
        lit(None), lit(-1), lit(None)
    )
    by_country = credits.union(placeholder_row).groupBy("country")
    return by_country.agg(
        count_if(zeroifnull("billing") == 0).alias("nb_titles"),
        hll_sketch_estimate(hll_sketch_agg("actor", _SKETCH_PRECISION)).alias(
            "approx_actors"
        ),
    )
