"""Per-actor credit statistics and career timelines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_position,
    array_prepend,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lag,
    lit,
    max_by,
    nullifzero,
    posexplode_outer,
    struct,
    zeroifnull,
)

from reelmill.functions.dates import exact_year
from reelmill.functions.text import split_list
from reelmill.plans.cleaning import MOVIE, TV_SHOW, split_distinct_names

_BITS_PER_WORD = 64


def actor_stats(shows: DataFrame) -> DataFrame:
    """Count each actor's distinct titles, movie credits, TV credits and distinct genres (null if none)."""
    distinct_facts = (
        build_actor_facts(shows, most_common_genres(shows).first().genres)
        .groupBy("actor", "is_title", "value")
        .agg(
            F.sum("nb_movies").alias("nb_movies"),
            F.sum("nb_tv_shows").alias("nb_tv_shows"),
            bit_or("genre_bits").alias("genre_bits"),
        )
    )
    return aggregate_actor_facts(distinct_facts)


def most_common_genres(shows: DataFrame) -> DataFrame:
    """Return one row with a ``genres`` array of the most frequent genres, limited to the bitmask width."""
    counts = shows.select(explode("listed_in").alias("genre")).groupBy("genre").count()
    return (
        counts.orderBy(desc("count"))
        .limit(_BITS_PER_WORD)
        .agg(collect_list("genre").alias("genres"))
    )


def build_actor_facts(shows: DataFrame, common_genres: Sequence[str]) -> DataFrame:
    """Explode each raw cast entry into one title row plus one row per rare genre.

    The title row holds the credit and a bitmask of ``common_genres``, so those genres can be
    deduplicated without extra rows. Titles and rare genres share the ``value`` column, so a single
    shuffle deduplicates both.
    """
    common_genre_array = lit(list(common_genres)).cast("array<string>")

    def set_genre_bit(bitmask: Column, genre: Column) -> Column:
        position = array_position(common_genre_array, genre).cast("int")
        return bitmask.bitwiseOR(
            call_function("shiftleft", (position > 0).cast("long"), position - 1)
        )

    rare_genres = F.filter(
        "listed_in", lambda genre: ~array_contains(common_genre_array, genre)
    )
    encoded_titles = shows.select(
        "type",
        "cast_list",
        aggregate("listed_in", lit(0).cast("long"), set_genre_bit).alias("genre_bits"),
        array_prepend(coalesce(rare_genres, array()), col("show_id")).alias("values"),
    )
    is_title = col("position") == 0
    return (
        encoded_titles.withColumn("actor", explode(split_list("cast_list")))
        .select("*", posexplode_outer("values").alias("position", "value"))
        .select(
            "actor",
            is_title.alias("is_title"),
            "value",
            "genre_bits",
            (is_title & (col("type") == MOVIE)).cast("long").alias("nb_movies"),
            (is_title & (col("type") == TV_SHOW)).cast("long").alias("nb_tv_shows"),
        )
    )


def aggregate_actor_facts(facts: DataFrame) -> DataFrame:
    """Aggregate ``build_actor_facts`` rows into per-actor statistics.

    Non-null values must already be deduplicated per actor. Supports streaming input.
    """
    has_value = col("value").isNotNull()
    is_title = col("is_title")
    nb_genres = bit_count(bit_or(zeroifnull("genre_bits"))) + count_if(
        has_value & ~is_title
    )
    totals = facts.groupBy("actor").agg(
        count_if(has_value & is_title).alias("total_contents"),
        F.sum("nb_movies").alias("nb_movies"),
        F.sum("nb_tv_shows").alias("nb_tv_shows"),
        nb_genres.alias("genre_diversity"),
    )
    return totals.withColumn("genre_diversity", nullifzero("genre_diversity"))


def actor_careers(shows: DataFrame) -> DataFrame:
    """Return each actor's first, last and peak release year, number of active years and longest gap."""
    year = col("year")
    active_years = (
        shows.select("show_id", "cast_list", exact_year("release_year").alias("year"))
        .dropna()
        .select(
            "show_id", year, explode(split_distinct_names("cast_list")).alias("actor")
        )
        .groupBy("actor", year)
        .agg(count_distinct("show_id").alias("nb_titles"))
    )
    gap = year - lag(year).over(Window.partitionBy("actor").orderBy(year))
    return (
        active_years.withColumn("gap", gap)
        .groupBy("actor")
        .agg(
            F.min(year).alias("first_year"),
            F.max(year).alias("last_year"),
            count("*").alias("nb_active_years"),
            F.max("gap").alias("longest_gap"),
            max_by(year, struct("nb_titles", -year)).alias("peak_year"),
        )
    )
