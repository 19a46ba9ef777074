"""Actor co-occurrence and cast-based title similarity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode

from reelmill.functions.text import split_list
from reelmill.operators import pairs
from reelmill.operators.groups import distinct_groups
from reelmill.operators.similarity import find_similar_sets
from reelmill.plans.cleaning import split_distinct_names


def build_cast_groups(shows: DataFrame) -> DataFrame:
    """Build the groups table from cast lists, dropping empty and duplicate names within each row."""
    return distinct_groups(shows, split_distinct_names("cast_list"))


def top_actor_pairs(shows: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent actor pairs in the raw cast lists, treating each row as a title."""
    top_pairs = pairs.top_pairs(distinct_groups(shows, split_list("cast_list")), k)
    return top_pairs.toDF("actor_1", "actor_2", "nb_collaborations")


def top_actor_pairs_by_id(shows: DataFrame, k: int = 10) -> DataFrame:
    """Like ``top_actor_pairs``, but merge the casts of rows with the same ``show_id`` into one title."""
    credits = shows.select("show_id", explode(split_list("cast_list")).alias("actor"))
    return pairs.top_pairs_from_rows(credits, "show_id", "actor", k).toDF(
        "actor_1", "actor_2", "nb_collaborations"
    )


def approximate_top_actor_pairs(
    shows: DataFrame, k: int = 10, error: float = 4e-6
) -> DataFrame:
    """Return the approximate top ``k`` actor pairs.

    No omitted pair exceeds a returned pair by more than ``error`` times the total collaboration
    count. Actors with fewer titles than that margin can be pruned, which limits the search to
    about ``1 / error`` actors regardless of catalog size.
    """
    groups = build_cast_groups(shows)
    total = (
        groups.agg(F.sum(col("weight") * col("size") * (col("size") - 1) / 2)).first()[
            0
        ]
        or 0
    )
    return pairs.top_pairs(groups, k, slack=1 + int(error * total)).toDF(
        "actor_1", "actor_2", "approx_collaborations"
    )


def top_partners(shows: DataFrame, k: int = 3) -> DataFrame:
    """Return each actor's ``k`` most frequent partners and total partner count."""
    return pairs.top_partners(build_cast_groups(shows), k).select(
        col("member").alias("actor"),
        "partner",
        "rank",
        col("count").alias("nb_collaborations"),
        "nb_partners",
    )


def similar_titles(
    shows: DataFrame, min_shared: int = 3, min_similarity: float = 0.5
) -> DataFrame:
    """Find all pairs of titles with similar casts, merging the casts of rows with the same ``show_id``."""
    credits = shows.select(
        "show_id", explode(split_distinct_names("cast_list")).alias("actor")
    )
    similar_pairs = find_similar_sets(
        credits, "show_id", "actor", min_shared, min_similarity
    )
    return similar_pairs.toDF("show_id_1", "show_id_2", "nb_shared", "similarity")
