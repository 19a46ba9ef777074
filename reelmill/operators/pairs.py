"""Co-occurrence counts for members of groups.

A group of m members has m(m-1)/2 pairs, so these operators first prune members that cannot affect
the result, then pair the rest with a tiled self-join. All counts are exact.

Members are *equivalent* if they belong to the same groups with the same occurrence counts, so a few
representatives can replace a whole equivalence class. Large overlapping groups reduce to a few such classes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from reelmill.operators.graph.partners import frequent_partners
from reelmill.operators.groups import explode_memberships, unordered_hash
from reelmill.operators.joins import lookup_join, shuffle_join, tiled_join
from reelmill.operators.ranking import top_per_group
from reelmill.runtime.scratch import Checkpoint, Measured, materialize, measure
from reelmill.runtime.settings import TILE_ROWS

# Initial candidate count for the top-pairs search. The set grows until no excluded member can reach the top k.
_INITIAL_CANDIDATES = 1000


def pair_counts(memberships: DataFrame, num_members: int) -> DataFrame:
    """Return the co-occurrence ``count`` of each pair ``member_1 < member_2`` that shares a group.

    ``memberships`` has one row per ``group`` and ``member`` and covers ``num_members`` members. Each
    group contributes its ``weight`` times the ``occurrences`` of both members.
    """
    fits_one_tile = num_members <= TILE_ROWS.of(memberships.sparkSession)
    memberships = memberships.select("group", "weight", "member", "occurrences")
    memberships = memberships if fits_one_tile else materialize(memberships)
    left = memberships.toDF("group", "weight", "member_1", "occurrences_1")
    right = memberships.drop("weight").toDF("group", "member_2", "occurrences_2")
    return (
        (
            shuffle_join(left, right, ["group"])
            if fits_one_tile
            else tiled_join(left, right, "group")
        )
        .filter(col("member_1") < col("member_2"))
        .groupBy("member_1", "member_2")
        .agg(
            F.sum(col("weight") * col("occurrences_1") * col("occurrences_2")).alias(
                "count"
            )
        )
    )


def top_pairs(groups: DataFrame, k: int, slack: int = 0) -> DataFrame:
    """Return the ``k`` most frequent pairs in a groups table, ordered by ``count`` and then by name.

    A member listed twice in a group doubles its pair counts for that group. A positive ``slack`` lets
    the search stop early; an omitted pair's count may then exceed a returned one by less than ``slack``.
    """
    max_occurrences = col("size") - array_size(array_distinct("members")) + 1
    memberships = explode_memberships(
        groups.withColumn("peak", max_occurrences)
    ).withColumn("occurrences", lit(1))
    return _search_top_pairs(memberships, k, slack)


def top_pairs_from_rows(
    df: DataFrame, group_col: str, member_col: str, k: int
) -> DataFrame:
    """Compute ``top_pairs`` for a table with one member per row, grouped by ``group_col``."""
    memberships = materialize(
        df.filter(col(group_col).isNotNull())
        .groupBy(col(group_col).alias("group"), col(member_col).alias("member"))
        .agg(count("*").alias("occurrences"))
    )
    peaks = (
        memberships.filter(col("occurrences") > 1)
        .groupBy("group")
        .agg(F.max("occurrences").alias("peak"))
    )
    memberships = lookup_join(memberships, Checkpoint(peaks), ["group"], "left").fillna(
        {"peak": 1}
    )
    return _search_top_pairs(memberships.withColumn("weight", lit(1)), k, slack=0)


def _search_top_pairs(memberships: DataFrame, k: int, slack: int) -> DataFrame:
    """Count pairs among candidates, expanding the set until no excluded member can reach the top ``k``.

    No member occurs in a group more than ``peak`` times, which gives an upper bound on each member's
    pair counts. Members with the highest bounds become candidates first.
    """
    upper_bound = F.sum(col("weight") * col("occurrences") * col("peak"))
    class_hash = unordered_hash("group", "occurrences")
    bounds = memberships.groupBy("member").agg(
        upper_bound.alias("bound"), class_hash.alias("twin_class")
    )
    order_by = [desc("count"), "member_1", "member_2"]

    ranked_members = bounds.drop("twin_class").orderBy(desc("bound"), "member")
    candidates = Checkpoint(
        ranked_members.limit(_INITIAL_CANDIDATES), low=F.min("bound")
    )
    excluded_bound = (
        candidates.metrics["low"] if candidates.rows == _INITIAL_CANDIDATES else 0
    )
    while True:
        candidate_rows = _get_candidate_memberships(memberships, candidates)
        top_k = Checkpoint(
            pair_counts(candidate_rows, candidates.rows).orderBy(*order_by).limit(k),
            low=F.min("count"),
        )
        prune_threshold = top_k.metrics["low"] + slack - 1 if top_k.rows == k else 0
        if excluded_bound <= prune_threshold:
            return top_k.frame.orderBy(*order_by)
        excluded_bound = max(prune_threshold, excluded_bound // 4)
        top_k.discard()
        # Ties break by name, so only the first k + 1 members of an equivalence class can reach the top k.
        expanded = top_per_group(
            bounds.filter(col("bound") > excluded_bound),
            ["twin_class"],
            ["member"],
            k + 1,
        )
        candidates = candidates.succeed(expanded.select("member"))


def _get_candidate_memberships(
    memberships: DataFrame, candidates: Measured
) -> DataFrame:
    """Return one row per group and candidate member, with occurrences summed."""
    candidate_rows = lookup_join(memberships, candidates, ["member"])
    return candidate_rows.groupBy("group", "weight", "member").agg(
        F.sum("occurrences").alias("occurrences")
    )


def _recurring_pairs(memberships: DataFrame, largest_groups: DataFrame) -> DataFrame:
    """Return pairs ``member_1 < member_2`` that share at least two groups, with ``nb_groups`` and total ``count``.

    ``largest_groups`` lists the members to pair and the ``largest`` group of each. A qualifying pair always
    shares a group that is neither member's largest. Each member's largest group is therefore excluded from
    the self-join, and one lookup per pair checks the only shared group that could have been missed.
    """
    pruned = lookup_join(memberships, Checkpoint(largest_groups), ["member"]).filter(
        col("group") != col("largest.group")
    )
    pruned = materialize(pruned.select("group", "weight", "member", "largest"))

    left = pruned.toDF("group", "weight", "member_1", "largest_1")
    right = pruned.drop("weight").toDF("group", "member_2", "largest_2")
    probe_group = least("largest_1", "largest_2")
    probe_member = when(col("largest_1") < col("largest_2"), col("member_2")).otherwise(
        col("member_1")
    )
    candidates = (
        tiled_join(left, right, "group")
        .filter(col("member_1") < col("member_2"))
        .groupBy(
            "member_1",
            "member_2",
            probe_member.alias("guest"),
            probe_group["group"].alias("missed_group"),
            probe_group["weight"].alias("missed_weight"),
        )
        .agg(count("*").alias("nb_groups"), F.sum("weight").alias("count"))
    )

    membership_lookup = memberships.select("group", "member", lit(1)).toDF(
        "missed_group", "guest", "hit"
    )
    hit = zeroifnull("hit")
    return (
        shuffle_join(candidates, membership_lookup, ["missed_group", "guest"], "left")
        .select(
            "member_1",
            "member_2",
            (col("nb_groups") + hit).alias("nb_groups"),
            (col("count") + hit * col("missed_weight")).alias("count"),
        )
        .filter(col("nb_groups") > 1)
    )


def top_partners(groups: DataFrame, k: int) -> DataFrame:
    """Return each ``member``'s ``k`` most frequent partners, with ``rank``, ``count`` and ``nb_partners``.

    Members must be distinct within a group. Groups that fit in one tile are paired exhaustively. Members
    of larger groups are processed separately, using every group they belong to.
    """
    is_large_group = col("size") > TILE_ROWS.of(groups.sparkSession)
    regular_partners = frequent_partners(
        groups.filter(~is_large_group & (col("size") > 1)), k
    )
    skewed_members = Checkpoint(
        explode_memberships(groups.filter(is_large_group)).select("member").distinct()
    )
    if not skewed_members.rows:
        return regular_partners
    group_keys = Checkpoint(
        lookup_join(explode_memberships(groups), skewed_members, ["member"])
        .select("group")
        .distinct()
    )
    skewed_partners = materialize(
        _top_partners_by_class(
            materialize(lookup_join(groups, group_keys, ["group"])), k
        )
    )
    return lookup_join(
        materialize(regular_partners), skewed_members, ["member"], "anti"
    ).union(lookup_join(skewed_partners, skewed_members, ["member"]))


def _top_partners_by_class(groups: DataFrame, k: int) -> DataFrame:
    """Compute ``top_partners`` for groups of any size, once per equivalence class, keyed by its smallest name.

    Ties break by name, so only the first ``k + 1`` names of a group or of a recurring partner class can
    rank. The partner count is the number of co-occurrences minus the duplicates.
    """
    memberships = explode_memberships(
        groups.withColumn("names", F.slice("members", 1, k + 1))
    )
    # An equivalence class is a subset of a group, so its member list fits in one row.
    classes = materialize(
        memberships.groupBy("member")
        .agg(
            unordered_hash("group").alias("twin_class"),
            count("*").alias("nb_groups"),
            F.sum("weight").alias("count"),
            F.max(struct("size", "group", "weight")).alias("largest"),
        )
        .groupBy("twin_class", "nb_groups", "count", "largest")
        .agg(
            F.min("member").alias("member"),
            sort_array(collect_list("member")).alias("twins"),
        )
    )
    multi_group = classes.filter(col("nb_groups") > 1)
    recurring = _recurring_pairs(memberships, multi_group.select("member", "largest"))
    both_directions = array(
        struct(col("member_1").alias("member"), col("member_2").alias("met")),
        struct(col("member_2").alias("member"), col("member_1").alias("met")),
    )
    directed_pairs = materialize(recurring).select(
        inline(both_directions), "nb_groups", "count"
    )
    directed_pairs = directed_pairs.union(
        multi_group.select("member", "member", "nb_groups", "count")
    )
    class_members = multi_group.select(
        "member", F.slice("twins", 1, k + 1), array_size("twins")
    ).toDF("met", "names", "size")

    # Each row adds co-occurrences to a class or subtracts duplicates, and lists candidate partner names.
    class_memberships = lookup_join(
        memberships, measure(classes.select("member")), ["member"]
    )
    cooccurrences = materialize(
        class_memberships.select(
            "member", "names", col("weight").alias("count"), col("size").alias("change")
        ).union(
            lookup_join(directed_pairs, measure(class_members), ["met"]).select(
                "member", "names", "count", col("size") * (1 - col("nb_groups"))
            )
        )
    )
    candidates = cooccurrences.select(
        "member", explode("names").alias("partner"), "count"
    )
    candidates = candidates.groupBy("member", "partner").agg(
        F.max("count").alias("count")
    )
    ranked = top_per_group(candidates, ["member"], [desc("count"), "partner"], k + 1)
    ranked = ranked.groupBy("member").agg(
        sort_array(collect_list(struct("rank", "partner", "count"))).alias("best")
    )
    totals = cooccurrences.groupBy("member").agg(
        (F.sum("change") - 1).alias("nb_partners")
    )

    by_class = shuffle_join(
        shuffle_join(ranked, totals, ["member"]),
        classes.select("member", "twins"),
        ["member"],
    )
    partners = F.slice(
        F.filter("best", lambda candidate: candidate["partner"] != col("member")), 1, k
    )
    return (
        by_class.select(explode("twins").alias("member"), "best", "nb_partners")
        .select("member", "nb_partners", posexplode(partners).alias("place", "offer"))
        .select(
            "member",
            "offer.partner",
            (col("place") + 1).alias("rank"),
            "offer.count",
            "nb_partners",
        )
    )
