"""Link prediction with a degree-corrected block model (Karrer and Newman, 2011)."""

from collections.abc import Callable
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    asc,
    asc_nulls_last,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    explode_outer,
    expr,
    floor,
    get,
    getbit,
    inline,
    isnotnull,
    least,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from reelmill.operators.graph.blocks import (
    GroupBlock,
    MemberBlock,
    BipartiteGraph,
    cached_network,
)
from reelmill.operators.graph.communities import (
    NO_LABEL,
    community_edge_weights,
    labels_from_table,
    labelled_members,
)
from reelmill.operators.groups import explode_memberships
from reelmill.operators.joins import lookup_join, shuffle_join
from reelmill.operators.parcels import Inbox, BlockOutput, to_messages, reduce_by_key
from reelmill.operators.ranking import number_rows, top_per_group
from reelmill.runtime.scratch import Checkpoint, Measured, materialize, measure

# Existing neighbours are tracked in bitmasks, one per block of this many ranking positions.
_BLOCK = 32

# The search depth is multiplied by this factor whenever too few candidates are found.
_DEPTH_GROWTH_FACTOR = 16


def suggest_partners(groups: DataFrame, communities: Measured, k: int) -> DataFrame:
    """Run ``predict_links`` on a groups table, given a table of each ``member``'s community ``label``."""
    with cached_network(groups) as graph:
        return predict_links(graph, labels_from_table(graph, communities.frame), k)


def predict_links(graph: BipartiteGraph, labels: DataFrame, k: int) -> DataFrame:
    """Return each ``member``'s ``k`` most likely partners among all non-neighbours, with ``score`` and ``rank``.

    In the model, a member's next partner comes from their own community at the same rate as that
    community's past partners did, and otherwise from the whole graph. Within either pool, a partner
    is sampled in proportion to their past activity. ``score`` is the resulting probability.

    All members of a pool therefore share one ranking, and the best candidates are exactly the top
    non-neighbours in the community and global rankings. Pairs of members, or of their partners,
    are never enumerated.
    """
    members = Checkpoint(
        labelled_members(graph, labels), total=F.sum("activity"), most=F.max("activity")
    )
    cohesion = (col("inside") + 1) / (col("strength") + 2)
    rates = community_edge_weights(graph, labels).select(
        "label",
        (cohesion / col("presence")).alias("community_rate"),
        ((1 - cohesion) / lit(members.metrics["total"])).alias("network_rate"),
    )

    # The global ranking is needed only if its top member could match or beat the k-th community candidate.
    kth_score = get("peers", k - 1)["activity"] * (
        col("community_rate") + col("network_rate")
    )
    needs_global_ranking = zeroifnull(kth_score) <= lit(members.metrics["most"]) * col(
        "network_rate"
    )
    initial_results, global_ranking = _search_top_ranked(
        graph, labels, members, rates, k
    )
    global_candidates = when(
        needs_global_ranking, _first_non_neighbours("stars", "known_stars", k)
    ).otherwise(array())
    needs_community_search = (size("peers") < k) & col("is_full")
    needs_global_search = (
        needs_global_ranking
        & (_BLOCK - bit_count("known_stars") < k)
        & lit(members.rows > _BLOCK)
    )
    results = (
        materialize(initial_results)
        .withColumn("stars", global_ranking)
        .withColumn("stars", global_candidates)
    )

    remaining = Checkpoint(
        results.filter(needs_community_search | needs_global_search),
        peers=count_if(needs_community_search),
    )
    if remaining.metrics["peers"]:
        deeper_results = _search_communities(
            graph, members, remaining.frame.filter(needs_community_search), k
        )
        remaining = remaining.succeed(
            _merge_deeper_results(remaining.frame, "peers", deeper_results)
        )
    if not remaining.frame.filter(needs_global_search).isEmpty():
        deeper_results = _search_graph(
            graph, members, remaining.frame.filter(needs_global_search), k
        )
        remaining = remaining.succeed(
            _merge_deeper_results(remaining.frame, "stars", deeper_results)
        )

    def score_candidate(candidate: Column) -> Column:
        rate = when(
            candidate["label"] == col("label"), col("community_rate")
        ).otherwise(0) + col("network_rate")
        return struct(
            (-candidate["activity"] * rate).alias("minus_score"),
            candidate["member"].alias("partner"),
        )

    top_candidates = F.slice(
        sort_array(
            array_distinct(transform(concat("peers", "stars"), score_candidate))
        ),
        1,
        k,
    )
    return (
        results.filter(~(needs_community_search | needs_global_search))
        .unionByName(remaining.frame)
        .select("member", posexplode_outer(top_candidates).alias("place", "offer"))
        .filter(isnotnull("place"))
        .select("member", "offer.partner", -col("offer.minus_score"), col("place") + 1)
        .toDF("member", "partner", "score", "rank")
    )


def _order_by_activity() -> list[Column]:
    return [desc("activity"), asc("member")]


def _first_non_neighbours(ranking: Column | str, mask_column: str, k: int) -> Column:
    """Return the first ``k`` entries of ``ranking`` whose bit is not set in ``mask_column``."""
    return F.slice(
        F.filter(ranking, lambda _, position: getbit(mask_column, position) == 0), 1, k
    )


def _ranking_entries(ranking: Column | str, label: Column | None = None) -> Column:
    """Project ranking entries to ``member``, ``label`` and ``activity``. If given, ``label`` applies to all entries."""

    def project_entry(entry: Column) -> Column:
        entry_label = entry["label"] if label is None else label
        return struct(
            entry["member"].alias("member"),
            entry_label.alias("label"),
            entry["activity"].alias("activity"),
        )

    return transform(ranking, project_entry)


def _search_top_ranked(
    graph: BipartiteGraph,
    labels: DataFrame,
    members: Measured,
    rates: DataFrame,
    k: int,
) -> tuple[DataFrame, Column]:
    """Search the top ``_BLOCK`` entries of the community and global rankings, which suffices for nearly all members.

    Return the per-member results and the top of the global ranking. Each result row has the member's ``rates``,
    up to ``k`` community candidates (``peers``), whether the community ranking fills a block (``is_full``),
    and a bitmask of the member's neighbours in the global ranking (``known_stars``).
    """
    community_top = top_per_group(
        members.frame, ["label"], _order_by_activity(), _BLOCK
    )
    ranking = sort_array(
        collect_list(struct("rank", "member", "activity", "block", "index"))
    ).alias("roster")
    rankings = Checkpoint(
        shuffle_join(community_top.groupBy("label").agg(ranking), rates, ["label"])
    )
    community_top = rankings.frame.select(inline("roster"))
    global_top = materialize(
        members.frame.orderBy(*_order_by_activity())
        .limit(_BLOCK)
        .withColumn("pool", lit(""))
    )
    global_top = top_per_group(global_top, ["pool"], _order_by_activity(), _BLOCK)
    ranks = community_top.select("block", "index", "rank").union(
        global_top.select("block", "index", col("rank") + _BLOCK)
    )
    rank_messages = graph.members.apply(
        _send_ranks, labels, to_messages(ranks, "places")
    )
    mask_messages = graph.groups.apply(_mark_top_ranked_neighbours, rank_messages)
    neighbour_masks = graph.member_rows(
        _emit_neighbour_masks,
        mask_messages,
        labels,
        columns="label long, known long, known_stars long",
    )

    projected_ranking = arrays_zip(
        col("roster.member").alias("member"), col("roster.activity").alias("activity")
    )
    rankings = Measured(
        rankings.frame.withColumn("roster", projected_ranking),
        rankings.rows,
        rankings.size_bytes,
    )
    results = lookup_join(materialize(neighbour_masks), rankings, ["label"]).select(
        "member",
        *rates.columns,
        "known_stars",
        _ranking_entries(
            _first_non_neighbours("roster", "known", k), col("label")
        ).alias("peers"),
        (size("roster") == _BLOCK).alias("is_full"),
    )
    entries = global_top.orderBy("rank").select("member", "label", "activity")
    global_ranking = array(
        *[struct(*map(lit, entry)) for entry in entries.take(_BLOCK)]
    )
    return results, global_ranking.cast(ArrayType(entries.schema))


def _send_ranks(block: MemberBlock, inbox: Inbox) -> BlockOutput:
    """Send each member's label, community rank and global rank. Ranks outside the top ``_BLOCK`` are sent as 0."""
    ranks = np.zeros((2, len(block.presence)), np.int8)
    if "places" in inbox:
        index, encoded_ranks = inbox["places"]
        ranks[(encoded_ranks - 1) // _BLOCK, index] = (encoded_ranks - 1) % _BLOCK + 1
    return block.send(
        "places", inbox["labels"][0][block.members], *ranks[:, block.members]
    )


def _mark_top_ranked_neighbours(block: GroupBlock, inbox: Inbox) -> BlockOutput:
    labels, *ranks = (values[block.slots] for values in inbox["places"])
    labels = np.unique(labels, return_inverse=True)[1]
    group_label_keys = np.unique(
        block.groups * len(labels) + labels, return_inverse=True
    )[1]

    def build_masks(keys: np.ndarray, rank: np.ndarray) -> np.ndarray:
        masks_by_key = reduce_by_key(
            keys, (1 << rank.astype(int)) >> 1, len(keys), np.bitwise_or
        )
        return reduce_by_key(
            block.slots, masks_by_key[keys], block.cuts[-1], np.bitwise_or
        )

    return block.send(
        "met",
        build_masks(group_label_keys, ranks[0]),
        build_masks(block.groups, ranks[1]),
    )


def _emit_neighbour_masks(block: MemberBlock, inbox: Inbox) -> BlockOutput:
    columns = (
        *inbox["names"],
        *inbox["labels"],
        *[block.to_members(masks, np.bitwise_or) for masks in inbox["met"]],
    )
    labelled_rows = np.flatnonzero(columns[1] != NO_LABEL)
    yield dict(
        zip(
            ("member", "label", "known", "known_stars"),
            (column.take(labelled_rows) for column in columns),
            strict=True,
        )
    )


def _get_neighbourhood_memberships(
    graph: BipartiteGraph, query_members: DataFrame
) -> DataFrame:
    """Return all memberships of the groups that contain any of ``query_members``."""
    query_groups = Checkpoint(
        graph.with_member_values(query_members.select("member"))
        .select("group")
        .distinct()
    )
    return explode_memberships(
        lookup_join(graph.table, query_groups, ["group"])
    ).select("group", "member")


def _search_communities(
    graph: BipartiteGraph, members: Measured, query_members: DataFrame, k: int
) -> DataFrame:
    community_members = lookup_join(
        members.frame.drop("block", "index"),
        Checkpoint(query_members.select("label").distinct()),
        ["label"],
    )
    ranked = Checkpoint(
        number_rows(
            community_members.withColumn("pool", col("label")),
            ["pool"],
            _order_by_activity(),
        )
    )
    pools = measure(ranked.frame.select("member", "pool"))
    memberships = materialize(
        lookup_join(
            _get_neighbourhood_memberships(graph, query_members), pools, ["member"]
        )
    )
    query_members = lookup_join(
        ranked.frame, measure(query_members.select("member")), ["member"]
    )
    return _find_top_candidates(
        memberships,
        query_members,
        lambda depth: ranked.frame.filter(col("position") < depth),
        k,
    )


def _search_graph(
    graph: BipartiteGraph, members: Measured, query_members: DataFrame, k: int
) -> DataFrame:
    def get_top_members(depth: int) -> DataFrame:
        top_members = (
            members.frame.drop("block", "index")
            .orderBy(*_order_by_activity())
            .limit(depth)
        )
        return number_rows(
            top_members.withColumn("pool", lit("")), ["pool"], _order_by_activity()
        )

    memberships = materialize(
        _get_neighbourhood_memberships(graph, query_members)
    ).withColumn("pool", lit(""))
    query_members = query_members.select(
        "member", "label", lit("").alias("pool"), lit(members.rows).alias("group_size")
    )
    return _find_top_candidates(memberships, query_members, get_top_members, k)


def _merge_deeper_results(
    results: DataFrame, column: str, deeper_results: DataFrame
) -> DataFrame:
    """Overwrite ``column`` of ``results`` with the candidates from ``deeper_results``, for members present in both."""
    joined = shuffle_join(
        results, deeper_results.select("member", "strangers"), ["member"], "left"
    )
    return joined.withColumn(
        column, coalesce(_ranking_entries("strangers"), column)
    ).drop("strangers")


def _find_top_candidates(
    memberships: DataFrame,
    query_members: DataFrame,
    get_top_members: Callable[[int], DataFrame],
    k: int,
) -> DataFrame:
    """Return the ``k`` most active non-neighbours in each query member's ``pool``, in the ``strangers`` column.

    Non-neighbours share no group with the member. ``group_size`` is the size of the member's pool, and
    ``get_top_members`` returns each pool's ranking up to a given depth.
    """
    depth = _BLOCK * _DEPTH_GROWTH_FACTOR
    completed = []
    while True:
        is_complete = (size("strangers") == k) | (col("group_size") <= depth)
        top_members = get_top_members(depth).withColumn(
            "block", floor(col("position") / _BLOCK)
        )
        entry = struct("position", "member", "label", "activity")
        rankings = Checkpoint(
            top_members.groupBy("pool", "block").agg(
                sort_array(collect_list(entry)).alias("roster")
            )
        )
        results = rankings.succeed(
            _search_rankings(memberships, query_members, rankings, depth, k),
            unserved=count_if(~is_complete),
        )
        completed.append(
            results.frame.filter(is_complete).select("member", "label", "strangers")
        )
        if not results.metrics["unserved"]:
            return reduce(DataFrame.union, completed)
        query_members = results.frame.filter(~is_complete)
        depth = depth * _DEPTH_GROWTH_FACTOR
        query_memberships = lookup_join(
            memberships, measure(query_members.select("member")), ["member"]
        )
        query_groups = Checkpoint(query_memberships.select("group").distinct())
        memberships = query_groups.succeed(
            lookup_join(memberships, query_groups, ["group"])
        ).frame


def _search_rankings(
    memberships: DataFrame,
    query_members: DataFrame,
    rankings: Measured,
    depth: int,
    k: int,
) -> DataFrame:
    """Return up to ``k`` non-neighbours (``strangers``) per query member from the top ``depth`` entries of their pool."""
    query_columns = ["member", "label", "pool", "group_size"]
    memberships = memberships.select("group", "member", "pool")
    entries = rankings.frame.select(
        "block", posexplode("roster.member").alias("place", "member")
    )
    member_bits = entries.select(
        "member", "block", expr("shiftleft(1L, place)").alias("bit")
    )
    group_masks = lookup_join(memberships, measure(member_bits), ["member"])
    group_masks = group_masks.groupBy("group", "pool", "block").agg(
        bit_or("bit").alias("bits")
    )
    neighbour_masks = shuffle_join(
        lookup_join(memberships, measure(query_members.select("member")), ["member"]),
        group_masks,
        ["group", "pool"],
    )
    neighbour_masks = neighbour_masks.groupBy("member", "block").agg(
        bit_or("bits").alias("known")
    )

    last_block = floor((least("group_size", lit(depth)) - 1) / _BLOCK)
    query_blocks = query_members.select(
        *query_columns, explode(sequence(lit(0), last_block)).alias("block")
    )
    query_blocks = shuffle_join(
        query_blocks, neighbour_masks, ["member", "block"], "left"
    ).fillna({"known": 0})
    block_candidates = lookup_join(
        query_blocks, rankings, ["pool", "block"]
    ).withColumn("strangers", _first_non_neighbours("roster", "known", k))
    candidates = block_candidates.select(
        *query_columns, explode_outer("strangers").alias("stranger")
    )
    top_candidates = top_per_group(
        candidates, query_columns, [asc_nulls_last("stranger.position")], k
    )
    return top_candidates.groupBy(*query_columns).agg(
        sort_array(collect_list("stranger")).alias("strangers")
    )
