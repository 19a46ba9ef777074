"""Multi-source shortest-path distances between members, with no depth limit."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, desc, isnull, lit

from reelmill.operators.graph.blocks import (
    GroupBlock,
    MemberBlock,
    BipartiteGraph,
    cached_network,
)
from reelmill.operators.graph.paths import SOURCE, shortest_paths
from reelmill.operators.joins import lookup_join, shuffle_join
from reelmill.operators.parcels import MESSAGE_SCHEMA, Inbox, BlockOutput, Message
from reelmill.runtime.scratch import Checkpoint, Measured, materialize, measure

# Nearly all of a collaboration graph is reachable within this many hops. The remainder consists of long chains.
_MAX_BFS_LEVELS = 16

_UNREACHED = -1


def find_most_active_member(graph: BipartiteGraph) -> DataFrame:
    """Return the ``member`` with the highest total group weight, if any. Ties are broken by ascending name."""

    def emit_most_active(block: MemberBlock, inbox: Inbox) -> BlockOutput:
        max_presence = block.presence.max()
        yield {
            "member": pa.array(
                [pc.min(inbox["names"][0].filter(block.presence == max_presence))]
            ),
            "presence": [max_presence],
        }

    block_maxima = graph.member_rows(emit_most_active, columns="presence long")
    return block_maxima.orderBy(desc("presence"), "member").limit(1).select("member")


def distances_from(groups: DataFrame | BipartiteGraph, sources: DataFrame) -> DataFrame:
    """Return each ``member``'s ``distance`` in hops from the nearest of ``sources``, or null if unreachable.

    ``sources`` must contain distinct members. Breadth-first search (BFS) covers the first levels and shuffles
    only compressed frontier masks. BFS needs one iteration per hop on long chains, so the remaining members
    are handled by ``shortest_paths``, which contracts chains geometrically.
    """
    with cached_network(groups) as graph:
        inputs, checkpoint = [
            graph.to_members(sources.select("member").dropna(), "sources"),
            graph.names,
        ], None
        for level in range(_MAX_BFS_LEVELS + 1):
            reached = graph.members.apply(
                partial(_update_frontier, level=level),
                *inputs,
                schema=f"{MESSAGE_SCHEMA}, nb_new long",
            )
            checkpoint = (checkpoint.succeed if checkpoint else Checkpoint)(
                reached, nb_new=F.sum("nb_new")
            )
            state = checkpoint.frame.select(*Message._fields)
            levels = state.filter("kind = 'levels'")
            if not checkpoint.metrics["nb_new"]:
                break
            inputs = [
                levels,
                graph.groups.apply(
                    _propagate_frontier, state.filter("kind = 'frontier'")
                ),
            ]
        distances = graph.member_rows(_emit_distances, levels, columns="distance int")
        if checkpoint.metrics["nb_new"]:
            distances = materialize(distances)
            unreached = measure(distances.filter(isnull("distance")).select("member"))
            frontier = measure(distances.filter(col("distance") == level))
            distances = distances.dropna().union(
                _distances_beyond_frontier(graph.by_group, unreached, frontier, level)
            )
    return sources.select("member", lit(0).alias("distance")).union(
        distances.filter(~col("distance").eqNullSafe(0))
    )


def _update_frontier(block: MemberBlock, inbox: Inbox, level: int) -> BlockOutput:
    """Assign ``level`` to newly reached members and send them as the next frontier."""
    if level:
        (levels,), is_reached = inbox["levels"], block.to_members(
            *inbox["met"], np.maximum
        )
    else:
        levels = np.full(len(block.presence), _UNREACHED, np.int8)
        is_reached = "sources" in inbox and np.asarray(
            pc.is_in(inbox["names"][0], inbox["sources"][0])
        )
    is_new = is_reached & (levels == _UNREACHED)
    levels[is_new] = level
    yield block.keep("levels", levels)
    yield from block.send("frontier", is_new[block.members])
    yield {"nb_new": [is_new.sum()]}


def _propagate_frontier(block: GroupBlock, inbox: Inbox) -> BlockOutput:
    return block.send(
        "met",
        block.to_slots(block.to_groups(*inbox["frontier"], np.maximum), np.maximum),
    )


def _emit_distances(block: MemberBlock, inbox: Inbox) -> BlockOutput:
    (levels,) = inbox["levels"]
    yield {
        "member": inbox["names"][0],
        "distance": pa.array(levels, mask=levels == _UNREACHED),
    }


def _distances_beyond_frontier(
    memberships: DataFrame,
    unreached: Measured,
    frontier: Measured,
    frontier_distance: int,
) -> DataFrame:
    """Compute distances on the graph of ``unreached`` members and their groups, with the frontier as a single source."""

    def node_id(column: str) -> Column:
        return concat(lit(f"{column} "), col(column).cast("string"))

    source_edges = lookup_join(memberships, frontier, ["member"], "semi").select(
        lit(SOURCE), node_id("group"), lit(1)
    )
    member_edges = lookup_join(memberships, unreached, ["member"]).select(
        node_id("member"), node_id("group"), lit(1)
    )
    node_distances = shortest_paths(source_edges.union(member_edges))
    joined = shuffle_join(
        unreached.frame.withColumn("node", node_id("member")),
        node_distances,
        ["node"],
        "left",
    )
    return joined.select(
        "member",
        (frontier_distance + col("distance") / 2).cast("int").alias("distance"),
    )
