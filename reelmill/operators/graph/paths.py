"""Exact shortest paths in graphs that are too deep for breadth-first search."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    isnull,
    lit,
    when,
    xxhash64,
)

from reelmill.operators.joins import lookup_join, shuffle_join
from reelmill.runtime.scratch import Checkpoint

SOURCE = ""

# Only nodes up to this degree are bypassed, which bounds the number of shortcut edges added per node.
_MAX_BYPASSED_DEGREE = 8


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the ``distance`` from ``SOURCE`` to every reachable ``node``.

    Each row of ``edges`` has two node names and a positive length. Each iteration contracts the graph by removing
    two kinds of nodes. Those nearest to the source are *settled* and merged into it, as in Dijkstra's algorithm.
    A random independent set of low-degree nodes is *bypassed* with shortcut edges between their neighbours,
    which shortens a chain by a third. Distances are then computed by processing the iterations in reverse.
    """
    edges = edges.toDF("node", "neighbour", "length")
    min_source_distance = F.min(when(col("neighbour") == SOURCE, col("length")))
    graph = Checkpoint(
        _deduplicate_edges(edges.union(edges.select("neighbour", "node", "length"))),
        nearest=min_source_distance,
    )
    contractions = []
    while graph.metrics["nearest"] is not None:
        removed_nodes = Checkpoint(_removable_nodes(graph, seed=len(contractions)))
        redirected_edges = _redirect_settled_edges(graph, removed_nodes)
        contractions.append(
            Checkpoint(lookup_join(redirected_edges, removed_nodes, ["node"]))
        )
        remaining_edges = lookup_join(
            redirected_edges.filter(isnull("is_bypassed")),
            removed_nodes,
            ["node"],
            "anti",
        )
        contracted_graph = remaining_edges.select("node", "neighbour", "length").union(
            _build_shortcut_edges(contractions[-1].frame)
        )
        graph = graph.succeed(
            _deduplicate_edges(contracted_graph), nearest=min_source_distance
        )
        removed_nodes.discard()

    source = edges.sparkSession.range(1).select(
        lit(SOURCE).alias("node"), lit(0).alias("distance")
    )
    distances = graph.succeed(source)
    for removed_edges in reversed(contractions):
        paths = lookup_join(
            removed_edges.frame, distances.renamed("neighbour", "rest"), ["neighbour"]
        )
        distances = distances.succeed(
            distances.frame.union(
                paths.groupBy("node").agg(F.min(col("length") + col("rest")))
            )
        )
        removed_edges.discard()
    return distances.frame


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Keep the shortest edge for each ordered node pair, dropping self-loops and edges that start at the source.

    Edges that do not touch the source are stored in both directions.
    """
    valid_edges = edges.filter(
        (col("node") != SOURCE) & (col("node") != col("neighbour"))
    )
    return valid_edges.groupBy("node", "neighbour").agg(F.min("length").alias("length"))


def _removable_nodes(graph: Checkpoint, seed: int) -> DataFrame:
    """Return each ``node`` to settle or bypass, with an ``is_settled`` flag.

    A low-degree node is bypassed if its seeded hash is lower than that of every neighbour other than the source.
    """
    is_source_edge = col("neighbour") == SOURCE
    has_lower_hash = xxhash64(lit(seed), "node") < xxhash64(lit(seed), "neighbour")
    nodes = graph.frame.groupBy("node").agg(
        bool_or(is_source_edge & (col("length") == graph.metrics["nearest"])).alias(
            "is_settled"
        ),
        (
            bool_and(is_source_edge | has_lower_hash)
            & (count("*") <= _MAX_BYPASSED_DEGREE)
        ).alias("is_drawn"),
    )
    return nodes.filter(col("is_settled") | col("is_drawn")).drop("is_drawn")


def _redirect_settled_edges(graph: Checkpoint, removed_nodes: Checkpoint) -> DataFrame:
    """Redirect edges that end at a settled node to the source. ``is_bypassed`` flags edges to a bypassed node."""
    is_settled = col("neighbour_settled")
    return lookup_join(
        graph.frame,
        removed_nodes.renamed("neighbour", "neighbour_settled"),
        ["neighbour"],
        "left",
    ).select(
        "node",
        when(is_settled, SOURCE).otherwise(col("neighbour")).alias("neighbour"),
        (col("length") + when(is_settled, graph.metrics["nearest"]).otherwise(0)).alias(
            "length"
        ),
        when(~is_settled, True).alias("is_bypassed"),
    )


def _build_shortcut_edges(removed_edges: DataFrame) -> DataFrame:
    bypassed_edges = removed_edges.filter(~col("is_settled")).select(
        "node", "neighbour", "length"
    )
    two_hop_paths = shuffle_join(
        bypassed_edges, bypassed_edges.toDF("node", "onward", "onward_length"), ["node"]
    )
    return two_hop_paths.select(
        "neighbour", "onward", col("length") + col("onward_length")
    )
