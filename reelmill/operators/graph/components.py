"""Connected components by iterative graph contraction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from reelmill.operators.groups import explode_memberships
from reelmill.operators.joins import lookup_join
from reelmill.runtime.scratch import Checkpoint, Measured


def connected_components(groups: DataFrame) -> DataFrame:
    """Return each ``member`` with its numeric component ``label``.

    Groups are the nodes, and each member connects all of their groups to the one with the lowest ID.
    """
    memberships_df = explode_memberships(groups).select("member", "group")
    initial_labels = Checkpoint(
        memberships_df.groupBy("member").agg(F.min("group").alias("label"))
    )
    edges_df = lookup_join(memberships_df, initial_labels, ["member"]).select(
        "label", "group"
    )
    return relabel(initial_labels.frame, label_components(edges_df))


def label_components(edges_df: DataFrame) -> Checkpoint:
    """Return the component ``label`` of each non-isolated ``node``, given an edge list with two long columns.

    The label is one of the component's node IDs. Each step maps every node to its lowest-ranked
    neighbour, including itself, and drops the resulting self-loops. The mappings are then
    resolved in reverse order. The number of steps is logarithmic in the number of nodes.
    """
    remaining_edges = Checkpoint(edges_df.toDF("a", "b").filter(col("a") != col("b")))
    mappings = []
    while remaining_edges.rows:
        mappings.append(
            Checkpoint(_min_neighbours(remaining_edges.frame, step=len(mappings)))
        )
        remaining_edges = remaining_edges.succeed(
            _contract_edges(remaining_edges.frame, mappings[-1])
        )
    if not mappings:
        return remaining_edges.succeed(remaining_edges.frame.toDF("node", "label"))
    remaining_edges.discard()

    resolved = mappings.pop()
    for mapping in reversed(mappings):
        resolved = resolved.succeed(relabel(mapping.frame, resolved))
        mapping.discard()
    return resolved


def relabel(df: DataFrame, components: Measured) -> DataFrame:
    """Replace each ``label`` with its component label, leaving it unchanged if it is not a node in ``components``."""
    joined_df = lookup_join(
        df, components.renamed("label", "new_label"), ["label"], "left"
    )
    return joined_df.withColumn("label", coalesce("new_label", "label")).select(
        *df.columns
    )


def _min_neighbours(edges_df: DataFrame, step: int) -> DataFrame:
    """Map each node to its lowest-ranked neighbour, including itself.

    The first step ranks by node ID, which immediately contracts a star centred on its smallest node.
    Later steps rank by a hash salted with the step, so even a long path shrinks geometrically.
    """

    def sort_key(node_col: str) -> Column:
        return xxhash64(lit(step), node_col) if step else col(node_col)

    min_endpoint = when(sort_key("a") < sort_key("b"), col("a")).otherwise(col("b"))
    candidates_df = edges_df.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    return candidates_df.groupBy("node").agg(
        min_by("offer", sort_key("offer")).alias("label")
    )


def _contract_edges(edges_df: DataFrame, mapping: Measured) -> DataFrame:
    for endpoint in ("a", "b"):
        edges_df = lookup_join(
            edges_df, mapping.renamed(endpoint, f"new_{endpoint}"), [endpoint]
        )
    cut_edges_df = edges_df.filter(col("new_a") != col("new_b"))
    return cut_edges_df.select(
        least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
    ).distinct()
