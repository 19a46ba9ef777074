"""Graph analytics on the actor collaboration network, with edges weighted by shared catalog rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide, zeroifnull

from reelmill.operators.graph.blocks import cached_network
from reelmill.operators.graph.communities import (
    propagate_labels,
    summarize_communities,
    community_edge_weights,
    find_communities,
    labelled_members,
)
from reelmill.operators.graph.components import connected_components
from reelmill.operators.graph.distances import find_most_active_member, distances_from
from reelmill.operators.graph.pagerank import pagerank
from reelmill.operators.graph.suggestions import predict_links
from reelmill.operators.joins import lookup_join, shuffle_join
from reelmill.plans.collaborations import build_cast_groups
from reelmill.runtime.scratch import (
    Checkpoint,
    checkpoint_and_clean_up,
    compact_tables,
    materialize,
)


def actor_components(shows: DataFrame) -> DataFrame:
    """Assign each actor to a connected component, identified by its lexicographically first actor name."""
    return _label_by_min_member(connected_components(build_cast_groups(shows))).toDF(
        "actor", "component", "component_size"
    )


def actor_influence(
    shows: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute weighted PageRank for every actor with at least one partner."""
    return pagerank(build_cast_groups(shows), damping, tolerance).toDF(
        "actor", "strength", "score"
    )


def actor_separation(shows: DataFrame) -> DataFrame:
    """Compute each actor's degrees of separation from the ``hub``, the actor appearing in the most rows."""
    with cached_network(build_cast_groups(shows)) as network:
        hub = Checkpoint(find_most_active_member(network), name=F.min("member"))
        return distances_from(network, hub.frame).select(
            col("member").alias("actor"),
            lit(hub.metrics["name"]).cast("string").alias("hub"),
            "distance",
        )


def actor_communities(shows: DataFrame) -> DataFrame:
    """Assign each actor to a community, identified by its lexicographically first actor name."""
    return _label_by_min_member(find_communities(build_cast_groups(shows))).toDF(
        "actor", "community", "community_size"
    )


def community_profiles(shows: DataFrame) -> DataFrame:
    """Return each community's size, most active actor and quality metrics.

    ``cohesion`` is the fraction of its members' collaborations that are internal to the community.
    ``modularity`` is its contribution to the network's modularity, so the column sums to that score.
    """
    with cached_network(build_cast_groups(shows)) as network:
        labels = propagate_labels(network)
        edge_weights = Checkpoint(
            community_edge_weights(network, labels), network_strength=F.sum("strength")
        )
        summaries = materialize(
            summarize_communities(network, labelled_members(network, labels))
        )
    network_strength = lit(edge_weights.metrics["network_strength"])
    modularity = (
        try_divide("inside", network_strength)
        - try_divide("strength", network_strength) ** 2
    )
    return shuffle_join(summaries, edge_weights.frame, ["label"]).select(
        col("first").alias("community"),
        col("size").alias("nb_actors"),
        col("presence").alias("nb_credits"),
        col("busiest").alias("lead_actor"),
        try_divide("inside", "strength").alias("cohesion"),
        zeroifnull(modularity).alias("modularity"),
    )


def collaboration_suggestions(shows: DataFrame, k: int = 3) -> DataFrame:
    """Recommend the ``k`` most likely new partners for each actor using link prediction."""
    with cached_network(build_cast_groups(shows)) as network:
        suggestions = predict_links(
            network, checkpoint_and_clean_up(lambda: propagate_labels(network)).frame, k
        )
    return suggestions.select(col("member").alias("actor"), "partner", "rank", "score")


@compact_tables()
def _label_by_min_member(labelled: DataFrame) -> DataFrame:
    """Replace each numeric ``label`` with its group's minimum ``member`` and add the group ``size``."""
    labelled = materialize(labelled)
    label_lookup = labelled.groupBy("label").agg(
        F.min("member").alias("name"), count("*").alias("size")
    )
    return lookup_join(labelled, Checkpoint(label_lookup), ["label"]).select(
        "member", col("name").alias("label"), "size"
    )
