"""Community detection by label propagation (Raghavan, Albert and Kumara, 2007), with cohesion metrics."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    isnotnull,
    isnull,
    monotonically_increasing_id,
)

from reelmill.operators import parcels
from reelmill.operators.graph.blocks import (
    GroupBlock,
    CachedMessages,
    MemberBlock,
    BipartiteGraph,
    cached_network,
)
from reelmill.operators.joins import lookup_join
from reelmill.operators.parcels import (
    Inbox,
    BlockOutput,
    map_blocks,
    route_rows,
    reduce_by_key_pair,
    run_starts,
    to_messages,
    reduce_by_key,
)
from reelmill.operators.ranking import first_per_group, number_rows
from reelmill.runtime.scratch import Checkpoint, materialize
from reelmill.runtime.settings import BLOCK_ROWS

NO_LABEL = -1

# Votes carried by a full-weight member-group edge. Integers keep sums independent of aggregation order.
_TIE = 100

# Down-weight a member's edges once their degree exceeds this multiple of the mean for multi-group members.
_BUSY_FACTOR = 3

# Vote margin another label needs to replace a group's current label.
_INERTIA = 25

# Merge a community into a larger one if the edges between them carry at least this count and share of its votes.
_MIN_MERGE_VOTES = 3 * _TIE
_MIN_MERGE_SHARE = 0.1

# Once this fraction of groups has changed label since the last full vote, a new one is cheaper than sending deltas.
# This does not affect results.
_MAX_DRIFT = 0.05


@dataclass(frozen=True)
class _VotingGraph(BipartiteGraph):
    """A graph with ``votes`` messages holding the edge weight for each slot."""

    votes: DataFrame
    nb_groups: int


@dataclass(frozen=True)
class _LabelState:
    """Group labels, stored as a snapshot from the last full vote plus the changes since (``moves``).

    A *full vote* sends the labels in ``table`` along every edge. The blocks cache that snapshot (``polled``), the
    members' label counts (``heard``) and the groups' results (``tallied``), so later iterations send only deltas.
    """

    network: _VotingGraph
    table: Checkpoint
    polled: CachedMessages
    heard: CachedMessages
    tallied: CachedMessages
    moves: Checkpoint | None = None

    @property
    def metrics(self) -> dict[str, int]:
        """Counts of groups relabelled in the last iteration (``changed``) and since the full vote (``moved``)."""
        return self.moves.metrics if self.moves else {}

    @property
    def frame(self) -> DataFrame:
        """The current ``label`` for each ``block`` and ``group``."""

        def emit_labels(block: GroupBlock, inbox: Inbox) -> BlockOutput:
            yield {
                **_group_keys(block.number, len(block.sizes)),
                "label": _get_group_labels(inbox)[1],
            }

        return self.network.groups.apply(
            emit_labels, *self.present(), schema="block int, group int, label long"
        )

    def present(self) -> list[DataFrame | CachedMessages]:
        """Return the messages a group block needs to reconstruct its current labels."""
        if not self.moves:
            return [self.polled]
        return [
            self.polled,
            to_messages(self.moves.frame.select("block", "group", "label"), "moves"),
        ]

    def answered(self) -> list[DataFrame | CachedMessages]:
        """Return the messages a group block needs to reconstruct both its own and its members' current labels."""
        label_inputs = self.present()
        deltas_df = self.network.groups.apply(_send_label_deltas, *label_inputs)
        return [
            *label_inputs,
            self.tallied,
            self.network.members.apply(
                _send_member_label_updates, self.heard, deltas_df
            ),
        ]

    def discard(self) -> None:
        self.network.groups.release(self.tallied)
        self.network.members.release(self.heard)
        self.network.groups.release(self.polled)
        self.table.discard()
        if self.moves:
            self.moves.discard()


def find_communities(groups: DataFrame) -> DataFrame:
    """Return each ``member`` with its numeric community ``label``."""
    with cached_network(groups) as network:
        return labelled_members(network, propagate_labels(network)).select(
            "member", "label"
        )


def propagate_labels(network: BipartiteGraph) -> DataFrame:
    """Run label propagation and return the ``labels`` messages for each member block.

    In each iteration, members adopt the label with the most votes among their groups, groups do the same among
    their members, and densely connected labels are merged. This repeats until no label changes.

    Convergence is guaranteed: only one side updates at a time, and each update either increases the votes on edges
    whose endpoints agree or, on a tie, lowers a label. A merge keeps those votes and reduces the number of labels.

    Single-group members would only reinforce their group's label, so they vote once, at the end. A high-degree
    member splits a fixed number of votes across their groups, so they cannot dominate unrelated communities.
    """
    nb_multi_group_members, nb_edges = network.member_totals(
        lambda block: (
            np.sum(block.nb_groups > 1),
            block.nb_groups[block.nb_groups > 1].sum(),
        )
    )

    def send_votes(block: MemberBlock, _: Inbox) -> BlockOutput:
        weight_scale = np.minimum(
            _BUSY_FACTOR
            * (nb_edges / max(nb_multi_group_members, 1))
            / block.nb_groups,
            1,
        )
        return block.send(
            "votes",
            (np.ceil(_TIE * weight_scale) * (block.nb_groups > 1)).astype(np.int16)[
                block.members
            ],
        )

    votes_df = materialize(network.members.apply(send_votes))
    voting_graph = _VotingGraph(
        **vars(network), votes=votes_df, nb_groups=network.table.count()
    )
    state = _run_full_vote(voting_graph, _initial_labels(voting_graph))
    while state.metrics.get("changed") != 0:
        state = _sweep(voting_graph, state)

    def send_final_votes(block: GroupBlock, inbox: Inbox) -> BlockOutput:
        polled, present = _get_group_labels(inbox)
        _, votes, _ = _count_votes(
            block,
            inbox,
            np.ones(len(present), bool),
            present,
            _get_member_labels(block, inbox, polled)[1],
        )
        slot_votes = reduce_by_key_pair(
            block.slots, present[block.groups], (block.weights * votes)[block.groups]
        )
        return block.send_lists("heard", *slot_votes)

    def assign_final_labels(block: MemberBlock, inbox: Inbox) -> BlockOutput:
        counts, *label_votes = inbox["heard"]
        yield block.keep(
            "labels",
            _choose_member_labels(
                block, np.repeat(block.members, counts), *label_votes
            ),
        )

    labels_df = materialize(
        network.members.apply(
            assign_final_labels,
            network.groups.apply(send_final_votes, *state.answered()),
        )
    )
    state.discard()
    return labels_df


def labels_from_table(network: BipartiteGraph, communities_df: DataFrame) -> DataFrame:
    """Convert ``member`` and ``label`` rows to the ``propagate_labels`` format. Missing members get ``NO_LABEL``."""
    label_ids = Checkpoint(
        communities_df.select("label")
        .distinct()
        .withColumn("number", monotonically_increasing_id())
    )
    assignments_df = lookup_join(
        communities_df.dropna(subset="member"), label_ids, ["label"]
    ).select("member", "number")

    def assign_labels(block: MemberBlock, inbox: Inbox) -> BlockOutput:
        (names,) = inbox["names"]
        members, labels = inbox["given"] or (names[:0], np.zeros(0, int))
        yield block.keep(
            "labels",
            np.append(labels, NO_LABEL)[
                pc.index_in(names, members).fill_null(-1).to_numpy()
            ],
        )

    return materialize(
        network.members.apply(
            assign_labels, network.to_members(assignments_df, "given"), network.names
        )
    )


def labelled_members(network: BipartiteGraph, labels: DataFrame) -> DataFrame:
    """Return each labelled ``member`` with its ``label``, total group weight (``activity``), ``block`` and ``index``."""

    def emit_members(block: MemberBlock, inbox: Inbox) -> BlockOutput:
        (member_labels,) = inbox["labels"]
        index = np.flatnonzero(member_labels != NO_LABEL)
        columns = {
            "label": member_labels[index],
            "activity": block.presence[index],
            "block": np.full(len(index), block.number),
        }
        yield {"member": inbox["names"][0].take(index), **columns, "index": index}

    return network.member_rows(
        emit_members, labels, columns="label long, activity long, block int, index int"
    )


def summarize_communities(network: BipartiteGraph, members: DataFrame) -> DataFrame:
    """Aggregate ``labelled_members`` by ``label`` into ``size``, ``first`` name and most active member (``busiest``).

    Ties in activity are broken by name. Each block is pre-aggregated to shuffle at most two names per label.
    """
    count = network.members.count
    limit = BLOCK_ROWS.of(members.sparkSession)
    fields = parcels.arrow_schema(parcels.MESSAGE_SCHEMA)

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in parcels.coalesce_batches(batches, limit):
            table, first_idx, most_active_idx = _find_representatives(table)
            sizes = reduce_by_key(
                first_idx, np.diff(first_idx, append=len(table)), len(table)
            )
            candidate_idx = np.union1d(first_idx, most_active_idx)
            labels, names, activity = (
                column.combine_chunks() for column in table.take(candidate_idx).columns
            )
            columns = (
                labels.to_numpy(),
                names,
                activity.to_numpy(),
                sizes[candidate_idx],
            )
            yield from parcels.as_table(
                route_rows("listed", columns[0] % count, 0, *columns), fields
            ).to_batches()

    def merge_summaries(_: int, inbox: Inbox) -> BlockOutput:
        table, first_idx, most_active_idx = _find_representatives(
            pa.table(inbox["listed"], names=["label", "member", "activity", "size"])
        )
        names = {
            "first": table["member"].take(first_idx),
            "busiest": table["member"].take(most_active_idx),
        }
        yield {
            "label": table["label"].take(first_idx),
            "size": np.add.reduceat(table["size"].to_numpy(), first_idx),
            **names,
        }

    candidates_df = members.select(
        "label", col("member").cast("string"), "activity"
    ).mapInArrow(pre_aggregate, parcels.MESSAGE_SCHEMA)
    schema = "label long, size long, first string, busiest string"
    return map_blocks(
        candidates_df.repartitionById(count, "block"), merge_summaries, schema
    )


def community_edge_weights(network: BipartiteGraph, labels: DataFrame) -> DataFrame:
    """Sum member ``presence``, ``strength`` and intra-community strength (``inside``) for each ``label``."""
    count = network.members.count
    columns = ("label", "presence", "strength", "inside")

    def sum_by_label(keys: np.ndarray, *metrics: np.ndarray) -> list[np.ndarray]:
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        return [
            unique_keys,
            *[reduce_by_key(inverse, metric, len(unique_keys)) for metric in metrics],
        ]

    def compute_partial_sums(block: GroupBlock, inbox: Inbox) -> BlockOutput:
        member_labels = inbox["labels"][0][block.slots]
        has_label = member_labels != NO_LABEL
        groups, member_labels, member_counts = reduce_by_key_pair(
            block.groups[has_label],
            member_labels[has_label],
            np.ones(has_label.sum(), int),
        )
        presence = block.weights[groups] * member_counts
        sums = sum_by_label(
            member_labels,
            presence,
            presence * (block.sizes[groups] - 1),
            presence * (member_counts - 1),
        )
        return route_rows("sums", sums[0] % count, block.number, *sums)

    def merge_partial_sums(_: int, inbox: Inbox) -> BlockOutput:
        yield dict(zip(columns, sum_by_label(*inbox["sums"]), strict=True))

    messages_df = network.members.apply(
        lambda block, inbox: block.send("labels", inbox["labels"][0][block.members]),
        labels,
    )
    partial_sums_df = network.groups.apply(
        compute_partial_sums, messages_df
    ).repartitionById(count, "block")
    return map_blocks(
        partial_sums_df,
        merge_partial_sums,
        ", ".join(f"{name} long" for name in columns),
    )


def _find_representatives(members: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Return the members sorted by label and name, with the indices of each label's first and most active member."""
    members = members.sort_by([("label", "ascending"), ("member", "ascending")])
    _, first_idx, communities = np.unique(
        members["label"].to_numpy(), return_index=True, return_inverse=True
    )
    return (
        members,
        first_idx,
        _argmax_per_voter(communities, members["activity"].to_numpy()),
    )


def _initial_labels(network: _VotingGraph) -> DataFrame:
    """Assign each group a label based only on its content. The best-connected groups rank first and so win ties."""

    def compute_strengths(block: GroupBlock, inbox: Inbox) -> BlockOutput:
        strength = block.to_groups(inbox["votes"][0].astype(int))
        yield {
            **_group_keys(block.number, len(strength)),
            "strength": strength,
            "hash": block.hashes,
        }

    strengths_df = network.groups.apply(
        compute_strengths,
        network.votes,
        schema="block int, group int, strength long, hash long",
    )
    ranked_df = number_rows(strengths_df, [], [desc("strength"), "hash"])
    return ranked_df.select("block", "group", col("position").alias("label"))


def _run_full_vote(network: _VotingGraph, labels: DataFrame) -> _LabelState:
    """Count all votes from scratch, given the ``label`` for each ``block`` and ``group``."""
    groups, members = network.groups, network.members
    checkpoint = Checkpoint(to_messages(labels, "polled"))
    snapshot = groups.hold(checkpoint.frame, network.votes)
    label_counts = members.hold(groups.apply(_send_label_counts, snapshot))
    tallies_df = groups.apply(
        partial(_tally_full_vote, count=groups.count),
        snapshot,
        members.apply(_send_member_labels, label_counts),
    )
    return _LabelState(
        network, checkpoint, snapshot, label_counts, groups.hold(tallies_df)
    )


def _sweep(network: _VotingGraph, labels: _LabelState) -> _LabelState:
    """Run one propagation iteration and return the new state. This invalidates ``labels``."""
    if labels.metrics.get("moved", 0) > _MAX_DRIFT * network.nb_groups:
        stale = labels
        labels = _run_full_vote(network, labels.frame)
        stale.discard()
    groups, tallies = network.groups, [labels.tallied]
    if labels.moves:
        tallies.append(
            groups.apply(
                partial(_tally_incremental_vote, count=groups.count), *labels.answered()
            )
        )
    volumes_df = groups.apply(
        partial(_aggregate_label_volumes, count=groups.count), *tallies
    )
    schema = "block int, group int, label long, polled long, present long"
    proposals = Checkpoint(
        groups.apply(
            _propose_merges, volumes_df, schema=f"{schema}, larger long, votes long"
        )
    )
    merge_candidates_df = proposals.frame.filter(isnotnull("larger"))
    merges = Checkpoint(
        first_per_group(
            merge_candidates_df, ["label"], [desc("votes"), "larger"]
        ).select("label", "larger")
    )

    # An incremental vote emits only active groups, but a full vote or a merge can relabel any group.
    winners_df = proposals.frame.filter(isnull("larger")).drop("larger", "votes")
    if merges.rows or not labels.moves:
        vote_results = (
            to_messages(winners_df, "astir") if labels.moves else labels.tallied
        )
        winners_df = groups.apply(
            _emit_winning_labels, labels.polled, vote_results, schema=schema
        )
    label = coalesce("larger", "label")
    flags = (label != col("present")).alias("has_changed"), (
        label != col("polled")
    ).alias("has_moved")
    merged_df = lookup_join(winners_df, merges, ["label"], "left").select(
        "block", "group", label.alias("label"), *flags
    )
    updates = Checkpoint(
        merged_df.filter(col("has_changed") | col("has_moved")),
        changed=count_if("has_changed"),
        moved=count_if("has_moved"),
    )
    for checkpoint in filter(None, (labels.moves, proposals, merges)):
        checkpoint.discard()
    return replace(labels, moves=updates)


def _group_keys(block_id: int, nb_groups: int) -> dict:
    return {"block": np.full(nb_groups, block_id), "group": np.arange(nb_groups)}


def _apply_updates(values: np.ndarray, updates: list[np.ndarray]) -> np.ndarray:
    """Return a copy of ``values`` with ``updates`` applied. ``updates`` is ``[indices, new_values]`` or empty."""
    values = values.copy()
    if updates:
        values[updates[0]] = updates[1]
    return values


def _get_group_labels(inbox: Inbox) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's label at the last full vote and its current label."""
    groups, labels = inbox["polled"]
    polled = reduce_by_key(groups, labels, len(groups))
    return polled, _apply_updates(polled, inbox["moves"])


def _get_member_labels(
    block: GroupBlock, inbox: Inbox, polled: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each slot, return the member's label at the last full vote and its current label."""
    member_labels = inbox["chosen"][0] ^ block.to_slots(polled, np.maximum)
    return member_labels, _apply_updates(
        member_labels, block.receive_sparse(inbox, "revised")
    )


def _argmax_per_voter(voters: np.ndarray, votes: np.ndarray) -> np.ndarray:
    """Return the index of each voter's first row with the most votes. ``voters`` must be sorted."""
    max_idx = np.flatnonzero(
        votes
        == reduce_by_key(voters, votes, voters.max(initial=0) + 1, np.maximum)[voters]
    )
    return max_idx[run_starts(voters[max_idx])]


def _choose_member_labels(
    block: MemberBlock, members: np.ndarray, labels: np.ndarray, votes: np.ndarray
) -> np.ndarray:
    """Return the label with the most votes for each member, or 0 if the member received none."""
    members, labels, votes = reduce_by_key_pair(members, labels, votes)
    best_idx = _argmax_per_voter(members, votes)
    return reduce_by_key(members[best_idx], labels[best_idx], len(block.presence))


def _pair_totals_delta(new: tuple, old: tuple) -> list[np.ndarray]:
    """Return the ``reduce_by_key_pair`` totals of ``new`` minus those of ``old``, omitting unchanged pairs."""
    columns = reduce_by_key_pair(*map(np.append, new, (*old[:2], -old[2])))
    return [column[columns[2] != 0] for column in columns]


def _send_label_counts(block: GroupBlock, inbox: Inbox) -> BlockOutput:
    """Send edge counts per slot and label. Counts suffice because all of a member's edges have equal weight."""
    polled, _ = _get_group_labels(inbox)
    edges = np.flatnonzero(inbox["votes"][0][block.slots])
    return block.send_lists(
        "heard",
        *reduce_by_key_pair(
            block.slots[edges], polled[block.groups[edges]], np.ones_like(edges)
        ),
    )


def _send_label_deltas(block: GroupBlock, inbox: Inbox) -> BlockOutput:
    """Send the change in edge count per slot and label since the last full vote."""
    polled, present = _get_group_labels(inbox)
    edges = np.flatnonzero(
        (polled != present)[block.groups] & (inbox["votes"][0][block.slots] > 0)
    )
    label_counts = [
        (block.slots[edges], labels[block.groups[edges]], np.ones_like(edges))
        for labels in (present, polled)
    ]
    return block.send_sparse("news", *_pair_totals_delta(*label_counts))


def _send_member_labels(block: MemberBlock, inbox: Inbox) -> BlockOutput:
    """Send each member's label XOR-encoded against the slot's largest candidate label, so most values are zero."""
    counts, labels, votes = inbox["heard"]
    slots = np.repeat(np.arange(len(counts)), counts)
    max_labels = reduce_by_key(slots, labels, len(counts), np.maximum)
    return block.send(
        "chosen",
        _choose_member_labels(block, block.members[slots], labels, votes)[block.members]
        ^ max_labels,
    )


def _send_member_label_updates(block: MemberBlock, inbox: Inbox) -> BlockOutput:
    """Send the member labels that have changed since the last full vote."""
    if "news" not in inbox:
        return []
    (counts, *baseline), (slots, *deltas) = inbox["heard"], block.receive_sparse(
        inbox, "news"
    )
    baseline, deltas = [np.repeat(block.members, counts), *baseline], [
        block.members[slots],
        *deltas,
    ]
    is_affected = np.isin(baseline[0], deltas[0])
    baseline = [column[is_affected] for column in baseline]
    old_labels = _choose_member_labels(block, *baseline)
    new_labels = _choose_member_labels(block, *map(np.append, baseline, deltas))
    slots = np.flatnonzero((old_labels != new_labels)[block.members])
    return block.send_sparse("revised", slots, new_labels[block.members[slots]])


def _count_votes(
    block: GroupBlock,
    inbox: Inbox,
    group_mask: np.ndarray,
    present: np.ndarray,
    member_labels: np.ndarray,
) -> tuple:
    """Return the winning labels, their votes, and the votes per label pair for the groups in ``group_mask``.

    A pair is encoded as the smaller label and the offset to the other. A label paired with itself holds its volume.
    """
    selected_groups = np.flatnonzero(group_mask)
    votes = inbox["votes"][0][block.slots]
    edges = np.flatnonzero(group_mask[block.groups] & (votes > 0))
    groups, labels, votes = reduce_by_key_pair(
        np.append(block.groups[edges], selected_groups),
        np.append(member_labels[block.slots[edges]], present[selected_groups]),
        np.append(votes[edges], np.zeros_like(selected_groups)),
    )
    best_idx = _argmax_per_voter(groups, votes + _INERTIA * (labels == present[groups]))

    # Each edge adds to the volume of both its member's label and its group's label, which usually match.
    winners = reduce_by_key(selected_groups, labels[best_idx], len(present))[groups]
    is_cut_edge = labels != winners
    pair_votes = (
        np.concatenate([labels, winners, np.minimum(labels, winners)[is_cut_edge]]),
        np.concatenate(
            [np.zeros(2 * len(labels), int), np.abs(labels - winners)[is_cut_edge]]
        ),
        np.concatenate([votes, votes, votes[is_cut_edge]]),
    )
    return labels[best_idx], votes[best_idx], pair_votes


def _tally_full_vote(block: GroupBlock, inbox: Inbox, count: int) -> BlockOutput:
    """Emit member labels, group winners (XOR-encoded against the snapshot) and label-pair votes (``ends``)."""
    polled, _ = _get_group_labels(inbox)
    winners, _, pair_votes = _count_votes(
        block,
        inbox,
        np.ones(len(polled), bool),
        polled,
        _get_member_labels(block, inbox, polled)[0],
    )
    yield block.keep("chosen", *inbox["chosen"])
    yield block.keep("winners", winners ^ polled)
    pair_votes = reduce_by_key_pair(*pair_votes)
    yield from route_rows("ends", pair_votes[0] % count, block.number, *pair_votes)


def _tally_incremental_vote(block: GroupBlock, inbox: Inbox, count: int) -> BlockOutput:
    """Emit label-pair vote deltas (``ends``) and active groups (``astir``), whose label has changed or is about to.

    Only groups whose own label or a member's label differs from the last full vote are recounted.
    """
    polled, present = _get_group_labels(inbox)
    old_member_labels, new_member_labels = _get_member_labels(block, inbox, polled)
    needs_recount = (polled != present) | block.to_groups(
        old_member_labels != new_member_labels, np.logical_or
    )
    winners = inbox["winners"][0] ^ polled
    winners[needs_recount], _, pair_votes = _count_votes(
        block, inbox, needs_recount, present, new_member_labels
    )
    active_groups = np.flatnonzero((present != polled) | (winners != present))
    yield block.keep(
        "astir",
        active_groups,
        winners[active_groups],
        polled[active_groups],
        present[active_groups],
    )
    pair_votes = _pair_totals_delta(
        pair_votes,
        _count_votes(block, inbox, needs_recount, polled, old_member_labels)[2],
    )
    yield from route_rows("ends", pair_votes[0] % count, block.number, *pair_votes)


def _aggregate_label_volumes(
    block: GroupBlock, inbox: Inbox, count: int
) -> BlockOutput:
    """Sum the label ``volumes`` and route pairs with enough votes to merge to their second label's block."""
    if "astir" in inbox:
        yield block.keep("astir", *inbox["astir"])
    if "ends" in inbox:
        labels, offsets, votes = reduce_by_key_pair(*inbox["ends"])
        meets_threshold = votes >= _MIN_MERGE_VOTES
        is_volume = meets_threshold & (offsets == 0)
        is_pair = meets_threshold & (offsets > 0)
        yield block.keep("volumes", labels[is_volume], votes[is_volume])
        other_labels = (labels + offsets)[is_pair]
        volumes = votes[np.searchsorted(labels, labels[is_pair])]
        yield from route_rows(
            "pairs",
            other_labels % count,
            block.number,
            labels[is_pair],
            other_labels,
            votes[is_pair],
            volumes,
        )


def _propose_merges(block: GroupBlock, inbox: Inbox) -> BlockOutput:
    """Emit rows for active groups and for labels that could merge into a ``larger`` one, with the supporting ``votes``.

    Voting alone can leave a community split in two. If volumes are equal, the higher label counts as the larger.
    """
    if "astir" in inbox:
        columns = dict(
            zip(("group", "label", "polled", "present"), inbox["astir"], strict=True)
        )
        yield {"block": np.full(len(columns["group"]), block.number), **columns}
    if "pairs" in inbox:
        (local_labels, local_volumes), (labels, other_labels, votes, volumes) = (
            inbox["volumes"],
            inbox["pairs"],
        )
        other_volumes = local_volumes[np.searchsorted(local_labels, other_labels)]
        smaller, larger = np.where(
            volumes <= other_volumes, (labels, other_labels), (other_labels, labels)
        )
        can_merge = votes >= _MIN_MERGE_SHARE * np.minimum(volumes, other_volumes)
        yield {
            "label": smaller[can_merge],
            "larger": larger[can_merge],
            "votes": votes[can_merge],
        }


def _emit_winning_labels(block: GroupBlock, inbox: Inbox) -> BlockOutput:
    """Emit every group's winning ``label`` from a full vote (``winners``) or an incremental vote (``astir``)."""
    polled, present = _get_group_labels(inbox)
    winners = polled ^ (inbox["winners"][0] if "winners" in inbox else 0)
    if "astir" in inbox:
        active_groups, active_winners, _, active_labels = inbox["astir"]
        winners[active_groups], present[active_groups] = active_winners, active_labels
    yield {
        **_group_keys(block.number, len(winners)),
        "label": winners,
        "polled": polled,
        "present": present,
    }
