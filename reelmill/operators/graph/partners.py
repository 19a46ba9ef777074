"""Top-k partners by co-occurrence count, for graphs whose groups are small enough to enumerate all pairs.

Pairs are generated only within a task. The shuffle carries each group's member list as packed integer IDs.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reelmill.operators import parcels
from reelmill.operators.graph.blocks import GroupBlock, MemberBlock, cached_network
from reelmill.operators.parcels import (
    MESSAGE_SCHEMA,
    Inbox,
    BlockOutput,
    map_blocks,
    route_rows,
    concat_ranges,
    run_starts,
    to_messages,
)
from reelmill.operators.ranking import number_rows
from reelmill.runtime.settings import BLOCK_ROWS

# Target number of pairs per task, as a multiple of the rows in a block.
_PAIRS_PER_ROW = 2

# A member with more than this fraction of a task's pairs is a hub. Its pairs are partitioned by partner to avoid skew.
_HUB_FRACTION = 0.05


def frequent_partners(groups: DataFrame, k: int) -> DataFrame:
    """Return each ``member``'s ``k`` most frequent partners, with ``rank``, ``count`` and ``nb_partners``."""
    pairs_per_task = _PAIRS_PER_ROW * BLOCK_ROWS.of(groups.sparkSession)
    num_partitions = math.ceil(
        (groups.agg(F.sum(col("size") ** 2)).first()[0] or 1) / pairs_per_task
    )

    def emit_member_locations(block: MemberBlock, inbox: Inbox) -> BlockOutput:
        (names,) = inbox["names"]
        yield {
            "member": names,
            "block": np.full(len(names), block.number),
            "index": np.arange(len(names)),
        }

    def send_member_ids(block: MemberBlock, inbox: Inbox) -> BlockOutput:
        index, member_ids = inbox["numbers"]
        is_hub = block.strength > _HUB_FRACTION * pairs_per_task
        return block.send(
            "numbers",
            member_ids[np.argsort(index)][block.members],
            is_hub[block.members],
        )

    def encode_groups(block: GroupBlock, inbox: Inbox) -> BlockOutput:
        yield block.keep(
            "groups",
            *[values[block.slots] for values in inbox["numbers"]],
            block.sizes,
            block.weights,
        )

    with cached_network(groups) as graph:
        # Assign member IDs in name order so that they can be used to break ties.
        members = number_rows(
            graph.member_rows(emit_member_locations, columns="block int, index int"),
            [],
            ["member"],
        )
        id_messages = graph.members.apply(
            send_member_ids,
            to_messages(members.select("block", "index", "position"), "numbers"),
        )
        encoded_groups = graph.groups.apply(encode_groups, id_messages)
    member_lists = encoded_groups.mapInArrow(
        partial(
            _partition_member_lists,
            count=num_partitions,
            fields=parcels.arrow_schema(MESSAGE_SCHEMA),
        ),
        MESSAGE_SCHEMA,
    )
    names = to_messages(
        members.select(
            col("position") % num_partitions, "position", col("member").cast("string")
        ),
        "names",
    )
    top_partners = map_blocks(
        member_lists.repartitionById(num_partitions, "block"),
        partial(_count_partners, k=k, count=num_partitions),
    )
    with_names = map_blocks(
        top_partners.union(names).repartitionById(num_partitions, "block"),
        partial(_attach_partner_names, count=num_partitions),
    )
    schema = "member string, partner string, rank int, count long, nb_partners long"
    ranked = map_blocks(
        with_names.union(names).repartitionById(num_partitions, "block"),
        partial(_rank_partners, k=k),
        schema,
    )
    return ranked.withColumns(
        {name: col(name).cast(graph.member_type) for name in ("member", "partner")}
    )


def _partition_member_lists(
    batches: Iterator[pa.RecordBatch], count: int, fields: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Route member lists to ``count`` blocks by member ID.

    A block receives the full member list of every group its non-hub members belong to. For a hub's groups,
    each block receives only the members assigned to that block.
    """
    for source, (member_ids, is_hub, sizes, weights) in (
        message for batch in batches for message in Inbox(batch).each("groups")
    ):
        groups, offsets = (
            np.repeat(np.arange(len(sizes)), sizes),
            np.cumsum(sizes) - sizes,
        )
        hub_rows = np.flatnonzero(is_hub)
        for block, block_rows in parcels.rows_by_block(member_ids % count):
            member_rows = block_rows[~is_hub[block_rows]]
            start, end = (
                np.searchsorted(groups[block_rows], groups[hub_rows], side)
                for side in ("left", "right")
            )
            partner_rows = np.append(
                concat_ranges(offsets[groups[member_rows]], sizes[groups[member_rows]]),
                block_rows[concat_ranges(start, end - start)],
            )
            lengths = np.append(sizes[groups[member_rows]], (end - start)[end > start])
            member_rows = np.append(member_rows, hub_rows[end > start])
            arrays = (
                member_ids[member_rows],
                weights[groups[member_rows]],
                lengths,
                member_ids[partner_rows],
            )
            yield from parcels.as_table(
                [parcels.make_message("lists", block, source, *arrays)], fields
            ).to_batches()


def _top_k_per_member(
    member_ids: np.ndarray, counts: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and ranks of each member's ``k`` highest counts.

    ``member_ids`` must be sorted. Ties preserve input order.
    """
    starts = run_starts(member_ids)
    ranks = concat_ranges(np.ones_like(starts), np.diff(starts, append=len(member_ids)))
    return np.lexsort((-counts, member_ids))[ranks <= k], ranks[ranks <= k]


def _count_partners(number: int, inbox: Inbox, k: int, count: int) -> BlockOutput:
    """Compute each member's top ``k`` partners in this block and route them by partner ID for name lookup.

    Only the top-ranked row carries the member's distinct partner count for this block.
    """
    member_ids, weights, lengths, partner_ids = inbox["lists"]
    member_ids, weights = np.repeat(member_ids, lengths), np.repeat(weights, lengths)
    members, partners, counts = parcels.reduce_by_key_pair(
        *[
            values[member_ids != partner_ids]
            for values in (member_ids, partner_ids, weights)
        ]
    )
    rows, ranks = _top_k_per_member(members, counts, k)
    num_partners = np.searchsorted(members, members[rows], "right") - np.searchsorted(
        members, members[rows]
    )
    top_partners = (
        members[rows],
        partners[rows],
        counts[rows],
        num_partners * (ranks == 1),
    )
    return route_rows("best", partners[rows] % count, number, *top_partners)


def _lookup_names(member_ids: np.ndarray, inbox: Inbox) -> pa.Array:
    lookup_ids, names = inbox["names"]
    order = np.argsort(lookup_ids)
    return names.take(order[np.searchsorted(lookup_ids[order], member_ids)])


def _attach_partner_names(number: int, inbox: Inbox, count: int) -> BlockOutput:
    if top_partners := inbox["best"]:
        yield from route_rows(
            "best",
            top_partners[0] % count,
            number,
            *top_partners,
            _lookup_names(top_partners[1], inbox),
        )


def _rank_partners(_: int, inbox: Inbox, k: int) -> BlockOutput:
    if top_partners := inbox["best"]:
        order = np.lexsort((top_partners[1], top_partners[0]))
        member_ids, _, counts, num_partners, partner_names = (
            values.take(order) for values in top_partners
        )
        rows, ranks = _top_k_per_member(member_ids, counts, k)
        yield {
            "member": _lookup_names(member_ids[rows], inbox),
            "partner": partner_names.take(rows),
            "rank": ranks,
            "count": counts[rows],
            "nb_partners": np.add.reduceat(num_partners, run_starts(member_ids))[
                np.cumsum(ranks == 1) - 1
            ],
        }
