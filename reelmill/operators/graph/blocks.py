"""Block-partitioned sparse membership matrix for iterative message passing between members and groups.

Each group is stored whole in one *group block*, and members are hash-partitioned by name into *member blocks*.
A *slot* is a (member, group block) pair. Both sides share the same slot order, so each pass shuffles plain
arrays without keys. A member has at most one slot per group block, so high-degree members do not cause skew.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    collect_set,
    expr,
    lit,
    pmod,
    transform,
    xxhash64,
)
from pyspark.sql.types import DataType

from reelmill.operators import parcels
from reelmill.operators.groups import explode_memberships
from reelmill.operators.joins import lookup_join
from reelmill.operators.parcels import (
    MESSAGE_SCHEMA,
    Inbox,
    BlockOutput,
    Message,
    make_message,
    reduce_by_key,
)
from reelmill.runtime.scratch import Checkpoint, compact_tables, measure
from reelmill.runtime.settings import BLOCK_ROWS

# Split a graph across more cores only while each block stays at least this full.
_MIN_FILL_RATIO = 0.1

# A message without its destination block.
_MESSAGE_STRUCT = "struct(kind, source, arrays)"


@dataclass
class _Block:
    """Base class for blocks. Slots ``cuts[n]`` to ``cuts[n + 1]`` are shared with block n on the other side."""

    number: int
    cuts: np.ndarray

    def send(self, kind: str, *values: np.ndarray | pa.Array) -> Iterator[Message]:
        """Send one value per slot from each array to the blocks on the other side."""
        for dst in np.flatnonzero(np.diff(self.cuts)):
            yield make_message(
                kind,
                dst,
                self.number,
                *[array[self.cuts[dst] : self.cuts[dst + 1]] for array in values],
            )

    def send_lists(
        self, kind: str, slots: np.ndarray, *values: np.ndarray
    ) -> Iterator[Message]:
        """Send any number of values per slot. ``slots`` must be sorted and is encoded as per-slot counts."""
        counts = np.bincount(slots, minlength=self.cuts[-1])
        bounds = np.searchsorted(slots, self.cuts)
        for dst in np.flatnonzero(np.diff(self.cuts)):
            payload = [array[bounds[dst] : bounds[dst + 1]] for array in values]
            yield make_message(
                kind,
                dst,
                self.number,
                counts[self.cuts[dst] : self.cuts[dst + 1]],
                *payload,
            )

    def send_sparse(
        self, kind: str, slots: np.ndarray, *values: np.ndarray
    ) -> Iterator[Message]:
        """Like ``send_lists``, but delta-encode a sparse set of slots and skip blocks that share none of them."""
        bounds = np.searchsorted(slots, self.cuts)
        for dst in np.flatnonzero(np.diff(bounds)):
            shared_slots, *payload = [
                array[bounds[dst] : bounds[dst + 1]] for array in (slots, *values)
            ]
            yield make_message(
                kind,
                dst,
                self.number,
                np.diff(shared_slots, prepend=self.cuts[dst]),
                *payload,
            )

    def receive_sparse(self, inbox: Inbox, kind: str) -> list[np.ndarray]:
        """Decode the slots and values sent by ``send_sparse``."""
        chunks = [
            (self.cuts[src] + np.cumsum(deltas), *values)
            for src, (deltas, *values) in inbox.each(kind)
        ]
        return [np.concatenate(column) for column in zip(*chunks, strict=True)]

    def keep(self, kind: str, *arrays: np.ndarray) -> Message:
        """Create a message addressed to this block, to carry state to a later step."""
        return make_message(kind, self.number, self.number, *arrays)


@dataclass
class GroupBlock(_Block):
    """Membership ``slots`` ordered by group, plus each group's size, weight and member-list hash."""

    slots: np.ndarray
    sizes: np.ndarray
    weights: np.ndarray
    hashes: np.ndarray

    @cached_property
    def groups(self) -> np.ndarray:
        """The zero-based, block-local group index of each membership."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def to_slots(
        self, group_values: np.ndarray, reducer: np.ufunc = np.add
    ) -> np.ndarray:
        return reduce_by_key(
            self.slots, group_values[self.groups], self.cuts[-1], reducer
        )

    def to_groups(
        self, slot_values: np.ndarray, reducer: np.ufunc = np.add
    ) -> np.ndarray:
        return reduce_by_key(
            self.groups, slot_values[self.slots], len(self.sizes), reducer
        )


@dataclass
class MemberBlock(_Block):
    """Each slot's zero-based member index, plus each member's group count, total group weight and weighted degree."""

    members: np.ndarray
    nb_groups: np.ndarray
    presence: np.ndarray
    strength: np.ndarray

    def to_members(
        self, slot_values: np.ndarray, reducer: np.ufunc = np.add
    ) -> np.ndarray:
        return reduce_by_key(self.members, slot_values, len(self.presence), reducer)


@dataclass(frozen=True, eq=False)
class CachedMessages:
    """Cached messages co-partitioned with their destination blocks. ``rows`` has one row per block."""

    rows: DataFrame


@dataclass(frozen=True)
class _CachedBlocks:
    """Cached blocks for one side of the bipartite graph, one block per partition."""

    block_type: type
    blocks: DataFrame
    count: int
    held: list[CachedMessages] = field(default_factory=list)

    def apply(
        self,
        func: Callable[..., BlockOutput],
        *inputs: DataFrame | CachedMessages,
        schema: str = MESSAGE_SCHEMA,
    ) -> DataFrame:
        """Call ``func`` on each block and its ``Inbox``. Inputs that are ``CachedMessages`` are not reshuffled."""
        block_type = self.block_type
        fields = parcels.arrow_schema(schema)

        def process_block(cached_table: pa.Table, incoming_table: pa.Table) -> pa.Table:
            inbox = Inbox(cached_table, incoming_table)
            blocks = [
                block_type(block_id, *arrays)
                for block_id, arrays in inbox.each("block")
            ]
            return parcels.as_table(
                (output for block in blocks for output in func(block, inbox)), fields
            )

        cached = (
            self._stored(
                [
                    messages
                    for messages in inputs
                    if isinstance(messages, CachedMessages)
                ]
            )
            .toDF(*Message._fields)
            .groupBy("block")
        )
        uncached = [
            messages for messages in inputs if not isinstance(messages, CachedMessages)
        ]
        if not uncached:
            return cached.applyInArrow(
                lambda table: process_block(table, table[:0]), schema
            )
        return cached.cogroup(
            self._delivered(uncached).toDF(*Message._fields).groupBy("block")
        ).applyInArrow(process_block, schema)

    def hold(self, *inputs: DataFrame) -> CachedMessages:
        """Shuffle messages to their blocks once and cache them for reuse across ``apply`` calls."""
        messages_df = (
            self._delivered(inputs)
            .groupBy("block")
            .agg(collect_list(expr(_MESSAGE_STRUCT)).alias("held"))
        )
        self.held.append(cache := CachedMessages(messages_df.persist()))
        cache.rows.count()
        return cache

    def release(self, *caches: CachedMessages) -> None:
        """Unpersist the caches in reverse order, since later ones may depend on earlier ones."""
        for cache in reversed(caches):
            cache.rows.unpersist()
            self.held.remove(cache)

    def _delivered(self, inputs: Sequence[DataFrame]) -> DataFrame:
        return _repartition_by_block(reduce(DataFrame.union, inputs), self.count)

    def _stored(self, caches: Sequence[CachedMessages]) -> DataFrame:
        """Combine the blocks with their cached messages. A join preserves the partitioning that a union would lose."""
        if not caches:
            return self.blocks
        df = self.blocks
        col_names = [f"held_{i}" for i in range(len(caches))]
        for name, cache in zip(col_names, caches, strict=True):
            df = df.join(
                cache.rows.toDF("block", name).hint("shuffle_hash"), "block", "left"
            )
        array_exprs = ", ".join(f"coalesce({name}, array())" for name in col_names)
        return df.selectExpr(
            "block", f"inline_outer(concat(array({_MESSAGE_STRUCT}), {array_exprs}))"
        ).selectExpr(*Message._fields)


@dataclass(frozen=True)
class BipartiteGraph:
    """A groups ``table``, its ``groups`` and ``members`` blocks, and the messages holding member ``names``."""

    table: DataFrame
    groups: _CachedBlocks
    members: _CachedBlocks
    names: DataFrame

    @property
    def member_type(self) -> DataType:
        return self.table.schema["members"].dataType.elementType

    @property
    def by_group(self) -> DataFrame:
        """One row per membership, partitioned like the groups table."""
        return explode_memberships(self.table).select("group", "member")

    def with_member_values(self, values_df: DataFrame) -> DataFrame:
        """Join the memberships to ``values_df`` on ``member``. ``values_df`` is evaluated more than once."""
        return lookup_join(self.by_group, measure(values_df), ["member"])

    def to_members(self, df: DataFrame, kind: str) -> DataFrame:
        """Convert rows to messages routed to each ``member``'s block, with member names as the first array."""
        name = col("member").cast("string")
        value_cols = df.drop("member").columns
        return parcels.to_messages(
            df.select(_member_block_id(name, self.members.count), name, *value_cols),
            kind,
        )

    def member_rows(
        self, func: Callable[..., BlockOutput], *inputs: DataFrame, columns: str
    ) -> DataFrame:
        """Apply ``func`` to each member block and its ``names``, returning ``member`` plus the given ``columns``."""
        df = self.members.apply(
            func, *inputs, self.names, schema=f"member string, {columns}"
        )
        return df.withColumn("member", col("member").cast(self.member_type))

    def member_totals(
        self, func: Callable[[MemberBlock], tuple[int, int]]
    ) -> tuple[int, int]:
        """Sum each of the two metrics returned by ``func`` across all member blocks."""

        def compute_metrics(block: MemberBlock, _: Inbox) -> BlockOutput:
            yield {name: [value] for name, value in zip("ab", func(block), strict=True)}

        totals = (
            self.members.apply(compute_metrics, schema="a long, b long")
            .agg(F.sum("a"), F.sum("b"))
            .first()
        )
        return totals[0] or 0, totals[1] or 0


def _repartition_by_block(df: DataFrame, count: int) -> DataFrame:
    """Repartition by block into at least two partitions, as Spark reshuffles a single one if it expects a large join."""
    return df.repartitionById(max(count, 2), "block")


def _member_block_id(name: Column, count: int) -> Column:
    return pmod(xxhash64(name), lit(count)).cast("int")


@contextmanager
def cached_network(groups: DataFrame | BipartiteGraph) -> Iterator[BipartiteGraph]:
    """Build a cached ``BipartiteGraph`` from a groups table and unpersist it on exit. Yield an existing graph as is."""
    if isinstance(groups, BipartiteGraph):
        yield groups
        return
    spark = groups.sparkSession
    limit = BLOCK_ROWS.of(spark)
    parallelism = spark.sparkContext.defaultParallelism
    full_blocks = (groups.agg(F.sum("size")).first()[0] or 1) / limit
    count = max(
        math.ceil(full_blocks),
        min(parallelism, math.ceil(full_blocks / _MIN_FILL_RATIO)),
    )
    member_block_ids = transform(
        "members", lambda name: _member_block_id(name.cast("string"), count)
    )
    input_df = groups.coalesce(count).withColumns(
        {
            "members": col("members").cast("array<string>"),
            "homes": member_block_ids,
            "hash": xxhash64("members"),
        }
    )
    group_blocks = Checkpoint(
        input_df.mapInArrow(
            partial(
                _build_group_blocks,
                count=count,
                limit=limit,
                fields=parcels.arrow_schema(MESSAGE_SCHEMA),
            ),
            MESSAGE_SCHEMA,
        ),
        first_groups=collect_set("source"),
    )
    first_groups = sorted(group_blocks.metrics["first_groups"]) or [0]
    reindexed_df = group_blocks.frame.withColumn(
        "source", array_position(lit(np.array(first_groups)), col("source")) - 1
    )
    is_block = col("kind") == "block"
    slots_df = reindexed_df.filter(~is_block).repartitionById(count, "block")
    members_df = Checkpoint(
        parcels.map_blocks(
            slots_df, partial(_build_member_block, nb_sources=len(first_groups))
        )
    ).frame

    def cache_blocks(
        block_type: type, messages_df: DataFrame, nb_blocks: int
    ) -> _CachedBlocks:
        blocks_df = messages_df.filter(is_block).withColumn(
            "block", col("source").cast("int")
        )
        return _CachedBlocks(
            block_type, _repartition_by_block(blocks_df, nb_blocks).persist(), nb_blocks
        )

    sides = cache_blocks(GroupBlock, reindexed_df, len(first_groups)), cache_blocks(
        MemberBlock, members_df, count
    )
    try:
        # Spark only uses a cached DataFrame's partitioning once the cache is materialized.
        for side in sides:
            side.blocks.count()
        with compact_tables():
            yield BipartiteGraph(groups, *sides, members_df.filter(~is_block))
    finally:
        for side in sides:
            side.release(*side.held)
            side.blocks.unpersist()


def _build_group_blocks(
    batches: Iterator[pa.RecordBatch], count: int, limit: int, fields: pa.Schema
) -> Iterator:
    """Yield group blocks, keyed by their first group ID, and their slot messages for the ``count`` member blocks."""
    for table in parcels.coalesce_batches(batches, limit, "size"):
        encoded = pc.list_flatten(table["members"]).combine_chunks().dictionary_encode()
        members = encoded.indices.to_numpy()
        member_block_ids = np.empty(len(encoded.dictionary), np.int32)
        member_block_ids[members] = pc.list_flatten(table["homes"]).to_numpy()
        order = np.argsort(member_block_ids, kind="stable")
        offsets = np.searchsorted(member_block_ids[order], np.arange(count + 1))
        slots = np.argsort(order).astype(np.int32)[members]
        arrays = (
            offsets,
            slots,
            *(table[name].to_numpy() for name in ("size", "weight", "hash")),
        )
        block = GroupBlock(table["group"][0].as_py(), *arrays)
        metrics = (
            np.ones_like(block.weights),
            block.weights,
            block.weights * (block.sizes - 1),
        )
        slot_messages = block.send(
            "slots", encoded.dictionary.take(order), *map(block.to_slots, metrics)
        )
        yield from parcels.as_table(
            [make_message("block", 0, block.number, *arrays), *slot_messages], fields
        ).to_batches()


def _build_member_block(number: int, inbox: Inbox, nb_sources: int) -> BlockOutput:
    slot_counts = np.zeros(nb_sources + 1, int)
    for source, arrays in inbox.each("slots"):
        slot_counts[source + 1] = len(arrays[0])
    names, *metrics = inbox["slots"]
    encoded = names.dictionary_encode()
    members = encoded.indices.to_numpy()
    totals = [
        reduce_by_key(members, metric, len(encoded.dictionary)) for metric in metrics
    ]
    yield make_message(
        "block", number, number, np.cumsum(slot_counts), members, *totals
    )
    yield make_message("names", number, number, encoded.dictionary)
