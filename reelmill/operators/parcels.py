"""Message passing between numbered blocks of a computation, using rows of compressed arrays.

Shuffling a number costs about fifteen bytes as its own row, but two or three inside a message. A message
table has a ``kind``, a destination ``block``, a ``source`` that orders messages within it, and the ``arrays``.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmill.runtime.settings import BLOCK_ROWS

MESSAGE_SCHEMA = "kind string, block int, source long, arrays array<binary>"


class Message(NamedTuple):
    kind: str
    block: int
    source: int
    arrays: list[bytes]


# Output of a block function: messages, or plain rows as a dict of columns.
BlockOutput = Iterable[Message | dict]


def make_message(
    kind: str, block: int, source: int, *arrays: np.ndarray | pa.Array
) -> Message:
    """Serialize numeric NumPy arrays and Arrow string arrays into a message. Nulls are not supported."""
    return Message(kind, int(block), int(source), [_pack(array) for array in arrays])


def route_rows(
    kind: str, blocks: np.ndarray, source: int, *columns: np.ndarray | pa.Array
) -> Iterator[Message]:
    """Yield messages that route each row of ``columns`` to its destination in ``blocks``, preserving row order."""
    for block, indices in rows_by_block(blocks):
        yield make_message(
            kind, block, source, *[column.take(indices) for column in columns]
        )


def rows_by_block(blocks: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(blocks, kind="stable")
    for indices in np.split(order, run_starts(blocks[order]))[1:]:
        yield blocks[indices[0]], indices


class Inbox:
    """The messages received by one block."""

    def __init__(self, *tables: pa.Table | pa.RecordBatch) -> None:
        messages = (Message(**row) for table in tables for row in table.to_pylist())
        self._parcels = sorted(messages, key=lambda msg: msg.source)

    def __contains__(self, kind: str) -> bool:
        return any(msg.kind == kind for msg in self._parcels)

    def __getitem__(self, kind: str) -> list:
        """Return the arrays for ``kind``, each concatenated across messages in source order."""
        columns = zip(*[arrays for _, arrays in self.each(kind)], strict=True)
        return [
            (pa.concat_arrays if isinstance(parts[0], pa.Array) else np.concatenate)(
                parts
            )
            for parts in columns
        ]

    def each(self, kind: str) -> Iterator[tuple[int, list]]:
        """Iterate over the source and deserialized arrays of each message of the given kind."""
        return (
            (msg.source, list(map(_unpack, msg.arrays)))
            for msg in self._parcels
            if msg.kind == kind
        )


def map_blocks(
    messages: DataFrame,
    func: Callable[[int, Inbox], BlockOutput],
    schema: str = MESSAGE_SCHEMA,
) -> DataFrame:
    """Apply ``func`` to every block that has messages."""
    fields = arrow_schema(schema)
    return messages.groupBy("block").applyInArrow(
        lambda key, table: as_table(func(key[0].as_py(), Inbox(table)), fields), schema
    )


def to_messages(df: DataFrame, kind: str) -> DataFrame:
    """Pack rows into messages without a shuffle. The first column is the block; the rest become the arrays."""
    limit = BLOCK_ROWS.of(df.sparkSession)
    fields = arrow_schema(MESSAGE_SCHEMA)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in coalesce_batches(batches, limit):
            columns = [column.combine_chunks() for column in table.columns]
            blocks, *values = [
                np.asarray(array) if pa.types.is_primitive(array.type) else array
                for array in columns
            ]
            yield from as_table(
                route_rows(kind, blocks, 0, *values), fields
            ).to_batches()

    return df.mapInArrow(pack_batches, MESSAGE_SCHEMA)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], limit: int, size_col: str | None = None
) -> Iterator[pa.Table]:
    """Regroup batches into tables, flushing when the row count (or the sum of ``size_col``) reaches ``limit``."""
    buffered, total = [], 0
    for batch in batches:
        while len(batch):
            running_totals = total + np.cumsum(
                batch[size_col].to_numpy() if size_col else np.ones(len(batch), int)
            )
            end = min(int(np.searchsorted(running_totals, limit)) + 1, len(batch))
            buffered = [*buffered, batch[:end]]
            total = running_totals[end - 1]
            batch = batch[end:]
            if total >= limit:
                yield pa.Table.from_batches(buffered)
                buffered, total = [], 0
    if buffered:
        yield pa.Table.from_batches(buffered)


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def as_table(output: BlockOutput, fields: pa.Schema) -> pa.Table:
    """Convert block output to an Arrow table, filling missing columns with nulls."""
    output = list(output)
    tables = [
        pa.Table.from_pylist(
            [part._asdict() for part in output if isinstance(part, Message)], fields
        )
    ]
    for table in (pa.table(part) for part in output if isinstance(part, dict)):
        columns = [
            table[name] if name in table.column_names else pa.nulls(len(table))
            for name in fields.names
        ]
        tables.append(pa.table(columns, names=fields.names).cast(fields))
    return pa.concat_tables(tables).combine_chunks()


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def reduce_by_key(
    keys: np.ndarray, values: np.ndarray, num_keys: int, reducer: np.ufunc = np.add
) -> np.ndarray:
    """Reduce the values for each key in ``range(num_keys)``, with zero as the initial value."""
    result = np.zeros(num_keys, values.dtype)
    reducer.at(result, keys, values)
    return result


def reduce_by_key_pair(
    keys_1: np.ndarray,
    keys_2: np.ndarray,
    values: np.ndarray,
    reducer: np.ufunc = np.add,
) -> tuple:
    """Return the sorted distinct key pairs and the reduced value of each. Keys must be non-negative."""
    flat_keys = np.ravel_multi_index(
        (keys_1, keys_2), (keys_1.max(initial=0) + 1, keys_2.max(initial=0) + 1)
    )
    order = np.argsort(flat_keys)
    starts = run_starts(flat_keys[order])
    return (
        keys_1[order[starts]],
        keys_2[order[starts]],
        reducer.reduceat(values[order], starts),
    )


def _pack(array: np.ndarray | pa.Array) -> bytes:
    """Serialize and compress an array. Numbers are split into byte planes so unused high bytes compress well."""
    if isinstance(array, pa.Array):
        strings = pa.concat_arrays([array.cast(pa.large_string())])
        offsets = np.frombuffer(strings.buffers()[1], np.int64, len(strings) + 1)
        lengths = _pack(np.diff(offsets))
        payload = _pack(
            np.frombuffer(strings.buffers()[2] or b"", np.uint8, offsets[-1])
        )
        return b"T" + len(lengths).to_bytes(8, "little") + lengths + payload
    type_code = array.dtype.char
    if array.dtype.kind == "i":
        # Downcast to the narrowest type so that sign extension does not fill the higher byte planes.
        array = array.astype(
            np.min_scalar_type(int(min(array.min(initial=0), ~array.max(initial=0))))
        )
    planes = np.ascontiguousarray(array).view(np.uint8).reshape(-1, array.itemsize).T
    frames = [pa.compress(plane.tobytes(), "zstd", asbytes=True) for plane in planes]
    return b"".join(
        [
            type_code.encode(),
            array.nbytes.to_bytes(8, "little"),
            array.dtype.char.encode(),
            *frames,
        ]
    )


def _unpack(packed: bytes) -> np.ndarray | pa.Array:
    type_code = chr(packed[0])
    size = int.from_bytes(packed[1:9], "little")
    payload = packed[9:]
    if type_code == "T":
        offsets = np.append(0, np.cumsum(_unpack(payload[:size])))
        buffers = pa.py_buffer(offsets), pa.py_buffer(_unpack(payload[size:]))
        return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)
    stored_dtype = np.dtype(chr(payload[0]))
    planes = np.frombuffer(
        pa.decompress(payload[1:], size, "zstd", asbytes=True), np.uint8
    )
    return (
        planes.reshape(stored_dtype.itemsize, -1)
        .T.flatten()
        .view(stored_dtype)
        .astype(type_code, copy=False)
    )
