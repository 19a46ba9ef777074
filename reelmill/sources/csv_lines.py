"""Assemble CSV lines into records without a full shuffle.

Spark splits a large file into blocks of lines, and a task that starts mid-file cannot know whether it
is inside a quoted field. A first pass therefore summarizes the quote state transition of each block of a
split file, and a window over these summaries gives each block's start state. The second pass concatenates
lines within each partition. Only the fragments of records that span blocks are shuffled and merged afterwards.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    broadcast,
    col,
    collect_list,
    count_if,
    isnotnull,
    isnull,
    lag,
    lead,
    left,
    length,
    min_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from reelmill.functions.csv import line_continuation_pattern
from reelmill.operators.joins import shuffle_join
from reelmill.runtime.concurrency import pin_partitions
from reelmill.runtime.scratch import Checkpoint, Measured

# For each block, the metadata shared by all its lines, and the lines in one or more Arrow batches.
_Blocks = Iterator[tuple[dict, Iterator[pa.RecordBatch]]]

_BLOCK_KEY = ["file", "block"]
_BLANK_LINES = ["", "\r"]
_MATCHES_NO_LINE = "\n"
_RECORD_SCHEMA = "file string, modified_at timestamp, block long, serial long, text string, is_header boolean, joint long"

# The list fields hold two results per block: one for starting outside quotes, then one for starting inside.
_SUMMARY_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "block": pa.int64(),
        "has_text": pa.bool_(),
        "ends_inside": pa.list_(pa.bool_()),
        "ends_a_record": pa.list_(pa.bool_()),
    }
)


class RecordTexts:
    """Raw CSV records assembled from lines with ``file``, ``modified_at``, ``block``, ``is_cut`` and ``text`` columns.

    Records have the first three columns, a ``serial`` number within their block, and ``text`` without the line ending.
    """

    def __init__(self, lines: DataFrame, separator: str, multi_line: bool) -> None:
        continuation_patterns = [
            line_continuation_pattern(separator, starts_inside=in_quotes)
            for in_quotes in (False, True)
        ]
        self._patterns = continuation_patterns if multi_line else [_MATCHES_NO_LINE] * 2
        lines = pin_partitions(lines)
        summaries = self._map_blocks(
            lines.where("is_cut"), _summarize_blocks, from_arrow_schema(_SUMMARY_SCHEMA)
        )
        self._starts = Checkpoint(
            _compute_block_start_states(summaries), crossings=count_if("goes_on")
        )
        self._lines = _join_block_states(lines, self._starts).fillna(
            False, ["starts_inside", "goes_on", "after_header"]
        )

    def headers(self) -> DataFrame:
        """Return the header record of each non-empty file."""
        return self._records(self._lines.where(~col("after_header"))).where("is_header")

    def bodies(self) -> DataFrame:
        """Return the data records, skipping headers and blank lines."""
        return self._records(self._lines).where(~col("is_header") & (col("text") != ""))

    def _records(self, lines: DataFrame) -> DataFrame:
        records = self._map_blocks(lines, _assemble_records, _RECORD_SCHEMA).where(
            isnull("joint")
        )
        if self._starts.metrics["crossings"]:
            records = records.unionByName(self._crossing_records())
        text = col("text")
        return records.withColumn(
            "text",
            when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text),
        )

    def _map_blocks(
        self, lines: DataFrame, func: Callable, schema: StructType | str
    ) -> DataFrame:
        patterns = self._patterns
        return lines.mapInArrow(
            lambda batches: func(_iter_blocks(batches, patterns)), schema
        )

    def _crossing_records(self) -> DataFrame:
        fragments = self._map_blocks(
            self._lines.where(col("starts_inside") | col("goes_on")),
            _assemble_records,
            _RECORD_SCHEMA,
        )
        return (
            fragments.where(isnotnull("joint"))
            .groupBy("file", "modified_at", "joint")
            .agg(
                F.min("block").alias("block"),
                min_by("serial", "block").alias("serial"),
                array_join(
                    sort_array(collect_list(struct("block", "text")))["text"], "\n"
                ).alias("text"),
                bool_or("is_header").alias("is_header"),
            )
        )


def _join_block_states(lines: DataFrame, block_states: Measured) -> DataFrame:
    """Join each line to its block's state. Shuffles the lines above the broadcast limit (about 20 TB of split files)."""
    if block_states.fits_broadcast():
        return lines.join(broadcast(block_states.frame), _BLOCK_KEY, "left")
    numbered_lines = lines.withColumn(
        "line_no", monotonically_increasing_id()
    ).repartition(*_BLOCK_KEY)
    return shuffle_join(
        numbered_lines, block_states.frame, _BLOCK_KEY, "left"
    ).sortWithinPartitions(*_BLOCK_KEY, "line_no")


def _compute_block_start_states(summaries: DataFrame) -> DataFrame:
    """Compute whether each block starts inside quotes, continues a record into the next block and follows the header.

    The fragments of a record share the grouping key ``joint``: the number of earlier blocks in which a record ends.
    """
    file_window = Window.partitionBy("file").orderBy("block")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    opens = col("ends_inside")[0]
    stays_open = col("ends_inside")[1]
    # Same logic as _compute_quote_states, applied to blocks instead of lines.
    reset_offset = F.max(
        when(opens == stays_open, col("flips") - opens.cast("int"))
    ).over(file_window)
    has_record_end = col("ends_a_record")[col("starts_inside").cast("int")]
    return (
        summaries.withColumn("flips", count_if(opens).over(file_window))
        .withColumn("is_open", (col("flips") - zeroifnull(reset_offset)) % 2 == 1)
        .withColumn("starts_inside", lag("is_open", 1, False).over(file_window))
        .select(
            *_BLOCK_KEY,
            "starts_inside",
            lead("starts_inside", 1, False).over(file_window).alias("goes_on"),
            bool_or("has_text").over(preceding_window).alias("after_header"),
            count_if(has_record_end).over(preceding_window).alias("first_joint"),
            count_if(has_record_end).over(file_window).alias("last_joint"),
        )
    )


def _iter_blocks(batches: Iterable[pa.RecordBatch], patterns: list[str]) -> _Blocks:
    """Group lines by block, flagging those that end in quotes if they start outside (``opens``) or inside (``stays_open``)."""

    def split_batches_by_block() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            texts = batch["text"].cast(pa.large_binary())
            for name, pattern in zip(("opens", "stays_open"), patterns, strict=True):
                batch = batch.append_column(
                    name, pc.match_substring_regex(texts, pattern)
                )
            is_boundary = pc.or_(
                *[
                    pc.not_equal(batch[name][1:], batch[name][:-1])
                    for name in _BLOCK_KEY
                ]
            )
            yield from (
                batch[start:end]
                for start, end in pairwise(
                    [0, *np.flatnonzero(is_boundary) + 1, len(batch)]
                )
            )

    def get_block_metadata(batch: pa.RecordBatch) -> dict:
        line_columns = {"text", "opens", "stays_open", "line_no"}
        return {
            name: batch[name][0]
            for name in batch.column_names
            if name not in line_columns
        }

    return groupby(split_batches_by_block(), get_block_metadata)


def _compute_quote_states(lines: pa.RecordBatch, starts_inside: bool) -> np.ndarray:
    """Return whether each line ends inside quotes.

    A line whose end state does not depend on its start state resets the state. Any other line toggles the
    state if ``opens`` is true and otherwise leaves it unchanged.
    """
    opens, stays_open = (
        np.append(starts_inside, lines[name]) for name in ("opens", "stays_open")
    )
    flips = np.cumsum(opens)
    reset_offsets = np.maximum.accumulate((flips - opens) * (opens == stays_open))
    return (flips - reset_offsets)[1:] % 2 == 1


def _has_text(texts: pa.Array) -> np.ndarray:
    return ~np.asarray(pc.is_in(texts, pa.array(_BLANK_LINES, texts.type)))


def _summarize_blocks(blocks: _Blocks) -> Iterator[pa.RecordBatch]:
    for block, batches in blocks:
        has_text = False
        in_quotes = [False, True]
        has_record_end = [False, False]
        for batch in batches:
            has_text |= bool(_has_text(batch["text"]).any())
            for start_state in range(2):
                states = _compute_quote_states(batch, in_quotes[start_state])
                in_quotes[start_state] = bool(states[-1])
                has_record_end[start_state] |= not states.all()
        summary = {
            **block,
            "has_text": has_text,
            "ends_inside": in_quotes,
            "ends_a_record": has_record_end,
        }
        yield pa.RecordBatch.from_pylist([summary], _SUMMARY_SCHEMA)


def _iter_record_texts(
    batches: Iterable[pa.RecordBatch], in_quotes: bool
) -> Iterator[tuple[pa.Array, bool]]:
    """Yield one block's records in chunks, as ``(texts, is_complete)``. Only the last record can be incomplete."""

    def concat_lines(lines: pa.Array, end_offsets: np.ndarray) -> pa.Array:
        records = pa.ListArray.from_arrays(
            np.append(0, end_offsets).astype(np.int32), lines
        )
        return pc.binary_join(records, pa.scalar("\n", lines.type))

    line_buffer = []
    for batch in batches:
        states = _compute_quote_states(batch, in_quotes)
        in_quotes = states[-1]
        line_buffer.append(batch["text"])
        if not states.all():
            lines = pa.concat_arrays(line_buffer)
            end_offsets = np.flatnonzero(~states) + 1 + len(lines) - len(batch)
            line_buffer = [lines[end_offsets[-1] :]]
            yield concat_lines(lines, end_offsets), True
    if in_quotes:
        lines = pa.concat_arrays(line_buffer)
        yield concat_lines(lines, np.array([len(lines)])), False


def _assemble_records(blocks: _Blocks) -> Iterator[pa.RecordBatch]:
    for block, batches in blocks:
        starts_inside = block["starts_inside"].as_py()
        after_header = block["after_header"].as_py()
        num_records = 0
        for texts, is_complete in _iter_record_texts(batches, starts_inside):
            is_header = np.zeros(len(texts), bool)
            fragment_keys = np.full(len(texts), -1)
            if not after_header:
                is_header[np.flatnonzero(_has_text(texts))[:1]] = True
                after_header = is_header.any()
            if starts_inside and not num_records:
                fragment_keys[0] = block["first_joint"].as_py()
            elif not is_complete and block["goes_on"].as_py():
                fragment_keys[0] = block["last_joint"].as_py()
            metadata = {
                name: pa.repeat(block[name], len(texts))
                for name in ("file", "modified_at", "block")
            }
            content = {
                "text": texts,
                "is_header": is_header,
                "joint": pa.array(fragment_keys, mask=fragment_keys < 0),
            }
            yield pa.record_batch(
                {**metadata, "serial": num_records + np.arange(len(texts)), **content}
            )
            num_records += len(texts)
