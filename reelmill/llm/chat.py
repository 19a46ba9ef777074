"""Format conversations as training text with a loss mask, writing bytes directly to Arrow buffers.

Formatting tasks never build Python strings. They compute the length of every marker, role and text, convert
the lengths to offsets, and scatter the bytes into a single buffer that backs the output column.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    floor,
    isnull,
    lit,
    make_valid_utf8,
    octet_length,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmill.llm import arrays
from reelmill.operators.joins import lookup_join
from reelmill.operators.ranking import number_rows
from reelmill.runtime.scratch import Checkpoint

_ESCAPE = "\\"
_ESCAPED_CHARACTER = re.compile(r"\\(.)", re.DOTALL)
_RENDERED_SCHEMA = "text string, loss_spans array<struct<start: int, end: int>>"
_SUMMARY_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_SUMMARY_BATCH_ROWS = 10_000


@dataclass(frozen=True)
class ChatTemplate:
    """Markers for rendering a turn as ``opening``, role, ``separator``, text, ``closing``.

    Within roles and texts, backslashes are doubled and markers are escaped with a backslash after their first
    character. This prevents text from injecting a turn, and unescaping restores the original.
    """

    opening: str = "<turn>"
    separator: str = "<text>"
    closing: str = "</turn>"

    def __post_init__(self) -> None:
        if not all(
            len(marker) > 1 and marker.isascii() and _ESCAPE not in marker
            for marker in self.markers
        ):
            raise ValueError(
                "A marker is two or more ASCII characters, none of them a backslash."
            )
        if any(
            marker[0] in other[1:] for marker in self.markers for other in self.markers
        ):
            raise ValueError(
                "A marker's first character must not recur in a marker, or a text could complete one."
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.opening, self.separator, self.closing

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted conversation into the original role and text of each turn."""
        turns = (
            turn.removeprefix(self.opening).split(self.separator)
            for turn in formatted.split(self.closing)[:-1]
        )
        return [(unescape(role), unescape(text)) for role, text in turns]


DEFAULT_TEMPLATE = ChatTemplate()


def unescape(text: str) -> str:
    return _ESCAPED_CHARACTER.sub(r"\1", text)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    *,
    trained_roles: Sequence[str] = ("assistant",),
    part_turns: int = 256,
) -> DataFrame:
    """Apply a chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``. Other columns are not read.

    Returns ``conv_id``, ``part``, ``nb_parts``, the formatted ``text`` and its ``loss_spans``: the code point range
    ``[start, end)`` of the text of each turn in ``trained_roles``. Conversations with more than ``part_turns``
    turns are split into parts, rendered by separate tasks, whose texts concatenate to the full conversation.

    Turns are ordered by number, nulls last, and then by role and text. Null roles and texts are treated as empty,
    duplicate rows count as separate turns, and rows with a null ``conv_id`` form one conversation.
    """

    def render(parts: pa.Array, sizes: pa.Array) -> pa.Array:
        chunks = arrays.slice_by_size(sizes.to_numpy(), arrays.SLICE_BYTES)
        return pa.concat_arrays(
            [_render_parts(parts[chunk], template, trained_roles) for chunk in chunks]
        )

    # Structs give null-safe equality for the join key and field-by-field ordering for the turns.
    keyed_turns = turns.select(
        struct("conv_id").alias("key"),
        struct(
            isnull("turn").alias("unnumbered"),
            "turn",
            coalesce(make_valid_utf8("role"), lit("")).alias("role"),
            coalesce(make_valid_utf8("text"), lit("")).alias("text"),
        ).alias("turn"),
    )
    size_bytes = F.sum(
        octet_length("turn.role")
        + octet_length("turn.text")
        + len("".join(template.markers))
    )
    parts = (
        _split_into_parts(keyed_turns, part_turns)
        .groupBy("key", "part", "nb_parts")
        .agg(sort_array(collect_list("turn")).alias("turns"), size_bytes.alias("size"))
    )
    rendered = parts.withColumn(
        "rendered", arrow_udf(render, _RENDERED_SCHEMA)("turns", "size")
    )
    return rendered.select("key.conv_id", "part", "nb_parts", "rendered.*")


def summarize_formatted(
    formatted: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Compute counts and digests of formatted conversations to audit for data loss and incorrect masking.

    Returns per ``conv_id``: ``n_turns``; ``turns_sha256`` of role, LF, text, LF for each turn; ``loss_chars`` and
    ``loss_sha256`` of the unescaped text in the loss spans; and ``formatted_chars``. SHA-256 is sequential, so
    the parts of a long conversation stream through one task in order. Single-part conversations are not shuffled.
    """
    schema = StructType(
        [formatted.schema["conv_id"], *StructType.fromDDL(_SUMMARY_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part.as_py() for batch in batches for part in batch.to_struct_array())
        summaries = (
            {"conv_id": key, **_summarize_conversation(group, template)}
            for key, group in groupby(parts, itemgetter("conv_id"))
        )
        while rows := list(islice(summaries, _SUMMARY_BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    single_part = formatted.where(col("nb_parts") == 1)
    multi_part = (
        formatted.where(col("nb_parts") > 1)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return single_part.mapInArrow(summarize, schema).union(
        multi_part.mapInArrow(summarize, schema)
    )


def _split_into_parts(turns: DataFrame, part_turns: int) -> DataFrame:
    """Add ``part`` and ``nb_parts``. Only conversations longer than ``part_turns`` need row numbers."""
    oversized_keys = Checkpoint(
        turns.groupBy("key").count().where(col("count") > part_turns).select("key")
    )
    single_part = lookup_join(turns, oversized_keys, ["key"], "anti").withColumns(
        {"part": lit(0).cast("long"), "nb_parts": lit(1).cast("long")}
    )
    if not oversized_keys.rows:
        return single_part
    numbered = number_rows(
        lookup_join(turns, oversized_keys, ["key"], "semi"), ["key"], ["turn"]
    )
    part = floor(col("position") / part_turns)
    nb_parts = ceil(col("group_size") / part_turns)
    return single_part.union(numbered.select("key", "turn", part, nb_parts))


class _EscapedStrings:
    """The byte layout of a string array after escape characters are inserted."""

    def __init__(self, strings: pa.Array, markers: Iterable[bytes]) -> None:
        self._data, self._offsets = arrays.string_bytes(strings)
        needs_escape = self._data == ord(_ESCAPE)
        for marker in markers:
            needs_escape[self._find(marker) + 1] = True
        self._escapes_before = arrays.lengths_to_offsets(needs_escape)
        self.lengths = np.diff(self._offsets + self._escapes_before[self._offsets])

    def scatter(self, output: np.ndarray, starts: np.ndarray) -> None:
        """Copy each string to its start offset in ``output``, leaving gaps for escape characters."""
        shifts = starts - self._escapes_before[self._offsets[:-1]]
        output[
            arrays.concat_ranges(shifts, np.diff(self._offsets))
            + self._escapes_before[1:]
        ] = self._data

    def _find(self, marker: bytes) -> np.ndarray:
        matches = np.flatnonzero(self._data == marker[0])
        string_ends = self._offsets[
            np.searchsorted(self._offsets, matches, side="right")
        ]
        matches = matches[matches + len(marker) <= string_ends]
        for i, byte in enumerate(marker):
            matches = matches[self._data[matches + i] == byte]
        return matches


def _render_parts(
    parts: pa.ListArray, template: ChatTemplate, trained_roles: Sequence[str]
) -> pa.StructArray:
    turns = parts.flatten()
    turn_offsets = arrays.lengths_to_offsets(pc.list_value_length(parts).to_numpy())
    opening, separator, closing = markers = [
        marker.encode() for marker in template.markers
    ]
    roles, texts = (
        _EscapedStrings(turns.field(name), markers) for name in ("role", "text")
    )

    segment_lengths = np.broadcast_arrays(
        len(opening), roles.lengths, len(separator), texts.lengths, len(closing)
    )
    offsets = arrays.lengths_to_offsets(np.column_stack(segment_lengths).ravel())
    opening_pos, role_pos, separator_pos, text_pos, closing_pos = (
        offsets[:-1].reshape(-1, len(segment_lengths)).T
    )

    buffer = pa.allocate_buffer(int(offsets[-1]))
    output = np.frombuffer(buffer, np.uint8)
    output.fill(ord(_ESCAPE))
    for marker, starts in zip(
        markers, (opening_pos, separator_pos, closing_pos), strict=True
    ):
        output[starts[:, None] + np.arange(len(marker))] = np.frombuffer(
            marker, np.uint8
        )
    roles.scatter(output, role_pos)
    texts.scatter(output, text_pos)
    part_offsets = offsets[turn_offsets * len(segment_lengths)]
    formatted = pa.StringArray.from_buffers(
        len(parts), pa.py_buffer(part_offsets.astype(np.int32)), buffer
    )

    # Every byte except a UTF-8 continuation byte (10xxxxxx) starts a code point.
    char_offsets = arrays.lengths_to_offsets(output >> 6 != 0b10)
    is_trained = pc.is_in(
        turns.field("role"), pa.array(trained_roles, pa.string())
    ).to_numpy(zero_copy_only=False)
    part_starts = char_offsets[part_offsets[arrays.parent_indices(turn_offsets)]]
    span_bounds = [
        (char_offsets[pos] - part_starts)[is_trained].astype(np.int32)
        for pos in (text_pos, closing_pos)
    ]
    span_offsets = arrays.lengths_to_offsets(is_trained)[turn_offsets].astype(np.int32)
    spans = pa.ListArray.from_arrays(
        span_offsets, pa.StructArray.from_arrays(span_bounds, ["start", "end"])
    )
    return pa.StructArray.from_arrays([formatted, spans], ["text", "loss_spans"])


def _summarize_conversation(parts: Iterable[dict], template: ChatTemplate) -> dict:
    turns_digest = hashlib.sha256()
    loss_digest = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        turns = template.parse(part["text"])
        loss_text = "".join(
            unescape(part["text"][span["start"] : span["end"]])
            for span in part["loss_spans"]
        )
        turns_digest.update(
            "".join(f"{role}\n{text}\n" for role, text in turns).encode()
        )
        loss_digest.update(loss_text.encode())
        counts["n_turns"] += len(turns)
        counts["loss_chars"] += len(loss_text)
        counts["formatted_chars"] += len(part["text"])
    return {
        **counts,
        "turns_sha256": turns_digest.hexdigest(),
        "loss_sha256": loss_digest.hexdigest(),
    }
