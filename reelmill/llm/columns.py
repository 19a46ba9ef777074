"""Column expressions shared by several operators. All of them run in the JVM."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_size,
    call_function,
    coalesce,
    col,
    get,
    lit,
    log2,
    regexp_count,
    regexp_extract,
    sequence,
    shiftrightunsigned,
    struct,
    translate,
    when,
    xxhash64,
)

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_DOUBLE_BITS = 53


def as_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def row_struct() -> Column:
    """Pack all input columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return struct("*").alias("row")


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace. Returns 0 for null text."""
    return coalesce(regexp_count(text, lit(_WORD_PATTERN)), lit(0)).cast("long")


def lower_ascii(text: Column | str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if missing."""
    return lower_ascii(
        coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1), lit(""))
    )


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if missing."""
    return coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, 2), lit(""))


def uniform_draw(seed: int, *keys: Column | str) -> Column:
    """Hash ``seed`` and ``keys`` to a uniform value in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 64 - _DOUBLE_BITS) / float(
        2**_DOUBLE_BITS
    )


def count_at_most(sorted_array: Column, value: Column) -> Column:
    """Count the elements of an ascending array that are at most ``value``, using binary search."""

    def advance(count: Column, bit: Column) -> Column:
        candidate = count + call_function("shiftleft", lit(1), bit)
        return when(get(sorted_array, candidate - 1) <= value, candidate).otherwise(
            count
        )

    top_bit = log2(array_size(sorted_array) + 1).cast("int")
    return aggregate(sequence(top_bit, lit(0), lit(-1)), lit(0), advance)
