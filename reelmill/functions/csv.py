"""Regex-based CSV parsing: RFC 4180 with LF or CRLF line endings. Quoting can only begin at the start of a field.

Spark's built-in reader rewrites or drops some carriage returns, fails on very wide records, and cannot split files
with multiline fields. These patterns are used instead for files, streams and string columns.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    substring,
    transform,
    when,
)

# All quantifiers are possessive to avoid stack overflows on long input.
_OPEN_QUOTE_PATTERN = '"(?:[^"]++|"")*+'
_QUOTED_PREFIX_PATTERN = f'(?:{_OPEN_QUOTE_PATTERN}"?+)?+'


def split_records(text: Column) -> Column:
    """Split comma-separated text into records, preserving quoted line breaks and skipping blank lines."""
    field = _QUOTED_PREFIX_PATTERN + r"(?:[^,\r\n]++|\r(?!\n|\z))*+"
    return array_remove(regexp_extract_all(text, lit(f"{field}(?:,{field})*+"), 0), "")


def split_fields(record: Column, separator: str = ",") -> Column:
    """Split a record into unquoted, untrimmed fields. Empty fields become null."""
    return transform(split_raw_fields(record, separator), field_value)


def split_raw_fields(record: Column, separator: str = ",") -> Column:
    """Split a record into raw fields, so callers can apply ``field_value`` to only those they need."""
    escaped_sep = re.escape(separator)
    return regexp_extract_all(
        concat(lit(separator), record),
        lit(f"{escaped_sep}({_QUOTED_PREFIX_PATTERN}[^{escaped_sep}]*+)"),
        1,
    )


def field_value(field: Column) -> Column:
    """Unquote a field without trimming it, returning null if it is empty. Malformed quoting is left as is."""
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    return when(field.isin("", '""'), None).when(is_quoted, unquoted).otherwise(field)


def line_continuation_pattern(separator: str, *, starts_inside: bool) -> str:
    """Build an RE2 pattern matching lines that end inside a quoted field, given whether they start inside one."""
    escaped_sep = f"\\x{ord(separator):02x}"
    quoted_body = '(?:[^"]|"")*'
    rest_of_field = f'(?:[^"{escaped_sep}][^{escaped_sep}]*)?{escaped_sep}'
    unclosed_record = f'(?:(?:"{quoted_body}")?{rest_of_field})*"{quoted_body}'
    return (
        f'^{quoted_body}(?:"{rest_of_field}{unclosed_record})?$'
        if starts_inside
        else f"^{unclosed_record}$"
    )
