"""Extract delimited lists, quantities and comparison keys from free text."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    java_method,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    trim,
    when,
)

LIST_SEPARATOR = ", "


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, so dots are not treated as nested field access."""
    return col("`" + name.replace("`", "``") + "`")


def as_string(column: Column | str) -> Column:
    """Cast a column to string, since CSV schema inference may have typed it as a number or date."""
    return (col(column) if isinstance(column, str) else column).cast("string")


def split_list(text: Column | str, separator: str = LIST_SEPARATOR) -> Column:
    """Split a delimited list, preserving order, whitespace, empty items and duplicates."""
    return split(as_string(text), re.escape(separator))


def distinct_items(items: Column | str) -> Column:
    """Remove empty strings and duplicates from an array."""
    return array_distinct(array_remove(items, ""))


def count_occurrences(text: Column | str, substring: str) -> Column:
    """Count non-overlapping occurrences of ``substring`` in the text."""
    text = as_string(text)
    removed_bytes = octet_length(text) - octet_length(replace(text, lit(substring)))
    return (removed_bytes / len(substring.encode())).cast("int")


def list_size(text: Column | str, separator: str = LIST_SEPARATOR) -> Column:
    """Count the items ``split_list`` would return without building the array. Return 0 for null."""
    return coalesce(count_occurrences(text, separator) + 1, lit(0))


def full_match(text: Column | str, pattern: str) -> Column:
    """Check whether the entire text, including any trailing line break, matches a Java regex."""
    return as_string(text).rlike(rf"\A(?:{pattern})\z")


def extract_quantity(text: Column | str, unit: str) -> Column:
    """Extract the first run of ASCII digits as an int if the text contains ``unit`` anywhere."""
    text = as_string(text)
    return when(text.contains(unit), regexp_extract(text, "[0-9]+", 0).try_cast("int"))


def unsigned_number(text: Column | str) -> Column:
    """Parse the text as a double if it contains only ASCII digits, otherwise return null."""
    return when(full_match(text, "[0-9]+"), as_string(text).try_cast("double"))


def comparison_key(text: Column | str) -> Column:
    """Normalize text for comparison: apply NFC, lowercase, then collapse and trim ASCII whitespace."""
    text = as_string(text)
    # Spark has no Unicode normalization function, but it bundles ICU for collation support.
    nfc_text = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), text, lit(False)
    )
    normalized = when(octet_length(text) > length(text), nfc_text).otherwise(text)
    return trim(regexp_replace(lower(normalized), r"\s+", " "))
