"""Parse dates, years and decades from loosely formatted text."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    find_in_set,
    lit,
    pmod,
    regexp_extract,
    substring,
    substring_index,
    translate,
    when,
)

from reelmill.functions.text import as_string, full_match

_MONTHS = "january,february,march,april,may,june,july,august,september,october,november,december"


def written_date(text: Column | str, *, trim: bool = True) -> Column:
    """Parse a date like ``May 3, 2011``, ignoring case. ``trim`` allows leading and trailing spaces.

    The date is built from its components because ``to_date`` converts through a timestamp, which
    makes it depend on the session's time zone and parser policy.
    """
    text = F.trim(as_string(text)) if trim else as_string(text)
    month_name = translate(
        substring_index(text, " ", 1), string.ascii_uppercase, string.ascii_lowercase
    )
    month = find_in_set(month_name, lit(_MONTHS))
    day = F.trim(substring(text, -8, 2))
    year = substring(text, -4, 4)
    is_well_formed = full_match(text, "[A-Za-z]+ [0-9]{1,2}, (?!0000)[0-9]{4}")
    return when(is_well_formed, concat_ws("-", year, month, day).try_cast("date"))


def parse_iso_date(text: Column | str) -> Column:
    """Parse a date in strict ``yyyy-mm-dd`` format."""
    return when(
        full_match(text, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"),
        as_string(text).try_cast("date"),
    )


def leading_year_text(text: Column | str) -> Column:
    """Return the first four characters if they are ASCII digits, otherwise an empty string. Nulls are preserved."""
    return regexp_extract(as_string(text), r"\A[0-9]{4}", 0)


def leading_year(text: Column | str) -> Column:
    """Extract the leading four-digit year as an int, ignoring the rest of the text."""
    return exact_year(substring(as_string(text), 1, 4))


def exact_year(text: Column | str) -> Column:
    """Parse the text as an int if it is exactly four ASCII digits, otherwise return null."""
    return when(full_match(text, "[0-9]{4}"), as_string(text).try_cast("int"))


def decade(year: Column) -> Column:
    """Round a year down to the start of its decade."""
    return year - pmod(year, lit(10))
