"""Parse the raw catalog's string columns into typed columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from reelmill.functions.dates import written_date
from reelmill.functions.text import distinct_items, extract_quantity, split_list

# Supported title types and the unit markers used in duration strings.
MOVIE = "Movie"
TV_SHOW = "TV Show"
MINUTES_UNIT = "min"
SEASONS_UNIT = "Season"


def parse_duration(titles: DataFrame) -> DataFrame:
    """Add ``duration_min`` and ``duration_season``: the first number in ``duration``, if the unit matches."""
    return titles.withColumns(
        {
            "duration_min": extract_quantity("duration", MINUTES_UNIT),
            "duration_season": extract_quantity("duration", SEASONS_UNIT),
        }
    )


def parse_date_added(titles: DataFrame, *, trim: bool = True) -> DataFrame:
    """Parse ``date_added`` as a date.

    Unparseable values become null, as do values with leading or trailing spaces if ``trim`` is false.
    """
    return titles.withColumn("date_added", written_date("date_added", trim=trim))


def split_categories(titles: DataFrame) -> DataFrame:
    """Split ``listed_in`` into an array."""
    return titles.withColumn("listed_in", split_list("listed_in"))


def clean_catalog(titles: DataFrame) -> DataFrame:
    """Parse durations, dates and categories without dropping rows or failing on malformed values."""
    return (
        titles.transform(parse_duration)
        .transform(parse_date_added)
        .transform(split_categories)
    )


def filter_types(
    titles: DataFrame, types: Sequence[str] = (MOVIE, TV_SHOW)
) -> DataFrame:
    """Keep the rows whose ``type`` is exactly one of ``types``."""
    return titles.filter(col("type").isin(*types))


def split_distinct_names(column: str) -> Column:
    """Split a delimited column such as ``cast_list`` or ``country`` into distinct, non-empty names."""
    return distinct_items(split_list(column))
