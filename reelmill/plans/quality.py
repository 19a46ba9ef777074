"""Data quality checks on the raw tables, to catch issues that cleaning would mask."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    col,
    count_if,
    lit,
    zeroifnull,
)

from reelmill.functions.dates import written_date
from reelmill.functions.text import list_size, full_match, split_list
from reelmill.operators.duplicates import find_duplicate_keys
from reelmill.plans.cleaning import MINUTES_UNIT, MOVIE, SEASONS_UNIT, TV_SHOW


def quality_report(titles: DataFrame) -> DataFrame:
    """Count the rows failing each check, which a cleaning rule would drop, set to null or miscount."""
    failure_counts = {
        name: count_if(condition) for name, condition in _row_checks().items()
    }
    id_counts = titles.filter(col("show_id").isNotNull()).groupBy("show_id").count()
    nb_duplicate_id_rows = (
        id_counts.filter(col("count") > 1).agg(zeroifnull(F.sum("count"))).scalar()
    )
    return (
        titles.agg(
            F.count("*").alias("nb_rows"),
            *[count.alias(name) for name, count in failure_counts.items()]
        )
        .withColumn("repeated_id", nb_duplicate_id_rows)
        .unpivot("nb_rows", [*failure_counts, "repeated_id"], "check_name", "nb_failed")
        .select("check_name", "nb_failed", "nb_rows")
    )


def key_conflicts(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Report unique key violations. ``tables`` maps each source name to its DataFrame and key column.

    ``nb_variants`` is 1 for exact duplicates and greater than 1 for conflicting rows.
    """
    reports = (
        find_duplicate_keys(table, key).select(
            lit(source).alias("source"),
            col(key).cast("string").alias("key_value"),
            "nb_rows",
            "nb_variants",
        )
        for source, (table, key) in tables.items()
    )
    return reduce(DataFrame.union, reports)


def _row_checks() -> dict[str, Column]:
    """Return the failure condition for each row-level check, keyed by check name."""
    duration = col("duration")
    has_unit = duration.contains(MINUTES_UNIT) | duration.contains(SEASONS_UNIT)
    return {
        "missing_id": col("show_id").isNull(),
        "unknown_type": _not_true(col("type").isin(MOVIE, TV_SHOW)),
        "bad_date": written_date("date_added").isNull(),
        "bad_duration": _not_true(has_unit & duration.rlike("[0-9]")),
        "bad_release_year": _not_true(full_match("release_year", "[0-9]+")),
        "missing_cast": _not_true(col("cast_list") != ""),
        "repeated_actor": array_size(array_distinct(split_list("cast_list")))
        < list_size("cast_list"),
    }


def _not_true(condition: Column) -> Column:
    return ~condition.eqNullSafe(True)
