"""Catalog change data capture (CDC). The latest change per title wins, regardless of arrival order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, struct

from reelmill.operators.ranking import first_per_group

# Changes to one title are ordered by these columns.
VERSION_COLUMNS = ("changed_at", "change_id")


def is_delete() -> Column:
    """Return whether a change deletes its title. A null ``removed`` flag is treated as false."""
    return col("removed").eqNullSafe(True)


def get_effective_changes(changes: DataFrame, applied: DataFrame) -> DataFrame:
    """Return each title's latest change in a batch, unless ``applied`` has the same or a newer version.

    ``applied`` has one row per title, which is included in the output as the ``replaced`` struct.
    Changes with a null ``show_id`` are dropped.
    """
    valid_changes = changes.filter(col("show_id").isNotNull())
    latest_changes = first_per_group(
        valid_changes, ["show_id"], [desc(name) for name in VERSION_COLUMNS]
    )
    current_state = applied.select(
        "show_id", struct(*applied.columns).alias("replaced")
    )
    is_newer = struct(*VERSION_COLUMNS) > struct(
        *[f"replaced.{name}" for name in VERSION_COLUMNS]
    )
    return latest_changes.join(current_state, "show_id", "left").filter(
        col("replaced").isNull() | is_newer
    )
