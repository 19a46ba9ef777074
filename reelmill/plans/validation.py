"""Validation rules that determine whether an incoming CSV record is loaded or quarantined.

Each ``validate_*`` function adds a ``reason`` column containing the first rule the record fails,
or null if the record is valid.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from reelmill.functions.text import full_match
from reelmill.plans.genres import parse_genres

WRONG_FIELD_COUNT = "wrong_field_count"
MISSING_ID = "missing_id"
BAD_ID = "bad_id"
BAD_GENRES = "bad_genres"


def validate_titles(records_df: DataFrame) -> DataFrame:
    """Flag titles with the wrong field count or a null id. Other invalid values are handled during cleaning."""
    is_malformed = col("malformed_record").isNotNull()
    reason = when(is_malformed, WRONG_FIELD_COUNT).when(
        col("show_id").isNull(), MISSING_ID
    )
    return records_df.withColumn("reason", reason)


def validate_movies(records_df: DataFrame) -> DataFrame:
    """Validate the field count, id (1 to 18 digits) and genres (null or parseable), and add ``genres_parsed``."""
    reason = (
        when(col("malformed_record").isNotNull(), WRONG_FIELD_COUNT)
        .when(col("id").isNull() | ~full_match("id", "[0-9]{1,18}"), BAD_ID)
        .when(col("genres").isNotNull() & col("genres_parsed").isNull(), BAD_GENRES)
    )
    return parse_genres(records_df).withColumn("reason", reason)


def get_valid_records(validated_df: DataFrame) -> DataFrame:
    """Return the records that passed validation."""
    return validated_df.filter(col("reason").isNull())


def get_rejected_records(validated_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the records to quarantine, with their source file, rejection reason and any parsed fields."""
    rejected_df = validated_df.filter(col("reason").isNotNull())
    return rejected_df.select("file_id", "file", "reason", *columns, "malformed_record")
