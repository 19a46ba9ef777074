"""Type inference for string columns: choose the narrowest type that fits all values, or fall back to ``string``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bool_or,
    coalesce,
    col,
    floor,
    lit,
    octet_length,
    posexplode,
    when,
)

from reelmill.functions.csv import field_value, split_raw_fields, split_records
from reelmill.functions.dates import parse_iso_date
from reelmill.functions.text import quoted_col, full_match

# Candidate types, narrowest first. Each has one bit in the bitmask of compatible types.
_TYPES = ("int", "bigint", "double", "date")

# Files above this size are repartitioned across tasks in chunks of consecutive records.
_LARGE_FILE_BYTES = 8 * 1024 * 1024
_RECORDS_PER_CHUNK = 1000


def infer_types(df: DataFrame) -> list[str]:
    """Infer the type of each column of an all-string DataFrame in a single pass."""
    masks = [bit_and(_compatible_type_mask(quoted_col(name))) for name in df.columns]
    return list(df.agg(*map(_narrowest_type, masks)).first())


def infer_column_types(files: DataFrame, text_col: str) -> DataFrame:
    """Return ``column_no``, ``column_name``, ``inferred_type`` and ``nb_values`` per file and header field.

    ``text_col`` holds a whole CSV file, and the other columns identify it. Types are inferred per file.
    """
    file_keys = [name for name in files.columns if name != text_col]
    is_large = octet_length(text_col) > _LARGE_FILE_BYTES
    record_cols = [
        *file_keys,
        posexplode(split_records(col(text_col))).alias("record_no", "record"),
    ]
    repartitioned = (
        files.filter(is_large)
        .select(record_cols)
        .repartition(*file_keys, floor(col("record_no") / _RECORDS_PER_CHUNK))
    )
    records = files.filter(~is_large).select(record_cols).union(repartitioned)

    cells = records.select(
        *file_keys,
        (col("record_no") == 0).alias("in_header"),
        posexplode(split_raw_fields(col("record"))).alias("at", "field"),
    ).withColumn("cell", field_value(col("field")))
    in_header = col("in_header")
    cell = col("cell")
    mask_counts = cells.groupBy(
        *file_keys,
        (col("at") + 1).alias("column_no"),
        in_header,
        when(in_header, cell).alias("name"),
        when(~in_header, _compatible_type_mask(cell)).alias("fits"),
    ).count()
    return (
        mask_counts.groupBy(*file_keys, "column_no")
        .agg(
            bool_or(in_header).alias("in_header"),
            F.max("name").alias("column_name"),
            _narrowest_type(bit_and("fits")).alias("inferred_type"),
            F.sum(when(col("fits").isNotNull(), col("count")).otherwise(0)).alias(
                "nb_values"
            ),
        )
        .filter(in_header)
        .drop("in_header")
    )


def _type_mask(*types: str) -> int:
    return sum(1 << _TYPES.index(name) for name in types)


def _compatible_type_mask(cell: Column) -> Column:
    integer_mask = (
        when(cell.try_cast("int").isNotNull(), _type_mask("int", "bigint", "double"))
        .when(cell.try_cast("bigint").isNotNull(), _type_mask("bigint", "double"))
        .otherwise(_type_mask("double"))
    )
    return (
        when(full_match(cell, "-?[0-9]+"), integer_mask)
        .when(full_match(cell, r"-?[0-9]+\.[0-9]+"), _type_mask("double"))
        .when(parse_iso_date(cell).isNotNull(), _type_mask("date"))
        .when(cell.isNotNull(), 0)
    )


def _narrowest_type(mask: Column) -> Column:
    return coalesce(
        *[when(mask.bitwiseAND(_type_mask(name)) > 0, name) for name in _TYPES],
        lit("string"),
    )
