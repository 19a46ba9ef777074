"""Restore duplicate rows that were collapsed into one row with a count before a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

from reelmill.runtime.settings import HOT_KEY_ROWS


def replicate_rows(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a zero-based ``copy`` index. ``copies`` must be positive.

    Rows with many copies are exploded in chunks across tasks to avoid skew. ``df`` is read twice.
    """
    chunk_size = HOT_KEY_ROWS.of(df.sparkSession)
    copies = col("copies")
    start = col("copy")
    chunks = df.withColumn(
        "copy", explode(sequence(lit(0), copies - 1, lit(chunk_size)))
    )
    balanced = chunks.filter(copies <= chunk_size).union(
        chunks.filter(copies > chunk_size).repartition(*chunks.columns)
    )
    return balanced.withColumn(
        "copy", explode(sequence(start, least(start + chunk_size, copies) - 1))
    )
