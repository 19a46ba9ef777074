"""Exact deduplication for streaming DataFrames."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream: DataFrame, *key_columns: str) -> DataFrame:
    """Keep the first row that arrives for each key, no matter how late its duplicates arrive.

    ``dropDuplicates`` on a stream shuffles every row, so a heavily duplicated key would skew one
    task. Identical rows are therefore deduplicated within each Arrow batch before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            yield from table.group_by(table.column_names, use_threads=False).aggregate(
                []
            ).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(key_columns)
    )
