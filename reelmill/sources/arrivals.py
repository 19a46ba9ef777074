"""Streaming file source for directories that continuously receive new files."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

# By default, Spark silently ignores files modified more than a week before the newest file it has seen.
_MAX_FILE_AGE = "36500d"


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Create a stream reader that reads each file once, however late it arrives, in bounded micro-batches."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )
