"""Run checkpointed, resumable streaming queries that write to stored tables."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelmill.runtime.filesystem import HadoopPath
from reelmill.runtime.settings import is_single_machine

# Exact results require unbounded state, so it is stored off-heap in RocksDB.
# Values already set on the session take precedence.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_STATE_PARTITIONS = "spark.sql.shuffle.partitions"
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# The first micro-batch runs immediately; this trigger interval is long enough that a second never does.
_ONLY_ONCE = "36500 days"


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with callbacks to write each micro-batch and to read the result.

    ``store`` receives a batch and a tag that stays the same if the batch is retried after a restart. The
    checkpoint is stored in ``output_dir``, so progress and results stay in sync.
    """

    stream: DataFrame
    output_mode: str
    output_dir: str
    store: Callable[[DataFrame, str], None]
    read: Callable[[], DataFrame]

    def start(self, **trigger: Any) -> StreamingQuery:
        """Start the query with the given trigger, such as ``processingTime="1 minute"``."""
        writer = (
            self.stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.output_dir}/checkpoint")
            .foreachBatch(lambda batch, batch_id: self.store(batch, f"batch{batch_id}"))
        )
        with _stream_settings(self.stream.sparkSession):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the current result."""
        with _stream_settings(self.stream.sparkSession):
            self.start(availableNow=True).awaitTermination()
        return self.read()


def has_started(spark: SparkSession, output_dir: str) -> bool:
    """Return whether ``output_dir`` already contains a streaming checkpoint."""
    return HadoopPath(spark, f"{output_dir}/checkpoint").exists()


def preview_first_batch(
    stream: DataFrame, callback: Callable[[DataFrame], None]
) -> None:
    """Call ``callback`` on the first micro-batch of ``stream``, if one is available.

    Spark commits a batch to its source only when the next one starts, so a later job still receives this one.
    """
    writer = stream.writeStream.foreachBatch(lambda batch, _batch_id: callback(batch))
    with _stream_settings(stream.sparkSession):
        query = writer.trigger(processingTime=_ONLY_ONCE).start()
        try:
            while query.lastProgress is None:
                if query.awaitTermination(0.1):
                    raise RuntimeError(
                        "The stream was stopped before its first batch had been read."
                    )
        finally:
            query.stop()


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a batch for reuse across several writes, and unpersist it on exit."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


@contextmanager
def _stream_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the streaming defaults. A query copies the session config when it starts."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    # Spark's default of one listing task per file overloads any cluster, and 200 state partitions overload a single machine.
    settings = _STATE_SETTINGS | {_LISTING_TASKS: parallelism}
    if is_single_machine(spark):
        settings[_STATE_PARTITIONS] = parallelism
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
