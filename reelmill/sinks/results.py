"""Output directory management for resumable batch jobs."""

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelmill.runtime.concurrency import run_concurrently
from reelmill.sinks.tables import StoredTable

log = logging.getLogger(__name__)


def read_result(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read the current snapshot of a result table written by a batch or streaming job."""
    return StoredTable(spark, f"{output_dir}/{name}").read()


class ResultFolder:
    """An output directory with one table per result, each tagged with the fingerprint of its input.

    A rerun on the same input computes only the missing results. If the input has changed, it writes
    a new version of each, and readers see the previous version until the new one is committed.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, input_fingerprint: str
    ) -> None:
        self.spark = spark
        self.output_dir = output_dir
        self.input_fingerprint = input_fingerprint

    def store(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Build and write a result unless it is up to date, then return the stored table."""
        table = StoredTable(self.spark, f"{self.output_dir}/{name}")
        if table.last_tag() == self.input_fingerprint:
            log.info("%s is up to date in %s", name, table.folder)
        else:
            table.replace(build(), self.input_fingerprint)
            log.info("Stored %s in %s", name, table.folder)
        return table.read()

    def store_all(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Run ``store`` concurrently for results that are independent of one another."""
        steps = {
            name: partial(self.store, name, build) for name, build in builders.items()
        }
        return run_concurrently(self.spark, steps)
