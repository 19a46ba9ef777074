"""Intermediate tables in the cluster's shared checkpoint directory.

Writing a table truncates its lineage in a way that survives executor loss, and provides its
actual size before any decision to broadcast it.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, octet_length
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from reelmill.runtime.filesystem import HadoopPath
from reelmill.runtime.settings import BROADCAST_BYTES, is_single_machine

_WORD_BYTES = 8

# Keeps the scratch directory unique to this process when the checkpoint directory is shared.
_RUN_ID = uuid.uuid4().hex[:12]

# Paths of the tables written so far within the innermost ``checkpoint_and_clean_up`` call.
_intermediate_folders: ContextVar[list[str]] = ContextVar("interim_folders")

_write_options: ContextVar[dict[str, str]] = ContextVar("write_options")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """An unused path under ``spark.checkpoint.dir``."""
    return f"{_run_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def clear_scratch(spark: SparkSession) -> None:
    """Delete this run's scratch directory. DataFrames that still read from it become unusable."""
    HadoopPath(spark, _run_folder(spark)).delete()


def _run_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_single_machine(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelmill-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/reelmill-{sc.applicationId}-{_RUN_ID}"


@dataclass
class Measured:
    """A DataFrame with its row count and uncompressed size, computed from the data rather than planner estimates."""

    frame: DataFrame
    rows: int
    size_bytes: int

    def fits_broadcast(self) -> bool:
        return self.size_bytes <= BROADCAST_BYTES.of(self.frame.sparkSession)

    def renamed(self, *columns: str) -> "Measured":
        """Return the same table with renamed columns, for reuse in another lookup join."""
        return Measured(self.frame.toDF(*columns), self.rows, self.size_bytes)


def measure(frame: DataFrame) -> Measured:
    """Compute a DataFrame's row count and size. Use a ``Checkpoint`` instead if it is expensive to recompute."""
    return Measured(frame, *frame.agg(*_size_metrics(frame)).first())


class Checkpoint(Measured):
    """Writes ``frame`` to the scratch directory, collecting its row count and size during the write.

    Keyword arguments are additional aggregates over the rows. They are computed in the same pass,
    and their values are stored in ``metrics``.
    """

    def __init__(self, frame: DataFrame, **aggregates: Column) -> None:
        self._folder = scratch_folder(frame.sparkSession, "table")
        observation = Observation()
        agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
        checkpoint_df = _write(
            frame.observe(observation, *_size_metrics(frame), *agg_exprs), self._folder
        )
        self.metrics: dict[str, Any] = observation.get
        super().__init__(
            checkpoint_df, self.metrics.pop("rows"), self.metrics.pop("size_bytes")
        )

    def succeed(self, frame: DataFrame, **aggregates: Column) -> "Checkpoint":
        """Checkpoint the next iteration's state, which may depend on this checkpoint, then discard this one."""
        next_checkpoint = Checkpoint(frame, **aggregates)
        self.discard()
        return next_checkpoint

    def discard(self) -> None:
        """Delete this checkpoint's directory. ``frame`` is unreadable afterwards."""
        HadoopPath(self.frame.sparkSession, self._folder).delete()


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to the scratch directory and read it back, so that it is computed only once."""
    return _write(frame, scratch_folder(frame.sparkSession, "table"))


def checkpoint_and_clean_up(
    build: Callable[[], DataFrame], **aggregates: Column
) -> Checkpoint:
    """Checkpoint the DataFrame returned by ``build``, then delete the intermediate tables that ``build`` wrote."""
    folders: list[str] = []
    token = _intermediate_folders.set(folders)
    try:
        frame = build()
    finally:
        _intermediate_folders.reset(token)
    checkpoint = Checkpoint(frame, **aggregates)
    for folder in folders:
        HadoopPath(frame.sparkSession, folder).delete()
    return checkpoint


@contextmanager
def compact_tables() -> Iterator[None]:
    """Use zstd for scratch tables written in this context. Its higher compression ratio suits tables of names."""
    token = _write_options.set({"compression": "zstd"})
    try:
        yield
    finally:
        _write_options.reset(token)


def _write(frame: DataFrame, folder: str) -> DataFrame:
    _intermediate_folders.get([]).append(folder)
    frame.write.options(**_write_options.get({})).parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def _size_metrics(frame: DataFrame) -> list[Column]:
    field_sizes = (
        _estimate_value_bytes(frame[field.name], field.dataType)
        for field in frame.schema
    )
    row_bytes = sum(field_sizes, lit(_WORD_BYTES))
    return [
        count("*").alias("rows"),
        coalesce(F.sum(row_bytes), lit(0)).alias("size_bytes"),
    ]


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    """Estimate a value's size in a row: one word plus any variable-length data."""
    word_bytes = lit(_WORD_BYTES).cast("long")
    if isinstance(kind, StringType | BinaryType):
        return word_bytes + coalesce(octet_length(value), lit(0))
    if isinstance(kind, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            word_bytes,
        )
    if isinstance(kind, ArrayType):
        array_bytes = F.aggregate(
            value,
            word_bytes,
            lambda acc, x: acc + _estimate_value_bytes(x, kind.elementType),
        )
        return coalesce(array_bytes, word_bytes)
    return word_bytes
