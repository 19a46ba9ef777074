"""Versioned tables in which each write creates a new, numbered Parquet subdirectory.

A write is committed once Spark creates its ``_SUCCESS`` marker, so readers never see incomplete writes
and an interrupted job needs no recovery. Each table supports only one writer at a time.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from reelmill.operators.joins import lookup_join
from reelmill.operators.ranking import first_per_group
from reelmill.runtime.filesystem import HadoopPath
from reelmill.runtime.scratch import Measured, measure

_WRITE_FOLDER = re.compile(
    r"(?P<number>[0-9]{9})-(?P<kind>full|append|upsert_(?P<key>\w+))-(?P<tag>\w+)-[0-9a-f]{8}"
)

# Compaction is due after this many incremental writes, which limits the number of directories a read opens.
_MAX_PARTIAL_WRITES = 32


@dataclass(frozen=True)
class _Write:
    folder: str
    number: int
    kind: str
    key: str | None
    tag: str


class StoredTable:
    """A table made up of its latest full write plus either the appends or the upserts that follow it.

    A write may include an idempotency ``tag``, such as a micro-batch id. If it matches the previous
    write's tag, the write is treated as a retry and stores nothing. ``key`` is only required to write upserts.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str | None = None,
        key: str | None = None,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.key = key

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot. Before the first write it is empty, provided a schema is declared.

        If ``keys`` is given, return only the rows that match one of its distinct rows. A small set of keys
        is broadcast, so the lookup avoids shuffling a large table.
        """
        writes = list(self._current_writes())
        if not writes:
            if self.schema is None:
                raise FileNotFoundError(f"Nothing has been stored in {self.folder}")
            return self.spark.createDataFrame([], self.schema).limit(0)
        measured_keys = None if keys is None else measure(keys)
        if writes[0].key and len(writes) > 1:
            return _merge_latest_by_key(
                [self._load([write], measured_keys) for write in writes], writes[0].key
            )
        return self._load(writes, measured_keys)

    def read_last_write(self) -> DataFrame:
        """Read only the rows of the latest committed write."""
        return self._load([next(self._current_writes())], None)

    def last_tag(self) -> str | None:
        """Return the tag of the latest committed write, or None if nothing has been committed."""
        return next((write.tag for write in self._current_writes()), None)

    def replace(self, df: DataFrame, tag: str | None = None) -> None:
        """Replace the table's contents with ``df``. Earlier writes stay on disk but are no longer read."""
        self._write(df, "full", tag)

    def append(self, df: DataFrame, tag: str | None = None) -> None:
        """Append rows to the table."""
        self._write(df, "append", tag)

    def upsert(self, df: DataFrame, tag: str | None = None) -> None:
        """Upsert rows, replacing all existing rows with the same key. Keys must be unique and non-null."""
        if self.key is None:
            raise ValueError(f"The table in {self.folder} was opened without a key")
        if self.is_fragmented():
            self.compact()
        self._write(df, f"upsert_{self.key}", tag)

    def is_fragmented(self) -> bool:
        """Return whether the number of writes since the last full write has reached the compaction threshold."""
        return (
            sum(write.kind != "full" for write in self._current_writes())
            >= _MAX_PARTIAL_WRITES
        )

    def compact(self, *sort_by: str) -> None:
        """Compact the table into one full write. Pass ``sort_by`` columns to enable data skipping in range scans."""
        last = next(self._current_writes(), None)
        if last and last.kind != "full":
            self._save(
                self.read().orderBy(*sort_by) if sort_by else self.read(),
                last.number + 1,
                "full",
                last.tag,
            )

    def _write(self, df: DataFrame, kind: str, tag: str | None) -> None:
        last = next(self._current_writes(), None)
        if last and last.tag == tag:
            # A retried micro-batch must still be evaluated, or the streaming state is not committed.
            df.write.format("noop").mode("append").save()
        else:
            self._save(
                df, last.number + 1 if last else 0, kind, tag or uuid.uuid4().hex
            )

    def _save(self, df: DataFrame, version: int, kind: str, tag: str) -> None:
        name = f"{version:09d}-{kind}-{tag}-{uuid.uuid4().hex[:8]}"
        if not _WRITE_FOLDER.fullmatch(name):
            raise ValueError(
                f"Tags and keys may hold only letters, digits and underscores: {name}"
            )
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(f"{self.folder}/{name}")

    def _current_writes(self) -> Iterator[_Write]:
        """Yield committed writes, newest first, up to and including the latest full write."""
        for name in sorted(
            HadoopPath(self.spark, self.folder).child_names(), reverse=True
        ):
            match = _WRITE_FOLDER.fullmatch(name)
            folder = f"{self.folder}/{name}"
            if match and HadoopPath(self.spark, f"{folder}/_SUCCESS").exists():
                yield _Write(
                    folder,
                    int(match["number"]),
                    match["kind"],
                    match["key"],
                    match["tag"],
                )
                if match["kind"] == "full":
                    return

    def _load(self, writes: Sequence[_Write], keys: Measured | None) -> DataFrame:
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        df = reader.parquet(*[write.folder for write in writes])
        return (
            df
            if keys is None
            else lookup_join(df, keys, keys.frame.columns, "semi").select(df.columns)
        )


def _merge_latest_by_key(dfs_newest_first: Sequence[DataFrame], key: str) -> DataFrame:
    """Return each key's rows from the newest DataFrame containing it. Only the oldest may have duplicate keys."""
    *upsert_dfs, base_df = dfs_newest_first
    changes_df = reduce(
        DataFrame.union,
        (df.withColumn("_age", lit(age)) for age, df in enumerate(upsert_dfs)),
    )
    latest_df = first_per_group(changes_df, [key], ["_age"]).drop("_age")
    return latest_df.unionByName(
        lookup_join(base_df, measure(changes_df.select(key).distinct()), [key], "anti")
    )
