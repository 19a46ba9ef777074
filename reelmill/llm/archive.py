"""A content-addressed store for WARC records that preserves every record byte for byte."""

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    isnull,
    lit,
    raise_error,
    sha2,
    struct,
    when,
)

from reelmill.llm.warc import (
    payload_matches_digest,
    header_field,
    list_warc_files,
    parse_warc_files,
)
from reelmill.operators.joins import lookup_join, shuffle_join, tiled_join
from reelmill.runtime.filesystem import HadoopPath
from reelmill.runtime.scratch import Checkpoint

_SCHEMAS = {
    "headers": "file string, offset long, header binary, address string, damage string",
    "payloads": "address string, payload binary",
}


@dataclass(frozen=True)
class Archive:
    """A deduplicated WARC archive, stored as two Parquet tables in ``folder``.

    ``payloads`` stores each distinct payload once, keyed by its SHA-256 in ``address``. ``headers`` stores the exact
    header bytes of every record, the address of its payload, and its source ``file`` and ``offset``.
    Each ingest adds a batch directory to both tables, which is hidden from readers until it is committed.
    """

    spark: SparkSession
    folder: str

    def ingest(self, warc_folder: str) -> None:
        """Ingest WARC files that are not yet in the archive, storing only new payloads.

        Files are identified by path. Headers are committed last, so an interrupted ingest is
        safe to retry. Only one ingest may run at a time.

        Addresses are computed from the payload bytes, never taken from a header. Deduplication uses the headers
        to choose which copy to keep, so a heavily duplicated payload is never shuffled to a single task.
        """
        batch_id = uuid.uuid4().hex
        files = list_warc_files(self.spark, warc_folder)
        records = parse_warc_files(self._new_to("headers", files, files.select("file")))
        records = records.withColumn("address", _payload_hash())
        headers = self._stage(
            "headers",
            batch_id,
            records.select("file", "offset", "header", "address", "damage"),
        )
        headers = headers.filter(isnull("damage"))

        location = struct("file", "offset")
        duplicates = Checkpoint(
            headers.groupBy("address")
            .agg(F.min(location).alias("first"), count("*").alias("nb_records"))
            .filter(col("nb_records") > 1)
        )
        joined = lookup_join(
            records.filter(isnull("damage")), duplicates, ["address"], "left"
        )
        payloads = joined.filter(coalesce("first", location) == location).select(
            "address", "payload"
        )
        self._stage(
            "payloads",
            batch_id,
            self._new_to("payloads", payloads, headers.select("address")),
        )
        for table_name in ("payloads", "headers"):
            self._path(f"{table_name}/_{batch_id}").move_to(
                self._path(f"{table_name}/{batch_id}")
            )

    def headers(self) -> DataFrame:
        """Return the ``file``, ``offset``, ``header`` and ``address`` of every record."""
        return self._table("headers").filter(isnull("damage")).drop("damage")

    def payloads(self) -> DataFrame:
        return self._table("payloads")

    def damaged_files(self) -> DataFrame:
        """Return each corrupt ``file``, the ``offset`` where parsing stopped, and the error in ``damage``."""
        return (
            self._table("headers")
            .filter(isnotnull("damage"))
            .select("file", "offset", "damage")
        )

    def false_digests(self) -> DataFrame:
        """Return ``file``, ``offset`` and ``header`` for records whose payload does not match the declared digest."""
        return self.records().filter(~payload_matches_digest()).drop("payload")

    def records(self) -> DataFrame:
        """Return the original records: ``file``, ``offset``, ``header`` and ``payload``.

        The job fails if a payload is missing or its hash no longer matches its address.
        """
        return self._with_payloads(self.headers())

    def captures(self) -> DataFrame:
        """Like ``records``, but resolve each revisit to the referenced record's payload and ``original_header``.

        A revisit of a record outside this archive keeps its own empty payload.
        """
        refers_to = when(
            header_field("WARC-Type") == "revisit", header_field("WARC-Refers-To")
        )
        headers = self.headers().withColumn("refers_to", refers_to)
        revisits = headers.filter(isnotnull("refers_to"))
        targets = headers.withColumn("refers_to", header_field("WARC-Record-ID"))
        originals = Checkpoint(
            lookup_join(
                targets,
                Checkpoint(revisits.select("refers_to").distinct()),
                ["refers_to"],
                "semi",
            )
            .groupBy("refers_to")
            .agg(F.min(struct("address", "header")).alias("original"))
        )
        resolved = lookup_join(revisits, originals, ["refers_to"], "left").unionByName(
            headers.filter(isnull("refers_to")), allowMissingColumns=True
        )
        address = coalesce("original.address", "address").alias("address")
        return self._with_payloads(
            resolved.select(
                "file",
                "offset",
                "header",
                col("original.header").alias("original_header"),
                address,
            )
        )

    def _with_payloads(self, headers: DataFrame) -> DataFrame:
        addresses = self.headers().select("address").distinct()
        if missing := shuffle_join(
            addresses, self.payloads().select("address"), ["address"], "anti"
        ).first():
            raise LookupError(f"The archive has lost the payload {missing.address}.")
        checksum_error = raise_error(
            concat(lit("The archive holds other bytes under "), "address")
        )
        verified = when(_payload_hash() == col("address"), col("payload")).otherwise(
            checksum_error
        )
        return (
            tiled_join(headers, self.payloads(), "address")
            .withColumn("payload", verified)
            .drop("address")
        )

    def _new_to(self, table_name: str, df: DataFrame, keys: DataFrame) -> DataFrame:
        """Return rows of ``df`` whose key is not in the table. ``keys`` has the same keys but is cheaper to read."""
        if not self._path(table_name).exists():
            return df
        stored_keys = self._table(table_name).select(keys.columns).distinct()
        matched_keys = Checkpoint(
            shuffle_join(keys.distinct(), stored_keys, keys.columns, "semi")
        )
        return lookup_join(df, matched_keys, keys.columns, "anti")

    def _stage(self, table_name: str, batch_id: str, df: DataFrame) -> DataFrame:
        """Write ``df`` to a staging directory hidden from the table's readers, and read it back."""
        staging_path = f"{self.folder}/{table_name}/_{batch_id}/rows"
        df.write.parquet(staging_path, compression="zstd")
        return self.spark.read.schema(_SCHEMAS[table_name]).parquet(staging_path)

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.schema(_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}", recursiveFileLookup=True
        )

    def _path(self, relative_path: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.folder}/{relative_path}")


def _payload_hash() -> Column:
    return sha2("payload", 256)
