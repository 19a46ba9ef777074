"""Deliveries: CSV files with an id and an arrival timestamp.

They are archived as table rows, one per file. In a landing folder, each is stored in a partition directory
named ``delivery=<arrival timestamp>@<id>``, such as ``delivery=2024-01-31T09_15_00@42``.
"""

import math
import uuid
from collections.abc import Iterable
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    lit,
    pmod,
    regexp_extract,
    translate,
    when,
    xxhash64,
)

from reelmill.runtime.concurrency import use_all_cores
from reelmill.runtime.filesystem import HadoopPath

_DELIVERY_FOLDER = r"/delivery=([^/@]+)@(-?[0-9]+)/"


def unpack_deliveries(archive: DataFrame, folder: str) -> None:
    """Restore archived deliveries (``file_id``, ``received_at``, ``csv_text``) to a new landing folder."""
    num_files, num_ids = archive.agg(count("*"), count_distinct("file_id")).first()
    # Two directory levels with similar fan-out keep each listing small and allow parallel listing.
    num_shards = 1 + math.isqrt(2 * num_files)
    arrival_time = translate(col("received_at").cast("string"), " :", "T_")
    files = use_all_cores(archive).select(
        pmod(xxhash64("file_id"), lit(num_shards)).alias("shard"),
        concat_ws("@", arrival_time, "file_id").alias("delivery"),
        "csv_text",
    )
    landing = HadoopPath(archive.sparkSession, folder)
    mounted_path = landing.mounted_path()
    # Spark's writer supports any filesystem, keeps all rows with a duplicate id, and fails if the folder exists.
    if mounted_path is None or num_ids < num_files or landing.exists():
        files.write.partitionBy("shard", "delivery").text(folder)
        return
    # Write directly to mounted disks: Hadoop may fork three processes per file to set permissions, and the driver commits every file.
    landing.create_folder()
    files.withColumn("csv_text", col("csv_text").cast("binary")).foreachPartition(
        partial(_write_files, mounted_path)
    )


def _write_files(landing: str, files: Iterable[Row]) -> None:
    """Write the same output as Spark's text writer. An atomic rename to a fixed name makes task retries idempotent."""
    for shard, delivery, content in files:
        folder = Path(landing, f"shard={shard}", f"delivery={delivery}")
        folder.mkdir(parents=True, exist_ok=True)
        temp_path = folder / f".{uuid.uuid4().hex}"
        temp_path.write_bytes((content or b"") + b"\n")
        temp_path.replace(folder / "part-00000.txt")


def with_delivery_metadata(records: DataFrame) -> DataFrame:
    """Add ``file_id`` and ``received_at``, parsed from each record's ``file`` path; null for non-delivery files."""
    arrival_time = translate(regexp_extract("file", _DELIVERY_FOLDER, 1), "_", ":")
    file_id = regexp_extract("file", _DELIVERY_FOLDER, 2)
    is_delivery = col("file").contains("/delivery=")
    return records.withColumns(
        {
            "file_id": when(is_delivery, file_id.try_cast("bigint")),
            "received_at": when(is_delivery, arrival_time.try_cast("timestamp_ntz")),
        }
    )
