"""Read and write WARC 1.1 records and files (ISO 28500).

A *records* table has two binary columns. ``header`` contains all bytes before the payload: the WARC fields
and, for HTTP captures, the HTTP headers. ``payload`` is the rest of the content block. A serialised record
is the concatenation of the two, followed by two CRLFs.
"""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    btrim,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    exists,
    isnull,
    left,
    length,
    lit,
    lower,
    lpad,
    md5,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rpad,
    sha1,
    sha2,
    struct,
    substring_index,
    transform,
    translate,
    trim,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from reelmill.llm.columns import as_column
from reelmill.operators.joins import lookup_join
from reelmill.runtime.filesystem import HadoopPath
from reelmill.runtime.scratch import Checkpoint

PAGE_ID_FIELD = "Page-ID"

# The standard WARC-Profile URI for a revisit record whose payload is already stored.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d{1,10})[ \t]*\r?$", re.IGNORECASE | re.MULTILINE
)
_HTTP_CONTENT_TYPE = re.compile(
    rb"^content-type:[ \t]*application/http", re.IGNORECASE | re.MULTILINE
)
_END_OF_HTTP_HEAD = re.compile(rb"\r?\n\r?\n|\Z")

# The radix-32 alphabet of Spark's conv(), and the RFC 4648 Base32 alphabet that crawlers use.
_RADIX_32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "abcdefghijklmnopqrstuvwxyz234567"

_BATCH_BYTES = 8 << 20
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "header": pa.binary(),
        "payload": pa.binary(),
        "damage": pa.string(),
    }
)


def pages_to_warc_records(
    pages: DataFrame,
    page_id: Column | str = "page_id",
    url: Column | str = "url",
    html: Column | str = "html",
    *,
    date: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 1000,
) -> DataFrame:
    """Convert each row to a WARC record captured at ``date``, with the UTF-8 HTML as its payload.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the rows with the largest id become ``response``
    records, and the others become ``revisit`` records, which reference one of them and have no payload.

    Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and line breaks in URLs are
    percent-encoded. Null ids sort first. Duplicate rows produce identical records. Other columns are not read.
    """
    target_uri = replace(
        replace(as_column(url), lit("\r"), lit("%0D")), lit("\n"), lit("%0A")
    )
    captures = (
        pages.select(
            as_column(page_id).alias("page_id"),
            coalesce(target_uri, lit("about:blank")).alias("url"),
            coalesce(as_column(html), lit("")).cast("binary").alias("payload"),
        )
        .withColumn("digest", sha2("payload", 256))
        .withColumn("record_id", _record_id(concat_ws(" ", "digest", "page_id", "url")))
    )
    originals = Checkpoint(
        captures.where(octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(struct("page_id", "record_id", "url")).alias("original"),
            count("*").alias("nb_pages"),
        )
        .where(col("nb_pages") > 1)
    )

    is_revisit = col("original").isNotNull() & ~col("page_id").eqNullSafe(
        col("original.page_id")
    )
    payload = when(is_revisit, lit(b"")).otherwise(col("payload"))
    http_fields = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": octet_length("payload"),
    }
    http_header = _format_header("HTTP/1.1 200 OK", http_fields)
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": lit(date),
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": when(is_revisit, col("original.record_id")),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("original.url")),
        "WARC-Refers-To-Date": when(is_revisit, date),
        PAGE_ID_FIELD: col("page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header) + octet_length(payload),
    }
    header = concat(_format_header("WARC/1.1", warc_fields), http_header).cast("binary")
    return lookup_join(captures, originals, ["digest"], "left").select(
        header.alias("header"), payload.alias("payload")
    )


def header_field(name: str, header: Column | str = "header") -> Column:
    """Extract a WARC field's value from ``header``, or null if it is missing. HTTP headers are not searched."""
    fields = substring_index(as_column(header).cast("string"), _BLANK_LINE.decode(), 1)
    return nullif(
        trim(regexp_extract(fields, rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1)),
        lit(""),
    )


def payload_matches_digest() -> Column:
    """Check ``payload`` against the MD5, SHA-1 or SHA-256 digest (hex or Base32) declared in ``header``.

    Returns null if no supported digest is declared, and for revisit or segmented records, whose digest
    covers bytes stored elsewhere.
    """
    declared_digest = lower(header_field("WARC-Payload-Digest"))
    algorithm = replace(substring_index(declared_digest, ":", 1), lit("-"))
    expected = btrim(substring_index(declared_digest, ":", -1), lit("= "))
    digests = {
        "md5": md5("payload"),
        "sha1": sha1("payload"),
        "sha256": sha2("payload", 256),
    }
    actual = coalesce(
        *[when(algorithm == name, digest) for name, digest in digests.items()]
    )
    has_full_payload = ~header_field("WARC-Type").eqNullSafe("revisit") & isnull(
        header_field("WARC-Segment-Number")
    )
    return when(
        has_full_payload,
        exists(array(actual), lambda digest: expected.isin(digest, _base32(digest))),
    )


def record_bytes() -> Column:
    """Serialise the full record as it appears in an uncompressed file."""
    return concat("header", "payload", lit(_BLANK_LINE))


def write_warc_files(
    records: DataFrame, output_dir: str, *, records_per_file: int = 2000, level: int = 3
) -> None:
    """Write ``.warc.gz`` files to a new directory, with one gzip member per record.

    Uses Spark's text writer, so any file system is supported and failed tasks leave no partial files.
    The writer appends a separator to each row, which here supplies the member's trailing zero byte.
    """

    def compress(raw_records: pa.Array) -> pa.Array:
        return pa.array(
            [
                _zero_terminated_gzip_member(record.as_py(), level)[:-1]
                for record in raw_records
            ],
            pa.binary(),
        )

    members = records.select(
        arrow_udf(compress, "binary")(record_bytes()).cast("string")
    )
    members.write.option("maxRecordsPerFile", records_per_file).text(
        output_dir, compression="none", lineSep="\0"
    )
    spark = records.sparkSession
    for name in HadoopPath(spark, output_dir).child_names():
        if name.endswith(".txt"):
            target = HadoopPath(
                spark, f"{output_dir}/{name.removesuffix('.txt')}.warc.gz"
            )
            HadoopPath(spark, f"{output_dir}/{name}").move_to(target)


def read_warc_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the records of all WARC files in a directory. See ``parse_warc_files`` for the output format."""
    return parse_warc_files(list_warc_files(spark, input_dir))


def list_warc_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively list ``.warc`` and ``.warc.gz`` files as ``file`` and ``content``. Content is read only if used."""
    files = spark.read.load(
        input_dir,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    return files.select(col("path").alias("file"), "content")


def parse_warc_files(files: DataFrame) -> DataFrame:
    """Parse the listed files into records, each with its ``file`` and uncompressed ``offset``.

    A task holds one file of up to 2 GB in memory and decompresses it record by record. For a truncated or
    corrupt file, the last row has a null header and an error message in ``damage``, which is otherwise null.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for path, content in zip(batch["file"], batch["content"], strict=True):
                for row in _iter_file_records(path.as_py(), content.as_py()):
                    rows.append(row)
                    buffered_bytes += len(row.get("header", b"")) + len(
                        row.get("payload", b"")
                    )
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    return files.mapInArrow(parse, from_arrow_schema(_RECORD_SCHEMA))


def _base32(hex_digits: Column) -> Column:
    """Convert hex to lowercase, unpadded Base32. Every ten hex digits map to eight Base32 digits."""
    groups = regexp_extract_all(hex_digits, lit(".{1,10}"), 0)
    digits = array_join(
        transform(
            groups, lambda group: lpad(conv(rpad(group, 10, "0"), 16, 32), 8, "0")
        ),
        "",
    )
    num_digits = ceil(length(hex_digits) * 4 / 5).cast("int")
    return translate(left(digits, num_digits), _RADIX_32_DIGITS, _BASE32_DIGITS)


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Format ``first_line`` and the non-null fields as a header terminated by a blank line."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat(concat_ws("\r\n", lit(first_line), *lines), lit(_BLANK_LINE.decode()))


def _record_id(key: Column) -> Column:
    """Build a deterministic version 8 UUID from a hash, so record ids are stable across task retries."""
    return regexp_replace(
        sha2(key, 256),
        "^(.{8})(.{4})(.{3})(.{3})(.{12}).*",
        "<urn:uuid:$1-$2-8$3-8$4-$5>",
    )


def _zero_terminated_gzip_member(record: bytes, level: int) -> bytes:
    """Gzip a record so that the output ends in a zero byte.

    A gzip member ends with the most significant byte of its uncompressed size. That byte is nonzero
    for records of 16 MiB or more, so an empty member is appended to supply the zero.
    """
    member = gzip.compress(record, level, mtime=0)
    return member + gzip.compress(b"", mtime=0) if member[-1] else member


def _iter_file_records(path: str, content: bytes) -> Iterator[dict]:
    stream = io.BytesIO(content)
    if content.startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    offset = 0
    try:
        while version_line := stream.readline():
            header, payload = _read_record(stream, version_line)
            yield {"file": path, "offset": offset, "header": header, "payload": payload}
            offset += len(header) + len(payload) + len(_BLANK_LINE)
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        yield {"file": path, "offset": offset, "damage": str(error)}


def _read_record(stream: BinaryIO, version_line: bytes) -> tuple[bytes, bytes]:
    if not version_line.startswith(b"WARC/"):
        raise ValueError("No record starts here.")
    lines = [version_line]
    while lines[-1] not in (b"\r\n", b""):
        lines.append(stream.readline())
    fields = b"".join(lines)
    length_match = _CONTENT_LENGTH.search(fields)
    if not length_match:
        raise ValueError("The record states no length.")
    block = stream.read(int(length_match[1]))
    if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise ValueError("The record does not end where it says.")
    payload_start = (
        _END_OF_HTTP_HEAD.search(block).end()
        if _HTTP_CONTENT_TYPE.search(fields)
        else 0
    )
    return fields + block[:payload_start], block[payload_start:]
