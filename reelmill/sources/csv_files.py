"""Read directories of CSV files with headers. Batch and streaming share a reader that splits files of any size."""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    bit_xor,
    coalesce,
    col,
    decode,
    forall,
    get,
    isnotnull,
    make_valid_utf8,
    posexplode,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from reelmill.functions.csv import field_value, split_raw_fields, split_fields
from reelmill.operators.joins import lookup_join
from reelmill.operators.profiling import infer_types
from reelmill.runtime.scratch import Checkpoint
from reelmill.sources.arrivals import create_file_stream_reader
from reelmill.sources.csv_lines import RecordTexts

# Maps our column names to the header names used in exported files.
_HEADER_ALIASES = {"cast_list": "cast"}

_MAX_INFERRED_COLUMNS = 20_000


@dataclass(frozen=True)
class CsvOptions:
    """CSV format options. ``encoding`` must be UTF-8, ISO-8859-1 or US-ASCII.

    With ``multi_line`` disabled, each line is one record, so an unclosed quote corrupts only that line.
    """

    separator: str = ","
    encoding: str = "UTF-8"
    multi_line: bool = True

    def __post_init__(self) -> None:
        if (
            len(self.separator) != 1
            or not self.separator.isascii()
            or self.separator in '"\r\n'
        ):
            raise ValueError(
                "The separator is one ASCII character, and neither a quote nor a line end."
            )
        if self.encoding.upper() not in ("UTF-8", "ISO-8859-1", "US-ASCII"):
            raise ValueError(f"Files in {self.encoding} cannot be read.")


RFC_4180 = CsvOptions()


@dataclass(frozen=True)
class CsvStream:
    """A stream of raw CSV ``lines`` and the function that parses each micro-batch into ``records``."""

    lines: DataFrame
    records: Callable[[DataFrame], DataFrame]


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    options: CsvOptions = RFC_4180,
) -> DataFrame:
    """Read a CSV file or directory, adding each record's source path as ``file`` (``_file`` if that name is taken).

    An explicit schema is applied by position: missing fields and values that cannot be cast become null,
    and extra fields are dropped. Otherwise, column names come from each file's header and types are
    inferred, which requires another pass over the files. Duplicate names in a header get a numeric suffix.
    """
    parsed = _ParsedRecords(_lines(spark.read, path, options), options)
    if schema is None:
        columns = parsed.all_columns()
        names = [
            (name or "_c") + (f"_{occurrence}" if occurrence > 1 else "")
            for name, occurrence in columns
        ]
        records = parsed.by_header(
            [_header_index(name, occurrence) for name, occurrence in columns]
        )
        types = infer_types(records.select(_value_columns(names))) if names else []
    else:
        declared_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        names, types = declared_schema.names, [
            field.dataType for field in declared_schema
        ]
        records = parsed.by_position(len(names))
    file_column = "file"
    while file_column in map(str.lower, names):
        file_column = f"_{file_column}"
    typed_columns = [
        value.try_cast(data_type)
        for value, data_type in zip(_value_columns(names), types, strict=True)
    ]
    return records.select(*typed_columns, "file").toDF(*names, file_column)


def read_columns(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    *,
    by_header: bool = False,
    options: CsvOptions = RFC_4180,
) -> DataFrame:
    """Read only ``columns``, as strings. Fields are matched by position, or by name if ``by_header`` is set."""
    records = _parse_and_align_columns(
        _lines(spark.read, path, options), columns, by_header, options
    )
    return records.select(_value_columns(columns)).toDF(*columns)


def read_records(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    *,
    by_header: bool = False,
    options: CsvOptions = RFC_4180,
) -> DataFrame:
    """Read like ``read_columns``, adding metadata columns for validating and ordering the records.

    ``malformed_record`` holds the raw text of a record with too few or too many fields, or whose header
    is missing one of the columns, and is null otherwise. ``file`` and ``modified_at`` describe the
    source file, and ``record_order`` is strictly increasing within each file.
    """
    return _records(_lines(spark.read, path, options), columns, by_header, options)


def stream_records(
    spark: SparkSession,
    folder: str,
    columns: Sequence[str],
    files_per_batch: int,
    *,
    by_header: bool = False,
    options: CsvOptions = RFC_4180,
) -> CsvStream:
    """Stream files arriving in ``folder``, parsed as in ``read_records``. A file never spans micro-batches."""
    lines = _lines(create_file_stream_reader(spark, files_per_batch), folder, options)
    return CsvStream(
        lines, partial(_records, columns=columns, by_header=by_header, options=options)
    )


def compute_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a hash that changes when a file under ``path`` is added, modified or deleted. Reads only metadata."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return files.agg(F.hex(zeroifnull(digest))).first()[0]


class _ParsedRecords:
    """CSV records parsed into a single ``fields`` array, so header names cannot collide with other columns."""

    def __init__(self, lines: DataFrame, options: CsvOptions) -> None:
        texts = RecordTexts(lines, options.separator, options.multi_line)
        self._records = texts.bodies().withColumn(
            "fields", split_raw_fields(col("text"), options.separator)
        )
        self._headers = texts.headers().select(
            "file", split_fields(col("text"), options.separator).alias("header")
        )

    def all_columns(self) -> list[tuple[str | None, int]]:
        """Return the distinct (name, occurrence within its header) pairs across all headers, ordered by position."""
        headers = self._headers.select("header").distinct()
        header_fields = headers.select(
            xxhash64(to_json("header")).alias("layout"), posexplode("header")
        )
        header_fields = header_fields.orderBy("pos", "col").take(
            _MAX_INFERRED_COLUMNS + 1
        )
        if len(header_fields) > _MAX_INFERRED_COLUMNS:
            raise ValueError(
                "The files' headers are too many or too wide to infer a schema from. Declare one."
            )
        occurrences, columns = Counter(), {}
        for header_hash, _, name in header_fields:
            occurrences[header_hash, name] += 1
            columns[name, occurrences[header_hash, name]] = None
        return list(columns)

    def by_position(self, num_fields: int) -> DataFrame:
        """Return the records with an ``is_complete`` flag, true for those with exactly ``num_fields`` fields."""
        return self._records.withColumn(
            "is_complete", array_size("fields") == num_fields
        )

    def by_header(self, positions: Sequence[Column]) -> DataFrame:
        """Return the records with only the fields at ``positions``, resolved against each file's ``header``."""
        layout = array(*positions).cast("array<int>").alias("places"), array_size(
            "header"
        ).alias("width")
        records = lookup_join(
            self._records, Checkpoint(self._headers.select("file", *layout)), ["file"]
        )
        return records.withColumns(
            {
                "is_complete": (array_size("fields") == col("width"))
                & forall("places", isnotnull),
                "fields": array(
                    *[
                        get("fields", col("places")[index])
                        for index in range(len(positions))
                    ]
                ),
            }
        )


def _lines(
    reader: DataFrameReader | DataStreamReader, path: str, options: CsvOptions
) -> DataFrame:
    text = col("value")
    if options.encoding.upper() == "ISO-8859-1":
        text = decode(text.cast("binary"), options.encoding)
    return reader.text(path, lineSep="\n", recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_modification_time").alias("modified_at"),
        col("_metadata.file_block_start").alias("block"),
        (col("_metadata.file_block_length") < col("_metadata.file_size")).alias(
            "is_cut"
        ),
        make_valid_utf8(text).alias("text"),
    )


def _parse_and_align_columns(
    lines: DataFrame, columns: Sequence[str], by_header: bool, options: CsvOptions
) -> DataFrame:
    parsed = _ParsedRecords(lines, options)
    if not by_header:
        return parsed.by_position(len(columns))
    return parsed.by_header(
        [
            coalesce(
                _header_index(name), _header_index(_HEADER_ALIASES.get(name, name))
            )
            for name in columns
        ]
    )


def _records(
    lines: DataFrame, columns: Sequence[str], by_header: bool, options: CsvOptions
) -> DataFrame:
    return _parse_and_align_columns(lines, columns, by_header, options).select(
        *[
            value.alias(name)
            for value, name in zip(_value_columns(columns), columns, strict=True)
        ],
        when(~col("is_complete"), col("text")).alias("malformed_record"),
        "file",
        "modified_at",
        struct("block", "serial").alias("record_order"),
    )


def _header_index(name: str | None, occurrence: int = 1) -> Column:
    """Return the index of the given 1-based ``occurrence`` of ``name`` in ``header``, or null if not found."""
    positions = transform(
        "header", lambda field, index: when(field.eqNullSafe(name), index)
    )
    return get(array_compact(positions), occurrence - 1)


def _value_columns(columns: Sequence[str]) -> list[Column]:
    return [
        field_value(get("fields", index)).alias(f"value_{index}")
        for index in range(len(columns))
    ]
