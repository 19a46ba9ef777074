"""Tests for reading CSV files. The malformed files are synthetic."""

import random
from datetime import datetime

import pytest

from reelmill.operators.profiling import infer_column_types
from reelmill.sources.csv_files import (
    CsvOptions,
    compute_fingerprint,
    read_columns,
    read_csv,
    read_records,
    stream_records,
)
from reelmill.sources.deliveries import unpack_deliveries, with_delivery_metadata
from tests.support import (
    as_multiset,
    csv_text,
    frame,
    largest_task_share,
    physical_plan,
    session_settings,
)

COLUMNS = ["a", "b", "c"]
SMALL_BLOCKS = {
    "spark.sql.files.maxPartitionBytes": 200,
    "spark.sql.files.maxPartitionNum": 8,
}
FIELD_FRAGMENTS = [
    "x",
    "é",
    " ",
    "\t",
    ",",
    '"',
    '""',
    "\\",
    '\\"',
    "#",
    "'",
    "\n",
    "\r\n",
    "\n\n",
    "\r",
    "\0",
    "null",
]


def random_records(rng, count):
    def make_field():
        return "".join(rng.choices(FIELD_FRAGMENTS, k=rng.randint(0, 4)))

    return [
        [make_field() for _ in range(rng.choice([0, 1, 2, 3, 3, 3, 3, 4]))]
        for _ in range(count)
    ]


@pytest.mark.usefixtures("either_limits")
@pytest.mark.parametrize(
    "blocks", [{}, SMALL_BLOCKS], ids=["whole files", "small blocks"]
)
def test_round_trip_preserves_records_and_order(spark, tmp_path, blocks):
    rng, expected = random.Random(1), []
    for file_index in range(24):
        records, line_ending = random_records(rng, 60), rng.choice(["\n", "\r\n"])
        text = csv_text([COLUMNS, *records], line_ending)
        (tmp_path / f"{file_index:02}.csv").write_bytes(
            rng.choice([text, text.removesuffix(line_ending)]).encode()
        )
        for fields in filter(None, records):
            expected.append(
                (*[field or None for field in [*fields, "", ""][:3]], len(fields) != 3)
            )

    with session_settings(spark, blocks):
        records = (
            read_records(spark, str(tmp_path), COLUMNS)
            .orderBy("file", "record_order")
            .collect()
        )
    assert [(*row[:3], row.malformed_record is not None) for row in records] == expected


@pytest.mark.usefixtures("either_limits")
def test_quoted_field_with_embedded_csv_can_span_blocks(spark, tmp_path):
    embedded_csv = "1,2,3\n\n" * 200
    (tmp_path / "long.csv").write_text(
        f'a,b,c\n5" disk,x,y\n4,"{embedded_csv}",6\n' + "7,8,9\n" * 200
    )
    with session_settings(spark, SMALL_BLOCKS):
        records = as_multiset(
            read_records(spark, str(tmp_path), COLUMNS).select(*COLUMNS)
        )
    assert records == as_multiset(
        [('5" disk', "x", "y"), ("4", embedded_csv, "6"), *[("7", "8", "9")] * 200]
    )


@pytest.mark.usefixtures("either_limits")
def test_reads_file_with_mixed_line_endings(spark, tmp_path):
    (tmp_path / "mixed.csv").write_bytes(b'\r\na,b,c\n1,2,3\r\n\r\n4,5,"6"\r\n7,8,9\n')
    records = read_csv(spark, str(tmp_path), "a int, b int, c int")
    assert as_multiset(records.drop("file")) == as_multiset(
        [(1, 2, 3), (4, 5, 6), (7, 8, 9)]
    )


@pytest.mark.usefixtures("either_limits")
def test_unclosed_quote_does_not_affect_other_files(spark, tmp_path):
    (tmp_path / "broken.csv").write_text('a,b,c\n1,"never closed,3\n4,5,6\n')
    (tmp_path / "good.csv").write_text("a,b,c\n7,8,9\n")
    records = read_records(spark, str(tmp_path), COLUMNS)
    assert as_multiset(
        records.filter(records.file.endswith("good.csv")).select(*COLUMNS)
    ) == as_multiset([("7", "8", "9")])


def test_batch_and_streaming_reads_handle_carriage_returns_and_wide_records(
    spark, tmp_path
):
    text = (
        'a,b,c\n1,t,"x\r"\n2,"Kite\r",\r\n3,"\r",\n\r4,a,b\n5,wide,'
        + "z," * 21_000
        + "\n"
    )
    (tmp_path / "odd.csv").write_bytes(text.encode())
    expected = [
        ("1", "t", "x\r"),
        ("2", "Kite\r", None),
        ("3", "\r", None),
        ("\r4", "a", "b"),
        ("5", "wide", "z"),
    ]
    assert as_multiset(read_columns(spark, str(tmp_path), COLUMNS)) == as_multiset(
        expected
    )

    source = stream_records(spark, str(tmp_path), COLUMNS, files_per_batch=1)
    streamed_rows = []
    writer = source.lines.writeStream.foreachBatch(
        lambda batch_df, _: streamed_rows.extend(source.records(batch_df).collect())
    )
    with session_settings(spark, SMALL_BLOCKS):
        writer.trigger(availableNow=True).start().awaitTermination()
    assert as_multiset(row[:3] for row in streamed_rows) == as_multiset(expected)


def test_large_file_is_read_in_parallel_without_shuffle(spark, tmp_path, capsys):
    (tmp_path / "long.csv").write_text(
        "a,b,c\n" + f'1,"two, quoted",{"3" * 200}\n' * 80_000
    )
    records = read_columns(spark, str(tmp_path), COLUMNS)
    assert "hashpartitioning" not in physical_plan(records, capsys)
    assert largest_task_share(records) < 0.6
    assert records.groupBy("b").count().collect() == [("two, quoted", 80_000)]


@pytest.mark.usefixtures("either_limits")
def test_columns_are_resolved_from_each_file_header(spark, tmp_path):
    multiline_name = '"' + "line\n" * 100 + '"'
    (tmp_path / "plain.csv").write_text("a,b,c\n1,2,3\n1,2\n")
    (tmp_path / "turned.csv").write_text(
        "\n" * 500 + f"c,{multiline_name},b,a\n" + "6,x,5,4\n" * 99
    )
    (tmp_path / "narrow.csv").write_text("b,a\n8,7\n")
    with session_settings(spark, SMALL_BLOCKS):
        records = as_multiset(
            read_records(spark, str(tmp_path), COLUMNS, by_header=True).select(
                *COLUMNS, "malformed_record"
            )
        )
    other_rows = [
        ("1", "2", "3", None),
        ("1", "2", None, "1,2"),
        ("7", "8", None, "8,7"),
    ]
    assert records == as_multiset([("4", "5", "6", None)] * 99 + other_rows)


def test_records_stay_intact_when_split_size_changes_before_execution(spark, tmp_path):
    (tmp_path / "long.csv").write_text("a,b,c\n" + '1,"two\nlines",3\n' * 300)
    with session_settings(spark, SMALL_BLOCKS):
        records = read_columns(spark, str(tmp_path), COLUMNS)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 333}):
        assert as_multiset(records) == {("1", "two\nlines", "3"): 300}


def test_handles_reserved_empty_and_duplicate_header_names(spark, tmp_path):
    (tmp_path / "one.csv").write_text(
        "modified_at,file,fields,,text,text\n1,2,3,4,5,6\n"
    )
    (tmp_path / "two.csv").write_text("file,modified_at\n7,8\n")
    records = read_csv(spark, str(tmp_path))
    assert records.columns == [
        "file",
        "modified_at",
        "fields",
        "_c",
        "text",
        "text_2",
        "_file",
    ]
    assert as_multiset(records.drop("_file")) == as_multiset(
        [(2, 1, 3, 4, 5, 6), (7, 8, None, None, None, None)]
    )


def test_separator_encoding_and_single_line_records(spark, tmp_path):
    (tmp_path / "latin.csv").write_bytes(
        'a|b\n"é|è"|1,5\n"open|x\nnext|2\n'.encode("latin-1")
    )
    options = CsvOptions(separator="|", encoding="ISO-8859-1", multi_line=False)
    records = read_csv(spark, str(tmp_path), options=options).drop("file")
    assert as_multiset(records) == as_multiset(
        [("é|è", "1,5"), ('"open|x', None), ("next", "2")]
    )


def test_types_are_inferred_only_without_a_declared_schema(spark, tmp_path):
    (tmp_path / "table.csv").write_text("id,day,note.en\n1,2020-01-31,x\n")
    assert read_csv(spark, str(tmp_path)).dtypes[:3] == [
        ("id", "int"),
        ("day", "date"),
        ("note.en", "string"),
    ]
    declared_schema_df = read_csv(
        spark, str(tmp_path), "n bigint, d string, bad int, absent string"
    )
    assert declared_schema_df.columns == ["n", "d", "bad", "absent", "file"]
    assert declared_schema_df.first()[:4] == (1, "2020-01-31", None, None)


def test_unpacked_deliveries_preserve_id_and_timestamp_in_any_time_zone(
    spark, tmp_path
):
    dst_gap_timestamp = datetime(2024, 3, 10, 2, 30)
    deliveries = [
        (-3, dst_gap_timestamp, "a,b,c\n1,2,3"),
        (2**40, datetime(2024, 1, 1, 0, 0, 0, 5), "a,b,c\n4,,"),
    ]
    landing_dir = str(tmp_path / "landing zone")
    with session_settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        unpack_deliveries(frame(spark, "title_files", deliveries), landing_dir)
        records = with_delivery_metadata(read_records(spark, landing_dir, COLUMNS))
        assert as_multiset(records.select("file_id", "received_at")) == as_multiset(
            row[:2] for row in deliveries
        )


def test_fingerprint_changes_only_when_files_change(spark, tmp_path):
    fingerprints = {compute_fingerprint(spark, str(tmp_path))}
    for name, text in [("one.csv", "a\n1"), ("two.csv", "a\n1"), ("one.csv", "a\n12")]:
        (tmp_path / name).write_text(text)
        fingerprints |= {
            compute_fingerprint(spark, str(tmp_path)),
            compute_fingerprint(spark, str(tmp_path)),
        }
    assert len(fingerprints) == 4


@pytest.mark.usefixtures("either_sql_mode")
def test_infers_narrowest_type_that_fits_all_values(spark):
    cases = [
        (["-2147483648", "007", ""], "int"),
        (["1", "2147483648"], "bigint"),
        (["1", "9223372036854775808"], "double"),
        (["1", "-2.50"], "double"),
        (["2020-02-29"], "date"),
        (["2021-02-29"], "string"),
        (["2020-02-29", "2020"], "string"),
        (["1", " 2"], "string"),
        (["1.", "2"], "string"),
        (["+1"], "string"),
        (["", ""], "string"),
    ]
    files = enumerate(
        csv_text([["v"], *[[value, "surplus"] for value in values]])
        for values, _ in cases
    )
    assert as_multiset(
        infer_column_types(frame(spark, "file int, text string", files), "text")
    ) == as_multiset(
        (file_index, 1, "v", dtype, sum(map(bool, values)))
        for file_index, (values, dtype) in enumerate(cases)
    )
