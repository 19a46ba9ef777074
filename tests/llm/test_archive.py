import base64
import gzip
import hashlib
import zlib
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from reelmill.llm import warc
from reelmill.llm.archive import Archive
from reelmill.runtime.filesystem import HadoopPath
from tests.llm.support import table, with_conflicting_columns
from tests.support import as_multiset

BINARY_PAYLOAD = bytes(range(256)) * 8


def make_warc_record(fields, block):
    return (
        b"WARC/1.0\r\n"
        + fields
        + b"content-LENGTH:  %d\r\n\r\n" % len(block)
        + block
        + b"\r\n\r\n"
    )


def make_http_record(record_id, payload, record_type=b"response", extra_fields=b""):
    fields = (
        b"WARC-Type: %s\r\nwarc-record-id: <%s>\r\nContent-Type: application/http\r\n"
        % (record_type, record_id)
    )
    return make_warc_record(
        fields + extra_fields,
        b"HTTP/1.1 200 OK\r\nWARC-Type: decoy\r\nX: \xe9\r\n\r\n" + payload,
    )


# Synthetic records with formatting variations that other crawlers might produce.
EXTERNAL_RECORDS = [
    make_warc_record(
        b"WARC-Type: warcinfo\r\nX-Folded: a\r\n b\r\n", b"software: test\r\n\r\n"
    ),
    make_http_record(b"a", BINARY_PAYLOAD),
    make_http_record(b"b", BINARY_PAYLOAD),
    make_http_record(b"c", b"\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n"),
    make_http_record(b"d", b"", b"revisit", b"WARC-Refers-To: <a>\r\n"),
    make_http_record(b"e", b"", b"revisit", b"WARC-Refers-To: <elsewhere>\r\n"),
]


def make_archive(spark, base_dir, files):
    (base_dir / "in").mkdir()
    for name, content in files.items():
        (base_dir / "in" / name).write_bytes(content)
    archive = Archive(spark, str(base_dir / "archive"))
    archive.ingest(str(base_dir / "in"))
    return archive


@pytest.mark.usefixtures("either_limits")
def test_round_trip_preserves_bytes_and_deduplicates_payloads(spark, tmp_path):
    uncompressed = {
        "a.warc": b"".join(EXTERNAL_RECORDS),
        "b.warc.gz": b"".join(EXTERNAL_RECORDS * 9),
        "empty.warc": b"",
    }
    archive = make_archive(
        spark,
        tmp_path,
        uncompressed
        | {"b.warc.gz": b"".join(map(gzip.compress, EXTERNAL_RECORDS * 9))},
    )

    restored = dict.fromkeys(uncompressed, b"")
    for file, content in (
        archive.records()
        .orderBy("offset")
        .select("file", warc.record_bytes())
        .collect()
    ):
        restored[Path(file).name] += content
    assert restored == uncompressed

    payloads = archive.payloads().collect()
    assert len(payloads) == 4
    assert all(
        row.address == hashlib.sha256(row.payload).hexdigest() for row in payloads
    )

    revisits = archive.captures().filter(warc.header_field("WARC-Type") == "revisit")
    resolved = revisits.select(warc.header_field("WARC-Record-ID"), "payload")
    assert as_multiset(resolved) == {("<d>", BINARY_PAYLOAD): 10, ("<e>", b""): 10}


def test_incremental_ingest_adds_only_new_data_after_interrupted_run(
    spark, tmp_path, monkeypatch
):
    archive = make_archive(
        spark, tmp_path, {"first crawl.warc": b"".join(EXTERNAL_RECORDS)}
    )
    new_records = [
        make_http_record(b"f", BINARY_PAYLOAD),
        make_http_record(b"g", b"new"),
        make_http_record(b"h", b"new"),
    ]
    (tmp_path / "in/later.warc").write_bytes(b"".join(new_records))

    allowed_moves = iter([HadoopPath.move_to])
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(HadoopPath, "move_to", lambda *paths: next(allowed_moves)(*paths))
        archive.ingest(str(tmp_path / "in"))
    assert archive.headers().count() == len(EXTERNAL_RECORDS)

    archive.ingest(str(tmp_path / "in"))
    assert as_multiset(archive.records().select(warc.record_bytes())) == as_multiset(
        (content,) for content in EXTERNAL_RECORDS + new_records
    )
    assert archive.payloads().count() == 5


def test_reports_payload_digest_mismatches(spark, tmp_path):
    def make_digest_record(
        record_id, digest, payload=BINARY_PAYLOAD, record_type=b"response"
    ):
        return make_http_record(
            record_id, payload, record_type, b"WARC-Payload-Digest: %s\r\n" % digest
        )

    digests = [
        b"%s:%s" % (label, encode(hashlib.new(algorithm, BINARY_PAYLOAD).digest()))
        for label, algorithm in (
            (b"md5", "md5"),
            (b"sha1", "sha1"),
            (b"SHA-256", "sha256"),
        )
        for encode in (base64.b16encode, base64.b32encode)
    ]
    # These payloads are deliberately altered so they no longer match their digests.
    altered = [
        make_digest_record(b"altered", digest, BINARY_PAYLOAD[1:]) for digest in digests
    ]
    unverifiable = [
        make_digest_record(b"revisit", digests[0], b"", b"revisit"),
        make_digest_record(b"unknown", b"other:00"),
        *EXTERNAL_RECORDS,
    ]
    records = (
        [make_digest_record(b"sound", digest) for digest in digests]
        + altered
        + unverifiable
    )
    mismatches = make_archive(
        spark, tmp_path, {"a.warc": b"".join(records)}
    ).false_digests()
    assert as_multiset(mismatches.select(warc.header_field("WARC-Record-ID"))) == {
        ("<altered>",): len(digests)
    }


def test_reports_corrupt_files_and_keeps_valid_records(spark, tmp_path):
    # These files are deliberately corrupted.
    files = {
        "cut.warc": EXTERNAL_RECORDS[0] + EXTERNAL_RECORDS[1][:-9],
        "cut.warc.gz": gzip.compress(EXTERNAL_RECORDS[0])
        + gzip.compress(EXTERNAL_RECORDS[1])[:40],
        "junk.warc": b"hello",
    }
    archive = make_archive(spark, tmp_path, files)
    error_offsets = {
        Path(row.file).name: row.offset for row in archive.damaged_files().collect()
    }
    assert error_offsets == {
        "cut.warc": len(EXTERNAL_RECORDS[0]),
        "cut.warc.gz": len(EXTERNAL_RECORDS[0]),
        "junk.warc": 0,
    }
    assert as_multiset(archive.records().select(warc.record_bytes())) == {
        (EXTERNAL_RECORDS[0],): 2
    }


@pytest.mark.parametrize(
    ("harm", "complaint"),
    [
        (lambda payloads: payloads.limit(1), "lost the payload"),
        (
            lambda payloads: payloads.withColumn("payload", lit(b"forged")),
            "other bytes",
        ),
    ],
)
def test_missing_or_corrupt_payload_raises(spark, tmp_path, harm, complaint):
    valid_archive = make_archive(
        spark, tmp_path, {"a.warc": b"".join(EXTERNAL_RECORDS)}
    )
    valid_archive.headers().write.parquet(str(tmp_path / "harmed/headers"))
    harm(valid_archive.payloads()).write.parquet(str(tmp_path / "harmed/payloads"))
    with pytest.raises(Exception, match=complaint):
        Archive(spark, str(tmp_path / "harmed")).records().collect()


def test_writes_one_gzip_member_per_record(spark, tmp_path):
    rows = [
        (1, "http://a/\r\nWARC-Type: forged", "é" * 500),
        (2, None, "é" * 500),
        (3, "http://c/", "x" * (1 << 24)),
    ]
    records = warc.pages_to_warc_records(
        with_conflicting_columns(table(spark, "pages", rows))
    )
    warc.write_warc_files(
        records.coalesce(1), str(tmp_path / "out"), records_per_file=2
    )

    members = []
    for file in (tmp_path / "out").glob("*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            members.append(decompressor.decompress(remaining))
            assert decompressor.eof
            remaining = decompressor.unused_data
    expected = as_multiset(records.select(warc.record_bytes()))
    assert as_multiset((member,) for member in members if member) == expected

    loaded = warc.read_warc_files(spark, str(tmp_path / "out"))
    assert as_multiset(loaded.select(warc.record_bytes())) == expected
    assert as_multiset(
        loaded.select(
            warc.header_field("WARC-Target-URI"), warc.header_field("WARC-Type")
        )
    ) == as_multiset(
        [
            ("http://a/%0D%0AWARC-Type: forged", "revisit"),
            ("about:blank", "response"),
            ("http://c/", "response"),
        ]
    )
