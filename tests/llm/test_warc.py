"""Tests for WARC archives: round trips, payload deduplication and corruption detection. All pages are synthetic."""

import base64
import gzip
import hashlib
import random
from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit

from lakeworks.llm import warc
from tests.llm.support import EDGE_CASE_TEXTS
from tests.support import assert_rows

PAGES_SCHEMA = "page_id long, url string, html string"


@pytest.fixture
def archive(tmp_path) -> str:
    return str(tmp_path / "archive")


def read_archive_fields(spark, archive: str, *fields: str):
    return warc.read_archive(spark, archive).select(
        *map(warc.field, fields), col("payload").cast("string")
    )


def test_deduplicates_payloads_as_revisits_of_max_page_id(spark, frame, archive):
    rows = [
        (1, "u", "same"),
        (9, "u", "same"),
        (9, "u", "same"),
        (None, "u", "same"),
        (2, None, None),
        (3, "u", ""),
    ]
    colliding_df = frame(PAGES_SCHEMA, *rows).withColumns(
        dict.fromkeys(["payload", "sha256", "serial", "size"], lit(0))
    )
    warc.archive_pages(colliding_df, archive)
    assert_rows(
        read_archive_fields(
            spark, archive, "Page-ID", "WARC-Type", "Refers-To-Page-ID"
        ),
        [
            *((page_id, "revisit", "9", "same") for page_id in ("1", "9", None)),
            ("9", "response", None, "same"),
            ("2", "revisit", "3", ""),
            ("3", "response", None, ""),
        ],
    )
    assert spark.read.parquet(f"{archive}/payloads").count() == 2
    refs = {
        row[0]: row[1]
        for row in read_archive_fields(
            spark, archive, "WARC-Record-ID", "WARC-Refers-To"
        ).collect()
    }
    assert len(refs) == 6 and all(
        refs[original_id] is None for original_id in refs.values() if original_id
    )


def test_respects_min_revisit_bytes_and_prevents_url_header_injection(
    spark, frame, archive
):
    pages = frame(
        PAGES_SCHEMA,
        (1, "http://é.example/a b\r\nWARC-Type: forged", "tiny"),
        (2, None, "tiny"),
    )
    warc.archive_pages(
        pages, archive, datetime(2025, 1, 2, 3, 4, 5), min_revisit_bytes=5
    )
    digest = f"sha1:{base64.b32encode(hashlib.sha1(b'tiny').digest()).decode()}"
    assert_rows(
        read_archive_fields(
            spark,
            archive,
            "WARC-Target-URI",
            "WARC-Type",
            "WARC-Date",
            "WARC-Payload-Digest",
        ),
        [
            (uri, "response", "2025-01-02T03:04:05Z", digest, "tiny")
            for uri in (
                "http://é.example/a%20b%0D%0AWARC-Type:%20forged",
                "about:blank",
            )
        ],
    )


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_edge_case_pages_round_trip_through_files_losslessly(
    spark, frame, archive, tmp_path, compression
):
    texts = [*EDGE_CASE_TEXTS, "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n", "a"]
    warc.archive_pages(
        frame(PAGES_SCHEMA, *((n, "u", text) for n, text in enumerate(texts))), archive
    )
    assert_rows(
        read_archive_fields(spark, archive, "Page-ID"),
        [(str(n), text or "") for n, text in enumerate(texts)],
    )
    warc.export_files(
        warc.read_archive(spark, archive), str(tmp_path / "files"), 3, compression
    )
    warc.archive_files(spark, str(tmp_path / "files"), f"{archive}_again")
    assert_rows(
        *(
            warc.read_archive(spark, path).select("record")
            for path in (archive, f"{archive}_again")
        )
    )


def test_third_party_records_are_preserved_byte_for_byte(spark, archive, tmp_path):
    records = [
        b"WARC/1.0\r\nwarc-type:resource\r\nX: \xff\r\nX: 2\r\ncontent-length:  3\r\n\r\n\x00\xff\n\r\n\r\n",
        b"WARC/1.0\r\nContent-Type: application/http\r\nContent-Length: 11\r\n\r\nHTTP\r\n\r\n\x00\xff\n\r\n\r\n",
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    warc.archive_files(spark, str(tmp_path / "a.warc.gz"), archive)
    actual = warc.read_archive(spark, archive).select("record", warc.field("WARC-Type"))
    assert_rows(actual, zip(records, ["resource", None]))
    assert spark.read.parquet(f"{archive}/payloads").count() == 1


def test_files_exceeding_split_and_batch_size_are_ingested_intact(
    spark, configure, archive, tmp_path
):
    configure("spark.sql.files.maxPartitionBytes", "50000")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    rng = random.Random(3)
    fragments = [
        b"\r",
        b"\n",
        b"\r\n\r\n",
        b"\xff\x00",
        b"\xef\xbb\xbf",
        b"WARC/1.1\r\nContent-Length: 0",
    ]
    blocks = [b"".join(rng.choices(fragments, k=size)) for size in range(300)]
    records = [
        b"WARC/1.1\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n" % (len(block), block)
        for block in blocks
    ]
    files = {
        "a.warc": b"".join(records),
        "b.warc.gz": b"".join(map(gzip.compress, records)),
        "empty.warc": b"",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    warc.archive_files(spark, [str(tmp_path / name) for name in files], archive)
    assert_rows(warc.read_archive(spark, archive).select("record"), zip(records * 2))
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "50000"
    assert spark.conf.get("spark.sql.files.openCostInBytes", None) is None


def test_raises_on_truncated_file_or_corrupt_payload(spark, frame, archive, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        b"WARC/1.1\r\nContent-Length: 99\r\n\r\nshort\r\n\r\n"
    )
    with pytest.raises(Exception, match="does not end where"):
        warc.archive_files(spark, str(tmp_path / "cut.warc"), f"{archive}_cut")
    warc.archive_pages(frame(PAGES_SCHEMA, (1, "u", "page")), archive)
    corrupt_df = frame(
        "sha256 string, payload binary", (hashlib.sha256(b"page").hexdigest(), b"pace")
    )
    corrupt_df.write.parquet(f"{archive}/payloads", mode="overwrite")
    with pytest.raises(Exception, match="damaged or missing"):
        warc.read_archive(spark, archive).collect()


def test_empty_input_produces_empty_archive(spark, frame, archive):
    warc.archive_pages(frame(PAGES_SCHEMA), archive)
    assert warc.read_archive(spark, archive).isEmpty()
