"""Tests for file sources, HTTP services and external storage."""

import json
import logging
import random
from datetime import date, datetime
from decimal import Decimal
from io import BytesIO
from pathlib import Path
from unittest.mock import Mock
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlparse
from urllib.request import Request

import pytest

from lakeworks.claims.api import extract_claims
from lakeworks.quality.reports import QualityError
from lakeworks.sources.csv_files import read_csv, read_typed_csv, write_csv
from lakeworks.sources.daily_files import build_file_manifest
from lakeworks.sources.external import ExternalTable
from lakeworks.sources.service import Endpoint, HttpService, RecordedService
from lakeworks.sources.storage import (
    exists,
    publish_file,
    read_text,
    create_scratch_folder,
    temporary_folder,
)
from tests.sample_files import write_lines
from tests.support import assert_rows, get_physical_plan

# Dummy values; the tests make no network requests.
TOKEN = "not-a-real-token"
URL = "https://claims.example/claims"


def test_csv_round_trip_preserves_arbitrary_text_and_row_order(spark, frame, tmp_path):
    rng = random.Random(7)
    fragments = [*' ,"\\\n\r\t#\0\ufeffa', "\r\n", '""', "é", "🚗", "null"]
    cells = ["".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(3000)]
    cells += ["x" * 100_000, 'say "hi",' * 2000, "line\n" * 2000]
    rows = list(zip(cells[0::3], cells[1::3], cells[2::3], strict=True))
    write_csv(
        frame("a string, b string, c string", *rows).coalesce(1), str(tmp_path / "csv")
    )
    result = read_csv(
        spark, str(tmp_path / "csv"), "a string, b string, c string", "at"
    )
    assert [row[:3] for row in result.orderBy("at").collect()] == [
        tuple(cell or None for cell in row) for row in rows
    ]


def test_csv_is_splittable_when_multiline_is_disabled(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", 2000)
    path = write_lines(
        tmp_path / "a.csv",
        "n,text\r",
        *(f'{n},"a ""quoted"", cell"\r' for n in range(500)),
    )
    df = read_csv(spark, path, "n int, text string", "at", multi_line=False)
    assert df.rdd.getNumPartitions() > 1 and "Exchange" not in get_physical_plan(df)
    assert [row[:2] for row in df.orderBy("at").collect()] == [
        (n, 'a "quoted", cell') for n in range(500)
    ]


@pytest.mark.parametrize("filler_lines", [0, 11_000])
def test_blank_lines_and_unescaped_quotes_parse_consistently_across_file_sizes(
    spark, tmp_path, filler_lines
):
    lines = [
        "   ",
        '5" hail,"line one\nline two",7"',
        *[f"filler,{'x' * 1000},"] * filler_lines,
    ]
    df = read_csv(
        spark,
        write_lines(tmp_path / "a.csv", "a,b,c", *lines),
        "a string, b string, c string",
    )
    assert_rows(
        df.filter("a != 'filler'"),
        [("   ", None, None), ('5" hail', "line one\nline two", '7"')],
    )


def test_read_csv_handles_partition_directories_and_crlf(spark, tmp_path):
    for day in (1, 2):
        write_lines(
            tmp_path / f"day={day}" / "a.csv",
            "n,value\r",
            f'{day},"two',
            'lines"\r',
            "\r",
            "3,\r",
        )
    expected = [(1, "two\nlines", 1), (3, None, 1), (2, "two\nlines", 2), (3, None, 2)]
    assert_rows(
        read_csv(spark, str(tmp_path), "n int, value string, day int"), expected
    )


def test_read_csv_without_schema_rejects_mismatched_headers(spark, tmp_path):
    write_lines(tmp_path / "a.csv", "policy_id,status", "P1,active")
    write_lines(tmp_path / "b.csv", "status,policy_id", "active,P2")
    with pytest.raises(Exception, match="header|FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path)).select("policy_id").collect()


def test_types_are_inferred_unless_overridden(spark, tmp_path):
    path = tmp_path / "seed.csv"
    path.write_bytes(
        b"id,code,price,day,at\r\n1,007,0.10,2025-01-02,2018-11-04 00:30:00.000001\r\n"
    )
    seed = read_typed_csv(
        spark, str(path), {"code": "string", "price": "decimal(12,2)"}
    )
    assert [dtype for _, dtype in seed.dtypes] == [
        "bigint",
        "string",
        "decimal(12,2)",
        "date",
        "timestamp_ntz",
    ]
    assert_rows(
        seed,
        [
            (
                1,
                "007",
                Decimal("0.10"),
                date(2025, 1, 2),
                datetime(2018, 11, 4, 0, 30, 0, 1),
            )
        ],
    )
    with pytest.raises(ValueError, match="no columns"):
        read_typed_csv(spark, str(path), {"cost": "double"})
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ_FILE"):
        read_typed_csv(spark, str(path), {"day": "int"}).collect()


def test_manifest_reports_file_status_per_day(spark, tmp_path):
    for name, size in {
        "2025-01-01.csv": 1049,
        "2025-01-03.csv": 1048,
        "2025-01-09.csv": 2000,
        "notes.csv": 9,
    }.items():
        (tmp_path / name).write_bytes(b"x" * size)
    (tmp_path / "archive").mkdir()
    (tmp_path / "archive" / "2025-01-02.csv").write_bytes(b"x" * 2000)
    manifest = build_file_manifest(
        spark, str(tmp_path), date(2025, 1, 1), date(2025, 1, 3)
    ).collect()
    assert [(row.size_bytes, row.status) for row in manifest] == [
        (1049, "ok"),
        (None, "missing"),
        (1048, "too_small"),
    ]
    assert (
        manifest[0].file_path.endswith("2025-01-01.csv")
        and manifest[1].file_path is None
    )


def test_external_table_appends_rows_and_skips_write_when_unconfigured(
    spark, frame, tmp_path, caplog
):
    df = frame("n int", (1,))
    sink = ExternalTable("claims", "orc", {"path": str(tmp_path), "password": TOKEN})
    with caplog.at_level(logging.WARNING):
        assert [
            sink.append(df),
            sink.append(df),
            ExternalTable("claims").append(df),
        ] == [True, True, False]
    assert_rows(spark.read.orc(str(tmp_path)), [(1,), (1,)])
    assert "nothing was written to claims" in caplog.text and TOKEN not in repr(sink)


class FlakyService:
    """Fake HTTP transport: week one succeeds on the second attempt, week two always fails, and week three is empty."""

    def __init__(self):
        self.asked = set()

    def __call__(self, request: Request) -> tuple[int, str | None]:
        if request.get_header("Authorization") != f"Bearer {TOKEN}":
            return 401, None
        query_params = parse_qs(urlparse(request.full_url).query)
        [start], [end] = query_params["start"], query_params["end"]
        if start == "2025-01-08" or start not in self.asked:
            self.asked.add(start)
            return 503, '{"claims": []}'
        return 200, json.dumps(
            {
                "claims": (
                    [{"claim_id": "C1", "claim_date": end}]
                    if start == "2025-01-01"
                    else []
                )
            }
        )


def test_extract_retries_and_distinguishes_failed_from_empty_pages(spark, database):
    service = HttpService(
        spark,
        Endpoint(URL, TOKEN, attempts=3, first_wait_seconds=0, send=FlakyService()),
    )
    extract = extract_claims(service, date(2025, 1, 1), date(2025, 1, 16), database)
    assert_rows(
        extract.claims.select("item_no", "claim_id", "claim_date"),
        [(1, "C1", date(2025, 1, 7))],
    )
    assert_rows(extract.failed_pages, [("2025-01-08/2025-01-14", 3, 503)])
    with pytest.raises(QualityError, match="1 pages"):
        extract.require_complete()


def test_unauthorized_request_is_not_retried():
    endpoint = Endpoint(URL, "another made-up token", send=FlakyService())
    assert [
        status for _, _, status, _ in endpoint.ask(date(2025, 1, 1), date(2025, 1, 7))
    ] == [401]


def test_timeouts_rate_limits_and_truncated_responses_are_retried(monkeypatch):
    def make_response(body: bytes) -> BytesIO:
        response = BytesIO(body)
        response.status = 200
        return response

    outcomes = [
        TimeoutError(),
        HTTPError(URL, 429, "slow down", {}, None),
        make_response(b'{"claims'),
        make_response(b"{}"),
    ]
    monkeypatch.setattr("lakeworks.sources.service.urlopen", Mock(side_effect=outcomes))
    attempts = list(
        Endpoint(URL, TOKEN, attempts=9, first_wait_seconds=0).ask(
            date(2025, 1, 1), date(2025, 1, 7)
        )
    )
    assert [status for _, _, status, _ in attempts] == [
        0,
        429,
        200,
        200,
    ] and attempts == sorted(attempts)


def test_recorded_service_filters_responses_by_date_range(frame):
    weeks = [
        {
            "request_id": n,
            "start_date": date(2025, 1, n),
            "end_date": date(2025, 1, n + 6),
        }
        for n in (1, 8, 15)
    ]
    schema = "request_id long, start_date date, end_date date, page_token string, http_status int, body string"
    responses = RecordedService(frame(schema, *weeks)).fetch(
        date(2025, 1, 7), date(2025, 1, 14)
    )
    assert_rows(responses.select("request_id"), [(1,), (8,)])


def test_publish_file_does_not_overwrite(spark, tmp_path):
    path = str(tmp_path / "new" / "note.json")
    publish_file(spark, path, "première")
    with pytest.raises(FileExistsError):
        publish_file(spark, path, "second")
    assert read_text(spark, path) == "première"


def test_scratch_folder_is_created_in_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(create_scratch_folder(spark, "test")).parent == Path(checkpoint_dir)
    with temporary_folder(spark, "test") as folder:
        assert exists(spark, folder)
    assert not exists(spark, folder) and exists(spark, checkpoint_dir)
