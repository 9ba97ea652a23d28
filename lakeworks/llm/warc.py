"""A content-addressed web archive, with import from and export to WARC files (ISO 28500).

An archive is a folder of two Parquet tables. ``payloads`` stores the deduplicated payloads, keyed by SHA-256.
``headers`` stores, per record, the exact bytes that precede the payload and that payload's SHA-256. Joining the
two reconstructs every record byte for byte.
"""

import io
import re
from collections.abc import Iterator
from datetime import datetime
from itertools import batched
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    format_string,
    get,
    length,
    lit,
    lower,
    lpad,
    make_valid_utf8,
    md5,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    sha1,
    sha2,
    split,
    struct,
    substring_index,
    transform,
    translate,
    trim,
    when,
)

from lakeworks.functions.dates import utc_now
from lakeworks.llm.arrow import prepare_session, session_settings
from lakeworks.operators.joins import splittable_join
from lakeworks.sources.storage import materialize, temporary_folder

_LINE_END = "\r\n"
_BLANK_LINE = "\r\n\r\n"
# Spark's base-32 digits, and the RFC 4648 alphabet used for WARC digests.
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d+)", re.IGNORECASE | re.MULTILINE
)
_HTTP_CONTENT_TYPE = re.compile(
    rb"^content-type:[ \t]*application/http", re.IGNORECASE | re.MULTILINE
)
_RECORDS_PER_BATCH = 64
# A record's offset depends on the lengths of all preceding records, so a file must not be split across tasks.
_ONE_FILE_PER_TASK_CONF = dict.fromkeys(
    ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"], 1 << 40
)


class ArchiveError(ValueError):
    """Raised for an invalid WARC file or a payload digest collision."""


def archive_pages(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new archive at ``path``.

    The payload is the UTF-8 encoded html. Among identical payloads of at least ``min_revisit_bytes``, the page with the
    largest id becomes the response record and the rest become revisit records. Null ids sort lowest, and ties or
    duplicate rows yield exactly one response. Null html is treated as empty, a null url becomes ``about:blank``, and
    control characters in a url are percent-encoded. Other columns are ignored; empty input produces an empty archive.
    """
    payload = coalesce("html", lit("")).cast("binary")
    metadata = pages.select(
        "page_id",
        _encode_target_uri(col("url")).alias("uri"),
        monotonically_increasing_id().alias("serial"),
        sha2(payload, 256).alias("sha256"),
        payload_digest(payload).alias("digest"),
        length(payload).alias("size"),
    )
    with temporary_folder(pages.sparkSession, "captures") as folder:
        captures = materialize(metadata, f"{folder}/captures").withColumn(
            "record_id", _build_record_id()
        )
        latest_capture = F.max(struct("page_id", "uri", "serial", "record_id")).alias(
            "original"
        )
        originals = (
            captures.filter(col("size") >= min_revisit_bytes)
            .groupBy("sha256")
            .agg(latest_capture)
        )
        is_response = coalesce(col("serial") == col("original.serial"), lit(True))
        headers = splittable_join(captures, originals, ["sha256"]).select(
            _build_page_header(is_response, captured_at or utc_now()).alias("header"),
            is_response.alias("holds_payload"),
            "sha256",
        )
        _write_archive(headers, pages.select(payload.alias("payload")), path)


def archive_files(spark: SparkSession, files: str | list[str], path: str) -> None:
    """Import the records of WARC files into a new archive at ``path``. Gzipped files must be named ``*.gz``.

    Each file is streamed through one task that buffers only a few records at a time, so files may be of any size.
    An empty file yields no records, and an invalid WARC file fails the job.
    """
    prepare_session(spark)
    lines = spark.read.text(files, lineSep="\n").select(col("value").cast("binary"))
    with temporary_folder(spark, "records") as folder:
        with session_settings(spark, _ONE_FILE_PER_TASK_CONF):
            records = materialize(
                lines.mapInArrow(_split_file, "header binary, payload binary"),
                f"{folder}/records",
            )
        headers = records.select(
            "header",
            lit(True).alias("holds_payload"),
            sha2("payload", 256).alias("sha256"),
        )
        _write_archive(headers, records.select("payload"), path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Return each raw WARC ``record`` with its header ``fields`` (see ``field``) and its ``payload``.

    Archived pages include the full payload even for revisit records. Every payload is verified against its
    digest, and a corrupt or missing payload fails the job.
    """
    valid_payloads = spark.read.parquet(f"{path}/payloads").filter(
        sha2("payload", 256) == col("sha256")
    )
    error_message = concat(lit("This payload is damaged or missing: "), "sha256")
    payload = coalesce("payload", raise_error(error_message))
    block = when(col("holds_payload"), payload).otherwise(lit(b""))
    lines = substring_index(
        make_valid_utf8(col("header").cast("string")), _BLANK_LINE, 1
    )
    return splittable_join(
        spark.read.parquet(f"{path}/headers"), valid_payloads, ["sha256"]
    ).select(
        concat("header", block, lit(_BLANK_LINE.encode())).alias("record"),
        _fields(lines).alias("fields"),
        payload.alias("payload"),
    )


def export_files(
    records: DataFrame,
    path: str,
    records_per_file: int = 10_000,
    compression: str = "gzip",
) -> None:
    """Write the ``record`` column to a new folder of WARC files. Compression is per file; ``none`` disables it."""
    unterminated = (
        col("record").substr(lit(1), length("record") - len(_BLANK_LINE)).cast("string")
    )
    writer = records.select(unterminated).write.option(
        "maxRecordsPerFile", records_per_file
    )
    writer.text(path, compression=compression, lineSep=_BLANK_LINE)


def field(name: str) -> Column:
    """Return the first value of a header in the ``fields`` column of ``read_archive``, or null if absent."""
    return get(F.filter("fields", lambda entry: entry["name"] == name.lower()), 0)[
        "value"
    ]


def payload_digest(payload: Column) -> Column:
    """Return the base32-encoded SHA-1 of a binary column, converting 40 bits at a time."""
    hex_chunks = regexp_extract_all(sha1(payload), lit(".{10}"), 0)
    digits = array_join(
        transform(hex_chunks, lambda chunk: lpad(conv(chunk, 16, 32), 8, "0")), ""
    )
    return translate(digits, _SPARK_DIGITS, _BASE32_DIGITS)


def _write_archive(headers: DataFrame, payloads: DataFrame, path: str) -> None:
    """Write both archive tables, deduplicating payloads by content so that digest collisions are detected."""
    unique_payloads = materialize(
        payloads.distinct().select(sha2("payload", 256).alias("sha256"), "*"),
        f"{path}/payloads",
    )
    if (
        collision := unique_payloads.groupBy("sha256")
        .count()
        .filter("count > 1")
        .first()
    ):
        raise ArchiveError(f"Different payloads have the digest {collision.sha256}")
    # Write the headers last: reads require them, so an incomplete archive is never visible.
    headers.write.parquet(f"{path}/headers")


def _fields(lines: Column) -> Column:
    def parse_field(line: Column) -> Column:
        parts = split(line, ":", 2)
        return struct(lower(parts[0]).alias("name"), trim(parts[1]).alias("value"))

    return transform(
        F.filter(split(lines, _LINE_END), lambda line: line.contains(":")), parse_field
    )


def _encode_target_uri(url: Column) -> Column:
    def percent_encode(part: Column) -> Column:
        return when(
            part.rlike(r"^[\x00-\x20]"), format_string("%%%02X", F.ascii(part))
        ).otherwise(part)

    parts = split(
        coalesce(url, lit("about:blank")), r"(?=[\x00-\x20])|(?<=[\x00-\x20])"
    )
    return array_join(transform(parts, percent_encode), "")


def _build_record_id() -> Column:
    """Build a name-based UUID that is stable across reads of the materialized captures."""
    hex_digest = md5(concat_ws(" ", "sha256", "page_id", "uri", "serial"))
    return regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _build_page_header(is_response: Column, captured_at: datetime) -> Column:
    """Build the WARC and HTTP headers of a capture, omitting fields with null values."""
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": col("size"),
        },
    )
    date = lit(f"{captured_at:%Y-%m-%dT%H:%M:%SZ}")
    revisit_fields = {
        "WARC-Profile": lit(
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        ),
        "WARC-Refers-To": col("original.record_id"),
        "WARC-Refers-To-Target-URI": col("original.uri"),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": col("original.page_id"),
    }
    fields = {
        "WARC-Type": when(is_response, "response").otherwise("revisit"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": date,
        "WARC-Target-URI": col("uri"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "Page-ID": col("page_id"),
        **{name: when(~is_response, value) for name, value in revisit_fields.items()},
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header)
        + when(is_response, col("size")).otherwise(0),
    }
    return concat(_format_header("WARC/1.1", fields), http_header).cast("binary")


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws(_LINE_END, lit(first_line), *lines, lit(_LINE_END))


class _LineBatchStream(io.RawIOBase):
    """A readable byte stream over Arrow batches of a file's lines."""

    def __init__(self, batches: Iterator[pa.RecordBatch]):
        self._batches = batches
        self._current = io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while (
            not (size := self._current.readinto(buffer))
            and (batch := next(self._batches, None)) is not None
        ):
            self._current = io.BytesIO(
                b"\n".join([*batch["value"].to_numpy(zero_copy_only=False), b""])
            )
        return size


def _split_file(lines: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for records in batched(
        _split_records(io.BufferedReader(_LineBatchStream(lines))), _RECORDS_PER_BATCH
    ):
        yield pa.record_batch(list(zip(*records)), ["header", "payload"])


def _split_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    """Yield each record's headers (including any HTTP headers) and payload."""
    blank_line = _BLANK_LINE.encode()
    while header := stream.readline():
        if not header.startswith(b"WARC/"):
            raise ArchiveError(f"A record cannot begin with {header[:40]!r}")
        while not header.endswith(blank_line) and (line := stream.readline()):
            header += line
        length_match = _CONTENT_LENGTH.search(header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if not length_match or stream.read(len(blank_line)) != blank_line:
            raise ArchiveError(
                f"This record does not end where its length says: {header[:200]!r}"
            )
        http_end = block.find(blank_line) if _HTTP_CONTENT_TYPE.search(header) else -1
        payload_start = 0 if http_end < 0 else http_end + len(blank_line)
        yield header + block[:payload_start], block[payload_start:]
