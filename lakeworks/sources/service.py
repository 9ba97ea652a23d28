"""Clients that fetch a date range from a paginated JSON API. Each returns a response log with one row per request.

Failed requests stay in the log so that consumers can distinguish an error from an empty page.
"""

import json
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import date
from http import HTTPStatus
from http.client import HTTPException
from typing import Protocol
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, least, lit

# A later request for the same page has a higher request_id.
RESPONSE_SCHEMA = "request_id long, page_token string, http_status int, body string"
# The status logged when a request received no HTTP response.
NO_RESPONSE_STATUS = 0


class Service(Protocol):
    """Interface for fetching API responses by date range."""

    def fetch(self, start: date, end: date) -> DataFrame:
        """Return the responses from ``start`` to ``end``, inclusive, in ``RESPONSE_SCHEMA``."""


@dataclass(frozen=True)
class RecordedService:
    """Replays a response log that also includes the ``start_date`` and ``end_date`` of each request."""

    responses: DataFrame

    def fetch(self, start: date, end: date) -> DataFrame:
        """Return the recorded responses whose dates overlap the range."""
        overlaps = (col("start_date") <= end.isoformat()) & (
            col("end_date") >= start.isoformat()
        )
        return self.responses.where(overlaps).select(
            "request_id", "page_token", "http_status", "body"
        )


def send_request(
    request: Request, timeout_seconds: float = 60
) -> tuple[int, str | None]:
    """Send an HTTP request and return the response status and body."""
    try:
        with urlopen(request, timeout=timeout_seconds) as response:
            return response.status, response.read().decode(errors="replace")
    except HTTPError as error:
        return error.code, None
    except (OSError, HTTPException):
        return NO_RESPONSE_STATUS, None


def _is_retryable(status: int, body: str | None) -> bool:
    """Return whether the request hit a connection error, timeout, rate limit, server error or truncated JSON body."""
    if status != HTTPStatus.OK:
        return (
            status
            in (
                NO_RESPONSE_STATUS,
                HTTPStatus.REQUEST_TIMEOUT,
                HTTPStatus.TOO_MANY_REQUESTS,
            )
            or status >= 500
        )
    try:
        json.loads(body or "")
    except ValueError:
        return True
    return False


@dataclass(frozen=True)
class Endpoint:
    """An API endpoint that accepts ``start`` and ``end`` dates, with its bearer token and retry policy."""

    url: str
    token: str = field(repr=False)
    attempts: int = 4
    first_wait_seconds: float = 1.0
    send: Callable[[Request], tuple[int, str | None]] = send_request

    def ask(self, start: date, end: date) -> Iterator[tuple[int, str, int, str | None]]:
        """Fetch one page, retrying transient errors with exponential backoff. Yield one log row per attempt."""
        request = Request(f"{self.url}?{urlencode({'start': start, 'end': end})}")
        request.add_unredirected_header("Authorization", f"Bearer {self.token}")
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.first_wait_seconds * 2 ** (attempt - 1))
            status, body = self.send(request)
            yield start.toordinal() * self.attempts + attempt, f"{start}/{end}", status, body
            if not _is_retryable(status, body):
                return

    def ask_all(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Yield the response log for each (start, end) row, holding one page in memory at a time."""
        for pages_pdf in batches:
            for start, end in pages_pdf.itertuples(index=False):
                yield pd.DataFrame(self.ask(start, end))


@dataclass(frozen=True)
class HttpService:
    """Fetches one page per date interval on the executors, with at most ``connections`` concurrent requests."""

    spark: SparkSession
    endpoint: Endpoint
    days_per_page: int = 7
    connections: int = 16

    def fetch(self, start: date, end: date) -> DataFrame:
        """Return the responses for the range. Materialize the result, since every action calls the API again."""
        offsets_df = self.spark.range(
            0, (end - start).days + 1, self.days_per_page, self.connections
        )
        page_start = date_add(lit(start), col("id").cast("int"))
        page_end = least(date_add(page_start, self.days_per_page - 1), lit(end))
        pages_df = offsets_df.select(page_start.alias("start"), page_end.alias("end"))
        return pages_df.mapInPandas(self.endpoint.ask_all, RESPONSE_SCHEMA)
