"""Date and time helpers. All timestamps are ``timestamp_ntz`` in UTC, independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import datediff, hour, lit, trunc, when


def as_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to a naive UTC datetime. Naive inputs are assumed to be in UTC already."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime, the default run time for all jobs."""
    return as_utc(datetime.now(UTC))


def format_run_label(run_time: datetime) -> str:
    """Format ``run_time`` as a path-safe label that sorts chronologically."""
    return f"{run_time:%Y%m%dT%H%M%S%f}"


def timestamp_literal(dt: datetime) -> Column:
    """Return ``dt`` as a UTC ``timestamp_ntz`` literal. Plain ``F.lit`` would interpret it in the system time zone."""
    return lit(as_utc(dt).isoformat()).cast("timestamp_ntz")


def strict_date(text: Column) -> Column:
    """Parse a valid date in exactly ``yyyy-MM-dd`` format, returning null otherwise."""
    return when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date"))


def lenient_date(text: Column) -> Column:
    """Parse a year-month-day date, returning null if invalid.

    Accepts surrounding whitespace, single-digit or missing fields, and a trailing time.
    """
    return text.try_cast("date")


def month_start(date_col: Column) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time in fractional seconds, negative if ``end`` precedes ``start``."""
    return (end - start).cast("decimal(20,6)").cast("double")


def clock_hours_between(start: Column, end: Column) -> Column:
    """Count the hour boundaries crossed from ``start`` to ``end``: 05:59 to 06:00 is 1."""
    return (
        datediff(end.cast("date"), start.cast("date")).cast("long") * 24
        + hour(end)
        - hour(start)
    )
