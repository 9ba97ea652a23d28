"""Freshness and row count checks for source tables. Each check scans one column per table."""

from collections.abc import Mapping
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, count_if, lit, when

from lakeworks.functions.dates import (
    clock_hours_between,
    seconds_between,
    timestamp_literal,
)
from lakeworks.operators.batches import union_all
from lakeworks.quality.reports import with_overall_results


class RowCountBounds(NamedTuple):
    """Inclusive bounds on a table's expected row count."""

    min_rows: int
    max_rows: int


def _aggregate_per_table(
    tables: Mapping[str, DataFrame], *aggregates: Column
) -> DataFrame:
    return union_all(
        df.agg(lit(name).alias("table_name"), *aggregates)
        for name, df in tables.items()
    )


def _get_latest_load_times(tables: Mapping[str, DataFrame], column: str) -> DataFrame:
    return _aggregate_per_table(
        tables, F.max(column).cast("timestamp_ntz").alias("max_loaded_at")
    )


def check_freshness(
    tables: Mapping[str, DataFrame],
    run_time: datetime,
    warn_after: timedelta = timedelta(hours=24),
    error_after: timedelta = timedelta(hours=48),
    column: str = "loaded_at",
) -> DataFrame:
    """Return each table's latest load time, age and status (pass, warn or error). A missing load time is an error."""
    age_seconds = seconds_between(col("max_loaded_at"), timestamp_literal(run_time))
    status = (
        when(
            age_seconds.isNull() | (age_seconds > error_after.total_seconds()), "error"
        )
        .when(age_seconds > warn_after.total_seconds(), "warn")
        .otherwise("pass")
    )
    return _get_latest_load_times(tables, column).withColumns(
        {"age_seconds": age_seconds, "status": status}
    )


def check_table_age(
    tables: Mapping[str, DataFrame],
    run_time: datetime,
    max_age_hours: int = 24,
    column: str = "loaded_at",
) -> DataFrame:
    """Return the clock hours since each table's latest load, and whether it is fresh enough for downstream jobs."""
    age_hours = clock_hours_between(col("max_loaded_at"), timestamp_literal(run_time))
    is_fresh = (age_hours <= max_age_hours).eqNullSafe(True)
    return _get_latest_load_times(tables, column).select(
        "table_name", age_hours.alias("age_hours"), is_fresh.alias("is_fresh")
    )


def run_prechecks(
    tables: Mapping[str, DataFrame],
    bounds: Mapping[str, RowCountBounds],
    run_time: datetime,
    lookback: timedelta = timedelta(days=1),
    column: str = "loaded_at",
) -> DataFrame:
    """Return each table's recent and total row counts, along with the ``decision`` for the whole run.

    The decision is ``skip`` if no table has recent rows. Otherwise it is ``fail`` if any row count is out of
    bounds, or ``run`` if all are within bounds.
    """
    is_recent = col(column).cast("timestamp_ntz") > timestamp_literal(
        run_time - lookback
    )
    report_df = union_all(
        df.agg(
            lit(name).alias("table_name"),
            count_if(is_recent).alias("recent_rows"),
            count("*").alias("total_rows"),
            count("*").between(*bounds[name]).alias("within_bounds"),
        )
        for name, df in tables.items()
    )
    decision = (
        when(F.sum("recent_rows") == 0, "skip")
        .when(bool_and("within_bounds"), "run")
        .otherwise("fail")
    )
    return with_overall_results(report_df, decision=decision)
