"""Aggregate tracker calls into per-run state.

Calls are applied in ``call_id`` order. Latest values are computed with aggregations, so replaying calls is
idempotent and a run with millions of calls is never collected into a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    create_map,
    forall,
    inline,
    lit,
    map_from_entries,
    max_by,
    min_by,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
)

from lakeworks.functions.dates import seconds_between
from lakeworks.operators.joins import skew_safe_join
from lakeworks.tables.changes import merge_into
from lakeworks.tables.versioned import VersionedTable

RUN_KEYS = ["job_name", "run_id"]
_TERMINAL_CALL_TYPES = ("complete", "fail")


def _call_id_if_type(*call_types: str) -> Column:
    return when(col("call_type").isin(*call_types), col("call_id"))


def _last_call_value(value: Column | str, *call_types: str) -> Column:
    """Return an aggregate for ``value`` on the run's latest call of the given types, or null if there is none."""
    return max_by(value, _call_id_if_type(*call_types))


def _latest_status() -> Column:
    """Return an aggregate for the run's status, based on its latest start, complete or fail call."""
    latest_call_id = F.max(_call_id_if_type("start", *_TERMINAL_CALL_TYPES))
    return (
        when(latest_call_id == F.max(_call_id_if_type("complete")), "completed")
        .when(latest_call_id == F.max(_call_id_if_type("fail")), "failed")
        .when(latest_call_id.isNotNull(), "running")
        .otherwise("initialized")
    )


def _latest_quality_results() -> Column:
    """Return an aggregate for the latest quality call's results (empty if null), or null if there is no such call."""
    return _last_call_value(coalesce("quality_results", array()), "quality").alias(
        "quality_results"
    )


def get_latest_metrics(calls: DataFrame) -> DataFrame:
    """Return the latest value of each metric for each run, even if that value is null."""
    return (
        calls.filter("call_type = 'metrics'")
        .select(*RUN_KEYS, "call_id", posexplode("metrics").alias("position", "entry"))
        .filter("entry.metric_name IS NOT NULL")
        .groupBy(*RUN_KEYS, "entry.metric_name")
        .agg(
            max_by("entry.metric_value", struct("call_id", "position")).alias(
                "metric_value"
            )
        )
    )


def _get_attempt_start_times(calls: DataFrame) -> DataFrame:
    """Return the start time of each run's latest finished attempt, ignoring any later restart."""
    end_calls = (
        calls.filter(col("call_type").isin(*_TERMINAL_CALL_TYPES))
        .groupBy(*RUN_KEYS)
        .agg(F.max("call_id").alias("end_id"))
    )
    start_calls = calls.filter("call_type = 'start'").select(
        *RUN_KEYS, "call_id", "called_at"
    )
    starts_before_end = skew_safe_join(
        start_calls, end_calls, RUN_KEYS, "inner"
    ).filter("call_id < end_id")
    return starts_before_end.groupBy(*RUN_KEYS).agg(
        max_by("called_at", "call_id").alias("attempt_start")
    )


def build_audit_records(calls: DataFrame) -> DataFrame:
    """Build one audit record per run: status, timings, quality outcome, error, metrics and latest check results."""
    run_states = calls.groupBy(*RUN_KEYS).agg(
        _latest_status().alias("status"),
        min_by("called_at", "call_id").alias("created_at"),
        _last_call_value("called_at", "start").alias("start_time"),
        _last_call_value("called_at", *_TERMINAL_CALL_TYPES).alias("end_time"),
        _last_call_value("error_message", "fail").alias("error_message"),
        _latest_quality_results(),
    )
    # Metrics are deduplicated first, so this collects only one entry per run and metric name.
    metric_entries = sort_array(collect_list(struct("metric_name", "metric_value")))
    metrics = (
        get_latest_metrics(calls)
        .groupBy(*RUN_KEYS)
        .agg(map_from_entries(metric_entries).alias("metrics"))
    )
    return (
        run_states.join(_get_attempt_start_times(calls), RUN_KEYS, "left")
        .join(metrics, RUN_KEYS, "left")
        .select(
            *RUN_KEYS,
            "status",
            "created_at",
            "start_time",
            "end_time",
            seconds_between(col("attempt_start"), col("end_time")).alias(
                "duration_seconds"
            ),
            array_size("quality_results").alias("quality_checks"),
            forall(
                "quality_results", lambda result: result["passed"].eqNullSafe(True)
            ).alias("quality_passed"),
            "error_message",
            coalesce("metrics", create_map()).alias("metrics"),
            "quality_results",
        )
    )


def upsert_audit_records(audit_table: VersionedTable, calls: DataFrame) -> DataFrame:
    """Upsert each run's audit record and return the table. ``calls`` must contain every call for those runs."""
    merge_into(audit_table, build_audit_records(calls), RUN_KEYS)
    return audit_table.read()


def failed_runs(audit_records: DataFrame) -> DataFrame:
    """Return the audit records of runs that failed and were not restarted."""
    return audit_records.filter("status = 'failed'")


def compute_daily_health(calls: DataFrame) -> DataFrame:
    """Compute outcome counts, restarted runs and the failure rate of finished runs, by job and first-call date."""
    runs = calls.groupBy(*RUN_KEYS).agg(
        min_by("called_at", "call_id").cast("date").alias("run_date"),
        _latest_status().alias("status"),
        (F.min(_call_id_if_type("start")) < F.max(_call_id_if_type("start"))).alias(
            "was_restarted"
        ),
    )
    completed_count, failed_count = (
        count_if(col("status") == status) for status in ("completed", "failed")
    )
    return runs.groupBy("job_name", "run_date").agg(
        count("*").alias("run_count"),
        completed_count.alias("completed_runs"),
        failed_count.alias("failed_runs"),
        (count("*") - completed_count - failed_count).alias("unfinished_runs"),
        count_if("was_restarted").alias("restarted_runs"),
        try_divide(failed_count, completed_count + failed_count).alias("failure_rate"),
    )


def compute_check_trends(calls: DataFrame) -> DataFrame:
    """Compute daily execution, failure and row counts for each check, using each run's latest quality call."""
    latest_results = (
        calls.filter("call_type = 'quality'")
        .groupBy(*RUN_KEYS)
        .agg(
            _last_call_value("called_at", "quality").cast("date").alias("check_date"),
            _latest_quality_results(),
        )
    )
    rows_checked, rows_failed = (
        coalesce(F.sum(name), lit(0)) for name in ("rows_checked", "rows_failed")
    )
    return (
        latest_results.select("check_date", inline(array_compact("quality_results")))
        .groupBy("check_date", "check_name")
        .agg(
            count("*").alias("times_run"),
            count_if(~col("passed").eqNullSafe(True)).alias("times_failed"),
            rows_checked.alias("rows_checked"),
            rows_failed.alias("rows_failed"),
            try_divide(rows_failed, rows_checked).alias("failed_row_rate"),
        )
    )
