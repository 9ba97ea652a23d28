"""Dashboard queries for job runs and user activity."""

from pyspark.sql import DataFrame, SparkSession

from lakeworks.activity import users
from lakeworks.monitoring import runs
from lakeworks.sources.datasets import read_table
from lakeworks.tables.versioned import VersionedTable


def job_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert one audit record per job run and return its status, timings, quality result and error message."""
    audit = runs.upsert_audit_records(
        VersionedTable.scratch(spark, "run_audit"),
        read_table(spark, data_dir, "tracker_calls"),
    )
    return audit.drop("metrics", "quality_results")


def failed_job_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failed runs that were not restarted, with failure time and error message, for on-call triage."""
    failed = runs.failed_runs(
        runs.build_audit_records(read_table(spark, data_dir, "tracker_calls"))
    )
    return failed.select(
        *runs.RUN_KEYS, "end_time", "duration_seconds", "error_message"
    )


def job_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value of each metric per run."""
    return runs.get_latest_metrics(read_table(spark, data_dir, "tracker_calls"))


def job_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count runs, failures and restarts per job and day."""
    return runs.compute_daily_health(read_table(spark, data_dir, "tracker_calls"))


def quality_check_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily failure counts for each recorded quality check."""
    return runs.compute_check_trends(read_table(spark, data_dir, "tracker_calls"))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact count of distinct users per day."""
    return users.count_daily_active_users(read_table(spark, data_dir, "events"))


def dau_rolling_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily active users with a rolling average over the last three days with events, ordered by date."""
    return users.with_rolling_average(daily_active_users(spark, data_dir))


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per day and trailing three-day window, for use when exact counts are too expensive."""
    return users.estimate_active_users(read_table(spark, data_dir, "events"))
