"""Tests for run tracking and the audit records built from tracker calls."""

from datetime import datetime, timedelta

import pytest

from lakeworks.monitoring import runs
from lakeworks.monitoring.tracker import CALL_SCHEMA, RunTracker, read_calls
from lakeworks.quality.checker import QualityChecker
from tests.support import assert_rows


def test_tracked_run_is_audited_and_rerun_upserts_record(spark, frame, table, tmp_path):
    log_path = str(tmp_path / "calls")
    RunTracker(spark, log_path, "other", "monday")
    with pytest.raises(ZeroDivisionError), RunTracker(
        spark, log_path, "load", "monday"
    ) as tracker:
        tracker.update_metrics({"input_rows": 3, "output_rows": 0})
        report = (
            QualityChecker(frame("k string", (None,)))
            .not_null("k")
            .row_count()
            .report()
        )
        tracker.add_quality_results(report.collect())
        raise ZeroDivisionError("no rows")
    failed = runs.failed_runs(
        runs.upsert_audit_records(table, read_calls(spark, log_path))
    )
    assert_rows(
        failed.select("job_name", "quality_checks", "quality_passed"),
        [("load", 2, False)],
    )

    with RunTracker(spark, log_path, "load", "monday") as tracker:
        tracker.update_metrics({"output_rows": 2})
    assert tracker.audit_record().duration_seconds > 0
    audit = runs.upsert_audit_records(
        table, read_calls(spark, log_path).filter("job_name = 'load'")
    )
    assert_rows(
        audit.select("job_name", "status", "error_message", "metrics"),
        [
            (
                "load",
                "completed",
                "ZeroDivisionError: no rows",
                {"input_rows": 3, "output_rows": 2},
            ),
            ("other", "initialized", None, {}),
        ],
    )


def test_restart_preserves_end_time_and_duration_of_previous_attempt(frame):
    noon = datetime(2025, 1, 1, 12)
    events = [("start", 0), ("start", 10), ("fail", 12.5), ("start", 5)]
    calls = [
        {
            "call_id": i,
            "job_name": "j",
            "run_id": "r",
            "call_type": kind,
            "called_at": noon + timedelta(seconds=offset),
        }
        for i, (kind, offset) in enumerate(events)
    ]
    replayed = frame(CALL_SCHEMA, *reversed(calls), *calls)
    record = runs.build_audit_records(replayed).select(
        "status", "start_time", "end_time", "duration_seconds"
    )
    assert_rows(
        record,
        [("running", noon + timedelta(seconds=5), noon + timedelta(seconds=12.5), 2.5)],
    )
    assert runs.compute_daily_health(replayed).first().restarted_runs == 1
    assert (
        runs.compute_daily_health(frame(CALL_SCHEMA, calls[0], calls[0]))
        .first()
        .restarted_runs
        == 0
    )
