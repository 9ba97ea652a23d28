"""Run tracking for jobs. Each tracker call is written as one small file in an append-only log."""

import json
import time
from collections.abc import Callable, Iterable, Mapping, Sequence
from types import TracebackType
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from lakeworks.functions.dates import format_run_label, utc_now
from lakeworks.monitoring.runs import build_audit_records
from lakeworks.sources.storage import make_directory, publish_file, generate_unique_name

CALL_SCHEMA = (
    "call_id long, job_name string, run_id string, call_type string, called_at timestamp_ntz, "
    "metrics array<struct<metric_name string, metric_value long>>, "
    "quality_results array<struct<check_name string, passed boolean, details string, "
    "rows_checked long, rows_failed long>>, error_message string"
)
_RESULT_FIELDS = ("check_name", "passed", "details", "rows_checked", "rows_failed")


class Findings(NamedTuple):
    """A job's metrics, quality check results and, if bad data caused it to fail, the failure reason."""

    metrics: Mapping[str, int]
    quality_results: Sequence[Row] = ()
    failure: str | None = None


def read_calls(spark: SparkSession, log_folder: str) -> DataFrame:
    """Read all calls from the tracking log in ``log_folder``."""
    return (
        spark.read.schema(CALL_SCHEMA)
        .option("recursiveFileLookup", True)
        .json(make_directory(spark, log_folder))
    )


class RunTracker:
    """Tracks a single job run.

    When used as a context manager, it records the start on entry and the success or error on exit::

        with RunTracker(spark, log_folder, "claims_etl") as tracker:
            tracker.update_metrics({"input_rows": 17})
    """

    def __init__(
        self,
        spark: SparkSession,
        log_folder: str,
        job_name: str,
        run_id: str | None = None,
    ):
        self.job_name = job_name
        self.run_id = run_id or format_run_label(utc_now())
        self._spark = spark
        self._folder = log_folder
        self._call_id = 0
        self._last_call = ""
        self._record("init")

    def start(self) -> None:
        """Mark the run as running."""
        self._record("start")

    def update_metrics(self, metrics: Mapping[str, int]) -> None:
        """Set the given metrics, leaving all others unchanged."""
        self._record(
            "metrics",
            metrics=[
                {"metric_name": name, "metric_value": value}
                for name, value in metrics.items()
            ],
        )

    def add_quality_results(self, results: Iterable[Row]) -> None:
        """Record check results, such as the rows of a ``QualityChecker`` report, replacing any earlier results."""
        entries = [
            {name: result[name] for name in _RESULT_FIELDS if name in result}
            for result in results
        ]
        self._record("quality", quality_results=entries)

    def complete(self) -> None:
        """Mark the run as completed."""
        self._record("complete")

    def fail(self, error_message: str) -> None:
        """Mark the run as failed."""
        self._record("fail", error_message=error_message)

    def track(self, job: Callable[[], Findings]) -> Findings:
        """Run a job and record its start, metrics, quality results and outcome, including any exception."""
        with self:
            report = job()
            self.update_metrics(report.metrics)
            if report.quality_results:
                self.add_quality_results(report.quality_results)
            if report.failure:
                self.fail(report.failure)
        return report

    def audit_record(self) -> Row:
        """Build this run's current audit record from the log, including earlier attempts."""
        is_current_run = (col("job_name") == self.job_name) & (
            col("run_id") == self.run_id
        )
        return build_audit_records(
            read_calls(self._spark, self._folder).filter(is_current_run)
        ).first()

    def __enter__(self) -> Self:
        self.start()
        return self

    def __exit__(
        self,
        kind: type | None,
        error: BaseException | None,
        traceback: TracebackType | None,
    ) -> None:
        if error is not None:
            self.fail(f"{type(error).__name__}: {error}")
        elif self._last_call != "fail":
            self.complete()

    def _record(self, call_type: str, **payload) -> None:
        # IDs are time-based, so a restarted run's calls sort after those of its previous attempt.
        self._call_id = max(time.time_ns(), self._call_id + 1)
        self._last_call, now = call_type, utc_now()
        call = {
            "call_id": self._call_id,
            "job_name": self.job_name,
            "run_id": self.run_id,
            "call_type": call_type,
        }
        path = f"{self._folder}/{now.date()}/{generate_unique_name(call_type)}.json"
        publish_file(
            self._spark,
            path,
            json.dumps({**call, "called_at": now.isoformat(), **payload}),
        )
