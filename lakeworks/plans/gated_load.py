"""Daily claims load that publishes a delivery only if it passes the data quality gate.

Pending deliveries are processed in one batch but gated independently. Outputs are partitioned by delivery and a run
overwrites only its own partitions, so rerunning after an interruption is idempotent. Tracking records are written
last. A delivery that passed is never reprocessed; one that failed is retried once its files change.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date, datetime
from typing import Literal

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import bit_xor, col, count, regexp_extract, xxhash64

from lakeworks.claims.checks import check_deliveries
from lakeworks.claims.feed import (
    DELIVERY_SCHEMA,
    PROCESSED_SCHEMA,
    count_outcomes,
    build_processed_claims,
    validate_claims,
)
from lakeworks.functions.dates import timestamp_literal, utc_now
from lakeworks.monitoring.tracker import RunTracker
from lakeworks.operators.batches import run_concurrently
from lakeworks.operators.dedup import keep_last
from lakeworks.operators.quarantine import rejected_rows
from lakeworks.operators.schemas import create_literal_df, create_empty_df
from lakeworks.quality.gate import MAX_QUARANTINE_RATE, apply_quality_gate
from lakeworks.sources.csv_files import read_csv
from lakeworks.sources.storage import (
    list_files,
    list_folder_entries,
    make_directory,
    materialize,
    overwrite_partitions,
    temporary_folder,
)
from lakeworks.tables.versioned import VersionedTable

log = logging.getLogger(__name__)

JOB_NAME = "claims_gated_load"
TRACKING_SCHEMA = (
    "delivered_on date, attempt int, files_digest long, input_rows long, quarantined_rows long, output_rows long, "
    "quarantine_reasons map<string, long>, quarantine_rate double, gate_passed boolean, gate_failure string, "
    "run_at timestamp_ntz"
)
_DELIVERY_COLUMN = "delivered_on"


@dataclass(frozen=True)
class GatedLoad:
    """Configuration for the load. A delivery is a complete directory ``<landing_path>/delivered_on=<yyyy-MM-dd>``.

    If ``tracking_log`` is set, each delivery is also quality-checked and logged there as a run named after its date.
    ``multi_line`` is passed to ``read_csv``.
    """

    landing_path: str
    output_path: str
    policies_path: str | None = None
    max_quarantine_rate: float = MAX_QUARANTINE_RATE
    run_time: datetime = field(default_factory=utc_now)
    tracking_log: str | None = None
    multi_line: bool = True

    def path(
        self, table: Literal["quarantine", "staging", "target", "tracking"]
    ) -> str:
        """Return the path of the given output table."""
        return f"{self.output_path}/{table}"

    def folders(self, days: list[date]) -> list[str]:
        """Return the landing directories for the given delivery dates."""
        return [f"{self.landing_path}/{_DELIVERY_COLUMN}={day}" for day in days]


def run_gated_load(spark: SparkSession, job: GatedLoad) -> dict[date, bool]:
    """Process pending deliveries and return whether each one was loaded, keyed by delivery date.

    A failed delivery is reported on every run until it is corrected, but is reprocessed only when its files change.
    """
    previous_attempts = {
        record.delivered_on: record
        for record in _get_latest_attempts(spark, job).collect()
    }
    partition_specs = (
        name.partition("=") for name in list_folder_entries(spark, job.landing_path)
    )
    delivery_days = (
        date.fromisoformat(day)
        for column, _, day in partition_specs
        if column == _DELIVERY_COLUMN
    )
    pending_days = [
        day
        for day in delivery_days
        if day not in previous_attempts or not previous_attempts[day].gate_passed
    ]
    attempts = [
        (
            day,
            previous_attempts[day].attempt + 1 if day in previous_attempts else 1,
            digest,
        )
        for day, digest in _compute_file_digests(spark, job, pending_days).items()
        if day not in previous_attempts or previous_attempts[day].files_digest != digest
    ]
    gate_results = previous_attempts | _process_deliveries(spark, job, attempts)
    for failure in (
        gate_results[day] for day in pending_days if not gate_results[day].gate_passed
    ):
        log.warning("%s: %s", failure.delivered_on, _describe_failure(failure))
    return {day: gate_results[day].gate_passed for day in pending_days}


def read_deliveries(
    spark: SparkSession, path: str, schema: str = PROCESSED_SCHEMA
) -> DataFrame:
    """Read the claims from one of the load's output tables, which may be empty."""
    return spark.read.schema(f"{schema}, {_DELIVERY_COLUMN} date").parquet(
        make_directory(spark, path)
    )


def build_load_report(spark: SparkSession, job: GatedLoad) -> DataFrame:
    """Return each delivery's latest tracking record with ``loaded_rows``, its row count in the target table."""
    loaded_counts = (
        read_deliveries(spark, job.path("target"))
        .groupBy(_DELIVERY_COLUMN)
        .agg(count("*").alias("loaded_rows"))
    )
    return (
        _get_latest_attempts(spark, job)
        .join(loaded_counts, _DELIVERY_COLUMN, "left")
        .fillna({"loaded_rows": 0})
    )


def _get_latest_attempts(spark: SparkSession, job: GatedLoad) -> DataFrame:
    records = VersionedTable(spark, job.path("tracking")).read_or_empty(
        create_empty_df(spark, TRACKING_SCHEMA)
    )
    return keep_last(records, [_DELIVERY_COLUMN], ["attempt"])


def _compute_file_digests(
    spark: SparkSession, job: GatedLoad, days: list[date]
) -> dict[date, int]:
    """Hash each delivery's file metadata to detect added, removed or rewritten files."""
    if not days:
        return {}
    day = regexp_extract("path", f".*/{_DELIVERY_COLUMN}=([^/]+)/", 1).cast("date")
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return dict.fromkeys(days, 0) | dict(
        list_files(spark, job.folders(days)).groupBy(day).agg(digest).collect()
    )


def _process_deliveries(
    spark: SparkSession, job: GatedLoad, attempts: list[tuple[date, int, int]]
) -> dict[date, Row]:
    """Validate, gate and load deliveries given as (date, attempt number, file digest), and return the gate results."""
    days = [day for day, _, _ in attempts]
    if not days:
        log.info("No new or corrected delivery in %s", job.landing_path)
        return {}
    with _track_runs(spark, job, days) as trackers, temporary_folder(
        spark, "gated_load"
    ) as temp_dir:
        claims = read_csv(
            spark,
            job.folders(days),
            DELIVERY_SCHEMA,
            None,
            job.multi_line,
            basePath=job.landing_path,
        )
        policies = read_csv(spark, job.policies_path) if job.policies_path else None
        validated = materialize(
            validate_claims(claims, policies, job.run_time.date()),
            f"{temp_dir}/validated",
        )
        # An empty delivery has no metrics and fails the gate.
        deliveries = create_literal_df(
            spark, attempts, f"{_DELIVERY_COLUMN} date, attempt int, files_digest long"
        )
        counts = deliveries.join(
            count_outcomes(validated, _DELIVERY_COLUMN), _DELIVERY_COLUMN, "left"
        )
        gated = apply_quality_gate(counts, job.max_quarantine_rate).withColumn(
            "run_at", timestamp_literal(job.run_time)
        )
        tracking_records = spark.createDataFrame(gated.toArrow(), gated.schema)
        gate_results = {
            record.delivered_on: record for record in tracking_records.collect()
        }
        if trackers:
            _record_run_results(
                trackers, gate_results, check_deliveries(validated, policies).collect()
            )

        _publish(validated, gate_results, job)
        VersionedTable(spark, job.path("tracking")).append(tracking_records.coalesce(1))
    for day, tracker in trackers.items():
        if gate_results[day].gate_passed:
            tracker.complete()
        else:
            tracker.fail(_describe_failure(gate_results[day]))
    return gate_results


def _publish(
    validated: DataFrame, gate_results: dict[date, Row], job: GatedLoad
) -> None:
    spark = validated.sparkSession

    def write_partitions(
        df: DataFrame, table: Literal["quarantine", "staging"], count_column: str
    ) -> None:
        overwrite_partitions(df, job.path(table), _DELIVERY_COLUMN)
        # A corrected delivery may have no rows for this table, so clear its stale partition explicitly.
        for day in (
            day
            for day, gate_result in gate_results.items()
            if not gate_result[count_column]
        ):
            df.drop(_DELIVERY_COLUMN).limit(0).write.parquet(
                f"{job.path(table)}/{_DELIVERY_COLUMN}={day}", mode="overwrite"
            )

    run_concurrently(
        spark,
        lambda: write_partitions(
            rejected_rows(validated, job.run_time), "quarantine", "quarantined_rows"
        ),
        lambda: write_partitions(
            build_processed_claims(validated, job.run_time, _DELIVERY_COLUMN),
            "staging",
            "output_rows",
        ),
    )
    passed_gate = col(_DELIVERY_COLUMN).isin(
        [day for day, gate_result in gate_results.items() if gate_result.gate_passed]
    )
    overwrite_partitions(
        read_deliveries(spark, job.path("staging")).filter(passed_gate),
        job.path("target"),
        _DELIVERY_COLUMN,
    )


@contextmanager
def _track_runs(
    spark: SparkSession, job: GatedLoad, days: list[date]
) -> Iterator[dict[date, RunTracker]]:
    """Start a run for each delivery if tracking is enabled. An exception in the block marks them all as failed."""
    trackers = {
        day: RunTracker(spark, job.tracking_log, JOB_NAME, str(day))
        for day in days
        if job.tracking_log
    }
    for tracker in trackers.values():
        tracker.start()
    try:
        yield trackers
    except Exception as error:
        for tracker in trackers.values():
            tracker.fail(f"{type(error).__name__}: {error}")
        raise


def _record_run_results(
    trackers: dict[date, RunTracker],
    gate_results: dict[date, Row],
    check_results: list[Row],
) -> None:
    for day, tracker in trackers.items():
        totals = {
            name: gate_results[day][name]
            for name in ("input_rows", "quarantined_rows", "output_rows")
        }
        tracker.update_metrics(totals | (gate_results[day].quarantine_reasons or {}))
        tracker.add_quality_results(
            result for result in check_results if result.delivered_on == day
        )


def _describe_failure(gate_result: Row) -> str:
    return f"The gate failed on {gate_result.gate_failure}; rejected rows: {gate_result.quarantine_reasons}"
