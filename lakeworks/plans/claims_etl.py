"""Claims ETL job: read CSV files, quarantine invalid rows, then clean and load the rest."""

import logging
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lakeworks.claims.feed import (
    FEED_SCHEMA,
    FeedCounts,
    build_processed_claims,
    validate_claims,
)
from lakeworks.functions.dates import utc_now
from lakeworks.operators.batches import run_concurrently
from lakeworks.operators.quarantine import rejected_rows
from lakeworks.sources.csv_files import read_csv, write_csv
from lakeworks.sources.external import ExternalTable
from lakeworks.sources.storage import materialize, temporary_folder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ClaimsEtl:
    """Configuration for one run.

    If ``policies_path`` is unset, the unknown-policy check is skipped. If ``warehouse`` is set, the processed
    claims are also appended to it. ``multi_line`` is passed to ``read_csv``.
    """

    input_path: str
    output_path: str
    quarantine_path: str
    policies_path: str | None = None
    warehouse: ExternalTable | None = None
    run_time: datetime = field(default_factory=utc_now)
    multi_line: bool = True


@dataclass(frozen=True)
class ClaimsRunResult:
    """Row counts and start and end times of a completed run."""

    counts: FeedCounts
    job_start: datetime
    job_end: datetime


def run_claims_etl(spark: SparkSession, job: ClaimsEtl) -> ClaimsRunResult:
    """Overwrite the output and quarantine directories with this run's rows, parsing the input only once."""
    job_start = utc_now()
    claims = read_csv(
        spark,
        job.input_path,
        FEED_SCHEMA,
        multi_line=job.multi_line,
        recursiveFileLookup=True,
    )
    policies = read_csv(spark, job.policies_path) if job.policies_path else None
    with temporary_folder(spark, "claims_etl") as temp_dir:
        validated = materialize(
            validate_claims(claims, policies, job.run_time.date()),
            f"{temp_dir}/validated",
        )
        counts, _, _ = run_concurrently(
            spark,
            lambda: FeedCounts.of(validated),
            lambda: write_csv(
                rejected_rows(validated, job.run_time), job.quarantine_path
            ),
            lambda: _load(build_processed_claims(validated, job.run_time), job),
        )
    log.info("Claims from %s: %s", job.input_path, counts)
    return ClaimsRunResult(counts, job_start, utc_now())


def _load(processed: DataFrame, job: ClaimsEtl) -> None:
    write_csv(processed, job.output_path)
    if job.warehouse:
        job.warehouse.append(processed)
