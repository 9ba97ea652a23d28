"""Ingestion queries for external claims sources: the CSV feed and the claims API."""

import logging
from collections.abc import Sequence
from datetime import date, datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lakeworks.claims import api, feed
from lakeworks.claims.reports import reconcile_feed
from lakeworks.operators.quarantine import count_by_reason, rejected_rows
from lakeworks.plans.api_load import ApiLoad
from lakeworks.quality.gate import apply_quality_gate
from lakeworks.sources.csv_files import read_csv, write_csv
from lakeworks.sources.datasets import RUN_TIME, read_table
from lakeworks.sources.external import ExternalTable
from lakeworks.sources.service import RecordedService
from lakeworks.sources.storage import create_scratch_folder
from lakeworks.tables.catalog import Database

log = logging.getLogger(__name__)

# Default cutoff dates for the incremental feed and API loads. A later load picks up the remaining data.
EARLIER_APPEND_DAYS = (date(2025, 6, 23),)
EARLIER_FETCH_DAYS = (date(2024, 12, 31),)


def _read_validated_claims(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    claims, policies = (
        read_table(spark, data_dir, name) for name in ("claim_feed", "raw_policies")
    )
    return feed.validate_claims(claims, policies, run_time.date())


def claims_etl_quarantine(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Write rejected feed rows to CSV with their raw values, parsed values and first failed validation rule."""
    quarantine_dir = f"{create_scratch_folder(spark, 'claims_etl')}/quarantine"
    write_csv(
        rejected_rows(
            _read_validated_claims(spark, data_dir, run_time).drop("delivered_on"),
            run_time,
        ),
        quarantine_dir,
    )
    return read_csv(spark, quarantine_dir, feed.REJECTED_SCHEMA)


def claims_etl_metrics(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the feed's input, clean, quarantined and output row counts, plus rejection counts by reason."""
    return feed.compute_outcome_metrics(
        _read_validated_claims(spark, data_dir, run_time)
    )


def quarantine_reason_counts(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Count rejected rows by delivery date and reason to help diagnose problems in upstream files."""
    return count_by_reason(
        rejected_rows(_read_validated_claims(spark, data_dir, run_time), run_time),
        "delivered_on",
    )


def quality_gate(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the quality gate result and failure reason for each delivery without loading any data."""
    counts = feed.count_outcomes(
        _read_validated_claims(spark, data_dir, run_time), "delivered_on"
    )
    return apply_quality_gate(counts.drop("quarantine_reasons"))


def claims_warehouse_append(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    load_days: Sequence[date] = EARLIER_APPEND_DAYS,
) -> DataFrame:
    """Append valid claims in batches to a Parquet table that simulates the warehouse.

    The final append has no connection options, so it is a no-op.
    """
    warehouse = ExternalTable(
        "raw.feed_claims",
        "parquet",
        {"path": f"{create_scratch_folder(spark, 'external')}/claims"},
    )
    claims, policies = (
        read_table(spark, data_dir, name) for name in ("claim_feed", "raw_policies")
    )
    for prev_cutoff, cutoff in pairwise([date.min, *load_days, date.max]):
        batch = claims.filter(
            (col("delivered_on") > prev_cutoff.isoformat())
            & (col("delivered_on") <= cutoff.isoformat())
        )
        processed = feed.build_processed_claims(
            feed.validate_claims(batch, policies, run_time.date()), run_time
        )
        warehouse.append(processed)
    ExternalTable(warehouse.name, warehouse.format).append(processed)
    return warehouse.read(spark).select(
        "claim_id", "policy_id", "claim_date", "claim_year", "is_high_value"
    )


def feed_warehouse_reconciliation(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Reconcile valid feed claims with the warehouse, flagging missing claims and amount mismatches."""
    processed = feed.build_processed_claims(
        _read_validated_claims(spark, data_dir, run_time), run_time
    )
    return reconcile_feed(processed, read_table(spark, data_dir, "raw_claims"))


def api_claims_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and store claims from the latest valid recorded response for each API page."""
    service = RecordedService(read_table(spark, data_dir, "claim_api_responses"))
    extract = api.extract_claims(
        service, date.min, date.max, Database.scratch(spark, "api")
    )
    if failed_page_count := extract.failed_pages.count():
        log.warning(
            "%d pages never gave a usable response; api_failed_pages lists them",
            failed_page_count,
        )
    return extract.claims


def api_claims_load(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    load_days: Sequence[date] = EARLIER_FETCH_DAYS,
) -> DataFrame:
    """Incrementally load recorded API responses and return the union of loaded and quarantined claims.

    The final run has no new data, so it writes nothing.
    """
    responses, policies = (
        read_table(spark, data_dir, name)
        for name in ("claim_api_responses", "raw_policies")
    )
    scratch_dir = create_scratch_folder(spark, "api_load")
    loader = ApiLoad(
        spark,
        ExternalTable(
            "raw.api_claims", "parquet", {"path": f"{scratch_dir}/warehouse"}
        ),
        scratch_dir,
    )
    earlier_snapshots = [
        responses.filter(col("fetched_at").cast("date") <= lit(cutoff))
        for cutoff in load_days
    ]
    for snapshot in (*earlier_snapshots, responses, responses):
        loader.run(RecordedService(snapshot), date.min, date.max, policies, run_time)
    rejected = api.select_parsed_values(loader.table("quarantine").read())
    claims = loader.destination.read(spark).unionByName(
        rejected, allowMissingColumns=True
    )
    return claims.select(
        "page_token",
        "item_no",
        "run_no",
        "claim_id",
        "policy_id",
        "claim_date",
        "claim_amount",
        "quarantine_reason",
    )


def api_failed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the API pages that need a retry, with their request count and last HTTP status."""
    return api.failed_pages(
        api.resolve_pages(read_table(spark, data_dir, "claim_api_responses"))
    )


def api_payload_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one message per claim in each valid response, with the response's declared and actual claim counts."""
    return api.build_payload_messages(
        read_table(spark, data_dir, "claim_api_responses")
    )
