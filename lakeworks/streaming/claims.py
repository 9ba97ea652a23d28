"""Streaming jobs that process claims and maintain the claim fact table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lakeworks.claims.feed import (
    DELIVERY_SCHEMA,
    build_processed_claims,
    validate_claims,
)
from lakeworks.claims.incremental import build_current_facts
from lakeworks.claims.staging import LOAD_ORDER
from lakeworks.operators.batches import cached
from lakeworks.operators.changes import source_is_newer
from lakeworks.operators.quarantine import rejected_rows
from lakeworks.sources.csv_files import READ_OPTIONS
from lakeworks.streaming.files import for_each_batch, read_file_stream
from lakeworks.tables.changes import merge_into
from lakeworks.tables.versioned import VersionedTable


def read_claims_stream(spark: SparkSession, landing_path: str, **options) -> DataFrame:
    """Stream claims from the CSV files under ``<landing_path>/delivered_on=<yyyy-MM-dd>``."""
    return read_file_stream(
        spark, landing_path, "csv", DELIVERY_SCHEMA, **(READ_OPTIONS | options)
    )


def process_new_claims(
    claims: DataFrame,
    policies: DataFrame | None,
    output_path: str,
    quarantine_path: str,
    checkpoint: str,
    run_time: datetime,
) -> None:
    """Validate new claims and route them to the processed or quarantine Parquet table.

    Writes are idempotent: each batch has its own ``batch_id=`` partition in both tables, which a replay overwrites.
    """

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(
            validate_claims(batch_df, policies, run_time.date())
        ) as validated_df:
            processed_df = build_processed_claims(
                validated_df, run_time, "delivered_on"
            )
            processed_df.write.parquet(
                f"{output_path}/batch_id={batch_id}", mode="overwrite"
            )
            rejected_rows(validated_df, run_time).write.parquet(
                f"{quarantine_path}/batch_id={batch_id}", mode="overwrite"
            )

    for_each_batch(claims, checkpoint, process_batch)


def maintain_claim_facts(
    raw_claims: DataFrame,
    raw_policies: DataFrame,
    raw_customers: DataFrame,
    facts: VersionedTable,
    checkpoint: str,
) -> None:
    """Upsert one enriched fact per claim from its latest record, including late-arriving records.

    No high-water mark is used: facts retain their ``arrival_no`` and are updated only by a newer record.
    """

    def merge_batch(batch_df: DataFrame, batch_id: str) -> None:
        latest_df = build_current_facts(
            batch_df.filter("claim_id IS NOT NULL"),
            raw_policies,
            raw_customers,
            "arrival_no",
        )
        merge_into(
            facts,
            latest_df,
            ["claim_id"],
            update_when=source_is_newer(*LOAD_ORDER),
            batch_id=batch_id,
        )

    for_each_batch(raw_claims, checkpoint, merge_batch)
