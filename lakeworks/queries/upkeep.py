"""Table maintenance queries: upserts, updates, schema evolution, time travel and clustering."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lakeworks.functions import money
from lakeworks.operators.batches import split_batches, union_all
from lakeworks.records.upserts import upsert_changed, upsert_latest
from lakeworks.sources.datasets import read_table
from lakeworks.tables.catalog import Database
from lakeworks.tables.changes import delete_from, update_table
from lakeworks.tables.layout import cluster
from lakeworks.tables.versioned import Version, VersionedTable


def _merge_daily_batches(
    spark: SparkSession, data_dir: str, upsert: Callable[..., Version]
) -> DataFrame:
    records_df = read_table(spark, data_dir, "record_batches")
    table = VersionedTable.scratch(spark, "records")
    for _, batch_df in split_batches(records_df, "batch_date"):
        upsert(table, batch_df)
    return table.read_or_empty(records_df)


def latest_wins_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily batches, keeping the most recently updated record per ID, and return the rows sorted by ID."""
    return (
        _merge_daily_batches(spark, data_dir, upsert_latest)
        .select("id", "value", "updated_at")
        .orderBy("id")
    )


def merge_when_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily batches, updating an existing row only if its value changed."""
    return _merge_daily_batches(spark, data_dir, upsert_changed).select(
        "id", "value", "updated_at", "batch_date"
    )


def cents_to_dollars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's value in cents and in dollars."""
    cents = col("value")
    return read_table(spark, data_dir, "record_batches").select(
        "id",
        "batch_date",
        cents.alias("amount_cents"),
        money.cents_to_dollars(cents).alias("amount_dollars"),
    )


def _write_and_reverse_failed(payments_df: DataFrame) -> VersionedTable:
    table = VersionedTable.scratch(payments_df.sparkSession, "gateway_payments")
    table.overwrite(payments_df)
    update_table(table, col("status") == "failed", {"status": lit("reversed")})
    return table


def reverse_failed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the gateway payments, then mark the failed ones as reversed."""
    return _write_and_reverse_failed(
        read_table(spark, data_dir, "gateway_transactions")
    ).read()


def _write_update_and_delete(spark: SparkSession, data_dir: str) -> VersionedTable:
    table = _write_and_reverse_failed(
        read_table(spark, data_dir, "gateway_transactions").drop("arrival_no")
    )
    delete_from(table, col("amount") <= 0)
    return table


def read_as_of_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write, update and delete from a payments table, then time travel to the two versions before the delete."""
    table = _write_update_and_delete(spark, data_dir)
    return union_all(
        table.read(version).select(
            lit(version).cast("long").alias("table_version"), "*"
        )
        for version in (0, 1)
    )


def version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write, update and delete from a payments table, then return its version history."""
    return _write_update_and_delete(spark, data_dir).history()


def append_with_new_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bank payments, add ``transaction_type`` to the schema, and append the gateway payments."""
    database = Database.scratch(spark, "payments")
    database.replace(
        "payments",
        read_table(spark, data_dir, "bank_transactions").drop(
            "source_file", "arrival_no"
        ),
    )
    database.add_columns("payments", "transaction_type string")
    return database.append(
        "payments",
        read_table(spark, data_dir, "gateway_transactions").drop("arrival_no"),
    )


def cluster_claims_by_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the claims, cluster them by policy and date, and return each claim with its data file name."""
    table = VersionedTable.scratch(spark, "claims")
    table.overwrite(read_table(spark, data_dir, "raw_claims"))
    cluster(table, ["policy_id", "claim_date"])
    claims_df = table.read()
    return claims_df.select(
        "claim_id",
        "policy_id",
        "claim_date",
        "claim_amount",
        "arrival_no",
        "_metadata.file_name",
    )
