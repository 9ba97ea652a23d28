"""Bank and gateway payment queries for individual medallion layers and end-to-end pipelines."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lakeworks.operators.dedup import deduplicate
from lakeworks.payments import bank, disputes, gateway
from lakeworks.plans.medallion import BankMedallion, run_gateway_medallion
from lakeworks.quality.expectations import (
    ViolationAction,
    Expectation,
    publish_valid_batches,
)
from lakeworks.sources.datasets import RUN_TIME, read_table
from lakeworks.tables.catalog import Database

# Drop rows without a positive amount. Fail the whole file if it contains a currency that cannot be converted.
PAYMENT_EXPECTATIONS = (
    Expectation("valid_amount", "amount > 0", ViolationAction.DROP_ROW),
    Expectation(
        "valid_currency",
        "currency IN ('BRL', 'USD', 'EUR')",
        ViolationAction.FAIL_BATCH,
    ),
)


def _build_bank_bronze(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    return bank.to_bronze(read_table(spark, data_dir, "bank_transactions"), run_time)


def _build_bank_silver(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    return bank.to_silver(_build_bank_bronze(spark, data_dir, run_time), run_time)


def _write_scratch_table(table: str, rows: DataFrame) -> DataFrame:
    return Database.scratch(rows.sparkSession, "payments").replace(table, rows)


def bank_bronze(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Write raw bank payments to bronze with their source file and ingestion timestamp."""
    return _write_scratch_table(
        "bank_bronze", _build_bank_bronze(spark, data_dir, run_time)
    ).drop("arrival_no")


def bank_silver(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Write each bank payment's earliest record to silver, if valid, with a parsed date and USD amount."""
    return _write_scratch_table(
        "bank_silver", _build_bank_silver(spark, data_dir, run_time)
    )


def gold_customer_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each bank customer's total and average amount, date range, and distinct method and bank counts."""
    return _write_scratch_table(
        "gold_customer_transactions",
        bank.build_customer_summary(_build_bank_silver(spark, data_dir)),
    )


def gold_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bank payment counts and USD volume by date and method, and return them sorted by those keys."""
    return _write_scratch_table(
        "gold_daily_volume", bank.daily_volume(_build_bank_silver(spark, data_dir))
    ).orderBy(*bank.DAILY_KEYS)


def customer_volume_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all bank customers by descending USD volume."""
    return bank.rank_customers(_build_bank_silver(spark, data_dir))


def layer_reconciliation(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the bronze, silver and filtered-out row counts for bank payments."""
    bronze_df = _build_bank_bronze(spark, data_dir, run_time)
    return bank.reconcile_layers(bronze_df, bank.to_silver(bronze_df, run_time))


def silver_drop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each bank's payments by outcome: kept in silver, or the reason they were dropped."""
    return bank.count_drop_reasons(_build_bank_bronze(spark, data_dir))


def dedup_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bank payments, keeping one arbitrary row intact per transaction ID."""
    return deduplicate(
        read_table(spark, data_dir, "bank_transactions").drop("source_file"),
        ["transaction_id"],
    )


def bank_medallion(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the bank medallion pipeline, merge transaction updates into silver, and return the silver table."""
    medallion = BankMedallion(Database.scratch(spark, "payments"))
    raw_df, updates_df = (
        read_table(spark, data_dir, name)
        for name in ("bank_transactions", "transaction_updates")
    )
    medallion.run(raw_df, run_time, updates_df)
    return medallion.silver.read().drop("_processed_timestamp")


def gold_refresh_after_merge(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Build the silver and daily volume tables, merge transaction updates, and refresh the daily volume."""
    medallion = BankMedallion(Database.scratch(spark, "payments"))
    medallion.rebuild_silver(_build_bank_bronze(spark, data_dir, run_time), run_time)
    medallion.rebuild_daily_volume()
    return medallion.merge_and_refresh(
        read_table(spark, data_dir, "transaction_updates"), run_time
    )


def transaction_risk_score(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Build silver and populate ``risk_score``, which measures how anomalous a payment is for its customer."""
    medallion = BankMedallion(Database.scratch(spark, "payments"))
    medallion.rebuild_silver(_build_bank_bronze(spark, data_dir, run_time), run_time)
    return medallion.fill_risk_scores()


def _build_account_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return bank.to_bronze(read_table(spark, data_dir, "account_payments"), RUN_TIME)


def payment_dispute_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dispute counts, rates and USD amounts for account payments by month, bank and method."""
    silver_df = bank.to_silver(_build_account_bronze(spark, data_dir), RUN_TIME)
    return disputes.compute_dispute_rates(
        silver_df, read_table(spark, data_dir, "payment_disputes")
    )


def risk_score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score account payments without dispute labels, then count the unauthorized ones flagged at each threshold."""
    medallion = BankMedallion(Database.scratch(spark, "payments"))
    medallion.rebuild_silver(_build_account_bronze(spark, data_dir), RUN_TIME)
    return disputes.backtest_risk(
        medallion.fill_risk_scores(), read_table(spark, data_dir, "payment_disputes")
    )


def transaction_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish bank files and return a quality report. Invalid amounts drop rows; invalid currencies fail files."""
    payments_df = read_table(spark, data_dir, "bank_transactions")
    database = Database.scratch(spark, "payments")
    report_df = publish_valid_batches(
        payments_df, "source_file", PAYMENT_EXPECTATIONS, database, "checked_payments"
    )
    return report_df.withColumnsRenamed(
        {
            "valid_amount_failures": "invalid_amount_rows",
            "valid_currency_failures": "invalid_currency_rows",
        }
    )


def gateway_silver(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Write each gateway payment's earliest non-failed record to silver with its USD amount."""
    bronze_df = gateway.to_bronze(
        read_table(spark, data_dir, "gateway_transactions"), run_time.date()
    )
    return _write_scratch_table(
        "gateway_silver", gateway.to_silver(bronze_df).drop("arrival_no")
    )


def gateway_medallion(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the gateway medallion pipeline and return the customer summary."""
    raw_df = read_table(spark, data_dir, "gateway_transactions")
    return run_gateway_medallion(
        Database.scratch(spark, "payments"), raw_df, run_time.date()
    )


def transactions_with_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join gateway payments to their customer totals, sorted by descending total."""
    silver_df = gateway_silver(spark, data_dir)
    return gateway.with_customer_totals(silver_df, gateway.customer_summary(silver_df))
