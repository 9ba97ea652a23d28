"""Medallion layers for bank payments. Silver deduplicates before validating, so a resend cannot fix an invalid row."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    min_by,
    when,
)

from lakeworks.functions.dates import lenient_date, timestamp_literal
from lakeworks.functions.money import (
    USD_RATES,
    ExchangeRate,
    to_decimal_amount,
    rounded_mean,
    round_to_cents,
    to_usd,
)
from lakeworks.operators.dedup import keep_last
from lakeworks.operators.ranking import add_row_number
from lakeworks.operators.schemas import conform_to_schema

PAYMENT_SCHEMA = (
    "transaction_id string, customer_id string, amount double, currency string, payment_method string, "
    "transaction_date string, status string, source_bank string"
)
SILVER_SCHEMA = (
    "transaction_id string, customer_id string, amount double, currency string, payment_method string, "
    "transaction_date date, status string, source_bank string, amount_usd double, _source_file string"
)
# Grouping keys of the daily-volume table.
DAILY_KEYS = ("transaction_date", "payment_method")


def to_bronze(raw: DataFrame, run_time: datetime) -> DataFrame:
    """Return all raw payments with their arrival order, ingestion timestamp and source file."""
    payments = conform_to_schema(
        raw, f"{PAYMENT_SCHEMA}, arrival_no long NOT NULL, source_file string"
    )
    lineage = {
        "_ingestion_timestamp": timestamp_literal(run_time),
        "_source_file": col("source_file"),
    }
    return payments.withColumns(lineage).drop("source_file")


def drop_reason() -> Column:
    """Return the reason a payment is excluded from silver, or null if it is valid."""
    amount, status = col("amount"), col("status")
    return (
        when(amount.isNull(), "null_amount")
        .when(amount <= 0, "non_positive_amount")
        .when(status.isNull(), "null_status")
        .when(status == "failed", "failed")
    )


def get_first_arrivals(payments: DataFrame) -> DataFrame:
    """Return the earliest row for each transaction ID, treating null IDs as a single key.

    Rows with the same arrival number are exact duplicates, so each column can be aggregated independently. This lets
    the optimizer prune unused columns from the scan and the shuffle.
    """
    first_values = (
        min_by(name, "arrival_no").alias(name)
        for name in payments.columns
        if name != "transaction_id"
    )
    return payments.groupBy("transaction_id").agg(*first_values)


def standardize(
    payments: DataFrame, rates: Mapping[str, ExchangeRate] = USD_RATES
) -> DataFrame:
    """Parse the transaction date (null if unparseable) and add the amount in USD."""
    amount_usd = to_usd(col("amount"), col("currency"), rates, to_cents=True)
    return payments.withColumns(
        {
            "transaction_date": lenient_date(col("transaction_date")),
            "amount_usd": amount_usd,
        }
    )


def to_silver(
    bronze: DataFrame, run_time: datetime, rates: Mapping[str, ExchangeRate] = USD_RATES
) -> DataFrame:
    """Keep the earliest row for each transaction ID, drop invalid or failed payments, and standardize the rest."""
    valid = get_first_arrivals(bronze).filter(drop_reason().isNull())
    silver = conform_to_schema(standardize(valid, rates), SILVER_SCHEMA)
    return silver.withColumn("_processed_timestamp", timestamp_literal(run_time))


def prepare_silver_updates(
    updates: DataFrame,
    run_time: datetime,
    rates: Mapping[str, ExchangeRate] = USD_RATES,
) -> DataFrame:
    """Prepare updates to merge into silver, without validation. Keep the latest row per ID and all null-ID rows."""
    payments = conform_to_schema(updates, f"{PAYMENT_SCHEMA}, arrival_no long")
    latest = keep_last(
        payments.filter("transaction_id IS NOT NULL"),
        ["transaction_id"],
        ["arrival_no"],
    )
    batch = latest.unionByName(payments.filter("transaction_id IS NULL")).drop(
        "arrival_no"
    )
    return standardize(batch, rates).withColumn(
        "_processed_timestamp", timestamp_literal(run_time)
    )


def reconcile_layers(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Return one row with the bronze and silver row counts and the number dropped as duplicate or invalid."""
    layers = bronze.select(lit(True).alias("is_bronze")).union(
        silver.select(lit(False))
    )
    is_bronze = col("is_bronze")
    counts = layers.agg(
        count_if(is_bronze).alias("bronze_count"),
        count_if(~is_bronze).alias("silver_count"),
    )
    return counts.withColumn(
        "records_filtered", col("bronze_count") - col("silver_count")
    )


def count_drop_reasons(bronze: DataFrame) -> DataFrame:
    """Count each bank's kept rows, and its dropped rows by reason.

    Duplicates are counted as a bank's total rows minus its first arrivals, which avoids ranking rows within each ID.
    """
    labelled = bronze.withColumn("outcome", coalesce(drop_reason(), lit("kept")))
    first_arrival_deltas = get_first_arrivals(labelled).selectExpr(
        "source_bank", "stack(2, outcome, 1, 'duplicate', -1) AS (outcome, change)"
    )
    all_row_deltas = bronze.selectExpr(
        "source_bank", "'duplicate' AS outcome", "1 AS change"
    )
    grouped = all_row_deltas.unionByName(first_arrival_deltas).groupBy(
        "source_bank", "outcome"
    )
    return grouped.agg(F.sum("change").alias("row_count")).filter("row_count > 0")


def volume_totals(weight: Column | int = 1) -> list[Column]:
    """Return additive aggregates that can be rolled up later. A ``weight`` of -1 retracts a row."""
    amount = to_decimal_amount(col("amount_usd"))
    weight = lit(weight)
    return [
        F.sum(weight).alias("payments"),
        F.sum(when(amount.isNotNull(), weight).otherwise(0)).alias("amounts"),
        F.sum(when(weight > 0, amount).otherwise(-amount)).alias("exact_usd"),
    ]


def build_customer_summary(silver: DataFrame) -> DataFrame:
    """Build the gold customer summary: volume, mean, first and last date, and distinct method and bank counts.

    Rows are pre-aggregated by method and bank, so the two distinct counts process only a few rows per customer.
    """
    partial_totals = silver.groupBy("customer_id", "payment_method", "source_bank").agg(
        *volume_totals(),
        F.min("transaction_date").alias("first_day"),
        F.max("transaction_date").alias("last_day"),
    )
    return partial_totals.groupBy("customer_id").agg(
        F.sum("payments").alias("total_transactions"),
        round_to_cents(F.sum("exact_usd")).alias("total_volume_usd"),
        rounded_mean(F.sum("exact_usd"), F.sum("amounts")).alias("avg_transaction_usd"),
        F.min("first_day").alias("first_transaction"),
        F.max("last_day").alias("last_transaction"),
        count_distinct("payment_method").alias("payment_methods_used"),
        count_distinct("source_bank").alias("banks_used"),
    )


def daily_measures() -> list[Column]:
    """Derive the daily-volume table's output columns from the ``volume_totals`` aggregates."""
    total = when(col("amounts") > 0, col("exact_usd"))
    return [
        col("payments").alias("num_transactions"),
        round_to_cents(total).alias("total_volume_usd"),
        rounded_mean(total, col("amounts")).alias("avg_amount_usd"),
    ]


def daily_volume(silver: DataFrame) -> DataFrame:
    """Build the gold daily-volume table: payment count, USD total and mean per day and payment method."""
    return (
        silver.groupBy(*DAILY_KEYS)
        .agg(*volume_totals())
        .select(*DAILY_KEYS, *daily_measures())
    )


def rank_customers(silver: DataFrame) -> DataFrame:
    """Rank all customers by descending USD volume in ``sort_position``, breaking ties by customer ID."""
    volumes = silver.groupBy("customer_id").agg(
        count("*").alias("total_transactions"),
        round_to_cents(F.sum(to_decimal_amount(col("amount_usd")))).alias(
            "total_volume_usd"
        ),
    )
    sort_order = [desc("total_volume_usd"), asc_nulls_last("customer_id")]
    return add_row_number(volumes, sort_order, "sort_position").orderBy("sort_position")
