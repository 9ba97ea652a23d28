"""Medallion layers for gateway payments. Silver drops failures before deduplicating, so a successful retry is kept."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc, lit

from lakeworks.functions.money import USD_RATES, ExchangeRate, to_usd
from lakeworks.operators.dedup import keep_first
from lakeworks.operators.joins import skew_safe_join
from lakeworks.operators.schemas import conform_to_schema

PAYMENT_SCHEMA = (
    "transaction_id string NOT NULL, customer_id string NOT NULL, amount double NOT NULL, "
    "currency string NOT NULL, transaction_type string NOT NULL, status string NOT NULL"
)
SOURCE_SYSTEM = "payment_gateway"


def to_bronze(raw: DataFrame, run_date: date) -> DataFrame:
    """Return all raw payments with their arrival order, ingestion date and source system."""
    lineage = {"ingestion_date": lit(run_date), "source_system": lit(SOURCE_SYSTEM)}
    return conform_to_schema(raw, f"{PAYMENT_SCHEMA}, arrival_no long").withColumns(
        lineage
    )


def to_silver(
    bronze: DataFrame, rates: Mapping[str, ExchangeRate] = USD_RATES
) -> DataFrame:
    """Keep the earliest non-failed row for each transaction ID and add its unrounded USD amount."""
    payments = keep_first(
        bronze.filter(col("status") != "failed"), ["transaction_id"], ["arrival_no"]
    )
    return payments.withColumn(
        "amount_usd", to_usd(col("amount"), col("currency"), rates)
    )


def customer_summary(silver: DataFrame) -> DataFrame:
    """Build the gold customer summary: payment count, unrounded USD total and mean, and credit and debit counts."""
    return silver.groupBy("customer_id").agg(
        count("*").alias("total_transactions"),
        F.sum("amount_usd").alias("total_amount_usd"),
        avg("amount_usd").alias("avg_amount_usd"),
        count_if(col("transaction_type") == "credit").alias("credit_count"),
        count_if(col("transaction_type") == "debit").alias("debit_count"),
    )


def with_customer_totals(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Join each payment to its customer's totals and sort by total amount, descending.

    Breaking ties by transaction ID lets the sort spread a high-volume customer across many range partitions.
    """
    totals = gold.select("customer_id", "total_amount_usd", "total_transactions")
    return (
        skew_safe_join(silver, totals, ["customer_id"], "inner")
        .orderBy(desc("total_amount_usd"), "transaction_id")
        .select(
            "customer_id",
            "transaction_type",
            "amount",
            "currency",
            "total_amount_usd",
            "total_transactions",
        )
    )
