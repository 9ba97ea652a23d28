"""Shared helpers for quality reports. A report has one row per check or table, regardless of data volume."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, count, count_if, inline, struct


class QualityError(RuntimeError):
    """Raised when data fails an enforced quality check."""


def with_overall_results(
    report_df: DataFrame, *group_columns: str, **aggregates: Column
) -> DataFrame:
    """Add report-level or per-group aggregates to each row, evaluating the checks only once."""
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    aggregated_df = report_df.groupBy(*group_columns).agg(
        collect_list(struct("*")).alias("_rows"), *agg_exprs
    )
    return aggregated_df.select(inline("_rows"), *aggregates)


def get_failed_checks(report_df: DataFrame) -> DataFrame:
    """Return the report rows where ``passed`` is false."""
    return report_df.filter(~col("passed"))


def summarize(report_df: DataFrame) -> DataFrame:
    """Return one row with ``checks_passed``, ``checks_run`` and ``all_passed`` (true for an empty report)."""
    counts_df = report_df.agg(
        count_if("passed").alias("checks_passed"), count("*").alias("checks_run")
    )
    return counts_df.withColumn("all_passed", col("checks_passed") == col("checks_run"))


def all_passed(report_df: DataFrame) -> bool:
    """Return whether every check in the report passed."""
    return summarize(report_df).first().all_passed
