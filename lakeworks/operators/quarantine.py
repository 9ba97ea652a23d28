"""Quarantine invalid rows with a reason instead of failing the job or silently dropping them."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    lit,
    when,
)

from lakeworks.functions.dates import timestamp_literal

REASON = "quarantine_reason"
QUARANTINED_AT = "quarantined_at"

# Maps each reason, in priority order, to the condition that marks a row as invalid. A null result is not a violation.
Rules = Mapping[str, Column]


def _build_reason_columns(rules: Rules) -> list[Column]:
    return [
        *(when(is_violated, reason) for reason, is_violated in rules.items()),
        lit(None).cast("string"),
    ]


def tag_first_violation(df: DataFrame, rules: Rules) -> DataFrame:
    """Add ``quarantine_reason`` with the first rule each row violates, or null if the row is valid."""
    return df.withColumn(REASON, coalesce(*_build_reason_columns(rules)))


def clean_rows(tagged_df: DataFrame) -> DataFrame:
    """Return the tagged rows that pass all rules, without the reason column."""
    return tagged_df.filter(col(REASON).isNull()).drop(REASON)


def rejected_rows(tagged_df: DataFrame, run_time: datetime) -> DataFrame:
    """Return the tagged rows that violate a rule, with a ``quarantined_at`` timestamp."""
    return tagged_df.filter(col(REASON).isNotNull()).withColumn(
        QUARANTINED_AT, timestamp_literal(run_time)
    )


def get_all_violations(df: DataFrame, rules: Rules, run_time: datetime) -> DataFrame:
    """Return one timestamped row per input row and violated rule, using a single scan."""
    reasons = explode(array_compact(array(*_build_reason_columns(rules))))
    return df.select(
        "*", timestamp_literal(run_time).alias(QUARANTINED_AT), reasons.alias(REASON)
    )


def count_by_reason(tagged_df: DataFrame, *group_columns: str) -> DataFrame:
    """Return ``row_count`` by ``group_columns`` and reason. Valid rows are counted under a null reason."""
    return tagged_df.groupBy(*group_columns, REASON).agg(count("*").alias("row_count"))
