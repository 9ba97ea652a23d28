"""Validation and cleaning for the CSV claims feed.

All columns are read as strings and parsed afterwards, so rejected rows retain their raw values.
"""

from dataclasses import asdict, dataclass
from datetime import date, datetime
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    lit,
    map_concat,
    map_from_entries,
    sort_array,
    struct,
    when,
    year,
)

from lakeworks.functions.dates import month_start, strict_date, timestamp_literal
from lakeworks.functions.text import (
    empty_as_null,
    is_blank,
    normalize_code,
    parse_number,
)
from lakeworks.operators.joins import flag_orphans
from lakeworks.operators.quarantine import (
    REASON,
    clean_rows,
    count_by_reason,
    tag_first_violation,
)

# Columns of a claims file, in order.
FEED_COLUMNS = (
    "claim_id",
    "policy_id",
    "claim_date",
    "claim_amount",
    "claim_type",
    "claim_status",
    "description",
    "filed_by",
    "created_at",
    "loaded_at",
)
FEED_SCHEMA = ", ".join(f"{name} string" for name in FEED_COLUMNS)
# The last column is a partition column, read from each delivery's delivered_on=<yyyy-MM-dd> directory.
DELIVERY_SCHEMA = f"{FEED_SCHEMA}, delivered_on date"
REJECTED_SCHEMA = (
    f"{FEED_SCHEMA}, claim_amount_num double, claim_date_parsed date, "
    "quarantine_reason string, quarantined_at timestamp_ntz"
)
PROCESSED_SCHEMA = (
    "claim_id string, policy_id string, claim_date date, claim_amount double, claim_type string, "
    "claim_status string, description string, filed_by string, claim_month date, claim_year int, "
    "is_high_value boolean, created_at string, loaded_at string, processed_at timestamp_ntz"
)
# Claims above this amount are flagged as high value.
HIGH_VALUE_THRESHOLD = 10_000


def build_feed_rules(run_date: date) -> dict[str, Column]:
    """Return the rejection rules for parsed rows in order of precedence. Zero amounts and null dates are allowed."""
    amount = col("claim_amount_num")
    claim_date = col("claim_date_parsed")
    return {
        "null_claim_id": is_blank(col("claim_id")),
        "null_policy_id": is_blank(col("policy_id")),
        "invalid_amount": amount.isNull() | (amount < 0),
        "future_date": claim_date > lit(run_date),
        "invalid_date": claim_date.isNull() & col("claim_date").isNotNull(),
    }


def validate_claims(
    claims: DataFrame, policies: DataFrame | None, run_date: date
) -> DataFrame:
    """Add the parsed amount and date, and tag invalid rows with a quarantine reason."""
    parsed = claims.withColumns(
        {name: empty_as_null(col(name)) for name in FEED_COLUMNS}
    ).withColumns(
        {
            "claim_amount_num": parse_number(col("claim_amount")),
            "claim_date_parsed": strict_date(col("claim_date")),
        }
    )
    return with_quarantine_reason(parsed, policies, run_date)


def with_quarantine_reason(
    parsed: DataFrame, policies: DataFrame | None, run_date: date
) -> DataFrame:
    """Add the quarantine reason to parsed rows. The orphan policy rule applies last, only if ``policies`` is given."""
    if policies is None:
        return tag_first_violation(parsed, build_feed_rules(run_date))
    rules = {**build_feed_rules(run_date), "orphan_policy": col("is_orphan")}
    return tag_first_violation(flag_orphans(parsed, policies, "policy_id"), rules).drop(
        "is_orphan"
    )


def build_processed_claims(
    validated: DataFrame, run_time: datetime, *extra_columns: str
) -> DataFrame:
    """Return the valid rows, typed and with normalized codes, in ``PROCESSED_SCHEMA`` followed by ``extra_columns``."""
    amount = col("claim_amount_num")
    claim_date = col("claim_date_parsed")
    return clean_rows(validated).select(
        "claim_id",
        "policy_id",
        claim_date.alias("claim_date"),
        amount.alias("claim_amount"),
        normalize_code(col("claim_type")).alias("claim_type"),
        normalize_code(col("claim_status")).alias("claim_status"),
        "description",
        "filed_by",
        month_start(claim_date).alias("claim_month"),
        year(claim_date).alias("claim_year"),
        (amount > HIGH_VALUE_THRESHOLD).alias("is_high_value"),
        "created_at",
        "loaded_at",
        timestamp_literal(run_time).alias("processed_at"),
        *extra_columns,
    )


def count_outcomes(validated: DataFrame, *group_columns: str) -> DataFrame:
    """Count input, quarantined and output rows, with a map of counts by quarantine reason, overall or per group."""
    row_count = col("row_count")
    is_rejected = col(REASON).isNotNull()
    reason_counts = sort_array(
        collect_list(when(is_rejected, struct(REASON, "row_count")))
    )
    grouped_counts = count_by_reason(validated, *group_columns).groupBy(*group_columns)
    return grouped_counts.agg(
        F.sum(row_count).alias("input_rows"),
        F.sum(when(is_rejected, row_count)).alias("quarantined_rows"),
        F.sum(when(~is_rejected, row_count)).alias("output_rows"),
        map_from_entries(reason_counts).alias("quarantine_reasons"),
    ).fillna(0, ["input_rows", "quarantined_rows", "output_rows"])


def compute_outcome_metrics(validated: DataFrame) -> DataFrame:
    """Return run counts as (``metric``, ``row_count``) rows: four totals, then one per observed quarantine reason."""
    totals = expr(
        "map('input_rows', input_rows, 'clean_rows', output_rows, "
        "'quarantined_rows', quarantined_rows, 'output_rows', output_rows)"
    )
    metrics = explode(map_concat(totals, "quarantine_reasons")).alias(
        "metric", "row_count"
    )
    return count_outcomes(validated).select(metrics)


@dataclass(frozen=True)
class FeedCounts:
    """Row counts by validation outcome for a single run."""

    input_rows: int
    clean_rows: int
    quarantined_rows: int
    output_rows: int
    quarantine_reasons: dict[str, int]

    @classmethod
    def of(cls, validated: DataFrame) -> Self:
        """Count validated rows in one pass."""
        counts = count_outcomes(validated).first().asDict()
        return cls(clean_rows=counts["output_rows"], **counts)

    def as_metrics(self) -> dict[str, int]:
        """Return the totals and per-reason counts as a flat dict."""
        metrics = asdict(self)
        return metrics.pop("quarantine_reasons") | metrics
