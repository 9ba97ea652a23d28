"""Data quality checks for the insurance tables: accepted values, row count bounds, declarative tests and thresholds."""

from datetime import date

from pyspark.sql import DataFrame

from lakeworks.quality.checker import QualityChecker
from lakeworks.quality.declared import (
    AcceptedValues,
    ColumnTest,
    NotNull,
    Positive,
    Relationship,
    Unique,
)
from lakeworks.quality.freshness import RowCountBounds
from lakeworks.quality.thresholds import Threshold

# Accepted values for the type and status columns.
POLICY_TYPES = ("auto", "home", "life", "health")
POLICY_STATUSES = ("active", "cancelled", "expired")
CLAIM_STATUSES = ("submitted", "under_review", "approved", "denied", "paid")

# A row count outside these bounds indicates a truncated or duplicated load.
SOURCE_BOUNDS = {
    "raw_customers": RowCountBounds(5, 10_000_000),
    "raw_policies": RowCountBounds(5, 50_000_000),
    "raw_claims": RowCountBounds(5, 100_000_000),
}


def _primary_key_tests(relation: str, column: str) -> tuple[ColumnTest, ...]:
    return Unique(relation, column), NotNull(relation, column)


def _foreign_key_tests(
    relation: str, column: str, parent: str
) -> tuple[ColumnTest, ...]:
    return NotNull(relation, column), Relationship(relation, column, parent, column)


# Tests on sources, staging models and marts that every build must pass.
MODEL_TESTS = (
    *_primary_key_tests("raw_customers", "customer_id"),
    *_primary_key_tests("raw_policies", "policy_id"),
    *_foreign_key_tests("raw_policies", "customer_id", "raw_customers"),
    *_primary_key_tests("stg_customers", "customer_id"),
    NotNull("stg_customers", "state_code"),
    *_primary_key_tests("stg_policies", "policy_id"),
    *_foreign_key_tests("stg_policies", "customer_id", "stg_customers"),
    AcceptedValues("stg_policies", "policy_type", POLICY_TYPES),
    AcceptedValues("stg_policies", "status", POLICY_STATUSES),
    *_primary_key_tests("stg_claims", "claim_id"),
    *_foreign_key_tests("stg_claims", "policy_id", "stg_policies"),
    AcceptedValues("stg_claims", "claim_status", CLAIM_STATUSES),
    Positive("stg_claims", "claim_amount"),
    *_primary_key_tests("dim_customers", "customer_id"),
    *_primary_key_tests("dim_policies", "policy_id"),
    *_primary_key_tests("fct_claims", "claim_id"),
    *_primary_key_tests("fct_claims_incremental", "claim_id"),
)

# Failure conditions that no row in the built fact table may match.
FACT_THRESHOLDS = (
    Threshold("no_null_ids", "claim_id IS NULL"),
    Threshold("positive_amounts", "claim_amount <= 0"),
)


def check_raw_claims(
    raw_claims: DataFrame, raw_policies: DataFrame, run_date: date
) -> DataFrame:
    """Return the raw claims quality report: keys, amounts, statuses, referential integrity, freshness and row count."""
    return (
        QualityChecker(raw_claims, run_date)
        .not_null("claim_id")
        .not_null("policy_id")
        .unique("claim_id")
        .in_range("claim_amount", low=0)
        .accepted_values("claim_status", CLAIM_STATUSES)
        .known_in("policy_id", raw_policies)
        .fresh("loaded_at", max_age_days=7)
        .row_count(min_rows=1)
        .report()
    )


def check_deliveries(validated: DataFrame, policies: DataFrame | None) -> DataFrame:
    """Check ids, amounts and, if ``policies`` is given, policy references per delivery, including rejected rows."""
    claims = validated.withColumn("claim_amount", validated["claim_amount_num"])
    checker = (
        QualityChecker(claims, by=["delivered_on"])
        .not_null("claim_id")
        .unique("claim_id")
    )
    checker.in_range("claim_amount", low=0)
    if policies is not None:
        checker.known_in("policy_id", policies)
    return checker.report()
