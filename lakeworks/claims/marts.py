"""The claim fact table and the customer and policy dimensions, built from the staging models.

Key uniqueness is tested, not enforced: a duplicate policy or customer fans out its claims in the fact table, which the
declarative tests detect. A claim's customer is its filer, who is not necessarily the policyholder.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    try_divide,
    when,
    year,
)

from lakeworks.functions.dates import month_start
from lakeworks.functions.money import loss_ratio, amount_or_zero, percentage
from lakeworks.operators.joins import skew_safe_join, skew_safe_join_with_duplicates

_POLICY_TERM_COLUMNS = ("premium_amount", "coverage_amount", "policy_status")


def enrich_claims(
    claims: DataFrame, policies: DataFrame, customers: DataFrame, *extra_columns: str
) -> DataFrame:
    """Join each claim to its policy and filer, and add the claim amount as a percentage of coverage.

    ``policy_id`` and ``customer_id`` come from the dimensions, so they are null for unmatched claims.
    ``extra_columns`` may include ``unknown_policy`` and ``unknown_filer``, which hold the unmatched foreign keys. Other
    names are resolved against the claims first, then the dimensions.
    """
    lookup_columns = [name for name in extra_columns if name not in claims.columns]
    policy_details = policies.select(
        "policy_id",
        lit(True).alias("has_policy"),
        "policy_type",
        "premium_amount",
        "coverage_amount",
        col("status").alias("policy_status"),
        *(name for name in lookup_columns if name in policies.columns),
    )
    filer_details = customers.select(
        "customer_id",
        col("customer_id").alias("matched_customer"),
        "full_name",
        "state_code",
        *(name for name in lookup_columns if name in customers.columns),
    )
    with_policy = skew_safe_join_with_duplicates(claims, policy_details, "policy_id")
    with_filer = skew_safe_join_with_duplicates(
        with_policy, filer_details, "customer_id", key_source=claims
    )
    unmatched_keys = {
        "unknown_policy": when(isnull("has_policy"), col("policy_id")),
        "unknown_filer": when(isnull("matched_customer"), col("customer_id")),
    }
    return with_filer.withColumns(unmatched_keys).select(
        "claim_id",
        "claim_date",
        "claim_amount",
        "claim_type",
        "claim_status",
        when(col("has_policy"), col("policy_id"))
        .cast(policies.schema["policy_id"].dataType)
        .alias("policy_id"),
        "policy_type",
        "premium_amount",
        "coverage_amount",
        "policy_status",
        col("matched_customer").alias("customer_id"),
        col("full_name").alias("customer_name"),
        "state_code",
        percentage(col("claim_amount"), col("coverage_amount")).alias(
            "claim_coverage_ratio"
        ),
        *extra_columns,
    )


def build_claim_facts(
    claims: DataFrame, policies: DataFrame, customers: DataFrame, *extra_columns: str
) -> DataFrame:
    """Build the full fact table: enriched claims with month and year, omitting policy terms unless requested."""
    enriched = enrich_claims(
        claims,
        policies,
        customers,
        *(c for c in extra_columns if c not in _POLICY_TERM_COLUMNS),
    )
    facts = enriched.drop(
        *(name for name in _POLICY_TERM_COLUMNS if name not in extra_columns)
    )
    return facts.withColumns(
        {
            "claim_month": month_start(col("claim_date")),
            "claim_year": year("claim_date"),
        }
    )


def aggregate_policies_by_holder(policies: DataFrame) -> DataFrame:
    """Count total and active policies and sum premiums across all statuses per ``customer_id``."""
    return policies.groupBy("customer_id").agg(
        count("*").alias("total_policies"),
        count_if(col("status") == "active").alias("active_policies"),
        F.sum("premium_amount").alias("total_premium"),
    )


def aggregate_claims_by_filer(claims: DataFrame) -> DataFrame:
    """Compute the claim count and the total and average amount per ``customer_id``, including denied claims."""
    total_amount = F.sum("claim_amount")
    return claims.groupBy("customer_id").agg(
        count("*").alias("total_claims"),
        total_amount.alias("total_claim_amount"),
        try_divide(total_amount.cast("double"), count("claim_amount")).alias(
            "avg_claim_amount"
        ),
    )


def aggregate_claims_by_policy(claims: DataFrame) -> DataFrame:
    """Compute the claim count and total amount per ``policy_id``, across all claim statuses."""
    return claims.groupBy("policy_id").agg(
        count("*").alias("claim_count"), F.sum("claim_amount").alias("total_claimed")
    )


def build_customer_dimension(
    customers: DataFrame, policies: DataFrame, claims: DataFrame
) -> DataFrame:
    """Enrich every customer row with policy and claim aggregates, defaulting to 0 where there are none."""
    base = customers.select(
        "customer_id", "full_name", "email", "state_code", "customer_since"
    )
    with_policies = skew_safe_join(
        base, aggregate_policies_by_holder(policies), ["customer_id"]
    )
    with_claims = skew_safe_join(
        with_policies,
        aggregate_claims_by_filer(claims),
        ["customer_id"],
        key_source=base,
    )
    filled = with_claims.fillna(
        0, ["total_policies", "active_policies", "total_claims", "avg_claim_amount"]
    )
    return filled.withColumns(
        {
            name: amount_or_zero(col(name))
            for name in ("total_premium", "total_claim_amount")
        }
    )


def build_policy_dimension(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Enrich every policy row with its claim count, total claimed amount and loss ratio."""
    with_claims = skew_safe_join(
        policies.drop("created_at", "loaded_at"),
        aggregate_claims_by_policy(claims),
        ["policy_id"],
    )
    total_claimed = amount_or_zero(col("total_claimed"))
    return with_claims.fillna({"claim_count": 0}).withColumns(
        {
            "total_claimed": total_claimed,
            "loss_ratio": loss_ratio(total_claimed, col("premium_amount")),
        }
    )
