"""Business reports. Each deduplicates claims, policies and customers to their latest records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    lower,
    when,
)

from lakeworks.claims.feed import HIGH_VALUE_THRESHOLD
from lakeworks.claims.marts import aggregate_claims_by_policy
from lakeworks.claims.staging import get_latest_records
from lakeworks.functions.dates import month_start
from lakeworks.functions.money import loss_ratio, sum_money, amount_or_zero
from lakeworks.operators.components import connected_components
from lakeworks.operators.joins import is_hot_key, skew_safe_join

# Amounts that differ by less than half a cent are treated as equal.
AMOUNT_TOLERANCE = 0.005


def summarize_monthly_claims(
    raw_claims: DataFrame, raw_policies: DataFrame
) -> DataFrame:
    """Aggregate claim count, total amount and high-value count by month, policy type and claim status."""
    claims = get_latest_records(
        raw_claims,
        "claim_id",
        "policy_id",
        "claim_date",
        "claim_status",
        "claim_amount",
    )
    policies = get_latest_records(raw_policies, "policy_id", "policy_type")
    return (
        skew_safe_join(claims, policies, ["policy_id"], key_source=raw_claims)
        .groupBy(
            month_start(col("claim_date")).alias("claim_month"),
            lower("policy_type").alias("policy_type"),
            lower("claim_status").alias("claim_status"),
        )
        .agg(
            count("*").alias("claim_count"),
            sum_money("claim_amount").alias("total_claimed"),
            count_if(col("claim_amount") > HIGH_VALUE_THRESHOLD).alias(
                "high_value_claims"
            ),
        )
    )


def compute_segment_loss_ratios(
    raw_claims: DataFrame, raw_policies: DataFrame, raw_customers: DataFrame
) -> DataFrame:
    """Compute loss ratios by policy type and policyholder state.

    Claims are pre-aggregated to one row per policy, so the join does not duplicate premiums or skew on hot policies.
    """
    policies = get_latest_records(
        raw_policies, "policy_id", "customer_id", "policy_type", "premium_amount"
    )
    claim_totals = aggregate_claims_by_policy(
        get_latest_records(raw_claims, "claim_id", "policy_id", "claim_amount")
    )
    customers = get_latest_records(raw_customers, "customer_id", "state_code")
    return (
        skew_safe_join(
            policies.join(claim_totals, "policy_id", "left"),
            customers,
            ["customer_id"],
            key_source=raw_policies,
        )
        .groupBy(lower("policy_type").alias("policy_type"), "state_code")
        .agg(
            count("*").alias("policy_count"),
            sum_money("premium_amount").alias("total_premium"),
            coalesce(F.sum("claim_count"), lit(0)).alias("claim_count"),
            sum_money("total_claimed").alias("total_claimed"),
        )
        .withColumn(
            "loss_ratio", loss_ratio(col("total_claimed"), col("total_premium"))
        )
    )


def compute_coverage_usage(raw_claims: DataFrame, raw_policies: DataFrame) -> DataFrame:
    """Return each dated claim with its policy's running total through that day and an over-coverage flag.

    For most claims, one shuffle by policy serves both the window and the coverage join. To avoid skew, claims on hot
    policies are pre-aggregated by day, which bounds the window partition size, and the totals are then joined back.
    """
    claims = get_latest_records(
        raw_claims, "claim_id", "policy_id", "claim_date", "claim_amount"
    )
    dated_claims = claims.filter("policy_id IS NOT NULL AND claim_date IS NOT NULL")
    policies = get_latest_records(raw_policies, "policy_id", "coverage_amount")
    is_hot = is_hot_key(raw_claims, "policy_id")
    # The daily aggregation and the join reuse this small shuffle instead of each scanning all claims.
    hot_claims = dated_claims.filter(is_hot).repartition("policy_id", "claim_id")
    daily_totals = hot_claims.groupBy("policy_id", "claim_date").agg(
        F.sum("claim_amount").alias("claim_amount")
    )
    usage = _with_coverage_usage(daily_totals, policies).drop("claim_amount")
    hot_usage = skew_safe_join(
        hot_claims,
        usage,
        ["policy_id", "claim_date"],
        "inner",
        key_source=raw_claims.filter(is_hot),
    )
    return hot_usage.unionByName(
        _with_coverage_usage(dated_claims.filter(~is_hot), policies)
    )


def _with_coverage_usage(amounts: DataFrame, policies: DataFrame) -> DataFrame:
    """Add the policy's end-of-day running total, coverage and over-coverage flag, dropping unmatched rows."""
    running_total = amount_or_zero(
        F.sum("claim_amount").over(
            Window.partitionBy("policy_id").orderBy("claim_date")
        )
    )
    return (
        amounts.withColumn("claimed_to_date", running_total)
        .join(policies, "policy_id")
        .withColumn("over_coverage", col("claimed_to_date") > col("coverage_amount"))
    )


def reconcile_feed(processed_feed: DataFrame, raw_claims: DataFrame) -> DataFrame:
    """Report whether each claim exists in both the processed feed and the warehouse with matching amounts."""
    # All feed amounts are within tolerance of the warehouse amount if and only if the min and max are.
    feed_stats = processed_feed.groupBy("claim_id").agg(
        count("*").alias("feed_rows"),
        F.min("claim_amount").alias("lowest"),
        F.max("claim_amount").alias("highest"),
    )
    warehouse_claims = get_latest_records(
        raw_claims, "claim_id", "claim_amount"
    ).withColumn("is_held", lit(True))
    max_diff = greatest(
        *(F.abs(col(bound) - col("claim_amount")) for bound in ("lowest", "highest"))
    )
    outcome = (
        when(col("is_held").isNull(), "feed_only")
        .when(col("feed_rows").isNull(), "warehouse_only")
        .when(max_diff < AMOUNT_TOLERANCE, "matched")
        .otherwise("amount_differs")
    )
    return feed_stats.join(warehouse_claims, "claim_id", "full").select(
        "claim_id",
        coalesce("feed_rows", lit(0)).alias("feed_rows"),
        col("claim_amount").alias("warehouse_amount"),
        outcome.alias("outcome"),
    )


def find_filer_networks(
    raw_claims: DataFrame, raw_policies: DataFrame, raw_customers: DataFrame
) -> DataFrame:
    """Find the connected components of customers linked by claims filed on one another's policies."""
    customers = raw_customers.select("customer_id").dropna().distinct()
    filers = _filter_known_customers(
        raw_claims.select("policy_id", col("filed_by").alias("customer_id")), customers
    )
    holders = _filter_known_customers(
        raw_policies.select("policy_id", "customer_id"), customers
    )
    members = filers.withColumn("is_holder", lit(False)).unionByName(
        holders.withColumn("is_holder", lit(True))
    )
    # A policy with both filers and holders connects them all. Linking each member to one anchor gives the same
    # components as linking every filer to every holder, with one edge per member instead of one per pair.
    anchors = members.groupBy("policy_id").agg(
        F.min("customer_id").alias("anchor"),
        (F.min("is_holder") != F.max("is_holder")).alias("has_both"),
    )
    edges = skew_safe_join(
        members, anchors.filter("has_both"), ["policy_id"], "inner"
    ).select("customer_id", "anchor")
    networks = connected_components(edges).withColumnRenamed("node", "customer_id")
    return customers.join(networks, "customer_id", "left").select(
        "customer_id",
        coalesce("component", "customer_id").alias("network_id"),
        coalesce("size", lit(1)).alias("network_size"),
    )


def _filter_known_customers(members: DataFrame, customers: DataFrame) -> DataFrame:
    return skew_safe_join(
        members.dropna().distinct(),
        customers,
        ["customer_id"],
        "left_semi",
        key_source=members,
    )
