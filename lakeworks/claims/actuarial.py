"""Actuarial metrics: monthly earned premium, loss ratios and incurred but not reported (IBNR) losses.

A claim counts as incurred if its latest record has a positive amount and is not denied.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    last_day,
    least,
    lit,
    month,
    product,
    sequence,
    try_divide,
    when,
    year,
)

from lakeworks.claims.policy_history import get_policies_per_extract
from lakeworks.claims.staging import get_latest_records
from lakeworks.functions.dates import month_start
from lakeworks.functions.money import loss_ratio, sum_money
from lakeworks.functions.text import normalize_code


def _next_month_start(timestamp_col: str) -> Column:
    """Return the first month start at or after the timestamp."""
    return add_months(
        month_start((col(timestamp_col) - expr("INTERVAL 1 MICROSECOND")).cast("date")),
        1,
    )


def _months_between(start: Column, end: Column) -> Column:
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def _normalize_type(column: str) -> Column:
    return coalesce(normalize_code(col(column)), lit("unknown")).alias(column)


def _term_overlaps(period_start: Column, period_end: Column) -> Column:
    """Return whether the policy term overlaps the inclusive date range. Null dates are treated as open-ended."""
    return greatest("start_date", period_start) <= least("end_date", period_end)


def _get_incurred_claims(raw_claims: DataFrame, *columns: str) -> DataFrame:
    claims = get_latest_records(
        raw_claims, "claim_id", "claim_amount", "claim_status", *columns
    )
    return claims.filter(
        (col("claim_amount") > 0)
        & ~normalize_code(col("claim_status")).eqNullSafe("denied")
    )


def policy_months(extracts: DataFrame, as_of: date) -> DataFrame:
    """Return one row per policy and complete ``month`` before ``as_of``, using the latest extract at month start.

    ``earns`` is true if the policy is active in that extract and its term overlaps the month.
    """
    as_of_month = month_start(lit(as_of))
    first_month = _next_month_start("extracted_at")
    num_months = _months_between(
        first_month, least(_next_month_start("next_extract"), as_of_month)
    )
    term_columns = (
        "policy_id",
        "policy_type",
        "status",
        "premium_amount",
        "start_date",
        "end_date",
    )
    is_active = normalize_code(col("status")).eqNullSafe("active")
    return (
        get_policies_per_extract(extracts, term_columns)
        .filter(num_months > 0)
        .withColumn("offset", explode(sequence(lit(0), num_months - 1)))
        .select(*term_columns, add_months(first_month, "offset").alias("month"))
        .withColumn(
            "earns", is_active & _term_overlaps(col("month"), last_day("month"))
        )
    )


def compute_earned_loss_ratios(
    extracts: DataFrame, raw_claims: DataFrame, as_of: date
) -> DataFrame:
    """Compute the ratio of covered losses to earned premium per complete month and policy type.

    Premiums are monthly, so unlike the lifetime ratio in the policy dimension, a value above 1 indicates a real loss.
    Claims on a policy that earned no premium that month, or dated outside its term, are reported separately as
    ``uncovered_claims``. Claims without a date are grouped under a null month.
    """
    claim_date = col("claim_date")
    # Pre-aggregate by day so each policy contributes at most 31 rows per month to the join, whatever its claim count.
    daily_costs = (
        _get_incurred_claims(raw_claims, "policy_id", "claim_date")
        .filter(claim_date.isNull() | (claim_date < month_start(lit(as_of))))
        .groupBy("policy_id", month_start(claim_date).alias("month"), "claim_date")
        .agg(F.sum("claim_amount").alias("cost"))
    )
    exposure = policy_months(extracts, as_of)
    is_covered = (
        (col("earns") & _term_overlaps(claim_date, claim_date))
        .eqNullSafe(True)
        .alias("is_covered")
    )
    costs = daily_costs.join(exposure, ["policy_id", "month"], "left").select(
        "month", "policy_type", "cost", is_covered
    )
    premiums = exposure.filter("earns").select(
        "month", "policy_type", "premium_amount", "earns"
    )
    return (
        premiums.unionByName(costs, allowMissingColumns=True)
        .groupBy("month", _normalize_type("policy_type"))
        .agg(
            count("earns").alias("active_policies"),
            sum_money("premium_amount").alias("earned_premium"),
            sum_money(when(col("is_covered"), col("cost"))).alias("covered_claims"),
            sum_money(when(~col("is_covered"), col("cost"))).alias("uncovered_claims"),
        )
        .withColumn(
            "loss_ratio", loss_ratio(col("covered_claims"), col("earned_premium"))
        )
    )


def build_development_triangle(raw_claims: DataFrame, as_of: date) -> DataFrame:
    """Compute incremental and cumulative reported losses per claim type, loss month and complete development month.

    Development months with a zero amount are included. Only claims reported on or after their loss date are counted.
    """
    loss_date = col("claim_date")
    reported_at = col("created_at")
    as_of_month = month_start(lit(as_of))
    reported_losses = (
        _get_incurred_claims(raw_claims, "claim_type", "claim_date", "created_at")
        .filter((loss_date <= reported_at) & (reported_at < as_of_month))
        .groupBy(
            _normalize_type("claim_type"),
            month_start(loss_date).alias("claim_month"),
            _months_between(loss_date, reported_at).alias("delay"),
        )
        .agg(F.sum("claim_amount").alias("amount"))
    )
    max_age = _months_between(col("claim_month"), as_of_month) - 1
    return (
        reported_losses.withColumn("months_after", explode(sequence(lit(0), max_age)))
        .groupBy("claim_type", "claim_month", "months_after")
        .agg(
            sum_money(expr("if(delay = months_after, amount, NULL)")).alias(
                "newly_reported"
            ),
            sum_money(expr("if(delay <= months_after, amount, NULL)")).alias(
                "reported_amount"
            ),
        )
    )


def estimate_ultimate_losses(triangle: DataFrame) -> DataFrame:
    """Estimate ultimate losses per claim type and loss month using the chain-ladder method.

    Each loss month is assumed to develop from its current age like earlier months of the same claim type.
    """
    total = F.sum("reported_amount").cast("double")
    prior_total = F.sum(col("reported_amount") - col("newly_reported")).cast("double")
    link_ratios = triangle.groupBy("claim_type", "months_after").agg(
        try_divide(total, prior_total).alias("growth")
    )
    window = (
        Window.partitionBy("claim_type")
        .orderBy(desc("months_after"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    factors = link_ratios.withColumn(
        "development_factor", coalesce(product("growth").over(window), lit(1.0))
    )
    latest_diagonal = triangle.groupBy("claim_type", "claim_month").agg(
        F.max("months_after").alias("months_after"),
        F.max("reported_amount").alias("reported_amount"),
    )
    return latest_diagonal.join(factors, ["claim_type", "months_after"]).select(
        "claim_type",
        "claim_month",
        "reported_amount",
        "development_factor",
        (col("reported_amount") * col("development_factor")).alias("ultimate_amount"),
    )
