"""Join account holders' disputes to payments to compute dispute rates and backtest risk scores.

A dispute is an allegation, not a confirmed finding. A payment with multiple disputes is counted once, and disputes
with no matching silver payment are ignored.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    trunc,
    try_divide,
    when,
)

from lakeworks.functions.money import to_decimal_amount, percentage, round_to_cents
from lakeworks.functions.text import normalize_code
from lakeworks.operators.joins import splittable_join

UNAUTHORIZED = "unauthorized"
# These select roughly the riskiest 1%, 2%, 5%, 10%, 20% and 50% of payments, respectively.
RISK_THRESHOLDS = (0.99, 0.98, 0.95, 0.9, 0.8, 0.5)


def flag_disputes(payments: DataFrame, disputes: DataFrame) -> DataFrame:
    """Add the non-null flags ``is_disputed`` and ``is_disowned`` (any dispute reports the payment as unauthorized)."""
    is_unauthorized = normalize_code(col("reason")).eqNullSafe(UNAUTHORIZED)
    dispute_flags = disputes.groupBy("transaction_id").agg(
        bool_or(is_unauthorized).alias("is_disowned")
    )
    flagged = splittable_join(
        payments.drop("is_disowned"), dispute_flags, ["transaction_id"]
    )
    is_disowned = col("is_disowned")
    return flagged.withColumns(
        {
            "is_disputed": is_disowned.isNotNull(),
            "is_disowned": is_disowned.eqNullSafe(True),
        }
    )


def compute_dispute_rates(silver: DataFrame, disputes: DataFrame) -> DataFrame:
    """Compute payment counts, dispute rates and disputed USD amounts by payment month, bank and method.

    Codes are compared ignoring case and padding. Payments without a date are grouped under a null month.
    """
    month = trunc("transaction_date", "month").alias("payment_month")
    codes = (
        normalize_code(col(name)).alias(name)
        for name in ("source_bank", "payment_method")
    )
    disputed_amount = F.sum(
        to_decimal_amount(when(col("is_disputed"), col("amount_usd")))
    )
    segments = flag_disputes(silver, disputes).groupBy(month, *codes)
    return segments.agg(
        count("*").alias("payments"),
        count_if("is_disputed").alias("disputed"),
        count_if("is_disowned").alias("disowned"),
        percentage(count_if("is_disputed").cast("decimal(19,0)"), count("*")).alias(
            "disputed_pct"
        ),
        coalesce(round_to_cents(disputed_amount), lit(0.0)).alias("disputed_usd"),
    )


def backtest_risk(
    scored: DataFrame,
    disputes: DataFrame,
    thresholds: Sequence[float] = RISK_THRESHOLDS,
) -> DataFrame:
    """Evaluate how well a ``risk_score`` above each threshold predicts that a payment is disputed as unauthorized.

    Returns one row per threshold with ``flagged`` (predicted positives), ``caught`` (true positives), ``precision``,
    ``recall`` and ``lift`` (precision relative to random sampling). Ratios with a zero denominator are null. Null
    scores are never flagged, and empty input yields no rows. All thresholds are evaluated in a single pass.
    """
    is_disowned = col("is_disowned")
    threshold_counts = (
        struct(
            lit(float(threshold)).alias("threshold"),
            count_if(col("risk_score") > threshold).alias("flagged"),
            count_if((col("risk_score") > threshold) & is_disowned).alias("caught"),
        )
        for threshold in thresholds
    )
    totals = flag_disputes(scored, disputes).agg(
        count("*").alias("payments"),
        count_if(is_disowned).alias("disowned"),
        array(*threshold_counts).alias("outcomes"),
    )
    precision = try_divide("caught", "flagged")
    counts = totals.filter("payments > 0").select(
        "payments", "disowned", inline("outcomes")
    )
    return counts.select(
        "threshold",
        "flagged",
        "caught",
        precision.alias("precision"),
        try_divide("caught", "disowned").alias("recall"),
        try_divide(precision * col("payments"), "disowned").alias("lift"),
    )
