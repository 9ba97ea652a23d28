"""Anomaly scoring of payments against learned customer profiles.

A profile consists of a normal distribution over the customer's log USD amounts and the frequency of each
currency, method and bank. Profiles are smoothed toward a population prior whose influence shrinks as the customer's
payments accumulate, which avoids overfitting to short histories. Scoring is leave-one-out: each payment is excluded
from the profile it is scored against, so an outlier cannot bias its own baseline.

A payment's surprisal is half its squared z-score plus the negative log-probability of each categorical feature.
``risk_score`` is the empirical CDF of surprisal over all payments: 0.99 marks the most anomalous 1%.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    floor,
    greatest,
    lit,
    log,
    log1p,
    try_divide,
    when,
)

from lakeworks.functions.text import normalize_code
from lakeworks.operators.joins import skew_safe_join
from lakeworks.sources.storage import materialize

CATEGORICAL_FEATURES = ("currency", "payment_method", "source_bank")
# Weight of the population prior, as an equivalent number of the customer's own payments.
PRIOR_PSEUDOCOUNT = 4.0
# Variance floor: amounts within about 10% are treated as similar, even if a customer always pays the same amount.
MIN_LOG_VARIANCE = 0.01
# Surprisal is ranked in log-scale bins of this width, which yields at most a few thousand bins.
SURPRISAL_BIN_WIDTH = 0.005

_CUSTOMER_KEY = "_customer"
_FEATURE_KEYS = tuple(f"_{feature}" for feature in CATEGORICAL_FEATURES)
_PROFILE_KEYS = (_CUSTOMER_KEY, *_FEATURE_KEYS)


def score_risk(silver: DataFrame, temp_dir: str) -> DataFrame:
    """Return the silver payments with a non-null ``risk_score`` between 0 and 1.

    Intermediate tables are written to ``temp_dir``, an empty shared directory that must outlive the result.
    """
    unscored = silver.drop("risk_score")
    payments = _with_features(unscored)
    profiles = materialize(_build_customer_profiles(payments), f"{temp_dir}/cells")
    scored_profiles = _with_categorical_surprisal(
        profiles, materialize(_count_feature_values(profiles), f"{temp_dir}/habits")
    )
    surprisal = _amount_surprisal(*_estimate_amount_priors(profiles)) + col(
        "_habit_surprise"
    )
    binned = skew_safe_join(payments, scored_profiles, _PROFILE_KEYS).withColumn(
        "_step", floor(log1p(surprisal) / SURPRISAL_BIN_WIDTH)
    )
    materialized = materialize(
        binned.select(*unscored.columns, "_step"), f"{temp_dir}/steps"
    )
    return materialized.join(
        broadcast(_compute_surprisal_cdf(materialized)), "_step"
    ).select(*unscored.columns, "risk_score")


def _with_features(payments: DataFrame) -> DataFrame:
    """Add non-null join keys and the log amount, which is null unless the amount is positive and finite."""
    amount = col("amount_usd")
    features = {
        key: coalesce(normalize_code(col(feature)), lit(""))
        for key, feature in zip(_FEATURE_KEYS, CATEGORICAL_FEATURES)
    }
    customer_key = coalesce("customer_id", lit(""))
    return payments.withColumns(
        {
            _CUSTOMER_KEY: customer_key,
            **features,
            "_log": when(amount < math.inf, log(amount)),
        }
    )


def _build_customer_profiles(payments: DataFrame) -> DataFrame:
    """Return one row per customer and feature combination, with its payment counts and the customer's totals.

    The windows run over pre-aggregated rows, so their partitions stay small even for high-volume customers.
    """
    log_amount = coalesce("_log", lit(0.0))
    totals = {
        "_amounts": count("_log"),
        "_sum": F.sum(log_amount),
        "_squares": F.sum(log_amount * log_amount),
        "_payments": count("*"),
    }
    profiles = payments.groupBy(*_PROFILE_KEYS).agg(
        *(total.alias(name) for name, total in totals.items())
    )
    customer_window = Window.partitionBy(_CUSTOMER_KEY)
    return profiles.withColumns(
        {
            "_cell_uses": col("_payments"),
            **{name: F.sum(name).over(customer_window) for name in totals},
            **{
                f"{key}_uses": F.sum("_payments").over(
                    Window.partitionBy(_CUSTOMER_KEY, key)
                )
                for key in _FEATURE_KEYS
            },
        }
    )


def _count_feature_values(profiles: DataFrame) -> DataFrame:
    """Count the payments with each value of each categorical feature, across all customers."""
    feature_values = profiles.unpivot(
        "_cell_uses", list(_FEATURE_KEYS), "habit", "value"
    )
    return feature_values.groupBy("habit", "value").agg(
        F.sum("_cell_uses").alias("uses")
    )


def _with_categorical_surprisal(
    profiles: DataFrame, feature_counts: DataFrame
) -> DataFrame:
    """Add the surprisal of each feature combination, given the customer's other payments."""
    total_payments = (feature_counts.agg(F.sum("uses")).first()[0] or 1) / len(
        CATEGORICAL_FEATURES
    )
    enriched, surprisal = profiles, lit(0.0)
    for key in _FEATURE_KEYS:
        priors = feature_counts.filter(col("habit") == key).select(
            "value", col("uses") / total_payments
        )
        enriched = skew_safe_join(
            enriched, priors.toDF(key, f"{key}_share"), [key], key_source=profiles
        )
        smoothed_count = (
            col(f"{key}_uses") - 1 + PRIOR_PSEUDOCOUNT * col(f"{key}_share")
        )
        surprisal -= log(smoothed_count / (col("_payments") - 1 + PRIOR_PSEUDOCOUNT))
    return enriched.select(
        *_PROFILE_KEYS,
        "_amounts",
        "_sum",
        "_squares",
        surprisal.alias("_habit_surprise"),
    )


def _estimate_amount_priors(profiles: DataFrame) -> tuple[float, float]:
    """Return the global mean and the pooled within-customer variance of the log amounts."""
    amount_count = col("_amounts")
    log_sum = col("_sum")

    def sum_over_customers(value: Column) -> Column:
        """Sum a value repeated on each of a customer's rows, weighting rows by payment share so it counts once."""
        return F.sum(value * (col("_cell_uses") / col("_payments")))

    sum_squared_deviations = col("_squares") - try_divide(
        log_sum * log_sum, amount_count
    )
    mean, variance = profiles.agg(
        try_divide(sum_over_customers(log_sum), sum_over_customers(amount_count)),
        try_divide(
            sum_over_customers(sum_squared_deviations),
            sum_over_customers(greatest(amount_count - 1, lit(0))),
        ),
    ).first()
    return mean or 0.0, 1.0 if variance is None else variance


def _amount_surprisal(prior_mean: float, prior_variance: float) -> Column:
    """Return half the squared z-score of the log amount against the customer's other payments, or 0 if it is null."""
    log_amount = col("_log")
    other_count = col("_amounts") - 1
    other_sum = col("_sum") - log_amount
    other_sum_squares = col("_squares") - log_amount * log_amount
    # A single payment is already informative about a customer's mean, so the prior mean has a pseudocount of 1.
    mean = (other_sum + prior_mean) / (other_count + 1)
    sum_squared_deviations = coalesce(
        other_sum_squares - try_divide(other_sum * other_sum, other_count), lit(0.0)
    )
    variance = (sum_squared_deviations + PRIOR_PSEUDOCOUNT * prior_variance) / (
        greatest(other_count - 1, lit(0)) + PRIOR_PSEUDOCOUNT
    )
    predictive_variance = greatest(variance, lit(MIN_LOG_VARIANCE)) * (
        1 + 1 / (other_count + 1)
    )
    return when(
        log_amount.isNotNull(), (log_amount - mean) ** 2 / (2 * predictive_variance)
    ).otherwise(0.0)


def _compute_surprisal_cdf(payments: DataFrame) -> DataFrame:
    """Return one row per surprisal bin with the fraction of all payments at or below that bin."""
    bin_counts = payments.groupBy("_step").count()
    cdf = F.sum("count").over(Window.orderBy("_step")) / F.sum("count").over(
        Window.partitionBy()
    )
    return bin_counts.select("_step", cdf.alias("risk_score"))
