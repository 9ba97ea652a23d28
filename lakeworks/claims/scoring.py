"""Models trained on historical claims to predict denial probability and claim amount.

Both are linear models on binned features. One pass aggregates training claims with identical features into weighted
samples, so solver cost does not grow with the claim count. Per-category parameters are joined from a lookup table,
so high-cardinality categories are supported. All parameters are fitted on the training claims only.
"""

import math
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    datediff,
    exp,
    expr,
    greatest,
    isnull,
    least,
    lit,
    log,
    log1p,
    percentile,
    rint,
    try_divide,
    when,
)

from lakeworks.claims.staging import get_latest_records
from lakeworks.functions.text import normalize_code
from lakeworks.operators.joins import skew_safe_join
from lakeworks.sources.storage import materialize, create_scratch_folder

# Pseudo-counts that shrink each category toward the baseline. Unseen categories fall back to the baseline.
DENIAL_PRIOR_CLAIMS = 20
AMOUNT_PRIOR_CLAIMS = 3
# A small ridge penalty keeps the fit well-defined with constant or collinear features, or perfect separation.
RIDGE_PENALTY = 1e-3
LATE_REPORT_DAYS = 30
TYPICAL_COVERAGE_FACTOR = 50
# Predictions are clamped between one cent and the maximum representable claim amount.
LOG_AMOUNT_RANGE = (math.log(0.01), math.log(1e10))


def score_denials(
    raw_claims: DataFrame, raw_policies: DataFrame, cutoff: date
) -> DataFrame:
    """Fit a logistic regression on adjudicated claims dated before ``cutoff``, and score all other claims.

    Features are claim type, amount, reporting delay, third-party filing and whether the policy was in force.
    """
    claim_columns = (
        "policy_id",
        "claim_date",
        "claim_amount",
        "claim_type",
        "claim_status",
        "filed_by",
        "created_at",
    )
    claims = get_latest_records(raw_claims, "claim_id", *claim_columns)
    policies = get_latest_records(
        raw_policies, "policy_id", "customer_id", "start_date", "end_date"
    )
    status = normalize_code(col("claim_status"))
    delay_days = greatest(datediff("created_at", "claim_date"), lit(0))
    inputs = {
        "claim_type": normalize_code(col("claim_type")),
        "log_amount": _round_to_step(log("claim_amount"), 0.2),
        "log_delay": _round_to_step(log1p(delay_days), 0.5),
        "is_late": delay_days > LATE_REPORT_DAYS,
        "is_third_party": col("filed_by") != col("customer_id"),
        "is_outside_term": ~col("claim_date").between(
            col("start_date"), col("end_date")
        ),
    }
    label = when(status == "denied", 1.0).when(status.isin("approved", "paid"), 0.0)
    train_df, scoring_df = _split_by_cutoff(
        skew_safe_join(claims, policies, ["policy_id"], key_source=raw_claims),
        inputs,
        label,
        cutoff,
    )

    base_rate = _mean_label(train_df, default=0.5)
    smoothed_count = F.sum("claims") + DENIAL_PRIOR_CLAIMS
    smoothed_rate = (
        _claim_weighted_sum(col("label")) + base_rate * DENIAL_PRIOR_CLAIMS
    ) / smoothed_count
    type_effects = train_df.groupBy("claim_type").agg(
        (_log_odds(smoothed_rate) - _log_odds(base_rate)).alias("type_effect")
    )
    train_df, scoring_df = (
        skew_safe_join(df, type_effects, ["claim_type"])
        for df in (train_df, scoring_df)
    )
    features = [
        col("type_effect"),
        *(col(name) for name in inputs if name != "claim_type"),
        *(isnull(name) for name in ("log_amount", "is_third_party")),
    ]
    log_odds = _fit_linear_predictor(train_df, features, "binomial")
    probability = base_rate if log_odds is None else 1 / (1 + exp(-log_odds))
    is_denied = (col("label") == 1).alias("is_denied")
    return scoring_df.select(
        "claim_id", is_denied, probability.alias("denial_probability")
    )


def estimate_amounts(
    raw_claims: DataFrame, raw_policies: DataFrame, cutoff: date
) -> DataFrame:
    """Fit a log-linear model on positive claim amounts dated before ``cutoff``, and predict all other claims.

    Each claim type and policy type has its own intercept and coverage slope. Fitting in log space predicts
    a typical amount that is less sensitive to large outliers than the arithmetic mean.
    """
    claims = get_latest_records(
        raw_claims, "claim_id", "policy_id", "claim_date", "claim_amount", "claim_type"
    )
    policies = get_latest_records(
        raw_policies, "policy_id", "policy_type", "coverage_amount"
    )
    inputs = {
        "claim_type": normalize_code(col("claim_type")),
        "policy_type": normalize_code(col("policy_type")),
        "log_coverage": _round_to_step(log("coverage_amount"), 0.1),
    }
    joined_df = skew_safe_join(claims, policies, ["policy_id"], key_source=raw_claims)
    train_df, scoring_df = _split_by_cutoff(
        joined_df, inputs, log("claim_amount"), cutoff
    )

    # Ignore coverage far from the median: a fleet policy's total coverage does not predict a single claim.
    offset = col("log_coverage") - (
        train_df.agg(percentile("log_coverage", 0.5, col("claims"))).first()[0] or 0
    )
    coverage = when(F.abs(offset) <= math.log(TYPICAL_COVERAGE_FACTOR), offset)
    baseline = _fit_linear_predictor(
        train_df, [coverage, coverage.isNull()], "gaussian"
    )
    initial_columns = {
        "estimate": (
            _mean_label(train_df, default=0.0) if baseline is None else baseline
        ),
        "coverage": coalesce(coverage, lit(0.0)),
        "has_coverage": coverage.isNotNull(),
    }
    train_df, scoring_df = train_df.withColumns(
        initial_columns
    ), scoring_df.withColumns(initial_columns)
    for keys in (["claim_type"], ["policy_type"], ["claim_type", "has_coverage"]):
        coefficients = _fit_residual_regressions(train_df, keys)
        train_df, scoring_df = (
            _apply_residual_regressions(df, coefficients, keys)
            for df in (train_df, scoring_df)
        )

    lower_bound, upper_bound = map(lit, LOG_AMOUNT_RANGE)
    amount = exp(least(greatest("estimate", lower_bound), upper_bound))
    return scoring_df.select(
        "claim_id", "claim_amount", amount.alias("predicted_amount")
    )


def _round_to_step(value: Column, step: float) -> Column:
    return rint(value / step) * step


def _split_by_cutoff(
    claims: DataFrame, inputs: dict[str, Column], label: Column, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Split claims into a training set (labelled and dated before ``cutoff``) and a scoring set (all others).

    The training set has one row per feature combination, with its ``claims`` count and mean ``label``.
    Both sets are materialized so the upstream join runs only once.
    """
    scratch_dir = create_scratch_folder(claims.sparkSession, "scoring")
    is_training = (label.isNotNull() & (col("claim_date") < lit(cutoff))).eqNullSafe(
        True
    )
    derived = {**inputs, "label": label, "is_training": is_training}
    features_df = materialize(
        claims.withColumns(derived).select("claim_id", "claim_amount", *derived),
        f"{scratch_dir}/claims",
    )
    train_claims = features_df.filter("is_training")
    scoring_df = features_df.filter("NOT is_training")
    train_df = train_claims.groupBy(*inputs).agg(
        count("*").alias("claims"), avg("label").alias("label")
    )
    return materialize(train_df, f"{scratch_dir}/cells"), scoring_df


def _claim_weighted_sum(value: Column) -> Column:
    """Sum ``value`` across rows, weighted by each row's claim count."""
    return F.sum(value * col("claims"))


def _log_odds(rate: Column) -> Column:
    return log(try_divide(rate, 1 - rate))


def _fit_residual_regressions(train_df: DataFrame, keys: list[str]) -> DataFrame:
    """Fit a ridge regression of the current ``estimate`` residuals on coverage for each category."""
    coverage = col("coverage")
    residual = col("label") - col("estimate")
    mean_coverage = _claim_weighted_sum(coverage) / F.sum("claims")
    covariance = _claim_weighted_sum(
        coverage * residual
    ) - mean_coverage * _claim_weighted_sum(residual)
    variance = _claim_weighted_sum(
        coverage * coverage
    ) - mean_coverage * _claim_weighted_sum(coverage)
    coefficients = train_df.groupBy(*keys).agg(
        mean_coverage.alias("centre"),
        (_claim_weighted_sum(residual) / (F.sum("claims") + AMOUNT_PRIOR_CLAIMS)).alias(
            "level"
        ),
        (covariance / (variance + AMOUNT_PRIOR_CLAIMS)).alias("slope"),
    )
    return materialize(
        coefficients, f"{create_scratch_folder(train_df.sparkSession, 'scoring')}/lines"
    )


def _apply_residual_regressions(
    df: DataFrame, coefficients: DataFrame, keys: list[str]
) -> DataFrame:
    adjusted_estimate = expr(
        "estimate + coalesce(level + slope * (coverage - centre), 0)"
    )
    return (
        skew_safe_join(df, coefficients, keys)
        .withColumn("estimate", adjusted_estimate)
        .select(*df.columns)
    )


def _fit_linear_predictor(
    train_df: DataFrame, features: list[Column], family: str
) -> Column | None:
    """Fit a GLM, treating null features as 0. Return its linear predictor, or None for empty or constant labels."""
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label is None or math.isclose(min_label, max_label, abs_tol=1e-6):
        return None
    values = [coalesce(feature.cast("double"), lit(0.0)) for feature in features]
    assembled_df = train_df.select(
        "label", "claims", array_to_vector(array(*values)).alias("features")
    )
    estimator = GeneralizedLinearRegression(
        family=family, weightCol="claims", regParam=RIDGE_PENALTY, tol=1e-2
    )
    model = estimator.fit(assembled_df)
    terms = (
        value * weight
        for value, weight in zip(values, model.coefficients.toArray().tolist())
    )
    return sum(terms, lit(model.intercept))


def _mean_label(train_df: DataFrame, default: float) -> Column:
    """Return the mean label over all training claims, or ``default`` if there are none."""
    mean = train_df.agg(_claim_weighted_sum(col("label")) / F.sum("claims")).first()[0]
    return lit(default if mean is None else mean)
