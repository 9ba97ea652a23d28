"""Analytical reports and ML predictions for claims and policies."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from lakeworks.claims import actuarial, policy_history, reports, scoring
from lakeworks.sources.datasets import RUN_TIME, read_insurance_sources, read_table

# By default, models are trained on claims dated before this cutoff.
TRAINING_CUTOFF = date(2025, 1, 1)


def _read_claims_and_policies(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "raw_claims"), read_table(
        spark, data_dir, "raw_policies"
    )


def monthly_claims_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claim counts and total amounts by month, policy type and claim status."""
    return reports.summarize_monthly_claims(*_read_claims_and_policies(spark, data_dir))


def loss_ratio_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the loss ratio (claims / premiums) by policy type and policyholder state."""
    return reports.compute_segment_loss_ratios(
        **read_insurance_sources(spark, data_dir)
    )


def policy_coverage_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim with its policy's running total, flagging totals that exceed the coverage limit."""
    return reports.compute_coverage_usage(*_read_claims_and_policies(spark, data_dir))


def claims_with_policy_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each claim to its policy's status and premium as of the claim date."""
    extracts = read_table(spark, data_dir, "policy_extracts")
    history = policy_history.backfill_history(
        extracts, ("policy_id", *policy_history.TRACKED_COLUMNS)
    )
    return policy_history.join_point_in_time_terms(
        read_table(spark, data_dir, "raw_claims"), history
    )


def policy_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize policy status transitions, such as cancellations and reinstatements, per extract."""
    return policy_history.compute_status_transitions(
        read_table(spark, data_dir, "policy_extracts")
    )


def policy_extract_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count policies by change type between consecutive extracts, including changes not tracked in policy history."""
    return policy_history.count_changes_per_extract(
        read_table(spark, data_dir, "policy_extracts")
    )


def monthly_earned_loss_ratio(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Compute the ratio of claims to earned premium for in-force policies, by month and policy type."""
    extracts, claims = (
        read_table(spark, data_dir, name) for name in ("policy_extracts", "raw_claims")
    )
    return actuarial.compute_earned_loss_ratios(extracts, claims, run_time.date())


def claim_development_triangle(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Build a loss development triangle of reported amounts by claim type, loss month and development month."""
    return actuarial.build_development_triangle(
        read_table(spark, data_dir, "raw_claims"), run_time.date()
    )


def ultimate_claims_estimate(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Estimate ultimate losses per loss month, including late-reported claims, using the chain-ladder method."""
    return actuarial.estimate_ultimate_losses(
        claim_development_triangle(spark, data_dir, run_time)
    )


def claim_filer_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of customers linked by claims filed on each other's policies."""
    return reports.find_filer_networks(**read_insurance_sources(spark, data_dir))


def claim_denial_model(
    spark: SparkSession, data_dir: str, training_cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train on decided claims dated before the cutoff and predict denial probability for later or undecided claims."""
    return scoring.score_denials(
        *_read_claims_and_policies(spark, data_dir), training_cutoff
    )


def claim_severity_model(
    spark: SparkSession, data_dir: str, training_cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train on claims dated before the cutoff and predict the typical amount for later or unpriced claims."""
    return scoring.estimate_amounts(
        *_read_claims_and_policies(spark, data_dir), training_cutoff
    )
