"""Tests for the scoring models: holdout accuracy, label leakage and edge-case inputs."""

import math
import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit, log, when

from lakeworks.claims.scoring import estimate_amounts, score_denials
from lakeworks.payments.disputes import backtest_risk
from lakeworks.payments.risk import score_risk
from lakeworks.queries import insights, payments, payments_sql
from lakeworks.queries.shared_sql import CURRENT_CLAIMS
from lakeworks.sources.datasets import read_table
from tests.support import assert_matches_sql, assert_rows, run_sql

BEFORE_CUTOFF_FILTER = "claim_date < DATE '2025-01-01'"
DECIDED_CLAIMS_FILTER = (
    "lower(trim(claim_status, ' ')) IN ('denied', 'approved', 'paid')"
)
RISK_INPUT_SCHEMA = "kind string, customer_id string, amount_usd double, currency string, payment_method string, source_bank string"


def area_under_curve(positives: list[float], negatives: list[float]) -> float:
    return float((np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2)


def get_non_training_ids(tables_dir: str, label_filter: str) -> list[str]:
    query = f"SELECT claim_id FROM {CURRENT_CLAIMS} WHERE ({BEFORE_CUTOFF_FILTER} AND {label_filter}) IS NOT TRUE"
    return sorted(row[0] for row in run_sql(tables_dir, query).fetchall())


def test_denial_model_auc_and_calibration_on_holdout(spark, sample_tables):
    scored = insights.claim_denial_model(spark, sample_tables).collect()
    denied, accepted = (
        [row.denial_probability for row in scored if row.is_denied is label]
        for label in (True, False)
    )
    assert area_under_curve(denied, accepted) > 0.74
    assert np.mean(denied + accepted) == pytest.approx(
        len(denied) / len(denied + accepted), abs=0.03
    )


def test_severity_model_outperforms_median_baseline(spark, sample_tables):
    median_sql = f"SELECT median(claim_amount::DOUBLE) FROM {CURRENT_CLAIMS} WHERE {BEFORE_CUTOFF_FILTER} AND claim_amount > 0"
    [(median,)] = run_sql(sample_tables, median_sql).fetchall()
    scored = insights.claim_severity_model(spark, sample_tables).filter(
        "claim_amount > 0"
    )
    errors = (
        avg(F.abs(log(col("claim_amount") / pred)))
        for pred in (col("predicted_amount"), median)
    )
    model_error, median_error = scored.agg(*errors).first()
    assert model_error < 0.5 * median_error


@pytest.mark.parametrize(
    ("model", "is_labelled", "label", "other_value", "highest"),
    [
        (score_denials, DECIDED_CLAIMS_FILTER, "claim_status", "denied", 1),
        (estimate_amounts, "claim_amount > 0", "claim_amount", 7, 1e11),
    ],
)
def test_models_score_edge_case_claims_without_label_leakage(
    spark, odd_tables, model, is_labelled, label, other_value, highest
):
    claims, policies = (
        read_table(spark, odd_tables, name) for name in ("raw_claims", "raw_policies")
    )
    relabelled = claims.withColumn(
        label, when(expr(BEFORE_CUTOFF_FILTER), col(label)).otherwise(other_value)
    )
    scores, rescored = (
        sorted(
            (row[0], row[2])
            for row in model(df, policies, insights.TRAINING_CUTOFF).collect()
        )
        for df in (claims, relabelled)
    )
    assert [claim_id for claim_id, _ in scores] == get_non_training_ids(
        odd_tables, is_labelled
    )
    assert all(0 < score < highest for _, score in scores)
    assert dict(rescored) == pytest.approx(dict(scores))


def test_severity_model_is_accurate_with_high_cardinality_categories(spark):
    category_expr = "CAST(id % 60 AS string)"
    common_columns = (
        f"{category_expr} AS policy_id",
        "id AS arrival_no",
        "TIMESTAMP_NTZ '2025-01-01' AS loaded_at",
    )
    policies = spark.range(60).selectExpr(
        *common_columns, f"{category_expr} AS policy_type", "1000 AS coverage_amount"
    )
    claims = spark.range(1800).selectExpr(
        *common_columns,
        "id AS claim_id",
        f"{category_expr} AS claim_type",
        "100 + 10 * (id % 60) AS claim_amount",
        "if(id < 1740, DATE '2024-01-01', NULL) AS claim_date",
    )
    scored = estimate_amounts(claims, policies, insights.TRAINING_CUTOFF).collect()
    within_tolerance = [
        row
        for row in scored
        if row.predicted_amount == pytest.approx(row.claim_amount, rel=0.02)
    ]
    assert len(scored) == len(within_tolerance) == 60


def test_models_handle_empty_training_set_and_constant_labels(spark, odd_tables):
    claims, policies = (
        read_table(spark, odd_tables, name) for name in ("raw_claims", "raw_policies")
    )
    untrained_scores = score_denials(claims, policies, date(1990, 1, 1))
    assert {row.denial_probability for row in untrained_scores.collect()} == {0.5}
    predictions = estimate_amounts(
        claims.withColumn("claim_amount", lit(50)), policies, insights.TRAINING_CUTOFF
    )
    assert all(
        row.predicted_amount == pytest.approx(50) for row in predictions.collect()
    )


def test_risk_score_uses_per_customer_baseline(frame, tmp_path):
    rng, rows = random.Random(11), []
    for i in range(60):
        # Half the customers pay about 10 by card and half about 10,000 by wire, so no payment is a global outlier.
        (base_amount, method), (other_amount, other_method) = rng.sample(
            [(10, "card"), (10_000, "wire")], 2
        )
        customer_id = f"A{i}"
        amounts = [base_amount * rng.lognormvariate(0, 0.3) for _ in range(25)]
        rows += [
            ("usual", customer_id, amount, "USD", method, "north") for amount in amounts
        ]
        rows.append(
            ("odd amount", customer_id, float(other_amount), "USD", method, "north")
        )
        rows.append(
            (
                "odd method",
                customer_id,
                float(base_amount),
                "USD",
                other_method,
                "north",
            )
        )
    scored = score_risk(frame(RISK_INPUT_SCHEMA, *rows), str(tmp_path)).collect()
    scores = {
        kind: [row.risk_score for row in scored if row.kind == kind]
        for kind in {row.kind for row in scored}
    }
    assert area_under_curve(scores["odd amount"], scores["usual"]) > 0.99
    assert area_under_curve(scores["odd method"], scores["usual"]) > 0.95


def test_risk_score_handles_invalid_amounts_and_single_payment_customers(
    frame, tmp_path
):
    amounts = (None, math.nan, math.inf, 0.0, -1.0, 1e308)
    edge_case_df = frame(
        RISK_INPUT_SCHEMA,
        *({"amount_usd": amount} for amount in amounts),
        {"customer_id": "lone"},
    )
    scored = score_risk(edge_case_df, str(tmp_path))
    assert [0 < row.risk_score <= 1 for row in scored.collect()] == [True] * 7


def test_scoring_preserves_silver_rows(spark, odd_tables):
    silver = payments.transaction_risk_score(spark, odd_tables)
    assert silver.filter("risk_score BETWEEN 0 AND 1").count() == silver.count()
    assert_matches_sql(silver.drop("risk_score"), odd_tables, payments_sql.BANK_SILVER)


def test_backtest_counts_each_unauthorized_payment_once(frame):
    scores = [
        ("a", 0.95),
        ("b", 0.92),
        ("c", 0.9),
        ("d", 0.1),
        ("e", None),
        (None, 0.6),
    ]
    disputes = [
        ("a", "unauthorized"),
        ("a", "unauthorized"),
        ("a", None),
        ("b", "wrong_amount"),
    ]
    disputes += [
        ("c", " UNAUTHORIZED "),
        ("e", "unauthorized"),
        (None, "unauthorized"),
        ("unknown", "unauthorized"),
    ]
    scored = frame("transaction_id string, risk_score double", *scores)
    metrics = backtest_risk(
        scored, frame("transaction_id string, reason string", *disputes), [1, 0.9, 0.5]
    )
    assert_rows(
        metrics,
        [
            (1.0, 0, 0, None, 0.0, None),
            (0.9, 2, 1, 0.5, 1 / 3, 1.0),
            (0.5, 4, 2, 0.5, 2 / 3, 1.0),
        ],
    )


def test_top_risk_decile_captures_most_unauthorized_payments(spark, sample_tables):
    metrics = {
        row.threshold: row
        for row in payments.risk_score_backtest(spark, sample_tables).collect()
    }
    assert metrics[0.9].recall > 0.7 and metrics[0.99].lift > 15
