"""Tests for insurance business rules against hand-calculated results. All data is synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from lakeworks.claims import actuarial, marts, reports
from lakeworks.claims.incremental import build_current_facts
from lakeworks.claims.staging import stage_claims, stage_customers, stage_policies
from lakeworks.sources.datasets import read_table
from tests.support import assert_rows


@pytest.fixture
def raw(spark, frame, empty_tables):
    """Return a raw table factory that assigns ``arrival_no`` in row order and leaves unspecified columns null."""

    def build(table: str, columns: str, *rows: tuple):
        records = [
            {"arrival_no": n, **dict(zip(columns.split(), row, strict=True))}
            for n, row in enumerate(rows)
        ]
        return frame(
            read_table(spark, empty_tables, f"raw_{table}").schema.toDDL(), *records
        )

    return build


def test_full_and_incremental_facts_differ_on_orphan_claims_and_duplicate_policies(raw):
    claims = raw(
        "claims",
        "claim_id policy_id filed_by claim_amount",
        ("C1", "P1", 1, 5200),
        ("C2", "P9", 9, 1),
    )
    policies = raw(
        "policies",
        "policy_id policy_type coverage_amount",
        ("P1", "HOME", 0),
        ("P1", "Auto", 50_000),
    )
    customers = raw(
        "customers", "customer_id first_name last_name", (1, " Ada", "Example ")
    )
    full_facts = marts.build_claim_facts(
        stage_claims(claims), stage_policies(policies), stage_customers(customers)
    )
    assert_rows(
        full_facts.select(
            "claim_id", "policy_id", "customer_id", "claim_coverage_ratio"
        ),
        [
            ("C1", "P1", 1, None),
            ("C1", "P1", 1, Decimal("10.40")),
            ("C2", None, None, None),
        ],
    )
    current_facts = build_current_facts(claims, policies, customers)
    assert_rows(
        current_facts.select(
            "claim_id", "policy_id", "customer_id", "policy_type", "customer_name"
        ),
        [("C1", "P1", 1, "auto", "Ada Example"), ("C2", "P9", 9, None, None)],
    )


def test_customer_dimension_attributes_claims_to_filer_not_policyholder(raw):
    customers = raw("customers", "customer_id", (1,), (2,), (None,))
    policy_rows = [(1, "ACTIVE", 100), (1, " active", 50), (None, "active", 1)]
    policies = raw("policies", "customer_id status premium_amount", *policy_rows)
    claims = raw(
        "claims", "filed_by claim_amount", (2, 10), (2, None), (2, 5), (None, 7)
    )
    dimension = marts.build_customer_dimension(
        stage_customers(customers), stage_policies(policies), stage_claims(claims)
    )
    totals = dimension.drop("full_name", "email", "state_code", "customer_since")
    assert_rows(
        totals,
        [
            (1, 2, 1, 150, 0, 0, 0.0),
            (2, 0, 0, 0, 3, 15, 7.5),
            (None, 0, 0, 0, 0, 0, 0.0),
        ],
    )


def test_same_day_claims_share_running_total_and_restated_claims_count_once(raw):
    day1, day2 = date(2025, 1, 1), date(2025, 1, 2)
    rows = [
        ("C1", day1, 999),
        ("C1", day1, 100),
        ("C2", day2, 1),
        ("C3", day2, None),
        ("C4", None, 5),
    ]
    claims = raw(
        "claims",
        "policy_id claim_id claim_date claim_amount",
        *(("P1", *row) for row in rows),
    )
    usage = reports.compute_coverage_usage(
        claims, raw("policies", "policy_id coverage_amount", ("P1", 100))
    )
    expected = [("C1", 100, False), ("C2", 101, True), ("C3", 101, True)]
    assert_rows(usage.select("claim_id", "claimed_to_date", "over_coverage"), expected)


def test_network_edges_require_known_filer_and_policyholder(raw):
    customers = raw("customers", "customer_id", *((n,) for n in range(1, 8)))
    holders = [
        ("shared", 2),
        ("shared", 3),
        ("unclaimed", 4),
        ("unclaimed", 5),
        ("stranger", 99),
    ]
    filers = [("shared", 1), ("unclaimed", 99), ("stranger", 6), ("stranger", 7)]
    claims = raw("claims", "policy_id filed_by", *filers)
    policies = raw("policies", "policy_id customer_id", *holders)
    expected = [(1, 1, 3), (2, 1, 3), (3, 1, 3), *((n, n, 1) for n in range(4, 8))]
    assert_rows(reports.find_filer_networks(claims, policies, customers), expected)


def test_loss_ratio_includes_only_claims_on_in_force_policies(frame, raw):
    first_extract_at = datetime(2025, 1, 1)
    second_extract_at = datetime(2025, 1, 20)
    extracts = frame(
        "policy_id string, policy_type string, status string, end_date date, extracted_at timestamp_ntz",
        ("retyped", " Home ", "active", None, first_extract_at),
        ("retyped", "auto", "Active", None, second_extract_at),
        ("lapsed", "home", "active", date(2025, 1, 15), first_extract_at),
        ("lapsed", "home", "active", date(2025, 1, 15), second_extract_at),
        ("vanished", "home", "active", None, first_extract_at),
        ("cancelled", "auto", "cancelled", None, second_extract_at),
    ).selectExpr(
        "*",
        "10 AS premium_amount",
        "DATE '2024-01-01' AS start_date",
        "0 AS arrival_no",
    )
    rows = [
        ("retyped", date(2025, 1, 9), 12, "paid"),
        ("retyped", date(2025, 1, 9), 999, " DENIED"),
        ("retyped", date(2025, 2, 9), 20, None),
        ("retyped", date(2025, 3, 1), 999, "paid"),
        ("lapsed", date(2025, 1, 15), 3, "paid"),
        ("lapsed", date(2025, 1, 16), 100, "paid"),
        ("cancelled", date(2025, 2, 9), 200, "paid"),
        ("vanished", date(2025, 2, 9), 300, "paid"),
        (None, None, 400, "paid"),
    ]
    rows_with_ids = ((f"C{i}", *row) for i, row in enumerate(rows))
    claims = raw(
        "claims",
        "claim_id policy_id claim_date claim_amount claim_status",
        *rows_with_ids,
    )
    assert_rows(
        actuarial.compute_earned_loss_ratios(extracts, claims, date(2025, 3, 10)),
        [
            (date(2025, 1, 1), "home", 3, 30, 15, 100, Decimal("0.50")),
            (date(2025, 2, 1), "auto", 1, 10, 20, 200, Decimal("2.00")),
            (date(2025, 2, 1), "unknown", 0, 0, 0, 300, 0),
            (None, "unknown", 0, 0, 0, 400, 0),
        ],
    )


def test_development_triangle_fills_gaps_with_zeros_and_excludes_denied_claims(raw):
    rows = [("C1", date(2025, 3, 1), "paid"), ("C2", date(2025, 1, 9), "Denied ")]
    columns = "claim_id created_at claim_status claim_date claim_amount"
    claims = raw("claims", columns, *((*row, date(2025, 1, 9), 50) for row in rows))
    triangle = actuarial.build_development_triangle(claims, date(2025, 5, 1)).drop(
        "claim_type", "claim_month"
    )
    assert_rows(triangle, [(0, 0, 0), (1, 0, 0), (2, 50, 50), (3, 0, 50)])


def test_ultimate_loss_estimate_approximates_final_cost_despite_reporting_lag(raw):
    rng, rows = random.Random(2), []
    for i in range(20_000):
        loss_date = date(2024, 1, 1) + timedelta(days=rng.randrange(366))
        report_date = loss_date + timedelta(days=min(rng.expovariate(1 / 40), 200))
        status = rng.choice(["paid", "paid", "denied"])
        rows.append((f"C{i}", loss_date, report_date, rng.randint(50, 150), status))
    claims = raw(
        "claims", "claim_id claim_date created_at claim_amount claim_status", *rows
    )
    estimate = actuarial.estimate_ultimate_losses(
        actuarial.build_development_triangle(claims, date(2025, 1, 1))
    )
    reported, ultimate = estimate.selectExpr(
        "double(sum(reported_amount))", "sum(ultimate_amount)"
    ).first()
    final_cost = sum(amount for _, _, _, amount, status in rows if status == "paid")
    assert reported < 0.92 * final_cost and ultimate == pytest.approx(
        final_cost, rel=0.015
    )


def test_recent_months_are_projected_with_historical_development_factors(raw):
    # (loss month, report month, amount). The age-to-age development factors are 2.0, then 1.1.
    rows = [
        (1, 1, 100),
        (1, 2, 100),
        (1, 3, 20),
        (2, 2, 50),
        (2, 3, 50),
        (3, 3, 10),
        (3, 4, 999),
        (3, 2, 999),
    ]
    records = [
        (f"C{n}", date(2025, loss, 9), date(2025, report, 9), cost)
        for n, (loss, report, cost) in enumerate(rows)
    ]
    claims = raw("claims", "claim_id claim_date created_at claim_amount", *records)
    estimate = actuarial.estimate_ultimate_losses(
        actuarial.build_development_triangle(claims, date(2025, 4, 15))
    )
    expected = [(1, 220, 1.0, 220.0), (2, 100, 1.1, 110.0), (3, 10, 2.2, 22.0)]
    assert_rows(
        estimate,
        [("unknown", date(2025, month, 1), *values) for month, *values in expected],
    )
