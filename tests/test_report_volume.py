"""Tests for shuffle volume, policy key skew and edge cases in claim-level reports."""

import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import DataFrame

from lakeworks.claims.policy_history import backfill_history
from lakeworks.claims.reports import compute_coverage_usage
from lakeworks.operators.joins import as_of_join
from lakeworks.queries import insights, insights_sql
from lakeworks.sources.storage import materialize
from tests.support import (
    assert_matches_sql,
    assert_rows,
    largest_partition_fraction,
    get_physical_plan,
    measure_shuffle_bytes,
)

VERSIONS_SCHEMA = "k string, v int, valid_from timestamp_ntz, valid_to timestamp_ntz"


def test_policy_history_join_scans_claims_once(spark, sample_tables, as_if_large):
    plan = get_physical_plan(insights.claims_with_policy_as_of(spark, sample_tables))
    assert len(re.findall(r"FileScan parquet \[claim_id", plan)) == 1
    assert plan.count("Exchange") == 4 and "Broadcast" not in plan


@pytest.mark.parametrize("broadcast_bytes", [-1, 10**7])
def test_as_of_join_returns_one_row_per_input_row_on_edge_cases(
    frame, configure, broadcast_bytes
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    start = datetime(2025, 1, 2)
    epsilon = timedelta(microseconds=1)
    versions = frame(
        VERSIONS_SCHEMA,
        ("brief", 1, start, start + epsilon),
        ("brief", 2, start + epsilon, start + timedelta(days=1)),
        ("unseen", 3, start + epsilon, start + timedelta(hours=1)),
        ("undated", 4, None, start),
        ("undated", None, start, None),
        ("", 5, None, None),
        (None, 6, start, None),
    )
    days = [None, date(2025, 1, 1), date(2025, 1, 2), date(2025, 1, 3)]
    expected_matches = {("brief", days[2]): 1, ("undated", days[1]): 4} | {
        ("", day): 5 for day in days[1:]
    }
    input_rows = 2 * [
        (key, day)
        for key in ("brief", "unseen", "undated", "", None, "unknown")
        for day in days
    ]
    df = frame("k string, day date", *input_rows)
    joined = as_of_join(df, versions, "k", "day")
    assert_rows(
        joined.select("k", "day", "v"),
        [(*row, expected_matches.get(row)) for row in input_rows],
    )
    assert_rows(
        as_of_join(df, versions.limit(0), "k", "day"),
        [(*row, None, None, None) for row in input_rows],
    )
    assert as_of_join(df.limit(0), versions, "k", "day").isEmpty()


def test_as_of_join_avoids_skew_on_hot_key_with_hourly_versions(
    spark, frame, as_if_large
):
    hours = [datetime(2025, 1, 1) + timedelta(hours=n) for n in range(24 * 50 + 1)]
    versions = frame(
        VERSIONS_SCHEMA, *(("hot", n, hours[n], hours[n + 1]) for n in range(24 * 50))
    )
    df = spark.range(0, 8000, 1, 8).selectExpr(
        "id", "'hot' AS k", "DATE '2025-01-01' + int(id % 50) AS day"
    )
    joined = as_of_join(df, versions, "k", "day")
    assert_rows(joined.select("id", "v"), [(n, 24 * (n % 50)) for n in range(8000)])
    assert largest_partition_fraction(joined) < 0.4
    assert not re.search(r"cast\(day#\d+ as timestamp", get_physical_plan(joined))


def test_history_backfill_preaggregates_hot_policy_id(spark, frame, as_if_large):
    times = [datetime(2025, 1, day) for day in (1, 2, 3)]
    columns = ("policy_id", "status", "premium_amount")
    base_rows = [
        ("", None, 1, times[0], 1),
        ("", "old", 1, times[1], 2),
        ("", None, 1, times[1], 3),
    ]
    extracts = frame(
        "policy_id string, status string, premium_amount long, extracted_at timestamp_ntz, arrival_no long",
        *2 * [*base_rows, ("", None, None, times[2], 4), (None, "new", 1, times[0], 5)],
    )
    hot_key_df = spark.range(6, 60_000, 1, 8).selectExpr(
        "'hot'",
        "'new'",
        "id",
        "timestampadd(DAY, id % 2, TIMESTAMP_NTZ '2025-01-01')",
        "id",
    )
    history = backfill_history(extracts.union(hot_key_df), columns).drop("scd_id")
    assert measure_shuffle_bytes(history.collect) < 50_000
    expected = [("", None, 1, times[0], times[2]), ("", None, None, times[2], None)]
    expected += [
        ("hot", "new", 59_998, times[0], times[1]),
        ("hot", "new", 59_999, times[1], None),
    ]
    assert_rows(history, expected)
    lookup_keys = frame(
        "policy_id string, day date", ("", times[1].date()), ("hot", times[1].date())
    )
    assert_rows(
        as_of_join(lookup_keys, history, "policy_id", "day").drop("day"),
        [expected[0], expected[3]],
    )


def create_claims_and_policies(
    spark, folder, policy_expr: str, day_expr: str = "id % 89"
) -> tuple[DataFrame, DataFrame]:
    """Write claims and policies tables containing nulls, duplicates, updated rows and unknown policy IDs.

    ``policy_expr`` and ``day_expr`` are SQL expressions for each claim's policy ID and day offset.
    """
    ordering_columns = ("nullif(id % 7, 0) AS loaded_at", "id AS arrival_no")
    claims = spark.range(0, 9000, 1, 8).selectExpr(
        "string(nullif(id % 8000, 0)) AS claim_id",
        f"string(nullif({policy_expr}, 0)) AS policy_id",
        f"DATE '2025-01-01' + int(nullif({day_expr}, 0)) AS claim_date",
        "CAST(nullif(id % 11, 0) - 3.01 AS decimal(12,2)) AS claim_amount",
        *ordering_columns,
    )
    policies = spark.range(1000).selectExpr(
        "string(nullif(id % 900, 0)) AS policy_id",
        "CAST(nullif(id % 13, 0) AS decimal(12,2)) AS coverage_amount",
        *ordering_columns,
    )
    return (
        materialize(
            claims.union(claims.filter("arrival_no % 5 = 0")),
            f"{folder}/raw_claims.parquet",
        ),
        materialize(policies.union(policies), f"{folder}/raw_policies.parquet"),
    )


def test_running_totals_and_coverage_share_one_claims_shuffle(
    spark, tmp_path, as_if_large
):
    plan = get_physical_plan(
        compute_coverage_usage(*create_claims_and_policies(spark, tmp_path, "id % 997"))
    )
    # The other two shuffles select the latest record per claim and per policy.
    assert plan.count("Exchange") == 3 and "Broadcast" not in plan


@pytest.mark.parametrize(
    ("policy", "day"),
    [("id % 997", "id % 89"), ("if(id % 3 = 0, id % 997, 1)", "id % 89"), ("1", "1")],
)
def test_coverage_usage_is_exact_and_balanced_under_policy_or_date_skew(
    spark, tmp_path, as_if_large, policy, day
):
    usage = compute_coverage_usage(
        *create_claims_and_policies(spark, tmp_path, policy, day)
    )
    assert_matches_sql(usage, str(tmp_path), insights_sql.POLICY_COVERAGE_USAGE)
    assert largest_partition_fraction(usage) < 0.4
