"""Tests for approximate query accuracy, plus ordering and deduplication guarantees that SQL comparisons miss."""

from itertools import pairwise

import pytest
from pyspark.sql.functions import col, desc

from lakeworks.activity.users import estimate_active_users
from lakeworks.queries import checks, dashboards, payments, upkeep
from tests.support import assert_rows, run_sql


@pytest.fixture(params=["sample_tables", "odd_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def is_near(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= (max(0.05 * exact, 2) if exact else 0)


def test_approx_active_users_is_within_tolerance(spark, tables):
    exact_sql = """
        SELECT day, count(*) FILTER (ts::DATE = day), count(DISTINCT user_id) FILTER (ts::DATE = day),
               count(DISTINCT user_id)
        FROM (SELECT DISTINCT ts::DATE AS day FROM events) JOIN events ON ts::DATE BETWEEN day - 2 AND day
        GROUP BY day ORDER BY day
    """
    estimates = (
        dashboards.approx_active_users(spark, tables).orderBy("event_date").collect()
    )
    for estimate, exact in zip(
        estimates, run_sql(tables, exact_sql).fetchall(), strict=True
    ):
        assert estimate[:2] == exact[:2] and all(map(is_near, estimate[2:], exact[2:]))


def test_high_cardinality_estimates_ignore_duplicates_order_and_partitioning(spark):
    events = spark.range(0, 200_000, 1, 1).selectExpr(
        "TIMESTAMP_NTZ '2025-01-01' AS ts", "id AS user_id"
    )
    baseline = estimate_active_users(events)
    expected_with_duplicates = baseline.withColumn(
        "event_count", col("event_count") * 2
    )
    assert is_near(baseline.first().approx_dau, 200_000)
    assert_rows(
        estimate_active_users(events.sortWithinPartitions(desc("user_id"))), baseline
    )
    assert_rows(
        estimate_active_users(events.union(events).repartition(5)),
        expected_with_duplicates,
    )


def test_key_profile_is_exact_except_for_distinct_counts(spark, tables):
    profiles = checks.approx_key_profile(spark, tables).collect()
    assert len(profiles) == 6
    for table, column, *actual in profiles:
        exact_sql = f"SELECT count(*), count(*) - count({column}), count(DISTINCT {column}) FROM {table}"
        [(row_count, null_count, distinct_count)] = run_sql(
            tables, exact_sql
        ).fetchall()
        assert actual[:2] == [row_count, null_count] and is_near(
            actual[2], distinct_count
        )


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, tables):
    exact_sql = """
        SELECT lower(trim(claim_type, ' ')), list(claim_amount)
        FROM raw_claims WHERE claim_amount IS NOT NULL GROUP BY 1
    """
    amounts_by_type = dict(run_sql(tables, exact_sql).fetchall())
    for claim_type, count, *quantiles in checks.approx_claim_amount_quantiles(
        spark, tables
    ).collect():
        amounts = amounts_by_type.pop(claim_type)
        assert (
            count == len(amounts)
            and quantiles == sorted(quantiles)
            and set(quantiles) <= set(amounts)
        )
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert (
                sum(amount < value for amount in amounts)
                <= (probability + 0.005) * count
            )
            assert (
                sum(amount <= value for amount in amounts)
                >= (probability - 0.005) * count
            )
    assert not amounts_by_type


def test_dedup_keeps_one_complete_input_row_per_key(spark, tables):
    rows = run_sql(
        tables, "SELECT * EXCLUDE (source_file) FROM bank_transactions"
    ).fetchall()
    deduplicated = [
        tuple(row) for row in payments.dedup_transactions(spark, tables).collect()
    ]
    assert set(deduplicated) <= set(rows)
    assert (
        len(deduplicated)
        == len({row[0] for row in deduplicated})
        == len({row[0] for row in rows})
    )


@pytest.mark.parametrize(
    ("query", "position"),
    [
        (payments.customer_volume_ranking, lambda row: row.sort_position),
        (payments.transactions_with_summary, lambda row: -row.total_amount_usd),
        (
            payments.gold_daily_volume,
            lambda row: [(value is not None, value or "") for value in row[:2]],
        ),
        (dashboards.dau_rolling_average, lambda row: row.event_date),
        (upkeep.latest_wins_upsert, lambda row: row.id),
    ],
)
def test_ordered_queries_return_sorted_rows(
    spark, sample_tables, as_if_large, query, position
):
    sort_keys = map(position, query(spark, sample_tables).collect())
    assert all(previous <= current for previous, current in pairwise(sort_keys))
