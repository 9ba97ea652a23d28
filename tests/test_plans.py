"""Physical plan tests for the optimizations that keep queries efficient on large tables."""

import re

import pytest

from lakeworks.claims.feed import validate_claims
from lakeworks.operators import joins
from lakeworks.queries import checks, feeds, payments, warehouse
from lakeworks.sources.datasets import RUN_TIME, read_table
from tests.support import get_physical_plan, written_plans


@pytest.fixture
def plan_of(spark, sample_tables, configure):
    configure("spark.sql.maxMetadataStringLength", 10_000)
    return lambda query: get_physical_plan(query(spark, sample_tables))


def get_scanned_columns(plan: str) -> set[str]:
    return {
        name
        for schema in re.findall(r"ReadSchema: (.*)", plan)
        for name in re.findall(r"(\w+):", schema)
    }


def test_violation_filter_is_pushed_down(plan_of):
    plan = plan_of(checks.violations_positive_amount)
    assert "LessThanOrEqual(claim_amount," in plan and get_scanned_columns(plan) == {
        "claim_id",
        "claim_amount",
    }


def test_silver_row_count_scans_only_required_columns(plan_of):
    required_columns = {"transaction_id", "arrival_no", "amount", "status"}
    assert (
        get_scanned_columns(plan_of(payments.layer_reconciliation)) == required_columns
    )


def test_model_test_suite_prunes_untested_columns(plan_of):
    assert not get_scanned_columns(plan_of(checks.model_test_suite)) & {
        "description",
        "first_name",
        "coverage_amount",
    }


def test_small_dimension_joins_do_not_shuffle_claims(plan_of):
    assert "Exchange hashpartitioning" not in plan_of(warehouse.claims_enriched)


def test_large_dimensions_are_not_broadcast(plan_of, as_if_large):
    assert "Broadcast" not in plan_of(warehouse.claims_enriched)


def test_payload_body_array_and_items_are_each_parsed_once(plan_of):
    assert plan_of(feeds.api_payload_messages).count("from_json") == 3


def test_model_test_suite_on_large_tables_adds_no_joins_and_scans_each_key_once(
    plan_of, request
):
    baseline_join_count = plan_of(checks.model_test_suite).count("Join ")
    request.getfixturevalue("as_if_large")
    joins._get_frequent_hashes.cache_clear()
    assert plan_of(checks.model_test_suite).count("Join ") <= baseline_join_count
    # One cache miss per join key: the claims' policy and claimant keys, and the policy and customer primary keys.
    assert joins._get_frequent_hashes.cache_info().misses == 4


def test_filter_is_pushed_down_through_salted_join(plan_of, as_if_large):
    def validate_single_delivery(spark, tables_dir):
        claims, policies = (
            read_table(spark, tables_dir, name)
            for name in ("claim_feed", "raw_policies")
        )
        return validate_claims(claims, policies, RUN_TIME.date()).filter(
            "delivered_on = DATE '2025-06-30'"
        )

    plan = plan_of(validate_single_delivery)
    assert "explode(sequence" in plan and "EqualTo(delivered_on," in plan


def test_each_warehouse_load_scans_only_its_own_deliveries(plan_of, as_if_large):
    with written_plans() as plans:
        plan_of(feeds.claims_warehouse_append)
    assert ["GreaterThan(delivered_on," in plan for plan in plans] == [True, True]


def test_gateway_silver_is_computed_once_for_detail_and_summary(plan_of, as_if_large):
    with written_plans() as plans:
        plans.append(plan_of(payments.transactions_with_summary))
    assert "".join(plans).count("gateway_transactions.parquet") == 1
