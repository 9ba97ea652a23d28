"""Compare the built-in queries with their reference SQL on sample, edge-case and empty tables."""

import re
from importlib import import_module

import pytest

from lakeworks.commands import get_builtin_queries
from lakeworks.quality.reports import QualityError
from tests.support import assert_matches_sql, get_physical_plan, written_plans

QUERIES = get_builtin_queries()
# These queries have no single correct result; test_estimates.py and test_scoring.py verify their guarantees.
QUERIES_WITHOUT_SQL = {
    "approx_active_users",
    "approx_claim_amount_quantiles",
    "approx_key_profile",
    "claim_denial_model",
    "claim_severity_model",
    "dedup_transactions",
    "risk_score_backtest",
    "transaction_risk_score",
}
QUERIES_WITH_SQL = sorted(set(QUERIES) - QUERIES_WITHOUT_SQL)


def get_expected_sql(name: str) -> str:
    return getattr(import_module(f"{QUERIES[name].__module__}_sql"), name.upper())


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, sample_tables, name):
    assert_matches_sql(
        QUERIES[name](spark, sample_tables), sample_tables, get_expected_sql(name)
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_tables_without_auto_broadcast(
    spark, configure, odd_tables, name
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    with written_plans() as plans:
        result = QUERIES[name](spark, odd_tables)
    assert_matches_sql(result, odd_tables, get_expected_sql(name))
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython", "".join([*plans, get_physical_plan(result)])
    )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES_WITH_SQL if name != "configured_sql_etl"]
)
def test_matches_sql_on_empty_tables(spark, empty_tables, name):
    assert_matches_sql(
        QUERIES[name](spark, empty_tables), empty_tables, get_expected_sql(name)
    )


@pytest.mark.parametrize("name", sorted(QUERIES_WITHOUT_SQL - {"approx_key_profile"}))
def test_empty_tables_produce_no_estimates_or_scores(spark, empty_tables, name):
    assert QUERIES[name](spark, empty_tables).isEmpty()


def test_sql_job_fails_on_empty_source(spark, empty_tables):
    with pytest.raises(QualityError, match="empty"):
        QUERIES["configured_sql_etl"](spark, empty_tables)
