"""Data quality checks and profiling queries for the insurance tables."""

from collections.abc import Callable, Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lakeworks.claims import checks, marts
from lakeworks.claims.incremental import get_latest_claims
from lakeworks.claims.staging import stage_claims, stage_customers, stage_policies
from lakeworks.functions.text import normalize_code
from lakeworks.operators.batches import union_all
from lakeworks.quality import freshness, profile, thresholds
from lakeworks.quality.declared import (
    AcceptedValues,
    ColumnTest,
    NotNull,
    Positive,
    Relations,
    Relationship,
    Unique,
    run_tests,
)
from lakeworks.sources.datasets import RUN_TIME, read_insurance_sources, read_table

# Primary key, key columns and non-nullable columns for each source table.
PRIMARY_KEYS = {
    "raw_customers": "customer_id",
    "raw_policies": "policy_id",
    "raw_claims": "claim_id",
}
KEY_COLUMNS = {
    "raw_customers": ("customer_id",),
    "raw_policies": ("policy_id", "customer_id"),
    "raw_claims": ("claim_id", "policy_id", "filed_by"),
}
REQUIRED_COLUMNS = {
    "raw_customers": ("customer_id", "state_code"),
    "raw_policies": ("policy_id", "customer_id"),
    "raw_claims": ("claim_id", "policy_id"),
}
# Each query returns a failure count; zero means the check passed.
POLICY_CHECKS = {
    "row_count": "SELECT if(count(*) = 0, 1, 0) FROM policies",
    "negative_coverage": "SELECT count(*) FROM policies WHERE coverage_amount < 0",
    "ends_before_start": "SELECT count(*) FROM policies WHERE end_date < start_date",
    "negative_premium": "SELECT count(*) FROM policies WHERE premium_amount < 0",
}


def claims_quality_report(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run eight standard checks on the raw claims and return each result with the overall pass/fail status."""
    claims, policies = (
        read_table(spark, data_dir, name) for name in ("raw_claims", "raw_policies")
    )
    return checks.check_raw_claims(claims, policies, run_time.date())


def _stage_sources(sources: Relations) -> tuple[DataFrame, DataFrame, DataFrame]:
    claims = stage_claims(sources["raw_claims"])
    policies = stage_policies(sources["raw_policies"])
    return claims, policies, stage_customers(sources["raw_customers"])


def model_test_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all declared source and model tests. Models are not materialized, so only tested columns are computed."""
    sources = read_insurance_sources(spark, data_dir)
    claims, policies, customers = _stage_sources(sources)
    models = {
        "stg_claims": claims,
        "stg_policies": policies,
        "stg_customers": customers,
        "dim_customers": marts.build_customer_dimension(customers, policies, claims),
        "dim_policies": marts.build_policy_dimension(policies, claims),
        "fct_claims": marts.build_claim_facts(claims, policies, customers),
        # Skip enrichment: it does not add or drop rows, and only claim_id is tested.
        "fct_claims_incremental": get_latest_claims(sources["raw_claims"]),
    }
    return run_tests(checks.MODEL_TESTS, sources | models).drop("rows_checked")


def _union_violations(
    tests: Iterable[ColumnTest],
    relations: Relations,
    detail_columns: Callable[[Column], list],
) -> DataFrame:
    """Union violations, labelled by table and column. ``detail_columns`` maps the tested column to extra columns."""
    return union_all(
        test.violations(relations).select(
            lit(test.relation).alias("table_name"),
            lit(test.column).alias("column_name"),
            *detail_columns(col(test.column))
        )
        for test in tests
    )


def violations_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """The key values that occur more than once in a source."""
    tests = [Unique(table, key) for table, key in PRIMARY_KEYS.items()]
    sources = read_insurance_sources(spark, data_dir)
    violations = _union_violations(
        tests, sources, lambda key: [key.cast("string").alias("key_value"), "n_records"]
    )
    return violations.drop("column_name")


def violations_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source rows with a null in a required column, identified by ``arrival_no``."""
    tests = [
        NotNull(table, column)
        for table, columns in REQUIRED_COLUMNS.items()
        for column in columns
    ]
    return _union_violations(
        tests, read_insurance_sources(spark, data_dir), lambda _: ["arrival_no"]
    )


def violations_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the codes that are not among the accepted values after staging."""
    tests = [
        AcceptedValues("raw_policies", "policy_type", checks.POLICY_TYPES),
        AcceptedValues("raw_policies", "status", checks.POLICY_STATUSES),
        AcceptedValues("raw_claims", "claim_status", checks.CLAIM_STATUSES),
    ]
    models = {"raw_policies": stage_policies, "raw_claims": stage_claims}
    staged = {
        table: model(read_table(spark, data_dir, table))
        for table, model in models.items()
    }
    return _union_violations(
        tests, staged, lambda code: [code.alias("bad_value"), "n_records"]
    )


def violations_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return foreign key violations: policies with no matching customer and claims with no matching policy."""
    tests = [
        Relationship("raw_policies", "customer_id", "raw_customers", "customer_id"),
        Relationship("raw_claims", "policy_id", "raw_policies", "policy_id"),
    ]
    sources = read_insurance_sources(spark, data_dir)
    return _union_violations(
        tests,
        sources,
        lambda key: ["arrival_no", key.cast("string").alias("missing_key")],
    )


def violations_positive_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claims with a zero or negative amount."""
    sources = {"raw_claims": read_table(spark, data_dir, "raw_claims")}
    return (
        Positive("raw_claims", "claim_amount")
        .violations(sources)
        .select("claim_id", "claim_amount")
    )


def source_freshness_status(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return each source's latest load time and freshness status: warn after 24 hours, error after 48."""
    return freshness.check_freshness(read_insurance_sources(spark, data_dir), run_time)


def table_age_hours(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Check whether each source was loaded within the last 24 hours, counting hour boundaries crossed."""
    return freshness.check_table_age(read_insurance_sources(spark, data_dir), run_time)


def source_prechecks(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Check for new data and source row counts within bounds to decide whether to build the warehouse."""
    return freshness.run_prechecks(
        read_insurance_sources(spark, data_dir), checks.SOURCE_BOUNDS, run_time
    )


def mart_threshold_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the fact table's counts of null IDs and non-positive amounts against their thresholds."""
    facts = marts.build_claim_facts(
        *_stage_sources(read_insurance_sources(spark, data_dir))
    )
    return thresholds.build_threshold_report(facts, checks.FACT_THRESHOLDS)


def custom_sql_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run four SQL checks on the raw policies and flag the first failure."""
    return thresholds.run_sql_checks(
        spark, POLICY_CHECKS, policies=read_table(spark, data_dir, "raw_policies")
    )


def approx_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, null and approximate distinct counts for each source's key columns."""
    return union_all(
        profile.profile_keys(read_table(spark, data_dir, table), columns).select(
            lit(table).alias("table_name"), "*"
        )
        for table, columns in KEY_COLUMNS.items()
    )


def approx_claim_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 amounts per claim type, for tuning range checks and the high-value threshold."""
    claims = read_table(spark, data_dir, "raw_claims").withColumn(
        "claim_type", normalize_code(col("claim_type"))
    )
    return profile.profile_amounts(
        claims, "claim_type", "claim_amount", {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    )
