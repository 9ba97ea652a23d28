"""Insurance warehouse queries: individual models, claim quarantine, policy history and full builds."""

from collections.abc import Iterator, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lakeworks.claims import marts
from lakeworks.claims.feed import FEED_COLUMNS
from lakeworks.claims.incremental import (
    summarize_late_arrivals,
    find_fact_gaps,
    merge_new_claims,
    get_latest_claims,
)
from lakeworks.claims.policy_history import backfill_history, snapshot_policies
from lakeworks.claims.quarantine import find_invalid_claims, quarantine_claims
from lakeworks.claims.staging import stage_claims, stage_customers, stage_policies
from lakeworks.operators.batches import split_batches
from lakeworks.operators.joins import find_orphans
from lakeworks.plans.quarantine_release import QuarantineReleaseLoad
from lakeworks.plans.sql_etl import run_sql_etl, get_staging_table_name
from lakeworks.plans.warehouse import (
    Outcome,
    Warehouse,
    build_models,
    list_published_relations,
    run_daily_build,
)
from lakeworks.sources.datasets import (
    INSURANCE_SOURCES,
    RUN_TIME,
    read_insurance_sources,
    read_table,
    get_table_path,
)
from lakeworks.sources.storage import create_scratch_folder
from lakeworks.tables.catalog import Database
from lakeworks.tables.changes import delete_by_keys, load_increment
from lakeworks.tables.versioned import VersionedTable

# Default cutoff dates for queries that replay incremental loads. A final load then runs over all claims.
EARLIER_LOAD_DAYS = (date(2024, 12, 31), date(2025, 5, 31))


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage customers with their full name and registration date."""
    return stage_customers(read_table(spark, data_dir, "raw_customers"))


def stg_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage policies, lowercasing their type and status."""
    return stage_policies(read_table(spark, data_dir, "raw_policies"))


def stg_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage claims, lowercasing their type and status and renaming ``filed_by`` to ``customer_id``."""
    return stage_claims(read_table(spark, data_dir, "raw_claims"))


def _build_staging_models(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        "claims": stg_claims(spark, data_dir),
        "policies": stg_policies(spark, data_dir),
        "customers": stg_customers(spark, data_dir),
    }


def claims_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich claims with policy and claimant details and the claim amount as a percentage of coverage."""
    return marts.enrich_claims(**_build_staging_models(spark, data_dir))


def fct_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the claims fact table as a full refresh."""
    return Database.scratch(spark, "marts").replace(
        "fct_claims", marts.build_claim_facts(**_build_staging_models(spark, data_dir))
    )


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer dimension with each customer's policy and claim totals."""
    dimension_df = marts.build_customer_dimension(
        **_build_staging_models(spark, data_dir)
    )
    return Database.scratch(spark, "marts").replace("dim_customers", dimension_df)


def dim_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the policy dimension with each policy's claim totals and loss ratio."""
    dimension_df = marts.build_policy_dimension(
        stg_policies(spark, data_dir), stg_claims(spark, data_dir)
    )
    return Database.scratch(spark, "marts").replace("dim_policies", dimension_df)


def customer_policy_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate policy counts and premiums by policyholder ID, including IDs missing from the customer table."""
    return marts.aggregate_policies_by_holder(stg_policies(spark, data_dir))


def customer_claim_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate claim counts and amounts by claimant ID, including IDs missing from the customer table."""
    return marts.aggregate_claims_by_filer(stg_claims(spark, data_dir))


def policy_claim_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate claim counts and amounts by policy ID, including IDs missing from the policy table."""
    return marts.aggregate_claims_by_policy(stg_claims(spark, data_dir))


def _iter_claims_per_load(
    raw_claims: DataFrame, load_days: Sequence[date]
) -> Iterator[DataFrame]:
    for load_date in load_days:
        yield raw_claims.filter(col("arrived_on") <= lit(load_date))
    yield raw_claims


def fct_claims_incremental(
    spark: SparkSession, data_dir: str, load_days: Sequence[date] = EARLIER_LOAD_DAYS
) -> DataFrame:
    """Build the claims fact table by replaying incremental loads."""
    sources = read_insurance_sources(spark, data_dir)
    fact_table = VersionedTable.scratch(spark, "fct_claims_incremental")
    for claims_df in _iter_claims_per_load(sources["raw_claims"], load_days):
        merge_new_claims(
            fact_table, claims_df, sources["raw_policies"], sources["raw_customers"]
        )
    return fact_table.read()


def incremental_fact_gaps(
    spark: SparkSession, data_dir: str, load_days: Sequence[date] = EARLIER_LOAD_DAYS
) -> DataFrame:
    """Return claims left missing or stale by incremental loads, replayed with only IDs and timestamps."""
    raw_claims = read_table(spark, data_dir, "raw_claims")
    fact_table = VersionedTable.scratch(spark, "fact_load_times")
    for claims_df in _iter_claims_per_load(raw_claims, load_days):
        load_increment(
            fact_table,
            claims_df,
            "loaded_at",
            lambda df: get_latest_claims(df, "loaded_at"),
            ["claim_id"],
        )
    return find_fact_gaps(fact_table.read(), raw_claims)


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the monthly count and delay of claim rows that arrive after their ``loaded_at`` date."""
    return summarize_late_arrivals(read_table(spark, data_dir, "raw_claims"))


def policy_history_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 policy history by snapshotting each extract in order."""
    extracts_df = read_table(spark, data_dir, "policy_extracts")
    history_table = VersionedTable.scratch(spark, "snap_policies")
    for extracted_at, policies_df in split_batches(extracts_df, "extracted_at"):
        snapshot_policies(history_table, policies_df, extracted_at)
    return history_table.read_or_empty(backfill_history(extracts_df.limit(0)))


def policy_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the SCD Type 2 policy history from all extracts at once, for an initial load or a repair."""
    return backfill_history(read_table(spark, data_dir, "policy_extracts"))


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full claim rows whose policy ID is null or missing from the policy table."""
    return find_orphans(
        read_table(spark, data_dir, "raw_claims"),
        read_table(spark, data_dir, "raw_policies"),
        "policy_id",
    )


def quarantine_all_matches(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Write invalid claims to a new quarantine table, with one row per rule violation."""
    claims_df, policies_df = (
        read_table(spark, data_dir, name) for name in ("raw_claims", "raw_policies")
    )
    return quarantine_claims(
        Database.scratch(spark, "raw"), claims_df, policies_df, run_time
    )


def delete_quarantined_claims(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Write the claims, then delete every row with a quarantined claim ID."""
    claims_table = VersionedTable.scratch(spark, "claims")
    claims_table.overwrite(
        read_table(spark, data_dir, "raw_claims").select(*FEED_COLUMNS)
    )
    delete_by_keys(
        claims_table,
        find_invalid_claims(
            claims_table.read(), read_table(spark, data_dir, "raw_policies"), run_time
        ),
        "claim_id",
    )
    return claims_table.read()


def quarantine_release(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    load_days: Sequence[date] = EARLIER_LOAD_DAYS,
) -> DataFrame:
    """Replay loads, revalidating quarantined claims on each run, and return each claim's quarantine and load dates."""
    claims_df, extracts_df = (
        read_table(spark, data_dir, name) for name in ("raw_claims", "policy_extracts")
    )
    loader = QuarantineReleaseLoad(
        spark, create_scratch_folder(spark, "releasing_load")
    )
    for load_date, arrived_df in zip(
        load_days, _iter_claims_per_load(claims_df, load_days)
    ):
        loader.run(
            arrived_df,
            extracts_df.filter(col("extracted_at").cast("date") <= lit(load_date)),
            load_date,
        )
    loader.run(claims_df, extracts_df, run_time.date())
    columns = (
        "arrival_no",
        "claim_id",
        "policy_id",
        "claim_date",
        "claim_amount",
        "quarantined_on",
        "loaded_on",
    )
    return (
        loader.target.read()
        .union(loader.quarantine.read())
        .select(*columns, "quarantine_reason")
    )


def warehouse_model_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the raw tables, build all models, and list the relations published to the catalog."""
    warehouse = Warehouse.scratch(spark)
    for name in INSURANCE_SOURCES:
        warehouse.raw.register(name, get_table_path(data_dir, name))
    build_models(warehouse)
    return list_published_relations(warehouse)


def warehouse_daily_build(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the daily build and return its fact table, or an empty DataFrame if it is skipped or fails prechecks."""
    warehouse = Warehouse.scratch(spark)
    outcome = run_daily_build(
        warehouse, read_insurance_sources(spark, data_dir), run_time
    )
    if outcome in (Outcome.SKIPPED, Outcome.FAILED_PRECHECKS):
        return marts.build_claim_facts(**_build_staging_models(spark, data_dir)).limit(
            0
        )
    return warehouse.read("fct_claims")


def configured_sql_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load claims with a derived ``claim_month`` using the config-driven SQL ETL job."""
    database = Database.scratch(spark, "sql_etl")
    database.register("raw_claims", get_table_path(data_dir, "raw_claims"))
    database.create_if_absent(
        "claims",
        "claim_id string, policy_id string, customer_id bigint, claim_date date, claim_amount decimal(12,2), "
        "claim_status string, claim_month date",
    )
    target_table = database.qualified("claims")
    transform_sql = f"""
        INSERT INTO {target_table}
        SELECT claim_id, policy_id, filed_by, claim_date, claim_amount, lower(claim_status), trunc(claim_date, 'month')
        FROM {get_staging_table_name(target_table)}
    """
    return run_sql_etl(
        spark, database.qualified("raw_claims"), target_table, transform_sql
    )
