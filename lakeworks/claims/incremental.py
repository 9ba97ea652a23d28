"""Incremental claim fact table with one row per claim, maintained by upserts instead of full rebuilds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, datediff, when

from lakeworks.claims.marts import build_claim_facts
from lakeworks.claims.staging import (
    get_latest_records,
    flag_latest_records,
    stage_claims,
    stage_customers,
    stage_policies,
)
from lakeworks.functions.dates import month_start, timestamp_literal, utc_now
from lakeworks.operators.joins import skew_safe_join, split_by_bloom_filter
from lakeworks.tables.changes import load_increment
from lakeworks.tables.versioned import Version, VersionedTable

_CLAIM_COLUMNS = (
    "claim_date",
    "claim_amount",
    "claim_type",
    "claim_status",
    "policy_id",
    "customer_id",
    "loaded_at",
)
_POLICY_COLUMNS = ("policy_type", "premium_amount")
_FILER_COLUMNS = ("full_name", "state_code")
_FACT_COLUMNS = (
    "claim_id",
    "claim_date",
    "claim_amount",
    "claim_type",
    "claim_status",
    "policy_id",
    "policy_type",
    "premium_amount",
    "customer_id",
    "customer_name",
    "state_code",
    "loaded_at",
    "claim_month",
)
# Columns that ``build_traced_facts`` adds to those of the full fact table.
TRACE_COLUMNS = (
    "premium_amount",
    "unknown_policy",
    "unknown_filer",
    "is_current_policy",
    "is_current_filer",
    "loaded_at",
    "arrival_no",
)


def get_latest_claims(
    claims: DataFrame, *columns: str, repeated: DataFrame | None = None
) -> DataFrame:
    """Return the id and ``columns`` of each claim's latest record. Null ids can't be deduplicated, so all are kept.

    If given, ``repeated`` must list every duplicated id. The other claims then skip the shuffle and are read in the
    same scan as the rows with a null id.
    """
    if repeated is None:
        candidates = claims
        passthrough = claims.filter("claim_id IS NULL")
    else:
        candidates, passthrough = split_by_bloom_filter(
            claims, repeated, ["claim_id"], match_nulls=False
        )
    latest = get_latest_records(candidates, "claim_id", *columns)
    return latest.unionByName(passthrough.select(*latest.columns))


def build_current_facts(
    raw_claims: DataFrame,
    raw_policies: DataFrame,
    raw_customers: DataFrame,
    *extra_columns: str,
) -> DataFrame:
    """Join each claim's latest record, and all rows with a null id, to the latest policy and filer records.

    Unlike the full fact table, this preserves the claim's foreign keys, and duplicate dimension rows cause no fan-out.
    """
    staged = stage_claims.with_arrivals(raw_claims)
    claims = get_latest_claims(staged, *_CLAIM_COLUMNS, *extra_columns)
    policies = get_latest_records(
        stage_policies.with_arrivals(raw_policies), "policy_id", *_POLICY_COLUMNS
    )
    filers = get_latest_records(
        stage_customers.with_arrivals(raw_customers), "customer_id", *_FILER_COLUMNS
    )
    with_policy = skew_safe_join(claims, policies, ["policy_id"], key_source=staged)
    with_filer = skew_safe_join(with_policy, filers, ["customer_id"], key_source=staged)
    derived_columns = {
        "customer_name": col("full_name"),
        "claim_month": month_start(col("claim_date")),
    }
    return with_filer.withColumns(derived_columns).select(
        *_FACT_COLUMNS, *extra_columns
    )


def build_traced_facts(
    raw_claims: DataFrame, raw_policies: DataFrame, raw_customers: DataFrame
) -> DataFrame:
    """Build the full fact table plus ``TRACE_COLUMNS``, which ``merge_new_claims`` uses to select rows to upsert."""
    claims = stage_claims.with_arrivals(raw_claims)
    policies = stage_policies.with_arrivals(raw_policies)
    filers = stage_customers.with_arrivals(raw_customers)
    return build_claim_facts(
        claims,
        flag_latest_records(
            policies, "policy_id", *_POLICY_COLUMNS, flag="is_current_policy"
        ),
        flag_latest_records(
            filers, "customer_id", *_FILER_COLUMNS, flag="is_current_filer"
        ),
        *(
            name
            for name in TRACE_COLUMNS
            if name != "arrival_no" or name in claims.columns
        ),
    )


def _deduplicate_traced_facts(traced: DataFrame, raw_claims: DataFrame) -> DataFrame:
    """Derive the ``build_current_facts`` output from traced facts, shuffling only claims whose id may be duplicated."""
    foreign_keys = {
        "policy_id": coalesce("policy_id", "unknown_policy").cast(
            traced.schema["unknown_policy"].dataType
        ),
        "customer_id": coalesce("customer_id", "unknown_filer").cast(
            traced.schema["unknown_filer"].dataType
        ),
    }
    claims = traced.filter(
        "is_current_policy IS NOT FALSE AND is_current_filer IS NOT FALSE"
    ).withColumns(foreign_keys)
    duplicate_ids = raw_claims.groupBy("claim_id").count().filter("count > 1")
    value_columns = (
        *_CLAIM_COLUMNS,
        *_POLICY_COLUMNS,
        "customer_name",
        "state_code",
        "claim_month",
    )
    return get_latest_claims(claims, *value_columns, repeated=duplicate_ids).select(
        *_FACT_COLUMNS
    )


def merge_new_claims(
    fact_table: VersionedTable,
    raw_claims: DataFrame,
    raw_policies: DataFrame,
    raw_customers: DataFrame,
    *,
    full_refresh: bool = False,
    in_one_folder: bool = False,
    traced: DataFrame | None = None,
) -> Version:
    """Upsert claims loaded after the table's ``loaded_at`` high-water mark, or rebuild the table if it has none.

    Late-arriving rows with an old ``loaded_at`` are skipped, and existing facts keep the policy and customer values
    they were written with. Use ``find_fact_gaps`` to detect missing or stale claims and ``full_refresh`` to rebuild.
    To skip the joins, pass the materialized ``build_traced_facts`` output for the same three tables as ``traced``.
    """

    def build_facts(claims: DataFrame) -> DataFrame:
        if traced is None:
            facts = build_current_facts(claims, raw_policies, raw_customers)
        else:
            facts = _deduplicate_traced_facts(claims, raw_claims)
        return facts.withColumn("merged_at", timestamp_literal(utc_now()))

    source = raw_claims if traced is None else traced
    if full_refresh:
        return fact_table.overwrite(build_facts(source))
    return load_increment(
        fact_table,
        source,
        "loaded_at",
        build_facts,
        ["claim_id"],
        in_one_folder=in_one_folder,
    )


def find_fact_gaps(facts: DataFrame, raw_claims: DataFrame) -> DataFrame:
    """Return the claims that are ``missing`` or ``stale`` in an incremental fact table."""
    has_id = col("claim_id").isNotNull()
    source = (
        raw_claims.filter(has_id)
        .groupBy("claim_id")
        .agg(F.max("loaded_at").alias("source_loaded_at"))
    )
    target = facts.filter(has_id).selectExpr(
        "claim_id", "loaded_at AS fact_loaded_at", "true AS is_stored"
    )
    is_current = col("fact_loaded_at").eqNullSafe(col("source_loaded_at"))
    gap_type = when(col("is_stored").isNull(), "missing").when(~is_current, "stale")
    return (
        source.join(target, "claim_id", "left")
        .select("claim_id", gap_type.alias("gap"), "fact_loaded_at", "source_loaded_at")
        .filter("gap IS NOT NULL")
    )


def summarize_late_arrivals(raw_claims: DataFrame) -> DataFrame:
    """Count rows that arrived after their load date and summarize their delay in days, per arrival month.

    A high-water mark can miss these rows, so the result indicates how often a full refresh is needed.
    """
    days_late = datediff("arrived_on", col("loaded_at").cast("date"))
    delay = when(days_late > 0, days_late)
    return raw_claims.groupBy(
        month_start(col("arrived_on")).alias("arrival_month")
    ).agg(
        count("*").alias("arrived_rows"),
        count(delay).alias("late_rows"),
        avg(delay).alias("avg_days_late"),
        F.max(delay).alias("max_days_late"),
    )
