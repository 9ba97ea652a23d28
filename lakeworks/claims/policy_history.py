"""SCD Type 2 history of policy status and premium, built from periodic extracts of the policy table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lag,
    lead,
    lower,
    nullif,
    struct,
    when,
)

from lakeworks.claims.staging import get_latest_records
from lakeworks.functions.money import sum_money
from lakeworks.operators.dedup import keep_last
from lakeworks.operators.history import build_scd2_history
from lakeworks.operators.joins import as_of_join, is_hot_key
from lakeworks.tables.changes import apply_snapshot
from lakeworks.tables.versioned import Version, VersionedTable

# Columns stored for each policy version. A change in any of TRACKED_COLUMNS opens a new version.
POLICY_COLUMNS = (
    "policy_id",
    "customer_id",
    "policy_type",
    "premium_amount",
    "coverage_amount",
    "start_date",
    "end_date",
    "status",
    "loaded_at",
)
TRACKED_COLUMNS = ("status", "premium_amount")


def _get_latest_policies(
    policies: DataFrame, columns: tuple[str, ...], *extra_keys: str
) -> DataFrame:
    """Return the latest row per non-null policy id and ``extra_keys``, by ``arrival_no`` if present, else load time."""
    order_by = (
        ["arrival_no"] if "arrival_no" in policies.columns else ["loaded_at", *columns]
    )
    return keep_last(
        policies.filter("policy_id IS NOT NULL"),
        ["policy_id", *extra_keys],
        order_by,
        [*columns, *extra_keys],
    )


def snapshot_policies(
    history: VersionedTable, policies: DataFrame, snapshot_ts: Column
) -> Version:
    """Apply a snapshot of the raw policies to ``history`` as of ``snapshot_ts``. This operation is idempotent."""
    return apply_snapshot(
        history,
        _get_latest_policies(policies, POLICY_COLUMNS),
        "policy_id",
        TRACKED_COLUMNS,
        snapshot_ts,
    )


def backfill_history(
    extracts: DataFrame, columns: tuple[str, ...] = POLICY_COLUMNS
) -> DataFrame:
    """Build the history from all extracts at once, equivalent to applying snapshots in ``extracted_at`` order.

    A single shuffle by policy id serves both deduplication and change detection. Hot keys take an extra shuffle that
    first reduces them to one row per extract, to avoid skewed tasks.
    """
    is_hot = is_hot_key(extracts, "policy_id")
    deduped_hot = _get_latest_policies(extracts.filter(is_hot), columns, "extracted_at")
    by_policy = (
        extracts.filter(~is_hot)
        .unionByName(deduped_hot, allowMissingColumns=True)
        .repartition("policy_id")
    )
    snapshots = _get_latest_policies(by_policy, columns, "extracted_at")
    return build_scd2_history(snapshots, "policy_id", TRACKED_COLUMNS, "extracted_at")


def join_point_in_time_terms(raw_claims: DataFrame, history: DataFrame) -> DataFrame:
    """Join each claim's latest record to its policy's status and premium as of the start of the claim date."""
    claims = get_latest_records(raw_claims, "claim_id", "policy_id", "claim_date")
    policy_terms = history.select(
        "policy_id",
        col("status").alias("policy_status"),
        "premium_amount",
        "valid_from",
        "valid_to",
    )
    return as_of_join(
        claims, policy_terms, "policy_id", "claim_date", key_source=raw_claims
    )


def compute_status_transitions(extracts: DataFrame) -> DataFrame:
    """Compute the policy count and total premium per extract and status transition, ignoring case.

    Each policy is compared with its previous snapshot, so being added or removed does not count as a transition.
    """
    snapshots = _get_latest_policies(
        extracts, ("policy_id", *TRACKED_COLUMNS), "extracted_at"
    )
    policy_window = Window.partitionBy("policy_id").orderBy("extracted_at")
    transitions = snapshots.select(
        col("extracted_at").alias("changed_at"),
        lag("extracted_at").over(policy_window).alias("seen_before_at"),
        lower(lag("status").over(policy_window)).alias("old_status"),
        lower("status").alias("new_status"),
        "premium_amount",
    )
    return (
        transitions.filter(
            "seen_before_at IS NOT NULL AND NOT old_status <=> new_status"
        )
        .groupBy("changed_at", "old_status", "new_status")
        .agg(
            count("*").alias("policy_count"),
            sum_money("premium_amount").alias("total_premium"),
        )
    )


def get_policies_per_extract(
    extracts: DataFrame, columns: tuple[str, ...]
) -> DataFrame:
    """Return one row per policy and extract, with ``columns``, ``extracted_at`` and the ``next_extract`` timestamp."""
    # One row per extract.
    extract_times = extracts.select("extracted_at").distinct()
    schedule = extract_times.withColumn(
        "next_extract", lead("extracted_at").over(Window.orderBy("extracted_at"))
    )
    return _get_latest_policies(extracts, columns, "extracted_at").join(
        broadcast(schedule), "extracted_at"
    )


def count_changes_per_extract(extracts: DataFrame) -> DataFrame:
    """Count policies per extract by change type: new, returned, vanished, unchanged, or tracked or untracked change.

    The SCD2 history records neither removed policies nor untracked changes, so this measures how much it omits.
    """
    columns = tuple(name for name in POLICY_COLUMNS if name != "loaded_at")
    policy_window = Window.partitionBy("policy_id").orderBy("extracted_at")
    expected_at = lag("next_extract").over(policy_window)
    tracked_values = struct(*TRACKED_COLUMNS)
    all_values = struct(*columns)
    change_type = (
        when(expected_at.isNull(), "new")
        .when(expected_at != col("extracted_at"), "returned")
        .when(
            tracked_values != lag(tracked_values).over(policy_window), "tracked_change"
        )
        .when(all_values != lag(all_values).over(policy_window), "untracked_change")
        .otherwise("unchanged")
    )
    missed_at = nullif("next_extract", lead("extracted_at").over(policy_window))
    return (
        get_policies_per_extract(extracts, columns)
        .withColumns({"change": change_type, "missed_at": missed_at})
        .selectExpr(
            "stack(2, extracted_at, change, missed_at, 'vanished') AS (extracted_at, change)"
        )
        .filter("extracted_at IS NOT NULL")
        .groupBy("extracted_at", "change")
        .agg(count("*").alias("policy_count"))
    )
