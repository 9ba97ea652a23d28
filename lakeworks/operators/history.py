"""SCD Type 2 history: one row per version of a key, valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive).

A version is closed only when a tracked column changes, using exact, null-safe comparison. Changes to other
columns are ignored, and a key that is missing from a snapshot keeps its open version.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    md5,
    struct,
    when,
)

from lakeworks.operators.changes import CHANGED_COLUMN


def create_open_versions(df: DataFrame, key: str, valid_from: Column) -> DataFrame:
    """Convert each row to an open version, with an ``scd_id`` derived only from the key and ``valid_from``."""
    version_key = concat_ws("|", valid_from.cast("string"), col(key).cast("string"))
    return df.withColumns(
        {
            "scd_id": md5(version_key),
            "valid_from": valid_from,
            "valid_to": lit(None).cast("timestamp_ntz"),
        }
    )


def apply_scd2_snapshot(
    history: DataFrame,
    snapshot: DataFrame,
    key: str,
    tracked_columns: Sequence[str],
    snapshot_time: Column,
) -> DataFrame:
    """Apply a snapshot to the history, flagging newly closed and opened versions in ``CHANGED_COLUMN``.

    ``snapshot`` must have one row per key. Keys whose open version starts at or after ``snapshot_time`` are unchanged.
    Only open versions are joined, so ``history`` may omit closed versions.
    """
    existing = history.withColumn(CHANGED_COLUMN, lit(False))
    is_open = col("valid_to").isNull()
    new_versions = create_open_versions(snapshot, key, snapshot_time).withColumn(
        CHANGED_COLUMN, lit(True)
    )
    current = existing.filter(is_open).select(
        key, struct(*existing.columns).alias("held")
    )
    incoming = new_versions.select(key, struct(*existing.columns).alias("seen"))
    old_values, new_values = (
        struct(*(f"{side}.{name}" for name in tracked_columns))
        for side in ("held", "seen")
    )
    has_changed = (
        isnotnull("seen")
        & (old_values != new_values)
        & (col("held.valid_from") < snapshot_time)
    )
    closed_version = (
        col("held")
        .withField("valid_to", snapshot_time)
        .withField(CHANGED_COLUMN, lit(True))
    )
    versions = when(has_changed, array(closed_version, "seen")).otherwise(
        array(coalesce("held", "seen"))
    )
    return (
        incoming.join(current, key, "full")
        .select(inline(versions))
        .union(existing.filter(~is_open))
    )


def build_scd2_history(
    snapshots: DataFrame, key: str, tracked_columns: Sequence[str], time_column: str
) -> DataFrame:
    """Build the full history in one pass, equivalent to applying each snapshot in order.

    ``snapshots`` must have one row per key and ``time_column`` value, so the snapshot count bounds the window size.
    """
    window = Window.partitionBy(key).orderBy(time_column)
    state = struct(*tracked_columns)
    changes = snapshots.withColumn(
        "_is_same", state.eqNullSafe(lag(state).over(window))
    ).filter("NOT _is_same")
    versions = create_open_versions(changes, key, col(time_column))
    return versions.withColumn("valid_to", lead(time_column).over(window)).drop(
        "_is_same", time_column
    )
