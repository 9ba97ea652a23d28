"""Upsert a batch of records with ``id``, ``value``, ``updated_at`` and ``arrival_no`` columns into a table.

Rows with a null ID are dropped. Upserts are idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bitwise_not, col

from lakeworks.operators.changes import source_is_newer
from lakeworks.operators.dedup import keep_last
from lakeworks.tables.changes import merge_into
from lakeworks.tables.versioned import Version, VersionedTable


def upsert_latest(table: VersionedTable, batch: DataFrame) -> Version:
    """Upsert the latest record per ID by ``updated_at``. Ties keep the existing or earliest-arriving record."""
    order_by = ["updated_at", bitwise_not("arrival_no")]
    latest_df = keep_last(
        batch.filter("id IS NOT NULL"), ["id"], order_by, ["id", "value", "updated_at"]
    )
    return merge_into(
        table, latest_df, ["id"], update_when=source_is_newer("updated_at")
    )


def upsert_changed(table: VersionedTable, batch: DataFrame) -> Version:
    """Upsert the last-arriving record per ID, updating a matched row only if both values are non-null and differ."""
    latest_df = keep_last(batch.filter("id IS NOT NULL"), ["id"], ["arrival_no"]).drop(
        "arrival_no"
    )
    return merge_into(
        table, latest_df, ["id"], update_when=col("target.value") != col("source.value")
    )
