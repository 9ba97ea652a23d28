"""Streaming upserts that maintain the latest record for each key."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bitwise_not, struct, unix_date

from lakeworks.operators.changes import source_is_newer
from lakeworks.operators.dedup import keep_last
from lakeworks.streaming.files import for_each_batch
from lakeworks.tables.changes import merge_into
from lakeworks.tables.versioned import VersionedTable

_ORDER_COLUMNS = ("updated_at", "seniority")


def maintain_latest_records(
    records_df: DataFrame, table: VersionedTable, checkpoint: str
) -> None:
    """Upsert the latest record per ID by ``updated_at``, breaking ties by earliest ``batch_date``, then ``arrival_no``.

    Tied records can arrive out of order, so each row stores its tiebreaker in ``seniority``.
    """
    tiebreaker = struct(
        (-unix_date("batch_date")).alias("day"),
        bitwise_not("arrival_no").alias("arrival"),
    )

    def merge_batch(batch_df: DataFrame, batch_id: str) -> None:
        latest_df = keep_last(batch_df, ["id"], _ORDER_COLUMNS)
        merge_into(
            table,
            latest_df,
            ["id"],
            update_when=source_is_newer(*_ORDER_COLUMNS),
            batch_id=batch_id,
        )

    keyed_df = records_df.filter("id IS NOT NULL").select(
        "id", "value", "updated_at", tiebreaker.alias("seniority")
    )
    for_each_batch(keyed_df, checkpoint, merge_batch)
