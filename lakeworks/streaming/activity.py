"""Exact daily active user counts, computed from an event stream."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit

from lakeworks.activity.users import select_user_activity
from lakeworks.sources.storage import exists, overwrite_partitions
from lakeworks.streaming.files import for_each_batch
from lakeworks.tables.versioned import VersionedTable


def maintain_active_users(
    events_df: DataFrame, state_path: str, dau_table: VersionedTable, checkpoint: str
) -> None:
    """Increment each day's ``dau`` by the number of users in each batch not yet counted for that day.

    Events count however late they arrive, so the (date, user) state never expires. It is stored at ``state_path``,
    partitioned by date and batch: a batch reads only its own dates, and a replay overwrites only its own partitions.
    """

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        if dau_table.has_taken(batch_id):
            return
        activity_df = select_user_activity(batch_df)
        is_current_batch = col("batch_id") == batch_id
        days = activity_df.agg(collect_set("event_date")).first()[0]
        new_df = activity_df.distinct().subtract(
            _read_seen_users(days, state_path, activity_df)
            .filter(~is_current_batch)
            .select(*activity_df.columns)
        )
        overwrite_partitions(
            new_df.withColumn("batch_id", lit(batch_id)),
            state_path,
            "event_date",
            "batch_id",
        )

        batch_users_df = _read_seen_users(days, state_path, activity_df).filter(
            is_current_batch
        )
        deltas_df = batch_users_df.groupBy("event_date").agg(
            count("user_id").alias("dau")
        )
        totals_df = (
            dau_table.read_or_empty(deltas_df)
            .union(deltas_df)
            .groupBy("event_date")
            .agg(F.sum("dau").alias("dau"))
        )
        dau_table.overwrite(totals_df, "MERGE", batch_id)

    for_each_batch(events_df, checkpoint, process_batch)


def _read_seen_users(
    days: list[date], state_path: str, template_df: DataFrame
) -> DataFrame:
    """Read the stored (date, user) pairs and their ``batch_id`` for ``days``, without listing other partitions."""
    spark = template_df.sparkSession
    empty_df = template_df.withColumn("batch_id", lit("")).limit(0)
    folders = [
        folder
        for day in days
        if exists(spark, folder := f"{state_path}/event_date={day}")
    ]
    return (
        spark.read.schema(empty_df.schema)
        .option("basePath", state_path)
        .parquet(*folders)
        if folders
        else empty_df
    )
