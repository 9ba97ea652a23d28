"""Streaming jobs that maintain the silver and gold payment tables.

Duplicates can arrive arbitrarily late, so a watermark cannot safely expire the deduplication state. It is kept in
Parquet tables instead of Spark's state store, and the results do not depend on batch order or size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, expr, lit, struct, when

from lakeworks.operators.batches import cached
from lakeworks.operators.dedup import keep_first
from lakeworks.payments import bank, gateway
from lakeworks.streaming.files import for_each_batch
from lakeworks.tables.changes import merge_into
from lakeworks.tables.versioned import VersionedTable

_ARRIVED_EARLIER = "source.arrival_no < target.arrival_no"


def maintain_gateway_silver(
    payments_df: DataFrame, silver: VersionedTable, checkpoint: str
) -> None:
    """Upsert the earliest non-failed gateway payment for each transaction ID."""

    def merge_batch(batch_df: DataFrame, batch_id: str) -> None:
        earliest_df = gateway.to_silver(batch_df)
        merge_into(
            silver,
            earliest_df,
            ["transaction_id"],
            update_when=expr(_ARRIVED_EARLIER),
            batch_id=batch_id,
        )

    for_each_batch(payments_df, checkpoint, merge_batch)


def maintain_daily_volume(
    payments_df: DataFrame,
    state_table: VersionedTable,
    gold: VersionedTable,
    checkpoint: str,
) -> None:
    """Incrementally update the daily volume of raw bank payments by applying each batch's deltas to exact totals.

    ``state_table`` records what the first arrival of each ID contributed, even if it was excluded from the totals. It
    is append-only and read once per batch. Gold is written first: if the job stops between the two writes, the replay
    skips gold and still appends to ``state_table``.
    """

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(_get_new_first_arrivals(batch_df, state_table)) as changes_df:
            if not gold.has_taken(batch_id):
                gold.overwrite(_apply_deltas(gold, changes_df), "MERGE", batch_id)
            state_table.append(changes_df.drop("displaced"), batch_id)

    for_each_batch(payments_df, checkpoint, process_batch)


def _get_new_first_arrivals(
    batch_df: DataFrame, state_table: VersionedTable
) -> DataFrame:
    """Return new earliest arrivals per ID, with the contributions to add (``counted``) and retract (``displaced``)."""
    incoming_df = bank.standardize(bank.get_first_arrivals(batch_df)).select(
        # Null IDs are deduplicated as a single ID, so they need a non-null join key.
        coalesce(concat(lit("id:"), "transaction_id"), lit("none")).alias(
            "payment_key"
        ),
        "arrival_no",
        when(bank.drop_reason().isNull(), struct(*bank.DAILY_KEYS, "amount_usd")).alias(
            "counted"
        ),
    )
    state_df = state_table.read_or_empty(incoming_df).join(
        incoming_df.select("payment_key"), "payment_key", "left_semi"
    )
    earliest_df = keep_first(state_df, ["payment_key"], ["arrival_no"])
    joined_df = incoming_df.join(
        earliest_df.toDF("payment_key", "held_arrival_no", "displaced"),
        "payment_key",
        "left",
    )
    return joined_df.filter(
        "held_arrival_no IS NULL OR arrival_no < held_arrival_no"
    ).drop("held_arrival_no")


def _apply_deltas(gold: VersionedTable, changes_df: DataFrame) -> DataFrame:
    """Return the updated gold rows: the published measures and the exact running totals for the next batch."""
    weighted_df = changes_df.selectExpr(
        "stack(2, counted, 1, displaced, -1) AS (payment, weight)"
    ).dropna()
    deltas_df = (
        weighted_df.select("payment.*", "weight")
        .groupBy(*bank.DAILY_KEYS)
        .agg(*bank.volume_totals(col("weight")))
    )
    sums = (
        F.sum(field.name).cast(field.dataType).alias(field.name)
        for field in deltas_df.drop(*bank.DAILY_KEYS).schema
    )
    totals_df = (
        gold.read_or_empty(deltas_df)
        .select(*deltas_df.columns)
        .union(deltas_df)
        .groupBy(*bank.DAILY_KEYS)
        .agg(*sums)
    )
    return totals_df.filter("payments > 0").select("*", *bank.daily_measures())
