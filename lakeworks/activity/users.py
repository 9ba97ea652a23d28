"""Daily active users from events with a ``ts`` timestamp and a ``user_id``. Days without events are omitted."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    date_add,
    explode,
    hll_union_agg,
    lit,
    sequence,
    when,
)

from lakeworks.quality.profile import distinct_estimate, distinct_sketch


def select_user_activity(events: DataFrame) -> DataFrame:
    """Select ``event_date`` and ``user_id`` for events with a non-null timestamp."""
    return events.filter("ts IS NOT NULL").select(
        col("ts").cast("date").alias("event_date"), "user_id"
    )


def count_daily_active_users(events: DataFrame) -> DataFrame:
    """Compute ``dau``, the exact count of distinct non-null user ids per day."""
    return (
        select_user_activity(events)
        .groupBy("event_date")
        .agg(count_distinct("user_id").alias("dau"))
    )


def with_rolling_average(daily_counts: DataFrame, days: int = 3) -> DataFrame:
    """Add the rolling average of ``dau`` over the last ``days`` rows and sort by date. Days without events are skipped.

    The window is not partitioned because its input is already one row per calendar day.
    """
    window = Window.orderBy("event_date").rowsBetween(1 - days, 0)
    return daily_counts.withColumn(
        f"rolling_{days}day_avg", F.round(avg("dau").over(window), 2)
    ).orderBy("event_date")


def estimate_active_users(events: DataFrame, days: int = 3) -> DataFrame:
    """Return each day's event count, approximate DAU and approximate users over the trailing ``days`` calendar days.

    Only one fixed-size HLL sketch per day and task is shuffled; the trailing count merges those sketches.
    """
    by_date = select_user_activity(events).groupBy("event_date")
    sketches = by_date.agg(
        count("*").alias("events"), distinct_sketch(col("user_id")).alias("users")
    )
    is_same_day = col("age") == 0
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
        .groupBy(date_add("event_date", col("age")).alias("event_date"))
        .agg(
            F.max(when(is_same_day, col("events"))).alias("event_count"),
            F.max(when(is_same_day, distinct_estimate("users"))).alias("approx_dau"),
            distinct_estimate(hll_union_agg("users")).alias(f"approx_{days}day_users"),
        )
        .filter("event_count IS NOT NULL")
    )
