"""Deduplicate DataFrames to one complete row per key.

These functions use aggregations instead of windows. Each task partially aggregates before the shuffle, so even a
heavily skewed key shuffles only one row per task. Null is treated as a regular key and sorts first.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by, struct

OrderColumns = Sequence[Column | str]


def deduplicate(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one arbitrary row per key. Values from different rows are never mixed."""
    return df.dropDuplicates(list(keys))


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: OrderColumns,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Keep the row with the lowest ``order_by`` value per key. Pass ``columns`` to prune others before the shuffle."""
    return _deduplicate_by_order(min_by, df, keys, order_by, columns or df.columns)


def keep_last(
    df: DataFrame,
    keys: Sequence[str],
    order_by: OrderColumns,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Keep the row with the highest ``order_by`` value per key. Pass ``columns`` to prune others before the shuffle."""
    return _deduplicate_by_order(max_by, df, keys, order_by, columns or df.columns)


def _deduplicate_by_order(
    agg_func: Callable,
    df: DataFrame,
    keys: Sequence[str],
    order_by: OrderColumns,
    columns: Sequence[str],
) -> DataFrame:
    values = struct(*(name for name in columns if name not in keys))
    deduplicated = df.groupBy(*keys).agg(
        agg_func(values, struct(*order_by)).alias("_row")
    )
    return deduplicated.select(
        *(name if name in keys else f"_row.{name}" for name in columns)
    )
