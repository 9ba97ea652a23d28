"""Helpers to union, split and cache batches, and to run independent Spark actions concurrently."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit, sort_array


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def split_batches(
    rows: DataFrame, batch_column: str
) -> Iterator[tuple[Column, DataFrame]]:
    """Yield each distinct ``batch_column`` value as a literal, along with its rows, in ascending order.

    Intended for replaying scheduled runs, so ``batch_column`` should have one value per run, such as a date.
    """
    data_type = rows.schema[batch_column].dataType
    batch_labels = rows.agg(
        sort_array(collect_set(batch_column)).cast("array<string>")
    ).first()[0]
    for label in batch_labels:
        batch_value = lit(label).cast(data_type)
        yield batch_value, rows.filter(col(batch_column) == batch_value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Partitions lost to executor failure are recomputed from lineage."""
    was_cached = rows.is_cached
    try:
        yield rows.persist()
    finally:
        if not was_cached:
            rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently so that straggler tasks don't leave the cluster idle.

    Waits for all actions to finish, then returns their results in order or raises the first error.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
