"""Row-level expectations, each with an action to take on violation."""

from collections.abc import Sequence
from enum import Enum
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, count, count_if, expr, lit, struct

from lakeworks.operators.joins import skew_safe_join
from lakeworks.tables.catalog import Database


class ViolationAction(Enum):
    """Action to take when a row violates an expectation."""

    DROP_ROW = "drop"
    FAIL_BATCH = "fail"


class Expectation(NamedTuple):
    """A SQL ``condition`` that must be true for every row. A null result counts as a violation."""

    name: str
    condition: str
    action: ViolationAction

    def is_broken(self) -> Column:
        """Return a predicate that is true for rows that violate this expectation."""
        return ~expr(self.condition).eqNullSafe(True)


def _violates_any(
    expectations: Sequence[Expectation], action: ViolationAction
) -> Column:
    return reduce(
        or_,
        (rule.is_broken() for rule in expectations if rule.action is action),
        lit(False),
    )


def evaluate_batches(
    df: DataFrame, batch_column: str, expectations: Sequence[Expectation]
) -> DataFrame:
    """Compute per-batch metrics: ``input_rows``, ``<name>_failures`` for each expectation, and ``batch_failed``."""
    return df.groupBy(batch_column).agg(
        count("*").alias("input_rows"),
        *(
            count_if(rule.is_broken()).alias(f"{rule.name}_failures")
            for rule in expectations
        ),
        bool_or(_violates_any(expectations, ViolationAction.FAIL_BATCH)).alias(
            "batch_failed"
        ),
    )


def publish_valid_batches(
    df: DataFrame,
    batch_column: str,
    expectations: Sequence[Expectation],
    database: Database,
    table: str,
) -> DataFrame:
    """Overwrite ``table`` with the valid rows of passing batches, and return the validation results per batch.

    The results are written first, to ``<table>_verdicts``. ``published_rows`` is counted from the published table.
    """
    results_df = database.replace(
        f"{table}_verdicts", evaluate_batches(df, batch_column, expectations)
    )
    # Wrap the join key in a struct to make the joins null-safe.
    batch_key = struct(batch_column).alias("_batch")
    filtered_df = df.filter(
        ~_violates_any(expectations, ViolationAction.DROP_ROW)
    ).select("*", batch_key)
    valid_df = skew_safe_join(
        filtered_df,
        results_df.filter("batch_failed").select(batch_key),
        ["_batch"],
        "left_anti",
    )
    published_df = database.replace(table, valid_df.drop("_batch"))
    counts_df = published_df.groupBy(batch_key).agg(count("*").alias("published_rows"))
    return (
        results_df.select("*", batch_key)
        .join(counts_df, "_batch", "left")
        .fillna({"published_rows": 0})
        .drop("_batch")
    )
