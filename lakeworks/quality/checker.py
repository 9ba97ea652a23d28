"""Chainable data quality checks for a single table, evaluated together."""

from collections.abc import Iterable, Sequence
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    format_string,
    inline,
    lit,
    struct,
    when,
)

from lakeworks.functions.dates import utc_now
from lakeworks.functions.text import is_blank, normalize_code
from lakeworks.operators.batches import union_all
from lakeworks.operators.joins import get_distinct_keys
from lakeworks.quality.reports import with_overall_results

_RESULT_SCHEMA = "struct<check_no int, check_name string, passed boolean, details string, rows_checked long, rows_failed long>"


class QualityChecker:
    """Collects checks on a table and reports every result without stopping at a failure::

        QualityChecker(claims_df).not_null("claim_id").unique("claim_id").in_range("amount", 0).report()

    Row-level checks share a single scan and aggregation. ``unique`` and ``known_in`` compare across rows, so each
    shuffles the distinct values of its column. With ``by``, each group of rows, such as a delivery, is checked
    independently at no extra cost.
    """

    def __init__(
        self, rows: DataFrame, run_date: date | None = None, by: Sequence[str] = ()
    ):
        self._rows = rows
        self._by = by
        self._run_date = run_date or utc_now().date()
        self._shared: list[Column] = []
        self._separate: list[DataFrame] = []

    def not_null(self, column: str) -> Self:
        """Check that no value is null, empty or only spaces."""
        return self._count(
            f"not_null_{column}",
            is_blank(col(column).cast("string")),
            "rows are null or blank",
        )

    def in_range(self, column: str, low=None, high=None) -> Self:
        """Check that every value is non-null and within the inclusive bounds. No-op if neither bound is set."""
        if low is None and high is None:
            return self
        value = col(column)
        is_invalid = value.isNull() | (value < lit(low)) | (value > lit(high))
        return self._count(
            f"range_{column}",
            is_invalid,
            f"rows are null or not {_describe_bounds(low, high)}",
        )

    def accepted_values(self, column: str, allowed_values: Iterable[str]) -> Self:
        """Check that every non-null value is in ``allowed_values``, ignoring the value's case and padding."""
        codes = [code.lower() for code in allowed_values]
        is_invalid = col(column).isNotNull() & ~normalize_code(col(column)).isin(codes)
        return self._count(
            f"accepted_values_{column}",
            is_invalid,
            f"rows hold none of: {', '.join(codes)}",
        )

    def unique(self, column: str) -> Self:
        """Check for duplicates, treating null as a value. Each occurrence after the first counts as a failure."""
        counts_df = self._rows.groupBy(*self._by, col(column).alias("value")).count()
        total_rows = coalesce(F.sum("count"), lit(0))
        result = self._tally(
            f"unique_{column}",
            total_rows,
            total_rows - count("*"),
            "rows repeat a value",
        )
        self._separate.append(self._evaluate(counts_df, result))
        return self

    def known_in(
        self, column: str, parent_df: DataFrame, parent_column: str | None = None
    ) -> Self:
        """Check referential integrity against ``parent_df``. Counts distinct keys, not rows; null is an orphan key."""
        parent_keys_df = get_distinct_keys(parent_df, parent_column or column, "parent")
        child_keys_df = self._rows.select(
            *self._by, col(column).alias("value")
        ).distinct()
        joined_df = child_keys_df.join(
            parent_keys_df, col("value") == col("parent"), "left"
        )
        orphan_count = count_if(col("parent").isNull())
        result = self._tally(
            f"ref_integrity_{column}",
            count("*"),
            orphan_count,
            "distinct values have no parent",
        )
        self._separate.append(self._evaluate(joined_df, result))
        return self

    def fresh(self, column: str, max_age_days: int = 7) -> Self:
        """Check that the latest date, timestamp or date string is at most ``max_age_days`` before the run date."""
        max_date = F.max(col(column).try_cast("date"))
        age_days = datediff(lit(self._run_date), max_date)
        message = format_string(
            f"newest is %s, %s days old; the limit is {max_age_days}",
            max_date.cast("string"),
            age_days,
        )
        details = when(max_date.isNull(), "there is no date").otherwise(message)
        passed = (age_days <= max_age_days).eqNullSafe(True)
        self._shared.append(
            self._result(f"freshness_{column}", passed, details, lit(0), lit(0))
        )
        return self

    def row_count(self, min_rows: int = 1, max_rows: int | None = None) -> Self:
        """Check that the row count is within the inclusive bounds."""
        total_rows = count("*")
        passed = total_rows.between(
            min_rows, total_rows if max_rows is None else max_rows
        )
        details = format_string(
            f"%s rows; expected {_describe_bounds(min_rows, max_rows)}", total_rows
        )
        self._shared.append(
            self._result("row_count", passed, details, total_rows, lit(0))
        )
        return self

    def report(self) -> DataFrame:
        """Return one row per check, in the order added, each with the overall ``all_passed`` flag."""
        evaluated_df = union_all(
            [self._evaluate(self._rows, *self._shared), *self._separate]
        )
        results_df = evaluated_df.select(*self._by, inline("results"))
        return with_overall_results(
            results_df, *self._by, all_passed=bool_and("passed")
        ).orderBy(*self._by, "check_no")

    def _evaluate(self, rows: DataFrame, *results: Column) -> DataFrame:
        return rows.groupBy(*self._by).agg(
            array(*results).cast(f"array<{_RESULT_SCHEMA}>").alias("results")
        )

    def _count(self, name: str, is_invalid: Column, message: str) -> Self:
        self._shared.append(
            self._tally(name, count("*"), count_if(is_invalid), message)
        )
        return self

    def _tally(
        self, name: str, rows_checked: Column, rows_failed: Column, message: str
    ) -> Column:
        details = format_string("%s of %s %s", rows_failed, rows_checked, lit(message))
        return self._result(name, rows_failed == 0, details, rows_checked, rows_failed)

    def _result(
        self,
        name: str,
        passed: Column,
        details: Column,
        rows_checked: Column,
        rows_failed: Column,
    ) -> Column:
        check_no = len(self._shared) + len(self._separate) + 1
        return struct(
            lit(check_no), lit(name), passed, details, rows_checked, rows_failed
        ).cast(_RESULT_SCHEMA)


def _describe_bounds(low, high) -> str:
    bounds = {"at least": low, "at most": high}
    return " and ".join(
        f"{label} {bound}" for label, bound in bounds.items() if bound is not None
    )
