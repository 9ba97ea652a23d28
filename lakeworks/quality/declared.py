"""Declarative column tests on named relations. A test returns its violations and passes if there are none.

Unlike in ``QualityChecker``, strings must match exactly, blank strings are not treated as null, and only
``NotNull`` fails on nulls.
"""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    lit,
    struct,
    when,
)

from lakeworks.operators.batches import union_all
from lakeworks.operators.joins import get_distinct_keys, find_orphans

Relations = Mapping[str, DataFrame]


@dataclass(frozen=True)
class ColumnTest(ABC):
    """Base class for a test on one column of a relation."""

    relation: str
    column: str

    name: ClassVar[str]
    # Whether violations are reported as distinct values with their ``n_records``, rather than as rows.
    lists_values: ClassVar[bool] = False
    # Whether failures are computed from the column's value counts rather than directly from the scan.
    needs_value_counts: ClassVar[bool] = False

    @abstractmethod
    def is_violated(self) -> Column:
        """Return a predicate that is true for violations."""

    def prepare(self, values_df: DataFrame, relations: Relations) -> DataFrame:
        """Add any columns that ``is_violated`` needs besides the tested column and ``n_records``."""
        return values_df

    def failures(self) -> Column:
        """Return an aggregate that counts violations, where each input row represents ``n_records`` source rows."""
        return F.sum(
            when(self.is_violated(), 1 if self.lists_values else col("n_records"))
        )

    def violations(self, relations: Relations) -> DataFrame:
        """Return the failing rows, or the failing values with their ``n_records``."""
        df = relations[self.relation]
        return (_value_counts(df, self.column) if self.lists_values else df).filter(
            self.is_violated()
        )


@dataclass(frozen=True)
class NotNull(ColumnTest):
    """Checks that the column contains no nulls."""

    name = "not_null"

    def is_violated(self) -> Column:
        return col(self.column).isNull()


@dataclass(frozen=True)
class Positive(ColumnTest):
    """Checks that every non-null value is greater than 0."""

    name = "positive"

    def is_violated(self) -> Column:
        return col(self.column) <= 0


@dataclass(frozen=True)
class Unique(ColumnTest):
    """Checks that the column has no duplicate non-null values."""

    name = "unique"
    lists_values = needs_value_counts = True

    def is_violated(self) -> Column:
        return col(self.column).isNotNull() & (col("n_records") > 1)


@dataclass(frozen=True)
class AcceptedValues(ColumnTest):
    """Checks that every non-null value is in ``accepted``."""

    accepted: tuple[str, ...]

    name = "accepted_values"
    lists_values = True

    def is_violated(self) -> Column:
        return col(self.column).isNotNull() & ~col(self.column).isin(*self.accepted)

    def failures(self) -> Column:
        return count_distinct(when(self.is_violated(), col(self.column)))


@dataclass(frozen=True)
class Relationship(ColumnTest):
    """Checks referential integrity: every non-null value must exist in ``parent_column`` of ``parent``."""

    parent: str
    parent_column: str

    name = "relationships"
    needs_value_counts = True

    @property
    def _match(self) -> str:
        return f"_match_{self.parent}_{self.parent_column}".replace(".", "_")

    def prepare(self, values_df: DataFrame, relations: Relations) -> DataFrame:
        parent_keys_df = get_distinct_keys(
            relations[self.parent], self.parent_column, self._match
        )
        return values_df.join(
            parent_keys_df, col(self.column) == col(self._match), "left"
        )

    def is_violated(self) -> Column:
        return col(self.column).isNotNull() & col(self._match).isNull()

    def violations(self, relations: Relations) -> DataFrame:
        child_df = relations[self.relation].filter(col(self.column).isNotNull())
        return find_orphans(
            child_df, relations[self.parent], self.column, self.parent_column
        )


def run_tests(tests: Sequence[ColumnTest], relations: Relations) -> DataFrame:
    """Run the tests in a single query and return one row per test with its row and violation counts.

    If a test compares across rows, all tests on that column share its value counts, so a hot key is pre-aggregated
    to one row per task before the shuffle and join. Tests on the relation's other columns share a single scan.
    """
    grouped_columns = {
        (test.relation, test.column) for test in tests if test.needs_value_counts
    }
    tests_by_scan = defaultdict(list)
    for test in tests:
        tests_by_scan[
            test.relation,
            test.column if (test.relation, test.column) in grouped_columns else None,
        ].append(test)
    report_df = union_all(
        _run_test_group(scan_tests, relations) for scan_tests in tests_by_scan.values()
    )
    return report_df.withColumn("passed", col("failures") == 0)


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(column).agg(count("*").alias("n_records"))


def _run_test_group(tests: Sequence[ColumnTest], relations: Relations) -> DataFrame:
    """Evaluate tests that share a scan, over either one column's value counts or the relation's rows."""
    df = relations[tests[0].relation]
    column = tests[0].column
    if any(test.needs_value_counts for test in tests):
        values_df = _value_counts(df, column)
    else:
        values_df = df.withColumn("n_records", lit(1))
    for test in tests:
        values_df = test.prepare(values_df, relations)
    return values_df.agg(array(*map(_result, tests)).alias("results")).select(
        inline("results")
    )


def _result(test: ColumnTest) -> Column:
    return struct(
        lit(test.relation).alias("relation_name"),
        lit(test.column).alias("column_name"),
        lit(test.name).alias("test_name"),
        coalesce(F.sum("n_records"), lit(0)).alias("rows_checked"),
        coalesce(test.failures(), lit(0)).alias("failures"),
    )
