"""Threshold checks on invalid row counts, defined as predicates on a table or as custom SQL queries."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    ceil,
    col,
    count_if,
    expr,
    first,
    inline,
    lit,
    struct,
    when,
)

from lakeworks.operators.batches import union_all
from lakeworks.quality.reports import QualityError, with_overall_results


class Threshold(NamedTuple):
    """A check that allows at most ``max_failures`` rows to match the SQL predicate ``is_bad``."""

    name: str
    is_bad: str
    max_failures: int = 0


def build_threshold_report(df: DataFrame, thresholds: Sequence[Threshold]) -> DataFrame:
    """Compute PASS or FAIL for each threshold, plus the overall ``quality_status``, in a single scan."""
    results = [
        struct(
            lit(threshold.name).alias("check_name"),
            count_if(expr(threshold.is_bad)).alias("failures"),
            lit(threshold.max_failures).cast("long").alias("max_failures"),
        )
        for threshold in thresholds
    ]
    passed = col("failures") <= col("max_failures")
    report_df = df.agg(array(*results).alias("results")).select(inline("results"))
    report_df = report_df.withColumn("status", when(passed, "PASS").otherwise("FAIL"))
    return with_overall_results(
        report_df, quality_status=when(bool_and(passed), "passed").otherwise("failed")
    )


def enforce_thresholds(report_df: DataFrame) -> None:
    """Raise ``QualityError`` listing all exceeded thresholds, if any. Save or display the report first."""
    failures = [
        f"{row.check_name} ({row.failures} rows)"
        for row in report_df.filter("status = 'FAIL'").collect()
    ]
    if failures:
        raise QualityError(f"Thresholds exceeded: {', '.join(failures)}")


def run_sql_checks(
    spark: SparkSession, checks: Mapping[str, str], **tables: DataFrame
) -> DataFrame:
    """Run named SQL checks. A check fails if the first column of its first row is greater than 0.

    Queries can reference catalog tables, temporary views, or the DataFrames in ``tables`` by name. ``stops_run``
    flags the first failed check.
    """
    report_df = union_all(
        _extract_scalar_result(_run_sql(spark, query, tables)).select(
            lit(check_no).alias("check_no"), lit(name).alias("check_name"), "bad_rows"
        )
        for check_no, (name, query) in enumerate(checks.items(), start=1)
    ).withColumn("passed", ~(col("bad_rows") > 0).eqNullSafe(True))
    report_df = with_overall_results(
        report_df, _first_failure=F.min(when(~col("passed"), col("check_no")))
    )
    is_first_failure = col("check_no").eqNullSafe(col("_first_failure"))
    return (
        report_df.withColumn("stops_run", is_first_failure)
        .drop("_first_failure")
        .orderBy("check_no")
    )


def _run_sql(
    spark: SparkSession, query: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run a query with the DataFrames exposed as named CTEs, without leaving temporary views in the session."""
    if not tables:
        return spark.sql(query)
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
    escaped_query = (
        query.rstrip().removesuffix(";").replace("{", "{{").replace("}", "}}")
    )
    return spark.sql(f"WITH {ctes} SELECT * FROM ({escaped_query}\n)", **tables)


def _extract_scalar_result(result_df: DataFrame) -> DataFrame:
    """Return the first value as exactly one row, even for an empty result. Fractions round up so they still fail."""
    scalar_df = result_df.select(result_df[0].alias("cell")).limit(1)
    return scalar_df.agg(ceil(first("cell")).cast("long").alias("bad_rows"))


def enforce_sql_checks(report_df: DataFrame) -> None:
    """Raise ``QualityError`` with the name and number of the first failed check, if any."""
    for failure in report_df.filter("stops_run").collect():
        raise QualityError(
            f"Check {failure.check_no}, {failure.check_name!r}, found {failure.bad_rows} bad rows"
        )
