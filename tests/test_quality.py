"""Boundary tests for quality checks, declarative tests, freshness, thresholds, the quality gate and expectations."""

import math
from datetime import date, datetime, timedelta

import pytest

from lakeworks.claims.checks import MODEL_TESTS
from lakeworks.quality import freshness, thresholds
from lakeworks.quality.checker import QualityChecker
from lakeworks.quality.declared import (
    AcceptedValues,
    NotNull,
    Positive,
    Relationship,
    Unique,
    run_tests,
)
from lakeworks.quality.expectations import (
    ViolationAction,
    Expectation,
    publish_valid_batches,
)
from lakeworks.quality.gate import apply_quality_gate
from lakeworks.quality.reports import (
    QualityError,
    all_passed,
    get_failed_checks,
    summarize,
)
from tests.support import assert_rows, get_physical_plan

NOW = datetime(2025, 7, 1, 6)


@pytest.fixture
def relations(frame):
    rows = [
        ("a", 1),
        ("a", 0),
        ("a", -1),
        (None, None),
        (None, 5),
        (" B", 10),
        (" B", 11),
        (" ", 1),
    ]
    return {
        "child": frame("k string, n int", *rows),
        "parent": frame("id string", ("a",), ("a",), (None,)),
    }


def test_checker_counts_blanks_duplicates_and_distinct_orphan_keys(relations):
    checker = (
        QualityChecker(relations["child"])
        .not_null("k")
        .unique("k")
        .in_range("n", 0, 10)
        .in_range("n")
    )
    report = (
        checker.accepted_values("k", ["A", "b"])
        .known_in("k", relations["parent"], "id")
        .row_count(8, 8)
        .report()
    )
    assert [
        (row.check_no, row.check_name, row.rows_checked, row.rows_failed)
        for row in report.collect()
    ] == [
        (1, "not_null_k", 8, 3),
        (2, "unique_k", 8, 4),
        (3, "range_n", 8, 3),
        (4, "accepted_values_k", 8, 1),
        (5, "ref_integrity_k", 4, 3),
        (6, "row_count", 8, 0),
    ]
    assert get_failed_checks(report).count() == 5
    assert_rows(summarize(report), [(1, 6, False)])


def test_declarative_test_failure_counts_match_violations(relations):
    expected = {
        NotNull("child", "k"): 2,
        Unique("child", "k"): 2,
        AcceptedValues("child", "k", ("A", " B")): 2,
        Relationship("child", "k", "parent", "id"): 3,
        Positive("child", "n"): 2,
    }
    report = run_tests(list(expected), relations).select("test_name", "failures")
    assert_rows(report, [(test.name, failures) for test, failures in expected.items()])
    assert {test: test.violations(relations).count() for test in expected} == expected


def test_warehouse_declares_29_distinct_tests():
    assert len(set(MODEL_TESTS)) == len(MODEL_TESTS) == 29


def test_row_level_checks_share_one_scan(spark, relations, tmp_path):
    relations["child"].write.parquet(str(tmp_path / "rows"))
    checker = QualityChecker(spark.read.parquet(str(tmp_path / "rows")))
    report = (
        checker.not_null("k")
        .in_range("n", 0)
        .accepted_values("k", ["a"])
        .fresh("k")
        .row_count()
        .report()
    )
    assert get_physical_plan(report).count("FileScan") == 1


def test_empty_report_passes_and_empty_table_fails_only_row_count_and_freshness(frame):
    assert all_passed(QualityChecker(frame("k string", ("a",))).report())
    report = (
        QualityChecker(frame("k string"))
        .not_null("k")
        .unique("k")
        .fresh("k")
        .row_count()
        .report()
    )
    assert [row.passed for row in report.collect()] == [True, True, False, False]


def test_freshness_accepts_date_timestamp_and_string_columns(frame):
    latest_values = (date(2025, 6, 24), datetime(2025, 6, 23, 23), "2025-06-24")
    df = frame("day date, at timestamp_ntz, text string", latest_values)
    report = (
        QualityChecker(df, NOW.date()).fresh("day").fresh("at").fresh("text").report()
    )
    assert [row.passed for row in report.collect()] == [True, False, True]


def test_freshness_allows_age_equal_to_threshold(frame):
    epsilon = timedelta(microseconds=1)
    ages = {
        "day": timedelta(1),
        "over": timedelta(1) + epsilon,
        "two": timedelta(2),
        "old": timedelta(2) + epsilon,
    }
    tables = {
        name: frame("loaded_at timestamp_ntz", (NOW - age,))
        for name, age in ages.items()
    }
    tables["never"] = frame("loaded_at timestamp_ntz", (None,))
    statuses = freshness.check_freshness(tables, NOW).select("table_name", "status")
    assert_rows(
        statuses, zip(tables, ["pass", "warn", "warn", "error", "error"], strict=True)
    )
    expected = [
        ("day", 24, True),
        ("over", 25, False),
        ("two", 48, False),
        ("old", 49, False),
        ("never", None, False),
    ]
    assert_rows(freshness.check_table_age(tables, NOW), expected)


@pytest.mark.parametrize(
    ("age_hours", "min_rows", "decision"),
    [(24, 9, "skip"), (23, 2, "fail"), (23, 1, "run")],
)
def test_prechecks_require_one_fresh_table_and_all_row_counts_in_bounds(
    frame, age_hours, min_rows, decision
):
    tables = {
        "new": frame("loaded_at timestamp_ntz", (NOW - timedelta(hours=age_hours),)),
        "old": frame("loaded_at date", (date(2020, 1, 1),)),
    }
    bounds = {
        "new": freshness.RowCountBounds(1, 1),
        "old": freshness.RowCountBounds(min_rows, 9),
    }
    assert [
        row.decision for row in freshness.run_prechecks(tables, bounds, NOW).collect()
    ] == [decision] * 2


def test_thresholds_report_all_results_and_raise_only_when_enforced(relations):
    limits = [
        thresholds.Threshold("no_nulls", "k IS NULL", 2),
        thresholds.Threshold("positive", "n <= 0", 1),
    ]
    report = thresholds.build_threshold_report(relations["child"], limits)
    assert_rows(
        report,
        [("no_nulls", 2, 2, "PASS", "failed"), ("positive", 2, 1, "FAIL", "failed")],
    )
    with pytest.raises(QualityError, match=r"positive \(2 rows\)"):
        thresholds.enforce_thresholds(report)
    thresholds.enforce_thresholds(
        thresholds.build_threshold_report(relations["child"], limits[:1])
    )


def test_first_failing_sql_check_aborts_run(spark, relations):
    checks = {
        "no_row": "SELECT n FROM child WHERE n > 99",
        "share": "SELECT avg(int(k IS NULL)), 'ignored' FROM child",
        "count": "SELECT count(*) FROM child WHERE k RLIKE '^a{1}$'",
    }
    report = thresholds.run_sql_checks(spark, checks, **relations)
    assert_rows(
        report,
        [
            (1, "no_row", None, True, False),
            (2, "share", 1, False, True),
            (3, "count", 3, False, False),
        ],
    )
    with pytest.raises(QualityError, match="Check 2, 'share', found 1"):
        thresholds.enforce_sql_checks(report)
    thresholds.enforce_sql_checks(
        thresholds.run_sql_checks(spark, {"fine": "SELECT -1"})
    )


def test_quality_gate_allows_half_quarantined_and_fails_on_missing_metrics(frame):
    cases = [
        (4, 2, 2, None),
        (5, 3, 2, "quarantine_rate"),
        (0, 0, 0, "no_output"),
        (4, None, 2, "missing_metrics"),
    ]
    batches = frame(
        "input_rows long, quarantined_rows long, output_rows long",
        *(case[:3] for case in cases)
    )
    assert_rows(
        apply_quality_gate(batches).drop("quarantine_rate"),
        [(*case[:3], case[3] is None, case[3]) for case in cases],
    )


def test_dropped_row_can_still_fail_its_batch(frame, database):
    expectations = [
        Expectation("paid", "n > 0", ViolationAction.DROP_ROW),
        Expectation("known", "c = 'USD'", ViolationAction.FAIL_BATCH),
    ]
    rows = [
        ("good", math.nan, "USD"),
        ("good", None, "USD"),
        (None, 1.0, "USD"),
        (None, 0.0, None),
    ]
    report = publish_valid_batches(
        frame("file string, n double, c string", *rows),
        "file",
        expectations,
        database,
        "t",
    )
    assert_rows(report, [("good", 2, 1, 0, False, 1), (None, 2, 1, 1, True, 0)])
    assert_rows(database.read("t"), rows[:1])
