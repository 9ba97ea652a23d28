"""Test that warehouse steps avoid redundant scans and still handle edge cases correctly."""

from datetime import datetime

from lakeworks.claims.incremental import get_latest_claims
from lakeworks.operators import joins
from lakeworks.plans.warehouse import Warehouse, build_models, load_seeds
from lakeworks.quality.declared import (
    AcceptedValues,
    NotNull,
    Positive,
    Unique,
    run_tests,
)
from lakeworks.sources.storage import materialize
from lakeworks.tables.changes import merge_into
from tests.sample_files import write_seeds
from tests.support import assert_rows, get_physical_plan, written_plans


def test_build_scans_joined_claims_three_times_across_both_fact_tables(
    spark, configure, tmp_path
):
    configure("spark.sql.maxMetadataStringLength", 10_000)
    warehouse = Warehouse.scratch(spark)
    load_seeds(warehouse.raw, write_seeds(tmp_path, datetime(2025, 7, 1)))
    with written_plans() as plans:
        build_models(warehouse)
    assert (
        sum(
            "FileScan" in line and "/traced" in line
            for plan in plans
            for line in plan.splitlines()
        )
        == 3
    )


def test_latest_claims_keep_null_ids_with_saturated_filter(spark, frame, monkeypatch):
    monkeypatch.setattr(joins, "_FILTER_WORDS", 1)
    rows = [
        (None, 1, 1, "x"),
        (None, 1, 1, "x"),
        ("1", None, 3, "old"),
        ("1", 1, 2, "new"),
        ("", None, 4, None),
    ]
    claims = frame(
        "claim_id string, loaded_at int, arrival_no int, v string", *rows, rows[3]
    )
    duplicate_ids = spark.range(1000).selectExpr("string(id) AS claim_id")
    assert_rows(
        get_latest_claims(claims, "v", repeated=duplicate_ids),
        [(None, "x"), (None, "x"), ("1", "new"), ("", None)],
    )
    assert get_latest_claims(
        claims.limit(0), "v", repeated=duplicate_ids.limit(0)
    ).isEmpty()


def test_single_folder_merge_scans_batch_keys_once(
    frame, table, configure, as_if_large
):
    # Disable AQE so that reused exchanges appear in the plan before execution.
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.maxMetadataStringLength", 10_000)
    table.overwrite(frame("k long, v string", (1, "old")))
    with written_plans() as plans:
        merge_into(
            table, frame("k long, v string", (1, "new")), ["k"], in_one_folder=True
        )
    assert (
        sum(
            "/batch" in line and line.endswith("struct<k:bigint>")
            for line in plans[-1].splitlines()
        )
        == 1
    )


def test_single_folder_merge_keeps_null_and_duplicate_keys_with_saturated_filter(
    frame, table, monkeypatch
):
    monkeypatch.setattr(joins, "_FILTER_WORDS", 1)
    unchanged_rows = [(None, "old"), *((-k, "old") for k in range(200))]
    inserted_rows = [(None, "new"), (None, "new"), *((k, "new") for k in range(2, 200))]
    table.overwrite(frame("k long, v string", (1, "old"), (1, "copy"), *unchanged_rows))
    merge_into(
        table,
        frame("k long, v string", (1, None), *inserted_rows),
        ["k"],
        in_one_folder=True,
    )
    assert_rows(table.read(), [(1, None), (1, None), *unchanged_rows, *inserted_rows])
    assert table.version().rows_affected == 2 + len(inserted_rows)


def test_row_level_declarative_tests_share_one_scan(frame, tmp_path):
    rows = [
        (1, "ok", "odd", 1),
        (1, "odd", "odd", 0),
        (2, "odd", None, -1),
        (None, "", "ok", None),
    ]
    df = materialize(
        frame("id int, a string, b string, n int", *rows), str(tmp_path / "rows")
    )
    accepted_values_tests = [AcceptedValues("t", column, ("ok",)) for column in "ab"]
    tests = [
        *accepted_values_tests,
        NotNull("t", "b"),
        Positive("t", "n"),
        Unique("t", "id"),
        NotNull("t", "id"),
    ]
    assert get_physical_plan(run_tests(tests, {"t": df})).count("FileScan") == 2
    for input_df, row_count, failures in (
        (df, 4, [2, 1, 1, 2, 1, 1]),
        (df.limit(0), 0, [0] * 6),
    ):
        expected = [
            ("t", test.column, test.name, row_count, n, n == 0)
            for test, n in zip(tests, failures)
        ]
        assert_rows(run_tests(tests, {"t": input_df}), expected)
