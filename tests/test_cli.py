"""Tests for the CLI, invoked in-process on the shared test SparkSession."""

from datetime import datetime

import pytest

from lakeworks.cli import build_parser, main
from lakeworks.monitoring.runs import compute_check_trends, build_audit_records
from lakeworks.monitoring.tracker import read_calls
from lakeworks.sources.datasets import get_table_path
from lakeworks.sources.storage import generate_unique_name
from lakeworks.tables.versioned import VersionedTable
from tests.sample_files import VALID_CLAIM_LINE, write_claims, write_lines, write_seeds
from tests.support import assert_rows


def test_runs_are_tracked_and_failed_quality_gate_sets_exit_code(table, tmp_path):
    claims = write_claims(
        tmp_path / "in" / "delivered_on=2025-01-01" / "a.csv",
        VALID_CLAIM_LINE,
        ",,,",
        ",,,",
    )
    run_args = [
        "--run-time",
        "2025-07-01T08:00+02:00",
        "--track",
        str(tmp_path / "calls"),
    ]
    assert (
        main(
            [
                *run_args,
                "claims-etl",
                claims,
                str(tmp_path / "out"),
                str(tmp_path / "bad"),
            ]
        )
        == 0
    )
    for _ in range(2):
        assert (
            main(
                [
                    *run_args,
                    "gated-load",
                    str(tmp_path / "in"),
                    str(tmp_path / "tables"),
                ]
            )
            == 1
        )
    assert main(["audit-runs", str(tmp_path / "calls"), table.path]) == 0
    records = table.read()
    outcomes = records.filter("run_id = '20250701T060000000000'").select(
        "job_name", "status", "metrics.null_claim_id"
    )
    assert_rows(
        outcomes, [("claims_etl", "completed", 2), ("gated_load", "failed", None)]
    )


def test_table_jobs_write_to_specified_database(spark, database, odd_tables, tmp_path):
    bank, updates = (
        get_table_path(odd_tables, name)
        for name in ("bank_transactions", "transaction_updates")
    )
    write_lines(
        tmp_path / "in" / "2025-06-01.csv",
        "id,value,updated_at",
        *(f"{n},{n}," for n in range(300)),
    )
    database.create_if_absent("copy", "n long")
    copy = f"{database.name}.copy"
    commands = [
        ["bank-layers", bank, database.name, "--updates", updates],
        [
            "gateway-layers",
            get_table_path(odd_tables, "gateway_transactions"),
            database.name,
        ],
        ["staged-load", str(tmp_path / "in"), database.name, "2025-06-01"],
        [
            "sql-etl",
            f"{database.name}.bank_bronze",
            copy,
            f"INSERT INTO {copy} SELECT arrival_no FROM {copy}_staging",
        ],
    ]
    assert [main(command) for command in commands] == [0] * 4
    assert all(
        map(
            database.has,
            ("gold_daily_volume", "gateway_customer_summary", "records_staging"),
        )
    )
    assert database.read("copy").count() == spark.read.parquet(bank).count()


def test_daily_build_publishes_to_default_schemas(spark, tmp_path):
    write_seeds(tmp_path, datetime(2025, 7, 1))
    assert (
        main(
            [
                "--run-time",
                "2025-07-01T06:00",
                "--track",
                f"{tmp_path}/calls",
                "daily-build",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert compute_check_trends(read_calls(spark, f"{tmp_path}/calls")).count() == 29
    assert (
        spark.table("marts.fct_claims").count()
        == spark.table("staging.stg_claims").count()
        == 5
    )


def test_warehouse_steps_discover_tables_under_root_and_are_audited(spark, tmp_path):
    schemas = [generate_unique_name(layer) for layer in ("raw", "staging", "marts")]
    log_path = str(tmp_path / "calls")

    def run_with_empty_catalog(*command: str) -> int:
        for schema in filter(spark.catalog.databaseExists, schemas):
            for relation in spark.catalog.listTables(schema):
                spark.sql(
                    f"DROP {'VIEW' if relation.tableType == 'VIEW' else 'TABLE'} {schema}.{relation.name}"
                )
        return main(
            [
                "--root",
                str(tmp_path / "root"),
                "--track",
                log_path,
                *command,
                "--schemas",
                *schemas,
            ]
        )

    write_seeds(tmp_path, datetime(2025, 7, 1), amounts=(1, 2, 0))
    steps = [
        ("seed", str(tmp_path)),
        ("snapshot",),
        ("build", "--full-refresh"),
        ("test",),
    ]
    assert [run_with_empty_catalog(*step) for step in steps] == [0, 0, 0, 1]
    assert (tmp_path / "root" / schemas[2] / "fct_claims").is_dir()
    records = build_audit_records(read_calls(spark, log_path)).select(
        "job_name", "status", "metrics.fct_claims"
    )
    completed = [
        ("seed", "completed", None),
        ("snapshot", "completed", None),
        ("build", "completed", 3),
    ]
    assert_rows(records, [*completed, ("test", "failed", None)])
    failed = compute_check_trends(read_calls(spark, log_path)).filter(
        "times_failed > 0"
    )
    assert_rows(
        failed.select("check_name", "failed_row_rate"),
        [("positive_stg_claims_claim_amount", 1 / 3)],
    )


def test_file_and_api_loads_write_claims_to_specified_destination(
    spark, odd_tables, tmp_path
):
    file_args = [
        write_claims(tmp_path / "a.csv", VALID_CLAIM_LINE),
        str(tmp_path / "out"),
        str(tmp_path / "bad"),
    ]
    api_args = [
        get_table_path(odd_tables, "claim_api_responses"),
        "2000-01-01",
        "2030-01-01",
        str(tmp_path / "state"),
    ]
    commands = {
        "claims-etl": [*file_args, "--single-line", "--destination"],
        "api-load": api_args,
    }
    for name, args in commands.items():
        connection_file = write_lines(
            tmp_path / "connection", "--format=orc", f"--option=path={tmp_path / name}"
        )
        assert main([name, *args, "claims", f"@{connection_file}"]) == 0
        assert (
            spark.read.orc(str(tmp_path / name)).filter("NOT is_high_value").count() > 0
        )


def test_release_load_routes_every_claim_to_target_or_quarantine(
    spark, odd_tables, tmp_path
):
    claims, extracts = (
        get_table_path(odd_tables, name) for name in ("raw_claims", "policy_extracts")
    )
    assert main(["release-load", claims, extracts, str(tmp_path)]) == 0
    row_counts = [
        VersionedTable(spark, str(tmp_path / name)).read().count()
        for name in ("target", "quarantine")
    ]
    assert min(row_counts) > 0 and sum(row_counts) == spark.read.parquet(claims).count()


def test_stream_processes_file_backlog_in_micro_batches(table, tmp_path):
    for i in range(2):
        write_lines(tmp_path / "json" / f"{i}.json", '{"n": 1}')
    assert (
        main(
            [
                "stream-json",
                str(tmp_path / "json"),
                table.path,
                "--files-per-batch",
                "1",
            ]
        )
        == 0
    )
    assert [row.row_count for row in table.history().collect()] == [1, 2]


def test_query_is_evaluated_as_of_run_time(spark, odd_tables, tmp_path):
    def get_max_age_hours(run_time: str) -> int:
        output = str(tmp_path / run_time)
        assert (
            main(
                [
                    "--run-time",
                    run_time,
                    "query",
                    "table_age_hours",
                    odd_tables,
                    "--output",
                    output,
                ]
            )
            == 0
        )
        return max(row.age_hours for row in spark.read.parquet(output).collect())

    assert get_max_age_hours("2030-01-02") - get_max_age_hours("2030-01-01") == 24


def test_streams_resume_and_allow_compaction_between_runs(spark, table, tmp_path):
    for day in (1, 2, 3):
        write_lines(tmp_path / "json" / f"{day}.json", f'{{"day": {day}}}')
        write_claims(
            tmp_path / "csv" / f"delivered_on=2025-01-0{day}" / "a.csv",
            VALID_CLAIM_LINE,
        )
        assert (
            main(["stream-json", str(tmp_path / "json"), table.path])
            == main(["compact-table", table.path])
            == 0
        )
        assert (
            main(["stream-claims", str(tmp_path / "csv"), str(tmp_path / "claims")])
            == 0
        )
    assert_rows(table.read(), [("1.json", 1), ("2.json", 2), ("3.json", 3)])
    assert len(table.read().inputFiles()) == 1
    assert spark.read.parquet(str(tmp_path / "claims" / "processed")).count() == 3


def test_named_query_writes_result_to_output_path(spark, odd_tables, tmp_path):
    assert (
        main(
            [
                "query",
                "layer_reconciliation",
                odd_tables,
                "--output",
                str(tmp_path / "result"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 1


def test_help_lists_available_queries(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["query", "--help"])
    assert "dim_customers" in capsys.readouterr().out
