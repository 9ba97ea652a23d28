"""End-to-end tests for batch jobs, covering outputs, reruns and recovery after an interruption."""

import json
import logging
from dataclasses import replace
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from lakeworks.claims.feed import PROCESSED_SCHEMA, REJECTED_SCHEMA
from lakeworks.claims.incremental import find_fact_gaps
from lakeworks.monitoring import runs
from lakeworks.monitoring.tracker import read_calls
from lakeworks.payments import bank
from lakeworks.plans import staged_load
from lakeworks.plans.api_load import ApiLoad
from lakeworks.plans.claims_etl import ClaimsEtl, run_claims_etl
from lakeworks.plans.gated_load import GatedLoad, build_load_report, run_gated_load
from lakeworks.plans.medallion import BankMedallion
from lakeworks.plans.quarantine_release import QuarantineReleaseLoad
from lakeworks.plans.sql_etl import run_sql_etl, get_staging_table_name
from lakeworks.plans.warehouse import (
    Outcome,
    Warehouse,
    build_models,
    load_seeds,
    list_published_relations,
    read_seeds,
    run_daily_build,
)
from lakeworks.quality.reports import QualityError
from lakeworks.sources.csv_files import read_csv
from lakeworks.sources.external import ExternalTable
from lakeworks.sources.service import RecordedService
from lakeworks.tables.catalog import Database
from lakeworks.tables.versioned import VersionedTable
from tests.sample_files import VALID_CLAIM_LINE, write_claims, write_lines, write_seeds
from tests.support import assert_rows, stopping_at

NOW = datetime(2025, 7, 1, 6)


@pytest.fixture
def claims_job(tmp_path) -> ClaimsEtl:
    policies = write_lines(
        tmp_path / "policies.csv", "status,policy_id", "active,P1", "expired,P1"
    )
    return ClaimsEtl(
        *(str(tmp_path / name) for name in ("claims.csv", "out", "bad")),
        policies,
        run_time=NOW,
    )


def test_claims_etl_quarantines_invalid_rows_with_first_violation(spark, claims_job):
    rejected = {
        " ,,never,-1": "null_claim_id",
        "C3, ,never,-1": "null_policy_id",
        "C4,P9,2099-01-01,tbd": "invalid_amount",
        "C5,P9,2025-07-02,1": "future_date",
        "C6,P9,2025-3-7,1": "invalid_date",
        "C7,p1,,1": "orphan_policy",
    }
    write_claims(
        Path(claims_job.input_path),
        "C1,P1,2025-07-01,10000.01, GLASS ,Paid",
        "C2,P1,,0",
        *rejected,
    )
    run = run_claims_etl(spark, claims_job)

    totals = {"input_rows": 8, "clean_rows": 2, "quarantined_rows": 6, "output_rows": 2}
    assert run.counts.as_metrics() == totals | dict.fromkeys(rejected.values(), 1)
    assert run.job_start <= run.job_end
    processed = read_csv(
        spark, claims_job.output_path, PROCESSED_SCHEMA, enforceSchema=False
    )
    assert_rows(
        processed.select(
            "claim_id",
            "claim_type",
            "claim_status",
            "claim_year",
            "is_high_value",
            "processed_at",
        ),
        [
            ("C1", "glass", "paid", 2025, True, NOW),
            ("C2", None, None, None, False, NOW),
        ],
    )
    quarantine = read_csv(
        spark, claims_job.quarantine_path, REJECTED_SCHEMA, enforceSchema=False
    )
    unparseable = quarantine.filter("claim_id = 'C4'").select(
        "claim_amount", "claim_amount_num", "quarantine_reason"
    )
    assert_rows(unparseable, [("tbd", None, "invalid_amount")])


def test_claims_etl_without_lookup_or_rejects_overwrites_previous_quarantine(
    spark, claims_job, tmp_path
):
    write_claims(Path(claims_job.input_path), "C1,P9,,1")
    assert run_claims_etl(spark, claims_job).counts.quarantined_rows == 1
    warehouse = ExternalTable(
        "claims", "parquet", {"path": str(tmp_path / "warehouse")}
    )
    run_claims_etl(spark, replace(claims_job, policies_path=None, warehouse=warehouse))
    assert read_csv(spark, claims_job.quarantine_path).isEmpty()
    processed = read_csv(spark, claims_job.output_path, PROCESSED_SCHEMA)
    assert processed.count() == 1
    assert_rows(spark.read.parquet(warehouse.options["path"]), processed)


def test_gated_load_ingests_each_passing_delivery_once(spark, tmp_path, caplog):
    invalid_line = "C2,P1,,-1"
    for day, lines in {
        1: [VALID_CLAIM_LINE, invalid_line],
        2: [VALID_CLAIM_LINE, invalid_line, invalid_line],
        3: [],
    }.items():
        write_claims(
            tmp_path / "landing" / f"delivered_on=2025-06-0{day}" / "claims.csv", *lines
        )
    job = GatedLoad(str(tmp_path / "landing"), str(tmp_path / "tables"), run_time=NOW)

    with stopping_at(VersionedTable, "append"):
        run_gated_load(spark, job)
    with caplog.at_level(logging.WARNING):
        assert run_gated_load(spark, job) == {
            date(2025, 6, 1): True,
            date(2025, 6, 2): False,
            date(2025, 6, 3): False,
        }
    assert "{'invalid_amount': 2}" in caplog.text
    failed_deliveries = {date(2025, 6, 2): False, date(2025, 6, 3): False}
    files = sorted(tmp_path.rglob("*"))
    assert (
        run_gated_load(spark, job) == failed_deliveries
        and sorted(tmp_path.rglob("*")) == files
    )
    write_claims(
        tmp_path / "landing" / "delivered_on=2025-06-04" / "claims.csv",
        VALID_CLAIM_LINE,
        VALID_CLAIM_LINE,
    )
    assert run_gated_load(spark, job) == failed_deliveries | {date(2025, 6, 4): True}

    report = build_load_report(spark, job).select(
        F.day("delivered_on"), "gate_failure", "loaded_rows"
    )
    assert_rows(
        report,
        [
            (1, None, 1),
            (2, "quarantine_rate", 0),
            (3, "missing_metrics", 0),
            (4, None, 2),
        ],
    )
    assert spark.read.parquet(job.path("quarantine")).count() == 3


def test_corrected_delivery_loads_once_clears_quarantine_and_tracks_all_attempts(
    spark, tmp_path
):
    day = date(2025, 6, 1)
    claims_path = tmp_path / "landing" / "delivered_on=2025-06-01" / "claims.csv"
    job = GatedLoad(
        str(tmp_path / "landing"),
        str(tmp_path / "tables"),
        tracking_log=str(tmp_path / "calls"),
    )
    write_claims(claims_path, "C1,P1,,-1")
    with stopping_at(VersionedTable, "append"):
        run_gated_load(spark, job)
    assert (
        "stopped by the test"
        in runs.build_audit_records(read_calls(spark, job.tracking_log))
        .first()
        .error_message
    )
    assert run_gated_load(spark, job) == {day: False}

    write_claims(claims_path, "C1,P1,,+1")
    assert [run_gated_load(spark, job) for _ in range(2)] == [{day: True}, {}]
    assert_rows(
        build_load_report(spark, job).select("attempt", "loaded_rows"), [(2, 1)]
    )
    assert spark.read.parquet(job.path("quarantine")).isEmpty()
    record = runs.build_audit_records(read_calls(spark, job.tracking_log))
    outcome = record.select(
        "run_id", "status", "quality_checks", "quality_passed", "metrics.output_rows"
    )
    assert_rows(outcome, [("2025-06-01", "completed", 3, True, 1)])


@pytest.mark.parametrize("stopped_before", ["quarantine", "runs"])
def test_api_load_writes_each_page_once_and_retries_failed_pages(
    spark, frame, tmp_path, stopped_before
):
    def make_service(*pages: tuple) -> RecordedService:
        claims = [
            {"claim_id": "C1", "policy_id": "P1", "claim_amount": n, "claim_type": " X"}
            for n in (5, -5)
        ]
        rows = (
            (request_id, *page, json.dumps({"claims": claims}))
            for request_id, page in enumerate(pages)
        )
        responses = frame(
            "request_id long, page_token string, http_status int, body string", *rows
        )
        return RecordedService(
            responses.withColumns(
                dict.fromkeys(["start_date", "end_date"], lit(NOW.date()))
            )
        )

    load = ApiLoad(
        spark,
        ExternalTable("claims", "orc", {"path": str(tmp_path / "warehouse")}),
        str(tmp_path),
    )
    failing_api = make_service(("a", 200), ("b", 500))
    healthy_api = make_service(("a", 200), ("b", 200))
    run_args = (NOW.date(), NOW.date(), None, NOW)
    with stopping_at(
        VersionedTable, "append", lambda table, *_: table.path.endswith(stopped_before)
    ):
        load.run(failing_api, *run_args)
    assert [load.run(healthy_api, *run_args) for _ in range(3)] == [
        (1, 2, 1, 1, 1),
        (2, 2, 1, 1, 0),
        (3, 0, 0, 0, 0),
    ]
    assert_rows(load.failed_pages(1).select("page_token", "last_status"), [("b", 500)])
    assert_rows(
        load.destination.read(spark).select("page_token", "claim_type"),
        [("a", "x"), ("b", "x")],
    )
    assert_rows(
        load.table("quarantine").read().select("page_token", "claim_amount"),
        [("a", "-5"), ("b", "-5")],
    )


def test_quarantined_claims_are_released_once_when_policy_arrives_before_restart(
    spark, frame, tmp_path
):
    monday = date(2025, 6, 2)
    friday = date(2025, 6, 6)
    rows = [
        (1, "P1", None, 5),
        *[(2, "late", None, 5)] * 2,
        (3, "P1", friday, None),
        (4, "P1", None, -1),
    ]
    claims = frame(
        "arrival_no long, policy_id string, claim_date date, claim_amount int", *rows
    )
    claims, load = claims.withColumn("arrived_on", lit(monday)), QuarantineReleaseLoad(
        spark, str(tmp_path)
    )
    initial_policies = frame("policy_id string", ("P1",))
    all_policies = frame("policy_id string", ("P1",), ("late",))
    assert load.run(claims.filter("arrival_no > 2"), initial_policies, monday) == (
        2,
        0,
        2,
    )
    with stopping_at(load.quarantine, "overwrite"):
        load.run(claims, initial_policies, monday)
    assert [load.run(claims, all_policies, friday) for _ in range(2)] == [
        (0, 3, 1),
        (0, 0, 1),
    ]
    expected = [
        (1, None, monday),
        (2, monday, friday),
        (2, monday, friday),
        (3, monday, friday),
    ]
    assert_rows(
        load.target.read().select("arrival_no", "quarantined_on", "loaded_on"), expected
    )
    assert_rows(
        load.quarantine.read().select("arrival_no", "quarantine_reason"),
        [(4, "negative_amount")],
    )


def test_incremental_build_is_idempotent_with_null_claim_id_or_load_time(
    spark, tmp_path
):
    warehouse = Warehouse.scratch(spark)
    claims = write_claims(tmp_path / "bare.csv", ",P1", "C1")
    load_seeds(warehouse.raw, write_seeds(tmp_path, NOW) | {"raw_claims": claims})
    for _ in range(2):
        build_models(warehouse)
        assert_rows(
            warehouse.read("fct_claims_incremental").select("claim_id"),
            [(None,), ("C1",)],
        )


def test_load_seeds_replaces_existing_tables(database, tmp_path):
    paths = write_seeds(tmp_path, NOW)
    for _ in range(2):
        load_seeds(database, paths)
    assert_rows(database.contents(), [(name, "table", 5) for name in paths])
    assert database.read("raw_policies").select(
        "customer_id", "premium_amount", "start_date"
    ).dtypes == [
        ("customer_id", "bigint"),
        ("premium_amount", "decimal(12,2)"),
        ("start_date", "date"),
    ]


def test_daily_build_maintains_quarantine_policy_history_and_facts_across_runs(
    spark, tmp_path
):
    warehouse = Warehouse.scratch(spark)
    tomorrow = NOW + timedelta(days=1)
    day1_sources = read_seeds(
        spark, write_seeds(tmp_path / "today", NOW, amounts=(-1, 10, 10, 10, 10))
    )
    with stopping_at(
        Database, "publish", lambda _, table, __: table == "fct_claims_incremental"
    ):
        run_daily_build(warehouse, day1_sources, NOW)
    assert run_daily_build(warehouse, day1_sources, NOW) == Outcome.PASSED

    day2_sources = read_seeds(
        spark,
        write_seeds(
            tmp_path / "tomorrow", tomorrow, amounts=(5, 0, 20, 20, 20), premium=9
        ),
    )
    assert run_daily_build(warehouse, day2_sources, tomorrow) == Outcome.FAILED_TESTS

    raw = warehouse.raw
    assert_rows(
        raw.read("quarantine_claims").select("claim_id", "quarantine_reason"),
        [("C0", "negative_amount")],
    )
    expected_facts = [
        ("C1", Decimal("0.00")),
        *((f"C{n}", Decimal("20.00")) for n in (2, 3, 4)),
    ]
    for name in ("fct_claims", "fct_claims_incremental"):
        assert_rows(
            warehouse.read(name).select("claim_id", "claim_amount"), expected_facts
        )
    assert_rows(
        warehouse.policy_history.read().groupBy("valid_to").count(),
        [(tomorrow, 5), (None, 5)],
    )
    assert_rows(
        raw.read("test_results").filter("NOT passed").select("test_name", "failures"),
        [("positive", 1)],
    )
    assert_rows(
        raw.read("daily_runs").select("outcome"), [("passed",), ("failed_tests",)]
    )
    assert list_published_relations(warehouse).count() == 7


def test_full_refresh_backfills_late_arriving_claims(spark, tmp_path):
    warehouse = Warehouse.scratch(spark)
    for name, amounts in (
        ("nothing_yet", ()),
        ("on_time", (1, 1)),
        ("late", (1, 1, 1)),
    ):
        load_seeds(warehouse.raw, write_seeds(tmp_path / name, NOW, amounts))
        build_models(warehouse)
    gaps = find_fact_gaps(
        warehouse.read("fct_claims_incremental"), warehouse.read("raw_claims")
    )
    assert_rows(gaps, [("C2", "missing", None, NOW)])
    build_models(warehouse, full_refresh=True)
    assert find_fact_gaps(
        warehouse.read("fct_claims_incremental"), warehouse.read("raw_claims")
    ).isEmpty()


def test_daily_build_does_not_publish_from_stale_or_low_volume_sources(spark, tmp_path):
    warehouse = Warehouse.scratch(spark)
    sources = read_seeds(spark, write_seeds(tmp_path, NOW, amounts=(1, 1, 1, 1)))
    assert run_daily_build(warehouse, sources, NOW) == Outcome.FAILED_PRECHECKS
    assert (
        run_daily_build(warehouse, sources, NOW + timedelta(days=1)) == Outcome.SKIPPED
    )
    assert list_published_relations(warehouse).isEmpty()


@pytest.fixture
def payments(frame):
    def make_payments(*rows: tuple):
        columns = ("transaction_id", "amount", "transaction_date", "status")
        records = [
            {
                **dict(zip(columns, row, strict=True)),
                "currency": "USD",
                "source_file": "file",
                "arrival_no": i,
            }
            for i, row in enumerate(rows)
        ]
        return frame(
            f"{bank.PAYMENT_SCHEMA}, source_file string, arrival_no long", *records
        )

    return make_payments


def test_bank_medallion_is_idempotent_and_retains_version_history(database, payments):
    raw = payments(
        ("T1", 1.0, "2025-1-1", "pending"),
        ("T2", 2.0, None, "failed"),
        ("T2", 2.0, None, "completed"),
    )
    updates = payments(
        ("T1", 7.0, None, "reversed"),
        ("T1", None, None, "failed"),
        ("T3", 3.0, None, "pending"),
    )
    pipeline = BankMedallion(database)
    for _ in range(2):
        assert pipeline.run(raw, NOW, updates) == (3, 1, 2)
        silver = pipeline.silver.read().select(
            "transaction_id", "amount_usd", "_source_file", "risk_score"
        )
        assert_rows(silver, [("T1", None, "file", None), ("T3", 3.0, None, None)])
        assert_rows(
            database.read("gold_daily_volume"), [(date(2025, 1, 1), None, 1, 1.0, 1.0)]
        )
    assert [row.operation for row in pipeline.silver.history().collect()] == [
        "WRITE",
        "ADD COLUMNS",
        "MERGE",
    ] * 2


@pytest.mark.parametrize("is_stopped_first", [False, True])
def test_gold_refresh_removes_groups_emptied_by_updates(
    database, payments, is_stopped_first
):
    pipeline = BankMedallion(database)
    raw = payments(("T1", 1.0, "2025-1-1", "ok"), ("T2", 2.0, "2025-1-2", "ok"))
    pipeline.rebuild_silver(bank.to_bronze(raw, NOW), NOW)
    pipeline.rebuild_daily_volume()
    updates = payments(("T1", None, "unreadable", "ok"))
    if is_stopped_first:
        with stopping_at(pipeline.daily_volume, "overwrite"):
            pipeline.merge_and_refresh(updates, NOW)
    gold = pipeline.merge_and_refresh(updates, NOW)
    assert_rows(
        gold, [(None, None, 1, None, None), (date(2025, 1, 2), None, 1, 2.0, 2.0)]
    )


def test_sql_etl_does_not_load_stale_staging_rows(spark, frame, database):
    database.create_if_absent("target", "n int")
    source = database.qualified("source")
    target = f"{database.name}.target"
    database.replace("source", frame("n int", (1,)))
    with pytest.raises(QualityError, match="empty"):
        run_sql_etl(spark, source, target, "SELECT 'nothing is inserted'")
    database.replace("source", frame("n int", (2,)))
    assert_rows(
        run_sql_etl(
            spark,
            source,
            target,
            f"INSERT INTO {target} TABLE {get_staging_table_name(target)}",
        ),
        [(2,)],
    )


def test_staged_load_merges_into_target_atomically(database, tmp_path):
    files = {
        1: ["1,10,b", "1,11,a", "2,20,", ",30,"],
        2: ["1,,", "3,30,", "3,31,"],
        3: [],
        5: ["1,1,", "oops,1,"],
    }
    for day, lines in files.items():
        write_lines(
            tmp_path / "landing" / f"2025-06-0{day}.csv", "id,value,updated_at", *lines
        )
    load = staged_load.StagedLoad(
        database, str(tmp_path / "landing"), min_file_bytes=25
    )
    assert load.load_day(date(2025, 6, 1)) == 2

    with stopping_at(staged_load, "merge_into"):
        load.load_day(date(2025, 6, 2))
    for day, error_pattern in (
        (3, "too_small"),
        (4, "missing"),
        (5, "MALFORMED|FAILED_READ_FILE"),
    ):
        with pytest.raises(Exception, match=error_pattern):
            load.load_day(date(2025, 6, day))
    assert_rows(load.read(), [(1, 11), (2, 20)])

    for _ in range(2):
        assert load.load_day(date(2025, 6, 2)) == 3
    assert_rows(load.read(), [(1, None), (2, 20), (3, 31)])
    assert database.read("records_staging").isEmpty() and database.read(
        "records_staging"
    ).columns == ["id", "value"]


def test_staged_load_fails_when_target_remains_empty(database, tmp_path):
    write_lines(tmp_path / "landing" / "2025-06-01.csv", "id,value,updated_at", ",1,")
    with pytest.raises(QualityError, match="empty_target"):
        staged_load.StagedLoad(
            database, str(tmp_path / "landing"), min_file_bytes=1
        ).load_day(date(2025, 6, 1))
