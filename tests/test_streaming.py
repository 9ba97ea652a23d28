"""Test that streaming jobs match batch results regardless of input order, micro-batch boundaries and restarts."""

import json
import os
from datetime import datetime

import pytest
from pyspark.sql import DataFrame

from lakeworks.queries import dashboards_sql, payments_sql, upkeep_sql, warehouse_sql
from lakeworks.sources.datasets import read_table
from lakeworks.streaming import claims
from lakeworks.streaming.activity import maintain_active_users
from lakeworks.streaming.files import copy_new_files, read_file_stream
from lakeworks.streaming.json_ingest import (
    ingest_evolving_json,
    ingest_json,
    read_json_lines_stream,
)
from lakeworks.streaming.payments import maintain_daily_volume, maintain_gateway_silver
from lakeworks.streaming.records import maintain_latest_records
from lakeworks.tables import versioned
from lakeworks.tables.versioned import VersionedTable
from tests.sample_files import VALID_CLAIM_LINE, write_claims, write_lines
from tests.support import assert_matches_sql, assert_rows, stopping_at


@pytest.fixture
def checkpoint(tmp_path) -> str:
    return str(tmp_path / "checkpoint")


@pytest.fixture
def shuffled_stream(spark, odd_tables, tmp_path):
    """Return a factory that streams a table in three micro-batches, independent of arrival order."""

    def create_stream(name: str) -> DataFrame:
        df = read_table(spark, odd_tables, name)
        df.repartition(3).write.parquet(str(tmp_path / name))
        return read_file_stream(
            spark, str(tmp_path / name), "parquet", df.schema, maxFilesPerTrigger=1
        )

    return create_stream


def run_with_crash_and_restart(job, table: VersionedTable) -> None:
    """Crash a job just before it commits its second batch to ``table``, then rerun it to completion."""
    with stopping_at(
        versioned,
        "publish_file",
        lambda _, path, __: path.startswith(table.path) and table.latest(),
    ):
        job()
    job()


def test_claim_facts_keep_latest_record(
    spark, odd_tables, shuffled_stream, table, checkpoint
):
    stream = shuffled_stream("raw_claims")
    dimensions = [
        read_table(spark, odd_tables, name)
        for name in ("raw_policies", "raw_customers")
    ]
    run_with_crash_and_restart(
        lambda: claims.maintain_claim_facts(stream, *dimensions, table, checkpoint),
        table,
    )
    expected = (
        f"SELECT * FROM ({warehouse_sql.FIRST_LOAD_FACTS}) WHERE claim_id IS NOT NULL"
    )
    assert_matches_sql(table.read().drop("arrival_no"), odd_tables, expected)


def test_gateway_silver_keeps_earliest_record(
    odd_tables, shuffled_stream, table, checkpoint
):
    stream = shuffled_stream("gateway_transactions")
    run_with_crash_and_restart(
        lambda: maintain_gateway_silver(stream, table, checkpoint), table
    )
    expected = f"SELECT * EXCLUDE (ingestion_date, source_system) FROM ({payments_sql.GATEWAY_SILVER})"
    assert_matches_sql(table.read().drop("arrival_no"), odd_tables, expected)


def test_daily_volume_counts_batch_once_after_crash_between_table_commits(
    spark, odd_tables, shuffled_stream, table, checkpoint, tmp_path
):
    stream = shuffled_stream("bank_transactions")
    gold = VersionedTable(spark, str(tmp_path / "gold"))
    run_with_crash_and_restart(
        lambda: maintain_daily_volume(stream, table, gold, checkpoint), table
    )
    assert_matches_sql(
        gold.read().drop("payments", "amounts", "exact_usd"),
        odd_tables,
        payments_sql.GOLD_DAILY_VOLUME,
    )


def test_latest_records_upsert_is_idempotent_after_checkpoint_loss(
    odd_tables, shuffled_stream, table, checkpoint
):
    stream = shuffled_stream("record_batches")
    run_with_crash_and_restart(
        lambda: maintain_latest_records(stream, table, checkpoint), table
    )
    maintain_latest_records(stream, table, f"{checkpoint}_new")
    assert_matches_sql(
        table.read().drop("seniority"), odd_tables, upkeep_sql.LATEST_WINS_UPSERT
    )
    assert [row.rows_affected for row in table.history().collect()[3:]] == [0, 0, 0]


def test_active_users_include_batch_that_crashed_after_state_update(
    odd_tables, shuffled_stream, table, checkpoint, tmp_path
):
    stream = shuffled_stream("events")
    run_with_crash_and_restart(
        lambda: maintain_active_users(
            stream, str(tmp_path / "seen"), table, checkpoint
        ),
        table,
    )
    assert_matches_sql(table.read(), odd_tables, dashboards_sql.DAILY_ACTIVE_USERS)


def test_claims_stream_processes_each_file_exactly_once(spark, checkpoint, tmp_path):
    landing, output, quarantine = (
        tmp_path / name for name in ("landing", "processed", "quarantine")
    )

    def run() -> None:
        stream = claims.read_claims_stream(spark, str(landing))
        claims.process_new_claims(
            stream, None, str(output), str(quarantine), checkpoint, datetime(2025, 7, 1)
        )

    write_claims(
        landing / "delivered_on=2025-06-01" / "a.csv", VALID_CLAIM_LINE, "C2,P1,,-1"
    )
    with stopping_at(claims, "rejected_rows"):
        run()
    write_claims(landing / "delivered_on=2025-06-02" / "a.csv", VALID_CLAIM_LINE)
    run()
    output_paths = sorted(output.rglob("*"))
    run()
    assert sorted(output.rglob("*")) == output_paths
    assert_rows(
        spark.read.parquet(str(output)).selectExpr("claim_id", "day(delivered_on)"),
        [("C1", 1), ("C1", 2)],
    )
    assert_rows(
        spark.read.parquet(str(quarantine)).select("claim_id", "quarantine_reason"),
        [("C2", "invalid_amount")],
    )


def test_staged_files_load_exactly_once_despite_file_age_or_missing_commit(
    spark, frame, checkpoint, tmp_path
):
    def load() -> DataFrame:
        return copy_new_files(
            spark,
            str(tmp_path / "stage"),
            "n int",
            str(tmp_path / "loaded"),
            checkpoint,
        )

    df = frame("n int", (1,), (1,)).coalesce(1)
    df.write.parquet(str(tmp_path / "stage" / "first"))
    load()
    # Simulate a crash after the table write but before the checkpoint commit.
    for commit in (tmp_path / "checkpoint" / "commits").iterdir():
        commit.unlink()
    df.write.parquet(str(tmp_path / "stage" / "second"))
    for path in (tmp_path / "stage" / "second").iterdir():
        os.utime(path, (1_000_000, 1_000_000))
    for _ in range(2):
        assert_rows(
            load().groupBy("_source_path").count().select("count"), [(2,), (2,)]
        )


def test_json_bronze_keeps_malformed_lines_with_source_file(
    spark, checkpoint, tmp_path
):
    # The malformed lines are synthetic test data.
    files = {
        "day 1+%41.json": ['{"n": 1, "other": 2}', " \t", '{"n": 2'],
        "source_file=b%3Ac/part-0": ["[]"],
    }
    for name, lines in files.items():
        write_lines(tmp_path / "landing" / name, *lines)
        stream = read_json_lines_stream(spark, str(tmp_path / "landing"))
        bronze = ingest_json(stream, "n double", str(tmp_path / "bronze"), checkpoint)
    assert_rows(
        bronze,
        [
            (1.0, None, "day 1+%41.json"),
            (None, '{"n": 2', "day 1+%41.json"),
            (None, "[]", "b:c"),
        ],
    )


def test_schema_evolution_adds_and_widens_columns_without_data_loss(
    spark, table, checkpoint, tmp_path
):
    def ingest(name: str, *lines: str) -> None:
        write_lines(tmp_path / "landing" / name, *lines)
        ingest_evolving_json(
            read_json_lines_stream(spark, str(tmp_path / "landing")), table, checkpoint
        )

    ingest("1.json", '{"id": "007", "amount": 1, "fee": null}', "not json")
    initial_files = set(table.read().inputFiles())
    with stopping_at(VersionedTable, "append"):
        ingest("2.json", '{"id": "8", "fee": 9007199254740993}')
    ingest("3.json")
    assert initial_files < set(table.read().inputFiles())
    ingest(
        "4.json",
        '{"amount": 0.5, "Fee": true, "source_file": {"a": [1]}}',
        '{"twice": 1, "twice": 1}',
    )

    assert table.read().dtypes == [
        ("source_file", "string"),
        ("amount", "double"),
        ("id", "string"),
        ("fee", "bigint"),
        ("Fee_", "boolean"),
        ("source_file_", "string"),
        ("twice", "bigint"),
    ]
    assert_rows(
        table.read(),
        [
            ("1.json", 1.0, "007", None, None, None, None),
            ("2.json", None, "8", 9007199254740993, None, None, None),
            ("4.json", 0.5, None, None, True, '{"a":[1]}', None),
            ("4.json", None, None, None, None, None, 1),
        ],
    )


def test_large_integers_keep_precision_when_mixed_with_floats(
    spark, table, checkpoint, tmp_path
):
    big_int = 2**53 + 1
    files = [
        [{"early": big_int, "late": 0.5, "both": 0.5}, {"both": big_int}],
        [{"early": 0.5, "late": 1}, {"late": big_int}],
    ]
    for i, records in enumerate(files):
        write_lines(tmp_path / "landing" / f"{i}.json", *map(json.dumps, records))
        ingest_evolving_json(
            read_json_lines_stream(spark, str(tmp_path / "landing")), table, checkpoint
        )
    expected = [
        (str(big_int), "0.5", "0.5"),
        (None, None, str(big_int)),
        ("0.5", "1", None),
        (None, str(big_int), None),
    ]
    assert_rows(table.read().select("early", "late", "both"), expected)


def test_record_with_thousands_of_fields_does_not_block_stream(
    spark, table, checkpoint, tmp_path
):
    wide_record = {f"field{i}": i for i in range(2001)}
    write_lines(tmp_path / "landing" / "wide.json", json.dumps(wide_record))
    ingest_evolving_json(
        read_json_lines_stream(spark, str(tmp_path / "landing")), table, checkpoint
    )
    assert table.read().first().asDict() == {"source_file": "wide.json", **wide_record}
