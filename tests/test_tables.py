"""Tests for versioned and catalog tables: writes are atomic, and maintenance preserves the data."""

import random
from datetime import datetime
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, raise_error

from lakeworks.functions.dates import timestamp_literal
from lakeworks.operators.changes import source_is_newer
from lakeworks.tables import versioned
from lakeworks.tables.changes import (
    apply_snapshot,
    delete_from,
    delete_by_keys,
    load_increment,
    merge_into,
    update_table,
)
from lakeworks.tables.layout import cluster, compact
from lakeworks.tables.versioned import VersionNotFoundError
from tests.support import assert_rows, get_physical_plan, stopping_at


def test_every_operation_creates_version_even_if_no_rows_change(frame, table):
    table.overwrite(frame("n int", (1,), (2,)))
    update_table(table, col("n") == 2, {"n": lit(3)})
    update_table(table, col("n") == 2, {"n": lit(3)})
    delete_from(table, col("n") > 0)
    history = table.history().collect()
    expected = [
        (0, "WRITE", 2, 2),
        (1, "UPDATE", 2, 1),
        (2, "UPDATE", 2, 0),
        (3, "DELETE", 0, 2),
    ]
    assert [row[:4] for row in history] == expected
    assert all(
        earlier.written_at <= later.written_at for earlier, later in pairwise(history)
    )
    assert_rows(table.read(0), [(1,), (2,)])
    assert_rows(table.read(1), [(1,), (3,)])
    assert_rows(table.read(), [])


def test_reading_missing_version_raises(frame, table):
    with pytest.raises(VersionNotFoundError):
        table.read()
    table.overwrite(frame("n int"))
    for version_number in (-1, 1):
        with pytest.raises(VersionNotFoundError):
            table.read(version_number)


def test_failed_or_interrupted_write_commits_no_version(frame, table):
    table.overwrite(frame("n int", (1,), (0,)))
    with pytest.raises(PySparkException):
        update_table(table, lit(True), {"n": raise_error("a task failed")})
    with stopping_at(versioned, "publish_file"):
        delete_from(table, lit(True))
    assert table.history().count() == 1
    assert_rows(table.read(), [(1,), (0,)])
    assert len(table.expired_folders()) == 2


def test_delete_by_keys_deletes_matches_and_ignores_null_keys(frame, table):
    table.overwrite(
        frame("k string, n int", ("a", 1), ("a", 2), ("", 3), (None, 4), ("b", 5))
    )
    keys_df = frame("k string", ("a",), ("a",), ("",), (None,))
    assert [delete_by_keys(table, keys_df, "k").rows_affected for _ in range(2)] == [
        3,
        0,
    ]
    assert_rows(table.read(), [(None, 4), ("b", 5)])


def test_updates_and_deletes_rewrite_only_affected_folders(frame, table):
    for start in (0, 10, 20, 30):
        original_folders = list(
            table.append(frame("n int", (start,), (start + 1,))).folders
        )
    versions = [
        update_table(table, col("n") == 30, {"n": lit(99)}),
        delete_from(table, col("n") == 20),
        delete_by_keys(table, frame("n int", (10,), (77,)), "n"),
    ]
    reused_folders = [
        [folder for folder in version.folders if folder in original_folders]
        for version in versions
    ]
    assert reused_folders == [
        original_folders[:3],
        original_folders[:2],
        original_folders[:1],
    ]
    assert [(version.row_count, version.rows_affected) for version in versions] == [
        (8, 1),
        (7, 1),
        (6, 1),
    ]
    assert_rows(table.read(), [(0,), (1,), (11,), (21,), (31,), (99,)])


def test_add_columns_and_append_do_not_rewrite_files(frame, table):
    table.overwrite(frame("a int", (1,)))
    original_files = set(table.read().inputFiles())
    with pytest.raises(ValueError, match="add them first"):
        table.append(frame("b string"))
    table.add_columns("b string")
    assert table.append(frame("b string", ("x",))).row_count == 2
    assert_rows(table.read(), [(1, None), (None, "x")])
    assert original_files < set(table.read().inputFiles())
    assert table.read(0).columns == ["a"] and table.expired_folders() == []
    with pytest.raises(ValueError, match="already has"):
        table.add_columns("B int")


def test_merge_matches_in_memory_reference(frame, table, as_if_large):
    rng = random.Random(5)
    latest = {}
    null_key_rows = []
    for batch_number in range(5):
        batch = [
            (rng.randrange(4), key, batch_number)
            for key in [None, *rng.sample(range(12), 7)]
        ]
        upserts = {
            row[1]: row
            for row in batch[1:]
            if row[1] not in latest or row[0] > latest[row[1]][0]
        }
        latest.update(upserts)
        null_key_rows.append(batch[0])
        version = merge_into(
            table,
            frame("at int, k int, batch int", *batch),
            ["k"],
            update_when=source_is_newer("at"),
        )
        assert_rows(table.read(), [*latest.values(), *null_key_rows])
        assert (version.row_count, version.rows_affected) == (
            len(latest) + len(null_key_rows),
            len(upserts) + 1,
        )


def test_merge_rewrites_only_matched_folders_and_compaction_covers_all_folders(
    spark, table
):
    def merge_range(start: int, end: int, **options):
        return merge_into(
            table,
            spark.range(start, end).withColumn("v", lit(start)),
            ["id"],
            **options,
        )

    [original_folder] = merge_range(0, 1000).folders
    [_, inserted_folder] = merge_range(1000, 1010).folders
    updated_version = merge_range(1005, 1015)
    assert (
        inserted_folder not in updated_version.folders
        and updated_version.folders[original_folder] == 1000
    )
    assert (updated_version.row_count, updated_version.rows_affected) == (1015, 10)
    noop_version = merge_range(0, 0, batch_id="nothing new")
    assert (
        noop_version.operation,
        noop_version.rows_affected,
        noop_version.batch_id,
    ) == ("MERGE", 0, "nothing new")
    assert updated_version.folders.items() <= noop_version.folders.items()
    file_count = len(table.read().inputFiles())
    assert compact(table) == (file_count, 1)
    assert_rows(table.read().groupBy("v").count(), [(0, 1000), (1000, 5), (1005, 10)])


def test_merge_updates_all_target_rows_for_skewed_key(spark, frame, table):
    table.overwrite(
        spark.range(90_000).selectExpr("if(id % 3 = 0, 0, id) AS k", "0 AS v")
    )
    version = merge_into(table, frame("k long, v int", (0, 1)), ["k"])
    assert (version.row_count, version.rows_affected) == (90_000, 30_000)
    assert_rows(table.read().groupBy("v").count(), [(0, 60_000), (1, 30_000)])


def test_merge_rejects_duplicate_source_keys_on_initial_load(frame, table):
    with pytest.raises(Exception, match="more than once"):
        merge_into(table, frame("k int", (1,), (1,)), ["k"])


def test_replayed_batch_is_skipped_after_schema_change(frame, table):
    batch_df = frame("k int", (None,))
    merge_into(table, batch_df, ["k"], batch_id="monday")
    table.add_columns("v int")
    merge_into(table, batch_df, ["k"], batch_id="monday")
    assert table.read().count() == 1


def test_high_water_mark_filter_is_exclusive_and_pushed_down(
    spark, frame, table, tmp_path
):
    watermark = datetime(2025, 1, 1, 0, 0, 0, 1)
    frame(
        "at timestamp_ntz", (None,), (watermark,), (datetime(2025, 1, 2),)
    ).write.parquet(str(tmp_path / "source"))
    source_df = spark.read.parquet(str(tmp_path / "source"))
    table.overwrite(frame("at timestamp_ntz", (watermark,)))

    def check_increment(increment_df):
        assert_rows(increment_df, [(datetime(2025, 1, 2),)])
        assert "GreaterThan(at," in get_physical_plan(increment_df)
        return increment_df

    assert (
        load_increment(table, source_df, "at", check_increment, ["at"]).row_count == 2
    )


def test_missing_high_water_mark_triggers_full_refresh_without_duplicates(frame, table):
    df = frame("k int, at timestamp_ntz", (1, None), (None, None))
    for source_df in (df.limit(0), df, df):
        load_increment(table, source_df, "at", lambda increment_df: increment_df, ["k"])
    assert_rows(table.read(), df)


def test_scd2_snapshot_tracks_changes_with_null_values_and_missing_keys(frame, table):
    def load_snapshot(day: int, *rows: tuple):
        taken_at = timestamp_literal(datetime(2025, 1, day))
        return apply_snapshot(
            table,
            frame("k string, status string, note string", *rows),
            "k",
            ["status"],
            taken_at,
        )

    load_snapshot(1, ("a", "on", "first"), ("b", "on", "first"))
    [closed_folder, open_folder] = load_snapshot(2, ("a", None, "second")).folders
    load_snapshot(3, ("a", "ON", "third"), ("b", "on", "untracked"))
    assert load_snapshot(3, ("a", "ON", "third")).rows_affected == 0
    assert load_snapshot(2, ("a", "late", "older snapshot")).rows_affected == 0
    history_df = table.read().select(
        "k", "status", "note", F.day("valid_from"), F.day("valid_to")
    )
    changed_rows = [
        ("a", "on", "first", 1, 2),
        ("a", None, "second", 2, 3),
        ("a", "ON", "third", 3, None),
    ]
    assert_rows(history_df, [*changed_rows, ("b", "on", "first", 1, None)])
    assert table.read().select("scd_id").distinct().count() == 4

    assert closed_folder in table.version().folders
    assert [
        path in table.expired_folders()
        for path in table.paths([closed_folder, open_folder])
    ] == [False, True]
    compact(table)
    assert (
        load_snapshot(4, ("b", "off", "fourth")).row_count == table.read().count() == 5
    )


def test_compaction_uses_target_file_size_and_never_increases_file_count(spark, table):
    table.overwrite(spark.range(0, 1200, 1, 12))
    total_bytes = sum(
        path.stat().st_size for path in Path(table.path).rglob("*.parquet")
    )
    assert compact(table, target_file_bytes=1) == (12, 12)
    assert compact(table, target_file_bytes=total_bytes // 3 + 1) == (12, 3)
    assert_rows(table.read(), table.read(0))


def test_compaction_skips_large_files_unless_needed_to_reduce_file_count(spark, table):
    [large_file_folder] = table.overwrite(spark.range(0, 20_000, 1, 1)).folders
    large_file_bytes = sum(
        path.stat().st_size for path in Path(table.path).rglob("*.parquet")
    )
    for _ in range(2):
        table.append(spark.range(0, 4, 1, 2))
    assert compact(table, target_file_bytes=large_file_bytes) == (5, 2)
    assert large_file_folder in table.version().folders
    assert compact(table, target_file_bytes=2 * large_file_bytes) == (2, 1)
    assert table.read().count() == table.version().row_count == 20_008


def test_clustering_range_partitions_files_and_splits_skewed_key(spark, table):
    table.overwrite(
        spark.range(0, 8000, 1, 8).selectExpr(
            "if(id % 2 = 0, 50, nullif(id % 101, 0)) AS k"
        )
    )
    cluster(table, ["k"])
    key = coalesce("k", lit(-1))
    file_stats_df = (
        table.read()
        .groupBy("_metadata.file_name")
        .agg(F.min(key), F.max(key), count("*"))
    )
    ranges = sorted(row[1:] for row in file_stats_df.collect())
    assert all(earlier[1] <= later[0] for earlier, later in pairwise(ranges))
    assert max(row_count for _, _, row_count in ranges) < 4000
    assert_rows(table.read(), table.read(0))


def test_append_run_replaces_only_its_own_rows_after_catalog_entry_is_dropped(
    spark, frame, database
):
    database.append_run("log", frame("n int", (1,)), "monday")
    database.append_run("log", frame("n int", (2,)), "it's tuesday")
    spark.sql(f"DROP TABLE {database.qualified('log')}")
    assert_rows(
        database.append_run("log", frame("n int", (3,)), "it's tuesday"),
        [(1, "monday"), (3, "it's tuesday")],
    )
    assert_rows(
        database.append_run("log", frame("n int"), "it's tuesday"), [(1, "monday")]
    )


def test_catalog_table_adds_columns_in_place_and_truncate_preserves_schema(
    frame, database
):
    original_files = set(database.replace("t", frame("a int", (1,))).inputFiles())
    database.add_columns("t", "b string")
    assert_rows(
        database.append("t", frame("b string", ("x",))), [(1, None), (None, "x")]
    )
    assert original_files < set(database.read("t").inputFiles())
    database.truncate("t")
    assert database.read("t").isEmpty() and database.read("t").columns == ["a", "b"]


def test_register_updates_table_location_without_modifying_data(frame, database, table):
    for ddl, row in (("n int", (1,)), ("n int", (2,)), ("text string", ("x",))):
        version = table.overwrite(frame(ddl, row))
        assert_rows(database.register("t", *table.paths(version.folders)), [row])
    database.replace_view("v", f"SELECT * FROM {database.qualified('t')}")
    assert_rows(database.contents(), [("t", "table", 1), ("v", "view", 1)])
    assert_rows(table.read(0), [(1,)])


def test_register_discovers_partitions(frame, database, tmp_path):
    for name, partition_columns in {
        "flat": [],
        "by_day": ["day"],
        "flat_again": [],
    }.items():
        df = frame("folder string, day int", (name, 1), (name, 2))
        df.write.partitionBy(*partition_columns).parquet(str(tmp_path / name))
        assert_rows(database.register("t", str(tmp_path / name)), df)


def test_tables_are_stored_under_database_location(frame, database, tmp_path):
    database.replace("t", frame("n int", (1,)))
    assert list((tmp_path / "data base" / "t").rglob("*.parquet"))


def test_failed_replace_preserves_rows_even_after_catalog_entry_is_dropped(
    spark, frame, database
):
    database.replace("t", frame("n int", (1,)))
    with pytest.raises(PySparkException):
        database.replace(
            "t",
            frame("n int", (2,)).select(
                raise_error("a task failed").cast("int").alias("n")
            ),
        )
    assert_rows(spark.table(database.qualified("t")), [(1,)])
    spark.sql(f"DROP TABLE {database.qualified('t')}")
    assert_rows(
        database.replace("t", database.read("t").selectExpr("n + 2 AS n")), [(3,)]
    )
    with pytest.raises(LookupError, match="no table"):
        database.read("never_stored")
