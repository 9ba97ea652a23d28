"""Tests for generic operators: parity with standard joins and brute-force results, and handling of data skew."""

import random
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import asc, col, desc, lit, when

from lakeworks.operators.batches import run_concurrently, split_batches
from lakeworks.operators.changes import (
    delete_where,
    merge,
    upsert_rows,
    assert_unique_keys,
    source_is_newer,
    update_where,
)
from lakeworks.operators.components import connected_components
from lakeworks.operators.dedup import deduplicate, keep_first, keep_last
from lakeworks.operators.joins import (
    as_of_join,
    flag_orphans,
    skew_safe_join,
    skew_safe_join_with_duplicates,
)
from lakeworks.operators.quarantine import get_all_violations, tag_first_violation
from lakeworks.operators.ranking import add_row_number
from lakeworks.operators.schemas import conform_to_schema
from tests.support import assert_rows, largest_partition_fraction, get_physical_plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_safe_join_matches_standard_join(frame, as_if_large, how):
    keys = [*[1] * 60, *[None] * 30, *[9] * 30, 2, 3, 4]
    df = frame(
        "key long, n int", *((key, n) for n, key in enumerate(keys))
    ).repartition(5)
    dimension = frame(
        "key int, label string", (1, "a"), (1, "b"), (2, "c"), (None, "d"), (5, "e")
    )
    assert_rows(
        skew_safe_join(df, dimension, ["key"], how), df.join(dimension, "key", how)
    )


@pytest.mark.parametrize("hot_key", [7, None])
def test_skew_safe_join_distributes_duplicate_hot_key_rows(spark, as_if_large, hot_key):
    key = when(col("id") % 2 == 0, hot_key).otherwise(col("id"))
    df = spark.range(0, 48_000, 1, 16).select(key.alias("id"))
    dimension = spark.range(48_000).withColumn("label", col("id") + 1)
    assert largest_partition_fraction(df.join(dimension, "id", "left")) > 0.5
    assert largest_partition_fraction(skew_safe_join(df, dimension, ["id"])) < 0.3


def test_skew_safe_join_with_duplicates_distributes_hot_dimension_key(
    spark, frame, as_if_large
):
    dimension = spark.range(0, 32_000, 1, 32).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "id AS label"
    )
    df = frame("key long, n int", (0, 1), (0, 2), (1, 3), (2, 4), (None, 5))
    joined = skew_safe_join_with_duplicates(df, dimension, "key")
    assert_rows(joined, df.join(dimension, "key", "left"))
    assert largest_partition_fraction(joined) < 0.4


def test_skew_safe_join_broadcasts_small_dimension(spark):
    plan = get_physical_plan(
        skew_safe_join(spark.range(10**9), spark.range(10), ["id"])
    )
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_skew_safe_join_rejects_join_types_incompatible_with_salting(spark):
    with pytest.raises(ValueError, match="full"):
        skew_safe_join(spark.range(1), spark.range(1), ["id"], "full")


def test_null_keys_are_orphans_and_duplicate_parents_do_not_fan_out(frame):
    df = frame("k string", ("a",), ("A",), (None,))
    parents = frame("id string", ("a",), ("a",), (None,))
    assert_rows(
        flag_orphans(df, parents, "k", "id"), [("a", False), ("A", True), (None, True)]
    )


def test_as_of_join_respects_validity_boundaries_and_gaps(frame):
    versions = frame(
        "k string, v string, valid_from timestamp_ntz, valid_to timestamp_ntz",
        ("a", "first", datetime(2025, 1, 2), datetime(2025, 1, 3)),
        ("a", "second", datetime(2025, 1, 3), datetime(2025, 1, 4)),
        ("a", "third", datetime(2025, 1, 5, 0, 0, 1), None),
    )
    expected = [
        ("a", date(2025, 1, n), v)
        for n, v in enumerate([None, "first", "second", None, None, "third"], 1)
    ]
    expected += [
        expected[1],
        ("a", None, None),
        ("b", date(2025, 1, 9), None),
        (None, date(2025, 1, 9), None),
    ]
    df = frame("k string, day date", *(row[:2] for row in expected))
    assert_rows(as_of_join(df, versions, "k", "day").select("k", "day", "v"), expected)


def test_dedup_keeps_complete_rows_and_sorts_nulls_first(frame):
    rows = [
        (None, 1, "x"),
        (None, 2, None),
        ("a", None, "y"),
        ("a", 0, None),
        ("b", None, None),
    ]
    df = frame("k string, n int, v string", *rows)
    assert_rows(keep_first(df, ["k"], ["n"]), [rows[0], rows[2], rows[4]])
    assert_rows(keep_last(df, ["k"], ["n"]), [rows[1], rows[3], rows[4]])
    deduplicated = [tuple(row) for row in deduplicate(df, ["k"]).collect()]
    assert len(deduplicated) == 3 and set(deduplicated) <= set(rows)


def test_dedup_uses_partial_aggregation_before_single_shuffle(frame):
    post_shuffle, pre_shuffle = get_physical_plan(
        keep_last(frame("k int, n int", (1, 1)), ["k"], ["n"])
    ).split("Exchange")
    assert "max_by" in post_shuffle and "partial_max_by" in pre_shuffle


def test_update_reads_original_values_and_treats_null_condition_as_false(frame):
    df = frame("a int, b int", (1, 2), (None, 3), (5, 4))
    swapped = update_where(df, col("a") < col("b"), {"a": col("b"), "b": col("a")})
    assert_rows(swapped, [(2, 1, True), (None, 3, False), (5, 4, False)])
    assert_rows(delete_where(df, col("a") < col("b")), [(None, 3), (5, 4)])
    with pytest.raises(ValueError, match="unknown"):
        update_where(df, lit(True), {"c": lit(1)})


def test_merge_overwrites_with_null_keeps_extra_columns_and_never_matches_null_keys(
    frame,
):
    target = frame(
        "k long, v string, note string",
        (1, "old", "n1"),
        (2, "old", "n2"),
        (None, "old", "n0"),
    )
    source = frame(
        "k int, v string", (1, None), (3, "new"), (None, "new"), (None, "new")
    )
    unchanged = [(2, "old", "n2", False), (None, "old", "n0", False)]
    inserted = [
        (3, "new", None, True),
        (None, "new", None, True),
        (None, "new", None, True),
    ]
    assert_rows(
        merge(target, source.coalesce(1), ["k"]),
        [(1, None, "n1", True), *unchanged, *inserted],
    )


def test_merge_updates_and_inserts_only_specified_columns(frame):
    target = frame("k int, a int, b int", (1, 0, 0))
    source = frame("k int, a int, b int", (1, 5, 5), (2, 6, 6))
    merged = merge(
        target, source, ["k"], update_columns=["a"], insert_columns=["k", "b"]
    )
    assert_rows(merged, [(1, 5, 0, True), (2, None, 6, True)])


def test_conditional_merge_updates_only_when_source_is_strictly_newer(frame):
    ddl = "k int, at int, side string"
    target = frame(ddl, (1, 5, "t"), (2, 5, "t"), (3, None, "t"), (4, 5, "t"))
    source = frame(ddl, (1, 6, "s"), (2, 5, "s"), (3, 0, "s"), (4, None, "s"))
    merged = merge(target, source, ["k"], update_when=source_is_newer("at"))
    assert_rows(merged.select("k", "side"), [(1, "s"), (2, "t"), (3, "s"), (4, "t")])


def test_merge_rejects_duplicate_source_keys_and_unknown_columns(frame):
    with pytest.raises(PySparkException, match="more than once"):
        merge(
            frame("k int, v int", (1, 0)), frame("k int, v int", (2, 1), (2, 2)), ["k"]
        ).collect()
    with pytest.raises(ValueError, match="lacks"):
        merge(frame("k int"), frame("k int, v int"), ["k"])


def test_upsert_with_small_source_does_not_shuffle_target(spark):
    target, source = (
        spark.range(size).selectExpr("id AS k", "id AS v") for size in (10**9, 10)
    )
    plan = get_physical_plan(upsert_rows(target, source, ["k"]).filter("NOT _changed"))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_unique_key_check_after_dedup_adds_no_shuffle(frame):
    source = keep_last(frame("k int, v int", (1, 1), (2, 2)), ["k"], ["v"])
    assert get_physical_plan(assert_unique_keys(source, ["k"])).count("Exchange") == 1


def test_merge_distributes_null_keys_across_partitions(spark, as_if_large):
    df = spark.range(0, 32_000, 1, 32).selectExpr("if(id % 2 = 0, id, NULL) AS k")
    assert largest_partition_fraction(merge(df, df, ["k"])) < 0.3


def test_quarantine_rules_report_first_or_all_violations(frame):
    df = frame("n int", (-2,), (-1,), (1,), (None,))
    rules = {"negative": col("n") < 0, "even": col("n") % 2 == 0}
    assert_rows(
        tag_first_violation(df, rules),
        [(-2, "negative"), (-1, "negative"), (1, None), (None, None)],
    )
    violations = get_all_violations(df, rules, datetime(2025, 1, 1)).drop(
        "quarantined_at"
    )
    assert_rows(violations, [(-2, "negative"), (-2, "even"), (-1, "negative")])
    assert get_all_violations(df, {}, datetime(2025, 1, 1)).isEmpty()


def test_row_numbers_are_contiguous_across_range_partitions(frame, as_if_large):
    rows = [(n % 3, n) for n in range(500)]
    numbered = add_row_number(
        frame("score int, n int", *rows), [desc("score"), asc("n")], "place"
    )
    sorted_rows = sorted(rows, key=lambda row: (-row[0], row[1]))
    assert_rows(
        numbered,
        [(row_number, *row) for row_number, row in enumerate(sorted_rows, start=1)],
    )


def test_connected_components_match_brute_force_on_chain_star_and_random_graphs(frame):
    rng = random.Random(3)
    edges = [(n, n + 1) for n in range(300)] + [(1500, n) for n in range(1000, 1200)]
    edges += [tuple(rng.sample(range(2000, 2300), 2)) for _ in range(150)]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    actual = connected_components(
        frame("a long, b long", *edges, *edges[:9], (5000, 5000), (None, 1))
    )
    assert_rows(
        actual,
        [
            (node, min(component), len(component))
            for node, component in components.items()
        ],
    )


def test_conform_to_schema_rejects_null_in_non_nullable_column(frame):
    df = frame("b string, extra int, a int", (None, 0, 1))
    assert_rows(conform_to_schema(df, "a double NOT NULL, b string"), [(1.0, None)])
    with pytest.raises(PySparkException, match="b must not be null"):
        conform_to_schema(df, "b string NOT NULL").collect()


def test_split_batches_orders_by_batch_key(frame):
    batches = split_batches(frame("n int", (10,), (9,), (10,)), "n")
    assert [[row.n for row in batch.collect()] for _, batch in batches] == [
        [9],
        [10, 10],
    ]


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
