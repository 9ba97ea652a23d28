"""Tests that warehouse optimizations limit shuffle and storage volume without changing results."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import count

from lakeworks.claims.incremental import build_current_facts
from lakeworks.claims.marts import build_claim_facts
from lakeworks.operators import joins
from lakeworks.plans.warehouse import (
    Warehouse,
    build_models,
    load_seeds,
    replace_tables,
)
from lakeworks.sources.datasets import read_insurance_sources
from lakeworks.tables.changes import merge_into
from tests.sample_files import write_seeds
from tests.support import (
    assert_rows,
    largest_partition_fraction,
    measure_shuffle_bytes,
    written_plans,
)


def test_build_joins_claims_to_customers_once(spark, tmp_path):
    warehouse = Warehouse.scratch(spark)
    load_seeds(warehouse.raw, write_seeds(tmp_path, datetime(2025, 7, 1)))
    with written_plans() as plans:
        build_models(warehouse)
    assert sum("claim_status" in plan and "first_name" in plan for plan in plans) == 1


@pytest.mark.parametrize("missing", [(), ("arrival_no",)])
def test_combined_fact_build_matches_standalone_builds(spark, odd_tables, missing):
    warehouse = Warehouse.scratch(spark)
    sources = read_insurance_sources(spark, odd_tables)
    replace_tables(
        warehouse.raw, {name: df.drop(*missing) for name, df in sources.items()}
    )
    build_models(warehouse)
    names = ("claims", "policies", "customers")
    raw, staged = (
        [warehouse.read(f"{layer}_{name}") for name in names]
        for layer in ("raw", "stg")
    )
    for name, expected in (
        ("fct_claims", build_claim_facts(*staged)),
        ("fct_claims_incremental", build_current_facts(*raw)),
    ):
        actual = warehouse.read(name).drop("merged_at")
        assert actual.dtypes == expected.dtypes
        assert_rows(actual, expected)


def test_single_folder_merge_does_not_shuffle_unchanged_rows(
    spark, frame, table, as_if_large
):
    target = spark.range(20_000).selectExpr(
        "nullif(id, 0) AS k", "sha2(string(id), 512) AS v"
    )
    table.overwrite(target)
    batch = frame("k long, v string", (1, "changed"), (-1, "new"), (None, "new"))
    assert (
        measure_shuffle_bytes(
            lambda: merge_into(table, batch, ["k"], in_one_folder=True)
        )
        < 100_000
    )
    assert_rows(table.read(), target.filter("NOT k <=> 1").union(batch))
    assert table.version().rows_affected == 3 and len(table.version().folders) == 1


@pytest.mark.parametrize("words", [1, 2**19])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "_FILTER_WORDS", words)
    df = spark.range(2000).selectExpr("nullif(id % 1000, 0) AS k")
    lookup_keys = spark.range(50).selectExpr("int(nullif(id, 0)) AS k")
    candidates, unmatched = joins.split_by_bloom_filter(df, lookup_keys, ["k"])
    assert_rows(candidates.union(unmatched), df)
    assert unmatched.filter("k IS NULL OR k < 50").isEmpty()
    assert (candidates.count() == 100) == (words > 1)


def test_flag_last_per_key_flags_one_row_without_partition_skew(spark, as_if_large):
    df = spark.range(0, 16_000, 1, 8).selectExpr(
        "if(id < 3, nullif(id, 0), 9) AS k", "nullif(id, 1) AS n"
    )
    flagged = joins.flag_last_per_key(df.union(df), "k", ["n"], "is_last")
    assert_rows(
        flagged.filter("is_last").drop("is_last"), [(1, None), (2, 2), (9, 15_999)]
    )
    assert flagged.count() == 31_998 and largest_partition_fraction(flagged) < 0.3


def test_compression_defaults_to_zstd_unless_set_in_session(spark, table):
    def write_and_get_codec() -> str:
        [folder] = table.paths(
            table.overwrite(spark.range(1).agg(count("*").alias("n"))).folders
        )
        return (
            pq.read_metadata(next(Path(folder).glob("*.parquet")))
            .row_group(0)
            .column(0)
            .compression
        )

    assert write_and_get_codec() == "ZSTD"
    spark.conf.set("spark.sql.parquet.compression.codec", "snappy")
    try:
        assert write_and_get_codec() == "SNAPPY"
    finally:
        spark.conf.unset("spark.sql.parquet.compression.codec")
