"""Insurance warehouse pipeline: raw table loads, model builds and daily orchestration."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from enum import StrEnum
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from lakeworks.claims.checks import FACT_THRESHOLDS, MODEL_TESTS, SOURCE_BOUNDS
from lakeworks.claims.incremental import (
    TRACE_COLUMNS,
    merge_new_claims,
    build_traced_facts,
)
from lakeworks.claims.marts import build_customer_dimension, build_policy_dimension
from lakeworks.claims.policy_history import snapshot_policies
from lakeworks.claims.quarantine import quarantine_claims
from lakeworks.claims.staging import (
    StagingModel,
    stage_claims,
    stage_customers,
    stage_policies,
)
from lakeworks.functions.dates import format_run_label, timestamp_literal
from lakeworks.operators.batches import run_concurrently
from lakeworks.operators.joins import find_orphans
from lakeworks.quality.declared import run_tests
from lakeworks.quality.freshness import RowCountBounds, run_prechecks
from lakeworks.quality.thresholds import build_threshold_report
from lakeworks.sources.csv_files import read_typed_csv
from lakeworks.sources.storage import (
    materialize,
    get_compression_codec,
    temporary_folder,
)
from lakeworks.tables.catalog import Database
from lakeworks.tables.versioned import VersionedTable

log = logging.getLogger(__name__)

MARTS = ("fct_claims", "fct_claims_incremental", "dim_customers", "dim_policies")
# Type overrides for seed columns that schema inference would get wrong: money and numeric-looking ids or codes.
SEED_TYPES = {
    "raw_customers": {
        "customer_id": "bigint",
        "state_code": "string",
        "loaded_at": "timestamp_ntz",
    },
    "raw_policies": {
        "policy_id": "string",
        "premium_amount": "decimal(12,2)",
        "coverage_amount": "decimal(12,2)",
        "loaded_at": "timestamp_ntz",
    },
    # Claims are by far the largest seed, so declare the full schema to skip the inference pass.
    "raw_claims": {
        "claim_id": "string",
        "policy_id": "string",
        "claim_date": "date",
        "claim_amount": "decimal(12,2)",
        "claim_type": "string",
        "claim_status": "string",
        "description": "string",
        "filed_by": "bigint",
        "created_at": "date",
        "loaded_at": "timestamp_ntz",
    },
}


class Outcome(StrEnum):
    """Outcome of a daily run. The marts are rebuilt only for ``PASSED`` and ``FAILED_TESTS``."""

    PASSED = "passed"
    FAILED_TESTS = "failed_tests"
    FAILED_PRECHECKS = "failed_prechecks"
    SKIPPED = "skipped"


@dataclass(frozen=True)
class Warehouse:
    """The raw, staging and marts databases. Quarantine, policy history and run reports are stored in ``raw``."""

    raw: Database
    staging: Database
    marts: Database

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        raw: str = "raw",
        staging: str = "staging",
        marts: str = "marts",
        root: str = "",
    ) -> Self:
        """Open a warehouse with the given schema names. Missing schemas are created, under ``root`` if provided."""
        return cls(
            *(
                Database.open(spark, name, root and f"{root}/{name}")
                for name in (raw, staging, marts)
            )
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in the cluster's shared scratch space."""
        return cls(
            *(Database.scratch(spark, layer) for layer in ("raw", "staging", "marts"))
        )

    @property
    def policy_history(self) -> VersionedTable:
        """The SCD Type 2 policy history table."""
        return self.raw.versions("snap_policies")

    def layer(self, relation: str) -> Database:
        """Return the database for a source or model, based on its name prefix."""
        return {"raw": self.raw, "stg": self.staging}.get(
            relation.partition("_")[0], self.marts
        )

    def read(self, relation: str) -> DataFrame:
        """Read a source or model by its unqualified name."""
        return self.layer(relation).read(relation)


def read_seeds(
    spark: SparkSession,
    paths: Mapping[str, str],
    column_types: Mapping[str, Mapping[str, str]] = SEED_TYPES,
) -> dict[str, DataFrame]:
    """Read each CSV seed into a typed DataFrame, keyed by table name."""
    return {
        name: read_typed_csv(spark, path, column_types.get(name))
        for name, path in paths.items()
    }


def replace_tables(database: Database, tables: Mapping[str, DataFrame]) -> None:
    """Create or replace independent tables concurrently."""
    run_concurrently(
        database.spark,
        *(partial(database.replace, name, df) for name, df in tables.items()),
    )


def load_seeds(
    raw_db: Database,
    paths: Mapping[str, str],
    column_types: Mapping[str, Mapping[str, str]] = SEED_TYPES,
) -> None:
    """Create or replace one raw table for each CSV seed."""
    replace_tables(raw_db, read_seeds(raw_db.spark, paths, column_types))


def _publish_views(
    warehouse: Warehouse, claims_table: str
) -> dict[StagingModel, DataFrame]:
    """Create or replace the staging views, and return the raw source DataFrame for each model."""
    source_tables = {
        stage_claims: claims_table,
        stage_policies: "raw_policies",
        stage_customers: "raw_customers",
    }
    source_dfs = {
        model: warehouse.raw.read(table) for model, table in source_tables.items()
    }
    for model, table in source_tables.items():
        warehouse.staging.replace_view(
            model.name, model.sql(warehouse.raw.qualified(table))
        )
    return source_dfs


def build_models(
    warehouse: Warehouse, claims_table: str = "raw_claims", full_refresh: bool = False
) -> None:
    """Publish the staging views, overwrite the three non-incremental marts, and merge or rebuild the incremental one.

    Claims are joined to their policies and filing customers once, and both fact tables reuse the result.
    """
    marts_db = warehouse.marts
    sources = _publish_views(warehouse, claims_table)
    claims_df, policies_df, customers_df = (
        warehouse.read(model.name) for model in sources
    )

    def merge_incremental(traced_df: DataFrame) -> None:
        target = marts_db.versions("fct_claims_incremental")
        version = merge_new_claims(
            target,
            *sources.values(),
            full_refresh=full_refresh,
            in_one_folder=True,
            traced=traced_df,
        )
        marts_db.publish("fct_claims_incremental", version)

    def build_facts() -> None:
        with temporary_folder(marts_db.spark, "facts") as temp_dir:
            traced_df = materialize(
                build_traced_facts(*sources.values()),
                f"{temp_dir}/traced",
                get_compression_codec(marts_db.spark),
            )
            overwrite_facts = partial(
                marts_db.replace, "fct_claims", traced_df.drop(*TRACE_COLUMNS)
            )
            run_concurrently(
                marts_db.spark, partial(merge_incremental, traced_df), overwrite_facts
            )

    run_concurrently(
        marts_db.spark,
        build_facts,
        lambda: marts_db.replace(
            "dim_customers",
            build_customer_dimension(customers_df, policies_df, claims_df),
        ),
        lambda: marts_db.replace(
            "dim_policies", build_policy_dimension(policies_df, claims_df)
        ),
    )


def list_published_relations(warehouse: Warehouse) -> DataFrame:
    """Return the name, layer, kind and row count of each staging and marts relation in the catalog."""
    staging_df = warehouse.staging.contents()
    marts_df = warehouse.marts.contents()
    relations_df = staging_df.withColumn("layer", lit("staging")).unionByName(
        marts_df.withColumn("layer", lit("marts"))
    )
    return relations_df.select("relation_name", "layer", "kind", "row_count")


def run_daily_build(
    warehouse: Warehouse,
    sources: Mapping[str, DataFrame],
    run_time: datetime,
    bounds: Mapping[str, RowCountBounds] = SOURCE_BOUNDS,
    full_refresh: bool = False,
) -> Outcome:
    """Load and validate the three sources, quarantine invalid claims, snapshot policies, and build and test the marts.

    Every step either overwrites its output or is keyed by ``run_time``, so an interrupted run is safe to
    retry. The outcome is also recorded in the raw schema's ``daily_runs`` table.
    """
    raw_db = warehouse.raw
    run_id = format_run_label(run_time)
    replace_tables(raw_db, sources)
    precheck_results = run_prechecks(
        {name: raw_db.read(name) for name in sources}, bounds, run_time
    ).collect()
    if precheck_results[0].decision == "run":
        run_concurrently(
            raw_db.spark,
            lambda: snapshot_policies(
                warehouse.policy_history,
                raw_db.read("raw_policies"),
                timestamp_literal(run_time),
            ),
            lambda: _build_from_accepted_claims(warehouse, run_time, full_refresh),
        )
        outcome = (
            Outcome.PASSED if _test_models(warehouse, run_id) else Outcome.FAILED_TESTS
        )
    else:
        log.warning("The warehouse was not built: %s", precheck_results)
        outcome = (
            Outcome.SKIPPED
            if precheck_results[0].decision == "skip"
            else Outcome.FAILED_PRECHECKS
        )
    raw_db.append_run(
        "daily_runs",
        raw_db.spark.sql("SELECT :outcome AS outcome", {"outcome": outcome.value}),
        run_id,
    )
    return outcome


def _build_from_accepted_claims(
    warehouse: Warehouse, run_time: datetime, full_refresh: bool
) -> None:
    """Build the models from claims whose id has never been quarantined. ``raw_claims`` is left unchanged."""
    raw_db = warehouse.raw
    quarantined_df = quarantine_claims(
        raw_db, raw_db.read("raw_claims"), raw_db.read("raw_policies"), run_time
    )
    raw_db.replace(
        "accepted_claims",
        find_orphans(raw_db.read("raw_claims"), quarantined_df, "claim_id"),
    )
    build_models(warehouse, "accepted_claims", full_refresh)


def check_models(warehouse: Warehouse, run_id: str) -> list[Row]:
    """Run the model tests on the stored relations, append the report to ``test_results``, and return the results."""
    if not warehouse.staging.has(stage_claims.name):
        # Without a persistent metastore, views are lost when the session ends.
        _publish_views(warehouse, "raw_claims")
    relations = {
        name: warehouse.read(name) for name in {test.relation for test in MODEL_TESTS}
    }
    warehouse.raw.append_run(
        "test_results", run_tests(MODEL_TESTS, relations).repartition(1), run_id
    )
    return read_test_results(warehouse, run_id)


def read_test_results(warehouse: Warehouse, run_id: str) -> list[Row]:
    """Return the model test results for a run, in the format that ``RunTracker`` records."""
    report_df = warehouse.raw.read("test_results").filter(col("run_id") == run_id)
    check_name = concat_ws("_", "test_name", "relation_name", "column_name").alias(
        "check_name"
    )
    return sorted(
        report_df.select(
            check_name, "passed", "rows_checked", col("failures").alias("rows_failed")
        ).collect()
    )


def _test_models(warehouse: Warehouse, run_id: str) -> bool:
    """Run the model tests and fact threshold checks, write their reports, and return whether all passed."""
    raw_db = warehouse.raw

    def check_thresholds() -> bool:
        reports_df = raw_db.append_run(
            "fact_checks",
            build_threshold_report(warehouse.read("fct_claims"), FACT_THRESHOLDS),
            run_id,
        )
        return reports_df.filter(
            (col("run_id") == run_id) & (col("status") == "FAIL")
        ).isEmpty()

    results, is_within_thresholds = run_concurrently(
        raw_db.spark, lambda: check_models(warehouse, run_id), check_thresholds
    )
    return is_within_thresholds and all(result.passed for result in results)
