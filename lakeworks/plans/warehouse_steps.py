"""Warehouse steps as standalone jobs. Each depends only on its input files and the tables written by other steps."""

from collections.abc import Mapping
from datetime import datetime

from lakeworks.claims.policy_history import snapshot_policies
from lakeworks.functions.dates import format_run_label, timestamp_literal
from lakeworks.monitoring.tracker import Findings
from lakeworks.plans.warehouse import (
    MARTS,
    Warehouse,
    build_models,
    check_models,
    load_seeds,
)
from lakeworks.tables.catalog import Database


def seed(warehouse: Warehouse, paths: Mapping[str, str]) -> Findings:
    """Overwrite each raw table in ``paths`` with the contents of its CSV files."""
    load_seeds(warehouse.raw, paths)
    return Findings(_get_row_counts(warehouse.raw, *paths))


def snapshot(warehouse: Warehouse, run_time: datetime) -> Findings:
    """Snapshot the seeded policies into the policy history table."""
    version = snapshot_policies(
        warehouse.policy_history,
        warehouse.read("raw_policies"),
        timestamp_literal(run_time),
    )
    return Findings(
        {"snap_policies": version.row_count, "changed_versions": version.rows_affected}
    )


def build(warehouse: Warehouse, full_refresh: bool = False) -> Findings:
    """Publish all models. ``full_refresh`` rebuilds the incremental fact table without affecting policy history."""
    build_models(warehouse, full_refresh=full_refresh)
    return Findings(_get_row_counts(warehouse.marts, *MARTS))


def check(warehouse: Warehouse, run_time: datetime) -> Findings:
    """Run the model tests on the stored relations and write the full report."""
    results = check_models(warehouse, format_run_label(run_time))
    failed_tests = [result.check_name for result in results if not result.passed]
    error_message = (
        f"These tests failed: {', '.join(failed_tests)}" if failed_tests else None
    )
    return Findings(
        {"tests_run": len(results), "tests_failed": len(failed_tests)},
        results,
        error_message,
    )


def _get_row_counts(database: Database, *tables: str) -> dict[str, int]:
    return {table: database.versions(table).version().row_count for table in tables}
