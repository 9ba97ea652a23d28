"""CLI command handlers. Each handler's docstring is also used as its help text."""

import inspect
import os
from argparse import Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lakeworks.functions.dates import format_run_label
from lakeworks.monitoring.runs import failed_runs, upsert_audit_records
from lakeworks.monitoring.tracker import Findings, read_calls
from lakeworks.plans import warehouse_steps
from lakeworks.plans.api_load import ApiLoad
from lakeworks.plans.claims_etl import ClaimsEtl, run_claims_etl
from lakeworks.plans.gated_load import GatedLoad, run_gated_load
from lakeworks.plans.medallion import BankMedallion, run_gateway_medallion
from lakeworks.plans.quarantine_release import QuarantineReleaseLoad
from lakeworks.plans.sql_etl import run_sql_etl
from lakeworks.plans.staged_load import StagedLoad
from lakeworks.plans.warehouse import (
    Outcome,
    Warehouse,
    read_seeds,
    run_daily_build,
    read_test_results,
)
from lakeworks.queries import (
    checks,
    dashboards,
    feeds,
    insights,
    payments,
    upkeep,
    warehouse,
)
from lakeworks.sources.csv_files import read_csv
from lakeworks.sources.datasets import INSURANCE_SOURCES
from lakeworks.sources.external import ExternalTable
from lakeworks.sources.service import Endpoint, HttpService, RecordedService
from lakeworks.sources.storage import is_local_mode
from lakeworks.streaming.claims import process_new_claims, read_claims_stream
from lakeworks.streaming.json_ingest import ingest_evolving_json, read_json_lines_stream
from lakeworks.tables.catalog import Database
from lakeworks.tables.layout import compact
from lakeworks.tables.versioned import Version, VersionedTable

TOKEN_ENV_VAR = "CLAIMS_SERVICE_TOKEN"


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: query_fn
        for module in (warehouse, feeds, insights, checks, payments, upkeep, dashboards)
        for name, query_fn in inspect.getmembers(module, inspect.isfunction)
        if query_fn.__module__ == module.__name__ and not name.startswith("_")
    }


def claims_etl(spark: SparkSession, args: Namespace) -> Findings:
    """Split claims CSV files into processed and quarantined CSV files, and optionally load a warehouse table."""
    destination = _build_destination(args) if args.destination else None
    paths = (args.input, args.output, args.quarantine, args.policies)
    config = ClaimsEtl(*paths, destination, args.run_time, args.multi_line)
    return Findings(run_claims_etl(spark, config).counts.as_metrics())


def gated_load(spark: SparkSession, args: Namespace) -> Findings:
    """Load each new or corrected delivery of claims that passes the quality gate."""
    options = {
        "run_time": args.run_time,
        "tracking_log": args.track,
        "multi_line": args.multi_line,
    }
    gate_results = run_gated_load(
        spark, GatedLoad(args.landing, args.output, args.policies, **options)
    )
    failed_days = [day.isoformat() for day in gate_results if not gate_results[day]]
    failure = (
        f"These deliveries failed the gate: {', '.join(failed_days)}"
        if failed_days
        else None
    )
    return Findings(
        {
            "loaded_deliveries": sum(gate_results.values()),
            "failed_deliveries": len(failed_days),
        },
        failure=failure,
    )


def api_load(spark: SparkSession, args: Namespace) -> Findings:
    """Load new pages from the claims API into a warehouse table, quarantining invalid claims."""
    if args.service.startswith(("http://", "https://")):
        service = HttpService(spark, Endpoint(args.service, os.environ[TOKEN_ENV_VAR]))
    else:
        service = RecordedService(spark.read.parquet(args.service))
    loader = ApiLoad(spark, _build_destination(args), args.output)
    return Findings(
        loader.run(
            service, args.start, args.end, _read_policies(spark, args), args.run_time
        )._asdict()
    )


def release_load(spark: SparkSession, args: Namespace) -> Findings:
    """Load new claims, and release quarantined claims whose policy has arrived or whose date has passed."""
    claims = spark.read.parquet(args.claims)
    policies = spark.read.parquet(args.extracts)
    return Findings(
        QuarantineReleaseLoad(spark, args.output)
        .run(claims, policies, args.run_time.date())
        ._asdict()
    )


def daily_build(spark: SparkSession, args: Namespace) -> Findings:
    """Load the insurance sources from CSV, then build and test the warehouse."""
    target_warehouse = _open_warehouse(spark, args)
    seeds = read_seeds(spark, _get_seed_paths(args))
    outcome = run_daily_build(
        target_warehouse, seeds, args.run_time, full_refresh=args.full_refresh
    )
    is_built = outcome in (Outcome.PASSED, Outcome.FAILED_TESTS)
    test_results = (
        read_test_results(target_warehouse, format_run_label(args.run_time))
        if is_built
        else []
    )
    failure = (
        None
        if outcome in (Outcome.PASSED, Outcome.SKIPPED)
        else f"The daily build ended as {outcome}"
    )
    row_counts = {
        name: target_warehouse.raw.versions(name).version().row_count for name in seeds
    }
    return Findings(
        {"skipped": int(outcome is Outcome.SKIPPED), **row_counts},
        test_results,
        failure,
    )


def seed(spark: SparkSession, args: Namespace) -> Findings:
    """Overwrite the warehouse's raw tables from CSV seed files."""
    return warehouse_steps.seed(_open_warehouse(spark, args), _get_seed_paths(args))


def snapshot(spark: SparkSession, args: Namespace) -> Findings:
    """Snapshot the seeded policies into their history table."""
    return warehouse_steps.snapshot(_open_warehouse(spark, args), args.run_time)


def build(spark: SparkSession, args: Namespace) -> Findings:
    """Publish the staging views and the marts from the seeded tables."""
    return warehouse_steps.build(_open_warehouse(spark, args), args.full_refresh)


def test(spark: SparkSession, args: Namespace) -> Findings:
    """Run the declared data tests against the warehouse."""
    return warehouse_steps.check(_open_warehouse(spark, args), args.run_time)


def bank_layers(spark: SparkSession, args: Namespace) -> Findings:
    """Rebuild the bronze, silver and gold tables of bank payments, and merge corrections into silver."""
    updates = spark.read.parquet(args.updates) if args.updates else None
    pipeline = BankMedallion(_open_database(spark, args))
    return Findings(
        pipeline.run(spark.read.parquet(args.input), args.run_time, updates)._asdict()
    )


def gateway_layers(spark: SparkSession, args: Namespace) -> Findings:
    """Rebuild the bronze, silver and gold tables of gateway payments."""
    gold = run_gateway_medallion(
        _open_database(spark, args),
        spark.read.parquet(args.input),
        args.run_time.date(),
    )
    return Findings({"customers": gold.count()})


def sql_etl(spark: SparkSession, args: Namespace) -> Findings:
    """Copy a table to the target's staging table, run a SQL statement, and fail if the target is empty."""
    return Findings(
        {"target_rows": run_sql_etl(spark, args.source, args.target, args.sql).count()}
    )


def staged_load(spark: SparkSession, args: Namespace) -> Findings:
    """Merge one day's CSV file into the target table via a staging table."""
    loader = StagedLoad(
        _open_database(spark, args), args.landing, multi_line=args.multi_line
    )
    return Findings({"target_rows": loader.load_day(args.day)})


def stream_claims(spark: SparkSession, args: Namespace) -> Findings:
    """Run the claims job on the CSV files that arrived since its last run."""
    claims = read_claims_stream(
        spark,
        args.landing,
        maxFilesPerTrigger=args.files_per_batch,
        multiLine=args.multi_line,
    )
    paths = (
        f"{args.output}/{name}" for name in ("processed", "quarantine", "checkpoint")
    )
    process_new_claims(claims, _read_policies(spark, args), *paths, args.run_time)
    return Findings({})


def stream_json(spark: SparkSession, args: Namespace) -> Findings:
    """Append newly arrived JSON lines to a versioned table, evolving the schema as new fields appear."""
    table = VersionedTable(spark, args.table)
    lines = read_json_lines_stream(
        spark, args.landing, maxFilesPerTrigger=args.files_per_batch
    )
    ingest_evolving_json(lines, table, f"{args.table}/checkpoint")
    return Findings({"table_rows": (table.latest() or Version()).row_count})


def audit_runs(spark: SparkSession, args: Namespace) -> Findings:
    """Upsert one audit record per run from a tracking log into a versioned table."""
    audit = upsert_audit_records(
        VersionedTable(spark, args.table), read_calls(spark, args.log)
    )
    return Findings({"failed_runs": failed_runs(audit).count()})


def compact_table(spark: SparkSession, args: Namespace) -> Findings:
    """Compact a versioned table's small files into fewer, larger files."""
    return Findings(compact(VersionedTable(spark, args.table))._asdict())


def query(spark: SparkSession, args: Namespace) -> Findings:
    """Run a built-in query on a folder of raw tables, and show the result or write it to Parquet."""
    query_fn = get_builtin_queries()[args.name]
    options = {
        "run_time": args.run_time,
        "load_days": args.load_days,
        "training_cutoff": args.training_cutoff,
    }
    kwargs = {
        name: options[name]
        for name in inspect.signature(query_fn).parameters
        if options.get(name) is not None
    }
    result = query_fn(spark, args.data, **kwargs)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()
    return Findings({})


def _resolve_database_root(spark: SparkSession, args: Namespace) -> str:
    """Return the root path for new databases. Empty means Spark's warehouse directory, which must be shared."""
    if (
        not args.root
        and not is_local_mode(spark)
        and spark.conf.get("spark.sql.warehouse.dir").startswith("file:")
    ):
        raise ValueError("Give --root a folder that every executor can reach")
    return args.root


def _open_database(spark: SparkSession, args: Namespace) -> Database:
    return Database.open(
        spark,
        args.database,
        _resolve_database_root(spark, args) and f"{args.root}/{args.database}",
    )


def _open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse.open(
        spark, *args.schemas, root=_resolve_database_root(spark, args)
    )


def _get_seed_paths(args: Namespace) -> dict[str, str]:
    return {name: f"{args.seeds}/{name}.csv" for name in INSURANCE_SOURCES}


def _read_policies(spark: SparkSession, args: Namespace) -> DataFrame | None:
    return read_csv(spark, args.policies) if args.policies else None


def _build_destination(args: Namespace) -> ExternalTable:
    return ExternalTable(
        args.destination,
        args.format,
        dict(option.split("=", 1) for option in args.option),
    )
