"""Run a job or a built-in query. Exits with status 1 if a data quality check fails, so a scheduler can alert."""

import logging
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import SparkSession

from lakeworks import commands
from lakeworks.functions.dates import as_utc, format_run_label, utc_now
from lakeworks.monitoring.tracker import Findings, RunTracker
from lakeworks.quality.reports import QualityError

log = logging.getLogger(__name__)

_DATE_ARG_SPEC = {"type": date.fromisoformat, "help": "yyyy-MM-dd"}
_POLICY_ARGS = {
    "--policies": "CSV files of policies; without them, unknown policies are not rejected"
}
_CSV_ARGS = {
    "--single-line": {
        "dest": "multi_line",
        "action": "store_false",
        "help": "no cell holds a line break, so a large file can be read by many tasks",
    }
}
_OUTPUT_ARGS = {"output": "folder for the job's tables"}
_DELIVERY_ARGS = {
    "landing": "folder of delivered_on=<day> folders",
    **_OUTPUT_ARGS,
    **_POLICY_ARGS,
    **_CSV_ARGS,
}
_TABLE_ARGS = {"table": "folder of the versioned table"}
_DATABASE_ARGS = {"database": "catalog database for the tables, created if absent"}
_CONNECTION_ARGS = {
    "--format": {
        "default": "jdbc",
        "help": "Spark data source that reaches the destination",
    },
    "--option": {
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
        "help": "an option of that data source",
    },
}
_SCHEMA_ARGS = {
    "--schemas": {
        "nargs": 3,
        "default": ["raw", "staging", "marts"],
        "help": "names of the three layers",
    }
}
_SEED_ARGS = {
    "seeds": "folder with raw_customers.csv, raw_policies.csv and raw_claims.csv"
}
_FULL_REFRESH_ARGS = {
    "--full-refresh": {
        "action": "store_true",
        "help": "rebuild the incremental fact table",
    }
}
_BATCH_ARGS = {
    "--files-per-batch": {
        "type": int,
        "default": 1000,
        "help": "a backlog is taken in batches of this size",
    }
}
# Maps each command to its argument specs. A spec is either a help string or a dict of add_argument kwargs.
_COMMANDS = {
    commands.claims_etl: {
        "input": "CSV files",
        "output": "folder to replace",
        "quarantine": "folder to replace",
        "--destination": "warehouse table to append the clean claims to",
        **_CONNECTION_ARGS,
        **_POLICY_ARGS,
        **_CSV_ARGS,
    },
    commands.gated_load: _DELIVERY_ARGS,
    commands.api_load: {
        "service": f"URL, with the bearer token in ${commands.TOKEN_ENV_VAR}, or Parquet files of recorded responses",
        "start": _DATE_ARG_SPEC,
        "end": _DATE_ARG_SPEC,
        **_OUTPUT_ARGS,
        "destination": "warehouse table to append the clean claims to",
        **_CONNECTION_ARGS,
        **_POLICY_ARGS,
    },
    commands.release_load: {
        "claims": "Parquet claims",
        "extracts": "Parquet policies seen so far",
        **_OUTPUT_ARGS,
    },
    commands.daily_build: {**_SEED_ARGS, **_FULL_REFRESH_ARGS, **_SCHEMA_ARGS},
    commands.seed: {**_SEED_ARGS, **_SCHEMA_ARGS},
    commands.snapshot: _SCHEMA_ARGS,
    commands.build: {**_FULL_REFRESH_ARGS, **_SCHEMA_ARGS},
    commands.test: _SCHEMA_ARGS,
    commands.bank_layers: {
        "input": "Parquet payments",
        **_DATABASE_ARGS,
        "--updates": "Parquet corrections",
    },
    commands.gateway_layers: {"input": "Parquet payments", **_DATABASE_ARGS},
    commands.sql_etl: {
        "source": "catalog table",
        "target": "catalog table",
        "sql": "reads <target>_staging",
    },
    commands.staged_load: {
        "landing": "folder of <day>.csv files",
        **_DATABASE_ARGS,
        "day": _DATE_ARG_SPEC,
        **_CSV_ARGS,
    },
    commands.stream_claims: {**_DELIVERY_ARGS, **_BATCH_ARGS},
    commands.stream_json: {
        "landing": "folder of JSON files",
        **_TABLE_ARGS,
        **_BATCH_ARGS,
    },
    commands.audit_runs: {"log": "the folder given to --track", **_TABLE_ARGS},
    commands.compact_table: _TABLE_ARGS,
    commands.query: {
        "data": "folder of <table>.parquet",
        "--output": "new Parquet folder for the whole result",
        "--load-days": {
            **_DATE_ARG_SPEC,
            "nargs": "*",
            "help": "for queries that replay several loads: the earlier ones' days",
        },
        "--training-cutoff": {
            **_DATE_ARG_SPEC,
            "help": "for the claim models: they learn from the claims before this day",
        },
    },
}


def build_parser() -> ArgumentParser:
    """Build the CLI parser. Arguments can be read from an ``@file`` to keep passwords off the command line."""
    parser = ArgumentParser(
        prog="lakeworks", description=__doc__, fromfile_prefix_chars="@"
    )
    parser.add_argument(
        "--run-time",
        type=_parse_time,
        default=utc_now(),
        help="ISO time, UTC unless it has a zone",
    )
    parser.add_argument(
        "--track",
        metavar="FOLDER",
        help="record the run, its metrics and its checks in this log",
    )
    parser.add_argument(
        "--root",
        metavar="FOLDER",
        default="",
        help="shared folder in which databases are created",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arg_specs in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        if handler is commands.query:
            _add_query_names(subparser)
        for name, spec in arg_specs.items():
            subparser.add_argument(
                name, **({"help": spec} if isinstance(spec, str) else spec)
            )
    return parser


def _add_query_names(subparser: ArgumentParser) -> None:
    queries = commands.get_builtin_queries()
    subparser.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    subparser.formatter_class = RawDescriptionHelpFormatter
    subparser.epilog = "\n".join(
        f"{name}\n    {query_fn.__doc__.splitlines()[0]}"
        for name, query_fn in queries.items()
    )


def _parse_time(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command using the Spark session configured by ``spark-submit`` or the environment."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lakeworks").setLevel(logging.INFO)
    job_name = args.run.__name__
    spark = SparkSession.builder.appName(f"lakeworks {job_name}").getOrCreate()
    job = partial(args.run, spark, args)
    try:
        report = (
            RunTracker(
                spark, args.track, job_name, format_run_label(args.run_time)
            ).track(job)
            if args.track
            else job()
        )
    except QualityError as error:
        report = Findings({}, failure=str(error))
    if report.failure:
        log.error("%s failed: %s", job_name, report.failure)
        return 1
    log.info("%s finished: %s", job_name, report.metrics)
    return 0
