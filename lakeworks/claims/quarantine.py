"""Warehouse quarantine table for typed claims, with one row per rule violation."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from lakeworks.claims.feed import FEED_COLUMNS
from lakeworks.functions.dates import format_run_label
from lakeworks.operators.joins import flag_orphans
from lakeworks.operators.quarantine import Rules, get_all_violations
from lakeworks.tables.catalog import Database

QUARANTINE_TABLE = "quarantine_claims"


def build_quarantine_rules(run_date: date) -> Rules:
    """Return quarantine rules, which require ``is_orphan``. Null amounts and dates pass; a null policy id fails."""
    return {
        "negative_amount": col("claim_amount") < 0,
        "future_date": col("claim_date") > lit(run_date),
        "orphan_policy": col("is_orphan"),
    }


def find_invalid_claims(
    raw_claims: DataFrame, raw_policies: DataFrame, run_time: datetime
) -> DataFrame:
    """Return one row per claim record and violated rule."""
    flagged = flag_orphans(raw_claims.select(*FEED_COLUMNS), raw_policies, "policy_id")
    return get_all_violations(
        flagged, build_quarantine_rules(run_time.date()), run_time
    ).drop("is_orphan")


def quarantine_claims(
    database: Database,
    raw_claims: DataFrame,
    raw_policies: DataFrame,
    run_time: datetime,
) -> DataFrame:
    """Append this run's invalid claims to the quarantine table, creating it if needed, and return the full table."""
    invalid_claims = find_invalid_claims(raw_claims, raw_policies, run_time)
    return database.append_run(
        QUARANTINE_TABLE, invalid_claims, format_run_label(run_time)
    ).drop("run_id")
