"""Medallion (bronze, silver, gold) pipelines for payments. Each layer is built from the persisted previous layer."""

import logging
from collections.abc import Mapping
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from lakeworks.functions.money import USD_RATES, ExchangeRate
from lakeworks.operators.batches import run_concurrently
from lakeworks.operators.joins import skew_safe_join
from lakeworks.payments import bank, gateway
from lakeworks.payments.risk import score_risk
from lakeworks.sources.storage import materialize, temporary_folder
from lakeworks.tables.catalog import Database
from lakeworks.tables.changes import merge_into
from lakeworks.tables.layout import compact
from lakeworks.tables.versioned import Version

log = logging.getLogger(__name__)


def run_gateway_medallion(
    database: Database,
    raw: DataFrame,
    run_date: date,
    rates: Mapping[str, ExchangeRate] = USD_RATES,
) -> DataFrame:
    """Overwrite the gateway's bronze, silver and gold tables, and return gold."""
    bronze = database.replace("gateway_bronze", gateway.to_bronze(raw, run_date))
    silver = database.replace(
        "gateway_silver", gateway.to_silver(bronze, rates).drop("arrival_no")
    )
    return database.replace(
        "gateway_customer_summary", gateway.customer_summary(silver)
    )


class LayerCounts(NamedTuple):
    """Bronze and silver row counts, and the number of rows filtered out between them."""

    bronze_count: int
    silver_count: int
    records_filtered: int


class BankMedallion:
    """Manages the medallion tables for bank payments in one database.

    Silver and the daily-volume table support incremental updates; the other tables are fully overwritten.
    """

    def __init__(
        self, database: Database, rates: Mapping[str, ExchangeRate] = USD_RATES
    ):
        self.database = database
        self.rates = rates
        self.silver = database.versions("bank_silver")
        self.daily_volume = database.versions("gold_daily_volume")

    def run(
        self, raw: DataFrame, run_time: datetime, updates: DataFrame | None = None
    ) -> LayerCounts:
        """Rebuild every layer, then compact silver, add its ``risk_score`` column and merge ``updates`` into it.

        Gold reflects silver before the merge; use ``merge_and_refresh`` to keep daily volume in sync.
        """
        bronze = self.database.replace("bank_bronze", bank.to_bronze(raw, run_time))
        silver = self.rebuild_silver(bronze, run_time)
        counts, _, _ = run_concurrently(
            self.database.spark,
            lambda: LayerCounts(*bank.reconcile_layers(bronze, silver).first()),
            lambda: self.database.replace(
                "gold_customer_transactions", bank.build_customer_summary(silver)
            ),
            self.rebuild_daily_volume,
        )
        log.info("Bank payments: %s; silver files: %s", counts, compact(self.silver))
        self.silver.add_columns("risk_score double")
        if updates is not None:
            self.merge_updates(updates, run_time)
        return counts

    def rebuild_silver(self, bronze: DataFrame, run_time: datetime) -> DataFrame:
        """Overwrite silver with the cleaned bronze rows, and return it."""
        self.silver.overwrite(bank.to_silver(bronze, run_time, self.rates))
        return self.silver.read()

    def rebuild_daily_volume(self) -> DataFrame:
        """Fully recompute the daily-volume table from silver, and return it."""
        silver_version = self.silver.version()
        return self._publish_daily_volume(
            bank.daily_volume(self.silver.read(silver_version.table_version)),
            silver_version,
        )

    def merge_updates(self, updates: DataFrame, run_time: datetime) -> Version:
        """Atomically upsert corrections and new payments into silver."""
        return merge_into(
            self.silver,
            bank.prepare_silver_updates(updates, run_time, self.rates),
            ["transaction_id"],
        )

    def merge_and_refresh(self, updates: DataFrame, run_time: datetime) -> DataFrame:
        """Merge ``updates`` into silver and recompute only the old and new daily groups of the updated rows.

        Falls back to a full rebuild if gold was already stale, e.g. after an interruption between the two steps.
        """
        previous_version = self.silver.version().table_version
        is_in_sync = self.daily_volume.has_taken(str(previous_version))
        merged_version = self.merge_updates(updates, run_time)
        if not is_in_sync:
            return self.rebuild_daily_volume()
        # Wrap the keys in a struct to make the joins null-safe on date and method.
        group_key = struct(*bank.DAILY_KEYS).alias("_group")
        previous_rows = self.silver.read(previous_version).join(
            updates.select("transaction_id").distinct(), "transaction_id", "left_semi"
        )
        groups = (
            previous_rows.select(group_key)
            .union(bank.standardize(updates).select(group_key))
            .distinct()
        )
        with temporary_folder(self.database.spark, "gold_refresh") as temp_dir:
            affected_groups = materialize(groups, f"{temp_dir}/groups")
            unchanged_gold = (
                self.daily_volume.read()
                .select("*", group_key)
                .join(affected_groups, "_group", "left_anti")
                .drop("_group")
            )
            affected_silver = skew_safe_join(
                self.silver.read().select("*", group_key),
                affected_groups,
                ["_group"],
                "left_semi",
            )
            return self._publish_daily_volume(
                unchanged_gold.unionByName(bank.daily_volume(affected_silver)),
                merged_version,
            )

    def fill_risk_scores(self) -> DataFrame:
        """Compute and store a ``risk_score`` for every silver payment, and return silver."""
        with temporary_folder(self.database.spark, "risk") as temp_dir:
            self.silver.overwrite(score_risk(self.silver.read(), temp_dir), "UPDATE")
        return self.silver.read()

    def _publish_daily_volume(
        self, df: DataFrame, silver_version: Version
    ) -> DataFrame:
        """Overwrite daily volume, using the source silver version as the batch ID, and publish it to the catalog."""
        version = self.daily_volume.overwrite(
            df, batch_id=str(silver_version.table_version)
        )
        return self.database.publish("gold_daily_volume", version)
