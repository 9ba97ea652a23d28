"""Claims load that revalidates quarantined rows on every run, as policies may arrive late and future dates become valid.

A run persists its validation results before routing rows to the target or quarantine. An interrupted run's writes are
completed before any new validation, so no row is lost or left in both tables, even if new data has arrived since.

New arrivals and unknown policies are detected from their key columns alone, so most claims are never shuffled.
"""

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, struct, when

from lakeworks.claims.quarantine import build_quarantine_rules
from lakeworks.operators.joins import (
    get_distinct_keys,
    flag_orphans,
    split_by_bloom_filter,
)
from lakeworks.operators.quarantine import REASON, tag_first_violation
from lakeworks.sources.storage import materialize, temporary_folder
from lakeworks.tables.versioned import VersionedTable

log = logging.getLogger(__name__)

_ARRIVAL_COLUMNS = ("arrival_no", "arrived_on")


class ReleaseCounts(NamedTuple):
    """Row counts for one run: new rows, rows released from quarantine, and rows in quarantine afterwards."""

    new_rows: int
    released_rows: int
    quarantined_rows: int


class QuarantineReleaseLoad:
    """Manages the ``target`` and ``quarantine`` tables under ``path``.

    Both contain all claim columns plus ``quarantined_on``, ``loaded_on`` and ``quarantine_reason``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.target = VersionedTable(spark, f"{path}/target")
        self.quarantine = VersionedTable(spark, f"{path}/quarantine")
        self._verdicts = VersionedTable(spark, f"{path}/verdicts")

    def run(
        self, raw_claims: DataFrame, policies: DataFrame, run_date: date
    ) -> ReleaseCounts:
        """Validate each new or quarantined row independently and route it to the target or quarantine table."""
        self._move_rows()
        incoming = raw_claims.withColumn("quarantined_on", lit(None).cast("date"))
        quarantined = self.quarantine.read_or_empty(incoming).select(*incoming.columns)
        processed_keys = (
            self.target.read_or_empty(incoming)
            .select(*_ARRIVAL_COLUMNS)
            .union(quarantined.select(*_ARRIVAL_COLUMNS))
        )

        is_valid = col(REASON).isNull()
        audit_columns = {
            "quarantined_on": coalesce("quarantined_on", when(~is_valid, run_date)),
            "loaded_on": when(is_valid, run_date),
        }
        previous_quarantine_count = (
            self.quarantine.version().row_count if self.quarantine.latest() else 0
        )
        with temporary_folder(self.target.spark, "release") as temp_dir:
            pending = _get_unprocessed_claims(incoming, processed_keys, temp_dir).union(
                quarantined
            )
            validated = tag_first_violation(
                _flag_unknown_policies(pending, policies, temp_dir),
                build_quarantine_rules(run_date),
            )
            validated_count = self._verdicts.overwrite(
                validated.withColumns(audit_columns).drop("is_orphan")
            ).row_count
        self._move_rows()

        released_count = (
            self._verdicts.read().dropna(subset=["quarantined_on", "loaded_on"]).count()
        )
        counts = ReleaseCounts(
            validated_count - previous_quarantine_count,
            released_count,
            self.quarantine.version().row_count,
        )
        log.info("Claims judged on %s: %s", run_date, counts)
        return counts

    def _move_rows(self) -> None:
        """Apply the latest validation results to the target and quarantine tables, unless already applied."""
        latest_version = self._verdicts.latest()
        if latest_version and not self.quarantine.has_taken(
            batch_id := str(latest_version.table_version)
        ):
            validated = self._verdicts.read()
            self.target.append(validated.filter(col(REASON).isNull()), batch_id)
            self.quarantine.overwrite(
                validated.filter(col(REASON).isNotNull()), batch_id=batch_id
            )


def _get_unprocessed_claims(
    claims: DataFrame, processed_keys: DataFrame, temp_dir: str
) -> DataFrame:
    """Return claims not in ``processed_keys``: all past its ``arrived_on`` watermark, plus any missed earlier ones."""
    watermark = processed_keys.agg(F.max("arrived_on").cast("string")).first()[0]
    is_after_watermark = (
        col("arrived_on")
        > lit(watermark).cast(processed_keys.schema["arrived_on"].dataType)
    ).eqNullSafe(True)
    if watermark is None:
        is_after_watermark = col("arrived_on").isNotNull()
    earlier_claims = claims.filter(~is_after_watermark).withColumn(
        "_arrival", struct(*_ARRIVAL_COLUMNS)
    )
    flagged_keys = earlier_claims.select(
        *_ARRIVAL_COLUMNS, lit(False).alias("is_seen")
    ).union(processed_keys.select(*_ARRIVAL_COLUMNS, lit(True)))
    unprocessed_keys = (
        flagged_keys.groupBy(*_ARRIVAL_COLUMNS)
        .agg(bool_or("is_seen").alias("is_seen"))
        .filter("NOT is_seen")
    )
    missed_keys = materialize(
        unprocessed_keys.select(struct(*_ARRIVAL_COLUMNS).alias("_arrival")),
        f"{temp_dir}/missed",
    )
    candidates, _ = split_by_bloom_filter(earlier_claims, missed_keys, ["_arrival"])
    return claims.filter(is_after_watermark).union(
        candidates.join(missed_keys, "_arrival", "semi").drop("_arrival")
    )


def _flag_unknown_policies(
    claims: DataFrame, policies: DataFrame, temp_dir: str
) -> DataFrame:
    """Apply ``flag_orphans`` on ``policy_id``, skipping the join for claims that a Bloom filter rules out as orphans."""
    unknown_policy_ids = get_distinct_keys(claims, "policy_id").join(
        get_distinct_keys(policies, "policy_id"), "policy_id", "anti"
    )
    possible_orphans, non_orphans = split_by_bloom_filter(
        claims, materialize(unknown_policy_ids, f"{temp_dir}/unknown"), ["policy_id"]
    )
    return flag_orphans(possible_orphans, policies, "policy_id").unionByName(
        non_orphans.withColumn("is_orphan", lit(False))
    )
