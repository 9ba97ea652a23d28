"""Upsert daily CSV files through a staging table, so that a failure leaves no partial write."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from lakeworks.operators.dedup import keep_last
from lakeworks.operators.schemas import create_empty_df
from lakeworks.quality.reports import QualityError
from lakeworks.sources.csv_files import read_csv
from lakeworks.sources.daily_files import (
    MIN_FILE_BYTES,
    get_daily_file_path,
    build_file_manifest,
)
from lakeworks.tables.catalog import Database
from lakeworks.tables.changes import merge_into
from lakeworks.tables.versioned import VersionedTable

log = logging.getLogger(__name__)

FILE_SCHEMA = "id long, value long, updated_at string"
TARGET_SCHEMA = "id long, value long"


@dataclass(frozen=True)
class StagedLoad:
    """Loads daily files from ``landing_path`` into the versioned table ``table`` in ``database``.

    ``multi_line`` is passed to ``read_csv``. Disable it to split a daily file across multiple tasks.
    """

    database: Database
    landing_path: str
    table: str = "records"
    min_file_bytes: int = MIN_FILE_BYTES
    multi_line: bool = True

    @property
    def target(self) -> VersionedTable:
        """The table that the files are merged into."""
        return self.database.versions(self.table)

    def read(self) -> DataFrame:
        """Read the target table, or return an empty DataFrame before the first load."""
        return self.target.read_or_empty(
            create_empty_df(self.database.spark, TARGET_SCHEMA)
        )

    def load_day(self, day: date) -> int:
        """Load one day and return the target row count. Raise on a missing or undersized file, or an empty target."""
        status = self.load_days(day, day)[day]
        if status != "ok":
            raise QualityError(f"The load of {day} failed: {status}")
        return self.target.version().row_count

    def load_days(self, start_date: date, end_date: date) -> dict[date, str]:
        """Load a date range in order and return the status of each day.

        The status is ok, missing, too_small or empty_target. None of these stops the remaining days from loading.
        """
        manifest_df = build_file_manifest(
            self.database.spark,
            self.landing_path,
            start_date,
            end_date,
            self.min_file_bytes,
        )
        statuses = dict(manifest_df.select("batch_date", "status").collect())
        for day, status in statuses.items():
            if status == "ok" and self._merge_file(day) == 0:
                statuses[day] = "empty_target"
            log.log(
                logging.INFO if statuses[day] == "ok" else logging.WARNING,
                "Load of %s: %s",
                day,
                statuses[day],
            )
        return statuses

    def _merge_file(self, day: date) -> int:
        """Deduplicate by id, keeping the last row, then stage and merge. Only the merge modifies the target."""
        spark = self.database.spark
        staging_table = f"{self.table}_staging"
        file_path = get_daily_file_path(self.landing_path, day)
        valid_df = read_csv(
            spark, file_path, FILE_SCHEMA, "position", self.multi_line, mode="FAILFAST"
        ).filter("id IS NOT NULL")
        transformed_path = f"{self.database.path(f'{self.table}_transformed')}/{day}"
        keep_last(valid_df, ["id"], ["position"], ["id", "value"]).write.parquet(
            transformed_path, mode="overwrite"
        )
        # Overwrite rather than append to discard any staging rows left by an interrupted run.
        staged_df = self.database.replace(
            staging_table, spark.read.schema(TARGET_SCHEMA).parquet(transformed_path)
        )
        version = merge_into(
            self.target,
            staged_df,
            ["id"],
            update_columns=["value"],
            insert_columns=["id", "value"],
        )
        self.database.truncate(staging_table)
        return version.row_count
