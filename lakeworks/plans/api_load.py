"""Scheduled load from the claims API into a warehouse. Each page is ingested once, and invalid claims are quarantined.

A run persists the fetched pages before processing them and writes its report last. The next call therefore resumes
an interrupted run from the same pages and writes only what is still missing.
"""

import logging
from dataclasses import dataclass
from datetime import date, datetime
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lakeworks.claims import api
from lakeworks.claims.feed import (
    FeedCounts,
    build_processed_claims,
    with_quarantine_reason,
)
from lakeworks.operators.quarantine import rejected_rows
from lakeworks.operators.schemas import create_literal_df
from lakeworks.sources.external import ExternalTable
from lakeworks.sources.service import Service
from lakeworks.sources.storage import materialize, temporary_folder
from lakeworks.tables.versioned import Version, VersionedTable

log = logging.getLogger(__name__)

_CLAIM_KEY = ["page_token", "item_no"]
# Columns that exist in claims files but not in API responses.
_NON_API_COLUMNS = ("created_at", "loaded_at")


class ApiRunResult(NamedTuple):
    """Metrics for one run. Failed pages are retried by the next run."""

    run_no: int
    extracted_rows: int
    loaded_rows: int
    quarantined_rows: int
    failed_pages: int


@dataclass(frozen=True)
class ApiLoad:
    """Loads valid claims into ``destination`` and stores pages, quarantined rows and reports under ``state_path``."""

    spark: SparkSession
    destination: ExternalTable
    state_path: str

    def table(self, name: Literal["pages", "quarantine", "runs"]) -> VersionedTable:
        """Return one of the job's state tables."""
        return VersionedTable(self.spark, f"{self.state_path}/{name}")

    def failed_pages(self, run_no: int) -> DataFrame:
        """Return the pages for which the given run received no valid response."""
        return api.failed_pages(self._pages_of(run_no))

    def run(
        self,
        service: Service,
        start: date,
        end: date,
        policies: DataFrame | None,
        run_time: datetime,
    ) -> ApiRunResult:
        """Ingest the pages in a date range, skipping those that an earlier run fetched successfully."""
        if not self.destination.options:
            raise ValueError(f"No connection is configured for {self.destination.name}")
        pages = self.table("pages")
        run_no = (self.table("runs").latest() or Version()).row_count + 1
        is_resumed = pages.has_taken(str(run_no))
        if not is_resumed:
            fetched = api.resolve_pages(service.fetch(start, end)).withColumn(
                "run_no", lit(run_no)
            )
            already_ingested = pages.read_or_empty(fetched).filter("items IS NOT NULL")
            pages.append(
                fetched.join(already_ingested, "page_token", "anti"), str(run_no)
            )

        with temporary_folder(self.spark, "api_load") as temp_dir:
            claims = api.flatten_claim_pages(self._pages_of(run_no), "run_no")
            validated = materialize(
                with_quarantine_reason(claims, policies, run_time.date()),
                f"{temp_dir}/claims",
            )
            self.table("quarantine").append(
                rejected_rows(validated, run_time), str(run_no)
            )
            conformed = validated.withColumns(
                dict.fromkeys(_NON_API_COLUMNS, lit(None))
            )
            processed = build_processed_claims(
                conformed, run_time, *_CLAIM_KEY, "run_no"
            ).drop(*_NON_API_COLUMNS)
            self.destination.append(
                self._not_yet_loaded(processed, run_no) if is_resumed else processed
            )
            counts = FeedCounts.of(validated)

        failed_page_count = self.failed_pages(run_no).count()
        report = ApiRunResult(
            run_no,
            counts.input_rows,
            counts.output_rows,
            counts.quarantined_rows,
            failed_page_count,
        )
        self.table("runs").append(
            create_literal_df(
                self.spark,
                [report],
                ", ".join(f"{n} long" for n in ApiRunResult._fields),
            )
        )
        log.log(
            logging.WARNING if failed_page_count else logging.INFO,
            "Claims from the service: %s",
            report,
        )
        return report

    def _pages_of(self, run_no: int) -> DataFrame:
        return self.table("pages").read().filter(col("run_no") == run_no)

    def _not_yet_loaded(self, processed: DataFrame, run_no: int) -> DataFrame:
        # An empty append creates the destination table, in case the interrupted run never wrote to it.
        self.destination.append(processed.limit(0))
        loaded = self.destination.read(self.spark).filter(col("run_no") == run_no)
        return processed.join(loaded, _CLAIM_KEY, "anti").select(*processed.columns)
