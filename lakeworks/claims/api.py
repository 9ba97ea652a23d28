"""Extract claims from a paginated JSON API. Valid responses look like ``{"count": 2, "claims": [{...}, {...}]}``."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    max_by,
    posexplode_outer,
    size,
    when,
)

from lakeworks.functions.dates import strict_date
from lakeworks.functions.json_text import array_items, object_fields, explode_non_null
from lakeworks.functions.text import empty_as_null
from lakeworks.quality.reports import QualityError
from lakeworks.sources.service import Service
from lakeworks.tables.catalog import Database


class ExtractResult(NamedTuple):
    """The persisted claims of an extract and the pages that never returned a valid response."""

    claims: DataFrame
    failed_pages: DataFrame

    def require_complete(self) -> DataFrame:
        """Return the claims, or raise ``QualityError`` if any page failed."""
        if failed_count := self.failed_pages.count():
            raise QualityError(f"{failed_count} pages never gave a usable response")
        return self.claims


def parse_responses(responses: DataFrame) -> DataFrame:
    """Replace ``body`` with the parsed ``declared_count`` and ``items``. ``items`` is null for invalid responses.

    A valid response has HTTP status 200 and a body that is a single well-formed JSON object with a claims array.
    """
    body = col("body")
    return (
        responses.withColumn(
            "body", when(col("http_status") == 200, object_fields(body))
        )
        .withColumns(
            {
                "declared_count": body["count"].try_cast("long"),
                "items": array_items(body["claims"]),
            }
        )
        .drop("body")
    )


def resolve_pages(responses: DataFrame) -> DataFrame:
    """Return each page's request count, last status and ``items`` from its latest valid response (null if none)."""
    valid_request_id = when(col("items").isNotNull(), col("request_id"))
    return (
        parse_responses(responses)
        .groupBy("page_token")
        .agg(
            count("*").alias("requests"),
            max_by("http_status", "request_id").alias("last_status"),
            max_by("items", valid_request_id).alias("items"),
        )
    )


def failed_pages(pages: DataFrame) -> DataFrame:
    """Return the resolved pages with no valid response. An empty claims array is not a failure."""
    return pages.filter(col("items").isNull()).drop("items")


def _explode_claims(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Explode ``items`` into one row per JSON object, with ``columns``, a 1-based ``item_no`` and a ``claim`` map."""
    # A non-outer explode would make the optimizer infer a filter that parses every body again.
    items = df.select(*columns, posexplode_outer("items").alias("item_no", "item"))
    claims = items.select(
        "*", explode_non_null(object_fields(col("item"))).alias("claim")
    )
    return claims.withColumn("item_no", col("item_no") + 1).drop("item")


def flatten_claim_pages(pages: DataFrame, *columns: str) -> DataFrame:
    """Flatten resolved pages to one row per claim, with page ``columns`` and both raw and parsed date and amount."""
    claim = col("claim")
    return _explode_claims(pages, "page_token", *columns).select(
        "page_token",
        "item_no",
        *columns,
        claim["claim_id"].alias("claim_id"),
        claim["policy_id"].alias("policy_id"),
        empty_as_null(claim["claim_date"]).alias("claim_date"),
        claim["claim_amount"].alias("claim_amount"),
        claim["claim_type"].alias("claim_type"),
        claim["claim_status"].alias("claim_status"),
        claim["description"].alias("description"),
        claim["filed_by"].try_cast("long").alias("filed_by"),
        strict_date(claim["claim_date"]).alias("claim_date_parsed"),
        claim["claim_amount"].try_cast("decimal(12,2)").alias("claim_amount_num"),
    )


def select_parsed_values(claims: DataFrame) -> DataFrame:
    """Replace the raw date and amount from ``flatten_claim_pages`` with their parsed values."""
    parsed_columns = {
        "claim_date": col("claim_date_parsed"),
        "claim_amount": col("claim_amount_num"),
    }
    return claims.withColumns(parsed_columns).drop(
        "claim_date_parsed", "claim_amount_num"
    )


def extract_claims(
    service: Service,
    start: date,
    end: date,
    database: Database,
    table: str = "api_claims",
) -> ExtractResult:
    """Overwrite ``table`` with the claims for a date range, typed but neither validated nor deduplicated.

    The resolved pages are persisted first as ``<table>_pages`` to avoid repeating the API calls.
    """
    pages = database.replace(f"{table}_pages", resolve_pages(service.fetch(start, end)))
    return ExtractResult(
        database.replace(table, select_parsed_values(flatten_claim_pages(pages))),
        failed_pages(pages),
    )


def build_payload_messages(responses: DataFrame) -> DataFrame:
    """Build one message per claim in each valid response, with the declared and actual claim counts."""
    parsed = parse_responses(responses).withColumn(
        "actual_count", size("items").cast("long")
    )
    claim_id, policy_id = (
        coalesce(col("claim")[name], lit("unknown"))
        for name in ("claim_id", "policy_id")
    )
    return _explode_claims(
        parsed, "request_id", "declared_count", "actual_count"
    ).select(
        "request_id",
        "item_no",
        "declared_count",
        "actual_count",
        concat(claim_id, lit(" is filed under "), policy_id).alias("message"),
    )
