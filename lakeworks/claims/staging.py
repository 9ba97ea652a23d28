"""Staging models: one row per raw row, with standardized column names and lowercase codes.

Each model is a list of SQL expressions, so the DataFrame and the catalog view share one definition.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lakeworks.operators.dedup import keep_last
from lakeworks.operators.joins import flag_last_per_key

# A redelivered record supersedes earlier versions. Order by load time, breaking ties by arrival number.
LOAD_ORDER = ("loaded_at", "arrival_no")


class StagingModel(NamedTuple):
    """A named projection of one raw table."""

    name: str
    columns: tuple[str, ...]

    def __call__(self, raw: DataFrame) -> DataFrame:
        return raw.selectExpr(*self.columns)

    def with_arrivals(self, raw: DataFrame) -> DataFrame:
        """Apply the projection, retaining the loader's ``arrival_no``, if present, for ``get_latest_records``."""
        return raw.selectExpr(
            *self.columns, *(name for name in raw.columns if name == "arrival_no")
        )

    def sql(self, raw_table: str) -> str:
        """Return the model's SQL query over the catalog table ``raw_table``."""
        return f"SELECT {', '.join(self.columns)} FROM {raw_table}"


stage_customers = StagingModel(
    "stg_customers",
    (
        "customer_id",
        "trim(concat(first_name, ' ', last_name)) AS full_name",
        "email",
        "state_code",
        "date_of_birth",
        "created_at AS customer_since",
        "loaded_at",
    ),
)

stage_policies = StagingModel(
    "stg_policies",
    (
        "policy_id",
        "customer_id",
        "lower(policy_type) AS policy_type",
        "premium_amount",
        "coverage_amount",
        "start_date",
        "end_date",
        "lower(status) AS status",
        "created_at",
        "loaded_at",
    ),
)

stage_claims = StagingModel(
    "stg_claims",
    (
        "claim_id",
        "policy_id",
        "claim_date",
        "claim_amount",
        "lower(claim_type) AS claim_type",
        "lower(claim_status) AS claim_status",
        "description",
        "filed_by AS customer_id",
        "created_at",
        "loaded_at",
    ),
)


def get_latest_records(raw: DataFrame, key: str, *columns: str) -> DataFrame:
    """Return ``key`` and ``columns`` from the latest record for each non-null key. Only these columns are shuffled.

    If the table has no ``arrival_no``, such as one loaded from seed files, ties are broken by the column values.
    """
    return keep_last(
        raw.filter(col(key).isNotNull()),
        [key],
        _get_load_order(raw, columns),
        columns=[key, *columns],
    )


def flag_latest_records(
    raw: DataFrame, key: str, *columns: str, flag: str
) -> DataFrame:
    """Return all rows with a non-null key, setting ``flag`` on those that ``get_latest_records`` would select."""
    return flag_last_per_key(raw, key, _get_load_order(raw, columns), flag)


def _get_load_order(raw: DataFrame, columns: tuple[str, ...]) -> tuple[str, ...]:
    return LOAD_ORDER if "arrival_no" in raw.columns else ("loaded_at", *columns)
