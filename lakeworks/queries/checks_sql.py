"""DuckDB reference SQL for the data quality checks. The two profiling queries are approximate and are omitted."""

from lakeworks.queries.shared_sql import RUN_TIME
from lakeworks.queries.warehouse_sql import FCT_CLAIMS, MODELS, SOURCE_DECISION

_PRIMARY_KEYS = {
    "customers": "customer_id",
    "policies": "policy_id",
    "claims": "claim_id",
}
_FOREIGN_KEYS = (
    ("policies", "customer_id", "customers"),
    ("claims", "policy_id", "policies"),
)
_ACCEPTED_VALUES = {
    ("policies", "policy_type"): "('auto', 'home', 'life', 'health')",
    ("policies", "status"): "('active', 'cancelled', 'expired')",
    (
        "claims",
        "claim_status",
    ): "('submitted', 'under_review', 'approved', 'denied', 'paid')",
}

# Excludes the free-text details column.
CLAIMS_QUALITY_REPORT = f"""
SELECT check_no, check_name, coalesce(verdict, rows_failed = 0) AS passed, rows_checked, rows_failed,
       bool_and(passed) OVER () AS all_passed
FROM (
    SELECT 1, 'not_null_claim_id', NULL, count(*), count(*) - count(nullif(trim(claim_id, ' '), '')) FROM raw_claims
    UNION ALL
    SELECT 2, 'not_null_policy_id', NULL, count(*), count(*) - count(nullif(trim(policy_id, ' '), '')) FROM raw_claims
    UNION ALL
    SELECT 3, 'unique_claim_id', NULL, count(*), count(*) - count(DISTINCT [claim_id]) FROM raw_claims
    UNION ALL
    SELECT 4, 'range_claim_amount', NULL, count(*), count(*) FILTER ((claim_amount >= 0) IS NOT TRUE) FROM raw_claims
    UNION ALL
    SELECT 5, 'accepted_values_claim_status', NULL, count(*),
           count(*) FILTER (lower(trim(claim_status, ' ')) NOT IN {_ACCEPTED_VALUES["claims", "claim_status"]}) FROM raw_claims
    UNION ALL
    SELECT 6, 'ref_integrity_policy_id', NULL, count(*), count(*) FILTER (is_known IS NOT TRUE)
    FROM (SELECT DISTINCT policy_id, policy_id IN (SELECT policy_id FROM raw_policies) AS is_known FROM raw_claims)
    UNION ALL
    SELECT 7, 'freshness_loaded_at', (max(loaded_at) >= DATE '2025-06-24') IS TRUE, 0, 0 FROM raw_claims
    UNION ALL
    SELECT 8, 'row_count', count(*) > 0, count(*), 0 FROM raw_claims
) AS results (check_no, check_name, verdict, rows_checked, rows_failed)
"""


def _duplicate_keys_sql(table: str, key: str) -> str:
    return f"(SELECT {key}, count(*) AS n_records FROM {table} WHERE {key} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)"


def _null_rows_sql(table: str, column: str) -> str:
    return f"(SELECT * FROM {table} WHERE {column} IS NULL)"


def _invalid_values_sql(table: str, column: str, values: str) -> str:
    return f"(SELECT lower({column}) AS code, count(*) AS n_records FROM {table} WHERE code NOT IN {values} GROUP BY 1)"


def _orphan_rows_sql(table: str, key: str, parent: str) -> str:
    return f"(SELECT * FROM {table} ANTI JOIN {parent} USING ({key}) WHERE {key} IS NOT NULL)"


def _declared_tests() -> list[tuple[str, str, str, str]]:
    """Return (relation, column, test name, violations SQL) for each declared test."""
    primary_keys = [
        (name, _PRIMARY_KEYS[name.split("_")[1]])
        for name in ("raw_customers", "raw_policies", *MODELS)
    ]
    foreign_keys = [
        (f"stg_{child}", key, f"stg_{parent}") for child, key, parent in _FOREIGN_KEYS
    ]
    foreign_keys.append(("raw_policies", "customer_id", "raw_customers"))
    required_columns = [
        *primary_keys,
        *((child, key) for child, key, _ in foreign_keys),
        ("stg_customers", "state_code"),
    ]
    accepted_values = [
        (f"stg_{table}", column, values)
        for (table, column), values in _ACCEPTED_VALUES.items()
    ]
    return [
        *(
            (table, key, "unique", _duplicate_keys_sql(table, key))
            for table, key in primary_keys
        ),
        *(
            (table, column, "not_null", _null_rows_sql(table, column))
            for table, column in required_columns
        ),
        *(
            (table, key, "relationships", _orphan_rows_sql(table, key, parent))
            for table, key, parent in foreign_keys
        ),
        *(
            (
                table,
                column,
                "accepted_values",
                _invalid_values_sql(table, column, values),
            )
            for table, column, values in accepted_values
        ),
        (
            "stg_claims",
            "claim_amount",
            "positive",
            "(SELECT * FROM stg_claims WHERE claim_amount <= 0)",
        ),
    ]


_MODEL_DEFINITIONS = ", ".join(
    f"{name} AS ({model_sql})" for name, model_sql in MODELS.items()
)

MODEL_TEST_SUITE = f"WITH {_MODEL_DEFINITIONS} " + " UNION ALL ".join(f"""
    SELECT '{table}' AS relation_name, '{column}' AS column_name, '{test}' AS test_name, count(*) AS failures,
           count(*) = 0 AS passed
    FROM {violations_sql}
    """ for table, column, test, violations_sql in _declared_tests())

VIOLATIONS_UNIQUE = " UNION ALL ".join(
    f"SELECT 'raw_{table}' AS table_name, {key}::VARCHAR AS key_value, n_records FROM {_duplicate_keys_sql(f'raw_{table}', key)}"
    for table, key in _PRIMARY_KEYS.items()
)

VIOLATIONS_NOT_NULL = " UNION ALL ".join(
    f"SELECT 'raw_{table}' AS table_name, '{column}' AS column_name, arrival_no FROM {_null_rows_sql(f'raw_{table}', column)}"
    for table, column, *_ in (
        *_PRIMARY_KEYS.items(),
        *_FOREIGN_KEYS,
        ("customers", "state_code"),
    )
)

VIOLATIONS_ACCEPTED_VALUES = " UNION ALL ".join(f"""
    SELECT 'raw_{table}' AS table_name, '{column}' AS column_name, code AS bad_value, n_records
    FROM {_invalid_values_sql(f"raw_{table}", column, values)}
    """ for (table, column), values in _ACCEPTED_VALUES.items())

VIOLATIONS_RELATIONSHIPS = " UNION ALL ".join(f"""
    SELECT 'raw_{table}' AS table_name, '{key}' AS column_name, arrival_no, {key}::VARCHAR AS missing_key
    FROM {_orphan_rows_sql(f"raw_{table}", key, f"raw_{parent}")}
    """ for table, key, parent in _FOREIGN_KEYS)

VIOLATIONS_POSITIVE_AMOUNT = (
    "SELECT claim_id, claim_amount FROM raw_claims WHERE claim_amount <= 0"
)

_LATEST_LOAD_TIMES = " UNION ALL ".join(
    f"SELECT 'raw_{table}' AS table_name, max(loaded_at) AS max_loaded_at FROM raw_{table}"
    for table in _PRIMARY_KEYS
)

SOURCE_FRESHNESS_STATUS = f"""
SELECT *, date_diff('microsecond', max_loaded_at, {RUN_TIME}) / 1e6 AS age_seconds,
       CASE WHEN age_seconds <= 86400 THEN 'pass' WHEN age_seconds <= 172800 THEN 'warn' ELSE 'error' END AS status
FROM ({_LATEST_LOAD_TIMES})
"""

TABLE_AGE_HOURS = f"""
SELECT table_name, date_diff('hour', date_trunc('hour', max_loaded_at), {RUN_TIME}) AS age_hours,
       (age_hours <= 24) IS TRUE AS is_fresh
FROM ({_LATEST_LOAD_TIMES})
"""

SOURCE_PRECHECKS = SOURCE_DECISION

MART_THRESHOLD_CHECKS = f"""
SELECT *, 0::BIGINT AS max_failures, if(failures = 0, 'PASS', 'FAIL') AS status,
       if(max(failures) OVER () = 0, 'passed', 'failed') AS quality_status
FROM (
    SELECT unnest(['no_null_ids', 'positive_amounts']) AS check_name,
           unnest([count(*) - count(claim_id), count(*) FILTER (claim_amount <= 0)]) AS failures
    FROM ({FCT_CLAIMS})
)
"""

CUSTOM_SQL_CHECKS = """
SELECT *, bad_rows = 0 AS passed, bad_rows > 0 AND bad_rows = sum(bad_rows) OVER (ORDER BY check_no) AS stops_run
FROM (
    SELECT 1, 'row_count', (count(*) = 0)::BIGINT FROM raw_policies
    UNION ALL SELECT 2, 'negative_coverage', count(*) FILTER (coverage_amount < 0) FROM raw_policies
    UNION ALL SELECT 3, 'ends_before_start', count(*) FILTER (end_date < start_date) FROM raw_policies
    UNION ALL SELECT 4, 'negative_premium', count(*) FILTER (premium_amount < 0) FROM raw_policies
) AS results (check_no, check_name, bad_rows)
"""
