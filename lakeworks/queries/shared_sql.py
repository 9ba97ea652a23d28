"""Shared DuckDB SQL fragments for computing expected query results."""

RUN_TIME = "TIMESTAMP '2025-07-01 06:00:00'"
RUN_DATE = "DATE '2025-07-01'"


def newest(relation: str, key: str) -> str:
    """Return a subquery that selects the latest row for each non-null key."""
    return f"""(
        SELECT * FROM {relation} WHERE {key} IS NOT NULL
        WINDOW newest_first AS (PARTITION BY {key} ORDER BY loaded_at DESC NULLS LAST, arrival_no DESC NULLS LAST)
        QUALIFY row_number() OVER newest_first = 1
    )"""


def decimal_divide_sql(numerator: str, denominator: str) -> str:
    """Return SQL for decimal division, rounded half away from zero to two places. DuckDB's ``/`` returns a double."""
    dividend, divisor = (
        f"(({operand})::DECIMAL(28,8) * 100000000)::HUGEINT"
        for operand in (numerator, denominator)
    )
    hundredths = f"sign({dividend}) * sign({divisor}) * ((200 * abs({dividend}) + abs({divisor})) // nullif(2 * abs({divisor}), 0))"
    return f"(({hundredths})::DECIMAL(30,0) * 0.01)"


def total(amount: str) -> str:
    """Return SQL that sums the non-null amounts, defaulting to 0."""
    return f"coalesce(sum({amount}), 0)::DECIMAL(22,2)"


CURRENT_CLAIMS = newest("raw_claims", "claim_id")
CURRENT_POLICIES = newest("raw_policies", "policy_id")
CURRENT_CUSTOMERS = newest("raw_customers", "customer_id")
