"""DuckDB reference SQL for the claims feed and claims API queries."""

from lakeworks.queries.shared_sql import CURRENT_CLAIMS, RUN_DATE, RUN_TIME

VALIDATED_CLAIMS = rf"""
SELECT *, CASE
    WHEN coalesce(trim(claim_id, ' '), '') = '' THEN 'null_claim_id'
    WHEN coalesce(trim(policy_id, ' '), '') = '' THEN 'null_policy_id'
    WHEN (claim_amount_num >= 0) IS NOT TRUE THEN 'invalid_amount'
    WHEN claim_date_parsed > {RUN_DATE} THEN 'future_date'
    WHEN claim_date IS NOT NULL AND claim_date_parsed IS NULL THEN 'invalid_date'
    WHEN (policy_id IN (SELECT policy_id FROM raw_policies)) IS NOT TRUE THEN 'orphan_policy'
END AS quarantine_reason
FROM (
    SELECT *, CASE WHEN NOT contains(claim_amount, '_') THEN TRY_CAST(claim_amount AS DOUBLE) END AS claim_amount_num,
           CASE WHEN claim_date SIMILAR TO '\d\d\d\d-\d\d-\d\d' THEN TRY_CAST(claim_date AS DATE) END
               AS claim_date_parsed
    FROM (SELECT nullif(COLUMNS(* EXCLUDE (delivered_on)), '') AS "\0", delivered_on FROM claim_feed)
)
"""

PROCESSED_CLAIMS = f"""
SELECT claim_id, policy_id, claim_date_parsed AS claim_date, claim_amount_num AS claim_amount,
       lower(trim(claim_type, ' ')) AS claim_type, lower(trim(claim_status, ' ')) AS claim_status, description,
       filed_by, date_trunc('month', claim_date_parsed)::DATE AS claim_month,
       year(claim_date_parsed)::INT AS claim_year, claim_amount_num > 10000 AS is_high_value, created_at, loaded_at,
       {RUN_TIME} AS processed_at
FROM ({VALIDATED_CLAIMS}) WHERE quarantine_reason IS NULL
"""

CLAIMS_ETL_QUARANTINE = f"""
SELECT * EXCLUDE (delivered_on), {RUN_TIME} AS quarantined_at
FROM ({VALIDATED_CLAIMS}) WHERE quarantine_reason IS NOT NULL
"""

CLAIMS_ETL_METRICS = f"""
WITH validated AS ({VALIDATED_CLAIMS})
SELECT quarantine_reason AS metric, count(*) AS row_count FROM validated WHERE metric IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'input_rows', count(*) FROM validated
UNION ALL SELECT 'quarantined_rows', count(quarantine_reason) FROM validated
UNION ALL SELECT unnest(['clean_rows', 'output_rows']), count(*) - count(quarantine_reason) FROM validated
"""

QUARANTINE_REASON_COUNTS = f"""
SELECT delivered_on, quarantine_reason, count(*) AS row_count
FROM ({VALIDATED_CLAIMS}) WHERE quarantine_reason IS NOT NULL GROUP BY ALL
"""

QUALITY_GATE = f"""
SELECT delivered_on, count(*) AS input_rows, count(quarantine_reason) AS quarantined_rows,
       input_rows - quarantined_rows AS output_rows, quarantined_rows / input_rows AS quarantine_rate,
       quarantine_rate <= 0.5 AS gate_passed, CASE WHEN NOT gate_passed THEN 'quarantine_rate' END AS gate_failure
FROM ({VALIDATED_CLAIMS}) GROUP BY delivered_on
"""

CLAIMS_WAREHOUSE_APPEND = f"SELECT claim_id, policy_id, claim_date, claim_year, is_high_value FROM ({PROCESSED_CLAIMS})"

FEED_WAREHOUSE_RECONCILIATION = f"""
SELECT coalesce(sent.claim_id, held.claim_id) AS claim_id, count(sent.claim_id) AS feed_rows,
       min(held.claim_amount) AS warehouse_amount,
       CASE WHEN count(held.claim_id) = 0 THEN 'feed_only' WHEN feed_rows = 0 THEN 'warehouse_only'
            WHEN bool_and(abs(sent.claim_amount - held.claim_amount) < 0.005) THEN 'matched'
            ELSE 'amount_differs' END AS outcome
FROM ({PROCESSED_CLAIMS}) sent FULL JOIN {CURRENT_CLAIMS} held ON sent.claim_id = held.claim_id
GROUP BY 1
"""

_VALID_RESPONSES = """
SELECT request_id, page_token, fetched_at, payload
FROM (SELECT *, CASE WHEN http_status = 200 AND json_valid(body) THEN body END AS payload FROM claim_api_responses)
WHERE json_type(payload, '$.claims') = 'ARRAY'
"""


def _unnest_claims_sql(responses_sql: str) -> str:
    return f"""(
        SELECT * FROM (
            SELECT *, unnest(items) AS claim, generate_subscripts(items, 1)::INT AS item_no
            FROM (SELECT *, json_extract(payload, '$.claims[*]') AS items FROM ({responses_sql}))
        ) WHERE json_type(claim) = 'OBJECT'
    )"""


_LATEST_RESPONSES = f"{_VALID_RESPONSES} QUALIFY request_id = max(request_id) OVER (PARTITION BY page_token)"

_CLAIM_FIELDS = r"""
       page_token, item_no, claim ->> 'claim_id' AS claim_id, claim ->> 'policy_id' AS policy_id,
       CASE WHEN (claim ->> 'claim_date') SIMILAR TO '\d\d\d\d-\d\d-\d\d'
            THEN TRY_CAST(claim ->> 'claim_date' AS DATE) END AS claim_date,
       TRY_CAST(claim ->> 'claim_amount' AS DECIMAL(12,2)) AS claim_amount, claim ->> 'claim_type' AS claim_type,
       claim ->> 'claim_status' AS claim_status, claim ->> 'description' AS description,
       TRY_CAST(claim ->> 'filed_by' AS BIGINT) AS filed_by
"""

API_CLAIMS_EXTRACT = (
    f"SELECT {_CLAIM_FIELDS} FROM {_unnest_claims_sql(_LATEST_RESPONSES)}"
)

_LOADED_RESPONSES = f"""
SELECT *, if(fetched_at < DATE '2025-01-01', 1, 2) AS run_no FROM ({_VALID_RESPONSES})
QUALIFY row_number() OVER (PARTITION BY page_token ORDER BY run_no, request_id DESC) = 1
"""

API_CLAIMS_LOAD = f"""
SELECT page_token, item_no, run_no, claim_id, policy_id, claim_date, claim_amount, CASE
    WHEN coalesce(trim(claim_id, ' '), '') = '' THEN 'null_claim_id'
    WHEN coalesce(trim(policy_id, ' '), '') = '' THEN 'null_policy_id'
    WHEN (claim_amount >= 0) IS NOT TRUE THEN 'invalid_amount'
    WHEN claim_date > {RUN_DATE} THEN 'future_date'
    WHEN (claim ->> 'claim_date') != '' AND claim_date IS NULL THEN 'invalid_date'
    WHEN (policy_id IN (SELECT policy_id FROM raw_policies)) IS NOT TRUE THEN 'orphan_policy'
END AS quarantine_reason
FROM (SELECT {_CLAIM_FIELDS}, run_no, claim FROM {_unnest_claims_sql(_LOADED_RESPONSES)})
"""

API_FAILED_PAGES = f"""
SELECT page_token, count(*) AS requests, arg_max(http_status, request_id) AS last_status
FROM claim_api_responses ANTI JOIN ({_VALID_RESPONSES}) USING (page_token) GROUP BY ALL
"""

API_PAYLOAD_MESSAGES = f"""
SELECT request_id, item_no, TRY_CAST(payload ->> 'count' AS BIGINT) AS declared_count, len(items) AS actual_count,
       coalesce(claim ->> 'claim_id', 'unknown') || ' is filed under ' || coalesce(claim ->> 'policy_id', 'unknown')
           AS message
FROM {_unnest_claims_sql(_VALID_RESPONSES)}
"""
