"""DuckDB reference SQL for the warehouse queries."""

from lakeworks.queries.shared_sql import (
    CURRENT_CUSTOMERS,
    CURRENT_POLICIES,
    RUN_DATE,
    RUN_TIME,
    newest,
    decimal_divide_sql,
)

STG_CUSTOMERS = """
SELECT customer_id, trim(first_name || ' ' || last_name, ' ') AS full_name, email, state_code, date_of_birth,
       created_at AS customer_since, loaded_at
FROM raw_customers
"""

STG_POLICIES = """
SELECT * EXCLUDE (arrival_no) REPLACE (lower(policy_type) AS policy_type, lower(status) AS status) FROM raw_policies
"""

STG_CLAIMS = """
SELECT * EXCLUDE (arrived_on, arrival_no)
         REPLACE (lower(claim_type) AS claim_type, lower(claim_status) AS claim_status)
         RENAME (filed_by AS customer_id)
FROM raw_claims
"""

CLAIMS_ENRICHED = f"""
SELECT claim_id, claim_date, claim_amount, claim_type, claim_status,
       policy.policy_id, policy_type, premium_amount, coverage_amount, status AS policy_status,
       filer.customer_id, full_name AS customer_name, state_code,
       {decimal_divide_sql("claim_amount * 100", "coverage_amount")}::DECIMAL(18,2) AS claim_coverage_ratio
FROM ({STG_CLAIMS}) claim
LEFT JOIN ({STG_POLICIES}) policy ON policy.policy_id = claim.policy_id
LEFT JOIN ({STG_CUSTOMERS}) filer ON filer.customer_id = claim.customer_id
"""

FCT_CLAIMS = f"""
SELECT * EXCLUDE (premium_amount, coverage_amount, policy_status),
       date_trunc('month', claim_date)::DATE AS claim_month, year(claim_date)::INT AS claim_year
FROM ({CLAIMS_ENRICHED})
"""

CUSTOMER_POLICY_METRICS = """
SELECT customer_id, count(*) AS total_policies, count(*) FILTER (lower(status) = 'active') AS active_policies,
       sum(premium_amount)::DECIMAL(22,2) AS total_premium
FROM raw_policies GROUP BY ALL
"""

CUSTOMER_CLAIM_METRICS = """
SELECT filed_by AS customer_id, count(*) AS total_claims, sum(claim_amount)::DECIMAL(22,2) AS total_claim_amount,
       avg(claim_amount) AS avg_claim_amount
FROM raw_claims GROUP BY ALL
"""

POLICY_CLAIM_SUMMARY = """
SELECT policy_id, count(*) AS claim_count, sum(claim_amount)::DECIMAL(22,2) AS total_claimed
FROM raw_claims GROUP BY ALL
"""

DIM_CUSTOMERS = f"""
SELECT customer_id, full_name, email, state_code, customer_since, coalesce(COLUMNS('^(total|active|avg)_.*'), 0)
FROM ({STG_CUSTOMERS})
LEFT JOIN ({CUSTOMER_POLICY_METRICS}) USING (customer_id)
LEFT JOIN ({CUSTOMER_CLAIM_METRICS}) USING (customer_id)
"""

DIM_POLICIES = f"""
SELECT policy.* EXCLUDE (created_at, loaded_at),
       coalesce(claim_count, 0) AS claim_count, coalesce(total_claimed, 0) AS total_claimed,
       coalesce(CASE WHEN premium_amount > 0 THEN {decimal_divide_sql("total_claimed", "premium_amount")} END, 0)::DECIMAL(24,2)
           AS loss_ratio
FROM ({STG_POLICIES}) policy LEFT JOIN ({POLICY_CLAIM_SUMMARY}) USING (policy_id)
"""

_INCREMENTALLY_LOADED_CLAIMS = """(
    WITH first_load AS (
        SELECT * FROM raw_claims WHERE arrived_on <= DATE '2024-12-31'
    ), two_loads AS (
        SELECT * FROM first_load QUALIFY count(loaded_at) OVER () > 0 UNION ALL
        SELECT claim.* FROM raw_claims claim, (SELECT max(loaded_at) AS mark FROM first_load)
        WHERE arrived_on <= DATE '2025-05-31' AND (mark IS NULL OR loaded_at > mark)
    )
    SELECT * FROM two_loads QUALIFY count(loaded_at) OVER () > 0 UNION ALL
    SELECT claim.* FROM raw_claims claim, (SELECT max(loaded_at) AS mark FROM two_loads)
    WHERE mark IS NULL OR loaded_at > mark
)"""


def _merged_facts_sql(claims_relation: str) -> str:
    return f"""
    SELECT claim_id, claim_date, claim_amount, lower(claim_type) AS claim_type, lower(claim_status) AS claim_status,
           claim.policy_id, lower(policy_type) AS policy_type, premium_amount, filed_by AS customer_id,
           trim(first_name || ' ' || last_name, ' ') AS customer_name, state_code, claim.loaded_at,
           date_trunc('month', claim_date)::DATE AS claim_month
    FROM (SELECT * FROM {newest(claims_relation, "claim_id")} UNION ALL SELECT * FROM {claims_relation} WHERE claim_id IS NULL) claim
    LEFT JOIN {CURRENT_POLICIES} policy ON policy.policy_id = claim.policy_id
    LEFT JOIN {CURRENT_CUSTOMERS} filer ON filer.customer_id = filed_by
    """


FIRST_LOAD_FACTS = _merged_facts_sql("raw_claims")
# Excludes merged_at, which is the wall-clock time of the write.
FCT_CLAIMS_INCREMENTAL = _merged_facts_sql(_INCREMENTALLY_LOADED_CLAIMS)

INCREMENTAL_FACT_GAPS = f"""
SELECT claim_id, CASE WHEN is_taken THEN 'stale' ELSE 'missing' END AS gap, fact_loaded_at, source_loaded_at
FROM (SELECT claim_id, max(loaded_at) AS source_loaded_at FROM raw_claims WHERE claim_id IS NOT NULL GROUP BY ALL)
LEFT JOIN (SELECT claim_id, true AS is_taken, max(loaded_at) AS fact_loaded_at FROM {_INCREMENTALLY_LOADED_CLAIMS} GROUP BY claim_id)
    USING (claim_id)
WHERE is_taken IS NULL OR fact_loaded_at IS DISTINCT FROM source_loaded_at
"""

LATE_ARRIVAL_PROFILE = """
SELECT date_trunc('month', arrived_on)::DATE AS arrival_month, count(*) AS arrived_rows, count(late) AS late_rows,
       avg(late) AS avg_days_late, max(late)::INT AS max_days_late
FROM (SELECT arrived_on, nullif(greatest(arrived_on - loaded_at::DATE, 0), 0) AS late FROM raw_claims)
GROUP BY 1
"""

POLICY_SNAPSHOTS = """
SELECT * EXCLUDE (arrival_no) FROM policy_extracts WHERE policy_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY policy_id, extracted_at ORDER BY arrival_no DESC) = 1
"""

POLICY_HISTORY_SNAPSHOT = f"""
SELECT * EXCLUDE (extracted_at), md5(extracted_at || '|' || policy_id) AS scd_id, extracted_at AS valid_from,
       lead(extracted_at) OVER (PARTITION BY policy_id ORDER BY extracted_at) AS valid_to
FROM (
    SELECT * FROM ({POLICY_SNAPSHOTS}) WINDOW timeline AS (PARTITION BY policy_id ORDER BY extracted_at)
    QUALIFY row_number() OVER timeline = 1 OR status IS DISTINCT FROM lag(status) OVER timeline
        OR premium_amount IS DISTINCT FROM lag(premium_amount) OVER timeline
)
"""

POLICY_HISTORY_BACKFILL = POLICY_HISTORY_SNAPSHOT

ORPHAN_ROWS = "SELECT * FROM raw_claims ANTI JOIN raw_policies USING (policy_id)"

QUARANTINE_ALL_MATCHES = f"""
SELECT * EXCLUDE (arrived_on, arrival_no, reason), {RUN_TIME} AS quarantined_at, reason AS quarantine_reason
FROM (
    SELECT *, unnest([
        CASE WHEN claim_amount < 0 THEN 'negative_amount' END,
        CASE WHEN claim_date > {RUN_DATE} THEN 'future_date' END,
        CASE WHEN (policy_id IN (SELECT policy_id FROM raw_policies)) IS NOT TRUE THEN 'orphan_policy' END
    ]) AS reason
    FROM raw_claims
)
WHERE reason IS NOT NULL
"""

_ACCEPTED_CLAIMS = (
    f"SELECT * FROM raw_claims ANTI JOIN ({QUARANTINE_ALL_MATCHES}) USING (claim_id)"
)

DELETE_QUARANTINED_CLAIMS = (
    f"SELECT * EXCLUDE (arrived_on, arrival_no) FROM ({_ACCEPTED_CLAIMS})"
)

QUARANTINE_RELEASE = f"""
WITH runs(day, is_last) AS (
    VALUES (DATE '2024-12-31', false), (DATE '2025-05-31', false), ({RUN_DATE}, true)
), verdicts AS (
    SELECT *, CASE
        WHEN claim_amount < 0 THEN 'negative_amount' WHEN claim_date > day THEN 'future_date'
        WHEN NOT EXISTS (
            FROM policy_extracts policy
            WHERE policy.policy_id = claim.policy_id AND (is_last OR extracted_at::DATE <= day)
        ) THEN 'orphan_policy'
    END AS reason
    FROM (SELECT *, row_number() OVER () AS row_no FROM raw_claims) claim JOIN runs ON is_last OR arrived_on <= day
)
SELECT arrival_no, claim_id, policy_id, claim_date, claim_amount,
       min(day) FILTER (reason IS NOT NULL) AS quarantined_on, min(day) FILTER (reason IS NULL) AS loaded_on,
       min(reason) FILTER (is_last) AS quarantine_reason
FROM verdicts GROUP BY row_no, 1, 2, 3, 4, 5
"""

MODELS = {
    "stg_customers": STG_CUSTOMERS,
    "stg_policies": STG_POLICIES,
    "stg_claims": STG_CLAIMS,
    "dim_customers": DIM_CUSTOMERS,
    "dim_policies": DIM_POLICIES,
    "fct_claims": FCT_CLAIMS,
    "fct_claims_incremental": FIRST_LOAD_FACTS,
}

WAREHOUSE_MODEL_BUILD = " UNION ALL ".join(f"""
    SELECT '{name}' AS relation_name, if(relation_name ^@ 'stg_', 'staging', 'marts') AS layer,
           if(layer = 'staging', 'view', 'table') AS kind, (SELECT count(*) FROM ({query})) AS row_count
    """ for name, query in MODELS.items())

_SOURCE_ROW_COUNTS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, count(*) FILTER (loaded_at > {RUN_TIME} - INTERVAL 1 DAY) AS recent_rows,
           count(*) AS total_rows, count(*) BETWEEN 5 AND {max_rows_millions} * 1000000 AS within_bounds
    FROM {table}
    """
    for table, max_rows_millions in (
        ("raw_customers", 10),
        ("raw_policies", 50),
        ("raw_claims", 100),
    )
)

SOURCE_DECISION = f"""
SELECT *, CASE WHEN sum(recent_rows) OVER () = 0 THEN 'skip' WHEN bool_and(within_bounds) OVER () THEN 'run'
               ELSE 'fail' END AS decision
FROM ({_SOURCE_ROW_COUNTS})
"""

WAREHOUSE_DAILY_BUILD = f"""
WITH accepted AS ({_ACCEPTED_CLAIMS})
SELECT * FROM (WITH raw_claims AS (SELECT * FROM accepted) {FCT_CLAIMS})
WHERE (SELECT min(decision) FROM ({SOURCE_DECISION})) = 'run'
"""

CONFIGURED_SQL_ETL = f"""
SELECT claim_id, policy_id, customer_id, claim_date, claim_amount, claim_status,
       date_trunc('month', claim_date)::DATE AS claim_month
FROM ({STG_CLAIMS})
"""
