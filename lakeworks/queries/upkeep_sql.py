"""DuckDB reference SQL for the table maintenance queries."""

LATEST_WINS_UPSERT = """
SELECT id, value, updated_at FROM record_batches WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, batch_date, arrival_no) = 1
"""

MERGE_WHEN_CHANGED = """
WITH daily AS (
    SELECT * EXCLUDE (arrival_no) FROM record_batches WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, batch_date ORDER BY arrival_no DESC) = 1
), comparable AS (
    SELECT * FROM daily WINDOW timeline AS (PARTITION BY id ORDER BY batch_date)
    QUALIFY row_number() OVER timeline = 1 OR (value IS NOT NULL AND first_value(value) OVER timeline IS NOT NULL)
), changes AS (
    SELECT * FROM comparable QUALIFY (value = lag(value) OVER (PARTITION BY id ORDER BY batch_date)) IS NOT TRUE
)
SELECT * FROM changes QUALIFY batch_date = max(batch_date) OVER (PARTITION BY id)
"""

CENTS_TO_DOLLARS = """
SELECT id, batch_date, value AS amount_cents, (value::DECIMAL(19,0) * 0.01)::DECIMAL(21,2) AS amount_dollars
FROM record_batches
"""

REVERSE_FAILED_TRANSACTIONS = """
SELECT * REPLACE (if(status = 'failed', 'reversed', status) AS status) FROM gateway_transactions
"""

READ_AS_OF_VERSION = f"""
SELECT 0::BIGINT AS table_version, * EXCLUDE (arrival_no) FROM gateway_transactions
UNION ALL SELECT 1, * EXCLUDE (arrival_no) FROM ({REVERSE_FAILED_TRANSACTIONS})
"""

# Excludes written_at, which is the wall-clock time of the write.
VERSION_HISTORY = """
SELECT unnest([0, 1, 2])::BIGINT AS table_version, unnest(['WRITE', 'UPDATE', 'DELETE']) AS operation,
       unnest([count(*), count(*), count(*) - count(*) FILTER (amount <= 0)]) AS row_count,
       unnest([count(*), count(*) FILTER (status = 'failed'), count(*) FILTER (amount <= 0)]) AS rows_affected
FROM gateway_transactions
"""

APPEND_WITH_NEW_COLUMN = """
SELECT * EXCLUDE (source_file, arrival_no) FROM (FROM bank_transactions UNION ALL BY NAME FROM gateway_transactions)
"""

# Excludes file_name, which varies between runs.
CLUSTER_CLAIMS_BY_POLICY = (
    "SELECT claim_id, policy_id, claim_date, claim_amount, arrival_no FROM raw_claims"
)
