"""DuckDB reference SQL for the payment queries, excluding risk scoring and nondeterministic deduplication."""

from lakeworks.queries.shared_sql import RUN_DATE, RUN_TIME, decimal_divide_sql

BANK_BRONZE = f"""
SELECT * EXCLUDE (source_file, arrival_no), {RUN_TIME} AS _ingestion_timestamp, source_file AS _source_file
FROM bank_transactions
"""

_STANDARD_COLUMNS = r"""
transaction_id, customer_id, amount, currency, payment_method,
TRY_CAST(CASE
    WHEN transaction_date SIMILAR TO '\s*\d{4}\s*' THEN trim(transaction_date) || '-1-1'
    WHEN transaction_date SIMILAR TO '\s*\d{4}-\d\d?\s*' THEN trim(transaction_date) || '-1'
    ELSE regexp_extract(transaction_date, '^\s*(\d{4}-\d\d?-\d\d?)(\s*$|[ T])', 1)
END AS DATE) AS transaction_date,
status, source_bank,
CASE currency WHEN 'BRL' THEN round(amount / 5.65, 2) WHEN 'EUR' THEN round(amount * 1.08, 2) ELSE amount END
    AS amount_usd
"""


def _ranked_arrivals_sql(table: str) -> str:
    return f"(SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY arrival_no) AS nth FROM {table})"


def _silver_sql(table: str) -> str:
    return f"""
    SELECT {_STANDARD_COLUMNS}, source_file AS _source_file, {RUN_TIME} AS _processed_timestamp
    FROM {_ranked_arrivals_sql(table)} WHERE nth = 1 AND amount > 0 AND status != 'failed'
    """


BANK_SILVER = _silver_sql("bank_transactions")

BANK_MEDALLION = f"""
WITH silver AS (
    SELECT * EXCLUDE (_processed_timestamp) FROM ({BANK_SILVER})
), updates AS (
    SELECT {_STANDARD_COLUMNS} FROM transaction_updates
    QUALIFY transaction_id IS NULL OR row_number() OVER (PARTITION BY transaction_id ORDER BY arrival_no DESC) = 1
)
SELECT *, NULL::DOUBLE AS risk_score FROM silver ANTI JOIN updates USING (transaction_id)
UNION ALL
SELECT updates.*, _source_file, NULL FROM updates LEFT JOIN silver USING (transaction_id)
"""

_EXACT_USD = "TRY_CAST(amount_usd::VARCHAR AS DECIMAL(38,18))"
_TOTAL_USD = f"round(sum({_EXACT_USD}), 2)::DOUBLE"
_MEAN_USD = (
    decimal_divide_sql(f"sum({_EXACT_USD})", f"count({_EXACT_USD})") + "::DOUBLE"
)

GOLD_CUSTOMER_TRANSACTIONS = f"""
SELECT customer_id, count(*) AS total_transactions, {_TOTAL_USD} AS total_volume_usd,
       {_MEAN_USD} AS avg_transaction_usd,
       min(transaction_date) AS first_transaction, max(transaction_date) AS last_transaction,
       count(DISTINCT payment_method) AS payment_methods_used, count(DISTINCT source_bank) AS banks_used
FROM ({BANK_SILVER}) GROUP BY customer_id
"""


def _daily_volume_sql(silver_query: str) -> str:
    return f"""
    SELECT transaction_date, payment_method, count(*) AS num_transactions, {_TOTAL_USD} AS total_volume_usd,
           {_MEAN_USD} AS avg_amount_usd
    FROM ({silver_query}) GROUP BY 1, 2
    """


GOLD_DAILY_VOLUME = _daily_volume_sql(BANK_SILVER)
GOLD_REFRESH_AFTER_MERGE = _daily_volume_sql(BANK_MEDALLION)

CUSTOMER_VOLUME_RANKING = f"""
SELECT row_number() OVER (ORDER BY total_volume_usd DESC NULLS LAST, customer_id NULLS LAST) AS sort_position,
       customer_id, total_transactions, total_volume_usd
FROM ({GOLD_CUSTOMER_TRANSACTIONS})
"""

LAYER_RECONCILIATION = f"""
SELECT *, bronze_count - silver_count AS records_filtered
FROM (SELECT count(*) AS bronze_count FROM bank_transactions), (SELECT count(*) AS silver_count FROM ({BANK_SILVER}))
"""

SILVER_DROP_REASONS = f"""
SELECT source_bank, CASE
    WHEN nth > 1 THEN 'duplicate' WHEN amount IS NULL THEN 'null_amount' WHEN amount <= 0 THEN 'non_positive_amount'
    WHEN status IS NULL THEN 'null_status' WHEN status = 'failed' THEN 'failed' ELSE 'kept'
END AS outcome, count(*) AS row_count
FROM {_ranked_arrivals_sql("bank_transactions")} GROUP BY ALL
"""

TRANSACTION_EXPECTATIONS = """
SELECT source_file, count(*) AS input_rows, count(*) FILTER ((amount > 0) IS NOT TRUE) AS invalid_amount_rows,
       count(*) FILTER ((currency IN ('BRL', 'USD', 'EUR')) IS NOT TRUE) AS invalid_currency_rows,
       invalid_currency_rows > 0 AS batch_failed,
       if(batch_failed, 0, input_rows - invalid_amount_rows) AS published_rows
FROM bank_transactions GROUP BY source_file
"""

GATEWAY_SILVER = f"""
SELECT * EXCLUDE (arrival_no), {RUN_DATE} AS ingestion_date, 'payment_gateway' AS source_system,
       CASE currency WHEN 'BRL' THEN amount / 5.65 WHEN 'EUR' THEN amount * 1.08 ELSE amount END AS amount_usd
FROM gateway_transactions WHERE status != 'failed'
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY arrival_no) = 1
"""

GATEWAY_MEDALLION = f"""
SELECT customer_id, count(*) AS total_transactions, sum(amount_usd) AS total_amount_usd,
       total_amount_usd / total_transactions AS avg_amount_usd,
       count(*) FILTER (transaction_type = 'credit') AS credit_count,
       count(*) FILTER (transaction_type = 'debit') AS debit_count
FROM ({GATEWAY_SILVER}) GROUP BY customer_id
"""

TRANSACTIONS_WITH_SUMMARY = f"""
SELECT customer_id, transaction_type, amount, currency, sum(amount_usd) OVER customer AS total_amount_usd,
       count(*) OVER customer AS total_transactions
FROM ({GATEWAY_SILVER}) WINDOW customer AS (PARTITION BY customer_id)
"""

PAYMENT_DISPUTE_RATES = f"""
WITH flagged AS (
    SELECT *,
           EXISTS (FROM payment_disputes d WHERE d.transaction_id = s.transaction_id) AS is_disputed,
           EXISTS (
               FROM payment_disputes d
               WHERE d.transaction_id = s.transaction_id AND lower(trim(reason, ' ')) = 'unauthorized'
           ) AS is_disowned
    FROM ({_silver_sql("account_payments")}) s
)
SELECT date_trunc('month', transaction_date)::DATE AS payment_month, lower(trim(source_bank, ' ')) AS source_bank,
       lower(trim(payment_method, ' ')) AS payment_method, count(*) AS payments,
       count(*) FILTER (is_disputed) AS disputed, count(*) FILTER (is_disowned) AS disowned,
       {decimal_divide_sql("100 * disputed", "payments")}::DECIMAL(18,2) AS disputed_pct,
       coalesce(round(sum({_EXACT_USD}) FILTER (is_disputed), 2), 0)::DOUBLE AS disputed_usd
FROM flagged GROUP BY 1, 2, 3
"""
