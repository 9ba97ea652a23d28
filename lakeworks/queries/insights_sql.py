"""DuckDB reference SQL for the claim and policy reports. The ML predictions are omitted."""

from lakeworks.queries.shared_sql import (
    CURRENT_CLAIMS,
    CURRENT_CUSTOMERS,
    CURRENT_POLICIES,
    RUN_DATE,
    decimal_divide_sql,
    total,
)
from lakeworks.queries.warehouse_sql import POLICY_HISTORY_SNAPSHOT, POLICY_SNAPSHOTS

MONTHLY_CLAIMS_REPORT = f"""
SELECT date_trunc('month', claim_date)::DATE AS claim_month, lower(policy_type) AS policy_type,
       lower(claim_status) AS claim_status, count(*) AS claim_count, {total("claim_amount")} AS total_claimed,
       count(*) FILTER (claim_amount > 10000) AS high_value_claims
FROM {CURRENT_CLAIMS} LEFT JOIN {CURRENT_POLICIES} USING (policy_id)
GROUP BY ALL
"""

LOSS_RATIO_BY_SEGMENT = f"""
SELECT *, if(total_premium > 0, {decimal_divide_sql("total_claimed", "total_premium")}, 0)::DECIMAL(24,2) AS loss_ratio
FROM (
    SELECT lower(policy_type) AS policy_type, state_code, count(*) AS policy_count,
           {total("premium_amount")} AS total_premium, coalesce(sum(claims), 0)::BIGINT AS claim_count,
           {total("claimed")} AS total_claimed
    FROM {CURRENT_POLICIES}
    LEFT JOIN {CURRENT_CUSTOMERS} USING (customer_id)
    LEFT JOIN (SELECT policy_id, count(*) AS claims, sum(claim_amount) AS claimed FROM {CURRENT_CLAIMS} GROUP BY ALL)
        USING (policy_id)
    GROUP BY ALL
)
"""

POLICY_COVERAGE_USAGE = f"""
SELECT claim_id, policy_id, claim_date, claim_amount,
       coalesce(sum(claim_amount) OVER (PARTITION BY policy_id ORDER BY claim_date), 0)::DECIMAL(22,2)
           AS claimed_to_date,
       coverage_amount, claimed_to_date > coverage_amount AS over_coverage
FROM {CURRENT_CLAIMS} JOIN {CURRENT_POLICIES} USING (policy_id)
WHERE claim_date IS NOT NULL
"""

CLAIMS_WITH_POLICY_AS_OF = f"""
SELECT claim_id, claim.policy_id, claim_date, status AS policy_status, premium_amount, valid_from, valid_to
FROM {CURRENT_CLAIMS} claim LEFT JOIN ({POLICY_HISTORY_SNAPSHOT}) terms
    ON terms.policy_id = claim.policy_id AND valid_from <= claim_date AND claim_date < coalesce(valid_to, 'infinity')
"""

POLICY_STATUS_TRANSITIONS = f"""
SELECT changed_at, old_status, new_status, count(*) AS policy_count, {total("premium_amount")} AS total_premium
FROM (
    SELECT extracted_at AS changed_at, lag(lower(status)) OVER timeline AS old_status, lower(status) AS new_status,
           premium_amount
    FROM ({POLICY_SNAPSHOTS}) WINDOW timeline AS (PARTITION BY policy_id ORDER BY extracted_at)
    QUALIFY row_number() OVER timeline > 1 AND old_status IS DISTINCT FROM new_status
)
GROUP BY ALL
"""

POLICY_EXTRACT_CHANGES = f"""
WITH times AS (
    SELECT extracted_at, row_number() OVER (ORDER BY extracted_at) AS nth FROM policy_extracts GROUP BY extracted_at
), states AS (
    SELECT policy_id, nth, min(nth) OVER (PARTITION BY policy_id) AS first_seen, (status, premium_amount) AS tracked,
           (customer_id, policy_type, coverage_amount, start_date, end_date) AS untracked
    FROM ({POLICY_SNAPSHOTS}) JOIN times USING (extracted_at)
)
SELECT extracted_at, CASE
    WHEN later.nth IS NULL THEN 'vanished' WHEN later.nth = later.first_seen THEN 'new'
    WHEN earlier.nth IS NULL THEN 'returned' WHEN later.tracked IS DISTINCT FROM earlier.tracked THEN 'tracked_change'
    WHEN later.untracked IS DISTINCT FROM earlier.untracked THEN 'untracked_change' ELSE 'unchanged'
END AS change, count(*) AS policy_count
FROM states later FULL JOIN states earlier ON earlier.policy_id = later.policy_id AND earlier.nth + 1 = later.nth
JOIN times ON times.nth = coalesce(later.nth, earlier.nth + 1)
GROUP BY ALL
"""

_INCURRED_CLAIMS = f"""(
    SELECT * FROM {CURRENT_CLAIMS} WHERE claim_amount > 0 AND lower(trim(claim_status, ' ')) IS DISTINCT FROM 'denied'
)"""

MONTHLY_EARNED_LOSS_RATIO = f"""
WITH calendar AS (
    SELECT month, (SELECT max(extracted_at) FROM policy_extracts WHERE extracted_at <= month) AS extracted_at
    FROM (
        SELECT unnest(range(date_trunc('month', min(extracted_at)), {RUN_DATE}, INTERVAL 1 MONTH))::DATE AS month
        FROM policy_extracts
    )
), policy_months AS (
    SELECT *, lower(trim(status, ' ')) = 'active' AND greatest(start_date, month) <= least(end_date, last_day(month))
               AS earns
    FROM calendar JOIN ({POLICY_SNAPSHOTS}) USING (extracted_at)
), entries AS (
    SELECT month, policy_type, premium_amount, earns FROM policy_months WHERE earns
    UNION ALL BY NAME
    SELECT date_trunc('month', claim_date)::DATE AS month, policy_type, claim_amount,
           earns AND claim_date BETWEEN coalesce(start_date, claim_date) AND coalesce(end_date, claim_date) AS covered
    FROM {_INCURRED_CLAIMS} claim LEFT JOIN policy_months policy
        ON policy.policy_id = claim.policy_id AND policy.month = date_trunc('month', claim_date)
    WHERE claim_date IS NULL OR claim_date < {RUN_DATE}
)
SELECT *, if(earned_premium > 0, {decimal_divide_sql("covered_claims", "earned_premium")}, 0)::DECIMAL(24,2) AS loss_ratio
FROM (
    SELECT month, coalesce(lower(trim(policy_type, ' ')), 'unknown') AS policy_type, count(earns) AS active_policies,
           {total("premium_amount")} AS earned_premium, {total("if(covered, claim_amount, NULL)")} AS covered_claims,
           {total("if(covered, NULL, claim_amount)")} AS uncovered_claims
    FROM entries GROUP BY ALL
)
"""

CLAIM_DEVELOPMENT_TRIANGLE = f"""
SELECT coalesce(lower(trim(claim_type, ' ')), 'unknown') AS claim_type,
       date_trunc('month', claim_date)::DATE AS claim_month, date_diff('month', claim_date, month)::INT AS months_after,
       {total("if(date_trunc('month', created_at) = month, claim_amount, NULL)")} AS newly_reported,
       {total("if(created_at <= last_day(month), claim_amount, NULL)")} AS reported_amount
FROM (
    SELECT *, unnest(range(date_trunc('month', claim_date), {RUN_DATE}, INTERVAL 1 MONTH))::DATE AS month
    FROM {_INCURRED_CLAIMS} WHERE claim_date <= created_at AND created_at < {RUN_DATE}
)
GROUP BY ALL
"""

ULTIMATE_CLAIMS_ESTIMATE = f"""
WITH triangle AS (
    {CLAIM_DEVELOPMENT_TRIANGLE}
), growth AS (
    SELECT claim_type, months_after, sum(reported_amount) / nullif(sum(reported_amount - newly_reported), 0) AS factor
    FROM triangle GROUP BY ALL
)
SELECT *, reported_amount * development_factor AS ultimate_amount
FROM (
    SELECT claim_type, claim_month, reported_amount, (
        SELECT coalesce(product(factor), 1) FROM growth
        WHERE growth.claim_type = triangle.claim_type AND growth.months_after > triangle.months_after
    ) AS development_factor
    FROM triangle WHERE claim_month + to_months(months_after + 1) = {RUN_DATE}
)
"""

CLAIM_FILER_NETWORKS = """
WITH RECURSIVE customers AS (
    SELECT DISTINCT customer_id FROM raw_customers WHERE customer_id IS NOT NULL
), links AS (
    SELECT DISTINCT unnest([filed_by, customer_id]) AS here, unnest([customer_id, filed_by]) AS there
    FROM raw_claims JOIN raw_policies USING (policy_id)
    WHERE filed_by IN (FROM customers) AND customer_id IN (FROM customers)
), reached AS (
    SELECT customer_id, customer_id AS origin FROM customers
    UNION
    SELECT there, origin FROM reached JOIN links ON here = customer_id WHERE origin < there
)
SELECT *, count(*) OVER (PARTITION BY network_id) AS network_size
FROM (SELECT customer_id, min(origin) AS network_id FROM reached GROUP BY ALL)
"""
