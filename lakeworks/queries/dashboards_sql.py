"""DuckDB reference SQL for the dashboard queries. The approximate user counts are omitted."""

_RUNS = """(
    SELECT job_name, run_id,
           CASE last(call_type ORDER BY call_id) FILTER (call_type IN ('start', 'complete', 'fail'))
               WHEN 'start' THEN 'running' WHEN 'complete' THEN 'completed' WHEN 'fail' THEN 'failed'
               ELSE 'initialized' END AS status,
           first(called_at ORDER BY call_id) AS created_at,
           last(called_at ORDER BY call_id) FILTER (call_type = 'start') AS start_time,
           last(called_at ORDER BY call_id) FILTER (call_type IN ('complete', 'fail')) AS end_time,
           last(elapsed ORDER BY call_id) FILTER (call_type IN ('complete', 'fail')) / 1e6 AS duration_seconds,
           last(coalesce(quality_results, []) ORDER BY call_id) FILTER (call_type = 'quality') AS results,
           last(called_at ORDER BY call_id) FILTER (call_type = 'quality') AS checked_at,
           last(error_message ORDER BY call_id) FILTER (call_type = 'fail') AS error_message,
           count(DISTINCT call_id) FILTER (call_type = 'start') AS starts
    FROM (
        SELECT *, epoch_us(called_at) - last_value(if(call_type = 'start', epoch_us(called_at), NULL) IGNORE NULLS)
            OVER (PARTITION BY job_name, run_id ORDER BY call_id) AS elapsed
        FROM tracker_calls
    )
    GROUP BY job_name, run_id
)"""

JOB_RUN_AUDIT = f"""
SELECT job_name, run_id, status, created_at, start_time, end_time, duration_seconds,
       len(results)::INT AS quality_checks,
       len([1 FOR result IN results IF result.passed IS NOT TRUE]) = 0 AS quality_passed, error_message
FROM {_RUNS}
"""

FAILED_JOB_RUNS = f"""
SELECT job_name, run_id, end_time, duration_seconds, error_message FROM {_RUNS} WHERE status = 'failed'
"""

JOB_RUN_METRICS = """
SELECT job_name, run_id, entry.metric_name, entry.metric_value
FROM (
    SELECT *, unnest(metrics) AS entry, generate_subscripts(metrics, 1) AS place
    FROM tracker_calls WHERE call_type = 'metrics'
)
WHERE entry.metric_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY job_name, run_id, entry.metric_name ORDER BY call_id DESC, place DESC) = 1
"""

JOB_HEALTH_DAILY = f"""
SELECT job_name, created_at::DATE AS run_date, count(*) AS run_count,
       count(*) FILTER (status = 'completed') AS completed_runs, count(*) FILTER (status = 'failed') AS failed_runs,
       count(*) FILTER (status IN ('running', 'initialized')) AS unfinished_runs,
       count(*) FILTER (starts > 1) AS restarted_runs,
       failed_runs / nullif(completed_runs + failed_runs, 0) AS failure_rate
FROM {_RUNS} GROUP BY 1, 2
"""

QUALITY_CHECK_TRENDS = f"""
SELECT checked_at::DATE AS check_date, result.check_name, count(*) AS times_run,
       count(*) FILTER (result.passed IS NOT TRUE) AS times_failed,
       coalesce(sum(result.rows_checked), 0)::BIGINT AS rows_checked,
       coalesce(sum(result.rows_failed), 0)::BIGINT AS rows_failed,
       rows_failed / nullif(rows_checked, 0) AS failed_row_rate
FROM (SELECT checked_at, unnest(results) AS result FROM {_RUNS}) WHERE result IS NOT NULL
GROUP BY 1, 2
"""

DAILY_ACTIVE_USERS = """
SELECT ts::DATE AS event_date, count(DISTINCT user_id) AS dau FROM events WHERE ts IS NOT NULL GROUP BY ALL
"""

DAU_ROLLING_AVERAGE = f"""
SELECT *, round(avg(dau) OVER (ORDER BY event_date ROWS 2 PRECEDING), 2) AS rolling_3day_avg FROM ({DAILY_ACTIVE_USERS})
"""
