"""DuckDB reference queries for the watermarked jobs, assuming all input arrives in a single micro-batch."""

from millrace.plans.shared_sql import window_start

ERROR_ALERTS = f"""
SELECT coalesce(service, 'N/A') AS service, {window_start("ts", 300)} AS window_start,
    count(*) FILTER (level = 'ERROR') AS error_count, count(*) AS log_count
FROM service_logs GROUP BY 1, 2
HAVING error_count >= 2 AND window_start + INTERVAL 15 MINUTE <= (SELECT max(ts) FROM service_logs)"""

CLOSED_SESSIONS = """
WITH clicks AS (
    SELECT DISTINCT coalesce(nullif(session_id, ''), user_id) AS session_key, ts, event_type
    FROM user_events WHERE session_key IS NOT NULL),
marked AS (
    SELECT *, coalesce(ts > lag(ts) OVER w + INTERVAL 30 MINUTE, true) AS opens FROM clicks
    WINDOW w AS (PARTITION BY session_key ORDER BY ts)),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY session_key ORDER BY ts) AS n FROM marked)
SELECT session_key, min(ts) AS started_at, max(ts) AS ended_at,
    count(*) FILTER (event_type = 'add_to_cart') > 0
        AND count(*) FILTER (event_type = 'purchase') = 0 AS left_cart
FROM numbered GROUP BY session_key, n
HAVING ended_at + INTERVAL 90 MINUTE <= (SELECT max(ts) FROM clicks)"""
