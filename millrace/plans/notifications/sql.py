"""DuckDB SQL reference queries for the notification jobs."""

from millrace.plans.shared_sql import NOW, iso_time, messages, text

_NOTIFICATIONS = f"""(
    WITH events AS (
        SELECT *, {text("op")} AS op FROM {messages("notification-events")}
        WHERE record_key IS NOT NULL),
    created AS (
        SELECT *, (
            SELECT max(r.ts) FROM events r
            WHERE r.record_key = c.record_key AND r.op = 'read' AND r.ts >= c.ts) AS read_at
        FROM events c WHERE op = 'create'
        QUALIFY row_number() OVER (
            PARTITION BY record_key ORDER BY ts, partition_no, offset_no) = 1)
    SELECT record_key AS notification_id, {text("user_id")} AS user_id, {text("type")} AS type,
        {text("title")} AS title, {text("priority")} AS priority,
        if(read_at IS NULL, 'unread', 'read') AS status, ts AS created_at, read_at,
        {iso_time(text("expires_at"))} AS expires_at
    FROM created)"""

STORED_NOTIFICATIONS = f"""
FROM {_NOTIFICATIONS}
WHERE created_at > {NOW} - INTERVAL 30 DAY AND coalesce(expires_at > {NOW}, true)"""

INBOX_PAGES = f"""
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY
        CASE priority WHEN 'high' THEN 1 WHEN 'medium' THEN 2 WHEN 'low' THEN 3 ELSE 4 END,
        created_at DESC, notification_id)::INT AS rank_no,
    notification_id, priority, status, created_at, count(*) OVER w AS total_count,
    count(*) FILTER (status = 'unread') OVER w AS unread_count
FROM {_NOTIFICATIONS} WHERE user_id IS NOT NULL AND coalesce(expires_at >= {NOW}, true)
WINDOW w AS (PARTITION BY user_id) QUALIFY rank_no <= 20"""

WEEKLY_DIGESTS = f"""
WITH week AS (
    SELECT *, coalesce(status = 'unread' AND priority = 'high', false) AS pressing,
        row_number() OVER (
            PARTITION BY user_id, pressing ORDER BY created_at DESC, notification_id) AS n
    FROM {_NOTIFICATIONS} WHERE user_id IS NOT NULL AND created_at >= {NOW} - INTERVAL 7 DAY)
SELECT user_id, created_at::DATE AS day, coalesce(type, 'N/A') AS type,
    count(*) AS notification_count,
    coalesce(list(notification_id ORDER BY n) FILTER (pressing AND n <= 5), []) AS urgent_ids
FROM week GROUP BY 1, 2, 3"""
