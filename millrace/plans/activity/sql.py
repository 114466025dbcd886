"""DuckDB SQL reference queries for the activity jobs."""

from millrace.plans.shared_sql import EVENTS, ORDERS, terms, window_start

TRENDING_SEARCHES = f"""
WITH daily AS (
    SELECT ts::DATE AS day, array_to_string({terms("search_text")}, ' ') AS phrase,
        count(*) AS searches, avg((hit_count = 0)::INT) AS zero_hit_share
    FROM {EVENTS} WHERE event_type = 'search' GROUP BY 1, 2)
SELECT d.day, row_number() OVER (
        PARTITION BY d.day ORDER BY d.searches DESC, d.phrase)::INT AS rank_no,
    d.phrase, d.searches, coalesce(p.searches, 0) AS previous_searches,
    (d.searches - p.searches) / p.searches AS growth, d.zero_hit_share
FROM daily d LEFT JOIN daily p ON p.phrase = d.phrase AND p.day = d.day - 1
WHERE d.phrase <> '' QUALIFY rank_no <= 10"""

ACTIVITY_REPORT = f"""
WITH spread AS (
    SELECT {window_start("ts", 900)} AS window_start, ts, user_id,
        unnest(['total', 'minute', 'minute_type', 'page', 'country', 'device']) AS section,
        unnest(['all', 'all', event_type, page_url, country, device]) AS bucket
    FROM {EVENTS})
SELECT window_start, section,
    if(section LIKE 'minute%', date_trunc('minute', ts), window_start) AS slot_start, bucket,
    count(*) AS event_count, count(DISTINCT user_id) AS active_users
FROM spread WHERE bucket IS NOT NULL GROUP BY 1, 2, 3, 4
QUALIFY section LIKE 'minute%' OR row_number() OVER (
    PARTITION BY window_start, section ORDER BY event_count DESC, bucket) <= 10"""

SESSION_REPORT = f"""
WITH events AS (FROM {EVENTS} WHERE user_id IS NOT NULL AND session_id IS NOT NULL),
sessions AS (
    SELECT user_id, session_id, min(ts) AS started_at, max(ts) AS ended_at,
        (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_seconds,
        count(*) AS event_count, count(DISTINCT page_url) AS pages_viewed
    FROM events GROUP BY 1, 2),
mixes AS (
    SELECT user_id, session_id,
        list({{'event_type': event_type, 'events': n}} ORDER BY n DESC, event_type) AS mix
    FROM (
        SELECT user_id, session_id, event_type, count(*) AS n FROM events
        WHERE event_type IS NOT NULL GROUP BY 1, 2, 3)
    GROUP BY 1, 2)
SELECT sessions.*, coalesce(mix, []) AS event_mix
FROM sessions LEFT JOIN mixes USING (user_id, session_id)"""

CONVERSION_FUNNEL = """
WITH steps AS (
    SELECT unnest([1, 2, 3, 4, 5]) AS step_no,
        unnest(['page_view', 'view_product', 'add_to_cart', 'checkout', 'purchase']) AS step),
counted AS (
    SELECT date_trunc('week', ts::DATE)::DATE AS week_start, step_no, step,
        count(DISTINCT user_id) FILTER (event_type = step) AS users
    FROM user_events, steps GROUP BY 1, 2, 3)
SELECT *, if(step_no = 1, 100, 100 * users / nullif(lag(users) OVER w, 0)) AS conversion_pct
FROM counted WINDOW w AS (PARTITION BY week_start ORDER BY step_no)"""

ACTIVITY_WINDOWS = f"""
SELECT user_id, {window_start("ts", 300)} - to_minutes(back) AS window_start,
    count(*) AS event_count, count(DISTINCT page_url) AS unique_pages,
    coalesce(sum(duration), 0) AS total_duration, total_duration / event_count AS avg_duration
FROM {EVENTS}, unnest([0, 5]) hops(back) WHERE user_id IS NOT NULL GROUP BY 1, 2"""

CLICK_SESSIONS = f"""
WITH clicks AS (
    SELECT *, coalesce(nullif(session_id, ''), user_id) AS session_key FROM {EVENTS}),
marked AS (
    SELECT *, coalesce(ts > lag(ts) OVER w + INTERVAL 30 MINUTE, true) AS opens FROM clicks
    WHERE session_key IS NOT NULL WINDOW w AS (PARTITION BY session_key ORDER BY ts, event_id)),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY session_key ORDER BY ts, event_id) AS n FROM marked)
SELECT session_key, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS click_count,
    count(DISTINCT page_url) AS unique_pages, first(page_url ORDER BY ts, event_id) AS entry_page,
    last(page_url ORDER BY ts, event_id) AS exit_page,
    click_count * 6e7 / nullif(epoch_us(ended_at) - epoch_us(started_at), 0) AS clicks_per_minute
FROM numbered GROUP BY session_key, n"""

EVENT_ARRIVALS = f"""
SELECT {window_start("ts", 900)} AS window_start, count(*) FILTER (delay <= 60) AS on_time_count,
    count(*) FILTER (delay > 60 AND delay <= 604800) AS late_count,
    count(*) FILTER (delay > 604800) AS rejected_count, max(delay) AS max_delay_seconds
FROM (SELECT *, (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS delay FROM {EVENTS}) GROUP BY 1"""

ABANDONED_CARTS = f"""
SELECT event_id, user_id, product_id, ts AS added_at FROM {EVENTS} e
WHERE event_type = 'add_to_cart' AND user_id IS NOT NULL AND product_id IS NOT NULL
    AND NOT EXISTS (
        FROM order_stream o WHERE o.user_id = e.user_id AND o.product_id = e.product_id
            AND abs(order_time * 1000 - epoch_us(e.ts)) <= 3600000000)"""

SHOP_HEALTH = f"""
WITH sales AS (
    SELECT date_trunc('minute', ordered_at) AS minute_start, count(*) AS orders, sum(amount) AS sold
    FROM {ORDERS} GROUP BY 1),
visits AS (
    SELECT date_trunc('minute', ts) AS minute_start, count(DISTINCT user_id) AS users,
        count(DISTINCT user_id) FILTER (ts = first_ts) AS newcomers
    FROM (SELECT *, min(ts) OVER (PARTITION BY user_id) AS first_ts FROM user_events) GROUP BY 1),
logs AS (
    SELECT date_trunc('minute', ts) AS minute_start, avg(http.response_time) AS avg_response_ms,
        100 * count(*) FILTER (level = 'ERROR') / count(*) AS error_pct
    FROM service_logs GROUP BY 1)
SELECT minute_start, coalesce(orders, 0) AS order_count, coalesce(sold, 0) AS revenue,
    coalesce(users, 0) AS active_users, coalesce(newcomers, 0) AS new_users, avg_response_ms,
    error_pct
FROM sales FULL JOIN visits USING (minute_start) FULL JOIN logs USING (minute_start)"""
