"""DuckDB SQL reference queries for the sales jobs."""

from millrace.plans.shared_sql import NOW, ORDERS, window_start

_USER_ORDERS = f"(FROM {ORDERS} WHERE user_id IS NOT NULL)"

_CATEGORISED_ORDERS = f"""(
    SELECT o.*, coalesce(category, 'N/A') AS grp
    FROM {ORDERS} o LEFT JOIN products USING (product_id))"""

USER_ORDER_TOTALS = f"""
SELECT user_id, count(*) AS order_count, coalesce(sum(amount), 0) AS total_spent,
    avg(amount) AS avg_order_value, strftime(min(ordered_at), '%Y-%m') AS cohort_month
FROM {_USER_ORDERS} GROUP BY 1"""

TOP_PRODUCTS = f"""
SELECT row_number() OVER (ORDER BY round(revenue, 2) DESC, product_id)::INT AS rank_no, *
FROM (
    SELECT product_id, count(*) AS order_count, coalesce(sum(quantity), 0)::BIGINT AS units_sold,
        coalesce(sum(amount), 0) AS revenue, min(amount) AS min_order_value,
        max(amount) AS max_order_value
    FROM {ORDERS} WHERE product_id IS NOT NULL GROUP BY 1)
QUALIFY rank_no <= 10"""

CATEGORY_KPIS = f"""
SELECT if(grp IS NULL, 'global', 'category') AS scope, coalesce(grp, '*') AS category,
    count(*) AS order_count, count(DISTINCT user_id) AS unique_customers,
    coalesce(sum(quantity), 0)::BIGINT AS units_sold, coalesce(sum(amount), 0) AS revenue,
    avg(amount) AS avg_order_value, max(amount) AS max_order_value,
    count(*) FILTER (status = 'COMPLETED') AS completed_orders,
    count(*) FILTER (status = 'CANCELLED') AS cancelled_orders
FROM {_CATEGORISED_ORDERS} GROUP BY ROLLUP (grp)"""

CUSTOMER_MONTHS = f"""
SELECT user_id, date_trunc('month', ordered_at)::DATE AS month, count(order_id) AS order_count,
    coalesce(sum(amount), 0) AS total_spent, avg(amount) AS avg_order_value,
    max(amount) AS max_order, count(DISTINCT product_id) AS unique_products,
    max(ordered_at) AS last_order_at
FROM {_USER_ORDERS} WHERE date_trunc('month', ordered_at) >= {NOW} - INTERVAL 90 DAY
GROUP BY 1, 2"""

HOURLY_SALES = f"""
SELECT date_trunc('hour', ordered_at) AS window_start, window_start + INTERVAL 1 HOUR AS window_end,
    count(*) AS order_count, coalesce(sum(amount), 0) AS total_sales, avg(amount) AS avg_order_value
FROM {ORDERS} GROUP BY 1"""

USER_ORDER_WINDOWS = f"""
WITH hops AS (
    SELECT 60 AS window_seconds, 10 AS hop, unnest(range(0, 60, 10)) AS back
    UNION ALL SELECT 600, 300, unnest([0, 300]))
SELECT window_seconds, user_id,
    {window_start("ordered_at", "hop")} - to_seconds(back) AS window_start,
    count(*) AS order_count, coalesce(sum(amount), 0) AS total_spent, avg(amount) AS avg_amount,
    max(ordered_at) AS last_order_at
FROM {_USER_ORDERS}, hops GROUP BY 1, 2, 3"""

RAPID_PURCHASES = f"""
SELECT user_id, {window_start("ordered_at", 300)} AS window_start, count(*) AS order_count,
    sum(amount) AS total_amount, avg(amount) AS avg_amount, min(amount) AS min_amount,
    max(amount) AS max_amount,
    coalesce(list(order_id ORDER BY order_id) FILTER (order_id IS NOT NULL), []) AS order_ids
FROM {_USER_ORDERS} GROUP BY 1, 2 HAVING order_count >= 3"""

SLIDING_SPEND = f"""
SELECT record_id, user_id, ordered_at, count(*) OVER w AS order_count,
    coalesce(sum(amount) OVER w, 0) AS total_amount
FROM {_USER_ORDERS}
WINDOW w AS (PARTITION BY user_id ORDER BY order_time RANGE 3600000 PRECEDING)"""

FRAUD_ALERTS = f"""
WITH windowed AS (
    SELECT *, {window_start("ordered_at", 600)} - to_minutes(unnest(range(0, 60, 10)))
        AS window_start
    FROM {_USER_ORDERS} WHERE amount IS NOT NULL),
flagged AS (
    SELECT record_id, window_start, user_id, amount, count(*) OVER w AS order_count,
        amount > avg(amount) OVER w + 2 * stddev_pop(amount) OVER w + 0.0001 AS unusual_amount,
        order_count > 10 AS high_frequency, hour(ordered_at) BETWEEN 2 AND 5 AS unusual_time
    FROM windowed WINDOW w AS (PARTITION BY user_id, window_start ORDER BY order_time, record_id))
SELECT *, 30 * (unusual_amount::INT + high_frequency::INT + unusual_time::INT) AS risk_score
FROM flagged WHERE risk_score > 0"""

SALES_DASHBOARD = f"""
WITH spread AS (
    SELECT window_minutes, {window_start("ordered_at", "(60 * window_minutes)")} AS window_start,
        unnest(['total', 'category', 'product']) AS section,
        unnest(['all', grp, product_id]) AS bucket, amount
    FROM {_CATEGORISED_ORDERS}, unnest([1, 5, 15]) lengths(window_minutes))
SELECT window_minutes, window_start, section, bucket, count(*) AS order_count,
    coalesce(sum(amount), 0) AS revenue, avg(amount) AS avg_order_value
FROM spread WHERE bucket IS NOT NULL GROUP BY 1, 2, 3, 4
QUALIFY section <> 'product' OR row_number() OVER (
    PARTITION BY window_minutes, window_start, section ORDER BY order_count DESC, bucket) <= 5"""

SALES_REPORT = f"""
WITH spread AS (
    SELECT ordered_at::DATE AS day, unnest(['total', 'hour', 'product', 'payment']) AS section,
        unnest(['all', strftime(ordered_at, '%H'), product_id, payment_method]) AS bucket,
        record_id, quantity, amount
    FROM {ORDERS}
    UNION ALL
    SELECT day, 'hour', printf('%02d', unnest(range(24))), NULL, NULL, NULL
    FROM (SELECT DISTINCT ordered_at::DATE AS day FROM {ORDERS})),
counted AS (
    SELECT day, section, bucket, count(record_id) AS order_count,
        coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(amount), 0) AS revenue,
        avg(amount) AS avg_order_value
    FROM spread WHERE bucket IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY day, section
            ORDER BY if(section = 'product', round(revenue, 2), order_count) DESC, bucket)
        <= CASE section WHEN 'product' THEN 10 WHEN 'payment' THEN 5 ELSE 24 END)
SELECT c.*, 100 * (c.revenue - p.revenue) / p.revenue AS growth_pct
FROM counted c LEFT JOIN (FROM counted WHERE section = 'total' AND round(revenue, 2) <> 0) p
    ON p.section = c.section AND p.day = c.day - 1"""

SALES_TREND = f"""
WITH orders AS (SELECT (ordered_at + INTERVAL 9 HOUR)::DATE AS day, amount, record_id FROM {ORDERS}),
days AS (
    SELECT unnest(generate_series(least(min(day), DATE '2024-01-01'),
        greatest(max(day), DATE '2024-12-31'), INTERVAL 1 DAY))::DATE AS day
    FROM orders),
buckets AS (
    SELECT grain, date_trunc(grain, day)::DATE AS bucket_start, count(record_id) AS order_count,
        round(coalesce(sum(amount), 0), 2) AS revenue
    FROM days LEFT JOIN orders USING (day), unnest(['day', 'week', 'month']) grains(grain)
    GROUP BY 1, 2),
framed AS (
    SELECT *, sum(revenue) OVER w AS running_total,
        list(revenue) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS earlier
    FROM buckets WINDOW w AS (PARTITION BY grain ORDER BY bucket_start))
SELECT * EXCLUDE (earlier), revenue - earlier[-1] AS change, list_avg(earlier) AS moving_avg,
    list_sum([x * i FOR x, i IN earlier]) / list_sum([i FOR x, i IN earlier]) AS weighted_avg,
    revenue = max(revenue) OVER g AS is_max, revenue = min(revenue) OVER g AS is_min,
    avg(revenue) OVER g AS grain_avg
FROM framed WINDOW g AS (PARTITION BY grain)"""

UNUSUAL_ORDERS = f"""
SELECT record_id, order_id, user_id, amount, avg(amount) OVER () AS avg_amount,
    amount / nullif(avg_amount, 0) AS ratio, amount > 10000 AS large
FROM {ORDERS} QUALIFY amount > 3 * avg_amount"""

REVENUE_FORECASTS = f"""
WITH RECURSIVE daily AS MATERIALIZED (
    SELECT product_id, ordered_at::DATE AS day, coalesce(sum(amount), 0) AS x
    FROM {ORDERS} GROUP BY 1, 2),
states AS (
    SELECT product_id, min(day) AS day, 1 AS n, arg_min(x, day) AS plain, plain AS holt_l,
        0::DOUBLE AS holt_b, plain AS l, 0::DOUBLE AS b, [0, 0, 0, 0, 0, 0, 0]::DOUBLE[] AS s
    FROM daily WHERE product_id IS NOT NULL GROUP BY 1
    UNION ALL
    SELECT product_id, day + 1, n + 1, 0.3 * x + 0.7 * plain, new_holt,
        0.1 * (new_holt - holt_l) + 0.9 * holt_b, new_l, 0.1 * (new_l - l) + 0.9 * b,
        list_append(s[2:], 0.3 * (x - new_l) + 0.7 * s[1])
    FROM (
        SELECT t.*, coalesce(d.x, 0) AS x,
            0.3 * coalesce(d.x, 0) + 0.7 * (holt_l + holt_b) AS new_holt,
            0.3 * (coalesce(d.x, 0) - s[1]) + 0.7 * (l + b) AS new_l
        FROM states t LEFT JOIN daily d ON d.product_id = t.product_id AND d.day = t.day + 1)
    WHERE day < (SELECT max(day) FROM daily))
SELECT product_id, n AS day_count, plain AS ewma, holt_l + holt_b AS holt,
    l + b + s[1] AS holt_winters
FROM states WHERE day = (SELECT max(day) FROM daily)"""

CART_LOOKUPS = f"""
WITH additions AS (FROM user_events WHERE event_type = 'add_to_cart'),
totals AS (SELECT user_id, coalesce(sum(amount), 0) AS total_spent FROM {ORDERS} GROUP BY 1)
SELECT 'user_totals' AS table_name, user_id AS lookup_key, total_spent IS NOT NULL AS found, total_spent,
    NULL::INT AS stock
FROM (SELECT DISTINCT user_id FROM additions WHERE user_id IS NOT NULL) LEFT JOIN totals USING (user_id)
UNION ALL
SELECT 'product_stock', product_id, doc_version IS NOT NULL, NULL, stock
FROM (SELECT DISTINCT product_id FROM additions WHERE product_id IS NOT NULL) LEFT JOIN products USING (product_id)"""
