"""DuckDB SQL reference queries for the order jobs."""

from millrace.plans.shared_sql import (
    CURRENT_PROFILES,
    ORDERS,
    iso_time,
    messages,
    number,
    text,
    whole,
)

_ITEMS = "if(json_type(j, '$.items') = 'ARRAY', json_extract(j, '$.items[*]'), NULL)"

_CREATED_ORDERS = f"""(
    SELECT *, {text("orderId")} AS order_id, {text("customerId")} AS customer_id,
        {number("totalAmount")} AS amount, {_ITEMS} AS items
    FROM {messages("order-events")} WHERE {text("eventType")} = 'ORDER_CREATED')"""

_EVENTS = f"""(
    SELECT *, {text("orderId")} AS order_id, {text("eventType")} AS kind, {_ITEMS} AS items,
        row_number() OVER (ORDER BY ts, topic, partition_no, offset_no) AS n
    FROM {messages("order-events", "payment-events", "inventory-events", "shipping-events")}
    WHERE order_id IS NOT NULL)"""

ORDERS_BY_VALUE = f"""
SELECT partition_no, offset_no, order_id, customer_id, {iso_time(text("timestamp"))} AS order_time,
    amount, amount * 0.1 AS tax, amount * 1.1 AS total,
    if(amount > 1000, 'HIGH_VALUE', 'NORMAL') AS category,
    if(amount > 1000, 'high-value-orders', 'normal-orders') AS destination
FROM {_CREATED_ORDERS} WHERE amount >= 100"""

VALIDATED_ORDERS = f"""
SELECT partition_no, offset_no, order_id, customer_id, amount,
    coalesce(order_id, '') <> '' AND coalesce(amount >= 0, true) AS passes_basic,
    CASE WHEN coalesce(order_id, '') = '' THEN 'missing_order_id'
        WHEN coalesce(customer_id, '') = '' THEN 'missing_customer'
        WHEN coalesce(amount, 0) <= 0 THEN 'invalid_amount' END AS "error",
    if("error" IS NULL, 'enriched-orders', 'order-errors') AS destination,
    CASE WHEN "error" IS NOT NULL THEN NULL WHEN amount > 1000 THEN amount * 0.1
        WHEN amount > 500 THEN amount * 0.05 ELSE 0 END AS discount,
    if("error" IS NULL, ts + to_days(if({text("expressShipping")} = 'true', 2, 5)), NULL)
        AS estimated_delivery
FROM {_CREATED_ORDERS}"""

ROUTED_ORDERS = f"""
WITH baskets AS (
    SELECT *, coalesce(len(items), 0)::INT AS item_count,
        round(coalesce(list_sum(
            [{number("price", "i")} * {whole("quantity", "i")} FOR i IN items]), 0), 2) AS total,
        CASE WHEN item_count = 0 THEN 'no_items' WHEN total < 10 THEN 'below_minimum' END AS problem
    FROM {_CREATED_ORDERS})
SELECT partition_no, offset_no, destination, order_id, item_count, total, problem AS "error"
FROM baskets,
    unnest(['failed-orders', 'valid-orders', 'high-value-orders', 'vip-notifications'])
        d(destination)
WHERE (destination = 'failed-orders') = (problem IS NOT NULL)
    AND (destination <> 'high-value-orders' OR total > 1000)
    AND (destination <> 'vip-notifications' OR {text("customerTier")} = 'VIP')"""

ORDER_ITEMS = f"""
WITH numbered AS (
    SELECT *, unnest(if(items IS NULL, [0], range(1, len(items) + 1)))::INT AS item_no
    FROM {_CREATED_ORDERS}),
picked AS (SELECT *, items[item_no] AS i FROM numbered)
SELECT partition_no, offset_no, item_no,
    if(item_no = 0, record_key, order_id || '-' || {text("productId", "i")}) AS item_key,
    order_id, customer_id, {text("productId", "i")} AS product_id,
    {text("name", "i")} AS product_name, {whole("quantity", "i", "INT")} AS quantity,
    {number("price", "i")} AS price, quantity * price AS subtotal
FROM picked"""

ORDER_VIEW = f"""
WITH events AS {_EVENTS},
created AS (
    FROM events WHERE kind = 'ORDER_CREATED' QUALIFY n = min(n) OVER (PARTITION BY order_id)),
changed AS (
    SELECT *, list_position(['PAYMENT_SUCCESS', 'PAYMENT_FAILED', 'INVENTORY_RESERVED',
        'INVENTORY_INSUFFICIENT', 'SHIPPING_INITIATED'], kind) AS place
    FROM events WHERE place > 0
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ts DESC, place DESC) = 1),
facts AS (
    SELECT order_id, min(ts) FILTER (kind = 'PAYMENT_SUCCESS') AS paid_at,
        last({text("shippingInfo.trackingNumber")} ORDER BY n) FILTER (kind = 'SHIPPING_INITIATED')
            AS tracking_number
    FROM events GROUP BY 1)
SELECT order_id, {text("customerId", "c.j")} AS customer_id,
    {number("totalAmount", "c.j")} AS total_amount, coalesce(len(c.items), 0)::INT AS item_count,
    CASE s.kind WHEN 'PAYMENT_SUCCESS' THEN 'PAYMENT_COMPLETED'
        WHEN 'SHIPPING_INITIATED' THEN 'SHIPPED' ELSE coalesce(s.kind, 'PENDING') END AS status,
    c.ts AS created_at, coalesce(s.ts, c.ts) AS updated_at, paid_at, tracking_number
FROM created c LEFT JOIN changed s USING (order_id) JOIN facts USING (order_id)"""

ORDER_TOTALS = f"""
WITH orders AS (
    SELECT list(kind) AS kinds,
        first({number("totalAmount")} ORDER BY n) FILTER (kind = 'ORDER_CREATED') AS amount
    FROM {_EVENTS} WHERE topic IN ('order-events', 'shipping-events') GROUP BY order_id)
SELECT count(*) FILTER (list_contains(kinds, 'ORDER_CREATED')) AS created_orders,
    count(*) FILTER (list_contains(kinds, 'SHIPPING_INITIATED')) AS shipped_orders,
    count(*) FILTER (list_contains(kinds, 'ORDER_CANCELLED')) AS cancelled_orders,
    coalesce(sum(amount), 0) AS gross_revenue,
    if(created_orders = 0, 0, gross_revenue / created_orders) AS avg_order_value,
    if(created_orders = 0, 0, 100 * shipped_orders / created_orders) AS success_pct
FROM orders"""

STOCK_POSITIONS = f"""
WITH events AS {_EVENTS},
reservations AS (
    FROM events WHERE kind = 'INVENTORY_RESERVED' QUALIFY n = min(n) OVER (PARTITION BY order_id)),
lines AS (
    SELECT unnest(items) AS i, EXISTS (
        FROM events e WHERE e.order_id = r.order_id AND e.ts >= r.ts
            AND e.kind IN ('ORDER_CANCELLED', 'PAYMENT_REFUNDED', 'SHIPPING_FAILED')) AS undone
    FROM reservations r),
moves AS (
    SELECT {text("productId", "i")} AS product_id, sum({whole("quantity", "i")}) AS taken,
        sum({whole("quantity", "i")}) FILTER (undone) AS given_back
    FROM lines WHERE product_id IS NOT NULL GROUP BY 1 HAVING taken IS NOT NULL)
SELECT product_id, coalesce(stock, 0)::BIGINT AS opening_stock,
    coalesce(taken, 0)::BIGINT AS reserved, coalesce(given_back, 0)::BIGINT AS released,
    opening_stock - reserved + released AS available
FROM products FULL JOIN moves USING (product_id)"""

REFUNDS_DUE = f"""
WITH events AS {_EVENTS}
SELECT order_id, {text("paymentId", "p.j")} AS payment_id, {number("amount", "p.j")} AS amount,
    f.kind AS reason, f.ts AS failed_at
FROM events p JOIN events f USING (order_id)
WHERE p.kind = 'PAYMENT_SUCCESS' AND f.kind IN ('INVENTORY_INSUFFICIENT', 'SHIPPING_FAILED')
    AND order_id NOT IN (SELECT order_id FROM events WHERE kind = 'PAYMENT_REFUNDED')
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY p.n, f.n) = 1"""

ORDERS_ENRICHED = f"""
SELECT record_id, order_id, user_id, username, loyalty_level, product_id, p.name AS product_name,
    category, p.price AS current_price, amount AS total_amount,
    CASE WHEN amount > 1000 THEN 'HIGH' WHEN amount > 100 THEN 'MEDIUM' ELSE 'LOW' END
        AS order_category
FROM {ORDERS} LEFT JOIN {CURRENT_PROFILES} USING (user_id)
    LEFT JOIN products p USING (product_id)"""

ORDERS_WITH_SHIPPING = f"""
SELECT record_id, partition_no, offset_no, order_id, user_id, amount AS total_amount,
    {text("shippingMethod")} AS shipping_method, {number("shippingCost")} AS shipping_cost,
    {text("shippingInfo.estimatedDelivery")} AS estimated_delivery
FROM {ORDERS} JOIN {messages("shipping-events")} ON order_id = {text("orderId")}
WHERE {text("eventType")} = 'SHIPPING_INITIATED'
    AND abs(epoch_us(ts) - order_time * 1000) <= 300000000"""

ORDERS_AS_OF_PROFILE = f"""
SELECT record_id, o.user_id, if(deleted, NULL, change_id) AS change_id,
    if(deleted, NULL, loyalty_level) AS loyalty_level, if(deleted, NULL, region) AS region
FROM {ORDERS} o LEFT JOIN user_profiles p ON o.user_id = p.user_id AND changed_at <= ordered_at
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY changed_at DESC, p.change_id DESC) = 1"""

ORDER_HISTORY = f"""
WITH latest AS (
    FROM {ORDERS} WHERE order_id IS NOT NULL
    QUALIFY record_id = max(record_id) OVER (PARTITION BY order_id))
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY order_time, order_id) AS rank_no,
    (rank_no + 19) // 20 AS page_no, order_id, ordered_at, amount,
    count(*) OVER (PARTITION BY user_id) AS total_orders
FROM latest
WHERE user_id IS NOT NULL AND status = 'COMPLETED'
    AND ordered_at::DATE BETWEEN DATE '2024-02-01' AND DATE '2024-04-30'"""

ORDERS_FORMATTED = f"""
SELECT record_id, upper(user_id) AS user_upper, lower(status) AS status_lower,
    user_id || '-' || order_id AS composite_id, product_id[:4] AS product_prefix,
    length(order_id)::INT AS order_id_length,
    strftime(ordered_at, '%Y-%m-%d %H:%M:%S') AS time_text, ordered_at::DATE AS order_date,
    hour(ordered_at)::INT AS order_hour, day(ordered_at)::INT AS order_day,
    round(total, 2)::DOUBLE AS rounded_total, ceil(total)::BIGINT AS ceiling_total,
    floor(total)::BIGINT AS floor_total, abs(quantity::BIGINT - 10) AS quantity_diff
FROM (SELECT *, quantity * price::DECIMAL(27, 6) AS total FROM {ORDERS})"""

ORDERS_BY_ROLE = f"""
WITH joined AS (FROM {ORDERS} LEFT JOIN {CURRENT_PROFILES} USING (user_id))
SELECT 'north_manager' AS role, record_id, user_id, region, email, amount
FROM joined WHERE region = 'north'
UNION ALL
SELECT 'analyst', record_id, user_id, region, NULL, amount
FROM joined WHERE coalesce(loyalty_level, '') <> 'VIP'"""
