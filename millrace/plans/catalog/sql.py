"""DuckDB SQL reference queries for the catalogue jobs."""

from millrace.plans.shared_sql import NOW, messages, number, text, whole

_OPERATIONS = f"""(
    SELECT *, record_key AS product_id, {text("action")} AS action
    FROM {messages("product-ops")})"""

_OPERATION_WINDOW = "PARTITION BY product_id ORDER BY ts, partition_no, offset_no"

INGESTED_PRODUCTS = rf"""
WITH dated AS (
    SELECT *, {text("doc.created_at")} AS stated, {number("doc.price")} AS cost,
        CASE WHEN regexp_full_match(stated, '-?\d+') THEN make_timestamptz(stated::BIGINT * 1000)
            WHEN regexp_full_match(stated, '\d{{4}}-\d\d-\d\d( \d\d:\d\d:\d\d)?')
                THEN TRY_CAST(stated AS TIMESTAMPTZ) END AS created
    FROM {_OPERATIONS} WHERE action IN ('index', 'create')),
checked AS (
    SELECT *, CASE WHEN product_id IS NULL THEN 'no_id'
        WHEN json_type(j, '$.doc') IS DISTINCT FROM 'OBJECT' THEN 'no_doc'
        WHEN NOT list_has_all(['name', 'category', 'price', 'stock', 'created_at', 'temp_field'],
            json_keys(j, '$.doc')) THEN 'unknown_field'
        WHEN json_type(j, '$.doc.category') NOT IN ('VARCHAR', 'NULL') THEN 'bad_category'
        WHEN stated IS NOT NULL AND created IS NULL THEN 'bad_date' END AS problem,
        problem IS NULL AS good
    FROM dated)
SELECT partition_no, offset_no, product_id, if(good, 'products', 'failed-products') AS destination,
    problem AS "error", if(good, {text("doc.name")}, NULL) AS name,
    if(good, coalesce(lower({text("doc.category")}), 'UNKNOWN'), NULL) AS category,
    if(good, cost, NULL) AS price,
    CASE WHEN NOT good THEN NULL WHEN cost > 1000000 THEN 'premium'
        WHEN cost > 100000 THEN 'standard' ELSE 'budget' END AS price_category,
    if(good, created, NULL) AS created_at
FROM checked"""


def _field_after_operation(field: str, value: str) -> str:
    return f"""CASE WHEN NOT works THEN {field} WHEN action = 'delete' THEN NULL
        WHEN action <> 'update' OR json_exists(j, '$.doc.{field}') THEN {value} ELSE {field} END"""


CATALOG_AFTER_OPERATIONS = f"""
WITH RECURSIVE operations AS MATERIALIZED (
    SELECT *, row_number() OVER ({_OPERATION_WINDOW}) AS n FROM {_OPERATIONS}
    WHERE product_id IS NOT NULL AND action IN ('index', 'create', 'update', 'delete')),
states AS (
    SELECT product_id, doc_version IS NOT NULL AS present, name, category, price, stock,
        0::BIGINT AS applied_ops, 0::BIGINT AS failed_ops
    FROM products FULL JOIN (SELECT DISTINCT product_id FROM operations) USING (product_id)
    UNION ALL
    SELECT product_id, if(works, action <> 'delete', present),
        {_field_after_operation("name", text("doc.name"))},
        {_field_after_operation("category", text("doc.category"))},
        {_field_after_operation("price", number("doc.price", kind="DECIMAL(18, 2)"))},
        {_field_after_operation("stock", whole("doc.stock", kind="INT"))},
        applied_ops + works::INT, failed_ops + (NOT works)::INT
    FROM (
        SELECT s.*, j, action, CASE action WHEN 'index' THEN true WHEN 'create' THEN NOT present
            WHEN 'update' THEN present OR coalesce({text("doc_as_upsert")} = 'true', false)
            ELSE present END AS works
        FROM states s JOIN operations o
            ON o.product_id = s.product_id AND n = applied_ops + failed_ops + 1))
FROM states
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY applied_ops + failed_ops DESC) = 1"""

VERSIONED_WRITES = f"""
WITH RECURSIVE writes AS MATERIALIZED (
    SELECT *, row_number() OVER ({_OPERATION_WINDOW}) AS n
    FROM (SELECT *, {whole("version")} AS version FROM {_OPERATIONS})
    WHERE product_id IS NOT NULL AND action IN ('index', 'delete') AND version IS NOT NULL),
states AS (
    SELECT unnest(['external', 'match']) AS mode, product_id, 0::BIGINT AS n, false AS applied,
        coalesce(doc_version, 0) AS version_after
    FROM (SELECT DISTINCT product_id FROM writes) LEFT JOIN products USING (product_id)
    UNION ALL
    SELECT mode, w.product_id, w.n,
        if(mode = 'match', version = version_after, version > version_after) AS works,
        if(works, version + (mode = 'match')::INT, version_after)
    FROM states s JOIN writes w ON w.product_id = s.product_id AND w.n = s.n + 1)
SELECT mode, partition_no, offset_no, product_id, version, applied, version_after
FROM writes JOIN states USING (product_id, n)"""

VIEW_COUNTERS = f"""
WITH increments AS (
    SELECT product_id, coalesce({whole("count")}, 0) AS step, row_number() OVER ({_OPERATION_WINDOW}) AS n
    FROM {_OPERATIONS} WHERE product_id IS NOT NULL AND action = 'increment')
SELECT product_id,
    (coalesce(max(p.view_count), 0)
        + coalesce(sum(if(doc_version IS NULL AND n = 1, 1, step)), 0))::BIGINT AS view_count,
    count(n) AS increments, max(doc_version) IS NULL AS inserted
FROM products p FULL JOIN increments USING (product_id) GROUP BY 1"""

REPRICED_PRODUCTS = f"""
SELECT product_id, name, category, round(price::DECIMAL(30, 2) * 1.1, 2)::DECIMAL(18, 2) AS price,
    {NOW} AS updated_at
FROM products WHERE products.price >= 10000"""

REPLICA_ROWS = f"""
SELECT {text("table")} AS table_name, record_key AS row_key,
    {number("after.price", kind="DECIMAL(18, 2)")} AS price,
    {whole("after.stock", kind="INT")} AS stock, ts AS changed_at
FROM {messages("db-changes")}
WHERE table_name IS NOT NULL AND row_key IS NOT NULL
    AND {text("operation")} IN ('INSERT', 'UPDATE', 'DELETE')
QUALIFY row_number() OVER (
        PARTITION BY table_name, row_key ORDER BY ts DESC, partition_no DESC, offset_no DESC) = 1
    AND {text("operation")} <> 'DELETE'"""

REPLICA_DIFFERENCES = f"""
SELECT coalesce(product_id, row_key) AS product_id,
    CASE WHEN row_key IS NULL THEN 'missing_in_replica'
        WHEN p.product_id IS NULL THEN 'extra_in_replica'
        WHEN p.price IS DISTINCT FROM r.price OR p.stock IS DISTINCT FROM r.stock THEN 'different'
        ELSE 'equal' END AS state,
    p.price AS source_price, r.price AS replica_price, p.stock AS source_stock,
    r.stock AS replica_stock
FROM products p
    FULL JOIN (FROM ({REPLICA_ROWS}) WHERE table_name = 'products') r ON p.product_id = row_key"""

CATALOG_SEGMENTS = """
WITH tests AS (
    SELECT product_id, lower(category) = 'laptops' AS laptops,
        list_has_any(tags, ['sale', 'outlet', 'bundle']) AS promoted,
        len([t FOR t IN ['sale', 'new', 'eco'] IF list_contains(tags, t)])
            >= if(required_matches < 1, 1, required_matches) AS tag_set,
        price BETWEEN 10000 AND 50000 AS mid_price,
        created_at::DATE BETWEEN DATE '2024-04-24' AND DATE '2024-05-01' AS new_this_week,
        discount_percentage IS NOT NULL AS discounted,
        coalesce(list_count(tags), 0) = 0 AS untagged, name ILIKE '%lap%top%' AS wildcard,
        name ILIKE 'swift%' AS prefix, regexp_matches(name, '[A-Z]{2}[0-9]{2,4}$') AS model_code,
        len([a FOR a IN attributes IF a.name = 'colour' AND a.value = 'red']) > 0 AS red,
        list_sum([promoted::INT, discounted::INT, red::INT]) >= 2
            AND is_available IS NOT false AS featured
    FROM products)
SELECT product_id, segment
FROM (UNPIVOT tests ON COLUMNS(* EXCLUDE (product_id)) INTO NAME segment VALUE met) WHERE met"""

PRICE_STATISTICS = """
WITH groups AS (
    SELECT category, brand, count(*) AS n, list(price::DOUBLE ORDER BY price) AS p FROM products
    WHERE category IS NOT NULL AND brand IS NOT NULL AND price IS NOT NULL GROUP BY 1, 2)
SELECT category, brand, ((row_number() OVER (ORDER BY category, brand) + 99) // 100)::INT AS page_no,
    n AS product_count, p[1] AS min_price, p[n] AS max_price, list_avg(p) AS avg_price,
    list_sum(p) AS sum_price, list_sum([x * x FOR x IN p]) AS sum_of_squares,
    list_stddev_pop(p) AS std_dev, avg_price - 3 * std_dev AS lower_bound,
    avg_price + 3 * std_dev AS upper_bound, p[(n * 25 + 99) // 100] AS p25,
    p[(n * 50 + 99) // 100] AS p50, p[(n * 75 + 99) // 100] AS p75, p[(n * 95 + 99) // 100] AS p95,
    p[(n * 99 + 99) // 100] AS p99, 100 * len([x FOR x IN p IF x <= 1e5]) / n AS pct_to_100k,
    100 * len([x FOR x IN p IF x <= 5e5]) / n AS pct_to_500k,
    100 * len([x FOR x IN p IF x <= 1e6]) / n AS pct_to_1m
FROM groups"""

PRICE_HISTOGRAM = """
WITH priced AS (SELECT floor(price / 100000)::BIGINT * 100000 AS bucket_start, price FROM products),
axis AS (
    SELECT unnest(generate_series(min(bucket_start), max(bucket_start), 100000)) AS bucket_start
    FROM priced)
SELECT bucket_start, count(price) AS product_count
FROM axis LEFT JOIN priced USING (bucket_start) GROUP BY 1"""

PRODUCT_MATRIX_STATS = """
WITH complete AS (
    SELECT product_id, price::DOUBLE AS price, rating, view_count::DOUBLE AS view_count
    FROM products WHERE price + rating + view_count IS NOT NULL),
centred AS (
    SELECT *, x - avg(x) OVER (PARTITION BY field) AS d
    FROM (UNPIVOT complete ON price, rating, view_count INTO NAME field VALUE x))
SELECT field_a, field_b, count(a.x) AS n, avg(a.x) AS mean,
    var_samp(a.x) AS variance, avg(a.d ** 3) / nullif(avg(a.d ** 2), 0) ** 1.5 AS skewness,
    avg(a.d ** 4) / nullif(avg(a.d ** 2), 0) ** 2 - 3 AS kurtosis,
    covar_samp(a.x, b.x) AS covariance, corr(a.x, b.x) AS correlation
FROM unnest(['price', 'rating', 'view_count']) one(field_a)
    CROSS JOIN unnest(['price', 'rating', 'view_count']) other(field_b)
    LEFT JOIN (centred a JOIN centred b USING (product_id)) ON a.field = field_a AND b.field = field_b
GROUP BY 1, 2"""

CATEGORY_ROLLUP = """
WITH split AS (
    SELECT *, [x FOR x IN string_split(coalesce(category_path, ''), '/') IF x <> ''] AS pieces
    FROM products),
placed AS (
    SELECT *, unnest(range(least(1, len(pieces)), len(pieces) + 1))::INT AS depth FROM split),
levels AS (
    SELECT depth, if(depth = 0, 'N/A', array_to_string(pieces[:depth], '/')) AS path,
        count(*) AS product_count, avg(price)::DOUBLE AS avg_price,
        flatten(list([r.rating FOR r IN reviews IF r.rating IS NOT NULL])) AS ratings,
        list(product_id ORDER BY sales_count DESC NULLS LAST, product_id)[:3] AS bestsellers
    FROM placed GROUP BY 1, 2)
SELECT depth, path, product_count, avg_price, len(ratings) AS rated_reviews,
    list_avg(ratings) AS avg_review_rating,
    [{'rating': r, 'reviews': len([x FOR x IN ratings IF x = r])}
        FOR r IN list_sort(list_distinct(ratings))] AS rating_mix,
    bestsellers
FROM levels"""

PARENTS_AND_VARIANTS = """
SELECT DISTINCT 'has_child' AS relation, p.product_id, p.name
FROM products p JOIN products v ON v.parent_id = p.product_id AND v.product_id <> p.product_id
WHERE v.is_available
UNION ALL
SELECT 'has_parent', v.product_id, v.name
FROM products p JOIN products v ON v.parent_id = p.product_id AND v.product_id <> p.product_id
WHERE p.rating >= 4"""

TENANT_USAGE = f"""
WITH documents AS (
    SELECT tenant_id, 'product' AS kind, created_at AS dated, concat(name, description) AS body
    FROM products
    UNION ALL
    SELECT tenant_id, 'review', r.written_at, concat(r.remark)
    FROM (SELECT tenant_id, unnest(reviews) AS r FROM products) WHERE r IS NOT NULL),
marked AS (
    SELECT coalesce(tenant_id, 'N/A') AS tenant, kind, body,
        if(dated >= {NOW} - INTERVAL 30 DAY AND dated < {NOW}, dated::DATE, NULL) AS day
    FROM documents)
SELECT tenant AS tenant_id, coalesce(kind, '*') AS document_type, count(*) AS doc_count,
    sum(strlen(body))::BIGINT AS text_bytes, count(day) AS recent_docs,
    count(DISTINCT day) AS active_days
FROM marked GROUP BY tenant, ROLLUP (kind)"""

BESTSELLING_TAGS = """
WITH tagged AS (
    SELECT *, unnest(if(list_count(tags) > 0, list_distinct(tags), ['N/A'])) AS tag FROM products),
totals AS (
    SELECT tag, count(*) AS product_count, coalesce(sum(sales_count), 0)::BIGINT AS sales,
        avg(rating) AS avg_rating
    FROM tagged GROUP BY 1 HAVING product_count >= 2)
SELECT row_number() OVER (ORDER BY sales DESC, tag)::INT AS rank_no, * FROM totals
QUALIFY rank_no <= 20"""

BRAND_PAGES = """
SELECT category, brand, count(*) AS product_count, min(price) AS lowest_price,
    ((row_number() OVER (ORDER BY category, brand) + 99) // 100)::INT AS page_no
FROM products WHERE category IS NOT NULL AND brand IS NOT NULL GROUP BY 1, 2 QUALIFY page_no <= 3"""
