"""DuckDB SQL reference queries for the topic jobs."""

from millrace.plans.shared_sql import (
    NOW,
    json_object,
    messages,
    number,
    text,
    whole,
    window_start,
)

_RECORDS = "(SELECT DISTINCT * FROM topic_records)"

_COMMITS = f"""(
    SELECT consumer_group, named AS topic, part AS partition_no,
        last(next_offset ORDER BY ts, m.partition_no, offset_no) AS committed
    FROM (
        SELECT *, {text("group")} AS consumer_group, {text("topic")} AS named,
            {whole("partition", kind="INT")} AS part, {whole("offset")} AS next_offset
        FROM {messages("consumer-commits")}) m
    WHERE consumer_group IS NOT NULL AND named IS NOT NULL AND part + next_offset IS NOT NULL
    GROUP BY 1, 2, 3)"""

REPLAYED_RECORDS = f"""
WITH records AS (SELECT * EXCLUDE (headers) FROM {_RECORDS} WHERE topic <> 'consumer-commits')
SELECT 'time' AS mode, * FROM records WHERE ts >= {NOW} - INTERVAL 1 HOUR
UNION ALL
SELECT 'offsets', * FROM records r
WHERE NOT EXISTS (
    FROM {_COMMITS} c
    WHERE consumer_group = 'archiver' AND c.topic = r.topic AND c.partition_no = r.partition_no
        AND committed > r.offset_no)"""

UNIQUE_MESSAGES = f"""
SELECT topic, partition_no, offset_no,
    [h.value FOR h IN headers IF h.key = 'message-id'][-1] AS message_id, ts, record_key, payload
FROM {_RECORDS}
QUALIFY message_id IS NULL
    OR row_number() OVER (PARTITION BY topic, message_id ORDER BY partition_no, offset_no) = 1"""

DEAD_LETTERS = f"""
WITH dead AS (
    SELECT *, list_append(headers, {{'key': 'original-topic', 'value': topic}}) AS all_headers
    FROM {_RECORDS} WHERE ({json_object("payload")}) IS NULL)
SELECT topic AS original_topic, partition_no, offset_no, record_key, payload,
    CASE WHEN coalesce(payload, '') = '' THEN 'no_payload'
        WHEN json_valid(payload) THEN 'not_object' ELSE 'bad_json' END AS error,
    ts AS failed_at,
    [[h FOR h IN all_headers IF h.key = k][-1]
        FOR k IN list_sort(list_distinct([g.key FOR g IN all_headers]))] AS headers
FROM dead"""

CONSUMER_LAG = f"""
WITH commits AS {_COMMITS},
ends AS (SELECT topic, partition_no, max(offset_no) + 1 AS next FROM topic_records GROUP BY 1, 2),
listed AS (
    SELECT consumer_group, topic, partition_no FROM commits
    UNION SELECT consumer_group, topic, ends.partition_no FROM commits JOIN ends USING (topic)),
lags AS (
    SELECT listed.*, coalesce(committed, 0) AS committed_offset, coalesce(next, 0) AS end_offset,
        end_offset - committed_offset AS lag
    FROM listed LEFT JOIN commits USING (consumer_group, topic, partition_no)
        LEFT JOIN ends USING (topic, partition_no))
SELECT *, sum(lag) OVER (PARTITION BY consumer_group, topic)::BIGINT AS topic_lag FROM lags"""

RETAINED_RECORDS = f"""
WITH sized AS (
    SELECT *, strlen(concat(record_key, payload)) AS size,
        sum(size) OVER (PARTITION BY topic, partition_no ORDER BY offset_no DESC) AS from_end
    FROM {_RECORDS}),
judged AS (
    SELECT *, ts >= {NOW} - INTERVAL 168 HOUR AND from_end <= max_bytes AS kept
    FROM sized, unnest([1073741824::BIGINT, 4096]) limits(max_bytes))
SELECT max_bytes, topic, partition_no, count(*) FILTER (kept) AS kept_count,
    count(*) FILTER (NOT kept) AS dropped_count,
    coalesce(sum(size) FILTER (kept), 0)::BIGINT AS kept_bytes,
    min(offset_no) FILTER (kept) AS first_kept_offset
FROM judged GROUP BY 1, 2, 3"""

TOPIC_TRAFFIC = f"""
WITH partitions AS (
    SELECT {window_start("ts", 300)} AS window_start, topic, partition_no, count(*) AS messages,
        sum(coalesce(strlen(record_key), 0) + coalesce(strlen(payload), 0)) AS bytes
    FROM (SELECT DISTINCT * EXCLUDE (headers) FROM topic_records) GROUP BY ALL)
SELECT window_start, topic, sum(messages)::BIGINT AS message_count, sum(bytes)::BIGINT AS byte_count,
    message_count / 300 AS messages_per_second, byte_count / 300 AS bytes_per_second,
    100 * message_count / sum(message_count) OVER (PARTITION BY window_start) AS volume_pct,
    first(partition_no ORDER BY messages DESC, partition_no) AS busiest_partition, max(messages) AS busiest_count
FROM partitions GROUP BY 1, 2"""

STAGE_COUNTS = f"""
WITH delivered AS (SELECT {json_object("payload")} AS j FROM topic_records WHERE topic = 'order-events'),
stops AS (
    SELECT CASE WHEN j IS NULL THEN 1
        WHEN {text("eventType")} IS DISTINCT FROM 'ORDER_CREATED' THEN 2
        WHEN ({text("orderId")} <> '' AND {text("customerId")} <> '' AND {number("totalAmount")} > 0) IS NOT TRUE THEN 3
        WHEN {number("totalAmount")} <= 500 THEN 4 ELSE 5 END AS stop
    FROM delivered),
stages(stage_no, stage, rejects) AS (
    VALUES (1, 'parse', true), (2, 'select', false), (3, 'validate', true), (4, 'filter', false))
SELECT stage_no, stage, count(stop) AS rows_in, count(*) FILTER (stop > stage_no) AS rows_out,
    if(rejects, rows_in - rows_out, 0) AS error_count, if(rejects, 0, rows_in - rows_out) AS dropped_count
FROM stages LEFT JOIN stops ON stop >= stage_no GROUP BY stage_no, stage, rejects"""
