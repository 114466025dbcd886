"""DuckDB reference queries that compute the expected results of the log jobs."""

from millrace.plans.shared_sql import iso_time, json_object, number, text, window_start


def _lines(*log_types: str) -> str:
    quoted_types = ", ".join(f"'{log_type}'" for log_type in log_types)
    return f"(SELECT DISTINCT * FROM log_lines WHERE log_type IN ({quoted_types}))"


APPLICATION_RECORDS = rf"""
WITH marked AS (
    SELECT *, regexp_matches(line, '^\d{{4}}-\d\d-\d\d[T ]\d\d:\d\d:\d\d')
        OR line_no = min(line_no) OVER (PARTITION BY file_path) AS opens
    FROM {_lines("application")}),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY file_path ORDER BY line_no)::BIGINT AS record_no
    FROM marked),
records AS (
    SELECT file_path, record_no, count(*) AS line_count,
        string_agg(line, chr(10) ORDER BY line_no) AS body,
        regexp_extract(body,
            '(?s)^([\d-]{{10}}[T ][\d:]{{8}}[\d.:Z+-]*) (TRACE|DEBUG|INFO|WARN|ERROR|FATAL) (.*)',
            ['time', 'level', 'text']) AS head
    FROM numbered GROUP BY 1, 2)
SELECT file_path, record_no, line_count, {iso_time("head.time")} AS ts,
    if(ts IS NULL, NULL, head.level) AS level, if(ts IS NULL, body, head.text) AS message,
    ts IS NULL AS failed
FROM records"""


def _match_user_agent(kind: str) -> str:
    return f"""CASE WHEN agent IS NOT NULL THEN coalesce((
        SELECT [replacement] FROM text_rules WHERE kind = '{kind}' AND contains(agent, term)
        ORDER BY rule_id LIMIT 1), ['Other'])[1] END AS {kind}"""


ACCESS_REQUESTS = rf"""
WITH split AS (
    SELECT *, regexp_extract(line,
        '^([^ "]+) [^ "]+ [^ "]+ \[(\d\d/\w{{3}}/\d{{4}}:\d\d:\d\d:\d\d [+-]\d{{4}})\] '
        || '"([^ "]+) ([^ "]+) [^ "]+" (\d{{3}}) (\d+|-)( "([^"]*)" "([^"]*)")?$',
        ['client', 'time', 'method', 'path', 'status', 'bytes', 'tail', 'referrer', 'agent']) AS g
    FROM {_lines("access")}),
timed AS (
    SELECT *, try_strptime(g.time, '%d/%b/%Y:%H:%M:%S %z') AS ts,
        CASE WHEN ts IS NOT NULL THEN g END AS f
    FROM split),
parsed AS (
    SELECT file_path, line_no, ts IS NULL AS failed, f.client, ts, f.method, f.path,
        f.status::INT AS status, TRY_CAST(nullif(f.bytes, '-') AS BIGINT) AS bytes,
        if(f.tail <> '', f.referrer, NULL) AS referrer, if(f.tail <> '', f.agent, NULL) AS agent,
        TRY_CAST(string_split(f.client, '.') AS BIGINT[]) AS o,
        CASE WHEN regexp_full_match(f.client, '\d+(\.\d+){{3}}') AND list_max(o) < 256
            THEN ((o[1] * 256 + o[2]) * 256 + o[3]) * 256 + o[4] END AS address
    FROM timed),
located AS (
    SELECT parsed.* EXCLUDE (o, address), country, city, lat, lon
    FROM parsed LEFT JOIN ip_ranges ON address BETWEEN ip_from AND ip_to
    QUALIFY row_number() OVER (
        PARTITION BY file_path, line_no ORDER BY ip_to - ip_from, range_id) = 1)
SELECT *, {_match_user_agent("browser")}, {_match_user_agent("os")}, {_match_user_agent("device")} FROM located"""


def _mask_secrets(expr: str) -> str:
    return rf"regexp_replace({expr}, '(?i)(password=|token=|secret=|key=)\S+', '\1***REDACTED***', 'g')"


CONTAINER_RECORDS = rf"""
WITH split AS (
    SELECT *, {json_object("line")} AS j,
        regexp_extract(parse_filename(file_path), '^([^_]+)_([^_]+)_(.+)-[^-]+\.log$',
            ['pod', 'namespace', 'container']) AS f,
        regexp_extract(line, '^([^ ]+) (stdout|stderr) [^ ]+ (.*)$',
            ['time', 'stream', 'text']) AS p
    FROM {_lines("container")}),
entries AS (
    SELECT *, if(j IS NULL, p.time, {text("time")}) AS stated,
        if(j IS NULL, p.stream, {text("stream")}) AS channel,
        if(j IS NULL, p.text, regexp_replace({text("log")}, '\n$', '')) AS body
    FROM split
    WHERE f.namespace NOT IN
        ('kube-system', 'kube-public', 'kube-node-lease', 'secrets', 'sensitive')),
timed AS (
    SELECT *, if(channel IS NULL OR body IS NULL, NULL, {iso_time("stated")}) AS ts,
        {json_object("body")} AS inner_j
    FROM entries)
SELECT file_path, line_no, nullif(f.pod, '') AS pod, nullif(f.namespace, '') AS namespace,
    nullif(f.container, '') AS container, ts, if(ts IS NULL, NULL, {_mask_secrets("channel")}) AS stream,
    if(ts IS NULL, NULL,
        coalesce(nullif(regexp_extract(body, 'ERROR|WARN|INFO|DEBUG'), ''), 'UNKNOWN')) AS level,
    if(ts IS NULL, NULL, {_mask_secrets(text("trace_id", "inner_j"))}) AS trace_id,
    if(ts IS NULL, NULL, {_mask_secrets("body")}) AS message,
    CASE WHEN ts IS NULL THEN 'failed-events'
        WHEN f.namespace IN ('production', 'staging') THEN f.namespace || '-logs'
        WHEN contains(file_path, 'app-frontend') THEN 'frontend-logs'
        ELSE 'other-logs' END AS destination
FROM timed"""

SERVER_RECORDS = rf"""
WITH marked AS (
    SELECT *, log_type = 'slowlog' OR regexp_matches(line, '^\[\d{{4}}') AS opens
    FROM {_lines("server", "slowlog", "gc")}),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY file_path, log_type ORDER BY line_no) AS record_no
    FROM marked),
records AS (
    SELECT file_path, log_type, min(line_no) AS line_no,
        string_agg(line, chr(10) ORDER BY line_no) AS body
    FROM numbered GROUP BY file_path, log_type, record_no),
split AS (
    SELECT *, {json_object("body")} AS j,
        regexp_extract(body,
            '(?s)^\[([^\]\n]*)\]\[([^\]\n]*)\]\[([^\]\n]*)\] \[([^\]\n]*)\] (.*)',
            ['time', 'level', 'component', 'node', 'text']) AS s,
        regexp_extract(body, '(?s)^\[([^\]\n]*)\]\[(\d+\.?\d*)s\]\[([^\]\n]*)\] (.*)',
            ['time', 'seconds', 'component', 'text']) AS g
    FROM records),
fields AS (
    SELECT file_path, line_no, log_type, trim(s.time) AS stated, trim(s.level) AS level,
        trim(s.component) AS component, trim(s.node) AS node, NULL::DOUBLE AS ms, s.text AS message
    FROM split WHERE log_type = 'server'
    UNION ALL
    SELECT file_path, line_no, log_type, g.time, NULL, trim(g.component), NULL,
        TRY_CAST(g.seconds AS DOUBLE) * 1000, g.text
    FROM split WHERE log_type = 'gc'
    UNION ALL
    SELECT file_path, line_no, log_type, {text("timestamp")}, NULL, NULL, {text("node")},
        {number("took_millis")}, {text("source")}
    FROM split WHERE log_type = 'slowlog'),
timed AS (SELECT *, {iso_time("stated")} AS ts FROM fields)
SELECT file_path, line_no, log_type, ts, if(ts IS NULL, NULL, level) AS level,
    if(ts IS NULL, NULL, component) AS component, if(ts IS NULL, NULL, node) AS node,
    if(ts IS NULL, NULL, ms) AS duration_ms, if(ts IS NULL, NULL, message) AS message,
    CASE WHEN ts IS NULL THEN 'parse_failure' WHEN level IN ('ERROR', 'WARN') THEN 'alert'
        WHEN log_type = 'slowlog' AND ms > 5000 THEN 'very_slow_query'
        WHEN log_type = 'gc' AND ms > 1000 THEN 'long_gc_pause' END AS tag
FROM timed"""

JSON_EVENTS = f"""
WITH events AS (SELECT *, {json_object("line")} AS j FROM {_lines("json")}),
timed AS (
    SELECT *, {iso_time(text("timestamp"))} AS stated, coalesce(stated, read_at) AS ts FROM events)
SELECT file_path, line_no,
    CASE WHEN j IS NULL THEN 'failed' WHEN ts < read_at - INTERVAL 168 HOUR THEN 'too_old'
        ELSE 'stored' END AS outcome,
    ts, stated IS NULL AS time_guessed, ts::DATE AS day, {text("level")} AS level,
    {text("service")} AS service, {text("message")} AS message, {text("trace_id")} AS trace_id
FROM timed"""

DAILY_LOG_SUMMARY = """
SELECT day, ['service_level', 'service', 'level', 'day'][grouping(s, l) + 1] AS grain,
    coalesce(s, '*') AS service, coalesce(l, '*') AS level, count(*) AS log_count,
    count(*) FILTER (l = 'ERROR') AS error_count
FROM (
    SELECT ts::DATE AS day, coalesce(service, 'N/A') AS s, coalesce(level, 'N/A') AS l
    FROM service_logs)
GROUP BY day, CUBE (s, l)"""

LOG_TIERS = """
SELECT ts::DATE AS day, (DATE '2024-05-01' - day)::INT AS age_days,
    CASE WHEN age_days < 7 THEN 'hot' WHEN age_days < 30 THEN 'warm'
        WHEN age_days < 90 THEN 'cold' ELSE 'delete' END AS tier,
    count(*) AS log_count, coalesce(sum(strlen(message)), 0)::BIGINT AS message_bytes,
    age_days >= 7 OR log_count >= 1e8 OR message_bytes >= 50 * 2 ** 30 AS rollover,
    if(tier = 'delete', 0, log_count) AS stored_count
FROM service_logs GROUP BY 1"""

LOG_PAGES = """
SELECT (n - 1) // 100 + 1 AS page_no, count(*)::INT AS row_count,
    arg_min(log_id, n) AS first_log_id, arg_max(ts, n) AS cursor_ts,
    arg_max(log_id, n) AS cursor_log_id
FROM (SELECT *, row_number() OVER (ORDER BY ts DESC, log_id DESC) AS n FROM service_logs)
GROUP BY 1"""

LOG_PATTERNS = r"""
SELECT row_number() OVER (ORDER BY count(*) DESC, pattern)::INT AS rank_no, pattern,
    count(*) AS log_count, count(DISTINCT service) AS service_count, min(ts) AS first_seen,
    max(ts) AS last_seen
FROM (
    SELECT *, trim(regexp_replace(
        regexp_replace(message, '[A-Za-z0-9]*[0-9][A-Za-z0-9]*', '<*>', 'g'),
        '[[:space:]]+', ' ', 'g'), ' ') AS pattern
    FROM service_logs WHERE message IS NOT NULL)
GROUP BY pattern QUALIFY rank_no <= 10"""

ERROR_REPORT = """
WITH logs AS (SELECT *, date_trunc('hour', ts) AS hour_start FROM service_logs),
hours AS (
    SELECT hour_start, count(*) FILTER (level = 'ERROR') AS error_count,
        count(DISTINCT service) FILTER (level = 'ERROR') AS affected_services,
        100 * error_count / count(*) AS error_pct
    FROM logs GROUP BY 1),
codes AS (
    SELECT hour_start, coalesce(logs.error.code, 'N/A') AS code, count(*) AS code_count,
        min(log_id) AS sample_log_id, arg_min_null(logs.error.message, log_id) AS sample_message
    FROM logs WHERE level = 'ERROR' GROUP BY 1, 2)
SELECT hour_start,
    row_number() OVER (PARTITION BY hour_start ORDER BY code_count DESC, code)::INT AS rank_no,
    * EXCLUDE (hour_start)
FROM codes JOIN hours USING (hour_start) QUALIFY rank_no <= 10"""

ERROR_TIMELINE = f"""
WITH errors AS (
    SELECT {window_start("ts", 300)} AS bucket_start, service, log_id
    FROM service_logs WHERE level = 'ERROR'),
buckets AS (
    SELECT DISTINCT date_trunc('hour', ts) + to_minutes(unnest(range(0, 60, 5))) AS bucket_start
    FROM service_logs)
SELECT bucket_start, 0 AS rank_no, NULL AS service, count(log_id) AS error_count
FROM buckets LEFT JOIN errors USING (bucket_start) GROUP BY 1
UNION ALL
SELECT bucket_start,
    row_number() OVER (PARTITION BY bucket_start ORDER BY count(*) DESC, service)::INT AS rank_no,
    service, count(*)
FROM errors WHERE service IS NOT NULL GROUP BY bucket_start, service QUALIFY rank_no <= 10"""

ERROR_SPIKES = """
WITH counts AS (
    SELECT date_trunc('hour', ts) AS hour_start, count(*) FILTER (level = 'ERROR') AS errors
    FROM service_logs GROUP BY 1),
hours AS (
    SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM counts),
compared AS (
    SELECT hour_start, coalesce(errors, 0) AS error_count,
        sum(coalesce(errors, 0)) OVER w AS before, count(*) OVER w AS known
    FROM hours LEFT JOIN counts USING (hour_start)
    WINDOW w AS (ORDER BY hour_start ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING))
SELECT hour_start, error_count, before / known AS baseline,
    (error_count - baseline) / baseline AS score
FROM compared WHERE before > 0 AND error_count * known > 3 * before"""

SLOW_ENDPOINTS = """
WITH requests AS (
    SELECT date_trunc('hour', ts) AS hour_start, http.url, http.status_code::INT AS status,
        http.response_time AS ms
    FROM service_logs WHERE http.url IS NOT NULL AND http.response_time IS NOT NULL),
busiest AS (
    SELECT hour_start, url, count(*) AS n, avg(ms) AS avg_ms, list(ms ORDER BY ms) AS times,
        list(status) AS codes
    FROM requests GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY hour_start ORDER BY n DESC, url) <= 20)
SELECT hour_start, url, n AS requests, avg_ms, times[(n * 50 + 99) // 100] AS p50_ms,
    times[(n * 75 + 99) // 100] AS p75_ms, times[(n * 95 + 99) // 100] AS p95_ms,
    times[(n * 99 + 99) // 100] AS p99_ms,
    [{'status': s, 'requests': len([c FOR c IN codes IF c = s])}
        FOR s IN list_sort(list_distinct(codes))] AS statuses
FROM busiest WHERE round(avg_ms, 6) > 1000"""

SERVICE_REPORT = f"""
SELECT window_start, service, count(*) AS requests, min(ms) AS min_ms, max(ms) AS max_ms,
    avg(ms) AS avg_ms, sum(ms) AS sum_ms,
    100 * count(*) FILTER (http.status_code >= 500) / count(*) AS failure_pct,
    count(*) / 15 AS per_minute
FROM (
    SELECT *, {window_start("ts", 900)} AS window_start, http.response_time AS ms
    FROM service_logs)
WHERE service IS NOT NULL AND ms IS NOT NULL GROUP BY 1, 2
QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY requests DESC, service) <= 20"""

INFERRED_MAPPING = rf"""
WITH RECURSIVE nodes AS (
    SELECT log_type, file_path, line_no, NULL::VARCHAR AS path, ({json_object("line")})::JSON AS node
    FROM {_lines("json", "slowlog")}
    UNION ALL
    SELECT log_type, file_path, line_no,
        if(json_type(node) = 'ARRAY', nodes.path, concat_ws('.', nodes.path, child.key)), child.value
    FROM nodes, json_each(node) child WHERE json_type(node) IN ('OBJECT', 'ARRAY')),
leaves AS (
    SELECT *, json_extract_string(node, '$') AS written,
        CASE WHEN json_type(node) = 'BOOLEAN' THEN 'boolean'
            WHEN json_type(node) <> 'VARCHAR'
                THEN if(TRY_CAST(written AS DOUBLE) % 1 = 0, 'long', 'float')
            WHEN regexp_matches(written, '^\d{{4}}-\d\d-\d\d($|T| )')
                AND TRY_CAST(written[:10] AS DATE) IS NOT NULL THEN 'date'
            ELSE 'text' END AS detected_type
    FROM nodes WHERE json_type(node) NOT IN ('OBJECT', 'ARRAY', 'NULL'))
SELECT log_type, path, detected_type, count(DISTINCT (file_path, line_no)) AS doc_count,
    CASE WHEN detected_type = 'text' AND ends_with(path, '_id') THEN 'keyword'
        WHEN detected_type = 'long' AND ends_with(path, '_count') THEN 'keyword'
        WHEN ends_with(path, '_ko') THEN 'korean_text' ELSE detected_type END AS mapped_type,
    count(*) OVER (PARTITION BY log_type, path) > 1 AS conflict
FROM leaves GROUP BY 1, 2, 3"""

NOISY_COMPONENTS = rf"""
WITH split AS (
    SELECT line, '^\[.*?\]\[(.*?)\]\[(.*?)\] \[(.*?)\] ' AS shape,
        regexp_extract(line, shape, ['level', 'component', 'node']) AS f
    FROM {_lines("server")} WHERE regexp_matches(line, shape))
SELECT trim(f.node) AS node, trim(f.component) AS component, count(*) AS line_count,
    count(*) FILTER (trim(f.level) IN ('WARN', 'ERROR')) AS problem_count,
    sum(strlen(line))::BIGINT AS line_bytes
FROM split GROUP BY 1, 2"""

FAILING_METHODS = r"""
WITH traces AS (
    SELECT service, regexp_extract_all(error.stack_trace, '(?m)^\tat ([^(\n]+)\(', 1) AS methods
    FROM service_logs),
calls AS (SELECT service, methods[1] AS innermost, unnest(list_distinct(methods)) AS method FROM traces)
SELECT service, method, count(*) AS traces, count(*) FILTER (method = innermost) AS thrown
FROM calls GROUP BY ALL"""

ERROR_HOTSPOTS = r"""
WITH split AS (
    SELECT log_id, ts, service,
        [trim(part, ' ' || chr(9) || chr(13)) FOR part IN string_split(error.stack_trace, chr(10))] AS parts
    FROM service_logs WHERE error.stack_trace IS NOT NULL),
matched AS (
    SELECT *, split_part(parts[1], ':', 1) AS exception,
        [part FOR part IN parts[2:] IF regexp_full_match(part, 'at [^() ]+\([^()]+\)')] AS calls
    FROM split),
frames AS (SELECT *, unnest(calls) AS call, generate_subscripts(calls, 1) AS place FROM matched)
SELECT exception, split_part(call[4:], '(', 1) AS method, split_part(call[:-2], '(', 2) AS location,
    count(*) AS frame_count, count(DISTINCT log_id) AS log_count, count(*) FILTER (place = 1) AS top_count,
    count(DISTINCT service) AS service_count, min(ts) AS first_seen, max(ts) AS last_seen
FROM frames GROUP BY 1, 2, 3"""

HOST_FAILURE_RUNS = """
WITH RECURSIVE requests AS MATERIALIZED (
    SELECT host.name AS host_name, ts, http.status_code BETWEEN 500 AND 599 AS failed,
        row_number() OVER (PARTITION BY host.name ORDER BY ts, log_id) AS n
    FROM service_logs WHERE host.name IS NOT NULL AND http.status_code IS NOT NULL),
states AS (
    SELECT DISTINCT host_name, 0::BIGINT AS request_count, 0::BIGINT AS failure_count, 0::BIGINT AS flag_count,
        NULL::TIMESTAMPTZ AS last_flagged_at, 0 AS streak
    FROM requests
    UNION ALL
    SELECT host_name, request_count + 1, failure_count + failed::INT, flag_count + (run = 5)::INT,
        if(run = 5, ts, last_flagged_at), run % 5
    FROM (
        SELECT s.*, ts, failed,
            if(failed AND coalesce(ts >= last_flagged_at + INTERVAL 30 SECOND, true), streak + 1, 0) AS run
        FROM states s JOIN requests r ON r.host_name = s.host_name AND n = request_count + 1))
FROM states QUALIFY request_count = max(request_count) OVER (PARTITION BY host_name)"""

LOGS_WITH_PODS = """
WITH pods AS (
    SELECT regexp_replace(labels['__address__'], ':[0-9]+$', '') AS address, labels['pod'] AS pod,
        labels['namespace'] AS namespace,
        coalesce(array_to_string([e.key[14:] || '=' || e.value FOR e IN list_sort(map_entries(labels))
            IF starts_with(e.key, '__meta_label_') AND e.value IS NOT NULL], ','), '') AS pod_labels
    FROM metric_samples WHERE metric = 'up' AND address IS NOT NULL AND pod IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY address ORDER BY ts DESC, pod, namespace NULLS LAST, pod_labels) = 1)
SELECT log_id, ts, host.name AS host_name, pod, namespace, pod_labels
FROM service_logs LEFT JOIN pods ON host.ip = address"""
