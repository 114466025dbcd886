"""DuckDB SQL reference queries for the metric jobs."""

from millrace.plans.shared_sql import window_start

_LABEL_SET = "list_sort([e FOR e IN map_entries(labels) IF e.value IS NOT NULL])"


def _format_series_labels(entries: str) -> str:
    return f"coalesce(array_to_string([e.key || '=' || e.value FOR e IN {entries}], ','), '')"


def _deduplicated_samples(metric_filter: str) -> str:
    """Build a subquery with one reading per series and timestamp; ``l`` is the series' label map."""
    return f"""(
        SELECT metric, {_LABEL_SET} AS entries, ts, max(reading) AS reading, any_value(labels) AS l
        FROM metric_samples WHERE isfinite(reading) AND metric {metric_filter} GROUP BY 1, 2, 3)"""


def _range_aggregates(metric_filter: str, lookback: int = 300, step: int = 60) -> str:
    """Build a subquery that explodes each sample into the lookback windows containing it, then aggregates."""
    step_us = step * 1_000_000
    return f"""(
        WITH spread AS (
            SELECT *, make_timestamptz(unnest(range((epoch_us(ts) + {step_us - 1}) // {step_us} * {step_us},
                epoch_us(ts) + {lookback * 1_000_000}, {step_us}))) AS eval_time
            FROM {_deduplicated_samples(metric_filter)}),
        steps AS (
            SELECT *, lag(reading) OVER w AS before,
                if(reading < before, reading, reading - before) AS gain,
                (epoch_us(ts) - epoch_us(lag(ts) OVER w)) / 1e6 AS pause
            FROM spread WINDOW w AS (PARTITION BY metric, entries, eval_time ORDER BY ts))
        SELECT metric, entries, eval_time, any_value(l) AS l, count(*)::INT AS sample_count,
            sum(gain) / sum(pause) AS rate, arg_max(gain / pause, ts) AS instant_rate,
            arg_max(reading, ts) AS latest
        FROM steps GROUP BY 1, 2, 3)"""


COUNTER_RATES = f"""
SELECT metric, {_format_series_labels("entries")} AS series, eval_time, sample_count, rate, instant_rate
FROM {_range_aggregates("SIMILAR TO '.*_total'", step=30)} WHERE sample_count > 1"""

NAMESPACE_COST = f"""
SELECT l['namespace'] AS namespace, eval_time, sum(cores) AS cpu_cores,
    sum(bytes) / 2 ** 30 AS memory_gib, cpu_cores * 0.032 AS cpu_cost,
    memory_gib * 0.004 AS memory_cost, cpu_cost + memory_cost AS cost_per_hour
FROM (
    SELECT l, eval_time, rate AS cores, 0 AS bytes
    FROM {_range_aggregates("= 'container_cpu_usage_seconds_total'", 3600)} WHERE sample_count > 1
    UNION ALL
    SELECT l, eval_time, 0, latest FROM {_range_aggregates("= 'container_memory_usage_bytes'")})
WHERE namespace IS NOT NULL GROUP BY 1, 2"""

_REQUEST_RATES = f"""(
    SELECT l['service'] AS service, eval_time, sum(rate) AS request_rate,
        coalesce(sum(rate) FILTER (l['status'] LIKE '5__'), 0) AS failing,
        coalesce(sum(rate) FILTER (l['status'] LIKE '2__'), 0) AS succeeding
    FROM {_range_aggregates("= 'http_requests_total'")} WHERE sample_count > 1 AND service IS NOT NULL
    GROUP BY 1, 2)"""

SERVICE_AVAILABILITY = f"""
SELECT service, eval_time, request_rate, failing / nullif(request_rate, 0) AS error_ratio,
    (request_rate - failing) / nullif(request_rate, 0) AS availability,
    coalesce(round(error_ratio, 9) > 0.01, false) AS high_error_rate,
    coalesce(round(availability, 9) < 0.999, false) AS slo_violated
FROM {_REQUEST_RATES}"""

CANARY_VERDICTS = f"""
SELECT service, {window_start("eval_time", 300)} AS round_start, count(*)::INT AS check_count,
    (count(*) FILTER (round(succeeding / request_rate, 9) < 0.95))::INT AS miss_count,
    min(succeeding / request_rate) AS min_success,
    CASE WHEN miss_count > 3 THEN 'failed' WHEN check_count = 5 THEN 'passed'
        ELSE 'inconclusive' END AS verdict
FROM {_REQUEST_RATES} WHERE request_rate > 0 GROUP BY 1, 2"""

UNDERUSED_PODS = f"""
SELECT l['namespace'] AS namespace, l['pod'] AS pod, eval_time,
    sum(rate) FILTER (metric = 'container_cpu_usage_seconds_total')
        / nullif(sum(latest) FILTER (metric = 'container_spec_cpu_quota'), 0) AS cpu_ratio,
    sum(latest) FILTER (metric = 'container_memory_usage_bytes')
        / nullif(sum(latest) FILTER (metric = 'container_spec_memory_limit_bytes'), 0)
        AS memory_ratio
FROM {_range_aggregates("LIKE 'container%'")} WHERE namespace IS NOT NULL AND pod IS NOT NULL
GROUP BY 1, 2, 3 HAVING round(cpu_ratio, 9) < 0.1 OR round(memory_ratio, 9) < 0.1"""


def _histogram_quantile(quantile: float) -> str:
    return f"""arg_min(
        if(isinf(bound), low, low + (bound - low) * ({quantile} * total - below) / (seen - below)),
        bound) FILTER (seen >= {quantile} * total - 1e-9)"""


LATENCY_QUANTILES = f"""
WITH raised AS (
    SELECT service, eval_time, bound,
        max(sum(rate)) OVER (PARTITION BY service, eval_time ORDER BY bound) AS seen
    FROM (
        SELECT *, l['service'] AS service, TRY_CAST(ltrim(l['le'], '+') AS DOUBLE) AS bound
        FROM {_range_aggregates("= 'http_request_duration_seconds_bucket'")})
    WHERE sample_count > 1 AND service IS NOT NULL AND bound IS NOT NULL GROUP BY 1, 2, 3),
steps AS (
    SELECT *, coalesce(lag(bound) OVER w, 0) AS low, coalesce(lag(seen) OVER w, 0) AS below,
        max(seen) FILTER (isinf(bound)) OVER (PARTITION BY service, eval_time) AS total
    FROM raised WINDOW w AS (PARTITION BY service, eval_time ORDER BY bound))
SELECT service, eval_time, total AS request_rate, {_histogram_quantile(0.95)} AS p95_seconds,
    {_histogram_quantile(0.99)} AS p99_seconds
FROM steps WHERE total > 0 GROUP BY 1, 2, 3 HAVING count(*) > 1"""

SERIES_CARDINALITY = f"""
WITH series AS (SELECT DISTINCT metric, {_LABEL_SET} AS entries FROM metric_samples),
names AS (
    SELECT metric, e.key AS name, count(DISTINCT e.value) AS n
    FROM (SELECT metric, unnest(entries) AS e FROM series) GROUP BY 1, 2)
SELECT row_number() OVER (ORDER BY count(*) DESC, metric)::INT AS rank_no, metric,
    count(*) AS series_count,
    coalesce((
        SELECT list({{'label': name, 'distinct_values': n}} ORDER BY name) FROM names
        WHERE names.metric = series.metric), []) AS label_values
FROM series GROUP BY metric QUALIFY rank_no <= 10"""

RELABELLED_TARGETS = rf"""
WITH targets AS (
    SELECT *, coalesce(nullif(l['__meta_path'], ''), '/metrics') AS metrics_path,
        if(regexp_full_match(l['__meta_port'], '\d+')
                AND regexp_full_match(l['__address__'], '[^:]+(:\d+)?'),
            split_part(l['__address__'], ':', 1) || ':' || l['__meta_port'],
            l['__address__']) AS address
    FROM {_deduplicated_samples("= 'up'")} WHERE l['__meta_scrape'] = 'true'),
layered AS (
    SELECT *, list_filter(entries
        || [{{'key': e.key[14:], 'value': e.value}}
            FOR e IN entries IF e.key SIMILAR TO '__meta_label_.+']
        || [{{'key': 'instance', 'value': address}}],
        lambda e: e.value IS NOT NULL AND NOT starts_with(e.key, '__')) AS written
    FROM targets),
settled AS (
    SELECT *, [[w FOR w IN written IF w.key = k][-1]
        FOR k IN list_sort(list_distinct([v.key FOR v IN written]))] AS kept
    FROM layered)
SELECT {_format_series_labels("kept")} AS series, metrics_path, ts, max(reading) AS reading
FROM settled GROUP BY 1, 2, 3"""

METRIC_ROLLUPS = f"""
SELECT resolution, metric, {window_start("ts", "width")} AS window_start,
    count(*) AS sample_count, min(reading) AS min_value, max(reading) AS max_value,
    sum(reading) AS sum_value, avg(reading) AS avg_value,
    list(reading ORDER BY reading)[(count(*) * 95 + 99) // 100] AS p95,
    list(reading ORDER BY reading)[(count(*) * 99 + 99) // 100] AS p99
FROM metric_samples,
    (VALUES ('1m', 60), ('5m', 300), ('1h', 3600), ('1d', 86400)) r(resolution, width)
WHERE isfinite(reading) GROUP BY 1, 2, 3"""

HOST_REPORT = f"""
SELECT {window_start("ts", 300)} AS window_start, l['host'] AS host,
    avg(reading) FILTER (metric = 'host_cpu_usage') AS avg_cpu,
    avg(reading) FILTER (metric = 'host_memory_usage') AS avg_memory,
    avg(reading) FILTER (metric = 'host_disk_usage') AS avg_disk,
    coalesce(sum(reading) FILTER (metric = 'host_network_in_bytes'), 0) AS network_in,
    coalesce(sum(reading) FILTER (metric = 'host_network_out_bytes'), 0) AS network_out,
    count(*) FILTER (metric = 'host_cpu_usage' AND reading >= 80) AS high_cpu,
    count(*) FILTER (metric = 'host_memory_usage' AND reading >= 90) AS high_memory,
    count(*) FILTER (metric = 'host_disk_usage' AND reading >= 85) AS high_disk,
    bool_or(metric = 'host_disk_usage' AND reading > 85) AS disk_alert
FROM {_deduplicated_samples("SIMILAR TO 'host_((cpu|memory|disk)_usage|network_(in|out)_bytes)'")}
WHERE host IS NOT NULL GROUP BY 1, 2"""

SUSTAINED_ALERTS = f"""
WITH checked AS (
    SELECT *, if(metric = 'up', reading = 0, reading > 10000) AS met
    FROM {_deduplicated_samples("IN ('up', 'consumer_lag_max')")}),
marked AS (
    SELECT *, lead(ts) OVER w AS next_ts,
        coalesce(lag(met) OVER w AND ts <= lag(ts) OVER w + INTERVAL 5 MINUTE, false) AS continues
    FROM checked WINDOW w AS (PARTITION BY metric, entries ORDER BY ts)),
runs AS (
    SELECT *, max(ts) FILTER (NOT continues) OVER (PARTITION BY metric, entries ORDER BY ts)
        AS pending_since
    FROM marked WHERE met)
SELECT if(metric = 'up', 'TargetDown', 'ConsumerLag') AS alert,
    {_format_series_labels("entries")} AS series, pending_since,
    if(metric = 'up', 'critical', 'warning') AS severity,
    min(ts) FILTER (ts >= pending_since + to_minutes(if(metric = 'up', 1, 5))) AS fired_at,
    if(max(next_ts) BETWEEN max(ts) + INTERVAL 1 MICROSECOND AND max(ts) + INTERVAL 5 MINUTE,
        max(next_ts), NULL) AS resolved_at
FROM runs GROUP BY metric, entries, pending_since HAVING fired_at IS NOT NULL"""

ALERT_ROUTES = f"""
WITH alerts AS (
    SELECT DISTINCT date_trunc('minute', ts) AS minute_start, {_LABEL_SET} AS entries,
        concat(labels['alertname']) AS alertname, concat(labels['namespace']) AS namespace,
        concat(labels['cluster']) AS cluster, concat(labels['service']) AS service,
        concat(labels['severity']) AS severity, concat(labels['team']) AS team
    FROM metric_samples WHERE metric = 'alert_firing' AND reading = 1),
routed AS (
    SELECT *, severity = 'warning' AND EXISTS (
            FROM alerts c WHERE c.severity = 'critical' AND c.minute_start = a.minute_start
                AND c.alertname = a.alertname AND c.namespace = a.namespace) AS muted,
        unnest(CASE WHEN severity = 'warning' THEN ['warning']
            WHEN severity = 'critical' AND team = 'platform' THEN ['critical', 'platform-team']
            WHEN severity = 'critical' THEN ['critical']
            WHEN team = 'platform' THEN ['platform-team'] ELSE ['default'] END) AS receiver
    FROM alerts a)
SELECT minute_start, receiver, alertname, cluster, service,
    count(*) FILTER (NOT muted) AS active_count, count(*) FILTER (muted) AS muted_count
FROM routed GROUP BY 1, 2, 3, 4, 5"""

POD_RECOMMENDATIONS = f"""
WITH used AS (
    SELECT l['namespace'] AS namespace, l['pod'] AS pod, eval_time,
        sum(rate) FILTER (metric LIKE '%cpu%') AS cores, sum(latest) FILTER (metric LIKE '%memory%') AS bytes
    FROM {_range_aggregates("IN ('container_cpu_usage_seconds_total', 'container_memory_usage_bytes')")}
    WHERE namespace IS NOT NULL AND pod IS NOT NULL GROUP BY ALL)
SELECT namespace, pod, list(cores ORDER BY cores NULLS LAST)[(95 * count(cores) + 99) // 100] AS cpu_p95,
    if(cpu_p95 IS NULL, NULL, least(greatest(cpu_p95, 0.1), 2)) AS cpu_request, 2 * cpu_request AS cpu_limit,
    max(bytes) AS memory_peak,
    if(memory_peak IS NULL, NULL, least(greatest(memory_peak, 2 ** 27), 2 ** 31)) AS memory_request,
    2 * memory_request AS memory_limit
FROM used GROUP BY 1, 2 HAVING count(cores) + count(bytes) > 0"""
