"""DuckDB SQL reference queries for the login jobs."""

from millrace.plans.shared_sql import EVENTS, window_start

_LOGINS = f"""(
    SELECT *, {window_start("ts", 900)} AS bucket_start FROM {EVENTS}
    WHERE event_type = 'login' AND user_id IS NOT NULL)"""

FAILED_LOGINS = f"""
SELECT date_trunc('hour', ts) AS hour_start, user_id, count(*) AS failures, min(ts) AS first_at,
    max(ts) AS last_at
FROM {EVENTS} WHERE event_type = 'authentication_failed' AND user_id IS NOT NULL GROUP BY 1, 2"""

LOGIN_COUNT_SCORES = f"""
SELECT *,
    coalesce((login_count - avg(login_count) OVER ())
        / nullif(stddev_pop(login_count) OVER (), 0), 0) AS score,
    round(score, 9) > 3 AS anomalous
FROM (SELECT user_id, bucket_start, count(*) AS login_count FROM {_LOGINS} GROUP BY 1, 2)"""

LOGIN_SOURCE_SCORES = f"""
WITH logins AS (FROM {_LOGINS} WHERE source_ip IS NOT NULL)
SELECT source_ip, count(DISTINCT user_id) AS user_count, count(*) AS login_count,
    min(ts) AS first_seen,
    -ln(count(DISTINCT user_id) / (SELECT count(DISTINCT user_id) FROM logins)) AS score
FROM logins GROUP BY 1"""

LOGIN_HOUR_SCORES = f"""
SELECT event_id, user_id, hour(ts)::INT AS hour_of_day,
    (count(*) OVER (PARTITION BY hour(ts)) + 1) / (count(*) OVER () + 24) AS hour_share,
    -ln(hour_share) AS score
FROM {_LOGINS}"""

LOGIN_ANOMALIES = f"""
WITH dated AS (
    SELECT *, ts::DATE AS day, min(ts::DATE) OVER (PARTITION BY user_id) < day AS known,
        known AND source_ip IS NOT NULL
            AND min(ts::DATE) OVER (PARTITION BY user_id, source_ip) = day AS moved
    FROM {_LOGINS}),
origins AS (
    SELECT day, bucket_start, user_id, source_ip, country, known, moved, count(*) AS n
    FROM dated GROUP BY ALL),
buckets AS (
    SELECT *, hour(bucket_start) AS h, sum(n) OVER w::BIGINT AS logins FROM origins
    WINDOW w AS (PARTITION BY bucket_start, user_id)
    QUALIFY row_number() OVER (
        w ORDER BY moved DESC, n DESC, source_ip DESC NULLS LAST, country DESC NULLS LAST) = 1),
totals AS (
    SELECT day, h, count(*) AS buckets, sum(logins) AS logins, sum(known::INT) AS known,
        sum(moved::INT) AS moved
    FROM buckets GROUP BY 1, 2),
learned AS (
    SELECT d.day, hours.h, sum(buckets) AS seen, sum(if(t.h = hours.h, buckets, 0)) AS in_hour,
        (sum(logins) - seen + 1) / (sum(logins) + 2) AS again,
        (sum(moved) + 1) / (sum(known) + 2) AS moving
    FROM (SELECT DISTINCT day FROM totals) d JOIN totals t ON t.day < d.day, range(24) hours(h)
    GROUP BY 1, 2 HAVING seen >= 20),
models AS (
    SELECT *, sum(in_hour + 1) OVER (PARTITION BY day ORDER BY in_hour) / (seen + 24) AS quiet
    FROM learned),
findings AS (
    SELECT bucket_start, user_id, source_ip, country, logins,
        unnest(['high_count', 'new_source', 'time_of_day']) AS detector,
        -unnest([(logins - 1) * log10(again), if(moved, log10(moving), 0), log10(quiet)]) AS score
    FROM buckets JOIN models USING (day, h))
SELECT row_number() OVER (ORDER BY round(score, 9) DESC, bucket_start, user_id, detector)
    AS rank_no, *
FROM findings WHERE score > -log10(0.05::DOUBLE)"""

FAILURE_STREAKS = f"""
WITH attempts AS (
    SELECT user_id, event_type,
        count(*) FILTER (event_type = 'login') OVER (PARTITION BY user_id ORDER BY ts, event_id) AS logins
    FROM {EVENTS} WHERE event_type IN ('login', 'authentication_failed') AND user_id IS NOT NULL),
streaks AS (
    SELECT user_id, logins, count(*) AS attempts, count(*) FILTER (event_type <> 'login') AS failures
    FROM attempts GROUP BY ALL)
SELECT user_id, sum(attempts)::BIGINT AS attempts, max(failures) AS longest_streak,
    arg_max(failures, logins) AS current_streak
FROM streaks GROUP BY user_id"""
