"""DuckDB SQL reference queries for the profile jobs."""

from millrace.plans.shared_sql import CURRENT_PROFILES

CURRENT_USERS = f"""
SELECT user_id, change_id, changed_at, username, email, loyalty_level, region, registered_at
FROM {CURRENT_PROFILES}"""

PROFILE_CHANGES = f"""
WITH earlier AS (
    FROM user_profiles WHERE changed_at < TIMESTAMPTZ '2024-02-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, change_id DESC) = 1
        AND deleted IS NOT TRUE)
SELECT user_id,
    CASE WHEN b.change_id IS NULL THEN 'INSERT' WHEN a.change_id IS NULL THEN 'DELETE'
        ELSE 'UPDATE' END AS operation,
    b.username AS before_username, b.email AS before_email,
    b.loyalty_level AS before_loyalty_level, b.monthly_spend AS before_monthly_spend,
    a.username AS after_username, a.email AS after_email,
    a.loyalty_level AS after_loyalty_level, a.monthly_spend AS after_monthly_spend
FROM earlier b FULL JOIN {CURRENT_PROFILES} a USING (user_id)
WHERE operation <> 'UPDATE' OR b.username IS DISTINCT FROM a.username
    OR b.email IS DISTINCT FROM a.email OR b.loyalty_level IS DISTINCT FROM a.loyalty_level
    OR b.monthly_spend IS DISTINCT FROM a.monthly_spend"""

# The outer translate call maps each letter to its Soundex digit, or to 0 if it has none.
PHONETIC_NAME_MATCHES = f"""
WITH words AS (
    SELECT user_id, username, unnest(found) AS word, generate_subscripts(found, 1) AS n
    FROM (
        SELECT *, [upper(w) FOR w IN regexp_extract_all(strip_accents(username), '[A-Za-z]+')]
            AS found
        FROM {CURRENT_PROFILES})),
coded AS (
    SELECT *, translate(word[1] || translate(word[2:], 'HW', ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', '01230120022455012623010202') AS d
    FROM words),
keyed AS (
    SELECT user_id, username, string_agg(rpad(concat(word[1], array_to_string(
        [d[i] FOR i IN range(2, length(d) + 1) IF d[i] NOT IN ('0', d[i - 1])], '')), 4, '0'),
        ' ' ORDER BY n) AS sound_key
    FROM coded GROUP BY 1, 2)
SELECT *, count(*) OVER w AS group_size, count(DISTINCT username) OVER w AS spellings
FROM keyed WINDOW w AS (PARTITION BY sound_key) QUALIFY group_size > 1"""
