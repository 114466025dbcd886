"""DuckDB SQL reference queries for the text jobs."""

from millrace.plans.shared_sql import terms


def _normalized_terms(expr: str) -> str:
    return f"[nfc_normalize(strip_accents(w)) FOR w IN {terms(expr)}]"


CLEAN_TEXTS = r"""
WITH texts AS (
    SELECT 'pages' AS source, page_id::VARCHAR AS doc_id, html AS t FROM pages
    UNION ALL SELECT 'products', product_id, description FROM products),
steps AS (
    SELECT *,
        regexp_replace(t,
            '(?is)<!--.*?-->|<script\b[^>]*>.*?</script\s*>|<style\b[^>]*>.*?</style\s*>', ' ', 'g')
            AS visible,
        regexp_replace(visible,
            '(?i)<(/?[bi][^>]+|[ac-hj-z!][^>]*|/[^bi>][^>]*|/)>', ' ', 'g') AS untagged,
        replace(replace(replace(replace(replace(replace(replace(untagged, '&lt;', '<'),
            '&gt;', '>'), '&quot;', '"'), '&copy;', chr(169)), '&middot;', chr(183)),
            '&nbsp;', ' '), '&amp;', '&') AS decoded,
        replace(replace(replace(replace(decoded, chr(128522), 'happy'), chr(128546), 'sad'),
            chr(10084) || chr(65039), 'love'), chr(128077), 'good') AS worded
    FROM texts)
SELECT source, doc_id, trim(regexp_replace(
    regexp_replace(worded, '(\d{3})-(\d{4})-(\d{4})', '\1\2\3', 'g'), '[[:space:]]+', ' ', 'g'), ' ')
    AS clean_text
FROM steps"""

ANALYZED_TERMS = f"""
WITH tokens AS (
    SELECT product_id, unnest(found) AS term, unnest(range(len(found))) AS p
    FROM (SELECT product_id, {_normalized_terms("description")} AS found FROM products)),
kept AS (FROM tokens WHERE term NOT IN (SELECT term FROM text_rules WHERE kind = 'stop')),
synonyms AS (FROM text_rules WHERE kind = 'synonym'),
expanded AS (
    SELECT product_id, p, if(rule_id IS NULL, term, replacement) AS word
    FROM kept LEFT JOIN synonyms USING (term)
    UNION ALL
    SELECT a.product_id, a.p, replacement
    FROM kept a JOIN kept b ON b.product_id = a.product_id AND b.p = a.p + 1
        JOIN synonyms s ON s.term = a.term || ' ' || b.term),
stems AS (
    SELECT word, if(rule_id IS NULL, word, concat(word[:length(word) - length(term)], replacement))
        AS stem
    FROM (SELECT DISTINCT word FROM expanded) LEFT JOIN (FROM text_rules WHERE kind = 'suffix')
        ON ends_with(word, term) AND length(word) - length(term) >= 3
    QUALIFY row_number() OVER (PARTITION BY word ORDER BY length(term) DESC, rule_id) = 1)
SELECT product_id, stem AS term, min(p)::INT AS first_position
FROM expanded JOIN stems USING (word) WHERE length(stem) BETWEEN 2 AND 10 GROUP BY 1, 2"""

GRAM_VOCABULARY = f"""
WITH tokens AS (
    SELECT doc_id, unnest(found) AS w, unnest(found[2:]) AS w2, unnest(found[3:]) AS w3
    FROM (SELECT doc_id, {terms("text")} AS found FROM documents)),
grams AS (
    SELECT 'shingle' AS kind, doc_id,
        unnest([w, w || ' ' || w2, w || ' ' || w2 || ' ' || w3]) AS gram
    FROM tokens
    UNION ALL
    SELECT 'ngram', doc_id, unnest([w[i:i + 2] FOR i IN range(1, length(w) - 1)]
        || [w[i:i + 3] FOR i IN range(1, length(w) - 2)])
    FROM tokens
    UNION ALL
    SELECT 'edge', doc_id, unnest([w[:n] FOR n IN range(2, least(length(w), 10) + 1)]) FROM tokens)
SELECT kind, gram, count(*) AS occurrences, count(DISTINCT doc_id) AS doc_count
FROM grams WHERE gram IS NOT NULL GROUP BY 1, 2 HAVING doc_count >= 2"""

KOREAN_TOKENS = r"""
WITH RECURSIVE words AS MATERIALIZED (
    SELECT product_id, unnest(found) AS word, unnest(range(len(found)))::INT AS word_no
    FROM (SELECT *, regexp_extract_all(description, '[\p{L}\p{N}]+') AS found FROM products)),
cuts AS (
    SELECT DISTINCT word, -1 AS segment_no, word AS rest, NULL::VARCHAR AS tag,
        []::VARCHAR[] AS tokens
    FROM words WHERE regexp_matches(word, '[가-힣\p{Han}]')
    UNION ALL
    SELECT word, segment_no + 1, coalesce(rest[length(term) + 1:], ''),
        if(term IS NULL, 'UNKNOWN', d.tag),
        list_prepend(coalesce(replacement, lower(coalesce(term, rest))), pieces)
    FROM cuts LEFT JOIN (FROM text_rules WHERE kind = 'morpheme' AND term <> '') d
        ON rest[1] = term[1] AND starts_with(rest, term)
    WHERE rest <> ''
    QUALIFY row_number() OVER (PARTITION BY word ORDER BY length(term) DESC, rule_id) = 1)
FROM (
    SELECT product_id, word_no, segment_no, unnest(range(len(tokens)))::INT AS piece_no,
        unnest(tokens) AS token, tag
    FROM words JOIN cuts USING (word))
WHERE token IS NOT NULL AND coalesce(tag, '') NOT IN ('E', 'IC', 'J', 'MAG', 'MAJ', 'MM', 'SP',
    'SSC', 'SSO', 'SC', 'SE', 'XPN', 'XSA', 'XSN', 'XSV', 'UNA', 'NA', 'VSV')"""

DUPLICATE_NAMES = f"""
SELECT *, count(*) OVER w AS group_size, min(product_id) OVER w AS first_product_id
FROM (
    SELECT product_id, array_to_string(list_sort(list_distinct({_normalized_terms("name")})), ' ')
        AS fingerprint
    FROM products)
WHERE fingerprint <> '' WINDOW w AS (PARTITION BY fingerprint) QUALIFY group_size > 1"""

EMAIL_TERMS = r"""
SELECT doc_id, address, split_part(address, '@', 1) AS local_part,
    split_part(split_part(address, '@', 2), '.', 1) AS domain_name,
    split_part(address, '@', 2) AS domain, count(*) AS occurrences
FROM (
    SELECT doc_id, lower(unnest(
        regexp_extract_all(text, '[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+'))) AS address
    FROM documents)
GROUP BY 1, 2"""
