"""Brute-force DuckDB reference SQL for some of the queries, intended for small tables with unique ids."""

LINE_DEDUP_SQL = r"""
WITH split AS (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no FROM split),
placed AS (SELECT *, row_number() OVER (ORDER BY doc_id, line_no) AS place FROM lines),
firsts AS (
    SELECT line, length(line) AS chars, min(place) AS place FROM placed
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY line),
-- DuckDB's levenshtein counts bytes, so each pair is first spelled with one byte per character.
pairs AS (
    SELECT a.line, b.line AS other, least(a.chars // 12, b.chars // 12, 2) AS edits,
        array_to_string(list_distinct(string_split(a.line || b.line, '')), '') AS alphabet
    FROM firsts a JOIN firsts b ON b.chars BETWEEN a.chars - 2 AND a.chars + 2 AND b.place < a.place
    WHERE edits > 0),
bytes AS (SELECT string_agg(chr(code::INTEGER), '') AS codes FROM range(1, 128) t(code)),
near AS (
    SELECT line FROM pairs, bytes
    WHERE levenshtein(translate(line, alphabet, codes), translate(other, alphabet, codes)) <= edits),
judged AS (
    SELECT p.*, coalesce(f.place < p.place OR line IN (FROM near), false) AS removed
    FROM placed p LEFT JOIN firsts f USING (line))
SELECT doc_id, count(line) AS n_lines, count(*) FILTER (removed) AS n_removed,
    CASE WHEN count(line) > 0
        THEN coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT removed), '') END AS text
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

SUBSTRING_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS parts FROM documents),
words AS (SELECT doc_id, unnest(parts) AS word, generate_subscripts(parts, 1) AS word_no FROM split),
windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 35 THEN md5(string_agg(word, ' ') OVER ahead) END AS run
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY word_no ROWS BETWEEN 0 PRECEDING AND 34 FOLLOWING)),
counted AS (SELECT *, count(run) OVER (PARTITION BY run) > 1 AS repeats FROM windows),
judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY word_no ROWS 34 PRECEDING) AS removed
    FROM counted)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY word_no) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

TOP_DOCUMENTS_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents),
terms AS (
    SELECT is_item, id, term, count(*) AS tf FROM (
        SELECT is_item, id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM texts)
    GROUP BY ALL),
postings AS (
    SELECT id AS doc_id, term, tf, sum(tf) OVER (PARTITION BY id) AS n, count(*) OVER (PARTITION BY term) AS df
    FROM terms WHERE NOT is_item),
corpus AS (SELECT count(DISTINCT doc_id) AS docs, sum(tf) AS total FROM postings),
scores AS (
    SELECT q.id AS item_id, doc_id, sum(
        q.tf * floor(1000 * ln((2 * docs + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * p.tf // (1000 * p.tf + 12 * (75 + 25 * n * docs // total))))::BIGINT AS score
    FROM terms q JOIN postings p USING (term), corpus WHERE is_item GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20
"""
