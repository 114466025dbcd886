"""DuckDB SQL reference queries for the search jobs."""

from millrace.plans.catalog.sql import CATALOG_AFTER_OPERATIONS
from millrace.plans.shared_sql import terms

_TAGS = "array_to_string(tags, ' ')"
_FIELDS = {
    "name": terms("name"),
    "description": terms("description"),
    "brand": terms("brand"),
    "category": terms("category"),
    "tags": terms(_TAGS),
    "prefixes": f"""flatten(
        [[w[:n] FOR n IN range(2, least(length(w), 10) + 1)] FOR w IN {terms("name")}])""",
    "profile": terms(f"concat_ws(' ', name, category, brand, {_TAGS})"),
}

_FILTERS = """(q.category IS NULL OR q.category = p.category)
    AND (coalesce(len(brands), 0) = 0 OR list_contains(brands, brand))
    AND (price_min IS NULL OR price >= price_min) AND (price_max IS NULL OR price <= price_max)
    AND (in_stock IS NULL OR in_stock = is_available)"""


def _queries_cte(kind: str = "search") -> str:
    """Build the CTEs ``queries`` (tokenized into ``words``) and ``asked`` (one row per distinct query term)."""
    return f"""queries AS (
    SELECT *, {terms("query_text")} AS words,
        greatest(1, min_match_pct * len(list_distinct(words)) // 100) AS required
    FROM saved_searches WHERE kind = '{kind}'),
asked AS (SELECT search_id, required, unnest(list_distinct(words)) AS term FROM queries)"""


def _index_cte(*fields: str, source: str = "products") -> str:
    """Build the CTEs ``postings`` (with term statistics and BM25 weights) and ``vocabulary``."""
    tokenized_sql = " UNION ALL ".join(
        f"SELECT '{field}' AS field, product_id, {_FIELDS[field]} AS found FROM {source}"
        for field in fields
    )
    return f"""texts AS (
    SELECT *, count(*) OVER w AS n_docs, avg(len(found)) OVER w AS avg_len FROM ({tokenized_sql})
    WHERE len(found) > 0 WINDOW w AS (PARTITION BY field)),
counted AS (
    SELECT field, term, product_id, count(*)::INT AS tf, list(place ORDER BY place) AS positions,
        doc_len, count(*) OVER (PARTITION BY field, term) AS df, n_docs, avg_len
    FROM (
        SELECT * EXCLUDE (found), len(found)::INT AS doc_len, unnest(found) AS term,
            unnest(range(len(found)))::INT AS place
        FROM texts)
    GROUP BY field, term, product_id, doc_len, n_docs, avg_len),
postings AS (
    SELECT *, ln(1 + (n_docs - df + 0.5) / (df + 0.5)) AS idf,
        idf * 2.2 * tf / (tf + 0.3 + 0.9 * doc_len / avg_len) AS weight
    FROM counted),
vocabulary AS (SELECT DISTINCT field, term, df FROM postings)"""


def _edit_distance_cte(pairs_sql: str) -> str:
    """Build the CTE ``costs``: for each pair, the edit distance from ``a`` to every prefix of ``b``."""
    return f"""rows_so_far AS (
    SELECT DISTINCT a, b, 0 AS i, range(length(b) + 1) AS cells, []::BIGINT[] AS older
    FROM ({pairs_sql})
    UNION ALL
    SELECT a, b, i + 1,
        [list_min([entered[k + 1] + j - k FOR k IN range(j + 1)]) FOR j IN range(length(b) + 1)],
        cells
    FROM (
        SELECT *, [if(j = 0, i + 1, least(cells[j + 1] + 1, cells[j] + (a[i + 1] <> b[j])::INT,
                if(j > 1 AND i > 0 AND a[i + 1] = b[j - 1] AND a[i] = b[j], older[j - 1] + 1, NULL)))
            FOR j IN range(length(b) + 1)] AS entered
        FROM rows_so_far WHERE i < length(a) AND list_min(cells) <= 2)),
costs AS (SELECT a, b, cells FROM rows_so_far WHERE i = length(a))"""


def _allowed_edits(term: str) -> str:
    return f"CASE WHEN length({term}) <= 2 THEN 0 WHEN length({term}) <= 5 THEN 1 ELSE 2 END"


def _top_hits_sql(hits: str, by: str = "search_id") -> str:
    """Build a subquery that selects the top 10 hits per group by score."""
    return f"""(
    SELECT {by}, row_number() OVER (
            PARTITION BY {by} ORDER BY round(score, 6) DESC, product_id)::INT AS rank_no,
        product_id, score, count(*) OVER (PARTITION BY {by}) AS total_hits
    FROM {hits} QUALIFY rank_no <= 10)"""


# Prefilter candidate pairs: within edit distance 2, the lengths differ by at most 2
# and at most 2 characters of one term are absent from the other.
_WORD_PAIRS = """
    SELECT q.term AS a, v.term AS b FROM (SELECT DISTINCT term FROM asked) q, vocabulary v
    WHERE abs(length(a) - length(b)) <= 2 AND length(translate(a, b, '')) <= 2"""

_FUZZY_CANDIDATES = f"""{_edit_distance_cte(_WORD_PAIRS)},
near AS (
    SELECT a AS typed, field, term, df, cells[-1]::INT AS edits
    FROM costs JOIN vocabulary ON term = b WHERE edits <= 2)"""

_FUZZY_SCORES = f"""{_FUZZY_CANDIDATES},
expansions AS (
    FROM near WHERE edits <= {_allowed_edits("typed")}
    QUALIFY row_number() OVER (PARTITION BY field, typed ORDER BY edits, df DESC, term) <= 50),
fuzzy AS (
    SELECT search_id, field, product_id, sum(best) AS score
    FROM (
        SELECT search_id, field, product_id, typed, max(weight) AS best
        FROM expansions JOIN postings USING (field, term) JOIN asked ON asked.term = typed
        GROUP BY 1, 2, 3, 4)
    GROUP BY 1, 2, 3)"""

INDEX_POSTINGS = f"""
WITH {_index_cte("name", "description", "brand", "tags")}
SELECT * FROM counted"""

BM25_HITS = f"""
WITH {_queries_cte()}, {_index_cte("description")},
scored AS (
    SELECT search_id, product_id, sum(weight) AS score FROM asked JOIN postings USING (term)
    GROUP BY search_id, product_id, required HAVING count(*) >= required
    UNION ALL
    SELECT search_id, product_id, 1 FROM queries, products WHERE len(words) = 0)
SELECT * FROM {_top_hits_sql("scored")}"""

FUZZY_HITS = f"""
WITH RECURSIVE {_queries_cte()}, {_index_cte("name")}, {_FUZZY_SCORES}
SELECT * FROM {_top_hits_sql("fuzzy")}"""

MULTI_FIELD_HITS = f"""
WITH {_queries_cte()}, {_index_cte("name", "description", "tags")},
boosted AS (
    SELECT search_id, product_id, field, term,
        weight * CASE field WHEN 'name' THEN 3 WHEN 'description' THEN 2 ELSE 1 END AS w
    FROM asked JOIN postings USING (term)),
scored AS (
    SELECT search_id, product_id, unnest(['best_fields', 'most_fields']) AS mode,
        unnest([max(s) + 0.3 * (sum(s) - max(s)), sum(s)]) AS score
    FROM (SELECT search_id, product_id, field, sum(w) AS s FROM boosted GROUP BY 1, 2, 3)
    GROUP BY 1, 2
    UNION ALL
    SELECT search_id, product_id, 'cross_fields', sum(s)
    FROM (SELECT search_id, product_id, term, max(w) AS s FROM boosted GROUP BY 1, 2, 3)
    GROUP BY 1, 2)
SELECT * EXCLUDE (total_hits) FROM {_top_hits_sql("scored", "search_id, mode")}"""

COMPOUND_HITS = f"""
WITH {_index_cte("name", "description")},
clauses AS (
    SELECT product_id,
        greatest(2 * sum(weight) FILTER (field = 'name' AND term IN ('laptop', 'notebook')),
            sum(weight) FILTER (field = 'description' AND term IN ('laptop', 'notebook'))) AS must,
        2 * sum(weight) FILTER (field = 'description' AND term IN ('ssd', 'nvme')) AS disk
    FROM postings GROUP BY 1)
SELECT product_id, (disk IS NOT NULL)::INT + (discount_percentage IS NOT NULL)::INT AS should_count,
    (must + coalesce(disk, 0) + if(discount_percentage IS NULL, 0, 1.5))
        * if(category = 'refurbished', 0.5, 1) AS score
FROM products JOIN clauses USING (product_id)
WHERE must IS NOT NULL AND should_count > 0 AND price BETWEEN 1000000 AND 3000000
    AND is_available IS NOT false
    AND len([a FOR a IN attributes IF a.name = 'RAM' AND TRY_CAST(a.value AS DOUBLE) >= 16]) > 0"""

RESCORED_HITS = f"""
WITH {_index_cte("name")}
SELECT product_id, weight AS text_score,
    least(10, if(list_contains(tags, 'premium'), 2, 0)
        + coalesce(0.5 ** (((price::DOUBLE - 1500000) / 500000) ** 2), 1)
        + weight * coalesce(sales_count, 0) / 100
        + 0.1 * ('0x' || md5('10223:' || product_id)[:8])::BIGINT / 2 ** 32) AS boost,
    weight * boost AS score
FROM products JOIN postings USING (product_id) WHERE term = 'laptop' AND score >= 5"""

SIGNIFICANT_TAGS = f"""
WITH {_queries_cte()}, {_index_cte("name")},
best AS (
    SELECT search_id, product_id FROM asked JOIN postings USING (term) GROUP BY 1, 2
    QUALIFY row_number() OVER (
        PARTITION BY search_id ORDER BY round(sum(weight), 6) DESC, product_id) <= 200),
tagged AS (
    SELECT *, count(*) OVER (PARTITION BY tag) AS catalog_count
    FROM (SELECT product_id, unnest(list_distinct(tags)) AS tag FROM products)),
shares AS (
    SELECT search_id, tag, count(*) AS sample_count, catalog_count, count(*) / size AS f,
        catalog_count / (SELECT count(*) FROM products) AS b
    FROM (SELECT *, count(*) OVER (PARTITION BY search_id) AS size FROM best)
        JOIN tagged USING (product_id)
    GROUP BY search_id, tag, catalog_count, size)
SELECT search_id, row_number() OVER (
        PARTITION BY search_id ORDER BY round((f - b) * f / b, 6) DESC, tag)::INT AS rank_no,
    tag, sample_count, catalog_count, (f - b) * f / b AS score
FROM shares WHERE f > b QUALIFY rank_no <= 10"""

SHOP_SEARCH_PAGES = f"""
WITH RECURSIVE {_queries_cte()}, {_index_cte("name", "prefixes", "brand", "tags")}, {_FUZZY_SCORES},
hits AS (
    SELECT search_id, product_id,
        max(score * CASE field WHEN 'name' THEN 3 WHEN 'prefixes' THEN 2 ELSE 1 END) AS best
    FROM fuzzy GROUP BY 1, 2
    UNION ALL
    SELECT search_id, product_id, NULL FROM queries, products WHERE len(words) = 0),
phrased AS (
    SELECT search_id, product_id, 2 * sum(weight) AS bonus
    FROM asked JOIN postings USING (term) JOIN queries USING (search_id)
        JOIN texts USING (field, product_id)
    WHERE field = 'name'
        AND list_contains([found[i:i + len(words) - 1] FOR i IN range(1, doc_len + 1)], words)
    GROUP BY 1, 2),
scored AS (
    SELECT search_id, sort_by, greatest(page_no, 1) AS page, p.*,
        coalesce((best + coalesce(bonus, 0) + if(brand = query_text, 1.5, 0))
            * (log10(1 + 0.001::DOUBLE * greatest(sales_count, 0))
                + (1.2 * greatest(rating, 0)) ** 2
                + greatest(coalesce(boost_score, 1), 0)), 1) AS score
    FROM hits LEFT JOIN phrased USING (search_id, product_id) JOIN queries q USING (search_id)
        JOIN products p USING (product_id)
    WHERE {_FILTERS})
SELECT search_id, row_number() OVER (PARTITION BY search_id ORDER BY
        CASE sort_by WHEN 'price_asc' THEN -price WHEN 'price_desc' THEN price
            WHEN 'newest' THEN epoch_us(created_at) WHEN 'bestseller' THEN sales_count
            WHEN 'rating' THEN rating ELSE round(score, 6) END DESC NULLS LAST,
        if(sort_by = 'rating', review_count, NULL) DESC NULLS LAST, product_id)::INT AS rank_no,
    product_id, score, count(*) OVER (PARTITION BY search_id) AS total_hits
FROM scored QUALIFY (rank_no + 19) // 20 = page"""

SEARCH_FACETS = f"""
WITH {_queries_cte()},
results AS (
    SELECT search_id, p.* FROM queries q,
        (SELECT *, {terms(f"concat_ws(' ', name, brand, {_TAGS})")} AS found FROM products) p
    WHERE (len(words) = 0 OR list_has_any(words, found)) AND {_FILTERS}),
spread AS (
    SELECT search_id, unnest(['category', 'brand', 'price_range', 'total']) AS facet,
        unnest([category, brand,
            CASE WHEN price < 100000 THEN '0-100000' WHEN price < 500000 THEN '100000-500000'
                WHEN price < 1000000 THEN '500000-1000000' WHEN price >= 1000000 THEN '1000000+' END,
            'all']) AS bucket,
        product_id, price::DOUBLE AS price
    FROM results
    UNION ALL
    SELECT search_id, unnest(['total', 'price_range', 'price_range', 'price_range', 'price_range']),
        unnest(['all', '0-100000', '100000-500000', '500000-1000000', '1000000+']), NULL, NULL
    FROM queries)
SELECT search_id, facet, bucket, count(product_id) AS doc_count, min(price) AS min_price,
    max(price) AS max_price, sum(price) AS sum_price, avg(price) AS avg_price
FROM spread WHERE bucket IS NOT NULL GROUP BY 1, 2, 3
QUALIFY row_number() OVER (PARTITION BY search_id, facet ORDER BY doc_count DESC, bucket) <= 20"""

HIGHLIGHTED_HITS = rf"""
WITH {_queries_cte()},
split AS (
    SELECT product_id, description, {terms("concat_ws(' ', name, description)")} AS found,
        flatten([[s[i:i + 149] FOR i IN range(1, length(s) + 1, 150)] FOR s IN string_split(
            regexp_replace(coalesce(description, ''), '([.!?]) ', '\1' || chr(1), 'g'), chr(1))])
            AS pieces
    FROM products),
chosen AS (
    SELECT *, [p FOR p IN pieces IF list_has_any({terms("p")}, words)][:3] AS best
    FROM queries, split WHERE len(words) > 0 AND list_has_all(found, words))
SELECT search_id, product_id, len(best) > 0 AS matched,
    CASE WHEN len(best) > 0 THEN [array_to_string(
            [if(list_contains(words, lower(r)), '<mark>' || r || '</mark>', r)
                FOR r IN regexp_extract_all(p, '(?s)[\p{{L}}\p{{N}}]+|.')], '') FOR p IN best]
        WHEN description <> '' THEN [description[:150]] ELSE [] END AS fragments
FROM chosen"""

PHRASE_HITS = f"""
WITH RECURSIVE {_queries_cte()}, {_index_cte("description")},
spots AS MATERIALIZED (SELECT product_id, term, unnest(positions) AS p FROM postings),
placements AS (
    SELECT search_id, product_id, words, [p] AS taken, p::BIGINT AS low, p::BIGINT AS high
    FROM queries JOIN spots ON term = words[1] WHERE len(words) > 1
    UNION ALL
    SELECT search_id, s.product_id, words, list_append(taken, p),
        least(low, p - len(taken)) AS new_low, greatest(high, p - len(taken)) AS new_high
    FROM placements s JOIN spots n ON n.product_id = s.product_id AND term = words[len(taken) + 1]
    WHERE NOT list_contains(taken, p) AND new_high - new_low <= 2)
SELECT search_id, product_id, min(high - low)::INT AS slop FROM placements
WHERE len(taken) = len(words) GROUP BY 1, 2"""

PHRASE_PREFIX_HITS = f"""
WITH {_queries_cte("prefix")}, {_index_cte("name")},
expanded AS (
    SELECT search_id, term, list_append(words[:len(words) - 1], term) AS phrase
    FROM queries JOIN vocabulary ON starts_with(term, words[-1])
    QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY term) <= 10),
starts AS (
    SELECT *, list_position(
        [found[i:i + len(phrase) - 1] FOR i IN range(1, len(found) + 1)], phrase) - 1 AS p
    FROM expanded JOIN postings USING (term) JOIN texts USING (product_id))
SELECT search_id, product_id, min(p)::INT AS start_position, arg_min(term, p) AS completed_term
FROM starts WHERE p >= 0 GROUP BY 1, 2"""

RANKED_PHRASE_HITS = f"""
WITH {_index_cte("name", "description")},
queries AS (SELECT search_id, kind, {terms("query_text")} AS words FROM saved_searches),
phrases AS (
    SELECT search_id, words AS phrase FROM queries WHERE kind = 'search'
    UNION ALL
    SELECT search_id, list_append(words[:len(words) - 1], term)
    FROM queries JOIN (SELECT DISTINCT term FROM vocabulary) ON starts_with(term, words[-1])
    WHERE kind = 'prefix' QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY term) <= 10),
earliest AS (
    SELECT search_id, field, product_id, phrase,
        list_min([p FOR p IN positions IF found[p + 1:p + len(phrase)] = phrase]) AS first_at
    FROM phrases JOIN postings ON term = phrase[1] JOIN texts USING (field, product_id)
    WHERE first_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY search_id, field, product_id ORDER BY first_at) = 1),
scored AS (
    SELECT search_id, product_id, max(s * if(field = 'name', 3, 2)) AS score
    FROM (
        SELECT search_id, product_id, field, sum(weight) AS s
        FROM earliest JOIN postings USING (field, product_id) WHERE list_contains(phrase, term)
        GROUP BY 1, 2, 3)
    GROUP BY 1, 2)
SELECT * EXCLUDE (total_hits) FROM {_top_hits_sql("scored")}"""

COMPLETIONS = f"""
WITH RECURSIVE {_queries_cte("prefix")},
names AS (
    SELECT array_to_string({terms("name")}, ' ') AS b,
        max(coalesce(sales_count, 0))::BIGINT AS weight
    FROM products GROUP BY 1),
typed AS (SELECT search_id, array_to_string(words, ' ') AS a FROM queries WHERE len(words) > 0),
{_edit_distance_cte("SELECT a, b FROM typed JOIN names ON a[1] = b[1]")}
SELECT search_id, row_number() OVER (
        PARTITION BY search_id ORDER BY list_min(cells), weight DESC, b)::INT AS rank_no,
    b AS suggestion, list_min(cells)::INT AS edits, weight
FROM costs JOIN typed USING (a) JOIN names USING (b)
WHERE edits <= {_allowed_edits("a")} QUALIFY rank_no <= 5"""

TERM_SUGGESTIONS = f"""
WITH RECURSIVE {_queries_cte()}, {_index_cte("name")}, {_FUZZY_CANDIDATES}
SELECT search_id, typed AS term, mode, row_number() OVER (
        PARTITION BY search_id, typed, mode ORDER BY edits, n.df DESC, n.term)::INT AS rank_no,
    n.term AS suggestion, edits, n.df
FROM near n JOIN asked ON asked.term = typed LEFT JOIN vocabulary own ON own.term = typed,
    unnest(['always', 'popular', 'missing']) modes(mode)
WHERE length(typed) >= 4 AND edits > 0 AND typed[1] = n.term[1]
    AND (mode = 'always' OR own.df IS NULL OR (mode = 'popular' AND n.df > own.df))
QUALIFY rank_no <= 5"""

PHRASE_SUGGESTIONS = f"""
WITH RECURSIVE {_queries_cte()}, {_index_cte("name")}, {_FUZZY_CANDIDATES},
choices AS MATERIALIZED (
    SELECT typed, term FROM near WHERE edits > 0 AND typed[1] = term[1]
    QUALIFY row_number() OVER (PARTITION BY typed ORDER BY edits, df DESC, term) <= 5
    UNION SELECT term, term FROM asked),
pairs AS MATERIALIZED (
    SELECT found[i] AS one, found[i + 1] AS two, count(*) AS seen
    FROM (SELECT found, unnest(range(1, len(found))) AS i FROM texts) GROUP BY 1, 2),
growing AS (
    SELECT search_id, words, []::VARCHAR[] AS phrase, 0 AS changed_terms, 1::DOUBLE AS score
    FROM queries WHERE len(words) > 1
    UNION ALL
    SELECT search_id, words, list_append(phrase, term), changed_terms + (term <> typed)::INT,
        score * (1 + coalesce(seen, 0))
    FROM growing JOIN choices ON typed = words[len(phrase) + 1]
        LEFT JOIN pairs ON one = phrase[-1] AND two = term
    WHERE changed_terms < 2 OR term = typed),
kept AS (
    SELECT *, array_to_string(phrase, ' ') AS suggestion FROM growing WHERE len(phrase) = len(words)
    QUALIFY changed_terms > 0 AND score > 1
        AND 2 * score > max(score) FILTER (changed_terms = 0) OVER (PARTITION BY search_id))
SELECT search_id, row_number() OVER (
        PARTITION BY search_id ORDER BY score DESC, changed_terms, suggestion)::INT AS rank_no,
    suggestion, changed_terms, score,
    EXISTS (FROM texts WHERE list_has_all(found, phrase)) AS has_hits
FROM kept QUALIFY rank_no <= 3"""

SIMILAR_PRODUCTS = f"""
WITH {_index_cte("profile")},
keywords AS (
    SELECT search_id, like_product_id, term
    FROM saved_searches JOIN postings ON product_id = like_product_id
    WHERE kind = 'similar' AND df > 1
    QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY tf * idf DESC, term) <= 12),
scored AS (
    SELECT search_id, product_id, sum(weight) AS score FROM keywords JOIN postings USING (term)
    WHERE product_id <> like_product_id GROUP BY 1, 2)
SELECT * EXCLUDE (total_hits) FROM {_top_hits_sql("scored")}"""

# Exact scores for all product pairs, used as ground truth for the approximate recommendations.
PRODUCT_PAIR_SCORES = f"""
WITH {_index_cte("profile")},
keywords AS (
    SELECT product_id AS source, term FROM postings WHERE df > 1
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY tf * idf DESC, term) <= 12)
SELECT source AS product_id, postings.product_id AS similar_id, sum(weight) AS score
FROM keywords JOIN postings USING (term) WHERE source <> postings.product_id GROUP BY 1, 2"""

LOG_MATCHES = f"""
WITH {_queries_cte("log")}
SELECT log_id, search_id, len(list_intersect(words, found))::INT AS matched_terms
FROM (SELECT log_id, {terms("message")} AS found FROM service_logs), queries
WHERE matched_terms >= required"""

LOG_HITS = f"""
SELECT search_id,
    row_number() OVER (PARTITION BY search_id ORDER BY ts DESC, log_id DESC)::INT AS rank_no,
    log_id, ts, level, service, count(*) OVER (PARTITION BY search_id) AS total_hits
FROM ({LOG_MATCHES}) JOIN service_logs USING (log_id)
WHERE ts >= TIMESTAMPTZ '2024-04-23 15:00:00+00' AND ts < TIMESTAMPTZ '2024-05-01 15:00:00+00'
QUALIFY rank_no <= 100"""

CURRENT_POSTINGS = f"""
WITH changed AS (FROM ({CATALOG_AFTER_OPERATIONS}) WHERE present), {_index_cte("name", "category", source="changed")}
SELECT field, term, product_id, positions, doc_len, df, n_docs, avg_len FROM postings"""
