"""Matching and ranking for batches of search queries.

Queries are DataFrames with a ``search_id`` and an array of ``terms``; some operators also read
``required``, the minimum number of distinct terms a document must match. Postings are partitioned by
document rather than by term, so common terms cause no skew and scores are summed without another shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_max,
    array_prepend,
    array_remove,
    array_size,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    nullif,
    size,
    substring,
    when,
)

from millrace.functions.columns import (
    explode_key_values,
    or_zero,
    sum_columns,
    with_column_evaluated_once,
)
from millrace.functions.scoring import idf, bm25_tf_saturation
from millrace.functions.text import auto_fuzziness
from millrace.operators.index import MATCH_ALL, Index
from millrace.operators.ranking import top_k_per_group
from millrace.operators.spelling import edit_distance_order, fuzzy_match_terms
from millrace.sources.scratch import (
    broadcast_if_few_rows,
    broadcast_if_small,
    materialize,
)


def best_first(doc_id: str) -> list[Column]:
    """Return the sort order for hits: score descending, then document id.

    Scores are rounded to six decimals so that floating-point summation order cannot break a tie.
    """
    return [floor(col("score") * 1e6 + 0.5).desc(), col(doc_id)]


def default_to_match_all(queries: DataFrame) -> DataFrame:
    """Make queries without terms match every document with a score of 1."""
    terms = when(size("terms") > 0, col("terms")).otherwise(array(lit(MATCH_ALL)))
    return queries.withColumn("terms", terms)


def explode_query_terms(queries: DataFrame, *columns: str) -> DataFrame:
    """Return one row per query and distinct ``term``."""
    return queries.select(
        "search_id", *columns, explode(array_distinct("terms")).alias("term")
    )


def match_documents(
    docs: DataFrame, terms: Column, doc_cols: Sequence[str], queries: DataFrame
) -> DataFrame:
    """Return the unranked documents that match at least ``required`` query terms, with ``matched_terms``.

    ``doc_cols`` lists the document columns to return and must include the document id.
    """
    doc_terms = array_prepend(array_distinct(coalesce(terms, array())), MATCH_ALL)
    query_terms = broadcast_if_few_rows(explode_query_terms(queries, "required"))
    matches = docs.select(*doc_cols, explode(doc_terms).alias("term")).join(
        query_terms, "term"
    )
    match_counts = matches.groupBy("search_id", "required", *doc_cols).agg(
        count("*").cast("int").alias("matched_terms")
    )
    return match_counts.where(col("matched_terms") >= col("required")).drop("required")


def _with_idf(index: Index, terms: DataFrame) -> DataFrame:
    """Add field statistics and ``idf`` to rows with ``field``, ``term`` and ``df``."""
    term_stats = terms.join(index.fields, "field", "left")
    return materialize(term_stats.withColumn("idf", idf(col("df"), col("n_docs"))))


def query_term_statistics(
    index: Index, queries: DataFrame, fields: Sequence[str], *columns: str
) -> DataFrame:
    """Materialize one row per query, field and term, with the statistics that ``score_postings`` needs."""
    index = index.only(*fields)
    query_terms = explode_query_terms(queries, *columns).withColumn(
        "field", explode(lit(list(fields)))
    )
    return _with_idf(index, query_terms.join(index.terms, ["field", "term"], "left"))


def score_postings(
    index: Index, term_stats: DataFrame, hits: DataFrame | None = None
) -> DataFrame:
    """Join term statistics to their postings and add the BM25 ``weight``.

    If a materialized ``hits`` DataFrame is given, only the postings of those hits are scored.
    """
    join_keys = ["field", "term"]
    postings = index.postings_for(term_stats).drop("positions", "bucket")
    term_stats = broadcast_if_small(term_stats)
    if hits is None:
        joined = (
            postings.join(term_stats, join_keys, "left_semi")
            .repartition(index.doc_id)
            .join(term_stats, join_keys)
        )
    else:
        joined = postings.join(broadcast_if_small(hits), index.doc_id).join(
            term_stats, ["search_id", *join_keys]
        )
    weight = col("idf") * bm25_tf_saturation(col("tf"), col("doc_len"), col("avg_len"))
    return joined.withColumn(
        "weight", when(col("term") == MATCH_ALL, 1.0).otherwise(weight)
    )


def term_weights(
    index: Index, queries: DataFrame, fields: Sequence[str], *columns: str
) -> DataFrame:
    """Return the BM25 weight for each query, field, term and matching document."""
    return score_postings(
        index.only(*fields), query_term_statistics(index, queries, fields, *columns)
    )


def sum_term_weights(weights: DataFrame, doc_id: str) -> DataFrame:
    """Sum one field's ``term_weights`` for the documents that match at least ``required`` terms."""
    scored = weights.groupBy("search_id", "required", doc_id).agg(
        F.sum("weight").alias("score"), count("*").alias("held")
    )
    return scored.where(col("held") >= col("required")).select(
        "search_id", doc_id, "score"
    )


def explode_query_words(queries: DataFrame) -> DataFrame:
    """Return one row per query and distinct word, in the ``typed`` column."""
    return explode_query_terms(queries).withColumnRenamed("term", "typed")


def fuzzy_expansions(
    index: Index, queries: DataFrame, max_expansions: int = 50, prefix_length: int = 0
) -> DataFrame:
    """Return the closest indexed terms within the allowed edit distance, per field and ``typed`` query word.

    The first ``prefix_length`` characters must match exactly.
    """
    candidates = fuzzy_match_terms(
        explode_query_words(queries), index.terms, auto_fuzziness("typed")
    )
    if prefix_length:
        candidates = candidates.where(
            substring("term", 1, prefix_length) == substring("typed", 1, prefix_length)
        )
    return top_k_per_group(
        candidates, ["field", "typed"], edit_distance_order(), max_expansions
    ).drop("rank_no")


def word_scores(
    index: Index,
    queries: DataFrame,
    expansions: DataFrame,
    score_exprs: Mapping[str, Column],
) -> DataFrame:
    """Sum the score of each query word's best expansion, per query and document.

    ``score_exprs`` maps each output column to an expression that scores one expansion from its ``weight``,
    ``field`` and ``edits``. A word is scored once per document, however many queries use it.
    """
    max_scores = (F.max(expr).alias(name) for name, expr in score_exprs.items())
    scored_words = (
        score_postings(index, _with_idf(index, expansions))
        .groupBy(index.doc_id, "typed")
        .agg(*max_scores)
    )
    hits = scored_words.join(
        broadcast_if_few_rows(explode_query_words(queries)), "typed"
    ).groupBy("search_id", index.doc_id)
    return hits.agg(*(F.sum(name).alias(name) for name in score_exprs))


def boosted_field_scores(boosts: Mapping[str, float]) -> dict[str, Column]:
    """Build one boosted score expression per field, for use with ``word_scores``."""
    return {
        name: when(col("field") == name, col("weight") * boost)
        for name, boost in boosts.items()
    }


def multi_field_scores(
    index: Index, queries: DataFrame, boosts: Mapping[str, float], tie_breaker: float
) -> DataFrame:
    """Score documents across several boosted fields, returning one row per hit and ``mode``.

    ``best_fields`` uses the best field plus ``tie_breaker`` times the others, ``most_fields`` sums
    all fields, and ``cross_fields`` uses the best field for each term.
    """
    index = index.only(*boosts)
    field_scores = boosted_field_scores(boosts)
    exact_terms = index.terms.join(
        explode_query_terms(queries), "term", "left_semi"
    ).withColumn("typed", col("term"))
    hits = word_scores(
        index,
        queries,
        exact_terms,
        field_scores | {"_crossed": coalesce(*field_scores.values())},
    )
    max_score = array_max(array(*field_scores))
    total_score = sum_columns(map(or_zero, field_scores))
    scores_by_mode = {
        "best_fields": max_score + tie_breaker * (total_score - max_score),
        "most_fields": total_score,
        "cross_fields": col("_crossed"),
    }
    return hits.select(
        "search_id", index.doc_id, explode_key_values(scores_by_mode, "mode", "score")
    )


def with_text_scores(
    docs: DataFrame,
    corpus: DataFrame,
    terms: Column,
    clauses: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Add a BM25 score column per clause of literal words, with 0 for documents that match none of them.

    A single search needs no index and no shuffle: the statistics come from one pass over ``corpus``,
    and ``docs``, which may already be filtered, are scored row by row.
    """
    words = sorted({word for clause in clauses.values() for word in clause})
    doc_len = nullif(array_size("_terms"), lit(0))
    doc_freq_aggs = (count_if(array_contains("_terms", word)) for word in words)
    corpus_stats = with_column_evaluated_once(corpus, "_terms", terms).agg(
        count(doc_len), avg(doc_len), *doc_freq_aggs
    )
    n_docs, avg_len, *doc_freqs = map(lit, corpus_stats.first())

    def bm25_weight(word: str) -> Column:
        tf = doc_len - array_size(array_remove("_terms", word))
        return idf(doc_freqs[words.index(word)], n_docs) * bm25_tf_saturation(
            tf, doc_len, avg_len
        )

    scores = (
        or_zero(sum_columns(map(bm25_weight, clause))).alias(name)
        for name, clause in clauses.items()
    )
    return with_column_evaluated_once(docs, "_terms", terms).select(
        *docs.columns, *scores
    )
