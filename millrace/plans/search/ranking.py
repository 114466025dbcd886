"""Relevance-ranked search over the product catalogue.

The ``index`` argument is the path of an index written by ``search_index_build``. If it is
omitted, the job indexes only the data it needs for that run.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, exists, greatest, isnotnull, lit

from millrace.functions import scoring
from millrace.functions.columns import or_zero, with_column_evaluated_once
from millrace.functions.payloads import number
from millrace.functions.predicates import bool_query, count_true, in_range
from millrace.functions.text import terms
from millrace.operators import search
from millrace.operators.index import store_index
from millrace.operators.ranking import top_k_per_group, top_k_with_total
from millrace.operators.search import best_first, explode_query_terms
from millrace.operators.statistics import significant_terms
from millrace.plans.search.inputs import (
    analyse_field,
    get_product_index,
    load_saved_queries,
)
from millrace.sources.catalog import read_table
from millrace.sources.scratch import materialize
from millrace.streaming.job import Job

FIELD_BOOSTS = {"name": 3.0, "description": 2.0, "tags": 1.0}
MIN_ATTRIBUTES = {"RAM": 16}


def _top_hits(scored: DataFrame, size: int) -> DataFrame:
    ranked = top_k_with_total(scored, ["search_id"], best_first("product_id"), size)
    return ranked.select("search_id", "rank_no", "product_id", "score", "total_hits")


def search_index_build(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table: str = "products",
    doc_id: str = "product_id",
    fields: Sequence[str] = ("name", "description", "brand", "tags"),
    buckets: int | None = None,
) -> DataFrame:
    """Write a table's inverted index and return its postings with term and field statistics."""
    job = Job(spark, data_dir, output)
    analysed_fields = {field: analyse_field(field) for field in fields}
    index = store_index(
        job.read(table, spread=True), doc_id, analysed_fields, job.output, buckets
    )
    return (
        index.postings.join(index.terms, ["field", "term"])
        .join(index.fields, "field")
        .select(
            "field",
            "term",
            doc_id,
            "tf",
            "positions",
            "doc_len",
            "df",
            "n_docs",
            "avg_len",
        )
    )


def bm25_search(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    index: str | None = None,
    size: int = 10,
) -> DataFrame:
    """Rank descriptions by BM25 for each saved search and write per-term score breakdowns to ``explanations``."""
    job = Job(spark, data_dir, output)
    fields = ["description"]
    queries = search.default_to_match_all(load_saved_queries(spark, data_dir))
    description_index = get_product_index(
        spark, data_dir, fields, index, wanted=explode_query_terms(queries)
    )
    term_stats = search.query_term_statistics(
        description_index, queries, fields, "required"
    )
    hits = job.save(
        "hits",
        _top_hits(
            search.sum_term_weights(
                search.score_postings(description_index, term_stats), "product_id"
            ),
            size,
        ),
    )
    score_share = (col("weight") / col("score")).alias("share")
    term_scores = search.score_postings(
        description_index, term_stats.where(isnotnull("df")), hits
    )
    explanations = term_scores.select(
        "search_id", "product_id", "term", "tf", "df", "idf", score_share
    )
    job.table("explanations").overwrite(explanations)
    return hits


def fuzzy_search(
    spark: SparkSession,
    data_dir: str,
    index: str | None = None,
    size: int = 10,
    prefix_length: int = 0,
) -> DataFrame:
    """Rank product names for each saved search, using fuzzy matching to tolerate typos.

    The first ``prefix_length`` characters of each term must match exactly.
    """
    name_index = get_product_index(spark, data_dir, ["name"], index)
    queries = load_saved_queries(spark, data_dir)
    expansions = search.fuzzy_expansions(
        name_index, queries, prefix_length=prefix_length
    )
    return _top_hits(
        search.word_scores(name_index, queries, expansions, {"score": col("weight")}),
        size,
    )


def multi_field_search(
    spark: SparkSession,
    data_dir: str,
    index: str | None = None,
    boosts: Mapping[str, float] = FIELD_BOOSTS,
    tie_breaker: float = 0.3,
    size: int = 10,
) -> DataFrame:
    """Rank products across boosted fields in best-fields, most-fields and cross-fields modes."""
    queries = load_saved_queries(spark, data_dir)
    product_index = get_product_index(
        spark, data_dir, list(boosts), index, wanted=explode_query_terms(queries)
    )
    scored = search.multi_field_scores(product_index, queries, boosts, tie_breaker)
    top_hits = top_k_per_group(
        scored, ["search_id", "mode"], best_first("product_id"), size
    )
    return top_hits.select("search_id", "mode", "rank_no", "product_id", "score")


def bool_search(
    spark: SparkSession,
    data_dir: str,
    must: Sequence[str] = ("laptop", "notebook"),
    should: Sequence[str] = ("ssd", "nvme"),
    prices: Sequence[float] = (1_000_000, 3_000_000),
    at_least: Mapping[str, float] = MIN_ATTRIBUTES,
    demote: str = "refurbished",
) -> DataFrame:
    """Run a boolean query, by default for high-spec laptops, lowering scores in the ``demote`` category.

    A hit must be available, be priced within ``prices``, meet the attribute minimums in ``at_least`` and
    match a ``must`` term. It must also have a discount or a ``should`` term in its description.
    """
    products = read_table(spark, data_dir, "products", spread=True)

    def has_min_attribute(name: str, min_value: float) -> Column:
        return exists(
            "attributes",
            lambda attr: (attr["name"] == name) & (number(attr["value"]) >= min_value),
        )

    filters = [
        in_range("price", gte=prices[0], lte=prices[1]),
        *(has_min_attribute(*requirement) for requirement in at_least.items()),
    ]
    eligible_products = products.where(
        bool_query(filters, must_not=[~col("is_available")])
    )

    scored = search.with_text_scores(
        eligible_products, products, terms("name"), {"named": must}
    )
    description_clauses = {"described": must, "preferred": should}
    scored = search.with_text_scores(
        scored, products, terms("description"), description_clauses
    )
    relevance = greatest(2 * col("named"), "described")
    is_discounted = isnotnull("discount_percentage")
    should_clauses = [col("preferred") > 0, is_discounted]
    score = relevance + 2 * col("preferred") + scoring.weight_if(is_discounted, 1.5)
    return scored.where(bool_query([relevance > 0], should_clauses)).select(
        "product_id",
        count_true(should_clauses).alias("should_count"),
        scoring.demote_if(score, col("category") == demote, 0.5).alias("score"),
    )


def function_score_search(
    spark: SparkSession,
    data_dir: str,
    words: Sequence[str] = ("laptop",),
    seed: int = 10223,
    min_score: float = 5,
    score_mode: str = "sum",
    boost_mode: str = "multiply",
) -> DataFrame:
    """Rescore name matches using a premium weight, price decay, popularity and seeded random jitter.

    ``score_mode`` sets how these combine into a boost, and ``boost_mode`` how the boost applies to the text score.
    """
    products = read_table(spark, data_dir, "products")
    scored = search.with_text_scores(
        products, products, terms("name"), {"text_score": words}
    )
    text_score = col("text_score")
    boost_components = [
        scoring.weight_if(array_contains("tags", "premium"), 2.0),
        scoring.gauss_decay("price", origin=1_500_000, scale=500_000),
        text_score * or_zero("sales_count") / 100,
        0.1 * scoring.seeded_random("product_id", seed),
    ]
    hits = with_column_evaluated_once(
        scored.where(text_score > 0),
        "boost",
        scoring.combine_boosts(boost_components, score_mode, cap=10),
    )
    score = scoring.apply_boost(text_score, col("boost"), boost_mode)
    return hits.where(score >= min_score).select(
        "product_id", text_score, "boost", score.alias("score")
    )


def significant_tags(
    spark: SparkSession,
    data_dir: str,
    index: str | None = None,
    sample_size: int = 200,
    size: int = 10,
) -> DataFrame:
    """Return the tags that are overrepresented in each search's top hits relative to the full catalogue."""
    queries = load_saved_queries(spark, data_dir).withColumn("required", lit(1))
    name_index = get_product_index(
        spark, data_dir, ["name"], index, wanted=explode_query_terms(queries)
    )
    weights = search.term_weights(name_index, queries, ["name"], "required")
    scored = search.sum_term_weights(weights, "product_id")
    top_hits = materialize(
        top_k_per_group(scored, ["search_id"], best_first("product_id"), sample_size)
    )
    product_tags = read_table(spark, data_dir, "products").select("product_id", "tags")
    tag_scores = significant_terms(
        top_hits.join(product_tags, "product_id"), "search_id", product_tags, "tags"
    )
    return top_k_per_group(tag_scores, ["search_id"], best_first("term"), size).select(
        "search_id",
        "rank_no",
        col("term").alias("tag"),
        "sample_count",
        col("background_count").alias("catalog_count"),
        "score",
    )
