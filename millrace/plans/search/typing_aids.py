"""Search-as-you-type: phrase matching, autocomplete and spelling suggestions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, array_distinct, col, lit

from millrace.functions.columns import or_zero, with_column_evaluated_once
from millrace.functions.text import normalise_text, terms
from millrace.operators import spelling
from millrace.operators.phrases import (
    phrase_matches,
    phrase_prefix_matches,
    phrase_scores,
)
from millrace.operators.ranking import top_k_per_group
from millrace.operators.search import best_first, match_documents, explode_query_terms
from millrace.plans.search.inputs import get_product_index, load_saved_queries
from millrace.sources.catalog import read_table
from millrace.sources.scratch import broadcast_if_small, materialize

PHRASE_FIELD_BOOSTS = {"name": 3.0, "description": 2.0}


def phrase_search(
    spark: SparkSession, data_dir: str, index: str | None = None, slop: int = 2
) -> DataFrame:
    """Match multi-term searches as phrases against product descriptions, within the given ``slop``."""
    queries = load_saved_queries(spark, data_dir).where(F.size("terms") > 1)
    description_index = get_product_index(
        spark,
        data_dir,
        ["description"],
        index,
        positions=True,
        wanted=explode_query_terms(queries),
    )
    return phrase_matches(description_index, queries, slop).drop("field")


def phrase_prefix_search(
    spark: SparkSession,
    data_dir: str,
    index: str | None = None,
    max_expansions: int = 10,
) -> DataFrame:
    """Match phrases against product names, treating the last term as a prefix."""
    name_index = get_product_index(spark, data_dir, ["name"], index, positions=True)
    queries = load_saved_queries(spark, data_dir, "prefix")
    return phrase_prefix_matches(name_index, queries, max_expansions).drop("field")


def ranked_phrase_search(
    spark: SparkSession,
    data_dir: str,
    index: str | None = None,
    boosts: Mapping[str, float] = PHRASE_FIELD_BOOSTS,
    max_expansions: int = 10,
    size: int = 10,
) -> DataFrame:
    """Rank products that match a phrase or phrase-prefix query in any of the ``boosts`` fields."""
    product_index = get_product_index(
        spark, data_dir, list(boosts), index, positions=True
    )
    phrase_queries, prefix_queries = (
        load_saved_queries(spark, data_dir, kind).select("search_id", "terms")
        for kind in ("search", "prefix")
    )
    exact_matches = phrase_matches(product_index, phrase_queries, slop=0).join(
        broadcast_if_small(phrase_queries), "search_id"
    )
    prefix_matches = phrase_prefix_matches(
        product_index, prefix_queries, max_expansions
    ).join(broadcast_if_small(prefix_queries), "search_id")
    completed_terms = array_append(
        F.slice("terms", 1, F.size("terms") - 1), col("completed_term")
    )
    matches = exact_matches.unionByName(
        prefix_matches.withColumn("terms", completed_terms), allowMissingColumns=True
    )
    scored = phrase_scores(product_index, materialize(matches), boosts)
    top_hits = top_k_per_group(scored, ["search_id"], best_first("product_id"), size)
    return top_hits.select("search_id", "rank_no", "product_id", "score")


def autocomplete(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """Suggest the best-selling product names for each prefix query, with fuzzy matching."""
    products = read_table(spark, data_dir, "products", spread=True)
    normalised_products = with_column_evaluated_once(
        products, "suggestion", normalise_text("name")
    )
    candidates = normalised_products.select(
        "suggestion", or_zero("sales_count").cast("long").alias("weight")
    )
    suggestions = spelling.completion_suggestions(
        load_saved_queries(spark, data_dir, "prefix"), candidates, size
    )
    return suggestions.select("search_id", "rank_no", "suggestion", "edits", "weight")


def suggest_terms(
    spark: SparkSession, data_dir: str, index: str | None = None, size: int = 5
) -> DataFrame:
    """Suggest spelling corrections for query terms from the product name vocabulary."""
    vocabulary = get_product_index(spark, data_dir, ["name"], index).terms
    suggestions = spelling.term_suggestions(
        load_saved_queries(spark, data_dir), vocabulary, size
    )
    return suggestions.select(
        "search_id",
        col("typed").alias("term"),
        "mode",
        "rank_no",
        col("term").alias("suggestion"),
        "edits",
        "df",
    )


def suggest_phrases(spark: SparkSession, data_dir: str, size: int = 3) -> DataFrame:
    """Suggest phrase corrections, flagging those whose terms all appear in a single product name."""
    queries = (
        load_saved_queries(spark, data_dir)
        .where(F.size("terms") > 1)
        .select("search_id", "terms")
    )
    products = read_table(spark, data_dir, "products").select("product_id", "name")
    tokenized_names = with_column_evaluated_once(products, "terms", terms("name"))
    suggestions = materialize(
        spelling.phrase_suggestions(queries, tokenized_names, size)
    )

    required_term_count = F.size(array_distinct("terms")).alias("required")
    suggestion_queries = suggestions.select(
        col("suggestion").alias("search_id"), "terms", required_term_count
    ).distinct()
    matches = match_documents(
        tokenized_names, col("terms"), ["product_id"], suggestion_queries
    )
    suggestions_with_hits = matches.select(
        col("search_id").alias("suggestion"), lit(True).alias("has_hits")
    )
    flagged = suggestions.join(
        suggestions_with_hits.distinct(), "suggestion", "left"
    ).fillna(False, ["has_hits"])
    return flagged.select(
        "search_id", "rank_no", "suggestion", "changed_terms", "score", "has_hits"
    )
