"""Storefront search: paginated hits, facets and highlighted snippets."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    avg,
    bitwise_not,
    col,
    collect_set,
    concat,
    contains,
    count,
    floor,
    greatest,
    inline,
    lit,
    size,
    struct,
    substring,
    unix_micros,
    when,
)

from millrace.functions.columns import (
    first_matching_rule,
    holds,
    or_zero,
    create_single_row_df,
    with_column_evaluated_once,
)
from millrace.functions.highlight import fragments, highlight_terms
from millrace.functions.scoring import combine_boosts, field_value_factor, weight_if
from millrace.functions.text import normalise_text
from millrace.operators import search
from millrace.operators.buckets import Facet, bands, facets
from millrace.operators.index import MATCH_ALL, Index
from millrace.operators.ordered import row_count, row_number, with_running_aggregates
from millrace.plans.search.inputs import (
    NAME_PREFIXES,
    parse_queries,
    apply_search_filters,
    get_product_index,
    load_saved_queries,
    tokenize_columns,
)
from millrace.sources.catalog import read_table
from millrace.sources.scratch import broadcast_if_small, materialize
from millrace.streaming.job import Job

# Relevance boosts for per-field matches, a phrase match in the name, and an exact brand match.
FIELD_BOOSTS = {"name": 3.0, NAME_PREFIXES: 2.0, "brand": 1.0, "tags": 1.0}
PHRASE_BOOST = 2.0
BRAND_BONUS = 1.5

PRICE_LIMITS = (100_000, 500_000, 1_000_000)
FACET_SIZE = 20
SNIPPET_LENGTH = 150


def compute_facets(hits: DataFrame, searches: DataFrame) -> DataFrame:
    """Aggregate each search's hits by category, brand and price range, with price statistics."""
    price_ranges = bands("price", PRICE_LIMITS)
    price = col("price").cast("double")
    facet_specs = {
        "category": Facet("category", FACET_SIZE, "doc_count"),
        "brand": Facet("brand", FACET_SIZE, "doc_count"),
        "price_range": Facet(first_matching_rule(price_ranges)),
        "total": Facet(lit("all")),
    }
    agg_funcs = {"min": F.min, "max": F.max, "sum": F.sum, "avg": avg}
    metrics = [count("*").alias("doc_count")]
    metrics += [
        agg_func(price).alias(f"{name}_price") for name, agg_func in agg_funcs.items()
    ]
    facet_counts = facets(hits, ["search_id"], facet_specs, metrics)

    fixed_buckets = [
        ("total", "all"),
        *(("price_range", name) for name in price_ranges),
    ]
    bucket_structs = (
        struct(lit(f).alias("facet"), lit(b).alias("bucket")) for f, b in fixed_buckets
    )
    required_buckets = searches.select("search_id", inline(array(*bucket_structs)))
    return facet_counts.join(required_buckets, required_buckets.columns, "full").fillna(
        0, ["doc_count"]
    )


def product_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute category, brand and price range facets for each saved search."""
    queries = search.default_to_match_all(
        load_saved_queries(spark, data_dir)
    ).withColumn("required", lit(1))
    products = read_table(spark, data_dir, "products").repartition("product_id")
    fields = ["product_id", "category", "brand", "price", "is_available"]
    matches = search.match_documents(
        products, tokenize_columns("name", "brand", "tags"), fields, queries
    )
    return compute_facets(apply_search_filters(matches, queries), queries)


def _score_text_matches(
    index: Index, expansions: DataFrame, queries: DataFrame, boosts: Mapping[str, float]
) -> DataFrame:
    """Return the best field score and the exact-term name score per search and product."""
    match_all_row = {"field": next(iter(boosts)), "typed": MATCH_ALL, "term": MATCH_ALL}
    lookup_terms = expansions.unionByName(
        create_single_row_df(queries.sparkSession, **match_all_row),
        allowMissingColumns=True,
    )
    exact_name_weight = when(
        (col("field") == "name") & (col("edits") == 0), col("weight")
    )
    score_exprs = search.boosted_field_scores(boosts) | {
        "exact_name": exact_name_weight
    }
    scored = search.word_scores(
        index, search.default_to_match_all(queries), lookup_terms, score_exprs
    )
    best_field_score = array_max(array(*boosts)).alias("best_field")
    return scored.select("search_id", "product_id", best_field_score, "exact_name")


def _sort_key() -> Column:
    """Return an integer key for sorting hits in descending order, based on the search's ``sort_by``."""
    cents = (col("price") * 100).cast("long")
    sort_by = col("sort_by")
    return (
        when(sort_by == "price_asc", -cents)
        .when(sort_by == "price_desc", cents)
        .when(sort_by == "newest", unix_micros("created_at"))
        .when(sort_by == "bestseller", col("sales_count"))
        .when(sort_by == "rating", col("review_count"))
        .otherwise(floor(col("score") * 1e6 + 0.5))
    )


def _filter_and_score_hits(
    matches: DataFrame, products: DataFrame, queries: DataFrame
) -> DataFrame:
    """Apply each search's filters to its matches, then add the final score and sort keys."""
    normalised_products = with_column_evaluated_once(
        products, "spaced", concat(lit(" "), normalise_text("name"), lit(" "))
    )
    phrase = concat(lit(" "), array_join("terms", " "), lit(" "))
    hits = apply_search_filters(
        matches.join(normalised_products, "product_id"),
        queries.withColumn("phrase", phrase),
    )
    relevance = (
        col("best_field")
        + weight_if(contains("spaced", "phrase"), PHRASE_BOOST * or_zero("exact_name"))
        + weight_if(col("brand") == col("query_text"), BRAND_BONUS)
    )
    popularity_boosts = [
        field_value_factor("sales_count", 0.001, "log1p"),
        field_value_factor("rating", 1.2, "square"),
        field_value_factor("boost_score", missing=1),
    ]
    score = when(size("terms") == 0, 1.0).otherwise(
        relevance * combine_boosts(popularity_boosts)
    )
    return hits.withColumn("score", score).select(
        "search_id",
        "product_id",
        "score",
        "category",
        "brand",
        "price",
        greatest("page_no", lit(1)).cast("long").alias("page_no"),
        when(col("sort_by") == "rating", col("rating")).alias("sort_rating"),
        _sort_key().alias("sort_value"),
    )


def product_search(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    index: str | None = None,
    searches: DataFrame | None = None,
    boosts: Mapping[str, float] = FIELD_BOOSTS,
    page_size: int = 20,
) -> DataFrame:
    """Run product searches with fuzzy matching, boosting, filtering, sorting and pagination.

    ``searches`` defaults to the ``saved_searches`` table and must have the same columns. The job
    writes ``hits``, ``facets`` over all hits, and ``highlights`` for the hits on the requested page.
    """
    job = Job(spark, data_dir, output)
    products = job.read("products")
    queries = (
        load_saved_queries(spark, data_dir)
        if searches is None
        else parse_queries(searches)
    )
    product_index = get_product_index(spark, data_dir, list(boosts), index)
    expansions = materialize(search.fuzzy_expansions(product_index, queries))
    hits = materialize(
        _filter_and_score_hits(
            _score_text_matches(product_index, expansions, queries, boosts),
            products,
            queries,
        )
    )
    job.table("facets").overwrite(compute_facets(hits, queries))

    # Express DESC NULLS LAST as ascending sort keys. Rank all hits, since page depth is unbounded.
    sort_rating = col("sort_rating")
    sort_value = col("sort_value")
    order_by = [
        sort_rating.isNull(),
        0 - sort_rating,
        sort_value.isNull(),
        bitwise_not(sort_value),
        "product_id",
    ]
    ranked = with_running_aggregates(
        hits,
        ["search_id"],
        order_by,
        stored=True,
        rank_no=row_number(),
        total_hits=row_count(),
    )
    page_end = col("page_no") * page_size
    rank_no = col("rank_no")
    page_hits = ranked.where(rank_no.between(page_end - page_size + 1, page_end))
    page_hits = page_hits.withColumn("rank_no", rank_no.cast("int"))
    page = job.save(
        "hits",
        page_hits.select("search_id", "rank_no", "product_id", "score", "total_hits"),
    )

    matched_terms = expansions.join(
        search.explode_query_words(queries), "typed"
    ).groupBy("search_id")
    matched_terms = matched_terms.agg(collect_set("term").alias("matched"))
    highlights = (
        products.join(page, "product_id")
        .join(matched_terms, "search_id", "left")
        .select(
            "search_id",
            "product_id",
            *(
                highlight_terms(field, "matched").alias(field)
                for field in ("name", "description")
            ),
        )
    )
    job.table("highlights").overwrite(highlights)
    return page


def highlight_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return highlighted description snippets for products that contain all of a search's terms.

    Falls back to the start of the description when only the name matches.
    """
    queries = load_saved_queries(spark, data_dir).withColumn(
        "required", size(array_distinct("terms"))
    )
    products = read_table(spark, data_dir, "products").repartition("product_id")
    matches = search.match_documents(
        products, tokenize_columns("name", "description"), ["product_id"], queries
    )
    query_terms = broadcast_if_small(queries.select("search_id", "terms"))
    hits = matches.join(products, "product_id").join(query_terms, "search_id")
    hits_with_fragments = with_column_evaluated_once(
        hits, "found", fragments("description", "terms", SNIPPET_LENGTH)
    )
    has_fragments = size("found") > 0
    has_description = holds(col("description") != "")
    fallback_snippet = array(substring("description", 1, SNIPPET_LENGTH))
    snippets = when(~has_fragments & has_description, fallback_snippet).otherwise(
        col("found")
    )
    return hits_with_fragments.select(
        "search_id",
        "product_id",
        has_fragments.alias("matched"),
        snippets.alias("fragments"),
    )
