"""Segments, price statistics and roll-ups of the catalogue."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    desc,
    exists,
    explode,
    inline,
    isnotnull,
    lit,
    lower,
    nvl2,
    octet_length,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    to_date,
    transform,
    try_divide,
    when,
)

from millrace.functions import predicates as P
from millrace.functions.columns import (
    ALL,
    MISSING,
    all_matching_rules,
    fill_missing,
    or_zero,
)
from millrace.functions.text import path_prefixes
from millrace.operators.buckets import (
    composite_buckets,
    filter_buckets,
    histogram,
    terms_buckets,
)
from millrace.operators.joins import filter_has_child, filter_has_parent
from millrace.operators.ordered import row_number, with_running_aggregates
from millrace.operators.ranking import page_number, top_k_per_group
from millrace.operators.statistics import (
    extended_stats,
    matrix_stats,
    percent_at_or_below,
    percentiles,
)
from millrace.operators.views import union_tables
from millrace.plans import DEFAULT_NOW
from millrace.sources.catalog import read_table
from millrace.sources.scratch import materialize
from millrace.streaming.job import Job

PRICE_THRESHOLDS = {
    "pct_to_100k": 100_000,
    "pct_to_500k": 500_000,
    "pct_to_1m": 1_000_000,
}


def segments(now: datetime) -> dict[str, Column]:
    """Return the membership predicate for each catalogue segment, keyed by segment name."""
    is_promoted = P.contains_any("tags", ["sale", "outlet", "bundle"])
    is_discounted = isnotnull("discount_percentage")
    is_red = exists(
        "attributes", lambda attr: (attr["name"] == "colour") & (attr["value"] == "red")
    )
    return {
        "laptops": lower("category") == "laptops",
        "promoted": is_promoted,
        "tag_set": P.contains_at_least(
            "tags", ["sale", "new", "eco"], "required_matches"
        ),
        "mid_price": P.in_range("price", gte=10_000, lte=50_000),
        "new_this_week": P.in_day_range("created_at", now - timedelta(days=7), now),
        "discounted": is_discounted,
        "untagged": P.bool_query(must_not=[P.has_non_null_element("tags")]),
        "wildcard": P.wildcard("name", "*lap*top*", ignore_case=True),
        "prefix": P.starts_with("name", "swift", ignore_case=True),
        "model_code": P.matches("name", ".*[A-Z]{2}[0-9]{2,4}"),
        "red": is_red,
        "featured": P.bool_query(
            should=[is_promoted, is_discounted, is_red],
            min_should=2,
            must_not=[~col("is_available")],
        ),
    }


def catalog_segments(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Assign products to overlapping segments, and store each segment's size and mean price."""
    job = Job(spark, data_dir, output)
    products = job.read("products")
    rules = segments(now)
    metrics = {"avg_price": (avg, col("price").cast("double"))}
    job.table("segments").overwrite(filter_buckets(products, rules, metrics))
    return products.select(
        "product_id", explode(all_matching_rules(rules)).alias("segment")
    )


def price_statistics(
    spark: SparkSession, data_dir: str, page_size: int = 100
) -> DataFrame:
    """Compute extended price statistics and exact percentiles per category and brand, paginated by key."""
    key = ["category", "brand"]
    prices = read_table(spark, data_dir, "products").select(*key, "price").dropna()
    aliases = {"count": "product_count"} | {
        name: f"{name}_price" for name in ("min", "max", "avg", "sum")
    }
    stats = {
        aliases.get(name, name): stat
        for name, stat in extended_stats("price", 3).items()
    }
    percentile_ranks = {
        name: percent_at_or_below("price", threshold)
        for name, threshold in PRICE_THRESHOLDS.items()
    }
    group_stats = prices.groupBy(*key).agg(
        *(value.alias(name) for name, value in (stats | percentile_ranks).items())
    )
    percents = {f"p{percent}": percent for percent in (25, 50, 75, 95, 99)}
    numbered = with_running_aggregates(group_stats, [], key, row_no=row_number())
    page_no = page_number("row_no", page_size).cast("int").alias("page_no")
    with_percentiles = numbered.join(percentiles(prices, key, "price", percents), key)
    return with_percentiles.select(
        *key,
        page_no,
        *stats,
        *(col(name).cast("double") for name in percents),
        *percentile_ranks,
    )


def brand_directory(
    spark: SparkSession,
    data_dir: str,
    page_size: int = 100,
    max_pages: int = 3,
    after: Sequence[str] | None = None,
) -> DataFrame:
    """Return up to ``max_pages`` pages of brands by category, with their product count and lowest price.

    Uses keyset pagination: pass the last row's category and brand as ``after`` to continue. The cursor is pushed
    down to the scan, so later pages cost no more than the first, and inserts or deletes between calls do not
    shift pages.
    """
    key = ["category", "brand"]
    products = read_table(spark, data_dir, "products")
    pages = []
    metrics = count("*").alias("product_count"), F.min("price").alias("lowest_price")
    for page_no in range(1, max_pages + 1):
        page = materialize(composite_buckets(products, key, metrics, page_size, after))
        pages.append(page.withColumn("page_no", lit(page_no)))
        if (after := page.agg(F.max(struct(*key))).first()[0]) is None:
            break
    return reduce(DataFrame.union, pages)


def price_histogram(
    spark: SparkSession, data_dir: str, width: int = 100_000
) -> DataFrame:
    """Count products in fixed-width price buckets, including empty buckets."""
    counts = histogram(read_table(spark, data_dir, "products"), "price", width)
    return counts.withColumnRenamed("doc_count", "product_count")


def bestselling_tags(
    spark: SparkSession, data_dir: str, size: int = 20, min_products: int = 2
) -> DataFrame:
    """Return the top tags by total sales, with untagged products in a separate bucket."""
    metrics = [
        or_zero(F.sum("sales_count")).alias("sales"),
        avg("rating").alias("avg_rating"),
    ]
    products = read_table(spark, data_dir, "products")
    tag_buckets = terms_buckets(
        products, "tags", size, metrics, "sales", min_products, missing=MISSING
    )
    renamed = tag_buckets.withColumnsRenamed(
        {"key": "tag", "doc_count": "product_count"}
    )
    return renamed.select("rank_no", "tag", "product_count", "sales", "avg_rating")


def product_matrix_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the moments, covariance and correlation of price, rating and view count."""
    return matrix_stats(
        read_table(spark, data_dir, "products"), ["price", "rating", "view_count"]
    )


def category_rollup(
    spark: SparkSession, data_dir: str, num_bestsellers: int = 3
) -> DataFrame:
    """Roll up product and review metrics to every level of the category tree.

    Data is pre-aggregated by full category path, so the upper levels do not process every product row.
    """
    products = read_table(spark, data_dir, "products")
    level_key = ["depth", "path"]

    def explode_levels(df: DataFrame) -> DataFrame:
        levels = posexplode_outer(path_prefixes("category_path")).alias("at", "path")
        exploded = df.select("*", levels).withColumn("depth", or_zero(col("at") + 1))
        return exploded.fillna(MISSING, ["path"])

    path_totals = products.groupBy("category_path").agg(
        count("*").alias("products"),
        count("price").alias("priced"),
        F.sum("price").alias("worth"),
    )
    product_stats = (
        explode_levels(path_totals)
        .groupBy(*level_key)
        .agg(
            F.sum("products").alias("product_count"),
            try_divide(F.sum("worth").cast("double"), F.sum("priced")).alias(
                "avg_price"
            ),
        )
    )

    review_ratings = products.select(
        "category_path", explode("reviews.rating").alias("rating")
    )
    rating_counts = explode_levels(
        review_ratings.dropna(subset=["rating"])
        .groupBy("category_path", "rating")
        .count()
    )
    rating_distribution = rating_counts.groupBy(*level_key, "rating").agg(
        F.sum("count").alias("reviews")
    )
    rating_stats = rating_distribution.groupBy(*level_key).agg(
        F.sum("reviews").alias("rated_reviews"),
        (F.sum(col("rating") * col("reviews")) / F.sum("reviews")).alias(
            "avg_review_rating"
        ),
        sort_array(collect_list(struct("rating", "reviews"))).alias("rating_mix"),
    )

    sort_order = [desc("sales_count"), "product_id"]
    product_sales = products.select("category_path", "sales_count", "product_id")
    candidates = explode_levels(
        top_k_per_group(product_sales, ["category_path"], sort_order, num_bestsellers)
    )
    ranked_ids = sort_array(collect_list(struct("rank_no", "product_id")))["product_id"]
    bestsellers = top_k_per_group(
        candidates, level_key, sort_order, num_bestsellers
    ).groupBy(*level_key)
    bestsellers = bestsellers.agg(ranked_ids.alias("bestsellers"))

    return (
        product_stats.join(bestsellers, level_key)
        .join(rating_stats, level_key, "left")
        .select(
            *product_stats.columns,
            or_zero("rated_reviews").alias("rated_reviews"),
            "avg_review_rating",
            coalesce("rating_mix", array()).alias("rating_mix"),
            "bestsellers",
        )
    )


def parents_with_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with an available variant, and variants whose parent is rated at least 4."""
    products = read_table(spark, data_dir, "products")
    join_keys = ("product_id", "parent_id")
    matches_by_relation = {
        "has_child": filter_has_child(products, *join_keys, col("is_available")),
        "has_parent": filter_has_parent(products, *join_keys, col("rating") >= 4),
    }
    return union_tables(matches_by_relation, "relation").select(
        "relation", "product_id", "name"
    )


def _explode_tenant_documents(products: DataFrame) -> DataFrame:
    def build_document(document_type: str, timestamp: Column, *texts: Column) -> Column:
        size_bytes = octet_length(concat_ws("", *texts)).alias("bytes")
        return struct(
            lit(document_type).alias("document_type"),
            timestamp.alias("dated"),
            size_bytes,
        )

    product_doc = build_document(
        "product", col("created_at"), col("name"), col("description")
    )
    review_docs = transform(
        array_compact("reviews"),
        lambda review: build_document("review", review["written_at"], review["remark"]),
    )
    documents = concat(array(product_doc), coalesce(review_docs, array()))
    return products.select(
        fill_missing("tenant_id").alias("tenant_id"), inline(documents)
    )


def tenant_usage(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    now: datetime = DEFAULT_NOW,
    recent_days: int = 30,
) -> DataFrame:
    """Report document counts, text size and recent activity per tenant, and store the recent daily counts."""
    job = Job(spark, data_dir, output)
    start = now - timedelta(days=recent_days)
    recent_day = when(P.in_range("dated", gte=start, lt=now), to_date("dated")).alias(
        "day"
    )
    grouped = _explode_tenant_documents(job.read("products")).groupBy(
        "tenant_id", "document_type", recent_day
    )
    usage = materialize(
        grouped.agg(count("*").alias("docs"), F.sum("bytes").alias("bytes"))
    )

    date_range = sequence(to_date(lit(start)), to_date(lit(now - timedelta.resolution)))
    date_spine = (
        usage.select("tenant_id").distinct().withColumn("day", explode(date_range))
    )
    daily_usage = usage.dropna(subset=["day"]).unionByName(
        date_spine, allowMissingColumns=True
    )
    daily_counts = daily_usage.groupBy("tenant_id", "day").agg(
        or_zero(F.sum("docs")).alias("doc_count")
    )
    job.table("daily").overwrite(daily_counts)

    with_totals = usage.withColumn(
        "document_type", explode(array("document_type", lit(ALL)))
    )
    return with_totals.groupBy("tenant_id", "document_type").agg(
        F.sum("docs").alias("doc_count"),
        F.sum("bytes").alias("text_bytes"),
        F.sum(nvl2("day", "docs", lit(0))).alias("recent_docs"),
        count_distinct("day").alias("active_days"),
    )
