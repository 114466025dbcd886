"""Content-based product recommendations using name, category, brand and tag similarity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.operators.similarity import more_like_this, more_like_this_for_all
from millrace.plans.search.inputs import PROFILE, get_product_index, load_saved_queries
from millrace.streaming.job import Job


def similar_products(
    spark: SparkSession, data_dir: str, index: str | None = None, size: int = 10
) -> DataFrame:
    """Return the exact top ``size`` most similar products for the source product of each saved query."""
    queries = load_saved_queries(spark, data_dir, "similar")
    source_products = queries.select(
        "search_id", col("like_product_id").alias("product_id")
    )
    top_hits = more_like_this(
        get_product_index(spark, data_dir, [PROFILE], index),
        PROFILE,
        source_products,
        size,
    )
    return top_hits.select("search_id", "rank_no", "product_id", "score")


def catalog_recommendations(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    index: str | None = None,
    size: int = 10,
    block_rows: int = 1000,
) -> DataFrame:
    """Compute and save the exact top ``size`` most similar products for every product in the catalogue."""
    job = Job(spark, data_dir, output)
    profile_index = get_product_index(spark, data_dir, [PROFILE], index)
    return job.save(
        "recommendations",
        more_like_this_for_all(profile_index, PROFILE, size, block_rows),
    )
