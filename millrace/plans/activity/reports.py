"""Batch reports on visitor events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    date_add,
    desc,
    explode,
    get,
    isnotnull,
    lit,
    posexplode,
    sort_array,
    struct,
    to_date,
    trunc,
    try_divide,
    when,
)

from millrace.functions.columns import with_column_evaluated_once
from millrace.functions.text import normalise_text
from millrace.functions.times import MINUTE, seconds_between, window_start
from millrace.operators.buckets import Facet, facets
from millrace.operators.ordered import estimate_task_count
from millrace.operators.ranking import top_k_per_group
from millrace.plans.shop import deduplicate_events
from millrace.sources.catalog import read_table

# Event types in the purchase funnel, in order.
FUNNEL_STEPS = ("page_view", "view_product", "add_to_cart", "checkout", "purchase")


def trending_searches(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Return each day's top search phrases with their day-over-day growth and zero-hit rate."""
    events = read_table(spark, data_dir, "user_events").where(
        col("event_type") == "search"
    )
    searches = deduplicate_events(events, "ts", "search_text", "hit_count")
    normalised = with_column_evaluated_once(
        searches, "phrase", normalise_text("search_text")
    ).where(col("phrase") != "")
    daily_counts = normalised.groupBy(to_date("ts").alias("day"), "phrase").agg(
        count("*").alias("searches"),
        avg((col("hit_count") == 0).cast("int")).alias("zero_hit_share"),
    )
    # Emit each count for the following day too, where it becomes previous_searches.
    day_offset = explode(lit([0, 1])).alias("ahead")
    is_same_day = col("ahead") == 0
    with_previous = (
        daily_counts.select("*", day_offset)
        .groupBy(date_add("day", "ahead").alias("day"), "phrase")
        .agg(
            F.sum(when(is_same_day, col("searches"))).alias("searches"),
            F.sum(col("searches") * col("ahead")).alias("previous_searches"),
            F.max(when(is_same_day, col("zero_hit_share"))).alias("zero_hit_share"),
        )
    )
    active_phrases = with_previous.where(isnotnull("searches"))
    growth = try_divide(col("searches") - col("previous_searches"), "previous_searches")
    return top_k_per_group(
        active_phrases, ["day"], [desc("searches"), "phrase"], size
    ).select(
        "day",
        "rank_no",
        "phrase",
        "searches",
        "previous_searches",
        growth.alias("growth"),
        "zero_hit_share",
    )


def activity_report(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Report active users, per-minute counts, and top pages, countries and devices per 15-minute window."""
    top_k_columns = {"page": "page_url", "country": "country", "device": "device"}
    events = read_table(spark, data_dir, "user_events")
    # Each event adds a hash table entry per section, so partitions sized by input bytes would be too large.
    num_partitions = max(
        estimate_task_count(events), spark.sparkContext.defaultParallelism
    )
    events = deduplicate_events(
        events.repartition(num_partitions, "event_id"),
        "ts",
        "user_id",
        "event_type",
        *top_k_columns.values()
    )
    window = col("window_start")
    minute = window_start("ts", MINUTE)
    all_bucket = lit("all")

    def build_bucket_key(start: Column, value: Column) -> Column:
        return when(
            value.isNotNull(), struct(start.alias("slot_start"), value.alias("bucket"))
        )

    sections = {
        "total": Facet(build_bucket_key(window, all_bucket)),
        "minute": Facet(build_bucket_key(minute, all_bucket)),
        "minute_type": Facet(build_bucket_key(minute, col("event_type"))),
    } | {
        name: Facet(build_bucket_key(window, col(column)), size, "event_count")
        for name, column in top_k_columns.items()
    }
    metrics = [
        count("*").alias("event_count"),
        count_distinct("user_id").alias("active_users"),
    ]
    windowed = events.withColumn("window_start", window_start("ts", 15 * MINUTE))
    # Partition by window and user so distinct users are counted locally and only the counts are shuffled.
    partitioned = windowed.repartition(num_partitions, "window_start", "user_id")
    report = facets(partitioned, ["window_start"], sections, metrics, "section")
    return report.select(
        "window_start", "section", "bucket.*", "event_count", "active_users"
    )


def session_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration, event counts by type and distinct page count per user and session ID."""
    key = ["user_id", "session_id"]
    events = read_table(spark, data_dir, "user_events").dropna(subset=key)
    event_type_stats = (
        deduplicate_events(events, *key, "ts", "event_type")
        .groupBy(*key, "event_type")
        .agg(
            count("*").alias("events"),
            F.min("ts").alias("first"),
            F.max("ts").alias("last"),
        )
    )
    distinct_pages = events.select(*key, "page_url").dropna().distinct()
    combined = event_type_stats.unionByName(distinct_pages, allowMissingColumns=True)
    sortable_entry = struct(
        (-col("events")).alias("rarity"), struct("event_type", "events").alias("entry")
    )
    event_mix = sort_array(collect_list(when(isnotnull("event_type"), sortable_entry)))[
        "entry"
    ]
    return combined.groupBy(*key).agg(
        F.min("first").alias("started_at"),
        F.max("last").alias("ended_at"),
        seconds_between(F.min("first"), F.max("last")).alias("duration_seconds"),
        F.sum("events").alias("event_count"),
        count("page_url").alias("pages_viewed"),
        event_mix.alias("event_mix"),
    )


def conversion_funnel(
    spark: SparkSession, data_dir: str, steps: Sequence[str] = FUNNEL_STEPS
) -> DataFrame:
    """Count distinct users per week and funnel step. Steps are counted independently, so rates can exceed 100%."""
    events = read_table(spark, data_dir, "user_events")
    week = trunc(to_date("ts"), "week").alias("week_start")
    step = when(col("event_type").isin(*steps), col("event_type")).alias("step")
    user_steps = events.select(week, step, "user_id").distinct()
    step_counts = (count(when(col("step") == name, col("user_id"))) for name in steps)
    weekly_counts = user_steps.groupBy("week_start").agg(
        array(*step_counts).alias("counts")
    )
    step_index = col("at")
    user_count = get("counts", step_index)
    conversion_pct = when(step_index == 0, 100.0).otherwise(
        try_divide(100 * user_count, get("counts", step_index - 1))
    )
    return weekly_counts.select(
        "*", posexplode(lit(list(steps))).alias("at", "step")
    ).select(
        "week_start",
        (step_index + 1).alias("step_no"),
        "step",
        user_count.alias("users"),
        conversion_pct.alias("conversion_pct"),
    )
