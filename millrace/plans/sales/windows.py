"""Event-time window aggregations over the order stream. Late orders always update their original window."""

from collections.abc import Mapping, Sequence
from math import lcm

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    explode,
    inline,
    isnotnull,
    lit,
    sort_array,
    struct,
)

from millrace.functions.columns import or_zero
from millrace.functions.risk import RISK_FLAGS, risk_columns
from millrace.functions.times import (
    HOUR,
    MINUTE,
    sliding_window_starts,
    add_seconds,
    window_start,
)
from millrace.operators.buckets import Facet, facets
from millrace.operators.ordered import (
    partition_aggregate,
    row_number,
    with_running_aggregates,
    total,
)
from millrace.operators.windows import trailing_totals
from millrace.plans.sales.figures import BASE_METRICS, maintain_totals, mean_amount
from millrace.plans.shop import with_order_amounts, with_category
from millrace.streaming.job import Job
from millrace.streaming.upkeep import recompute, recompute_with_lookback

USER_SLOT = ["user_id", "slot"]
USER_TIME = ["user_id", "ordered_at"]
# Maps window duration to slide interval, both in seconds.
SLIDE_BY_WINDOW = {MINUTE: 10, 10 * MINUTE: 5 * MINUTE}
FRAUD_WINDOW, FRAUD_HOP = HOUR, 10 * MINUTE


def _stream_user_orders(job: Job) -> DataFrame:
    return with_order_amounts(job.stream("order_stream", spread=True)).where(
        isnotnull("user_id")
    )


def hourly_sales(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
) -> DataFrame:
    """Maintain the overall order count and sales in one-hour tumbling windows."""
    job = Job(spark, data_dir, output, progress)
    orders = with_order_amounts(job.stream("order_stream"))
    windowed_orders = orders.withColumn(
        "window_start", window_start("ordered_at", HOUR)
    )
    return maintain_totals(
        job, windowed_orders, job.table("hours", ["window_start"]), BASE_METRICS
    ).select(
        "window_start",
        add_seconds("window_start", HOUR).alias("window_end"),
        "order_count",
        col("revenue").alias("total_sales"),
        mean_amount().alias("avg_order_value"),
    )


def user_order_hopping(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    hops: Mapping[int, int] = SLIDE_BY_WINDOW,
) -> DataFrame:
    """Maintain each user's order count and spend in short hopping (sliding) windows."""
    job = Job(spark, data_dir, output, progress)
    key_cols = ["window_seconds", "user_id", "window_start"]
    windows = [
        struct(lit(duration).alias("window_seconds"), start.alias("window_start"))
        for duration, slide in hops.items()
        for start in sliding_window_starts("ordered_at", duration, slide)
    ]
    orders = _stream_user_orders(job).select("*", inline(array(*windows)))
    return maintain_totals(
        job, orders, job.table("windows", key_cols), [*BASE_METRICS, "last_order_at"]
    ).select(
        *key_cols,
        "order_count",
        col("revenue").alias("total_spent"),
        mean_amount().alias("avg_amount"),
        "last_order_at",
    )


def rapid_purchases(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    min_orders: int = 3,
) -> DataFrame:
    """Maintain per-user aggregates and order IDs in five-minute tumbling windows.

    Return the windows with at least ``min_orders`` orders.
    """
    job = Job(spark, data_dir, output, progress)
    key_cols = ["user_id", "window_start"]

    def aggregate_orders(orders: DataFrame) -> DataFrame:
        return orders.groupBy(*key_cols).agg(
            count("*").alias("order_count"),
            F.sum("amount").alias("total_amount"),
            avg("amount").alias("avg_amount"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            sort_array(collect_list("order_id")).alias("order_ids"),
        )

    orders = _stream_user_orders(job).withColumn(
        "window_start", window_start("ordered_at", 5 * MINUTE)
    )
    windows_table = job.table("windows", key_cols)
    process_batch = recompute(
        job.table("orders", key_cols), windows_table, aggregate_orders
    )
    job.run(orders.select(*key_cols, "order_id", "amount"), process_batch)
    return windows_table.read().where(col("order_count") >= min_orders)


def sliding_spend(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    seconds: int = HOUR,
) -> DataFrame:
    """For each order, compute the user's order count and spend over a trailing window of ``seconds``."""
    job = Job(spark, data_dir, output, progress)

    def compute_trailing_spend(orders: DataFrame) -> DataFrame:
        return trailing_totals(
            orders, ["user_id"], "ordered_at", "record_id", "amount", seconds
        )

    spend_table = job.table("spend", USER_TIME)
    process_batch = recompute_with_lookback(
        job.table("orders", USER_SLOT), spend_table, compute_trailing_spend, seconds
    )
    job.run(
        _stream_user_orders(job).select(*USER_TIME, "record_id", "amount"),
        process_batch,
    )
    return spend_table.read().select(
        "record_id",
        "user_id",
        "ordered_at",
        col("count").alias("order_count"),
        col("sum").alias("total_amount"),
    )


def _flag_risky_orders(orders: DataFrame) -> DataFrame:
    window_starts = explode(
        array(*sliding_window_starts("ordered_at", FRAUD_WINDOW, FRAUD_HOP))
    )
    windowed_orders = orders.withColumn("window_start", window_starts)
    window_spec = ["user_id", "window_start"], ["ordered_at", "record_id"]
    with_first_order = with_running_aggregates(
        windowed_orders,
        *window_spec,
        stored=True,
        first=partition_aggregate(F.min, struct(*window_spec[1], "amount")),
    )
    excess = col("excess")
    running_totals = with_running_aggregates(
        with_first_order.withColumn("excess", col("amount") - col("first.amount")),
        *window_spec,
        stored=True,
        order_count=row_number(),
        spent=total(excess),
        squares=total(excess * excess),
    )
    scored_orders = running_totals.withColumns(
        risk_columns("excess", "ordered_at", "order_count", "spent", "squares")
    )
    return scored_orders.where(col("risk_score") > 0).select(
        "record_id",
        "window_start",
        "user_id",
        "amount",
        "order_count",
        *RISK_FLAGS,
        "risk_score",
        "ordered_at",
    )


def fraud_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
) -> DataFrame:
    """Flag orders with an anomalous amount, frequency or time of day in per-user one-hour sliding windows."""
    job = Job(spark, data_dir, output, progress)
    orders = _stream_user_orders(job).where(isnotnull("amount"))
    alerts_table = job.table("fraud-alerts", USER_TIME)
    process_batch = recompute_with_lookback(
        job.table("orders", USER_SLOT), alerts_table, _flag_risky_orders, FRAUD_WINDOW
    )
    job.run(orders.select(*USER_TIME, "record_id", "amount"), process_batch)
    return alerts_table.read().drop("ordered_at")


def sales_dashboard(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    window_minutes: Sequence[int] = (1, 5, 15),
) -> DataFrame:
    """Maintain revenue, category totals and the top five products by order count, partitioned by window duration."""
    job = Job(spark, data_dir, output, progress)
    sections = {
        "total": Facet(lit("all")),
        "category": Facet("category"),
        "product": Facet("product_id", 5, "order_count"),
    }
    metrics = [
        count("*").alias("order_count"),
        or_zero(F.sum("amount")).alias("revenue"),
        avg("amount").alias("avg_order_value"),
    ]
    # Use the least common multiple of the durations so that no window crosses a period boundary.
    period_seconds = lcm(*window_minutes) * MINUTE

    def build_dashboard(orders: DataFrame) -> DataFrame:
        enriched_orders = with_category(orders, job.read("products"))
        enriched_orders = enriched_orders.withColumn(
            "window_minutes", explode(lit(list(window_minutes)))
        )
        start = window_start("ordered_at", col("window_minutes") * MINUTE)
        window_cols = ["window_minutes", "window_start"]
        facet_rows = facets(
            enriched_orders.withColumn("window_start", start),
            window_cols,
            sections,
            metrics,
            "section",
        )
        return facet_rows.withColumn(
            "period", window_start("window_start", period_seconds)
        )

    orders = with_order_amounts(job.stream("order_stream", spread=True)).select(
        window_start("ordered_at", period_seconds).alias("period"),
        "ordered_at",
        "product_id",
        "amount",
    )
    dashboard_table = job.table("dashboard", ["period"], ["window_minutes"])
    job.run(
        orders,
        recompute(job.table("orders", ["period"]), dashboard_table, build_dashboard),
    )
    return dashboard_table.read().drop("period")
