"""Batch sales reports and forecasts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    explode,
    isnotnull,
    lit,
    lpad,
    to_date,
    try_divide,
)

from millrace.functions import trends
from millrace.functions.columns import or_zero
from millrace.functions.times import DAY, slot
from millrace.operators.buckets import Facet, date_histogram, facets
from millrace.operators.joins import with_global_aggregates
from millrace.operators.smoothing import SmoothingParams, forecast_next
from millrace.plans.shop import with_order_amounts
from millrace.sources.catalog import read_table
from millrace.sources.scratch import materialize

LARGE_ORDER_THRESHOLD = 10_000
FORECAST_MODELS = {
    "ewma": SmoothingParams(level=0.3),
    "holt": SmoothingParams(level=0.3, trend=0.1),
    "holt_winters": SmoothingParams(level=0.3, trend=0.1, season=0.3, period=7),
}


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_order_amounts(read_table(spark, data_dir, "order_stream"))


def sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily totals with day-over-day growth, hourly timeline, top products and payment mix."""
    orders = _orders(spark, data_dir).withColumn("day", to_date("ordered_at"))
    sections = {
        "total": Facet(lit("all")),
        "hour": Facet(lpad(F.hour("ordered_at").cast("string"), 2, "0")),
        "product": Facet("product_id", 10, F.round("revenue", 2)),
        "payment": Facet("payment_method", 5, "order_count"),
    }
    metrics = [
        count("*").alias("order_count"),
        or_zero(F.sum("quantity")).alias("units"),
        or_zero(F.sum("amount")).alias("revenue"),
        avg("amount").alias("avg_order_value"),
    ]
    facet_metrics = materialize(facets(orders, ["day"], sections, metrics, "section"))
    totals = facet_metrics.where(col("section") == "total")

    join_keys = ["day", "section", "bucket"]
    hours = explode(lit([f"{hour:02d}" for hour in range(24)]))
    hour_spine = totals.select(
        "day", lit("hour").alias("section"), hours.alias("bucket")
    )
    gap_filled = facet_metrics.join(hour_spine, join_keys, "full").fillna(
        0, ["order_count", "units", "revenue"]
    )

    previous_day_totals = totals.where(F.round("revenue", 2) != 0).select(
        date_add("day", 1).alias("day"),
        "section",
        "bucket",
        col("revenue").alias("previous"),
    )
    growth = 100 * (col("revenue") - col("previous")) / col("previous")
    return gap_filled.join(previous_day_totals, join_keys, "left").select(
        *facet_metrics.columns, growth.alias("growth_pct")
    )


def sales_trend(
    spark: SparkSession,
    data_dir: str,
    zone: str = "+09:00",
    bounds: tuple[date, date] = (date(2024, 1, 1), date(2024, 12, 31)),
) -> DataFrame:
    """Aggregate revenue by local day, week and month, with running total, change, averages and min/max flags."""
    sum_exprs = {"order_count": lit(1), "revenue": "amount"}
    grains = ["day", "week", "month"]
    buckets = date_histogram(
        _orders(spark, data_dir), "ordered_at", grains, sum_exprs, zone, bounds
    )
    grain_window = Window.partitionBy("grain").orderBy("bucket_start")
    revenue = col("revenue")
    return buckets.withColumn("revenue", F.round("revenue", 2)).withColumns(
        {
            "running_total": trends.cumulative_sum("revenue", grain_window),
            "change": trends.change("revenue", grain_window),
            "moving_avg": trends.moving_average("revenue", grain_window, 3),
            "weighted_avg": trends.weighted_moving_average("revenue", grain_window, 3),
            "is_max": revenue
            == trends.aggregate_over_series(F.max(revenue), grain_window),
            "is_min": revenue
            == trends.aggregate_over_series(F.min(revenue), grain_window),
            "grain_avg": trends.aggregate_over_series(avg(revenue), grain_window),
        }
    )


def unusual_orders(spark: SparkSession, data_dir: str, factor: float = 3) -> DataFrame:
    """Return orders whose amount exceeds ``factor`` times the global average."""
    orders = _orders(spark, data_dir).select(
        "record_id", "order_id", "user_id", "amount"
    )
    amount = col("amount")
    orders_with_avg = with_global_aggregates(orders, orders, avg_amount=avg(amount))
    return orders_with_avg.where(amount > factor * col("avg_amount")).withColumns(
        {
            "ratio": try_divide(amount, "avg_amount"),
            "large": amount > LARGE_ORDER_THRESHOLD,
        }
    )


def sales_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each product's next-day revenue with EWMA, Holt and weekly Holt-Winters smoothing."""
    day = slot("ordered_at", DAY).alias("day")
    by_product_day = _orders(spark, data_dir).groupBy("product_id", day)
    daily_revenue = materialize(
        by_product_day.agg(or_zero(F.sum("amount")).alias("revenue"))
    )
    # Filter out null product IDs only after forecasting: those orders may determine the table's last day.
    forecasts = forecast_next(
        daily_revenue, "product_id", "day", "revenue", FORECAST_MODELS
    )
    return forecasts.where(isnotnull("product_id")).withColumnRenamed(
        "length", "day_count"
    )
