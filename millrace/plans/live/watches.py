"""Append-only streaming jobs for consumers that cannot handle retractions, such as paging and email systems.

Rows more than ``allowed_lateness`` seconds behind the latest event time are dropped, and the newest
windows stay open until later rows advance the watermark.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, count_if, isnotnull

from millrace.functions.columns import fill_missing
from millrace.functions.times import HOUR, MINUTE
from millrace.plans.shop import session_key
from millrace.streaming.job import Job
from millrace.streaming.watermarked import (
    sessions,
    stateful,
    aggregate_windows,
    apply_watermark,
)


def error_watch(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    min_errors: int = 2,
    allowed_lateness: int = 10 * MINUTE,
) -> DataFrame:
    """Emit an alert for each five-minute window in which a service logged at least ``min_errors`` errors."""
    job = Job(spark, data_dir, output, progress)
    # Keep all log levels so that the watermark advances and windows close even if no more errors arrive.
    logs = job.stream("service_logs").select(
        "ts", fill_missing("service").alias("service"), "level"
    )
    counts = [
        count_if(col("level") == "ERROR").alias("error_count"),
        count("*").alias("log_count"),
    ]
    windows = aggregate_windows(
        apply_watermark(logs, "ts", allowed_lateness),
        ["service"],
        "ts",
        counts,
        5 * MINUTE,
    )
    with stateful(spark):
        return job.append_stream(
            "alerts", windows.where(col("error_count") >= min_errors)
        )


def closed_sessions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    gap_seconds: int = 30 * MINUTE,
    allowed_lateness: int = HOUR,
) -> DataFrame:
    """Emit each session once it closes, with a flag for cart abandonment."""
    job = Job(spark, data_dir, output, progress)
    events = job.stream("user_events").select(session_key(), "ts", "event_type")
    clicks = apply_watermark(
        events.where(isnotnull("session_key")), "ts", allowed_lateness
    )
    has_cart_add, has_purchase = (
        bool_or(col("event_type").eqNullSafe(t)) for t in ("add_to_cart", "purchase")
    )
    session_windows = sessions(
        clicks,
        ["session_key"],
        "ts",
        [(has_cart_add & ~has_purchase).alias("left_cart")],
        gap_seconds,
    )
    with stateful(spark):
        return job.append_stream("sessions", session_windows)
