"""Jobs that process notification create and read events."""

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    isnotnull,
    lit,
    sort_array,
    struct,
    to_date,
    when,
)

from millrace.functions.columns import (
    holds,
    fill_missing,
    create_single_row_df,
    map_values_with_lookup,
)
from millrace.operators.buckets import Facet, facets
from millrace.operators.changes import first_where
from millrace.operators.ranking import top_k_per_group
from millrace.plans import DEFAULT_NOW
from millrace.sources.catalog import read_table
from millrace.sources.scratch import materialize
from millrace.sources.topics import POSITION_COLUMNS, decode
from millrace.streaming.job import Job

log = logging.getLogger(__name__)

NOTIFICATION_EVENT_SCHEMA = """
    op string, user_id string, type string, title string, priority string, expires_at timestamp"""
CONTENT_COLUMNS = ("user_id", "type", "title", "priority")
PRIORITY_ORDER = {"high": 1, "medium": 2, "low": 3}


def _events(records: DataFrame) -> DataFrame:
    """Decode create and read events into a common notification schema."""
    op = col("body.op")
    events = decode(records, ["notification-events"], NOTIFICATION_EVENT_SCHEMA)
    return events.where(op.isin("create", "read") & isnotnull("record_key")).select(
        col("record_key").alias("notification_id"),
        *(f"body.{name}" for name in (*CONTENT_COLUMNS, "expires_at")),
        when(op == "create", col("ts")).alias("created_at"),
        when(op == "read", col("ts")).alias("read_at"),
        *POSITION_COLUMNS,
    )


def _merge_notification_events(events: DataFrame) -> DataFrame:
    content = struct(*CONTENT_COLUMNS, "created_at", "expires_at")
    merged = events.groupBy("notification_id").agg(
        first_where(
            isnotnull("created_at"), content, ["created_at", *POSITION_COLUMNS]
        ).alias("first"),
        F.max("read_at").alias("read_at"),
    )
    is_read = col("read_at") >= col("first.created_at")
    return merged.where(isnotnull("first")).select(
        "notification_id",
        *(f"first.{name}" for name in CONTENT_COLUMNS),
        when(is_read, "read").otherwise("unread").alias("status"),
        "first.created_at",
        when(is_read, col("read_at")).alias("read_at"),
        "first.expires_at",
    )


def _load_user_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    events = _events(read_table(spark, data_dir, "topic_records", spread=True))
    return _merge_notification_events(events).where(isnotnull("user_id")).drop("title")


def notification_store(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    now: datetime = DEFAULT_NOW,
    retention_days: int = 30,
) -> DataFrame:
    """Insert new notifications, apply read events and delete old or expired notifications in one write.

    Stored notifications are retained even after their events are removed from the topic. The
    deleted count is logged and appended to the ``cleanups`` table.
    """
    job = Job(spark, data_dir, output)
    table = job.table("notifications")
    events = _events(job.read("topic_records", spread=True))
    if table.exists():
        events = events.unionByName(table.read(), allowMissingColumns=True)
    is_past_retention = col("created_at") <= now - timedelta(days=retention_days)
    should_delete = is_past_retention | holds(col("expires_at") <= now)
    merged = materialize(_merge_notification_events(events))
    table.overwrite(merged.where(~should_delete))

    deleted_count = merged.where(should_delete).count()
    log.info("deleted %d old or expired notifications", deleted_count)
    job.table("cleanups").append(
        create_single_row_df(spark, ran_at=now, deleted=lit(deleted_count).cast("long"))
    )
    return table.read()


def notification_inbox(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    now: datetime = DEFAULT_NOW,
    page_size: int = 20,
) -> DataFrame:
    """Return each user's first page of unexpired notifications, and save counts by type and priority."""
    job = Job(spark, data_dir, output)
    unexpired = materialize(
        _load_user_notifications(spark, data_dir).where(~holds(col("expires_at") < now))
    )
    metrics = [
        count("*").alias("total_count"),
        count_if(col("status") == "unread").alias("unread_count"),
    ]
    facet_specs = {name: Facet(fill_missing(name)) for name in ("type", "priority")}
    counts = job.save("counts", facets(unexpired, ["user_id"], facet_specs, metrics))
    totals = counts.where(col("facet") == "type").groupBy("user_id")
    totals = totals.agg(
        *(F.sum(name).alias(name) for name in ("total_count", "unread_count"))
    )

    priority_order = map_values_with_lookup("priority", PRIORITY_ORDER).asc_nulls_last()
    order_by = [priority_order, desc("created_at"), "notification_id"]
    first_page = top_k_per_group(unexpired, ["user_id"], order_by, page_size).select(
        "user_id", "rank_no", "notification_id", "priority", "status", "created_at"
    )
    return first_page.join(totals, "user_id")


def notification_digest(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW, max_urgent: int = 5
) -> DataFrame:
    """Count each user's notifications from the past week by day and type, and list the latest urgent IDs."""
    recent = _load_user_notifications(spark, data_dir).where(
        col("created_at") >= now - timedelta(days=7)
    )
    notifications = materialize(
        recent.withColumns({"day": to_date("created_at"), "type": fill_missing("type")})
    )
    key = ["user_id", "day", "type"]
    urgent = notifications.where(
        (col("status") == "unread") & (col("priority") == "high")
    )
    latest_urgent = top_k_per_group(
        urgent, ["user_id"], [desc("created_at"), "notification_id"], max_urgent
    )
    sorted_by_rank = sort_array(collect_list(struct("rank_no", "notification_id")))
    urgent_ids = latest_urgent.groupBy(*key).agg(
        sorted_by_rank["notification_id"].alias("urgent_ids")
    )
    counts = notifications.groupBy(*key).agg(count("*").alias("notification_count"))
    return counts.join(urgent_ids, key, "left").withColumn(
        "urgent_ids", coalesce("urgent_ids", array())
    )
