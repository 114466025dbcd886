"""Jobs based on topic offsets: replay, consumer lag and retention."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count_if,
    explode,
    lit,
    max_by,
    octet_length,
    struct,
    when,
)

from millrace.functions.columns import or_zero
from millrace.operators.ordered import with_running_aggregates, total
from millrace.operators.views import union_tables
from millrace.plans import DEFAULT_NOW
from millrace.sources.catalog import read_table
from millrace.sources.scratch import broadcast_if_small, materialize
from millrace.sources.topics import RECORD_ID_COLUMNS, TIME_ORDER, decode, replay
from millrace.streaming.job import Job

COMMITS_TOPIC = "consumer-commits"
COMMIT_SCHEMA = "group string, topic string, partition int, offset bigint"
PARTITION = ["topic", "partition_no"]


def get_committed_offsets(records: DataFrame) -> DataFrame:
    """Return each consumer group's latest commit per topic partition, even if it rewinds the offset."""
    commits = decode(records, [COMMITS_TOPIC], COMMIT_SCHEMA).select(
        col("body.group").alias("consumer_group"),
        "body.topic",
        col("body.partition").alias("partition_no"),
        "body.offset",
        struct(*TIME_ORDER).alias("made_at"),
    )
    latest_offset = max_by("offset", "made_at").alias("committed_offset")
    return commits.dropna().groupBy("consumer_group", *PARTITION).agg(latest_offset)


def topic_replay(
    spark: SparkSession,
    data_dir: str,
    topics: Sequence[str] = (),
    group: str | None = "archiver",
    since: datetime | None = DEFAULT_NOW - timedelta(hours=1),
) -> DataFrame:
    """Replay topics from a group's committed offsets and from a timestamp. Pass None to skip either mode."""
    records = read_table(spark, data_dir, "topic_records").drop("headers")
    messages = records.where(col("topic") != COMMITS_TOPIC)
    replays_by_mode = {}
    if since is not None:
        replays_by_mode["time"] = replay(messages, topics, since=since)
    if group is not None:
        commits = get_committed_offsets(records).where(col("consumer_group") == group)
        start_offsets = commits.select(
            *PARTITION, col("committed_offset").alias("start_offset")
        )
        replays_by_mode["offsets"] = replay(
            messages, topics, start_offsets=materialize(start_offsets)
        )
    return union_tables(replays_by_mode, "mode").select("mode", *records.columns)


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's lag per partition and per topic."""
    records = read_table(spark, data_dir, "topic_records")
    end_offsets = records.groupBy(*PARTITION).agg(
        (F.max("offset_no") + 1).alias("end_offset")
    )
    commits = get_committed_offsets(records)
    subscribed_partitions = (
        commits.select("consumer_group", "topic").distinct().join(end_offsets, "topic")
    )
    lag = or_zero("end_offset") - or_zero("committed_offset")
    return subscribed_partitions.join(
        commits, ["consumer_group", *PARTITION], "full"
    ).select(
        "consumer_group",
        *PARTITION,
        *(or_zero(name).alias(name) for name in ("committed_offset", "end_offset")),
        lag.alias("lag"),
        F.sum(lag)
        .over(Window.partitionBy("consumer_group", "topic"))
        .alias("topic_lag"),
    )


def topic_retention(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    now: datetime = DEFAULT_NOW,
    max_hours: int = 168,
    size_limits: Sequence[int] = (1 << 30, 4096),
) -> DataFrame:
    """Apply the age limit and each size limit to every partition, and report what is retained.

    The running total is computed without the payloads; full records are then filtered by the
    resulting cutoff offsets.
    """
    job = Job(spark, data_dir, output)
    records = job.read("topic_records")
    is_recent = col("ts") >= now - timedelta(hours=max_hours)
    size = or_zero(octet_length("record_key")).cast("long") + or_zero(
        octet_length("payload")
    )
    sizes = records.select(
        *RECORD_ID_COLUMNS, is_recent.alias("recent"), size.alias("size")
    ).distinct()
    cumulative_sizes = with_running_aggregates(
        sizes, PARTITION, [bitwise_not("offset_no")], from_end=total("size")
    )

    max_bytes = explode(lit(list(size_limits)).cast("array<bigint>")).alias("max_bytes")
    is_retained = col("recent") & (col("from_end") <= col("max_bytes"))
    retention_stats = (
        cumulative_sizes.select("*", max_bytes)
        .groupBy("max_bytes", *PARTITION)
        .agg(
            count_if(is_retained).alias("kept_count"),
            count_if(~is_retained).alias("dropped_count"),
            or_zero(F.sum(when(is_retained, col("size")))).alias("kept_bytes"),
            F.min(when(is_retained, col("offset_no"))).alias("first_kept_offset"),
        )
    )
    report = job.save("report", retention_stats)
    candidates = (
        records.where(is_recent)
        .dropDuplicates(RECORD_ID_COLUMNS)
        .join(broadcast_if_small(report), PARTITION)
    )
    retained = candidates.where(col("offset_no") >= col("first_kept_offset"))
    table = job.table("records", partition_by=["max_bytes"])
    table.overwrite(retained.select("max_bytes", *records.columns))
    return report
