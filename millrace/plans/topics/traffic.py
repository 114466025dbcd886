"""Throughput metrics for topics and for the stages of a job that consumes one."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, struct

from millrace.functions.columns import or_zero
from millrace.functions.payloads import with_parsed_body
from millrace.functions.times import MINUTE, window_start
from millrace.streaming.job import Job
from millrace.streaming.stages import Stage, run_stages_with_counts
from millrace.streaming.upkeep import append_deduplicated, maintain_sums

ORDER_EVENT_SCHEMA = (
    "eventType string, orderId string, customerId string, totalAmount double"
)
LARGE_ORDER_THRESHOLD = 500


def large_order_stages() -> list[Stage]:
    """Return stages that filter raw order events to valid new orders above ``LARGE_ORDER_THRESHOLD``."""
    amount = col("body.totalAmount")
    is_valid = (
        (col("body.orderId") != "") & (col("body.customerId") != "") & (amount > 0)
    )
    return [
        Stage(
            "parse",
            col("is_object"),
            rejects=True,
            prepare=lambda df: with_parsed_body(df, "payload", ORDER_EVENT_SCHEMA),
        ),
        Stage("select", col("body.eventType") == "ORDER_CREATED"),
        Stage("validate", is_valid, rejects=True),
        Stage("filter", amount > LARGE_ORDER_THRESHOLD),
    ]


def stream_stage_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    topic: str = "order-events",
    stages: Sequence[Stage] | None = None,
) -> DataFrame:
    """Stream a topic through the given stages and count each stage's input, output and error rows.

    Rows that pass every stage are written to ``records``. Counts include duplicate deliveries.
    """
    job = Job(spark, data_dir, output, progress)
    counts = job.table("counts")
    records = job.stream("topic_records").where(col("topic") == topic)
    job.run(
        records,
        run_stages_with_counts(
            stages or large_order_stages(), job.table("records"), counts
        ),
    )
    return counts.read()


def _aggregate_by_topic(partition_totals: DataFrame, seconds: int) -> DataFrame:
    topic_totals = partition_totals.groupBy("window_start", "topic").agg(
        F.sum("messages").alias("message_count"),
        F.sum("bytes").alias("byte_count"),
        F.min(struct(-col("messages"), "partition_no", "messages")).alias("busiest"),
    )
    message_count = col("message_count")
    return topic_totals.select(
        *topic_totals.drop("busiest").columns,
        (message_count / seconds).alias("messages_per_second"),
        (col("byte_count") / seconds).alias("bytes_per_second"),
        (
            100
            * message_count
            / F.sum(message_count).over(Window.partitionBy("window_start"))
        ).alias("volume_pct"),
        col("busiest.partition_no").alias("busiest_partition"),
        col("busiest.messages").alias("busiest_count"),
    )


def topic_traffic(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    seconds: int = 5 * MINUTE,
) -> DataFrame:
    """Maintain each topic's message and byte rates, share of total traffic and busiest partition per window.

    Duplicate deliveries are counted once. Partition totals are updated incrementally, and only
    the windows that receive new records are recomputed.
    """
    job = Job(spark, data_dir, output, progress)
    seen_records = job.table("seen", ["ts", "offset_no", "partition_no", "topic"])
    partition_totals = job.table(
        "partitions", ["window_start", "topic", "partition_no"]
    )
    traffic = job.table("traffic", ["window_start"])

    def assign_windows(records: DataFrame) -> DataFrame:
        return records.select(
            window_start("ts", seconds).alias("window_start"),
            "topic",
            "partition_no",
            "bytes",
        )

    def update_traffic(_: DataFrame, batch_id: int) -> None:
        changed_totals = partition_totals.written(batch_id)
        window_totals = (
            partition_totals.lookup(changed_totals, traffic.key)
            if traffic.exists()
            else changed_totals
        )
        traffic.replace(_aggregate_by_topic(window_totals, seconds), batch=batch_id)

    size = or_zero(octet_length("record_key")).cast("bigint") + or_zero(
        octet_length("payload")
    )
    records = job.stream("topic_records").select(*seen_records.key, size.alias("bytes"))
    job.run(
        records,
        append_deduplicated(seen_records),
        maintain_sums(seen_records, partition_totals, assign_windows, "messages"),
        update_traffic,
    )
    return traffic.read()
