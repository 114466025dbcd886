"""Jobs that publish, ingest, deduplicate and route topic messages."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, isnotnull, isnull, when

from millrace.functions.columns import first_matching_rule, with_column_evaluated_once
from millrace.functions.payloads import is_valid_json
from millrace.operators.changes import first_by_key
from millrace.sources import topics
from millrace.sources.catalog import read_table
from millrace.sources.topics import POSITION_COLUMNS, RECORD_ID_COLUMNS
from millrace.streaming.job import Job
from millrace.streaming.upkeep import append_deduplicated, merge

# Maps each payload field of a published order to its source column.
ORDER_FIELDS = {
    "orderId": "order_id",
    "userId": "user_id",
    "productId": "product_id",
    "quantity": "quantity",
    "price": "price",
    "orderTime": "order_time",
    "source": "channel",
    "status": "status",
}
BATCH_HEADERS = {
    "batch-id": "batch_no",
    "batch-size": "batch_size",
    "total-batches": "total_batches",
}


def topic_publish(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    other_dirs: Sequence[str] = (),
    partitions: int = 3,
    batch_size: int = 100,
    placement: str | Column = "keyed",
) -> DataFrame:
    """Publish orders from all channels to one topic, keyed by user, and write a batch manifest.

    Orders in ``other_dirs`` are unioned in; record IDs must be unique across all sources.
    """
    job = Job(spark, data_dir, output)
    sources = (
        read_table(spark, source_dir, "order_stream")
        for source_dir in (data_dir, *other_dirs)
    )
    orders = reduce(DataFrame.unionByName, sources).select(
        "record_id", col("user_id").alias("record_key"), *ORDER_FIELDS.values()
    )
    with_offsets = topics.assign_positions(
        orders, "record_id", partitions, batch_size, placement
    )
    fields = (col(column).alias(name) for name, column in ORDER_FIELDS.items())
    records = with_offsets.select(
        "record_id",
        *POSITION_COLUMNS,
        *topics.to_keyed_json("record_key", *fields),
        topics.make_headers(BATCH_HEADERS).alias("headers"),
    )
    published = job.save("topic", records, ["partition_no"]).select(
        "record_id",
        "record_key",
        *POSITION_COLUMNS,
        "payload",
        topics.header("batch-id").cast("long").alias("batch_no"),
        topics.header("batch-size").cast("int").alias("batch_size"),
    )
    manifest = published.groupBy("batch_no").agg(
        count("*").alias("record_count"),
        F.min("record_id").alias("first_record_id"),
        F.max("record_id").alias("last_record_id"),
    )
    job.table("manifest").overwrite(manifest)
    return published


def land_messages(messages: DataFrame, data_dir: str, progress: str) -> DataFrame:
    """Append a stream with the schema of Spark's Kafka source to the ``topic_records`` table."""
    job = Job(messages.sparkSession, data_dir, output=data_dir, progress=progress)
    return job.append_stream("topic_records.parquet", topics.from_connector(messages))


def message_dedup(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
) -> DataFrame:
    """Deduplicate records by topic and message ID, keeping the lowest (partition, offset).

    The output table doubles as the deduplication state, so duplicates may arrive arbitrarily late.
    """
    job = Job(spark, data_dir, output, progress)
    dedup_key = ["message_id", "topic", "anonymous_at"]
    # Records without a message ID are identified by partition and offset instead.
    fallback_id = when(isnull("message_id"), concat_ws(":", *POSITION_COLUMNS))
    records = job.stream("topic_records").select(
        *RECORD_ID_COLUMNS,
        topics.header("message-id").alias("message_id"),
        "ts",
        "record_key",
        "payload",
    )
    messages = job.table("messages", dedup_key)
    keep_first = merge(
        messages, lambda df: first_by_key(df, dedup_key, POSITION_COLUMNS)
    )
    job.run(records.withColumn("anonymous_at", fallback_id), keep_first)
    return messages.read().drop("anonymous_at")


def payload_error(payload: Column) -> Column:
    """Return an error code if the payload is not a single JSON object, otherwise null."""
    error_rules = {
        "no_payload": payload.isNull() | (payload == ""),
        "bad_json": ~is_valid_json(payload),
        "not_object": ~payload.rlike(r"\A\s*\{"),
    }
    return first_matching_rule(error_rules)


def dead_letters(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    process: Callable[[Column], Column] = payload_error,
) -> DataFrame:
    """Forward valid messages and route failures to a dead-letter queue with their source topic and error.

    ``process`` maps a payload to an error, or to null on success. The expression is
    deterministic, so failed messages are not retried.
    """
    job = Job(spark, data_dir, output, progress)
    has_error = isnotnull("error")
    dead_letter_headers = topics.merge_headers({"original-topic": "topic"})
    routing_columns = {
        "destination": when(has_error, "dead-letters").otherwise("passed"),
        "headers": when(has_error, dead_letter_headers).otherwise(col("headers")),
    }
    messages = job.table("messages", RECORD_ID_COLUMNS, ["destination"])

    def route_records(records: DataFrame) -> DataFrame:
        return with_column_evaluated_once(
            records, "error", process(col("payload"))
        ).withColumns(routing_columns)

    job.run(job.stream("topic_records"), append_deduplicated(messages, route_records))
    return (
        messages.read()
        .where(col("destination") == "dead-letters")
        .select(
            col("topic").alias("original_topic"),
            *POSITION_COLUMNS,
            "record_key",
            "payload",
            "error",
            col("ts").alias("failed_at"),
            "headers",
        )
    )
