"""Message topics in the ``topic_records`` table schema: decoding, publishing and replay."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    concat,
    element_at,
    from_json,
    least,
    lit,
    nvl2,
    pmod,
    reverse,
    sort_array,
    struct,
    to_json,
    transform,
    try_element_at,
    xxhash64,
)
from pyspark.sql.types import StructType

from millrace.functions.columns import ColumnLike, as_column
from millrace.functions.payloads import with_parsed_body
from millrace.operators.ordered import row_count, row_number, with_running_aggregates
from millrace.operators.ranking import page_number
from millrace.sources.scratch import broadcast_if_small

# Unique key of a record within a topic and across topics. Rows with the same key are duplicates.
POSITION_COLUMNS = ["partition_no", "offset_no"]
RECORD_ID_COLUMNS = ["topic", *POSITION_COLUMNS]
# The order in which records are applied, within a topic and across topics.
TIME_ORDER = ["ts", *POSITION_COLUMNS]
CROSS_TOPIC_ORDER = ["ts", *RECORD_ID_COLUMNS]

_HEADERS_TYPE = "array<struct<key string, value string>>"
_JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def decode(records: DataFrame, topics: Sequence[str], schema: str) -> DataFrame:
    """Parse the payloads of the given topics into ``body``, dropping records that are not JSON objects."""
    filtered_df = records.where(col("topic").isin(*topics))
    return (
        with_parsed_body(filtered_df, "payload", schema)
        .where("is_object")
        .drop("is_object")
    )


def to_keyed_json(key: ColumnLike, *fields: ColumnLike) -> list[Column]:
    """Build the ``record_key`` and JSON ``payload`` columns of an outgoing record."""
    payload = to_json(struct(*fields), _JSON_OPTIONS)
    return [as_column(key).alias("record_key"), payload.alias("payload")]


def parse_payload(schema: StructType | str) -> Column:
    """Parse a payload written by ``to_keyed_json`` into a struct."""
    return from_json("payload", schema, _JSON_OPTIONS)


def make_headers(values: Mapping[str, ColumnLike]) -> Column:
    """Build a headers array from a mapping of names to values."""
    pairs = (
        struct(lit(name), as_column(v).cast("string")) for name, v in values.items()
    )
    return array(*(pair.cast("struct<key string, value string>") for pair in pairs))


def header(name: str) -> Column:
    """Return the value of the record's last header with the given name."""
    return try_element_at(F.filter("headers", lambda h: h["key"] == name), lit(-1))[
        "value"
    ]


def merge_headers(new_headers: Mapping[str, ColumnLike]) -> Column:
    """Merge new headers into the record's headers, sorted by name and keeping the last value for each name."""
    existing_headers = F.filter(
        coalesce("headers", array()), lambda h: h["key"].isNotNull()
    )
    newest_first = reverse(concat(existing_headers, make_headers(new_headers)))

    def get_last_header(name: Column) -> Column:
        return element_at(
            newest_first, array_position(newest_first["key"], name).cast("int")
        )

    return transform(sort_array(array_distinct(newest_first["key"])), get_last_header)


def assign_positions(
    df: DataFrame,
    order_col: str,
    num_partitions: int,
    batch_size: int,
    partitioner: str | Column = "keyed",
) -> DataFrame:
    """Assign outgoing rows a ``partition_no``, a contiguous ``offset_no`` and batch metadata.

    ``partitioner`` is ``keyed`` (rows with the same ``record_key`` share a partition and null keys
    are spread across partitions), ``round_robin``, or a column that determines the partition.
    """
    partitioners = {
        "keyed": nvl2("record_key", xxhash64("record_key"), xxhash64(order_col)),
        "round_robin": col("_row_no") - 1,
    }
    partition_expr = (
        partitioners[partitioner] if isinstance(partitioner, str) else partitioner
    )
    numbered_df = with_running_aggregates(
        df, [], [order_col], stored=True, _row_no=row_number(), _rows=row_count()
    )
    batch_no = page_number("_row_no", batch_size) - 1
    remaining_rows = col("_rows") - batch_no * batch_size
    partitioned_df = numbered_df.select(
        *df.columns,
        pmod(partition_expr, lit(num_partitions)).cast("int").alias("partition_no"),
        batch_no.alias("batch_no"),
        least(remaining_rows, lit(batch_size)).cast("int").alias("batch_size"),
        page_number("_rows", batch_size).alias("total_batches"),
    )
    offsets_df = with_running_aggregates(
        partitioned_df, ["partition_no"], [order_col], offset_no=row_number()
    )
    return offsets_df.withColumn("offset_no", col("offset_no") - 1)


def replay(
    records: DataFrame,
    topics: Sequence[str] = (),
    start_offsets: DataFrame | None = None,
    since: datetime | None = None,
) -> DataFrame:
    """Return the deduplicated records of the given topics (default: all), starting at given offsets or a timestamp.

    ``start_offsets`` has ``topic``, ``partition_no`` and ``start_offset``; partitions missing
    from it are replayed from the earliest offset.
    """
    filtered_df = records.where(col("topic").isin(*topics)) if topics else records
    if since is not None:
        filtered_df = filtered_df.where(col("ts") >= since)
    if start_offsets is not None:
        filtered_df = filtered_df.join(
            broadcast_if_small(start_offsets), ["topic", "partition_no"], "left"
        )
        filtered_df = filtered_df.where(
            col("offset_no") >= coalesce("start_offset", "offset_no")
        )
    return filtered_df.select(*records.columns).dropDuplicates(RECORD_ID_COLUMNS)


def from_connector(messages: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source, read with ``includeHeaders``, to topic records."""
    return messages.select(
        "topic",
        col("partition").alias("partition_no"),
        col("offset").alias("offset_no"),
        col("timestamp").alias("ts"),
        col("key").cast("string").alias("record_key"),
        col("value").cast("string").alias("payload"),
        col("headers").cast(_HEADERS_TYPE).alias("headers"),
    )


def to_connector(records: DataFrame) -> DataFrame:
    """Convert topic records to the schema expected by Spark's Kafka sink."""
    return records.select(
        "topic",
        col("partition_no").alias("partition"),
        col("record_key").cast("binary").alias("key"),
        col("payload").cast("binary").alias("value"),
        col("headers").cast("array<struct<key string, value binary>>").alias("headers"),
    )
