"""Parse stack traces in the service logs to find error hotspots and failing methods."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    substring_index,
)

from millrace.functions.columns import with_column_evaluated_once
from millrace.operators.custom import flat_map
from millrace.sources.catalog import read_table
from millrace.streaming.job import Job

HOTSPOT_KEY = ["exception", "method", "location"]
# Parses a stack trace into one (exception, method, location) tuple per frame, innermost first.
FrameRule = Callable[[str], Iterable[tuple[str, str, str]]]

_LOG_COLUMNS = ["log_id", "ts", "service"]
_FRAME_PATTERN = r"\n[ \t\r]*+at ([^() \n]++\([^()\n]++)\)[ \t\r]*+(?=\n|\z)"
_TRIM_PATTERN = r"\A[ \t\r]++|(?<![ \t\r])[ \t\r]++\z"
_METHOD_CALL_PATTERN = r"(?:\A|\n)\tat ([^(\n]+)\("


def _filter_logs_with_traces(logs: DataFrame) -> DataFrame:
    return logs.select(*_LOG_COLUMNS, "error.stack_trace").where(
        isnotnull("stack_trace")
    )


def parse_stack_frames(logs: DataFrame, rule: FrameRule | None = None) -> DataFrame:
    """Explode each stack trace into one row per frame, with a 1-based ``position``.

    By default, the exception is the first line up to a colon, and a frame is any later line matching
    ``at method(location)``. The default parser uses native Spark functions; a custom ``rule`` runs in Python.
    """
    traces = _filter_logs_with_traces(logs)
    if rule is not None:

        def enumerate_frames(trace: str) -> Iterable[tuple]:
            return ((position, *frame) for position, frame in enumerate(rule(trace), 1))

        schema = "position int, exception string, method string, location string"
        return flat_map(
            traces, enumerate_frames, schema, "stack_trace", keep=_LOG_COLUMNS
        )

    first_line = regexp_replace(
        substring_index("stack_trace", "\n", 1), _TRIM_PATTERN, ""
    )
    with_exception = with_column_evaluated_once(
        traces, "exception", substring_index(first_line, ":", 1)
    )
    frames = with_exception.select(
        "*",
        posexplode(regexp_extract_all("stack_trace", lit(_FRAME_PATTERN))).alias(
            "at", "call"
        ),
    )
    method, location = (substring_index("call", "(", count) for count in (1, -1))
    position = (col("at") + 1).alias("position")
    return frames.select(
        *_LOG_COLUMNS,
        position,
        "exception",
        method.alias("method"),
        location.alias("location")
    )


def error_hotspots(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rule: FrameRule | None = None,
) -> DataFrame:
    """Write all stack frames and return occurrence counts per exception type, method and source location."""
    job = Job(spark, data_dir, output)
    frames = job.save("frames", parse_stack_frames(job.read("service_logs"), rule))
    per_log = frames.groupBy(*HOTSPOT_KEY, *_LOG_COLUMNS).agg(
        F.count("*").alias("frames"), F.min("position").alias("position")
    )
    return per_log.groupBy(*HOTSPOT_KEY).agg(
        F.sum("frames").alias("frame_count"),
        F.count("*").alias("log_count"),
        count_if(col("position") == 1).alias("top_count"),
        count_distinct("service").alias("service_count"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
    )


def failing_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per service, the stack traces that contain each method and those where it is the innermost frame."""
    methods = array_distinct(
        regexp_extract_all("stack_trace", lit(_METHOD_CALL_PATTERN))
    )
    traces = _filter_logs_with_traces(read_table(spark, data_dir, "service_logs"))
    calls = traces.select("service", posexplode(methods).alias("depth", "method"))
    return calls.groupBy("service", "method").agg(
        F.count("*").alias("traces"), count_if(col("depth") == 0).alias("thrown")
    )
