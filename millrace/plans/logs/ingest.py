"""Streaming jobs that parse raw log lines into structured tables partitioned by day.

Each job reads the ``log_lines`` table by default. When ``text_files`` is set, it treats
``data_dir`` as a directory or glob pattern of plain-text log files instead.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    isnull,
    lit,
    map_filter,
    regexp_replace,
    struct,
    to_date,
    to_json,
    trim,
    try_variant_get,
    when,
)

from millrace.functions import logs
from millrace.functions.columns import (
    first_matching_rule,
    holds,
    or_zero,
    with_column_evaluated_once,
)
from millrace.functions.payloads import (
    with_parsed_body,
    with_typed_body,
    with_parsed_json,
)
from millrace.functions.times import (
    HOUR,
    parse_timestamp,
    parse_iso_timestamp,
    seconds_between,
)
from millrace.operators.logs import (
    merge_multiline_records,
    parse_user_agents,
    with_ip_location,
)
from millrace.sources.catalog import read_table
from millrace.sources.log_files import number_lines, stream_text_files
from millrace.sources.scratch import materialize
from millrace.streaming.job import Job, Step
from millrace.streaming.upkeep import (
    append_deduplicated,
    propagate_changes,
    recompute_tail,
)

LINE_KEY = ["file_path", "line_no"]
POD_KEY = ["namespace", "pod"]
FAILED_DESTINATION = "failed-events"
DAILY_PARTITION_COLUMNS = ["destination", "day"]

# Logs from system and confidential namespaces are not collected.
DROPPED_NAMESPACES = (
    "kube-system",
    "kube-public",
    "kube-node-lease",
    "secrets",
    "sensitive",
)
DEFAULT_ORIGIN = {"cluster": "main", "environment": "production"}
MAX_EVENT_AGE = 168 * HOUR

CONTAINER_LINE_SCHEMA = "time string, stream string, log string"
SLOW_QUERY_SCHEMA = "timestamp string, node string, took_millis double, source string"
JSON_EVENT_SCHEMA = (
    "timestamp string, level string, service string, message string, trace_id string"
)
# Fields that describe the transport rather than the event.
TRANSPORT_FIELDS = ("host", "port", "@version")


def _run_ingest(
    job: Job, log_types: Sequence[str], text_files: bool, *steps: Step
) -> None:
    if not text_files:
        job.run(job.stream("log_lines").where(col("log_type").isin(*log_types)), *steps)
        return
    if len(log_types) != 1:
        raise ValueError("text files must all be of one log type")

    def process_text_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines = number_lines(batch_df, log_types[0])
        for step in steps:
            step(lines, batch_id)

    job.run(stream_text_files(job.spark, job.data_dir), process_text_batch)


def application_records(lines: DataFrame) -> DataFrame:
    """Merge and parse multiline ``time LEVEL text`` records, keeping the full text on parse failure.

    The ``carried`` column is the record number offset: the count of records in the file before these lines.
    """
    is_record_start = col("line").rlike(logs.APPLICATION_START_PATTERN)
    deduplicated = lines.select(*LINE_KEY, "line", "carried").distinct()
    records = merge_multiline_records(
        deduplicated, ["file_path", "carried"], is_record_start
    )
    parsed = logs.with_parsed_fields(
        records, "line", logs.APPLICATION_LOG_FORMAT, "head"
    )
    is_valid = isnotnull("ts")
    text = when(is_valid, col("head.text")).otherwise(col("line"))
    return parsed.withColumn("ts", parse_iso_timestamp("head.time")).select(
        *LINE_KEY,
        (col("record_no") + or_zero("carried")).alias("record_no"),
        "line_count",
        "ts",
        when(is_valid, col("head.level")).alias("level"),
        concat(text, "continuation").alias("message"),
        (~is_valid).alias("failed"),
        when(is_valid, "logs").otherwise(FAILED_DESTINATION).alias("destination"),
        to_date("ts").alias("day"),
    )


def app_log_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    text_files: bool = False,
) -> DataFrame:
    """Ingest application logs by day with stack traces attached, quarantining unparseable records.

    A late-arriving line can merge or split records, so each file is reprocessed from its first new line.
    """
    job = Job(spark, data_dir, output, progress)
    lines = job.table("lines", ["file_path"])
    records = job.table("records", LINE_KEY, DAILY_PARTITION_COLUMNS)
    recompute_step = recompute_tail(
        lines, records, application_records, carry=col("record_no") - 1
    )
    _run_ingest(job, ["application"], text_files, recompute_step)
    return records.read().drop("line_no", *DAILY_PARTITION_COLUMNS)


def parse_access_logs(lines: DataFrame) -> DataFrame:
    """Parse web access log lines. Malformed lines keep their raw text and have null parsed fields."""
    parsed = logs.with_parsed_fields(lines, "line", logs.ACCESS_LOG_FORMAT, "found")
    timestamped = with_column_evaluated_once(
        parsed, "ts", parse_timestamp("found.time", ["dd/MMM/yyyy:HH:mm:ss Z"])
    )
    is_valid = isnotnull("ts")
    fields = {
        name: when(is_valid, col(f"found.{name}"))
        for name in logs.ACCESS_LOG_FORMAT.names
    }
    return timestamped.select(
        *LINE_KEY,
        (~is_valid).alias("failed"),
        fields["client"].alias("client"),
        "ts",
        fields["method"].alias("method"),
        fields["path"].alias("path"),
        fields["status"].cast("int").alias("status"),
        fields["bytes"].try_cast("long").alias("bytes"),
        when(fields["combined"] != "", fields["referrer"]).alias("referrer"),
        when(fields["combined"] != "", fields["agent"]).alias("agent"),
        when(~is_valid, col("line")).alias("raw"),
        when(is_valid, "requests").otherwise(FAILED_DESTINATION).alias("destination"),
        to_date("ts").alias("day"),
    )


def access_log_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    text_files: bool = False,
    lookup_dir: str | None = None,
) -> DataFrame:
    """Ingest web requests by day, enriched with geolocation, browser, OS and device.

    The ``ip_ranges`` and ``text_rules`` lookup tables are read from ``lookup_dir`` (default: ``data_dir``).
    """
    job = Job(spark, data_dir, output, progress)
    ip_ranges = read_table(spark, lookup_dir or data_dir, "ip_ranges")
    user_agent_rules = read_table(spark, lookup_dir or data_dir, "text_rules")

    def parse_and_enrich(lines: DataFrame) -> DataFrame:
        geolocated = materialize(
            with_ip_location(parse_access_logs(lines), "client", ip_ranges)
        )
        return parse_user_agents(
            geolocated, "agent", user_agent_rules, ["browser", "os", "device"]
        )

    requests = job.table("requests", LINE_KEY, DAILY_PARTITION_COLUMNS)
    _run_ingest(
        job, ["access"], text_files, append_deduplicated(requests, parse_and_enrich)
    )
    return requests.read().drop("raw", *DAILY_PARTITION_COLUMNS)


def parse_container_logs(lines: DataFrame) -> DataFrame:
    """Parse JSON or plain-text container logs, add pod fields, redact secrets and assign a destination.

    Malformed lines keep only their source metadata, because undecoded text could contain secrets
    in a form that redaction misses.
    """
    with_file_fields = logs.with_parsed_fields(
        lines, "file_path", logs.CONTAINER_FILENAME_FORMAT, "file"
    )
    filtered = with_file_fields.where(
        ~holds(col("file.namespace").isin(*DROPPED_NAMESPACES))
    )
    with_plain_fields = logs.with_parsed_fields(
        filtered, "line", logs.CONTAINER_LOG_FORMAT, "plain"
    )
    parsed = with_parsed_body(with_plain_fields, "line", CONTAINER_LINE_SCHEMA)
    json_entry = struct(
        "body.time",
        "body.stream",
        regexp_replace("body.log", r"\n\z", "").alias("text"),
    )
    entry = when(col("is_object"), json_entry).otherwise(col("plain"))
    entries = parsed.select(*LINE_KEY, "file.*", entry.alias("entry"))
    is_complete = isnotnull("entry.stream") & isnotnull("entry.text")
    timestamped = with_column_evaluated_once(
        entries, "ts", when(is_complete, parse_iso_timestamp("entry.time"))
    )

    is_valid = isnotnull("ts")
    routing_rules = {
        FAILED_DESTINATION: ~is_valid,
        "production-logs": col("namespace") == "production",
        "staging-logs": col("namespace") == "staging",
        "frontend-logs": col("file_path").contains("app-frontend"),
    }
    return with_parsed_body(timestamped, "entry.text", "trace_id string").select(
        *LINE_KEY,
        "pod",
        "namespace",
        "container",
        "ts",
        when(is_valid, logs.redact("entry.stream")).alias("stream"),
        when(is_valid, logs.extract_log_level("entry.text")).alias("level"),
        when(is_valid, logs.redact("body.trace_id")).alias("trace_id"),
        when(is_valid, logs.redact("entry.text")).alias("message"),
        first_matching_rule(routing_rules, "other-logs").alias("destination"),
        to_date("ts").alias("day"),
    )


def container_log_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    text_files: bool = False,
    origin: Mapping[str, str] = DEFAULT_ORIGIN,
    pods: DataFrame | None = None,
) -> DataFrame:
    """Ingest container logs by destination and day, dropping system namespaces and redacting secrets.

    ``origin`` defines constant columns added to every stored row. ``pods`` is a lookup table with one row
    per ``namespace`` and ``pod``; its other columns, such as the host or labels, are joined in and stored.
    """
    job = Job(spark, data_dir, output, progress)
    origin_columns = {name: lit(value) for name, value in origin.items()}
    pod_columns = [] if pods is None else pods.drop(*POD_KEY).columns

    def parse_and_enrich(lines: DataFrame) -> DataFrame:
        parsed = parse_container_logs(lines).withColumns(origin_columns)
        return (
            parsed
            if pods is None
            else parsed.join(pods, POD_KEY, "left").select(
                *parsed.columns, *pod_columns
            )
        )

    records = job.table("records", LINE_KEY, DAILY_PARTITION_COLUMNS)
    _run_ingest(
        job, ["container"], text_files, append_deduplicated(records, parse_and_enrich)
    )
    return records.read().drop("day", *origin_columns, *pod_columns)


def server_records(lines: DataFrame) -> DataFrame:
    """Parse server, slow-query and GC logs, tagging parse failures, alerts, very slow queries and long pauses."""
    log_type, line = col("log_type"), col("line")
    is_record_start = (log_type == "slowlog") | line.rlike(logs.BRACKETED_START_PATTERN)
    deduplicated = lines.select(*LINE_KEY, "log_type", "line").distinct()
    records = merge_multiline_records(
        deduplicated, ["file_path", "log_type"], is_record_start
    )
    records = logs.with_parsed_fields(
        records, when(log_type == "server", line), logs.SERVER_LOG_FORMAT, "server"
    )
    records = logs.with_parsed_fields(
        records, when(log_type == "gc", line), logs.GC_LOG_FORMAT, "gc"
    )
    records = with_parsed_body(
        records, when(log_type == "slowlog", line), SLOW_QUERY_SCHEMA
    )

    raw_timestamp = coalesce(trim("server.time"), trim("gc.time"), "body.timestamp")
    pause_ms = concat("gc.seconds", lit("e3")).cast("double")
    fields = {
        "level": trim("server.level"),
        "component": trim(coalesce("server.component", "gc.component")),
        "node": coalesce(trim("server.node"), "body.node"),
        "duration_ms": coalesce(pause_ms, "body.took_millis"),
        "message": concat(
            coalesce("server.text", "gc.text", "body.source"), "continuation"
        ),
    }
    is_valid = isnotnull("ts")
    parsed = with_column_evaluated_once(
        records, "ts", parse_iso_timestamp(raw_timestamp)
    ).select(
        *LINE_KEY,
        "log_type",
        "ts",
        *(when(is_valid, value).alias(name) for name, value in fields.items()),
        when(~is_valid, concat(line, "continuation")).alias("raw"),
    )
    tag_rules = {
        "parse_failure": ~is_valid,
        "alert": col("level").isin("ERROR", "WARN"),
        "very_slow_query": (log_type == "slowlog") & (col("duration_ms") > 5000),
        "long_gc_pause": (log_type == "gc") & (col("duration_ms") > 1000),
    }
    return parsed.withColumns(
        {"tag": first_matching_rule(tag_rules), "day": to_date("ts")}
    )


def server_log_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    text_files: bool = False,
    log_types: Sequence[str] = ("server", "slowlog", "gc"),
) -> DataFrame:
    """Ingest server-side logs by day and copy errors and warnings to an ``alerts`` table."""
    job = Job(spark, data_dir, output, progress)
    key_columns = ["log_type", *LINE_KEY]
    records = job.table("records", key_columns, ["day"])
    alerts = job.table("alerts", key_columns)
    _run_ingest(
        job,
        log_types,
        text_files,
        recompute_tail(
            job.table("lines", ["log_type", "file_path"]), records, server_records
        ),
        propagate_changes(records, alerts, lambda df: df.where(col("tag") == "alert")),
    )
    return records.read().drop("raw", "day")


def json_events(lines: DataFrame) -> DataFrame:
    """Parse JSON lines and derive each event's time and outcome. Fields outside the schema are kept in ``fields``."""
    parsed = with_typed_body(
        with_parsed_json(lines, "line", "event"), "event", JSON_EVENT_SCHEMA
    )
    timestamped = with_column_evaluated_once(
        parsed, "stated", parse_iso_timestamp("body.timestamp")
    )
    ts = coalesce("stated", "read_at")
    quarantine_rules = {
        "failed": ~col("is_object"),
        "too_old": seconds_between(ts, "read_at") > MAX_EVENT_AGE,
    }
    outcome = first_matching_rule(quarantine_rules, "stored")
    all_fields = try_variant_get("event", "$", "map<string, variant>")
    event_fields = map_filter(all_fields, lambda name, _: ~name.isin(*TRANSPORT_FIELDS))
    return timestamped.select(
        *LINE_KEY,
        outcome.alias("outcome"),
        ts.alias("ts"),
        isnull("stated").alias("time_guessed"),
        to_date(ts).alias("day"),
        *(f"body.{name}" for name in ("level", "service", "message", "trace_id")),
        col("read_at").alias("received_at"),
        col("file_path").alias("origin"),
        to_json(event_fields).alias("fields"),
        when(outcome != "stored", col("line")).alias("raw"),
    )


def json_event_intake(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    text_files: bool = False,
) -> DataFrame:
    """Ingest JSON events by day, quarantining malformed and stale events with their raw text."""
    job = Job(spark, data_dir, output, progress)
    events = job.table("events", LINE_KEY, ["outcome", "day"])
    _run_ingest(job, ["json"], text_files, append_deduplicated(events, json_events))
    return events.read().drop("received_at", "origin", "fields", "raw")
