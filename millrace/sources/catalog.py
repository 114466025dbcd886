"""Input table schemas, with batch and streaming readers.

A data directory contains one ``<name>.parquet`` per table, either a single file or a directory
of files. Streaming reads pick up new files as they land in that directory.
"""

from pyspark.sql import DataFrame, SparkSession

from millrace.session import configure
from millrace.sources import files
from millrace.sources.scratch import input_bytes

SCHEMAS = {
    "user_events": """
        event_id bigint, ts timestamp, received_at timestamp, user_id string, session_id string,
        event_type string, page_url string, product_id string, duration double,
        search_text string, hit_count int, source_ip string, country string, device string""",
    "order_stream": """
        record_id bigint, order_id string, user_id string, product_id string, quantity int,
        price double, order_time bigint, status string, channel string, payment_method string,
        arrived_at timestamp""",
    "user_profiles": """
        change_id bigint, user_id string, changed_at timestamp, deleted boolean, username string,
        email string, phone string, loyalty_level string, region string, registered_at bigint,
        monthly_spend double, visits int, tickets int, days_inactive int, churned boolean""",
    "products": """
        product_id string, parent_id string, tenant_id string, name string, description string,
        brand string, category string, category_path string, price decimal(18,2),
        discount_percentage double, rating double, review_count int, sales_count int,
        view_count bigint, stock int, is_available boolean,
        attributes array<struct<name string, value string>>, tags array<string>,
        required_matches int,
        reviews array<struct<user_id string, rating double, remark string, written_at timestamp>>,
        created_at timestamp, boost_score double, doc_version bigint""",
    "topic_records": """
        topic string, partition_no int, offset_no bigint, ts timestamp, record_key string,
        payload string, headers array<struct<key string, value string>>""",
    "log_lines": """
        file_path string, line_no bigint, log_type string, line string, read_at timestamp""",
    "service_logs": """
        log_id bigint, ts timestamp, level string, service string,
        host struct<name string, ip string>, message string,
        error struct<code string, message string, stack_trace string>,
        http struct<method string, status_code smallint, url string, response_time double>,
        user_id string, tags array<string>""",
    "metric_samples": "metric string, labels map<string, string>, ts timestamp, reading double",
    "places": """
        place_id bigint, name string, category string, geo_point string,
        service_area struct<kind string, ring array<struct<lat double, lon double>>,
                            center struct<lat double, lon double>, radius_m double>""",
    "saved_searches": """
        search_id bigint, kind string, query_text string, min_match_pct int, category string,
        brands array<string>, price_min decimal(18,2), price_max decimal(18,2), in_stock boolean,
        sort_by string, page_no int, like_product_id string""",
    "text_rules": """
        rule_id bigint, kind string, term string, replacement string, tag string,
        pieces array<string>""",
    "ip_ranges": """
        range_id bigint, ip_from bigint, ip_to bigint, country string, city string, lat double,
        lon double""",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "orders": """
        o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,
        o_orderdate timestamp_ntz, o_orderpriority string""",
}

# Session config key that caps the micro-batch size, so a backlog is processed incrementally.
MAX_BATCH_BYTES = "spark.millrace.maxBatchBytes"

_MIN_REPARTITION_BYTES = 256 << 10
_SCAN_TASK_BYTES = 128 << 20


def _path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def _repartition_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores)
        if _MIN_REPARTITION_BYTES < size_bytes < cores * _SCAN_TASK_BYTES
        else df
    )


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read an input table.

    Set ``spread`` before expensive per-row work to repartition a table that is too small to give
    every core a scan task. Large tables are never repartitioned.
    """
    df = configure(spark).read.schema(SCHEMAS[name]).parquet(_path(data_dir, name))
    return _repartition_if_small(df, input_bytes(df)) if spread else df


def stream_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read an input table as a file stream. See ``read_table`` for ``spread``."""
    path = _path(data_dir, name)
    if files.is_file(configure(spark), path):
        # The file source only accepts directories and globs, so use a glob that matches just this file.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_bytes := spark.conf.get(MAX_BATCH_BYTES, None):
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    df = reader.parquet(path)
    return (
        _repartition_if_small(df, input_bytes(read_table(spark, data_dir, name)))
        if spread
        else df
    )
