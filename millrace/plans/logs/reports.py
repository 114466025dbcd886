"""Reports on structured service logs: errors, latency and message templates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    isnotnull,
    least,
    lit,
    min_by,
    percentile_approx,
    sequence,
    sort_array,
    struct,
    timestamp_seconds,
    when,
)

from millrace.functions.columns import explode_key_values, fill_missing
from millrace.functions.logs import message_template
from millrace.functions.times import DAY, HOUR, MINUTE, add_seconds, slot, window_start
from millrace.operators.joins import with_global_aggregates
from millrace.operators.ranking import top, top_k_per_group
from millrace.operators.statistics import percentiles
from millrace.sources.catalog import read_table
from millrace.sources.scratch import materialize

# The relative rank error is 1 / accuracy, which keeps estimates well within one percentile of the exact value.
_QUANTILE_ACCURACY = 1000


def _is_error() -> Column:
    return col("level") == "ERROR"


def _load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    logs = read_table(spark, data_dir, "service_logs").where(
        isnotnull("http.response_time")
    )
    return logs.select(
        "ts",
        "service",
        "http.url",
        col("http.status_code").cast("int").alias("status"),
        col("http.response_time").alias("ms"),
    )


def log_patterns(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Return the most frequent message templates, with numbers and IDs masked."""
    logs = read_table(spark, data_dir, "service_logs", spread=True).where(
        isnotnull("message")
    )
    pattern_stats = logs.groupBy(message_template("message").alias("pattern")).agg(
        count("*").alias("log_count"),
        count_distinct("service").alias("service_count"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
    )
    return top(pattern_stats, [desc("log_count"), "pattern"], top_n).select(
        "rank_no", *pattern_stats.columns
    )


def error_report(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Return each hour's top error codes with a sample message, affected service count and error rate."""
    logs = read_table(spark, data_dir, "service_logs")
    logs = logs.withColumn("hour_start", window_start("ts", HOUR))
    hourly_stats = logs.groupBy("hour_start").agg(
        count_if(_is_error()).alias("error_count"),
        count_distinct(when(_is_error(), col("service"))).alias("affected_services"),
        (100 * count_if(_is_error()) / count("*")).alias("error_pct"),
    )
    by_code = logs.where(_is_error()).groupBy(
        "hour_start", fill_missing("error.code").alias("code")
    )
    code_counts = by_code.agg(
        count("*").alias("code_count"),
        F.min("log_id").alias("sample_log_id"),
        min_by("error.message", "log_id").alias("sample_message"),
    )
    top_codes = top_k_per_group(
        code_counts, ["hour_start"], [desc("code_count"), "code"], top_n
    )
    return top_codes.select("hour_start", "rank_no", *code_counts.columns[1:]).join(
        hourly_stats, "hour_start"
    )


def error_timeline(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Count errors per five-minute bucket of each hour with logs, in total (rank 0) and for the top services."""
    bucket_seconds = 5 * MINUTE
    logs = read_table(spark, data_dir, "service_logs")
    counts = logs.groupBy(
        window_start("ts", bucket_seconds).alias("bucket_start"),
        when(_is_error(), col("service")).alias("service"),
    ).agg(count_if(_is_error()).alias("error_count"))

    hours = counts.select(window_start("bucket_start", HOUR).alias("hour")).distinct()
    bucket_starts = array(
        *(add_seconds("hour", offset) for offset in range(0, HOUR, bucket_seconds))
    )
    zero_counts = hours.select(
        explode(bucket_starts).alias("bucket_start"), lit(0).alias("error_count")
    )
    totals = counts.unionByName(zero_counts, allowMissingColumns=True).groupBy(
        "bucket_start"
    )
    totals = totals.agg(
        lit(0).alias("rank_no"), F.sum("error_count").alias("error_count")
    )

    service_counts = counts.where(isnotnull("service"))
    top_services = top_k_per_group(
        service_counts, ["bucket_start"], [desc("error_count"), "service"], top_n
    )
    timeline = totals.unionByName(top_services, allowMissingColumns=True)
    return timeline.select("bucket_start", "rank_no", "service", "error_count")


def error_spikes(
    spark: SparkSession, data_dir: str, baseline_hours: int = 3, min_score: int = 2
) -> DataFrame:
    """Return hours where the relative increase in errors over the trailing mean exceeds ``min_score``."""
    logs = read_table(spark, data_dir, "service_logs")
    counts = logs.where(_is_error()).groupBy(slot("ts", HOUR).alias("hour")).count()
    # Fan out each hour's count to the later hours whose baseline window includes it.
    hour_offset = explode(sequence(lit(0), lit(baseline_hours))).alias("ahead")
    is_current_hour = col("ahead") == 0
    hourly_stats = (
        counts.select("*", hour_offset)
        .groupBy((col("hour") + col("ahead")).alias("hour"))
        .agg(
            F.sum(when(is_current_hour, col("count"))).alias("error_count"),
            F.sum(when(~is_current_hour, col("count"))).alias("before"),
        )
    )
    hourly_stats = with_global_aggregates(
        hourly_stats, logs, first_hour=slot(F.min("ts"), HOUR)
    )
    history_hours = least(col("hour") - col("first_hour"), lit(baseline_hours))
    baseline = col("before") / history_hours
    return hourly_stats.where(
        col("error_count") * history_hours > (min_score + 1) * col("before")
    ).select(
        timestamp_seconds(col("hour") * HOUR).alias("hour_start"),
        "error_count",
        baseline.alias("baseline"),
        ((col("error_count") - baseline) / baseline).alias("score"),
    )


def slow_endpoints(
    spark: SparkSession, data_dir: str, top_n: int = 20, slow_ms: float = 1000
) -> DataFrame:
    """Return latency percentiles and status counts for slow endpoints among each hour's ``top_n`` busiest."""
    key_columns = ["hour_start", "url"]
    requests = _load_requests(spark, data_dir).where(isnotnull("url"))
    requests = requests.withColumn("hour_start", window_start("ts", HOUR))
    by_status = requests.groupBy(*key_columns, "status").agg(
        count("*").alias("requests"), F.sum("ms").alias("ms")
    )
    status_count = when(isnotnull("status"), struct("status", "requests"))
    endpoint_stats = by_status.groupBy(*key_columns).agg(
        F.sum("requests").alias("requests"),
        (F.sum("ms") / F.sum("requests")).alias("avg_ms"),
        sort_array(collect_list(status_count)).alias("statuses"),
    )
    top_endpoints = top_k_per_group(
        endpoint_stats, ["hour_start"], [desc("requests"), "url"], top_n
    )
    slow_df = materialize(top_endpoints.where(F.round("avg_ms", 6) > slow_ms))
    # Compute percentiles only for the few slow endpoints, to avoid ranking every response time.
    percentile_levels = {f"p{percent}_ms": percent for percent in (50, 75, 95, 99)}
    latencies = percentiles(
        requests.join(slow_df, key_columns, "left_semi"),
        key_columns,
        "ms",
        percentile_levels,
    )
    return slow_df.join(latencies, key_columns).select(
        *key_columns, "requests", "avg_ms", *percentile_levels, "statuses"
    )


def service_report(spark: SparkSession, data_dir: str, top_n: int = 20) -> DataFrame:
    """Return latency, failure rate and throughput for the busiest services in each 15-minute window."""
    window_minutes = 15
    requests = _load_requests(spark, data_dir).where(isnotnull("service"))
    window_start_col = window_start("ts", window_minutes * MINUTE).alias("window_start")
    service_stats = requests.groupBy(window_start_col, "service").agg(
        count("*").alias("requests"),
        F.min("ms").alias("min_ms"),
        F.max("ms").alias("max_ms"),
        avg("ms").alias("avg_ms"),
        F.sum("ms").alias("sum_ms"),
        (100 * count_if(col("status") >= 500) / count("*")).alias("failure_pct"),
        (count("*") / window_minutes).alias("per_minute"),
    )
    order_by = [desc("requests"), "service"]
    return top_k_per_group(service_stats, ["window_start"], order_by, top_n).drop(
        "rank_no"
    )


def approx_latency_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean latency and approximate percentiles per five-minute bucket, per day and overall."""
    bucket_starts = {
        "5m": window_start("ts", 5 * MINUTE),
        "1d": window_start("ts", DAY),
        "all": timestamp_seconds(lit(0)),
    }
    percentile_levels = (50, 95, 99)
    approx_percentiles = percentile_approx(
        "ms", [p / 100 for p in percentile_levels], _QUANTILE_ACCURACY
    )
    requests = _load_requests(spark, data_dir).select(
        "ms", explode_key_values(bucket_starts, "grain", "bucket_start")
    )
    return requests.groupBy("grain", "bucket_start").agg(
        count("*").alias("requests"),
        avg("ms").alias("avg_ms"),
        *(
            approx_percentiles[i].alias(f"p{percent}_ms")
            for i, percent in enumerate(percentile_levels)
        ),
    )
