"""Metrics evaluated at fixed intervals over a lookback window of each series."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    create_map,
    greatest,
    isnotnull,
    least,
    lit,
    try_divide,
    when,
)

from millrace.functions.columns import (
    first_matching_rule,
    holds,
    explode_key_values,
    or_zero,
    with_column_evaluated_once,
)
from millrace.functions.payloads import number
from millrace.functions.times import HOUR, MINUTE, window_start
from millrace.operators.series import (
    histogram_quantiles,
    with_series_identity,
    evaluate_range_windows,
)
from millrace.operators.statistics import percentiles
from millrace.sources.catalog import read_table
from millrace.sources.scratch import materialize
from millrace.streaming.job import Job

LOOKBACK = 5 * MINUTE

CPU_SECONDS = "container_cpu_usage_seconds_total"
CPU_QUOTA = "container_spec_cpu_quota"
MEMORY_BYTES = "container_memory_usage_bytes"
MEMORY_LIMIT = "container_spec_memory_limit_bytes"
REQUESTS = "http_requests_total"
DURATION_BUCKETS = "http_request_duration_seconds_bucket"

# Hourly price per CPU core and per GiB of memory.
PRICE_PER_CORE_HOUR = 0.032
PRICE_PER_GIB_HOUR = 0.004
# Minimum and maximum pod resource requests, in cores and bytes. The limit is a multiple of the request.
RESOURCE_REQUEST_BOUNDS = {"cpu": (0.1, 2.0), "memory": (2.0**27, 2.0**31)}
LIMIT_FACTOR = 2


def _load_samples(
    spark: SparkSession, data_dir: str, metrics: list[str], *labels: str
) -> DataFrame:
    samples = read_table(spark, data_dir, "metric_samples", spread=True)
    return with_series_identity(samples.where(col("metric").isin(metrics)), *labels)


def _sum_for_metric(metric: str, value_col: str) -> Column:
    return F.sum(when(col("metric") == metric, col(value_col)))


def counter_rates(
    spark: SparkSession, data_dir: str, lookback: int = LOOKBACK, step: int = 30
) -> DataFrame:
    """Compute per-second rates for all counters, adjusted for counter resets."""
    samples = read_table(spark, data_dir, "metric_samples", spread=True)
    counters = with_series_identity(samples.where(col("metric").endswith("_total")))
    rates = evaluate_range_windows(counters, lookback, step).where(isnotnull("rate"))
    return rates.select(
        "metric", "series", "eval_time", "sample_count", "rate", "instant_rate"
    )


def namespace_cost(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute CPU usage, memory usage and hourly cost per namespace, and also write them as new series."""
    job = Job(spark, data_dir, output)
    cpu = evaluate_range_windows(
        _load_samples(spark, data_dir, [CPU_SECONDS], "namespace"), HOUR, MINUTE
    )
    memory = evaluate_range_windows(
        _load_samples(spark, data_dir, [MEMORY_BYTES], "namespace"), LOOKBACK, MINUTE
    )
    usage = (
        cpu.where(isnotnull("rate")).unionByName(memory).where(isnotnull("namespace"))
    )
    cores = or_zero(_sum_for_metric(CPU_SECONDS, "rate"))
    gib = or_zero(_sum_for_metric(MEMORY_BYTES, "level")) / 2**30
    aggregations = {
        "cpu_cores": cores,
        "memory_gib": gib,
        "cpu_cost": cores * PRICE_PER_CORE_HOUR,
        "memory_cost": gib * PRICE_PER_GIB_HOUR,
        "cost_per_hour": cores * PRICE_PER_CORE_HOUR + gib * PRICE_PER_GIB_HOUR,
    }
    grouped = usage.groupBy("namespace", "eval_time")
    costs = job.save(
        "costs",
        grouped.agg(*(value.alias(name) for name, value in aggregations.items())),
    )
    samples = costs.select(
        explode_key_values(
            {f"namespace:{name}": name for name in aggregations}, "metric", "reading"
        ),
        create_map(lit("namespace"), "namespace").alias("labels"),
        col("eval_time").alias("ts"),
    )
    job.table("metric_samples").overwrite(
        samples.select("metric", "labels", "ts", "reading")
    )
    return costs


def _compute_request_rates(
    spark: SparkSession, data_dir: str, status_pattern: str
) -> DataFrame:
    """Evaluate each service's request rate every minute, with the ``share`` matching ``status_pattern``."""
    samples = _load_samples(spark, data_dir, [REQUESTS], "service", "status")
    rates = evaluate_range_windows(samples, LOOKBACK, MINUTE).where(
        isnotnull("service") & isnotnull("rate")
    )
    matching_rate = when(col("status").like(status_pattern), col("rate")).otherwise(0.0)
    return rates.groupBy("service", "eval_time").agg(
        F.sum("rate").alias("request_rate"),
        try_divide(F.sum(matching_rate), F.sum("rate")).alias("share"),
    )


def service_availability(
    spark: SparkSession,
    data_dir: str,
    objective: float = 0.999,
    max_error_ratio: float = 0.01,
) -> DataFrame:
    """Compute each service's request rate, error ratio and availability, and flag SLO violations."""
    error_ratio = col("share")
    return _compute_request_rates(spark, data_dir, "5__").select(
        "service",
        "eval_time",
        "request_rate",
        error_ratio.alias("error_ratio"),
        (1 - error_ratio).alias("availability"),
        holds(F.round(error_ratio, 9) > max_error_ratio).alias("high_error_rate"),
        holds(F.round(1 - error_ratio, 9) < objective).alias("slo_violated"),
    )


def canary_checks(
    spark: SparkSession,
    data_dir: str,
    min_success: float = 0.95,
    checks_per_round: int = 5,
    max_failed_checks: int = 3,
) -> DataFrame:
    """Return a canary rollout verdict per service for each consecutive round of one-minute success checks."""
    success_rates = _compute_request_rates(spark, data_dir, "2__").where(
        col("request_rate") > 0
    )
    round_start = window_start("eval_time", checks_per_round * MINUTE).alias(
        "round_start"
    )
    round_stats = success_rates.groupBy("service", round_start).agg(
        count("*").cast("int").alias("check_count"),
        count_if(F.round("share", 9) < min_success).cast("int").alias("miss_count"),
        F.min("share").alias("min_success"),
    )
    verdict_rules = {
        "failed": col("miss_count") > max_failed_checks,
        "passed": col("check_count") == checks_per_round,
    }
    return round_stats.withColumn(
        "verdict", first_matching_rule(verdict_rules, "inconclusive")
    )


def underused_pods(
    spark: SparkSession, data_dir: str, threshold: float = 0.1
) -> DataFrame:
    """Return the minutes in which a pod's CPU quota or memory limit utilization is below ``threshold``."""
    pod_key = ["namespace", "pod"]
    samples = _load_samples(
        spark, data_dir, [CPU_SECONDS, CPU_QUOTA, MEMORY_BYTES, MEMORY_LIMIT], *pod_key
    )
    series = evaluate_range_windows(samples.dropna(subset=pod_key), LOOKBACK, MINUTE)
    ratios = {
        "cpu_ratio": (
            _sum_for_metric(CPU_SECONDS, "rate"),
            _sum_for_metric(CPU_QUOTA, "level"),
        ),
        "memory_ratio": (
            _sum_for_metric(MEMORY_BYTES, "level"),
            _sum_for_metric(MEMORY_LIMIT, "level"),
        ),
    }
    utilization = series.groupBy(*pod_key, "eval_time").agg(
        *(
            try_divide(usage, limit).alias(name)
            for name, (usage, limit) in ratios.items()
        )
    )
    return utilization.where(F.round(least(*ratios), 9) < threshold)


def pod_rightsizing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recommend resource requests and limits for each pod from its p95 CPU usage and peak memory usage.

    Both are computed over the full history. A resource with no measurements gets no recommendation.
    """
    pod_key = ["namespace", "pod"]
    samples = _load_samples(
        spark, data_dir, [CPU_SECONDS, MEMORY_BYTES], *pod_key
    ).dropna(subset=pod_key)
    aggregations = _sum_for_metric(CPU_SECONDS, "rate").alias("cpu"), _sum_for_metric(
        MEMORY_BYTES, "level"
    ).alias("memory")
    usage = materialize(
        evaluate_range_windows(samples, LOOKBACK, MINUTE)
        .groupBy(*pod_key, "eval_time")
        .agg(*aggregations)
    )
    memory_peaks = (
        usage.dropna(how="all", subset=list(RESOURCE_REQUEST_BOUNDS))
        .groupBy(*pod_key)
        .agg(F.max("memory").alias("memory_peak"))
    )
    usage_stats = memory_peaks.join(
        percentiles(usage, pod_key, "cpu", {"cpu_p95": 95}), pod_key, "left"
    )

    def build_recommendation(resource: str, usage_col: str) -> list[Column]:
        min_request, max_request = map(lit, RESOURCE_REQUEST_BOUNDS[resource])
        request = when(
            isnotnull(usage_col), least(greatest(usage_col, min_request), max_request)
        )
        return [
            col(usage_col),
            request.alias(f"{resource}_request"),
            (LIMIT_FACTOR * request).alias(f"{resource}_limit"),
        ]

    recommendations = usage_stats.select(
        *pod_key,
        *build_recommendation("cpu", "cpu_p95"),
        *build_recommendation("memory", "memory_peak"),
    )
    return Job(spark, data_dir, output).save("recommendations", recommendations)


def bucket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each service's p95 and p99 latency from histogram bucket counters."""
    upper_bound = when(col("le") == "+Inf", float("inf")).otherwise(number("le"))
    samples = _load_samples(spark, data_dir, [DURATION_BUCKETS], "service", "le")
    bucket_samples = (
        with_column_evaluated_once(samples, "bound", upper_bound)
        .drop("le")
        .dropna(subset=["service", "bound"])
    )
    rates = evaluate_range_windows(bucket_samples, LOOKBACK, MINUTE).where(
        isnotnull("rate")
    )
    key = ["service", "eval_time"]
    buckets = rates.groupBy(*key, "bound").agg(F.sum("rate").alias("count"))
    quantiles = histogram_quantiles(
        buckets, key, {"p95_seconds": 0.95, "p99_seconds": 0.99}
    )
    return quantiles.withColumnRenamed("total", "request_rate")
