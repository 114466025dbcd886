"""Time series management: cardinality, relabeling and rollups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    isnotnull,
    lit,
    map_entries,
    map_from_entries,
    nullif,
    sort_array,
    struct,
    to_date,
    when,
)

from millrace.functions.columns import explode_key_values
from millrace.functions.labels import is_finite, label, label_set, format_label_set
from millrace.functions.times import DAY, HOUR, MINUTE, window_start
from millrace.operators.ranking import top
from millrace.operators.series import copy_labels, drop_labels, keep_if, replace_label
from millrace.operators.statistics import (
    band_index,
    to_band_summaries,
    describe_bands,
    merge_band_summaries,
)
from millrace.sources.catalog import read_table
from millrace.streaming.job import Job
from millrace.streaming.upkeep import append, propagate_changes, merge

RESOLUTIONS = {"1m": MINUTE, "5m": 5 * MINUTE, "1h": HOUR, "1d": DAY}
WINDOW = ["resolution", "metric", "window_start"]


def series_cardinality(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Return the metrics with the most series, along with the distinct value count of each label."""
    samples = read_table(spark, data_dir, "metric_samples")
    # Deduplicate first, so that labels are sorted for only a few rows per series.
    raw_label_sets = samples.select(
        "metric", map_entries("labels").alias("entries")
    ).distinct()
    sorted_entries = label_set(map_from_entries("entries")).alias("entries")
    series = raw_label_sets.select("metric", sorted_entries).distinct()

    # Append a null entry to each series, so that the null-label group gives the series count.
    label_entries = series.select(
        "metric", explode(array_append("entries", None)).alias("entry")
    )
    label_counts = label_entries.groupBy("metric", col("entry.key").alias("label")).agg(
        count("*").alias("series"),
        count_distinct("entry.value").alias("distinct_values"),
    )
    label_cardinality = when(isnotnull("label"), struct("label", "distinct_values"))
    metrics = label_counts.groupBy("metric").agg(
        F.max("series").alias("series_count"),
        sort_array(collect_list(label_cardinality)).alias("label_values"),
    )
    return top(metrics, [desc("series_count"), "metric"], size).select(
        "rank_no", *metrics.columns
    )


def relabel_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the service discovery labels of scrape-enabled targets into their final labels."""
    samples = read_table(spark, data_dir, "metric_samples", spread=True)
    metrics_path = coalesce(nullif(label("__meta_path"), lit("")), lit("/metrics"))
    address_patterns = {"__address__": r"([^:]+)(?::\d+)?", "__meta_port": r"(\d+)"}
    targets = (
        samples.where((col("metric") == "up") & is_finite())
        .transform(keep_if, "__meta_scrape", "true")
        .withColumn("metrics_path", metrics_path)
        .transform(replace_label, address_patterns, "__address__", "$1:$2")
        .transform(copy_labels, "__meta_label_(.+)")
        .transform(replace_label, {"__address__": "(.*)"}, "instance", "$1")
        .transform(drop_labels, "__.*")
    )
    series = format_label_set(label_set()).alias("series")
    return targets.groupBy(series, "metrics_path", "ts").agg(
        F.max("reading").alias("reading")
    )


def _count_readings(samples: DataFrame) -> DataFrame:
    day = to_date("ts").alias("day")
    minute = window_start("ts", MINUTE).alias("minute")
    return samples.groupBy(
        day, "metric", band_index("reading"), minute, "reading"
    ).count()


def _assign_windows(readings: DataFrame) -> DataFrame:
    window_starts = {
        name: window_start("minute", duration) for name, duration in RESOLUTIONS.items()
    }
    return readings.select(
        "*", explode_key_values(window_starts, "resolution", "window_start")
    )


def metric_rollups(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
) -> DataFrame:
    """Maintain one-minute, five-minute, hourly and daily rollups of each metric, with exact p95 and p99.

    New samples are merged into each window's counts per value band. Only the stored readings in
    bands that contain a percentile are re-read.
    """
    job = Job(spark, data_dir, output, progress)
    readings_table = job.table("readings", ["day", "metric", "band"])
    bands_table = job.table("bands", WINDOW)
    rollups_table = job.table("rollups", WINDOW)

    def update_band_summaries(batch_df: DataFrame, batch_id: int) -> None:
        partial_summaries = to_band_summaries(
            _assign_windows(readings_table.written(batch_id)), WINDOW, "reading"
        )
        merge(bands_table, lambda df: merge_band_summaries(df, WINDOW))(
            partial_summaries, batch_id
        )

    def lookup_readings(percentile_bands: DataFrame) -> DataFrame:
        return _assign_windows(
            readings_table.lookup(
                percentile_bands.withColumn("day", to_date("window_start"))
            )
        )

    def compute_rollups(updated_summaries: DataFrame) -> DataFrame:
        return describe_bands(
            updated_summaries,
            lookup_readings,
            WINDOW,
            "reading",
            {"p95": 95, "p99": 99},
        ).select(
            *WINDOW,
            col("rows").alias("sample_count"),
            *(col(name).alias(f"{name}_value") for name in ("min", "max", "sum")),
            (col("sum") / col("rows")).alias("avg_value"),
            "p95",
            "p99",
        )

    samples = (
        job.stream("metric_samples", spread=True)
        .where(is_finite())
        .select("metric", "ts", "reading")
    )
    job.run(
        samples,
        append(readings_table, _count_readings),
        update_band_summaries,
        propagate_changes(bands_table, rollups_table, compute_rollups),
    )
    return rollups_table.read()
