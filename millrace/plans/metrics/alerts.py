"""Metric monitoring and alert routing. Alerts are only recorded as rows; no notifications are sent."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    when,
)

from millrace.functions.columns import (
    all_matching_rules,
    or_zero,
    map_values_with_lookup,
)
from millrace.functions.times import MINUTE, window_start
from millrace.operators.series import (
    RUN_SCHEMA,
    SERIES_KEY,
    extract_fired_alerts,
    with_series_identity,
    deduplicate_samples,
    track_alert_states,
)
from millrace.sources.catalog import read_table
from millrace.streaming.job import Job
from millrace.streaming.upkeep import propagate_changes, recompute, recompute_tail

# Metric name and high-usage threshold (percent) for each host gauge.
HOST_GAUGES = {
    "cpu": ("host_cpu_usage", 80),
    "memory": ("host_memory_usage", 90),
    "disk": ("host_disk_usage", 85),
}
HOST_TRAFFIC = {
    "network_in": "host_network_in_bytes",
    "network_out": "host_network_out_bytes",
}


class AlertRule(NamedTuple):
    """A rule that fires when the SQL ``condition`` on a metric's ``reading`` stays true for ``seconds``."""

    name: str
    severity: str
    metric: str
    condition: str
    seconds: int


ALERT_RULES = (
    AlertRule("TargetDown", "critical", "up", "reading = 0", MINUTE),
    AlertRule(
        "ConsumerLag", "warning", "consumer_lag_max", "reading > 10000", 5 * MINUTE
    ),
)
# A series with no samples for longer than this is considered stale.
MAX_SAMPLE_GAP = 5 * MINUTE


def _aggregate_host_metrics(samples: DataFrame) -> DataFrame:
    def reading_for(metric: str) -> Column:
        return when(col("metric") == metric, col("reading"))

    gauges, (disk_metric, disk_threshold) = HOST_GAUGES.items(), HOST_GAUGES["disk"]
    return (
        deduplicate_samples(samples)
        .groupBy("window_start", "host")
        .agg(
            *(
                avg(reading_for(metric)).alias(f"avg_{name}")
                for name, (metric, _) in gauges
            ),
            *(
                or_zero(F.sum(reading_for(metric))).alias(name)
                for name, metric in HOST_TRAFFIC.items()
            ),
            *(
                count_if(reading_for(m) >= threshold).alias(f"high_{name}")
                for name, (m, threshold) in gauges
            ),
            (count_if(reading_for(disk_metric) > disk_threshold) > 0).alias(
                "disk_alert"
            ),
        )
    )


def host_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
) -> DataFrame:
    """Maintain per-host usage, threshold breach counts and disk alerts in five-minute windows."""
    job = Job(spark, data_dir, output, progress)
    key = ["window_start", "host"]
    metrics = [metric for metric, _ in HOST_GAUGES.values()] + list(
        HOST_TRAFFIC.values()
    )
    monitored_samples = job.stream("metric_samples", spread=True).where(
        col("metric").isin(metrics)
    )
    samples = with_series_identity(monitored_samples, "host").where(isnotnull("host"))
    report_table = job.table("report", key)
    job.run(
        samples.withColumn("window_start", window_start("ts", 5 * MINUTE)),
        recompute(job.table("samples", key), report_table, _aggregate_host_metrics),
        propagate_changes(
            report_table, job.table("alerts", key), lambda df: df.where("disk_alert")
        ),
    )
    return report_table.read()


def sustained_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    rules: Sequence[AlertRule] = ALERT_RULES,
) -> DataFrame:
    """Fire an alert once its condition has been true for the rule's duration, and record when it resolves.

    Each series resumes from the last sample before its new samples, however long the condition has been true.
    """
    job = Job(spark, data_dir, output, progress)
    key = ["alert", "series_hash", "series"]
    states_table = job.table("states", [*key, "ts"])
    alerts_table = job.table("alerts", [*key, "pending_since"])

    def lookup_rule_field(field: str) -> Column:
        return map_values_with_lookup(
            "alert", {rule.name: getattr(rule, field) for rule in rules}
        )

    def compute_alert_states(samples: DataFrame) -> DataFrame:
        condition_met = coalesce(
            *(when(col("alert") == r.name, expr(r.condition)) for r in rules)
        )
        return track_alert_states(
            samples, condition_met, lookup_rule_field("seconds"), MAX_SAMPLE_GAP
        )

    def update_alerts(batch_df: DataFrame, batch_id: int) -> None:
        recomputed_states = states_table.written(batch_id)
        severity = lookup_rule_field("severity").alias("severity")
        fired_alerts = extract_fired_alerts(recomputed_states).select(
            *alerts_table.key, severity, "fired_at", "resolved_at"
        )
        # Any run that overlaps the recomputed samples, or previously started at one of them, may have changed.
        run_starts = explode(array_compact(array("ts", "run.pending_since"))).alias(
            "pending_since"
        )
        alerts_table.replace(
            fired_alerts, recomputed_states.select(*key, run_starts), batch_id
        )

    metrics = [rule.metric for rule in rules]
    monitored_samples = job.stream("metric_samples", spread=True).where(
        col("metric").isin(metrics)
    )
    matching_rules = all_matching_rules(
        {rule.name: col("metric") == rule.metric for rule in rules}
    )
    job.run(
        with_series_identity(monitored_samples).withColumn(
            "alert", explode(matching_rules)
        ),
        recompute_tail(
            job.table("samples", key),
            states_table,
            compute_alert_states,
            carry=col("run"),
            carry_type=RUN_SCHEMA,
        ),
        update_alerts,
    )
    return alerts_table.read().drop("series_hash")


def alert_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group firing alerts by minute and route them to receivers, muting warnings inhibited by a critical alert."""
    labels = ["alertname", "namespace", "cluster", "service", "severity", "team"]
    samples = read_table(spark, data_dir, "metric_samples")
    firing_samples = samples.where(
        (col("metric") == "alert_firing") & (col("reading") == 1)
    )
    minute_start = window_start("ts", MINUTE).alias("minute_start")
    alerts = (
        with_series_identity(firing_samples, *labels)
        .select(minute_start, *SERIES_KEY, *labels)
        .fillna("", labels)
    )

    is_critical = col("severity") == "critical"
    is_warning = col("severity") == "warning"
    is_platform_team = col("team") == "platform"
    routing_rules = {
        "critical": is_critical,
        "warning": is_warning,
        "platform-team": is_platform_team & ~is_warning,
        "default": ~(is_critical | is_warning | is_platform_team),
    }
    inhibition_key = ["minute_start", "alertname", "namespace"]
    inhibiting_alerts = (
        alerts.where(is_critical)
        .select(*inhibition_key, lit(True).alias("covered"))
        .distinct()
    )
    alert_counts = alerts.distinct().groupBy("minute_start", *labels).count()
    muted_count = when(is_warning & col("covered"), col("count")).otherwise(0)
    routed_alerts = alert_counts.join(inhibiting_alerts, inhibition_key, "left")
    routed_alerts = routed_alerts.withColumn(
        "receiver", explode(all_matching_rules(routing_rules))
    )
    return routed_alerts.groupBy(
        "minute_start", "receiver", "alertname", "cluster", "service"
    ).agg(
        F.sum(col("count") - muted_count).alias("active_count"),
        F.sum(muted_count).alias("muted_count"),
    )
