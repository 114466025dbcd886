"""Batch audits that score logins against a baseline of all users."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    isnotnull,
    ln,
    map_from_entries,
    stddev_pop,
    struct,
    try_divide,
)

from millrace.functions.columns import or_zero
from millrace.functions.times import HOUR, MINUTE, window_start
from millrace.operators.custom import BatchFold, fold_by_key
from millrace.operators.joins import with_global_aggregates
from millrace.plans.shop import deduplicate_events
from millrace.sources.catalog import read_table
from millrace.streaming.job import Job

BUCKET_SECONDS = 15 * MINUTE


def filter_known_user_events(
    user_events: DataFrame, event_type: str = "login"
) -> DataFrame:
    """Return events of the given type with a non-null ``user_id``."""
    return user_events.where((col("event_type") == event_type) & isnotnull("user_id"))


def _read_logins(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    logins = filter_known_user_events(read_table(spark, data_dir, "user_events"))
    return deduplicate_events(logins, "user_id", "ts", *columns)


def failed_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count authentication failures per user and hour."""
    failures = filter_known_user_events(
        read_table(spark, data_dir, "user_events"), "authentication_failed"
    )
    hour = window_start("ts", HOUR).alias("hour_start")
    return (
        deduplicate_events(failures, "user_id", "ts")
        .groupBy(hour, "user_id")
        .agg(
            count("*").alias("failures"),
            F.min("ts").alias("first_at"),
            F.max("ts").alias("last_at"),
        )
    )


def login_count_anomalies(
    spark: SparkSession, data_dir: str, output: str | None = None, min_score: float = 3
) -> DataFrame:
    """Compute the z-score of each user's login count per 15-minute bucket.

    Also writes the source IPs and countries of anomalous buckets to ``anomalies``.
    """
    job = Job(spark, data_dir, output)

    def count_logins(*columns: str) -> DataFrame:
        bucket = window_start("ts", BUCKET_SECONDS).alias("bucket_start")
        grouped = _read_logins(spark, data_dir, *columns).groupBy(
            "user_id", bucket, *columns
        )
        return grouped.agg(count("*").alias("login_count"))

    join_keys = ["user_id", "bucket_start"]
    login_count = col("login_count")
    buckets = job.save("buckets", count_logins())
    with_stats = with_global_aggregates(
        buckets, buckets, mean=avg(login_count), deviation=stddev_pop(login_count)
    )
    z_score = or_zero(try_divide(login_count - col("mean"), "deviation"))
    scored = with_stats.select(
        *buckets.columns,
        z_score.alias("score"),
        (F.round(z_score, 9) > min_score).alias("anomalous")
    )
    anomalies = scored.where("anomalous").select(*join_keys, "score")
    job.table("anomalies").overwrite(
        count_logins("source_ip", "country").join(anomalies, join_keys)
    )
    return scored


def rare_login_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each source IP by rarity: the negative log of the share of users who log in from it."""
    logins = _read_logins(spark, data_dir, "source_ip").where(isnotnull("source_ip"))
    source_stats = logins.groupBy("source_ip").agg(
        count_distinct("user_id").alias("user_count"),
        count("*").alias("login_count"),
        F.min("ts").alias("first_seen"),
    )
    with_totals = with_global_aggregates(
        source_stats, logins, all_users=count_distinct("user_id")
    )
    rarity = ln(col("all_users") / col("user_count"))
    return with_totals.select(*source_stats.columns, rarity.alias("score"))


def odd_hour_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each login by how unusual its hour of day is."""
    logins = (
        _read_logins(spark, data_dir).withColumn("hour_of_day", F.hour("ts")).drop("ts")
    )
    hour = col("hour_of_day")
    hour_counts = logins.groupBy(hour).count()
    count_by_hour = map_from_entries(collect_list(struct(hour, "count")))
    with_totals = with_global_aggregates(
        logins, hour_counts, by_hour=count_by_hour, all_logins=F.sum("count")
    )
    share = (col("by_hour")[hour] + 1) / (col("all_logins") + 24)
    return with_totals.select(
        *logins.columns, share.alias("hour_share"), (-ln(share)).alias("score")
    )


def _summarise_streaks(attempts: pa.RecordBatch) -> dict:
    """Summarise a batch's failure streaks, measured as the gaps before, between and after successes."""
    success_indices = np.flatnonzero(
        attempts["succeeded"].to_numpy(zero_copy_only=False)
    )
    streak_lengths = np.diff(success_indices, prepend=-1, append=len(attempts)) - 1
    return {
        "attempts": len(attempts),
        "first_streak": streak_lengths[0],
        "longest_streak": streak_lengths.max(),
        "current_streak": streak_lengths[-1],
    }


def _merge_streaks(earlier: dict, later: dict) -> dict:
    """Merge the summaries of two consecutive batches, combining the streak that spans their boundary."""
    boundary_streak = earlier["current_streak"] + later["first_streak"]
    return {
        "attempts": earlier["attempts"] + later["attempts"],
        "first_streak": (
            boundary_streak
            if earlier["first_streak"] == earlier["attempts"]
            else earlier["first_streak"]
        ),
        "longest_streak": max(
            earlier["longest_streak"], boundary_streak, later["longest_streak"]
        ),
        "current_streak": (
            boundary_streak
            if later["first_streak"] == later["attempts"]
            else later["current_streak"]
        ),
    }


def login_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's longest and current streak of failed logins, for use in a lockout policy."""
    events = read_table(spark, data_dir, "user_events").where(isnotnull("user_id"))
    attempts = events.where(col("event_type").isin("login", "authentication_failed"))
    schema = "attempts bigint, first_streak bigint, longest_streak bigint, current_streak bigint"
    streak_fold = BatchFold(schema, _summarise_streaks, _merge_streaks)
    deduplicated = deduplicate_events(attempts, "user_id", "ts", "event_type")
    deduplicated = deduplicated.select(
        "user_id", "ts", "event_id", (col("event_type") == "login").alias("succeeded")
    )
    return fold_by_key(deduplicated, ["user_id"], ["ts", "event_id"], streak_fold).drop(
        "first_streak"
    )
