"""A streaming monitor that learns baseline login behaviour and ranks anomalies.

Logins are aggregated per user into 15-minute buckets. Each day is scored by a model trained on
all previous days, which assigns every bucket three probabilities:

* ``high_count``: of at least this many logins, assuming each is followed by another at the baseline rate;
* ``new_source``: of a returning user logging in from an IP address they have never used before;
* ``time_of_day``: of a login in an hour whose historical activity is this low or lower.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, hour, lit, log10, struct, to_date

from millrace.functions.columns import holds, explode_key_values, or_zero
from millrace.functions.times import window_start
from millrace.operators.ordered import row_number, with_running_aggregates
from millrace.plans.security.logins import BUCKET_SECONDS, filter_known_user_events
from millrace.streaming.job import Job
from millrace.streaming.upkeep import (
    with_input_transform,
    propagate_changes,
    merge,
    publish_summary,
    recompute,
)

# Minimum number of historical buckets a model needs before it is used for scoring.
MIN_HISTORY = 20
SOURCE_KEY = ["user_id", "source_ip"]
_COUNT_COLUMNS = ("buckets", "logins", "returning", "new_source")


def first_uses(logins: DataFrame) -> DataFrame:
    """Return the first-seen day for each user and source IP."""
    return logins.groupBy(*SOURCE_KEY).agg(F.min("day").alias("day"))


def summarise_buckets(logins: DataFrame, sources: DataFrame) -> DataFrame:
    """Aggregate logins per user and 15-minute bucket, with the top influencer's source IP and country."""
    bucket_keys = ["day", "bucket_start", "user_id"]
    bucketed_logins = logins.distinct().withColumn(
        "bucket_start", window_start("ts", BUCKET_SECONDS)
    )
    source_counts = bucketed_logins.groupBy(
        *bucket_keys, "source_ip", "country"
    ).count()
    user_first_seen = sources.groupBy("user_id").agg(F.min("day").alias("user_since"))
    enriched_counts = source_counts.join(
        sources.withColumnRenamed("day", "source_since"), SOURCE_KEY, "left"
    )
    is_returning = col("user_since") < col("day")
    is_new_source = holds(is_returning & (col("source_since") == col("day")))
    # Pick the bucket's top influencer: prefer a new source IP, then the highest login count.
    influencer = F.max(struct(is_new_source, "count", "source_ip", "country"))
    return (
        enriched_counts.join(user_first_seen, "user_id")
        .groupBy(*bucket_keys)
        .agg(
            hour("bucket_start").alias("hour"),
            F.sum("count").alias("logins"),
            F.max(is_returning.cast("int")).alias("returning"),
            F.max(is_new_source.cast("int")).alias("new_source"),
            *(influencer[name].alias(name) for name in ("source_ip", "country")),
        )
    )


def hourly_counts(buckets: DataFrame) -> DataFrame:
    """Aggregate buckets by day and hour into the counts used to train the model."""
    grouped = buckets.withColumn("buckets", lit(1)).groupBy("day", "hour")
    return grouped.agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))


def daily_models(counts: DataFrame) -> DataFrame:
    """Build a model snapshot as of the start of each day, with one row for each of the 24 hours."""
    hour_grid = (
        counts.select("day")
        .distinct()
        .withColumn("hour", explode(lit(list(range(24)))))
    )
    prior_days_window = (
        Window.partitionBy("hour")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative_counts = hour_grid.join(counts, ["day", "hour"], "left").withColumns(
        {name: or_zero(F.sum(name).over(prior_days_window)) for name in _COUNT_COLUMNS}
    )
    day_window = Window.partitionBy("day")
    total_buckets, total_logins, total_returning, total_new_source = (
        F.sum(name).over(day_window) for name in _COUNT_COLUMNS
    )
    smoothed_tail_count = F.sum(col("buckets") + 1).over(day_window.orderBy("buckets"))
    return cumulative_counts.select(
        "day",
        "hour",
        total_buckets.alias("history"),
        ((total_logins - total_buckets + 1) / (total_logins + 2)).alias("repeat_rate"),
        ((total_new_source + 1) / (total_returning + 2)).alias("new_source_rate"),
        (smoothed_tail_count / (total_buckets + 24)).alias("quiet_hour_rate"),
    )


def find_anomalies(
    buckets: DataFrame, models: DataFrame, max_probability: float
) -> DataFrame:
    """Return one row per bucket and detector below ``max_probability``, scored as ``-log10(probability)``."""
    detector_scores = {
        "high_count": (1 - col("logins")) * log10("repeat_rate"),
        "new_source": -col("new_source") * log10("new_source_rate"),
        "time_of_day": -log10("quiet_hour_rate"),
    }
    scored = buckets.join(
        models.where(col("history") >= MIN_HISTORY), ["day", "hour"]
    ).select(
        "day",
        "bucket_start",
        *SOURCE_KEY,
        "country",
        "logins",
        explode_key_values(detector_scores, "detector", "score"),
    )
    return scored.where(col("score") > -log10(lit(max_probability)))


def suspicious_login_monitor(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    max_probability: float = 0.05,
) -> DataFrame:
    """Rank anomalous login activity across all detectors, and store daily model snapshots.

    Late-arriving logins update the model and cause their own hour to be rescored, but existing
    results for other hours are not recomputed.
    """
    job = Job(spark, data_dir, output, progress)
    logins = filter_known_user_events(job.stream("user_events")).select(
        "event_id",
        to_date("ts").alias("day"),
        hour("ts").alias("hour"),
        "ts",
        *SOURCE_KEY,
        "country",
    )
    sources = job.table("sources", SOURCE_KEY)
    models = job.table("models")
    login_history, buckets, counts, anomalies = (
        job.table(name, ["day", "hour"])
        for name in ("logins", "buckets", "counts", "anomalies")
    )
    job.run(
        logins,
        with_input_transform(
            lambda df: df.select(*SOURCE_KEY, "day"), merge(sources, first_uses)
        ),
        recompute(
            login_history,
            buckets,
            lambda df: summarise_buckets(df, sources.lookup(df, ["user_id"])),
        ),
        propagate_changes(buckets, counts, hourly_counts),
        publish_summary(counts, models, daily_models),
        propagate_changes(
            buckets,
            anomalies,
            lambda df: find_anomalies(df, models.read(), max_probability),
        ),
    )
    anomalies_df = anomalies.read().drop("day")
    order_by = [-F.round("score", 9), "bucket_start", "user_id", "detector"]
    ranked = with_running_aggregates(
        anomalies_df, [], order_by, stored=True, rank_no=row_number()
    )
    return ranked.select("rank_no", *anomalies_df.columns)
