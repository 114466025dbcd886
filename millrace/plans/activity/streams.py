"""Streaming jobs over visitor events. Late events are never dropped."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_distinct,
    count_if,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    to_date,
    try_divide,
    xxhash64,
)

from millrace.functions.columns import (
    ALL,
    first_matching_rule,
    explode_key_values,
    fill_missing,
    or_zero,
)
from millrace.functions.times import (
    HOUR,
    MINUTE,
    dates_in_span,
    sliding_window_starts,
    seconds_between,
    window_start,
)
from millrace.operators.joins import anti_join_within
from millrace.operators.views import union_tables
from millrace.plans.shop import with_order_amounts, session_key
from millrace.streaming.job import Job
from millrace.streaming.sessions import Sessionizer
from millrace.streaming.upkeep import (
    append_deduplicated,
    with_input_transform,
    with_upstream_input,
    merge,
    merge_with_distinct_count,
    recompute,
    maintain_sums,
)

# 2 ** 14 registers give a standard error of 0.8%, in at most 16 KB per sketch.
SKETCH_PRECISION = 14


def activity_hopping(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    length: int = 10 * MINUTE,
    every: int = 5 * MINUTE,
) -> DataFrame:
    """Maintain per-user activity metrics over sliding windows. Each new event updates every window containing it."""
    job = Job(spark, data_dir, output, progress)
    key = ["user_id", "window_start"]
    events_table = job.table("events", ["event_id"])
    windows_table = job.table("windows", key)

    def explode_windows(events: DataFrame) -> DataFrame:
        window_starts = explode(
            array(*sliding_window_starts("ts", length, every))
        ).alias("window_start")
        metrics = lit(1).alias("event_count"), or_zero("duration").alias(
            "total_duration"
        )
        return events.select("user_id", window_starts, "page_url", *metrics)

    def aggregate_windows(rows: DataFrame) -> DataFrame:
        sums = (
            F.sum(name).alias(name)
            for name in ("event_count", "unique_pages", "total_duration")
        )
        return (
            rows.groupBy(*key)
            .agg(*sums)
            .withColumn("avg_duration", col("total_duration") / col("event_count"))
        )

    events = job.stream("user_events", spread=True).where(isnotnull("user_id"))
    job.run(
        events.select("event_id", "user_id", "ts", "page_url", "duration"),
        append_deduplicated(events_table),
        with_upstream_input(
            events_table,
            explode_windows,
            merge_with_distinct_count(
                job.table("pages", [*key, "page_url"]),
                windows_table,
                aggregate_windows,
                "unique_pages",
            ),
        ),
    )
    return windows_table.read()


def click_sessions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    gap_seconds: int = 30 * MINUTE,
) -> DataFrame:
    """Sessionize the clickstream by inactivity gap. A late click can merge two sessions.

    The ``paths`` table stores each key's pages as rows, ordered by ``ts`` and ``event_id``, because a shared
    account's session can be too large for a single value. ``Sessionizer.paths`` adds the session to each row.
    """
    job = Job(spark, data_dir, output, progress)
    sessionizer = Sessionizer(spark, job.output, gap_seconds)
    clicks = job.stream("user_events").select(
        session_key(), "ts", "event_id", "page_url"
    )
    job.run(clicks.dropna(subset=["session_key"]), sessionizer)
    clicks_per_minute = try_divide(
        "click_count", seconds_between("started_at", "ended_at") / MINUTE
    )
    return sessionizer.read().withColumn("clicks_per_minute", clicks_per_minute)


def late_events(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    allowed_delay: int = MINUTE,
    max_delay: int = 168 * HOUR,
) -> DataFrame:
    """Write events to on-time, late and rejected partitions, and count them per 15-minute window."""
    job = Job(spark, data_dir, output, progress)
    delay = seconds_between("ts", "received_at")
    arrival_status = first_matching_rule(
        {"on_time": delay <= allowed_delay, "late": delay <= max_delay}, "rejected"
    )
    events_table = job.table("events", ["event_id"], ["arrival"])
    job.run(
        job.stream("user_events").withColumn("arrival", arrival_status),
        append_deduplicated(events_table),
    )
    counts = (
        count_if(col("arrival") == status).alias(f"{status}_count")
        for status in ("on_time", "late", "rejected")
    )
    by_window = events_table.read().groupBy(
        window_start("ts", 15 * MINUTE).alias("window_start")
    )
    return by_window.agg(*counts, F.max(delay).alias("max_delay_seconds"))


def cart_abandonment(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    within_seconds: int = HOUR,
) -> DataFrame:
    """Track cart additions with no matching order. A late order retracts the additions it matches."""
    job = Job(spark, data_dir, output, progress)
    key = ["user_id", "product_id"]
    events = job.stream("user_events").where(col("event_type") == "add_to_cart")
    additions = events.select(
        "event_id", *key, col("ts").alias("added_at"), to_date("ts").alias("day")
    )
    candidate_days = explode(
        dates_in_span("ordered_at", within_seconds, within_seconds)
    ).alias("day")
    orders = with_order_amounts(job.stream("order_stream")).select(
        *key, "ordered_at", candidate_days
    )
    arrivals_table, abandoned_table = (
        job.table(name, ["day", *key]) for name in ("arrivals", "abandoned")
    )

    def find_abandoned(rows: DataFrame) -> DataFrame:
        cart_rows = (
            rows.where(col("origin") == "carts").select(*additions.columns).distinct()
        )
        order_rows = rows.where(col("origin") == "orders")
        return anti_join_within(
            cart_rows,
            order_rows,
            abandoned_table.key,
            ("added_at", "ordered_at"),
            within_seconds,
        )

    combined = union_tables({"carts": additions, "orders": orders}).dropna(subset=key)
    job.run(combined, recompute(arrivals_table, abandoned_table, find_abandoned))
    return abandoned_table.read().drop("day")


def approx_active_users(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
) -> DataFrame:
    """Estimate distinct users per country by day, by month and overall.

    One HyperLogLog sketch is stored per day and country; all other estimates come from unions of those sketches.
    """
    job = Job(spark, data_dir, output, progress)
    key = ["day", "country"]

    def build_sketches(events: DataFrame) -> DataFrame:
        return events.groupBy(*key).agg(
            hll_sketch_agg("user", SKETCH_PRECISION).alias("users")
        )

    def merge_sketches(sketches: DataFrame) -> DataFrame:
        return sketches.groupBy(*key).agg(hll_union_agg("users").alias("users"))

    events = (
        job.stream("user_events")
        .where(isnotnull("user_id"))
        .select(
            to_date("ts").alias("day"),
            fill_missing("country").alias("country"),
            # Hash the ID because the sketch ignores empty strings.
            xxhash64("user_id").alias("user"),
        )
    )
    sketches_table = job.table("sketches", key)
    job.run(
        events,
        with_input_transform(build_sketches, merge(sketches_table, merge_sketches)),
    )

    periods = {
        "day": col("day").cast("string"),
        "month": date_format("day", "yyyy-MM"),
        "all": lit(ALL),
    }
    exploded = sketches_table.read().select(
        "users", "country", explode_key_values(periods, "grain", "period")
    )
    exploded = exploded.withColumn("country", explode(array("country", lit(ALL))))
    estimate = hll_sketch_estimate(hll_union_agg("users")).alias("approx_users")
    return exploded.groupBy("grain", "period", "country").agg(estimate)


def _aggregate_by_minute(rows: DataFrame) -> DataFrame:
    return rows.groupBy("minute_start").agg(
        count_if(col("origin") == "orders").alias("order_count"),
        or_zero(F.sum("amount")).alias("revenue"),
        count_distinct("user_id").alias("active_users"),
        avg("response_time").alias("avg_response_ms"),
        (100 * avg(col("is_error").cast("int"))).alias("error_pct"),
    )


def live_shop_metrics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
) -> DataFrame:
    """Maintain per-minute shop health metrics from the order, visitor and log streams."""
    job = Job(spark, data_dir, output, progress)

    def truncate_to_minute(ts_col: str) -> Column:
        return window_start(ts_col, MINUTE).alias("minute_start")

    is_error = col("level").eqNullSafe("ERROR").alias("is_error")
    streams = {
        "orders": with_order_amounts(job.stream("order_stream")).select(
            truncate_to_minute("ordered_at"), "amount"
        ),
        "events": job.stream("user_events").select(truncate_to_minute("ts"), "user_id"),
        "logs": job.stream("service_logs").select(
            truncate_to_minute("ts"), "http.response_time", is_error
        ),
    }
    key = ["minute_start"]
    minutes_table, new_users_table, health_table = (
        job.table(name, key) for name in ("minutes", "newcomers", "health")
    )
    first_seen_table = job.table("first_seen", ["user_id"])

    def get_first_seen(visits: DataFrame) -> DataFrame:
        return visits.groupBy("user_id").agg(
            F.min("minute_start").alias("minute_start")
        )

    # A late event can change a user's first-seen minute, so new users are counted in a separate table.
    def refresh_health(batch: DataFrame, batch_id: int) -> None:
        affected_keys = minutes_table.written(batch_id).select(*key)
        if (replaced_keys := new_users_table.replaced(batch_id)) is not None:
            affected_keys = affected_keys.union(replaced_keys)
        rows = (
            minutes_table.lookup(affected_keys)
            .join(new_users_table.lookup(affected_keys), key, "left")
            .fillna(0, "new_users")
        )
        metric_columns = [
            "order_count",
            "revenue",
            "active_users",
            "new_users",
            "avg_response_ms",
            "error_pct",
        ]
        health_table.replace(rows.select(*key, *metric_columns), batch=batch_id)

    job.run(
        union_tables(streams),
        recompute(job.table("arrivals", key), minutes_table, _aggregate_by_minute),
        with_input_transform(
            lambda rows: rows.select("user_id", *key).dropna(),
            merge(first_seen_table, get_first_seen),
        ),
        maintain_sums(
            first_seen_table,
            new_users_table,
            lambda rows: rows.select(*key),
            "new_users",
        ),
        refresh_health,
    )
    return health_table.read()
