"""Maintenance jobs for stored logs: summaries, storage tiering, sampling and exports."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    grouping_id,
    lit,
    max_by,
    min_by,
    octet_length,
    to_date,
    unix_micros,
)

from millrace.functions.columns import (
    ALL,
    any_of,
    first_matching_rule,
    fill_missing,
    or_zero,
    create_single_row_df,
    map_values_with_lookup,
)
from millrace.functions.logs import is_sampled
from millrace.functions.predicates import in_range
from millrace.operators.ordered import row_number, with_running_aggregates
from millrace.operators.ranking import after_cursor, page_number
from millrace.plans import DEFAULT_NOW
from millrace.sources.catalog import read_table
from millrace.sources.scratch import materialize
from millrace.sources.table import Table
from millrace.streaming.job import Job

ROLLOVER_DAYS = 7
ROLLOVER_LOGS = 100_000_000
ROLLOVER_BYTES = 50 << 30

# Maps each grouping ID in the daily summary to its grain.
_GRAIN_BY_GROUPING_ID = {0: "service_level", 1: "service", 2: "level", 3: "day"}


def daily_log_summary(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    days: Sequence[date] = (),
) -> DataFrame:
    """Write daily log and error counts by service and level, with subtotals.

    If ``days`` is given, only those partitions are recomputed and overwritten.
    """
    job = Job(spark, data_dir, output)
    logs = job.read("service_logs")
    days_to_replace = None
    if days:
        day_filters = (
            in_range("ts", gte=day, lt=day + timedelta(days=1)) for day in days
        )
        logs = logs.where(any_of(day_filters))
        days_to_replace = create_single_row_df(spark, days=list(days)).select(
            explode("days").alias("day")
        )
    counts = logs.groupBy(
        to_date("ts").alias("day"),
        fill_missing("service").alias("service"),
        fill_missing("level").alias("level"),
    ).agg(count("*").alias("logs"), count_if(col("level") == "ERROR").alias("errors"))
    grouping_sets = [
        ["day", "service", "level"],
        ["day", "service"],
        ["day", "level"],
        ["day"],
    ]
    summary = counts.groupingSets(grouping_sets, "day", "service", "level").agg(
        map_values_with_lookup(grouping_id(), _GRAIN_BY_GROUPING_ID).alias("grain"),
        F.sum("logs").alias("log_count"),
        F.sum("errors").alias("error_count"),
    )
    table = job.table("summary", ["day"], ["day"])
    table.replace(summary.fillna(ALL, ["service", "level"]), days_to_replace)
    return table.read().select(
        "day", "grain", "service", "level", "log_count", "error_count"
    )


def _update_tiered_store(table: Table, logs: DataFrame, tier: Column) -> None:
    """Rewrite day partitions that have new logs or changed tier, and drop expired partitions."""
    if not table.exists():
        table.overwrite(logs.withColumn("tier", tier).where(tier != "delete"))
        return
    existing_logs = table.read()
    new_logs = logs.where(tier != "delete").join(existing_logs, "log_id", "left_anti")
    logs_to_migrate = existing_logs.where(col("tier") != tier)
    changed_days = materialize(
        new_logs.select("day").union(logs_to_migrate.select("day")).distinct()
    )
    if not changed_days.isEmpty():
        logs_to_rewrite = (
            existing_logs.drop("tier")
            .unionByName(new_logs)
            .join(changed_days, "day", "left_semi")
        )
        table.replace(
            logs_to_rewrite.withColumn("tier", tier).where(tier != "delete"),
            changed_days,
        )


def log_lifecycle(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    now: datetime = DEFAULT_NOW,
    warm_days: int = 7,
    cold_days: int = 30,
    delete_days: int = 90,
) -> DataFrame:
    """Partition logs into hot, warm and cold tiers by age, drop expired days and flag rollovers.

    Only days that change tier or have new rows are rewritten. The superseded directories are
    listed by the table's ``obsolete_paths``.
    """
    job = Job(spark, data_dir, output)
    table = job.table("store", ["day"], ["tier", "day"])
    age_days = datediff(to_date(lit(now)), "day")
    min_age_by_tier = {"delete": delete_days, "cold": cold_days, "warm": warm_days}
    tier = first_matching_rule(
        {name: age_days >= min_age for name, min_age in min_age_by_tier.items()}, "hot"
    )

    logs = job.read("service_logs").withColumn("day", to_date("ts"))
    _update_tiered_store(table, logs, tier)

    daily_stats = logs.groupBy("day").agg(
        count("*").alias("log_count"),
        or_zero(F.sum(octet_length("message"))).alias("message_bytes"),
    )
    size_limit_reached = (col("log_count") >= ROLLOVER_LOGS) | (
        col("message_bytes") >= ROLLOVER_BYTES
    )
    return daily_stats.join(table.read().groupBy("day").count(), "day", "left").select(
        "day",
        age_days.alias("age_days"),
        tier.alias("tier"),
        "log_count",
        "message_bytes",
        ((age_days >= ROLLOVER_DAYS) | size_limit_reached).alias("rollover"),
        or_zero("count").alias("stored_count"),
    )


def log_sample(spark: SparkSession, data_dir: str, keep_one_in: int = 10) -> DataFrame:
    """Return a deterministic sample of the logs, based only on ``log_id``."""
    sample = read_table(spark, data_dir, "service_logs").where(
        is_sampled("log_id", keep_one_in)
    )
    return sample.select("log_id", "ts", "level", "service", "message")


def log_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cursor: tuple[datetime, int] | None = None,
    page_size: int = 100,
    file_rows: int = 100_000,
) -> DataFrame:
    """Export logs newest first to Parquet files of at most ``file_rows`` rows, and return each page's cursor.

    Pass a page's ``(cursor_ts, cursor_log_id)`` as ``cursor`` to resume the export after that page.
    Each export requires a separate ``output`` path.
    """
    job = Job(spark, data_dir, output)
    logs = job.read("service_logs")
    if cursor is not None:
        logs = logs.where(after_cursor(["ts", "log_id"], cursor, descending=True))
    sorted_logs = logs.orderBy(desc("ts"), desc("log_id"))
    sorted_logs.write.option("maxRecordsPerFile", file_rows).parquet(
        f"{job.output}/export"
    )

    newest_first = [-unix_micros("ts"), bitwise_not("log_id")]
    numbered_logs = with_running_aggregates(
        logs.select("ts", "log_id"), [], newest_first, stored=True, row_no=row_number()
    )
    return numbered_logs.groupBy(page_number("row_no", page_size).alias("page_no")).agg(
        count("*").cast("int").alias("row_count"),
        min_by("log_id", "row_no").alias("first_log_id"),
        max_by("ts", "row_no").alias("cursor_ts"),
        max_by("log_id", "row_no").alias("cursor_log_id"),
    )
