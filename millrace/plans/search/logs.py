"""Batch and streaming full-text search over service logs."""

from datetime import datetime, timedelta, timezone, tzinfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from millrace.functions.columns import all_of, create_single_row_df
from millrace.functions.predicates import in_day_range
from millrace.functions.text import terms
from millrace.operators.ranking import top_k_with_total
from millrace.operators.search import match_documents
from millrace.plans import DEFAULT_NOW
from millrace.plans.search.inputs import parse_queries, load_saved_queries
from millrace.sources.catalog import read_table
from millrace.streaming.job import Job
from millrace.streaming.upkeep import append


def log_search(
    spark: SparkSession,
    data_dir: str,
    text: str | None = None,
    level: str | None = None,
    service: str | None = None,
    start: datetime = DEFAULT_NOW - timedelta(days=7),
    end: datetime = DEFAULT_NOW,
    zone: tzinfo = timezone(timedelta(hours=9)),
    size: int = 100,
) -> DataFrame:
    """Return the latest logs matching each saved log search, or all terms in ``text`` if given.

    The time range is expanded to whole days in ``zone``.
    """
    if text is None:
        queries = load_saved_queries(spark, data_dir, "log")
    else:
        queries = parse_queries(
            create_single_row_df(spark, search_id=0, query_text=text, min_match_pct=100)
        )
    equality_filters = {"level": level, "service": service}
    matches_filters = all_of(
        col(name) == value
        for name, value in equality_filters.items()
        if value is not None
    )
    logs = read_table(spark, data_dir, "service_logs", spread=True)
    filtered_logs = logs.where(in_day_range("ts", start, end, zone) & matches_filters)

    log_cols = ["log_id", "ts", "level", "service"]
    hits = match_documents(filtered_logs, terms("message"), log_cols, queries)
    latest_hits = top_k_with_total(
        hits, ["search_id"], [desc("ts"), desc("log_id")], size
    )
    return latest_hits.select("search_id", "rank_no", *log_cols, "total_hits")


def percolate_logs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
) -> DataFrame:
    """Generate alerts by matching incoming logs against the saved log searches, reloaded for each micro-batch."""
    job = Job(spark, data_dir, output, progress)

    def build_alerts(logs: DataFrame) -> DataFrame:
        return match_documents(
            logs,
            terms("message"),
            ["log_id"],
            load_saved_queries(spark, data_dir, "log"),
        )

    alerts_table = job.table("alerts")
    logs = job.stream("service_logs", spread=True).select("log_id", "message")
    job.run(logs, append(alerts_table, build_alerts))
    return alerts_table.read().select("log_id", "search_id", "matched_terms")
