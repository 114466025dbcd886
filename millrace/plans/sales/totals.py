"""Incremental sales aggregates per user, product and category, updated from the order stream."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_format, explode, isnotnull, lit, trunc

from millrace.functions.columns import (
    ALL,
    explode_key_values,
    fill_missing,
    or_zero,
    create_single_row_df,
)
from millrace.operators.ranking import top
from millrace.plans import DEFAULT_NOW
from millrace.plans.sales.figures import (
    BASE_METRICS,
    combined,
    maintain_totals,
    mean_amount,
    per_order_metrics,
)
from millrace.plans.shop import with_order_amounts, with_category
from millrace.session import configure
from millrace.sources.table import Table
from millrace.streaming.job import Job
from millrace.streaming.upkeep import (
    append_deduplicated,
    merge,
    merge_with_distinct_count,
)

SCOPE_KEY = ["scope", "bucket"]
KPI_METRICS = [*BASE_METRICS, "units_sold", "max_amount"]
USER_MONTH_KEY = ["user_id", "month"]
MONTHLY_METRICS = ["priced", "revenue", "max_amount", "last_order_at"]
STATUS_COUNTS = {"completed_orders": "COMPLETED", "cancelled_orders": "CANCELLED"}


def _select_user_metrics(totals: DataFrame) -> DataFrame:
    return totals.select(
        "user_id",
        "order_count",
        col("revenue").alias("total_spent"),
        mean_amount().alias("avg_order_value"),
        date_format("first_order_at", "yyyy-MM").alias("cohort_month"),
    )


def user_order_totals(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
) -> DataFrame:
    """Maintain each user's order count, lifetime value and cohort, for use by ``look_up_users``."""
    job = Job(spark, data_dir, output, progress)
    orders = with_order_amounts(job.stream("order_stream")).where(isnotnull("user_id"))
    return _select_user_metrics(
        maintain_totals(
            job,
            orders,
            job.table("users", ["user_id"]),
            [*BASE_METRICS, "first_order_at"],
        )
    )


def look_up_users(spark: SparkSession, output: str, users: Sequence[str]) -> DataFrame:
    """Return the given users' rows from the ``output`` of ``user_order_totals``.

    The lookup is read-only, so it is safe to call while the job is running.
    """
    lookup_keys = create_single_row_df(spark, users=list(users)).select(
        explode("users").alias("user_id")
    )
    return _select_user_metrics(
        Table(configure(spark), f"{output}/users", ["user_id"]).lookup(lookup_keys)
    )


def top_products(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    size: int = 10,
) -> DataFrame:
    """Maintain sales statistics for all products and return the top ``size`` by revenue."""
    job = Job(spark, data_dir, output, progress)
    orders = with_order_amounts(job.stream("order_stream")).where(
        isnotnull("product_id")
    )
    metric_names = [*BASE_METRICS, "units_sold", "min_amount", "max_amount"]
    product_totals = maintain_totals(
        job, orders, job.table("products", ["product_id"]), metric_names
    )
    return top(
        product_totals, [F.round("revenue", 2).desc(), "product_id"], size
    ).select(
        "rank_no",
        "product_id",
        "order_count",
        "units_sold",
        "revenue",
        col("min_amount").alias("min_order_value"),
        col("max_amount").alias("max_order_value"),
    )


def _explode_scopes(orders: DataFrame) -> DataFrame:
    """Explode each order into one row per aggregation scope: global, category and status."""
    bucket_by_scope = {
        "global": lit(ALL),
        "category": "category",
        "status": fill_missing("status"),
    }
    return orders.select("*", explode_key_values(bucket_by_scope, *SCOPE_KEY))


def _aggregate_kpis(rows: DataFrame) -> DataFrame:
    counts = (
        or_zero(F.sum(name)).alias(name)
        for name in ("unique_customers", *STATUS_COUNTS)
    )
    return rows.groupBy(*SCOPE_KEY).agg(*combined(KPI_METRICS), *counts)


def category_kpis(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
) -> DataFrame:
    """Maintain global and per-category sales KPIs; the ``kpis`` table also has per-status rows.

    The ``customers`` table tracks the users seen in each scope and bucket, so distinct counts are exact.
    """
    job = Job(spark, data_dir, output, progress)
    customers = job.table("customers", ["user_id", *SCOPE_KEY])
    kpis = job.table("kpis", SCOPE_KEY)

    def process_batch(orders: DataFrame, batch_id: int) -> None:
        scoped_orders = _explode_scopes(with_category(orders, job.read("products")))
        append_deduplicated(customers)(
            scoped_orders.select(*customers.key).dropna(), batch_id
        )
        new_customers = customers.written(batch_id).select(
            *SCOPE_KEY, lit(1).alias("unique_customers")
        )
        global_row = create_single_row_df(
            spark, scope="global", bucket=ALL, unique_customers=0
        )
        metrics = scoped_orders.select(*SCOPE_KEY, *KPI_METRICS, *STATUS_COUNTS)
        merge(kpis, _aggregate_kpis)(
            metrics.unionByName(
                new_customers.union(global_row), allowMissingColumns=True
            ),
            batch_id,
        )

    status_flags = (
        col("status").eqNullSafe(status).cast("int").alias(name)
        for name, status in STATUS_COUNTS.items()
    )
    orders = with_order_amounts(job.stream("order_stream"))
    job.run(
        orders.select(
            "product_id",
            "status",
            "user_id",
            *per_order_metrics(KPI_METRICS),
            *status_flags,
        ),
        process_batch,
    )
    return (
        kpis.read()
        .where(col("scope") != "status")
        .select(
            "scope",
            col("bucket").alias("category"),
            *(
                or_zero(name).alias(name)
                for name in ("order_count", "unique_customers", "units_sold", "revenue")
            ),
            mean_amount().alias("avg_order_value"),
            col("max_amount").alias("max_order_value"),
            *STATUS_COUNTS,
        )
    )


def _aggregate_user_months(rows: DataFrame) -> DataFrame:
    counts = (F.sum(name).alias(name) for name in ("order_count", "unique_products"))
    return rows.groupBy(*USER_MONTH_KEY).agg(*counts, *combined(MONTHLY_METRICS))


def customer_month_summary(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    now: datetime = DEFAULT_NOW,
    retention_days: int = 90,
) -> DataFrame:
    """Maintain a monthly summary per customer, deleting months outside the retention period.

    The ``products`` table tracks the products already counted, so new orders merge without rereading earlier ones.
    """
    job = Job(spark, data_dir, output, progress)
    is_expired = col("month") < now - timedelta(days=retention_days)
    products = job.table("products", [*USER_MONTH_KEY, "product_id"])
    summary = job.table("summary", USER_MONTH_KEY)
    for table in (summary, products):
        table.delete(is_expired)
    orders = with_order_amounts(job.stream("order_stream")).withColumn(
        "month", trunc("ordered_at", "month")
    )
    retained_orders = orders.where(isnotnull("user_id") & ~is_expired)
    has_order_id = isnotnull("order_id").cast("int").alias("order_count")
    job.run(
        retained_orders.select(
            *products.key, has_order_id, *per_order_metrics(MONTHLY_METRICS)
        ),
        merge_with_distinct_count(
            products, summary, _aggregate_user_months, "unique_products"
        ),
    )
    return summary.read().select(
        *USER_MONTH_KEY,
        "order_count",
        col("revenue").alias("total_spent"),
        mean_amount().alias("avg_order_value"),
        col("max_amount").alias("max_order"),
        "unique_products",
        "last_order_at",
    )
