"""Mergeable order metrics, so stored totals can be updated incrementally from new orders."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide

from millrace.functions.columns import or_zero
from millrace.sources.table import Table
from millrace.streaming.job import Job, Step
from millrace.streaming.upkeep import merge

BASE_METRICS = ("order_count", "priced", "revenue")


def _metric_definitions() -> dict[str, tuple[Column, Callable[[str], Column]]]:
    """Map each metric name to its per-order expression and its aggregate function."""
    amount = col("amount")
    ordered_at = col("ordered_at")
    return {
        "order_count": (lit(1), F.sum),
        "priced": (amount.isNotNull().cast("int"), F.sum),
        "revenue": (or_zero(amount), F.sum),
        "units_sold": (or_zero("quantity"), F.sum),
        "min_amount": (amount, F.min),
        "max_amount": (amount, F.max),
        "first_order_at": (ordered_at, F.min),
        "last_order_at": (ordered_at, F.max),
    }


def per_order_metrics(metric_names: Sequence[str]) -> list[Column]:
    """Return the per-order expressions for the given metrics."""
    return [
        expr.alias(name)
        for name, (expr, _) in _metric_definitions().items()
        if name in metric_names
    ]


def combined(metric_names: Sequence[str]) -> list[Column]:
    """Return the aggregate expressions that merge partial values of the given metrics."""
    return [
        agg_fn(name).alias(name)
        for name, (_, agg_fn) in _metric_definitions().items()
        if name in metric_names
    ]


def mean_amount() -> Column:
    """Compute the mean of the non-null order amounts from aggregated metrics."""
    return try_divide("revenue", "priced")


def maintain_totals(
    job: Job,
    orders: DataFrame,
    table: Table,
    metric_names: Sequence[str],
    *downstream_steps: Step
) -> DataFrame:
    """Merge streaming orders into a table of metrics per key and return the table's contents."""
    aggregates = combined(metric_names)
    merge_step = merge(table, lambda df: df.groupBy(*table.key).agg(*aggregates))
    job.run(
        orders.select(*table.key, *per_order_metrics(metric_names)),
        merge_step,
        *downstream_steps
    )
    return table.read()
