"""Point lookups of customer spend to date and product stock for add-to-cart events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from millrace.functions.columns import or_zero
from millrace.operators.lookups import lookup_by_keys
from millrace.operators.views import union_tables
from millrace.plans.shop import with_order_amounts
from millrace.sources.keyed_files import default_buckets
from millrace.sources.table import Table
from millrace.streaming.job import Job

# Key column of each lookup table.
LOOKUP_KEYS = {"user_totals": "user_id", "product_stock": "product_id"}
# These tables are written once and read often, so they use more buckets than streaming state tables.
_BUCKET_FACTOR = 4


def _get_lookup_table(spark: SparkSession, store: str, name: str) -> Table:
    return Table(
        spark,
        f"{store}/{name}",
        [LOOKUP_KEYS[name]],
        buckets=_BUCKET_FACTOR * default_buckets(spark),
    )


def store_lookup_tables(job: Job) -> str:
    """Write a new version of both lookup tables to the job's output directory and return its path."""
    orders = with_order_amounts(job.read("order_stream")).where(isnotnull("user_id"))
    lookup_dfs = {
        "user_totals": orders.groupBy("user_id").agg(
            or_zero(F.sum("amount")).alias("total_spent")
        ),
        "product_stock": job.read("products").select("product_id", "stock"),
    }
    for name, df in lookup_dfs.items():
        _get_lookup_table(job.spark, job.output, name).overwrite(df)
    return job.output


def stored_lookups(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """Look up total spend for each user and stock for each product in the add-to-cart events.

    ``store`` is a directory written by ``store_lookup_tables``; only the pages containing the requested
    keys are read. If it is omitted, the lookup tables are first built in ``output``.
    """
    job = Job(spark, data_dir, output)
    store = store or store_lookup_tables(job)
    cart_events = job.read("user_events").where(col("event_type") == "add_to_cart")
    results = {
        name: lookup_by_keys(
            _get_lookup_table(spark, store, name), cart_events
        ).withColumnRenamed(key, "lookup_key")
        for name, key in LOOKUP_KEYS.items()
    }
    return union_tables(results, "table_name").select(
        "table_name", "lookup_key", "found", "total_spent", "stock"
    )
