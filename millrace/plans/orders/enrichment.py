"""Jobs that enrich the order stream with profiles, products and shipments, and format it for consumers."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    date_format,
    dayofmonth,
    floor,
    hour,
    isnotnull,
    length,
    lit,
    lower,
    substring,
    timestamp_millis,
    to_date,
    upper,
    when,
)

from millrace.functions.columns import first_matching_rule, holds
from millrace.functions.times import MINUTE
from millrace.operators.changes import latest_by_key
from millrace.operators.joins import join_as_of, join_within
from millrace.operators.ordered import row_count, row_number, with_running_aggregates
from millrace.operators.ranking import page_number
from millrace.operators.views import Role, apply_role_filters, union_tables
from millrace.plans.shop import PROFILE_ORDER, get_current_profiles, with_order_amounts
from millrace.sources.catalog import read_table
from millrace.sources.topics import POSITION_COLUMNS, decode
from millrace.streaming.job import Job
from millrace.streaming.upkeep import append, propagate_changes, recompute

SHIPMENT_SCHEMA = """
    eventType string, orderId string, shippingMethod string, shippingCost double,
    shippingInfo struct<estimatedDelivery string>"""

_ORDER_FIELDS = ("record_id", "user_id", "region", "email", "phone", "amount")
DEFAULT_ROLES = {
    "north_manager": Role("region = 'north'", _ORDER_FIELDS, deny=("phone",)),
    "analyst": Role(
        "loyalty_level IS DISTINCT FROM 'VIP'", _ORDER_FIELDS, deny=("phone", "email")
    ),
}


def orders_enriched(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
) -> DataFrame:
    """Enrich each streamed order with its total, the current user profile and product details.

    Cancelled orders are also written to a separate table.
    """
    job = Job(spark, data_dir, output, progress)
    amount = col("amount")
    order_category = first_matching_rule(
        {"HIGH": amount > 1000, "MEDIUM": amount > 100}, "LOW"
    )

    def enrich(orders: DataFrame) -> DataFrame:
        # Re-read the dimension tables for each micro-batch to pick up their latest contents.
        profiles = get_current_profiles(
            job.read("user_profiles"), "username", "loyalty_level"
        )
        products = job.read("products").withColumnsRenamed(
            {"name": "product_name", "price": "current_price"}
        )
        return (
            orders.join(profiles, "user_id", "left")
            .join(products, "product_id", "left")
            .select(
                "record_id",
                "order_id",
                "user_id",
                "username",
                "loyalty_level",
                "product_id",
                "product_name",
                "category",
                "current_price",
                amount.alias("total_amount"),
                order_category.alias("order_category"),
                "status",
            )
        )

    orders = with_order_amounts(job.stream("order_stream"))
    enriched_table = job.table("enriched")
    cancelled_table = job.table("cancelled")
    job.run(
        orders.select(
            "record_id", "order_id", "user_id", "product_id", "amount", "status"
        ),
        append(enriched_table, enrich),
        propagate_changes(
            enriched_table,
            cancelled_table,
            lambda df: df.where(col("status") == "CANCELLED"),
        ),
    )
    return enriched_table.read().drop("status")


def orders_with_shipping(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    within_seconds: int = 5 * MINUTE,
) -> DataFrame:
    """Interval-join streamed orders to their shipments within ``within_seconds``, regardless of arrival order."""
    job = Job(spark, data_dir, output, progress)
    orders = with_order_amounts(job.stream("order_stream")).select(
        "record_id",
        "order_id",
        "user_id",
        col("amount").alias("total_amount"),
        "ordered_at",
    )
    events = decode(
        job.stream("topic_records", spread=True), ["shipping-events"], SHIPMENT_SCHEMA
    )
    shipments = events.where(col("body.eventType") == "SHIPPING_INITIATED").select(
        *POSITION_COLUMNS,
        col("body.orderId").alias("order_id"),
        col("body.shippingMethod").alias("shipping_method"),
        col("body.shippingCost").alias("shipping_cost"),
        col("body.shippingInfo.estimatedDelivery").alias("estimated_delivery"),
        "ts",
    )

    def join_orders_to_shipments(df: DataFrame) -> DataFrame:
        left = df.where(col("origin") == "orders").select(*orders.columns)
        right = (
            df.where(col("origin") == "shipments").select(*shipments.columns).distinct()
        )
        return join_within(
            left, right, ["order_id"], ("ordered_at", "ts"), within_seconds
        ).select(
            "record_id",
            *POSITION_COLUMNS,
            "order_id",
            "user_id",
            "total_amount",
            "shipping_method",
            "shipping_cost",
            "estimated_delivery",
        )

    combined_stream = union_tables({"orders": orders, "shipments": shipments}).where(
        isnotnull("order_id")
    )
    pairs_table = job.table("pairs", ["order_id"])
    job.run(
        combined_stream,
        recompute(
            job.table("arrivals", ["order_id"]), pairs_table, join_orders_to_shipments
        ),
    )
    return pairs_table.read()


def orders_as_of_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to the user profile that was valid when the order was placed."""
    orders = with_order_amounts(read_table(spark, data_dir, "order_stream"))
    profile_changes = read_table(spark, data_dir, "user_profiles")
    joined = join_as_of(
        orders.select("record_id", "user_id", "ordered_at"),
        profile_changes.select(
            "user_id", *PROFILE_ORDER, "deleted", "loyalty_level", "region"
        ),
        "user_id",
        ("ordered_at", "record_id"),
        ("changed_at", "change_id"),
        "profile",
    )
    profile = when(~holds(col("profile.deleted")), col("profile"))
    profile_fields = (
        profile[name].alias(name) for name in ("change_id", "loyalty_level", "region")
    )
    return joined.select("record_id", "user_id", *profile_fields)


def order_history(
    spark: SparkSession,
    data_dir: str,
    status: str = "COMPLETED",
    first_day: date = date(2024, 2, 1),
    last_day: date = date(2024, 4, 30),
    page_size: int = 20,
) -> DataFrame:
    """Paginate the latest version of each user's orders, filtered by status and date range."""
    records = with_order_amounts(read_table(spark, data_dir, "order_stream")).select(
        "order_id", "record_id", "user_id", "status", "ordered_at", "amount"
    )
    latest_orders = latest_by_key(
        records.where(isnotnull("order_id")), ["order_id"], ["record_id"]
    )
    filtered_orders = latest_orders.where(
        isnotnull("user_id")
        & (col("status") == status)
        & to_date("ordered_at").between(first_day, last_day)
    )
    ranked_orders = with_running_aggregates(
        filtered_orders.drop("record_id", "status"),
        ["user_id"],
        ["ordered_at", "order_id"],
        rank_no=row_number(),
        total_orders=row_count(),
    )
    page_no = page_number("rank_no", page_size).alias("page_no")
    return ranked_orders.select(
        "user_id",
        "rank_no",
        page_no,
        "order_id",
        "ordered_at",
        "amount",
        "total_orders",
    )


def format_orders(order_stream: DataFrame) -> DataFrame:
    """Derive string, date and rounded numeric columns for each order."""
    ordered_at = timestamp_millis("order_time")
    total = col("quantity") * col("price").try_cast("decimal(27,6)")
    return order_stream.select(
        "record_id",
        upper("user_id").alias("user_upper"),
        lower("status").alias("status_lower"),
        concat("user_id", lit("-"), "order_id").alias("composite_id"),
        substring("product_id", 1, 4).alias("product_prefix"),
        length("order_id").alias("order_id_length"),
        date_format(ordered_at, "yyyy-MM-dd HH:mm:ss").alias("time_text"),
        to_date(ordered_at).alias("order_date"),
        hour(ordered_at).alias("order_hour"),
        dayofmonth(ordered_at).alias("order_day"),
        F.round(total, 2).cast("double").alias("rounded_total"),
        ceil(total).try_cast("long").alias("ceiling_total"),
        floor(total).try_cast("long").alias("floor_total"),
        F.abs(col("quantity").cast("long") - 10).alias("quantity_diff"),
    )


def orders_formatted(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
) -> DataFrame:
    """Derive the columns that downstream consumers of the order stream expect."""
    job = Job(spark, data_dir, output, progress)
    return job.append_stream("formatted", format_orders(job.stream("order_stream")))


def regional_order_view(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    roles: Mapping[str, Role] = DEFAULT_ROLES,
) -> DataFrame:
    """Save one view of the orders per role, restricted to the rows and columns that role can access."""
    job = Job(spark, data_dir, output)
    profiles = get_current_profiles(
        job.read("user_profiles"), "region", "email", "phone", "loyalty_level"
    )
    orders = with_order_amounts(
        job.read("order_stream").join(profiles, "user_id", "left")
    )
    orders = orders.select(
        "record_id", *(name for name in orders.columns if name != "record_id")
    )
    views = {
        name: job.save(name, apply_role_filters(orders, role))
        for name, role in roles.items()
    }
    combined_views = union_tables(views, "role")
    return combined_views.select(
        "role", *(name for name in orders.columns if name in combined_views.columns)
    )
