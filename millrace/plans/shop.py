"""Transformations of the shop tables shared by several domains."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, nullif, timestamp_millis

from millrace.functions.columns import holds, fill_missing
from millrace.operators.changes import latest_by_key

PROFILE_ORDER = ["changed_at", "change_id"]


def with_order_amounts(order_stream: DataFrame) -> DataFrame:
    """Add ``ordered_at`` (event time) and ``amount`` (quantity times price) to each order."""
    amount = col("quantity") * col("price")
    return order_stream.withColumns(
        {"ordered_at": timestamp_millis("order_time"), "amount": amount}
    )


def with_category(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Add the ``category`` of each order's product, using a default when it is missing."""
    joined = orders.join(
        products.select("product_id", "category"), "product_id", "left"
    )
    return joined.withColumn("category", fill_missing("category"))


def get_current_profiles(changes: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns of each user's latest profile, excluding deleted users."""
    projected = changes.select("user_id", *PROFILE_ORDER, "deleted", *columns)
    latest = latest_by_key(projected, ["user_id"], PROFILE_ORDER)
    return latest.where(~holds(col("deleted"))).select("user_id", *columns)


def deduplicate_events(user_events: DataFrame, *columns: str) -> DataFrame:
    """Select ``event_id`` and the given columns, dropping duplicate deliveries."""
    return user_events.select("event_id", *columns).distinct()


def session_key() -> Column:
    """Return the sessionization key: the session ID, or the user ID if that is null or empty."""
    return coalesce(nullif("session_id", lit("")), "user_id").alias("session_key")
