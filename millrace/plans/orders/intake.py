"""Streaming jobs that validate, split and route newly created orders.

All outputs of a job are partitions of one table, so an order's outputs become visible together.
Writes are idempotent: records redelivered after a restart are deduplicated.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    col,
    concat,
    count,
    explode,
    isnull,
    lit,
    nvl2,
    posexplode_outer,
    when,
)

from millrace.functions.columns import (
    all_matching_rules,
    first_matching_rule,
    holds,
    or_zero,
    with_column_evaluated_once,
)
from millrace.functions.times import DAY, add_seconds
from millrace.sources.table import Table
from millrace.sources.topics import (
    POSITION_COLUMNS,
    decode,
    to_keyed_json,
    parse_payload,
)
from millrace.streaming.job import Job, Step
from millrace.streaming.upkeep import Transform, append_deduplicated, propagate_changes

TOPIC = "order-events"
ORDER_CREATED = """
    eventType string, orderId string, customerId string, customerTier string,
    expressShipping boolean, totalAmount double, timestamp timestamp"""
ITEMS_SCHEMA = (
    "items array<struct<productId string, name string, quantity int, price double>>"
)

# Amount thresholds for order routing, and the tax rate.
HIGH_VALUE = 1000
MIN_TAXED_AMOUNT = 100
MIN_BASKET_TOTAL = 10
TAX_RATE = 0.1
TAXED_ORDER_SCHEMA = """
    order_id string, customer_id string, order_time timestamp, amount double, tax double,
    total double, category string"""


def _process_new_orders(
    job: Job,
    table: Table,
    schema: str,
    transform: Transform,
    downstream_steps: Sequence[Step] = (),
) -> None:
    def process_batch(records: DataFrame) -> DataFrame:
        created_orders = decode(records, [TOPIC], schema).where(
            col("body.eventType") == "ORDER_CREATED"
        )
        field_by_column = {
            "order_id": "orderId",
            "customer_id": "customerId",
            "amount": "totalAmount",
        }
        return transform(
            created_orders.withColumns(
                {c: col(f"body.{f}") for c, f in field_by_column.items()}
            )
        )

    records = job.stream("topic_records").where(col("topic") == TOPIC).drop("headers")
    job.run(records, append_deduplicated(table, process_batch), *downstream_steps)


def split_by_value(orders: DataFrame) -> DataFrame:
    """Return taxed orders as JSON records keyed by customer, each with its destination."""
    amount = col("amount")
    is_high_value = amount > HIGH_VALUE
    record_cols = to_keyed_json(
        "customer_id",
        "order_id",
        "customer_id",
        col("body.timestamp").alias("order_time"),
        "amount",
        (amount * TAX_RATE).alias("tax"),
        (amount * (1 + TAX_RATE)).alias("total"),
        when(is_high_value, "HIGH_VALUE").otherwise("NORMAL").alias("category"),
    )
    destination = (
        when(is_high_value, "high-value-orders")
        .otherwise("normal-orders")
        .alias("destination")
    )
    return orders.where(amount >= MIN_TAXED_AMOUNT).select(
        *POSITION_COLUMNS, *record_cols, destination
    )


def order_value_split(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
) -> DataFrame:
    """Add tax to new orders, rekey them by customer and split them into high-value and normal."""
    job = Job(spark, data_dir, output, progress)
    orders_table = job.table("orders", POSITION_COLUMNS, ["destination"])
    _process_new_orders(job, orders_table, ORDER_CREATED, split_by_value)
    decoded = with_column_evaluated_once(
        orders_table.read(), "order", parse_payload(TAXED_ORDER_SCHEMA)
    )
    return decoded.select(*POSITION_COLUMNS, "order.*", "destination")


def _is_non_empty(col_name: str) -> Column:
    return holds(col(col_name) != "")


def default_validation_rules() -> dict[str, Column]:
    """Return the conditions a valid order must satisfy, keyed by the error code set on failure."""
    return {
        "missing_order_id": _is_non_empty("order_id"),
        "missing_customer": _is_non_empty("customer_id"),
        "invalid_amount": col("amount") > 0,
    }


def add_discount_and_delivery(orders: DataFrame) -> DataFrame:
    """Add a discount tiered by amount and an estimated delivery time (the default enrichment)."""
    amount = col("amount")
    discount_rate = when(amount > 1000, 0.1).when(amount > 500, 0.05).otherwise(0.0)
    delivery_time = when(col("express"), add_seconds("ts", 2 * DAY)).otherwise(
        add_seconds("ts", 5 * DAY)
    )
    return orders.withColumns(
        {"discount": amount * discount_rate, "estimated_delivery": delivery_time}
    )


def order_validate_enrich(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    rules: Mapping[str, Column] | None = None,
    enrich: Transform = add_discount_and_delivery,
) -> DataFrame:
    """Enrich valid new orders and route invalid ones to an error output with their payload.

    ``enrich`` receives only valid orders and may be any transformation that adds columns, such as
    ``mapInPandas``. Each batch's processed and error counts are written to the ``counts`` table.
    """
    job = Job(spark, data_dir, output, progress)
    violations = {
        error: ~holds(rule)
        for error, rule in (rules or default_validation_rules()).items()
    }
    is_valid = isnull("error")

    def validate_and_enrich(orders: DataFrame) -> DataFrame:
        validated = orders.withColumn("error", first_matching_rule(violations)).select(
            *POSITION_COLUMNS,
            "order_id",
            "customer_id",
            "amount",
            (_is_non_empty("order_id") & (or_zero("amount") >= 0)).alias(
                "passes_basic"
            ),
            "error",
            when(is_valid, "enriched-orders")
            .otherwise("order-errors")
            .alias("destination"),
            "ts",
            col("body.expressShipping").alias("express"),
            when(~is_valid, col("payload")).alias("payload"),
        )
        return enrich(validated.where(is_valid)).unionByName(
            validated.where(~is_valid), allowMissingColumns=True
        )

    def compute_counts(df: DataFrame) -> DataFrame:
        return df.agg(count("*").alias("processed"), count("error").alias("errors"))

    table = job.table("orders", POSITION_COLUMNS, ["destination"])
    _process_new_orders(
        job,
        table,
        ORDER_CREATED,
        validate_and_enrich,
        [propagate_changes(table, job.table("counts"), compute_counts)],
    )
    return table.read().drop("ts", "express", "payload")


def route_orders(orders: DataFrame) -> DataFrame:
    """Return one row per order and destination, routing on item total and customer tier."""
    items_total = aggregate(
        "body.items",
        lit(0.0),
        lambda acc, item: acc + or_zero(item.price * item.quantity),
    )
    baskets = with_column_evaluated_once(
        orders, "total", F.round(or_zero(items_total), 2)
    )
    baskets = baskets.withColumn("item_count", or_zero(array_size("body.items")))
    total = col("total")
    error = first_matching_rule(
        {"no_items": col("item_count") == 0, "below_minimum": total < MIN_BASKET_TOTAL}
    )
    routing_rules = {
        "failed-orders": error.isNotNull(),
        "valid-orders": error.isNull(),
        "high-value-orders": error.isNull() & (total > HIGH_VALUE),
        "vip-notifications": error.isNull() & (col("body.customerTier") == "VIP"),
    }
    destination = explode(all_matching_rules(routing_rules)).alias("destination")
    return baskets.select(
        *POSITION_COLUMNS,
        destination,
        "order_id",
        "item_count",
        "total",
        error.alias("error"),
    )


def order_routing(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
) -> DataFrame:
    """Fan each new order out to the valid, high-value, VIP or failed outputs."""
    job = Job(spark, data_dir, output, progress)
    routed_table = job.table("orders", POSITION_COLUMNS, ["destination"])
    _process_new_orders(
        job, routed_table, f"{ORDER_CREATED}, {ITEMS_SCHEMA}", route_orders
    )
    return routed_table.read()


def flatten_items(orders: DataFrame) -> DataFrame:
    """Explode orders into one keyed row per item, keeping null item arrays and dropping empty ones."""
    filtered_orders = orders.where(~holds(array_size("body.items") == 0))
    items = filtered_orders.select(
        "*", posexplode_outer("body.items").alias("at", "item")
    )
    item_key = concat("order_id", lit("-"), "item.productId")
    return items.select(
        *POSITION_COLUMNS,
        or_zero(col("at") + 1).alias("item_no"),
        nvl2("at", item_key, "record_key").alias("item_key"),
        "order_id",
        "customer_id",
        col("item.productId").alias("product_id"),
        col("item.name").alias("product_name"),
        "item.quantity",
        "item.price",
        (col("item.quantity") * col("item.price")).alias("subtotal"),
    )


def order_item_flatten(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
) -> DataFrame:
    """Split each new order into one keyed record per item, with its subtotal."""
    job = Job(spark, data_dir, output, progress)
    items_table = job.table("order-items", POSITION_COLUMNS)
    _process_new_orders(
        job, items_table, f"{ORDER_CREATED}, {ITEMS_SCHEMA}", flatten_items
    )
    return items_table.read()
