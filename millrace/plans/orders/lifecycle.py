"""Views built from order, payment, inventory and shipping events."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
)

from millrace.functions.columns import or_zero, map_values_with_lookup
from millrace.operators.changes import first_where
from millrace.sources.catalog import read_table
from millrace.sources.topics import CROSS_TOPIC_ORDER, decode
from millrace.streaming.job import Job
from millrace.streaming.upkeep import merge, publish_summary, maintain_sums

TOPICS = ("order-events", "payment-events", "inventory-events", "shipping-events")

# Order status set by each event type. On timestamp ties, later entries take precedence.
STATUS_BY_EVENT = {
    "PAYMENT_SUCCESS": "PAYMENT_COMPLETED",
    "PAYMENT_FAILED": "PAYMENT_FAILED",
    "INVENTORY_RESERVED": "INVENTORY_RESERVED",
    "INVENTORY_INSUFFICIENT": "INVENTORY_INSUFFICIENT",
    "SHIPPING_INITIATED": "SHIPPED",
}
STOCK_RELEASE_EVENTS = ("ORDER_CANCELLED", "PAYMENT_REFUNDED", "SHIPPING_FAILED")
FULFILMENT_FAILURE_EVENTS = ("INVENTORY_INSUFFICIENT", "SHIPPING_FAILED")


def _has_event_type(*event_types: str) -> Column:
    return col("body.eventType").isin(*event_types)


def _events(
    records: DataFrame, extra_fields: str, topics: tuple[str, ...] = TOPICS
) -> DataFrame:
    events = decode(
        records, topics, f"eventType string, orderId string, {extra_fields}"
    )
    return events.withColumn("order_id", col("body.orderId")).where(
        isnotnull("order_id")
    )


def _extract_order_facts(records: DataFrame) -> DataFrame:
    """Extract order facts from each event as sortable values that can be merged with min or max."""
    events = _events(
        records,
        """customerId string, totalAmount double, items array<struct<productId string>>,
           shippingInfo struct<trackingNumber string>""",
    )
    creation = struct(
        *CROSS_TOPIC_ORDER,
        col("body.customerId").alias("customer_id"),
        col("body.totalAmount").alias("total_amount"),
        or_zero(array_size("body.items")).alias("item_count"),
    )
    status_change = struct(
        "ts",
        array_position(lit(list(STATUS_BY_EVENT)), col("body.eventType")).alias(
            "precedence"
        ),
        map_values_with_lookup("body.eventType", STATUS_BY_EVENT).alias("status"),
    )
    shipment = struct(*CROSS_TOPIC_ORDER, "body.shippingInfo.trackingNumber")
    return events.select(
        "order_id",
        when(_has_event_type("ORDER_CREATED"), creation).alias("creation"),
        when(_has_event_type(*STATUS_BY_EVENT), status_change).alias("change"),
        when(_has_event_type("PAYMENT_SUCCESS"), col("ts")).alias("paid_at"),
        when(_has_event_type("SHIPPING_INITIATED"), shipment).alias("shipment"),
    )


def _aggregate_order_facts(facts: DataFrame) -> DataFrame:
    agg_fns = {"creation": F.min, "change": F.max, "paid_at": F.min, "shipment": F.max}
    return facts.groupBy("order_id").agg(
        *(agg_fn(name).alias(name) for name, agg_fn in agg_fns.items())
    )


def build_read_model(facts: DataFrame) -> DataFrame:
    """Return one row per created order, given the ``orders`` table of ``order_view``."""
    return facts.where(isnotnull("creation")).select(
        "order_id",
        "creation.customer_id",
        "creation.total_amount",
        "creation.item_count",
        coalesce("change.status", lit("PENDING")).alias("status"),
        col("creation.ts").alias("created_at"),
        coalesce("change.ts", "creation.ts").alias("updated_at"),
        "paid_at",
        col("shipment.trackingNumber").alias("tracking_number"),
    )


def _select_status_revenue(facts: DataFrame) -> DataFrame:
    return build_read_model(facts).select(
        "status", or_zero("total_amount").alias("revenue")
    )


def order_view(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    rebuild: bool = False,
) -> DataFrame:
    """Maintain the current state of each order, plus order counts and revenue by status.

    New events are merged incrementally and may arrive out of order. ``rebuild`` runs a full refresh.
    """
    job = Job(spark, data_dir, output, progress)
    orders = job.table("orders", ["order_id"])
    statuses = job.table("statuses", ["status"])
    if rebuild:
        orders.overwrite(
            _aggregate_order_facts(
                _extract_order_facts(job.read("topic_records", spread=True))
            )
        )
        by_status = _select_status_revenue(orders.read()).groupBy("status")
        statuses.overwrite(
            by_status.agg(
                F.sum("revenue").alias("revenue"), count("*").alias("order_count")
            )
        )
    else:
        facts = _extract_order_facts(job.stream("topic_records", spread=True))
        job.run(
            facts,
            merge(orders, _aggregate_order_facts),
            maintain_sums(orders, statuses, _select_status_revenue, "order_count"),
        )
    return build_read_model(orders.read())


def order_stats(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
) -> DataFrame:
    """Publish running totals of created, shipped and cancelled orders and their gross revenue."""
    job = Job(spark, data_dir, output, progress)
    records = job.stream("topic_records", spread=True)
    events = _events(records, "totalAmount double", ("order-events", "shipping-events"))
    creation = struct(*CROSS_TOPIC_ORDER, "body.totalAmount")
    facts = events.select(
        "order_id",
        when(_has_event_type("ORDER_CREATED"), creation).alias("creation"),
        _has_event_type("SHIPPING_INITIATED").alias("shipped"),
        _has_event_type("ORDER_CANCELLED").alias("cancelled"),
    )

    def aggregate_by_order(df: DataFrame) -> DataFrame:
        flags = (bool_or(name).alias(name) for name in ("shipped", "cancelled"))
        return df.groupBy("order_id").agg(F.min("creation").alias("creation"), *flags)

    def select_metrics(df: DataFrame) -> DataFrame:
        return df.select(
            isnotnull("creation").cast("long").alias("created_orders"),
            *(
                or_zero(col(name).cast("long")).alias(f"{name}_orders")
                for name in ("shipped", "cancelled")
            ),
            or_zero("creation.totalAmount").alias("gross_revenue"),
        )

    def with_ratios(sums_df: DataFrame) -> DataFrame:
        numerators = {
            "avg_order_value": col("gross_revenue"),
            "success_pct": 100 * col("shipped_orders"),
        }
        return sums_df.drop("rows").withColumns(
            {
                name: or_zero(try_divide(numerator, "created_orders"))
                for name, numerator in numerators.items()
            }
        )

    orders = job.table("orders", ["order_id"])
    sums = job.table("sums")
    totals = job.table("totals")
    job.run(
        facts,
        merge(orders, aggregate_by_order),
        maintain_sums(orders, sums, select_metrics),
        publish_summary(sums, totals, with_ratios),
    )
    return totals.read()


def stock_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's available stock after applying reservations and releases."""
    records = read_table(spark, data_dir, "topic_records", spread=True)
    events = _events(records, "items array<struct<productId string, quantity bigint>>")
    is_reservation = _has_event_type("INVENTORY_RESERVED")
    orders = (
        events.where(is_reservation | _has_event_type(*STOCK_RELEASE_EVENTS))
        .groupBy("order_id")
        .agg(
            first_where(
                is_reservation, struct("ts", "body.items"), CROSS_TOPIC_ORDER
            ).alias("reservation"),
            F.max(when(~is_reservation, col("ts"))).alias("last_release"),
        )
    )
    is_released = col("last_release") >= col("reservation.ts")
    stock_movements = orders.select(
        is_released.alias("undone"), inline("reservation.items")
    ).select(
        col("productId").alias("product_id"),
        col("quantity").alias("reserved"),
        when(col("undone"), col("quantity")).alias("released"),
    )
    products = read_table(spark, data_dir, "products")
    opening_stock = products.select("product_id", col("stock").alias("opening_stock"))
    stock_ledger = opening_stock.unionByName(
        stock_movements.dropna(subset=["product_id", "reserved"]),
        allowMissingColumns=True,
    )
    sums = (
        or_zero(F.sum(name)).alias(name)
        for name in ("opening_stock", "reserved", "released")
    )
    available = col("opening_stock") - col("reserved") + col("released")
    return (
        stock_ledger.groupBy("product_id").agg(*sums).withColumn("available", available)
    )


def refunds_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed, unrefunded payments for orders with an inventory or shipping failure."""
    records = read_table(spark, data_dir, "topic_records", spread=True)
    is_payment = _has_event_type("PAYMENT_SUCCESS")
    is_failure = _has_event_type(*FULFILMENT_FAILURE_EVENTS)
    is_refund = _has_event_type("PAYMENT_REFUNDED")
    events = _events(records, "paymentId string, amount double").where(
        is_payment | is_failure | is_refund
    )
    payment = struct(col("body.paymentId").alias("payment_id"), "body.amount")
    failure = struct(
        col("body.eventType").alias("reason"), col("ts").alias("failed_at")
    )
    orders = events.groupBy("order_id").agg(
        first_where(is_payment, payment, CROSS_TOPIC_ORDER).alias("payment"),
        first_where(is_failure, failure, CROSS_TOPIC_ORDER).alias("failure"),
        bool_or(is_refund).alias("refunded"),
    )
    pending_refunds = orders.dropna(subset=["payment", "failure"]).where(
        ~col("refunded")
    )
    return pending_refunds.select("order_id", "payment.*", "failure.*")
