"""Batch jobs that apply product operations to the catalog. Each job writes a new version of its table."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, lower, map_keys, when

from millrace.functions.columns import first_matching_rule
from millrace.functions.payloads import number, parse_integer
from millrace.functions.times import parse_timestamp
from millrace.operators import changes
from millrace.operators.mappings import FieldMapping, apply_mapping
from millrace.operators.views import union_tables
from millrace.plans import DEFAULT_NOW
from millrace.sources.scratch import materialize
from millrace.sources.topics import POSITION_COLUMNS, TIME_ORDER, decode
from millrace.streaming.job import Job

TOPIC = "product-ops"
OPERATION_SCHEMA = """
    action string, doc map<string, variant>, doc_as_upsert boolean, version bigint, count bigint"""

BULK_ACTIONS = ("index", "create", "update", "delete")
DATE_FORMATS = ("epoch_millis", "yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss")
# Strict mapping for incoming documents.
INGEST_MAPPING = {
    "name": FieldMapping(),
    "category": FieldMapping(
        lower, "bad_category", strings_only=True, null_value="UNKNOWN"
    ),
    "price": FieldMapping(number),
    "stock": FieldMapping(lambda text: parse_integer(text, "int")),
    "created_at": FieldMapping(
        lambda text: parse_timestamp(text, DATE_FORMATS), "bad_date"
    ),
    "temp_field": FieldMapping(),
}
# Catalog fields that operations can set.
CATALOG_MAPPING = {
    "name": FieldMapping(),
    "category": FieldMapping(),
    "price": FieldMapping(lambda text: number(text, "decimal(18,2)")),
    "stock": INGEST_MAPPING["stock"],
}

PRICE_INCREASE_REWRITES = {
    "price": "cast(price * :factor AS decimal(18,2))",
    "updated_at": ":now",
}
PRICE_INCREASE_PARAMS = {
    "min_price": 10000,
    "factor": Decimal("1.1"),
    "now": DEFAULT_NOW,
}


def decode_operations(records: DataFrame, *actions: str) -> DataFrame:
    """Decode batch or streaming topic records, keeping only operations with the given actions."""
    return (
        decode(records, [TOPIC], OPERATION_SCHEMA)
        .where(col("body.action").isin(*actions))
        .select(*TIME_ORDER, col("record_key").alias("product_id"), "payload", "body.*")
    )


def to_bulk_operations(
    decoded: DataFrame, mapping: Mapping[str, FieldMapping]
) -> DataFrame:
    """Convert operations that have a product ID to the input schema of ``changes.apply_bulk_operations``."""
    return apply_mapping(
        decoded.dropna(subset=["product_id"]), "doc", mapping, "ignore"
    ).select(
        "product_id",
        *TIME_ORDER,
        "action",
        col("doc_as_upsert").alias("upsert"),
        map_keys("doc").alias("given"),
        *mapping,
    )


def _operations(job: Job, *actions: str) -> DataFrame:
    records = job.read("topic_records").where(col("topic") == TOPIC).drop("headers")
    return decode_operations(records.dropDuplicates(POSITION_COLUMNS), *actions)


def product_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Validate and normalize incoming product documents, dead-lettering failures with their raw payload."""
    job = Job(spark, data_dir, output)
    mapped = apply_mapping(_operations(job, "index", "create"), "doc", INGEST_MAPPING)
    price = col("price")
    validated = mapped.withColumns(
        {
            "error": when(isnull("product_id"), "no_id").otherwise(col("error")),
            "price_category": first_matching_rule(
                {"premium": price > 1_000_000, "standard": price > 100_000}, "budget"
            ),
        }
    )
    is_valid = isnull("error")
    fields = ("name", "category", "price", "price_category", "created_at", "stock")
    documents = validated.select(
        *POSITION_COLUMNS,
        "product_id",
        when(is_valid, "products").otherwise("failed-products").alias("destination"),
        "error",
        *(when(is_valid, col(name)).alias(name) for name in fields),
        when(~is_valid, col("payload")).alias("payload"),
        lit(now).alias("ingested_at"),
    )
    return job.save("documents", documents, ["destination"]).drop(
        "stock", "payload", "ingested_at"
    )


def product_bulk_apply(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge index, create, update and delete operations in order, recording a status for each."""
    job = Job(spark, data_dir, output)
    catalog = job.read("products").select("product_id", *CATALOG_MAPPING)
    operations = to_bulk_operations(_operations(job, *BULK_ACTIONS), CATALOG_MAPPING)
    statuses = changes.resolve_bulk_statuses(
        catalog, operations, "product_id", TIME_ORDER
    )
    merged = changes.apply_bulk_operations(
        catalog, job.save("statuses", statuses), "product_id", TIME_ORDER
    )
    return job.save("catalog", merged)


def versioned_writes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    modes: Sequence[str] = ("external", "match"),
) -> DataFrame:
    """Apply conditional writes under each versioning mode, and save the conflicts and the resulting catalog."""
    job = Job(spark, data_dir, output)
    key = ["product_id"]
    catalog = job.read("products").select(*key, *CATALOG_MAPPING, "doc_version")
    current_versions = catalog.select(*key, col("doc_version").alias("current_version"))
    versioned_ops = _operations(job, "index", "delete").dropna(subset=[*key, "version"])
    mapped = apply_mapping(versioned_ops, "doc", CATALOG_MAPPING, "ignore")
    writes = materialize(
        mapped.select(*key, *TIME_ORDER, "action", "version", *CATALOG_MAPPING)
    )

    checks_by_mode = {
        m: changes.check_versions(current_versions, writes, "product_id", TIME_ORDER, m)
        for m in modes
    }
    outcome = when(col("applied"), "applied").otherwise("conflict")
    write_results = union_tables(checks_by_mode, "mode").withColumn("outcome", outcome)
    write_results = job.save("writes", write_results, ["outcome"])

    def merge_applied_writes(mode: str) -> DataFrame:
        applied = write_results.where(
            (col("mode") == mode) & (col("outcome") == "applied")
        )
        updates = applied.withColumnRenamed("version_after", "doc_version")
        return changes.apply_changes(
            catalog, updates, key, TIME_ORDER, col("action") == "delete"
        )

    job.table("catalog").overwrite(
        union_tables({mode: merge_applied_writes(mode) for mode in modes}, "mode")
    )
    return write_results.select(
        "mode", *POSITION_COLUMNS, *key, "version", "applied", "version_after"
    )


def view_counter_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert product view counters from increment operations; an unknown product starts at 1.

    Counters are always recomputed from the catalog's values, so reruns are idempotent.
    """
    job = Job(spark, data_dir, output)
    increments = _operations(job, "increment").dropna(subset=["product_id"])
    counters = changes.increment_counters(
        job.read("products"),
        increments,
        "product_id",
        TIME_ORDER,
        "view_count",
        default=1,
    )
    return job.save("counters", counters)


def product_reindex(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    source: str = "products",
    where: str = "price >= :min_price",
    fields: Sequence[str] = ("product_id", "name", "category", "price"),
    rewrites: Mapping[str, str] = PRICE_INCREASE_REWRITES,
    params: Mapping[str, object] = PRICE_INCREASE_PARAMS,
) -> DataFrame:
    """Copy a table, applying a filter, a projection and column rewrites (by default, a 10% price increase)."""
    job = Job(spark, data_dir, output)
    return job.save(
        source, changes.rewrite_rows(job.read(source), where, fields, rewrites, params)
    )
