"""Data lake replicas of database tables, maintained by change data capture (CDC) and reconciled with the source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, lit

from millrace.functions.columns import map_values_with_lookup
from millrace.operators.changes import compare_tables, latest_by_key
from millrace.sources.topics import TIME_ORDER, decode
from millrace.streaming.job import Job
from millrace.streaming.upkeep import merge

ROW_KEY = ["table_name", "row_key"]
ROW_CHANGE_SCHEMA = (
    "operation string, table string, after struct<price decimal(18,2), stock int>"
)

# Maps the operation that would turn the source row into the replica row to a reconciliation status.
_DIFF_STATUS_BY_OPERATION = {
    "DELETE": "missing_in_replica",
    "INSERT": "extra_in_replica",
    "UPDATE": "different",
}


def _parse_changes(records: DataFrame) -> DataFrame:
    changes = decode(records, ["db-changes"], ROW_CHANGE_SCHEMA).select(
        col("body.table").alias("table_name"),
        col("record_key").alias("row_key"),
        "body.operation",
        "body.after.*",
        *TIME_ORDER,
    )
    return changes.dropna(subset=ROW_KEY).where(
        col("operation").isin("INSERT", "UPDATE", "DELETE")
    )


def _get_latest_changes(changes: DataFrame) -> DataFrame:
    return latest_by_key(changes, ROW_KEY, TIME_ORDER)


def replica_rows(latest_changes: DataFrame) -> DataFrame:
    """Return the rows of the ``replica`` table written by ``change_sync``, excluding tombstones."""
    active_rows = latest_changes.where(col("operation") != "DELETE")
    return active_rows.select(*ROW_KEY, "price", "stock", col("ts").alias("changed_at"))


def change_sync(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
) -> DataFrame:
    """Apply a CDC stream of inserts, updates and deletes to the replicas.

    Deletes are retained as tombstones so that an older, out-of-order change cannot restore a deleted row.
    """
    job = Job(spark, data_dir, output, progress)
    replica_table = job.table("replica", ROW_KEY)
    job.run(
        _parse_changes(job.stream("topic_records", spread=True)),
        merge(replica_table, _get_latest_changes),
    )
    return replica_rows(replica_table.read())


def replica_reconcile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare the catalogue with its replica row by row, and record in ``summary`` whether a rebuild is needed."""
    job = Job(spark, data_dir, output)
    changes = _parse_changes(job.read("topic_records", spread=True))
    replica = replica_rows(
        _get_latest_changes(changes.where(col("table_name") == "products"))
    )
    replica = replica.withColumnRenamed("row_key", "product_id")
    image_by_side = {"source": "before", "replica": "after"}
    comparison = compare_tables(
        job.read("products"), replica, "product_id", ["price", "stock"]
    )
    rows = comparison.select(
        "product_id",
        coalesce(
            map_values_with_lookup("operation", _DIFF_STATUS_BY_OPERATION), lit("equal")
        ).alias("state"),
        *(
            col(f"{image}.{field}").alias(f"{side}_{field}")
            for field in ("price", "stock")
            for side, image in image_by_side.items()
        ),
    )
    report = job.save("rows", rows)
    state = col("state")
    summary = report.agg(
        count_if(state != "extra_in_replica").alias("source_rows"),
        count_if(state != "missing_in_replica").alias("replica_rows"),
        (count_if(state != "equal") > 0).alias("needs_rebuild"),
    )
    job.table("summary").overwrite(summary)
    return report
