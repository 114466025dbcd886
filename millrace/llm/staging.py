"""Materialize intermediate results in the shared scratch directory to limit recomputation after executor loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from millrace.session import configure
from millrace.sources.scratch import scratch_path, scratch_scope

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Partition size limits for file scans and shuffle reads, applied within ``small_tasks``.
_PARTITION_SIZE_CONF = {
    "spark.sql.files.maxPartitionBytes": 12 << 20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 << 20,
}
# Row groups are written and read whole. By default, Parquet buffers 100 rows before its first size check.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 4 << 20,
    "parquet.page.size.row.check.min": 1,
}


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Limit each task to a few megabytes of input, regardless of row width, for steps staged in this context.

    Spark sizes tasks by their compressed input. Tasks buffer their output, so that is too large for steps
    that expand their input many times over. Lower partition size limits set on the session are preserved.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    limits = {
        key: min(limit, parse_bytes(spark.conf.get(key)))
        for key, limit in _PARTITION_SIZE_CONF.items()
    }
    overrides = limits | _SMALL_ROW_GROUP_OPTIONS
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _write(df: DataFrame, path: str) -> DataFrame:
    spark = configure(df.sparkSession)
    original_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, original_value)
    return spark.read.schema(df.schema).parquet(path)


def stage(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage, let Spark clean up its shuffle files, and read it back."""
    return _write(df, scratch_path(df.sparkSession))


def stage_with_row_ids(df: DataFrame, name: str) -> DataFrame:
    """Stage a DataFrame with an added column ``name`` holding an arbitrary unique id for each row."""
    return stage(df.withColumn(name, monotonically_increasing_id()))


def stage_and_clean_up(
    spark: SparkSession, steps: Callable[[], DataFrame]
) -> DataFrame:
    """Stage the result of ``steps``, then delete the intermediate tables that it staged."""
    path = scratch_path(spark)
    with scratch_scope(spark):
        return _write(steps(), path)


def join_aggregate(
    rows: DataFrame, aggregate_df: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate on its grouping key, allowing skewed keys to be split without staging it.

    Spark only splits a skewed join if both sides come directly from a shuffle, so the aggregate is
    rebalanced to discard its existing partitioning.
    """
    return rows.join(aggregate_df.hint("rebalance"), on, how)
