"""Parquet layout optimized for key lookups, using Spark's built-in partitioning and writer options.

A lookup skips data at three levels: partition pruning selects the keys' hash buckets, Bloom filters select
the row groups that contain a key, and page statistics select a short range of sorted rows for each key.
"""

from collections import defaultdict
from collections.abc import Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    expr,
    isnull,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from millrace.functions.columns import all_of
from millrace.session import MAX_PUSHDOWN_VALUES

BUCKET_COLUMN = "key_bucket"
# Session config key for the bucket count of a new keyed table. Defaults to one bucket per 16 cores.
KEY_BUCKETS_CONF = "spark.millrace.keyBuckets"

# Maximum number of keys to collect into IN filters. Larger lookups fall back to a range filter.
MAX_LISTED_KEYS = 16_384
PAGE_ROWS = 256
_ROW_GROUP_ROWS = 1 << 17
_MAX_SCANS = 16
# IN filters are always cheap up to _SMALL_KEY_COUNT keys. The two thresholds after it are the stored bytes
# needed per additional key to justify Bloom filter checks and page-level filtering, respectively.
_SMALL_KEY_COUNT = 1024
_BYTES_PER_IN_LIST_KEY = 512
_BYTES_PER_PAGE_FILTER_KEY = 64 << 10


def default_buckets(spark: SparkSession) -> int:
    """Return the bucket count set by ``KEY_BUCKETS_CONF``, or a default based on the core count."""
    return int(
        spark.conf.get(KEY_BUCKETS_CONF, None)
        or max(1, spark.sparkContext.defaultParallelism // 16)
    )


def get_bucket_count(schema: StructType) -> int:
    """Return the bucket count that ``with_bucket`` recorded in the schema, or 1 if it is not bucketed."""
    return (
        schema[BUCKET_COLUMN].metadata["buckets"]
        if BUCKET_COLUMN in schema.names
        else 1
    )


def with_bucket(rows: DataFrame, key: StructField, buckets: int) -> DataFrame:
    """Add ``BUCKET_COLUMN`` by hashing the key column cast to its stored type. No-op for a single bucket."""
    if buckets == 1:
        return rows
    bucket = pmod(xxhash64(col(key.name).cast(key.dataType)), lit(buckets)).cast("int")
    return rows.select("*", bucket.alias(BUCKET_COLUMN, metadata={"buckets": buckets}))


def write_keyed(
    rows: DataFrame, path: str, key: Sequence[str], partition_by: Sequence[str] = ()
) -> None:
    """Write rows sorted by key, with a Bloom filter on the first key column and one partition per bucket."""
    partition_cols = list(partition_by)
    if BUCKET_COLUMN in rows.columns:
        # Rebalance to write few files per bucket while still splitting skewed buckets across tasks.
        rows = rows.hint("rebalance", BUCKET_COLUMN)
        partition_cols = [*partition_cols, BUCKET_COLUMN]
    options = {
        "parquet.page.row.count.limit": PAGE_ROWS,
        "parquet.block.row.count.limit": _ROW_GROUP_ROWS,
        f"parquet.bloom.filter.enabled#{key[0]}": True,
        # A false positive on any lookup key forces a row group read, so the rate must be very low.
        f"parquet.bloom.filter.fpp#{key[0]}": 1e-7,
        f"parquet.bloom.filter.candidates.number#{key[0]}": 8,
        "parquet.bloom.filter.adaptive.enabled": True,
    }
    rows.sortWithinPartitions(*partition_cols, *key).write.options(
        **options
    ).partitionBy(*partition_cols).parquet(path)


def build_scan_filters(keys: DataFrame, stored_bytes: int) -> list[Column]:
    """Build mutually exclusive predicates, one per scan, that together cover all the distinct keys.

    Keys with a ``BUCKET_COLUMN`` are split across scans by bucket, so each bucket's files are probed for few
    keys from other buckets.
    """
    max_keys = min(
        MAX_LISTED_KEYS, _SMALL_KEY_COUNT + stored_bytes // _BYTES_PER_IN_LIST_KEY
    )
    # Collect values as hex-encoded strings to avoid time zone conversion and SQL escaping.
    key_rows = keys.select(
        *(F.hex(col(name).cast("string")).alias(name) for name in keys.columns)
    ).take(max_keys + 1)
    if len(key_rows) > max_keys:
        return [_key_range_filter(keys)]
    keys_by_scan = defaultdict(list)
    for row in sorted(key_rows, key=str):
        keys_by_scan[
            (
                int(bytes.fromhex(row[BUCKET_COLUMN])) % _MAX_SCANS
                if BUCKET_COLUMN in row
                else 0
            )
        ].append(row)
    list_size = (
        MAX_PUSHDOWN_VALUES
        if len(key_rows)
        <= _SMALL_KEY_COUNT + stored_bytes // _BYTES_PER_PAGE_FILTER_KEY
        else max_keys
    )
    return [
        _key_list_filter(keys.schema, rows, list_size) for rows in keys_by_scan.values()
    ] or [lit(False)]


def _key_list_filter(schema: StructType, keys: list[Row], list_size: int) -> Column:
    """Build a predicate that covers the keys using IN lists of at most ``list_size`` values.

    Parquet skips row groups for lists of any length, but skips pages only up to ``MAX_PUSHDOWN_VALUES``.
    """
    predicates = (
        " AND ".join(
            _in_list_sql(field, {row[field.name] for row in chunk}) for field in schema
        )
        for chunk in batched(keys, list_size)
    )
    return expr(" OR ".join(predicates))


def _in_list_sql(field: StructField, values: set[str | None]) -> str:
    literals = [
        f"CAST(string(X'{value}') AS {field.dataType.simpleString()})"
        for value in sorted(values - {None})
    ]
    predicates = [f"IN ({', '.join(literals)})"] * bool(literals) + ["IS NULL"] * (
        None in values
    )
    return f"({' OR '.join(f'`{field.name}` {predicate}' for predicate in predicates)})"


def _key_range_filter(keys: DataFrame) -> Column:
    def build_range_predicate(
        field: StructField, lower: str, upper: str, include_nulls: bool
    ) -> Column:
        in_range = col(field.name).between(
            *(lit(bound).cast(field.dataType) for bound in (lower, upper))
        )
        return in_range | isnull(field.name) if include_nulls else in_range

    bound_exprs = (
        struct(
            F.min(name).cast("string"),
            F.max(name).cast("string"),
            bool_or(isnull(name)),
        )
        for name in keys.columns
    )
    return all_of(
        build_range_predicate(field, *bounds)
        for field, bounds in zip(keys.schema, keys.agg(*bound_exprs).first())
    )
