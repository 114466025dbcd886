"""Skew-tolerant running aggregates and row numbers.

A window partitioned by key sends each key to one task, which becomes a straggler when a single key
holds a large share of the rows. This module detects hot keys by sampling and range-partitions their
rows into evenly sized slices. Each slice is aggregated independently and then combined with the
totals of the preceding slices.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    from_json,
    get,
    greatest,
    isnotnull,
    last,
    lit,
    max_by,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from millrace.functions.columns import (
    ColumnLike,
    as_column,
    holds,
    with_column_evaluated_once,
)
from millrace.sources.scratch import input_bytes, materialize

# Session config for the number of rows one task can handle. Keys with fewer rows are never sliced.
HOT_KEY_ROWS_CONF = "spark.millrace.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 50_000
_ASSUMED_ROW_BYTES = 40

# Caps everything that is collected or broadcast: the sample, slice boundaries and carry-over totals.
MAX_SLICES = 16_384
# Slices are hash-partitioned across tasks, so several per task are needed to balance the load.
SLICES_PER_TASK = 8
_SAMPLES_PER_SLICE = 16
_JSON_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


class RunningAggregate(NamedTuple):
    """A per-key aggregate over the window frame from the first row to ``frame_end``."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    frame_end: int


def _last_non_null(value: Column) -> Column:
    return last(value, ignorenulls=True)


def _frame_end(inclusive: bool) -> int:
    return Window.currentRow if inclusive else -1


def total(value: ColumnLike, inclusive: bool = True) -> RunningAggregate:
    """Return a running sum, which includes the current row if ``inclusive`` is set."""
    return RunningAggregate(
        as_column(value),
        F.sum,
        lambda a, b: coalesce(a + b, a, b),
        _frame_end(inclusive),
    )


def running_max(value: ColumnLike, inclusive: bool = True) -> RunningAggregate:
    """Return a running maximum."""
    return RunningAggregate(as_column(value), F.max, greatest, _frame_end(inclusive))


def latest(value: ColumnLike, inclusive: bool = True) -> RunningAggregate:
    """Return the most recent non-null value (forward fill)."""
    return RunningAggregate(
        as_column(value),
        _last_non_null,
        lambda a, b: coalesce(b, a),
        _frame_end(inclusive),
    )


def partition_aggregate(
    aggregate: Callable[[Column], Column], value: ColumnLike
) -> RunningAggregate:
    """Apply ``F.sum``, ``F.min`` or ``F.max`` over the key's entire window partition."""
    return RunningAggregate(
        as_column(value), aggregate, coalesce, Window.unboundedFollowing
    )


def row_number() -> RunningAggregate:
    """Return the 1-based row number within each key."""
    return total(lit(1))


def row_count() -> RunningAggregate:
    """Return the total row count of each key."""
    return partition_aggregate(F.sum, lit(1))


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def hot_key_rows(spark: SparkSession) -> int:
    """Return the row count threshold below which a key is not worth slicing."""
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, str(_DEFAULT_HOT_KEY_ROWS)))


def estimate_task_count(df: DataFrame, hot_rows: int | None = None) -> int:
    """Estimate the number of tasks from the size of the input files, without running a Spark job."""
    return 1 + input_bytes(df) // (
        (hot_rows or hot_key_rows(df.sparkSession)) * _ASSUMED_ROW_BYTES
    )


def _to_struct(columns: Sequence[ColumnLike]) -> Column:
    fields = [as_column(column) for column in columns] or [lit(0)]
    return struct(*(field.alias(f"c{i}") for i, field in enumerate(fields)))


def _sample_slice_boundaries(
    sort_keys: DataFrame, at_most: int, hot_rows: int
) -> dict[int, list[str]]:
    """Map each hot key's hash to evenly spaced ``place`` boundaries as JSON, using a hash-based sample."""
    num_rows = sort_keys.count()
    if num_rows <= hot_rows:
        return {}
    stride = _SAMPLES_PER_SLICE
    sample_size = stride * min(
        at_most, MAX_SLICES, SLICES_PER_TASK * num_rows // hot_rows
    )
    sample = (
        sort_keys.where(pmod("draw", lit(num_rows)) < sample_size)
        .orderBy("place")
        .limit(2 * sample_size)
    )
    samples_by_key = defaultdict(list)
    for key, sort_key in sample.select(
        "place.c0", to_json("place", _JSON_TIMESTAMP_OPTIONS)
    ).collect():
        samples_by_key[key].append(sort_key)
    hot_threshold = max(2 * stride, hot_rows * sample_size / num_rows)
    return {
        key: values[stride::stride]
        for key, values in samples_by_key.items()
        if len(values) >= hot_threshold
    }


def slice_hot_keys(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnLike],
    at_most: int,
    hot_rows: int | None = None,
) -> DataFrame | None:
    """Add a ``_slice`` id that increases with ``order`` within hot keys and is null for other keys.

    Returns None if no key is hot. The slice boundaries are literals in the plan, so a retried task
    assigns its rows to the same slices. ``df`` is read twice to compute the boundaries.
    """
    key_hash = xxhash64(lit(0), *by)
    sort_key = _to_struct([key_hash, *order])
    sort_keys = df.select(sort_key.alias("place"), xxhash64(*by, *order).alias("draw"))
    boundaries_by_key = _sample_slice_boundaries(
        sort_keys, at_most, hot_rows or hot_key_rows(df.sparkSession)
    )
    if not boundaries_by_key:
        return None
    boundaries = list(chain.from_iterable(boundaries_by_key.values()))
    pivots_schema = ArrayType(sort_keys.schema["place"].dataType)

    # Binary search for the number of boundaries below the row, unrolled so that codegen applies. Each
    # step resolves one bit of that number and embeds only the boundaries it can compare against.
    slice_id = col("_slice")
    sliced = df.withColumns(
        {"_place": sort_key, "_slice": when(key_hash.isin(*boundaries_by_key), 0)}
    )
    for bit in reversed(range(len(boundaries).bit_length())):
        pivots = from_json(
            lit(f"[{','.join(boundaries[2**bit - 1 :: 2 * 2**bit])}]"),
            pivots_schema,
            _JSON_TIMESTAMP_OPTIONS,
        )
        is_after_pivot = holds(get(pivots, slice_id) < col("_place"))
        sliced = sliced.withColumn("_slice", 2 * slice_id + is_after_pivot.cast("int"))
    return with_column_evaluated_once(sliced, "_found", slice_id).select(
        *df.columns, col("_found").alias("_slice")
    )


def with_running_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnLike],
    stored: bool = False,
    hot_rows: int | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per key. ``order`` is ascending and must be unique within a key.

    A large input is materialized first, because it is read several times; pass ``stored`` if it
    is already a plain table scan. ``hot_rows`` overrides the session's ``HOT_KEY_ROWS_CONF``.
    """

    def build_window_columns(*partition_cols: str) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).orderBy(*order)
        return {
            name: spec.aggregate(spec.value).over(
                window.rowsBetween(Window.unboundedPreceding, spec.frame_end)
            )
            for name, spec in aggregates.items()
        }

    if not stored and estimate_task_count(df, hot_rows) > 1:
        df = materialize(df)
    at_most = SLICES_PER_TASK * shuffle_partition_count(df.sparkSession)
    sliced = (
        slice_hot_keys(df, by, order, at_most, hot_rows)
        if estimate_task_count(df, hot_rows) > 1
        else None
    )
    if sliced is None:
        return df.withColumns(build_window_columns(*by))

    carryovers = _slice_carryovers(sliced, by, order, aggregates)
    partials = sliced.withColumns(
        {
            f"_own_{name}": expr
            for name, expr in build_window_columns(*by, "_slice").items()
        }
    )
    partials = partials.withColumn("_key", when(isnotnull("_slice"), _to_struct(by)))
    combined = [
        spec.combine(col(f"_carried_{name}"), col(f"_own_{name}")).alias(name)
        for name, spec in aggregates.items()
    ]
    passthrough_cols = [name for name in df.columns if name not in aggregates]
    return partials.join(broadcast(carryovers), ["_slice", "_key"], "left").select(
        *passthrough_cols, *combined
    )


def _slice_carryovers(
    sliced: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnLike],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    """Return one row per hot-key slice with the aggregates carried over from the key's other slices."""

    def aggregate_slice(spec: RunningAggregate) -> Column:
        if spec.aggregate is _last_non_null:
            return max_by(spec.value, when(spec.value.isNotNull(), _to_struct(order)))
        return spec.aggregate(spec.value)

    def compute_carryover(name: str, spec: RunningAggregate) -> Column:
        frame_end = (
            spec.frame_end if spec.frame_end == Window.unboundedFollowing else -1
        )
        window = Window.partitionBy("_key").orderBy("_slice")
        return spec.aggregate(col(name)).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    slice_aggs = [
        aggregate_slice(spec).alias(name) for name, spec in aggregates.items()
    ]
    totals = (
        sliced.where(isnotnull("_slice"))
        .groupBy("_slice", _to_struct(by).alias("_key"))
        .agg(*slice_aggs)
    )
    carryover_cols = [
        compute_carryover(name, spec).alias(f"_carried_{name}")
        for name, spec in aggregates.items()
    ]
    return totals.select("_slice", "_key", *carryover_cols)
