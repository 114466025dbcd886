"""Low-latency streaming operators backed by Spark's state store.

They emit each result once, when the watermark has passed it, and drop rows that arrive behind the
watermark. This keeps their state bounded and avoids reading back stored tables. If late rows must
not be dropped, use ``millrace.streaming.upkeep``.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, sequence, session_window

from millrace.functions.times import add_seconds, slot

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
STATE_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    # Without this, all rows of a hot key would be shuffled before its sessions are merged.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


@contextmanager
def stateful(spark: SparkSession) -> Iterator[None]:
    """Configure streams started in this block to keep state in RocksDB, with one state store per core.

    Configs already set on the session are not overridden.
    """
    partition_conf = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    missing_conf = {
        k: v
        for k, v in (STATE_SETTINGS | partition_conf).items()
        if spark.conf.get(k, None) is None
    }
    for key, value in missing_conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing_conf:
            spark.conf.unset(key)


def _format_duration(seconds: int) -> str:
    return f"{seconds} seconds"


def apply_watermark(
    stream: DataFrame, ts_col: str, delay_seconds: int, unique: Sequence[str] = ()
) -> DataFrame:
    """Accept rows up to ``delay_seconds`` late, and deduplicate on any ``unique`` columns within the watermark."""
    watermarked_df = stream.withWatermark(ts_col, _format_duration(delay_seconds))
    return (
        watermarked_df.dropDuplicatesWithinWatermark(list(unique))
        if unique
        else watermarked_df
    )


def aggregate_windows(
    stream: DataFrame,
    key_cols: Sequence[str],
    ts_col: str,
    metrics: Sequence[Column],
    window_seconds: int,
    slide_seconds: int | None = None,
) -> DataFrame:
    """Aggregate by key and tumbling window, or by sliding window if ``slide_seconds`` is given."""
    window = F.window(
        ts_col,
        _format_duration(window_seconds),
        _format_duration(slide_seconds or window_seconds),
    )
    aggregated_df = stream.groupBy(*key_cols, window).agg(*metrics)
    return aggregated_df.withColumn("window", col("window.start")).withColumnRenamed(
        "window", "window_start"
    )


def sessions(
    stream: DataFrame,
    key_cols: Sequence[str],
    ts_col: str,
    metrics: Sequence[Column],
    gap_seconds: int,
) -> DataFrame:
    """Aggregate by session window, from ``started_at`` to ``ended_at``. Inactivity over ``gap_seconds`` ends a session."""
    bounds = (F.min(ts_col).alias("started_at"), F.max(ts_col).alias("ended_at"))
    grouped = stream.groupBy(
        *key_cols, session_window(ts_col, _format_duration(gap_seconds))
    )
    return grouped.agg(*bounds, *metrics).drop("session_window")


def join_streams(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    ts_cols: tuple[str, str],
    tolerance_seconds: int,
    how: str = "inner",
) -> DataFrame:
    """Interval-join two watermarked streams on equal keys and event times at most ``tolerance_seconds`` apart.

    With ``how="left"``, an unmatched row is emitted once the watermark rules out a match. The time
    slot is part of the join key, which spreads a hot key's state across partitions.
    """
    left_time, right_time = map(col, ts_cols)
    slots = sequence(
        *(
            slot(add_seconds(right_time, s), 2 * tolerance_seconds)
            for s in (-tolerance_seconds, tolerance_seconds)
        )
    )
    key_aliases = {name: f"_{name}" for name in on}
    exploded_right = right.withColumnsRenamed(key_aliases).withColumn(
        "_slot", explode(slots)
    )
    tolerance = expr(f"INTERVAL {tolerance_seconds} SECONDS")
    conditions = [col(name) == col(alias) for name, alias in key_aliases.items()] + [
        col("_own_slot") == col("_slot"),
        right_time.between(left_time - tolerance, left_time + tolerance),
    ]
    joined_df = left.withColumn(
        "_own_slot", slot(left_time, 2 * tolerance_seconds)
    ).join(exploded_right, conditions, how)
    return joined_df.drop("_own_slot", "_slot", *key_aliases.values())
