"""Temporal joins, range joins and joins with global aggregates, all planned as equi-joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    get,
    isnotnull,
    lit,
    sequence,
    shiftright,
    sort_array,
    struct,
)

from millrace.functions.times import add_seconds, slot
from millrace.operators.ordered import latest, with_running_aggregates
from millrace.sources.scratch import broadcast_if_few_rows


def with_global_aggregates(
    df: DataFrame, source: DataFrame, **aggregates: Column
) -> DataFrame:
    """Add global aggregates of ``source`` to every row, using a single scalar subquery."""
    aggregate_struct = struct(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return df.withColumn("_all", source.agg(aggregate_struct).scalar()).select(
        *df.columns, "_all.*"
    )


def join_as_of(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    event_order: tuple[str, str],
    version_order: tuple[str, str],
    output_col: str,
) -> DataFrame:
    """Add the struct ``output_col`` with the key's latest version at or before each event, if any.

    Each order is a time column and a unique numeric id. Both sides are unioned and scanned in time
    order, which avoids a Cartesian product for keys with many events and many versions.
    """

    def to_timeline(
        df: DataFrame, order: tuple[str, str], side: int, payload_col: str
    ) -> DataFrame:
        time, row_id = (col(name) for name in order)
        sort_columns = (
            time.alias("_time"),
            lit(side).alias("_side"),
            row_id.alias("_id"),
        )
        return df.select(key, *sort_columns, struct(*df.columns).alias(payload_col))

    version_rows = to_timeline(
        versions.where(isnotnull(key)), version_order, 0, "_version"
    )
    timeline = version_rows.unionByName(
        to_timeline(events, event_order, 1, "_event"), allowMissingColumns=True
    )
    forward_filled = with_running_aggregates(
        timeline, [key], ["_time", "_side", "_id"], **{output_col: latest("_version")}
    )
    return forward_filled.where(col("_side") == 1).select("_event.*", output_col)


def join_within(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    time_cols: tuple[str, str],
    seconds: int,
) -> DataFrame:
    """Join rows with equal keys whose timestamps are at most ``seconds`` apart.

    The time bucket is part of the join key, so rows of a hot key are only compared with rows close
    in time. Each row of ``right`` is replicated to two buckets, so pass the smaller side as ``right``.
    """
    left_time, right_time = time_cols
    window_start = add_seconds(right_time, -seconds)
    window_end = add_seconds(right_time, seconds)
    time_buckets = sequence(
        slot(window_start, 2 * seconds), slot(window_end, 2 * seconds)
    )
    candidates = left.withColumn("_slot", slot(left_time, 2 * seconds)).join(
        right.withColumn("_slot", explode(time_buckets)), [*on, "_slot"]
    )
    return candidates.where(col(left_time).between(window_start, window_end)).drop(
        "_slot"
    )


def anti_join_within(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    time_cols: tuple[str, str],
    seconds: int,
) -> DataFrame:
    """Return the rows of ``left`` that have no row in ``right`` with equal keys within ``seconds``.

    The right rows in each time bucket cover one contiguous interval, so they are pre-aggregated to
    that interval and each left row is compared with at most three intervals.
    """
    left_time, right_time = time_cols
    intervals = right.groupBy(*on, slot(right_time, seconds).alias("_slot")).agg(
        add_seconds(F.min(right_time), -seconds).alias("_from"),
        add_seconds(F.max(right_time), seconds).alias("_to"),
    )
    nearby_bucket = explode(sequence(col("_slot") - 1, col("_slot") + 1)).alias("_near")
    intervals = intervals.select(
        *(col(name).alias(f"_{name}") for name in on), nearby_bucket, "_from", "_to"
    )
    join_conditions = [col(name) == col(f"_{name}") for name in on] + [
        slot(left_time, seconds) == col("_near"),
        col(left_time).between(col("_from"), col("_to")),
    ]
    return left.join(intervals, join_conditions, "left_anti")


def join_narrowest_range(
    df: DataFrame,
    value: Column,
    ranges: DataFrame,
    bounds: tuple[str, str],
    tie_break: str,
    bin_bits: int = 16,
) -> DataFrame:
    """Add the attribute columns of the narrowest range that contains ``value``. Bounds are inclusive.

    Ranges are grouped into bins of ``2 ** bin_bits`` values, narrowest first. The lookup is a single
    left equi-join that preserves the row count; use smaller bins for finer-grained range tables.
    """
    low, high = bounds
    attribute_cols = [
        name for name in ranges.columns if name not in (low, high, tie_break)
    ]
    entry = struct(
        (col(high) - col(low)).alias("_width"), tie_break, low, high, *attribute_cols
    )
    bins = explode(sequence(shiftright(low, bin_bits), shiftright(high, bin_bits)))
    entries = ranges.where(col(low) <= col(high)).select(
        bins.alias("_block"), entry.alias("_entry")
    )
    ranges_by_bin = entries.groupBy("_block").agg(
        sort_array(collect_list("_entry")).alias("_entries")
    )
    ranges_by_bin = broadcast_if_few_rows(ranges_by_bin, entries.count())
    probes = df.withColumn("_value", value).withColumn(
        "_block", shiftright("_value", bin_bits)
    )
    matching_ranges = F.filter(
        "_entries", lambda e: col("_value").between(e[low], e[high])
    )
    joined = probes.join(ranges_by_bin, "_block", "left").withColumn(
        "_found", get(matching_ranges, 0)
    )
    return joined.select(*df.columns, *(f"_found.{name}" for name in attribute_cols))


def filter_has_child(
    df: DataFrame, key: str, parent_key: str, condition: Column
) -> DataFrame:
    """Return the rows of a self-referencing table that have a direct child matching ``condition``."""
    children = df.where(condition & (col(parent_key) != col(key)))
    return df.join(
        children.select(col(parent_key).alias(key)).distinct(), key, "left_semi"
    )


def filter_has_parent(
    df: DataFrame, key: str, parent_key: str, condition: Column
) -> DataFrame:
    """Return the rows of a self-referencing table whose direct parent matches ``condition``."""
    parents = df.where(condition).select(col(key).alias(parent_key))
    return df.where(col(parent_key) != col(key)).join(parents, parent_key, "left_semi")
