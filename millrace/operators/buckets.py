"""Bucket aggregations: facets, histograms, ranges and named filters."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count_if,
    date_trunc,
    explode,
    explode_outer,
    from_utc_timestamp,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    to_date,
    when,
)
from pyspark.sql.types import ArrayType

from millrace.functions.columns import (
    ColumnLike,
    as_column,
    explode_key_values,
    or_zero,
    map_values_with_lookup,
)
from millrace.functions.predicates import in_range
from millrace.operators.ranking import after_cursor, top, top_k_per_group

_SPINE_BLOCK_SIZE = 100_000


class Facet(NamedTuple):
    """A breakdown by ``value``. If ``size`` is set, only that many top buckets by ``rank_by`` are kept."""

    value: ColumnLike
    size: int | None = None
    rank_by: ColumnLike | None = None


def facets(
    df: DataFrame,
    group_cols: Sequence[str],
    specs: Mapping[str, Facet],
    metrics: Sequence[Column],
    facet_col: str = "facet",
) -> DataFrame:
    """Aggregate several facets in one scan, returning one row per group, facet and ``bucket``.

    All facet values must have the same type. Null values are dropped, and ties are broken by bucket.
    """
    values = {facet: spec.value for facet, spec in specs.items()}
    exploded = df.select("*", explode_key_values(values, facet_col, "bucket")).where(
        isnotnull("bucket")
    )
    aggregated = exploded.groupBy(*group_cols, facet_col, "bucket").agg(*metrics)
    limited = {facet: spec for facet, spec in specs.items() if spec.size}
    if not limited:
        return aggregated

    sizes = {facet: spec.size for facet, spec in limited.items()}
    rank_values = (
        when(col(facet_col) == f, as_column(s.rank_by)) for f, s in limited.items()
    )
    # Each bucket of an unlimited facet is its own ranking group, so one pass handles limited and unlimited facets.
    singleton_key = when(~col(facet_col).isin(*limited), col("bucket"))
    order_by = [coalesce(*rank_values).desc(), "bucket"]
    ranked = top_k_per_group(
        aggregated.withColumn("_alone", singleton_key),
        [*group_cols, facet_col, "_alone"],
        order_by,
        max(sizes.values()),
    )
    max_rank = coalesce(map_values_with_lookup(facet_col, sizes), lit(1))
    return ranked.where(col("rank_no") <= max_rank).drop("_alone", "rank_no")


def terms_buckets(
    df: DataFrame,
    field: str,
    size: int,
    metrics: Sequence[Column] = (),
    rank_by: ColumnLike = "doc_count",
    min_count: int = 1,
    missing: str | None = None,
    include: str | None = None,
) -> DataFrame:
    """Return the top values of a field as ``key``. For arrays, each distinct element counts once per row.

    ``missing`` is the bucket for rows without a value; ``include`` is a regex that must match the whole key.
    """
    value = col(field)
    if isinstance(df.schema[field].dataType, ArrayType):
        value = explode_outer(array_distinct(array_compact(value)))
    keyed = df.withColumn("key", value).withColumn("key", coalesce("key", lit(missing)))
    key_filter = (
        col("key").rlike(rf"\A(?:{include})\z") if include else isnotnull("key")
    )
    counts = (
        keyed.where(key_filter)
        .groupBy("key")
        .agg(F.count("*").alias("doc_count"), *metrics)
    )
    frequent = counts.where(col("doc_count") >= min_count)
    return top(frequent, [as_column(rank_by).desc(), "key"], size)


def composite_buckets(
    df: DataFrame,
    keys: Sequence[str],
    metrics: Sequence[Column],
    size: int,
    after: Sequence | None = None,
) -> DataFrame:
    """Return one page of multi-key buckets in key order. Pass the last keys as ``after`` to get the next page."""
    filtered = df.dropna(subset=list(keys))
    if after is not None:
        filtered = filtered.where(after_cursor(keys, after))
    return filtered.groupBy(*keys).agg(*metrics).orderBy(*keys).limit(size)


def filter_buckets(
    df: DataFrame,
    filters: Mapping[str, Column],
    metrics: Mapping[str, tuple[Callable[[Column], Column], ColumnLike]] | None = None,
) -> DataFrame:
    """Aggregate one ``bucket`` per named condition in a single scan. Buckets may overlap or be empty.

    ``metrics`` maps a column name to an aggregate function and the value it is applied to.
    """

    def build_bucket(name: str, condition: Column) -> Column:
        metric_cols = [
            agg_fn(when(condition, as_column(value))).alias(metric_name)
            for metric_name, (agg_fn, value) in (metrics or {}).items()
        ]
        count = count_if(condition).alias("doc_count")
        return struct(lit(name).alias("bucket"), count, *metric_cols)

    buckets = array(
        *(build_bucket(name, condition) for name, condition in filters.items())
    )
    return df.agg(buckets.alias("buckets")).select(inline("buckets"))


def bands(value: ColumnLike, boundaries: Sequence[float]) -> dict[str, Column]:
    """Build conditions for consecutive half-open ranges ``[low, high)``, named ``low-high``.

    The first is labelled from 0 but has no lower bound; the last is named ``low+``.
    """
    lows = [None, *boundaries]
    highs = [*boundaries, None]
    return {
        f"{low}+" if high is None else f"{low or 0}-{high}": in_range(
            value, gte=low, lt=high
        )
        for low, high in zip(lows, highs)
    }


def histogram(df: DataFrame, value_col: str, width: int) -> DataFrame:
    """Count rows in fixed-width buckets, filling gaps between the lowest and highest non-empty bucket with zero."""
    bucket_index = (
        ((col(value_col) - pmod(value_col, lit(width))) / width)
        .cast("long")
        .alias("number")
    )
    counts = df.where(isnotnull(value_col)).groupBy(bucket_index).count()
    bounds = counts.where(col("count") > 0).agg(
        F.min("number").alias("first"), F.max("number").alias("last")
    )
    # Generate the spine in blocks, so that an extreme outlier does not make one task build all of it.
    block_starts = explode(sequence("first", "last", lit(_SPINE_BLOCK_SIZE))).alias(
        "start"
    )
    block = sequence("start", least(col("start") + (_SPINE_BLOCK_SIZE - 1), "last"))
    spine = (
        bounds.select(block_starts, "last")
        .repartition("start")
        .select(explode(block).alias("number"))
    )
    return spine.join(counts, "number", "left").select(
        (col("number") * width).alias("bucket_start"),
        or_zero("count").alias("doc_count"),
    )


def date_histogram(
    df: DataFrame,
    ts: ColumnLike,
    grains: Sequence[str],
    sums: Mapping[str, ColumnLike],
    time_zone: str = "UTC",
    bounds: tuple[date, date] | None = None,
) -> DataFrame:
    """Sum values per local ``day``, ``week`` or ``month``, filling gaps and covering at least ``bounds``.

    Rows are pre-aggregated by day, so additional grains need no extra scan.
    """
    day = to_date(from_utc_timestamp(ts, time_zone)).alias("day")
    daily = df.groupBy(day).agg(
        *(F.sum(value).alias(name) for name, value in sums.items())
    )
    low, high = (lit(bound).cast("date") for bound in bounds or (None, None))
    date_range = sequence(least(F.min("day"), low), greatest(F.max("day"), high))
    date_spine = daily.agg(date_range.alias("days")).select(
        explode("days").alias("day")
    )
    bucket_starts = {grain: date_trunc(grain, "day").cast("date") for grain in grains}
    filled = daily.where(isnotnull("day")).unionByName(
        date_spine, allowMissingColumns=True
    )
    by_grain = filled.select(
        *sums, explode_key_values(bucket_starts, "grain", "bucket_start")
    )
    return by_grain.groupBy("grain", "bucket_start").agg(
        *(or_zero(F.sum(name)).alias(name) for name in sums)
    )
