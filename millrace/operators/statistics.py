"""Exact percentiles, extended and pairwise statistics, and significant terms."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    avg,
    col,
    count,
    count_if,
    covar_samp,
    explode,
    floor,
    inline,
    isnotnull,
    kurtosis,
    lit,
    ln,
    signum,
    skewness,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    var_samp,
    when,
)

from millrace.functions.columns import ColumnLike, any_of, as_column, or_zero
from millrace.operators.joins import with_global_aggregates
from millrace.operators.ordered import (
    partition_aggregate,
    with_running_aggregates,
    total,
)
from millrace.sources.scratch import broadcast_if_small, materialize

# Bands are histogram bins over ln(abs(value)), which is above -746 for any nonzero double.
_BINS_PER_LOG_UNIT = 16
_MIN_EXPONENT = -746
_SUMMARY_AGGREGATES = {"min": F.min, "max": F.max, "sum": F.sum}


def _nearest_rank_percentiles(
    value: str, cumulative_count: Column, percents: Mapping[str, int]
) -> list[Column]:
    return [
        F.min(when(cumulative_count * 100 >= col("rows") * percent, col(value))).alias(
            name
        )
        for name, percent in percents.items()
    ]


def percentiles(
    df: DataFrame, by: Sequence[str], value: str, percents: Mapping[str, int]
) -> DataFrame:
    """Compute exact percentiles per key: for each of ``percents``, the value at rank ceil(n * p / 100).

    Spark's built-in exact percentiles hold all values of a group in one task's memory. Ranking the
    distinct values slice by slice avoids that, so groups can be of any size.
    """
    counts = df.where(isnotnull(value)).groupBy(*by, value).count()
    ranked = with_running_aggregates(
        counts,
        by,
        [value],
        so_far=total("count"),
        rows=partition_aggregate(F.sum, "count"),
    )
    return ranked.groupBy(*by).agg(
        *_nearest_rank_percentiles(value, col("so_far"), percents)
    )


def band_index(value: str) -> Column:
    """Return the band index of a finite value. Bands are a few percent wide and ordered by value."""
    magnitude_bin = (
        floor(ln(F.abs(value)) * _BINS_PER_LOG_UNIT)
        - _MIN_EXPONENT * _BINS_PER_LOG_UNIT
    )
    return or_zero(signum(value) * magnitude_bin).cast("int").alias("band")


def to_band_summaries(values: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Convert values with their ``band`` and ``count`` into input rows for ``merge_band_summaries``."""
    value_col = col(value)
    stats = {
        "in_band": col("count"),
        "min": value_col,
        "max": value_col,
        "sum": value_col * col("count"),
    }
    return values.select(
        *by, "band", *(stat.alias(name) for name, stat in stats.items())
    )


def merge_band_summaries(bands: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge summaries into one row per key and band. The output can be merged again."""
    aggregates = (
        agg_fn(name).alias(name) for name, agg_fn in _SUMMARY_AGGREGATES.items()
    )
    return bands.groupBy(*by, "band").agg(
        F.sum("in_band").alias("in_band"), *aggregates
    )


def describe_bands(
    bands: DataFrame,
    load_values: Callable[[DataFrame], DataFrame],
    by: Sequence[str],
    value: str,
    percents: Mapping[str, int],
) -> DataFrame:
    """Compute ``rows``, ``min``, ``max``, ``sum`` and exact ``percentiles`` per key from band summaries.

    ``bands`` is the output of ``merge_band_summaries``. It identifies the band containing each
    percentile, so only the values in those bands are ranked. ``load_values`` receives those keys and
    bands, and must return at least their values, with ``band`` and ``count``. Keys must not be null.
    """
    key_window = Window.partitionBy(*by)
    with_totals = bands.withColumns(
        {
            name: agg_fn(name).over(key_window)
            for name, agg_fn in _SUMMARY_AGGREGATES.items()
        }
        | {"rows": F.sum("in_band").over(key_window)}
        | {"below": F.sum("in_band").over(key_window.orderBy("band")) - col("in_band")}
    )
    lower = col("below") * 100
    upper = (col("below") + col("in_band")) * 100
    contains_percentile = (
        (col("rows") * percent).between(lower + 1, upper)
        for percent in percents.values()
    )
    target_bands = broadcast_if_small(
        materialize(with_totals.where(any_of(contains_percentile)))
    )

    band_key = [*by, "band"]
    values = load_values(target_bands).join(target_bands, band_key, "left_semi")
    counts = values.groupBy(*band_key, value).agg(F.sum("count").alias("count"))
    ranked = with_running_aggregates(
        counts, band_key, [value], so_far=total("count")
    ).join(target_bands, band_key)
    percentile_aggs = _nearest_rank_percentiles(
        value, col("below") + col("so_far"), percents
    )
    return ranked.groupBy(*by).agg(
        *(F.max(name).alias(name) for name in ("rows", *_SUMMARY_AGGREGATES)),
        *percentile_aggs
    )


def percent_at_or_below(value: ColumnLike, threshold: float) -> Column:
    """Return an aggregate for the percentage of non-null values at or below ``threshold``."""
    return try_divide(100 * count_if(as_column(value) <= threshold), count(value))


def extended_stats(value: ColumnLike, sigmas: float = 2) -> dict[str, Column]:
    """Return summary aggregates for a numeric column, with bounds ``sigmas`` standard deviations from the mean."""
    value_col = as_column(value)
    as_double = as_column(value).cast("double")
    mean = F.sum(value_col).cast("double") / count(value_col)
    std_dev = stddev_pop(as_double)
    return {
        "count": count(value_col),
        "min": F.min(as_double),
        "max": F.max(as_double),
        "avg": mean,
        "sum": F.sum(value_col).cast("double"),
        "sum_of_squares": F.sum(as_double * as_double),
        "std_dev": std_dev,
        "lower_bound": mean - sigmas * std_dev,
        "upper_bound": mean + sigmas * std_dev,
    }


def matrix_stats(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Compute moments, covariance and correlation for every ordered pair of fields, over complete rows."""
    complete_rows = df.dropna(subset=list(fields)).select(
        *(col(f).cast("double") for f in fields)
    )

    def build_pair_stats(a: str, b: str) -> Column:
        covariance = covar_samp(*sorted((a, b)))
        return struct(
            lit(a).alias("field_a"),
            lit(b).alias("field_b"),
            count("*").alias("n"),
            avg(a).alias("mean"),
            var_samp(a).alias("variance"),
            skewness(a).alias("skewness"),
            kurtosis(a).alias("kurtosis"),
            covariance.alias("covariance"),
            try_divide(covariance, sqrt(var_samp(a) * var_samp(b))).alias(
                "correlation"
            ),
        )

    pairs = array(*(build_pair_stats(a, b) for a in fields for b in fields))
    return complete_rows.agg(pairs.alias("pairs")).select(inline("pairs"))


def significant_terms(
    samples: DataFrame, by: str, background: DataFrame, terms_col: str
) -> DataFrame:
    """Find the values of an array column that are more frequent in a sample than in the background.

    Each ``term`` gets the JLH score (f - b) * f / b, where ``f`` and ``b`` are the fractions of sample
    and background rows that contain it.
    """
    term = explode(array_distinct(array_compact(terms_col))).alias("term")
    sample_sizes = samples.groupBy(by).agg(count("*").alias("sample_size"))
    sample_counts = (
        samples.select(by, term)
        .groupBy(by, "term")
        .agg(count("*").alias("sample_count"))
    )
    background_counts = (
        background.select(term)
        .groupBy("term")
        .agg(count("*").alias("background_count"))
    )
    counts = with_global_aggregates(
        sample_counts.join(sample_sizes, by).join(background_counts, "term"),
        background,
        background_size=count("*"),
    )
    sample_rate = col("sample_count") / col("sample_size")
    background_rate = col("background_count") / col("background_size")
    return counts.where(sample_rate > background_rate).withColumn(
        "score", (sample_rate - background_rate) * sample_rate / background_rate
    )
