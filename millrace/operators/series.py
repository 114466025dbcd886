"""Metric time series: sample cleaning, sliding-window rates, quantiles, relabelling and alerts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    create_map,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    map_filter,
    map_zip_with,
    min_by,
    regexp_extract,
    regexp_replace,
    row_number,
    sequence,
    struct,
    timestamp_micros,
    transform_keys,
    try_divide,
    unix_micros,
    when,
    xxhash64,
)

from millrace.functions.columns import (
    all_of,
    holds,
    or_zero,
    with_column_evaluated_once,
)
from millrace.functions.labels import is_finite, label, label_set, format_label_set
from millrace.functions.times import HOUR, MICROS_PER_SECOND, floor_div, add_seconds
from millrace.operators.ordered import running_max, latest, with_running_aggregates

# Columns that identify a series. The hash is fast to sort, and it distinguishes label sets that
# format to the same string because a value contains a comma.
SERIES_KEY = ["series_hash", "metric", "series"]
RUN_SCHEMA = "struct<pending_since timestamp, fired_at timestamp>"

_RANGES_PER_BLOCK = 6
_SEPARATOR = "\x1f"


def with_series_identity(samples: DataFrame, *labels: str) -> DataFrame:
    """Return the finite samples with their ``SERIES_KEY`` columns and a column for each given label."""
    return with_column_evaluated_once(
        samples.where(is_finite()), "_labels", label_set()
    ).select(
        xxhash64("metric", "_labels").alias("series_hash"),
        "metric",
        format_label_set("_labels").alias("series"),
        *(label(name).alias(name) for name in labels),
        "ts",
        "reading",
    )


def _series_columns(samples: DataFrame) -> list[str]:
    return [name for name in samples.columns if name not in ("ts", "reading")]


def deduplicate_samples(samples: DataFrame) -> DataFrame:
    """Keep the maximum reading per series and timestamp. Expects the output of ``with_series_identity``."""
    return samples.groupBy(*_series_columns(samples), "ts").agg(
        F.max("reading").alias("reading")
    )


def evaluate_range_windows(
    samples: DataFrame, range_seconds: int, step_seconds: int
) -> DataFrame:
    """Evaluate each series every ``step_seconds`` over a window of ``range_seconds`` ending at ``eval_time``.

    Expects the output of ``with_series_identity``. Returns ``sample_count``, the last reading as
    ``level`` and, given at least two samples, the counter's per-second ``rate`` and its
    ``instant_rate`` over the last two. A decrease is treated as a counter reset.

    Each window is computed from only its first and last sample, so the cost scales with the output
    size rather than the window length. Series are partitioned into time blocks, each including the
    samples it needs from the previous block, so no task processes all of a long series.
    """
    key_cols = _series_columns(samples)
    range_micros = range_seconds * MICROS_PER_SECOND
    step_micros = step_seconds * MICROS_PER_SECOND
    ticks_per_block = (
        max(HOUR, _RANGES_PER_BLOCK * range_seconds, step_seconds) // step_seconds
    )
    ts_micros = col("at")
    reading = col("reading")
    sign = col("sign")

    blocks = sequence(
        *(
            floor_div(t, ticks_per_block * step_micros)
            for t in (ts_micros, ts_micros + (range_micros - 1))
        )
    )
    deduplicated = (
        deduplicate_samples(samples).withColumn("at", unix_micros("ts")).drop("ts")
    )
    with_adjacent = _with_adjacent_samples(
        deduplicated.withColumn("block", explode(blocks)), [*key_cols, "block"]
    )

    def build_tick_range(sign_value: int, start: Column, end: Column) -> Column:
        """Return the block's range of evaluation ticks within ``[start, end)``, tagged with a sign."""
        start_tick, end_tick = (
            floor_div(micros + (step_micros - 1), step_micros)
            for micros in (start, end)
        )
        low = greatest(start_tick, col("block") * ticks_per_block)
        high = least(end_tick, (col("block") + 1) * ticks_per_block) - 1
        return struct(
            lit(sign_value).alias("sign"), low.alias("low"), high.alias("high")
        )

    last_sample_ticks = build_tick_range(
        1, ts_micros, least("next_at", ts_micros + range_micros)
    )
    first_sample_ticks = build_tick_range(
        -1,
        greatest(ts_micros, col("previous_at") + range_micros),
        ts_micros + range_micros,
    )
    endpoints = with_adjacent.select(
        "*", inline(array(last_sample_ticks, first_sample_ticks))
    ).where("low <= high")
    endpoints = endpoints.withColumn("tick", explode(sequence("low", "high")))
    increase = F.sum(sign * reading) + F.sum(sign * col("lost"))
    sample_count = F.sum(sign * col("place")) + 1
    windows = endpoints.groupBy(*key_cols, "block", "tick").agg(
        sample_count.cast("int").alias("sample_count"),
        F.max(when(sign > 0, reading)).alias("level"),
        try_divide(increase * MICROS_PER_SECOND, F.sum(sign * ts_micros)).alias("rate"),
        when(sample_count > 1, F.max(when(sign > 0, col("instant")))).alias(
            "instant_rate"
        ),
    )
    eval_time = timestamp_micros(col("tick") * step_micros)
    return windows.withColumn("eval_time", eval_time).drop("block", "tick")


def _with_adjacent_samples(samples: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the previous and next timestamps, the instant rate and the cumulative counter reset correction."""
    ts_micros = col("at")
    reading = col("reading")
    previous = col("previous")
    window = Window.partitionBy(*by).orderBy(ts_micros)
    with_adjacent = samples.withColumns(
        {
            "place": row_number().over(window),
            "previous": lag(reading).over(window),
            "previous_at": lag(ts_micros).over(window),
            "next_at": lead(ts_micros).over(window),
        }
    )
    reset_correction = when(reading < previous, previous).otherwise(0.0)
    instant_rate = (
        (reading - (previous - reset_correction))
        * MICROS_PER_SECOND
        / (ts_micros - col("previous_at"))
    )
    return with_adjacent.withColumns(
        {"lost": F.sum(reset_correction).over(window), "instant": instant_rate}
    )


def histogram_quantiles(
    buckets: DataFrame, by: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Estimate quantiles by linear interpolation from a cumulative ``count`` per key and upper ``bound``.

    A key is dropped unless it has a finite bound and a positive count in the +Inf bucket. That
    count is returned as ``total``.
    """
    window = Window.partitionBy(*by).orderBy("bound")
    count, bound = col("count"), col("bound")
    monotonic_buckets = buckets.withColumn(
        "count", F.max(count).over(window)
    ).withColumns(
        {f"lower_{name}": lag(name, 1, 0.0).over(window) for name in ("bound", "count")}
        | {"total": F.max(when(~is_finite(bound), count)).over(Window.partitionBy(*by))}
    )

    def estimate_quantile(q: float) -> Column:
        target = q * col("total")
        lower_bound = col("lower_bound")
        lower_count = col("lower_count")
        interpolated = lower_bound + (bound - lower_bound) * or_zero(
            try_divide(target - lower_count, count - lower_count)
        )
        estimate = when(is_finite(bound), interpolated).otherwise(lower_bound)
        return min_by(estimate, when(count >= target - 1e-9, bound))

    estimates = (estimate_quantile(q).alias(name) for name, q in quantiles.items())
    grouped = monotonic_buckets.where(col("total") > 0).groupBy(*by, "total")
    estimated = grouped.agg(F.min(bound).alias("lowest"), *estimates)
    return estimated.where(is_finite("lowest")).drop("lowest")


def _anchor_pattern(pattern: str) -> str:
    return rf"(?s)\A(?:{pattern})\z"


def _with_labels(samples: DataFrame, new_labels: Column) -> DataFrame:
    merged = map_zip_with("labels", new_labels, lambda _, old, new: coalesce(new, old))
    return samples.withColumn("labels", merged)


def keep_if(samples: DataFrame, name: str, pattern: str) -> DataFrame:
    """Relabelling rule: keep the samples whose label ``name`` matches ``pattern``."""
    return samples.where(label(name).rlike(_anchor_pattern(pattern)))


def replace_label(
    samples: DataFrame, sources: Mapping[str, str], target: str, replacement: str
) -> DataFrame:
    """Relabelling rule: set ``target`` where all source labels match their patterns.

    ``$1``, ``$2`` and so on in ``replacement`` refer to capture groups, numbered across all patterns.
    """
    source_values = concat_ws(_SEPARATOR, *map(label, sources))
    all_present = all_of(label(name).isNotNull() for name in sources)
    pattern = _anchor_pattern(
        _SEPARATOR.join(f"(?:{part})" for part in sources.values())
    )
    new_value = when(
        all_present & source_values.rlike(pattern),
        regexp_replace(source_values, pattern, replacement),
    )
    return _with_labels(samples, create_map(lit(target), new_value))


def copy_labels(samples: DataFrame, pattern: str) -> DataFrame:
    """Relabelling rule: copy each label whose name matches ``pattern`` to the name in its first capture group."""
    matched = map_filter("labels", lambda name, _: name.rlike(_anchor_pattern(pattern)))
    renamed = transform_keys(
        matched, lambda name, _: regexp_extract(name, _anchor_pattern(pattern), 1)
    )
    return _with_labels(samples, renamed)


def drop_labels(samples: DataFrame, pattern: str) -> DataFrame:
    """Relabelling rule: remove the labels whose name matches ``pattern``."""
    remaining_labels = map_filter(
        "labels", lambda name, _: ~name.rlike(_anchor_pattern(pattern))
    )
    return samples.withColumn("labels", remaining_labels)


def track_alert_states(
    samples: DataFrame, condition: Column, pending_period: Column, max_gap_seconds: int
) -> DataFrame:
    """Track alert state per series over runs of consecutive samples that meet ``condition``.

    Expects the output of ``with_series_identity`` plus ``carried``, the previously known ``run`` of a
    series' first sample, or null. Returns ``met`` and ``run`` (see ``RUN_SCHEMA``) for each timestamp.
    ``run`` describes the run that the sample continues or ends: when it started, and when it fired
    after lasting ``pending_period`` seconds. A gap of more than ``max_gap_seconds`` breaks a run.
    """
    key_cols = _series_columns(samples)
    ts = col("ts")
    is_met = col("met")
    evaluated = deduplicate_samples(samples).select(
        *key_cols, "ts", holds(condition).alias("met")
    )
    key_cols.remove("carried")
    with_previous = with_running_aggregates(
        evaluated,
        key_cols,
        ["ts"],
        previous=latest(struct("ts", "met"), inclusive=False),
    )
    follows_run = holds(
        col("previous.met") & (ts <= add_seconds("previous.ts", max_gap_seconds))
    )
    carried_start = when(isnull("previous"), col("carried.pending_since"))
    run_start = coalesce(carried_start, when(is_met & ~follows_run, ts))
    runs = with_running_aggregates(
        with_previous, key_cols, ["ts"], opened=running_max(run_start)
    )

    pending_since = when(follows_run | run_start.isNotNull(), col("opened"))
    should_fire = is_met & (
        unix_micros(ts) - unix_micros(pending_since)
        >= pending_period.cast("long") * MICROS_PER_SECOND
    )
    fire_time = coalesce(
        when(carried_start.isNotNull(), col("carried.fired_at")), when(should_fire, ts)
    )
    # The running max of this struct selects the earliest firing time of the latest run that has fired.
    firing = when(
        fire_time.isNotNull(),
        struct(
            pending_since.alias("since"), -unix_micros(fire_time), fire_time.alias("at")
        ),
    )
    fired_at = when(col("fired.since") == pending_since, col("fired.at"))
    run = struct(
        pending_since.alias("pending_since"), fired_at.alias("fired_at")
    ).alias("run")
    return with_running_aggregates(
        runs, key_cols, ["ts"], fired=running_max(firing)
    ).select(*key_cols, "ts", "met", run)


def extract_fired_alerts(states: DataFrame) -> DataFrame:
    """Return one row per fired run in the output of ``track_alert_states``.

    ``resolved_at`` is null if the run is still active or was broken by a gap in the samples.
    """
    fired = states.where(isnotnull("run.fired_at"))
    runs = fired.groupBy(
        *states.drop("ts", "met", "run").columns, "run.pending_since", "run.fired_at"
    )
    return runs.agg(F.min(when(~col("met"), col("ts"))).alias("resolved_at"))
