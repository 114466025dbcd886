"""A conditional running total: each change is applied only if the current total is within its bounds.

Examples are withdrawals that require sufficient funds and writes that require a given version. A rejected
row affects every later decision, so this cannot be expressed as a window function. A running sum first
validates an initial guess (by default, that every row applies), which resolves most keys. Rows are folded
sequentially only where the guess fails: per key, or per slice of a hot key using a speculative opening
total. Every pass corrects the earliest wrong guess, so the result matches applying all rows in order.
Rejections that keep cascading across keys are resolved by folding each connected component together.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    pmod,
    when,
    xxhash64,
)

from millrace.functions.columns import holds, or_zero
from millrace.operators import ordered
from millrace.operators.components import find_connected_components
from millrace.operators.ordered import (
    MAX_SLICES,
    SLICES_PER_TASK,
    slice_hot_keys,
    shuffle_partition_count,
    estimate_task_count,
)
from millrace.sources.scratch import materialize

# Maps (slice, hot key) to the running total at the start of that slice.
OpeningTotals = dict[tuple[int, object], int]

_INPUT_COLUMNS = ("change", "at_least", "at_most", "link", "follows", "applied")
# Finding connected components costs about this many passes. The second value caps the rows per group (one task).
_PASSES_BY_KEY = 3
_MAX_PER_KEY_PASSES = 2_000_000


def _MAX_GROUP_ROWS(
    df: DataFrame, key: str, order: Sequence[str], guess: Column | bool = True
) -> DataFrame:
    """Add ``applied`` and ``total``, the key's running total after each row. Totals start at 0.

    ``change`` is applied if the preceding total is between ``at_least`` and ``at_most``; a null or
    missing bound means unbounded. Two rows, with any keys, may share a ``link`` and a position in
    ``order``: the one with ``follows`` true is then applied if and only if the other is. ``guess``
    predicts which rows apply and must be equal for linked rows; it only affects performance.
    """
    optional_columns = {
        "at_least": "bigint",
        "at_most": "bigint",
        "link": "string",
        "follows": "boolean",
    }
    defaults = {
        name: lit(None).cast(dtype)
        for name, dtype in optional_columns.items()
        if name not in df.columns
    }
    rows = df.withColumns(
        defaults | {"applied": lit(guess), "total": lit(0).cast("bigint")}
    )
    if estimate_task_count(rows) == 1:
        return _fold(rows.withColumn("_slice", lit(-1)), key, order, {}).select(
            *df.columns, "applied", "total"
        )

    rows = materialize(
        ordered.with_running_aggregates(
            rows,
            [key],
            [*order, holds(col("follows"))],
            total=ordered.total(_applied_change()),
        )
    )
    num_partitions = min(
        estimate_task_count(rows), shuffle_partition_count(df.sparkSession), MAX_SLICES
    )
    # Each slice of a hot key can cost an extra pass, so use a few large slices.
    hot_sliced = slice_hot_keys(
        rows, [key], order, max(num_partitions, SLICES_PER_TASK)
    )
    # Hot keys get dedicated slices numbered from 0; other keys are hashed into shared, negative slices.
    shared_slice = (-1 - pmod(xxhash64(key), lit(num_partitions))).cast("int")
    sliced = (hot_sliced or rows).withColumn(
        "_slice", coalesce("_slice", shared_slice) if hot_sliced else shared_slice
    )
    # A unit can be folded independently: either a whole key or one slice of a hot key.
    units = sliced.withColumn("_unit", xxhash64(key, "_slice"))
    return _fold_until_stable(units, key, order, "link" in df.columns).select(
        *df.columns, "applied", "total"
    )


def _applied_change() -> Column:
    return when(col("applied"), col("change")).otherwise(0)


def _fold_until_stable(
    speculative: DataFrame, key: str, order: Sequence[str], has_links: bool
) -> DataFrame:
    """Correct the speculative ``applied`` and ``total`` values by refolding invalid units until none remain."""
    current = speculative
    previous_total = col("total") - _applied_change()
    is_rejected = holds(previous_total < col("at_least")) | holds(
        previous_total > col("at_most")
    )
    invalid_units = speculative.where(
        ~holds(col("follows")) & (is_rejected == col("applied"))
    ).select("_unit")

    openings, refolded, corrections = (
        _next_opening_totals(speculative, key, None),
        speculative.limit(0),
        None,
    )
    for pass_no in count():
        if (invalid_units := materialize(invalid_units.distinct())).isEmpty():
            return current
        if has_links and pass_no == _PASSES_BY_KEY:
            groups = _find_conflict_groups(current, key, order)
            speculative = current = materialize(_assign_group_slices(current, groups))
            invalid_units = materialize(_assign_group_slices(invalid_units, groups))
            refolded = speculative.limit(0)
        to_refold = current.join(invalid_units, "_unit", "left_semi")
        folded = _fold(
            (
                to_refold
                if corrections is None
                else _apply_corrections(to_refold, corrections)
            ),
            key,
            order,
            openings,
        )
        refolded = materialize(
            folded.unionByName(refolded.join(invalid_units, "_unit", "left_anti"))
        )
        current = speculative.join(
            refolded.select("_unit").distinct(), "_unit", "left_anti"
        ).unionByName(refolded)

        previous_openings, openings = openings, (
            _next_opening_totals(current, key, openings) if openings else {}
        )
        stale_slices = sorted(
            {
                slice_id
                for slice_id, key_value in openings
                if previous_openings[slice_id, key_value]
                != openings[slice_id, key_value]
            }
        )
        invalid_units = speculative.where(col("_slice").isin(stale_slices)).select(
            "_unit"
        )
        if has_links:
            corrections = materialize(_find_inconsistent_links(refolded, current))
            invalid_units = invalid_units.union(corrections.select("_unit"))


def _find_conflict_groups(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Assign a ``_group`` to unsliced keys that are connected by uncertain links, skipping oversized groups.

    A link is uncertain unless it applies in the worst case: all earlier decreases apply and no conditional increase does.
    """
    unsliced = rows.where(col("_slice") < 0)
    follows = holds(col("follows"))
    is_unconditional = ~follows & isnull("at_least") & isnull("at_most")
    preceding_window = (
        Window.partitionBy(key)
        .orderBy(*order, follows)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    min_total = or_zero(
        F.sum(when(is_unconditional | (col("change") < 0), col("change"))).over(
            preceding_window
        )
    )
    uncertain = unsliced.withColumn(
        "_doubted", (min_total < col("at_least")) | isnotnull("at_most")
    ).where("_doubted")
    followers = unsliced.where(follows).select("link", col("_unit").alias("root"))
    components = find_connected_components(
        uncertain.select("link", col("_unit").alias("node")).join(followers, "link")
    )
    members = components.union(components.select("root", "root").distinct()).toDF(
        "_unit", "_group"
    )
    small_groups = (
        unsliced.join(members, "_unit")
        .groupBy("_group")
        .count()
        .where(col("count") <= _MAX_PER_KEY_PASSES)
    )
    return materialize(members.join(small_groups, "_group", "left_semi"))


def _assign_group_slices(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Merge each group into a single unit and assign it to a shared slice."""
    overrides = {
        "_unit": col("_group"),
        "_slice": (-1 - pmod("_group", lit(MAX_SLICES))).cast("int"),
    }
    columns = (
        coalesce(overrides[name], name).alias(name) if name in overrides else name
        for name in rows.columns
    )
    return rows.join(groups, "_unit", "left").select(*columns)


def _find_inconsistent_links(refolded: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the followers whose ``applied`` differs from the ``verdict`` of their refolded leader row."""
    leaders = refolded.where(~holds(col("follows"))).select(
        "link", col("applied").alias("verdict")
    )
    followers = (
        rows.where("follows").select("link", "_unit", "applied").join(leaders, "link")
    )
    return followers.where(col("applied") != col("verdict")).drop("applied")


def _apply_corrections(rows: DataFrame, corrections: DataFrame) -> DataFrame:
    follows = col("follows").eqNullSafe(True)
    followers = rows.where(follows).join(
        corrections.select("link", "verdict"), "link", "left"
    )
    corrected = followers.withColumn("applied", coalesce("verdict", "applied")).drop(
        "verdict"
    )
    return rows.where(~follows).unionByName(corrected)


def _next_opening_totals(
    rows: DataFrame, key: str, previous_openings: OpeningTotals | None
) -> OpeningTotals:
    """Carry each hot key's total forward through its slices. Collects one row per slice to the driver."""
    applied_if_bounded = when(
        isnotnull("at_least") | isnotnull("at_most"), col("applied")
    )
    summaries = (
        rows.where(col("_slice") >= 0)
        .groupBy("_slice", key)
        .agg(
            F.sum(_applied_change()),
            F.min(applied_if_bounded) != F.max(applied_if_bounded),
        )
    )
    openings: OpeningTotals = {}
    closing_totals: dict[object, int] = {}
    for slice_id, key_value, net_change, near_limit in sorted(
        summaries.collect(), key=lambda row: row[0]
    ):
        openings[slice_id, key_value] = closing_totals.get(key_value, 0)
        # A total that repeatedly hits its bound tends to become independent of its opening value,
        # so the previous closing total is the better estimate for such a slice.
        closing_totals[key_value] = net_change + (
            previous_openings[slice_id, key_value]
            if previous_openings and near_limit
            else openings[slice_id, key_value]
        )
    return openings


def _fold(
    rows: DataFrame, key: str, order: Sequence[str], openings: OpeningTotals
) -> DataFrame:
    slices = rows.repartition("_slice").sortWithinPartitions(
        "_slice", *order, "follows"
    )
    return slices.mapInArrow(
        partial(_fold_batches, key=key, openings=openings), rows.schema
    )


def _fold_batches(
    batches: Iterator[pa.RecordBatch], key: str, openings: OpeningTotals
) -> Iterator[pa.RecordBatch]:
    current_slice = None
    totals = {}
    last_link = None
    last_applied = False
    for batch in batches:
        applied_flags, running_totals = [], []
        columns = (batch[name].to_pylist() for name in ("_slice", key, *_INPUT_COLUMNS))
        for slice_id, key_value, change, low, high, link, follows, applied in zip(
            *columns
        ):
            if slice_id != current_slice:
                current_slice = slice_id
                totals = {}
                last_link = None
            total = (
                totals[key_value]
                if key_value in totals
                else openings.get((slice_id, key_value), 0)
            )
            if not follows:
                applied = (low is None or total >= low) and (
                    high is None or total <= high
                )
                last_link, last_applied = link, applied
            elif link == last_link:
                applied = last_applied
            totals[key_value] = total = total + change if applied else total
            applied_flags.append(applied)
            running_totals.append(total)
        updated_columns = {
            "applied": pa.array(applied_flags, pa.bool_()),
            "total": pa.array(running_totals, pa.int64()),
        }
        arrays = [updated_columns.get(name, batch[name]) for name in batch.schema.names]
        yield pa.RecordBatch.from_arrays(arrays, schema=batch.schema)
