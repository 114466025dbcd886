"""Incremental table maintenance steps that give exact results however late a row arrives.

A watermark bounds Spark's state store by dropping late rows. Jobs that cannot drop rows keep
their state in the output tables instead, where it costs storage rather than executor memory.
Every step tags its write with the batch ID, so retries are idempotent.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    collect_list,
    desc,
    exists,
    explode,
    lit,
    sequence,
    struct,
    when,
)

from millrace.functions.columns import holds, or_zero
from millrace.functions.times import add_seconds, slot
from millrace.operators.ranking import top
from millrace.sources.scratch import materialize
from millrace.sources.table import Table
from millrace.streaming.job import Step

Transform = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def _make_idempotent(table: Table, step: Step) -> Step:
    def idempotent_step(batch: DataFrame, batch_id: int) -> None:
        if not table.has(batch_id):
            step(batch, batch_id)

    return idempotent_step


def append(table: Table, transform: Transform = _identity) -> Step:
    """Transform the micro-batch and append it to the table."""
    return _make_idempotent(
        table, lambda batch, batch_id: table.append(transform(batch), batch_id)
    )


def append_deduplicated(table: Table, transform: Transform = _identity) -> Step:
    """Append rows, deduplicating within and across micro-batches. Rows with the same key are assumed identical."""

    def step(batch: DataFrame, batch_id: int) -> None:
        new_rows = batch.distinct()
        if table.exists():
            new_rows = new_rows.join(table.lookup(batch), table.key, "left_anti")
        table.append(transform(new_rows), batch_id)

    return _make_idempotent(table, step)


def merge(table: Table, combine: Transform) -> Step:
    """Aggregate the micro-batch and upsert it into a table with one row per key.

    ``combine`` groups by the table's key and must be able to re-aggregate its own output, as with
    sums, min/max, latest rows and sketch unions. It may add derived columns.
    """

    def step(batch: DataFrame, batch_id: int) -> None:
        rows = batch
        if table.exists():
            partial_agg = materialize(combine(batch))
            rows = partial_agg.unionByName(table.lookup(partial_agg)).select(
                *batch.columns
            )
        table.replace(combine(rows), batch=batch_id)

    return _make_idempotent(table, step)


def merge_with_distinct_count(
    seen_table: Table, table: Table, combine: Transform, count_col: str
) -> Step:
    """Like ``merge``, with an exact distinct count per key in ``count_col``, which ``combine`` must sum.

    ``seen_table`` tracks the values already counted, keyed by the table's key plus the value. Nulls are not counted.
    """

    def step(batch: DataFrame, batch_id: int) -> None:
        append_deduplicated(seen_table)(
            batch.select(*seen_table.key).dropna(), batch_id
        )
        increments_df = seen_table.written(batch_id).select(
            *table.key, lit(1).alias(count_col)
        )
        metrics_df = batch.drop(*set(seen_table.key) - set(table.key)).withColumn(
            count_col, lit(0)
        )
        merge(table, combine)(
            metrics_df.unionByName(increments_df, allowMissingColumns=True), batch_id
        )

    return _make_idempotent(table, step)


def recompute(history: Table, table: Table, compute: Transform) -> Step:
    """Recompute the groups affected by the micro-batch, for results that cannot be merged incrementally.

    Input rows are stored in ``history``. The two tables share a key, which identifies the smallest
    group that ``compute`` can process independently; other groups are neither recomputed nor rewritten.
    """

    def step(batch: DataFrame, batch_id: int) -> None:
        history.append(batch, batch_id)
        new_rows = history.written(batch_id)
        rows = materialize(history.lookup(new_rows)) if table.exists() else new_rows
        table.replace(compute(rows), new_rows, batch_id)

    return _make_idempotent(table, step)


def recompute_with_lookback(
    history: Table, table: Table, compute: Transform, lookback_seconds: int
) -> Step:
    """Like ``recompute``, for results that depend only on their group's rows in the last ``lookback_seconds``.

    The table is keyed by the group and a timestamp shared by input and result rows; ``history`` is keyed by the
    group and ``slot``. A new row rewrites only the results from its timestamp until ``lookback_seconds`` later,
    so an in-order row rewrites no existing results. Keys must not be null.
    """
    *group_cols, ts_col = table.key
    slot_expr = slot(ts_col, lookback_seconds)

    def step(batch: DataFrame, batch_id: int) -> None:
        history.append(batch.withColumn("slot", slot_expr), batch_id)
        new_rows = history.written(batch_id)
        if not table.exists():
            table.overwrite(compute(new_rows), batch_id)
            return
        range_bounds = F.min(ts_col).alias("_from"), add_seconds(
            F.max(ts_col), lookback_seconds
        ).alias("_until")
        affected_ranges = materialize(new_rows.groupBy(*history.key).agg(*range_bounds))

        def explode_adjacent_slots(start_offset: int) -> DataFrame:
            return affected_ranges.withColumn(
                "slot", explode(sequence(col("slot") + start_offset, col("slot") + 1))
            )

        def filter_affected(rows: DataFrame) -> DataFrame:
            ranges_by_slot = (
                explode_adjacent_slots(0)
                .groupBy(*history.key)
                .agg(collect_list(struct("_from", "_until")).alias("_spans"))
            )
            in_range = exists(
                "_spans",
                lambda span: col(ts_col).between(span["_from"], span["_until"]),
            )
            return (
                rows.withColumn("slot", slot_expr)
                .join(ranges_by_slot, history.key)
                .where(in_range)
                .select(*rows.columns)
            )

        context_rows = history.lookup(explode_adjacent_slots(-1))
        table.replace(
            filter_affected(compute(context_rows)),
            filter_affected(context_rows.select(*group_cols, ts_col)),
            batch_id,
        )

    return _make_idempotent(table, step)


def recompute_tail(
    history: Table,
    table: Table,
    compute: Transform,
    resumable: Column | bool = True,
    carry: Column | None = None,
    carry_type: str = "bigint",
) -> Step:
    """Like ``recompute`` for ordered groups, but recompute only the tail of each group.

    The table's key is the ``history`` key followed by the position of the input row at which a result
    row starts. Computation resumes at the last ``resumable`` result row before the group's new rows.
    ``compute`` receives the input from that point on, with that row's ``carry``, of type ``carry_type``, in
    the ``carried`` column, which is null when a group is computed from the beginning.

    Each group's latest resume point is stored in a small side table, so the result table is
    searched only for groups with late rows. Keys must not be null.
    """
    group_cols = history.key
    order_cols = table.key[len(history.key) :]
    position = struct(*order_cols)
    resume_point = struct(
        position.alias("position"), lit(carry).cast(carry_type).alias("carry")
    )
    ordered_history = Table(
        history.spark, history.path, table.key, history.partition_by
    )
    resume_table = Table(table.spark, f"{table.path}-resume", group_cols)

    def get_latest_resume_points(groups: DataFrame, results: DataFrame) -> DataFrame:
        """Return each group's latest resume point in ``results`` as ``_start``, or null if it has none."""
        candidates = results.where(lit(resumable)).select(
            *group_cols, resume_point.alias("_start")
        )
        candidates = candidates.unionByName(
            groups.select(*group_cols), allowMissingColumns=True
        )
        return candidates.groupBy(*group_cols).agg(F.max("_start").alias("_start"))

    def resolve_resume_points(new_rows: DataFrame) -> DataFrame:
        """Return the resume point of each existing group with new rows; null means recompute from the beginning."""
        first_new_positions = new_rows.groupBy(*group_cols).agg(
            F.min(position).alias("_first_new")
        )
        existing_groups = materialize(
            resume_table.lookup(new_rows).join(first_new_positions, group_cols)
        )
        is_late = holds(col("_start.position") >= col("_first_new"))
        late_groups = existing_groups.where(is_late).drop("_start")
        if late_groups.isEmpty():
            return existing_groups.drop("_first_new")
        earlier_results = (
            table.lookup(late_groups, group_cols)
            .join(late_groups, group_cols)
            .where(position < col("_first_new"))
        )
        return materialize(
            existing_groups.where(~is_late)
            .drop("_first_new")
            .unionByName(get_latest_resume_points(late_groups, earlier_results))
        )

    def load_tail_rows(new_rows: DataFrame) -> DataFrame:
        resume_points = resolve_resume_points(new_rows)
        start_position = col("_start.position")
        rows = ordered_history.lookup(resume_points, group_cols)
        # Prune the scan using the earliest resume point, unless some group must be read from the beginning.
        earliest_start = when(
            bool_and(start_position.isNotNull()), F.min(start_position[order_cols[0]])
        )
        if (
            lower_bound := resume_points.agg(earliest_start.cast("string")).first()[0]
        ) is not None:
            rows = rows.where(
                col(order_cols[0])
                >= lit(lower_bound).cast(rows.schema[order_cols[0]].dataType)
            )
        resumed_rows = rows.join(resume_points, group_cols).where(
            start_position.isNull() | (position >= start_position)
        )
        tail_rows = resumed_rows.unionByName(
            new_rows.join(resume_points, group_cols, "left_anti"),
            allowMissingColumns=True,
        )
        return materialize(
            tail_rows.select(*new_rows.columns, col("_start.carry").alias("carried"))
        )

    def step(batch: DataFrame, batch_id: int) -> None:
        ordered_history.append(batch, batch_id)
        new_rows = ordered_history.written(batch_id)
        if not table.exists():
            table.overwrite(
                compute(new_rows.withColumn("carried", lit(None).cast(carry_type))),
                batch_id,
            )
        elif not table.has(batch_id):
            rows = load_tail_rows(new_rows)
            table.replace(compute(rows), rows, batch_id)
        resume_table.replace(
            get_latest_resume_points(new_rows, table.written(batch_id)), batch=batch_id
        )

    return _make_idempotent(resume_table, step)


def propagate_changes(source: Table, table: Table, transform: Transform) -> Step:
    """Update a derived table from the rows an upstream step wrote to ``source`` in this micro-batch.

    Keys replaced in ``source`` are also replaced in ``table``, whose key maps to the leading source key columns.
    """

    def step(batch: DataFrame, batch_id: int) -> None:
        rows = transform(source.written(batch_id))
        replaced_keys = source.replaced(batch_id)
        if replaced_keys is None:
            table.append(rows, batch_id)
        else:
            table.replace(
                rows,
                replaced_keys.select(*replaced_keys.columns[: len(table.key)]).toDF(
                    *table.key
                ),
                batch_id,
            )

    return _make_idempotent(table, step)


def signed_changes(source: Table, batch_id: int) -> Iterator[tuple[DataFrame, int]]:
    """Yield the rows a micro-batch added to a table with sign 1, and any rows it replaced with sign -1."""
    yield source.written(batch_id), 1
    if (replaced_keys := source.replaced(batch_id)) is not None:
        yield source.lookup(replaced_keys, before=batch_id), -1


def maintain_sums(
    source: Table, table: Table, select_measures: Transform, count_col: str = "rows"
) -> Step:
    """Incrementally maintain sums over all rows of ``source`` from the changes made by an upstream step.

    ``select_measures`` returns this table's key and each row's contribution to the sums. Contributions of new
    rows are added, and those of replaced rows are subtracted. ``count_col`` counts the contributions. Without
    a key, the table has exactly one row.
    """

    def compute_deltas(rows: DataFrame, sign: int) -> DataFrame:
        measures_df = select_measures(rows).withColumn(count_col, lit(1))
        return measures_df.withColumns(
            {name: sign * col(name) for name in measures_df.drop(*table.key).columns}
        )

    def sum_by_key(rows: DataFrame) -> DataFrame:
        measure_cols = rows.drop(*table.key).columns
        return rows.groupBy(*table.key).agg(
            *(or_zero(F.sum(name)).alias(name) for name in measure_cols)
        )

    def step(batch: DataFrame, batch_id: int) -> None:
        deltas = reduce(
            DataFrame.unionByName,
            starmap(compute_deltas, signed_changes(source, batch_id)),
        )
        if not table.exists():
            table.overwrite(sum_by_key(deltas), batch_id)
        elif not table.key:
            table.overwrite(sum_by_key(deltas.unionByName(table.read())), batch_id)
        else:
            deltas = materialize(sum_by_key(deltas))
            table.replace(
                sum_by_key(deltas.unionByName(table.lookup(deltas))).where(
                    col(count_col) > 0
                ),
                deltas,
                batch_id,
            )

    return _make_idempotent(table, step)


def maintain_top_k(source: Table, table: Table, value_col: str, k: int) -> Step:
    """Incrementally maintain the top ``k`` rows of ``source`` by descending ``value_col``.

    ``source`` has one row per key. Updates need a full scan only when a top-k row decreases in value or is deleted.
    """

    def get_candidates(batch_id: int) -> DataFrame:
        changed_rows = source.written(batch_id)
        replaced_keys = source.replaced(batch_id)
        if not table.exists() or replaced_keys is None:
            return source.read()
        current_top_k = table.read().drop("rank_no")
        new_values = changed_rows.select(*source.key, col(value_col).alias("_now"))
        changed_top_k = current_top_k.join(replaced_keys, source.key, "left_semi").join(
            new_values, source.key, "left"
        )
        if not changed_top_k.where(~holds(col("_now") >= col(value_col))).isEmpty():
            return source.read()
        return changed_rows.unionByName(
            current_top_k.join(replaced_keys, source.key, "left_anti")
        )

    def step(batch: DataFrame, batch_id: int) -> None:
        table.overwrite(
            top(get_candidates(batch_id), [desc(value_col), *source.key], k), batch_id
        )

    return _make_idempotent(table, step)


def publish_summary(source: Table, table: Table, summarise: Transform) -> Step:
    """Overwrite the table with a summary of all of ``source``, which should be small, after every micro-batch."""
    return _make_idempotent(
        table, lambda _, batch_id: table.overwrite(summarise(source.read()), batch_id)
    )


def with_upstream_input(source: Table, transform: Transform, step: Step) -> Step:
    """Run a step on the transformed rows an upstream step just wrote to ``source``, instead of the micro-batch."""
    return lambda _, batch_id: step(transform(source.written(batch_id)), batch_id)


def with_input_transform(transform: Transform, step: Step) -> Step:
    """Apply a transform to the micro-batch before passing it to a step."""
    return lambda batch, batch_id: step(transform(batch), batch_id)
