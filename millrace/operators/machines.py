"""Run a user-defined state machine over each key's rows in order. The step function need not be associative.

Rows are grouped into *periods*, and a *snapshot* records the state before and after each. A key is consistent
once every snapshot starts in the previous snapshot's end state. This allows speculative execution: a hot key
is split into segments that are folded in parallel from guessed states, and only the periods after a wrong
guess are replayed. Most machines depend only on the last few rows, so the replay stops early. One that depends
on its full history, such as a counter, is replayed over growing segments, and eventually by a single task.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from copy import deepcopy
from functools import reduce
from itertools import batched, chain, count, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    isnotnull,
    isnull,
    lag,
    last,
    lit,
    row_number,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.functions.columns import holds
from millrace.operators.changes import latest_by_key
from millrace.operators.ordered import hot_key_rows
from millrace.sources.scratch import materialize

SNAPSHOT_COLUMNS = ["period", "rows", "before", "after"]

# The first pass folds this many periods from each stale one. Each later pass multiplies that by the growth factor.
_INITIAL_LOOKAHEAD = 4
_GROWTH_FACTOR = 8
_BATCH_ROWS = 10_000


class StateMachine(NamedTuple):
    """A state machine whose states, rows and events are dicts. ``state`` and ``event`` are DDL schemas without maps.

    ``step`` takes a state and a row, and returns the next state and any events. It must be a pure function,
    and may be called speculatively with a stale state. Keep plain totals out of the state and reset fields
    that are no longer needed: the sooner two histories converge on the same state, the less is replayed.
    """

    state: str
    start: dict
    step: Callable[[dict, dict], tuple[dict, Iterable[dict]]]
    event: str


class FoldResult(NamedTuple):
    """The snapshots of the folded periods, and all ``events`` emitted in those periods."""

    snapshots: DataFrame
    events: DataFrame


def _assign_segments(
    periods: DataFrame, by: Sequence[str], lookahead: int, segment_rows: int
) -> DataFrame:
    """Add each period's ``expected`` start state and, if it needs folding, its segment id (``stretch``)."""
    window = Window.partitionBy(*by).orderBy("period")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    expected = coalesce(
        last("after", True).over(preceding_window),
        F.first("before", True).over(full_window),
    )
    numbered = periods.withColumns(
        {"expected": expected, "place": row_number().over(window)}
    )

    is_stale = isnull("after") | ~col("before").eqNullSafe(col("expected"))
    is_due = holds(
        col("place") - F.max(when(is_stale, col("place"))).over(window) < lookahead
    )
    flagged = numbered.withColumn("is_due", is_due)
    row_bucket = floor(
        F.sum(when(col("is_due"), col("rows"))).over(window) / segment_rows
    )
    bucketed = flagged.withColumn("load", when(col("is_due"), row_bucket))
    with_boundaries = bucketed.withColumn(
        "opens", ~col("load").eqNullSafe(lag("load").over(window))
    )
    segment_id = when(
        col("is_due"), F.max(when(col("opens"), col("period"))).over(window)
    )
    return with_boundaries.select(
        *periods.columns, "expected", segment_id.alias("stretch")
    )


def _fold_segment(machine: StateMachine, records: Iterable[dict]) -> Iterator[dict]:
    state = None
    for period, period_records in groupby(records, itemgetter("period")):
        first = next(period_records)
        key_fields, before = {"key": first["key"], "period": period}, state or first[
            "expected"
        ] or machine.start
        state = deepcopy(before)
        for row_count, record in enumerate(chain([first], period_records), 1):
            state, events = machine.step(state, record["row"])
            yield from (key_fields | {"event": dict(event)} for event in events)
        yield key_fields | {"rows": row_count, "before": before, "after": state}


def _fold(
    rows: DataFrame,
    due: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    machine: StateMachine,
) -> DataFrame:
    """Fold each segment within a single task. Returns one row per snapshot and one per ``event``."""
    packed = rows.select(struct(*by).alias("key"), "period", struct("*").alias("row"))
    segments = packed.join(
        due.select(struct(*by).alias("key"), "period", "stretch", "expected"),
        ["key", "period"],
    )
    state_type = f"struct<{machine.state}>"
    fields_ddl = f"period bigint, rows bigint, before {state_type}, after {state_type}, event struct<{machine.event}>"
    schema = StructType(
        [packed.schema["key"], *StructType.fromDDL(fields_ddl)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(
            (record for batch in batches for record in batch.to_pylist()),
            itemgetter("key", "stretch"),
        )
        results = (
            result
            for _, records in groups
            for result in _fold_segment(machine, records)
        )
        return (
            pa.RecordBatch.from_pylist(list(chunk), arrow_schema)
            for chunk in batched(results, _BATCH_ROWS)
        )

    sort_columns = "key", "period", *(col("row")[name] for name in order)
    folded = (
        segments.repartition("key", "stretch")
        .sortWithinPartitions(*sort_columns)
        .mapInArrow(fold_partition, schema)
    )
    return folded.select("key.*", *SNAPSHOT_COLUMNS, "event")


def fold_until_consistent(
    periods: DataFrame,
    load_rows: Callable[[DataFrame], DataFrame],
    by: Sequence[str],
    order: Sequence[str],
    machine: StateMachine,
) -> FoldResult:
    """Fold periods until every snapshot starts in the previous snapshot's end state.

    ``periods`` has each key's snapshots from some period onward, with a null ``after`` where rows were added.
    A key's earliest ``before`` must be correct; a key without one begins in the initial state. ``load_rows``
    takes keys and periods, and returns their rows (or a superset), with a ``period`` column.
    """
    periods, event_dfs = periods.withColumn("pass_no", lit(None).cast("int")), []
    for pass_no in count():
        lookahead, segment_rows = (
            initial * _GROWTH_FACTOR**pass_no
            for initial in (_INITIAL_LOOKAHEAD, hot_key_rows(periods.sparkSession))
        )
        planned = materialize(_assign_segments(periods, by, lookahead, segment_rows))
        due = planned.where(isnotnull("stretch"))
        if event_dfs and due.isEmpty():
            break
        folded = materialize(
            _fold(load_rows(due), due, by, order, machine).withColumn(
                "pass_no", lit(pass_no)
            )
        )
        event_dfs.append(folded.where(isnotnull("event")))
        snapshot_dfs = planned.where(isnull("stretch")), folded.where(isnull("event"))
        periods = reduce(
            DataFrame.union, (df.select(*periods.columns) for df in snapshot_dfs)
        )

    snapshots = planned.where(isnotnull("pass_no"))
    final_events = reduce(DataFrame.union, event_dfs).join(
        snapshots, [*by, "period", "pass_no"], "left_semi"
    )
    return FoldResult(
        snapshots.select(*by, *SNAPSHOT_COLUMNS),
        final_events.select(*by, "period", "event.*"),
    )


def empty_snapshots(
    rows: DataFrame, by: Sequence[str], machine: StateMachine
) -> DataFrame:
    """Return a snapshot with null states for each key and ``period`` in ``rows``."""
    null_state = lit(None).cast(f"struct<{machine.state}>")
    counts = rows.groupBy(*by, "period").agg(F.count("*").alias("rows"))
    return counts.withColumns({"before": null_state, "after": null_state})


def run_state_machine(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    period: Column,
    machine: StateMachine,
) -> tuple[DataFrame, DataFrame]:
    """Return each key's final state, and all emitted events. For streaming, see ``streaming.folds``.

    Keys must not be null. ``order`` is ascending and unique within a key. ``period`` is an integer that is
    non-decreasing in that order, such as the hour; a single task folds all of a key's rows for one period.
    """
    rows = materialize(df.withColumn("period", period.cast("bigint")))
    snapshots, events = fold_until_consistent(
        empty_snapshots(rows, by, machine), lambda _: rows, by, order, machine
    )
    return latest_by_key(snapshots, by, ["period"]).select(*by, "after.*"), events.drop(
        "period"
    )
