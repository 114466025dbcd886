"""Incremental execution of a user-defined state machine over a stream with out-of-order rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, isnotnull, lit, when

from millrace.operators.changes import latest_by_key
from millrace.operators.machines import (
    StateMachine,
    fold_until_consistent,
    empty_snapshots,
)
from millrace.sources.scratch import materialize
from millrace.streaming.job import Job
from millrace.streaming.upkeep import merge


class StreamFold:
    """A step that runs a ``StateMachine`` per key, taking the same arguments as ``run_state_machine``.

    The job's tables store the input (``rows``), its ``snapshots`` and the latest snapshot per key (``states``).
    An in-order row recomputes only the open period. A late row triggers a replay from its period until the
    state matches a stored snapshot; events it invalidates are deleted from the table named by ``events``.
    """

    def __init__(
        self,
        job: Job,
        key_cols: Sequence[str],
        order_cols: Sequence[str],
        period: Column,
        machine: StateMachine,
        events: str = "events",
    ):
        self._by = list(key_cols)
        self._order = order_cols
        self._period = period.cast("bigint")
        self._machine = machine
        self._rows, self._snapshots, self._events = (
            job.table(name, [*key_cols, "period"])
            for name in ("rows", "snapshots", events)
        )
        self._states = job.table("states", key_cols)

    def states(self) -> DataFrame:
        """Return each key with the fields of its current state."""
        return self._states.read().select(*self._by, "after.*")

    def events(self) -> DataFrame:
        """Return the key and fields of every emitted event."""
        return self._events.read().drop("period")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self._rows.append(batch.withColumn("period", self._period), batch_id)
        if not self._snapshots.has(batch_id):
            new_rows = self._rows.written(batch_id)
            initial_snapshots = empty_snapshots(new_rows, self._by, self._machine)
            load_rows = lambda _: new_rows
            if self._snapshots.exists():
                initial_snapshots = self._with_stored(materialize(initial_snapshots))
                load_rows = self._rows.lookup
            snapshots, events = fold_until_consistent(
                initial_snapshots, load_rows, self._by, self._order, self._machine
            )
            self._events.replace(events, snapshots, batch_id)
            self._snapshots.replace(snapshots, batch=batch_id)
        upsert_latest = merge(
            self._states, lambda df: latest_by_key(df, self._by, ["period", "batch_no"])
        )
        upsert_latest(
            self._snapshots.written(batch_id).withColumn(
                "batch_no", lit(batch_id).cast("bigint")
            ),
            batch_id,
        )

    def _with_stored(self, affected_periods: DataFrame) -> DataFrame:
        """Merge in each key's stored snapshots from its first affected period onward, or else its latest snapshot."""
        first_periods = affected_periods.groupBy(*self._by).agg(
            F.min("period").alias("_first")
        )
        stored_df = materialize(
            self._states.lookup(affected_periods)
            .join(first_periods, self._by)
            .drop("batch_no")
        )
        late_keys = stored_df.where(col("_first") < col("period")).select(
            *self._by, "_first"
        )
        if (min_period := late_keys.agg(F.min("_first")).first()[0]) is not None:
            history_df = (
                self._snapshots.lookup(late_keys, self._by)
                .where(col("period") >= min_period)
                .join(late_keys, self._by)
            )
            stored_df = stored_df.unionByName(
                history_df.where(col("period") >= col("_first"))
            ).distinct()
        return (
            affected_periods.unionByName(stored_df.drop("_first"))
            .groupBy(*self._by, "period")
            .agg(
                F.sum("rows").alias("rows"),
                F.max("before").alias("before"),
                when(bool_and(isnotnull("after")), F.max("after")).alias("after"),
            )
        )
