"""Replay an event log through a state machine."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    lit,
    max_by,
    struct,
    when,
)

from millrace.functions.columns import holds, map_values_with_lookup
from millrace.operators.ordered import latest, row_number, with_running_aggregates


class Transition(NamedTuple):
    """The valid source states and the target state of an event."""

    allowed_in: Sequence[str]
    leads_to: str


def replay_transitions(
    events_df: DataFrame,
    key: str,
    order_col: str,
    event_col: str,
    transitions: Mapping[str, Transition],
    initial_state: str,
) -> DataFrame:
    """Return each key's ``state`` and ``applied_count``, stopping at its first invalid event.

    That event is reported as ``invalid_<order_col>`` and ``invalid_<event_col>``. The target state
    depends only on the event, so all events can be validated in parallel against their predecessors.
    """
    target_state = map_values_with_lookup(
        event_col, {name: t.leads_to for name, t in transitions.items()}
    )
    allowed_states = map_values_with_lookup(
        event_col, {name: list(t.allowed_in) for name, t in transitions.items()}
    )
    running_df = with_running_aggregates(
        events_df.select(key, order_col, event_col),
        [key],
        [order_col],
        reached=latest(target_state, inclusive=False),
        place=row_number(),
    )
    prev_state = coalesce("reached", lit(initial_state))
    event_struct = struct("place", order_col, event_col, prev_state.alias("state"))
    summary_df = running_df.groupBy(key).agg(
        F.min(
            when(~holds(array_contains(allowed_states, prev_state)), event_struct)
        ).alias("invalid"),
        max_by(target_state, "place").alias("final"),
        count("*").alias("events"),
    )
    return summary_df.select(
        key,
        coalesce("invalid.state", "final").alias("state"),
        coalesce(col("invalid.place") - 1, "events").alias("applied_count"),
        *(
            col(f"invalid.{name}").alias(f"invalid_{name}")
            for name in (order_col, event_col)
        ),
    )
