"""Per-row aggregates over trailing event-time windows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, rint, unix_micros

from millrace.functions.columns import explode_key_values, or_zero
from millrace.functions.times import MICROS_PER_SECOND
from millrace.operators.ordered import with_running_aggregates, total


def _quantize(value: Column, bits: int) -> Column:
    return rint(value * 2.0**bits) / 2.0**bits


def trailing_totals(
    df: DataFrame,
    partition_cols: Sequence[str],
    ts_col: str,
    row_id: str,
    value_col: str,
    window_seconds: int,
) -> DataFrame:
    """Return, for each row, the ``count`` and ``sum`` over its key's rows in the trailing ``window_seconds``.

    A range frame would re-aggregate the whole window for every row. Instead, each row is added to a
    running sum at its timestamp and subtracted ``window_seconds`` later, so the cost stays linear.
    The input is scanned several times and should be cheap to read.
    """
    micros = unix_micros(ts_col)
    sweep_events = explode_key_values(
        {1: micros, 0: micros, -1: micros + window_seconds * MICROS_PER_SECOND},
        "_sign",
        "_at",
    )
    # The running sum only returns to zero after its rows expire if it has no rounding error. Doubles add exactly
    # if they are multiples of the same power of two, so each value is split into a coarse and a fine part.
    coarse = _quantize(or_zero(value_col), 10)
    fine = _quantize(or_zero(value_col) - coarse, 42)
    sign = col("_sign")
    running_df = with_running_aggregates(
        df.select(*partition_cols, ts_col, row_id, value_col, sweep_events),
        partition_cols,
        # On timestamp ties, add first, then read the totals, then subtract, so both window bounds are inclusive.
        ["_at", -sign, row_id],
        stored=True,
        count=total(sign),
        coarse=total(sign * coarse),
        fine=total(sign * fine),
    )
    window_sum = (col("coarse") + col("fine")).alias("sum")
    return running_df.where(sign == 0).select(
        *partition_cols, ts_col, row_id, "count", window_sum
    )
