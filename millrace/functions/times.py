"""Timestamp parsing and fixed-length time windows. All durations are in seconds."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    sequence,
    timestamp_micros,
    timestamp_millis,
    to_date,
    translate,
    try_to_timestamp,
    unix_micros,
)

from millrace.functions.columns import ColumnLike, as_column

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d(?::\d\d(?:[.,]\d+)?)?(?:Z|[+-]\d\d(?::?\d\d)?)?"


def parse_iso_timestamp(text: ColumnLike, allow_date: bool = False) -> Column:
    """Parse an ISO 8601 timestamp, truncated to microseconds and defaulting to UTC; null if invalid."""
    pattern = rf"\A{_DATE_PATTERN}(?:{_TIME_PATTERN}){'?' if allow_date else ''}\z"
    validated = translate(regexp_extract(text, pattern, 0), ",", ".")
    with_seconds = regexp_replace(validated, r"\A(.{16})(?=[Z+-])", "$1:00")
    return with_seconds.try_cast("timestamp")


def parse_timestamp(text: ColumnLike, formats: Sequence[str]) -> Column:
    """Parse a timestamp with the first matching format: ``iso``, ``epoch_millis`` or a Spark pattern."""
    text = as_column(text)

    def try_parse(fmt: str) -> Column:
        if fmt == "iso":
            return parse_iso_timestamp(text)
        if fmt == "epoch_millis":
            return timestamp_millis(
                regexp_extract(text, r"\A-?\d{1,15}\z", 0).try_cast("long")
            )
        return try_to_timestamp(text, lit(fmt))

    return coalesce(*map(try_parse, formats))


def floor_div(value: Column, divisor: int) -> Column:
    """Perform integer floor division, exact for any 64-bit value."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def slot(ts: ColumnLike, length: int) -> Column:
    """Return the index of the tumbling window containing ``ts``, counted from the epoch."""
    return floor_div(unix_micros(ts), length * MICROS_PER_SECOND)


def window_start(ts: ColumnLike, length: int | Column) -> Column:
    """Return the start of the UTC tumbling window containing ``ts``."""
    micros = unix_micros(ts)
    return timestamp_micros(
        micros - pmod(micros, lit(length).cast("long") * MICROS_PER_SECOND)
    )


def add_seconds(ts: ColumnLike, seconds: int) -> Column:
    """Shift a timestamp by a fixed number of seconds."""
    return timestamp_micros(unix_micros(ts) + seconds * MICROS_PER_SECOND)


def sliding_window_starts(ts: ColumnLike, length: int, hop: int) -> list[Column]:
    """Return the start of every sliding window containing ``ts``."""
    if length % hop:
        raise ValueError("the window length must be a multiple of the hop")
    latest_start = window_start(ts, hop)
    return [add_seconds(latest_start, -offset) for offset in range(0, length, hop)]


def seconds_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def dates_in_span(ts: ColumnLike, before: int = 0, after: int = 0) -> Column:
    """Return the UTC dates that overlap the interval ``[ts - before, ts + after]``."""
    return sequence(to_date(add_seconds(ts, -before)), to_date(add_seconds(ts, after)))
