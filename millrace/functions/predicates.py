"""Search predicates. A missing value fails a test, and therefore passes its negation.

Plain tests stay plain comparisons, so that they reach the scan. Equality, ``isin`` and
``exists`` over an array of structs need no helper.
"""

import re
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta, tzinfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_intersect,
    array_size,
    arrays_overlap,
    lit,
    lower,
)

from millrace.functions.columns import ColumnLike, all_of, as_column, holds, sum_columns


def in_range(value: ColumnLike, *, gte=None, gt=None, lte=None, lt=None) -> Column:
    """Within the given bounds."""
    value = as_column(value)
    tests = (
        (gte, value.__ge__),
        (gt, value.__gt__),
        (lte, value.__le__),
        (lt, value.__lt__),
    )
    return value.isNotNull() & all_of(
        test(bound) for bound, test in tests if bound is not None
    )


def in_day_range(
    ts: ColumnLike, start: datetime, end: datetime, zone: tzinfo = UTC
) -> Column:
    """From ``start`` to ``end``, both rounded outwards to whole days in ``zone``."""

    def midnight(moment: datetime) -> datetime:
        return moment.astimezone(zone).replace(
            hour=0, minute=0, second=0, microsecond=0
        )

    return in_range(ts, gte=midnight(start), lt=midnight(end) + timedelta(days=1))


def contains_any(values: ColumnLike, wanted: Sequence) -> Column:
    """An array holds at least one of the wanted values."""
    return arrays_overlap(values, lit(list(wanted)))


def contains_at_least(
    values: ColumnLike, wanted: Sequence, required: ColumnLike
) -> Column:
    """An array holds at least ``required``, and at least one, of the wanted values."""
    found = array_size(array_intersect(values, lit(list(wanted))))
    return (found >= as_column(required)) & (found >= 1)


def has_non_null_element(values: ColumnLike) -> Column:
    """An array holds a non-null element."""
    return array_size(array_compact(values)) > 0


def matches(text: ColumnLike, pattern: str, ignore_case: bool = False) -> Column:
    """The whole text fits a Java regular expression."""
    return as_column(text).rlike(rf"(?s{'iu' if ignore_case else ''})\A(?:{pattern})\z")


def wildcard(text: ColumnLike, pattern: str, ignore_case: bool = False) -> Column:
    """The whole text fits a pattern in which ``*`` is any run and ``?`` any one character."""
    like = re.sub(r"[\\%_]", r"\\\g<0>", pattern).replace("*", "%").replace("?", "_")
    return as_column(text).ilike(like) if ignore_case else as_column(text).like(like)


def starts_with(text: ColumnLike, prefix: str, ignore_case: bool = False) -> Column:
    """The text begins with the prefix."""
    if ignore_case:
        return lower(text).startswith(prefix.lower())
    return as_column(text).startswith(prefix)


def count_true(conditions: Sequence[Column]) -> Column:
    """How many of the conditions hold."""
    return sum_columns(holds(condition).cast("int") for condition in conditions)


def bool_query(
    must: Sequence[Column] = (),
    should: Sequence[Column] = (),
    must_not: Sequence[Column] = (),
    min_should: int = 1,
) -> Column:
    """All of ``must``, none of ``must_not``, and at least ``min_should`` of any ``should``."""
    enough = [count_true(should) >= min_should] if should else []
    return all_of([*must, *(~holds(condition) for condition in must_not), *enough])
