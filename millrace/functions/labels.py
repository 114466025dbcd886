"""Expressions for the label maps of metric samples."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    map_entries,
    map_filter,
    sort_array,
    transform,
    try_element_at,
)

from millrace.functions.columns import ColumnLike


def label(name: str) -> Column:
    """Return the value for ``name`` in a sample's ``labels`` map; null if it is absent."""
    return try_element_at("labels", lit(name))


def label_set(labels: ColumnLike = "labels") -> Column:
    """Return the non-null labels as an array sorted by name. Unlike a map, it can be used as a grouping key."""
    return sort_array(
        map_entries(map_filter(labels, lambda _, value: value.isNotNull()))
    )


def format_label_set(entries: ColumnLike) -> Column:
    """Format a label set as comma-separated ``name=value`` pairs."""
    pairs = transform(
        entries, lambda entry: concat(entry["key"], lit("="), entry["value"])
    )
    return array_join(pairs, ",")


def is_finite(reading: ColumnLike = "reading") -> Column:
    """Check that a reading is neither infinite nor NaN, which marks a stale series."""
    return F.abs(reading) < float("inf")
