"""General helpers for building columns."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import add, and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    create_map,
    explode,
    inline,
    lit,
    struct,
    try_element_at,
    when,
)

ColumnLike = Column | str

# Report placeholders: MISSING for an unknown grouping value, ALL for a rollup across all values.
MISSING = "N/A"
ALL = "*"


def as_column(value: ColumnLike) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def or_zero(value: ColumnLike) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def fill_missing(value: ColumnLike) -> Column:
    """Replace null with ``MISSING``."""
    return coalesce(value, lit(MISSING))


def holds(condition: Column) -> Column:
    """Treat a null condition as false, so that it is safe to negate or count."""
    return coalesce(condition, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; true if there are none."""
    return reduce(and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; false if there are none."""
    return reduce(or_, conditions, lit(False))


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(add, columns)


def first_matching_rule(
    rules: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the name of the first rule whose condition is true, or ``default``."""
    matched_names = (when(condition, name) for name, condition in rules.items())
    return coalesce(*matched_names, lit(default).cast("string"))


def all_matching_rules(rules: Mapping[str, Column]) -> Column:
    """Return an array of the names of all rules whose condition is true."""
    return array_compact(
        array(*(when(condition, name) for name, condition in rules.items()))
    )


def explode_key_values(
    columns_by_key: Mapping[object, ColumnLike], key: str, value: str
) -> Column:
    """Return a generator expression that emits one row per entry, with columns named by ``key`` and ``value``."""
    entries = (
        struct(lit(k).alias(key), as_column(v).alias(value))
        for k, v in columns_by_key.items()
    )
    return inline(array(*entries))


def map_values_with_lookup(value: ColumnLike, lookup: Mapping) -> Column:
    """Look up a value in a small constant mapping; null if there is no matching key."""
    entries = (lit(item) for entry in lookup.items() for item in entry)
    return try_element_at(create_map(*entries), as_column(value))


def create_single_row_df(spark: SparkSession, **values) -> DataFrame:
    """Create a single-row DataFrame of literals, entirely in the JVM."""
    return spark.range(0, 1, numPartitions=1).select(
        *(lit(v).alias(k) for k, v in values.items())
    )


def with_column_evaluated_once(
    df: DataFrame, output_col: str, value: Column
) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of how it is used downstream.

    The optimizer inlines a regular column's expression into every filter that references it. It
    does not inline through a generator, so the value is wrapped in a single-element ``explode``.
    """
    return df.select("*", explode(array(value)).alias(output_col))
