"""Change processing: changelog compaction, bulk and conditional writes, and table diffs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count_if,
    greatest,
    isnull,
    lit,
    max_by,
    min_by,
    nvl2,
    struct,
    try_subtract,
    when,
)

from millrace.functions.columns import ColumnLike, first_matching_rule, holds, or_zero
from millrace.operators.guarded import _MAX_GROUP_ROWS
from millrace.operators.ordered import running_max, latest, with_running_aggregates


def first_where(
    condition: Column, value: ColumnLike, order_by: Sequence[ColumnLike]
) -> Column:
    """Aggregate function: return the value from the first row that matches the condition."""
    return min_by(value, when(condition, struct(*order_by)))


def last_where(
    condition: Column, value: ColumnLike, order_by: Sequence[ColumnLike]
) -> Column:
    """Aggregate function: return the value from the last row that matches the condition."""
    return max_by(value, when(condition, struct(*order_by)))


def _deduplicate_by_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], agg_fn
) -> DataFrame:
    payload = struct(*(name for name in df.columns if name not in key))
    deduplicated = df.groupBy(*key).agg(
        agg_fn(payload, struct(*order_by)).alias("_row")
    )
    return deduplicated.select(*key, "_row.*").select(*df.columns)


def first_by_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key. Each task shuffles only one row per key, even for hot keys."""
    return _deduplicate_by_key(df, key, order_by, min_by)


def latest_by_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, compacting a changelog into a table. Also supports streaming DataFrames."""
    return _deduplicate_by_key(df, key, order_by, max_by)


def apply_changes(
    base: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    is_delete: Column,
) -> DataFrame:
    """Apply a changelog of full-row upserts and deletes to a table."""
    latest_changes = latest_by_key(changes, key, order_by)
    unchanged = base.join(changes.select(*key).distinct(), list(key), "left_anti")
    return unchanged.unionByName(
        latest_changes.where(~holds(is_delete)).select(*base.columns)
    )


def resolve_bulk_statuses(
    base: DataFrame, ops: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Resolve ordered operations, adding whether each is ``applied`` and whether the row is ``present`` afterwards.

    ``action`` is index, create, update or delete; an update inserts if ``upsert`` is true.
    Whether a row exists depends only on the last inserting or deleting action, so no fold is needed.
    """
    action = col("action")
    can_insert = action.isin("index", "create") | (
        (action == "update") & holds(col("upsert"))
    )
    exists_after = when(can_insert, True).when(action == "delete", False)
    with_prior_state = with_running_aggregates(
        ops, [key], order_by, _settled=latest(exists_after, inclusive=False)
    )
    joined = with_prior_state.join(
        base.select(key, lit(True).alias("_in_base")), key, "left"
    )
    existed = coalesce("_settled", "_in_base", lit(False))
    applied = when(action == "create", ~existed).otherwise(can_insert | existed)
    return joined.select(
        *ops.columns,
        applied.alias("applied"),
        coalesce(exists_after, existed).alias("present"),
    )


def apply_bulk_operations(
    base: DataFrame, statuses: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Merge resolved operations into a table, adding ``present`` and the operation counts per key.

    Operations have the table's columns, plus ``given``, which lists the columns that an update sets.
    """
    value_cols = [name for name in base.columns if name != key]
    applied = col("applied")
    action = col("action")

    def last_write(name: str) -> Column:
        writes_column = applied & ((action != "update") | array_contains("given", name))
        value = struct(when(action != "delete", col(name)).alias("value"))
        return last_where(writes_column, value, order_by).alias(f"_{name}")

    net_changes = statuses.groupBy(key).agg(
        max_by("present", struct(*order_by)).alias("present"),
        *map(last_write, value_cols),
        count_if(applied).alias("applied_ops"),
        count_if(~applied).alias("failed_ops"),
    )
    return base.join(net_changes, key, "full").select(
        key,
        coalesce("present", lit(True)).alias("present"),
        *(nvl2(f"_{name}", f"_{name}.value", name).alias(name) for name in value_cols),
        *(or_zero(name).alias(name) for name in ("applied_ops", "failed_ops")),
    )


def check_versions(
    current: DataFrame, writes: DataFrame, key: str, order_by: Sequence[str], mode: str
) -> DataFrame:
    """Check conditional writes against ``current_version``, adding ``applied`` and ``version_after``.

    In ``external`` mode a write needs a higher ``version``, which becomes the current one. In ``match`` mode
    it must equal the current version, which is then incremented by 1. Unknown keys start at version 0.
    """
    base_version = or_zero("current_version")
    version = col("version")
    if mode == "external":
        with_prior_max = with_running_aggregates(
            writes, [key], order_by, _highest=running_max(version, inclusive=False)
        )
        version_before = greatest("_highest", base_version)
        resolved = with_prior_max.join(current, key, "left").withColumn(
            "applied", version > version_before
        )
        version_after = greatest(version, version_before)
    elif mode == "match":
        offset = try_subtract(version, base_version)
        guards = {"change": lit(1).cast("long"), "at_least": offset, "at_most": offset}
        # When several writes compete for the same version, the earliest usually succeeds.
        first_writes = writes.groupBy(key, "version").agg(
            F.min(struct(*order_by)).alias("_first")
        )
        likely_applied = holds((struct(*order_by) == col("_first")) & (offset >= 0))
        candidates = writes.join(first_writes, [key, "version"], "left").join(
            current, key, "left"
        )
        resolved = _MAX_GROUP_ROWS(
            candidates.withColumns(guards), key, order_by, likely_applied
        )
        version_after = base_version + col("total")
    else:
        raise ValueError(f"unknown version mode: {mode}")
    return resolved.select(
        *writes.columns, "applied", version_after.alias("version_after")
    )


def increment_counters(
    counters: DataFrame,
    increments: DataFrame,
    key: str,
    order_by: Sequence[str],
    counter_col: str,
    default: int,
) -> DataFrame:
    """Add each increment's ``count`` to its counter. For a new key, the first increment inserts ``default`` instead."""
    count = or_zero("count")
    deltas = increments.groupBy(key).agg(
        F.sum(count).alias("_added"),
        min_by(count, struct(*order_by)).alias("_first"),
        F.count("*").alias("increments"),
    )
    existing = counters.select(key, or_zero(counter_col).alias("_old"))
    initial_value = coalesce("_old", default - col("_first"))
    return existing.join(deltas, key, "full").select(
        key,
        (initial_value + or_zero("_added")).alias(counter_col),
        or_zero("increments").alias("increments"),
        isnull("_old").alias("inserted"),
    )


def compare_tables(
    old: DataFrame, new: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return each key's ``before`` and ``after`` row images and its ``operation``, which is null if unchanged."""
    images = old.select(key, struct(*columns).alias("before")).join(
        new.select(key, struct(*columns).alias("after")), key, "full"
    )
    operations = {
        "INSERT": isnull("before"),
        "DELETE": isnull("after"),
        "UPDATE": col("before") != col("after"),
    }
    return images.select(
        key, first_matching_rule(operations).alias("operation"), "before", "after"
    )


def rewrite_rows(
    source: DataFrame,
    where: str,
    fields: Sequence[str],
    rewrites: Mapping[str, str],
    params: Mapping[str, object],
) -> DataFrame:
    """Filter, project and rewrite rows with SQL expressions, in which ``:name`` is a bound parameter."""
    columns = {name: f"`{name}`" for name in fields} | dict(rewrites)
    select_list = ", ".join(
        f"{expression} AS `{name}`" for name, expression in columns.items()
    )
    query = f"SELECT {select_list} WHERE {where}".replace("{", "{{").replace("}", "}}")
    return source.sparkSession.sql(
        f"FROM {{source}} {query}", args=dict(params), source=source
    )
