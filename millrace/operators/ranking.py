"""Top-k ranking and pagination. Every ``order`` must end in a unique column to break ties."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, lit

from millrace.functions.columns import ColumnLike


def top(df: DataFrame, order: Sequence[ColumnLike], k: int) -> DataFrame:
    """Return the global top ``k`` rows with a 1-based ``rank_no``. Each task emits only its local top ``k``."""
    top_rows = df.orderBy(*order).limit(k)
    return top_rows.withColumn("rank_no", F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnLike],
    k: int,
    rank_col: str = "rank_no",
) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based rank.

    Spark also applies the limit before the shuffle, so a skewed group shuffles only ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= k)


def top_k_with_total(
    df: DataFrame, by: Sequence[str], order: Sequence[ColumnLike], k: int
) -> DataFrame:
    """Return ``top_k_per_group`` with each group's row count as ``total_hits``. Keys must not be null.

    The input is read twice, and each task shuffles only its top rows and partial counts.
    """
    totals = df.groupBy(*by).agg(count("*").alias("total_hits"))
    return (
        top_k_per_group(df, by, order, k)
        .join(totals, list(by))
        .select(*df.columns, "rank_no", "total_hits")
    )


def page(
    df: DataFrame, order: Sequence[ColumnLike], page_no: int, page_size: int
) -> DataFrame:
    """Return page ``page_no`` (1-based) of the sorted result. Use ``after_cursor`` for deep pagination."""
    return df.orderBy(*order).offset((page_no - 1) * page_size).limit(page_size)


def page_number(rank_col: str, page_size: int) -> Column:
    """Return the 1-based page number for a 1-based rank."""
    return call_function("div", col(rank_col) - 1, lit(page_size)) + 1


def after_cursor(
    columns: Sequence[str], cursor: Sequence, descending: bool = False
) -> Column:
    """Build a keyset pagination filter for rows strictly after the cursor. Supports predicate pushdown."""
    predicate = lit(False)
    for name, value in reversed(list(zip(columns, cursor, strict=True))):
        is_after = col(name) < value if descending else col(name) > value
        predicate = is_after | ((col(name) == value) & predicate)
    return predicate
