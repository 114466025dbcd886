"""Key lookups on stored tables. These are read-only, so they work whether or not a writer is running."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from millrace.functions.columns import holds
from millrace.sources.scratch import materialize
from millrace.sources.table import Table


def lookup_by_keys(table: Table, keys: DataFrame | Collection | object) -> DataFrame:
    """Return each distinct key with a ``found`` flag and its rows from the table's last committed state.

    ``keys`` is a single key, a list or set of keys, or a DataFrame with the key columns. Pass a composite
    key as a tuple. Keys must match exactly, and keys containing a null are ignored.
    """
    if not isinstance(keys, DataFrame):
        key_values = keys if isinstance(keys, (list, set, frozenset)) else [keys]
        rows = [key if isinstance(key, tuple) else (key,) for key in key_values]
        keys = table.spark.createDataFrame(
            rows, table.read().select(*table.key).schema.toNullable()
        )
    distinct_keys = materialize(keys.select(*table.key).dropna().distinct())
    matches = table.lookup(distinct_keys).select(lit(True).alias("found"), "*")
    return distinct_keys.join(matches, table.key, "left").withColumn(
        "found", holds(col("found"))
    )
