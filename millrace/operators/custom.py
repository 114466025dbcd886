"""Run user-defined Python over a DataFrame, for logic that built-in functions cannot express."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import batched, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udtf, struct, to_json, udtf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from pyspark.sql.udtf import UserDefinedTableFunction

from millrace.functions.columns import ColumnLike, as_column
from millrace.operators.ordered import (
    SLICES_PER_TASK,
    slice_hot_keys,
    shuffle_partition_count,
)
from millrace.sources.scratch import materialize

_BATCH_ROWS = 10_000
# By default, JSON serialization truncates timestamps to milliseconds.
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

FlatMapFn = Callable[..., Iterable[tuple]]


class Fold(NamedTuple):
    """An aggregate that may depend on row order. Its state is a dict with the fields of ``schema``.

    ``start`` creates the state for one row, and ``join`` merges the states of two adjacent row ranges.
    ``join`` must be associative, so that a hot key can be folded in slices.
    """

    schema: str
    start: Callable[[dict], dict]
    join: Callable[[dict, dict], dict]

    def summarise(self, batch: pa.RecordBatch) -> dict:
        """Fold a batch of consecutive rows into one state."""
        return reduce(self.join, map(self.start, batch.to_pylist()))


class BatchFold(NamedTuple):
    """A vectorized ``Fold`` that operates on whole columns, avoiding per-row Python calls.

    ``summarise`` computes the state of consecutive rows of one key, passed as a sorted, non-empty Arrow batch.
    A key's rows may be split anywhere, so ``join`` of two batches' states must equal the state of their concatenation.
    """

    schema: str
    summarise: Callable[[pa.RecordBatch], dict]
    join: Callable[[dict, dict], dict]


def _split_batch_by_key(
    batch: pa.RecordBatch, key_cols: Sequence[str]
) -> Iterator[tuple[dict, pa.RecordBatch]]:
    """Split a sorted batch wherever ``_key_text`` changes, returning (key, rows) pairs."""
    run_ends = pc.run_end_encode(batch["_key_text"]).run_ends.to_pylist()
    rows = batch.drop_columns("_key_text")
    offsets = [0, *run_ends]
    keys = rows.select(key_cols).take(pa.array(offsets[:-1], pa.int64())).to_pylist()
    return zip(keys, (rows[start:stop] for start, stop in pairwise(offsets)))


def _fold_sorted_groups(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    fold: Fold | BatchFold,
) -> DataFrame:
    """Fold the rows of each key in order, streaming each group through a single task."""
    output_schema = StructType(
        [*(df.schema[name] for name in key_cols), *StructType.fromDDL(fold.schema)]
    )
    arrow_schema = to_arrow_schema(output_schema)

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(
            (run for batch in batches for run in _split_batch_by_key(batch, key_cols)),
            itemgetter(0),
        )
        states = (
            reduce(fold.join, (fold.summarise(rows) for _, rows in runs)) | key
            for key, runs in groups
        )
        return (
            pa.RecordBatch.from_pylist(list(chunk), arrow_schema)
            for chunk in batched(states, _BATCH_ROWS)
        )

    sorted_df = df.repartition(*key_cols).sortWithinPartitions(*key_cols, *order_by)
    # Arrow cannot compare nested values, so also pass the keys serialized as JSON.
    return sorted_df.withColumn(
        "_key_text", to_json(struct(*key_cols), _TIMESTAMP_FORMAT_OPTIONS)
    ).mapInArrow(fold_partition, output_schema)


def fold_by_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    fold: Fold | BatchFold,
) -> DataFrame:
    """Return each key with the folded state of its rows. ``order_by`` is ascending and must be unique within a key.

    A hot key is split into slices that are folded in parallel, and their partial states are then merged in order.
    """
    materialized = materialize(df)
    sliced = slice_hot_keys(
        materialized,
        key_cols,
        order_by,
        SLICES_PER_TASK * shuffle_partition_count(df.sparkSession),
    )
    if sliced is None:
        return _fold_sorted_groups(materialized, key_cols, order_by, fold)
    partial_states = _fold_sorted_groups(sliced, [*key_cols, "_slice"], order_by, fold)
    return _fold_sorted_groups(
        partial_states, key_cols, ["_slice"], Fold(fold.schema, dict, fold.join)
    )


def flat_map(
    df: DataFrame,
    func: FlatMapFn,
    schema: str,
    *inputs: ColumnLike,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Emit one row for each tuple that ``func`` yields from a row's ``inputs``, with its values as new columns.

    This is an Arrow UDTF that streams its output in batches, so one input row may produce any number of rows.
    ``keep`` lists the input columns to copy to each output row, and defaults to all of them.
    """
    keep_cols = df.columns if keep is None else list(keep)
    new_fields = to_arrow_schema(StructType.fromDDL(schema))

    class FlatMapUDTF:
        def eval(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            arguments = zip(
                *(column.to_pylist() for column in batch.columns[len(keep_cols) :])
            )
            results = (
                (row_idx, *result)
                for row_idx, values in enumerate(arguments)
                for result in func(*values)
            )
            for chunk in batched(results, _BATCH_ROWS):
                row_indices, *columns = zip(*chunk)
                repeated = [
                    column.take(pa.array(row_indices))
                    for column in batch.columns[: len(keep_cols)]
                ]
                yield pa.record_batch(
                    [*repeated, *map(pa.array, columns, new_fields.types)],
                    names=keep_cols + new_fields.names,
                )

    input_df = df.select(
        *keep_cols,
        *(as_column(value).alias(f"_input_{i}") for i, value in enumerate(inputs)),
    )
    output_schema = StructType(
        [*input_df.schema[: len(keep_cols)], *StructType.fromDDL(schema)]
    )
    return arrow_udtf(FlatMapUDTF, returnType=output_schema)(input_df.asTable())


def make_udtf(func: FlatMapFn, schema: str) -> UserDefinedTableFunction:
    """Wrap a ``flat_map`` function as a UDTF for ``DataFrame.lateralJoin``, or to register for ``LATERAL`` in SQL.

    Spark does not support Arrow UDTFs in lateral joins. It buffers all output tuples of an input row in memory,
    and drops rows that produce none, even in a left join.
    """

    class FlatMapUDTF:
        def eval(self, *values) -> Iterator[tuple]:
            yield from func(*values)

    return udtf(FlatMapUDTF, returnType=schema)
