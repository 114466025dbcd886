"""Helpers for applying NumPy kernels to a DataFrame in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.llm.ragged import chunk_slices

# Kernel output: one Arrow array, NumPy array or list per column of the output schema.
ColumnBatch = Sequence[pa.Array | np.ndarray | Sequence]

CHUNK_BYTES = 1 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def map_batches(
    df: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """Apply a kernel to non-empty batches with ``mapInArrow``, casting its output to ``schema``.

    Sets a byte limit on batches, in addition to the row limit, unless the session already configures one.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_arrow_array(values, data_type: pa.DataType) -> pa.Array:
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in kernel(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(
                list(map(to_arrow_array, columns, arrow_schema.types)),
                schema=arrow_schema,
            )

    return df.mapInArrow(apply_kernel, schema)


def text_chunks(
    batch: pa.RecordBatch, column: str = "text", chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch into row slices with about ``chunk_bytes`` of ``column`` data each. Texts are never split."""
    sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
    return (batch[row_slice] for row_slice in chunk_slices(sizes, chunk_bytes))


def map_texts(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], ColumnBatch],
    schema: str,
    column: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply a kernel to each chunk that ``text_chunks`` produces from a DataFrame's batches."""

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        return (
            kernel(chunk)
            for batch in batches
            for chunk in text_chunks(batch, column, chunk_bytes)
        )

    return map_batches(df, apply_kernel, schema)


def _group_offsets(batch: pa.RecordBatch, group_cols: Sequence[str]) -> np.ndarray:
    is_boundary = np.zeros(batch.num_rows + 1, bool)
    is_boundary[[0, -1]] = True
    for name in group_cols:
        is_boundary[1:-1] |= pc.not_equal(batch[name][1:], batch[name][:-1]).to_numpy(
            zero_copy_only=False
        )
    return np.flatnonzero(is_boundary)


def _align_batches_to_groups(
    batches: Iterator[pa.RecordBatch], group_cols: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that no group spans a batch boundary."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        last_group_start = _group_offsets(batch, group_cols)[-2]
        if (
            last_group_start
            or buffered
            and any(buffered[-1][name][-1] != batch[name][0] for name in group_cols)
        ):
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def map_group_batches(
    df: DataFrame,
    group_cols: Sequence[str],
    kernel: Callable[[pa.RecordBatch, np.ndarray], Iterable[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """Apply a kernel to batches of complete groups, passing the offsets of the group boundaries.

    Unlike ``applyInArrow``, this passes many small groups per call. The caller must bound the group
    size, and the grouping keys must not be null.
    """

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in _align_batches_to_groups(batches, group_cols):
            yield from kernel(batch, _group_offsets(batch, group_cols))

    return map_batches(
        df.repartition(*group_cols).sortWithinPartitions(*group_cols),
        apply_kernel,
        schema,
    )


def map_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    kernel: Callable[[pa.RecordBatch], Sequence[np.ndarray]],
    schema: str,
) -> DataFrame:
    """Like ``map_group_batches``, but for a kernel that takes a single group and returns NumPy arrays."""

    def apply_kernel(
        batch: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[ColumnBatch]:
        results = (kernel(batch[start:stop]) for start, stop in pairwise(offsets))
        yield [np.concatenate(parts) for parts in zip(*results)]

    return map_group_batches(df, group_cols, apply_kernel, schema)
