"""Ragged array helpers: variable-length sequences stored as one flat NumPy array plus offsets."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for every sequence."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def chunk_slices(lengths: np.ndarray, chunk_size: int) -> Iterator[slice]:
    """Yield slices that group sequences into chunks of about ``chunk_size`` elements. No sequence is split."""
    chunk_starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(lengths)[:-1] // chunk_size)
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([*chunk_starts.tolist(), len(lengths)])
    )


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from bytes and offsets. Inverse of ``text_bytes``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_matrix(rows: pa.Array) -> np.ndarray:
    """Convert equal-length lists or byte strings to the rows of a matrix."""
    flat = (
        rows.flatten().to_numpy()
        if pa.types.is_nested(rows.type)
        else text_bytes(rows)[0]
    )
    return flat.reshape(len(rows), len(flat) // max(len(rows), 1))


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert matrix rows to Arrow lists, or to byte strings for ``uint8``. Inverse of ``to_matrix``."""
    offsets = np.arange(len(matrix) + 1) * matrix.shape[1]
    if matrix.dtype == np.uint8:
        return to_binary_array(matrix.ravel(), offsets)
    return pa.LargeListArray.from_arrays(offsets, matrix.ravel())
