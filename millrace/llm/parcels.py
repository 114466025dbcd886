"""Shuffle small integer records in bulk, where one Spark row per record would be too expensive.

Records are the columns of a matrix with one row per field. All records in a batch that share an
address (the shuffle key) are serialized into a single Spark row, called a *parcel*.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from millrace.llm.kernels import ColumnBatch, map_group_batches
from millrace.llm.ragged import to_binary_array, run_start_mask, text_bytes

PARCEL_SCHEMA = "address bigint, records binary"

# Field limit that allows any 64-bit integer, including negative values.
UINT64_LIMIT = 2**64


class RecordLayout:
    """A fixed-width binary record format. Each field uses the fewest bytes that fit its exclusive upper limit."""

    def __init__(self, *limits: int):
        self.widths = [max(1, ((limit - 1).bit_length() + 7) // 8) for limit in limits]
        *self.starts, self.size = accumulate(self.widths, initial=0)

    def encode(self, records: Iterable[np.ndarray]) -> np.ndarray:
        """Serialize records to a byte matrix with one row per record."""
        fields = list(records)
        # Each field is written as eight bytes, overwriting the unused bytes of the previous field.
        rows = np.empty((len(fields[0]), self.size + 8), np.uint8)
        for start, field in zip(self.starts, fields, strict=True):
            rows[:, start : start + 8].view("<i8")[:, 0] = field
        return rows[:, : self.size]

    def decode(self, encoded: pa.Array) -> np.ndarray:
        """Deserialize all records in a binary array, in order, to a matrix with one row per field."""
        data = text_bytes(encoded)[0]
        padded = np.concatenate([data, np.zeros(self.size + 8, np.uint8)])
        records = np.empty((len(self.widths), len(data) // self.size), np.uint64)
        for field, start, width in zip(records, self.starts, self.widths):
            np.bitwise_and(
                np.ndarray(len(field), "<u8", padded, start, (self.size,)),
                256**width - 1,
                out=field,
            )
        return records.view(np.int64)

    def parcels(
        self, addresses: np.ndarray, records: Iterable[np.ndarray]
    ) -> ColumnBatch:
        """Group records by address and serialize them into the columns of ``PARCEL_SCHEMA``."""
        # Downcast because NumPy radix-sorts small integer types in linear time.
        order = np.argsort(
            addresses.astype(np.min_scalar_type(addresses.max(initial=0))),
            kind="stable",
        )
        group_starts = np.flatnonzero(run_start_mask(addresses[order]))
        data = self.encode(records).take(order, axis=0).ravel()
        return addresses[order[group_starts]], to_binary_array(
            data, np.append(group_starts, len(order)) * self.size
        )


def map_by_address(
    df: DataFrame,
    kernel: Callable[[int, pa.RecordBatch], Iterable[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """Call ``kernel`` with each ``address`` and all of its rows. The caller must bound the size of each group."""

    def apply_kernel(
        batch: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[ColumnBatch]:
        for start, stop in pairwise(offsets):
            yield from kernel(batch["address"][start].as_py(), batch[start:stop])

    return map_group_batches(df, ["address"], apply_kernel, schema)
