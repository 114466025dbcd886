"""Distributed sample sort of packed records: sampled splitters range-partition them into evenly sized buckets."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from millrace.llm.kernels import ColumnBatch, map_batches
from millrace.llm.parcels import PARCEL_SCHEMA, RecordLayout, map_by_address
from millrace.llm.words import mix64

# Together these bound the size of the sample collected to the driver and of the splitters sent to every task.
MAX_BUCKETS = 1 << 16
_SAMPLES_PER_BUCKET = 32

# Called with the bucket id, the bucket's sorted records, and all splitters in sorted order.
BucketScanFn = Callable[[int, np.ndarray, np.ndarray], Iterable[ColumnBatch]]


class SortSpec(NamedTuple):
    """Defines the records to sort and their ordering. The first field of each record must be a unique id.

    ``records`` builds the records for one input row. ``below`` takes records and a 0/1 flag per record,
    and returns for each record the number of flagged records that sort before it.
    """

    layout: RecordLayout
    records: Callable[[pa.RecordBatch], np.ndarray]
    below: Callable[[np.ndarray, np.ndarray], np.ndarray]

    def in_order(self, records: np.ndarray) -> np.ndarray:
        """Sort records in memory. They must fit in a single task."""
        return records.take(
            np.argsort(self.below(records, np.ones(records.shape[1], np.int64))), axis=1
        )


def _max_bit_length(values: np.ndarray) -> int:
    return int(values.max(initial=0)).bit_length()


def composite_sort_keys(fields: Iterable[np.ndarray]) -> np.ndarray:
    """Pack each record's non-negative fields into one integer key that preserves lexicographic order."""
    keys, *remaining_fields = fields
    for field in remaining_fields:
        if _max_bit_length(keys) + _max_bit_length(field) > 63:
            keys = np.unique(keys, return_inverse=True)[1]
        if _max_bit_length(keys) + _max_bit_length(field) > 63:
            field = np.unique(field, return_inverse=True)[1]
        keys = keys << _max_bit_length(field) | field
    return keys


def exclusive_prefix_sums(order: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return, for each record, the sum of ``values`` over the records that precede it in ``order``."""
    sums = np.empty_like(values)
    sums[order] = np.cumsum(values[order])
    return sums - values


class SampleSort:
    """Sorts the records built from ``rows``, which is read twice. ``count`` is an upper bound on the record count.

    Each bucket holds about ``bucket_size`` records, or more if needed to stay within ``MAX_BUCKETS``. The
    splitters are fixed before the shuffle, so a retried task partitions its records the same way.
    """

    def __init__(self, rows: DataFrame, spec: SortSpec, count: int, bucket_size: int):
        self._rows, self._sorting = rows, spec
        sample_interval = -(
            -max(bucket_size, count // MAX_BUCKETS) // _SAMPLES_PER_BUCKET
        )
        self.bucket_size = sample_interval * _SAMPLES_PER_BUCKET

        def sample_records(records: np.ndarray) -> ColumnBatch:
            is_sampled = mix64(records[0].view(np.uint64)) % sample_interval == 0
            return [[spec.layout.encode(records[:, is_sampled]).tobytes()]]

        encoded_sample = (
            self._map_records(sample_records, "records binary")
            .toArrow()["records"]
            .combine_chunks()
        )
        sample = spec.in_order(spec.layout.decode(encoded_sample))
        self._splitters = sample[:, _SAMPLES_PER_BUCKET::_SAMPLES_PER_BUCKET].copy()
        self.buckets = self._splitters.shape[1] + 1

    def scan(self, kernel: BucketScanFn, schema: str) -> DataFrame:
        """Apply ``kernel`` to the sorted records of each non-empty bucket."""
        spec, splitters = self._sorting, self._splitters

        def assign_buckets(records: np.ndarray) -> ColumnBatch:
            is_splitter = np.repeat([0, 1], [records.shape[1], splitters.shape[1]])
            bucket_ids = spec.below(np.hstack([records, splitters]), is_splitter)
            return spec.layout.parcels(bucket_ids[: records.shape[1]], records)

        def process_bucket(
            bucket_id: int, parcels: pa.RecordBatch
        ) -> Iterable[ColumnBatch]:
            return kernel(
                bucket_id,
                spec.in_order(spec.layout.decode(parcels["records"])),
                splitters,
            )

        return map_by_address(
            self._map_records(assign_buckets, PARCEL_SCHEMA), process_bucket, schema
        )

    def _map_records(
        self, kernel: Callable[[np.ndarray], ColumnBatch], schema: str
    ) -> DataFrame:
        build_records = self._sorting.records

        def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
            return (
                kernel(build_records(batch[i : i + 1]))
                for batch in batches
                for i in range(batch.num_rows)
            )

        return map_batches(self._rows, process_batches, schema)
