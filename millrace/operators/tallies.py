"""Count aggregation for strings whose cardinality is too high to shuffle one Spark row per string.

Each task pre-aggregates a chunk of its rows and packs the counts into one compressed row per hash *bucket*.
The packed rows are shuffled by bucket and then merged. The number of buckets grows with the input, and a
string appears once per chunk regardless of its frequency, so buckets stay small and free of skew.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_PACKED_COLUMNS = ["kind", "bucket", "grams", "bytes", "data"]
# Merge a bucket's buffered counts whenever this many grams have accumulated.
_MAX_BUFFERED_GRAMS = 3 << 20


class GramCounts(NamedTuple):
    """Distinct strings of one kind, with their occurrence and document counts."""

    kind: str
    grams: pa.Array
    occurrences: np.ndarray
    doc_count: np.ndarray


def to_utf8_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of a string array and its zero-based offsets."""
    strings = strings.cast(pa.large_string())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def strings_from_bytes(data: np.ndarray | bytes, lengths: np.ndarray) -> pa.Array:
    """Split a byte buffer into an Arrow array of strings with the given byte lengths."""
    offsets = np.append(0, np.cumsum(lengths, dtype=np.int64))
    return pa.LargeStringArray.from_buffers(
        len(lengths), pa.py_buffer(offsets), pa.py_buffer(data)
    )


def _hash_strings(strings: pa.Array) -> np.ndarray:
    """Hash each string by summing a fixed random value for each (previous byte, byte) pair."""
    data, offsets = to_utf8_buffers(strings)
    prev_bytes = np.append(np.uint16(0), data)
    prev_bytes[offsets] = 0
    pair_hashes = np.random.RandomState(0).randint(2**32, size=2**16, dtype=np.uint32)
    prefix_sums = np.append(
        np.uint32(0),
        np.cumsum(pair_hashes[prev_bytes[:-1] << 8 | data], dtype=np.uint32),
    )
    return np.diff(prefix_sums[offsets])


def _pack_into_buckets(counts: GramCounts, num_buckets: int) -> pa.RecordBatch:
    bucket_ids = (_hash_strings(counts.grams) % num_buckets).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    sizes = np.bincount(bucket_ids)
    data, offsets = to_utf8_buffers(counts.grams.take(order))
    int_fields = np.array(
        [np.diff(offsets), counts.occurrences[order], counts.doc_count[order]], "<u4"
    )
    # Split the integers into byte planes so the zero high bytes of small values compress well.
    byte_planes = np.ascontiguousarray(
        int_fields.view(np.uint8).reshape(3, -1, 4).transpose(0, 2, 1)
    )
    non_empty = np.flatnonzero(sizes)
    codec = pa.Codec("zstd")
    bounds = pairwise([0, *np.cumsum(sizes[non_empty])])
    payloads = [
        byte_planes[..., start:stop].tobytes()
        + data[offsets[start] : offsets[stop]].tobytes()
        for start, stop in bounds
    ]
    compressed = [codec.compress(payload, asbytes=True) for payload in payloads]
    return pa.record_batch(
        [
            [counts.kind] * len(payloads),
            non_empty,
            sizes[non_empty],
            list(map(len, payloads)),
            compressed,
        ],
        _PACKED_COLUMNS,
    )


def _added(
    kind: str, partial_counts: list[GramCounts], packed_rows: list[dict]
) -> GramCounts:
    """Unpack ``packed_rows`` and merge them with ``partial_counts``, summing the counts per gram."""
    codec = pa.Codec("zstd")
    payloads = [
        (
            np.frombuffer(codec.decompress(row["data"], row["bytes"]), np.uint8),
            12 * row["grams"],
        )
        for row in packed_rows
    ]
    byte_planes = np.concatenate(
        [payload[:split].reshape(3, 4, -1) for payload, split in payloads], axis=2
    )
    lengths, *counts = np.ascontiguousarray(byte_planes.transpose(0, 2, 1)).view("<u4")[
        ..., 0
    ]
    unpacked = GramCounts(
        kind,
        strings_from_bytes(
            np.concatenate([payload[split:] for payload, split in payloads]), lengths
        ),
        *counts
    )
    _, grams, *counts = zip(*partial_counts, unpacked)
    encoded = pa.concat_arrays(grams).dictionary_encode()
    sums = (
        np.bincount(encoded.indices.to_numpy(), np.concatenate(count)).astype(np.int64)
        for count in counts
    )
    return GramCounts(kind, encoded.dictionary, *sums)


def _merge_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for start in range(0, len(batch), 64)
        for row in batch.slice(start, 64).to_pylist()
    )
    for (kind, _), bucket_rows in groupby(rows, itemgetter("kind", "bucket")):
        partial_counts = []
        buffered_rows = []
        buffered_grams = 0
        for row in bucket_rows:
            if buffered_grams >= _MAX_BUFFERED_GRAMS:
                partial_counts = [_added(kind, partial_counts, buffered_rows)]
                buffered_rows = []
                buffered_grams = 0
            buffered_rows.append(row)
            buffered_grams += row["grams"]
        _, grams, *counts = _added(kind, partial_counts, buffered_rows)
        columns = [pa.repeat(kind, len(grams)), grams.cast(pa.string()), *counts]
        yield from pa.table(
            columns, ["kind", "gram", "occurrences", "doc_count"]
        ).to_batches(1 << 16)


def aggregate_gram_counts(
    df: DataFrame,
    count_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[GramCounts]],
    num_buckets: int,
    num_partitions: int,
) -> DataFrame:
    """Apply ``count_fn`` to each partition and sum the partial counts into one row per ``kind`` and ``gram``."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _pack_into_buckets(counts, num_buckets)
            for counts in count_fn(batches)
            if len(counts.grams)
        )

    packed_df = df.mapInArrow(
        pack_partition,
        "kind string, bucket bigint, grams bigint, bytes bigint, data binary",
    )
    sorted_df = packed_df.repartition(
        num_partitions, "kind", "bucket"
    ).sortWithinPartitions("bucket", "kind")
    return sorted_df.mapInArrow(
        _merge_buckets, "kind string, gram string, occurrences bigint, doc_count bigint"
    )
