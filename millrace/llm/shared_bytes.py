"""Prefilter a corpus to the passages that may share a window of bytes with another document.

A window's *anchor* is its minimizer (the smallest hash of its n-grams), so equal windows have equal anchors.
A window whose anchor occurs in only one document cannot repeat in another. Short n-grams give fewer anchors to
count, while long ones filter more precisely. Hash collisions can cause false positives, never false negatives.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, lit, octet_length, pmod, xxhash64

from millrace.llm.documents import KEY_COLUMNS, KEY_SCHEMA
from millrace.llm.kernels import CHUNK_BYTES, ColumnBatch, map_batches, text_chunks
from millrace.llm.parcels import PARCEL_SCHEMA, RecordLayout, map_by_address
from millrace.llm.ragged import (
    to_binary_array,
    lengths_to_offsets,
    owners,
    chunk_slices,
    concat_ranges,
    run_start_mask,
    text_bytes,
)
from millrace.llm.staging import stage
from millrace.llm.words import mix64, sliding_minimum, rolling_hashes

# Target anchor counts per document group (texts that use one list of shared anchors) and per counting task.
_ANCHORS_PER_GROUP = 1 << 19
_ANCHORS_PER_COUNTER = 1 << 20
# Hashing in slices of this many windows keeps the arrays in the CPU cache.
_WINDOWS_PER_SLICE = 1 << 15
# Content-defined chunking: split at anchors about this many windows apart, so duplicate text gives equal passages.
_CUT_WINDOWS = 1000
_PASSAGE_WINDOWS = 4096
# Anchors leave spare bits for a row index within a chunk. They are partitioned on all bits, but compared by 32-bit tag.
_ROW_BITS = 16
_TAG_MASK = 2**32 - 1
_LOW_BITS_MASK = 2**31 - 1


class _Runs(NamedTuple):
    """Runs of consecutive windows with the same anchor, as byte offsets into a batch."""

    row: np.ndarray
    first: np.ndarray
    stop: np.ndarray
    anchor: np.ndarray

    def where(self, mask: np.ndarray) -> "_Runs":
        indices = np.flatnonzero(mask)
        return _Runs(*(column.take(indices) for column in self))


class WindowShard(NamedTuple):
    """The ``length``-byte windows whose ``gram``-byte anchors hash to shard ``share`` of ``shares`` equal shards."""

    length: int
    gram: int
    share: int = 0
    shares: int = 1

    @property
    def run_length(self) -> int:
        """The approximate number of consecutive windows with the same anchor."""
        return (self.length - self.gram) // 2 + 1

    def runs(self, data: np.ndarray, offsets: np.ndarray) -> _Runs:
        """Return this shard's runs of windows in the texts that start at ``offsets``."""
        num_windows = len(data) - self.length + 1
        parts = [[np.zeros(0, np.int64)] * 4]
        for start in range(0, num_windows, _WINDOWS_PER_SLICE):
            gram_hashes = rolling_hashes(
                data[start : start + _WINDOWS_PER_SLICE + self.length - 1], self.gram
            )
            minimizers = sliding_minimum(gram_hashes, self.length - self.gram + 1)
            rows = np.arange(
                np.searchsorted(offsets, start, "right") - 1,
                np.searchsorted(offsets, start + len(minimizers)),
            )
            is_run_start = run_start_mask(minimizers)
            row_starts = np.maximum(offsets[rows] - start, 0)
            is_run_start[row_starts] = True
            run_starts = np.flatnonzero(is_run_start)
            runs_per_row = np.diff(
                np.searchsorted(run_starts, row_starts), append=len(run_starts)
            )
            max_stop = np.repeat(offsets[rows + 1] - self.length + 1, runs_per_row)
            stop = np.minimum(
                start + np.append(run_starts[1:], len(minimizers)), max_stop
            )
            anchor = (mix64(minimizers[run_starts]) >> (_ROW_BITS + 1)).view(np.int64)
            runs = _Runs(
                np.repeat(rows, runs_per_row), start + run_starts, stop, anchor
            )
            in_shard = (
                _hash_to_bucket(anchor >> (31 - _ROW_BITS), self.shares) == self.share
            )
            parts.append(runs.where((runs.first < stop) & in_shard))
        return _Runs(*map(np.concatenate, zip(*parts)))


def _hash_to_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map each 32-bit hash to a bucket in ``[0, num_buckets)``. Multiply-shift is faster than modulo."""
    return hashes * num_buckets >> 32


def _emit_anchors(
    windows: WindowShard, layout: RecordLayout, num_counters: int, chunk: pa.RecordBatch
) -> ColumnBatch:
    """Emit each document's distinct anchors, partitioned for counting.

    Documents in this chunk that share an anchor are sent to a salted address, and only one of them also
    goes to the anchor's unsalted address. This avoids skew when a passage occurs in most documents.
    """
    runs = windows.runs(*text_bytes(chunk["text"]))
    pairs = np.sort(runs.anchor << _ROW_BITS | runs.row)
    pairs = pairs[run_start_mask(pairs)]
    is_run_start = run_start_mask(pairs >> _ROW_BITS)
    representatives = pairs[is_run_start]
    output_pairs = np.append(representatives, pairs[_duplicate_mask(is_run_start)])
    anchors = output_pairs >> _ROW_BITS
    group_ids = chunk["address"].to_numpy()[output_pairs & (2**_ROW_BITS - 1)]
    partition_hashes = (mix64(anchors.view(np.uint64)) >> 32).view(np.int64)
    partition_hashes[len(representatives) :] ^= chunk["hashed"][0].as_py() & _TAG_MASK
    return layout.parcels(
        _hash_to_bucket(partition_hashes, num_counters),
        [anchors & _TAG_MASK, group_ids],
    )


def _duplicate_mask(is_run_start: np.ndarray) -> np.ndarray:
    """Given the output of ``run_start_mask``, return a mask of all elements in runs longer than one."""
    return ~(is_run_start & np.roll(is_run_start, -1))


def _emit_shared_anchors(
    layout: RecordLayout, _: int, parcels: pa.RecordBatch
) -> Iterator[ColumnBatch]:
    """Emit the anchor tags that occur more than once, addressed to each document group that contains them."""
    tags, group_ids = layout.decode(parcels["records"])
    pairs = np.sort(tags << 31 | group_ids)
    shared_pairs = pairs[
        _duplicate_mask(run_start_mask(pairs >> 31)) & run_start_mask(pairs)
    ]
    yield RecordLayout(_TAG_MASK + 1).parcels(
        shared_pairs & _LOW_BITS_MASK, [shared_pairs >> 31]
    )


def _isin_by_sort(tags: np.ndarray, shared_tags: np.ndarray) -> np.ndarray:
    """Compute ``np.isin`` with a single sort that places each shared tag just before its occurrences."""
    entries = np.sort(
        np.append(shared_tags << 31, tags << 31 | np.arange(1, len(tags) + 1))
    )
    last_shared = np.maximum.accumulate(np.where(entries & _LOW_BITS_MASK, -1, entries))
    is_shared = np.empty(len(tags) + 1, bool)
    is_shared[entries & _LOW_BITS_MASK] = entries >> 31 == last_shared >> 31
    return is_shared[1:]


def _extract_passages(
    windows: WindowShard, texts: pa.RecordBatch, shared_tags: np.ndarray
) -> Iterator[ColumnBatch]:
    data, offsets = text_bytes(texts["text"])
    runs = windows.runs(data, offsets)
    runs = runs.where(_isin_by_sort(runs.anchor & _TAG_MASK, shared_tags))
    is_split_point = (
        _hash_to_bucket(runs.anchor & _TAG_MASK, _CUT_WINDOWS) < windows.run_length
    )
    is_span_start = (
        run_start_mask(runs.row)
        | (runs.first != np.roll(runs.stop, 1))
        | is_split_point
    )
    rows = runs.row[is_span_start]
    starts = runs.first[is_span_start]
    stops = runs.stop[np.roll(is_span_start, -1)]

    passages_per_span = -((starts - stops) // _PASSAGE_WINDOWS)
    span_ids = owners(passages_per_span)
    rows = rows[span_ids]
    starts = starts[span_ids] + _PASSAGE_WINDOWS * concat_ranges(0, passages_per_span)
    sizes = np.minimum(stops[span_ids] - starts, _PASSAGE_WINDOWS) + windows.length - 1
    for chunk in chunk_slices(sizes, CHUNK_BYTES):
        passages = to_binary_array(
            data[concat_ranges(starts[chunk], sizes[chunk])],
            lengths_to_offsets(sizes[chunk]),
        )
        yield *texts.select(KEY_COLUMNS).take(rows[chunk]).columns, starts[
            chunk
        ] - offsets[rows[chunk]], passages


def _stream_passages(
    windows: WindowShard, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    """Buffer each group's shared anchor tags, which must arrive first, then stream its texts to extract passages."""
    current_group, shared_tags = None, []
    for batch in batches:
        addresses = batch["address"].to_numpy()
        for start, stop in pairwise(
            [*np.flatnonzero(run_start_mask(addresses)), len(addresses)]
        ):
            rows = batch[start:stop]
            if addresses[start] != current_group:
                current_group, shared_tags = addresses[start], []
            shared_tags.append(RecordLayout(_TAG_MASK + 1).decode(rows["records"])[0])
            yield from _extract_passages(
                windows, rows[rows["text"].null_count :], np.concatenate(shared_tags)
            )


def find_shared_passages(
    texts_df: DataFrame, total_bytes: int, windows: WindowShard
) -> DataFrame:
    """Return the key, ``start`` and bytes of passages that cover every window shared by two or more texts.

    ``texts_df`` is the output of ``select_keyed_texts``, holds ``total_bytes`` of text, and is read twice.
    Each window belongs to at most one ``passage``, so passages overlap by less than the window length.
    """
    group_bytes = _ANCHORS_PER_GROUP * windows.run_length
    num_groups = total_bytes // group_bytes + 1
    num_counters = (
        total_bytes // (_ANCHORS_PER_COUNTER * windows.run_length * windows.shares) + 1
    )
    texts_df = texts_df.where(octet_length("text") >= windows.length).withColumn(
        "hashed", xxhash64(*KEY_COLUMNS)
    )
    texts_df = texts_df.withColumn("address", pmod("hashed", lit(num_groups)))
    layout = RecordLayout(_TAG_MASK + 1, num_groups)

    def emit_anchor_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        sub_batches = (
            batch[i : i + 2**_ROW_BITS]
            for batch in batches
            for i in range(0, len(batch), 2**_ROW_BITS)
        )
        chunks = (
            chunk
            for sub_batch in sub_batches
            for chunk in text_chunks(sub_batch, "text", group_bytes)
        )
        return (_emit_anchors(windows, layout, num_counters, chunk) for chunk in chunks)

    shared_anchors_df = stage(
        map_by_address(
            map_batches(texts_df, emit_anchor_batches, PARCEL_SCHEMA),
            partial(_emit_shared_anchors, layout),
            PARCEL_SCHEMA,
        )
    )
    combined_df = shared_anchors_df.unionByName(
        texts_df.drop("hashed"), allowMissingColumns=True
    )
    sorted_df = combined_df.repartition("address").sortWithinPartitions(
        "address", isnotnull("text")
    )
    return map_batches(
        sorted_df,
        partial(_stream_passages, windows),
        f"{KEY_SCHEMA}, start bigint, passage binary",
    )
