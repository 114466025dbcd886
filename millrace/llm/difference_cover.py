"""Distributed suffix sorting with the DC3 difference cover algorithm (based on Kulla and Sanders, 2007).

The suffixes at offsets 1 and 2 modulo 3 form the *sample*. Their leading triples are sorted and given
lexicographic names, producing a reduced text two thirds as long, which is sorted recursively to rank the
sample. Any two suffixes both reach sampled offsets within two steps, so two symbols and two ranks per
suffix are enough to compare them.

Every sort is a ``SampleSort`` over the whole text, so no task processes more than one block or bucket. Names
and ranks preserve order but are not contiguous, which avoids counting the records in preceding buckets.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from millrace.llm.kernels import ColumnBatch, map_batches
from millrace.llm.parcels import PARCEL_SCHEMA, RecordLayout, map_by_address
from millrace.llm.ragged import run_start_mask
from millrace.llm.sample_sort import (
    SampleSort,
    SortSpec,
    exclusive_prefix_sums,
    composite_sort_keys,
)
from millrace.llm.staging import stage, stage_and_clean_up

BLOCKS_SCHEMA = "block bigint, symbols binary"

# Suffix record fields: global position, first two symbols, and the ranks at the first two sampled offsets.
_FIRST, _SECOND, _NEAR, _FAR = 1, 2, 3, 4
SUFFIX_FIELDS = 5
# Maps a pair of residue classes (offset modulo 3) to the comparison key fields for each side.
_COMPARISON_FIELDS = {
    (0, 1): ((_FIRST, _NEAR), (_FIRST, _FAR)),
    (1, 2): ((_NEAR,), (_NEAR,)),
    (2, 0): ((_FIRST, _SECOND, _FAR), (_FIRST, _SECOND, _FAR)),
}
# Each bucket reserves a label range this many times its expected size.
_HEADROOM = 16
# Up to this alphabet size, triples are small enough to encode directly as their names.
_SMALL_ALPHABET_SIZE = 1000


class TextBounds(NamedTuple):
    """Upper bounds on a text's alphabet size, total length and block length."""

    alphabet: int
    size: int
    longest: int

    @property
    def span(self) -> int:
        """Block stride. A suffix's global position, ``block * span + offset``, equals its offset modulo 3."""
        return 3 * (self.longest // 3 + 2)


class BlockedText(NamedTuple):
    """A text stored as materialized ``BLOCKS_SCHEMA`` rows, with block ids below ``count``.

    ``symbols`` is encoded with the alphabet's ``RecordLayout``. Suffixes end at the block boundary.
    """

    blocks: DataFrame
    count: int
    shape: TextBounds


def _decode_symbols(shape: TextBounds, row: pa.RecordBatch) -> tuple[np.ndarray, int]:
    """Return a block's symbols, 1-based and zero-padded, along with its unpadded length."""
    symbols = RecordLayout(shape.alphabet).decode(row["symbols"])[0]
    return np.append(symbols + 1, np.zeros(5, np.int64)), len(symbols)


def _global_positions(shape: TextBounds, row: pa.RecordBatch, count: int) -> np.ndarray:
    return row["block"][0].as_py() * shape.span + np.arange(count)


def _sampled_offsets(length: int) -> np.ndarray:
    """Return offsets 1, 4, 7, ... followed by 2, 5, 8, ...

    Each series extends into the padding, so comparisons never cross from one series into the next.
    """
    base_offsets = 3 * np.arange(length // 3 + 1)
    return np.concatenate([base_offsets + 1, base_offsets + 2])


def _build_triples(
    shape: TextBounds, offsets_in: Callable[[int], np.ndarray], row: pa.RecordBatch
) -> np.ndarray:
    symbols, length = _decode_symbols(shape, row)
    idx = offsets_in(length)
    return np.stack(
        [
            _global_positions(shape, row, len(idx)),
            symbols[idx],
            symbols[idx + 1],
            symbols[idx + 2],
        ]
    )


def _count_triples_below(triples: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Count the marked triples that sort before each triple.

    Ties are broken by position, which spreads frequent triples across buckets to avoid skew.
    """
    return exclusive_prefix_sums(
        np.argsort(composite_sort_keys([*triples[1:], triples[0], marks])), marks
    )


def _build_suffix_records(
    shape: TextBounds, rank_limit: int, row: pa.RecordBatch
) -> np.ndarray:
    symbols, length = _decode_symbols(shape, row)
    ranks = RecordLayout(rank_limit).decode(row["ranks"]).reshape(2, -1).T.ravel()
    near = 2 * np.arange(length) // 3
    fields = (
        _global_positions(shape, row, length),
        symbols[:length],
        symbols[1 : length + 1],
        ranks[near],
        ranks[near + 1],
    )
    return np.stack(fields)


def _count_suffixes_below(suffixes: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Count the marked suffixes that sort before each suffix (the DC3 merge step).

    Each residue class is ranked against itself and the next class, and separately against the previous one.
    """
    residues = suffixes[0] % 3
    indices = [np.flatnonzero(residues == residue) for residue in range(3)]
    counts = np.zeros_like(marks)
    for (residue, next_residue), key_fields in _COMPARISON_FIELDS.items():
        left, right = indices[residue], indices[next_residue]
        fields = [
            np.append(suffixes[i].take(left), suffixes[j].take(right))
            for i, j in zip(*key_fields)
        ]
        pair_marks = marks[np.append(left, right)]
        order = np.argsort(composite_sort_keys([*fields, pair_marks]))
        counts[left] += exclusive_prefix_sums(order, pair_marks)[: len(left)]
        pair_marks[len(left) :] = 0
        counts[right] += exclusive_prefix_sums(order, pair_marks)[len(left) :]
    return counts


def _rank_bucket(
    stride: int, bucket: int, records: np.ndarray, splitters: np.ndarray
) -> np.ndarray:
    return bucket * stride + np.arange(records.shape[1])


def _name_bucket_triples(
    stride: int, bucket: int, triples: np.ndarray, splitters: np.ndarray
) -> np.ndarray:
    """Assign lexicographic names to the sorted triples in a bucket.

    A triple equal to a splitter may span several buckets, so its name comes from the first such splitter.
    """
    keys, splitter_keys = np.split(
        composite_sort_keys(np.hstack([triples[1:], splitters[1:]])), [triples.shape[1]]
    )
    start = np.searchsorted(splitter_keys, keys)
    stop = np.searchsorted(splitter_keys, keys, "right")
    return np.where(
        start < stop,
        (start + 1) * stride,
        bucket * stride + np.cumsum(run_start_mask(keys)),
    )


def _relabel_text(
    text: BlockedText, sort: SampleSort, label_fn: Callable[..., np.ndarray]
) -> BlockedText:
    """Build a new text by writing each sorted record's label, from ``label_fn``, at the record's position."""
    stride = _HEADROOM * sort.bucket_size
    span = text.shape.span
    limit = sort.buckets * stride
    label_layout = RecordLayout(span, limit)

    def label_bucket(
        bucket: int, records: np.ndarray, splitters: np.ndarray
    ) -> Iterator[ColumnBatch]:
        if records.shape[1] >= stride:
            raise OverflowError(
                f"bucket {bucket} has {_HEADROOM} times the records that its sample promised"
            )
        blocks, offsets = np.divmod(records[0], span)
        yield label_layout.parcels(
            blocks, [offsets, label_fn(stride, bucket, records, splitters)]
        )

    def assemble_block(block: int, batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
        offsets, labels = label_layout.decode(batch["records"])
        symbols = np.empty_like(labels)
        symbols[offsets] = labels
        yield [block], [RecordLayout(limit).encode([symbols]).tobytes()]

    blocks = map_by_address(
        sort.scan(label_bucket, PARCEL_SCHEMA), assemble_block, BLOCKS_SCHEMA
    )
    return BlockedText(blocks, text.count, text.shape._replace(alphabet=limit))


def _sort_triples(
    text: BlockedText, offsets_in: Callable[[int], np.ndarray], bucket_size: int
) -> SampleSort:
    layout = RecordLayout(text.count * text.shape.span, *[text.shape.alphabet + 1] * 3)
    sort_spec = SortSpec(
        layout, partial(_build_triples, text.shape, offsets_in), _count_triples_below
    )
    return SampleSort(
        text.blocks.select("block", "symbols"), sort_spec, text.shape.size, bucket_size
    )


def _encode_triples_directly(text: BlockedText) -> BlockedText:
    """Name the sampled triples of a small alphabet by encoding each as a three-digit number."""
    shape, base = text.shape, text.shape.alphabet + 1

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for row in (
            batch[i : i + 1] for batch in batches for i in range(batch.num_rows)
        ):
            _, first, second, third = _build_triples(shape, _sampled_offsets, row)
            yield row["block"], [
                RecordLayout(base**3)
                .encode([(first * base + second) * base + third])
                .tobytes()
            ]

    blocks = map_batches(
        text.blocks.select("block", "symbols"), encode_batches, BLOCKS_SCHEMA
    )
    return BlockedText(blocks, text.count, shape._replace(alphabet=base**3))


def _build_reduced_text(text: BlockedText, bucket_size: int) -> BlockedText:
    """Build the reduced text, whose symbols are the lexicographic names of the sampled triples."""
    if text.shape.alphabet <= _SMALL_ALPHABET_SIZE:
        names = _encode_triples_directly(text)
    else:
        names = _relabel_text(
            text,
            _sort_triples(text, _sampled_offsets, bucket_size),
            _name_bucket_triples,
        )
    size = 2 * (text.shape.size // 3 + text.count)
    longest = 2 * (text.shape.longest // 3 + 1)
    return BlockedText(
        stage(names.blocks), text.count, TextBounds(names.shape.alphabet, size, longest)
    )


def _ranks(text: BlockedText, depth: int, bucket_size: int) -> BlockedText:
    """Rank all suffixes by their first ``depth`` symbols and return the ranks as a text."""
    sort = (
        _sort_triples(text, np.arange, bucket_size)
        if depth <= 3
        else sort_suffixes(text, depth, bucket_size)
    )
    return _relabel_text(text, sort, _rank_bucket)


def sort_suffixes(
    text: BlockedText,
    depth: int,
    bucket_size: int,
    select: Callable[
        [pa.RecordBatch, np.ndarray], np.ndarray
    ] = lambda row, suffixes: suffixes,
    extra_field_limits: tuple[int, ...] = (),
) -> SampleSort:
    """Build a text's suffix array in buckets. The first field of each record is the suffix's global position.

    Suffixes that share their first ``depth`` symbols are adjacent, in unspecified order. Each recursion
    level triples the number of symbols a name covers, so the number of levels is logarithmic in ``depth``.
    ``select`` may filter a block's suffixes and append fields bounded by ``extra_field_limits``.
    """
    shape, rank_limit = text.shape, 0

    def join_sample_ranks() -> DataFrame:
        nonlocal rank_limit
        ranks = _ranks(
            _build_reduced_text(text, bucket_size), -(-depth // 3), bucket_size
        )
        rank_limit = ranks.shape.alphabet
        return text.blocks.join(
            ranks.blocks.toDF("block", "ranks").hint("merge"), "block"
        )

    ranked_df = stage_and_clean_up(text.blocks.sparkSession, join_sample_ranks)
    layout = RecordLayout(
        text.count * shape.span,
        *[shape.alphabet + 1] * 2,
        rank_limit,
        rank_limit,
        *extra_field_limits,
    )
    sort_spec = SortSpec(
        layout,
        lambda row: select(row, _build_suffix_records(shape, rank_limit, row)),
        _count_suffixes_below,
    )
    return SampleSort(ranked_df, sort_spec, shape.size, bucket_size)
