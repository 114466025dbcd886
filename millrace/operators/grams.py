"""Word shingle and character n-gram vocabularies, with exact document counts.

A distinct count of documents would shuffle one row per document and gram. Instead, each task pre-aggregates
blocks of complete documents. No document spans two blocks, so the partial counts can simply be summed.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, nullif

from millrace.operators.ordered import shuffle_partition_count
from millrace.operators.tallies import (
    GramCounts,
    aggregate_gram_counts,
    strings_from_bytes,
    to_utf8_buffers,
)
from millrace.sources.scratch import input_bytes

_BLOCK_TERMS = 1 << 19
# Target input size per task, in bytes on disk.
_TASK_BYTES = 16 << 20
# Most shingles occur only once, so they need several buckets per task.
_SHINGLE_BUCKETS = 4
# Documents are numbered from 1 within a block. Rows with a null id get this sentinel and don't add to doc_count.
_NO_DOCUMENT = 0

# Takes a block's flattened terms, plus the row index and document number of each term.
_CountFn = Callable[[pa.Array, np.ndarray, np.ndarray], Iterable[GramCounts]]


def _estimate_partitions(docs: DataFrame) -> int:
    spark = docs.sparkSession
    estimate = (
        input_bytes(docs) // _TASK_BYTES
        if docs.inputFiles()
        else shuffle_partition_count(spark)
    )
    return max(min(estimate, 1 << 15), spark.sparkContext.defaultParallelism)


def partition_documents(docs: DataFrame, doc_id: str, terms: Column) -> DataFrame:
    """Repartition documents by id into partitions of bounded size, as ``holder`` (the id) and ``terms``.

    Rows that share an id belong to the same document.
    """
    partitioned = docs.repartition(
        _estimate_partitions(docs), doc_id
    ).sortWithinPartitions(doc_id)
    return partitioned.select(col(doc_id).alias("holder"), terms.alias("terms"))


def _document_start_mask(ids: pa.Array, before: pa.Array) -> np.ndarray:
    """Return a mask of the rows whose id is null or differs from the previous row's."""
    previous_ids = pa.concat_arrays([before, ids[:-1]])
    return (
        pc.not_equal(ids, previous_ids).fill_null(True).to_numpy(zero_copy_only=False)
    )


def _rebatch_by_document(
    batches: Iterator[pa.RecordBatch], block_terms: int
) -> Iterator[pa.Table]:
    """Regroup batches into blocks of roughly ``block_terms`` terms, splitting only at document boundaries."""
    buffer, buffered_terms, last_id = [], 0, None
    for batch in filter(len, batches):
        ids, start = batch["holder"], 0
        doc_starts = np.flatnonzero(
            _document_start_mask(ids, ids[:1] if last_id is None else last_id)
        )
        offsets = np.append(
            0,
            np.cumsum(pc.list_value_length(batch["terms"]).fill_null(0).to_numpy() + 1),
        )
        while (
            split := np.searchsorted(
                offsets[doc_starts], offsets[start] + block_terms - buffered_terms
            )
        ) < len(doc_starts):
            yield pa.Table.from_batches([*buffer, batch[start : doc_starts[split]]])
            buffer = []
            buffered_terms = 0
            start = doc_starts[split]
        buffer.append(batch[start:])
        buffered_terms = buffered_terms + offsets[-1] - offsets[start]
        last_id = ids[-1:]
    if buffer:
        yield pa.Table.from_batches(buffer)


def _aggregate_vocabulary(
    blocks: DataFrame, count: _CountFn, buckets_per_task: int = 1
) -> DataFrame:
    """Apply ``count`` to each block and sum the partial counts."""
    block_terms = _BLOCK_TERMS
    num_tasks = _estimate_partitions(blocks)

    def count_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[GramCounts]:
        for block in _rebatch_by_document(batches, block_terms):
            ids, term_lists = (
                block[name].combine_chunks() for name in ("holder", "terms")
            )
            doc_numbers = np.where(
                ids.is_valid(),
                np.cumsum(_document_start_mask(ids, pa.nulls(1, ids.type))),
                _NO_DOCUMENT,
            )
            row_indices = np.repeat(
                np.arange(len(term_lists)),
                pc.list_value_length(term_lists).fill_null(0),
            )
            yield from count(
                term_lists.flatten().cast(pa.string()),
                row_indices,
                doc_numbers[row_indices],
            )

    totals = aggregate_gram_counts(
        blocks, count_blocks, num_tasks * buckets_per_task, num_tasks
    )
    return totals.withColumn("doc_count", nullif("doc_count", lit(0)))


def _distinct_pairs(
    codes: np.ndarray, doc_numbers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, deduplicated (code, document) pairs as two parallel arrays."""
    pairs = np.sort(
        (codes.astype(np.int64) << 32 | doc_numbers)[doc_numbers != _NO_DOCUMENT]
    )
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> 32, pairs & (2**32 - 1)


def _concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    return np.arange(lengths.sum()) + np.repeat(
        starts + lengths - np.cumsum(lengths), lengths
    )


def build_shingle_vocabulary(blocks: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Return each word shingle of the given sizes as ``gram``, with its ``occurrences`` and ``doc_count``."""

    def count_shingles(
        terms: pa.Array, row_indices: np.ndarray, doc_numbers: np.ndarray
    ) -> Iterator[GramCounts]:
        shingles = [terms[:0]]
        shingle_docs = [doc_numbers[:0]]
        for size in sizes:
            num_windows = max(len(terms) - size + 1, 0)
            shifted = [terms[offset : offset + num_windows] for offset in range(size)]
            is_complete = (
                row_indices[:num_windows] == row_indices[size - 1 :]
            ) & shifted[-1].is_valid().to_numpy(zero_copy_only=False)
            shifted[-1] = shifted[-1].fill_null("")
            shingles.append(
                pc.binary_join_element_wise(*shifted, " ", null_handling="skip").filter(
                    is_complete
                )
            )
            shingle_docs.append(doc_numbers[:num_windows][is_complete])
        grams = pa.concat_arrays(shingles).dictionary_encode()
        codes = grams.indices.to_numpy()
        code_arrays = codes, _distinct_pairs(codes, np.concatenate(shingle_docs))[0]
        yield GramCounts(
            "",
            grams.dictionary,
            *(np.bincount(arr, minlength=len(grams.dictionary)) for arr in code_arrays),
        )

    return _aggregate_vocabulary(blocks, count_shingles, _SHINGLE_BUCKETS).drop("kind")


def build_term_vocabulary(blocks: DataFrame, ngram: range, edge: range) -> DataFrame:
    """Return ``occurrences`` and ``doc_count`` for terms (``kind`` term), substrings (ngram) and prefixes (edge)."""
    sizes = {"edge": range(edge[0], edge[-1] + 1), "ngram": ngram}

    def count_terms(
        terms: pa.Array, _: np.ndarray, doc_numbers: np.ndarray
    ) -> Iterator[GramCounts]:
        # Dictionary-encode so that each distinct term is split into n-grams only once per block.
        encoded = terms.drop_null().dictionary_encode()
        if not len(encoded):
            return
        codes = encoded.indices.to_numpy()
        pair_codes, pair_docs = _distinct_pairs(
            codes, doc_numbers[terms.is_valid().to_numpy(zero_copy_only=False)]
        )
        occurrences, doc_count = (
            np.bincount(arr, minlength=len(encoded.dictionary))
            for arr in (codes, pair_codes)
        )
        yield GramCounts("term", encoded.dictionary, occurrences, doc_count)

        data, offsets = to_utf8_buffers(encoded.dictionary)
        char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        term_starts = np.searchsorted(char_offsets, offsets)
        pair_offsets = np.cumsum(doc_count) - doc_count

        def count_ngrams(
            kind: str, size: int
        ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
            grams_per_term = np.clip(
                np.diff(term_starts) - size + 1, 0, 1 if kind == "edge" else None
            )
            term_codes = np.repeat(np.arange(len(grams_per_term)), grams_per_term)
            gram_starts = _concat_ranges(term_starts[:-1], grams_per_term)
            lengths = char_offsets[gram_starts + size] - char_offsets[gram_starts]
            grams = strings_from_bytes(
                data[_concat_ranges(char_offsets[gram_starts], lengths)], lengths
            ).dictionary_encode()
            gram_codes = grams.indices.to_numpy()
            fanout = doc_count[term_codes]
            gram_pair_codes = _distinct_pairs(
                np.repeat(gram_codes, fanout),
                pair_docs[_concat_ranges(pair_offsets[term_codes], fanout)],
            )[0]
            totals = np.bincount(gram_codes, occurrences[term_codes])
            return (
                grams.dictionary,
                totals,
                np.bincount(gram_pair_codes, minlength=len(totals)),
            )

        for kind in filter(sizes.get, sizes):
            grams, *counts = zip(*(count_ngrams(kind, size) for size in sizes[kind]))
            yield GramCounts(
                kind, pa.concat_arrays(grams), *map(np.concatenate, counts)
            )

    return _aggregate_vocabulary(blocks, count_terms)
