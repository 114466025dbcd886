"""A document-partitioned inverted index: each shard holds the packed postings for a bounded range of documents.

A term that occurs in every document therefore has one short row per shard, and building needs no shuffle.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id

from millrace.llm.documents import NULL_ID_SENTINEL
from millrace.llm.kernels import CHUNK_BYTES, ColumnBatch, map_batches, text_chunks
from millrace.llm.parcels import UINT64_LIMIT, RecordLayout
from millrace.llm.ragged import to_binary_array, lengths_to_offsets, owners, text_bytes
from millrace.llm.staging import stage

# ``df`` (document frequency) counts the entries in ``postings``, and ``occurrences`` sums their term frequencies.
INDEX_SCHEMA = (
    "shard bigint, term binary, df bigint, occurrences bigint, postings binary"
)
# Sentinel term under which a shard stores its document list. Real terms are never empty.
DOC_LIST_TERM = b""

_MAX_SHARD_DOCUMENTS = 1 << 16
_MAX_COUNT = 2**31
# A posting is (shard-local document index, term frequency); a document list entry is (document id, length in terms).
POSTING_LAYOUT = RecordLayout(_MAX_SHARD_DOCUMENTS, _MAX_COUNT)
DOC_LIST_LAYOUT = RecordLayout(UINT64_LIMIT, _MAX_COUNT)

# Lowercases A to Z and maps non-alphanumeric ASCII to 0. All other bytes are unchanged.
_BYTE_NORMALISATION_TABLE = np.array(
    [
        byte if byte > 127 else ord(chr(byte).lower()) * chr(byte).isalnum()
        for byte in range(256)
    ],
    np.uint8,
)


class TermCounts(NamedTuple):
    """Term frequencies for a batch of texts, sorted by term index and text index."""

    vocabulary: pa.Array
    term: np.ndarray
    text: np.ndarray
    count: np.ndarray


def count_terms(texts: pa.Array) -> TermCounts:
    """Count terms per text. Terms are runs of ASCII letters, digits and non-ASCII characters; null texts have none."""
    data, offsets = text_bytes(texts)
    normalized = _BYTE_NORMALISATION_TABLE[data]
    in_term = normalized != 0
    prev_in_term = np.append(False, in_term)
    prev_in_term[offsets] = False
    is_term_start = in_term & ~prev_in_term[:-1]
    term_bytes = normalized[in_term]
    terms = to_binary_array(
        term_bytes, np.append(np.flatnonzero(is_term_start[in_term]), len(term_bytes))
    ).dictionary_encode()
    text_idx = owners(np.diff(np.searchsorted(np.flatnonzero(is_term_start), offsets)))
    pairs, counts = np.unique(
        terms.indices.to_numpy().astype(np.int64) * len(texts) + text_idx,
        return_counts=True,
    )
    return TermCounts(
        terms.dictionary,
        *(column.astype(np.int32) for column in (*np.divmod(pairs, len(texts)), counts))
    )


def _split_into_shards(
    shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list[pa.RecordBatch]]:
    buffered, num_rows, num_bytes = [], 0, 0
    parts = (
        batch[start : start + _MAX_SHARD_DOCUMENTS]
        for batch in batches
        for start in range(0, len(batch), _MAX_SHARD_DOCUMENTS)
    )
    for chunk in (
        chunk
        for part in parts
        for chunk in text_chunks(part, "text", min(CHUNK_BYTES, shard_bytes))
    ):
        if num_rows + len(chunk) > _MAX_SHARD_DOCUMENTS or num_bytes >= shard_bytes:
            yield buffered
            buffered, num_rows, num_bytes = [], 0, 0
        buffered.append(chunk)
        num_rows = num_rows + len(chunk)
        num_bytes = num_bytes + chunk.nbytes
    if buffered:
        yield buffered


def _build_inverted_index(
    shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    for chunks in _split_into_shards(shard_bytes, batches):
        parts = [count_terms(chunk["text"]) for chunk in chunks]
        vocabulary = pa.concat_arrays(
            [part.vocabulary for part in parts]
        ).dictionary_encode()
        term_mappings = np.split(
            vocabulary.indices.to_numpy(),
            np.cumsum([len(part.vocabulary) for part in parts]),
        )
        doc_offsets = lengths_to_offsets(list(map(len, chunks))).tolist()
        term_idx = np.concatenate(
            [mapping[part.term] for part, mapping in zip(parts, term_mappings)]
        )
        doc_idx = np.concatenate(
            [part.text + offset for part, offset in zip(parts, doc_offsets)]
        )
        term_freqs = np.concatenate([part.count for part in parts])

        shard_id = chunks[0]["row_no"][0].as_py()
        doc_ids = np.concatenate([chunk["id"].to_numpy() for chunk in chunks])
        doc_lengths = np.bincount(doc_idx, term_freqs, len(doc_ids)).astype(np.int64)
        yield [shard_id], [DOC_LIST_TERM], [np.count_nonzero(doc_lengths)], [
            doc_lengths.sum()
        ], [DOC_LIST_LAYOUT.encode([doc_ids, doc_lengths]).tobytes()]
        terms, postings = POSTING_LAYOUT.parcels(term_idx, [doc_idx, term_freqs])
        occurrences = np.bincount(term_idx, term_freqs).astype(np.int64)
        yield np.full(len(terms), shard_id), vocabulary.dictionary, np.bincount(
            term_idx
        ), occurrences, postings


def index_documents(docs: DataFrame, shard_bytes: int = 16 << 20) -> DataFrame:
    """Build and materialize an inverted index of all terms, with ``INDEX_SCHEMA``. It can be saved and reused.

    A shard holds about ``shard_bytes`` of text; a longer text is never split. Each row is a separate
    document, even with a null or duplicate id, and documents without terms are not counted. Empty input
    produces an empty index. Other columns are ignored.
    """
    doc_id = coalesce(col("doc_id").cast("bigint"), lit(NULL_ID_SENTINEL))
    texts = docs.select(
        doc_id.alias("id"), monotonically_increasing_id().alias("row_no"), "text"
    )
    return stage(
        map_batches(texts, partial(_build_inverted_index, shard_bytes), INDEX_SCHEMA)
    )
