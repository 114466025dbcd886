"""Exact BM25 top-k retrieval for a table of queries, grouping documents by the query terms they contain.

Within each index shard, the postings for a query item are combined into one bitmask per document. Documents
with the same mask share a score upper bound: the sum of each matched term's maximum contribution in the
shard. Masks are scored in descending order of bound until the next bound falls below the current k-th
score. Each shard therefore emits at most k rows per item, and no other pairs are materialized.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    floor,
    lit,
    ln,
    nullif,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from millrace.llm.documents import NULL_ID_SENTINEL
from millrace.llm.kernels import ColumnBatch, map_groups, map_texts
from millrace.llm.postings import (
    DOC_LIST_LAYOUT,
    POSTING_LAYOUT,
    DOC_LIST_TERM,
    count_terms,
)
from millrace.llm.ragged import (
    lengths_to_offsets,
    owners,
    concat_ranges,
    run_start_mask,
)
from millrace.llm.staging import stage

# Terms per pass. Their mask bits fit in one int64 alongside the group id from earlier passes.
_MASK_BITS = 40
_BYTE_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int64)


def _bm25_tf_saturation(term_freq: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """Return BM25 term frequency saturation in millionths (k1 = 1.2); ``norm`` is the length norm in percent."""
    return 1_000_000_000 * term_freq // (1000 * term_freq + 12 * norm)


class Shard:
    """Posting lists for a subset of terms, numbered from 0, over the documents of one shard."""

    def __init__(
        self, doc_list: pa.Array, postings: pa.Array, documents: int, occurrences: int
    ):
        self.ids, lengths = DOC_LIST_LAYOUT.decode(doc_list)
        # Length normalization with b = 0.25. Python integers keep the product from overflowing on large corpora.
        self.norms = np.array(
            [75 + 25 * length * documents // occurrences for length in lengths.tolist()]
        )
        self.docs, self.counts = POSTING_LAYOUT.decode(postings)
        self.offsets = lengths_to_offsets(
            pc.binary_length(postings).to_numpy() // POSTING_LAYOUT.size
        )
        self.maxima = np.maximum.reduceat(
            _bm25_tf_saturation(self.counts, self.norms[self.docs]), self.offsets[:-1]
        )

    def _holders(self, term: int) -> np.ndarray:
        return self.docs[self.offsets[term] : self.offsets[term + 1]]

    def mask_groups(
        self, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Group documents by term mask, returning each document's group id and each group's score upper bound."""
        group_ids = np.zeros(len(self.ids), np.int64)
        bounds = np.zeros(1, np.int64)
        max_scores = np.append(
            weights * self.maxima[terms], np.zeros(_MASK_BITS, np.int64)
        )
        for start in range(0, len(terms), _MASK_BITS):
            masks = group_ids << _MASK_BITS
            for bit, term in enumerate(terms[start : start + _MASK_BITS]):
                masks[self._holders(term)] |= 1 << bit
            unique_masks, group_ids = np.unique(masks, return_inverse=True)
            bounds = bounds[unique_masks >> _MASK_BITS]
            for bit in range(0, _MASK_BITS, 8):
                bounds += (_BYTE_BITS @ max_scores[start + bit : start + bit + 8])[
                    unique_masks >> bit & 255
                ]
        return group_ids, bounds

    def scores(
        self, docs: np.ndarray, terms: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return the exact BM25 scores of the given documents."""
        total = np.zeros(len(docs), np.int64)
        for term, weight in zip(terms, weights):
            positions = self.offsets[term] + np.searchsorted(
                self._holders(term)[:-1], docs
            )
            matches = np.flatnonzero(self.docs[positions] == docs)
            total[matches] += weight * _bm25_tf_saturation(
                self.counts[positions[matches]], self.norms[docs[matches]]
            )
        return total

    def best(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` documents with a positive score, highest first."""
        group_ids, bounds = self.mask_groups(terms, weights)
        docs_by_group = np.argsort(group_ids)
        sizes = np.bincount(group_ids)
        starts = lengths_to_offsets(sizes)
        pending = np.argsort(-bounds)
        ids = np.zeros(0, np.int64)
        scores = np.zeros(0, np.int64)
        min_score = 1
        batch_size = 8 * k
        # Groups whose bound equals the k-th score must still be scored, because the lower id wins a tie.
        while len(pending := pending[bounds[pending] >= min_score]):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 2 * batch_size
            docs = np.sort(docs_by_group[concat_ranges(starts[batch], sizes[batch])])
            ids = np.append(ids, self.ids[docs])
            scores = np.append(scores, self.scores(docs, terms, weights))
            top_k = np.lexsort((ids, -scores))[: min(k, np.count_nonzero(scores))]
            ids, scores = ids[top_k], scores[top_k]
            min_score = scores[-1] if len(scores) == k else 1
        return ids, scores


def _search_shard(
    k: int, documents: int, occurrences: int, rows: pa.RecordBatch
) -> list[np.ndarray]:
    """Return the top ``k`` hits in one shard for each query item in a block."""
    is_doc_list = pc.equal(rows["term"], DOC_LIST_TERM)
    term_rows = rows.filter(pc.invert(is_doc_list))
    shard = Shard(
        rows["postings"].filter(is_doc_list),
        term_rows["postings"],
        documents,
        occurrences,
    )
    items, weights = (
        field.to_numpy() for field in term_rows["askers"].flatten().flatten()
    )
    order = np.argsort(items)
    terms = owners(pc.list_value_length(term_rows["askers"]).to_numpy())
    items, weights, terms = items[order], weights[order], terms[order]

    def iter_hits() -> Iterator[np.ndarray]:
        yield np.zeros((3, 0), np.int64)
        for start, stop in pairwise(
            [*np.flatnonzero(run_start_mask(items)), len(items)]
        ):
            ids, scores = shard.best(terms[start:stop], weights[start:stop], k)
            yield np.stack([np.full(len(ids), items[start]), ids, scores])

    return list(np.hstack(list(iter_hits())))


def _item_terms(items: DataFrame) -> DataFrame:
    def count_chunk_terms(chunk: pa.RecordBatch) -> ColumnBatch:
        term_counts = count_terms(chunk["text"])
        return (
            chunk["item"].take(term_counts.text),
            term_counts.vocabulary.take(term_counts.term),
            term_counts.count,
        )

    item = coalesce(col("item_id").cast("bigint"), lit(NULL_ID_SENTINEL)).alias("item")
    terms = map_texts(
        items.select(item, "text"),
        count_chunk_terms,
        "item bigint, term binary, repeats bigint",
    )
    return terms.groupBy("item", "term").agg(F.sum("repeats").alias("repeats"))


def _build_term_requests(
    index: DataFrame, terms: DataFrame, documents: int, block_terms: int
) -> DataFrame:
    """Return a row per query ``block`` and ``term``, listing the items that contain the term and their weights."""
    doc_freqs = (
        index.join(terms.select("term").distinct(), "term")
        .groupBy("term")
        .agg(F.sum("df").alias("df"))
    )
    idf = floor(1000 * ln(lit(2.0 * documents + 2) / (2 * col("df") + 1)))
    block = pmod(xxhash64("item"), lit(terms.count() // block_terms + 1)).alias("block")
    weighted = terms.join(stage(doc_freqs), "term").withColumn(
        "weight", col("repeats") * idf
    )
    item_weight = struct("item", "weight")
    term_requests = (
        weighted.where(col("weight") > 0)
        .groupBy(block, "term")
        .agg(collect_list(item_weight).alias("askers"))
    )
    doc_list_requests = term_requests.select(
        "block", lit(DOC_LIST_TERM).alias("term")
    ).distinct()
    return term_requests.unionByName(doc_list_requests, allowMissingColumns=True)


def rank_documents(
    index: DataFrame, items: DataFrame, k: int, block_terms: int = 20_000
) -> DataFrame:
    """Return ``item_id``, ``rank``, ``doc_id`` and ``score`` for each item's top ``k`` documents.

    ``index`` is the output of ``index_documents``. BM25 is computed in integer arithmetic, so scores do not
    depend on summation order: each query term, including repeats, adds its IDF in thousandths times its term
    frequency saturation in millionths. Only positive scores are returned, and ties are broken by ascending
    id, nulls last. Items are joined to the shards on term, in blocks of about ``block_terms`` terms.

    Rows with the same ``item_id``, including null, are combined into one item. An item with null text or no
    indexed terms produces no rows, as does an empty table or index. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("at least one document must be asked for")
    totals = (
        index.where(col("term") == lit(DOC_LIST_TERM))
        .agg(F.sum("df"), F.sum("occurrences"))
        .first()
    )
    documents, occurrences = (total or 0 for total in totals)
    requests = stage(
        _build_term_requests(index, stage(_item_terms(items)), documents, block_terms)
    )
    matched_postings = index.select("shard", "term", "postings").join(requests, "term")
    search = partial(_search_shard, k, documents, occurrences)
    hits = map_groups(
        matched_postings,
        ["shard", "block"],
        search,
        "item bigint, id bigint, score bigint",
    )

    ranked = hits.withColumn(
        "rank",
        row_number().over(Window.partitionBy("item").orderBy(desc("score"), "id")),
    )
    item_id, doc_id = (
        nullif(col(name), lit(NULL_ID_SENTINEL)) for name in ("item", "id")
    )
    return ranked.where(col("rank") <= k).select(
        item_id.alias("item_id"), "rank", doc_id.alias("doc_id"), "score"
    )
