"""Exact top-k matching within one tile of documents that share a term, without scoring every pair."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The overhead of searching a chunk of a tile separately is about the cost of scoring this many pairs.
_PAIRS_PER_CHUNK = 30_000


class _Side(NamedTuple):
    """A sparse matrix of a subset of a tile's ``rows`` and their remaining terms, rarest first.

    ``owners`` maps each term entry to its index in ``rows``. For a document, ``level`` is its base score from
    the terms that all rows share. For a query, it is the minimum score.
    """

    rows: np.ndarray
    level: np.ndarray
    owners: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def after(
        self, entries: np.ndarray, score_delta: np.ndarray | float = 0.0
    ) -> "_Side":
        """Return the row of each given entry, keeping only the terms that follow that entry."""
        row_idx = self.owners[entries]
        counts = np.searchsorted(self.owners, row_idx, "right") - entries - 1
        owners = np.repeat(np.arange(len(row_idx)), counts)
        suffix = (
            np.arange(len(owners)) + (entries + 1 + counts - np.cumsum(counts))[owners]
        )
        return _Side(
            self.rows[row_idx],
            self.level[row_idx] + score_delta,
            owners,
            self.terms[suffix],
            self.weights[suffix],
        )

    def only(self, term_mask: np.ndarray) -> "_Side":
        """Return the same rows with only the terms selected by ``term_mask``, reindexed from zero."""
        mask = term_mask[self.terms]
        new_ids = np.cumsum(term_mask) - 1
        return _Side(
            self.rows,
            self.level,
            self.owners[mask],
            new_ids[self.terms[mask]],
            self.weights[mask],
        )

    def halves(self) -> Iterator["_Side"]:
        for start, stop in (0, len(self.rows) // 2), (
            len(self.rows) // 2,
            len(self.rows),
        ):
            rows = slice(start, stop)
            span = slice(*np.searchsorted(self.owners, [start, stop]))
            yield _Side(
                self.rows[rows],
                self.level[rows],
                self.owners[span] - start,
                self.terms[span],
                self.weights[span],
            )

    def matrix(self, num_columns: int) -> np.ndarray:
        dense = np.zeros((len(self.rows), num_columns))
        dense[self.owners, self.terms] = self.weights
        return dense

    def by_term(self, entries: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
        return np.split(
            entries[np.argsort(self.terms[entries], kind="stable")], np.cumsum(counts)
        )


def _score_upper_bounds(queries: _Side, docs: _Side, num_terms: int) -> np.ndarray:
    """For each query keyword, return an upper bound on the score of a document whose first match is that keyword."""
    max_weights, max_start_scores = np.zeros((2, num_terms))
    np.maximum.at(max_weights, docs.terms, docs.weights)
    np.maximum.at(max_start_scores, docs.terms, docs.level[docs.owners] + docs.weights)
    suffix_lengths = np.cumsum(np.bincount(queries.owners))[queries.owners] - np.arange(
        len(queries.owners)
    )
    suffix_weights = np.zeros((len(queries.rows), suffix_lengths.max(initial=0) + 1))
    suffix_weights[queries.owners, suffix_lengths] = max_weights[queries.terms]
    return (
        max_start_scores[queries.terms]
        + suffix_weights.cumsum(axis=1)[queries.owners, suffix_lengths - 1]
    )


def _top_k_pairs(
    k: int, query_idx: np.ndarray, doc_idx: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, ...]:
    order = np.lexsort((doc_idx, -scores, query_idx))
    top_idx = order[
        np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order]) < k
    ]
    return query_idx[top_idx], doc_idx[top_idx], scores[top_idx]


def _merged(k: int, batches: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Merge batches of pairs into the top ``k`` per query. Duplicate pairs keep only their highest score."""
    query_idx, doc_idx, scores = map(np.concatenate, zip(*batches))
    pair_keys = query_idx << 32 | doc_idx
    order = np.lexsort((-scores, pair_keys))
    unique_idx = order[np.diff(pair_keys[order], prepend=-1) != 0]
    return _top_k_pairs(
        k, query_idx[unique_idx], doc_idx[unique_idx], scores[unique_idx]
    )


def _search_candidate_pairs(
    queries: _Side, docs: _Side, k: int, max_pairs: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield candidate pairs that include each query's top ``k`` with exact scores. No score is an overestimate."""
    vocab_size = max(queries.terms.max(initial=0), docs.terms.max(initial=0)) + 1
    is_shared = (
        np.bincount(queries.terms, minlength=vocab_size)
        * np.bincount(docs.terms, minlength=vocab_size)
        > 0
    )
    queries, docs, num_terms = (
        queries.only(is_shared),
        docs.only(is_shared),
        is_shared.sum(),
    )
    num_pairs = len(queries.rows) * len(docs.rows)
    if num_pairs <= max_pairs:
        scores = queries.matrix(num_terms) @ docs.matrix(num_terms).T + docs.level
        query_idx, doc_idx = np.nonzero(scores >= queries.level[:, None])
        yield _top_k_pairs(
            k, queries.rows[query_idx], docs.rows[doc_idx], scores[query_idx, doc_idx]
        )
        return

    essential = np.flatnonzero(
        _score_upper_bounds(queries, docs, num_terms) >= queries.level[queries.owners]
    )
    query_freq, doc_freq = (
        np.bincount(ids, minlength=num_terms)
        for ids in (queries.terms[essential], docs.terms)
    )
    if (
        query_freq @ doc_freq
        + np.count_nonzero(query_freq) * min(_PAIRS_PER_CHUNK, max_pairs)
        < num_pairs
    ):
        # Pairs that share no further term rank by the document's base score; the rest recurse on their next shared term.
        top_docs = np.argsort(-docs.level, kind="stable")[:k]
        query_idx, top_idx = np.nonzero(docs.level[top_docs] >= queries.level[:, None])
        yield queries.rows[query_idx], docs.rows[top_docs[top_idx]], docs.level[
            top_docs[top_idx]
        ]
        postings = zip(
            queries.by_term(essential, query_freq),
            docs.by_term(np.arange(len(docs.terms)), doc_freq),
        )
        chunks = (
            (queries.after(q), docs.after(d, docs.weights[d]))
            for q, d in postings
            if len(q)
        )
    elif len(queries.rows) > len(docs.rows):
        chunks = ((half, docs) for half in queries.halves())
    else:
        chunks = ((queries, half) for half in docs.halves())
    for chunk in chunks:
        yield from _search_candidate_pairs(*chunk, k, max_pairs)


def find_top_matches(
    queries: pa.Table, docs: pa.Table, k: int, max_pairs: int
) -> pa.Table:
    """Return the top ``k`` documents per query ``id`` that score at least its ``floor``. Ties go to the smaller id.

    A document's score is the sum of the ``weights`` of its ``terms`` that appear in the query's ``keywords``. All
    term lists must start with the same term and use the same ordering. At most ``max_pairs`` are scored at a time.
    """
    docs = docs.sort_by("id")
    vocabulary = pc.unique(pc.list_flatten(queries["keywords"]))

    def build_side(
        term_lists: pa.ChunkedArray, weights: np.ndarray, level: pa.ChunkedArray
    ) -> _Side:
        counts = pc.list_value_length(term_lists).to_numpy()
        rows = np.arange(len(term_lists))
        terms = (
            pc.index_in(pc.list_flatten(term_lists), vocabulary)
            .fill_null(len(vocabulary))
            .to_numpy()
        )
        return _Side(
            rows, level.to_numpy(), np.repeat(rows, counts), terms, weights
        ).after(np.cumsum(counts) - counts)

    keywords = queries["keywords"]
    weights = docs["weights"]
    query_side = build_side(
        keywords, np.ones(len(pc.list_flatten(keywords))), queries["floor"]
    )
    doc_side = build_side(
        docs["terms"], pc.list_flatten(weights).to_numpy(), pc.list_element(weights, 0)
    )
    batches, num_buffered = [], 0
    for pairs in _search_candidate_pairs(query_side, doc_side, k, max_pairs):
        batches.append(pairs)
        num_buffered += len(pairs[0])
        if num_buffered > k * len(queries):
            batches, num_buffered = [_merged(k, batches)], 0
    query_idx, doc_idx, scores = (
        batches[0] if len(batches) == 1 else _merged(k, batches)
    )
    return pa.table(
        {
            "id": queries["id"].take(query_idx),
            "similar_id": docs["id"].take(doc_idx),
            "score": scores,
        }
    )
