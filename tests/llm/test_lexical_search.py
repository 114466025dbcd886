"""Tests for ranked lexical search, using a reference that scores every query-document pair."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from millrace.llm import queries, sql
from millrace.llm.lexical_search import Shard, rank_documents
from millrace.llm.postings import DOC_LIST_LAYOUT, POSTING_LAYOUT, index_documents
from tests.llm.corpus import documents, random_text, with_clashing_columns
from tests.support import assert_matches_sql, assert_rows, data_dir, make_df


def count_terms(text: str | None) -> Counter:
    return Counter(
        re.findall(
            rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )
    )


def brute_force(docs, items, k: int) -> list[tuple]:
    doc_terms = [
        (doc_id, count_terms(text)) for doc_id, text in docs if count_terms(text)
    ]
    n_docs = len(doc_terms)
    total_terms = sum(terms.total() for _, terms in doc_terms)
    doc_freq = Counter(term for _, terms in doc_terms for term in terms)
    query_terms = defaultdict(Counter)
    for item_id, text in items:
        query_terms[item_id] += count_terms(text)

    def bm25_score(query: Counter, terms: Counter) -> int:
        length_norm = 75 + 25 * terms.total() * n_docs // total_terms
        idf = {
            term: math.floor(
                1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[term] + 1))
            )
            for term in query
        }
        return sum(
            query[t]
            * idf[t]
            * (10**9 * terms[t] // (1000 * terms[t] + 12 * length_norm))
            for t in query
        )

    result = []
    for item_id, query in query_terms.items():
        hits = sorted(
            ((bm25_score(query, terms), doc_id) for doc_id, terms in doc_terms),
            key=_hit_sort_key,
        )
        result += [
            (item_id, rank, doc_id, score)
            for rank, (score, doc_id) in enumerate(hits[:k], 1)
            if score > 0
        ]
    return result


def _hit_sort_key(hit: tuple) -> tuple:
    return -hit[0], hit[1] is None, hit[1] or 0


def make_items_df(spark, rows):
    return with_clashing_columns(make_df(spark, "item_id bigint, text string", rows))


@pytest.mark.parametrize(
    ("k", "shard_bytes", "block_terms"), [(3, 1 << 20, 10_000), (20, 2000, 30)]
)
def test_ranking_matches_brute_force_on_edge_cases(
    cramped_spark, k, shard_bytes, block_terms
):
    rng = random.Random(k)
    words = random_text(rng, 150).split() + [
        "Über",
        "ÜBER",
        "über",
        "CamelCase",
        "x_y",
        "3.14",
        "한국어",
        "a\0b",
    ]
    zipf_weights = [1 / rank for rank in range(1, len(words) + 1)]

    def sample_text(length: int) -> str:
        return rng.choice([" ", ", ", "\n"]).join(
            rng.choices(words, zipf_weights, k=length)
        )

    duplicate_text = sample_text(12)
    docs = [(3 * i - 50, sample_text(rng.randint(1, 40))) for i in range(300)] + [
        (2000 - i, duplicate_text) for i in range(150)
    ]
    docs += [
        (None, duplicate_text),
        (None, "only here"),
        (1001, None),
        (1002, ""),
        (1003, "?!"),
        (1004, sample_text(30_000)),
    ] * 2
    items = [(i, sample_text(rng.randint(1, 12))) for i in range(25)]
    items += [
        (30, duplicate_text),
        (31, " ".join(words)),
        (32, None),
        (33, ""),
        (34, "unheardof"),
        (35, "ONLY Über camelcase"),
    ]
    items += [
        (36, sample_text(3)),
        (36, sample_text(3)),
        (None, sample_text(4)),
        items[0],
    ]

    index = index_documents(documents(cramped_spark, docs), shard_bytes)
    assert_rows(
        rank_documents(index, make_items_df(cramped_spark, items), k, block_terms),
        brute_force(docs, items, k),
    )


def test_term_in_every_document_of_large_corpus_scores_zero(spark):
    docs = [(i, "the" + " rare" * (i == 7)) for i in range(600)]
    items = [(1, "the"), (2, "the rare")]
    result = rank_documents(
        index_documents(documents(spark, docs)), make_items_df(spark, items), 5
    )
    assert [(row.item_id, row.doc_id) for row in result.collect()] == [(2, 7)]


@pytest.mark.parametrize(
    ("docs", "items"),
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, None), (2, "!")], [(1, "a")])],
)
def test_returns_no_hits_without_terms_or_items(cramped_spark, docs, items):
    index = index_documents(documents(cramped_spark, docs))
    assert rank_documents(index, make_items_df(cramped_spark, items), 5).collect() == []


def test_prunes_term_masks_that_cannot_reach_top_k():
    all_docs = np.arange(5000)
    rare_term_docs = np.arange(0, 5000, 200)
    docs, terms = np.append(all_docs, rare_term_docs), np.repeat(
        [0, 1], [len(all_docs), len(rare_term_docs)]
    )
    extra_postings = [np.flatnonzero(all_docs >> bit & 1) for bit in range(8)]
    docs, terms = np.concatenate([docs, *extra_postings]), np.append(
        terms, np.repeat(range(2, 10), list(map(len, extra_postings)))
    )
    doc_list = pa.array(
        [DOC_LIST_LAYOUT.encode([all_docs, np.full(5000, 10)]).tobytes()]
    )
    scored_docs = []

    class SpyShard(Shard):
        def scores(self, docs, *query):
            scored_docs.extend(docs)
            return super().scores(docs, *query)

    shard = SpyShard(
        doc_list,
        POSTING_LAYOUT.parcels(terms, [docs, np.ones_like(docs)])[1],
        5000,
        50_000,
    )
    top_ids, _ = shard.best(np.arange(10), np.array([1, 5000, *[1] * 8]), 3)
    assert set(top_ids) <= set(rare_term_docs) and len(top_ids) == 3
    assert len(scored_docs) < 100


def test_query_matches_reference_sql(spark):
    input_dir = data_dir("sf0.01")
    assert_matches_sql(
        queries.benchmark_matches(spark, input_dir), sql.TOP_DOCUMENTS_SQL, input_dir
    )
