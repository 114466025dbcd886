"""Tests for the Jaccard join, candidate pruning and connected components, using a brute-force reference."""

import random

import numpy as np

from millrace.llm import jaccard, queries
from millrace.llm.components import connected_components
from millrace.llm.jaccard import drop_near_duplicates, jaccard_join
from millrace.llm.minhash import MinHash, filter_candidate_pairs
from tests.llm.corpus import (
    documents,
    brute_force_components,
    random_text,
    load_shared_rows,
    split_words,
)
from tests.support import assert_rows, data_dir, make_df


def brute_force(rows) -> list[tuple]:
    doc_words = [split_words(row[1]) for row in rows]
    shingles = [
        {" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in doc_words
    ]

    def is_near_duplicate(i: int, j: int) -> bool:
        overlap = 0.8 <= len(shingles[i]) / max(len(shingles[j]), 1) <= 1.25 and len(
            shingles[i] & shingles[j]
        )
        return overlap > 0 and 5 * overlap >= 4 * (
            len(shingles[i]) + len(shingles[j]) - overlap
        )

    return [
        (doc_id, min_id, degree)
        for doc_id, degree, min_id in brute_force_components(
            [row[0] for row in rows], is_near_duplicate
        )
    ]


def edge_case_rows() -> list[tuple]:
    rng = random.Random(6)
    base, chain, borderline, long = (
        random_text(rng, n_words).split() for n_words in (90, 400, 14, 30_000)
    )
    texts = [" ".join(base[:i] + ["other"] + base[i + 1 :]) for i in range(0, 90, 3)]
    texts += [" ".join(chain[i : i + 100]) for i in range(0, 300, 10)]
    texts += [
        *map(" ".join, (borderline, borderline[:12], borderline[3:], long, long[99:])),
        "\n".join(borderline),
    ]
    texts += (
        [random_text(rng, 30)] * 20
        + [random_text(rng, 30) for _ in range(10)]
        + [None, None, "", " ", "a b", "a  b", "a"]
    )
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        *[(500, random_text(rng, 9))] * 2,
        (None, " ".join(base)),
        (None, random_text(rng, 9)),
    ]


def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs():
    rng = np.random.default_rng(0)
    minhash = MinHash()
    n_pairs = 3000
    items = rng.integers(1 << 63, size=(n_pairs, 100), dtype=np.uint64)
    left = np.arange(n_pairs)
    right = n_pairs + np.arange(n_pairs)
    for overlap, expected_count in ((80, n_pairs), (50, 0)):
        sets = np.concatenate([items.ravel(), items[:, :overlap].ravel()])
        signatures = minhash.signatures(sets, np.repeat([100, overlap], n_pairs))
        matches = signatures[left] == signatures[right]
        assert abs(matches.mean() - overlap / 100) < 0.01
        assert (
            overlap < 80
            or matches.reshape(n_pairs, minhash.bands, minhash.rows)
            .all(axis=2)
            .any(axis=1)
            .all()
        )
        assert (
            len(
                filter_candidate_pairs(
                    signatures, left, right, minhash.least_matches(0.8)
                )[0]
            )
            == expected_count
        )


def test_shuffled_chain_forms_one_component(spark):
    nodes = random.Random(7).sample(range(10, 210), 200)
    edges = make_df(
        spark,
        "node bigint, root bigint",
        [*zip(nodes, nodes[1:]), (1, 2), (2, 1), (3, 3)],
    )
    assert_rows(
        connected_components(edges), [(2, 1), *((node, 10) for node in range(11, 210))]
    )


def test_edge_cases_match_brute_force_with_small_blocks(cramped_spark):
    assert_rows(
        jaccard_join(documents(cramped_spark, edge_case_rows()), block_rows=6),
        brute_force(edge_case_rows()),
    )


def test_long_chain_verifies_few_candidate_pairs_per_edge(spark, monkeypatch):
    words = random_text(random.Random(8), 20_100).split()
    pair_counts = []
    original_tally_links = jaccard.tally_links

    def spy_tally_links(members, by, find_links):
        pair_counts.extend(
            size * (size - 1) // 2
            for *_, size in members.groupBy(*by).count().collect()
        )
        return original_tally_links(members, by, find_links)

    monkeypatch.setattr(jaccard, "tally_links", spy_tally_links)
    result = jaccard_join(
        documents(spark, [(i, " ".join(words[10 * i :][:100])) for i in range(2000)])
    )
    assert_rows(result, [(i, 0, 1 if i in (0, 1999) else 2) for i in range(2000)])
    assert sum(pair_counts) < 3 * 1999


def test_keeps_one_row_per_duplicate_cluster(spark):
    docs = documents(spark, edge_case_rows())
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows(
        deduplicated.select("doc_id"),
        [(min_id,) for min_id in {row[1] for row in brute_force(edge_case_rows())}],
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).count() == 0


def test_query_matches_brute_force(spark):
    assert_rows(
        queries.near_duplicate_classes(spark, data_dir("sf0.01")),
        brute_force(load_shared_rows("documents")),
    )
