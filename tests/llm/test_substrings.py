"""Tests for substring deduplication and its FM-index, using a brute-force reference."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from millrace.llm import queries, sql
from millrace.llm.fm_index import FMIndex
from millrace.llm.substrings import remove_repeated_substrings
from tests.llm.corpus import documents, random_text, load_shared_rows, split_words
from tests.support import assert_matches_sql, assert_rows, data_dir


def brute_force(rows, window: int) -> list[tuple]:
    doc_words = [split_words(row[1]) for row in rows]
    doc_ngrams = [
        [" ".join(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in doc_words
    ]
    ngram_counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    result = []
    for row, words, ngrams in zip(rows, doc_words, doc_ngrams):
        removed_positions = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(window)
        }
        remaining_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        result.append(
            (
                row[0],
                len(words),
                len(removed_positions),
                remaining_text,
                sorted(removed_positions),
            )
        )
    return result


@pytest.mark.parametrize("occurrences", [1, 2, 3])
def test_matching_statistics_match_brute_force(occurrences):
    rng = random.Random(occurrences)
    indexed_passages = [
        rng.choices([1, 2, 3, 5], k=rng.randint(1, 25)) for _ in range(30)
    ] + [[2] * 40]
    duplicate_flags = [rng.random() < 0.2 for _ in indexed_passages]
    query_passages = indexed_passages + [
        rng.choices([1, 2, 3, 4, 5], k=rng.randint(0, 25)) for _ in range(20)
    ]
    substring_counts = Counter()
    for passage, is_duplicated in zip(indexed_passages, duplicate_flags):
        for start in range(len(passage)):
            for stop in range(start + 1, len(passage) + 1):
                substring_counts[tuple(passage[start:stop])] += 1 + is_duplicated
    expected = [
        sum(
            substring_counts[tuple(passage[start:stop])] >= occurrences
            for stop in range(start + 1, len(passage) + 1)
        )
        for passage in query_passages
        for start in range(len(passage))
    ]

    def to_ragged_array(passages):
        return np.array(sum(passages, [])), np.array(list(map(len, passages)))

    index = FMIndex(*to_ragged_array(indexed_passages), np.array(duplicate_flags))
    assert (
        index.matching_statistics(
            *to_ragged_array(query_passages), occurrences
        ).tolist()
        == expected
    )


@pytest.mark.parametrize(("window", "anchor_passages"), [(9, 5000), (9, 3), (1, 5000)])
def test_edge_cases_match_brute_force(cramped_spark, window, anchor_passages):
    rng = random.Random(5)
    shared_words = random_text(rng, 30).split()
    rows = [
        (
            i,
            f"{random_text(rng, 12)}\n{'  '.join(shared_words[i % 7 : i])}\t{random_text(rng, i % 3)}",
        )
        for i in range(30)
    ]
    rows += [
        (100 + i, " ".join(rng.choices("ab", k=rng.randint(1, 30)))) for i in range(15)
    ]
    rows += [
        (200, None),
        (201, ""),
        (202, " \n"),
        (None, random_text(rng, 20)),
        (None, " ".join(shared_words)),
    ]
    rows += [
        *[(203, random_text(rng, 15))] * 2,
        (203, random_text(rng, 15)),
        (204, "ha " * 10),
        (205, "ho " * 9),
    ]
    rows += [(206, f"{random_text(rng, 20_000)} {'tick tock ' * 700} no\xa0break")]
    result = remove_repeated_substrings(
        documents(cramped_spark, rows), window, anchor_passages
    ).collect()
    assert_rows(
        [
            (
                doc_id,
                n_words,
                n_removed,
                " ".join(split_words(text)),
                [i for span in spans for i in range(*span)],
            )
            for doc_id, text, n_words, n_removed, spans in result
        ],
        brute_force(rows, window),
    )


def test_preserves_whitespace_in_remaining_text(spark):
    docs = documents(spark, [(1, "Title\n\nx y z\nEnd  here"), (2, "x  y z")])
    assert_rows(
        remove_repeated_substrings(docs, 3).select("text"),
        [("Title\n\nEnd  here",), ("",)],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(documents(spark, []), 3).count() == 0


def test_query_matches_brute_force(spark):
    expected = brute_force(load_shared_rows("documents"), 35)
    assert any(row[2] for row in expected)
    expected_hashed = [
        (*row[:3], hashlib.sha256(row[3].encode()).hexdigest()) for row in expected
    ]
    assert_rows(queries.substring_dedup(spark, data_dir("sf0.01")), expected_hashed)


def test_query_matches_reference_sql(spark):
    input_dir = data_dir("sf0.001")
    assert_matches_sql(
        queries.substring_dedup(spark, input_dir), sql.SUBSTRING_DEDUP_SQL, input_dir
    )
