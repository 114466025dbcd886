"""Check n-gram vocabularies against a brute-force reference and verify their shuffle volume."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from millrace.operators import grams
from millrace.plans.text.preparation import gram_vocabulary
from tests.support import assert_rows, make_df, write_input, count_shuffled_rows


def brute_force(rows) -> list[tuple]:
    gram_counts = Counter()
    doc_ids_by_gram = defaultdict(set)
    for doc_id, terms in ((doc_id, terms or []) for doc_id, terms in rows):
        doc_grams = [("term", term) for term in terms]
        doc_grams += [
            ("run", " ".join(terms[i : i + n]))
            for n in (2, 3)
            for i in range(len(terms) - n + 1)
        ]
        doc_grams += [
            ("ngram", term[i : i + n])
            for term in terms
            for n in (3, 4)
            for i in range(len(term) - n + 1)
        ]
        doc_grams += [
            ("edge", term[:n])
            for term in terms
            for n in range(2, min(len(term), 10) + 1)
        ]
        gram_counts.update(doc_grams)
        for gram in doc_grams:
            doc_ids_by_gram[gram] |= {doc_id} - {None}
    return [
        (*gram, count, len(doc_ids_by_gram[gram]) or None)
        for gram, count in gram_counts.items()
    ]


@pytest.mark.parametrize("block_terms", [1, 25, 10_000])
def test_counts_are_exact_regardless_of_block_size(spark, monkeypatch, block_terms):
    monkeypatch.setattr(grams, "_BLOCK_TERMS", block_terms)
    session = spark.newSession()
    rng = random.Random(3)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    words = ["".join(rng.choices("abé한𝒳", k=rng.randint(0, 12))) for _ in range(25)]
    rows = [
        (rng.choice([None, *range(-5, 30)]), rng.choices(words, k=rng.randint(0, 12)))
        for _ in range(150)
    ]
    rows += [(40, None), (41, []), (42, ["a"]), (None, ["nameless"])]
    blocks_df = grams.partition_documents(
        make_df(session, "id bigint, words array<string>", rows), "id", col("words")
    )
    shingles_df = grams.build_shingle_vocabulary(blocks_df, [2, 3]).withColumn(
        "kind", lit("run")
    )
    assert_rows(
        grams.build_term_vocabulary(blocks_df, range(3, 5), range(2, 11)).unionByName(
            shingles_df
        ),
        brute_force(rows),
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "?!")]], ids=["empty", "no terms"]
)
def test_vocabulary_is_empty_for_documents_without_terms(spark, tmp_path, rows):
    assert_rows(gram_vocabulary(spark, write_input(tmp_path, "documents", rows)), [])


def test_does_not_shuffle_one_row_per_ngram(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        (doc_id, " ".join(str(rng.randrange(10**6)) for _ in range(20_000)))
        for doc_id in range(4)
    ]
    assert (
        count_shuffled_rows(
            spark,
            gram_vocabulary(spark, write_input(tmp_path, "documents", rows)).toArrow,
        )
        < 20_000
    )
