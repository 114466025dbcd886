"""End-to-end tests of each pipeline stage, using a synthetic corpus with known duplicates and low-quality documents."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from millrace.llm.inputs import read_corpus_table
from tests.llm.corpus import documents, random_text, split_words
from tests.support import make_df

CLEAN, JUNK = range(60), range(100, 130)
COPY, REWRAPPED, NULL_TEXT, BLANK, REPORT, REVISED = range(200, 206)
FOOTER = "Thank you for reading this made-up page."


def write_tables(spark, output_dir, rows, labels) -> str:
    documents(spark, rows).write.parquet(str(output_dir / "documents.parquet"))
    make_df(spark, "doc_id bigint, quality int", labels).write.parquet(
        str(output_dir / "labels.parquet")
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def kept(spark, tmp_path_factory):
    """Return the input rows and each stage's output rows, keyed by stage name."""
    rng = random.Random(15)
    work_dir = tmp_path_factory.mktemp("pipeline")
    lengths = [30_000 if doc_id == 8 else 80 + 10 * doc_id for doc_id in CLEAN]
    rows = [
        (
            doc_id,
            f"{random_text(rng, lengths[doc_id])}\n{FOOTER}",
            "en",
            [None, "a", "b"][doc_id % 3],
        )
        for doc_id in CLEAN
    ]
    rows += [(doc_id, "BUY!! NOW!! " * doc_id, "en", "a") for doc_id in JUNK]
    rows += [
        (COPY, rows[1][1]),
        (REWRAPPED, rows[2][1].replace(" ", "\n", 9)),
        (NULL_TEXT, None),
        (BLANK, " "),
    ]
    paragraphs = "\n".join(random_text(rng, 50) for _ in range(5))
    rows += [
        rows[3],
        (None, random_text(rng, 90)),
        (REPORT, paragraphs),
        (REVISED, f"{paragraphs} and some more"),
    ]
    input_dir = write_tables(
        spark,
        work_dir,
        rows,
        [(doc_id, int(doc_id in CLEAN)) for doc_id in [*CLEAN, *JUNK][::2]],
    )

    docs = read_corpus_table(spark, input_dir, "documents")
    results = {"input": docs.collect()}
    for name, run_stage in corpus_pipeline.STAGES:
        run_stage(spark, docs, input_dir).write.parquet(str(work_dir / name))
        docs = spark.read.parquet(str(work_dir / name))
        results[name] = docs.collect()
    return results


def ids(rows) -> Counter:
    return Counter(row.doc_id for row in rows)


def test_all_stages_except_last_preserve_columns(kept):
    assert len({tuple(rows[0].asDict()) for rows in list(kept.values())[:-1]}) == 1


def test_filters_drop_only_low_quality_and_duplicate_content(kept):
    assert ids(kept["quality_classifier"]) == Counter(
        [*CLEAN, 3, None, COPY, REWRAPPED, REPORT, REVISED]
    )
    assert ids(kept["line_dedup"]) == Counter(
        [*CLEAN, 3, None, REWRAPPED, REPORT, REVISED]
    )
    assert [row.doc_id for row in kept["line_dedup"] if FOOTER in row.text] == [0]
    assert all(
        row.n_chars == len(row.text)
        for row in kept["line_dedup"] + kept["source_mixing"]
    )
    assert ids(kept["jaccard_near_dedup"]) == Counter([*CLEAN, None, REPORT])


def test_mix_meets_budget_and_every_document_is_packed(kept):
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in kept[name])
        for name in ("jaccard_near_dedup", "source_mixing")
    )
    assert words_after == pytest.approx(1.5 * words_before, abs=2)
    assert ids(piece for piece in kept["best_fit_packing"] if piece.piece == 0) == ids(
        kept["source_mixing"]
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).collect()
        == []
    )
