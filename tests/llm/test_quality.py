"""Tests for the quality classifier, including accuracy on held-out labels."""

import random

import numpy as np
import pyarrow as pa
import pytest

from millrace.llm import queries
from millrace.llm.inputs import read_corpus_table, spread
from millrace.llm.quality import fit_quality_model
from millrace.llm.quality_views import content_features, metadata_features
from tests.llm.corpus import documents, random_text, load_shared_rows
from tests.support import assert_rows, data_dir, make_df

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_features_are_independent_of_other_rows_in_batch():
    texts = [
        "same",
        "same same\nsame",
        None,
        "",
        "\n",
        "É !!",
        random_text(random.Random(13), 500),
    ]

    def extract_features(texts):
        column = pa.array(texts, pa.string())
        return np.hstack(
            [content_features(column), metadata_features(column, column, column)]
        )

    assert np.array_equal(
        extract_features(texts), np.vstack([extract_features([text]) for text in texts])
    )


def test_predicts_held_out_labels_and_both_views_add_pseudo_labels(spark):
    docs = spread(read_corpus_table(spark, data_dir("sf0.1"), "documents"))
    labels = read_corpus_table(spark, data_dir("sf0.1"), "labels")
    model = fit_quality_model(docs, labels.where("doc_id % 2 = 0"), max_labelled=1000)
    held_out = (
        model.score(docs)
        .join(labels.where("doc_id % 2 = 1"), "doc_id")
        .drop("text")
        .toPandas()
    )
    assert all(model.pseudo_labels.values())
    assert held_out.groupby("quality").keep.mean().tolist() == pytest.approx(
        [0, 1], abs=0.03
    )
    for score_col in ("content_score", "metadata_score", "score"):
        assert held_out[score_col].mean() == pytest.approx(
            held_out.quality.mean(), abs=0.03
        )
        assert (
            (held_out[score_col] - held_out.quality) ** 2
        ).mean() < held_out.quality.var()


def test_edge_case_rows_and_labels_return_expected_results(cramped_spark):
    rng = random.Random(14)
    # Documents with odd ids contain synthetic low-quality text.
    rows = [
        (i, "BUY!! NOW!! " * i if i % 2 else random_text(rng, 20 + i), "en", "s")
        for i in range(60)
    ]
    rows += [
        (61, None),
        (63, ""),
        (65, " \n"),
        (None, random_text(rng, 50)),
        (66, random_text(rng, 50_000)),
        rows[0],
    ]
    labels = [(i, 1 - i % 2) for i in range(30)] + [
        (2, 1),
        (4, 0),
        (40, None),
        (None, 0),
        (61, 1),
        (999, 0),
    ]
    docs = documents(cramped_spark, rows)
    model = fit_quality_model(
        docs, make_df(cramped_spark, LABELS_SCHEMA, labels), exchanges=1, growth=6
    )
    expected = [(row[0], not (row[0] or 0) % 2) for row in rows]
    assert_rows(model.score(docs).select("doc_id", "keep"), expected)
    assert_rows(model.accepted(docs), docs.where("coalesce(doc_id, 0) % 2 = 0"))


@pytest.mark.parametrize("labels", [[], [(1, 1)]])
def test_keeps_all_documents_without_negative_labels(spark, labels):
    docs = documents(spark, [(1, "one text"), (2, "ANOTHER!!")])
    model = fit_quality_model(docs, make_df(spark, LABELS_SCHEMA, labels), exchanges=1)
    assert model.accepted(docs).count() == 2


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert (
        fit_quality_model(docs, make_df(spark, LABELS_SCHEMA, [(1, 1)]))
        .score(docs)
        .collect()
        == []
    )


def test_query_scores_every_document(spark):
    predictions = dict(
        queries.quality_scores(spark, data_dir("sf0.01"))
        .select("doc_id", "keep")
        .collect()
    )
    labels = load_shared_rows("labels")
    assert len(predictions) == len(load_shared_rows("documents"))
    assert sum(
        predictions[doc_id] == bool(quality) for doc_id, quality, _ in labels
    ) >= 0.98 * len(labels)
