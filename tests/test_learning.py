"""Tests for multiclass classifiers, gradient-boosted trees and feature attributions. Small tables are synthetic."""

import math
import random
import statistics
from collections import defaultdict
from decimal import Decimal
from itertools import permutations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.sql.functions import array_size, col, desc

from millrace.operators.boosting import (
    TreeLeaf,
    extract_leaves,
    tree_feature_contributions,
)
from millrace.operators.classifiers import (
    TextClassifier,
    VectorClassifier,
    train_text_classifier,
)
from millrace.plans.learning.classes import (
    category_classification,
    embedding_classification,
)
from millrace.plans.learning.explanations import PriceModel, price_explanations
from millrace.sources.catalog import SCHEMAS, read_table
from tests.support import assert_rows, data_dir, make_df, write_input, stored


@pytest.mark.parametrize(("scale", "needed"), [("sf0.01", 0.6), ("sf0.1", 0.85)])
def test_category_classifier_meets_holdout_accuracy_threshold(
    spark, tmp_path, scale, needed
):
    rows = category_classification(spark, data_dir(scale), tmp_path).collect()
    holdout_correct = [
        row.category == row.predicted_category
        for row in rows
        if row.category and not row.is_training
    ]
    metrics = stored(spark, tmp_path, "quality").first()
    assert (
        metrics.accuracy == pytest.approx(statistics.mean(holdout_correct))
        and metrics.accuracy >= needed
    )
    assert all(
        1 >= row.predicted_probability >= row.second_probability >= 0 for row in rows
    )
    assert (
        0.7
        < sum(row.is_training for row in rows)
        / sum(row.category is not None for row in rows)
        < 0.8
    )


def test_holdout_labels_do_not_leak_and_saved_model_reproduces_predictions(
    spark, tmp_path
):
    original_df = category_classification(
        spark, data_dir("sf0.001"), tmp_path / "first"
    )
    training_ids = {
        row.product_id for row in original_df.where("is_training").collect()
    }
    products = pq.read_table(f"{data_dir('sf0.001')}/products.parquet").to_pylist()
    relabelled = [
        (
            row
            if row["product_id"] in training_ids or not row["category"]
            else row | {"category": "?"}
        )
        for row in products
    ]
    relabelled_df = category_classification(
        spark, write_input(tmp_path, "products", relabelled)
    )
    assert_rows(relabelled_df.drop("category"), original_df.drop("category"))

    model = TextClassifier.load(
        spark, stored(spark, tmp_path / "first", "quality").first().model_path
    )
    predictions_df = model.predict(
        read_table(spark, tmp_path, "products"), "product_id", 2
    ).select("product_id", "top_classes")
    assert_rows(
        predictions_df,
        stored(spark, tmp_path / "first", "predictions").select(
            "product_id", "top_classes"
        ),
    )


def test_probabilities_sum_to_one_over_many_classes_and_ties_break_by_label(spark):
    schema = "id int, label string, text string"
    examples = [(i, f"c{i % 3000:04d}", f"common w{i % 3000}") for i in range(9000)]
    model = train_text_classifier(make_df(spark, schema, examples), "label", ["text"])
    test_df = make_df(
        spark,
        schema,
        [(1, None, "w7 common"), (2, None, None), (3, None, "unseen w9 W8")],
    )
    predictions = {
        row.id: row.top_classes for row in model.predict(test_df, "id", 3000).collect()
    }
    top_labels = [
        [entry.label for entry in predictions[row_id][:2]] for row_id in (1, 2, 3)
    ]
    assert top_labels == [["c0007", "c0000"], ["c0000", "c0001"], ["c0008", "c0009"]]
    assert all(
        sum(entry.probability for entry in classes) == pytest.approx(1)
        for classes in predictions.values()
    )


@pytest.mark.parametrize("category", [None, "only"])
def test_missing_predictions_are_null_with_fewer_than_two_categories(
    spark, tmp_path, category
):
    input_dir = write_input(
        tmp_path,
        "products",
        [{"product_id": str(i), "name": "x", "category": category} for i in range(8)],
    )
    result_df = (
        category_classification(spark, input_dir)
        .drop("product_id", "category", "is_training")
        .distinct()
    )
    assert_rows(result_df, [(category, category and 1.0, None, None)])


def test_random_forest_beats_majority_baseline_and_skips_invalid_vectors(
    spark, tmp_path
):
    rng = np.random.default_rng(0)
    centroids = rng.standard_normal((6, 64))
    labels = rng.integers(6, size=900)
    valid_rows = [
        (i, list(centroids[label] + 2 * rng.standard_normal(64)), 10 * label)
        for i, label in enumerate(labels)
    ]
    input_dir = write_input(
        tmp_path / "data",
        "embeddings",
        [*valid_rows, (900, None, 0), (901, [1.0], 0), (902, [math.inf] * 64, 0)],
    )
    holdout_rows = [
        row
        for row in embedding_classification(spark, input_dir, tmp_path).collect()
        if not row.is_training
    ]
    baseline_accuracy = max(
        statistics.mean(row.label == label for row in holdout_rows)
        for label in {row.label for row in holdout_rows}
    )
    metrics = stored(spark, tmp_path, "quality").first()
    assert metrics.top_accuracy >= metrics.accuracy > 2 * baseline_accuracy

    vectors = [
        (0, [0.1] * 64),
        (1, None),
        (2, [0.1] * 63),
        (3, [math.nan] * 64),
        (4, [None] * 64),
        (5, []),
    ]
    model = VectorClassifier.load(spark, metrics.model_path)
    scored_df = model.predict(
        make_df(spark, SCHEMAS["embeddings"], vectors), "embedding", 3
    )
    assert_rows(
        scored_df.select("vec_id", array_size("top_classes")),
        [(0, 3), *((i, None) for i in range(1, 6))],
    )


def test_leaf_contributions_match_brute_force_shapley_values():
    leaf = TreeLeaf(
        2.5, [3, 0, 2], [0.0, -math.inf, 1.0], [1.0, 0.0, math.inf], [0.2, 0.7, 0.5]
    )
    inputs = np.random.default_rng(0).uniform(-1, 2, (50, 4))
    expected = np.zeros(inputs.shape)
    in_bounds = (inputs[:, leaf.features] > leaf.lows) & (
        inputs[:, leaf.features] <= leaf.highs
    )
    for permutation in permutations(range(3)):
        factors = np.tile(leaf.shares, (50, 1))
        for i in permutation:
            previous_weight, factors[:, i] = factors.prod(axis=1), in_bounds[:, i]
            expected[:, leaf.features[i]] += (
                leaf.value * (factors.prod(axis=1) - previous_weight) / 6
            )
    assert tree_feature_contributions([leaf], inputs) == pytest.approx(expected)


def test_contributions_sum_to_mllib_prediction_minus_mean(spark):
    inputs = np.random.default_rng(1).integers(0, 6, (300, 3)).astype(float)
    train_df = make_df(
        spark,
        "x array<double>, label double",
        [(list(x), math.sin(2 * x[0]) * x[1]) for x in inputs],
    )
    train_df = train_df.withColumn("features", array_to_vector(col("x"))).coalesce(1)
    model = GBTRegressor(maxIter=3, maxDepth=4).fit(train_df)
    predictions = np.array(
        [row.prediction for row in model.transform(train_df).collect()]
    )
    assert tree_feature_contributions(extract_leaves(spark, model), inputs).sum(
        axis=1
    ) == pytest.approx(predictions - predictions.mean())


def _check_explanations(explanations_df) -> tuple[float, dict[str, float]]:
    """Check that contributions sum to each prediction and are ranked by magnitude.

    Return the holdout absolute error relative to a median-price baseline, and each feature's share of the total
    absolute contribution.
    """
    rows_by_product = defaultdict(list)
    abs_contributions = defaultdict(float)
    for row in explanations_df.collect():
        rows_by_product[row.product_id].append(row)
        abs_contributions[row.feature] += abs(row.contribution)
    for rows in rows_by_product.values():
        assert rows[0].baseline + sum(
            row.contribution for row in rows
        ) == pytest.approx(rows[0].predicted_price)
        ranked_rows = sorted(
            rows, key=lambda row: (-abs(row.contribution), row.feature)
        )
        assert [row.rank_no for row in ranked_rows] == [*range(1, 8)]
    training_rows = [
        rows[0] for rows in rows_by_product.values() if rows[0].is_training
    ]
    assert training_rows[0].baseline == pytest.approx(
        statistics.mean(row.predicted_price for row in training_rows)
    )
    holdout_rows = [
        row
        for row, *_ in rows_by_product.values()
        if not row.is_training and row.price and row.price > 0
    ]
    median_price = statistics.median(float(row.price) for row in training_rows)
    abs_error = sum(abs(row.predicted_price - float(row.price)) for row in holdout_rows)
    importances = {
        name: total / sum(abs_contributions.values())
        for name, total in abs_contributions.items()
    }
    return (
        abs_error / sum(abs(median_price - float(row.price)) for row in holdout_rows),
        importances,
    )


@pytest.mark.parametrize(("scale", "allowed"), [("sf0.01", 0.6), ("sf0.1", 0.33)])
def test_price_model_is_accurate_and_irrelevant_features_have_low_importance(
    spark, scale, allowed
):
    relative_error, importances = _check_explanations(
        price_explanations(spark, data_dir(scale))
    )
    assert (
        relative_error <= allowed
        and max(importances[name] for name in ("review_count", "sales_count", "stock"))
        < 0.1
    )


def test_price_model_learns_feature_interaction_and_saved_model_explains_new_rows(
    spark, tmp_path
):
    rng, products = random.Random(2), []
    for i in range(1500):
        # Rating raises the price in one category and lowers it in the other, so it is not predictive on its own.
        category = rng.choice("ab")
        rating = rng.randint(1, 5)
        price = (
            100
            * 2 ** (rating if category == "a" else 6.5 - rating)
            * rng.uniform(0.98, 1.02)
        )
        features = {
            "category": category,
            "rating": rating,
            "stock": rng.randint(0, 9),
            "brand": "x",
            "review_count": 3,
        }
        products.append(
            {"product_id": str(i), "price": round(Decimal(price), 2)} | features
        )
    relative_error, importances = _check_explanations(
        price_explanations(
            spark, write_input(tmp_path / "data", "products", products), tmp_path
        )
    )
    assert (
        relative_error < 0.1
        and importances["rating"] > 0.3
        and importances["stock"] < 0.05
    )
    assert (
        importances["brand"]
        == importances["review_count"]
        == importances["attributes"]
        == importances["sales_count"]
        == 0
    )

    model = PriceModel.load(
        spark, stored(spark, tmp_path, "quality").first().model_path
    )
    new_products = [
        products[0] | {"product_id": "twin"},
        {"product_id": "odd", "category": "new", "rating": 1e300},
    ]
    duplicate, outlier = (
        model.explain(make_df(spark, SCHEMAS["products"], new_products))
        .orderBy(desc("product_id"))
        .collect()
    )
    original = stored(spark, tmp_path, "predictions").where("product_id = '0'").first()
    assert (
        duplicate.contributions == original.contributions
        and len(original.top_features) == 5
    )
    assert sum(entry.contribution for entry in outlier.contributions) == pytest.approx(
        outlier.predicted_price - outlier.baseline
    )
