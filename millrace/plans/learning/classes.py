"""Multiclass classification jobs. Each saves its model, predictions and holdout metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, avg, col, count, get, isnotnull

from millrace.functions.columns import holds
from millrace.operators.classifiers import (
    train_text_classifier,
    train_vector_classifier,
)
from millrace.operators.supervised import in_training_set
from millrace.plans.learning.models import SEED, Model, save_model
from millrace.streaming.job import Job

PRODUCT_TEXT_FIELDS = ("name", "description", "brand", "tags")


def _with_train_test_split(
    df: DataFrame, id_col: str, label_col: str, train_fraction: float
) -> DataFrame:
    return df.withColumn(
        "is_training",
        isnotnull(label_col) & in_training_set(id_col, train_fraction, SEED),
    )


def _store_and_format_predictions(
    job: Job, model: Model, scored: DataFrame, id_col: str, label_col: str
) -> DataFrame:
    """Save the predictions, model and holdout metrics, and return each row's top two classes as columns."""
    predictions = job.save(
        "predictions", scored.select(id_col, label_col, "is_training", "top_classes")
    )
    first, second = (get("top_classes", i) for i in range(2))
    hit_conditions = {
        "accuracy": first["label"] == col(label_col),
        "top_accuracy": array_contains("top_classes.label", col(label_col)),
    }
    metrics = (
        avg(holds(is_hit).cast("double")).alias(name)
        for name, is_hit in hit_conditions.items()
    )
    held_out = predictions.where(isnotnull(label_col) & ~col("is_training"))
    save_model(job, model, held_out.agg(count("*").alias("held_out"), *metrics))
    return predictions.select(
        id_col,
        label_col,
        "is_training",
        first["label"].alias(f"predicted_{label_col}"),
        first["probability"].alias("predicted_probability"),
        second["label"].alias(f"second_{label_col}"),
        second["probability"].alias("second_probability"),
    )


def category_classification(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    features: Sequence[str] = PRODUCT_TEXT_FIELDS,
    top_classes: int = 2,
    train_fraction: float = 0.75,
) -> DataFrame:
    """Train a classifier on product text fields to impute missing categories and validate existing ones."""
    job = Job(spark, data_dir, output)
    products = _with_train_test_split(
        job.read("products", spread=True), "product_id", "category", train_fraction
    )
    model = train_text_classifier(products.where("is_training"), "category", features)
    return _store_and_format_predictions(
        job,
        model,
        model.predict(products, "product_id", top_classes),
        "product_id",
        "category",
    )


def embedding_classification(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    top_classes: int = 2,
    train_fraction: float = 0.75,
) -> DataFrame:
    """Train a random forest on labeled embeddings and predict the most likely labels for every vector."""
    job = Job(spark, data_dir, output)
    vectors = _with_train_test_split(
        job.read("embeddings"), "vec_id", "label", train_fraction
    )
    model = train_vector_classifier(
        vectors.where("is_training"), "label", "embedding", seed=SEED
    )
    return _store_and_format_predictions(
        job, model, model.predict(vectors, "embedding", top_classes), "vec_id", "label"
    )
