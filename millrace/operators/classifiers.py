"""Multiclass classifiers: naive Bayes for text and a random forest for vectors.

Both add a ``top_classes`` column with the most likely labels and their probabilities, sorted by descending
probability and then by label. Probabilities sum to 1 over all labels seen in training.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_max,
    array_position,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    exp,
    explode,
    forall,
    inline,
    isnotnull,
    least,
    lit,
    ln,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from millrace.functions.columns import holds, or_zero, sum_columns
from millrace.functions.text import terms
from millrace.sources.scratch import materialize

# A weight is pruned from a text model if its probability of being a real effect is below this threshold.
_MIN_PROBABILITY = 0.01


def _top_classes(classes: Column, top_k: int) -> Column:
    """Build ``top_classes`` from an array of (label, probability) structs."""
    ordered = sort_array(
        transform(
            classes, lambda entry: struct(-entry["probability"], entry.alias("entry"))
        )
    )
    return F.slice(ordered["entry"], 1, top_k)


def _entry(label: Column, probability: Column) -> Column:
    return struct(label.alias("label"), probability.alias("probability"))


def _explode_terms(df: DataFrame, key_col: str, features: Sequence[str]) -> DataFrame:
    """Explode to one row per distinct ``term`` of each ``feature``, which is a string or an array of strings."""
    texts = (
        struct(lit(name).alias("feature"), concat_ws(" ", name).alias("_text"))
        for name in features
    )
    unpivoted = df.select(key_col, inline(array(*texts)))
    return unpivoted.select(
        key_col, "feature", explode(array_distinct(terms("_text"))).alias("term")
    )


class TextClassifier(NamedTuple):
    """Naive Bayes model: ``priors`` per ``label``, and log-odds ``weights`` per ``feature``, ``term`` and label.

    Both are DataFrames used in joins, and a term has weights only for labels it is positively associated with.
    The number of terms and labels is therefore unbounded, and rows are never cross joined with all labels.
    """

    priors: DataFrame
    weights: DataFrame

    def predict(self, df: DataFrame, id_col: str, top_k: int) -> DataFrame:
        """Add ``top_classes``. ``id_col`` must be unique and non-null. Rows with no known term get the priors."""
        features = self.weights.schema["feature"].metadata["names"]
        row_terms = _explode_terms(df.withColumn("_id", col(id_col)), "_id", features)
        evidence = row_terms.join(
            self.weights.hint("shuffle_hash"), ["feature", "term"]
        ).groupBy("_id", "label", "prior")
        # Sum as decimals so that equal evidence gives identical scores regardless of summation order.
        scores = evidence.agg(
            F.sum(col("weight").cast("decimal(8, 5)")).cast("double").alias("score")
        )
        row_scores = scores.groupBy("_id").agg(
            collect_list(struct("label", "prior", "score")).alias("_favoured")
        )

        # Among labels with no matching term, only those with the highest priors can reach the top k.
        top_priors = self.priors.orderBy(desc("prior"), "label").limit(top_k).collect()
        array_type = row_scores.schema["_favoured"].dataType.simpleString()
        fallback = array(*(struct(*map(lit, (*row, 0.0))) for row in top_priors)).cast(
            array_type
        )
        matched = coalesce("_favoured", array())
        max_score = or_zero(array_max(matched["score"]))
        scored = df.join(row_scores, col(id_col) == col("_id"), "left").withColumn(
            "_shift", max_score
        )

        def odds(entry: Column) -> Column:
            return entry["prior"] * exp(entry["score"] - col("_shift"))

        def with_probability(entry: Column) -> Column:
            return _entry(entry["label"], least(odds(entry) / col("_total"), lit(1)))

        baseline = exp(-col("_shift"))
        total = aggregate(
            matched,
            baseline,
            lambda acc, entry: acc + (odds(entry) - entry["prior"] * baseline),
        )
        candidates = concat(
            matched,
            F.filter(fallback, lambda x: ~array_contains(matched["label"], x["label"])),
        )
        classes = transform(candidates, with_probability)
        return scored.withColumn("_total", total).select(
            *df.columns, _top_classes(classes, top_k).alias("top_classes")
        )

    def save(self, spark: SparkSession, base_dir: str) -> str:
        """Write the model to a new subdirectory of ``base_dir`` and return its path."""
        path = f"{base_dir}/{uuid4().hex}"
        for name, df in self._asdict().items():
            df.write.parquet(f"{path}/{name}")
        return path

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TextClassifier":
        """Load a saved model."""
        return cls(*(spark.read.parquet(f"{path}/{name}") for name in cls._fields))


def _log_likelihood(hits: Column, trials: Column) -> Column:
    return sum_columns(
        or_zero(count * ln(try_divide(count, trials)))
        for count in (hits, trials - hits)
    )


def train_text_classifier(
    df: DataFrame, label: str, features: Sequence[str]
) -> TextClassifier:
    """Train on the terms of the ``features`` columns in one counting pass, ignoring rows with a null ``label``.

    A term's weight is the log ratio of its rates inside and outside a class. Most rare terms correlate with some
    class by chance, so the weight is scaled by the posterior probability that the two rates really differ.
    """
    examples = df.where(isnotnull(label)).select(col(label).alias("label"), *features)
    class_counts = materialize(
        examples.groupBy("label").agg(F.count("*").alias("members"))
    )
    num_rows, num_labels = class_counts.agg(
        coalesce(F.sum("members"), lit(1)), F.count("*")
    ).first()
    term_counts = _explode_terms(examples, "label", features).groupBy(
        "feature", "term", "label"
    )
    term_counts = materialize(term_counts.agg(F.count("*").alias("inside")))
    term_totals = term_counts.groupBy("feature", "term").agg(
        F.sum("inside").alias("anywhere")
    )

    hits_in = col("inside")
    hits_all = col("anywhere")
    rows_in = col("members")
    rows_all = lit(num_rows)
    hits_out = hits_all - hits_in
    rows_out = rows_all - rows_in
    gain = (
        _log_likelihood(hits_in, rows_in)
        + _log_likelihood(hits_out, rows_out)
        - _log_likelihood(hits_all, rows_all)
    )
    # Apply the Bayesian information criterion (BIC) penalty for one extra rate parameter, chosen among all labels.
    posterior = 1 / (1 + exp(math.log(num_rows) / 2 + math.log(num_labels or 1) - gain))
    log_ratio = ln(hits_in / rows_in * (rows_out + 1) / (hits_out + 0.5))
    prior = (rows_in / rows_all).alias("prior")
    term_stats = term_counts.join(term_totals, ["feature", "term"]).join(
        class_counts, "label"
    )
    informative = term_stats.where((posterior >= _MIN_PROBABILITY) & (log_ratio > 0))
    feature = col("feature").alias("feature", metadata={"names": list(features)})
    weights = informative.select(
        feature, "term", "label", prior, (posterior * log_ratio).alias("weight")
    )
    return TextClassifier(class_counts.select("label", prior), materialize(weights))


def _is_valid_vector(vector_col: str) -> Column:
    return holds(
        forall(vector_col, lambda component: F.abs(component) < math.inf)
        & (size(vector_col) > 0)
    )


class VectorClassifier(NamedTuple):
    """A random ``forest`` and a lookup table from its class indices, ``class_no``, to each ``label``."""

    forest: RandomForestClassificationModel
    classes: DataFrame

    def predict(self, df: DataFrame, vector_col: str, top_k: int) -> DataFrame:
        """Add ``top_classes`` without a shuffle. It is null for invalid vectors and those of the wrong dimension."""
        dim = self.forest.numFeatures
        labels = [row.label for row in self.classes.orderBy("class_no").collect()]
        is_valid = _is_valid_vector(vector_col) & (size(vector_col) == dim)
        features = array_to_vector(
            when(is_valid, col(vector_col)).otherwise(array_repeat(lit(0.0), dim))
        )
        predictions = self.forest.transform(df.withColumn("_features", features))
        classes = zip_with(lit(labels), vector_to_array(col("_votes")), _entry)
        return predictions.select(
            *df.columns,
            when(is_valid, _top_classes(classes, top_k)).alias("top_classes"),
        )

    def save(self, spark: SparkSession, base_dir: str) -> str:
        """Write the model to a new subdirectory of ``base_dir`` and return its path."""
        path = f"{base_dir}/{uuid4().hex}"
        self.forest.save(f"{path}/forest")
        self.classes.write.parquet(f"{path}/classes")
        return path

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "VectorClassifier":
        """Load a saved model."""
        return cls(
            RandomForestClassificationModel.load(f"{path}/forest"),
            spark.read.parquet(f"{path}/classes"),
        )


def train_vector_classifier(
    df: DataFrame,
    label: str,
    vector_col: str,
    num_trees: int = 50,
    max_depth: int = 7,
    max_classes: int = 1000,
    seed: int = 0,
) -> VectorClassifier:
    """Train an MLlib random forest on the labelled rows whose vector is finite and has the most common dimension.

    Every leaf stores a count for every class, so more than ``max_classes`` labels raises a ``ValueError``.
    """
    valid_df = df.where(isnotnull(label) & _is_valid_vector(vector_col)).select(
        col(label).alias("label"), vector_col
    )
    dim_counts = valid_df.groupBy(size(vector_col).alias("width")).count()
    if not (most_common := dim_counts.orderBy(desc("count"), "width").first()):
        raise ValueError("there are no labelled rows to learn from")
    examples = valid_df.where(size(vector_col) == most_common.width)
    labels = [
        row.label
        for row in examples.select("label")
        .distinct()
        .orderBy("label")
        .take(max_classes + 1)
    ]
    if len(labels) > max_classes:
        raise ValueError(f"{label} has more than {max_classes} classes")

    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": max(len(labels), 2)}}
    class_no = (array_position(lit(labels), col("label")) - 1.0).alias(
        "class_no", metadata=label_metadata
    )
    estimator = RandomForestClassifier(
        numTrees=num_trees,
        maxDepth=max_depth,
        minInstancesPerNode=2,
        seed=seed,
        featuresCol="_features",
        labelCol="class_no",
        probabilityCol="_votes",
        predictionCol="",
        rawPredictionCol="",
    )
    forest = estimator.fit(
        examples.select(class_no, array_to_vector(col(vector_col)).alias("_features"))
    )
    classes = df.sparkSession.range(1).select(
        posexplode(lit(labels)).alias("class_no", "label")
    )
    return VectorClassifier(forest, classes)
