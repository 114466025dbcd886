"""A quality classifier that co-trains a content view and a metadata view (Blum and Mitchell, 1998).

A logistic regression model is fitted to each view. In every co-training round, each model scores all
unlabelled documents and passes a sample of its confident predictions to the other as pseudo-labels.
A holdout set is then used to calibrate both views and fit the model that combines them.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    isnotnull,
    isnull,
    when,
    xxhash64,
)

from millrace.llm.documents import select_keyed_rows, unpack_rows
from millrace.llm.kernels import ColumnBatch, map_batches, map_texts, text_chunks
from millrace.llm.quality_views import content_features, metadata_features
from millrace.llm.ragged import from_matrix, chunk_slices, to_matrix
from millrace.llm.staging import stage
from millrace.llm.words import WORD_PATTERN
from millrace.sources.scratch import scratch_scope

VIEWS = ("content", "metadata")
_INPUT_COLUMNS = ("text", "source", "lang")
_SCORE_COLUMNS = ("content_score", "metadata_score", "score")
_FEATURE_SCHEMA = (
    "doc_id bigint, draw bigint, content array<float>, metadata array<float>"
)
# Every Nth labelled row of each class is held out for calibration.
_HOLDOUT_EVERY = 4
# Sample weight of a pseudo-label relative to a true label. It is low because they only cover easy cases.
_PSEUDO_LABEL_WEIGHT = 0.1
_RIDGE_PENALTY = 0.1
_NEWTON_STEPS = 50
# Batch size during fitting, which limits how many rows are held in double precision at once.
_FIT_ROWS = 512


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


class LogisticModel(NamedTuple):
    """A linear model of the log odds."""

    weights: np.ndarray
    bias: float

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds for each row. A model without weights returns its bias."""
        return features[:, : len(self.weights)] @ self.weights + self.bias


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, sample_weight: np.ndarray | float = 1.0
) -> LogisticModel:
    """Fit a ridge logistic regression with Newton's method, weighting each row by ``sample_weight``."""
    # Centring keeps the bias out of the weights of known sources, which would skew scores for unseen ones.
    feature_means = features.mean(axis=0, dtype=np.float64)
    sample_weight, coef = np.broadcast_to(sample_weight, labels.shape), np.zeros(
        len(feature_means) + 1
    )

    def iter_batches() -> Iterator[tuple[np.ndarray, slice]]:
        for idx in chunk_slices(np.ones(len(labels), int), _FIT_ROWS):
            yield np.column_stack(
                [features[idx] - feature_means, np.ones(len(labels[idx]))]
            ), idx

    def loss(coef: np.ndarray) -> float:
        batch_losses = (
            sample_weight[idx] @ np.logaddexp(0, (1 - 2 * labels[idx]) * (batch @ coef))
            for batch, idx in iter_batches()
        )
        return sum(batch_losses) + _RIDGE_PENALTY / 2 * coef @ coef

    for _ in range(_NEWTON_STEPS):
        neg_gradient = -_RIDGE_PENALTY * coef
        hessian = _RIDGE_PENALTY * np.eye(len(coef))
        for batch, idx in iter_batches():
            probs = _sigmoid(batch @ coef)
            neg_gradient += batch.T @ (sample_weight[idx] * (labels[idx] - probs))
            hessian += (batch.T * (sample_weight[idx] * probs * (1 - probs))) @ batch
        step = np.linalg.solve(hessian, neg_gradient)
        if np.abs(step).max() < 1e-4:
            break
        while loss(coef + step) > loss(coef):
            step /= 2
        coef = coef + step
    return LogisticModel(coef[:-1], coef[-1] - feature_means @ coef[:-1])


class Examples(NamedTuple):
    """The feature matrix and labels for one view."""

    features: np.ndarray
    labels: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, view: str) -> "Examples":
        """Build examples from a table with the view's feature column and a ``label`` column."""
        features = np.concatenate(
            [to_matrix(chunk) for chunk in table[view].chunks if len(chunk)]
        )
        return cls(features, table["label"].to_numpy().astype(float))


def _extract_view_features(chunk: pa.RecordBatch) -> dict[str, np.ndarray]:
    return {
        "content": content_features(chunk["text"]),
        "metadata": metadata_features(*(chunk[name] for name in _INPUT_COLUMNS)),
    }


@dataclass(frozen=True)
class QualityModel:
    """The calibrated model of each view, the model that combines them, and each view's pseudo-label count."""

    views: dict[str, LogisticModel]
    combined: LogisticModel
    pseudo_labels: dict[str, int]

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``content_score``, ``metadata_score``, the combined ``score``, and ``keep``, without a shuffle.

        Scores are probabilities of good quality, and ``keep`` is true when ``score >= threshold``. Null or
        blank text scores 0. All rows and columns are preserved, but columns with these names are overwritten.
        """
        score_cols = {name: col(name) for name in _SCORE_COLUMNS}
        return unpack_rows(
            self._scored_rows(docs), **score_cols, keep=col("score") >= threshold
        )

    def accepted(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score at least ``threshold``, with their columns unchanged."""
        return unpack_rows(self._scored_rows(docs).where(col("score") >= threshold))

    def _scored_rows(self, docs: DataFrame) -> DataFrame:
        def score_chunk(chunk: pa.RecordBatch) -> np.ndarray:
            features = _extract_view_features(chunk)
            logits = np.column_stack(
                [self.views[view].logits(features[view]) for view in VIEWS]
            )
            return _sigmoid(np.column_stack([logits, self.combined.logits(logits)]))

        @arrow_udf("array<double>")
        def score_udf(text: pa.Array, source: pa.Array, lang: pa.Array) -> pa.Array:
            chunks = text_chunks(pa.record_batch([text, source, lang], _INPUT_COLUMNS))
            return from_matrix(
                np.vstack([np.empty((0, 3)), *map(score_chunk, chunks)])
            ).cast(pa.list_(pa.float64()))

        # Marked non-deterministic only so that a filter on the score does not evaluate the UDF twice.
        scores_col = score_udf.asNondeterministic()(
            *(col("row")[name].cast("string") for name in _INPUT_COLUMNS)
        )
        scored_df = select_keyed_rows(docs).select("row", scores_col.alias("scores"))
        has_words = col("row.text").rlike(WORD_PATTERN)
        return scored_df.withColumns(
            {
                name: when(has_words, col("scores")[i]).otherwise(0.0)
                for i, name in enumerate(_SCORE_COLUMNS)
            }
        )


def _select_pseudo_labels(
    unlabelled_df: DataFrame,
    models: dict[str, LogisticModel],
    quotas: list[int],
    confidence: float,
) -> pa.Table:
    """Sample up to ``quotas[label]`` confident predictions for each view (``teacher``) and ``label``.

    Rows are sampled by hash, because the highest-confidence rows would lack diversity.
    """

    def predict_logits(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in batches:
            for view, model in models.items():
                yield batch["draw"], pa.repeat(view, batch.num_rows), model.logits(
                    to_matrix(batch[view])
                )

    predictions_df = stage(
        map_batches(
            unlabelled_df, predict_logits, "draw bigint, teacher string, logit double"
        )
    )
    confident_df = predictions_df.where(
        F.abs("logit") >= math.log(confidence / (1 - confidence))
    )
    confident_df = confident_df.withColumn("label", (col("logit") > 0).cast("int"))

    def sample_stratum(view: str, label: int) -> DataFrame:
        stratum_df = confident_df.where(
            (col("teacher") == view) & (col("label") == label)
        )
        return stratum_df.orderBy("draw").limit(quotas[label])

    sampled_df = reduce(
        DataFrame.union,
        (sample_stratum(view, label) for view in models for label in (0, 1)),
    )
    pseudo_labelled_df = unlabelled_df.join(
        broadcast(sampled_df), "draw"
    ).dropDuplicates(["draw", "teacher"])
    return pseudo_labelled_df.toArrow().sort_by("draw")


def _calibrate_models(
    models: dict[str, LogisticModel], holdout: pa.Table
) -> tuple[dict[str, LogisticModel], LogisticModel]:
    """Calibrate each view with Platt scaling, then fit a logistic model on the calibrated logits."""
    calibrated, logits = {}, []
    for view, model in models.items():
        features, labels = Examples.of(holdout, view)
        (slope,), intercept = fit_logistic(model.logits(features)[:, None], labels)
        calibrated[view] = LogisticModel(
            slope * model.weights, slope * model.bias + intercept
        )
        logits.append(calibrated[view].logits(features))
    return calibrated, fit_logistic(np.column_stack(logits), labels)


def _split_train_holdout(sample: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Return a stratified train/holdout split. A class with too few rows to split is included in both sets."""
    labels = sample["label"].to_numpy()
    rank_in_class = np.where(labels == 1, np.cumsum(labels), np.cumsum(1 - labels))
    is_holdout = rank_in_class % _HOLDOUT_EVERY == 0
    is_rare_class = np.bincount(labels, minlength=2)[labels] < 5 * _HOLDOUT_EVERY
    return sample.filter(~is_holdout | is_rare_class), sample.filter(
        is_holdout | is_rare_class
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 20_000,
    exchanges: int = 3,
    growth: int = 1000,
    confidence: float = 0.95,
) -> QualityModel:
    """Co-train on ``text``, ``source`` and ``lang``, using ``labels`` with ``doc_id`` and ``quality`` (0 or 1).

    The models are fitted on at most ``max_labelled`` labelled documents, sampled by hash. In round ``n`` of
    ``exchanges``, each view gives the other up to ``n * growth`` pseudo-labels, in proportion to the class
    frequencies, with a predicted probability of at least ``confidence``. No other rows reach the driver.

    A document is unlabelled if its id is null, or its labels are null, missing or conflicting. Null and
    blank texts are excluded; a null source or language is treated as its own category. If there are no
    labels (e.g. an empty table), every text scores 0.5. Other columns are ignored.
    """

    def featurize(chunk: pa.RecordBatch) -> ColumnBatch:
        return (
            chunk["doc_id"],
            chunk["draw"],
            *map(from_matrix, _extract_view_features(chunk).values()),
        )

    quality = col("quality").cast("int")
    unanimous_label = when(F.min(quality) == F.max(quality), F.min(quality)).alias(
        "label"
    )
    valid_labels_df = (
        labels.where(quality.isin(0, 1)).groupBy("doc_id").agg(unanimous_label).dropna()
    )
    texts_df = docs.where(col("text").rlike(WORD_PATTERN))
    input_cols = [col(name).cast("string") for name in _INPUT_COLUMNS]
    texts_df = texts_df.select(
        "doc_id", xxhash64("doc_id", *input_cols).alias("draw"), *input_cols
    )

    with scratch_scope(docs.sparkSession):
        features_df = stage(
            map_texts(texts_df, featurize, _FEATURE_SCHEMA).join(
                valid_labels_df, "doc_id", "left"
            )
        )
        labelled_df = features_df.where(isnotnull("label"))
        hash_cutoff = (
            labelled_df.select("draw")
            .orderBy("draw")
            .limit(max_labelled)
            .agg(F.max("draw"))
            .first()[0]
        )
        sample = (
            labelled_df.where(col("draw") <= hash_cutoff)
            .orderBy("draw")
            .limit(max_labelled)
            .toArrow()
        )
        if not sample.num_rows:
            neutral_model = LogisticModel(np.empty(0), 0.0)
            return QualityModel(
                dict.fromkeys(VIEWS, neutral_model),
                neutral_model,
                dict.fromkeys(VIEWS, 0),
            )

        train, holdout = _split_train_holdout(sample)
        positive_rate = sample["label"].to_numpy().mean()
        del sample
        unlabelled_df = features_df.where(isnull("label")).drop("label")
        models = {view: fit_logistic(*Examples.of(train, view)) for view in VIEWS}
        pseudo_label_counts = dict.fromkeys(VIEWS, 0)
        for round_num in range(1, exchanges + 1):
            quotas = [
                round(round_num * growth * prior)
                for prior in (1 - positive_rate, positive_rate)
            ]
            pseudo_labelled = _select_pseudo_labels(
                unlabelled_df, models, quotas, confidence
            )
            for view in VIEWS:
                peer_labelled = pseudo_labelled.filter(
                    pc.not_equal(pseudo_labelled["teacher"], view)
                ).select(train.column_names)
                examples = Examples.of(
                    pa.concat_tables([train, peer_labelled.cast(train.schema)]), view
                )
                sample_weight = np.repeat(
                    [1, _PSEUDO_LABEL_WEIGHT], [train.num_rows, peer_labelled.num_rows]
                )
                models[view], pseudo_label_counts[view] = (
                    fit_logistic(*examples, sample_weight),
                    peer_labelled.num_rows,
                )
    return QualityModel(*_calibrate_models(models, holdout), pseudo_label_counts)
