"""Linear models over numeric and categorical columns, fitted with MLlib.

Each categorical column is target-encoded as a single number: the sum of its values' effects on the label.
The effects are stored in a DataFrame and joined in, so there is no limit on a column's cardinality.
"""

import json
from collections.abc import Callable, Mapping
from functools import reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    count,
    covar_pop,
    explode,
    expr,
    lit,
    pmod,
    struct,
    try_divide,
    var_pop,
    xxhash64,
)

from millrace.functions.columns import or_zero, sum_columns
from millrace.sources import files
from millrace.sources.scratch import materialize

# Pseudo-count that shrinks each value's effect toward zero, as if it had this many extra zero-effect rows.
_SMOOTHING_WEIGHT = 0.1


class Features(NamedTuple):
    """SQL expressions keyed by feature name. Categorical expressions return arrays of category names."""

    numeric: Mapping[str, str]
    categorical: Mapping[str, str]


class LinearModel(NamedTuple):
    """A fitted linear model. Null numbers are imputed with the training mean, and unseen categories encode to 0.

    ``slopes`` holds each feature's SQL expression, mean and coefficient. ``effects`` holds the ``effect`` of
    each ``value`` of each categorical ``feature``. ``ranking`` lists the features by descending importance.
    """

    intercept: float
    slopes: list[tuple[str, float, float]]
    categorical: Mapping[str, str]
    ranking: list[str]
    effects: DataFrame

    def with_inputs(self, rows: DataFrame) -> DataFrame:
        """Add ``_inputs``, an array of mean-centred feature values computed from the raw columns."""
        encoded_df = rows
        for name, sql in self.categorical.items():
            encoded_df = encoded_df.withColumn("_values", array_distinct(expr(sql)))
            feature_effects_df = self.effects.where(F.col("feature") == name)
            value_sets_df = rows.select(array_distinct(expr(sql)).alias("_values"))
            sums_df = _aggregate_effects_per_set(
                value_sets_df,
                feature_effects_df,
                F.sum("effect").alias(_effect_column_name(name)),
            )
            encoded_df = encoded_df.join(sums_df, "_values", "left")
        inputs = (or_zero(expr(sql) - mean) for sql, mean, _ in self.slopes)
        return encoded_df.select(*rows.columns, array(*inputs).alias("_inputs"))

    def with_margin(self, rows: DataFrame) -> DataFrame:
        """Add ``margin``, the model's linear predictor, computed from the raw columns."""
        terms = (
            F.col("_inputs")[i] * slope for i, (*_, slope) in enumerate(self.slopes)
        )
        return self.with_inputs(rows).select(
            *rows.columns, sum_columns([lit(self.intercept), *terms]).alias("margin")
        )

    def save(self, spark: SparkSession, base_dir: str) -> str:
        """Write the model to a new subdirectory of ``base_dir`` and return its path."""
        path = f"{base_dir}/{uuid4().hex}"
        model_fields = self._asdict()
        model_fields.pop("effects").write.parquet(f"{path}/effects")
        files.publish_text(spark, path, "model.json", json.dumps(model_fields))
        return path

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        """Load a saved model from ``path``."""
        model_fields = json.loads(files.read_text(spark, f"{path}/model.json"))
        return cls(**model_fields, effects=spark.read.parquet(f"{path}/effects"))


def log_scaled(column: str) -> str:
    """Return SQL that applies a signed log transform to a long-tailed numeric column."""
    return f"signum({column}) * log1p(abs(double({column})))"


def category(column: str) -> str:
    """Return SQL for a single-valued categorical feature, treating null as its own category."""
    return f"array(coalesce({column}, ''))"


def in_training_set(row_id: str, fraction: float, seed: int) -> Column:
    """Return a predicate that deterministically samples ``fraction`` of the rows by hashing their id."""
    return pmod(xxhash64(lit(seed), row_id), lit(10_000)) < fraction * 10_000


def ridge(rows: int) -> LinearRegression:
    """Return a ridge estimator for ``train_linear_model``, regularized just enough to have a unique solution."""
    return LinearRegression(regParam=0.1 / rows, standardization=False, solver="normal")


def mask_constant_features(rows: DataFrame, features: Features) -> Features:
    """Replace features that are constant across all rows with null or empty expressions so no model can use them."""
    feature_cols = {
        name: struct(expr(sql)) for group in features for name, sql in group.items()
    }
    varies = rows.agg(
        *((F.min(col) != F.max(col)).alias(name) for name, col in feature_cols.items())
    ).first()
    placeholders = "double(NULL)", "CAST(array() AS array<string>)"
    masked = (
        {name: group[name] if varies[name] else placeholder for name in group}
        for group, placeholder in zip(features, placeholders)
    )
    return Features(*masked)


def _effect_column_name(feature: str) -> str:
    return f"_effect_of_{feature}"


def _aggregate_effects_per_set(
    rows: DataFrame, effects_df: DataFrame, *agg_exprs: Column
) -> DataFrame:
    """Aggregate the effects of the elements of each distinct array in ``_values``."""
    exploded_df = (
        rows.select("_values").distinct().withColumn("value", explode("_values"))
    )
    return exploded_df.join(effects_df, "value").groupBy("_values").agg(*agg_exprs)


def _target_encode(train_df: DataFrame, feature: str) -> tuple[DataFrame, DataFrame]:
    """Target-encode a categorical column against ``residual``, returning the encoded rows and the effects.

    The encoding is leave-one-out: it excludes each row's own residual. The model therefore sees the feature
    as it will appear for new rows, and does not overfit to values that leak their label.
    """
    residual = F.col("residual")
    df = train_df.withColumnRenamed(feature, "_values")
    value_stats = df.select(residual, explode("_values").alias("value")).groupBy(
        "value"
    )
    value_stats = materialize(
        value_stats.agg(F.sum(residual).alias("total"), count("*").alias("rows"))
    )
    loo_count = F.col("rows") - 1 + _SMOOTHING_WEIGHT
    sums_df = _aggregate_effects_per_set(
        df,
        value_stats,
        F.sum(F.col("total") / loo_count).alias("_all"),
        F.sum(1 / loo_count).alias("_own"),
    )
    loo_effect = or_zero(F.col("_all") - residual * F.col("_own"))
    encoded_df = (
        df.join(sums_df, "_values", "left")
        .withColumn(feature, loo_effect)
        .select(*train_df.columns)
    )
    overall_effect = (F.col("total") / (F.col("rows") + _SMOOTHING_WEIGHT)).alias(
        "effect"
    )
    return materialize(encoded_df), value_stats.select(
        lit(feature).alias("feature"), "value", overall_effect
    )


def train_linear_model(
    rows: DataFrame, features: Features, estimator_factory: Callable[[int], Estimator]
) -> LinearModel:
    """Fit a linear model to the ``label`` column. ``estimator_factory`` builds the estimator from the row count.

    Categorical features are encoded in order, each against the residual left by the previous ones. A
    feature's importance is the variance of its model term over the training rows.
    """
    numeric_cols = (
        expr(sql).cast("double").alias(name) for name, sql in features.numeric.items()
    )
    categorical_cols = (
        array_distinct(expr(sql)).alias(name)
        for name, sql in features.categorical.items()
    )
    train_df = materialize(rows.select("label", *numeric_cols, *categorical_cols))
    row_count, mean_label = train_df.agg(count("*"), avg("label")).first()
    if not row_count:
        raise ValueError("there are no labelled rows to learn from")

    train_df = train_df.withColumn("residual", F.col("label") - mean_label)
    effect_dfs = []
    for name in features.categorical:
        train_df, effects_df = _target_encode(train_df, name)
        weight = (
            train_df.agg(
                try_divide(covar_pop("residual", name), var_pop(name))
            ).first()[0]
            or 0.0
        )
        train_df = train_df.withColumn(
            "residual", F.col("residual") - min(max(weight, 0), 1) * F.col(name)
        )
        effect_dfs.append(effects_df)

    inputs = {
        **features.numeric,
        **{name: _effect_column_name(name) for name in features.categorical},
    }
    moments = train_df.agg(
        *(struct(or_zero(avg(name)), or_zero(var_pop(name))) for name in inputs)
    ).first()
    centred_df = train_df.withColumns(
        {name: or_zero(F.col(name) - mean) for name, (mean, _) in zip(inputs, moments)}
    )
    model = estimator_factory(row_count).fit(
        VectorAssembler(inputCols=list(inputs), outputCol="features").transform(
            centred_df
        )
    )

    slopes, importance = [], {}
    for (name, sql), (mean, variance), slope in zip(
        inputs.items(), moments, model.coefficients.toArray().tolist()
    ):
        slopes.append((sql, mean, slope))
        importance[name] = variance * slope**2
    ranking = sorted(importance, key=importance.get, reverse=True)
    return LinearModel(
        model.intercept,
        slopes,
        dict(features.categorical),
        ranking,
        reduce(DataFrame.union, effect_dfs),
    )
