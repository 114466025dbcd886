"""Feature attribution for product price predictions."""

import json
import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    exp,
    expm1,
    least,
    lit,
    ln,
    posexplode,
    sort_array,
    struct,
    transform,
    try_divide,
)

from millrace.functions.columns import holds
from millrace.operators.boosting import BoostedModel, train_boosted_model
from millrace.operators.supervised import in_training_set, mask_constant_features
from millrace.plans.learning.models import PRICE_FEATURES, SEED, save_model
from millrace.sources import files
from millrace.sources.scratch import materialize
from millrace.streaming.job import Job

FEATURE_NAMES = [*PRICE_FEATURES.numeric, *PRICE_FEATURES.categorical]
TOP_FEATURES = 5
# Cap the log price so that extreme feature values cannot overflow the prediction.
_MAX_LOG_PRICE = 40.0


class PriceModel(NamedTuple):
    """A log-price model, with the training set's mean predicted price and mean contribution per feature."""

    log_price: BoostedModel
    baseline: float
    mean_amounts: list[float]

    def explain(self, products: DataFrame) -> DataFrame:
        """Add ``predicted_price``, ``baseline`` and ``contributions`` summing to their difference, largest magnitude first."""
        return self.centred(_with_price_contributions(self.log_price, products))

    def centred(self, scored: DataFrame) -> DataFrame:
        """Mean-center precomputed ``amounts`` to produce the same output as ``explain``."""

        def build_sortable_entry(name: str, contribution: Column) -> Column:
            entry = struct(
                lit(name).alias("feature"), contribution.alias("contribution")
            )
            return struct(-F.abs(contribution), entry.alias("entry"))

        centered_amounts = (
            col("amounts")[i] - mean for i, mean in enumerate(self.mean_amounts)
        )
        contributions = sort_array(
            array(*map(build_sortable_entry, FEATURE_NAMES, centered_amounts))
        )["entry"]
        return scored.withColumns(
            {"baseline": lit(self.baseline), "contributions": contributions}
        ).drop("amounts")

    def save(self, spark: SparkSession, base_dir: str) -> str:
        """Write the model to a new subdirectory of ``base_dir`` and return its path."""
        path = self.log_price.save(spark, base_dir)
        files.publish_text(spark, path, "means.json", json.dumps(self[1:]))
        return path

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PriceModel":
        """Load a saved model."""
        return cls(
            BoostedModel.load(spark, path),
            *json.loads(files.read_text(spark, f"{path}/means.json")),
        )


def _with_price_contributions(model: BoostedModel, products: DataFrame) -> DataFrame:
    """Add ``predicted_price`` and ``amounts``, the per-feature contributions rescaled from log space to price units."""
    log_price = least("margin", lit(_MAX_LOG_PRICE))
    relative_slope = try_divide(
        expm1(log_price - model.expected), col("margin") - model.expected
    )
    scale_factor = math.exp(model.expected) * coalesce(relative_slope, lit(1.0))
    amounts = transform(
        "shares", lambda contribution: contribution * scale_factor
    ).alias("amounts")
    return model.with_shares(products).select(
        *products.columns, exp(log_price).alias("predicted_price"), amounts
    )


def price_explanations(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    train_fraction: float = 0.8,
) -> DataFrame:
    """Predict each product's price with boosted trees and compute per-feature contributions.

    A product's contributions sum to its prediction minus ``baseline``, the mean prediction on the training set.
    The ``quality`` table holds the holdout error and the path of the saved ``PriceModel``, which can explain new products.
    """
    job = Job(spark, data_dir, output)
    price = col("price").cast("double")
    is_training = holds(price > 0) & in_training_set("product_id", train_fraction, SEED)
    products = job.read("products").select(
        "product_id", "price", is_training.alias("is_training"), *FEATURE_NAMES
    )

    train_df = products.where("is_training").withColumn("label", ln(price))
    log_price_model = train_boosted_model(
        train_df, mask_constant_features(train_df, PRICE_FEATURES), seed=SEED
    )
    scored = materialize(
        _with_price_contributions(log_price_model, products).drop(*FEATURE_NAMES)
    )
    means = (avg(col("amounts")[i]) for i in range(len(FEATURE_NAMES)))
    model = PriceModel(
        log_price_model,
        *scored.where("is_training").agg(avg("predicted_price"), array(*means)).first(),
    )

    top_features = F.slice("contributions.feature", 1, TOP_FEATURES)
    predictions = job.save(
        "predictions", model.centred(scored).withColumn("top_features", top_features)
    )
    mae = avg(F.abs(col("predicted_price") - price)).alias("mean_absolute_error")
    held_out = predictions.where(~col("is_training") & (price > 0))
    save_model(job, model, held_out.agg(count("*").alias("held_out"), mae))

    exploded = predictions.select("*", posexplode("contributions").alias("at", "entry"))
    value_cols = (
        "price",
        "is_training",
        "predicted_price",
        "baseline",
        "entry.contribution",
    )
    return exploded.select(
        "product_id", "entry.feature", *value_cols, (col("at") + 1).alias("rank_no")
    )
