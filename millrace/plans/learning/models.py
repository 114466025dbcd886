"""Model training and scoring jobs. Supervised jobs save their model, predictions and evaluation metrics."""

from typing import Protocol

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    avg,
    col,
    count,
    count_if,
    element_at,
    exp,
    isnotnull,
    least,
    lit,
    ln,
    map_from_arrays,
    try_divide,
)

from millrace.functions.columns import holds
from millrace.operators.ordered import (
    row_count,
    row_number,
    with_running_aggregates,
    total,
)
from millrace.operators.outliers import local_outlier_factors
from millrace.operators.supervised import (
    Features,
    LinearModel,
    category,
    in_training_set,
    log_scaled,
    ridge,
    train_linear_model,
)
from millrace.plans.shop import get_current_profiles
from millrace.sources.scratch import materialize
from millrace.streaming.job import Job

SEED = 42
BEHAVIOUR_COLUMNS = ("monthly_spend", "visits", "tickets", "days_inactive")

PRICE_FEATURES = Features(
    numeric={
        name: log_scaled(name)
        for name in ("rating", "review_count", "sales_count", "stock")
    },
    categorical={
        "category": category("category"),
        "brand": category("brand"),
        "attributes": "coalesce(transform(attributes, a -> concat_ws('=', a.name, a.value)), array())",
    },
)
CHURN_FEATURES = Features(
    numeric={name: log_scaled(name) for name in BEHAVIOUR_COLUMNS}
    | {"registered_at": "registered_at / 3.15e10"},
    categorical={name: category(name) for name in ("loyalty_level", "region")},
)


class Model(Protocol):
    """A fitted model that can be saved."""

    def save(self, spark: SparkSession, base_dir: str) -> str:
        """Write the model to a new subdirectory of ``base_dir`` and return its path."""


def save_model(job: Job, model: Model, metrics: DataFrame) -> None:
    """Save a new model version, and write its path and evaluation metrics to the ``quality`` table."""
    path = model.save(job.spark, f"{job.output}/models")
    job.table("quality").overwrite(metrics.withColumn("model_path", lit(path)))


def predict_prices(model: LinearModel, products: DataFrame) -> DataFrame:
    """Add ``predicted_price`` using a model trained by ``price_regression``."""
    price = exp(least("margin", lit(40.0)))
    return (
        model.with_margin(products).withColumn("predicted_price", price).drop("margin")
    )


def price_regression(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    train_fraction: float = 0.8,
) -> DataFrame:
    """Train a price regression on the other product fields and score every product.

    Category, brand and attributes affect price multiplicatively, so the model is linear in log price.
    """
    job = Job(spark, data_dir, output)
    price = col("price").cast("double")
    is_training = holds(price > 0) & in_training_set("product_id", train_fraction, SEED)
    products = job.read("products").withColumn("is_training", is_training)

    train_df = products.where("is_training").withColumn("label", ln(price))
    model = train_linear_model(train_df, PRICE_FEATURES, ridge)
    scored = predict_prices(model, products).select(
        "product_id", "price", "is_training", "predicted_price"
    )
    predictions = job.save(
        "predictions", scored.withColumn("top_features", lit(model.ranking[:5]))
    )
    mae = avg(F.abs(col("predicted_price") - price)).alias("mean_absolute_error")
    held_out = predictions.where(~col("is_training") & (price > 0))
    save_model(job, model, held_out.agg(count("*").alias("held_out"), mae))
    return predictions


def predict_churn(model: LinearModel, users: DataFrame) -> DataFrame:
    """Add both class probabilities and the predicted label, using a model trained by ``churn_classification``."""
    churn_probability = col("churn_probability")
    scored = model.with_margin(users).withColumn(
        "churn_probability", 1 / (1 + exp(-col("margin")))
    )
    return scored.withColumns(
        {
            "stay_probability": 1 - churn_probability,
            "churn_prediction": churn_probability > 0.5,
        }
    ).drop("margin")


def _compute_roc_auc(held_out: DataFrame) -> DataFrame:
    """Compute ROC AUC: the probability that a churned user scores higher than a retained one, with ties counting half."""
    positives = col("left")
    negatives = col("stayed")
    counts_by_score = held_out.groupBy("churn_probability").agg(
        count_if("churned").alias("left"), count_if(~col("churned")).alias("stayed")
    )
    cumulative = with_running_aggregates(
        counts_by_score, [], ["churn_probability"], stayed_so_far=total(negatives)
    )
    u_statistic = F.sum(positives * (col("stayed_so_far") - negatives / 2))
    auc = try_divide(try_divide(u_statistic, F.sum(positives)), F.sum(negatives))
    return cumulative.agg(
        F.sum(positives + negatives).alias("held_out"), auc.alias("area_under_roc")
    )


def churn_classification(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    train_fraction: float = 0.75,
) -> DataFrame:
    """Train a logistic regression churn model and score every current user."""
    job = Job(spark, data_dir, output)
    feature_cols = [*CHURN_FEATURES.numeric, *CHURN_FEATURES.categorical]
    has_label = isnotnull("churned")
    is_training = has_label & in_training_set("user_id", train_fraction, SEED)
    profiles = get_current_profiles(job.read("user_profiles"), "churned", *feature_cols)
    users = materialize(profiles.withColumn("is_training", is_training))

    def build_logistic_regression(num_rows: int) -> GeneralizedLinearRegression:
        return GeneralizedLinearRegression(
            family="binomial", regParam=1 / num_rows, maxIter=10, tol=1e-3
        )

    train_df = users.where("is_training").withColumn(
        "label", col("churned").cast("double")
    )
    model = train_linear_model(train_df, CHURN_FEATURES, build_logistic_regression)
    scored = (
        predict_churn(model, users)
        .drop(*feature_cols)
        .withColumn("top_features", lit(model.ranking))
    )
    predictions = job.save("predictions", scored)
    save_model(
        job, model, _compute_roc_auc(predictions.where(has_label & ~col("is_training")))
    )
    return predictions


def customer_outliers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    num_neighbors: int = 20,
    outlier_percent: int = 5,
) -> DataFrame:
    """Flag the users with the highest local outlier factor (LOF) and report each user's most influential feature."""
    job = Job(spark, data_dir, output)
    users = materialize(
        get_current_profiles(job.read("user_profiles"), *BEHAVIOUR_COLUMNS).dropna()
    )
    lof_scores = local_outlier_factors(
        users, "user_id", BEHAVIOUR_COLUMNS, num_neighbors
    )
    ranked = with_running_aggregates(
        lof_scores,
        [],
        [-col("lof"), "user_id"],
        rank_no=row_number(),
        users=row_count(),
    )
    feature_names = lit(list(BEHAVIOUR_COLUMNS))
    top_feature_pos = array_position("influence", array_max("influence")).cast("int")
    scores = ranked.select(
        "user_id",
        "lof",
        ((col("rank_no") - 1) * 100 < col("users") * outlier_percent).alias(
            "is_outlier"
        ),
        element_at(feature_names, top_feature_pos).alias("main_feature"),
        map_from_arrays(feature_names, "influence").alias("influence"),
    )
    return job.save("scores", scores).drop("influence")
