"""Gradient-boosted trees on top of a linear model, with exact per-feature contributions to each prediction.

The linear model captures main effects, including categorical features of any cardinality. The trees, trained by
MLlib on its residuals, add nonlinearities and interactions. Contributions are path-dependent Shapley values: an
omitted feature follows the distribution of training rows at each split (Lundberg, Erion and Lee, 2018).
"""

import json
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    count_if,
    lit,
    pmod,
    xxhash64,
)

from millrace.functions.columns import sum_columns
from millrace.operators.supervised import (
    Features,
    LinearModel,
    ridge,
    train_linear_model,
)
from millrace.sources import files
from millrace.sources.scratch import materialize, scratch_path

# One in this many rows is held out from tree training, as a validation set to choose the number of trees.
_VALIDATION_EVERY = 5
_LEARNING_RATE = 0.25


class TreeLeaf(NamedTuple):
    """A leaf that adds ``value`` to rows whose inputs at ``features`` are above ``lows`` and at most ``highs``.

    ``shares`` holds, per feature, the fraction of training rows that pass its splits on the path to the leaf.
    """

    value: float
    features: list[int]
    lows: list[float]
    highs: list[float]
    shares: list[float]

    def shapley_table(self) -> np.ndarray:
        """Return each feature's Shapley value for every bitmask of the conditions that a row can satisfy.

        The sum over all feature permutations is a polynomial integral, so Gauss-Legendre quadrature is exact.
        """
        num_features = len(self.features)
        shares = np.array(self.shares)
        satisfied = np.arange(2**num_features)[:, None] >> np.arange(num_features) & 1
        points, weights = np.polynomial.legendre.leggauss(num_features)
        factors = shares + (points[:, None, None] + 1) / 2 * (satisfied - shares)
        leave_one_out_products = factors.prod(axis=2, keepdims=True) / factors
        return (
            self.value
            * (satisfied - shares)
            * np.tensordot(weights / 2, leave_one_out_products, 1)
        )


def tree_feature_contributions(
    leaves: Sequence[TreeLeaf], inputs: np.ndarray
) -> np.ndarray:
    """Return each feature's contribution to the ensemble output, relative to its mean, for each input row."""
    contributions = np.zeros(inputs.shape)
    for leaf in leaves:
        if leaf.features:
            values = inputs[:, leaf.features]
            bitmask = ((values > leaf.lows) & (values <= leaf.highs)) @ 2 ** np.arange(
                len(leaf.features)
            )
            contributions[:, leaf.features] += leaf.shapley_table()[bitmask]
    return contributions


class BoostedModel(NamedTuple):
    """A ``linear`` model and the ``leaves`` of all trees trained on the same inputs."""

    linear: LinearModel
    leaves: list[TreeLeaf]

    @property
    def expected(self) -> float:
        """The baseline prediction, when no feature value is known."""
        return self.linear.intercept + sum(
            leaf.value * float(np.prod(leaf.shares)) for leaf in self.leaves
        )

    def with_shares(self, df: DataFrame) -> DataFrame:
        """Add the Shapley values as ``shares``, numeric features first, and ``margin``: their sum plus ``expected``."""
        leaves = self.leaves
        slopes = [slope for *_, slope in self.linear.slopes]

        def compute_contributions(inputs: pa.Array) -> pa.Array:
            matrix = inputs.flatten().to_numpy().reshape(-1, len(slopes))
            combined = matrix * slopes + tree_feature_contributions(leaves, matrix)
            return pa.FixedSizeListArray.from_arrays(
                combined.ravel(), len(slopes)
            ).cast(pa.list_(pa.float64()))

        contributions = arrow_udf(compute_contributions, "array<double>")(
            "_inputs"
        ).alias("shares")
        margin = aggregate("shares", lit(self.expected), lambda acc, x: acc + x)
        return (
            self.linear.with_inputs(df)
            .select(*df.columns, contributions)
            .withColumn("margin", margin)
        )

    def save(self, spark: SparkSession, base_dir: str) -> str:
        """Write the model to a new subdirectory of ``base_dir`` and return its path."""
        path = self.linear.save(spark, base_dir)
        files.publish_text(spark, path, "leaves.json", json.dumps(self.leaves))
        return path

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BoostedModel":
        """Load a saved model."""
        leaves = json.loads(files.read_text(spark, f"{path}/leaves.json"))
        return cls(LinearModel.load(spark, path), [TreeLeaf(*leaf) for leaf in leaves])


def extract_leaves(
    spark: SparkSession, model: GBTRegressionModel, num_trees: int | None = None
) -> list[TreeLeaf]:
    """Extract the leaves of the first ``num_trees`` trees from MLlib's saved node data. Inputs must be continuous."""
    path = scratch_path(spark)
    model.save(path)
    nodes = {
        (row.treeID, row.nodeData.id): row.nodeData
        for row in spark.read.parquet(f"{path}/data").collect()
    }

    def traverse(
        tree: int, weight: float, node_id: int, conditions: dict[int, tuple]
    ) -> Iterator[TreeLeaf]:
        node = nodes[tree, node_id]
        if node.leftChild < 0:
            lows, highs, shares = (
                [condition[i] for condition in conditions.values()] for i in range(3)
            )
            yield TreeLeaf(
                weight * node.prediction, list(conditions), lows, highs, shares
            )
            return
        feature, (threshold,) = (
            node.split.featureIndex,
            node.split.leftCategoriesOrThreshold,
        )
        low, high, share = conditions.get(feature, (-np.inf, np.inf, 1.0))
        for child, bounds in (
            (node.leftChild, (low, threshold)),
            (node.rightChild, (threshold, high)),
        ):
            child_share = share * nodes[tree, child].rawCount / node.rawCount
            yield from traverse(
                tree, weight, child, conditions | {feature: (*bounds, child_share)}
            )

    return [
        leaf
        for tree, weight in enumerate(model.treeWeights[:num_trees])
        for leaf in traverse(tree, weight, 0, {})
    ]


def train_boosted_model(
    df: DataFrame,
    features: Features,
    max_trees: int = 20,
    max_depth: int = 5,
    min_leaf_rows: int = 30,
    seed: int = 0,
) -> BoostedModel:
    """Fit ``label`` with ridge regression plus up to ``max_trees`` trees with at least ``min_leaf_rows`` per leaf."""
    linear = train_linear_model(df, features, ridge)
    linear_term = sum_columns(
        col("_inputs")[i] * slope for i, (*_, slope) in enumerate(linear.slopes)
    )
    residual = (col("label") - linear.intercept - linear_term).alias("label")
    residuals = materialize(linear.with_inputs(df).select(residual, "_inputs"))
    examples = residuals.withColumn(
        "validates", pmod(xxhash64("label", "_inputs"), lit(_VALIDATION_EVERY)) == 0
    )
    if (
        min(examples.agg(count_if("validates"), count_if(~col("validates"))).first())
        < min_leaf_rows
    ):
        return BoostedModel(linear, [])
    examples = examples.withColumn("features", array_to_vector(col("_inputs")))
    gbt = GBTRegressor(
        maxIter=max_trees,
        maxDepth=max_depth,
        minInstancesPerNode=min_leaf_rows,
        stepSize=_LEARNING_RATE,
        seed=seed,
    )
    gbt_model = gbt.fit(examples.where(~col("validates")))
    best_num_trees = 1 + np.argmin(
        gbt_model.evaluateEachIteration(examples.where("validates"), "squared")
    )
    return BoostedModel(
        linear, extract_leaves(df.sparkSession, gbt_model, best_num_trees)
    )
