"""Exponential smoothing (simple, Holt and additive Holt-Winters) of many series at once.

The models are linear, so a forecast is a weighted sum of the observations, with weights that
depend only on their lag. The recurrence runs once on unit impulses to find those weights. The
series themselves need no sorting and no gap filling, just one join and one sum.
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by

from millrace.sources.scratch import broadcast_if_small


class SmoothingParams(NamedTuple):
    """Smoothing factors for the level, trend and seasonal components; 0 disables a component."""

    level: float
    trend: float = 0.0
    season: float = 0.0
    period: int = 7


def _update_state(
    model: SmoothingParams, state: np.ndarray, observed: float
) -> np.ndarray:
    """Advance the state one step. It holds the level, trend and seasonal terms, next season first."""
    level, trend, seasonal, *later_seasonals = state
    new_level = model.level * (observed - seasonal) + (1 - model.level) * (
        level + trend
    )
    new_trend = model.trend * (new_level - level) + (1 - model.trend) * trend
    new_seasonal = model.season * (observed - new_level) + (1 - model.season) * seasonal
    return np.array([new_level, new_trend, *later_seasonals, new_seasonal])


def _observation_weights(model: SmoothingParams, num_lags: int) -> np.ndarray:
    """Return the forecast's impulse response per lag, for a regular and for an initial observation."""
    identity = np.eye(2 + model.period)
    transition = np.column_stack(
        [_update_state(model, state, 0.0) for state in identity]
    )
    states = np.column_stack([_update_state(model, 0 * identity[0], 1.0), identity[0]])
    weights = np.empty((num_lags, 2))
    for lag in range(num_lags):
        weights[lag] = states[:3].sum(axis=0)
        states = transition @ states
    return weights


def forecast_next(
    observations: DataFrame,
    key: str,
    step: str,
    value: str,
    models: Mapping[str, SmoothingParams],
) -> DataFrame:
    """Return each key's series ``length`` and, per model, its forecast for the step after the table's last.

    Expects at most one row per key and integer ``step``; missing steps are treated as 0. A series
    starts at its first row, with the level initialized to that value. The input is scanned twice.
    """
    min_step, max_step = observations.agg(F.min(step), F.max(step)).first()
    num_lags = 0 if max_step is None else max_step - min_step + 1
    columns = {"_age": np.arange(num_lags)}
    for name, model in models.items():
        regular_weights, initial_weights = _observation_weights(model, num_lags).T
        columns |= {
            f"_{name}": regular_weights,
            f"_{name}_first": initial_weights - regular_weights,
        }
    weights = broadcast_if_small(
        observations.sparkSession.createDataFrame(pa.table(columns))
    )

    observed = col(value)
    forecasts = (
        F.sum(observed * col(f"_{name}"))
        + max_by(observed * col(f"_{name}_first"), "_age")
        for name in models
    )
    with_weights = observations.withColumn("_age", lit(max_step) - col(step)).join(
        weights, "_age"
    )
    return with_weights.groupBy(key).agg(
        (F.max("_age") + 1).cast("int").alias("length"),
        *(forecast.alias(name) for name, forecast in zip(models, forecasts)),
    )
