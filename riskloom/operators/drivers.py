"""What drives a client's anomaly score: Shapley values of the model's features.

The typical client has every scaled feature at 0. A feature's Shapley value is the change in score when the feature
moves from there to the client's value, averaged over all orders in which the features may move one by one. With few
features the average is exact: every subset of moved features is scored once, and a subset's weight is the share of
orders that pass through it.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators import iforest

# Contributions closer than this count as equal.
TOLERANCE = 1e-9

# Rows scored at once.
SCORED_ROWS = 8_192


def shapley_values(arrays: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    """Contribution of each feature to the forest's score, for every row of ``x``. Equal rows are computed once."""
    vectors, position = np.unique(x, axis=0, return_inverse=True)
    n = x.shape[1]
    moved = (np.arange(2**n)[:, None] >> np.arange(n)) & 1
    points = np.where(moved[None].astype(bool), vectors[:, None], 0.0).reshape(-1, n)
    scores = [iforest.raw_scores(arrays, points[i : i + SCORED_ROWS]) for i in range(0, len(points), SCORED_ROWS)]
    by_subset = np.concatenate(scores).reshape(-1, 2**n)
    values = np.zeros((len(vectors), n))
    for feature in range(n):
        for subset in np.flatnonzero(moved[:, feature] == 0):
            size = int(moved[subset].sum())
            share = math.factorial(size) * math.factorial(n - size - 1) / math.factorial(n)
            values[:, feature] += share * (by_subset[:, subset | (1 << feature)] - by_subset[:, subset])
    return values[position.ravel()]


def with_contributions(scaled: DataFrame, model: iforest.ForestModel, prefix: str = "z_") -> DataFrame:
    """Add ``shap_<feature>`` for each scaled feature of the model."""
    names = [feature.removeprefix(prefix) for feature in model.features]
    arrays = scaled.sparkSession.sparkContext.broadcast(model.arrays())

    @F.pandas_udf(", ".join(f"shap_{name} double" for name in names))
    def contributions(*columns: pd.Series) -> pd.DataFrame:
        x = np.column_stack([column.to_numpy(dtype=np.float64) for column in columns])
        return pd.DataFrame(shapley_values(arrays.value, x), columns=[f"shap_{name}" for name in names])

    return scaled.withColumn("shap", contributions(*model.features)).select("*", "shap.*").drop("shap")


def main_driver(names: list[str]) -> Column:
    """The feature that lowers the score most, the first of equals; null if none lowers it."""
    lowest = F.least(*[F.col(f"shap_{name}") for name in names])
    first = F.coalesce(*[F.when(F.col(f"shap_{name}") <= lowest + TOLERANCE, F.lit(name)) for name in names])
    return F.when(lowest < -TOLERANCE, first)
