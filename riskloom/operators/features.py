"""Numeric features of the anomaly models and their standardization."""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import settings
from riskloom.functions.numeric import flag
from riskloom.operators.iforest import ForestModel, raw_scores

CLIENT_FEATURES = [
    "kyc_status_encoded",
    "cross_border_count",
    "high_risk_cross_border_count",
    "failed_transaction_count",
    "client_country_aml_score",
]
TX_FEATURES = ["large_tx_flag", "dest_high_risk", "cross_border_to_high_risk", "very_large_withdrawal_flag"]


def kyc_status_encoded(c: str = "kyc_status") -> F.Column:
    """Fixed codes: Verified 0, Pending 1, Under Review 2, anything else (or null) 1."""
    s = F.col(c)
    return (
        F.when(s == F.lit("Verified"), F.lit(0))
        .when(s == F.lit("Under Review"), F.lit(2))
        .otherwise(F.lit(1))
    )


def client_feature_columns() -> dict[str, F.Column]:
    """The five client features over enriched client columns, nulls as 0."""
    return {
        "kyc_status_encoded": kyc_status_encoded(),
        "cross_border_count": F.coalesce(F.col("cross_border_count"), F.lit(0)).cast("long"),
        "high_risk_cross_border_count": F.coalesce(F.col("high_risk_cross_border_count"), F.lit(0)).cast("long"),
        "failed_transaction_count": F.coalesce(F.col("failed_transaction_count"), F.lit(0)).cast("long"),
        "client_country_aml_score": F.coalesce(F.col("client_country_aml_score"), F.lit(0)).cast("int"),
    }


def client_features(enriched_clients: DataFrame) -> DataFrame:
    """One row per client: its id and the five features."""
    return enriched_clients.select("client_id", *[c.alias(n) for n, c in client_feature_columns().items()])


def tx_feature_columns() -> dict[str, F.Column]:
    """The four binary transaction features; a null comparison gives 0."""
    amt = F.col("transaction_amount")
    large = amt > F.lit(settings.LARGE_AMOUNT)
    return {
        "large_tx_flag": flag(large),
        "dest_high_risk": flag(F.col("destination_country").isin(*settings.RESTRICTED_COUNTRIES)),
        "cross_border_to_high_risk": flag(F.col("cross_border_to_high_risk") == F.lit(1)),
        "very_large_withdrawal_flag": flag(large & (F.col("transaction_type") == F.lit("Withdrawal"))),
    }


def tx_features(enriched_txns: DataFrame) -> DataFrame:
    """One row per transaction: its id and the four flags."""
    return enriched_txns.select("transaction_id", *[c.alias(n) for n, c in tx_feature_columns().items()])


@dataclass(frozen=True)
class ScalerStats:
    """Per-feature mean and population standard deviation of one batch."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    sds: tuple[float, ...]

    @classmethod
    def fit(cls, df: DataFrame, features: list[str]) -> "ScalerStats":
        """One global aggregate (two numbers per feature), partial-aggregated on every task."""
        aggs = []
        for f in features:
            aggs += [F.avg(F.col(f).cast("double")).alias(f"m_{f}"), F.stddev_pop(F.col(f).cast("double")).alias(f"s_{f}")]
        row = df.agg(*aggs).first()
        means = tuple(float(row[f"m_{f}"] or 0.0) for f in features)
        sds = tuple(float(row[f"s_{f}"] or 0.0) for f in features)
        return cls(tuple(features), means, sds)

    @classmethod
    def of_counts(cls, features: list[str], vectors: np.ndarray, counts: np.ndarray) -> "ScalerStats":
        """The same numbers for a batch known by its distinct vectors and their counts."""
        weights = counts / max(1, counts.sum())
        means = weights @ vectors
        sds = np.sqrt(weights @ (vectors - means) ** 2)
        return cls(tuple(features), tuple(means.tolist()), tuple(sds.tolist()))

    def scaled(self, vectors: np.ndarray) -> np.ndarray:
        """What :meth:`columns` computes, for vectors on the driver."""
        sds = np.array(self.sds)
        return np.where(sds == 0, 0.0, (vectors - np.array(self.means)) / np.where(sds == 0, 1.0, sds))

    def to_frame(self, spark) -> DataFrame:
        rows = [(f, m, s) for f, m, s in zip(self.features, self.means, self.sds)]
        return spark.createDataFrame(rows, "feature string, mean double, sd double")

    @classmethod
    def from_frame(cls, df: DataFrame, features: list[str]) -> "ScalerStats":
        got = {r.feature: (r.mean, r.sd) for r in df.collect()}
        return cls(tuple(features), tuple(got[f][0] for f in features), tuple(got[f][1] for f in features))

    def columns(self, prefix: str = "z_") -> list[F.Column]:
        """``(x - mean) / sd``; a constant feature (sd 0) gives 0."""
        out = []
        for f, m, s in zip(self.features, self.means, self.sds):
            x = F.col(f).cast("double")
            z = F.lit(0.0) if s == 0.0 else (x - F.lit(m)) / F.lit(s)
            out.append(z.alias(prefix + f))
        return out

    def transform(self, df: DataFrame, keys: list[str], prefix: str = "z_") -> DataFrame:
        return df.select(*keys, *self.columns(prefix))


def flag_scores(spark: SparkSession, scaler: ScalerStats, model: ForestModel) -> DataFrame:
    """The forest's ``raw_score`` of all sixteen combinations of the transaction flags."""
    vectors = list(itertools.product((0, 1), repeat=len(TX_FEATURES)))
    scores = raw_scores(model.arrays(), scaler.scaled(np.array(vectors, float))).tolist()
    schema = ", ".join(f"{name} int" for name in TX_FEATURES) + ", raw_score double"
    return spark.createDataFrame([(*vector, score) for vector, score in zip(vectors, scores)], schema)
