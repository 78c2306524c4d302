"""Turning a raw anomaly score into a shifted score, a flag, a 0-100 risk score and a band."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numeric import round2
from riskloom.operators.quantiles import counted_quantile, exact_quantile, exact_quantiles


@dataclass(frozen=True)
class Calibration:
    """Batch-level constants: the contamination threshold and the range of shifted scores."""

    threshold: float
    low: float | None
    high: float | None

    @classmethod
    def fit(cls, df: DataFrame, raw: str, contamination: float) -> "Calibration":
        q, _ = exact_quantile(df, raw, contamination)
        row = df.agg(F.min(raw).alias("lo"), F.max(raw).alias("hi")).first()
        if q is None:
            return cls(0.0, None, None)
        # min and max of (raw - q) equal (min raw - q) and (max raw - q): rounded subtraction is monotone.
        return cls(q, row["lo"] - q, row["hi"] - q)

    @classmethod
    def of_counts(cls, counts: dict[float, int], contamination: float) -> "Calibration":
        """The same constants for a batch with few different scores, known with their counts."""
        if not counts:
            return cls(0.0, None, None)
        q = counted_quantile(counts, contamination)
        return cls(q, min(counts) - q, max(counts) - q)

    def score(self, raw: str) -> Column:
        return F.col(raw) - F.lit(self.threshold)

    def risk_score(self, shifted: Column) -> Column:
        """``(1 - (s - min) / (max - min)) * 100`` rounded to 2 decimals; null when max = min."""
        if self.low is None or self.high is None or self.high == self.low:
            return F.lit(None).cast("double")
        span = F.lit(self.high) - F.lit(self.low)
        return round2((F.lit(1.0) - (shifted - F.lit(self.low)) / span) * F.lit(100.0))


def anomaly_flag(score: Column) -> Column:
    """-1 below zero (anomalous), else 1."""
    return F.when(score < F.lit(0.0), F.lit(-1)).otherwise(F.lit(1))


def client_risk_band(risk: Column) -> Column:
    """[0, 20] Low, (20, 60] Medium, above 60 High; null stays null."""
    return (
        F.when(risk.isNull(), F.lit(None).cast("string"))
        .when(risk <= F.lit(20.0), F.lit("Low Risk"))
        .when(risk <= F.lit(60.0), F.lit("Medium Risk"))
        .otherwise(F.lit("High Risk"))
    )


def tx_risk_category(flag_col: Column) -> Column:
    return F.when(flag_col == F.lit(1), F.lit("Normal")).when(flag_col == F.lit(-1), F.lit("Suspicious"))


def calibrate(df: DataFrame, raw: str, contamination: float, cal: Calibration | None = None) -> tuple[DataFrame, Calibration]:
    """Add ``ml_anomaly_score``, ``ml_anomaly_flag`` and ``ml_risk_score`` to a scored batch."""
    cal = cal or Calibration.fit(df, raw, contamination)
    out = (
        df.withColumn("ml_anomaly_score", cal.score(raw))
        .withColumn("ml_anomaly_flag", anomaly_flag(F.col("ml_anomaly_score")))
        .withColumn("ml_risk_score", cal.risk_score(F.col("ml_anomaly_score")))
    )
    return out, cal


def client_stand_in_score() -> Column:
    """A deterministic stand-in for the forest's raw client score, used to check calibration."""
    return -(
        F.lit(10) * F.col("kyc_status_encoded")
        + F.col("cross_border_count")
        + F.lit(5) * F.col("high_risk_cross_border_count")
        + F.lit(3) * F.col("failed_transaction_count")
        + F.lit(100)
        - F.col("client_country_aml_score")
    ).cast("double") / F.lit(256.0)


def tx_stand_in_score() -> Column:
    """A deterministic stand-in for the forest's raw transaction score."""
    a = F.coalesce(F.col("transaction_amount"), F.lit(0.0))
    return -(a + F.lit(8000.0) * F.col("cross_border_to_high_risk")) / F.lit(65536.0)


def tx_anomaly_reason(flag_col: str = "ml_anomaly_flag") -> Column:
    """``None`` for normal rows, else the names of the set features in feature order."""
    names = ["large_tx_flag", "dest_high_risk", "cross_border_to_high_risk", "very_large_withdrawal_flag"]
    parts = [F.when(F.col(n) == F.lit(1), F.lit(n)) for n in names]
    return F.when(F.col(flag_col) == F.lit(1), F.lit("None")).otherwise(F.concat_ws(", ", *parts))


def caught_by_rate(scored: DataFrame, raw: str, bad: Column, good: Column, rates: list[float]) -> DataFrame:
    """How many labelled rows each of the rising contamination ``rates`` flags, with precision and recall.

    A rate flags the rows whose score is below that quantile of all scores. Each row is counted at the first rate
    that flags it, so the table is read once for all rates. Rows that are neither ``bad`` nor ``good`` have no label.
    """
    spark = scored.sparkSession
    thresholds, _ = exact_quantiles(scored, raw, rates)
    unflagging = F.filter(F.array(*[F.lit(t).cast("double") for t in thresholds]), lambda t: t <= F.col(raw))
    counts = scored.groupBy(F.size(unflagging).alias("first")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(bad).alias("bad"), F.count_if(good).alias("good")
    )
    # A row without clients keeps every rate in the result, even for an empty table.
    counts = counts.unionByName(spark.createDataFrame([(len(rates), 0, 0, 0)], "first int, n long, bad long, good long"))
    by_rate = counts.select("*", F.posexplode(F.array(*[F.lit(rate) for rate in rates])).alias("place", "contamination"))
    flagged = F.col("first") <= F.col("place")
    sums = by_rate.groupBy("contamination").agg(
        *[F.sum(F.when(flagged, F.col(name)).otherwise(0)).alias(f"n_flagged{end}") for name, end in (("n", ""), ("bad", "_bad"), ("good", "_good"))],
        F.sum("bad").alias("all_bad"),
    )
    caught = F.col("n_flagged_bad")
    return sums.select(
        "contamination",
        "n_flagged",
        "n_flagged_bad",
        "n_flagged_good",
        (caught / F.nullif(caught + F.col("n_flagged_good"), F.lit(0))).alias("precision"),
        (caught / F.nullif("all_bad", F.lit(0))).alias("recall"),
    )
