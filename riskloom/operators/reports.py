"""Risk reports: rule and model scores side by side, and the suspicious-transaction filter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CLIENT_REPORT_COLUMNS = [
    "client_id",
    "name",
    "country",
    "kyc_status",
    "risk_score_from_business_rules",
    "ml_anomaly_score",
    "ml_anomaly_flag",
    "ml_risk_score",
    "ml_risk_category",
    "triggered_rules",
]

TX_REPORT_COLUMNS = [
    "transaction_id",
    "client_id",
    "transaction_amount",
    "transaction_type",
    "transaction_score_from_business_rules",
    "ml_anomaly_flag",
    "ml_anomaly_score",
    "ml_risk_score",
    "ml_risk_category",
    "reason",
    "triggered_rules",
]


def none_to_null(c: Column, also_empty: bool = False) -> Column:
    """The explanation text with the placeholder ``None`` (and optionally '') as null."""
    bad = c == F.lit("None")
    if also_empty:
        bad = bad | (c == F.lit(""))
    return F.when(bad, F.lit(None).cast("string")).otherwise(c)


def client_report(scored: DataFrame) -> DataFrame:
    """Client report from a frame carrying rule and model columns for every client."""
    return scored.select(
        "client_id",
        "name",
        "country",
        "kyc_status",
        F.col("total_risk_score").alias("risk_score_from_business_rules"),
        "ml_anomaly_score",
        "ml_anomaly_flag",
        "ml_risk_score",
        "ml_risk_category",
        none_to_null(F.col("triggered_rules")).alias("triggered_rules"),
    )


def tx_report(scored: DataFrame) -> DataFrame:
    """Transaction scores before filtering, from a frame carrying rule and model columns."""
    return scored.select(
        "transaction_id",
        "client_id",
        "transaction_amount",
        "transaction_type",
        F.col("transaction_risk_score").alias("transaction_score_from_business_rules"),
        "ml_anomaly_flag",
        "ml_anomaly_score",
        "ml_risk_score",
        "ml_risk_category",
        none_to_null(F.col("reason"), also_empty=True).alias("reason"),
        none_to_null(F.col("triggered_rules")).alias("triggered_rules"),
    )


def dropped_by_suspicious_filter() -> Column:
    """Normal by the model and scoring exactly 0.0 by the rules; null scores or categories are kept."""
    return F.coalesce(
        (F.col("ml_risk_category") == F.lit("Normal")) & (F.col("transaction_score_from_business_rules") == F.lit(0.0)),
        F.lit(False),
    )


def suspicious_transactions(combined: DataFrame) -> DataFrame:
    return combined.filter(~dropped_by_suspicious_filter())


def suspicious_filter_counts(combined: DataFrame) -> DataFrame:
    """Rows before the filter, kept and dropped, in one aggregate pass."""
    dropped = dropped_by_suspicious_filter()
    return combined.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(~dropped).alias("rows_kept"),
        F.count_if(dropped).alias("rows_dropped"),
    )
