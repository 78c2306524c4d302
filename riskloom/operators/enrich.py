"""Enrichment: transaction facts, per-client activity, and the enriched client and transaction tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom import settings
from riskloom.functions.dates import days_until
from riskloom.functions.joins import salted_left_join
from riskloom.functions.numeric import exact_avg, exact_stddev, exact_sum, round2
from riskloom.operators.dims import CountryLookup

ENRICHED_TRANSACTION_COLUMNS = [
    "transaction_id",
    "client_id",
    "transaction_amount",
    "transaction_date",
    "transaction_type",
    "status",
    "origin_country",
    "destination_country",
    "name",
    "country",
    "age",
    "kyc_status",
    "customer_type",
    "registration_date",
    "origin_risk_level",
    "origin_aml_score",
    "destination_risk_level",
    "destination_aml_score",
    "document_type",
    "doc_verification_status",
    "doc_upload_date",
    "days_since_transaction",
    "days_since_registration",
    "is_cross_border",
    "cross_border_to_high_risk",
]

AGGREGATE_COLUMNS = [
    "total_transactions",
    "total_amount",
    "avg_amount",
    "max_amount",
    "min_amount",
    "amount_std",
    "cross_border_count",
    "high_risk_cross_border_count",
    "failed_transaction_count",
]

RECENT_COLUMNS = ["tx_last_7", "tx_last_30", "large_tx_last_7_days"]
WINDOWED_COLUMNS = ["failed_last_30", "cross_border_last_90", "high_risk_cross_border_last_90"]

ENRICHED_CLIENT_COLUMNS = [
    "client_id",
    "name",
    "date_of_birth",
    "age",
    "country",
    "email",
    "registration_date",
    "kyc_status",
    "customer_type",
    *AGGREGATE_COLUMNS,
    "country_orig",
    "client_country_risk_level",
    "client_country_aml_score",
    "doc_verification_status",
    *RECENT_COLUMNS,
]


def transaction_facts(typed_txns: DataFrame, countries: CountryLookup, as_of: dt.date | F.Column) -> DataFrame:
    """Typed transactions with both countries' risk, the day offset and the border flags.

    ``as_of`` is one date, or a column if it differs between rows.

    Everything here is row-local plus two broadcast lookups into the country dimension (none
    when the typed rows already carry the risk columns), so it runs map-side with no shuffle.
    """
    t = typed_txns
    if "origin_risk_level" not in t.columns:
        t = countries.attach(t, "origin_country", risk_level="origin_risk_level", aml_score="origin_aml_score")
        t = countries.attach(
            t, "destination_country", risk_level="destination_risk_level", aml_score="destination_aml_score"
        )
    o, d = F.col("origin_country"), F.col("destination_country")
    is_cb = F.when(o.isNotNull() & d.isNotNull() & (o == d), F.lit(0)).otherwise(F.lit(1))
    return (
        t.withColumn("days_since_transaction", days_until(as_of, "transaction_date"))
        .withColumn("is_cross_border", is_cb)
        .withColumn(
            "cross_border_to_high_risk",
            F.when(
                (F.col("is_cross_border") == 1) & (F.col("destination_risk_level") == F.lit("High")), F.lit(1)
            ).otherwise(F.lit(0)),
        )
    )


def client_activity(facts: DataFrame) -> DataFrame:
    """All per-client activity measures in one grouped aggregate over the transaction facts.

    Every measure is a partial-aggregatable function (count, sum, min, max, variance), so
    each map task pre-combines its rows and a client holding a third of all transactions
    still reaches its reducer as one partial row per map task.
    """
    amt = F.col("transaction_amount")
    days = F.col("days_since_transaction")
    failed = F.col("status") == F.lit("Failed")
    large = amt > F.lit(settings.LARGE_AMOUNT)

    def within(n: int) -> F.Column:
        return days.isNotNull() & (days <= F.lit(n))

    return (
        facts.filter(F.col("client_id").isNotNull())
        .groupBy("client_id")
        .agg(
            F.count(F.lit(1)).alias("total_transactions"),
            round2(F.coalesce(exact_sum(amt), F.lit(0.0))).alias("total_amount"),
            round2(exact_avg(amt)).alias("avg_amount"),
            round2(F.max(amt)).alias("max_amount"),
            round2(F.min(amt)).alias("min_amount"),
            round2(exact_stddev(amt)).alias("amount_std"),
            F.sum("is_cross_border").cast("long").alias("cross_border_count"),
            F.sum("cross_border_to_high_risk").cast("long").alias("high_risk_cross_border_count"),
            F.count_if(failed).alias("failed_transaction_count"),
            F.count_if(within(7)).alias("tx_last_7"),
            F.count_if(within(30)).alias("tx_last_30"),
            F.count_if(within(7) & large).alias("large_tx_last_7_days"),
            F.count_if(within(30) & failed).alias("failed_last_30"),
            F.count_if(within(90) & (F.col("is_cross_border") == 1)).alias("cross_border_last_90"),
            F.count_if(within(90) & (F.col("cross_border_to_high_risk") == 1)).alias(
                "high_risk_cross_border_last_90"
            ),
        )
    )


def client_aggregates(activity: DataFrame) -> DataFrame:
    """The nine activity aggregates per client that has transactions."""
    return activity.select("client_id", *AGGREGATE_COLUMNS)


def client_profile(typed_clients: DataFrame, doc_record: DataFrame) -> DataFrame:
    """Client attributes and document of record, one row per client: the join side of the facts."""
    return typed_clients.select(
        "client_id", "name", "country", "age", "kyc_status", "customer_type", "registration_date"
    ).join(
        doc_record.select("client_id", "document_type", "doc_verification_status", "doc_upload_date"),
        "client_id",
        "left",
    )


def enriched_transactions(
    facts: DataFrame, profile: DataFrame, hot_clients: list, as_of: dt.date, keep: list[str] | None = None
) -> DataFrame:
    """Every current transaction with its client, both countries' risk and the document of record.

    Unknown or null clients keep their row with null client columns. Clients in
    ``hot_clients`` are salted (see :func:`salted_left_join`). ``keep`` names fact columns
    to carry after the enriched ones.
    """
    joined = salted_left_join(facts, profile, "client_id", hot_clients, ["transaction_id"])
    return joined.withColumn("days_since_registration", days_until(as_of, "registration_date")).select(
        *ENRICHED_TRANSACTION_COLUMNS, *(keep or [])
    )


def enriched_clients(
    typed_clients: DataFrame, activity: DataFrame, countries: CountryLookup, doc_record: DataFrame
) -> DataFrame:
    """Every client with activity aggregates (zero when absent), country risk, document status
    and recent counts. Clients without transactions are kept."""
    c = typed_clients.join(activity.select("client_id", *AGGREGATE_COLUMNS, *RECENT_COLUMNS), "client_id", "left")
    c = c.fillna(0, subset=AGGREGATE_COLUMNS + RECENT_COLUMNS)
    c = countries.attach(
        c,
        "country",
        matched_name="country_orig",
        risk_level="client_country_risk_level",
        aml_score="client_country_aml_score",
    )
    c = c.join(doc_record.select("client_id", "doc_verification_status"), "client_id", "left")
    return c.select(*ENRICHED_CLIENT_COLUMNS)


def windowed_risk_counts(enriched_clients_df: DataFrame, activity: DataFrame) -> DataFrame:
    """Failures in the last 30 days and border crossings in the last 90, zero when none."""
    return (
        enriched_clients_df.select("client_id")
        .join(activity.select("client_id", *WINDOWED_COLUMNS), "client_id", "left")
        .fillna(0, subset=WINDOWED_COLUMNS)
    )
