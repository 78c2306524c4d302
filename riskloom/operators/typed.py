"""Typed, de-duplicated views of the raw extracts.

Bad values never drop a row: only the unusable field becomes null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom import settings
from riskloom.functions.text import canonical, clean, iso_date, plain_decimal
from riskloom.operators.dims import CountryLookup

TYPED_TRANSACTION_COLUMNS = [
    "transaction_id",
    "client_id",
    "transaction_amount",
    "transaction_date",
    "transaction_type",
    "status",
    "origin_country",
    "destination_country",
    "ingested_at",
]


def latest_versions(raw: DataFrame, key: str, order: list[str], columns: list[str]) -> DataFrame:
    """One row per ``key``: the row whose ``order`` columns are greatest.

    Written as a grouped ``max`` over a struct, so Spark combines map-side before the
    shuffle (re-deliveries collapse early) and no task ever sorts a whole key group.
    Remaining columns break exact ties deterministically.
    """
    rest = [c for c in columns if c != key and c not in order]
    return (
        raw.groupBy(key)
        .agg(F.max(F.struct(*order, *rest)).alias("__v"))
        .select(key, *[F.col(f"__v.{c}").alias(c) for c in columns if c != key])
        .select(*columns)
    )


def typed_transactions(account_txns: DataFrame, countries: CountryLookup) -> DataFrame:
    """Current version of every transaction, with amounts, dates and enumerations typed.

    The current version is the row with the latest ``ingested_at`` (the greatest status text
    should two versions tie); exact re-deliveries count once. Countries are standardized to
    the dimension's canonical spelling when they match it ignoring case.
    """
    raw_cols = [
        "transaction_id",
        "client_id",
        "transaction_amount",
        "transaction_date",
        "transaction_type",
        "status",
        "origin_country",
        "destination_country",
        "ingested_at",
    ]
    current = latest_versions(account_txns, "transaction_id", ["ingested_at", "status"], raw_cols)
    return type_transactions(current, countries)


RISK_COLUMNS = ["origin_risk_level", "origin_aml_score", "destination_risk_level", "destination_aml_score"]


def type_transactions(
    current: DataFrame, countries: CountryLookup, with_risk: bool = False, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Type rows that are already one current version per transaction (no shuffle).

    With ``with_risk`` the same two country lookups also return both countries' risk level and
    AML score, which :func:`riskloom.operators.enrich.transaction_facts` then reuses. ``keep`` names
    more columns to carry along.
    """
    typed = current.select(
        "transaction_id",
        "client_id",
        plain_decimal("transaction_amount").alias("transaction_amount"),
        iso_date("transaction_date").alias("transaction_date"),
        canonical("transaction_type", settings.TRANSACTION_TYPES).alias("transaction_type"),
        canonical("status", settings.TRANSACTION_STATUSES).alias("status"),
        F.col("origin_country").alias("__origin_raw"),
        F.col("destination_country").alias("__dest_raw"),
        "ingested_at",
        *keep,
    )
    typed = countries.attach(
        typed,
        "__origin_raw",
        standardized="origin_country",
        risk_level="origin_risk_level" if with_risk else None,
        aml_score="origin_aml_score" if with_risk else None,
    )
    typed = countries.attach(
        typed,
        "__dest_raw",
        standardized="destination_country",
        risk_level="destination_risk_level" if with_risk else None,
        aml_score="destination_aml_score" if with_risk else None,
    )
    return typed.select(*TYPED_TRANSACTION_COLUMNS, *(RISK_COLUMNS if with_risk else []), *keep)


CLIENT_COLUMNS = [
    "client_id",
    "name",
    "date_of_birth",
    "age",
    "country",
    "email",
    "registration_date",
    "kyc_status",
    "customer_type",
]


def typed_clients(kyc_clients: DataFrame, countries: CountryLookup) -> DataFrame:
    """One typed, standardized row per client of the master extract.

    Repeated rows of a client are copies and count once (the greatest row is kept, so the
    result is deterministic even if they were not).
    """
    one = latest_versions(kyc_clients, "client_id", [], CLIENT_COLUMNS)
    typed = one.select(
        "client_id",
        clean("name").alias("name"),
        iso_date("date_of_birth").alias("date_of_birth"),
        "age",
        F.col("country").alias("__country_raw"),
        clean("email").alias("email"),
        iso_date("registration_date").alias("registration_date"),
        canonical("kyc_status", settings.KYC_STATUSES).alias("kyc_status"),
        canonical("customer_type", settings.CUSTOMER_TYPES).alias("customer_type"),
    )
    typed = countries.attach(typed, "__country_raw", standardized="country")
    return typed.select(*CLIENT_COLUMNS)


def typed_documents(kyc_documents: DataFrame) -> DataFrame:
    """Typed identity documents with ``is_record`` marking each client's document of record.

    The record is the latest upload (null dates count as earliest), ties going to the highest
    document_id. Documents without an owner are never a record. Clients hold a handful of
    documents at most, so a window per client is a cheap, skew-free sort.
    """
    typed = kyc_documents.select(
        "document_id",
        "client_id",
        canonical("document_type", settings.DOCUMENT_TYPES).alias("document_type"),
        canonical("verification_status", settings.VERIFICATION_STATUSES).alias("verification_status"),
        iso_date("upload_date").alias("upload_date"),
    )
    owned = typed.filter(F.col("client_id").isNotNull())
    w = Window.partitionBy("client_id").orderBy(
        F.col("upload_date").desc_nulls_last(), F.col("document_id").desc()
    )
    owned = owned.withColumn("is_record", F.row_number().over(w) == F.lit(1))
    orphan = typed.filter(F.col("client_id").isNull()).withColumn("is_record", F.lit(False))
    return owned.unionByName(orphan)


def document_of_record(typed_docs: DataFrame) -> DataFrame:
    """The single document of record per client: at most one row per client_id."""
    return typed_docs.filter(F.col("is_record")).select(
        "client_id",
        "document_id",
        "document_type",
        F.col("verification_status").alias("doc_verification_status"),
        F.col("upload_date").alias("doc_upload_date"),
    )
