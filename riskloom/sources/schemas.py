"""Declared schemas of the raw extracts. Tables are never read with an inferred schema.

Dates and amounts of the extracts arrive as text, the way they sit in the source CSV files;
typing them is the job of :mod:`riskloom.operators.typed`.
"""

from __future__ import annotations

from pyspark.sql import types as T

KYC_CLIENTS = T.StructType(
    [
        T.StructField("client_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("date_of_birth", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("country", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("registration_date", T.StringType()),
        T.StructField("kyc_status", T.StringType()),
        T.StructField("customer_type", T.StringType()),
    ]
)

KYC_DOCUMENTS = T.StructType(
    [
        T.StructField("document_id", T.LongType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("document_type", T.StringType()),
        T.StructField("verification_status", T.StringType()),
        T.StructField("upload_date", T.StringType()),
    ]
)

ACCOUNT_TXNS = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("transaction_amount", T.StringType()),
        T.StructField("transaction_date", T.StringType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("origin_country", T.StringType()),
        T.StructField("destination_country", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("memo", T.StringType()),
        T.StructField("counterparty_ref", T.StringType()),
    ]
)

COUNTRY_RISK = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("risk_level", T.StringType()),
        T.StructField("aml_compliance_score", T.IntegerType()),
    ]
)

COMPLIANCE_RULES = T.StructType(
    [
        T.StructField("rule_id", T.IntegerType()),
        T.StructField("rule_name", T.StringType()),
        T.StructField("rule_description", T.StringType()),
        T.StructField("rule_condition", T.StringType()),
        T.StructField("risk_weight", T.DoubleType()),
        T.StructField("active", T.BooleanType()),
    ]
)

RAW = {
    "kyc_clients": KYC_CLIENTS,
    "kyc_documents": KYC_DOCUMENTS,
    "account_txns": ACCOUNT_TXNS,
    "country_risk": COUNTRY_RISK,
    "compliance_rules": COMPLIANCE_RULES,
}

# Schema of the client rule summary, used to read its CSV export back.
CLIENT_RULE_SUMMARY = T.StructType(
    [
        T.StructField("client_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("kyc_status", T.StringType()),
        T.StructField("total_risk_score", T.DoubleType()),
        T.StructField("triggered_rules", T.StringType()),
    ]
)
