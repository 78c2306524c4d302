"""Typed-layer invariants on the odd tables (nulls, repeated rows and repeated keys)."""

import pytest
from pyspark.sql import functions as F

from riskloom.operators.dims import CountryLookup
from riskloom.operators.typed import typed_clients, typed_documents, typed_transactions
from riskloom.sources.tables import RawTables
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def raw(spark):
    return RawTables.load(spark, data_dir("odd"))


def test_one_current_version_per_transaction(spark, raw):
    countries = CountryLookup.build(raw.country_risk)
    t = typed_transactions(raw.account_txns, countries)
    ids = raw.account_txns.select("transaction_id").distinct().count()
    assert t.count() == ids == t.select("transaction_id").distinct().count()
    latest = raw.account_txns.groupBy("transaction_id").agg(F.max("ingested_at").alias("m"))
    assert t.join(latest, "transaction_id").filter(F.col("ingested_at") != F.col("m")).count() == 0
    again = typed_transactions(raw.account_txns.repartition(13, "client_id"), countries)
    assert sorted(again.collect()) == sorted(t.collect())


def test_clients_and_documents(spark, raw):
    countries = CountryLookup.build(raw.country_risk)
    c = typed_clients(raw.kyc_clients, countries)
    assert c.count() == raw.kyc_clients.select("client_id").distinct().count()
    assert c.filter(F.col("kyc_status").isNotNull() & ~F.col("kyc_status").isin("Verified", "Pending", "Under Review")).count() == 0
    d = typed_documents(raw.kyc_documents)
    assert d.count() == raw.kyc_documents.count()
    per_owner = d.filter(F.col("client_id").isNotNull()).groupBy("client_id").agg(F.count_if("is_record").alias("r"))
    assert per_owner.filter("r != 1").count() == 0
    assert d.filter(F.col("client_id").isNull() & F.col("is_record")).count() == 0
