"""Unusual amount texts become null or count as they are; they never stop a job or drop a row."""

import os
import shutil
import statistics

import pytest
from pyspark.sql import functions as F

from riskloom.functions.numeric import exact_stddev
from riskloom.operators.rules import RuleConditionError
from riskloom.plans import jobs
from tests.conftest import data_dir

ODD_AMOUNTS = ["123\u0085", "123 ", "9" * 26, "9" * 30, "1" + "0" * 400]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    source, target = data_dir("sf0.001"), tmp_path_factory.mktemp("amounts")
    for table in ("kyc_clients", "kyc_documents", "country_risk", "compliance_rules"):
        shutil.copy(os.path.join(source, f"{table}.parquet"), target / f"{table}.parquet")
    txns = spark.read.parquet(os.path.join(source, "account_txns.parquet"))
    client = txns.filter("client_id is not null").first().client_id
    # Made-up deliveries: one transaction for each odd amount.
    odd = txns.filter("client_id is not null").limit(1).withColumn("amount", F.explode(F.array(*map(F.lit, ODD_AMOUNTS))))
    odd = odd.withColumn("transaction_amount", F.col("amount")).withColumn("transaction_id", -F.xxhash64("amount"))
    txns.unionByName(odd.drop("amount")).write.parquet(str(target / "account_txns.parquet"))
    return str(target), client


def test_odd_amounts_pass_through(spark, folder):
    path, client = folder
    before = jobs.typed_transactions(spark, data_dir("sf0.001")).count()
    assert jobs.typed_transactions(spark, path).count() == before + len(ODD_AMOUNTS)
    row = jobs.client_aggregates(spark, path).filter(F.col("client_id") == client).first()
    assert row.total_amount >= 1e30
    daily = jobs.daily_transaction_volume(spark, path).agg(F.sum("n_transactions")).first()[0]
    assert daily == jobs.daily_transaction_volume(spark, data_dir("sf0.001")).agg(F.sum("n_transactions")).first()[0] + len(ODD_AMOUNTS)


@pytest.mark.parametrize("rule", [4, 1])
def test_rule_with_unknown_column_fails(spark, tmp_path, rule):
    for table in ("kyc_clients", "kyc_documents", "country_risk", "account_txns"):
        shutil.copy(os.path.join(data_dir("sf0.001"), f"{table}.parquet"), tmp_path / f"{table}.parquet")
    catalog = spark.read.parquet(os.path.join(data_dir("sf0.001"), "compliance_rules.parquet"))
    condition = F.when(F.col("rule_id") == rule, "no_such_column > 1").otherwise(F.col("rule_condition"))
    catalog.withColumn("rule_condition", condition).write.parquet(str(tmp_path / "compliance_rules.parquet"))
    with pytest.raises(RuleConditionError):
        jobs.client_rule_summary(spark, str(tmp_path)).count()


@pytest.mark.parametrize("values", [[1.5], [2500.37] * 5, [0.1, 0.2, 0.4], [50000.01, 50000.02, 50000.02], [3e12, 4e12, None], [None], [1e-5, 9e8]])
def test_deviation_is_exact_and_counts_repeats(spark, values):
    rows = spark.createDataFrame([(v, 1 + i % 2) for i, v in enumerate(values)], "x double, n long")
    present = [v for v in values if v is not None]
    repeated = [v for i, v in enumerate(values) if v is not None for _ in range(1 + i % 2)]
    got = rows.agg(exact_stddev("x"), exact_stddev("x", F.col("n"))).first()
    for found, expected in zip(got, (present, repeated)):
        assert found == (pytest.approx(statistics.stdev(expected), rel=1e-7, abs=1e-4) if len(expected) > 1 else None)
