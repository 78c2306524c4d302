"""Scores at past dates against runs that only get what was known then."""

import datetime as dt
from dataclasses import replace

from pyspark.sql import functions as F

from riskloom.functions.text import iso_date
from riskloom.operators import features, history
from riskloom.operators.enrich import ENRICHED_CLIENT_COLUMNS
from riskloom.plans import jobs
from riskloom.plans.run import RiskRun
from riskloom.settings import TREND_DATES
from riskloom.sources.tables import RawTables, TableStore
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def test_each_date_equals_a_run_on_what_was_known(spark):
    folder = data_dir("sf0.001")
    raw = RawTables.load(spark, folder)
    trend = jobs.client_risk_trend(spark, folder).cache()
    for as_of in TREND_DATES:
        start = dt.datetime.combine(as_of, dt.time(), dt.timezone.utc)
        uploaded = iso_date("upload_date")
        known = replace(
            raw,
            account_txns=raw.account_txns.filter(F.col("ingested_at") < F.lit(start)),
            kyc_documents=raw.kyc_documents.filter(uploaded.isNull() | (uploaded < F.lit(as_of))),
        )
        run = RiskRun(spark, folder, as_of=as_of, raw=known, store=TableStore.fresh(spark, "known"))
        columns = ["client_id", "total_risk_score"]
        got = trend.filter(F.col("as_of") == F.lit(as_of)).select(columns)
        assert_same_rows(got.collect(), run.client_rule_summary.select(columns).collect(), columns, ["client_id"])
        enriched = history.enriched_clients_at(raw, run.countries, [as_of]).select(ENRICHED_CLIENT_COLUMNS)
        assert_same_rows(enriched.collect(), run.enriched_clients.collect(), ENRICHED_CLIENT_COLUMNS, ["client_id"])


def test_changes_and_equal_features(spark):
    folder = data_dir("sf0.001")
    trend = jobs.client_risk_trend(spark, folder).cache()
    by_client = {}
    for row in trend.orderBy("as_of").collect():
        by_client.setdefault(row.client_id, []).append(row)
    for rows in by_client.values():
        assert [row.as_of for row in rows] == list(TREND_DATES)
        assert rows[0].rule_score_change is None and rows[0].ml_risk_change is None
        for before, after in zip(rows, rows[1:]):
            assert abs(after.rule_score_change - (after.total_risk_score - before.total_risk_score)) < 0.0051
            assert abs(after.ml_risk_change - (after.ml_risk_score - before.ml_risk_score)) < 0.0051
    run = RiskRun(spark, folder)
    at_dates = history.enriched_clients_at(run.raw, run.countries, list(TREND_DATES))
    vectors = at_dates.select("client_id", "as_of", *[c.alias(n) for n, c in features.client_feature_columns().items()])
    scores = vectors.join(trend.select("client_id", "as_of", "ml_anomaly_score"), ["client_id", "as_of"])
    assert scores.groupBy(*features.CLIENT_FEATURES).agg(F.countDistinct("ml_anomaly_score").alias("n")).filter("n > 1").isEmpty()


def test_versions_count_until_they_are_replaced(spark):
    """Made-up feed: a correction between two dates, one exactly at the start of a date, and a re-delivery."""
    at = lambda day, hour=0: dt.datetime(2026, 11, day, hour, tzinfo=dt.timezone.utc)
    rows = [(1, 7, "10", at(1)), (1, 7, "20", at(5)), (2, 8, "30", at(1)), (2, 8, "40", at(10)), (3, 9, "50", at(2)), (3, 9, "50", at(2))]
    feed = spark.createDataFrame(rows, "transaction_id long, client_id long, transaction_amount string, ingested_at timestamp")
    for name in ("transaction_date", "transaction_type", "status", "origin_country", "destination_country"):
        feed = feed.withColumn(name, F.lit(None).cast("string"))
    dates = [dt.date(2026, 11, 1), dt.date(2026, 11, 3), dt.date(2026, 11, 10)]
    got = history.transactions_at(feed, dates).select("client_id.as_of", "transaction_id", "transaction_amount")
    assert {(r[0].day, r[1], r[2]) for r in got.collect()} == {
        (3, 1, "10"), (10, 1, "20"), (3, 2, "30"), (10, 2, "30"), (3, 3, "50"), (10, 3, "50"),
    }
    assert got.count() == 6
