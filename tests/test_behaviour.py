"""Explanations, circular payments, saved models and review policies, each against a plain version."""

import datetime as dt
import itertools
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators import behaviour, calibrate, drivers, iforest, review
from riskloom.plans import jobs
from riskloom.sources.tables import TableStore
from tests.conftest import data_dir


def test_shapley_values_average_over_all_orders():
    rng = np.random.default_rng(2)
    x = np.round(rng.normal(size=(300, 4)))
    model = iforest.fit_counted(list("abcd"), x, [1] * len(x), n_trees=20, seed=3)
    score = lambda row: iforest.raw_scores(model.arrays(), np.array([row]))[0]
    for row, found in zip(x[:12], drivers.shapley_values(model.arrays(), x)):
        changes = np.zeros(4)
        for order in itertools.permutations(range(4)):
            point = np.zeros(4)
            for feature in order:
                before, point[feature] = score(point), row[feature]
                changes[feature] += (score(point) - before) / 24
        assert np.allclose(found, changes, atol=1e-12)


def test_drivers_add_up_to_the_score(spark):
    rows = jobs.client_anomaly_drivers(spark, data_dir("sf0.001")).collect()
    names = [c for c in rows[0].asDict() if c.startswith("shap_")]
    for r in rows:
        values = [r[c] for c in names]
        assert abs(sum(values) - (r.ml_anomaly_score - r.typical_score)) < 1e-9
        lowest = next((c for c, v in zip(names, values) if v <= min(values) + 1e-9), None) if min(values) < -1e-9 else None
        assert r.main_driver == (lowest and lowest.removeprefix("shap_"))
    assert len({r.typical_score for r in rows}) == 1


def test_round_trips_of_one_busy_client_equal_brute_force(spark):
    rng, start = random.Random(6), dt.date(2026, 12, 1)
    amounts = ["100", "95", "94.99", "95.01", "100.01", "1000", "950", "0.1", "0.095", "19", "20", "-5"]
    kinds = ["Withdrawal", "Transfer", "Deposit", "Investment", None]
    rows = [
        (i, rng.choice([7, 7, 7, 8, None]), rng.choice([None, *[start + dt.timedelta(days=d) for d in range(20)]]), rng.choice(amounts), rng.choice(kinds))
        for i in range(1500)
    ]
    schema = "transaction_id long, client_id long, transaction_date date, amount string, transaction_type string"
    df = spark.createDataFrame(rows, schema).withColumn("transaction_amount", F.col("amount").cast("double"))
    valid = [r for r in rows if r[1] and r[2] and Decimal(r[3]) > 0]
    expected = {}
    for i, client, day, amount, kind in valid:
        back = [
            (d, j, float(a)) for j, c, d, a, k in valid
            if k == "Deposit" and c == client and 1 <= (d - day).days <= 7 and Decimal(amount) * 95 <= Decimal(a) * 100 <= Decimal(amount) * 100
        ]
        if kind in ("Withdrawal", "Transfer") and back:
            expected[i] = min(back)
    found = behaviour.round_trip_payments(df).collect()
    assert len(found) == len(expected) > 100
    assert {r.transaction_id: (r.return_date, r.return_transaction_id, r.return_amount) for r in found} == expected


def test_scores_of_new_transactions_do_not_depend_on_each_other(spark):
    folder, cutoff = data_dir("sf0.001"), dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)
    store = TableStore.fresh(spark, "model")
    jobs.fit_transaction_model(spark, folder, cutoff, store)
    all_new = {r.transaction_id: r for r in jobs.score_new_transactions(spark, folder, cutoff, store).collect()}
    later = jobs.score_new_transactions(spark, folder, cutoff + dt.timedelta(days=20), store).collect()
    assert 0 < len(later) < len(all_new)
    assert all(all_new[r.transaction_id] == r for r in later)
    assert all(0 <= r.ml_risk_score <= 100 for r in all_new.values())
    current = jobs.typed_transactions(spark, folder)
    assert len(all_new) == current.filter(F.col("ingested_at") >= F.lit(cutoff)).count()


def test_policy_backtest(spark):
    folder = data_dir("sf0.001")
    assert jobs.review_policy_backtest(spark, folder, policy=review.Policy()).filter("changed").count() == 0
    today = {r.client_id: r for r in jobs.client_verdicts(spark, folder).collect()}
    documents = {r.client_id: r.doc_verification_status for r in jobs.enriched_clients(spark, folder).collect()}
    rows = jobs.review_policy_backtest(spark, folder).collect()
    assert len(rows) == len(today)
    for r in rows:
        votes = [v.decision for v in today[r.client_id].agent_decisions]
        assert r.current_decision == today[r.client_id].final_decision
        assert r.changed == (r.current_decision != r.proposed_decision)
        score = ((r.ml_risk_score or 0) + 100 / 4.35 * (r.risk_score_from_business_rules or 0)) / 2
        if "REJECT" in votes:
            assert r.proposed_decision == "REJECT"
        elif score > 50 or documents[r.client_id] != "Verified" or votes[0] == "REVIEW":
            assert r.proposed_decision in ("REVIEW", "ESCALATE")
        else:
            assert r.proposed_decision == "APPROVE"


def test_converging_payments_equal_brute_force(spark):
    """Made-up transfers to a few accounts, with amounts on both sides of the limit and fields that are missing."""
    rng = random.Random(4)
    start = dt.date(2026, 12, 1)
    rows = []
    for number in range(500):
        date = None if number % 50 == 0 else start + dt.timedelta(days=rng.randrange(25))
        client = None if number % 60 == 0 else rng.randrange(12)
        amount = rng.choice([0.1, 2500.0, 3333.33, 5000.0, 10000.0, 10000.01, -5.0, None])
        rows.append((rng.randrange(6), client, date, amount, rng.choice(["Transfer", "Transfer", "Deposit"])))
    schema = "account_id long, client_id long, transaction_date date, transaction_amount double, transaction_type string"
    small = [r for r in rows if r[4] == "Transfer" and r[3] and 0 < r[3] <= 10000 and r[1] is not None and r[2]]
    expected = set()
    for account, day in {(r[0], r[2]) for r in small}:
        paid = {}
        for r in small:
            if r[0] == account and 0 <= (day - r[2]).days <= 6:
                paid.setdefault(r[1], []).append(Decimal(str(r[3])))
        kept = [amounts for amounts in paid.values() if sum(amounts) <= 10000]
        total = sum(map(sum, kept))
        if total > 10000:
            expected.add((account, day, len(kept), sum(map(len, kept)), float(total)))
    found = behaviour.converging_payments(spark.createDataFrame(rows, schema)).collect()
    assert expected and {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_rates_catch_what_their_quantiles_say(spark):
    rng = random.Random(6)
    rows = [(round(rng.gauss(0, 1), 1), rng.choice(["Failed", "Verified", "Pending", None])) for _ in range(400)]
    df = spark.createDataFrame(rows, "score double, status string")
    rates = [0.01, 0.2, 0.35, 0.5]
    found = calibrate.caught_by_rate(df, "score", F.col("status") == "Failed", F.col("status") == "Verified", rates).collect()
    all_bad = sum(status == "Failed" for _, status in rows)
    for r, rate in zip(sorted(found), rates, strict=True):
        flagged = [status for score, status in rows if score < np.quantile([score for score, _ in rows], rate)]
        bad, good = flagged.count("Failed"), flagged.count("Verified")
        precision = bad / (bad + good) if bad + good else None
        assert tuple(r) == (rate, len(flagged), bad, good, precision, bad / all_bad)
    none = calibrate.caught_by_rate(df.limit(0), "score", F.lit(True), F.lit(False), rates).collect()
    assert {tuple(r) for r in none} == {(rate, 0, 0, 0, None, None) for rate in rates}
