"""Laws of the jobs whose results depend on the forest or on approximation, on sf0.01."""

import math

import pytest
from pyspark.sql import functions as F

from riskloom.plans import jobs
from riskloom.plans.run import RiskRun
from tests.compare import assert_same_rows
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def run(spark):
    return RiskRun(spark, data_dir("sf0.01"))


def test_client_model_laws(run):
    ml = run.client_ml_scores
    n = ml.count()
    assert n == run.enriched_clients.count()
    flagged = ml.filter(F.col("ml_anomaly_flag") == -1).count()
    assert flagged <= 0.2 * n + 1
    # The payment processor, with a tenth of all transactions, is the most anomalous client.
    lowest = ml.orderBy("ml_anomaly_score").first()
    top = run.enriched_clients.orderBy(F.desc("total_transactions")).first()
    assert lowest.client_id == top.client_id
    bands = {r.ml_risk_category for r in ml.select("ml_risk_category").distinct().collect()}
    assert bands <= {"Low Risk", "Medium Risk", "High Risk"}
    # Clients with equal features score equal.
    feats = run.client_features.join(ml.select("client_id", "ml_anomaly_score"), "client_id")
    per_vector = feats.groupBy(*[c for c in run.client_features.columns if c != "client_id"]).agg(
        F.countDistinct("ml_anomaly_score").alias("k")
    )
    assert per_vector.filter("k > 1").count() == 0


def test_transaction_model_laws(run):
    ml = run.tx_ml_scores
    n = ml.count()
    assert ml.filter(F.col("ml_anomaly_flag") == -1).count() <= 0.3 * n + 1
    feats = run.tx_features.join(ml, "transaction_id")
    per_vector = feats.groupBy("large_tx_flag", "dest_high_risk", "cross_border_to_high_risk", "very_large_withdrawal_flag").agg(
        F.countDistinct("ml_anomaly_score").alias("k"), F.countDistinct("ml_anomaly_flag").alias("f")
    )
    assert per_vector.filter("k > 1 or f > 1").count() == 0
    bad = ml.filter(
        ((F.col("ml_anomaly_flag") == 1) & (F.col("reason") != "None"))
        | ((F.col("ml_anomaly_flag") == -1) & (F.col("ml_risk_category") != "Suspicious"))
    )
    assert bad.count() == 0


def test_suspicious_filter_laws(run):
    combined = run.tx_combined
    kept = run.suspicious
    counts = run.suspicious_counts.first()
    assert counts.rows_before == combined.count()
    assert counts.rows_kept == kept.count()
    assert counts.rows_kept + counts.rows_dropped == counts.rows_before
    must = combined.filter((F.col("transaction_score_from_business_rules") > 0) | (F.col("ml_risk_category") == "Suspicious"))
    assert must.join(kept, "transaction_id", "left_anti").count() == 0
    zero = combined.filter(F.col("transaction_score_from_business_rules") == 0.0).count()
    assert counts.rows_dropped <= zero


def test_reports_and_verdicts(run):
    report = run.client_report
    assert report.count() == run.enriched_clients.count()
    assert report.filter(F.col("triggered_rules") == "None").count() == 0
    verdicts = run.verdicts
    rows = verdicts.collect()
    assert len(rows) == report.count()
    for r in rows[:200]:
        votes = r.agent_decisions
        assert sum(r.agent_consensus.values()) == len(votes)
        mean = sum(v.confidence for v in votes) / len(votes)
        assert abs(r.average_confidence - mean) <= 0.005 + 1e-12
        assert r.reasoning == [f"{v.agent_id}: {v.reasoning}" for v in votes]
        decisions = [v.decision for v in votes]
        if "REJECT" in decisions:
            assert r.final_decision == "REJECT"
        elif decisions.count("ESCALATE") >= 2:
            assert r.final_decision == "ESCALATE"
        elif "REVIEW" in decisions:
            assert r.final_decision == "REVIEW"
        else:
            assert r.final_decision == "APPROVE"


def test_reload_equals_fitted(spark):
    rows = jobs.forest_model_reload_scores(spark, data_dir("sf0.01")).collect()
    assert rows
    assert all(r.score_fitted == r.score_reloaded and r.flag_fitted == r.flag_reloaded for r in rows)


@pytest.mark.parametrize("name,p", [("approx_client_anomaly_threshold", 0.2), ("approx_tx_anomaly_threshold", 0.3)])
def test_approximate_thresholds_within_rank_bound(spark, run, name, p):
    out = getattr(jobs, name)(spark, data_dir("sf0.01")).first()
    if name.startswith("approx_client"):
        scores = jobs._client_stand_in(run).select("raw_score")
    else:
        scores = jobs._tx_stand_in(run).select("raw_score")
    s = sorted(r[0] for r in scores.collect())
    n = len(s)
    assert out.n_rows == n
    lo = max(1, math.floor((p - 0.01) * n))
    hi = min(n, math.ceil((p + 0.01) * n))
    assert s[lo - 1] <= out.threshold <= s[hi - 1]
    assert out.flagged == sum(1 for v in s if v < out.threshold)


def test_shares_and_counts(spark):
    folder = data_dir("sf0.01")
    summary = jobs.verdict_summary_by_country(spark, folder)
    per_country = summary.groupBy("country").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-9 for r in per_country)
    bands = jobs.risk_band_distribution(spark, folder)
    tx = bands.filter("entity = 'transaction'").collect()
    assert all((r.flagged == r.n) if r.ml_risk_category == "Suspicious" else (r.flagged == 0) for r in tx)
    hits = jobs.rule_hit_counts(spark, folder).collect()
    client_hits = jobs.client_rule_hits(spark, folder).groupBy("rule_id").count().collect()
    by_rule = {r.rule_id: r["count"] for r in client_hits}
    assert all(r.hits == by_rule.get(r.rule_id, 0) for r in hits if r.scope == "CLIENT")


def test_full_run_matches_standalone(spark):
    folder = data_dir("sf0.01")
    full = jobs.full_risk_run(spark, folder)
    alone = jobs.client_combined_report(spark, folder)
    assert_same_rows(full.collect(), alone.collect(), full.columns, ["client_id"])


@pytest.mark.parametrize("name", ["client_scaled_features", "tx_scaled_features"])
def test_scaled_features_have_mean_zero_and_deviation_one(spark, name):
    scaled = getattr(jobs, name)(spark, data_dir("sf0.01"))
    for column in scaled.columns[1:]:
        mean, deviation = scaled.agg(F.avg(column), F.stddev_pop(column)).first()
        assert abs(mean) < 1e-9 and (abs(deviation - 1) < 1e-9 or deviation == 0)


def test_reason_names_the_set_flags_in_order(run):
    flags = ["large_tx_flag", "dest_high_risk", "cross_border_to_high_risk", "very_large_withdrawal_flag"]
    rows = run.tx_features.join(run.tx_ml_scores, "transaction_id").join(run.tx_combined.select("transaction_id", F.col("reason").alias("shown")), "transaction_id")
    for r in rows.select(*flags, "ml_anomaly_flag", "reason", "shown").distinct().collect():
        expected = "None" if r.ml_anomaly_flag == 1 else ", ".join(f for f in flags if r[f])
        assert r.reason == expected
        assert r.shown == (None if expected in ("", "None") else expected)


def test_vote_audit_holds_the_votes_of_the_verdicts(run):
    votes = {(r.client_id, r.vote_order): r.reasoning for r in run.vote_audit.collect()}
    assert votes == {(v.client_id, i): d.reasoning for v in run.verdicts.collect() for i, d in enumerate(v.agent_decisions)}
