"""Review votes and verdicts on client rows built here (names and scores are made up)."""

import datetime as dt

from pyspark.sql import functions as F

from riskloom.operators.review import client_verdicts, flat_votes

SCHEMA = (
    "client_id long, name string, country string, kyc_status string, email string, "
    "high_risk_cross_border_count long, failed_transaction_count long, large_tx_last_7_days long, "
    "m double, r double"
)


def verdicts(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    return {row.client_id: row for row in client_verdicts(df, "m", "r", dt.date(2027, 1, 1)).collect()}


def test_worked_examples(spark):
    got = verdicts(
        spark,
        [
            (1, "A", "USA", "Verified", "a@example.com", 0, 0, 0, 25.5, 0.2),
            (2, "B", "Nigeria", "Pending", "b@example.com", 3, 0, 0, 78.5, 2.5),
        ],
    )
    assert got[1].final_decision == "APPROVE" and got[1].average_confidence == 0.92
    assert [v.decision for v in got[1].agent_decisions] == ["APPROVE"] * 3
    assert got[2].final_decision == "REJECT" and got[2].average_confidence == 0.88
    assert [v.decision for v in got[2].agent_decisions] == ["APPROVE", "APPROVE", "REJECT", "REVIEW"]
    assert got[2].agent_decisions[2].reasoning == "Client from restricted country: Nigeria; KYC status not verified: Pending"
    assert got[2].agent_consensus == {"APPROVE": 2, "REJECT": 1, "REVIEW": 1}
    assert got[2].reasoning[1] == "analyzer_1: Combined risk score: 40.50"
    assert got[1].decided_at == dt.datetime(2027, 1, 1)


def test_escalation_rules(spark):
    got = verdicts(
        spark,
        [
            (3, "C", "USA", "Verified", "c@example.com", 0, 0, 0, 100.0, 45.0),
            (4, "D", "USA", "Verified", "d@example.com", 1, 5, 0, 100.0, 45.0),
            (5, "E", "USA", "Verified", "e@example.com", 0, 0, 0, 100.0, 0.0),
            (6, "F", "USA", "Verified", "f@example.com", 0, 0, 0, 100.0, 40.0),
        ],
    )
    # A lone ESCALATE with no REVIEW or REJECT ends as APPROVE.
    assert [v.decision for v in got[3].agent_decisions] == ["APPROVE", "ESCALATE", "APPROVE", "APPROVE"]
    assert got[3].final_decision == "APPROVE"
    assert got[4].agent_decisions[3].reasoning == (
        "Cross-border transactions to high-risk countries detected; Multiple failed transactions: 5"
    )
    assert got[4].final_decision == "ESCALATE"
    # A mean of exactly 50 approves; exactly 70 asks for review.
    assert got[5].agent_decisions[1].decision == "APPROVE"
    assert got[6].agent_decisions[1].decision == "REVIEW"


def test_validator_gaps_and_flat_votes(spark):
    rows = [(7, None, None, None, None, 0, 0, 6, None, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    votes = flat_votes(df, "m", "r").orderBy("vote_order").collect()
    assert votes[0].decision == "REVIEW"
    assert votes[0].reasoning == "Missing or null: name; Missing or null: country; Missing or null: kyc_status; Missing or null: email"
    assert abs(votes[0].confidence - 0.2) < 1e-12
    assert votes[2].reasoning == "KYC status not verified: None"
    assert [v.vote_order for v in votes] == [0, 1, 2, 3]
    assert votes[3].reasoning == "Unusual pattern: 6 large transactions in 7 days"
    assert df.select(F.lit(1)).count() == 1
