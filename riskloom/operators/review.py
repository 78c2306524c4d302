"""Review votes and verdicts, as column expressions over the whole client table.

Each check is a ``struct(agent_id, decision, confidence, reasoning)`` built from the columns of
one client row; the verdict folds the vote array with higher-order functions. Everything is one
projection: no shuffle, no UDF.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom import settings
from riskloom.functions.dates import as_of_timestamp
from riskloom.functions.numeric import format_2dp, round2

REQUIRED_FIELDS = ["client_id", "name", "country", "kyc_status", "email"]

@dataclass(frozen=True)
class Policy:
    """What the reviewers go by; the defaults are the policy in force.

    ``added_votes`` are votes of the caller's own, made with :func:`vote` from the columns of a client row.
    """

    rule_score_weight: float = 1.0
    escalate_above: float = 70.0
    review_above: float = 50.0
    failures_above: int = 3
    large_payments_above: int = 5
    added_votes: tuple[Callable[[], Column], ...] = ()


VOTE_TYPE = "struct<agent_id:string,decision:string,confidence:double,reasoning:string>"


def vote(agent: str, decision: Column, confidence: Column, reasoning: Column) -> Column:
    """One reviewer's vote: APPROVE, REVIEW, ESCALATE or REJECT, with a confidence from 0 to 1 and a reason."""
    return F.struct(
        F.lit(agent).alias("agent_id"),
        decision.alias("decision"),
        confidence.cast("double").alias("confidence"),
        reasoning.alias("reasoning"),
    )


def _joined(messages: list[Column]) -> Column:
    """Present messages joined by '; ' (null when none is present)."""
    text = F.concat_ws("; ", *messages)
    return F.when(text == F.lit(""), F.lit(None).cast("string")).otherwise(text)


def validator_vote() -> Column:
    """REVIEW when a required field is null; confidence drops by 0.2 per gap, floor 0."""
    gaps = [F.when(F.col(f).isNull(), F.lit(f"Missing or null: {f}")) for f in REQUIRED_FIELDS]
    k = F.size(F.array_compact(F.array(*gaps)))
    text = _joined(gaps)
    return vote(
        "validator_1",
        F.when(k > 0, F.lit("REVIEW")).otherwise(F.lit("APPROVE")),
        F.greatest(F.lit(0.0), F.lit(1.0) - F.lit(0.2) * k.cast("double")),
        F.coalesce(text, F.lit("All required fields present")),
    )


def analyzer_vote(ml_score: Column, rule_score: Column, policy: Policy = Policy()) -> Column:
    """Mean of the model's 0-100 score and the weighted rule score, held against the policy's two limits."""
    c = (F.coalesce(ml_score, F.lit(0.0)) + F.lit(policy.rule_score_weight) * F.coalesce(rule_score, F.lit(0.0))) / F.lit(2.0)
    escalates, reviews = c > F.lit(policy.escalate_above), c > F.lit(policy.review_above)
    return vote(
        "analyzer_1",
        F.when(escalates, F.lit("ESCALATE")).when(reviews, F.lit("REVIEW")).otherwise(F.lit("APPROVE")),
        F.when(escalates, F.lit(0.95)).when(reviews, F.lit(0.8)).otherwise(F.lit(0.85)),
        F.concat(F.lit("Combined risk score: "), format_2dp(c)),
    )


def compliance_vote() -> Column:
    """REJECT for a restricted country of residence or a KYC status other than Verified."""
    country, status = F.col("country"), F.col("kyc_status")
    issues = [
        F.when(
            country.isin(*settings.RESTRICTED_COUNTRIES),
            F.concat(F.lit("Client from restricted country: "), country),
        ),
        F.when(
            ~status.eqNullSafe(F.lit("Verified")),
            F.concat(F.lit("KYC status not verified: "), F.coalesce(status, F.lit("None"))),
        ),
    ]
    text = _joined(issues)
    return vote(
        "compliance_1",
        F.when(text.isNotNull(), F.lit("REJECT")).otherwise(F.lit("APPROVE")),
        F.lit(0.9),
        F.coalesce(text, F.lit("Compliant")),
    )


def investigator_vote(policy: Policy = Policy()) -> Column:
    """Counts activity findings: two or more ESCALATE, one REVIEW, none APPROVE."""
    hr = F.coalesce(F.col("high_risk_cross_border_count"), F.lit(0))
    failed = F.coalesce(F.col("failed_transaction_count"), F.lit(0))
    large = F.coalesce(F.col("large_tx_last_7_days"), F.lit(0))
    findings = [
        F.when(hr > 0, F.lit("Cross-border transactions to high-risk countries detected")),
        F.when(failed > policy.failures_above, F.concat(F.lit("Multiple failed transactions: "), failed.cast("long").cast("string"))),
        F.when(
            large > policy.large_payments_above,
            F.concat(F.lit("Unusual pattern: "), large.cast("long").cast("string"), F.lit(" large transactions in 7 days")),
        ),
    ]
    k = F.size(F.array_compact(F.array(*findings)))
    return vote(
        "investigator_1",
        F.when(k >= 2, F.lit("ESCALATE")).when(k == 1, F.lit("REVIEW")).otherwise(F.lit("APPROVE")),
        F.lit(0.75),
        F.coalesce(_joined(findings), F.lit("No suspicious patterns")),
    )


def document_vote() -> Column:
    """REVIEW unless the document of record is verified."""
    verified = F.col("doc_verification_status").eqNullSafe(F.lit("Verified"))
    return vote(
        "document_1",
        F.when(verified, F.lit("APPROVE")).otherwise(F.lit("REVIEW")),
        F.lit(0.9),
        F.when(verified, F.lit("Identity document verified")).otherwise(F.lit("No verified identity document")),
    )


def votes(ml_score: Column, rule_score: Column, policy: Policy = Policy()) -> Column:
    """The counted votes in order; the investigator votes only when the analyzer or compliance calls for it."""
    analyzer = analyzer_vote(ml_score, rule_score, policy)
    compliance = compliance_vote()
    gate = analyzer["decision"].isin("REVIEW", "ESCALATE") | (compliance["decision"] == F.lit("REJECT"))
    cast = [validator_vote(), analyzer, compliance, F.when(gate, investigator_vote(policy)), *[v() for v in policy.added_votes]]
    return F.array_compact(F.array(*cast)).cast(f"array<{VOTE_TYPE}>")


def final_decision(votes_col: Column) -> Column:
    """One REJECT rejects, two ESCALATE escalate, one REVIEW asks for a review."""

    def count(decision: str) -> Column:
        return F.size(F.filter(votes_col, lambda v: v["decision"] == F.lit(decision)))

    return (
        F.when(count("REJECT") > 0, F.lit("REJECT"))
        .when(count("ESCALATE") >= 2, F.lit("ESCALATE"))
        .when(count("REVIEW") > 0, F.lit("REVIEW"))
        .otherwise(F.lit("APPROVE"))
    )


def verdict_columns(votes_col: Column, as_of: dt.date) -> dict[str, Column]:
    """Final decision, mean confidence, vote counts, reasons and the votes themselves."""
    total = F.aggregate(votes_col, F.lit(0.0), lambda acc, v: acc + v["confidence"])
    decisions = F.array_distinct(F.transform(votes_col, lambda v: v["decision"]))
    consensus = F.map_from_arrays(
        decisions,
        F.transform(decisions, lambda d: F.size(F.filter(votes_col, lambda v: v["decision"] == d)).cast("int")),
    )
    return {
        "final_decision": final_decision(votes_col),
        "average_confidence": round2(total / F.size(votes_col)),
        "agent_consensus": consensus,
        "reasoning": F.transform(votes_col, lambda v: F.concat(v["agent_id"], F.lit(": "), v["reasoning"])),
        "decided_at": as_of_timestamp(as_of),
        "agent_decisions": votes_col,
    }


def client_verdicts(
    df: DataFrame, ml_score: str, rule_score: str, as_of: dt.date, carry: list[str] | None = None
) -> DataFrame:
    """One verdict per client row of ``df`` (which carries the enriched client columns).

    ``carry`` names extra columns of ``df`` to keep after the verdict columns.
    """
    v = df.withColumn("__votes", votes(F.col(ml_score), F.col(rule_score)))
    cols = verdict_columns(F.col("__votes"), as_of)
    return v.select(
        "client_id",
        F.col(ml_score).alias("ml_risk_score"),
        F.col(rule_score).alias("risk_score_from_business_rules"),
        *[c.alias(n) for n, c in cols.items()],
        *(carry or []),
    )


def cast_votes(verdicts: DataFrame) -> DataFrame:
    """One audit row per counted vote: (client_id, vote_order, agent_id, decision, confidence, reasoning)."""
    return verdicts.select("client_id", F.posexplode("agent_decisions").alias("vote_order", "v")).select(
        "client_id", F.col("vote_order").cast("int"), "v.*"
    )


def flat_votes(df: DataFrame, ml_score: str, rule_score: str) -> DataFrame:
    """The audit rows of votes that belong to no stored verdict."""
    return cast_votes(df.select("client_id", votes(F.col(ml_score), F.col(rule_score)).alias("agent_decisions")))


def policy_backtest(df: DataFrame, ml_score: str, rule_score: str, proposed: Policy, current: Policy = Policy()) -> DataFrame:
    """Each client's decision under two policies, and whether they differ."""
    score = F.col(ml_score), F.col(rule_score)
    decided = df.select(
        "client_id",
        F.col(ml_score).alias("ml_risk_score"),
        F.col(rule_score).alias("risk_score_from_business_rules"),
        votes(*score, current).alias("current"),
        votes(*score, proposed).alias("proposed"),
    )
    decisions = {f"{name}_decision": final_decision(F.col(name)) for name in ("current", "proposed")}
    decided = decided.withColumns(decisions).drop("current", "proposed")
    return decided.withColumn("changed", F.col("current_decision") != F.col("proposed_decision"))
