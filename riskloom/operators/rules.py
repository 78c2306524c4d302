"""Weighted compliance rules.

The catalog is a small configuration table whose conditions are Spark SQL predicates. It is
collected once (with a size check) and compiled into a single projection: every rule becomes a
``CASE WHEN`` column, so scoring a table is one narrow, codegen'd pass with no join or UDF.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CLIENT_PREFIX = "CLIENT RULE - "
TRANSACTION_PREFIX = "TRANSACTION RULE - "
CLIENT = "CLIENT"
TRANSACTION = "TRANSACTION"

# Largest catalog the scorer compiles into one projection.
MAX_RULES = 2000

# The catalog as its descriptions declare it, an opt-in alternative to the conditions stored
# in the table. Client conditions read the windowed counts of the enrichment job.
DECLARED_CLIENT_CONDITIONS = {
    4: "kyc_status IS DISTINCT FROM 'Verified'",
    5: "failed_last_30 > 3",
    6: "large_tx_last_7_days > 5",
    7: "doc_verification_status = 'Failed'",
    8: "cross_border_last_90 > 5",
    9: "cross_border_last_90 > 5",
}
DECLARED_TRANSACTION_CONDITIONS = {
    1: "transaction_amount > 10000",
    2: "origin_country IN ('Nigeria', 'Russia')",
    3: "destination_country IN ('Nigeria', 'Russia')",
    10: "cross_border_to_high_risk = 1",
    11: "transaction_amount > 10000 AND transaction_type = 'Withdrawal'",
}


class RuleConditionError(ValueError):
    """A rule condition does not compile against the table it scores."""


@dataclass(frozen=True)
class Rule:
    rule_id: int
    scope: str
    display_name: str
    condition: str
    weight: float
    active: bool

    @property
    def label(self) -> str:
        """``Name(weight)``, the weight written as the shortest text that reads back exactly."""
        return f"{self.display_name}({self.weight!r})"

    def predicate(self) -> Column:
        """True when the rule fires; a null condition result does not fire."""
        return F.coalesce(F.expr(self.condition), F.lit(False))


def rules_by_scope(compliance_rules: DataFrame) -> DataFrame:
    """Catalog rows with a scope prefix, split into scope and display name."""
    name = F.col("rule_name")
    scope = (
        F.when(name.startswith(F.lit(CLIENT_PREFIX)), F.lit(CLIENT))
        .when(name.startswith(F.lit(TRANSACTION_PREFIX)), F.lit(TRANSACTION))
    )
    prefix_len = F.when(scope == F.lit(CLIENT), F.lit(len(CLIENT_PREFIX))).otherwise(F.lit(len(TRANSACTION_PREFIX)))
    return (
        compliance_rules.withColumn("scope", scope)
        .filter(F.col("scope").isNotNull())
        .select(
            "rule_id",
            "scope",
            "rule_condition",
            "risk_weight",
            "active",
            prefix_len.alias("__plen"),
            "rule_name",
        )
        .select(
            "rule_id",
            "scope",
            F.substring(F.col("rule_name"), F.col("__plen") + F.lit(1), F.lit(1 << 30)).alias("display_name"),
            "rule_condition",
            "risk_weight",
            "active",
        )
    )


def load_rules(scoped: DataFrame) -> list[Rule]:
    """Collect the (small) scoped catalog in rule_id order."""
    rows = scoped.orderBy("rule_id").limit(MAX_RULES + 1).collect()
    if len(rows) > MAX_RULES:
        raise ValueError(f"rule catalog exceeds {MAX_RULES} rules")
    return [
        Rule(r.rule_id, r.scope, r.display_name, r.rule_condition, float(r.risk_weight), bool(r.active))
        for r in rows
    ]


def active_rules(rules: list[Rule], scope: str) -> list[Rule]:
    return [r for r in rules if r.scope == scope and r.active]


def declared_rules(rules: list[Rule], scope: str) -> list[Rule]:
    """Every rule of a scope with its declared condition, applied regardless of ``active``."""
    table = DECLARED_CLIENT_CONDITIONS if scope == CLIENT else DECLARED_TRANSACTION_CONDITIONS
    out = []
    for r in rules:
        if r.scope == scope and r.rule_id in table:
            out.append(replace(r, condition=table[r.rule_id], active=True))
    return out


def validate_rules(rules: list[Rule], df: DataFrame) -> None:
    """Fail when a condition names a column the scored table lacks (or does not compile)."""
    for r in rules:
        try:
            df.select(F.expr(r.condition)).schema
        except AnalysisException as exc:
            raise RuleConditionError(f"rule {r.rule_id} ({r.display_name}): {r.condition!r}: {exc}") from exc


def score_column(rules: list[Rule]) -> Column:
    """Sum of the weights of firing rules, added left to right in rule order; 0.0 when none."""
    total: Column = F.lit(0.0)
    for r in rules:
        total = total + F.when(r.predicate(), F.lit(r.weight)).otherwise(F.lit(0.0))
    return total


def triggered_column(rules: list[Rule]) -> Column:
    """``Name(weight)`` of each firing rule in order, joined by ``', '``; the text ``None`` when none."""
    if not rules:
        return F.lit("None")
    parts = [F.when(r.predicate(), F.lit(r.label)) for r in rules]
    text = F.concat_ws(", ", *parts)
    return F.when(text == F.lit(""), F.lit("None")).otherwise(text)


def hits_column(rules: list[Rule]) -> Column:
    """Array of ``struct(rule_id, display_name, risk_weight)`` for the rules that fire, in order."""
    if not rules:
        return F.array().cast("array<struct<rule_id:int,display_name:string,risk_weight:double>>")
    items = [
        F.when(
            r.predicate(),
            F.struct(
                F.lit(r.rule_id).cast("int").alias("rule_id"),
                F.lit(r.display_name).alias("display_name"),
                F.lit(r.weight).alias("risk_weight"),
            ),
        )
        for r in rules
    ]
    return F.array_compact(F.array(*items))


def score(df: DataFrame, rules: list[Rule], score_name: str) -> DataFrame:
    """Add the score and its explanation to every row of ``df`` in one projection."""
    validate_rules(rules, df)
    return df.withColumns({score_name: score_column(rules), "triggered_rules": triggered_column(rules)})


def rule_hits(df: DataFrame, rules: list[Rule], keys: list[str]) -> DataFrame:
    """One row per (row of ``df``, firing rule): the audit table behind a score."""
    validate_rules(rules, df)
    return df.select(*keys, F.explode(hits_column(rules)).alias("h")).select(*keys, "h.*")


def countries_named_by_rules(scoped: DataFrame) -> DataFrame:
    """Distinct quoted names inside IN lists of transaction rules on origin or destination.

    Extracted with Spark regular expressions over the catalog table (active or not).
    """
    cond = F.col("rule_condition")
    tx = scoped.filter(
        (F.col("scope") == F.lit(TRANSACTION))
        & (cond.contains("origin_country") | cond.contains("destination_country"))
    )
    lists = tx.select(F.explode(F.regexp_extract_all(cond, F.lit(r"(?i)\bIN\s*\(([^)]*)\)"), F.lit(1))).alias("l"))
    names = lists.select(F.explode(F.regexp_extract_all(F.col("l"), F.lit(r"'([^']*)'"), F.lit(1))).alias("named_country"))
    return names.distinct()


def hit_counts(df: DataFrame, rule_list: list[Rule]) -> list[tuple]:
    """Per rule: (rule_id, scope, name, weight, hits, population, hits * weight), from one aggregate."""
    validate_rules(rule_list, df)
    if not rule_list:
        return []
    row = df.agg(
        F.count(F.lit(1)).alias("population"),
        *[F.count_if(r.predicate()).alias(f"h{i}") for i, r in enumerate(rule_list)],
    ).first()
    pop = int(row["population"])
    return [
        (r.rule_id, r.scope, r.display_name, r.weight, int(row[f"h{i}"]), pop, int(row[f"h{i}"]) * r.weight)
        for i, r in enumerate(rule_list)
    ]
