"""Rule catalog handling on catalogs built here."""

import pytest
from pyspark.sql import functions as F

from riskloom.operators import rules

CATALOG = [
    (1, "TRANSACTION RULE - Big", "d", "amount > 100", 0.8, True),
    (2, "TRANSACTION RULE - Off", "d", "amount > 0", 0.9, False),
    (3, "CLIENT RULE - Status", "d", "status IS DISTINCT FROM 'OK'", 0.7, True),
    (4, "CLIENT RULE - Many", "d", "n > 5", 0.85, True),
    (5, "OTHER - Ignored", "d", "n > 0", 1.0, True),
]
SCHEMA = "rule_id int, rule_name string, rule_description string, rule_condition string, risk_weight double, active boolean"


def load(spark, catalog=CATALOG):
    return rules.load_rules(rules.rules_by_scope(spark.createDataFrame(catalog, SCHEMA)))


def test_scope_split(spark):
    got = load(spark)
    assert [(r.rule_id, r.scope, r.display_name) for r in got] == [
        (1, "TRANSACTION", "Big"),
        (2, "TRANSACTION", "Off"),
        (3, "CLIENT", "Status"),
        (4, "CLIENT", "Many"),
    ]


def test_score_text_and_additivity(spark):
    client_rules = rules.active_rules(load(spark), rules.CLIENT)
    df = spark.createDataFrame([(1, "OK", 9), (2, None, 6), (3, "OK", None), (4, "NO", 1)], "id int, status string, n int")
    got = {r.id: r for r in rules.score(df, client_rules, "score").collect()}
    assert got[1].score == 0.85 and got[1].triggered_rules == "Many(0.85)"
    assert got[2].score == 0.7 + 0.85 and got[2].triggered_rules == "Status(0.7), Many(0.85)"
    assert got[3].score == 0.0 and got[3].triggered_rules == "None"
    hits = rules.rule_hits(df, client_rules, ["id"]).groupBy("id").agg(F.sum("risk_weight").alias("w")).collect()
    assert {r.id: r.w for r in hits} == {1: 0.85, 2: 0.7 + 0.85, 4: 0.7}


def test_unknown_column_fails(spark):
    bad = CATALOG + [(6, "CLIENT RULE - Broken", "d", "no_such_column > 1", 0.5, True)]
    client_rules = rules.active_rules(load(spark, bad), rules.CLIENT)
    df = spark.createDataFrame([(1, "OK", 9)], "id int, status string, n int")
    with pytest.raises(rules.RuleConditionError):
        rules.score(df, client_rules, "score")


def test_countries_named_by_rules(spark):
    catalog = [
        (1, "TRANSACTION RULE - A", "d", "origin_country IN ('Nigeria', 'Russia')", 0.9, False),
        (2, "TRANSACTION RULE - B", "d", "destination_country in ('Panama')", 0.9, True),
        (3, "CLIENT RULE - C", "d", "country IN ('Haiti')", 0.9, True),
    ]
    named = rules.countries_named_by_rules(rules.rules_by_scope(spark.createDataFrame(catalog, SCHEMA)))
    assert sorted(r[0] for r in named.collect()) == ["Nigeria", "Panama", "Russia"]
