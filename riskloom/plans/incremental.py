"""Arrival-day batch jobs: the feed merged day by day into stored state, restartable.

Batches are the feed rows of one UTC arrival day. However many days are waiting, one pass over their rows
applies them all. Each day's results are a folder of their own (:class:`~riskloom.streaming.state.BatchDeltas`),
so a restart skips the days already written, and a day that was only half written is written again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom import settings
from riskloom.functions.joins import heavy_keys
from riskloom.functions.numeric import exact_stddev, exact_sum, flag, round2
from riskloom.operators import enrich, rules
from riskloom.operators.dims import CountryLookup
from riskloom.operators.typed import TYPED_TRANSACTION_COLUMNS, type_transactions
from riskloom.plans.run import RiskRun
from riskloom.sources.published import PublishedTables
from riskloom.sources.tables import TableStore, read_raw
from riskloom.streaming import feed
from riskloom.streaming.state import BatchDeltas


def _store(spark: SparkSession, root: str | None, label: str) -> str:
    return root or TableStore.fresh(spark, label).root


def _waiting_days(raw: DataFrame, versions: BatchDeltas, max_batches: int | None) -> dict[dt.date, int]:
    done = versions.applied()
    return dict([(day, n) for day, n in feed.arrival_days(raw).items() if day.isoformat() not in done][:max_batches])


# Raw columns that typed transactions lack; only the stored versions keep them.
UNTYPED = [name for name in feed.RAW_COLUMNS if name not in TYPED_TRANSACTION_COLUMNS]


def current_versions(deltas: BatchDeltas) -> DataFrame:
    """The current-state table: all deltas merged (latest version, version count, first arrival)."""
    return feed.merge_versions(deltas.spark.createDataFrame([], feed.CURRENT_SCHEMA), deltas.all())


def upsert_transaction_versions(
    spark: SparkSession, data_dir: str, root: str | None = None, max_batches: int | None = None
) -> DataFrame:
    """Merge the feed, day by day, into a raw current-state table keyed by transaction_id.

    Each row holds the raw columns of the latest version, the number of distinct versions
    seen and the first arrival time. ``root`` names the state folder (a new one in the shared
    folder by default); ``max_batches`` stops early, as a scheduler's time budget would.
    """
    raw = read_raw(spark, data_dir, "account_txns")
    versions = BatchDeltas(spark, f"{_store(spark, root, 'tx-versions')}/versions", feed.CURRENT_SCHEMA)
    days = _waiting_days(raw, versions, max_batches)
    if days:
        versions.write_batches(feed.batch_versions(feed.arrival_rows(raw, days)), gathered=True)
    return current_versions(versions)


def signed_versions(waiting: DataFrame, stored: DataFrame) -> DataFrame:
    """What the versions of waiting days change: each is added (``sign`` 1), and the one it replaces taken back (-1).

    Both tables have one version per transaction and ``batch``. Of ``stored``, the versions of earlier days, only
    those of transactions that arrive again leave the scan, with the columns of ``waiting``.
    """
    again = stored.select(waiting.columns).join(waiting.select("transaction_id").distinct(), "transaction_id", "left_semi")
    both = waiting.withColumn("waits", F.lit(True)).unionByName(again.withColumn("waits", F.lit(False)))
    version = F.struct(*[c for c in waiting.columns if c not in ("batch", "transaction_id")])
    versions = both.select("transaction_id", "batch", "waits", version.alias("version"))
    before = F.lag("version").over(Window.partitionBy("transaction_id").orderBy("batch"))
    changes = F.array(
        F.struct(F.lit(1).alias("sign"), F.col("version").alias("row")), F.struct(F.lit(-1).alias("sign"), before.alias("row"))
    )
    changed = versions.select("transaction_id", "batch", "waits", changes.alias("changes")).filter("waits")
    signed = changed.select("transaction_id", "batch", F.explode("changes").alias("change"))
    return signed.filter("change.row IS NOT NULL").select("transaction_id", "batch", "change.sign", "change.row.*")


# What each arrival day changed: for a client and an amount, what was added less what was taken back.
LEDGER_COUNTS = ["n", "cross_border_count", "high_risk_cross_border_count", "failed_transaction_count", *enrich.RECENT_COLUMNS]
LEDGER = T.StructType(
    [T.StructField("client_id", T.LongType()), T.StructField("amount", T.DoubleType())]
    + [T.StructField(name, T.LongType()) for name in LEDGER_COUNTS]
)


def ledger_entries(facts: DataFrame, *by: str) -> DataFrame:
    """Signed transaction facts added up by client and amount (and the columns ``by``)."""
    days, large = F.col("days_since_transaction"), F.col("transaction_amount") > settings.LARGE_AMOUNT
    counted = {
        "n": F.lit(1),
        "cross_border_count": F.col("is_cross_border"),
        "high_risk_cross_border_count": F.col("cross_border_to_high_risk"),
        "failed_transaction_count": flag(F.col("status") == "Failed"),
        "tx_last_7": flag(days <= 7),
        "tx_last_30": flag(days <= 30),
        "large_tx_last_7_days": flag((days <= 7) & large),
    }
    owned = facts.filter("client_id IS NOT NULL")
    return owned.groupBy(*by, "client_id", F.col("transaction_amount").alias("amount")).agg(
        *[F.sum(F.col("sign") * counted[name]).alias(name) for name in LEDGER_COUNTS]
    )


def activity_of(ledger: DataFrame) -> DataFrame:
    """The client aggregates and recent counts that a ledger amounts to.

    Amounts that no current transaction has any more cancel out first, so the largest and smallest need no look
    at the transactions either.
    """
    left = ledger.groupBy("client_id", "amount").agg(*[F.sum(name).alias(name) for name in LEDGER_COUNTS]).filter("n > 0")
    n = F.col("n")
    total = exact_sum("amount", n)
    measures = {
        "total_transactions": F.sum("n"),
        "total_amount": round2(F.coalesce(total, F.lit(0.0))),
        "avg_amount": round2(total / F.sum(F.when(F.col("amount").isNotNull(), n))),
        "max_amount": round2(F.max("amount")),
        "min_amount": round2(F.min("amount")),
        "amount_std": round2(exact_stddev("amount", n)),
        **{name: F.sum(name) for name in LEDGER_COUNTS[1:]},
    }
    return left.groupBy("client_id").agg(*[total.alias(name) for name, total in measures.items()])


def incremental_client_aggregates(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: dt.date = settings.AS_OF,
    max_batches: int | None = None,
) -> DataFrame:
    """Client aggregates maintained day by day; after the last day they equal the batch table.

    The state is a ledger: each day adds what its transactions contribute to their clients and takes back what
    the versions they replace had contributed. The aggregates are its sums and are published next to it. A day
    counts as done once its versions are written, which happens after its ledger entries.
    """
    raw = read_raw(spark, data_dir, "account_txns")
    countries = CountryLookup.build(read_raw(spark, data_dir, "country_risk"))
    base = _store(spark, root, "client-aggregates")
    versions = BatchDeltas(spark, f"{base}/versions", feed.CURRENT_SCHEMA)
    ledger = BatchDeltas(spark, f"{base}/ledger", LEDGER)
    days = _waiting_days(raw, versions, max_batches)
    if days:
        rows = feed.arrival_rows(raw, days)
        waiting = feed.batch_versions(rows.drop(*UNTYPED)).drop("version_count", "first_ingested_at")
        changes = signed_versions(waiting, versions.all())
        typed = type_transactions(changes, countries, with_risk=True, keep=("batch", "sign"))
        ledger.write_batches(ledger_entries(enrich.transaction_facts(typed, countries, as_of), "batch"))
        versions.write_batches(feed.batch_versions(rows), gathered=True)
    return PublishedTables(spark, base).write(enrich.client_aggregates(activity_of(ledger.all())), "client_aggregates")


# The alert of a day's latest version of a transaction; without one, the rules are null.
ALERTS = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("transaction_risk_score", T.DoubleType()),
        T.StructField("triggered_rules", T.StringType()),
    ]
)
ALERT_CHANGES = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("change", T.StringType()),
        T.StructField("previous_rules", T.StringType()),
        T.StructField("current_rules", T.StringType()),
    ]
)


def alerts_of(run: RiskRun, rows: DataFrame) -> DataFrame:
    """Alerts of the latest version of each transaction and ``batch`` among feed rows."""
    versions = feed.batch_versions(rows.drop(*UNTYPED))
    facts = enrich.transaction_facts(
        type_transactions(versions, run.countries, with_risk=True, keep=("batch",)), run.countries, run.as_of
    )
    hot = heavy_keys(rows.filter("client_id IS NOT NULL").groupBy("client_id").count(), "client_id", "count")
    profile = enrich.client_profile(run.typed_clients, run.document_of_record)
    enriched = enrich.enriched_transactions(facts, profile, hot, run.as_of, ["batch"])
    scored = rules.score(enriched, run.tx_rules, "transaction_risk_score")
    fires = F.col("transaction_risk_score") > 0
    return scored.withColumn("triggered_rules", F.when(fires, F.col("triggered_rules"))).select(*ALERTS.fieldNames(), "batch")


def alert_changes(waiting: DataFrame, stored: DataFrame) -> DataFrame:
    """What each waiting day opened, changed and closed, given the alerts ``stored`` by earlier days."""
    again = stored.join(waiting.select("transaction_id").distinct(), "transaction_id", "left_semi")
    alerts = waiting.withColumn("waits", F.lit(True)).unionByName(again.withColumn("waits", F.lit(False)))
    before = F.lag("triggered_rules").over(Window.partitionBy("transaction_id").orderBy("batch"))
    compared = alerts.withColumn("previous_rules", before).withColumnRenamed("triggered_rules", "current_rules")
    change = (
        F.when(F.col("previous_rules").isNull(), "opened").when(F.col("current_rules").isNull(), "closed").otherwise("changed")
    )
    differs = ~F.col("previous_rules").eqNullSafe(F.col("current_rules"))
    return compared.filter(F.col("waits") & differs).select("transaction_id", change.alias("change"), "previous_rules", "current_rules", "batch")


def daily_alert_changes(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: dt.date = settings.AS_OF,
    max_batches: int | None = None,
) -> DataFrame:
    """Publish the transaction alerts after the days that wait, and list what each day opened, changed and closed.

    The alerts are the published table ``transaction_alerts`` in the state folder ``root``; the last complete one
    stays readable until the next is. A day counts as done once its alerts are stored, which happens after its
    changes; a day that was only half written is written again.
    """
    base = _store(spark, root, "alert-changes")
    run = RiskRun(spark, data_dir, as_of=as_of, store=TableStore(spark, f"{base}/inputs"))
    alerts = BatchDeltas(spark, f"{base}/alerts", ALERTS)
    changes = BatchDeltas(spark, f"{base}/changes", ALERT_CHANGES)
    days = _waiting_days(run.raw.account_txns, alerts, max_batches)
    if days:
        waiting = run.store.write(alerts_of(run, feed.arrival_rows(run.raw.account_txns, days)), "waiting")
        changes.write_batches(alert_changes(waiting, alerts.all()))
        alerts.write_batches(waiting)
    latest = alerts.all().groupBy("transaction_id").agg(F.max_by(F.struct(*ALERTS.fieldNames()[1:]), "batch").alias("alert"))
    current = latest.select("transaction_id", "alert.*").filter("triggered_rules IS NOT NULL")
    PublishedTables(spark, base).write(current, "transaction_alerts")
    return changes.all().select(
        "transaction_id", F.col("batch").cast("date").alias("arrival_date"), "change", "previous_rules", "current_rules"
    )
