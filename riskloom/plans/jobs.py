"""Runnable jobs, one per report or table, each taking ``(spark, data_dir)``.

A job builds a :class:`~riskloom.plans.run.RiskRun` over the raw tables of ``data_dir``, publishes
the stages it needs and returns its result as a DataFrame. ``as_of`` and the forest seed are keyword
parameters with the run defaults. Published tables have a fixed place for each data folder; jobs that
write reports or tables for others take another place as ``store``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom import settings
from riskloom.functions.joins import bounded_broadcast, heavy_keys
from riskloom.functions.numeric import round2
from riskloom.operators import calibrate as cal
from riskloom.operators import behaviour, drivers, enrich, features, history, iforest, insights, quality, review, rules, typed
from riskloom.operators.dims import country_risk_dim as _country_risk_dim
from riskloom.operators.dims import validate_country_dim
from riskloom.operators.quantiles import approx_quantile
from riskloom.plans.run import CLIENT_RULE_SUMMARY_COLUMNS, TX_RULE_SUMMARY_COLUMNS, RiskRun
from riskloom.sources import schemas
from riskloom.sources.published import PublishedTables
from riskloom.sources.tables import RawTables, TableStore, read_csv, table_path, write_csv

AS_OF = settings.AS_OF

# Puts rule scores, of at most 4.35, on the model's scale of 0 to 100, and asks for a verified identity document.
PROPOSED_POLICY = review.Policy(rule_score_weight=100 / 4.35, added_votes=(review.document_vote,))


def _run(spark: SparkSession, data_dir: str, as_of: dt.date, store: TableStore | None = None) -> RiskRun:
    return RiskRun(spark, data_dir, as_of=as_of, store=store)


def _with_global_share(counts: DataFrame, count_col: str, out: str) -> DataFrame:
    """Add ``count / total``; ``counts`` is a small grouped result, checkpointed so the total
    and the rows come from one evaluation."""
    small = counts.checkpoint(eager=True)
    total = small.agg(F.sum(count_col)).first()[0] or 0
    share = F.col(count_col) / F.lit(float(total)) if total else F.lit(None).cast("double")
    return small.withColumn(out, share)


# ---- typed inputs and dimension ----------------------------------------------------------


def typed_transactions(spark, data_dir, as_of=AS_OF, store=None):
    """Current version of each transaction with typed amount, date, enumerations and countries."""
    return _run(spark, data_dir, as_of, store).typed_transactions


def typed_clients(spark, data_dir, as_of=AS_OF, store=None):
    """One typed, standardized row per client of the master extract; updates the published client master."""
    run = _run(spark, data_dir, as_of, store)
    run.update_client_master()
    return run.typed_clients


def typed_documents(spark, data_dir, as_of=AS_OF, store=None):
    """Typed identity documents with each client's document of record marked."""
    return _run(spark, data_dir, as_of, store).typed_documents


def country_risk_dim(spark, data_dir, as_of=AS_OF):
    """The country risk dimension with its lookup key; fails on a duplicate key."""
    dim = _country_risk_dim(_run(spark, data_dir, as_of).raw.country_risk)
    validate_country_dim(dim)
    return dim


# ---- data quality ------------------------------------------------------------------------


def transaction_validation_report(spark, data_dir, as_of=AS_OF):
    """Quarantine: stored versions with a missing or unusable field, written beside the typed table."""
    run = _run(spark, data_dir, as_of)
    run.typed_transactions
    hot = _raw_hot_clients(run)
    df = quality.transaction_validation_report(run.raw.account_txns, run.raw.kyc_clients, run.countries, hot)
    return run.store.write(df, "transaction_quarantine")


def _raw_hot_clients(run: RiskRun) -> list:
    """Clients carrying at least 1% of all stored feed rows."""
    return heavy_keys(quality.key_counts(run.raw.account_txns, "client_id"), "client_id", "n")


def duplicate_transaction_deliveries(spark, data_dir, as_of=AS_OF):
    """Transactions stored more than once and whether the latest version changed them."""
    return quality.duplicate_transaction_deliveries(_run(spark, data_dir, as_of).raw.account_txns)


def orphan_transactions(spark, data_dir, as_of=AS_OF):
    """Current transactions whose client is missing or unknown."""
    run = _run(spark, data_dir, as_of)
    return quality.orphan_transactions(run.typed_transactions, run.typed_clients, run.hot_clients)


def unknown_country_values(spark, data_dir, as_of=AS_OF):
    """Country texts in client and transaction data that match no dimension row."""
    run = _run(spark, data_dir, as_of)
    return quality.unknown_country_values(run.raw.kyc_clients, run.raw.account_txns, run.countries)


def arrival_lag_distribution(spark, data_dir, as_of=AS_OF):
    """Days from value date to first arrival, with each lag's share of transactions."""
    run = _run(spark, data_dir, as_of)
    counts = quality.arrival_lags(run.raw.account_txns)
    return _with_global_share(counts, "n_transactions", "share").select(
        F.col("lag_days").cast("int"), "n_transactions", "share"
    )


def future_dated_transactions(spark, data_dir, as_of=AS_OF):
    """Current transactions dated after as_of."""
    run = _run(spark, data_dir, as_of)
    return quality.future_dated_transactions(run.typed_transactions, as_of)


def dormant_clients(spark, data_dir, as_of=AS_OF):
    """Clients with no current transaction."""
    run = _run(spark, data_dir, as_of)
    return quality.dormant_clients(run.typed_clients, run.typed_transactions, as_of)


def tx_origin_lookup(spark, data_dir, as_of=AS_OF):
    """Recorded origin country of each transaction against its client's residence."""
    run = _run(spark, data_dir, as_of)
    return quality.tx_origin_lookup(run.typed_transactions, run.typed_clients, run.hot_clients)


def kyc_status_from_document(spark, data_dir, as_of=AS_OF):
    """KYC status derived from the document of record, compared with the stored one."""
    run = _run(spark, data_dir, as_of)
    return quality.kyc_status_from_document(run.typed_clients, run.document_of_record)


def client_age(spark, data_dir, as_of=AS_OF):
    """Client age recomputed at as_of next to the stored age."""
    return quality.client_age(_run(spark, data_dir, as_of).typed_clients, as_of)


def document_conflicts(spark, data_dir, as_of=AS_OF):
    """Clients with several identity documents and the one chosen as record."""
    return quality.document_conflicts(_run(spark, data_dir, as_of).typed_documents)


def document_status_counts(spark, data_dir, as_of=AS_OF):
    """Documents by type and verification status, with how many are documents of record."""
    return quality.document_status_counts(_run(spark, data_dir, as_of).typed_documents)


def kyc_status_by_country(spark, data_dir, as_of=AS_OF):
    """Clients by country of residence and KYC status."""
    run = _run(spark, data_dir, as_of)
    return quality.kyc_status_by_country(run.typed_clients, run.countries)


# ---- enrichment --------------------------------------------------------------------------


def enriched_transactions(spark, data_dir, as_of=AS_OF, store=None):
    """Each current transaction with client, country risk, document, day offsets and border flags."""
    return _run(spark, data_dir, as_of, store).enriched_transactions


def client_aggregates(spark, data_dir, as_of=AS_OF, store=None):
    """Per-client activity aggregates over current transactions."""
    return _run(spark, data_dir, as_of, store).client_aggregates


def enrichment_from_csv(spark, folder, as_of=AS_OF, store=None):
    """The enriched clients from extracts that source systems deliver as folders of CSV files, ``<folder>/<name>.csv``."""
    raw = RawTables.load_csv(spark, folder, ["kyc_clients", "kyc_documents", "account_txns", "country_risk"])
    run = RiskRun(spark, folder, as_of=as_of, store=store, raw=raw)
    run.enriched_transactions
    run.client_aggregates
    return run.enriched_clients


def enriched_clients(spark, data_dir, as_of=AS_OF, store=None):
    """Every client with aggregates, country risk, document status and recent counts."""
    return _run(spark, data_dir, as_of, store).enriched_clients


def windowed_risk_counts(spark, data_dir, as_of=AS_OF):
    """Failures within 30 days and border crossings within 90 days, per client."""
    return _run(spark, data_dir, as_of).windowed_counts


def client_risk_flags(spark, data_dir, as_of=AS_OF):
    """Residence in a country named by transaction rules, high-risk destinations, failure alias."""
    run = _run(spark, data_dir, as_of)
    named = rules.countries_named_by_rules(run.scoped_rules)
    ec = run.enriched_clients
    flagged = ec.join(bounded_broadcast(named.withColumn("__listed", F.lit(1))), ec["country"] == named["named_country"], "left")
    return flagged.select(
        "client_id",
        F.coalesce(F.col("__listed"), F.lit(0)).cast("int").alias("tx_from_high_risk_origin"),
        F.when(F.col("high_risk_cross_border_count") > 0, F.lit(1)).otherwise(F.lit(0)).alias("tx_to_high_risk_dest"),
        F.col("failed_transaction_count").alias("failed_tx_last_30_days"),
    )


def country_risk_exposure(spark, data_dir, as_of=AS_OF):
    """Money flow and border crossings per destination country."""
    return insights.country_risk_exposure(_run(spark, data_dir, as_of).enriched_transactions)


def high_risk_corridors(spark, data_dir, as_of=AS_OF):
    """Corridors carrying cross-border payments into high-risk countries."""
    return insights.high_risk_corridors(_run(spark, data_dir, as_of).enriched_transactions)


def corridor_velocity(spark, data_dir, as_of=AS_OF):
    """Weekly cross-border payments per corridor and their growth, to spot a sudden flow into high-risk places."""
    run = _run(spark, data_dir, as_of)
    current = typed.typed_transactions(run.raw.account_txns, run.countries)
    return insights.corridor_velocity(enrich.transaction_facts(current, run.countries, as_of), as_of)


def structuring_deposits(spark, data_dir, as_of=AS_OF):
    """Clients who split a large sum into deposits that each stay under the large-transaction limit."""
    run = _run(spark, data_dir, as_of)
    return insights.structuring_deposits(typed.typed_transactions(run.raw.account_txns, run.countries))


def round_trip_payments(spark, data_dir, as_of=AS_OF):
    """Money that leaves a client and comes back within a week in nearly the same amount, a sign of circular flows."""
    run = _run(spark, data_dir, as_of)
    return behaviour.round_trip_payments(run.typed_transactions)


def client_behaviour_shift(spark, data_dir, as_of=AS_OF):
    """Each client's last month against the client's own two months before, to spot unusual changes."""
    run = _run(spark, data_dir, as_of)
    transactions = typed.typed_transactions(run.raw.account_txns, run.countries)
    return behaviour.client_behaviour_shift(typed.typed_clients(run.raw.kyc_clients, run.countries), transactions, as_of)


def daily_transaction_volume(spark, data_dir, as_of=AS_OF):
    """Daily counts and amounts by status."""
    return insights.daily_transaction_volume(_run(spark, data_dir, as_of).enriched_transactions)


def customer_type_amount_stats(spark, data_dir, as_of=AS_OF):
    """Transaction volume and size by customer type."""
    return insights.customer_type_amount_stats(_run(spark, data_dir, as_of).enriched_transactions)


def large_transactions_last_7_days(spark, data_dir, as_of=AS_OF):
    """Large transactions of the last week with the client's weekly large count."""
    run = _run(spark, data_dir, as_of)
    return insights.large_transactions_last_7_days(run.enriched_transactions, run.enriched_clients, run.hot_clients)


# ---- rules -------------------------------------------------------------------------------


def rules_by_scope(spark, data_dir, as_of=AS_OF):
    """The rule catalog split by scope; fails when a condition names an unknown column."""
    run = _run(spark, data_dir, as_of)
    run.rule_list
    return run.scoped_rules


def client_rule_summary(spark, data_dir, as_of=AS_OF, store=None):
    """Rule score and explanation of every enriched client."""
    return _run(spark, data_dir, as_of, store).client_rule_summary


def tx_rule_summary(spark, data_dir, as_of=AS_OF, store=None):
    """Rule score and explanation of every enriched transaction."""
    return _run(spark, data_dir, as_of, store).tx_rule_summary


def client_rule_summary_declared(spark, data_dir, as_of=AS_OF):
    """Client scores under the catalog as declared, with windowed counts."""
    run = _run(spark, data_dir, as_of)
    declared = rules.declared_rules(run.rule_list, rules.CLIENT)
    df = run.enriched_clients.join(run.windowed_counts, "client_id", "left")
    return rules.score(df, declared, "total_risk_score").select(*CLIENT_RULE_SUMMARY_COLUMNS)


def tx_rule_summary_declared(spark, data_dir, as_of=AS_OF):
    """Transaction scores under every declared transaction rule."""
    run = _run(spark, data_dir, as_of)
    declared = rules.declared_rules(run.rule_list, rules.TRANSACTION)
    return rules.score(run.enriched_transactions, declared, "transaction_risk_score").select(*TX_RULE_SUMMARY_COLUMNS)


def client_rule_hits(spark, data_dir, as_of=AS_OF):
    """One row per client and fired client rule."""
    run = _run(spark, data_dir, as_of)
    return rules.rule_hits(run.enriched_clients, run.client_rules, ["client_id"]).select(
        "client_id", "rule_id", "display_name", "risk_weight"
    )


def tx_rule_hits(spark, data_dir, as_of=AS_OF):
    """One row per transaction and fired transaction rule."""
    run = _run(spark, data_dir, as_of)
    return rules.rule_hits(run.enriched_transactions, run.tx_rules, ["transaction_id", "client_id"]).select(
        "transaction_id", "rule_id", "client_id", "display_name", "risk_weight"
    )


def rule_hit_counts(spark, data_dir, as_of=AS_OF):
    """How many rows each active rule flags, per scope, in one aggregate pass per table."""
    run = _run(spark, data_dir, as_of)
    parts = [
        rules.hit_counts(run.enriched_clients, run.client_rules),
        rules.hit_counts(run.enriched_transactions, run.tx_rules),
    ]
    rows = [r for p in parts for r in p]
    return spark.createDataFrame(
        rows,
        "rule_id int, scope string, display_name string, risk_weight double, hits long, population long, weighted_total double",
    )


def top_risky_clients(spark, data_dir, as_of=AS_OF):
    """The hundred clients with the highest rule score."""
    summary = _run(spark, data_dir, as_of).client_rule_summary
    key = F.rint(F.col("total_risk_score") * F.lit(1e9))
    top = summary.orderBy(key.desc(), F.col("client_id").asc()).limit(100)
    # The window spans the 100 selected rows only.
    w = Window.orderBy(F.rint(F.col("total_risk_score") * F.lit(1e9)).desc(), F.col("client_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "client_id", "name", "total_risk_score", "triggered_rules"
    )


def rule_score_distribution(spark, data_dir, as_of=AS_OF):
    """Histogram of rounded client rule scores with cumulative shares."""
    hist = insights.rule_score_histogram(_run(spark, data_dir, as_of).client_rule_summary).checkpoint(eager=True)
    total = hist.agg(F.sum("n_clients")).first()[0] or 0
    # The histogram holds one row per distinct sum of rule weights, a set bounded by the catalog.
    w = Window.orderBy("score").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return hist.select("score", "n_clients", (F.sum("n_clients").over(w) / F.lit(float(total))).alias("cumulative_share"))


def report_preview(spark, data_dir, as_of=AS_OF):
    """First ten rows of the client rule summary by client_id."""
    return _run(spark, data_dir, as_of).client_rule_summary.orderBy("client_id").limit(10)


def csv_export_roundtrip(spark, data_dir, as_of=AS_OF, store=None):
    """Export the client rule summary as CSV with a header and read it back with its schema."""
    run = _run(spark, data_dir, as_of, store)
    path = run.store.path("client_rule_summary_csv")
    write_csv(run.client_rule_summary, path)
    return read_csv(spark, path, schemas.CLIENT_RULE_SUMMARY)


# ---- features, calibration, forests --------------------------------------------------------


def client_features(spark, data_dir, as_of=AS_OF):
    """The five numeric client features of the anomaly model."""
    return _run(spark, data_dir, as_of).client_features


def tx_features(spark, data_dir, as_of=AS_OF):
    """The four binary transaction features of the anomaly model."""
    return _run(spark, data_dir, as_of).tx_features


def client_scaled_features(spark, data_dir, as_of=AS_OF):
    """Client features standardized over the batch (population deviation)."""
    return _run(spark, data_dir, as_of).client_scaled


def tx_scaled_features(spark, data_dir, as_of=AS_OF):
    """Transaction flags standardized over the batch."""
    return _run(spark, data_dir, as_of).tx_scaled


def iforest_fit_clients(spark, data_dir, as_of=AS_OF, seed=settings.FOREST_SEED):
    """Node table of the 150-tree client forest."""
    run = RiskRun(spark, data_dir, as_of=as_of, seed=seed)
    return run.client_model.to_frame(spark)


def iforest_fit_transactions(spark, data_dir, as_of=AS_OF, seed=settings.FOREST_SEED):
    """Node table of the 150-tree transaction forest."""
    run = RiskRun(spark, data_dir, as_of=as_of, seed=seed)
    return run.tx_model.to_frame(spark)


def client_ml_scores(spark, data_dir, as_of=AS_OF, seed=settings.FOREST_SEED, store=None):
    """Anomaly score, flag, 0-100 risk score and band of every client; saves the models."""
    run = RiskRun(spark, data_dir, as_of=as_of, seed=seed, store=store)
    out = run.client_ml_scores
    run.save_models(("client",))
    return out


def tx_ml_scores(spark, data_dir, as_of=AS_OF, seed=settings.FOREST_SEED, store=None):
    """Anomaly score, flag, risk score, category and reason of every transaction; saves the models."""
    run = RiskRun(spark, data_dir, as_of=as_of, seed=seed, store=store)
    out = run.tx_ml_scores
    run.save_models(("tx",))
    return out


def client_anomaly_drivers(spark, data_dir, as_of=AS_OF, seed=settings.FOREST_SEED):
    """How much each feature contributes to a client's anomaly score, compared with a typical client."""
    run = RiskRun(spark, data_dir, as_of=as_of, seed=seed)
    typical = iforest.raw_scores(run.client_model.arrays(), np.zeros((1, len(features.CLIENT_FEATURES))))[0]
    explained = drivers.with_contributions(run.client_calibrated, run.client_model)
    return explained.select(
        "client_id",
        "ml_anomaly_score",
        F.lit(float(typical) - run.client_calibration.threshold).alias("typical_score"),
        *[f"shap_{name}" for name in features.CLIENT_FEATURES],
        drivers.main_driver(features.CLIENT_FEATURES).alias("main_driver"),
    )


def contamination_calibration(spark, data_dir, as_of=AS_OF, seed=settings.FOREST_SEED, rates=settings.CONTAMINATION_RATES):
    """How many clients with rejected documents the anomaly model catches at each contamination rate, to choose one by measurement."""
    run = RiskRun(spark, data_dir, as_of=as_of, seed=seed)
    status = F.col("doc_verification_status")
    return cal.caught_by_rate(run.client_scored, "raw_score", status == "Failed", status == "Verified", list(rates))


def client_risk_trend(spark, data_dir, dates=settings.TREND_DATES, seed=settings.FOREST_SEED):
    """Each client's rule and model scores at successive dates, to see which clients are deteriorating.

    A date sees what was known at its start. The model is fitted and calibrated once over all dates, so that its
    scores compare between them.
    """
    run = RiskRun(spark, data_dir, as_of=max(dates), seed=seed)
    enriched = history.enriched_clients_at(run.raw, run.countries, sorted(dates))
    scored = rules.score(enriched, run.client_rules, "total_risk_score").withColumns(features.client_feature_columns())
    keys = ["client_id", "as_of", "total_risk_score"]
    rows = run.store.write(scored.select(*keys, *features.CLIENT_FEATURES), "client_features_by_date")
    scaled = features.ScalerStats.fit(rows, features.CLIENT_FEATURES).transform(rows, keys)
    names = [f"z_{name}" for name in features.CLIENT_FEATURES]
    drawn_by = scaled.withColumn("row_id", F.concat_ws(" ", "client_id", "as_of"))
    model = iforest.fit_forest(drawn_by, "row_id", names, run.n_trees, settings.FOREST_MAX_SAMPLES, seed)
    with_raw = run.store.write(iforest.score_forest(scaled, model).select(*keys, "raw_score"), "client_scores_by_date")
    calibrated, _ = cal.calibrate(with_raw, "raw_score", settings.CLIENT_CONTAMINATION)

    def change(score):
        return round2(F.col(score) - F.lag(score).over(Window.partitionBy("client_id").orderBy("as_of")))

    return calibrated.select(
        *keys,
        change("total_risk_score").alias("rule_score_change"),
        "ml_anomaly_score",
        "ml_risk_score",
        change("ml_risk_score").alias("ml_risk_change"),
    )


def fit_transaction_model(spark, data_dir, before, store, as_of=AS_OF, seed=settings.FOREST_SEED):
    """Fit the transaction model on what had arrived ``before`` a time, and save it with its calibration in ``store``."""
    raw = RawTables.load(spark, data_dir)
    raw = replace(raw, account_txns=raw.account_txns.filter(F.col("ingested_at") < F.lit(before)))
    RiskRun(spark, data_dir, as_of=as_of, seed=seed, store=store, raw=raw).save_models(("tx",))


def score_new_transactions(spark, data_dir, since=settings.MODEL_CUTOFF, store=None, as_of=AS_OF, seed=settings.FOREST_SEED):
    """Scores of the transactions that arrived ``since`` a time, from the model saved in ``store``, without refitting.

    Without a ``store``, a model is first fitted on what had arrived before. A score depends on the saved model and
    the row alone, never on other new rows.
    """
    if store is None:
        store = TableStore.fresh(spark, "transaction-model")
        fit_transaction_model(spark, data_dir, since, store, as_of, seed)
    scaler = features.ScalerStats.from_frame(store.read("model/tx/scaler"), features.TX_FEATURES)
    model = iforest.ForestModel.from_frames(store.read("model/tx/trees"), store.read("model/tx/meta"))
    calibration = cal.Calibration(*store.read("model/tx/calibration").select("threshold", "low", "high").first())
    run = _run(spark, data_dir, as_of)
    current = typed.typed_transactions(run.raw.account_txns, run.countries).filter(F.col("ingested_at") >= F.lit(since))
    facts = enrich.transaction_facts(current, run.countries, as_of).withColumns(features.tx_feature_columns())
    scored = facts.join(F.broadcast(features.flag_scores(spark, scaler, model)), features.TX_FEATURES)
    scored, _ = cal.calibrate(scored, "raw_score", settings.TX_CONTAMINATION, calibration)
    return scored.select(
        "transaction_id",
        "client_id",
        "ml_anomaly_score",
        "ml_anomaly_flag",
        F.least(F.greatest("ml_risk_score", F.lit(0.0)), F.lit(100.0)).alias("ml_risk_score"),
        cal.tx_risk_category(F.col("ml_anomaly_flag")).alias("ml_risk_category"),
        cal.tx_anomaly_reason().alias("reason"),
    )


def forest_model_export(spark, data_dir, as_of=AS_OF, seed=settings.FOREST_SEED):
    """Save both scalers, forests and thresholds; returns the saved tree nodes by entity."""
    run = RiskRun(spark, data_dir, as_of=as_of, seed=seed)
    run.save_models()
    return run.store.read("model/client/trees").withColumn("entity", F.lit("client")).unionByName(
        run.store.read("model/tx/trees").withColumn("entity", F.lit("transaction"))
    )


def forest_model_reload_scores(spark, data_dir, as_of=AS_OF, seed=settings.FOREST_SEED):
    """Score clients with the fitted client model and with its saved-and-reloaded copy."""
    run = RiskRun(spark, data_dir, as_of=as_of, seed=seed)
    fitted = run.client_calibrated.select("client_id", "ml_anomaly_score", "ml_anomaly_flag")
    run.save_models(("client",))
    scaler = features.ScalerStats.from_frame(run.store.read("model/client/scaler"), features.CLIENT_FEATURES)
    model = iforest.ForestModel.from_frames(run.store.read("model/client/trees"), run.store.read("model/client/meta"))
    c = run.store.read("model/client/calibration").first()
    calib = cal.Calibration(c["threshold"], c["low"], c["high"])
    feats = run.client_features
    z = feats.select("client_id", *scaler.columns())
    reloaded = iforest.score_forest(z, model, "raw_reloaded")
    reloaded = reloaded.select(
        "client_id",
        calib.score("raw_reloaded").alias("score_reloaded"),
    ).withColumn("flag_reloaded", cal.anomaly_flag(F.col("score_reloaded")))
    return fitted.join(reloaded, "client_id").select(
        "client_id",
        F.col("ml_anomaly_score").alias("score_fitted"),
        "score_reloaded",
        F.col("ml_anomaly_flag").alias("flag_fitted"),
        "flag_reloaded",
    )


def _client_stand_in(run: RiskRun) -> DataFrame:
    """Enriched clients with features, rule score and the calibrated stand-in score."""
    df = run.enriched_clients.withColumns(features.client_feature_columns())
    df = rules.score(df, run.client_rules, "total_risk_score")
    df = df.withColumn("raw_score", cal.client_stand_in_score())
    df = df.checkpoint(eager=True)
    df, _ = cal.calibrate(df, "raw_score", settings.CLIENT_CONTAMINATION)
    return df.withColumn("ml_risk_category", cal.client_risk_band(F.col("ml_risk_score")))


def _tx_stand_in(run: RiskRun) -> DataFrame:
    df = run.enriched_transactions.withColumns(features.tx_feature_columns())
    df = df.withColumn("raw_score", cal.tx_stand_in_score())
    df, _ = cal.calibrate(df, "raw_score", settings.TX_CONTAMINATION)
    return df.withColumn("ml_risk_category", cal.tx_risk_category(F.col("ml_anomaly_flag")))


def client_score_calibration(spark, data_dir, as_of=AS_OF):
    """Calibration of a deterministic stand-in client score: shift, flag, 0-100 score, band."""
    df = _client_stand_in(_run(spark, data_dir, as_of))
    return df.select("client_id", "ml_anomaly_score", "ml_anomaly_flag", "ml_risk_score", "ml_risk_category")


def tx_score_calibration(spark, data_dir, as_of=AS_OF):
    """Calibration of a deterministic stand-in transaction score."""
    df = _tx_stand_in(_run(spark, data_dir, as_of))
    return df.select("transaction_id", "ml_anomaly_score", "ml_anomaly_flag", "ml_risk_score", "ml_risk_category")


def tx_anomaly_reason(spark, data_dir, as_of=AS_OF):
    """Reasons of the stand-in flags: the set features of each flagged transaction."""
    df = _tx_stand_in(_run(spark, data_dir, as_of))
    return df.select("transaction_id", "ml_anomaly_flag", cal.tx_anomaly_reason().alias("reason"))


def _approx_threshold(df: DataFrame, p: float) -> DataFrame:
    thr = approx_quantile(df, "raw_score", p, rank_error=0.01)
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(thr).cast("double").alias("threshold"),
        F.count_if(F.col("raw_score") < F.lit(thr)).alias("flagged"),
    )


def approx_client_anomaly_threshold(spark, data_dir, as_of=AS_OF):
    """Contamination threshold of stand-in client scores within 1% rank error."""
    run = _run(spark, data_dir, as_of)
    df = run.client_features.withColumn("raw_score", cal.client_stand_in_score())
    return _approx_threshold(df, settings.CLIENT_CONTAMINATION)


def approx_tx_anomaly_threshold(spark, data_dir, as_of=AS_OF):
    """Contamination threshold of stand-in transaction scores within 1% rank error."""
    run = _run(spark, data_dir, as_of)
    df = run.enriched_transactions.withColumn("raw_score", cal.tx_stand_in_score())
    return _approx_threshold(df, settings.TX_CONTAMINATION)


# ---- reports -----------------------------------------------------------------------------


def client_combined_report(spark, data_dir, as_of=AS_OF, seed=settings.FOREST_SEED, store=None):
    """Rule and model scores of every client in one report row."""
    return RiskRun(spark, data_dir, as_of=as_of, seed=seed, store=store).client_report


def tx_combined_scores(spark, data_dir, as_of=AS_OF, seed=settings.FOREST_SEED):
    """Rule and model scores of every transaction, before filtering."""
    return RiskRun(spark, data_dir, as_of=as_of, seed=seed).tx_combined


def suspicious_transactions(spark, data_dir, as_of=AS_OF, seed=settings.FOREST_SEED, store=None):
    """Transactions the model flags or any rule scores; records the filter counts."""
    run = RiskRun(spark, data_dir, as_of=as_of, seed=seed, store=store)
    out = run.suspicious
    run.suspicious_counts
    return out


def suspicious_filter_counts(spark, data_dir, as_of=AS_OF, seed=settings.FOREST_SEED):
    """Rows before the suspicious filter, kept and dropped."""
    return RiskRun(spark, data_dir, as_of=as_of, seed=seed).suspicious_counts


def rules_vs_ml_agreement(spark, data_dir, as_of=AS_OF, seed=settings.FOREST_SEED):
    """Model band against whether any rule fired."""
    return insights.rules_vs_ml_agreement(RiskRun(spark, data_dir, as_of=as_of, seed=seed).client_report)


def risk_band_distribution(spark, data_dir, as_of=AS_OF, seed=settings.FOREST_SEED):
    """Clients per model band and transactions per model category."""
    run = RiskRun(spark, data_dir, as_of=as_of, seed=seed)
    return insights.risk_band_distribution(run.client_ml_scores, run.tx_ml_scores)


# ---- review ------------------------------------------------------------------------------


def review_votes(spark, data_dir, as_of=AS_OF):
    """The counted review votes per client, with the stand-in model score."""
    df = _client_stand_in(_run(spark, data_dir, as_of))
    return review.flat_votes(df, "ml_risk_score", "total_risk_score")


def investigator_vote(spark, data_dir, as_of=AS_OF):
    """The investigator's vote for clients whose other votes call for a closer look."""
    return review_votes(spark, data_dir, as_of).filter(F.col("agent_id") == F.lit("investigator_1"))


def client_verdicts(spark, data_dir, as_of=AS_OF, seed=settings.FOREST_SEED):
    """One verdict per client with mean confidence, vote counts, reasons and votes."""
    run = RiskRun(spark, data_dir, as_of=as_of, seed=seed)
    out = run.verdicts
    run.vote_audit
    return out


def review_policy_backtest(spark, data_dir, as_of=AS_OF, seed=settings.FOREST_SEED, policy=PROPOSED_POLICY):
    """Clients' review decisions today and under another policy, to see what it would change before it goes live."""
    run = RiskRun(spark, data_dir, as_of=as_of, seed=seed)
    return review.policy_backtest(run.review_input, "ml_risk_score", "risk_score_from_business_rules", policy)


def verdict_summary_by_country(spark, data_dir, as_of=AS_OF, seed=settings.FOREST_SEED):
    """Final decisions by client country with the share within the country."""
    run = RiskRun(spark, data_dir, as_of=as_of, seed=seed)
    v = review.client_verdicts(
        run.review_input, "ml_risk_score", "risk_score_from_business_rules", as_of, carry=["country"]
    )
    counts = v.groupBy("country", "final_decision").agg(F.count(F.lit(1)).alias("n_clients"))
    per_country = counts.groupBy(F.col("country").alias("__c")).agg(F.sum("n_clients").alias("__total"))
    # Both sides hold one row per (country, decision) or per country: small grouped results.
    return counts.join(per_country, counts["country"].eqNullSafe(per_country["__c"])).select(
        "country", "final_decision", "n_clients", (F.col("n_clients") / F.col("__total")).alias("share")
    )


# ---- whole run ---------------------------------------------------------------------------


def full_risk_run(spark, data_dir, as_of=AS_OF, seed=settings.FOREST_SEED, store=None):
    """Raw tables to both reports, publishing every intermediate table; returns the client report.

    A run that was stopped is taken up again by the next call, if inputs and parameters are the same.
    """
    if store is None:
        inputs = [table_path(data_dir, name) for name in schemas.RAW]
        store = PublishedTables.of_folder(spark, data_dir).resumed(inputs, as_of, seed)
    run = RiskRun(spark, data_dir, as_of=as_of, seed=seed, store=store)
    run.typed_transactions
    run.typed_clients
    run.typed_documents
    run.store.write(
        quality.transaction_validation_report(
            run.raw.account_txns, run.raw.kyc_clients, run.countries, _raw_hot_clients(run)
        ),
        "transaction_quarantine",
    )
    run.client_aggregates
    run.enriched_transactions
    run.enriched_clients
    run.client_rule_summary
    run.tx_rule_summary
    run.client_ml_scores
    run.tx_ml_scores
    run.save_models()
    run.suspicious
    run.suspicious_counts
    report = run.client_report
    if isinstance(store, PublishedTables):
        store.finish()
    return report

