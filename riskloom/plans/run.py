"""One risk run: the raw tables of a data folder taken through every stage for one ``as_of`` date.

Each stage is computed once, published (see :mod:`riskloom.sources.published`), and read back by the
stages after it. Writing cuts lineage, so a lost executor re-runs a stage from its written inputs
rather than from the raw extracts, and a rerun replaces every table with identical rows.

Scores are added as columns to the enriched tables themselves (rules are a projection, the
forest a broadcast lookup), so the reports need no join of large tables.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import settings
from riskloom.functions.joins import heavy_keys
from riskloom.operators import calibrate as cal
from riskloom.operators import enrich, features, iforest, reports, review, rules, typed
from riskloom.operators.dims import CountryLookup
from riskloom.sources import schemas
from riskloom.sources.published import PublishedTables
from riskloom.sources.tables import RawTables, TableStore

CLIENT_RULE_SUMMARY_COLUMNS = ["client_id", "name", "country", "kyc_status", "total_risk_score", "triggered_rules"]
TX_RULE_SUMMARY_COLUMNS = [
    "transaction_id",
    "client_id",
    "transaction_amount",
    "origin_country",
    "destination_country",
    "transaction_date",
    "transaction_risk_score",
    "triggered_rules",
]
CLIENT_ML_COLUMNS = [
    "client_id",
    "kyc_status_encoded",
    "ml_anomaly_score",
    "ml_anomaly_flag",
    "ml_risk_score",
    "ml_risk_category",
]
TX_ML_COLUMNS = [
    "transaction_id",
    "ml_anomaly_flag",
    "ml_anomaly_score",
    "ml_risk_score",
    "ml_risk_category",
    "reason",
]


class RiskRun:
    """Lazily computed, written-once stages of a risk run over one data folder."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        as_of: dt.date = settings.AS_OF,
        store: TableStore | None = None,
        seed: int = settings.FOREST_SEED,
        n_trees: int = settings.FOREST_TREES,
        raw: RawTables | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.as_of = as_of
        self.seed = seed
        self.n_trees = n_trees
        self.raw = raw or RawTables.load(spark, data_dir)
        self.store = store or PublishedTables.of_folder(spark, data_dir)

    # ---- typed inputs -------------------------------------------------------------------
    @cached_property
    def countries(self) -> CountryLookup:
        return CountryLookup.build(self.raw.country_risk)

    @cached_property
    def typed_transactions(self) -> DataFrame:
        return self.store.write(typed.typed_transactions(self.raw.account_txns, self.countries), "typed_transactions")

    @cached_property
    def typed_clients(self) -> DataFrame:
        return self.store.write(typed.typed_clients(self.raw.kyc_clients, self.countries), "typed_clients")

    def update_client_master(self) -> None:
        """Replace the extract's clients in the master table and add new ones; others stay as they are."""
        new = self.typed_clients
        if self.store.exists("client_master"):
            old = self.store.read("client_master", new.schema)
            new = new.unionByName(old.join(new, "client_id", "left_anti"))
        self.store.write(new, "client_master")

    @cached_property
    def typed_documents(self) -> DataFrame:
        return self.store.write(typed.typed_documents(self.raw.kyc_documents), "typed_documents")

    @cached_property
    def document_of_record(self) -> DataFrame:
        return typed.document_of_record(self.typed_documents)

    # ---- enrichment ---------------------------------------------------------------------
    @cached_property
    def facts(self) -> DataFrame:
        return enrich.transaction_facts(self.typed_transactions, self.countries, self.as_of)

    @cached_property
    def activity(self) -> DataFrame:
        return self.store.write(enrich.client_activity(self.facts), "client_activity")

    @cached_property
    def client_aggregates(self) -> DataFrame:
        return self.store.write(enrich.client_aggregates(self.activity), "client_aggregates")

    @cached_property
    def hot_clients(self) -> list:
        return heavy_keys(self.activity, "client_id", "total_transactions")

    @cached_property
    def enriched_transactions(self) -> DataFrame:
        profile = enrich.client_profile(self.typed_clients, self.document_of_record)
        df = enrich.enriched_transactions(self.facts, profile, self.hot_clients, self.as_of)
        return self.store.write(df, "enriched_transactions")

    @cached_property
    def enriched_clients(self) -> DataFrame:
        df = enrich.enriched_clients(self.typed_clients, self.activity, self.countries, self.document_of_record)
        return self.store.write(df, "enriched_clients")

    @cached_property
    def windowed_counts(self) -> DataFrame:
        return enrich.windowed_risk_counts(self.enriched_clients, self.activity)

    # ---- rules --------------------------------------------------------------------------
    @cached_property
    def scoped_rules(self) -> DataFrame:
        return rules.rules_by_scope(self.raw.compliance_rules)

    @cached_property
    def rule_list(self) -> list[rules.Rule]:
        found = rules.load_rules(self.scoped_rules)
        clients, transactions = self._empty_enriched()
        rules.validate_rules([r for r in found if r.scope == rules.CLIENT], clients)
        rules.validate_rules([r for r in found if r.scope == rules.TRANSACTION], transactions)
        return found

    def _empty_enriched(self) -> tuple[DataFrame, DataFrame]:
        """The enriched client and transaction tables without rows: conditions only need the columns."""
        raw = RawTables(**{name: self.spark.createDataFrame([], schema) for name, schema in schemas.RAW.items()})
        countries = CountryLookup.build(raw.country_risk)
        clients = typed.typed_clients(raw.kyc_clients, countries)
        record = typed.document_of_record(typed.typed_documents(raw.kyc_documents))
        facts = enrich.transaction_facts(typed.typed_transactions(raw.account_txns, countries), countries, self.as_of)
        profile = enrich.client_profile(clients, record)
        return (
            enrich.enriched_clients(clients, enrich.client_activity(facts), countries, record),
            enrich.enriched_transactions(facts, profile, [], self.as_of),
        )

    @cached_property
    def client_rules(self) -> list[rules.Rule]:
        return rules.active_rules(self.rule_list, rules.CLIENT)

    @cached_property
    def tx_rules(self) -> list[rules.Rule]:
        return rules.active_rules(self.rule_list, rules.TRANSACTION)

    @cached_property
    def client_rule_summary(self) -> DataFrame:
        df = rules.score(self.enriched_clients, self.client_rules, "total_risk_score")
        return self.store.write(df.select(*CLIENT_RULE_SUMMARY_COLUMNS), "client_rule_summary")

    @cached_property
    def tx_rule_summary(self) -> DataFrame:
        df = rules.score(self.enriched_transactions, self.tx_rules, "transaction_risk_score")
        return self.store.write(df.select(*TX_RULE_SUMMARY_COLUMNS), "tx_rule_summary")

    # ---- features and models ------------------------------------------------------------
    @cached_property
    def client_features(self) -> DataFrame:
        return features.client_features(self.enriched_clients)

    @cached_property
    def client_scaler(self) -> features.ScalerStats:
        return features.ScalerStats.fit(self.client_features, features.CLIENT_FEATURES)

    @cached_property
    def client_scaled(self) -> DataFrame:
        return self.client_scaler.transform(self.client_features, ["client_id"])

    @cached_property
    def tx_features(self) -> DataFrame:
        return features.tx_features(self.enriched_transactions)

    @cached_property
    def tx_vectors(self) -> tuple[np.ndarray, np.ndarray]:
        """The vectors of the binary flags that occur, at most sixteen, and how many transactions have each."""
        flags = features.TX_FEATURES
        rows = self.tx_features.groupBy(*flags).count().orderBy(*flags).collect()
        return np.array([r[:-1] for r in rows], float).reshape(-1, len(flags)), np.array([r[-1] for r in rows], int)

    @cached_property
    def tx_scaler(self) -> features.ScalerStats:
        return features.ScalerStats.of_counts(features.TX_FEATURES, *self.tx_vectors)

    @cached_property
    def tx_scaled(self) -> DataFrame:
        return self.tx_scaler.transform(self.tx_features, ["transaction_id"])

    @cached_property
    def client_model(self) -> iforest.ForestModel:
        z = self.client_scaled
        return iforest.fit_forest(
            z, "client_id", [c for c in z.columns if c.startswith("z_")], self.n_trees, settings.FOREST_MAX_SAMPLES, self.seed
        )

    @cached_property
    def tx_model(self) -> iforest.ForestModel:
        vectors, counts = self.tx_vectors
        names = [f"z_{name}" for name in features.TX_FEATURES]
        return iforest.fit_counted(
            names, self.tx_scaler.scaled(vectors), counts.tolist(), self.n_trees, settings.FOREST_MAX_SAMPLES, self.seed
        )

    @cached_property
    def client_scored(self) -> DataFrame:
        """Enriched clients with rule score, features, z-scores and the raw forest score."""
        df = self.enriched_clients.withColumns(features.client_feature_columns())
        df = df.select("*", *self.client_scaler.columns())
        df = rules.score(df, self.client_rules, "total_risk_score")
        return self.store.write(iforest.score_forest(df, self.client_model, "raw_score"), "client_scored")

    @cached_property
    def client_calibration(self) -> cal.Calibration:
        return cal.Calibration.fit(self.client_scored, "raw_score", settings.CLIENT_CONTAMINATION)

    @cached_property
    def client_calibrated(self) -> DataFrame:
        df, _ = cal.calibrate(self.client_scored, "raw_score", settings.CLIENT_CONTAMINATION, self.client_calibration)
        return df.withColumn("ml_risk_category", cal.client_risk_band(F.col("ml_risk_score")))

    @cached_property
    def client_ml_scores(self) -> DataFrame:
        return self.store.write(self.client_calibrated.select(*CLIENT_ML_COLUMNS), "client_ml_scores")

    @cached_property
    def tx_vector_scores(self) -> list[float]:
        """The forest's raw score of each of ``tx_vectors``."""
        vectors, _ = self.tx_vectors
        return iforest.raw_scores(self.tx_model.arrays(), self.tx_scaler.scaled(vectors)).tolist() if len(vectors) else []

    @cached_property
    def tx_calibration(self) -> cal.Calibration:
        counts: dict[float, int] = {}
        for score, n in zip(self.tx_vector_scores, self.tx_vectors[1].tolist()):
            counts[score] = counts.get(score, 0) + n
        return cal.Calibration.of_counts(counts, settings.TX_CONTAMINATION)

    @cached_property
    def tx_calibrated(self) -> DataFrame:
        """Enriched transactions with rule score, flags and model score, which is looked up by the flags."""
        df = self.enriched_transactions.withColumns(features.tx_feature_columns())
        df = rules.score(df, self.tx_rules, "transaction_risk_score")
        scores = features.flag_scores(self.spark, self.tx_scaler, self.tx_model)
        df = df.join(F.broadcast(scores), features.TX_FEATURES)
        df, _ = cal.calibrate(df, "raw_score", settings.TX_CONTAMINATION, self.tx_calibration)
        return df.withColumn("ml_risk_category", cal.tx_risk_category(F.col("ml_anomaly_flag"))).withColumn(
            "reason", cal.tx_anomaly_reason()
        )

    @cached_property
    def tx_ml_scores(self) -> DataFrame:
        return self.store.write(self.tx_calibrated.select(*TX_ML_COLUMNS), "tx_ml_scores")

    def save_models(self, entities: tuple[str, ...] = ("client", "tx")) -> None:
        """Write scaler statistics, trees, forest metadata and thresholds of the named models."""
        for name in entities:
            if name == "client":
                scaler, model, calib = self.client_scaler, self.client_model, self.client_calibration
            else:
                scaler, model, calib = self.tx_scaler, self.tx_model, self.tx_calibration
            self.store.write(scaler.to_frame(self.spark), f"model/{name}/scaler")
            self.store.write(model.to_frame(self.spark), f"model/{name}/trees")
            self.store.write(model.meta_frame(self.spark), f"model/{name}/meta")
            self.store.write(
                self.spark.createDataFrame(
                    [(calib.threshold, calib.low, calib.high)], "threshold double, low double, high double"
                ),
                f"model/{name}/calibration",
            )

    # ---- reports ------------------------------------------------------------------------
    @cached_property
    def client_report(self) -> DataFrame:
        return self.store.write(reports.client_report(self.client_calibrated), "client_combined_report")

    @cached_property
    def tx_combined(self) -> DataFrame:
        return self.store.write(reports.tx_report(self.tx_calibrated), "tx_combined_scores")

    @cached_property
    def suspicious(self) -> DataFrame:
        return self.store.write(reports.suspicious_transactions(self.tx_combined), "suspicious_transactions")

    @cached_property
    def suspicious_counts(self) -> DataFrame:
        return self.store.write(reports.suspicious_filter_counts(self.tx_combined), "suspicious_filter_counts")

    # ---- review -------------------------------------------------------------------------
    @cached_property
    def review_input(self) -> DataFrame:
        """Enriched clients with the report's model and rule scores (same rows, no join)."""
        return self.client_calibrated.withColumnRenamed("total_risk_score", "risk_score_from_business_rules")

    @cached_property
    def verdicts(self) -> DataFrame:
        df = review.client_verdicts(self.review_input, "ml_risk_score", "risk_score_from_business_rules", self.as_of)
        return self.store.write(df, "client_verdicts")

    @cached_property
    def vote_audit(self) -> DataFrame:
        return self.store.write(review.cast_votes(self.verdicts), "client_votes")
