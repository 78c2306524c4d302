"""DuckDB SQL that states what the deterministic jobs of :mod:`riskloom.plans.jobs` return.

Each constant is one query over views named after the raw tables (``kyc_clients``,
``kyc_documents``, ``account_txns``, ``country_risk``, ``compliance_rules``). The tests run
them with DuckDB and compare the rows with the Spark jobs. They share the typing rules below,
written once as common table expressions. Rule conditions of the effective catalog appear
here by rule id; names and weights still come from the catalog table.
"""

from __future__ import annotations

AS_OF_SQL = "DATE '2027-01-01'"

# Characters trimmed from both ends of a text: space, tab, newline, vertical tab, form feed, carriage return.
_WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"


def _trim(x: str) -> str:
    return f"trim({x}, {_WS})"


def _key(x: str) -> str:
    return f"lower({_trim(x)})"


def _amount(x: str) -> str:
    return f"CASE WHEN regexp_full_match({_trim(x)}, '-?[0-9]+(\\.[0-9]+)?') THEN CAST({_trim(x)} AS DOUBLE) END"


def _date(x: str) -> str:
    return f"CASE WHEN regexp_full_match({_trim(x)}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({_trim(x)} AS DATE) END"


def _enum(x: str, values: list[str]) -> str:
    whens = " ".join(f"WHEN '{v.lower()}' THEN '{v}'" for v in values)
    return f"CASE {_key(x)} {whens} END"


def _round2(x: str) -> str:
    return f"(round_even(({x}) * 100.0, 0) / 100.0)"


TYPED_CTES = f"""
cr AS (
  SELECT country, risk_level, aml_compliance_score, {_key('country')} AS k FROM country_risk
),
cur AS (
  SELECT * FROM account_txns
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC, status DESC NULLS LAST) = 1
),
typed_txns AS (
  SELECT c.transaction_id, c.client_id,
         {_amount('c.transaction_amount')} AS transaction_amount,
         {_date('c.transaction_date')} AS transaction_date,
         {_enum('c.transaction_type', ['Deposit', 'Withdrawal', 'Transfer', 'Investment'])} AS transaction_type,
         {_enum('c.status', ['Completed', 'Pending', 'Failed'])} AS status,
         coalesce(o.country, {_trim('c.origin_country')}) AS origin_country,
         coalesce(d.country, {_trim('c.destination_country')}) AS destination_country,
         c.ingested_at
  FROM cur c
  LEFT JOIN cr o ON o.k = {_key('c.origin_country')}
  LEFT JOIN cr d ON d.k = {_key('c.destination_country')}
),
one_client AS (
  SELECT * FROM kyc_clients
  QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY name DESC NULLS LAST, date_of_birth DESC NULLS LAST) = 1
),
typed_clients AS (
  SELECT c.client_id, {_trim('c.name')} AS name, {_date('c.date_of_birth')} AS date_of_birth, c.age,
         coalesce(r.country, {_trim('c.country')}) AS country, {_trim('c.email')} AS email,
         {_date('c.registration_date')} AS registration_date,
         {_enum('c.kyc_status', ['Verified', 'Pending', 'Under Review'])} AS kyc_status,
         {_enum('c.customer_type', ['Individual', 'Business', 'Corporate'])} AS customer_type
  FROM one_client c LEFT JOIN cr r ON r.k = {_key('c.country')}
),
docs0 AS (
  SELECT document_id, client_id,
         {_enum('document_type', ['Passport', 'ID Card', 'Utility Bill', 'Bank Statement'])} AS document_type,
         {_enum('verification_status', ['Verified', 'Failed', 'Pending'])} AS verification_status,
         {_date('upload_date')} AS upload_date
  FROM kyc_documents
),
typed_docs AS (
  SELECT *, client_id IS NOT NULL AND row_number() OVER (
           PARTITION BY client_id ORDER BY upload_date DESC NULLS LAST, document_id DESC) = 1 AS is_record
  FROM docs0
),
rec AS (
  SELECT client_id, document_type, verification_status AS doc_verification_status, upload_date AS doc_upload_date
  FROM typed_docs WHERE is_record
),
facts AS (
  SELECT t.*, o.risk_level AS origin_risk_level, o.aml_compliance_score AS origin_aml_score,
         d.risk_level AS destination_risk_level, d.aml_compliance_score AS destination_aml_score,
         datediff('day', t.transaction_date, {AS_OF_SQL}) AS days_since_transaction,
         CASE WHEN t.origin_country IS NOT NULL AND t.destination_country IS NOT NULL
                   AND t.origin_country = t.destination_country THEN 0 ELSE 1 END AS is_cross_border
  FROM typed_txns t
  LEFT JOIN cr o ON o.k = {_key('t.origin_country')}
  LEFT JOIN cr d ON d.k = {_key('t.destination_country')}
),
facts2 AS (
  SELECT *, CASE WHEN is_cross_border = 1 AND destination_risk_level = 'High' THEN 1 ELSE 0 END AS cross_border_to_high_risk
  FROM facts
),
enriched_txns AS (
  SELECT f.transaction_id, f.client_id, f.transaction_amount, f.transaction_date, f.transaction_type, f.status,
         f.origin_country, f.destination_country, c.name, c.country, c.age, c.kyc_status, c.customer_type,
         c.registration_date, f.origin_risk_level, f.origin_aml_score, f.destination_risk_level, f.destination_aml_score,
         r.document_type, r.doc_verification_status, r.doc_upload_date, f.days_since_transaction,
         datediff('day', c.registration_date, {AS_OF_SQL}) AS days_since_registration,
         f.is_cross_border, f.cross_border_to_high_risk
  FROM facts2 f
  LEFT JOIN typed_clients c ON c.client_id = f.client_id
  LEFT JOIN rec r ON r.client_id = f.client_id
),
activity AS (
  SELECT client_id,
         count(*) AS total_transactions,
         {_round2('coalesce(CAST(sum(CAST(transaction_amount AS DECIMAL(38,10))) AS DOUBLE), 0)')} AS total_amount,
         {_round2('CAST(avg(CAST(transaction_amount AS DECIMAL(38,10))) AS DOUBLE)')} AS avg_amount,
         {_round2('max(transaction_amount)')} AS max_amount,
         {_round2('min(transaction_amount)')} AS min_amount,
         {_round2('stddev_samp(transaction_amount)')} AS amount_std,
         CAST(sum(is_cross_border) AS BIGINT) AS cross_border_count,
         CAST(sum(cross_border_to_high_risk) AS BIGINT) AS high_risk_cross_border_count,
         count(*) FILTER (WHERE status = 'Failed') AS failed_transaction_count,
         count(*) FILTER (WHERE days_since_transaction <= 7) AS tx_last_7,
         count(*) FILTER (WHERE days_since_transaction <= 30) AS tx_last_30,
         count(*) FILTER (WHERE days_since_transaction <= 7 AND transaction_amount > 10000) AS large_tx_last_7_days,
         count(*) FILTER (WHERE days_since_transaction <= 30 AND status = 'Failed') AS failed_last_30,
         count(*) FILTER (WHERE days_since_transaction <= 90 AND is_cross_border = 1) AS cross_border_last_90,
         count(*) FILTER (WHERE days_since_transaction <= 90 AND cross_border_to_high_risk = 1) AS high_risk_cross_border_last_90
  FROM facts2 WHERE client_id IS NOT NULL GROUP BY client_id
),
enriched_clients AS (
  SELECT c.client_id, c.name, c.date_of_birth, c.age, c.country, c.email, c.registration_date, c.kyc_status, c.customer_type,
         coalesce(a.total_transactions, 0) AS total_transactions, coalesce(a.total_amount, 0) AS total_amount,
         coalesce(a.avg_amount, 0) AS avg_amount, coalesce(a.max_amount, 0) AS max_amount,
         coalesce(a.min_amount, 0) AS min_amount, coalesce(a.amount_std, 0) AS amount_std,
         coalesce(a.cross_border_count, 0) AS cross_border_count,
         coalesce(a.high_risk_cross_border_count, 0) AS high_risk_cross_border_count,
         coalesce(a.failed_transaction_count, 0) AS failed_transaction_count,
         r.country AS country_orig, r.risk_level AS client_country_risk_level,
         r.aml_compliance_score AS client_country_aml_score, d.doc_verification_status,
         coalesce(a.tx_last_7, 0) AS tx_last_7, coalesce(a.tx_last_30, 0) AS tx_last_30,
         coalesce(a.large_tx_last_7_days, 0) AS large_tx_last_7_days
  FROM typed_clients c
  LEFT JOIN activity a ON a.client_id = c.client_id
  LEFT JOIN cr r ON r.k = {_key('c.country')}
  LEFT JOIN rec d ON d.client_id = c.client_id
),
rules AS (
  SELECT rule_id, risk_weight, active,
         CASE WHEN starts_with(rule_name, 'CLIENT RULE - ') THEN 'CLIENT'
              WHEN starts_with(rule_name, 'TRANSACTION RULE - ') THEN 'TRANSACTION' END AS scope,
         CASE WHEN starts_with(rule_name, 'CLIENT RULE - ') THEN substr(rule_name, 15)
              ELSE substr(rule_name, 20) END AS display_name
  FROM compliance_rules
),
client_hits AS (
  SELECT c.client_id, r.rule_id, r.display_name, r.risk_weight
  FROM enriched_clients c JOIN rules r ON r.scope = 'CLIENT' AND r.active AND coalesce(CASE r.rule_id
      WHEN 4 THEN c.kyc_status IS DISTINCT FROM 'Verified'
      WHEN 5 THEN c.failed_transaction_count > 3
      WHEN 6 THEN c.large_tx_last_7_days > 5
      WHEN 7 THEN c.doc_verification_status = 'Failed'
      WHEN 8 THEN c.cross_border_count > 5
      WHEN 9 THEN c.high_risk_cross_border_count > 2 END, false)
),
tx_hits AS (
  SELECT t.transaction_id, r.rule_id, t.client_id, r.display_name, r.risk_weight
  FROM enriched_txns t JOIN rules r ON r.scope = 'TRANSACTION' AND r.active AND coalesce(CASE r.rule_id
      WHEN 1 THEN t.transaction_amount > 10000
      WHEN 2 THEN t.origin_country IN ('Nigeria', 'Russia')
      WHEN 3 THEN t.destination_country IN ('Nigeria', 'Russia')
      WHEN 10 THEN t.cross_border_to_high_risk = 1
      WHEN 11 THEN t.transaction_amount > 10000 AND t.transaction_type = 'Withdrawal' END, false)
),
client_summary AS (
  SELECT c.client_id, c.name, c.country, c.kyc_status,
         coalesce((SELECT sum(h.risk_weight ORDER BY h.rule_id) FROM client_hits h WHERE h.client_id = c.client_id), 0.0) AS total_risk_score,
         coalesce((SELECT string_agg(h.display_name || '(' || CAST(h.risk_weight AS VARCHAR) || ')', ', ' ORDER BY h.rule_id)
                   FROM client_hits h WHERE h.client_id = c.client_id), 'None') AS triggered_rules
  FROM enriched_clients c
),
tx_summary AS (
  SELECT t.transaction_id, t.client_id, t.transaction_amount, t.origin_country, t.destination_country, t.transaction_date,
         coalesce(s.score, 0.0) AS transaction_risk_score, coalesce(s.labels, 'None') AS triggered_rules
  FROM enriched_txns t LEFT JOIN (
    SELECT transaction_id, sum(risk_weight ORDER BY rule_id) AS score,
           string_agg(display_name || '(' || CAST(risk_weight AS VARCHAR) || ')', ', ' ORDER BY rule_id) AS labels
    FROM tx_hits GROUP BY transaction_id) s ON s.transaction_id = t.transaction_id
)
"""


def _with(body: str) -> str:
    return f"WITH {TYPED_CTES.strip()}\n{body.strip()}\n"


TYPED_TRANSACTIONS_SQL = _with("SELECT * FROM typed_txns")
TYPED_CLIENTS_SQL = _with("SELECT * FROM typed_clients")
TYPED_DOCUMENTS_SQL = _with("SELECT * FROM typed_docs")
ENRICHED_TRANSACTIONS_SQL = _with("SELECT * FROM enriched_txns")
CLIENT_AGGREGATES_SQL = _with(
    """SELECT client_id, total_transactions, total_amount, avg_amount, max_amount, min_amount, amount_std,
              cross_border_count, high_risk_cross_border_count, failed_transaction_count FROM activity"""
)
ENRICHED_CLIENTS_SQL = _with("SELECT * FROM enriched_clients")
WINDOWED_RISK_COUNTS_SQL = _with(
    """SELECT c.client_id, coalesce(a.failed_last_30, 0) AS failed_last_30,
              coalesce(a.cross_border_last_90, 0) AS cross_border_last_90,
              coalesce(a.high_risk_cross_border_last_90, 0) AS high_risk_cross_border_last_90
       FROM enriched_clients c LEFT JOIN activity a USING (client_id)"""
)
CLIENT_RULE_SUMMARY_SQL = _with("SELECT * FROM client_summary")
TX_RULE_SUMMARY_SQL = _with("SELECT * FROM tx_summary")
CLIENT_RULE_HITS_SQL = _with("SELECT * FROM client_hits")
TX_RULE_HITS_SQL = _with("SELECT * FROM tx_hits")
REPORT_PREVIEW_SQL = _with("SELECT * FROM client_summary ORDER BY client_id LIMIT 10")
TOP_RISKY_CLIENTS_SQL = _with(
    """SELECT CAST(row_number() OVER (ORDER BY round(total_risk_score, 9) DESC, client_id) AS INTEGER) AS rank,
              client_id, name, total_risk_score, triggered_rules
       FROM client_summary ORDER BY round(total_risk_score, 9) DESC, client_id LIMIT 100"""
)
RULE_SCORE_DISTRIBUTION_SQL = _with(
    f"""SELECT score, n_clients, sum(n_clients) OVER (ORDER BY score) / sum(n_clients) OVER () AS cumulative_share
        FROM (SELECT {_round2('total_risk_score')} AS score, count(*) AS n_clients FROM client_summary GROUP BY 1)"""
)
ORPHAN_TRANSACTIONS_SQL = _with(
    """SELECT t.transaction_id, t.client_id,
              CASE WHEN t.client_id IS NULL THEN 'missing_client_id' ELSE 'unknown_client' END AS reason,
              t.transaction_amount, t.transaction_date, t.ingested_at
       FROM typed_txns t WHERE t.client_id IS NULL
          OR NOT EXISTS (SELECT 1 FROM typed_clients c WHERE c.client_id = t.client_id)"""
)
DORMANT_CLIENTS_SQL = _with(
    f"""SELECT client_id, name, country, registration_date,
               datediff('day', registration_date, {AS_OF_SQL}) AS days_since_registration
        FROM typed_clients c WHERE NOT EXISTS (SELECT 1 FROM typed_txns t WHERE t.client_id = c.client_id)"""
)
FUTURE_DATED_TRANSACTIONS_SQL = _with(
    f"""SELECT transaction_id, client_id, transaction_amount, transaction_date,
               datediff('day', {AS_OF_SQL}, transaction_date) AS days_ahead
        FROM typed_txns WHERE transaction_date > {AS_OF_SQL}"""
)
CLIENT_AGE_SQL = _with(
    f"""SELECT client_id, date_of_birth, datediff('day', date_of_birth, {AS_OF_SQL}) AS age_days,
               CAST(floor(datediff('day', date_of_birth, {AS_OF_SQL}) / 365) AS INTEGER) AS age_years, age AS stored_age
        FROM typed_clients"""
)
KYC_STATUS_FROM_DOCUMENT_SQL = _with(
    """SELECT c.client_id, c.kyc_status AS stored_status,
              CASE r.doc_verification_status WHEN 'Verified' THEN 'Verified' WHEN 'Pending' THEN 'Pending'
                   WHEN 'Failed' THEN 'Under Review' END AS derived_status,
              c.kyc_status IS NOT DISTINCT FROM (CASE r.doc_verification_status WHEN 'Verified' THEN 'Verified'
                   WHEN 'Pending' THEN 'Pending' WHEN 'Failed' THEN 'Under Review' END) AS agrees
       FROM typed_clients c LEFT JOIN rec r USING (client_id)"""
)
TX_ORIGIN_LOOKUP_SQL = _with(
    """SELECT t.transaction_id, t.client_id, t.origin_country AS recorded_origin, c.country AS client_country,
              t.origin_country IS NOT DISTINCT FROM c.country AS matches
       FROM typed_txns t JOIN typed_clients c USING (client_id)"""
)
DOCUMENT_STATUS_COUNTS_SQL = _with(
    """SELECT document_type, verification_status, count(*) AS n_documents, count(*) FILTER (WHERE is_record) AS n_record
       FROM typed_docs GROUP BY ALL"""
)
DOCUMENT_CONFLICTS_SQL = _with(
    """SELECT client_id, count(*) AS n_documents, count(DISTINCT verification_status) AS n_statuses,
              max(document_id) FILTER (WHERE is_record) AS record_document_id,
              max(verification_status) FILTER (WHERE is_record) AS record_status,
              count(DISTINCT verification_status) > 1 AS statuses_differ
       FROM typed_docs WHERE client_id IS NOT NULL GROUP BY client_id HAVING count(*) >= 2"""
)
KYC_STATUS_BY_COUNTRY_SQL = _with(
    f"""SELECT g.country, g.kyc_status, r.risk_level, g.n_clients
        FROM (SELECT country, kyc_status, count(*) AS n_clients FROM typed_clients GROUP BY ALL) g
        LEFT JOIN cr r ON r.k = {_key('g.country')}"""
)
DAILY_TRANSACTION_VOLUME_SQL = _with(
    """SELECT transaction_date, status, count(*) AS n_transactions, coalesce(CAST(sum(CAST(transaction_amount AS DECIMAL(38,10))) AS DOUBLE), 0) AS total_amount,
              count(*) FILTER (WHERE transaction_amount > 10000) AS n_large, CAST(sum(is_cross_border) AS BIGINT) AS n_cross_border
       FROM enriched_txns WHERE transaction_date IS NOT NULL GROUP BY ALL"""
)
COUNTRY_RISK_EXPOSURE_SQL = _with(
    """SELECT destination_country, max(destination_risk_level) AS risk_level, count(*) AS n_transactions,
              count(DISTINCT client_id) AS n_clients, coalesce(CAST(sum(CAST(transaction_amount AS DECIMAL(38,10))) AS DOUBLE), 0) AS total_amount,
              CAST(sum(is_cross_border) AS BIGINT) AS n_cross_border,
              CAST(sum(cross_border_to_high_risk) AS BIGINT) AS n_high_risk_cross_border
       FROM enriched_txns GROUP BY destination_country"""
)
HIGH_RISK_CORRIDORS_SQL = _with(
    """SELECT origin_country, destination_country, max(origin_risk_level) AS origin_risk_level, count(*) AS n_transactions,
              count(DISTINCT client_id) AS n_clients, coalesce(CAST(sum(CAST(transaction_amount AS DECIMAL(38,10))) AS DOUBLE), 0) AS total_amount,
              max(transaction_amount) AS max_amount
       FROM enriched_txns WHERE cross_border_to_high_risk = 1 GROUP BY origin_country, destination_country"""
)
CUSTOMER_TYPE_AMOUNT_STATS_SQL = _with(
    """SELECT customer_type, count(DISTINCT client_id) AS n_clients, count(*) AS n_transactions,
              coalesce(CAST(sum(CAST(transaction_amount AS DECIMAL(38,10))) AS DOUBLE), 0) AS total_amount, CAST(avg(CAST(transaction_amount AS DECIMAL(38,10))) AS DOUBLE) AS avg_amount,
              max(transaction_amount) AS max_amount, CAST(sum(is_cross_border) AS BIGINT) AS n_cross_border
       FROM enriched_txns GROUP BY customer_type"""
)
LARGE_TRANSACTIONS_LAST_7_DAYS_SQL = _with(
    """SELECT t.transaction_id, t.client_id, t.transaction_amount, t.transaction_date, t.transaction_type,
              t.days_since_transaction, c.large_tx_last_7_days AS client_large_count
       FROM enriched_txns t LEFT JOIN enriched_clients c USING (client_id)
       WHERE t.transaction_amount > 10000 AND t.days_since_transaction <= 7"""
)
CLIENT_FEATURES_SQL = _with(
    """SELECT client_id, CASE kyc_status WHEN 'Verified' THEN 0 WHEN 'Under Review' THEN 2 ELSE 1 END AS kyc_status_encoded,
              cross_border_count, high_risk_cross_border_count, failed_transaction_count,
              coalesce(client_country_aml_score, 0) AS client_country_aml_score
       FROM enriched_clients"""
)
TX_FEATURES_SQL = _with(
    """SELECT transaction_id,
              CASE WHEN transaction_amount > 10000 THEN 1 ELSE 0 END AS large_tx_flag,
              CASE WHEN destination_country IN ('Nigeria', 'Russia') THEN 1 ELSE 0 END AS dest_high_risk,
              cross_border_to_high_risk,
              CASE WHEN transaction_amount > 10000 AND transaction_type = 'Withdrawal' THEN 1 ELSE 0 END AS very_large_withdrawal_flag
       FROM enriched_txns"""
)
CLIENT_RISK_FLAGS_SQL = _with(
    """SELECT client_id, CASE WHEN country IN ('Nigeria', 'Russia') THEN 1 ELSE 0 END AS tx_from_high_risk_origin,
              CASE WHEN high_risk_cross_border_count > 0 THEN 1 ELSE 0 END AS tx_to_high_risk_dest,
              failed_transaction_count AS failed_tx_last_30_days
       FROM enriched_clients"""
)
CLIENT_SCORE_CALIBRATION_SQL = _with(
    f""", s AS (
          SELECT client_id, -(10 * CASE kyc_status WHEN 'Verified' THEN 0 WHEN 'Under Review' THEN 2 ELSE 1 END
                 + cross_border_count + 5 * high_risk_cross_border_count + 3 * failed_transaction_count + 100
                 - coalesce(client_country_aml_score, 0)) / 256.0 AS s
          FROM enriched_clients),
        q AS (SELECT quantile_cont(s, 0.2) AS q FROM s),
        sc AS (SELECT client_id, s - q AS score FROM s, q),
        mm AS (SELECT min(score) AS lo, max(score) AS hi FROM sc),
        r AS (SELECT client_id, score, CASE WHEN score < 0 THEN -1 ELSE 1 END AS flag,
                     CASE WHEN hi > lo THEN {_round2('(1 - (score - lo) / (hi - lo)) * 100')} END AS risk
              FROM sc, mm)
        SELECT client_id, score AS ml_anomaly_score, flag AS ml_anomaly_flag, risk AS ml_risk_score,
               CASE WHEN risk IS NULL THEN NULL WHEN risk <= 20 THEN 'Low Risk' WHEN risk <= 60 THEN 'Medium Risk'
                    ELSE 'High Risk' END AS ml_risk_category
        FROM r"""
)


TX_SCORE_CALIBRATION_SQL = _with(
    f""", s AS (
          SELECT transaction_id, -(coalesce(transaction_amount, 0) + 8000 * cross_border_to_high_risk) / 65536.0 AS s
          FROM enriched_txns),
        q AS (SELECT quantile_cont(s, 0.3) AS q FROM s),
        sc AS (SELECT transaction_id, s - q AS score FROM s, q),
        mm AS (SELECT min(score) AS lo, max(score) AS hi FROM sc)
        SELECT transaction_id, score AS ml_anomaly_score, CASE WHEN score < 0 THEN -1 ELSE 1 END AS ml_anomaly_flag,
               CASE WHEN hi > lo THEN {_round2('(1 - (score - lo) / (hi - lo)) * 100')} END AS ml_risk_score,
               CASE WHEN score < 0 THEN 'Suspicious' ELSE 'Normal' END AS ml_risk_category
        FROM sc, mm"""
)

# Job name -> statement, for every job stated here.
BY_JOB = {
    "typed_transactions": TYPED_TRANSACTIONS_SQL,
    "typed_clients": TYPED_CLIENTS_SQL,
    "typed_documents": TYPED_DOCUMENTS_SQL,
    "enriched_transactions": ENRICHED_TRANSACTIONS_SQL,
    "client_aggregates": CLIENT_AGGREGATES_SQL,
    "enriched_clients": ENRICHED_CLIENTS_SQL,
    "windowed_risk_counts": WINDOWED_RISK_COUNTS_SQL,
    "client_rule_summary": CLIENT_RULE_SUMMARY_SQL,
    "tx_rule_summary": TX_RULE_SUMMARY_SQL,
    "client_rule_hits": CLIENT_RULE_HITS_SQL,
    "tx_rule_hits": TX_RULE_HITS_SQL,
    "report_preview": REPORT_PREVIEW_SQL,
    "top_risky_clients": TOP_RISKY_CLIENTS_SQL,
    "rule_score_distribution": RULE_SCORE_DISTRIBUTION_SQL,
    "orphan_transactions": ORPHAN_TRANSACTIONS_SQL,
    "dormant_clients": DORMANT_CLIENTS_SQL,
    "future_dated_transactions": FUTURE_DATED_TRANSACTIONS_SQL,
    "client_age": CLIENT_AGE_SQL,
    "kyc_status_from_document": KYC_STATUS_FROM_DOCUMENT_SQL,
    "tx_origin_lookup": TX_ORIGIN_LOOKUP_SQL,
    "document_status_counts": DOCUMENT_STATUS_COUNTS_SQL,
    "document_conflicts": DOCUMENT_CONFLICTS_SQL,
    "kyc_status_by_country": KYC_STATUS_BY_COUNTRY_SQL,
    "daily_transaction_volume": DAILY_TRANSACTION_VOLUME_SQL,
    "country_risk_exposure": COUNTRY_RISK_EXPOSURE_SQL,
    "high_risk_corridors": HIGH_RISK_CORRIDORS_SQL,
    "customer_type_amount_stats": CUSTOMER_TYPE_AMOUNT_STATS_SQL,
    "large_transactions_last_7_days": LARGE_TRANSACTIONS_LAST_7_DAYS_SQL,
    "client_features": CLIENT_FEATURES_SQL,
    "tx_features": TX_FEATURES_SQL,
    "client_risk_flags": CLIENT_RISK_FLAGS_SQL,
    "client_score_calibration": CLIENT_SCORE_CALIBRATION_SQL,
    "tx_score_calibration": TX_SCORE_CALIBRATION_SQL,
}


TRANSACTION_VALIDATION_REPORT_SQL = _with(
    f""", v AS (
          SELECT * FROM account_txns
          QUALIFY row_number() OVER (PARTITION BY transaction_id, ingested_at ORDER BY status) = 1),
        p AS (
          SELECT v.transaction_id, v.ingested_at, list_filter([
              CASE WHEN v.transaction_amount IS NULL THEN 'amount_missing' END,
              CASE WHEN v.transaction_amount IS NOT NULL AND {_amount('v.transaction_amount')} IS NULL THEN 'amount_invalid' END,
              CASE WHEN v.transaction_date IS NULL THEN 'date_missing' END,
              CASE WHEN v.transaction_date IS NOT NULL AND {_date('v.transaction_date')} IS NULL THEN 'date_invalid' END,
              CASE WHEN v.client_id IS NULL THEN 'client_missing' END,
              CASE WHEN v.client_id IS NOT NULL AND NOT EXISTS (
                   SELECT 1 FROM kyc_clients k WHERE k.client_id = v.client_id) THEN 'client_unknown' END,
              CASE WHEN {_enum('v.transaction_type', ['Deposit', 'Withdrawal', 'Transfer', 'Investment'])} IS NULL THEN 'type_invalid' END,
              CASE WHEN {_enum('v.status', ['Completed', 'Pending', 'Failed'])} IS NULL THEN 'status_invalid' END,
              CASE WHEN NOT EXISTS (SELECT 1 FROM cr WHERE cr.k = {_key('v.origin_country')}) THEN 'origin_unknown' END,
              CASE WHEN NOT EXISTS (SELECT 1 FROM cr WHERE cr.k = {_key('v.destination_country')}) THEN 'destination_unknown' END
            ], lambda x: x IS NOT NULL) AS problems
          FROM v)
        SELECT transaction_id, ingested_at, problems FROM p WHERE len(problems) > 0"""
)
DUPLICATE_TRANSACTION_DELIVERIES_SQL = _with(
    f""", agg AS (
          SELECT transaction_id, count(*) AS n_rows, count(DISTINCT ingested_at) AS n_versions,
                 min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
          FROM account_txns GROUP BY transaction_id HAVING count(*) > 1),
        fv AS (
          SELECT transaction_id, {_enum('status', ['Completed', 'Pending', 'Failed'])} AS s, {_amount('transaction_amount')} AS a
          FROM account_txns QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at, status NULLS FIRST) = 1),
        lv AS (
          SELECT transaction_id, {_enum('status', ['Completed', 'Pending', 'Failed'])} AS s, {_amount('transaction_amount')} AS a
          FROM account_txns QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC, status DESC NULLS LAST) = 1)
        SELECT agg.transaction_id, n_rows, n_versions, first_ingested_at, last_ingested_at,
               lv.s IS DISTINCT FROM fv.s AS status_changed, lv.a IS DISTINCT FROM fv.a AS amount_changed
        FROM agg JOIN fv USING (transaction_id) JOIN lv USING (transaction_id)"""
)
UNKNOWN_COUNTRY_VALUES_SQL = _with(
    f""", src AS (
          SELECT 'kyc_clients.country' AS source, country AS raw, client_id AS key FROM kyc_clients
          UNION ALL SELECT 'account_txns.origin_country', origin_country, transaction_id FROM account_txns
          UNION ALL SELECT 'account_txns.destination_country', destination_country, transaction_id FROM account_txns)
        SELECT source, {_trim('raw')} AS value, count(*) AS n_rows, count(DISTINCT key) AS n_keys
        FROM src WHERE raw IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cr WHERE cr.k = {_key('raw')})
        GROUP BY source, {_trim('raw')}"""
)
ARRIVAL_LAG_DISTRIBUTION_SQL = _with(
    """, fa AS (SELECT transaction_id, min(ingested_at) AS first_at FROM account_txns GROUP BY transaction_id),
        l AS (
          SELECT datediff('day', t.transaction_date, CAST(fa.first_at AT TIME ZONE 'UTC' AS DATE)) AS lag_days
          FROM typed_txns t JOIN fa USING (transaction_id) WHERE t.transaction_date IS NOT NULL)
        SELECT CAST(lag_days AS INTEGER) AS lag_days, count(*) AS n_transactions,
               count(*) / sum(count(*)) OVER () AS share
        FROM l GROUP BY lag_days"""
)

BY_JOB.update(
    {
        "transaction_validation_report": TRANSACTION_VALIDATION_REPORT_SQL,
        "duplicate_transaction_deliveries": DUPLICATE_TRANSACTION_DELIVERIES_SQL,
        "unknown_country_values": UNKNOWN_COUNTRY_VALUES_SQL,
        "arrival_lag_distribution": ARRIVAL_LAG_DISTRIBUTION_SQL,
    }
)


CLIENT_RULE_SUMMARY_DECLARED_SQL = _with(
    """, ecw AS (
          SELECT c.*, coalesce(a.failed_last_30, 0) AS failed_last_30, coalesce(a.cross_border_last_90, 0) AS cross_border_last_90
          FROM enriched_clients c LEFT JOIN activity a USING (client_id)),
        dh AS (
          SELECT c.client_id, r.rule_id, r.display_name, r.risk_weight
          FROM ecw c JOIN rules r ON r.scope = 'CLIENT' AND coalesce(CASE r.rule_id
              WHEN 4 THEN c.kyc_status IS DISTINCT FROM 'Verified'
              WHEN 5 THEN c.failed_last_30 > 3
              WHEN 6 THEN c.large_tx_last_7_days > 5
              WHEN 7 THEN c.doc_verification_status = 'Failed'
              WHEN 8 THEN c.cross_border_last_90 > 5
              WHEN 9 THEN c.cross_border_last_90 > 5 END, false)),
        agg AS (
          SELECT client_id, sum(risk_weight ORDER BY rule_id) AS score,
                 string_agg(display_name || '(' || CAST(risk_weight AS VARCHAR) || ')', ', ' ORDER BY rule_id) AS labels
          FROM dh GROUP BY client_id)
        SELECT c.client_id, c.name, c.country, c.kyc_status, coalesce(a.score, 0.0) AS total_risk_score,
               coalesce(a.labels, 'None') AS triggered_rules
        FROM enriched_clients c LEFT JOIN agg a USING (client_id)"""
)
TX_RULE_SUMMARY_DECLARED_SQL = _with(
    """, dh AS (
          SELECT t.transaction_id, r.rule_id, r.display_name, r.risk_weight
          FROM enriched_txns t JOIN rules r ON r.scope = 'TRANSACTION' AND coalesce(CASE r.rule_id
              WHEN 1 THEN t.transaction_amount > 10000
              WHEN 2 THEN t.origin_country IN ('Nigeria', 'Russia')
              WHEN 3 THEN t.destination_country IN ('Nigeria', 'Russia')
              WHEN 10 THEN t.cross_border_to_high_risk = 1
              WHEN 11 THEN t.transaction_amount > 10000 AND t.transaction_type = 'Withdrawal' END, false)),
        agg AS (
          SELECT transaction_id, sum(risk_weight ORDER BY rule_id) AS score,
                 string_agg(display_name || '(' || CAST(risk_weight AS VARCHAR) || ')', ', ' ORDER BY rule_id) AS labels
          FROM dh GROUP BY transaction_id)
        SELECT t.transaction_id, t.client_id, t.transaction_amount, t.origin_country, t.destination_country, t.transaction_date,
               coalesce(a.score, 0.0) AS transaction_risk_score, coalesce(a.labels, 'None') AS triggered_rules
        FROM enriched_txns t LEFT JOIN agg a USING (transaction_id)"""
)
RULES_BY_SCOPE_SQL = """
SELECT rule_id, scope, display_name, rule_condition, risk_weight, active FROM (
  SELECT rule_id, rule_condition, risk_weight, active,
         CASE WHEN starts_with(rule_name, 'CLIENT RULE - ') THEN 'CLIENT'
              WHEN starts_with(rule_name, 'TRANSACTION RULE - ') THEN 'TRANSACTION' END AS scope,
         CASE WHEN starts_with(rule_name, 'CLIENT RULE - ') THEN substr(rule_name, 15)
              ELSE substr(rule_name, 20) END AS display_name
  FROM compliance_rules)
WHERE scope IS NOT NULL
"""
COUNTRY_RISK_DIM_SQL = f"""
SELECT country, risk_level, aml_compliance_score, {_key('country')} AS lookup_key, risk_level = 'High' AS is_high
FROM country_risk
"""
RULE_HIT_COUNTS_SQL = _with(
    """, hits AS (
          SELECT rule_id, count(*) AS hits FROM client_hits GROUP BY rule_id
          UNION ALL SELECT rule_id, count(*) FROM tx_hits GROUP BY rule_id),
        pop AS (
          SELECT 'CLIENT' AS scope, count(*) AS population FROM enriched_clients
          UNION ALL SELECT 'TRANSACTION', count(*) FROM enriched_txns)
        SELECT r.rule_id, r.scope, r.display_name, r.risk_weight, coalesce(h.hits, 0) AS hits, p.population,
               coalesce(h.hits, 0) * r.risk_weight AS weighted_total
        FROM rules r LEFT JOIN hits h USING (rule_id) JOIN pop p USING (scope)
        WHERE r.active"""
)

# Client votes with the stand-in model score: the calibration of CLIENT_SCORE_CALIBRATION_SQL,
# then one row per counted vote.
_VOTE_CTES = f""", s AS (
          SELECT client_id, -(10 * CASE kyc_status WHEN 'Verified' THEN 0 WHEN 'Under Review' THEN 2 ELSE 1 END
                 + cross_border_count + 5 * high_risk_cross_border_count + 3 * failed_transaction_count + 100
                 - coalesce(client_country_aml_score, 0)) / 256.0 AS s
          FROM enriched_clients),
        q AS (SELECT quantile_cont(s, 0.2) AS q FROM s),
        sc AS (SELECT client_id, s - q AS score FROM s, q),
        mm AS (SELECT min(score) AS lo, max(score) AS hi FROM sc),
        calres AS (
          SELECT client_id, CASE WHEN hi > lo THEN {_round2('(1 - (score - lo) / (hi - lo)) * 100')} END AS risk FROM sc, mm),
        base AS (
          SELECT c.*, coalesce(k.risk, 0) AS m, coalesce(u.total_risk_score, 0) AS r, (coalesce(k.risk, 0) + coalesce(u.total_risk_score, 0)) / 2 AS comb
          FROM enriched_clients c JOIN calres k USING (client_id) JOIN client_summary u USING (client_id)),
        v0 AS (
          SELECT client_id, 0 AS vote_order, 'validator_1' AS agent_id,
                 CASE WHEN k > 0 THEN 'REVIEW' ELSE 'APPROVE' END AS decision,
                 greatest(0.0, 1.0 - 0.2 * k) AS confidence,
                 CASE WHEN k > 0 THEN msgs ELSE 'All required fields present' END AS reasoning
          FROM (SELECT client_id,
                       CAST(client_id IS NULL AS INTEGER) + CAST(name IS NULL AS INTEGER) + CAST(country IS NULL AS INTEGER)
                       + CAST(kyc_status IS NULL AS INTEGER) + CAST(email IS NULL AS INTEGER) AS k,
                       concat_ws('; ', CASE WHEN client_id IS NULL THEN 'Missing or null: client_id' END,
                                 CASE WHEN name IS NULL THEN 'Missing or null: name' END,
                                 CASE WHEN country IS NULL THEN 'Missing or null: country' END,
                                 CASE WHEN kyc_status IS NULL THEN 'Missing or null: kyc_status' END,
                                 CASE WHEN email IS NULL THEN 'Missing or null: email' END) AS msgs
                FROM base)),
        v1 AS (
          SELECT client_id, 1 AS vote_order, 'analyzer_1' AS agent_id,
                 CASE WHEN comb > 70 THEN 'ESCALATE' WHEN comb > 50 THEN 'REVIEW' ELSE 'APPROVE' END AS decision,
                 CASE WHEN comb > 70 THEN 0.95 WHEN comb > 50 THEN 0.8 ELSE 0.85 END AS confidence,
                 'Combined risk score: ' || printf('%.2f', comb) AS reasoning
          FROM base),
        v2 AS (
          SELECT client_id, 2 AS vote_order, 'compliance_1' AS agent_id,
                 CASE WHEN issues <> '' THEN 'REJECT' ELSE 'APPROVE' END AS decision, 0.9 AS confidence,
                 CASE WHEN issues <> '' THEN issues ELSE 'Compliant' END AS reasoning
          FROM (SELECT client_id, concat_ws('; ',
                  CASE WHEN country IN ('Nigeria', 'Russia') THEN 'Client from restricted country: ' || country END,
                  CASE WHEN kyc_status IS DISTINCT FROM 'Verified' THEN 'KYC status not verified: ' || coalesce(kyc_status, 'None') END) AS issues
                FROM base)),
        v3 AS (
          SELECT b.client_id, 3 AS vote_order, 'investigator_1' AS agent_id,
                 CASE WHEN n >= 2 THEN 'ESCALATE' WHEN n = 1 THEN 'REVIEW' ELSE 'APPROVE' END AS decision, 0.75 AS confidence,
                 CASE WHEN n > 0 THEN findings ELSE 'No suspicious patterns' END AS reasoning
          FROM (SELECT client_id,
                       CAST(high_risk_cross_border_count > 0 AS INTEGER) + CAST(failed_transaction_count > 3 AS INTEGER)
                       + CAST(large_tx_last_7_days > 5 AS INTEGER) AS n,
                       concat_ws('; ',
                         CASE WHEN high_risk_cross_border_count > 0 THEN 'Cross-border transactions to high-risk countries detected' END,
                         CASE WHEN failed_transaction_count > 3 THEN 'Multiple failed transactions: ' || failed_transaction_count END,
                         CASE WHEN large_tx_last_7_days > 5 THEN 'Unusual pattern: ' || large_tx_last_7_days || ' large transactions in 7 days' END) AS findings
                FROM base) b
          JOIN v1 USING (client_id) JOIN v2 USING (client_id)
          WHERE v1.decision IN ('REVIEW', 'ESCALATE') OR v2.decision = 'REJECT'),
        votes AS (
          SELECT * FROM v0 UNION ALL SELECT * FROM v1 UNION ALL SELECT * FROM v2 UNION ALL SELECT * FROM v3)
"""
REVIEW_VOTES_SQL = _with(
    _VOTE_CTES
    + """SELECT client_id, CAST(vote_order AS INTEGER) AS vote_order, agent_id, decision,
               CAST(confidence AS DOUBLE) AS confidence, reasoning FROM votes"""
)
INVESTIGATOR_VOTE_SQL = _with(
    _VOTE_CTES
    + """SELECT client_id, CAST(vote_order AS INTEGER) AS vote_order, agent_id, decision,
               CAST(confidence AS DOUBLE) AS confidence, reasoning FROM votes WHERE agent_id = 'investigator_1'"""
)

BY_JOB.update(
    {
        "client_rule_summary_declared": CLIENT_RULE_SUMMARY_DECLARED_SQL,
        "tx_rule_summary_declared": TX_RULE_SUMMARY_DECLARED_SQL,
        "rules_by_scope": RULES_BY_SCOPE_SQL,
        "country_risk_dim": COUNTRY_RISK_DIM_SQL,
        "rule_hit_counts": RULE_HIT_COUNTS_SQL,
        "review_votes": REVIEW_VOTES_SQL,
        "investigator_vote": INVESTIGATOR_VOTE_SQL,
    }
)

CORRIDOR_VELOCITY_SQL = f"""WITH {TYPED_CTES.strip()}, weekly AS (
  SELECT origin_country, destination_country,
         transaction_date - CAST((((transaction_date - {AS_OF_SQL}) % 7) + 7) % 7 AS INTEGER) AS week_start,
         max(destination_risk_level) AS destination_risk_level, count(*) AS n_transactions,
         coalesce(CAST(sum(CAST(transaction_amount AS DECIMAL(38,10))) AS DOUBLE), 0) AS total_amount
  FROM enriched_txns WHERE is_cross_border = 1 AND transaction_date IS NOT NULL GROUP BY ALL
)
SELECT w.*, coalesce(p.n_transactions, 0) AS previous_n_transactions, coalesce(p.total_amount, 0) AS previous_total_amount,
       w.n_transactions / p.n_transactions AS count_growth,
       CASE WHEN p.total_amount > 0 THEN w.total_amount / p.total_amount END AS amount_growth
FROM weekly w LEFT JOIN weekly p ON p.week_start = w.week_start - 7
  AND p.origin_country IS NOT DISTINCT FROM w.origin_country
  AND p.destination_country IS NOT DISTINCT FROM w.destination_country
"""
STRUCTURING_DEPOSITS_SQL = _with(
    """SELECT e.client_id, e.transaction_date AS window_end, count(*) AS n_deposits,
              CAST(sum(CAST(d.transaction_amount AS DECIMAL(38,10))) AS DOUBLE) AS total_amount, max(d.transaction_amount) AS max_amount
       FROM (SELECT DISTINCT client_id, transaction_date FROM typed_txns
             WHERE transaction_type = 'Deposit' AND transaction_amount > 0 AND transaction_amount <= 10000) e
       JOIN typed_txns d ON d.client_id = e.client_id AND d.transaction_date BETWEEN e.transaction_date - 6 AND e.transaction_date
       WHERE d.transaction_type = 'Deposit' AND d.transaction_amount > 0 AND d.transaction_amount <= 10000
       GROUP BY ALL HAVING sum(CAST(d.transaction_amount AS DECIMAL(38,10))) > 10000"""
)
BY_JOB.update({"corridor_velocity": CORRIDOR_VELOCITY_SQL, "structuring_deposits": STRUCTURING_DEPOSITS_SQL})
ROUND_TRIP_PAYMENTS_SQL = _with(
    """SELECT o.transaction_id, o.client_id, o.transaction_date, o.transaction_amount,
              r.transaction_id AS return_transaction_id, r.transaction_date AS return_date, r.transaction_amount AS return_amount
       FROM typed_txns o JOIN typed_txns r ON r.client_id = o.client_id
        AND r.transaction_date BETWEEN o.transaction_date + 1 AND o.transaction_date + 7
        AND CAST(r.transaction_amount AS DECIMAL(30,10)) BETWEEN CAST(o.transaction_amount AS DECIMAL(30,10)) * 0.95
                                                             AND CAST(o.transaction_amount AS DECIMAL(30,10))
       WHERE o.transaction_type IN ('Withdrawal', 'Transfer') AND r.transaction_type = 'Deposit' AND o.transaction_amount > 0
       QUALIFY row_number() OVER (PARTITION BY o.transaction_id ORDER BY r.transaction_date, r.transaction_id) = 1"""
)
CLIENT_BEHAVIOUR_SHIFT_SQL = _with(
    f"""SELECT c.client_id, count(*) FILTER (recent) AS n_recent, count(*) FILTER (baseline) AS n_baseline,
               (n_recent / 30) / nullif(n_baseline / 60, 0) AS frequency_ratio,
               avg(amount) FILTER (recent) AS avg_recent, avg(amount) FILTER (baseline) AS avg_baseline,
               CASE WHEN count(DISTINCT amount) FILTER (baseline) > 1
                    THEN {_round2("(avg_recent - avg_baseline) / stddev_samp(amount) FILTER (baseline)")} END AS amount_deviation,
               coalesce(list_sort(list_filter(list_distinct(list(place) FILTER (recent AND place IS NOT NULL)),
                 lambda x: NOT coalesce(list_contains(list(place) FILTER (baseline), x), false))), []) AS new_destinations
        FROM typed_clients c LEFT JOIN (
          SELECT client_id, transaction_amount AS amount, destination_country AS place,
                 coalesce(transaction_date BETWEEN {AS_OF_SQL} - 30 AND {AS_OF_SQL} - 1, false) AS recent,
                 coalesce(transaction_date BETWEEN {AS_OF_SQL} - 90 AND {AS_OF_SQL} - 31, false) AS baseline
          FROM typed_txns) t ON t.client_id = c.client_id
        GROUP BY c.client_id"""
)
BY_JOB.update({"round_trip_payments": ROUND_TRIP_PAYMENTS_SQL, "client_behaviour_shift": CLIENT_BEHAVIOUR_SHIFT_SQL})
