"""Every job with an equivalent SQL statement returns the same rows as DuckDB on the same tables."""

import pytest

from riskloom.plans import jobs
from riskloom.plans.equivalent_sql import BY_JOB
from tests.compare import assert_same_rows, duck
from tests.conftest import data_dir

# The key of each result, used to pair rows.
KEYS = {
    "client_rule_hits": ["client_id", "rule_id"],
    "tx_rule_hits": ["transaction_id", "rule_id"],
    "document_status_counts": ["document_type", "verification_status"],
    "kyc_status_by_country": ["country", "kyc_status"],
    "daily_transaction_volume": ["transaction_date", "status"],
    "high_risk_corridors": ["origin_country", "destination_country"],
    "top_risky_clients": ["rank"],
    "rule_score_distribution": ["score"],
    "country_risk_exposure": ["destination_country"],
    "customer_type_amount_stats": ["customer_type"],
    "transaction_validation_report": ["transaction_id", "ingested_at"],
    "unknown_country_values": ["source", "value"],
    "arrival_lag_distribution": ["lag_days"],
    "corridor_velocity": ["origin_country", "destination_country", "week_start"],
    "structuring_deposits": ["client_id", "window_end"],
    "review_votes": ["client_id", "vote_order"],
}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(BY_JOB))
def test_job_matches_sql(spark, name, sf):
    folder = data_dir(sf)
    df = getattr(jobs, name)(spark, folder)
    got = df.collect()
    con = duck(folder)
    res = con.execute(BY_JOB[name])
    cols = [d[0] for d in res.description]
    expected = res.fetchall()
    assert cols == df.columns
    keys = KEYS.get(name, [df.columns[0]])
    assert_same_rows(got, expected, df.columns, keys)
