"""Arrival-day and streaming jobs against the batch jobs, with stops, restarts and replays.

The feed is the sf0.001 transaction table with its arrival times compressed, order kept, into
four days (so a test runs four batches), split into three files for the streams.
"""

import datetime as dt
import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from riskloom.plans import incremental, jobs
from riskloom.sources.published import PublishedTables
from tests.compare import assert_same_rows
from tests.conftest import data_dir

STATIC = ["kyc_clients", "kyc_documents", "country_risk", "compliance_rules"]


@pytest.fixture(scope="module")
def folders(tmp_path_factory):
    src = data_dir("sf0.001")
    full = tmp_path_factory.mktemp("full")
    feed = tmp_path_factory.mktemp("feed")
    for t in STATIC:
        shutil.copy(os.path.join(src, f"{t}.parquet"), full / f"{t}.parquet")
        shutil.copy(os.path.join(src, f"{t}.parquet"), feed / f"{t}.parquet")
    table = pq.read_table(os.path.join(src, "account_txns.parquet"))
    ts = table.column("ingested_at").to_pylist()
    lo, hi = min(ts), max(ts)
    base = dt.datetime(2027, 1, 10, tzinfo=dt.timezone.utc)
    span = (hi - lo).total_seconds() or 1.0
    squeezed = [base + dt.timedelta(seconds=(t - lo).total_seconds() / span * (4 * 86400 - 1)) for t in ts]
    idx = table.schema.get_field_index("ingested_at")
    table = table.set_column(idx, "ingested_at", pa.array(squeezed, type=pa.timestamp("us", tz="UTC")))
    pq.write_table(table, full / "account_txns.parquet")
    order = sorted(range(len(squeezed)), key=lambda i: squeezed[i])
    thirds = [order[: len(order) // 3], order[len(order) // 3 : 2 * len(order) // 3], order[2 * len(order) // 3 :]]
    for n, rows in enumerate(thirds):
        pq.write_table(table.take(pa.array(sorted(rows))), feed / f"part{n}.parquet")
    return str(full), str(feed)


def rows(df, key):
    return sorted(df.collect(), key=lambda r: r[key])


def test_upsert_versions_restart_and_replay(spark, folders, tmp_path):
    full, _ = folders
    root = str(tmp_path / "versions")
    partial = incremental.upsert_transaction_versions(spark, full, root=root, max_batches=2)
    assert partial.count() > 0
    done = incremental.upsert_transaction_versions(spark, full, root=root)
    again = incremental.upsert_transaction_versions(spark, full, root=root)
    raw = spark.read.parquet(f"{full}/account_txns.parquet")
    expected = raw.groupBy("transaction_id").agg(
        F.max(F.struct("ingested_at", "status")).alias("v"),
        F.countDistinct("ingested_at").alias("version_count"),
        F.min("ingested_at").alias("first_ingested_at"),
    )
    got = done.select("transaction_id", "ingested_at", "status", "version_count", "first_ingested_at")
    exp = expected.select("transaction_id", "v.ingested_at", "v.status", "version_count", "first_ingested_at")
    assert_same_rows(got.collect(), exp.collect(), got.columns, ["transaction_id"])
    assert_same_rows(again.collect(), done.collect(), done.columns, ["transaction_id"])


def test_incremental_aggregates_equal_batch(spark, folders, tmp_path):
    full, _ = folders
    root = str(tmp_path / "aggs")
    incremental.incremental_client_aggregates(spark, full, root=root, max_batches=1)
    got = incremental.incremental_client_aggregates(spark, full, root=root)
    expected = jobs.client_aggregates(spark, full)
    assert got.columns == expected.columns
    assert_same_rows(got.collect(), expected.collect(), got.columns, ["client_id"])


def test_day_written_in_part_is_applied_once(spark, folders, tmp_path):
    full, _ = folders
    root = tmp_path / "aggs"
    incremental.incremental_client_aggregates(spark, full, root=str(root), max_batches=3)
    # As if the run had stopped between the ledger entries of its last two days and their versions.
    for day in sorted((root / "versions").glob("batch=*"))[-2:]:
        shutil.move(day, tmp_path / day.name)
    got = incremental.incremental_client_aggregates(spark, full, root=str(root))
    assert_same_rows(got.collect(), jobs.client_aggregates(spark, full).collect(), got.columns, ["client_id"])


def test_replaced_versions_leave_no_trace(spark):
    """Made-up versions: the largest amount is corrected, one transaction moves to another client, one comes twice."""
    schema = "batch string, transaction_id long, client_id long, transaction_amount string"
    days = [
        [("d1", 1, 7, "900"), ("d1", 2, 7, "100"), ("d1", 3, 8, "5")],
        [("d2", 1, 7, "90"), ("d2", 4, 7, "100")],
        [("d3", 3, 7, "5"), ("d3", 4, 7, "100"), ("d3", 1, 7, "95")],
    ]
    first = spark.createDataFrame(days[0], schema)
    later = spark.createDataFrame(days[1] + days[2], schema)
    signed = incremental.signed_versions(first, first.limit(0)).unionByName(incremental.signed_versions(later, first))
    left = signed.groupBy("client_id", "transaction_amount").agg(F.sum("sign").alias("n")).filter("n != 0").collect()
    assert {tuple(r) for r in left} == {(7, "95", 1), (7, "100", 2), (7, "5", 1)}


def _stream_twice(spark, feed_dir, tmp_path, job, name):
    """Run a stream over the first two files, stop, add the third and restart."""
    staged = tmp_path / f"{name}-feed"
    staged.mkdir()
    for t in STATIC:
        shutil.copy(os.path.join(feed_dir, f"{t}.parquet"), staged / f"{t}.parquet")
    # The first files are parts of a folder, the last one lies beside it.
    (staged / "account_txns.parquet").mkdir()
    for n in (0, 1):
        shutil.copy(os.path.join(feed_dir, f"part{n}.parquet"), staged / "account_txns.parquet" / f"part-{n}.parquet")
    root = str(tmp_path / f"{name}-state")
    job(spark, str(staged), root=root, files_per_batch=1)
    shutil.copy(os.path.join(feed_dir, "part2.parquet"), staged / "account_txns_2.parquet")
    return job(spark, str(staged), root=root, files_per_batch=1)


def test_alert_changes_add_up_to_the_alerts(spark, folders, tmp_path):
    full, _ = folders
    root = tmp_path / "alerts"
    incremental.daily_alert_changes(spark, full, root=str(root), max_batches=2)
    # As if the run had stopped between the changes of its last day and their alerts.
    last = max((root / "alerts").glob("batch=*"))
    shutil.move(last, tmp_path / last.name)
    changes = incremental.daily_alert_changes(spark, full, root=str(root)).orderBy("arrival_date").collect()
    again = incremental.daily_alert_changes(spark, full, root=str(root)).collect()
    assert sorted(map(str, again)) == sorted(map(str, changes))
    open_alerts = {}
    for row in changes:
        assert row.previous_rules == open_alerts.get(row.transaction_id) != row.current_rules
        kind = "opened" if row.previous_rules is None else "closed" if row.current_rules is None else "changed"
        assert row.change == kind
        open_alerts[row.transaction_id] = row.current_rules
    summary = jobs.tx_rule_summary(spark, full).filter("transaction_risk_score > 0").collect()
    expected = {row.transaction_id: row.triggered_rules for row in summary}
    assert {key: text for key, text in open_alerts.items() if text} == expected
    published = PublishedTables(spark, str(root)).read("transaction_alerts").collect()
    assert {row.transaction_id: row.triggered_rules for row in published} == expected


def test_only_typed_columns_are_shuffled_for_changes(spark):
    """Made-up versions; the one replaced goes through the shuffle once, not beside its own columns."""
    schema = "batch string, transaction_id long, client_id long, transaction_amount string"
    waiting = spark.createDataFrame([("d1", 1, 7, "900"), ("d2", 1, 7, "90")], schema)
    stored = spark.createDataFrame([("d0", 1, 7, "9", "a memo")], f"{schema}, memo string")
    signed = incremental.signed_versions(waiting, stored)
    assert "memo" not in signed.columns
    found = signed.select("batch", "sign", "transaction_amount").collect()
    assert sorted(map(tuple, found)) == [("d1", -1, "9"), ("d1", 1, "900"), ("d2", -1, "900"), ("d2", 1, "90")]
