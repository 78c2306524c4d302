"""Published tables: reruns replace them, and a stopped run is taken up again."""

import os

import pytest

from riskloom.plans import jobs
from riskloom.plans.run import RiskRun
from riskloom.sources.published import PublishedTables
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def place(spark, tmp_path):
    return PublishedTables(spark, str(tmp_path / "tables"))


def versions(store, name):
    return len(store.files.names(f"{store.root}/{name}"))


def test_a_later_run_replaces_a_table_and_disturbs_no_reader(spark, tmp_path):
    first = place(spark, tmp_path).write(spark.range(3), "ids")
    place(spark, tmp_path).write(spark.range(5), "ids")
    assert first.count() == 3
    assert place(spark, tmp_path).read("ids").count() == 5


def test_a_write_that_stopped_is_not_read(spark, tmp_path):
    place(spark, tmp_path).write(spark.range(3), "ids")
    stopped = place(spark, tmp_path)
    stopped.write(spark.range(5), "ids")
    os.remove(f"{stopped.path('ids')}/_SUCCESS")
    assert place(spark, tmp_path).read("ids").count() == 3
    assert not place(spark, tmp_path).exists("others")


def test_reports_lie_in_one_place(spark):
    folder = data_dir("sf0.001")
    for job, name in ((jobs.client_combined_report, "client_combined_report"), (jobs.suspicious_transactions, "suspicious_transactions")):
        before = versions(PublishedTables.of_folder(spark, folder), name)
        report = job(spark, folder)
        published = PublishedTables.of_folder(spark, folder)
        assert versions(published, name) == before + 1
        assert sorted(published.read(name).collect()) == sorted(report.collect())


def test_client_master_keeps_clients_of_earlier_extracts(spark, tmp_path):
    clients = jobs.typed_clients(spark, data_dir("sf0.001"), store=place(spark, tmp_path))
    old = clients.limit(1).selectExpr("-1L AS client_id", *[f"{c}" for c in clients.columns[1:]])
    place(spark, tmp_path).write(old.unionByName(clients.selectExpr("client_id", "'old' AS name", *clients.columns[2:])), "client_master")
    for _ in range(2):
        jobs.typed_clients(spark, data_dir("sf0.001"), store=place(spark, tmp_path))
        master = place(spark, tmp_path).read("client_master")
        assert sorted(master.filter("client_id > 0").collect()) == sorted(clients.collect())
        assert master.filter("client_id = -1").count() == 1


def test_stopped_run_is_taken_up_again(spark, monkeypatch):
    folder = data_dir("sf0.001")
    jobs.full_risk_run(spark, folder)
    tables = PublishedTables.of_folder(spark, folder)
    done = versions(tables, "typed_transactions"), versions(tables, "tx_rule_summary")

    def stop(run):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(RiskRun, "tx_rule_summary", property(stop))
        with pytest.raises(RuntimeError):
            jobs.full_risk_run(spark, folder)
    report = jobs.full_risk_run(spark, folder)
    # The finished table was kept and the others were written.
    assert (versions(tables, "typed_transactions"), versions(tables, "tx_rule_summary")) == (done[0] + 1, done[1] + 1)
    assert_same_rows(report.collect(), jobs.client_combined_report(spark, folder).collect(), report.columns, ["client_id"])


@pytest.fixture(scope="module")
def full_run(spark, tmp_path_factory):
    store = place(spark, tmp_path_factory.mktemp("full"))
    jobs.full_risk_run(spark, data_dir("sf0.001"), store=store)
    return store


@pytest.mark.parametrize("name", ["client_aggregates", "tx_rule_summary", "tx_ml_scores", "client_ml_scores"])
def test_tables_of_a_full_run_equal_their_own_jobs(spark, full_run, name):
    alone = getattr(jobs, name)(spark, data_dir("sf0.001"))
    key = "client_id" if name.startswith("client") else "transaction_id"
    assert_same_rows(full_run.read(name).collect(), alone.collect(), alone.columns, [key])
