"""Isolation forest invariants on rows built here."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators import iforest
from riskloom.operators.calibrate import calibrate


@pytest.fixture(scope="module")
def blob(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(0, 1, size=(600, 3))
    rows = [(i, float(a), float(b), float(c)) for i, (a, b, c) in enumerate(x)]
    rows.append((600, 25.0, -25.0, 25.0))  # planted extreme row
    rows.append((601, 0.0, 0.0, 0.0))
    rows.append((602, 0.0, 0.0, 0.0))  # equal to the row before
    return spark.createDataFrame(rows, "id long, f1 double, f2 double, f3 double")


def test_planted_outlier_scores_lowest_and_ties_equal(spark, blob):
    model = iforest.fit_forest(blob, "id", ["f1", "f2", "f3"], n_trees=60, max_samples=128, seed=42)
    scored = {r.id: r.raw for r in iforest.score_forest(blob, model, "raw").collect()}
    assert min(scored, key=scored.get) == 600
    assert scored[601] == scored[602]
    assert all(-1.0 <= v <= 0.0 for v in scored.values())


def test_each_tree_draws_from_the_whole_table(spark):
    rows = spark.range(20_000).withColumn("f1", F.col("id").cast("double"))
    drawn = iforest.tree_candidates(rows, "id", ["f1"], 40, 64, 20_000, 42).toPandas()
    assert drawn.groupby("tree_id").size().min() >= 64 and drawn["tree_id"].nunique() == 40
    # Independent draws rarely meet; trees that shared one pool of 40 * 64 rows could not reach more than it holds.
    assert drawn["id"].nunique() > 40 * 64


def test_model_independent_of_partitioning(spark, blob):
    a = iforest.fit_forest(blob.repartition(7), "id", ["f1", "f2", "f3"], n_trees=30, max_samples=64, seed=42)
    b = iforest.fit_forest(blob.coalesce(1).orderBy(F.desc("id")), "id", ["f1", "f2", "f3"], n_trees=30, max_samples=64, seed=42)
    assert a.nodes.equals(b.nodes)


def test_tree_structure_and_plain_traversal(spark, blob):
    model = iforest.fit_forest(blob, "id", ["f1", "f2", "f3"], n_trees=20, max_samples=64, seed=1)
    nodes = model.nodes
    for _, tree in nodes.groupby("tree_id"):
        t = tree.set_index("node_id")
        inner = t[t.feature >= 0]
        for _, n in inner.iterrows():
            assert t.loc[n.left, "size"] + t.loc[n.right, "size"] == n["size"]
        assert t["depth"].max() <= int(np.ceil(np.log2(model.psi)))

    def path(tree, x):
        t = tree.set_index("node_id")
        nid = 0
        while t.loc[nid, "feature"] >= 0:
            nid = t.loc[nid, "left"] if x[t.loc[nid, "feature"]] <= t.loc[nid, "threshold"] else t.loc[nid, "right"]
        return t.loc[nid, "depth"] + iforest.average_path_length(np.array([float(t.loc[nid, "size"])]))[0]

    pdf = blob.orderBy("id").limit(25).toPandas()
    x = pdf[["f1", "f2", "f3"]].to_numpy()
    trees = [tr for _, tr in nodes.groupby("tree_id")]
    norm = iforest.average_path_length(np.array([float(model.psi)]))[0]
    expected = [-(2.0 ** (-np.mean([path(tr, row) for tr in trees]) / norm)) for row in x]
    got = iforest.raw_scores(model.arrays(), x)
    assert np.allclose(got, expected, rtol=0, atol=1e-12)


def test_flagged_share_and_reload(spark, blob, tmp_path):
    model = iforest.fit_forest(blob, "id", ["f1", "f2", "f3"], n_trees=40, max_samples=128, seed=42)
    scored = iforest.score_forest(blob, model, "raw")
    out, _ = calibrate(scored, "raw", 0.2)
    n = blob.count()
    flagged = out.filter(F.col("ml_anomaly_flag") == -1).count()
    assert flagged <= 0.2 * n + 1
    model.to_frame(spark).write.parquet(str(tmp_path / "trees"))
    model.meta_frame(spark).write.parquet(str(tmp_path / "meta"))
    again = iforest.ForestModel.from_frames(spark.read.parquet(str(tmp_path / "trees")), spark.read.parquet(str(tmp_path / "meta")))
    a = {r.id: r.raw for r in scored.collect()}
    b = {r.id: r.raw for r in iforest.score_forest(blob, again, "raw").collect()}
    assert a == b


def test_small_batches(spark):
    one = spark.createDataFrame([(1, 5.0)], "id long, f double")
    model = iforest.fit_forest(one, "id", ["f"], n_trees=5, max_samples=256, seed=42)
    assert model.psi == 1
    assert iforest.score_forest(one, model, "raw").collect()[0].raw == -0.5
    const = spark.createDataFrame([(i, 1.0) for i in range(10)], "id long, f double")
    m2 = iforest.fit_forest(const, "id", ["f"], n_trees=5, max_samples=256, seed=42)
    vals = {r.raw for r in iforest.score_forest(const, m2, "raw").collect()}
    assert len(vals) == 1


def test_forest_of_counts_draws_from_all_rows(spark):
    vectors = np.array([[0.0, 0.0], [1.0, 0.0], [1.0, 1.0]])
    counts = [2_000_000_000_000, 900_000_000_000, 30_000_000_000]
    model = iforest.fit_counted(["a", "b"], vectors, counts, n_trees=40, seed=7)
    assert model.psi == 256
    common, second, rare = iforest.raw_scores(model.arrays(), vectors)
    assert rare < second < common
    assert len(iforest.fit_counted(["a"], np.empty((0, 1)), []).nodes) == 0
