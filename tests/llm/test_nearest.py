import numpy as np
from pyspark.sql import functions as F

from riskloom.llm import nearest


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank string, code string")


def test_recall_against_brute_force(spark):
    points = np.random.default_rng(1).standard_normal((1500, 24)).astype(np.float32)
    rows = table(spark, [(i, p.tolist(), "", "") for i, p in enumerate(points)])
    result = nearest.nearest(rows, F.col("vec_id") % 50 == 0).collect()
    found, hits = {(r.query_id, r.vec_id): r for r in result}, 0
    for query in range(0, 1500, 50):
        distance = np.sqrt(((points.astype(float) - points[query].astype(float)) ** 2).sum(axis=1))
        distance[query] = np.inf
        hits += sum((query, int(i)) in found for i in np.argsort(distance)[:10])
    assert len(result) == 300 and hits >= 285


def test_odd_vectors_ties_and_repeats(spark):
    nan, inf = float("nan"), float("inf")
    good = [(0, [1.0, 0.0]), (4, [0.0, 1.0]), (3, [0.0, -1.0]), (5, [1.0, 0.5]), (5, [1.0, 0.5])]
    bad = [(6, None), (7, [0.0, 0.0]), (8, [nan, 1.0]), (9, [inf, 1.0]), (10, [None, 1.0]), (11, [1.0]), (12, [])]
    result = nearest.nearest(table(spark, [(*r, "", "") for r in good + bad]), F.col("vec_id") % 100 == 0).collect()
    assert [(r.query_id, r["rank"], r.vec_id) for r in sorted(result, key=lambda r: r["rank"])] == [(0, 1, 5), (0, 2, 3), (0, 3, 4)]
    assert nearest.nearest(table(spark, []), F.lit(True)).count() == 0
