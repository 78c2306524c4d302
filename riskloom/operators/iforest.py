"""Isolation forest (Liu, Ting and Zhou, "Isolation Forest", ICDM 2008) on Spark.

1. every tree draws its own ``psi`` rows from the whole table: a row is a candidate for a tree when a
   seeded hash of its id and the tree is below a cut, which leaves a little more than ``psi`` rows
   a tree whatever the table's size;
2. the candidates are grouped by tree, and executors fit each tree on the ``psi`` smallest hashes;
3. the model (at most ``trees * (2 psi - 1)`` nodes) is broadcast and an Arrow-batched pandas
   UDF scores rows with a traversal vectorized over rows and trees.

A tree's rows are ordered by id before fitting, so the model does not depend on partitioning.

Where features have so few values that the driver knows all vectors with their counts, trees draw from the counts.
"""

from __future__ import annotations

import math
import random
import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The fitting and scoring functions run on executors. Shipping this module by value means
# executors need numpy and pandas only, not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EULER_GAMMA = 0.5772156649

NODE_SCHEMA = T.StructType(
    [
        T.StructField("tree_id", T.IntegerType()),
        T.StructField("node_id", T.IntegerType()),
        T.StructField("feature", T.IntegerType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("left", T.IntegerType()),
        T.StructField("right", T.IntegerType()),
        T.StructField("size", T.LongType()),
        T.StructField("depth", T.IntegerType()),
    ]
)


def average_path_length(n: np.ndarray | float) -> np.ndarray:
    """c(n): mean path length of an unsuccessful search in a binary search tree of n points."""
    n = np.asarray(n, dtype=np.float64)
    out = np.zeros_like(n)
    big = n > 2
    out[big] = 2.0 * (np.log(n[big] - 1.0) + EULER_GAMMA) - 2.0 * (n[big] - 1.0) / n[big]
    out[n == 2] = 1.0
    return out


def grow_tree(x: np.ndarray, rng: np.random.Generator, max_depth: int) -> list[tuple]:
    """Grow one isolation tree; returns rows (node_id, feature, threshold, left, right, size, depth)."""
    nodes: list[tuple | None] = []

    def build(idx: np.ndarray, depth: int) -> int:
        node_id = len(nodes)
        nodes.append(None)
        if depth >= max_depth or len(idx) <= 1:
            nodes[node_id] = (node_id, -1, 0.0, -1, -1, len(idx), depth)
            return node_id
        sub = x[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        candidates = np.flatnonzero(hi > lo)
        if len(candidates) == 0:
            nodes[node_id] = (node_id, -1, 0.0, -1, -1, len(idx), depth)
            return node_id
        f = int(candidates[rng.integers(len(candidates))])
        cut = float(rng.uniform(lo[f], hi[f]))
        if cut >= hi[f]:
            cut = float(np.nextafter(hi[f], -np.inf))
        go_left = sub[:, f] <= cut
        left = build(idx[go_left], depth + 1)
        right = build(idx[~go_left], depth + 1)
        nodes[node_id] = (node_id, f, cut, left, right, len(idx), depth)
        return node_id

    build(np.arange(len(x)), 0)
    return nodes  # type: ignore[return-value]


@dataclass
class ForestModel:
    """A fitted forest: flattened node arrays plus the sample size it was grown with."""

    features: tuple[str, ...]
    psi: int
    n_trees: int
    nodes: pd.DataFrame  # columns of NODE_SCHEMA, sorted by (tree_id, node_id)

    def arrays(self) -> dict[str, np.ndarray]:
        nd = self.nodes.sort_values(["tree_id", "node_id"]).reset_index(drop=True)
        tree = nd["tree_id"].to_numpy()
        starts = np.r_[0, np.flatnonzero(np.diff(tree)) + 1]
        offset = np.zeros(len(nd), dtype=np.int64)
        for i, s in enumerate(starts):
            e = starts[i + 1] if i + 1 < len(starts) else len(nd)
            offset[s:e] = s
        left = nd["left"].to_numpy().astype(np.int64)
        right = nd["right"].to_numpy().astype(np.int64)
        return {
            "roots": starts.astype(np.int64),
            "feature": nd["feature"].to_numpy().astype(np.int64),
            "threshold": nd["threshold"].to_numpy().astype(np.float64),
            "left": np.where(left >= 0, left + offset, -1),
            "right": np.where(right >= 0, right + offset, -1),
            "leaf_path": nd["depth"].to_numpy().astype(np.float64)
            + average_path_length(nd["size"].to_numpy().astype(np.float64)),
            "max_depth": int(nd["depth"].max()) if len(nd) else 0,
            "norm": float(average_path_length(np.array([float(self.psi)]))[0]),
        }

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.nodes, NODE_SCHEMA)

    def meta_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(list(self.features), self.psi, self.n_trees)], "features array<string>, psi int, n_trees int"
        )

    @classmethod
    def from_frames(cls, nodes: DataFrame, meta: DataFrame, max_nodes: int = 2_000_000) -> "ForestModel":
        m = meta.first()
        limit = int(m["n_trees"]) * (2 * int(m["psi"]) - 1)
        if limit > max_nodes:
            raise ValueError(f"forest of {limit} nodes is too large to broadcast")
        pdf = nodes.toPandas()
        return cls(tuple(m["features"]), int(m["psi"]), int(m["n_trees"]), pdf)


def raw_scores(arrays: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    """``-2 ** (-mean path length / c(psi))`` for every row of ``x``; lower is more anomalous."""
    m = len(x)
    if m == 0:
        return np.zeros(0)
    feature, threshold = arrays["feature"], arrays["threshold"]
    left, right = arrays["left"], arrays["right"]
    cur = np.broadcast_to(arrays["roots"], (m, len(arrays["roots"]))).copy()
    rows = np.arange(m)[:, None]
    for _ in range(arrays["max_depth"]):
        f = feature[cur]
        leaf = f < 0
        if leaf.all():
            break
        xv = x[rows, np.where(leaf, 0, f)]
        nxt = np.where(xv <= threshold[cur], left[cur], right[cur])
        cur = np.where(leaf, cur, nxt)
    mean_h = arrays["leaf_path"][cur].mean(axis=1)
    norm = arrays["norm"]
    if norm == 0.0:
        return np.full(m, -0.5)
    return -np.power(2.0, -mean_h / norm)


def tree_candidates(df: DataFrame, id_col: str, features: list[str], n_trees: int, psi: int, n: int, seed: int) -> DataFrame:
    """Rows that each tree may draw: those whose ``draw`` for the tree is below a common cut.

    The cut lies eight standard deviations above ``psi`` expected rows, so no tree runs short.
    """
    share = min(1.0, (psi + 8 * math.sqrt(psi) + 16) / n)
    cut = min(2**63 - 1, int(share * 2.0**64) - 2**63)

    def draw(tree):
        return F.xxhash64(F.col(id_col), tree, F.lit(seed))

    trees = F.filter(F.sequence(F.lit(0), F.lit(n_trees - 1)), lambda tree: draw(tree) <= F.lit(cut))
    drawn = df.select(F.col(id_col), *features, F.explode(trees).alias("tree_id"))
    return drawn.withColumn("draw", draw(F.col("tree_id")))


def fit_forest(
    df: DataFrame,
    id_col: str,
    features: list[str],
    n_trees: int = 150,
    max_samples: int = 256,
    seed: int = 42,
) -> ForestModel:
    """Fit an isolation forest on ``features`` of ``df`` (one row per ``id_col``)."""
    spark = df.sparkSession
    n = df.count()
    psi = max(1, min(max_samples, n))
    if n == 0:
        empty = pd.DataFrame({f.name: pd.Series(dtype="int64" if f.name != "threshold" else "float64") for f in NODE_SCHEMA})
        return ForestModel(tuple(features), psi, n_trees, empty)
    max_depth = int(math.ceil(math.log2(psi))) if psi > 1 else 0

    def fit_tree(rows: pd.DataFrame) -> pd.DataFrame:
        tree_id = int(rows["tree_id"].iloc[0])
        picked = rows.sort_values(["draw", id_col]).head(psi).sort_values(id_col)
        grown = grow_tree(picked[features].to_numpy(dtype=np.float64), np.random.default_rng([seed, tree_id]), max_depth)
        return pd.DataFrame([(tree_id, *node) for node in grown], columns=[f.name for f in NODE_SCHEMA])

    nodes = (
        tree_candidates(df, id_col, features, n_trees, psi, n, seed)
        .groupBy("tree_id")
        .applyInPandas(fit_tree, NODE_SCHEMA)
        .toPandas()
        .sort_values(["tree_id", "node_id"])
        .reset_index(drop=True)
    )
    return ForestModel(tuple(features), psi, n_trees, nodes)


def fit_counted(
    features: list[str], vectors: np.ndarray, counts: list[int], n_trees: int = 150, max_samples: int = 256, seed: int = 42
) -> ForestModel:
    """Fit an isolation forest on a table known by its few distinct vectors and their counts.

    Each tree draws row numbers of the whole table, without replacement; the table itself is not read.
    """
    n = sum(counts)
    psi = max(1, min(max_samples, n))
    ends, nodes = np.cumsum(counts), []
    for tree_id in range(n_trees if n else 0):
        rows = sorted(random.Random(f"{seed} {tree_id}").sample(range(n), psi))
        picked = vectors[np.searchsorted(ends, rows, side="right")]
        grown = grow_tree(picked, np.random.default_rng([seed, tree_id]), math.ceil(math.log2(psi)))
        nodes += [(tree_id, *node) for node in grown]
    return ForestModel(tuple(features), psi, n_trees, pd.DataFrame(nodes, columns=[f.name for f in NODE_SCHEMA]))


def score_forest(df: DataFrame, model: ForestModel, out: str = "raw_score") -> DataFrame:
    """Add the raw anomaly score of every row, computed in Arrow batches. Equal feature rows get equal scores."""
    arrays_b = df.sparkSession.sparkContext.broadcast(model.arrays())

    @F.pandas_udf(T.DoubleType())
    def forest_udf(*cols: pd.Series) -> pd.Series:
        x = np.column_stack([c.to_numpy(dtype=np.float64) for c in cols])
        return pd.Series(raw_scores(arrays_b.value, x))

    return df.withColumn(out, forest_udf(*[F.col(f) for f in model.features]))
