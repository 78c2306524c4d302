"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.sources.tables import TableStore


def components(edges: DataFrame, store: TableStore) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for the ends ``a`` and ``b`` of all edges.

    Every step takes the smallest root among a node's neighbours and then the root of that root, so a
    chain shortens by more than half each time. Steps are written to ``store``, which keeps the plan
    short and survives lost executors. No edges give an empty table.
    """
    ends = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    ends = store.write(ends.filter("a != b").distinct(), "edges")
    roots = store.write(
        ends.groupBy(F.col("a").alias("node")).agg(F.least(F.col("a"), F.min("b")).alias("root")), "roots-0"
    )
    step = 0
    while True:
        step += 1
        near = (
            ends.join(roots.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("root").alias("near"))
        )
        lower = roots.join(near, "node").select("node", F.least("root", "near").alias("next"), F.col("root").alias("before"))
        parent = roots.select(F.col("node").alias("next"), F.col("root").alias("above"))
        moved = lower.join(parent, "next").select("node", F.least("next", "above").alias("root"), "before")
        written = store.write(moved, f"roots-{step}")
        roots = written.select("node", "root")
        if written.filter("root != before").isEmpty():
            return roots
