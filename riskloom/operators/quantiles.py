"""Global quantiles of a score column, exact or with a bounded rank error."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def interpolated(at: dict[int, float], position: float) -> float:
    """Value at a fractional rank, given the values at the two ranks around it."""
    low = math.floor(position)
    high = math.ceil(position)
    return at[low] + (at[high] - at[low]) * (position - low)


def exact_quantiles(df: DataFrame, col: str, shares: list[float]) -> tuple[list[float | None], int]:
    """Quantiles of a column, interpolated linearly at position ``share * (n - 1)``, and the number of values.

    Distinct values with their counts are dealt over partitions by range. One sum for each partition tells which
    of them hold the ranks around the positions, and only those are searched. Nulls are left out; without
    values the quantiles are null.
    """
    counts = df.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    ranged = counts.repartitionByRange("value").withColumn("part", F.spark_partition_id()).checkpoint()
    sizes = sorted((r["part"], r["n"]) for r in ranged.groupBy("part").agg(F.sum("n").alias("n")).collect())
    total = sum(n for _, n in sizes)
    if not total:
        return [None] * len(shares), 0
    positions = [share * (total - 1) for share in shares]
    wanted = {rank for position in positions for rank in (math.floor(position), math.ceil(position))}
    start, places = 0, []
    for part, n in sizes:
        places += [(part, rank - start, rank) for rank in wanted if start <= rank < start + n]
        start += n
    end = F.sum("n").over(Window.partitionBy("part").orderBy("value"))
    holds = F.lit(False)
    for part, rank_in_part, _ in places:
        holds |= (F.col("part") == part) & (F.col("end") > rank_in_part) & (F.col("end") - F.col("n") <= rank_in_part)
    searched = ranged.filter(F.col("part").isin([part for part, _, _ in places])).withColumn("end", end)
    found = searched.filter(holds).collect()
    at = {
        rank: next(r["value"] for r in found if r["part"] == part and r["end"] - r["n"] <= rank_in_part < r["end"])
        for part, rank_in_part, rank in places
    }
    return [interpolated(at, position) for position in positions], total


def exact_quantile(df: DataFrame, col: str, p: float) -> tuple[float | None, int]:
    """The one quantile ``p`` of :func:`exact_quantiles`, and the number of values."""
    (quantile,), total = exact_quantiles(df, col, [p])
    return quantile, total


def counted_quantile(counts: dict[float, int], p: float) -> float:
    """The same quantile of values that are few and known with their counts."""
    position = p * (sum(counts.values()) - 1)
    at, start = {}, 0
    for value, n in sorted(counts.items()):
        at |= {rank: value for rank in (math.floor(position), math.ceil(position)) if start <= rank < start + n}
        start += n
    return interpolated(at, position)


def approx_quantile(df: DataFrame, col: str, p: float, rank_error: float = 0.01) -> float:
    """A ``p`` quantile whose rank is within ``rank_error * n`` of the exact one.

    Spark's ``percentile_approx`` guarantees a relative rank error of ``1 / accuracy``; the
    accuracy is set ten times tighter than requested. Memory per task is O(accuracy), not O(n).
    """
    accuracy = max(100, int(10 / rank_error))
    return df.agg(F.percentile_approx(col, p, accuracy)).first()[0]
