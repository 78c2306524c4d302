"""Join helpers that keep broadcasts behind a checked size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.settings import BROADCAST_ROW_LIMIT


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast hint for a side proven small; above ``limit`` rows the side is left to a shuffle join.

    The count runs once on the (small) side; a dimension that outgrows the bound silently
    falls back to a sort-merge join instead of exhausting executor memory.
    """
    n = df.count()
    return F.broadcast(df) if n <= limit else df


def heavy_keys(counts: DataFrame, key: str, count_col: str, share: float = 0.01) -> list:
    """Keys carrying at least ``share`` of all rows; at most ``1 / share`` of them exist.

    ``counts`` holds one row per key with its row count (a pre-aggregated table), so finding
    them never touches the raw rows again.
    """
    total = counts.agg(F.sum(count_col)).first()[0] or 0
    if total == 0:
        return []
    floor = max(1, int(total * share))
    rows = counts.filter(F.col(count_col) >= F.lit(floor)).select(key).limit(int(1 / share) + 1).collect()
    return [r[0] for r in rows]


def salted_left_join(
    fact: DataFrame, dim: DataFrame, key: str, hot: list, salt_by: list[str], buckets: int | None = None
) -> DataFrame:
    """Left join of a large fact table to a table with one row per ``key``, safe under key skew.

    Fact rows of the ``hot`` keys, and rows with a null key, get a salt in ``[0, buckets)``
    from a hash of ``salt_by`` (deterministic, so task retries reproduce it); the dimension
    rows of the hot keys are repeated once per salt. The join on ``(key, salt)`` is one shuffle
    over one scan of the fact table, and a key holding a third of all rows is spread over
    ``buckets`` reducers instead of one. Other keys keep salt 0 and join as usual. The
    replicated side is at most ``len(hot) * buckets`` extra rows.
    """
    spark = fact.sparkSession
    n = buckets or min(4096, max(8, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    k = F.col(key)
    spread = (k.isNull() | k.isin(hot)) if hot else k.isNull()
    salt = F.when(spread, F.pmod(F.xxhash64(*[F.col(c) for c in salt_by]), F.lit(n))).otherwise(F.lit(0))
    f = fact.withColumn("__salt", salt.cast("int"))
    copies = (
        F.when(k.isin(hot), F.sequence(F.lit(0), F.lit(n - 1))).otherwise(F.array(F.lit(0)))
        if hot
        else F.array(F.lit(0))
    )
    d = dim.withColumn("__salt", F.explode(copies))
    return f.join(d, [key, "__salt"], "left").drop("__salt")
