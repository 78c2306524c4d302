"""Mixing of sources by temperature: how often each document is read to meet target weights.

A source's natural share is its share of all tokens. The weights are these shares raised to an exponent
and scaled to add up to one: 1 keeps the natural mix, 0 gives every source the same weight. The exponent
is found by bisection, for a target entropy of the weights or for a limit on how often the most repeated
source is read for each reading of the least repeated one.

With the weights and a token budget, each source has a number of passes over its documents. Its documents
lie in ``BLOCKS`` blocks (by a hash of the document), and each pass reads the blocks in a shuffled order of
its own. Whole passes read everything once; the last one stops at the block where the budget is met. By
default the budget is the smallest for which every source is read whole at least once, so no document is
left out.

Documents are pre-aggregated by source and block. They learn their passes from a few rows per source, which
Spark broadcasts while they are small; texts are then not shuffled.

Odd input: null and empty texts have no tokens; they are read in every whole pass. A null source is a
source of its own. Repeated rows count as often as they occur. In an empty table, or one without tokens,
every document has one pass. Columns of the input named ``pass`` or ``position`` are replaced.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.sources.tables import TableStore

BLOCKS = 1024
SALTS = 64
REPETITION_LIMIT = 2.0
SEED = 17


def word_count(text: str = "text") -> Column:
    """Tokens of a text, taken as its words; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _block() -> Column:
    return F.pmod(F.xxhash64("doc_id", F.octet_length("text"), F.lit(SEED)), F.lit(BLOCKS)).cast("int")


def _place(number: Column, block: Column) -> Column:
    """Place of a block in pass ``number`` of its source, evenly spread over [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64("source", number, block, F.lit(SEED)), 11) / float(1 << 53)


def entropies(shares: DataFrame, exponents: list[float]) -> list[float]:
    """Entropy (nats) of the weights that each exponent gives to ``share``, in one aggregation."""
    log = F.log("share")
    sums = []
    for i, exponent in enumerate(exponents):
        power = F.exp(log * exponent)
        sums += [F.sum(power).alias(f"total{i}"), F.sum(power * log * exponent).alias(f"product{i}")]
    row = shares.agg(*sums).first()
    # ln(sum of p) - (sum of p ln p) / (sum of p) is the entropy of p once it is scaled to add up to 1.
    return [math.log(row[2 * i]) - row[2 * i + 1] / row[2 * i] for i in range(len(exponents))]


def exponent_for_entropy(shares: DataFrame, target: float) -> float:
    """The exponent whose weights have entropy ``target``, which falls as the exponent grows.

    A target below the entropy of the natural mix needs an exponent over 1, which favours large sources. Each
    aggregation evaluates 31 exponents, which is five steps of bisection at once.
    """
    tried = [0.0, *(2.0**i for i in range(7))]
    reached = entropies(shares, tried)
    if not reached[-1] - 1e-9 <= target <= reached[0] + 1e-9:
        raise ValueError(f"the weights of these sources cannot have an entropy of {target}")
    above = max(1, sum(value >= target for value in reached))
    low, high = tried[above - 1], tried[min(above, len(tried) - 1)]
    for _ in range(6):
        inner = [low + (high - low) * i / 32 for i in range(1, 32)]
        met = sum(value >= target for value in entropies(shares, inner))
        edges = [low, *inner, high]
        low, high = edges[met], edges[met + 1]
    return low


def exponent_for_repetition(smallest: float, largest: float, limit: float) -> float:
    """The smallest exponent in [0, 1] that reads no source over ``limit`` times as often as another.

    A source of share ``p`` is read in proportion to ``p ** (exponent - 1)``, so the smallest one most often.
    """
    low, high = 0.0, 1.0
    if (smallest / largest) ** (low - 1) <= limit:
        return low
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (low, middle) if (smallest / largest) ** (middle - 1) <= limit else (middle, high)
    return high


def source_passes(
    documents: DataFrame,
    entropy: float | None = None,
    repetition: float = REPETITION_LIMIT,
    budget: int | None = None,
    tokens: Column | None = None,
) -> DataFrame:
    """For each source: tokens, weight, exact number of passes, whole passes, and where the last one stops."""
    counted = documents.select("source", _block().alias("block"), (word_count() if tokens is None else tokens).alias("n"))
    store = TableStore.fresh(documents.sparkSession, "mixing")
    blocks = store.write(counted.groupBy("source", "block").agg(F.sum("n").alias("n")), "blocks")
    sources = blocks.groupBy("source").agg(F.sum("n").alias("tokens"))
    total, smallest, largest = (
        sources.filter("tokens > 0").agg(F.sum("tokens"), F.min("tokens"), F.max("tokens")).first()
    )
    if not total:
        return sources.select(
            "source", "tokens", F.lit(0.0).alias("weight"), F.lit(1.0).alias("passes"), F.lit(1).alias("whole"), F.lit(0.0).alias("stop")
        )
    shares = sources.filter("tokens > 0").withColumn("share", F.col("tokens") / total)
    if entropy is None:
        exponent = exponent_for_repetition(smallest / total, largest / total, repetition)
    else:
        exponent = exponent_for_entropy(shares, entropy)
    power = F.pow(F.col("tokens") / total, F.lit(exponent))
    scale = shares.agg(F.sum(power)).first()[0]
    # The budget that reads the least repeated source once reads every source once.
    least = largest if exponent <= 1 else smallest
    needed = least / ((least / total) ** exponent / scale)
    size = needed if budget is None else float(budget)
    weighted = sources.select(
        "source",
        "tokens",
        F.when(F.col("tokens") > 0, power / scale).otherwise(0.0).alias("weight"),
    ).withColumn("passes", F.when(F.col("tokens") > 0, F.col("weight") * size / F.col("tokens")).otherwise(1.0))
    weighted = weighted.withColumn("whole", F.floor(F.col("passes") + 1e-9).cast("int"))
    # In its last pass a source reads the blocks up to the one whose middle the budget does not reach.
    w = weighted.select(F.col("source").alias("_source"), "whole", ((F.col("passes") - F.col("whole")) * F.col("tokens")).alias("rest"))
    placed = blocks.join(w, F.col("source").eqNullSafe(F.col("_source"))).withColumn("place", _place(F.col("whole") + 1, F.col("block")))
    before = F.sum("n").over(Window.partitionBy("source").orderBy("place", "block")) - F.col("n") / 2
    stops = (
        placed.withColumn("middle", before)
        .filter(F.col("middle") < F.col("rest"))
        .groupBy(F.col("source").alias("_source"))
        .agg(F.max("place").alias("stop"))
    )
    planned = weighted.join(stops, F.col("source").eqNullSafe(F.col("_source")), "left").select(
        "source", "tokens", "weight", "passes", "whole", F.coalesce("stop", F.lit(-1.0)).alias("stop")
    )
    # Once written, its size is known, and Spark can tell whether it is small enough to broadcast.
    return store.write(planned, "passes")


def mixed(documents: DataFrame, passes: DataFrame) -> DataFrame:
    """``documents``, each row once for every pass that reads it, with ``pass`` (from 1) and ``position``.

    Read in the order of ``position`` (0 to 1), the sources stay at their weights all the way.
    """
    documents = documents.drop("pass", "position")
    # The documents' own columns travel in one struct, so none can clash.
    rows = documents.select(F.struct("*").alias("row"), "source", _block().alias("block"))
    plan = passes.select(F.col("source").alias("planned"), F.struct("passes", "whole", "stop").alias("plan"))
    whole = F.col("plan.whole")
    last = F.when(_place(whole + 1, F.col("block")) <= F.col("plan.stop"), 1).otherwise(0)
    # If there are too many sources to broadcast, a large one is still spread over SALTS keys.
    plan = plan.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    same = rows["source"].eqNullSafe(plan["planned"]) & (F.pmod("block", F.lit(SALTS)) == plan["salt"])
    joined = rows.join(plan, same).withColumn("times", whole + last)
    repeated = joined.filter("times > 0").withColumn("pass", F.explode(F.expr("sequence(1, times)")))
    place = (F.col("pass") - 1 + _place(F.col("pass"), F.col("block"))) / F.greatest(F.col("plan.passes"), F.col("times"))
    return repeated.select("row.*", "pass", place.alias("position"))
