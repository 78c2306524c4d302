"""What arriving transaction versions change, from keyed state.

A stream that adds up transactions must take back what a replaced version had contributed. The versions of each
transaction therefore lie in the stream's state store, where a micro-batch looks up only the transactions that it
holds: its work does not grow with the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# The parts of a transaction that totals are made of.
VERSION_PARTS = [
    "client_id",
    "transaction_amount",
    "transaction_date",
    "status",
    "days_since_transaction",
    "is_cross_border",
    "cross_border_to_high_risk",
]


def version_changes(facts: DataFrame) -> DataFrame:
    """For a stream of transaction facts: each version that became current, with ``sign`` 1, and the one it replaced, with -1.

    Re-deliveries and versions older than the current one change nothing. In a stream, the current time is fixed
    for each micro-batch and kept when the micro-batch is repeated, so it tells what was there before.
    """
    version = F.struct(F.col("ingested_at").alias("arrived_at"), *VERSION_PARTS).alias("version")
    arrivals = facts.select("transaction_id", version, F.current_timestamp().alias("batch"))
    seen = arrivals.groupBy("transaction_id").agg(F.collect_set(F.struct("version", "batch")).alias("seen"))
    seen = seen.withColumn("batch", F.current_timestamp())

    def latest(arrivals):
        return F.array_max(F.transform(arrivals, lambda arrival: arrival["version"]))

    earlier = F.filter("seen", lambda arrival: arrival["batch"] != F.col("batch"))
    replaced = seen.select(latest(F.col("seen")).alias("now"), latest(earlier).alias("before"))
    signed = F.array(*[F.struct(F.lit(sign).alias("sign"), F.col(name).alias("version")) for sign, name in ((1, "now"), (-1, "before"))])
    changes = replaced.filter(~F.col("now").eqNullSafe(F.col("before"))).select(F.explode(signed).alias("change"))
    return changes.filter("change.version IS NOT NULL").select("change.sign", "change.version.*")


class DiskState:
    """Streams started inside this block keep their state on the executors' disks instead of in their memory.

    A stream copies the session's settings when it starts, so the session gets its own setting back afterwards.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def __enter__(self) -> None:
        self.before = self.spark.conf.get(STATE_STORE, None)
        self.spark.conf.set(STATE_STORE, ON_DISK)

    def __exit__(self, *failure) -> None:
        if self.before is None:
            self.spark.conf.unset(STATE_STORE)
        else:
            self.spark.conf.set(STATE_STORE, self.before)
