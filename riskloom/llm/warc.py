"""Fixity audit of web archives: which records of a replica differ from the original.

Pages are laid out as WARC response records, one after the other in archive files. Every record has a SHA-256
digest. The digests of the records that begin within one range of ``RANGE_BYTES`` give, in order of offset,
the digest of that range; up to ``FAN_OUT`` neighbouring ranges give the digest of the node above them, and so
on up to one root for each file. Equal roots prove that two copies of a file agree. Where they differ, the
audit goes down to the children that differ, and no others. The records below them are matched by page and
content, so records that only moved, because one before them was lost or grew, are not reported.

A node covers at most ``FAN_OUT`` children, and all levels are plain aggregations, so nothing depends on how
large one file is. Digests are computed once and written; the descent only joins nodes under suspicion.

Odd input: a null URL or page counts as empty; a null ``page_id`` is a page like any other; repeated pages
have a record each; a file that one side lacks is reported record by record; two empty archives agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.sources.tables import TableStore

FILE_PAGES = 1_000
RANGE_BYTES = 65_536
FAN_OUT = 16


def archive(pages: DataFrame, file_pages: int = FILE_PAGES) -> DataFrame:
    """WARC records of ``pages`` (page_id, url, html): file number, byte offset, page_id and the record itself.

    Pages go to files of about ``file_pages`` records by a hash, and lie there in order of ``page_id``.
    """
    files = max(-(-pages.count() // file_pages), 1)
    body = F.coalesce("html", F.lit(""))
    url = F.coalesce("url", F.lit(""))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Target-URI: "),
        url,
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(body).cast("string"),
        F.lit("\r\n\r\n"),
    )
    records = pages.select(
        F.pmod(F.xxhash64("page_id", url), F.lit(files)).alias("file"),
        "page_id",
        F.concat(head, body, F.lit("\r\n\r\n")).alias("record"),
    )
    return laid_out(records)


def laid_out(records: DataFrame) -> DataFrame:
    """Records (file, page_id, record) with the offsets they have when they lie end to end in their file."""
    before = Window.partitionBy("file").orderBy("page_id", "record").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum(F.octet_length("record").cast("long")).over(before), F.lit(0))
    return records.select("file", offset.alias("offset"), "page_id", "record")


def _above(children: DataFrame, parent) -> DataFrame:
    """Digest of each parent from those of its children, in their order."""
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("node", "digest"))), lambda x: x["digest"])
    return (
        children.withColumn("parent", parent)
        .groupBy("file", "parent")
        .agg(F.sha2(F.array_join(ordered, ""), 256).alias("digest"))
        .withColumnRenamed("parent", "node")
    )


def digests(records: DataFrame) -> DataFrame:
    """What the audit needs of an archive: the place, page and digest of each record."""
    return records.select("file", F.col("offset").alias("node"), "page_id", F.sha2("record", 256).alias("digest"))


def _differing(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Keys whose digests differ or that one side lacks."""
    joined = left.withColumnRenamed("digest", "original").join(right.withColumnRenamed("digest", "copy"), keys, "full")
    return joined.filter(~F.col("original").eqNullSafe(F.col("copy")))


def audit(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Damaged records of ``replica``: file, offset, page_id and whether each is changed, missing or extra.

    The offset is that in the original, for extra records that in the replica.
    Both sides are tables of records as :func:`archive` returns them.
    """
    store = TableStore.fresh(original.sparkSession, "fixity")
    records = [store.write(digests(side), f"records-{i}") for i, side in enumerate((original, replica))]
    last = max(r.agg(F.max("node")).first()[0] or 0 for r in records) // RANGE_BYTES
    levels = [[store.write(_above(r, F.floor(F.col("node") / RANGE_BYTES)), f"level-0-{i}") for i, r in enumerate(records)]]
    while last:
        last //= FAN_OUT
        levels.append(
            [store.write(_above(n, F.floor(F.col("node") / FAN_OUT)), f"level-{len(levels)}-{i}") for i, n in enumerate(levels[-1])]
        )
    suspects = _differing(*levels[-1], ["file", "node"]).select("file", F.col("node").alias("parent"))
    for level in reversed(levels[:-1]):
        parent = F.floor(F.col("node") / FAN_OUT)
        below = [n.withColumn("parent", parent).join(suspects, ["file", "parent"], "left_semi").drop("parent") for n in level]
        suspects = _differing(*below, ["file", "node"]).select("file", F.col("node").alias("parent"))
    parent = F.floor(F.col("node") / RANGE_BYTES)
    below = [r.withColumn("parent", parent).join(suspects, ["file", "parent"], "left_semi").drop("parent") for r in records]
    return _unmatched(*below)


def _unmatched(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records without an equal one of the same page on the other side; those left of one page are paired in order."""
    both = original.withColumn("copy", F.lit(False)).unionByName(replica.withColumn("copy", F.lit(True)))

    def in_order(*keys: str):
        return F.row_number().over(Window.partitionBy("copy", *keys).orderBy("node"))

    page = ["file", "page_id"]
    alone = (
        both.withColumn("nth", in_order(*page, "digest"))
        .groupBy(*page, "digest", "nth")
        .agg(F.count("*").alias("sides"), F.first("copy").alias("copy"), F.first("node").alias("node"))
        .filter("sides = 1")
    )
    pairs = alone.withColumn("nth", in_order(*page)).groupBy(*page, "nth").agg(
        F.min(F.when(~F.col("copy"), F.col("node"))).alias("original"), F.min(F.when(F.col("copy"), F.col("node"))).alias("replica")
    )
    damage = F.when(F.col("replica").isNull(), "missing").when(F.col("original").isNull(), "extra").otherwise("changed")
    return pairs.select("file", F.coalesce("original", "replica").alias("offset"), "page_id", damage.alias("damage"))
