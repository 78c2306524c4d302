"""Exact copies, found by sorting whole texts.

Two texts are copies when they are equal after white space is taken out. The order is that of their first
characters, then of a hash, then of the whole texts. Spark samples splitters, which need only the short keys, and
deals the rows over partitions by range, so equal texts meet in one partition. Each partition is sorted, on disk
where memory does not hold it, and each text is compared in full with its neighbour.

A text with more copies than a partition's fair share of all rows is dealt by text and part, where the part
comes from a hash of the row's id. The parts are neighbours in the order too, but may lie in several
partitions. Their results, one row a part, are put together at the end.

Of equal texts, the row with the longest original text stays, then the one with the smallest id.

Odd input: null texts count as empty, and all empty texts are copies of each other; a null id comes last among
ids; of repeated rows one stays; an empty table gives an empty result. Column names never clash, as the input's
own columns travel in one struct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.sources.tables import TableStore

# Space, tab, newline, vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\v\f\r"

# So many first characters are part of a splitter.
OPENING = 32


def _in_parts(rows: DataFrame) -> DataFrame:
    """Add ``n_parts``, null but for texts with more copies than a partition's fair share of the rows.

    At most one text a partition can have that many copies, so the broadcast side is small at every size.
    """
    share = max(1, rows.count() // int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    counts = rows.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("n"))
    large = counts.filter(F.col("n") > share).select("fingerprint", F.ceil(F.col("n") / share).alias("n_parts"))
    return rows.join(F.broadcast(large), "fingerprint", "left")


def _judged(rows: DataFrame) -> DataFrame:
    """``row``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for rows of ``row``, ``id`` and ``text``."""
    text = F.coalesce("text", F.lit(""))
    body = F.translate(text, WHITE_SPACE, "")
    rows = rows.select("row", "id", F.length(text).alias("length"), body.alias("body"))
    parts = _in_parts(rows.withColumn("fingerprint", F.xxhash64("body")))
    part = F.coalesce(F.pmod(F.xxhash64("id"), F.col("n_parts")), F.lit(0))
    keys = ["opening", "fingerprint", "part"]
    dealt = parts.withColumns({"opening": F.substring("body", 1, OPENING), "part": part}).repartitionByRange(*keys)

    equal = Window.partitionBy(*keys, "body")
    best_first = equal.orderBy(F.desc("length"), F.asc_nulls_last("id"))
    rank = F.struct((-F.col("length")).alias("shorter"), F.col("id").isNull().alias("no_id"), "id")
    compared = dealt.select(
        "row",
        F.first(rank).over(best_first).alias("best"),
        (F.row_number().over(best_first) == 1).alias("leads"),
        F.count(F.lit(1)).over(equal).alias("size"),
        F.col("n_parts").isNotNull().alias("in_parts"),
        F.sha2("body", 256).alias("text_sha256"),
    )
    compared = TableStore.fresh(rows.sparkSession, "content-sort").write(compared, "compared")

    leaders = compared.filter("in_parts AND leads").groupBy("text_sha256")
    whole = leaders.agg(F.min("best").alias("whole_best"), F.sum("size").alias("whole_size"))
    joined = compared.join(F.broadcast(whole), "text_sha256", "left")
    best = F.when(F.col("in_parts"), F.col("whole_best")).otherwise(F.col("best"))
    return joined.select(
        "row",
        best["id"].alias("keep_id"),
        F.coalesce("whole_size", "size").alias("group_size"),
        (F.col("leads") & (F.col("best") == best)).alias("kept"),
        "text_sha256",
    )


def copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For each document: the id of the copy that stays, how many copies there are, and whether this one stays."""
    own = docs.select(F.struct(id_column).alias("row"), F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return _judged(own).select("row.*", "keep_id", "group_size", "kept", "text_sha256")


def without_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents that stay, with all their columns."""
    own = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return _judged(own).filter("kept").select("row.*")
