"""Which conversations start alike, as a trie of their turns.

A node stands for the first ``d`` turns of one or more conversations, its members. Each conversation is followed
from its last turn to its first: at every step one turn is cut off, conversations that end at the new length join
those cut down to it, and equal ones merge into a node. What a branch has gathered so far (childless nodes,
characters that sharing saves) goes along and is added up where branches meet.

* Every turn gets a digest of its place and content. The digests of the first ``d`` turns, combined by exclusive
  or, identify a node in 120 bits, and cutting off a turn takes its digest out again. So no text is compared
  twice, and a table of one short row per turn holds all truncations.
* The member with the smallest id owns a node. Each conversation owns the nodes from some depth down to its end,
  and only the owner carries a node's figures up, so that none is counted twice.
* Nodes are grouped with partial sums, so an opening that all conversations share is no burden. The parents of
  very many nodes are looked up by broadcast.

One conversation's turns are handled in one sorted run, on disk where memory does not hold them.

Odd input: null roles and texts count as empty; turns without a number come first, and turns with the same number
are ordered by role and text; repeated turns count as several; rows without a conversation id take no part; an
empty table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.sources.tables import TableStore

NODE = ["depth", "key_1", "key_2"]

# Ids are joined to text in blocks of at most this many before they are hashed.
BLOCK_IDS = 65_536


def _truncations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and number of first turns, from none to all, with the node's key."""
    texts = turns.filter("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    placed = texts.withColumn("depth", F.row_number().over(in_order).cast("long"))
    digest = F.sha2(F.concat_ws(":", "depth", F.length("role"), F.concat("role", "text")), 256)
    coded = placed.select("conv_id", "depth", F.length("text").alias("chars"), digest.alias("digest"))

    def number(start: int):
        return F.conv(F.substring("digest", start, 15), 16, 10).cast("long")

    empty = F.lit(0).cast("long")
    roots = conversations.select("conv_id", empty.alias("depth"), F.lit(0).alias("chars"), empty.alias("a"), empty.alias("b"))
    rows = coded.select("conv_id", "depth", "chars", number(1).alias("a"), number(16).alias("b")).unionByName(roots)
    longer = Window.partitionBy("conv_id").orderBy("depth")
    so_far = longer.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.select(
        "conv_id",
        "depth",
        "chars",
        F.bit_xor("a").over(so_far).alias("key_1"),
        F.bit_xor("b").over(so_far).alias("key_2"),
        F.lead("depth").over(longer).isNull().alias("ends"),
    )


def _peeled(truncations: DataFrame) -> DataFrame:
    """Nodes with their figures; ``above_1`` and ``above_2`` are the parent's key, ``owns_above`` says if its owner is the same."""
    found = truncations.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"),
        (F.count(F.lit(1)) - 1).alias("others"),
        F.max("chars").alias("node_chars"),
        (F.count_if("ends") == F.count(F.lit(1))).alias("childless"),
    )
    owned = found.select(
        "conv_id",
        "depth",
        F.lit(1).alias("owned"),
        F.col("childless").cast("long").alias("leaf"),
        (F.col("others") * F.col("node_chars")).alias("saved"),
    )
    from_end = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    so_far = from_end.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = truncations.join(owned, ["conv_id", "depth"], "left").select(
        *NODE,
        "conv_id",
        "owned",
        F.lag("owned").over(from_end).alias("child"),
        F.sum("leaf").over(so_far).alias("leaves"),
        F.sum("saved").over(so_far).alias("saved"),
        F.lead("key_1").over(from_end).alias("above_1"),
        F.lead("key_2").over(from_end).alias("above_2"),
        F.lead("owned").over(from_end).alias("owned_above"),
    )
    by_owner = {name: F.max(F.when(F.col("owned") == 1, F.col(name))) for name in ("above_1", "above_2", "owned_above")}
    return carried.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"),
        F.count(F.lit(1)).alias("n_convs"),
        F.count("child").alias("n_children"),
        F.sum("leaves").alias("n_leaves"),
        F.sum("saved").alias("saved_tokens"),
        by_owner["above_1"].alias("above_1"),
        by_owner["above_2"].alias("above_2"),
        by_owner["owned_above"].isNotNull().alias("owns_above"),
    )


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Add ``parent_conv_id``. Nodes whose owner also owns the parent need no lookup."""
    known = F.when(F.col("depth") > 0, F.col("conv_id"))
    near = nodes.filter("depth = 0 OR owns_above").withColumn("parent_conv_id", known)
    far = nodes.filter("depth > 0 AND NOT owns_above")
    parents = nodes.filter("n_children > 0").select(
        (F.col("depth") + 1).alias("depth"),
        F.col("key_1").alias("above_1"),
        F.col("key_2").alias("above_2"),
        F.col("conv_id").alias("parent_conv_id"),
        "n_children",
    )
    # Each node has one parent, so at most one parent a partition has more than a partition's share of the nodes.
    share = nodes.count() // int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    large = F.broadcast(parents.filter(F.col("n_children") > share).drop("n_children"))
    others = parents.filter(F.col("n_children") <= share).drop("n_children")
    above = ["depth", "above_1", "above_2"]
    found = far.join(large, above).unionByName(far.join(others, above))
    return near.unionByName(found.select(near.columns))


def _hash_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, from blocks that arrive in order; a node's text is never held whole."""
    node, digest, done = None, None, []
    for batch in batches:
        for *key, ids in zip(*(column.to_pylist() for column in batch.columns)):
            if key == node:
                digest.update(b",")
            else:
                if node:
                    done.append([*node, digest.hexdigest()])
                node, digest = key, hashlib.sha256()
            digest.update(ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], [*NODE, "ends_sha256"])
            done = []
    if node:
        yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (*node, digest.hexdigest())], [*NODE, "ends_sha256"])


def _ends(truncations: DataFrame) -> DataFrame:
    """For each node at which conversations end, the SHA-256 of their ids in ascending order, joined by commas."""
    block = F.floor(F.col("conv_id") / BLOCK_IDS).alias("block")
    blocks = truncations.filter("ends").groupBy(*NODE, block).agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
    in_order = blocks.repartition(*NODE).sortWithinPartitions(*NODE, "block")
    joined = in_order.select(*NODE, F.concat_ws(",", F.col("ids").cast("array<string>")).alias("ids"))
    return joined.mapInArrow(_hash_in_order, "depth long, key_1 long, key_2 long, ends_sha256 string")


def nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie over ``turns`` (conv_id, turn, role, text).

    ``conversations`` may name more conversation ids, of conversations that have no turns. A node is identified
    by ``conv_id``, its smallest member, and ``depth``; members have this many first turns in common. The root has
    depth 0 and no parent. ``n_leaves`` counts the childless nodes of its subtree, itself included.
    ``saved_tokens`` adds up, over the subtree, the characters of each node's last text that its other members
    need not store again. ``ends_sha256`` is the digest of the ids that end at the node.
    """
    store = TableStore.fresh(turns.sparkSession, "prefix-trie")
    ids = turns.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.select("conv_id"))
    ids = ids.filter("conv_id IS NOT NULL").distinct()
    truncations = store.write(_truncations(turns, ids), "truncations")
    peeled = store.write(_peeled(truncations), "peeled")
    none_end = F.lit(hashlib.sha256().hexdigest())
    return (
        _with_parents(peeled)
        .join(_ends(truncations), NODE, "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
            F.coalesce("ends_sha256", none_end).alias("ends_sha256"),
        )
    )
