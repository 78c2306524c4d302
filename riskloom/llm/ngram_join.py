"""Groups of documents that share most of their word n-grams (Jaccard similarity of shingle sets).

Two documents are linked when the sets of their five-word shingles overlap by 75% of their union or more.
The steps are:

1. Each text becomes a set of shingle hashes. Equal sets are one set from here on, however many copies.
2. Sets that agree on a pair of minimum hashes meet in a tile. There are ``BANDS`` such pairs. Two sets at
   the threshold miss all of them with a probability of 7e-8, and closer ones with less. Tiles are banded
   by set size, because sets whose sizes differ by more than a quarter cannot be linked, and a tile with
   many sets is dealt out in parts.
3. Within a tile, sets are compared by bitmaps of 512 bits, each the parity of the shingles that hash to it.
   Bits that differ bound the overlap from above, so most pairs end here.
4. What remains is decided by intersecting the sorted shingle arrays, exactly.

A group of thousands of near copies has millions of links, but few are needed to hold it together. So each
set first proposes two partners only, the smallest and the nearest in its part of a tile. Then all pairs that lie in
different groups are checked as well; no link between two groups is left out. One end of such a link lies outside the
largest group of the tile, so only sets outside it visit the other parts.

Odd input: null and empty texts, and those without words, have an empty set and are linked with nothing. A
text of fewer than five words has its whole word sequence as its only shingle. Rows with the same ``doc_id``
are separate documents unless their texts are linked. Null ids count only where a group has no other. An
empty table gives an empty result. Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.components import components
from riskloom.llm.textarrays import NOT_SPACE, Texts, mix, ngrams, slices
from riskloom.sources.tables import TableStore

SHINGLE_WORDS = 5
BANDS = 20
BITMAP_BITS = 512
TILE_ROWS = 4096

_FACTORS = np.random.Generator(np.random.PCG64(75)).integers(0, 1 << 63, 2 * BANDS, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of all texts, sorted within each text, and where each text's begin."""
    words = texts.lowered().spans(NOT_SPACE)
    hashes, counts = words.hashes(), words.counts()
    found, owner = [], []
    for n in range(1, SHINGLE_WORDS + 1):
        grams, at = ngrams(hashes, words.text, n)
        text = words.text[at]
        wanted = slice(None) if n == SHINGLE_WORDS else counts[text] == n
        found.append(grams[wanted])
        owner.append(text[wanted])
    order = np.argsort(np.concatenate(owner), kind="stable")
    grams, bounds = np.concatenate(found)[order], np.zeros(len(texts) + 1, np.int64)
    np.cumsum(np.bincount(np.concatenate(owner), minlength=len(texts)), out=bounds[1:])
    new = np.ones(len(grams), bool)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        part = grams[a:b]
        part.sort()
        new[a + 1 : b] = part[1:] != part[:-1]
    sizes = np.concatenate(([0], np.cumsum(new)))[bounds]
    return grams[new], sizes


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, texts in slices(batch.column("text")):
            shingles, bounds = shingle_sets(texts)
            size = np.diff(bounds)
            full = np.flatnonzero(size)
            set_key, bands = np.zeros(len(texts), np.uint64), np.zeros((len(texts), BANDS), np.uint64)
            if len(full):
                starts = bounds[full]
                set_key[full] = mix(np.add.reduceat(mix(shingles), starts) + size[full].astype(np.uint64))
                least = np.stack([np.minimum.reduceat(shingles * f, starts) for f in _FACTORS])
                pairs = least[::2] * np.uint64(3) + least[1::2] + np.arange(BANDS, dtype=np.uint64)[:, None]
                bands[full] = mix(pairs).T
            owner = np.repeat(np.arange(len(texts)), size)
            bit = (mix(shingles) >> np.uint64(55)).astype(np.int64)
            parity = np.bincount(owner * BITMAP_BITS + bit, minlength=len(texts) * BITMAP_BITS) & 1
            bitmaps = np.packbits(parity.astype(bool)).tobytes()
            width = BITMAP_BITS // 8
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(first, end - first),
                    batch.column("text_hash").slice(first, end - first),
                    pa.array(size, pa.int64()),
                    pa.array(set_key.view(np.int64), mask=size == 0),
                    pa.ListArray.from_arrays(
                        pa.array(np.arange(len(texts) + 1) * BANDS, pa.int32()), pa.array(bands.reshape(-1).view(np.int64))
                    ),
                    pa.array([bitmaps[i * width : (i + 1) * width] for i in range(len(texts))], pa.binary()),
                ],
                names=["doc_id", "text_hash", "n_shingles", "set_key", "bands", "bitmap"],
            )


def _shingle_arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, texts in slices(batch.column("text")):
            shingles, bounds = shingle_sets(texts)
            arrays = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(shingles.view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("set_key").slice(first, end - first), arrays], names=["set_key", "shingles"]
            )


def _tiles(sets: DataFrame) -> DataFrame:
    """One row for each tile that a set takes part in, with its part of the tile; tiles of a single set are left out."""
    keys = sets.select("set_key", F.explode("bands").alias("band_key"))
    shared = keys.groupBy("band_key").agg(F.count("*").alias("n_sets")).filter("n_sets > 1")
    size_band = F.floor(F.log(F.col("n_shingles")) / F.log(F.lit(4 / 3)) + 1e-9)
    rows = keys.join(shared, "band_key").join(sets.select("set_key", "n_shingles", "bitmap"), "set_key")
    # A set also visits the next band, where it meets the larger sets it may be linked with.
    rows = rows.withColumn("visits", F.explode(F.array(F.lit(0), F.lit(1))))
    parts = F.ceil(F.col("n_sets") / TILE_ROWS).cast("int")
    return rows.select(
        F.xxhash64("band_key", size_band + F.col("visits")).alias("whole"),
        parts.alias("parts"),
        # Other bands deal the same sets out differently, which joins the groups of different parts.
        F.pmod(F.xxhash64("set_key", "band_key"), parts).cast("int").alias("part"),
        F.lit(False).alias("guest"),
        (F.col("visits") == 1).alias("visitor"),
        F.col("n_shingles").cast("int").alias("n"),
        "set_key",
        "bitmap",
    )


def _with_guests(rows: DataFrame) -> DataFrame:
    """Tile rows with their ``root``, and again in each other part of their tile if outside its largest group."""
    sizes = rows.filter("parts > 1").groupBy("whole", "root").count()
    largest = sizes.groupBy("whole").agg(F.max(F.struct("count", "root")).alias("largest"))
    placed = rows.filter("parts > 1").join(largest, "whole").filter(F.col("root") != F.col("largest.root"))
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda part: part != F.col("part"))
    guests = placed.withColumn("part", F.explode(others)).withColumn("guest", F.lit(True))
    return rows.unionByName(guests.select(rows.columns))


def _whole_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted batches regrouped so that no tile is split."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([held, table]) if held is not None else table
        tile = table.column("tile").to_numpy()
        start = int(np.searchsorted(tile, tile[-1]))
        if start:
            yield table.slice(0, start)
        held = table.slice(start)
    if held is not None:
        yield held


def _close_pairs(table: pa.Table, group: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs of rows of one tile that the sizes and bitmaps allow, and how many of their bits differ.

    Rows are sorted by tile and size. Each step pairs every row with the one ``gap`` places further on.
    """
    tile, guest = table.column("tile").to_numpy(), table.column("guest").to_numpy()
    size, visitor = table.column("n").to_numpy().astype(np.int64), table.column("visitor").to_numpy()
    bits = np.frombuffer(b"".join(table.column("bitmap").to_pylist()), np.uint64).reshape(len(tile), -1)
    end = np.searchsorted(tile, tile, "right")
    left, gap = np.arange(len(tile)), 0
    while True:
        gap += 1
        left = left[left + gap < end[left]]
        # Sizes only grow with the gap.
        left = left[4 * size[left] >= 3 * size[left + gap]]
        if not len(left):
            return
        right = left + gap
        fits = ~(visitor[left] & visitor[right]) & ~(guest[left] & guest[right])
        if group is not None:
            fits &= group[left] != group[right]
        a, b = left[fits], right[fits]
        differ = np.bitwise_count(bits[a] ^ bits[b]).sum(axis=1, dtype=np.int64)
        fits = 7 * differ <= size[a] + size[b]
        if fits.any():
            yield a[fits], b[fits], differ[fits]


def _propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each row with a possible partner in its tile: the smallest partner and the nearest one."""
    for table in _whole_tiles(batches):
        key = table.column("set_key").to_numpy()
        smallest = np.full(len(key), np.iinfo(np.int64).max)
        nearest, distance = np.zeros(len(key), np.int64), np.full(len(key), BITMAP_BITS + 1)
        for left, right, differ in _close_pairs(table):
            for a, b in ((left, right), (right, left)):
                smallest[a] = np.minimum(smallest[a], key[b])
                nearer = differ < distance[a]
                nearest[a[nearer]], distance[a[nearer]] = key[b[nearer]], differ[nearer]
        found = distance <= BITMAP_BITS
        yield pa.RecordBatch.from_pydict(
            {"a": key[found], "smallest": smallest[found], "nearest": nearest[found], "distance": distance[found]}
        )


def _across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All possible pairs whose sets are in different groups."""
    for table in _whole_tiles(batches):
        key = table.column("set_key").to_numpy()
        for left, right, _ in _close_pairs(table, table.column("root").to_numpy()):
            a, b = key[left], key[right]
            yield pa.RecordBatch.from_pydict({"a": np.minimum(a, b), "b": np.maximum(a, b)})


def _linked(pairs: DataFrame, arrays: DataFrame) -> DataFrame:
    """The pairs whose shingle sets overlap enough, by exact intersection."""
    a = arrays.select(F.col("set_key").alias("a"), F.col("shingles").alias("of_a"))
    b = arrays.select(F.col("set_key").alias("b"), F.col("shingles").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    total = F.size("of_a") + F.size("of_b")
    return pairs.join(a, "a").join(b, "b").filter(100 * common >= 75 * (total - common)).select("a", "b")


def similar_documents(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_shingles``, ``group_key`` and ``component_id`` of every row of ``documents``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the row's own included. ``group_key`` also
    tells groups apart that share this id because the table does; it is null for texts without words.
    """
    spark = documents.sparkSession
    store = TableStore.fresh(spark, "ngram-join")
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    profiles = store.write(
        texts.mapInArrow(
            _profiles,
            texts.schema["doc_id"].dataType.simpleString().join(("doc_id ", ", "))
            + "text_hash long, n_shingles long, set_key long, bands array<long>, bitmap binary",
        ),
        "profiles",
    )
    sets = store.write(
        profiles.filter("set_key is not null")
        .groupBy("set_key")
        .agg(
            F.first("n_shingles").alias("n_shingles"),
            F.first("bands").alias("bands"),
            F.first("bitmap").alias("bitmap"),
            F.min("text_hash").alias("text_hash"),
            F.min("doc_id").alias("first_id"),
        ),
        "sets",
    )
    tiles = store.write(_tiles(sets), "tiles")

    def by_tile(rows: DataFrame) -> DataFrame:
        return rows.withColumn("tile", F.xxhash64("whole", "part")).repartition("tile").sortWithinPartitions("tile", "n", "set_key")

    proposals = store.write(
        by_tile(tiles)
        .mapInArrow(_propose, "a long, smallest long, nearest long, distance long")
        .groupBy("a")
        .agg(F.min("smallest").alias("smallest"), F.min(F.struct("distance", "nearest")).alias("nearest")),
        "proposals",
    )
    # Sets that may have a partner: in their own part, or in another one.
    partnered = store.write(
        proposals.select(F.col("a").alias("set_key")).unionByName(tiles.filter("parts > 1").select("set_key")).distinct(), "partnered"
    )
    wanted = partnered.join(sets.select("set_key", "text_hash"), "set_key")
    one_text = (
        texts.select("text_hash", "text")
        .join(wanted, "text_hash")
        .groupBy("set_key")
        .agg(F.first("text").alias("text"))
    )
    arrays = store.write(one_text.mapInArrow(_shingle_arrays, "set_key long, shingles array<long>"), "arrays")

    partner = F.explode(F.array("smallest", "nearest.nearest"))
    pairs = proposals.select("a", partner.alias("b")).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    links = store.write(_linked(pairs.distinct(), arrays), "first-links")
    groups = components(links, TableStore(spark, store.path("first-groups")))

    grouped = (
        tiles.join(partnered, "set_key")
        .join(groups.withColumnRenamed("node", "set_key"), "set_key", "left")
        .withColumn("root", F.coalesce("root", "set_key"))
    )
    across = by_tile(_with_guests(grouped)).mapInArrow(_across, "a long, b long").distinct()
    more = store.write(_linked(across, arrays), "more-links")
    if not more.isEmpty():
        groups = components(links.unionByName(more), TableStore(spark, store.path("groups")))

    members = groups.withColumnRenamed("node", "set_key").join(sets.select("set_key", "first_id"), "set_key")
    smallest = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    of_set = members.join(smallest, "root").select("set_key", "root", "component_id")
    of_set = sets.select("set_key", "first_id").join(of_set, "set_key", "left")
    of_set = of_set.select(
        "set_key", F.coalesce("root", "set_key").alias("group_key"), F.coalesce("component_id", "first_id").alias("component_id")
    )
    return profiles.join(of_set, "set_key", "left").select(
        "doc_id", "text_hash", "n_shingles", "group_key", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def one_of_each_group(documents: DataFrame) -> DataFrame:
    """``documents`` with only the row of smallest ``doc_id`` from each group of similar texts.

    Rows with the same ``doc_id`` and text are one document. Texts without words are kept.
    """
    similar = similar_documents(documents)
    # Null ids sort last; a row without words stands for itself.
    own = F.when(F.col("group_key").isNull(), F.struct("doc_id", "text_hash"))
    kept = similar.groupBy("group_key", own.alias("own")).agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("kept")
    )
    kept = kept.select("kept.doc_id", "kept.text_hash").distinct()
    # The documents' own columns travel in one struct, so none can clash.
    rows = documents.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"))
    same = rows["doc_id"].eqNullSafe(kept["doc_id"]) & (rows["text_hash"] == kept["text_hash"])
    return rows.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text_hash"]).select("row.*")
