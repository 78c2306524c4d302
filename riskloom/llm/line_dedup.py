"""Removal of passages that many documents share, by content-defined chunks of lines.

A text is read as short lines: they end at a line break, after punctuation that a space follows, and
after words that their hash picks, so a paragraph on one long line has lines too. A rolling hash over each
line and the one before it chooses the chunk boundaries: a chunk ends where that hash is lower than at the
``REACH`` lines on either side. Boundaries depend on nearby lines only, so a passage that was pasted at
different places is cut at the same places.

A chunk of at least two lines and ``min_words`` words that occurs more than once in the whole table
stays only where the document with the smallest ``doc_id`` has it first. Hashes just find candidates:
chunks are joined by their bytes, so only equal text is removed. Near copies of a document may count as one
with it: then they lose what others had before, and keep what only they share.

Three passes over the texts keep the shuffles small. The first counts chunk hashes; those counted
twice set bits of a filter of fixed size. The second sends only chunks whose bit is set through the
join. The third cuts them out. A full filter would let more chunks through, never fewer.

Odd input: null and empty texts have no chunks and stay as they are; a null ``doc_id`` sorts after all
others; rows with equal ``doc_id`` and text count as one document and come out alike, and documents
that only share their id each keep what they have. An empty table gives an empty result. Other columns
pass through, except that ``removed_chunks`` and ``removed_bytes`` are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.llm.textarrays import NOT_SPACE, Spans, Texts, byte_set, distinct, mix, slices

MIN_WORDS = 8
REACH = 3
FILTER_BITS = 26

_PUNCTUATION = byte_set((0x21, 0x21), (0x2C, 0x2C), (0x2E, 0x2E), (0x3A, 0x3B), (0x3F, 0x3F))
_LAST_ID = (1 << 63) - 1


def lines(texts: Texts, words: Spans) -> Spans:
    """Lines with what ends them; together they are the whole texts."""
    data = texts.data
    picked = _PUNCTUATION[data[words.ends - 1]] | (words.hashes() & np.uint64(1)).astype(bool)
    after = words.ends[picked & (words.ends < texts.offsets[words.text + 1])]
    ends = data == 0x0A
    ends[after] |= data[after] == 0x20
    first = np.zeros(len(data) + 1, bool)
    first[texts.offsets] = True
    first[1:] |= ends
    starts = np.flatnonzero(first[:-1])
    return Spans(texts, starts, np.append(starts[1:], len(data))[: len(starts)], np.searchsorted(texts.offsets, starts, "right") - 1)


def chunks(texts: Texts, min_words: int = MIN_WORDS) -> tuple[Spans, np.ndarray]:
    """Chunks of two lines and ``min_words`` words or more, and their hashes."""
    words = texts.spans(NOT_SPACE)
    line = lines(texts, words)
    if not len(line):
        return line, np.zeros(0, np.uint64)
    hashes = line.hashes()
    rolling = hashes.copy()
    rolling[1:] = mix(hashes[1:] * np.uint64(3) + hashes[:-1])
    last = np.append(line.text[1:] != line.text[:-1], True)
    low = np.ones(len(line), bool)
    # The first line's rolling hash reaches into the text before, so no boundary is compared with it.
    first = np.append(True, last[:-1])
    rolling[first] = np.iinfo(np.uint64).max
    for n in range(1, REACH + 1):
        one_text = line.text[n:] == line.text[:-n]
        low[n:] &= one_text & (rolling[n:] < rolling[:-n])
        low[:-n] &= one_text & (rolling[:-n] <= rolling[n:])
        low[:n] = low[-n:] = False
    ends = np.flatnonzero(low | last)
    starts = np.concatenate(([0], ends[:-1] + 1))
    n_words = np.searchsorted(words.starts, line.ends[ends]) - np.searchsorted(words.starts, line.starts[starts])
    long = (ends > starts) & (n_words >= min_words)
    starts, ends = starts[long], ends[long]
    found = Spans(texts, line.starts[starts], line.ends[ends], line.text[starts])
    return found, found.hashes()


def _repeated_hash_filter(documents: DataFrame, min_words: int) -> np.ndarray:
    """Bits set for the hashes of chunks that occur more than once, 2^FILTER_BITS in all."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [chunks(texts, min_words)[1] for _, _, texts in slices(batch.column("text"))]
            if found:
                values, counts = distinct(np.concatenate(found))
                yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)], names=["hash", "n"])

    hashes = documents.select("text").mapInArrow(count, "hash long, n long")
    place = F.shiftrightunsigned("hash", 64 - FILTER_BITS)
    words = (
        hashes.groupBy("hash")
        .agg(F.sum("n").alias("n"))
        .filter("n > 1")
        .groupBy(F.shiftright(place, 6).cast("int").alias("word"))
        .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(hash, {64 - FILTER_BITS}) & 63 as int))")).alias("bits"))
        .toArrow()
    )
    filter_words = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    filter_words[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return filter_words.view(np.uint64)


def _chunk_rows(documents: DataFrame, filter_words: np.ndarray, min_words: int) -> DataFrame:
    """One row for each chunk that may be repeated: its document, place and bytes."""
    shared = documents.sparkSession.sparkContext.broadcast(filter_words)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, texts in slices(batch.column("text")):
                found, hashes = chunks(texts, min_words)
                place = hashes >> np.uint64(64 - FILTER_BITS)
                bits = shared.value[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))
                at = np.flatnonzero(bits & np.uint64(1))
                if not len(at):
                    continue
                data = texts.data.tobytes()
                body = [data[a:b] for a, b in zip(found.starts[at].tolist(), found.ends[at].tolist())]
                text = found.text[at]
                seen: set[tuple[int, bytes]] = set()
                again = [key in seen or seen.add(key) is not None for key in zip(text.tolist(), body)]
                start = found.starts[at] - texts.offsets[text]
                row = pa.array(first + text)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("owner").take(row),
                        batch.column("text_hash").take(row),
                        pa.array(start, pa.int64()),
                        pa.array(again),
                        pa.array(body, pa.binary()),
                    ],
                    names=["owner", "text_hash", "start", "again", "body"],
                )

    return documents.select("owner", "text_hash", "text").mapInArrow(
        rows, "owner long, text_hash long, start long, again boolean, body binary"
    )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take out of each text the places in ``removed_chunks``, which becomes their number."""
    for batch in batches:
        texts, removed_chunks, removed_bytes = [], [], []
        for text, cuts in zip(batch.column("text"), batch.column("removed_chunks")):
            cuts = sorted((c["start"], c["size"]) for c in cuts.as_py() or ())
            removed_chunks.append(len(cuts))
            removed_bytes.append(sum(n for _, n in cuts))
            if not cuts:
                texts.append(text.as_py())
                continue
            raw = text.as_buffer().to_pybytes()
            starts = [0, *(start + n for start, n in cuts)]
            ends = [*(start for start, _ in cuts), len(raw)]
            texts.append(b"".join(raw[a:b] for a, b in zip(starts, ends)).decode())
        columns = {n: batch.column(n) for n in batch.schema.names}
        columns["text"] = pa.array(texts, pa.string())
        columns["removed_chunks"] = pa.array(removed_chunks, pa.int64())
        columns["removed_bytes"] = pa.array(removed_bytes, pa.int64())
        yield pa.RecordBatch.from_pydict(columns)


def without_repeated_chunks(documents: DataFrame, min_words: int = MIN_WORDS, groups: DataFrame | None = None) -> DataFrame:
    """``documents`` without repeated chunks, plus ``removed_chunks`` and ``removed_bytes``.

    ``groups`` may name near copies that count as one document, by ``doc_id``, ``text_hash`` (``xxhash64`` of the
    text) and ``component_id``, the smallest id of the group. Without it, copies count like all other documents.
    """
    documents = documents.drop("removed_chunks", "removed_bytes")
    keys = {"owner": F.coalesce("doc_id", F.lit(_LAST_ID)), "text_hash": F.xxhash64("text")}
    keyed = documents.select("doc_id", "text").withColumns(keys)
    rows = _chunk_rows(keyed, _repeated_hash_filter(documents, min_words), min_words)
    if groups is None:
        rows = rows.withColumn("holder", F.col("owner"))
    else:
        known = groups.select(keys["owner"].alias("owner"), "text_hash", F.col("component_id").alias("holder"))
        rows = rows.join(known.dropDuplicates(["owner", "text_hash"]), ["owner", "text_hash"], "left")
        rows = rows.withColumn("holder", F.coalesce("holder", "owner"))
    keepers = rows.groupBy("body").agg(F.min("holder").alias("keeper"), F.count("*").alias("n")).filter("n > 1")
    places = F.collect_set(F.struct("start", F.octet_length("body").alias("size")))
    cuts = rows.join(keepers, "body").filter("again or holder != keeper").groupBy("owner", "text_hash").agg(places.alias("places"))
    same = (keys["owner"] == cuts["owner"]) & (keys["text_hash"] == cuts["text_hash"])
    counts = [cuts["places"].alias("removed_chunks"), F.lit(0).alias("removed_bytes")]
    joined = documents.join(cuts, same, "left").select(*(documents[c] for c in documents.columns), *counts)
    added = [T.StructField(name, T.LongType()) for name in ("removed_chunks", "removed_bytes")]
    return joined.mapInArrow(_cut, T.StructType([*documents.schema, *added]))
