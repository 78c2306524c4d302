"""Prediction by partial matching: how probable a text is, byte by byte, after training on a corpus.

Letters A-Z count as their lower case. The model is a trie of byte contexts of up to ``ORDER`` bytes. A byte is predicted from the longest known
context. If it never followed there, an escape leads to the context without its first byte, and so on, down
to equal chances for all bytes. The escape probability follows from how many different bytes the context had
(method D: half a count for each), and the bytes of the longer context are excluded from the shorter one's chances, as they would
have needed no escape. So the chances of all bytes add up to one in every context. The end of a text is
predicted like a byte; the value 255, which UTF-8 never uses, stands for it.

Every training text is counted, and every string of the corpus has its part in the scores. The strings of up
to ``SHORT`` bytes are broadcast; the alphabet alone limits their number. Longer ones grow with the corpus, so
they are spread by the last ``SHORT`` bytes of their context. All that a chance depends on is then in one place:
the contexts a byte may be predicted from end alike. The texts are dealt into blocks. Each block sends its
distinct strings there once, and gets their chances back.

A plain model of words serves for comparison: the product of add-one estimates of all words and of the end.
Word counts grow with the corpus. Those of frequent words, of which there are at most 2^20, are
broadcast. The others are looked up by a join, in which no word can have many rows.

Odd input: null and empty texts consist of the end alone; a null ``doc_id`` counts as an empty one when
texts are held out; repeated rows are counted and scored one by one. Without any training text all bytes are
equally likely, and no word is known. Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.textarrays import NOT_SPACE, Tally, Texts, distinct, mix, slices
from riskloom.sources.tables import TableStore

ORDER = 5
DISCOUNT = 0.5
END = 255
SHARE_BITS = 20
SHORT = 3
# Bytes of text in a block, and places that the longer strings are spread over.
BLOCK_BYTES = 16 << 20
PLACES = 1024

# Key of the end among the words; word hashes only meet it with a probability of 2^-64 each.
END_WORD = np.uint64(0)


def contexts(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Every byte and end with the ``ORDER`` bytes before it as one integer, and the first of each text."""
    data, offsets = texts.data.tobytes(), texts.offsets.tolist()
    start = bytes([END] * ORDER)
    joined = start + (bytes([END]) + start).join(data[a:b] for a, b in zip(offsets, offsets[1:])) + bytes([END])
    symbols = np.frombuffer(joined, np.uint8).astype(np.uint64)
    codes = symbols[ORDER:].copy()
    for back in range(1, ORDER + 1):
        codes |= symbols[ORDER - back : len(symbols) - back] << np.uint64(8 * back)
    first = texts.offsets[:-1] + (ORDER + 1) * np.arange(len(texts))
    wanted = np.ones(len(codes), bool)
    for back in range(1, ORDER + 1):
        wanted[first[1:] - back] = False
    return codes[wanted], texts.offsets[:-1] + np.arange(len(texts))


@dataclass
class Trie:
    """Natural logarithms by context length: of each known string's chance, and of leaving each context."""

    strings: list[np.ndarray]
    chances: list[np.ndarray]
    known: list[np.ndarray]
    escapes: list[np.ndarray]

    @classmethod
    def build(cls, strings: list[np.ndarray], counts: list[np.ndarray], shorter: "Trie | None" = None) -> "Trie":
        """From the sorted strings of each length (up to ``ORDER`` + 1 bytes) and their counts.

        Lengths begin at 1, or after those of the trie ``shorter``, which the result includes.
        """
        trie = cls([], [], [], [])
        if shorter:
            trie = cls([*shorter.strings], [*shorter.chances], [*shorter.known], [*shorter.escapes])
        for order, (keys, n) in enumerate(zip(strings, counts), len(trie.strings)):
            context = keys >> np.uint64(8)
            first = np.flatnonzero(np.concatenate((np.ones(min(len(keys), 1), bool), context[1:] != context[:-1])))
            if not len(first):
                trie._add(keys, np.zeros(0), keys, np.zeros(0))
                continue
            followers = np.diff(np.append(first, len(keys)))
            total = np.add.reduceat(n, first)
            left = np.maximum(1 - np.add.reduceat(np.exp(trie.log_chance(keys, order - 1)), first), 1e-9)
            trie._add(
                keys,
                np.log((n - DISCOUNT) / np.repeat(total, followers)),
                context[first],
                np.log(DISCOUNT * followers / total) - np.log(left),
            )
        return trie

    def _add(self, keys: np.ndarray, chances: np.ndarray, known: np.ndarray, escapes: np.ndarray) -> None:
        self.strings.append(keys)
        self.chances.append(chances)
        self.known.append(known)
        self.escapes.append(escapes)

    def log_chance(self, codes: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Chance of the last byte of each code after the ``order`` bytes before it."""
        if order < 0:
            return np.full(len(codes), -np.log(256))
        codes = _last(codes, order + 1)
        at, found = _find(self.strings[order], codes)
        result = np.zeros(len(codes))
        result[found] = self.chances[order][at[found]]
        rest = ~found
        if rest.any():
            result[rest] = self.log_chance(codes[rest], order - 1)
            at, found = _find(self.known[order], codes[rest] >> np.uint64(8))
            result[np.flatnonzero(rest)[found]] += self.escapes[order][at[found]]
        return result


def _last(codes: np.ndarray, length: int) -> np.ndarray:
    """The last ``length`` bytes of each string."""
    return codes & np.uint64((1 << (8 * length)) - 1)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and the sum of the counts of each."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate((np.ones(min(len(keys), 1), bool), keys[1:] != keys[:-1])))
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``keys`` in a sorted table, and which of them are there."""
    if not len(table):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


def log10_probability(strings: np.ndarray, chances: np.ndarray, texts: Texts) -> np.ndarray:
    """Code length of each text as a base-10 logarithm (negative), from the chances of its sorted strings."""
    codes, first = contexts(texts)
    order = np.argsort(codes)
    ordered = codes[order]
    new = np.concatenate(([True], ordered[1:] != ordered[:-1]))
    chance = np.empty(len(codes))
    chance[order] = chances[np.searchsorted(strings, ordered[new])][np.cumsum(new) - 1]
    return np.add.reduceat(chance, first) / np.log(10)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words and of ``SHORT`` bytes in a row, one row for each distinct one of a task."""
    words, strings = Tally(), Tally()

    def rows(kind: int, tally: Tally) -> pa.RecordBatch:
        keys, counts = tally.take()
        return pa.RecordBatch.from_pydict({"kind": pa.array(np.full(len(keys), kind, np.int32)), "key": keys.view(np.int64), "n": counts})

    for batch in batches:
        for _, _, texts in slices(batch.column("text")):
            texts = texts.lowered()
            words.add(np.append(texts.spans(NOT_SPACE).hashes(), np.full(len(texts), END_WORD)))
            strings.add(_last(contexts(texts)[0], SHORT))
            for kind, tally in enumerate((words, strings)):
                if tally.full:
                    yield rows(kind, tally)
    yield rows(0, words)
    yield rows(1, strings)


def _sorted(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = rows.column("key").to_numpy().view(np.uint64), rows.column("n").to_numpy()
    order = np.argsort(keys)
    return keys[order], counts[order]


def _levels(keys: np.ndarray, counts: np.ndarray, lengths: range) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Strings of each length and their counts, from those of longer strings."""
    levels = [_summed(_last(keys, length), counts) for length in lengths]
    return [strings for strings, _ in levels], [n for _, n in levels]


def _packed(keys: np.ndarray) -> bytes:
    """All first bytes, then all second ones and so on: sorted keys compress to a third that way."""
    return keys.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(np.uint64).reshape(-1)


def _block_strings(block: pa.Table) -> pa.Table:
    """The distinct strings of a block's texts by place, and how often its training texts have each."""
    found = []
    for training in (True, False):
        tally = Tally()
        rows = block.filter(pc.equal(block.column("training"), training))
        for _, _, texts in slices(rows.column("text").combine_chunks()):
            tally.add(contexts(texts.lowered())[0])
        found.append(tally.take())
    (trained, counts), (others, _) = found
    keys = distinct(np.concatenate((trained, others)))[0]
    n = np.zeros(len(keys), np.int32)
    n[np.searchsorted(keys, trained)] = counts
    place = (mix(_last(keys >> np.uint64(8), SHORT)) % np.uint64(PLACES)).astype(np.int64)
    order = np.argsort(place, kind="stable")
    places, sizes = distinct(place)
    ends = np.cumsum(sizes)
    parts = [order[a:b] for a, b in zip((ends - sizes).tolist(), ends.tolist())]
    return pa.table(
        {
            "block": pa.array(np.full(len(parts), block.column("block")[0].as_py(), np.int64)),
            "place": pa.array(places),
            "strings": pa.array([_packed(keys[part]) for part in parts], pa.binary()),
            "counts": pa.array([n[part].tobytes() for part in parts], pa.binary()),
        }
    )


def _place_chances(shorter: Trie, place: pa.Table) -> pa.Table:
    """The chances of all strings of a place, for each block that asks for them."""
    asked = [_unpacked(part) for part in place.column("strings").to_pylist()]
    counts = np.concatenate([np.frombuffer(part, np.int32) for part in place.column("counts").to_pylist()]).astype(np.int64)
    keys, n = _summed(np.concatenate(asked), counts)
    trained = n > 0
    trie = Trie.build(*_levels(keys[trained], n[trained], range(SHORT + 1, ORDER + 2)), shorter)
    chances = trie.log_chance(keys).astype(np.float32)
    answers = [chances[np.searchsorted(keys, part)].tobytes() for part in asked]
    return place.select(["block", "strings"]).append_column("chances", pa.array(answers, pa.binary()))


def scored(documents: DataFrame, held_out: Column) -> DataFrame:
    """Log-probabilities of every text after training on those that are not ``held_out``.

    ``score`` is the trie's and ``base_score`` the word model's, both base 10. ``n_tokens`` counts words and
    the end, ``n_known`` those seen in training, and ``train_tokens`` all tokens of the training texts.
    """
    spark = documents.sparkSession
    store = TableStore.fresh(spark, "ppm")
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Blocks are fixed by writing them.
    texts = store.write(
        documents.select(
            "doc_id",
            held_out.alias("held_out"),
            F.coalesce(~held_out, F.lit(False)).alias("training"),
            "text",
            F.floor(F.rand(1) * (size // BLOCK_BYTES + 1)).alias("block"),
        ),
        "texts",
    )
    counts = texts.filter("training").select("text").mapInArrow(_count, "kind int, key long, n long")
    counts = store.write(counts.groupBy("kind", "key").agg(F.sum("n").alias("n")), "counts", ["kind"])
    words, strings = counts.filter("kind = 0"), counts.filter("kind = 1")
    total, distinct_words = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    enough = total / (1 << SHARE_BITS)
    frequent = spark.sparkContext.broadcast(_sorted(words.filter(F.col("n") >= enough).select("key", "n").toArrow()))
    short = _levels(*_sorted(strings.select("key", "n").toArrow()), range(1, SHORT + 1))
    shorter = spark.sparkContext.broadcast(Trie.build(*short))

    def place_chances(place: pa.Table) -> pa.Table:
        return _place_chances(shorter.value, place)

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        strings = np.concatenate([_unpacked(part) for part in answers.column("strings").to_pylist()])
        chances = np.frombuffer(b"".join(answers.column("chances").to_pylist()), np.float32)
        order = np.argsort(strings)
        strings, chances = strings[order], chances[order]
        keys, known = frequent.value
        logs = np.log10(known + 1.0)
        scores = []
        for first, end, texts in slices(block.column("text").combine_chunks()):
            texts = texts.lowered()
            spans = texts.spans(NOT_SPACE)
            hashes = np.append(spans.hashes(), np.full(len(texts), END_WORD))
            text = np.append(spans.text, np.arange(len(texts)))
            at, found = _find(keys, hashes)
            rare = np.flatnonzero(~found)
            rare = rare[np.argsort(text[rare], kind="stable")]
            bounds = np.searchsorted(text[rare], np.arange(len(texts) + 1))
            found = np.flatnonzero(found)
            scores.append(
                pa.table(
                    {
                        "doc_id": block.column("doc_id").slice(first, end - first),
                        "held_out": block.column("held_out").slice(first, end - first),
                        "n_tokens": np.bincount(text, minlength=len(texts)),
                        "n_frequent": np.bincount(text[found], minlength=len(texts)),
                        "frequent_log": np.bincount(text[found], logs[at[found]], len(texts)) if len(found) else np.zeros(len(texts)),
                        "score": log10_probability(strings, chances, texts),
                        "rare": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(hashes[rare].view(np.int64))),
                    }
                )
            )
        return pa.concat_tables(scores)

    asked = texts.groupBy("block").applyInArrow(_block_strings, "block long, place long, strings binary, counts binary")
    answers = asked.groupBy("place").applyInArrow(place_chances, "block long, strings binary, chances binary")
    kind = documents.schema["doc_id"].dataType.simpleString()
    rows = texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score,
        f"doc_id {kind}, held_out boolean, n_tokens long, n_frequent long, frequent_log double, score double, rare array<long>",
    )
    # Row numbers are fixed by writing them.
    rows = store.write(rows.withColumn("row", F.monotonically_increasing_id()), "rows")
    rare = (
        rows.select("row", F.explode("rare").alias("key"))
        .join(words.filter(F.col("n") < enough).select("key", "n"), "key")
        .groupBy("row")
        .agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_log"))
    )
    logs = F.col("frequent_log") + F.coalesce("rare_log", F.lit(0.0))
    size = F.log10(F.lit(float(total + distinct_words + 1)))
    return rows.join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * size).alias("base_score"),
        "score",
    )
