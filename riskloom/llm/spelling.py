"""Spelling variants: words that differ by one inserted, deleted or replaced letter.

Each word is a point: how often it holds each letter, letters being dealt over ``AXES`` axes. One edit adds at
most one to one axis and takes at most one from another, so it moves the point by an L1 distance of at most two.
For each word length there is a k-d tree. Words of the same length are searched for one letter more and one less,
words of the next length for one letter more; boxes of the tree beyond that are pruned. Words in the boxes left
are compared letter by letter.

The upper planes of each tree are chosen from a sample of at most ``SAMPLE_WORDS`` words, which only decides how
evenly the words are dealt. They cut the words into cells of about ``CELL_WORDS``. A word has one home cell and
visits the others that its edits can reach, and each cell is searched by one task, with a tree of its own. Of two
cells, the words of the lower one visit, so each pair is found once.

A word's form is its most frequent neighbour, if that is at least ``FORM_RATIO`` times as frequent as the word.
Following forms from word to word leads to the root.

Odd input: null texts have no words, and null words are left out; words may have any length; among equally
frequent neighbours the first in code-point order is the form; an empty table gives an empty result. Words that
have the same letters in another order share a cell, however many there are. Other columns are ignored.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.sources.tables import TableStore

# Latin letters, with those that carry accents.
LETTERS = r"[A-Za-zÀ-ÿ]+"
LEAST_LETTERS = 5
LEAST_COUNT = 3
FORM_RATIO = 2

AXES = 32
SAMPLE_WORDS = 65_536
CELL_WORDS = 16_384
LEAF_WORDS = 16

# Most letters compared at once.
COMPARED = 2**23

HOME, SAME_LENGTH, SHORTER = range(3)


def letters_of(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row for each word."""
    return np.array(words).view(np.uint32).reshape(len(words), -1)


def points_of(letters: np.ndarray) -> np.ndarray:
    """How many letters each word has on each axis."""
    points, rows = np.zeros((len(letters), AXES), np.int32), np.arange(len(letters))
    for column in letters.T:
        points[rows, column % AXES] += 1
    return points


class Tree:
    """A k-d tree; ``members`` has the row numbers of each leaf."""

    def __init__(self, points: np.ndarray, leaf_size: int):
        self.members: list[np.ndarray] = []
        self.root = self._grow(points, np.arange(len(points)), leaf_size)

    def _grow(self, points: np.ndarray, rows: np.ndarray, leaf_size: int):
        inside = points[rows]
        if len(rows) <= leaf_size or not np.ptp(inside, axis=0).any():
            self.members.append(rows)
            return len(self.members) - 1
        axis = int(inside.var(axis=0).argmax())
        values = inside[:, axis]
        cut = min(int(np.median(values)), int(values.max()) - 1)
        low = values <= cut
        return axis, cut, self._grow(points, rows[low], leaf_size), self._grow(points, rows[~low], leaf_size)

    def reached(self, points: np.ndarray, more: int, fewer: int) -> Iterator[tuple[int, np.ndarray]]:
        """Leaves with the points that get into their box by at most so many letters more and fewer."""
        none = np.zeros(len(points), np.int32)
        yield from self._reached(self.root, points, np.arange(len(points)), none, none, (more, fewer), {})

    def _reached(self, node, points, rows, added, taken, limits, box):
        if not len(rows):
            return
        if isinstance(node, int):
            yield node, rows
            return
        axis, cut, low, high = node
        least, most = box.get(axis, (0, np.iinfo(np.int32).max))
        values = points[rows, axis]
        lower = taken + np.maximum(values - cut, 0) - np.maximum(values - most, 0)
        keep = lower <= limits[1]
        yield from self._reached(low, points, rows[keep], added[keep], lower[keep], limits, box | {axis: (least, cut)})
        higher = added + np.maximum(cut + 1 - values, 0) - np.maximum(least - values, 0)
        keep = higher <= limits[0]
        yield from self._reached(high, points, rows[keep], higher[keep], taken[keep], limits, box | {axis: (cut + 1, most)})


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which words ``a`` (rows of letters) become which words ``b``, of the same length or one longer, by one edit."""
    a = a[:, None]
    if a.shape[2] == b.shape[1]:
        return (a != b).sum(axis=2) == 1
    start = np.logical_and.accumulate(a == b[:, :-1], axis=2).sum(axis=2)
    end = np.logical_and.accumulate((a == b[:, 1:])[:, :, ::-1], axis=2).sum(axis=2)
    return start + end >= a.shape[2]


def _pairs(tree: Tree, stored: np.ndarray, asked: np.ndarray, more_and_fewer: tuple[int, int]) -> Iterator[np.ndarray]:
    """Row numbers (asked, stored) of words one edit apart."""
    for leaf, rows in tree.reached(points_of(asked), *more_and_fewer):
        members = tree.members[leaf]
        step = max(1, COMPARED // (len(members) * stored.shape[1]))
        for i in range(0, len(rows), step):
            part = rows[i : i + step]
            found, near = np.nonzero(one_edit_apart(asked[part], stored[members]))
            yield np.stack([part[found], members[near]])


def _neighbours(cell: pa.Table) -> pa.Table:
    """Pairs of a cell's words, and of its words with visiting ones; each pair is returned both ways."""
    words, counts, kinds = (cell[name].to_numpy() for name in ("word", "n", "kind"))
    home = kinds == HOME
    results = [[], [], []]
    if home.any():
        stored = letters_of(words[home].tolist())
        tree = Tree(points_of(stored), LEAF_WORDS)
        for kind, limits in ((HOME, (1, 1)), (SAME_LENGTH, (1, 1)), (SHORTER, (1, 0))):
            asking = np.flatnonzero(kinds == kind)
            if not len(asking):
                continue
            for a, b in _pairs(tree, stored, letters_of(words[asking].tolist()), limits):
                once = a < b if kind == HOME else slice(None)
                a, b = asking[a[once]], np.flatnonzero(home)[b[once]]
                for result, values in zip(results, ((words[a], words[b]), (words[b], words[a]), (counts[b], counts[a]))):
                    result.extend(values)
    columns = [np.concatenate(r) if r else [] for r in results]
    types = (pa.string(), pa.string(), pa.int64())
    return pa.table([pa.array(c, t) for c, t in zip(columns, types)], ["word", "near", "near_n"])


def _cells(words: DataFrame) -> DataFrame:
    """Every word in its home cell and in those that it visits."""
    spark = words.sparkSession
    sample = [row.word for row in words.select("word").orderBy(F.xxhash64("word")).limit(SAMPLE_WORDS).collect()]
    leaf_size = max(1, CELL_WORDS * len(sample) // max(1, words.count()))
    by_length: dict[int, list[str]] = {}
    for word in sample:
        by_length.setdefault(len(word), []).append(word)
    trees = {length: Tree(points_of(letters_of(group)), leaf_size) for length, group in by_length.items()}
    shared = spark.sparkContext.broadcast(trees)
    single = Tree(np.zeros((1, AXES), np.int32), 1)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, counts = batch["word"].to_numpy(zero_copy_only=False), batch["n"].to_numpy()
            lengths = np.array([len(word) for word in words])
            for length in np.unique(lengths).tolist():
                rows = np.flatnonzero(lengths == length)
                points = points_of(letters_of(words[rows].tolist()))
                own, longer = (shared.value.get(n, single) for n in (length, length + 1))
                home = np.zeros(len(rows), np.int64)
                placed = []
                for cell, found in own.reached(points, 0, 0):
                    home[found] = cell
                    placed.append((length, cell, found, HOME))
                for cell, found in own.reached(points, 1, 1):
                    placed.append((length, cell, found[home[found] < cell], SAME_LENGTH))
                for cell, found in longer.reached(points, 1, 0):
                    placed.append((length + 1, cell, found, SHORTER))
                for stored_length, cell, found, kind in placed:
                    n = len(found)
                    fixed = [np.full(n, value, np.int32) for value in (stored_length, cell, kind)]
                    columns = [*fixed, words[rows[found]], counts[rows[found]]]
                    if n:
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["length", "cell", "kind", "word", "n"])

    return words.select("word", "n").mapInArrow(place, "length int, cell int, kind int, word string, n long")


def _roots(forms: DataFrame, store: TableStore) -> DataFrame:
    """``word`` and ``root``; every step follows twice as many forms as the one before."""
    roots, step = forms.select("word", F.coalesce("form", "word").alias("root")), 0
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(onward, "root").select("word", F.col("next").alias("root"), (F.col("next") != F.col("root")).alias("moved"))
        written = store.write(moved, f"roots-{step}")
        roots, step = written.select("word", "root"), step + 1
        if written.filter("moved").isEmpty():
            return roots


def words(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All words of the texts, with A to Z in lower case, next to the id of their document."""
    lower = F.translate(text_column, string.ascii_uppercase, string.ascii_lowercase)
    return docs.select(id_column, F.explode(F.regexp_extract_all(lower, F.lit(LETTERS), F.lit(0))).alias("word"))


def variants(words: DataFrame) -> DataFrame:
    """Frequent words with their count, number of neighbours, form and root; ``words`` has a row per occurrence."""
    store = TableStore.fresh(words.sparkSession, "spelling")
    counts = words.filter(F.length("word") >= LEAST_LETTERS).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counts = store.write(counts.filter(F.col("n") >= LEAST_COUNT), "words")
    near = _cells(counts).groupBy("length", "cell").applyInArrow(_neighbours, "word string, near string, near_n long")
    best = near.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("fewer"), "near")).alias("best")
    )
    best_n = -F.col("best.fewer")
    is_form = best_n >= FORM_RATIO * F.col("n")
    forms = counts.join(best, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"),
        F.when(is_form, best_n).alias("form_n"),
    )
    forms = store.write(forms, "forms")
    return forms.join(_roots(forms, store), "word").select("word", "n", "n_near", "form", "form_n", "root")
