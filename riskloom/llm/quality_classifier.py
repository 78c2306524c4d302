"""Document quality from n-grams: a support vector machine over naive Bayes features.

Each n-gram of a document is an indicator scaled by its log-count ratio, the logarithm of how much
more often good documents hold it than bad ones. A linear hinge-loss model over these features is
fitted by dual coordinate descent. N-grams are of words (one and two) and of word shapes (one to
three): a shape keeps the letter case, how the word ends and whether it repeats the word before, so
that shouting, symbol noise and stuttering count whatever the words are.

Fitting reads at most ``sample_rows`` labelled documents, those with the smallest hash of their id,
and runs in one task. Scoring reads every whole text in Arrow batches with no shuffle.

Odd input: a null text counts as empty; an empty text gets the score of a document without n-grams;
rows with a null label, and labels without a document, are not learned from; if the sample lacks one
of the classes, every score is the share of good documents in it (1/2 without any sample). Repeated
rows and extra columns do no harm: only ``doc_id``, ``text`` and the label are read by name.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.llm.textarrays import NOT_SPACE, Texts, distinct, mix, ngrams, slices

FEATURE_BITS = 20
SAMPLE_ROWS = 20_000
THRESHOLD = 0.3


def _byte_kinds() -> np.ndarray:
    """Letters fall into two kinds and digits into one; every other ASCII character is its own."""
    kinds = np.arange(256, dtype=np.uint64)
    kinds[65:91], kinds[97:123], kinds[128:], kinds[48:58] = 1, 2, 2, 3
    return kinds


_KINDS = _byte_kinds()


def document_features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed n-grams: the index of their text, ascending, and their feature number."""
    words = texts.lowered().spans(NOT_SPACE)
    if not len(words):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    data, last = texts.data, words.ends - 1
    hashes = words.hashes()
    again = np.zeros(len(words), np.uint64)
    again[1:] = (hashes[1:] == hashes[:-1]) & (words.text[1:] == words.text[:-1])
    second, before_last = np.minimum(words.starts + 1, last), np.maximum(last - 1, words.starts)
    shape = (_KINDS[data[second]] << np.uint64(24)) | (_KINDS[data[before_last]] << np.uint64(16))
    shape = mix(shape | (_KINDS[data[last]] << np.uint64(8)) | again)
    keys = []
    for series, sizes in ((hashes, (1, 2)), (shape, (1, 2, 3))):
        for n in sizes:
            grams, at = ngrams(series, words.text, n)
            grams = (grams + np.uint64(n)) >> np.uint64(64 - FEATURE_BITS)
            keys.append((words.text[at].astype(np.uint64) << np.uint64(FEATURE_BITS)) | grams)
    keys = distinct(np.concatenate(keys))[0].astype(np.int64)
    return keys >> FEATURE_BITS, keys & ((1 << FEATURE_BITS) - 1)


@dataclass(frozen=True)
class QualityModel:
    """Weights by feature number, the intercept, and the slope and offset that turn a margin into a score."""

    weights: np.ndarray
    intercept: float
    slope: float
    offset: float

    def scores(self, texts: Texts) -> np.ndarray:
        text, feature = document_features(texts)
        size = np.maximum(np.bincount(text, minlength=len(texts)), 1)
        total = np.bincount(text, self.weights[feature], minlength=len(texts))
        margin = total / np.sqrt(size) + self.intercept
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30)))


def descend(
    rows: list[np.ndarray], good: np.ndarray, ratio: np.ndarray, cost: float = 1.0, epochs: int = 10, seed: int = 7
) -> tuple[np.ndarray, float]:
    """Dual coordinate descent for a linear hinge-loss model; both classes weigh the same in total."""
    side = np.where(good, 1.0, -1.0)
    limit = cost * len(rows) / 2 / np.where(good, max(good.sum(), 1), max((~good).sum(), 1))
    values = [ratio[r] / np.sqrt(max(len(r), 1)) for r in rows]
    length = np.array([v @ v + 1 for v in values])
    alpha, weights, intercept = np.zeros(len(rows)), np.zeros(len(ratio)), 0.0
    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            gradient = side[i] * (weights[rows[i]] @ values[i] + intercept) - 1
            step = min(max(alpha[i] - gradient / length[i], 0.0), limit[i]) - alpha[i]
            if step:
                alpha[i] += step
                weights[rows[i]] += step * side[i] * values[i]
                intercept += step * side[i]
    return weights * ratio, intercept


def _calibrate(margin: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through margins of rows the weights were not fitted on."""
    # Soft targets keep the curve finite when the classes are fully apart.
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    x = np.column_stack([margin, np.ones(len(margin))])
    curve = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, x.T @ (target - p))
        curve += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return (float(curve[0]), float(curve[1])) if curve[0] > 0 else (1.0, 0.0)


def fit_rows(rows: list[np.ndarray], good: np.ndarray) -> QualityModel:
    """Fit on documents given as arrays of feature numbers; every fifth row calibrates the scores."""
    size = 1 << FEATURE_BITS
    if not good.any() or good.all():
        share = (good.sum() + 1) / (len(good) + 2)
        return QualityModel(np.zeros(size, np.float32), 0.0, 0.0, float(np.log(share / (1 - share))))
    held = np.zeros(len(rows), bool)
    for kind in (good, ~good):
        held[np.flatnonzero(kind)[4::5]] = True
    fitted = np.flatnonzero(~held)
    counts = [
        1.0 + np.bincount(np.concatenate([rows[i] for i in fitted if good[i] == kind]), minlength=size)
        for kind in (True, False)
    ]
    ratio = np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())
    # A feature that no fitted row holds says nothing.
    ratio[(counts[0] == 1) & (counts[1] == 1)] = 0
    weights, intercept = descend([rows[i] for i in fitted], good[fitted], ratio)
    if not (good & held).any() or not (~good & held).any():
        return QualityModel(weights.astype(np.float32), intercept, 1.0, 0.0)
    margin = np.array([weights[rows[i]].sum() / np.sqrt(max(len(rows[i]), 1)) + intercept for i in np.flatnonzero(held)])
    return QualityModel(weights.astype(np.float32), intercept, *_calibrate(margin, good[held]))


def _featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, texts in slices(batch.column("text")):
            text, feature = document_features(texts)
            offsets = np.searchsorted(text, np.arange(len(texts) + 1))
            features = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(feature, pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("place").slice(first, end - first), batch.column("good").slice(first, end - first), features],
                names=["place", "good", "features"],
            )


def _fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = []
    for batch in batches:
        values, offsets = batch.column("features").values.to_numpy(), batch.column("features").offsets.to_numpy()
        for i, (place, good) in enumerate(zip(batch.column("place").to_pylist(), batch.column("good").to_pylist())):
            found.append((place, good, values[offsets[i] : offsets[i + 1]]))
    # Rows arrive in any order; the model must not depend on it.
    found.sort(key=lambda row: (row[0], row[1], row[2].tobytes()))
    model = fit_rows([row[2] for row in found], np.array([row[1] for row in found], bool))
    yield pa.RecordBatch.from_pydict(
        {
            "weights": [model.weights.tobytes()],
            "intercept": [float(model.intercept)],
            "slope": [model.slope],
            "shift": [model.offset],
        }
    )


def fit(documents: DataFrame, labels: DataFrame, label: str = "quality", sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Learn ``label`` (1: good) of ``labels`` from the texts of ``documents``, joined by ``doc_id``.

    At most ``sample_rows`` labels are used, so their side of the join is small enough to broadcast.
    """
    place = F.xxhash64("doc_id")
    sample = (
        labels.filter(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
        .select("doc_id", (F.col(label) == 1).alias("good"), place.alias("place"))
        .orderBy("place", "doc_id", "good")
        .limit(sample_rows)
    )
    rows = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("place", "good", "text")
    features = rows.mapInArrow(_featurize, "place long, good boolean, features array<int>")
    fitted = features.repartition(1).mapInArrow(
        _fit_partition, "weights binary, intercept double, slope double, shift double"
    )
    row = fitted.first()
    if row is None:
        return fit_rows([], np.zeros(0, bool))
    return QualityModel(np.frombuffer(row.weights, np.float32), row.intercept, row.slope, row.shift)


def with_score(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``documents`` with ``quality_score`` (0 to 1, higher is better), from the whole text of each row."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.scores(texts) for _, _, texts in slices(batch.column("text"))]
            columns = [*batch.columns, pa.array(np.concatenate([np.zeros(0), *scores]), pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "quality_score"])

    kept = documents.drop("quality_score")
    schema = T.StructType([*kept.schema, T.StructField("quality_score", T.DoubleType())])
    return kept.mapInArrow(score, schema)


def is_held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the part kept from training, by the checksum of its id's digits."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % parts == part
