"""Quality rules: counts of words, symbols and repeats, and bands of compression ratios.

Prose shrinks by about half under Zstandard. Text that says the same again and again shrinks far more,
and random or encoded data hardly at all. The ratio (compressed size by size) also depends on length, so
each length has a band of its own. It is checked for the whole text, and for chunks that cover it to its end,
which show a long stretch of junk inside a text that is fine as a whole. Shorter texts have smaller chunks. A text is rejected when its own ratio
lies outside its band, or those of more than ``CHUNK_SHARE`` of its chunks do.

Before that, two plain rules apply: at least ``MIN_WORDS`` words, and at most ``REPEAT_PERCENT`` percent
of the words in five-word windows that occur twice or more.

Whole texts are read in Arrow batches; nothing is shuffled. Odd input: null and empty texts have no
words and fail; repeated rows are judged alike, one by one; an empty table gives an empty result; only
``doc_id`` and ``text`` are read, whatever other columns there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from riskloom.llm.textarrays import NOT_LINE_END, NOT_SPACE, Texts, byte_set, mix, ngrams, slices

MIN_WORDS = 10
REPEAT_PERCENT = 20
WINDOW_WORDS = 5

# Bytes of text below which the limits hold, least and greatest ratio. Below 256 bytes the format's own
# overhead hides how regular the text is, so only extreme repetition counts. From there on, the upper limits lie
# between prose and Base64, which shrinks to 0.84 at 512 bytes, 0.80 at 1024 and 0.76 at 4096.
RATIO_BANDS = (
    (256, 0.20, 9.0),
    (512, 0.30, 0.84),
    (1024, 0.30, 0.79),
    (4096, 0.28, 0.74),
    (float("inf"), 0.22, 0.72),
)
# Chunk sizes, and least and greatest ratio of a chunk. A text has the largest chunks that fit into it.
CHUNK_BANDS = (
    (4096, 0.25, 0.72),
    (1024, 0.25, 0.76),
    (256, 0.25, 0.90),
)
CHUNK_SHARE = 0.25
LEVEL = 3

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
# Every byte of a word but those that continue a character.
_WORD_CHARACTERS = NOT_SPACE & ~byte_set((0x80, 0xBF))

FIELDS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, compression_ratio double, n_chunks long, n_chunks_outside long"
)


def _repeated(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which elements equal an earlier one of their text, and which equal any other one of it."""
    keys = mix(hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    later, any_other = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    any_other[order[1:]] |= same
    any_other[order[:-1]] |= same
    return later, any_other


def counts(texts: Texts) -> dict[str, np.ndarray]:
    """The plain counts of each text."""
    words = texts.spans(NOT_SPACE)
    lines = texts.spans(NOT_LINE_END)
    with_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    dup_lines = _repeated(lines.hashes()[with_word], lines.text[with_word])[0]
    windows, at = ngrams(words.hashes(), words.text, WINDOW_WORDS)
    twice = at[_repeated(windows, words.text[at])[1]]
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, twice, 1)
    np.add.at(covered, twice + WINDOW_WORDS, -1)
    covered = np.cumsum(covered)[:-1] > 0
    return {
        "n_words": words.counts(),
        "word_chars": texts.count(_WORD_CHARACTERS),
        "n_symbols": texts.count(_SYMBOLS),
        "n_dup_lines": np.bincount(lines.text[with_word][dup_lines], minlength=len(texts)),
        "n_repeat_words": np.bincount(words.text[covered], minlength=len(texts)),
    }


def compression(text: bytes, compressor: zstandard.ZstdCompressor) -> tuple[float | None, int, int, bool]:
    """Ratio of the whole text, its chunks, those outside the band, and whether all is within bounds."""
    if not text:
        return None, 0, 0, True
    size = len(text)
    ratio = len(compressor.compress(text)) / size
    low, high = next((low, high) for below, low, high in RATIO_BANDS if size < below)
    fine = low <= ratio <= high
    chunk, low, high = next((band for band in CHUNK_BANDS if band[0] <= size), (size, low, high))
    # The last chunk ends with the text, and may overlap the one before.
    starts = (min(i, size - chunk) for i in range(0, size, chunk))
    chunks = [text[start : start + chunk] for start in starts]
    outside = sum(not low <= len(compressor.compress(c)) / chunk <= high for c in chunks)
    return ratio, len(chunks), outside, fine and outside <= CHUNK_SHARE * len(chunks)


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compressor = zstandard.ZstdCompressor(level=LEVEL, write_content_size=False)
    for batch in batches:
        for first, end, texts in slices(batch.column("text")):
            found = counts(texts)
            failed = (found["n_words"] < MIN_WORDS) | (100 * found["n_repeat_words"] > REPEAT_PERCENT * found["n_words"])
            data, offsets = texts.data.tobytes(), texts.offsets.tolist()
            ratios, chunks, outside, fine = zip(*(compression(data[a:b], compressor) for a, b in zip(offsets, offsets[1:])))
            columns = {"doc_id": batch.column("doc_id").slice(first, end - first)}
            columns |= {name: pa.array(values, pa.int64()) for name, values in found.items()}
            columns["base_failed"] = pa.array(failed)
            columns["kept"] = pa.array(~failed & np.array(fine))
            columns["compression_ratio"] = pa.array(ratios, pa.float64())
            columns["n_chunks"] = pa.array(chunks, pa.int64())
            columns["n_chunks_outside"] = pa.array(outside, pa.int64())
            yield pa.RecordBatch.from_pydict(columns)


def judged(documents: DataFrame) -> DataFrame:
    """Counts, compression ratios and the verdict ``kept`` for every row of ``documents``."""
    rows = documents.select("doc_id", "text")
    return rows.mapInArrow(_judge, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {FIELDS}")
