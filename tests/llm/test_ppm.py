import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm import ppm
from riskloom.llm.textarrays import Tally, Texts
from tests.llm.rows import ODD, documents, prose


def small_trie(texts, order=ppm.ORDER):
    tally = Tally()
    for text in texts:
        tally.add(ppm.contexts(Texts(np.frombuffer(text, np.uint8), np.array([0, len(text)])))[0])
    keys, n = tally.take()
    strings, counts = [], []
    for length in range(1, order + 2):
        short = Counter()
        for key, count in zip(keys.tolist(), n.tolist()):
            short[key & ((1 << (8 * length)) - 1)] += count
        strings.append(np.array(sorted(short), np.uint64))
        counts.append(np.array([short[k] for k in sorted(short)]))
    return ppm.Trie.build(strings, counts)


def test_chances_of_all_bytes_add_up_to_one():
    trie = small_trie([b"the cat sat on the mat", b"the dog"])
    for context in (b"e cat", b"the d", b"zzzzz", b"zzthe", bytes([255] * 5)):
        codes = np.array([int.from_bytes(context + bytes([b]), "big") for b in range(256)], np.uint64)
        assert np.exp(trie.log_chance(codes)).sum() == pytest.approx(1, abs=1e-6)


def test_word_model_equals_its_definition_and_trie_learns(spark):
    texts = [(i, prose(i % 12, 80)) for i in range(60)] + [r for r in ODD if r[0] != 7]
    held_out = F.coalesce(F.col("doc_id") % 5 == 0, F.lit(True))
    rows = ppm.scored(documents(spark, texts), held_out).collect()
    tokens = [[*(t or "").lower().split(), None] for d, t in texts]
    seen = Counter(w for (d, _), words in zip(texts, tokens) if d is not None and d % 5 for w in words)
    size = sum(seen.values()) + len(seen) + 1
    expected = [
        (d or 0, len(w), sum(seen[x] > 0 for x in w), round(sum(math.log10((seen[x] + 1) / size) for x in w), 6))
        for (d, _), w in zip(texts, tokens)
    ]
    assert sorted((r.doc_id or 0, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in rows) == sorted(expected)
    assert all(r.score < 0 for r in rows)
    # Held-out copies of training texts are far more likely than equal chances for all bytes.
    copy = next(r for r in rows if r.doc_id == 20)
    assert copy.score > -0.5 * len(texts[20][1].encode()) * math.log10(256)


def test_rare_strings_count_in_a_large_corpus(spark):
    # Made-up texts: three megabytes of filler, and a phrase that only two training texts hold.
    phrase = "quizzical jackdaws vex my sphinx"
    texts = [(1, "ab " * 1_000_000), (2, phrase), (3, phrase), (5, phrase), (6, f"new {phrase}")]
    rows = {r.doc_id: r.score for r in ppm.scored(documents(spark, texts), F.col("doc_id") >= 5).collect()}
    trie = small_trie([t.encode() for d, t in texts if d < 5])
    for doc_id, text in texts:
        codes = ppm.contexts(Texts(np.frombuffer(text.encode(), np.uint8), np.array([0, len(text)])))[0]
        assert rows[doc_id] == pytest.approx(trie.log_chance(codes).sum() / math.log(10), rel=1e-6)


def test_without_training_texts_all_bytes_are_equally_likely(spark):
    row = ppm.scored(documents(spark, [(1, "abc")]), F.lit(True)).first()
    assert row.score == pytest.approx(-4 * math.log10(256)) and row.n_known == 0
    assert ppm.scored(documents(spark, []), F.lit(False)).count() == 0
