import base64
import random
from collections import Counter

import zstandard

from riskloom.llm import quality_rules
from tests.llm.rows import ODD, documents, prose


def test_counts_equal_their_definitions(spark):
    texts = [(1, "a b c d e f a b c d e x\n\nsame line\nsame line\n #&é"), (2, prose(1, 200)), (3, "w " * 9)]
    for row in quality_rules.judged(documents(spark, texts)).collect():
        text = dict(texts)[row.doc_id]
        words, lines = text.split(), [line for line in text.split("\n") if line.split()]
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeated = {j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert (row.n_repeat_words, row.n_dup_lines) == (len(repeated), len(lines) - len(set(lines)))
        assert row.n_symbols == sum(c in "#*$%&|<>" for c in text)


def test_compression_rejects_repetition_and_noise(spark):
    noise = base64.b85encode(random.Random(1).randbytes(6000)).decode().replace("a", " ")
    # Every five-word window differs, yet the text says nothing new.
    counted = " ".join(f"item{i} of the{i} list" for i in range(1500))
    texts = [(1, prose(5, 900)), (2, noise), (3, counted), (4, prose(6, 15))]
    rows = {r.doc_id: r for r in quality_rules.judged(documents(spark, texts)).collect()}
    assert not any(r.base_failed for r in rows.values())
    assert {d: r.kept for d, r in rows.items()} == {1: True, 2: False, 3: False, 4: True}


def test_junk_at_the_end_of_a_text_counts(spark):
    # Made-up junk: random printable characters after ordinary sentences.
    rng = random.Random(2)
    junk = "".join(chr(rng.randint(33, 126)) for _ in range(3900))
    texts = [(1, prose(7, 900)[:4000] + " " + junk), (2, prose(8, 400)[:1500] + " " + junk[:1300])]
    assert not any(r.kept for r in quality_rules.judged(documents(spark, texts)).collect())


def test_base64_is_rejected_in_short_and_long_texts():
    # Made-up data: random bytes in Base64 lines, alone and after ordinary sentences.
    compressor = zstandard.ZstdCompressor(level=quality_rules.LEVEL, write_content_size=False)
    encoded = base64.encodebytes(random.Random(3).randbytes(20_000))
    sentences = prose(9, 3000).encode()
    for text in (encoded[:400], encoded[:900], encoded[:3000], sentences[:8000] + encoded[:19_000]):
        assert not quality_rules.compression(text, compressor)[3]
    for size in (300, 600, 1100, 3000, 5000, 12_000):
        assert quality_rules.compression(sentences[:size].decode(errors="ignore").encode(), compressor)[3]


def test_work_grows_with_the_length_of_a_text():
    class Counting(bytes):
        copied = 0

        def __getitem__(self, key):
            part = super().__getitem__(key)
            Counting.copied += len(part)
            return part

    text = Counting(prose(10, 2000).encode() * 20)
    quality_rules.compression(text, zstandard.ZstdCompressor(level=quality_rules.LEVEL, write_content_size=False))
    assert len(text) <= Counting.copied <= len(text) + 4096


def test_odd_rows(spark):
    rows = quality_rules.judged(documents(spark, ODD)).collect()
    assert len(rows) == len(ODD)
    assert all(r.base_failed and not r.kept for r in rows if r.n_words < 10)
    assert quality_rules.judged(documents(spark, [])).count() == 0
