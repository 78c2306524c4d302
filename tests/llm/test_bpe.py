import hashlib
import random

import pytest

from riskloom.llm import bpe, jobs
from tests.llm.rows import ODD, documents


@pytest.fixture(scope="module")
def ranks():
    return jobs.read_ranks()


def test_cutting_at_split_points_keeps_the_ids(ranks):
    encoder, rng = bpe.encoding(ranks), random.Random(3)
    parts = ["a", "b", " ", "   ", "\n", "'s", "'", "1", "é", "漢字", "!", "\t", " x", " "]
    for _ in range(500):
        text = "".join(rng.choices(parts, k=rng.randint(30, 300)))
        bounds = [0, *bpe.split_points(text, size=20, overlap=10), len(text)]
        ids = [i for a, b in zip(bounds, bounds[1:]) for i in encoder.encode_ordinary(text[a:b])]
        assert ids == encoder.encode_ordinary(text)


def test_texts_without_a_common_boundary_are_not_cut():
    assert bpe.split_points("a" * 100, size=20, overlap=5) == []


def test_ids_and_round_trip_equal_the_whole_text(spark, ranks):
    rows = [*ODD, (20, "x" * 70_000), (21, " \n" * 40_000 + "end")]
    encoder = bpe.encoding(ranks)
    expected = []
    for doc_id, text in rows:
        ids = encoder.encode_ordinary(text or "")
        digests = [hashlib.sha256(b).hexdigest() for b in (",".join(map(str, ids)).encode(), (text or "").encode())]
        expected.append((doc_id or 0, len(ids), *digests))
    result = bpe.encoded_digests(documents(spark, rows), ranks).collect()
    assert sorted((r[0] or 0, *r[1:]) for r in result) == sorted(expected)
    assert bpe.encoded_digests(documents(spark, []), ranks).count() == 0
