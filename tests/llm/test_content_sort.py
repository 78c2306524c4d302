import random
import re

from riskloom.llm import content_sort
from tests.llm.rows import ODD, documents, prose


def brute_force(texts):
    """Id that stays and number of copies, by comparing each text with all others."""
    def bare(text):
        return re.sub(r"[\x20\x09-\x0D]", "", text or "")

    result = {}
    for doc_id, text in texts:
        equal = [(-len(t or ""), i) for i, t in texts if bare(t) == bare(text)]
        result[doc_id] = (min(equal)[1], len(equal), min(equal)[1] == doc_id)
    return result


def test_copies_equal_brute_force(spark):
    rng = random.Random(3)
    # One text makes up a third of all rows, more than a partition's share.
    texts = ["\t".join(prose(0, 30).split(" "))] * 70 + [prose(0, 30)] * 30 + [prose(rng.randrange(90), 4) for _ in range(200)]
    rows = list(enumerate(rng.sample(texts, len(texts))))
    result = content_sort.copies(documents(spark, rows)).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in result} == brute_force(rows)
    assert max(r.group_size for r in result) >= 100


def test_texts_that_differ_only_at_the_end_are_no_copies(spark):
    rows = [(i, prose(1, 20_000) + str(i % 3)) for i in range(6)]
    result = content_sort.copies(documents(spark, rows)).collect()
    assert {r.doc_id: r.keep_id for r in result} == {i: i % 3 for i in range(6)}


def test_odd_rows(spark):
    docs = documents(spark, ODD)
    result = content_sort.copies(docs).collect()
    assert len(result) == len(ODD)
    # Of null, empty and white-space texts the longest stays.
    assert {r.doc_id: (r.keep_id, r.group_size) for r in result if r.doc_id in (1, 2, 3, 9)} == dict.fromkeys((1, 2, 3, 9), (3, 4))
    assert sorted(r.kept for r in result if r.doc_id == 5) == [False, True, True]
    kept = content_sort.without_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 3, 5, 5, 7, 8]


def test_no_documents(spark):
    assert content_sort.copies(documents(spark, [])).count() == 0
