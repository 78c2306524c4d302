import random

from riskloom.llm import components, ngram_join
from riskloom.sources.tables import TableStore
from tests.llm.rows import ODD, documents, prose


def brute_force(texts):
    """Size of each text's shingle set and smallest id that links lead to, by comparing all pairs."""
    sets = {}
    for doc_id, text in texts:
        words = text.lower().split()
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else {tuple(words)}
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and 100 * common >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {d: (len(sets[d]), find(d)) for d in sets}


def test_groups_equal_brute_force_on_chains_of_edits(spark):
    rng, texts = random.Random(5), []
    for family in range(12):
        words = prose(family, rng.choice([3, 8, 40, 150, 400])).split()
        for _ in range(rng.randint(1, 14)):
            # Each version changes a few words of the one before, so similarity falls along the chain.
            for _ in range(rng.randint(0, 1 + len(words) // 60)):
                words[rng.randrange(len(words))] = f"edit{rng.random()}"
            texts.append((rng.randrange(10**9), " ".join(words)))
    result = ngram_join.similar_documents(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in result} == brute_force(texts)


def test_odd_rows(spark):
    result = ngram_join.similar_documents(documents(spark, ODD)).collect()
    assert len(result) == len(ODD)
    assert {r.doc_id: r.component_id for r in result if not r.n_shingles} == {1: 1, 2: 2, 3: 3, 9: 9}
    assert {r.component_id for r in result if r.doc_id == 5} == {5}
    kept = ngram_join.one_of_each_group(documents(spark, ODD)).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == sorted({(d or 0, t or "") for d, t in ODD})


def test_no_documents(spark):
    assert ngram_join.similar_documents(documents(spark, [])).count() == 0


def test_large_group_of_near_copies_is_one_component(spark):
    words = prose(99, 200).split()
    texts = [(i, " ".join([*words[:i], f"own{i}", *words[i + 1 :]])) for i in range(180)]
    result = ngram_join.similar_documents(documents(spark, texts)).collect()
    assert {r.component_id for r in result} == {0}


def test_links_between_the_parts_of_large_tiles(spark, monkeypatch):
    """Versions of a few texts, with tiles so small that most partners lie in different parts."""
    monkeypatch.setattr(ngram_join, "TILE_ROWS", 3)
    rng, texts = random.Random(7), []
    for family in range(4):
        start = prose(family, 120).split()
        for _ in range(30):
            words = list(start)
            for _ in range(rng.randint(0, 4)):
                words[rng.randrange(len(words))] = f"edit{rng.random()}"
            texts.append((rng.randrange(10**9), " ".join(words)))
    result = ngram_join.similar_documents(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in result} == brute_force(texts)


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(200, 201)], "a long, b long")
    roots = components.components(edges, TableStore.fresh(spark, "test")).collect()
    assert {r.node: r.root for r in roots} == {i: 0 for i in range(101)} | {200: 200, 201: 200}
