import random

import pytest

from riskloom.llm import spelling


def edits(word, letters):
    for i in range(len(word) + 1):
        for letter in letters:
            yield word[:i] + letter + word[i:]
            yield word[:i] + letter + word[i + 1 :]
        yield word[:i] + word[i + 1 :]


def brute_force(counts):
    """All fields of each word, by trying every edit."""
    letters = sorted({letter for word in counts for letter in word})
    near = {word: {e for e in edits(word, letters) if e in counts and e != word} for word in counts}
    form = {}
    for word, n in counts.items():
        best = min(near[word], key=lambda w: (-counts[w], w), default=None)
        if best and counts[best] >= 2 * n:
            form[word] = best
    result = {}
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        result[word] = (n, len(near[word]), form.get(word), counts.get(form.get(word)), root)
    return result


def occurrences(spark, counts):
    return spark.createDataFrame([(word, n) for word, n in counts.items()], "word string, times int").selectExpr(
        "explode(array_repeat(word, times)) AS word", "times AS n"
    )


@pytest.mark.parametrize("cell_words", [spelling.CELL_WORDS, 20])
def test_variants_equal_brute_force(spark, monkeypatch, cell_words):
    monkeypatch.setattr(spelling, "CELL_WORDS", cell_words)
    rng = random.Random(8)
    counts = {}
    for _ in range(150):
        word = "".join(rng.choices("aábcdeéstu", k=rng.randint(5, 11)))
        # Made-up misspellings, each of the one before, so forms make chains.
        for n in (40, 17, 8, 4, 3):
            counts[word] = n
            word = rng.choice([w for w in edits(word, "aát") if len(w) >= 5])
    result = spelling.variants(occurrences(spark, counts)).collect()
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in result} == brute_force(counts)


def test_words_that_are_rare_short_or_very_long(spark):
    long = "long" * 5_000
    counts = {"seldom": 2, "four": 9, "fours": 9, long: 3, long[:-1]: 6, "stone": 3, "notes": 3}
    result = spelling.variants(occurrences(spark, counts)).collect()
    assert {r.word: (r.n_near, r.root) for r in result} == {
        "fours": (0, "fours"), long: (1, long[:-1]), long[:-1]: (1, long[:-1]), "stone": (0, "stone"), "notes": (0, "notes")
    }


def test_words_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "ÉtÉ--Été x1Y", "x")], "doc_id long, text string, word string")
    assert [tuple(r) for r in spelling.words(docs).collect()] == [(3, "ÉtÉ"), (3, "Été"), (3, "x"), (3, "y")]
    assert spelling.variants(spelling.words(docs.limit(0))).count() == 0
