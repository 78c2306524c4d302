"""Small document tables, made up for the tests."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, count string, key string, whole string"


def prose(seed: int, words: int) -> str:
    """Made-up sentences; different seeds share hardly any run of words."""
    rng = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyzéß"
    text = []
    for i in range(words):
        word = "".join(rng.choices(letters, k=rng.randint(2, 8)))
        text.append(word + (rng.choice([". ", ", ", ".\n"]) if i % 6 == 5 else " "))
    return "".join(text).strip()


def documents(spark, texts):
    """A table of (id, text) or (id, text, source) rows, with more columns whose names operators use themselves."""
    rows = [(r[0], r[1], "xx", r[2] if len(r) > 2 else "web", len(r[1] or ""), "s", "c", "k", "w") for r in texts]
    return spark.createDataFrame(rows, SCHEMA)


# Null and empty texts, white space, a null id, repeated rows, a repeated id, and one long text.
ODD = [
    (1, None),
    (2, ""),
    (3, " \t\n "),
    (None, prose(1, 60)),
    (5, prose(2, 60)),
    (5, prose(2, 60)),
    (5, prose(3, 40)),
    (7, prose(4, 30_000)),
    (8, "one"),
    (9, None),
]
