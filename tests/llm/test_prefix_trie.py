import hashlib
import random
from collections import defaultdict

from riskloom.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, key_1 string, owned string"


def table(spark, rows):
    """Turns, with more columns whose names the operator uses itself."""
    return spark.createDataFrame([(*row, "d", "k", "o") for row in rows], SCHEMA)


def brute_force(rows, more_ids=()):
    """Figures of every node by (smallest member, depth), from a dictionary of all prefixes."""
    turns = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: [t[2:] for t in sorted(turns[c])] for c in [*turns, *more_ids]}
    members, children, figures = defaultdict(list), defaultdict(set), {}
    for conv_id, path in paths.items():
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(conv_id)
            if depth:
                children[tuple(path[: depth - 1])].add(tuple(path[:depth]))
    for node in sorted(members, key=len, reverse=True):
        below = [figures[child] for child in children[node]]
        saved = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        ends = ",".join(str(c) for c in sorted(members[node]) if len(paths[c]) == len(node))
        figures[node] = (
            min(members[node[:-1]]) if node else None,
            len(members[node]),
            len(below),
            sum(b[3] for b in below) or 1,
            saved + sum(b[4] for b in below),
            hashlib.sha256(ends.encode()).hexdigest(),
        )
    return {(min(members[node]), len(node)): values for node, values in figures.items()}


def result(df):
    return {(r.conv_id, r.depth): tuple(r)[2:] for r in df.collect()}


def test_nodes_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "BLOCK_IDS", 16)
    rng = random.Random(4)
    rows = []
    for conv_id in rng.sample(range(1000), 200):
        # Made-up turns from few texts, so that many conversations start or even run alike.
        rows += [(conv_id, t, rng.choice(["user", "user", None]), rng.choice(["a", "bb", "é"])) for t in range(rng.randint(1, 5))]
    rows += [(c, t, "user", "same") for c in range(2000, 2100) for t in range(3)]
    found = prefix_trie.nodes(table(spark, rows))
    assert found.columns[:2] == ["conv_id", "depth"]
    assert result(found) == brute_force(rows)


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, 1, "", "x"), (2, 1, "", ""), (2, 1, "", "x"), (3, 5, "", "x"), (3, 5, "", "x")]
    more = spark.createDataFrame([(4,), (3,), (None,)], "conv_id long")
    found = prefix_trie.nodes(table(spark, [*rows, (None, 1, "", "x")]), more)
    assert result(found) == brute_force(rows, [4])


def test_long_conversations(spark):
    rows = [(c, t, "user", f"{t}" if t < 700 else f"{c} {t}") for c in (1, 2) for t in range(800)]
    assert result(prefix_trie.nodes(table(spark, rows))) == brute_force(rows)


def test_no_conversations(spark):
    assert prefix_trie.nodes(table(spark, [])).count() == 0
