import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskloom.llm import mixing
from tests.llm.rows import ODD, documents, prose

SIZES = {"large": 400, "middle": 100, "small": 25}


def sources(spark):
    names = [s for s, n in SIZES.items() for _ in range(n)]
    return documents(spark, [(i, prose(i, 50), s) for i, s in enumerate(names)])


def test_every_document_is_read_and_small_sources_repeat_up_to_the_limit(spark):
    docs = sources(spark)
    plan = {r.source: r for r in mixing.source_passes(docs, repetition=3.0).collect()}
    assert plan["large"].passes == pytest.approx(1.0) and plan["small"].passes == pytest.approx(3.0)
    rows = mixing.mixed(docs, mixing.source_passes(docs, repetition=3.0)).collect()
    read = Counter(r.source for r in rows)
    for name, size in SIZES.items():
        assert read[name] == pytest.approx(plan[name].passes * size, abs=1)
    assert len({r.doc_id for r in rows}) == sum(SIZES.values())
    assert all(0 <= r.position <= 1 for r in rows)


@pytest.mark.parametrize("entropy", [1.0, 0.4])
def test_target_entropy_is_met(spark, entropy):
    """The natural mix has an entropy of 0.6, so the second target needs larger weights for large sources."""
    plan = mixing.source_passes(sources(spark), entropy=entropy).collect()
    assert sum(r.weight for r in plan) == pytest.approx(1)
    assert -sum(r.weight * math.log(r.weight) for r in plan) == pytest.approx(entropy, abs=1e-6)
    assert min(r.passes for r in plan) == pytest.approx(1)


def test_entropy_that_no_weights_have_is_an_error(spark):
    with pytest.raises(ValueError, match="entropy"):
        mixing.source_passes(sources(spark), entropy=1.2)


def test_columns_named_like_inner_ones(spark):
    names = ["planned", "plan", "salt", "times", "block", "row"]
    docs = sources(spark).withColumns({n: F.lit(n) for n in names})
    assert all(r[n] == n for r in mixing.mixed(docs, mixing.source_passes(docs)).collect() for n in names)


def test_budget_bounds_the_tokens(spark):
    docs = sources(spark)
    rows = mixing.mixed(docs, mixing.source_passes(docs, budget=10_000)).collect()
    assert 50 * len(rows) == pytest.approx(10_000, abs=150)


def test_odd_rows(spark):
    rows = [(*r, None if i % 2 else "a") for i, r in enumerate(ODD)]
    docs = documents(spark, rows)
    read = Counter(r.doc_id for r in mixing.mixed(docs, mixing.source_passes(docs)).collect())
    assert all(read[d] >= n for d, n in Counter(r[0] for r in ODD).items())
    empty = documents(spark, [])
    assert mixing.mixed(empty, mixing.source_passes(empty)).count() == 0
    wordless = documents(spark, [(1, None), (2, "")])
    assert mixing.mixed(wordless, mixing.source_passes(wordless)).count() == 2
