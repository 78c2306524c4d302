"""Exact and approximate quantiles against numpy on values built here."""

from collections import Counter

import numpy as np
import pytest

from riskloom.operators import quantiles


@pytest.mark.parametrize("p", [0.0, 0.2, 0.3, 0.5, 1.0])
def test_exact_quantile_equals_numpy(spark, p):
    rng = np.random.default_rng(11)
    values = np.round(rng.normal(0, 1, 4000), 3).tolist() + [5.0] * 300
    df = spark.createDataFrame([(v,) for v in [*values, *[None] * 7]], "s double")
    expected = pytest.approx(float(np.quantile(values, p)), abs=1e-12)
    assert quantiles.exact_quantile(df, "s", p) == (expected, 4300)
    assert quantiles.counted_quantile(Counter(values), p) == expected


def test_exact_quantile_of_few_values(spark):
    df = spark.createDataFrame([(None,), (2.5,)], "s double")
    assert quantiles.exact_quantile(df, "s", 0.3) == (2.5, 1)
    assert quantiles.exact_quantile(df.filter("s IS NULL"), "s", 0.3) == (None, 0)


def test_approx_quantile_rank_bound(spark):
    rng = np.random.default_rng(5)
    values = rng.normal(0, 1, 20000)
    df = spark.createDataFrame([(float(v),) for v in values], "s double")
    thr = quantiles.approx_quantile(df, "s", 0.3, rank_error=0.01)
    rank = int((values <= thr).sum())
    assert abs(rank - 0.3 * len(values)) <= 0.01 * len(values) + 1
