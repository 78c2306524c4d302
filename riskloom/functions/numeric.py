"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round2(c: Column | str) -> Column:
    """Round to two decimals as ``rint(x * 100) / 100`` in double arithmetic.

    Half-way cases go to the even neighbour of ``x * 100``; this is the rounding every report
    column uses (1.015 gives 1.01, where ``bround`` would give 1.02).
    """
    x = F.col(c) if isinstance(c, str) else c
    return F.rint(x * F.lit(100.0)) / F.lit(100.0)


# Amounts below this size are summed as decimals; 10^13 of them fit the type.
EXACT_LIMIT = 1e15


def exact_part(x: Column) -> Column:
    """An ordinary amount as ``DECIMAL(38,10)``, 0 for one too large for exact sums; null stays null."""
    return F.when(F.abs(x) < EXACT_LIMIT, x).when(x.isNotNull(), 0.0).cast("decimal(38,10)")


def large_part(x: Column) -> Column:
    """An amount too large for exact sums, else 0."""
    return F.when(F.abs(x) >= EXACT_LIMIT, x).otherwise(0.0)


def exact_sum(c: Column | str, times: Column | None = None) -> Column:
    """Sum of a double column, exact for all amounts below ``EXACT_LIMIT``, returned as a double.

    A double sum depends on the order in which partitions combine; the decimal sum does not,
    so totals are the same on any cluster layout. Amounts parsed from text convert to the
    decimal exactly (the cast goes through the shortest text of the double). Larger amounts are
    added as doubles, so that none can overflow the decimal type. ``times`` says how often each value counts.
    """
    x = F.col(c) if isinstance(c, str) else c
    if times is not None:
        part = exact_part(x).cast("decimal(26,10)") * times.cast("decimal(10,0)")
        return F.sum(part).cast("double") + F.sum(large_part(x) * times)
    return F.sum(exact_part(x)).cast("double") + F.sum(large_part(x))


def exact_avg(c: Column | str) -> Column:
    """Mean of a double column from :func:`exact_sum` and the count."""
    return exact_sum(c) / F.count(c)


# Amounts below this size are squared as decimals.
EXACT_SQUARE_LIMIT = 1e9


def exact_stddev(c: Column | str, times: Column | None = None) -> Column:
    """Sample standard deviation that does not depend on row order, null with fewer than two values.

    It comes from exact sums of the values and their squares, taken to four decimals. ``times`` says how often
    each value counts. Groups whose values are too large for that are computed in doubles.
    """
    x = F.col(c) if isinstance(c, str) else c
    weight = (F.lit(1) if times is None else times).cast("decimal(10,0)")
    small = F.when(F.abs(x) < EXACT_SQUARE_LIMIT, x).cast("decimal(13,4)")
    n = F.sum(F.when(x.isNotNull(), weight))
    total, squares = F.try_sum(small * weight), F.try_sum(small * small * weight)
    exact = (F.try_multiply(squares, n) - F.try_multiply(total, total)).cast("double")
    rough = F.sum(x * x * weight.cast("double")) * n.cast("double") - F.pow(F.sum(x * weight.cast("double")), 2)
    spread = F.coalesce(F.when(F.max(F.abs(x)) < EXACT_SQUARE_LIMIT, exact), rough)
    return F.when(n > 1, F.sqrt(F.greatest(spread, F.lit(0.0)) / (n * (n - 1)).cast("double")))


def flag(pred: Column) -> Column:
    """1 when a predicate is true, 0 when it is false or null."""
    return F.when(pred, F.lit(1)).otherwise(F.lit(0))


def format_2dp(c: Column | str) -> Column:
    """A double written with two decimals, correctly rounded from its exact binary value.

    Java's ``%.2f`` rounds the shortest decimal text half-up, so 12.625 gives 12.63 and 2.675
    (stored as 2.67499...) gives 2.68; the correct answers are 12.62 (a true tie, to even) and
    2.67. Here ``a = |c|`` is written exactly as ``M / 2**s`` with integer ``M`` (any ``s`` in
    a window of ten above the binary exponent works, so a rounded ``log2`` suffices), the
    double estimate ``r = rint(a * 100)`` is checked against the exact remainder
    ``M * 100 - r * 2**s`` in decimal integer arithmetic, and moved by one where the estimate
    was wrong or the value is a true tie. Stays in whole-stage code generation.
    """
    x = F.col(c) if isinstance(c, str) else c
    a = F.abs(x)
    s = F.lit(57) - F.floor(F.log2(a)).cast("int")
    half = F.floor(s / F.lit(2)).cast("int")
    m = (a * F.pow(F.lit(2.0), s)).cast("long").cast("decimal(38,0)")
    p = F.pow(F.lit(2.0), half).cast("long").cast("decimal(38,0)") * F.pow(F.lit(2.0), s - half).cast("long").cast(
        "decimal(38,0)"
    )
    r = F.rint(a * F.lit(100.0)).cast("long")
    twice_rem = (m * F.lit(100) - r.cast("decimal(38,0)") * p) * F.lit(2)
    even = F.pmod(r, F.lit(2)) == F.lit(0)
    n = (
        F.when(twice_rem > p, r + 1)
        .when(twice_rem < -p, r - 1)
        .when((twice_rem == p) & ~even, r + 1)
        .when((twice_rem == -p) & ~even, r - 1)
        .otherwise(r)
    )
    text = F.format_string("%d.%02d", F.floor(n / F.lit(100)).cast("long"), F.pmod(n, F.lit(100)))
    in_range = (a >= F.lit(0.004)) & (a < F.lit(2.0**50))
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(x), F.lit("nan"))
        .when(a < F.lit(0.004), F.when(x < F.lit(0.0), F.lit("-0.00")).otherwise(F.lit("0.00")))
        .when(in_range, F.when(x < F.lit(0.0), F.concat(F.lit("-"), text)).otherwise(text))
        .otherwise(F.format_string("%.2f", x))
    )
