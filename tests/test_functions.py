"""Column helpers on small rows built here, including malformed values."""

import datetime as dt
import random

from pyspark.sql import functions as F

from riskloom.functions.numeric import format_2dp, round2
from riskloom.functions.text import canonical, clean, iso_date, plain_decimal


def test_plain_decimal_and_dates(spark):
    rows = [
        (" 4686 ", "2026-02-28"),
        ("3930.28", " 2026-12-31 "),
        ("-12", "2026-02-30"),
        ("3,450", "31/12/2025"),
        ("N/A", "2025-6-1"),
        ("EUR 1200", "20260704"),
        ("nan", "unknown"),
        ("1e400x", ""),
        ("", None),
        (None, "2024-02-29"),
        ("12.", "2023-02-29"),
        (".5", "0001-01-01"),
    ]
    df = spark.createDataFrame(rows, "a string, d string")
    got = df.select(plain_decimal("a").alias("a"), iso_date("d").alias("d")).collect()
    assert [r.a for r in got] == [4686.0, 3930.28, -12.0, None, None, None, None, None, None, None, None, None]
    assert [r.d for r in got] == [
        dt.date(2026, 2, 28),
        dt.date(2026, 12, 31),
        None,
        None,
        None,
        None,
        None,
        None,
        None,
        dt.date(2024, 2, 29),
        None,
        dt.date(1, 1, 1),
    ]


def test_canonical_enumerations(spark):
    df = spark.createDataFrame([(" completed ",), ("FAILED",), ("pending",), ("Done",), (None,), ("\tPending\n",)], "s string")
    got = [r[0] for r in df.select(canonical("s", ["Completed", "Pending", "Failed"])).collect()]
    assert got == ["Completed", "Failed", "Pending", None, None, "Pending"]
    assert df.select(clean("s")).collect()[0][0] == "completed"


def test_round2_is_rint_of_hundredths(spark):
    vals = [1.015, 2.675, 0.125, 7095.445, -1.005, 100.0]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = [r[0] for r in df.select(round2("v")).collect()]
    import numpy as np

    assert got == [float(np.rint(v * 100) / 100) for v in vals]


def test_format_2dp_matches_python(spark):
    rng = random.Random(7)
    vals = [12.625, 2.675, 0.125, 0.005, 31.995, 0.0, 50.0, 99.995, 0.001, 1e-9, -2.675, 123456.785]
    for _ in range(3000):
        m = round(rng.uniform(0, 100), 2)
        r = rng.choice([0.0, 0.7, 0.85, 1.2999999999999998, 2.15, 3.05])
        vals.append((m + r) / 2)
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    rows = df.select("v", format_2dp("v").alias("t")).collect()
    bad = [(r.v, r.t) for r in rows if r.t != f"{r.v:.2f}"]
    assert not bad, bad[:5]


def test_null_format(spark):
    df = spark.createDataFrame([(None,)], "v double")
    assert df.select(format_2dp("v")).collect()[0][0] is None
    assert df.select(F.lit(1)).count() == 1


def test_csv_round_trip_keeps_odd_text(spark, tmp_path):
    from riskloom.sources.schemas import CLIENT_RULE_SUMMARY
    from riskloom.sources.tables import read_csv, write_csv

    # Made-up names with commas, quotes, a line break, padding, non-ASCII letters and an empty string.
    rows = [
        (1, 'Acme, "Global" Ltd', "Côte d'Ivoire", "Verified", 0.7, "None"),
        (2, "Line\nBreak  ", None, None, 1.2999999999999998, "Unverified KYC(0.7), Many(0.85)"),
        (3, "", "USA", "Pending", 0.0, None),
        (4, "Ünïcødé " + "x" * 5000, " UK", "Under Review", 2.15, "A(0.6)"),
    ]
    df = spark.createDataFrame(rows, CLIENT_RULE_SUMMARY)
    path = str(tmp_path / "csv")
    write_csv(df, path)
    write_csv(df, path)
    back = sorted(read_csv(spark, path, CLIENT_RULE_SUMMARY).collect(), key=lambda r: r.client_id)
    assert back == sorted(df.collect(), key=lambda r: r.client_id)
