"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

RAW_TABLES = ["kyc_clients", "kyc_documents", "account_txns", "country_risk", "compliance_rules"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, float):
        return ("num", v)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if v is None:
        return ("null", None)
    return ("obj", v)


def _sort_key(row):
    return tuple((k, repr(x)) for k, x in row)


def _close(a, b) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == "num":
        x, y = a[1], b[1]
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6)
    if a[0] == "list":
        return len(a[1]) == len(b[1]) and all(_close(x, y) for x, y in zip(a[1], b[1]))
    return a == b


def assert_same_rows(spark_rows, duck_rows, columns, keys=None):
    """Both row sets hold the same rows (order-insensitive, floats within 1e-9 relative)."""
    idx = [columns.index(k) for k in keys] if keys else list(range(len(columns)))
    left = sorted(([_norm(v) for v in r] for r in spark_rows), key=lambda r: _sort_key([r[i] for i in idx]))
    right = sorted(([_norm(v) for v in r] for r in duck_rows), key=lambda r: _sort_key([r[i] for i in idx]))
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs sql {len(right)}"
    bad = []
    for a, b in zip(left, right):
        for c, x, y in zip(columns, a, b):
            if not _close(x, y):
                bad.append((c, x, y, [a[i] for i in idx]))
    assert not bad, f"{len(bad)} differing cells, first: {bad[:5]}"
