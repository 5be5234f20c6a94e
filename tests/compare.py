"""Compare a Spark DataFrame with a DuckDB result, ignoring row order."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duckdb_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(value, digits: int):
    """A comparable form of a value: floats stay floats, everything else becomes text-like."""
    if value is None:
        return None
    if isinstance(value, float):
        return "nan" if math.isnan(value) else value
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value).hex()
    if isinstance(value, (list, tuple)):
        return tuple(_canon(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _canon(v, digits)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return _canon(value.asDict(), digits)
    if isinstance(value, (bool, int)):
        return value
    if hasattr(value, "tolist"):
        return _canon(value.tolist(), digits)
    return value


def _close(a, b, digits: int) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        return math.isclose(a, b, rel_tol=10.0 ** -digits, abs_tol=1e-12)
    if isinstance(b, float) and isinstance(a, int) and not isinstance(a, bool):
        return math.isclose(a, b, rel_tol=10.0 ** -digits, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, digits) for x, y in zip(a, b))
    return a == b


def spark_rows(df, digits: int = 10):
    return [tuple(_canon(v, digits) for v in row) for row in df.collect()]


def duck_rows(con, sql: str, digits: int = 10):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_canon(v, digits) for v in row) for row in cur.fetchall()]


def _sort_value(v):
    if isinstance(v, float):
        return (False, "f", f"{v:.5g}")
    if isinstance(v, tuple):
        return (False, "t", tuple(_sort_value(x) for x in v))
    return (v is None, str(type(v)), str(v))


def _key(row):
    return tuple(_sort_value(v) for v in row)


def assert_same_rows(df, con, sql: str, digits: int = 10) -> int:
    """Same column names and the same multiset of rows (doubles equal to ``digits`` digits)."""
    names, expected = duck_rows(con, sql, digits)
    assert df.columns == names, (df.columns, names)
    actual = spark_rows(df, digits)
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    for x, y in zip(a, e):
        assert _close(x, y, digits), (x, y)
    return len(actual)
