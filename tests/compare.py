"""Order-insensitive comparison of a Spark result with the result of its reference SQL."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) if abs(v) < 1e15 else v
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.to_pydatetime()
    if isinstance(v, dt.date):
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        if set(v) == {"key", "value"} and isinstance(v["key"], list):
            v = dict(zip(v["key"], v["value"]))
        return tuple(sorted((str(k), _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of(records, columns, digits: int):
    return [tuple(_norm(r[c], digits) for c in columns) for r in records]


def _key(row):
    return tuple((x is None, str(type(x).__name__), str(x)) for x in row)


def spark_rows(df, digits: int = 6):
    return rows_of([r.asDict(recursive=True) for r in df.collect()], df.columns, digits)


def duck_rows(con, sql: str, columns, digits: int = 6):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    data = [dict(zip(names, r)) for r in res.fetchall()]
    return rows_of(data, columns, digits)


def assert_same_rows(got, want, label: str = "") -> None:
    g, w = sorted(got, key=_key), sorted(want, key=_key)
    assert len(g) == len(w), f"{label}: {len(g)} rows from Spark, {len(w)} from the SQL"
    for a, b in zip(g, w):
        assert a == b, f"{label}: first difference\n spark:     {a}\n sql:       {b}"
