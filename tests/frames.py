"""Comparing a Spark result with a reference result as multisets of rows."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pandas as pd


def _value(v):
    if v is None:
        return None
    if isinstance(v, float | np.floating):
        f = float(v)
        if math.isnan(f):
            return "NaN"
        return round(f, 9)
    if isinstance(v, bool | np.bool_):
        return bool(v)
    if isinstance(v, int | np.integer):
        return int(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, list | tuple | np.ndarray):
        return tuple(_value(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_value(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _value(x)) for k, x in v.items()))
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return list(df.columns), [tuple(_value(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_value(x) for x in row) for row in cur.fetchall()]


def diff(left: list[tuple], right: list[tuple], limit: int = 5) -> str:
    a, b = Counter(left), Counter(right)
    only_l = list((a - b).elements())[:limit]
    only_r = list((b - a).elements())[:limit]
    return f"only in spark ({sum((a - b).values())}): {only_l}\nonly in reference ({sum((b - a).values())}): {only_r}"


def assert_same_rows(df, con, sql: str) -> None:
    """Spark DataFrame ``df`` equals the reference SQL result: same columns, same multiset of rows."""
    scols, srows = spark_rows(df)
    dcols, drows = duck_rows(con, sql)
    assert scols == dcols, f"columns differ: {scols} vs {dcols}"
    assert Counter(srows) == Counter(drows), diff(srows, drows)
