"""Multiset comparison of a Spark result with the rows of a DuckDB query."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

from pyspark.sql import DataFrame

from tests.conftest import duck


def _norm(v):
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, float):
        v = Decimal(repr(v)).quantize(Decimal("0.000001"))
    if isinstance(v, (Decimal, int)):
        return ("n", format(Decimal(v).normalize(), "f"))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    return ("s", v)


def rows_of(df: DataFrame) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(df: DataFrame, sql: str, location: str) -> int:
    """Spark and DuckDB agree on columns and on rows as a multiset; returns the row count."""
    con = duck(location)
    cur = con.execute(sql)
    want_cols = [d[0] for d in cur.description]
    want = [tuple(_norm(v) for v in r) for r in cur.fetchall()]
    assert df.columns == want_cols, (df.columns, want_cols)
    got = [tuple(_norm(v) for v in r) for r in rows_of(df)]
    cg, cw = Counter(got), Counter(want)
    missing = list((cw - cg).elements())[:5]
    extra = list((cg - cw).elements())[:5]
    assert not missing and not extra, f"missing {missing}\nextra {extra}"
    return len(got)
