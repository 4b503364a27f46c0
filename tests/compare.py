"""Helpers that compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duck(folder: str, sql: str):
    """Run ``sql`` in DuckDB with every table of ``folder`` registered as a view; return rows and columns."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    rows = rel.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def spark_rows(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same(df, folder: str, sql: str, ordered_by: list[str] | None = None):
    """Assert the Spark DataFrame and the DuckDB query give the same columns and multiset of rows."""
    cols, rows = duck(folder, sql)
    assert df.columns == cols, (df.columns, cols)
    got = spark_rows(df)
    want = [tuple(_norm(v) for v in r) for r in rows]
    assert Counter(got) == Counter(want), _diff(got, want)
    if ordered_by:
        idx = [cols.index(c) for c in ordered_by]
        assert [tuple(r[i] for i in idx) for r in got] == [tuple(r[i] for i in idx) for r in want]


def _diff(got, want):
    g, w = Counter(got), Counter(want)
    extra = list((g - w).items())[:5]
    missing = list((w - g).items())[:5]
    return f"{len(got)} vs {len(want)} rows; extra {extra}; missing {missing}"
