"""Order-insensitive comparison of a Spark result with a DuckDB query."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb



def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, Decimal):
        return str(v.quantize(Decimal("0.01")))
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def duck_rows(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(base_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rel.fetchall()


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, sql: str, base_dir: str) -> int:
    """Same column names and the same multiset of rows; returns the row count."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(sql, base_dir)
    assert s_cols == d_cols, f"columns differ:\n{s_cols}\n{d_cols}"
    a = Counter(tuple(_norm(v) for v in r) for r in s_rows)
    b = Counter(tuple(_norm(v) for v in r) for r in d_rows)
    if a != b:
        only_s = list((a - b).elements())[:5]
        only_d = list((b - a).elements())[:5]
        raise AssertionError(
            f"rows differ: spark {len(s_rows)} duckdb {len(d_rows)}\n"
            f"only in spark: {only_s}\nonly in duckdb: {only_d}"
        )
    return len(s_rows)
