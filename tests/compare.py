"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("order_feed", "customer_feed", "product_feed", "landing_csv", "load_batches",
          "check_rules")


def data_dir(scale: str) -> str:
    """Folder of one scale inside TEST_DATA_DIR (sf0.001, sf0.01, sf0.1, odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (decimal.Decimal, float)):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows, columns=None):
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: repr(r))


def spark_rows(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return normalized([tuple(r[c] for c in cols) for r in df.select(*cols).collect()]), cols


def duck_rows(con, sql, drop=()):
    rel = con.sql(sql)
    cols = [c for c in rel.columns if c not in drop]
    rows = rel.fetchall()
    idx = [rel.columns.index(c) for c in cols]
    return normalized([tuple(r[i] for i in idx) for r in rows]), cols


def assert_same(df, con, sql, drop=()):
    got, gcols = spark_rows(df, drop)
    want, wcols = duck_rows(con, sql, drop)
    assert gcols == wcols, (gcols, wcols)
    if got != want:
        gs, ws = set(got), set(want)
        missing = [r for r in want if r not in gs][:5]
        extra = [r for r in got if r not in ws][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; missing {missing}; extra {extra}")
