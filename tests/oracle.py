"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

import datetime
import decimal
import glob
import math
import os

import duckdb


def duck(lake_dir, sql):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(lake_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, repr(type(x)), repr(x)) for x in row)


def rows_of(df, columns=None):
    columns = columns or df.columns
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def assert_matches(df, lake_dir, sql, columns=None, ignore=()):
    """Same multiset of rows (floats to 9 places); ``ignore`` drops columns."""
    cols, expected = duck(lake_dir, sql)
    columns = [c for c in (columns or cols) if c not in ignore]
    idx = [cols.index(c) for c in columns]
    exp = sorted((tuple(_norm(r[i]) for i in idx) for r in expected), key=_key)
    got = sorted(rows_of(df, columns), key=_key)
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    for g, e in zip(got, exp):
        assert g == e, f"row {g} != expected {e}"
