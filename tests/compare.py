"""Helpers to compare a Spark result with a DuckDB reference query."""

import datetime as dt
import math
import os

import duckdb
import pandas as pd
import pyarrow as pa

TABLES = ("companies", "ticks", "quote_polls", "cursors", "tick_messages", "news_items", "feeds",
          "feed_fetches", "lexicon", "exchanges")


def duckdb_result(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows (Python values) of ``sql`` over the tables in ``base``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def duckdb_over(tables: dict, sql: str, **params) -> tuple[list[str], list[tuple]]:
    """Column names and rows of ``sql`` over Spark DataFrames, given by table name; instants without a zone."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name, df in tables.items():
        found = df.toArrow()
        con.register(name, found.cast(pa.schema(
            [f.with_type(pa.timestamp("us")) if pa.types.is_timestamp(f.type) else f for f in found.schema])))
    cur = con.execute(sql, params or None)
    return [d[0] for d in cur.description], [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, dt.date):
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_pandas(df: pd.DataFrame, cols):
    out = []
    for rec in df[cols].itertuples(index=False):
        out.append(tuple(None if (not isinstance(x, (list, tuple)) and pd.isna(x)) else _norm(x) for x in rec))
    return out


def rows_of_spark(df, cols):
    return [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) if not isinstance(x, float)
                 else (False, "float", round(x, 6)) for x in row)


def assert_same_rows(got, want, rel=1e-9, abs_tol=1e-9):
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got = sorted(got, key=_sort_key)
    want = sorted(want, key=_sort_key)
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None, (g, w)
                assert math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol), (g, w)
            else:
                assert a == b, (g, w)
