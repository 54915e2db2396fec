"""Result comparison for tests: Spark DataFrames against DuckDB statements or pandas
frames, ignoring row order, with a relative tolerance on doubles."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("ticks", "quote_fetches", "stats_messages", "zscore_messages", "stream_progress")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (pd.Timestamp, np.datetime64)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.value // 1000
    if hasattr(v, "isoformat") and hasattr(v, "year"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.value // 1000
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if v is pd.NaT:
        return None
    return v


def _close(a, b, rel=1e-6, abs_=1e-9) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_pandas(pdf: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in pdf.itertuples(index=False, name=None)]


def _sort_key(row):
    return tuple((x is None, repr(x) if isinstance(x, float) else str(x)) for x in row)


def assert_same_rows(got: list[tuple], want: list[tuple], key_len: int, rel=1e-6):
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got = sorted(got, key=lambda r: _sort_key(r[:key_len]))
    want = sorted(want, key=lambda r: _sort_key(r[:key_len]))
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w, rel)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"


def assert_matches_sql(df, sql: str, tables_dir: str, key: list[str], rel=1e-6):
    con = duck(tables_dir)
    want_pdf = con.execute(sql).df()
    cols = df.columns
    assert sorted(cols) == sorted(want_pdf.columns), (cols, list(want_pdf.columns))
    order = key + [c for c in cols if c not in key]
    got = rows_of_spark(df.select(*order))
    want = rows_of_pandas(want_pdf[order])
    assert_same_rows(got, want, len(key), rel)
