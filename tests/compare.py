"""Compare a Spark result with the same query run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import datetime as dt

import duckdb
import pandas as pd


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df[columns].itertuples(index=False, name=None)]


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, duck_df: pd.DataFrame, keys: list[str], rel: float = 1e-9, abs_: float = 1e-9, exempt=None):
    """Same columns, same keys and values equal within tolerance; ``exempt`` lists (column, allowed gap) pairs."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(duck_df.columns), (list(got.columns), list(duck_df.columns))
    cols = list(got.columns)
    assert len(got) == len(duck_df), (len(got), len(duck_df))
    ki = [cols.index(k) for k in keys]

    def keyed(rows):
        out = {}
        for r in rows:
            out.setdefault(tuple(r[i] for i in ki), []).append(r)
        return out

    g, e = keyed(rows_of(got, cols)), keyed(rows_of(duck_df, cols))
    assert set(g) == set(e), (sorted(set(g) - set(e), key=str)[:5], sorted(set(e) - set(g), key=str)[:5])
    gaps = dict(exempt or [])
    bad = []
    for k, grows in g.items():
        erows = e[k]
        assert len(grows) == len(erows), k
        for gr, er in zip(sorted(grows, key=str), sorted(erows, key=str)):
            for c, a, b in zip(cols, gr, er):
                if c in gaps and a is not None and b is not None:
                    if abs(float(a) - float(b)) > gaps[c] + 1e-9:
                        bad.append((k, c, a, b))
                elif not _close(a, b, rel, abs_):
                    bad.append((k, c, a, b))
    assert not bad, bad[:10]
