"""Helpers that run a DuckDB statement over the source tables and compare
its rows with a Spark DataFrame."""

from __future__ import annotations

import glob
import datetime as dt
import math
import os

import duckdb
import pandas as pd


def data_dir(name: str) -> str:
    """A folder of source tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1, odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duckdb_rows(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (pd.Timestamp, dt.date)):
        return pd.Timestamp(v).tz_localize(None).isoformat() if pd.Timestamp(v).tzinfo else \
            pd.Timestamp(v).isoformat()
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-4)
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, key: list[str], rel: float = 1e-5,
                     ignore: tuple[str, ...] = ()) -> None:
    got = spark_df.toPandas()
    columns = [c for c in got.columns if c not in ignore]
    missing = [c for c in columns if c not in expected.columns]
    assert not missing, f"expected rows lack columns {missing}"
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    keyed_got = {tuple(_norm(v) for v in k): r for k, r in
                 zip(got[key].itertuples(index=False, name=None), rows_of(got, columns))}
    assert len(keyed_got) == len(got), "duplicate keys in result"
    for k, r in zip(expected[key].itertuples(index=False, name=None), rows_of(expected, columns)):
        kk = tuple(_norm(v) for v in k)
        assert kk in keyed_got, f"missing key {kk}"
        g = keyed_got[kk]
        for c, a, b in zip(columns, g, r):
            assert _same(a, b, rel), f"key {kk} column {c}: {a!r} != {b!r}"
