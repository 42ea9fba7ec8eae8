"""Multiset comparison of a Spark result with an expected pandas frame."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pandas as pd

from lossrun.schemas import SOURCES


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (decimal.Decimal,)):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.date()
    if isinstance(v, dt.datetime):
        return v.date()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    return [tuple(_norm(v) for v in rec) for rec in df[list(columns)].itertuples(index=False, name=None)]


def _sort_key(row):
    return tuple((0, "") if v is None else (1, round(v, 3) if isinstance(v, float) else v) for v in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, columns=None, rel=1e-9, abs_tol=1e-6):
    columns = list(columns or expected.columns)
    assert list(actual.columns)[: len(columns)] == columns or set(columns) <= set(actual.columns)
    a = sorted(rows_of(actual, columns), key=_sort_key)
    e = sorted(rows_of(expected, columns), key=_sort_key)
    assert len(a) == len(e), f"row count {len(a)} != expected {len(e)}"
    for i, (ra, re_) in enumerate(zip(a, e)):
        for c, x, y in zip(columns, ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None and math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol), (
                    f"row {i} column {c}: {x!r} != {y!r}\n{ra}\n{re_}"
                )
            else:
                assert x == y, f"row {i} column {c}: {x!r} != {y!r}\n{ra}\n{re_}"


def duckdb_result(source_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in SOURCES:
        con.execute(f"create view {name} as select * from read_parquet('{source_dir}/{name}.parquet')")
    return con.execute(sql).df()
