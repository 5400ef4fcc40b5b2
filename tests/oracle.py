"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os
import re

import duckdb
import numpy as np
import pandas as pd


def duckdb_over(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in sorted(os.listdir(tables_dir)):
        if name.endswith(".parquet"):
            view = name[: -len(".parquet")]
            if re.search(rf"\b{view}\b", sql):
                con.execute(f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, name)}')")
    return con.execute(sql).df()


def _micros(t: pd.Series) -> list:
    t = pd.to_datetime(t)
    if getattr(t.dt, "tz", None) is not None:
        t = t.dt.tz_convert("UTC").dt.tz_localize(None)
    t = t.astype("datetime64[us]")
    ints = t.astype("int64").tolist()
    return [None if missing else v for v, missing in zip(ints, t.isna().tolist())]


def _normalise(df: pd.DataFrame) -> list[list]:
    columns = []
    for c in df.columns:
        s = df[c]
        non_null = s.dropna()
        if pd.api.types.is_datetime64_any_dtype(s) or (
            s.dtype == object and len(non_null) and hasattr(non_null.iloc[0], "isoformat")
        ):
            columns.append(_micros(s))
        else:
            columns.append([None if (v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NA) else v
                            for v in s.astype("object").tolist()])
    return [list(r) for r in zip(*columns)] if columns else []


def _sort_key(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return (0, "")
    if isinstance(v, (int, float, np.integer, np.floating)):
        return (1, round(float(v), 6))
    return (2, str(v))


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9):
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a = _normalise(actual)
    e = _normalise(expected)
    a.sort(key=lambda r: [_sort_key(v) for v in r])
    e.sort(key=lambda r: [_sort_key(v) for v in r])
    for i, (ra, re_) in enumerate(zip(a, e)):
        for c, va, ve in zip(actual.columns, ra, re_):
            if va is None or ve is None:
                assert va is None and ve is None, f"row {i} column {c}: {va!r} != {ve!r}"
            elif isinstance(ve, (float, np.floating)) or isinstance(va, (float, np.floating)):
                assert math.isclose(float(va), float(ve), rel_tol=rel, abs_tol=abs_tol), f"row {i} column {c}: {va} != {ve}"
            elif isinstance(ve, (bool, np.bool_)) or isinstance(va, (bool, np.bool_)):
                assert bool(va) == bool(ve), f"row {i} column {c}: {va} != {ve}"
            else:
                assert va == ve, f"row {i} column {c}: {va!r} != {ve!r}"


def check_against_sql(df, tables_dir: str, sql: str, **tol):
    actual = df.toPandas()
    expected = duckdb_over(tables_dir, sql)
    assert_same_rows(actual, expected, **tol)
    return actual
