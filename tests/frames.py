"""Comparing query results as multisets of rows, with a tolerance for floating-point columns."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLE_NAMES = ("documents", "ngram_lines", "stop_terms", "saved_stages", "step_log")


def duckdb_result(tables_dir: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with the raw tables of ``tables_dir`` registered as views."""
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con.execute(sql).df()


def _is_float(series: pd.Series) -> bool:
    return pd.api.types.is_float_dtype(series)


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if hasattr(v, "item"):
        v = v.item()
    return v


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    a, b = float(a), float(b)
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    if math.isinf(a) or math.isinf(b):
        return a == b
    return abs(a - b) <= max(abs_, rel * max(abs(a), abs(b)))


def compare(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-6, abs_: float = 1e-6) -> list[str]:
    """Differences between two results as text lines; empty when they hold the same rows."""
    problems: list[str] = []
    if list(actual.columns) != list(expected.columns):
        return [f"columns differ: {list(actual.columns)} != {list(expected.columns)}"]
    if len(actual) != len(expected):
        problems.append(f"row counts differ: {len(actual)} != {len(expected)}")
    floats = [c for c in expected.columns if _is_float(expected[c]) or _is_float(actual[c])]
    keys = [c for c in expected.columns if c not in floats]

    def keyed(df: pd.DataFrame) -> list[tuple]:
        rows = []
        for rec in df.astype(object).itertuples(index=False):
            rec = [_norm(v) for v in rec]
            rec = [float(v) if c in floats and v is not None else v for c, v in zip(df.columns, rec)]
            k = tuple((v is None, str(type(v).__name__), v if v is not None else 0) for c, v in zip(df.columns, rec) if c in keys)
            f = tuple(rec[df.columns.get_loc(c)] for c in floats)
            rows.append((k, f, rec))
        rows.sort(key=lambda r: (r[0], tuple((x is None, round(float(x), 4) if x is not None and not math.isnan(float(x)) and not math.isinf(float(x)) else str(x)) for x in r[1])))
        return rows

    a_rows, e_rows = keyed(actual), keyed(expected)
    shown = 0
    for (ak, af, arec), (ek, ef, erec) in zip(a_rows, e_rows):
        same = ak == ek and all(_close(x, y, rel, abs_) for x, y in zip(af, ef))
        if not same:
            problems.append(f"row differs: {arec} != {erec}")
            shown += 1
            if shown >= 5:
                break
    return problems
