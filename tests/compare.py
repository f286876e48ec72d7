"""Helpers: run reference SQL in DuckDB over the same Parquet tables and compare with a Spark result."""

from __future__ import annotations

import datetime as dt
import math
import os
from pathlib import Path

import duckdb

from tickerlens.operators.reference_sql import reference_sql


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for p in sorted(Path(tables_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW \"{p.stem}\" AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "is_integer") and not isinstance(v, float):
        return float(v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{v:.4f}"))
        else:
            out.append((2, repr(v)))
    return out


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, int) and isinstance(b, int):
        return a == b
    return a == b


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def sql_rows(tables_dir: str, name: str) -> tuple[list[str], list[tuple]]:
    con = duck(tables_dir)
    cur = con.execute(reference_sql(name))
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def assert_same_rows(spark_df, tables_dir: str, sql_name: str, ignore: tuple[str, ...] = ()) -> None:
    """Multiset equality of the Spark result and the reference SQL, column names included."""
    cols, expected = sql_rows(tables_dir, sql_name)
    assert spark_df.columns == cols, f"columns differ: {spark_df.columns} vs {cols}"
    keep = [i for i, c in enumerate(cols) if c not in ignore]
    got = sorted((tuple(r[i] for i in keep) for r in rows_of(spark_df)), key=_sort_key)
    exp = sorted((tuple(r[i] for i in keep) for r in expected), key=_sort_key)
    assert len(got) == len(exp), f"{sql_name}: {len(got)} rows vs {len(exp)} expected"
    for g, e in zip(got, exp):
        assert len(g) == len(e) and all(_same(x, y) for x, y in zip(g, e)), f"{sql_name}: {g} != {e}"
