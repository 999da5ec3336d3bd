"""Run reference SQL in DuckDB over a folder of Parquet tables and compare rows."""

from __future__ import annotations

import math
import os

import duckdb


def duckdb_rows(sql: str, data_dir: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in sorted(os.listdir(data_dir)):
        if name.endswith(".parquet"):
            table = name[: -len(".parquet")]
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{name}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def assert_exactly_same_rows(spark_df, sql: str, data_dir: str) -> None:
    """Rows equal value for value (doubles included), in any order."""
    def canon(rows):
        return sorted((tuple(tuple(x) if isinstance(x, list) else
                             (x.replace(tzinfo=None) if getattr(x, "tzinfo", None) else x) for x in r)
                       for r in rows), key=_key)
    assert canon(tuple(r) for r in spark_df.collect()) == canon(duckdb_rows(sql, data_dir))


def assert_same_rows(spark_df, sql: str, data_dir: str, tol: float = 1e-6) -> None:
    got = normalise(tuple(r) for r in spark_df.collect())
    want = normalise(duckdb_rows(sql, data_dir))
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w), (g, w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=tol, abs_tol=tol), (g, w)
            else:
                assert a == b, (g, w)
