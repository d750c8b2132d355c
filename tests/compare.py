"""Multiset comparison of Spark results with the same rule written as DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["listings", "listing_updates", "municipalities", "pop_density"]


def duck(base: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, round(v, 6))
    if isinstance(v, bool):
        return (3, int(v))
    if isinstance(v, int):
        return (2, float(v))
    if isinstance(v, (dt.date, dt.datetime)):
        return (4, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (5, tuple(_norm(x) for x in v))
    return (6, str(v))


def canon(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def assert_same(spark_rows, duck_rows, label: str = "") -> None:
    a, b = canon(spark_rows), canon(duck_rows)
    assert len(a) == len(b), f"{label}: {len(a)} rows from Spark, {len(b)} from the expected rows"
    for x, y in zip(a, b):
        assert x == y, f"{label}: first difference\n spark: {x}\n sql:   {y}"
