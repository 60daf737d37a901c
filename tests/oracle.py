"""Compare a Spark result with DuckDB running the job's reference SQL."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("shop_orders", "order_lines", "order_payments", "buyers", "products", "category_names",
          "sellers", "order_reviews", "geolocation", "landing_files")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (3, f"{v:.9g}")
    if isinstance(v, Decimal):
        return (3, f"{float(v):.9g}") if v == v.to_integral_value() and abs(v) > 10**15 else (3, str(v.normalize() if v != 0 else Decimal(0)))
    if isinstance(v, int):
        return (3, str(Decimal(v)))
    if isinstance(v, dt.datetime):
        return (4, v.isoformat())
    return (5, str(v))


def normalized(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in row) for row in rows)


def assert_same(spark_df, folder: str, sql: str) -> None:
    names, expected = duckdb_rows(folder, sql)
    assert spark_df.columns == names, f"columns differ: {spark_df.columns} vs {names}"
    got = normalized(tuple(r) for r in spark_df.collect())
    want = normalized(expected)
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    for i, (a, b) in enumerate(zip(got, want)):
        assert a == b, f"row {i} differs:\n spark  {a}\n duckdb {b}"
