"""Comparison helpers: Spark results against DuckDB reference SQL or expected rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ["fact_sales", "dim_customer", "dim_product", "dim_region", "dim_channel",
          "customer_updates", "later_customer_updates", "region_updates", "channel_names", "catalog_items",
          "catalog_brands", "name_parts"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm_value(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 9)
    if isinstance(v, Decimal):
        return Decimal(v).quantize(Decimal("0.01")) if v == v.quantize(Decimal("0.01")) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df):
    return [tuple(norm_value(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(norm_value(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same(actual, expected, ordered=False, rel=1e-9):
    assert len(actual) == len(expected), f"{len(actual)} rows != {len(expected)} expected"
    if not ordered:
        actual = sorted(actual, key=_key)
        expected = sorted(expected, key=_key)
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e), f"row {i}: width {len(a)} != {len(e)}"
        for j, (x, y) in enumerate(zip(a, e)):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-12), f"row {i} col {j}: {x} != {y}"
            else:
                assert x == y, f"row {i} col {j}: {x!r} != {y!r}\n{a}\n{e}"
