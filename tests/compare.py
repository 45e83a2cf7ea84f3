"""Compare a Spark result with a DuckDB query over the same Parquet tables, as bags of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["shop_sales", "bundle", "bundle_item", "bundle_distributor", "bundle_archive", "breakout_requests"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), x if x is not None else 0) for x in row)


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def _close(a, b):
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=1e-6)
    return a == b


def assert_same_bag(spark_rows, duck_rows, columns=None):
    assert len(spark_rows) == len(duck_rows), f"row counts differ: spark {len(spark_rows)} duckdb {len(duck_rows)}"
    a = sorted(spark_rows, key=_key)
    b = sorted(duck_rows, key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        assert len(x) == len(y), f"column counts differ: {len(x)} vs {len(y)}"
        for j, (u, v) in enumerate(zip(x, y)):
            name = columns[j] if columns else j
            assert _close(u, v), f"row {i} column {name}: spark {u!r} duckdb {v!r}\nspark {x}\nduckdb {y}"
