"""Helpers to compare a Spark result with a DuckDB reference result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pandas as pd

TABLES = ["shop_orders", "order_details", "order_skus", "order_profit", "profit_ledger", "warehouses", "accounts",
          "products", "stock_levels", "stock_snapshots", "audit_requests", "registrations", "sku_risks"]


def duckdb_views(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6) + 0.0
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return bool(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(records, columns) -> list[tuple]:
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def sort_key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def compare(spark_df, con, sql: str, float_tol: float = 1e-6) -> tuple[bool, str]:
    """True when the Spark result and the SQL result hold the same rows (columns by name, any order)."""
    spark_rows = [r.asDict() for r in spark_df.collect()]
    cols = spark_df.columns
    ref = con.execute(sql)
    ref_cols = [d[0] for d in ref.description]
    if sorted(ref_cols) != sorted(cols):
        return False, f"columns differ: spark={cols} sql={ref_cols}"
    ref_rows = [dict(zip(ref_cols, r)) for r in ref.fetchall()]
    a = sorted(rows_of(spark_rows, cols), key=sort_key)
    b = sorted(rows_of(ref_rows, cols), key=sort_key)
    if len(a) != len(b):
        return False, f"row counts differ: spark={len(a)} sql={len(b)}"
    for x, y in zip(a, b):
        for c, u, v in zip(cols, x, y):
            if isinstance(u, float) and isinstance(v, float):
                if abs(u - v) > float_tol * max(1.0, abs(u), abs(v)):
                    return False, f"column {c}: {u} != {v} in {x} vs {y}"
            elif isinstance(u, float) or isinstance(v, float):
                if u is None or v is None or abs(float(u) - float(v)) > float_tol * max(1.0, abs(float(u))):
                    return False, f"column {c}: {u!r} != {v!r} in {x} vs {y}"
            elif u != v:
                return False, f"column {c}: {u!r} != {v!r} in {x} vs {y}"
    return True, f"{len(a)} rows match"
