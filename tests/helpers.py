"""Comparison helpers: Spark results against DuckDB statements over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("store_customers", "catalog_products", "store_orders", "order_lines",
          "invoice_lines", "audited_invoice_lines", "subscriber_accounts", "contact_messages")


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else v.normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def rows_of_spark(df, places: int = 6):
    return sorted((tuple(_norm(v, places) for v in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql: str, places: int = 6):
    return sorted((tuple(_norm(v, places) for v in r) for r in con.sql(sql).fetchall()), key=repr)


def assert_same_rows(df, con, sql: str, places: int = 6):
    got = rows_of_spark(df, places)
    want = rows_of_duck(con, sql, places)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
