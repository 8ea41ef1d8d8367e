"""Helpers shared by the tests: DuckDB views over the shop tables and result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import importlib.resources
import math
import os

import duckdb

SHOP_TABLES = [
    "products", "accounts", "shop_orders", "order_items", "checkouts",
    "payment_notifications", "gateway_results", "order_actions", "product_changes",
    "account_changes", "cart_events", "request_log", "payment_callbacks", "order_lookups",
]


def data_dir(scale: str) -> str:
    """Folder of one scale (`sf0.01`, `odd`, ...) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def expected_sql(name: str) -> str:
    return (importlib.resources.files("tokodata.operators") / "sql" / f"{name}.sql").read_text()


def duck(location: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in SHOP_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{location}/{t}.parquet')")
    return con


def norm(v):
    """Comparable form of a value from Spark or DuckDB."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (int, str, dt.date, dt.datetime)):
        return v
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def sort_key(row):
    return tuple((x is None, repr(x)) for x in row)


def rows_of(df) -> tuple[list[str], list[tuple]]:
    return df.columns, sorted((norm(tuple(r)) for r in df.collect()), key=sort_key)


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, sorted((norm(tuple(r)) for r in rel.fetchall()), key=sort_key)


def assert_same(spark_df, con, sql: str) -> None:
    cols, got = rows_of(spark_df)
    ref_cols, want = duck_rows(con, sql)
    assert cols == ref_cols, f"columns differ: {cols} vs {ref_cols}"
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first differing row:\n  spark:  {g}\n  duckdb: {w}"
