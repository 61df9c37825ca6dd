"""Compare a Spark DataFrame with the result of a SQL statement run on DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

SOURCE_TABLES = ["aw_subcategory", "aw_product", "aw_inventory", "aw_order_header", "aw_order_detail",
                 "nw_categories", "nw_products", "nw_orders", "nw_order_details", "ac_product",
                 "ac_sales_order", "ac_sales_order_item",
                 "aw_customer", "aw_person", "flat_customer", "flat_employee"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duckdb_rows(sql: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return round(float(v), 4)
    if isinstance(v, float):
        if math.isinf(v) or math.isnan(v):
            return str(v)
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalised(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same(df, sql: str, source_dir: str, columns: list[str] | None = None) -> None:
    cols, expected = duckdb_rows(sql, source_dir)
    columns = columns or cols
    got = [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]
    exp_idx = [cols.index(c) for c in columns]
    expected = [tuple(r[i] for i in exp_idx) for r in expected]
    g, e = normalised(got), normalised(expected)
    if g != e:
        missing = [r for r in e if r not in set(g)][:5]
        extra = [r for r in g if r not in set(e)][:5]
        raise AssertionError(f"{len(g)} rows vs {len(e)} expected; missing {missing}; extra {extra}")
