"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "fact_reseller_sales", "fact_internet_sales", "fact_call_center", "fact_product_inventory",
    "fact_survey_response", "dim_customer",
    "dim_product", "dim_product_subcategory", "dim_product_category", "dim_geography",
    "dim_reseller", "dim_employee", "dim_promotion", "dim_date", "nation", "region",
]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (2, f"{v:.6g}")
    if isinstance(v, decimal.Decimal):
        return (2, str(int(v)) if v == v.to_integral_value() else format(v.normalize(), "f"))
    if isinstance(v, int):
        return (2, str(v))
    if isinstance(v, dt.datetime):
        return (3, v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return (3, dt.datetime(v.year, v.month, v.day).isoformat())
    if isinstance(v, (list, tuple)):
        return (4, str([_norm(x) for x in v]))
    if isinstance(v, (bytes, bytearray)):
        return (5, bytes(v).hex())
    return (6, str(v))


def exact_decimal_rows(rows):
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def assert_same(spark_df, con, sql: str, columns=None):
    cols = columns or spark_df.columns
    got = [tuple(r[c] for c in cols) for r in spark_df.select(*cols).collect()]
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want_rows = res.fetchall()
    idx = [names.index(c) for c in cols]
    want = [tuple(r[i] for i in idx) for r in want_rows]
    g, w = exact_decimal_rows(got), exact_decimal_rows(want)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    if g != w:
        diff_g = [r for r in g if r not in w][:5]
        diff_w = [r for r in w if r not in g][:5]
        raise AssertionError(f"rows differ; spark-only {diff_g}; sql-only {diff_w}")
