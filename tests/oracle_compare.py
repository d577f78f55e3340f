"""Compare a Spark result with a DuckDB statement over the same parquet tables, as bags of rows."""

import datetime as dt
import math
import os

import duckdb

TABLES = ("transactions", "products", "product_attributes", "merch_hierarchy", "fiscal_calendar", "receipts",
          "inventory", "price_history", "stores", "store_members", "similar_members", "similar_stores")


def connect(root: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, bool) or v is None or isinstance(v, (int, str, dt.date)):
        return v
    return v


def _key(row):
    return tuple((v is None, str(type(v)), _norm(v) if not isinstance(v, float) else round(v, 6)) for v in row)


def assert_same_bag(spark_df, con, sql: str, rel: float = 1e-9):
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    want = [tuple(r) for r in res.fetchall()]
    got = [tuple(r[c] for c in cols) for r in spark_df.select(*cols).collect()]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        for c, a, b in zip(cols, g, w):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None, (c, g, w)
                assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9), (c, g, w)
            else:
                assert a == b, (c, g, w)
