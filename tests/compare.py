"""Comparison of a Spark result with rows computed by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["shop_actions", "products", "product_comments", "shoppers", "start_logs",
          "contact_logs", "app_usage", "device_signups", "app_catalog", "device_labels",
          "search_log", "doc_ratings", "documents", "labels", "pages", "embeddings"]


def duck(base: str, sql: str):
    """Run ``sql`` in DuckDB with every table of ``base`` registered as a view."""
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {t} as select * from read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def canon(v, digits: int = 6):
    """A hashable, engine-neutral form of a value: floats to 6 significant digits, dates and
    times to ISO text, lists/structs/maps recursively."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, int):
        return float(v) if abs(v) < 2 ** 53 else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((canon(k), canon(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):  # DuckDB gives structs as dictionaries
        return canon(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def rows_of_spark(df):
    return [tuple(canon(x) for x in r) for r in df.collect()]


def rows_of_duck(rows):
    return [tuple(canon(x) for x in r) for r in rows]


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    a, b = Counter(spark_rows), Counter(duck_rows)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    if not only_a and not only_b:
        return ""
    return (f"spark={len(spark_rows)} duckdb={len(duck_rows)}\n only spark: {only_a}\n"
            f" only duckdb: {only_b}")


def assert_matches(df, base: str, sql: str) -> None:
    cols, rows = duck(base, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    problem = diff(rows_of_spark(df), rows_of_duck(rows))
    assert not problem, problem
