"""Comparison of Spark query results with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = (
    "listing_landed", "listing_runs", "bike_feed", "station_status_feed", "station_info_feed",
    "pricing_plan_feed", "vehicle_type_feed",
)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True))
    return v


def as_bag(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def compare(spark_df, tables_dir: str, sql: str) -> tuple[bool, str]:
    """Compare a Spark DataFrame with the SQL result as bags of rows, columns by name."""
    cols, expected = duckdb_rows(tables_dir, sql)
    got_cols = spark_df.columns
    if [c.lower() for c in cols] != [c.lower() for c in got_cols]:
        return False, f"columns differ: spark {got_cols} sql {cols}"
    got = as_bag(spark_df.collect())
    want = as_bag(expected)
    if got == want:
        return True, ""
    extra = list((got - want).items())[:3]
    missing = list((want - got).items())[:3]
    return False, f"{sum(got.values())} rows vs {sum(want.values())}; only spark: {extra}; only sql: {missing}"
