"""Helpers to compare a Spark result with a DuckDB reference result as bags of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from support import FLEET_TABLES


def duck(base: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FLEET_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def norm(v, digits=6):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        if f == 0:
            return 0.0
        return float(f"{f:.{digits}g}")
    if isinstance(v, int):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    return v


def bag(rows, digits=6):
    return Counter(tuple(norm(v, digits) for v in r) for r in rows)


def assert_same(spark_df, base, sql, digits=6):
    cols, expected = duck(base, sql)
    got = spark_df.select(*cols).collect()
    g, e = bag(got, digits), bag(expected, digits)
    missing = e - g
    extra = g - e
    assert not missing and not extra, (
        f"{sum(missing.values())} expected rows missing, {sum(extra.values())} unexpected rows; "
        f"missing e.g. {list(missing)[:3]}; unexpected e.g. {list(extra)[:3]}"
    )
