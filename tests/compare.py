"""Comparing Spark results with DuckDB results of reference SQL, as multisets of rows."""

from __future__ import annotations

import datetime
import decimal
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame, Row

TABLES = ["ratings", "movies", "genres", "game_orders", "rating_lines", "order_lines"]


def plain(value):
    """A hashable, engine-neutral form of one value."""
    if isinstance(value, Row):
        return tuple(plain(v) for v in value)
    if isinstance(value, dict):
        return tuple(plain(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(plain(v) for v in value)
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return int(value) if value == int(value) else round(float(value), 9)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, datetime.datetime):
        return value.isoformat()
    if isinstance(value, datetime.date):
        return value.isoformat()
    return value


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    for t in TABLES:
        if os.path.exists(f"{data_dir}/{t}.parquet"):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, Counter(tuple(plain(v) for v in row) for row in cur.fetchall())


def spark_rows(df: DataFrame) -> tuple[list[str], Counter]:
    return df.columns, Counter(tuple(plain(v) for v in row) for row in df.collect())


def assert_same(df: DataFrame, data_dir: str, sql: str) -> None:
    got_names, got = spark_rows(df)
    want_names, want = duck_rows(data_dir, sql)
    assert got_names == want_names, f"columns {got_names} != {want_names}"
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} unexpected, e.g. {list(extra)[:3]}"
    )
