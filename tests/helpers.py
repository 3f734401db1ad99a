"""Comparison helpers: DuckDB views over the exports and order-insensitive result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "users",
    "categories",
    "feeds",
    "icons",
    "feed_icons",
    "entries",
    "entry_changes",
    "entry_deletions",
    "fresh_entries",
    "user_signups",
    "site_files",
    "bucket_objects",
)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalize(value):
    """A comparable, hashable form of a collected value (Spark or DuckDB)."""
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, decimal.Decimal):
        return int(value) if value == value.to_integral_value() else float(value)
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if isinstance(value, bool):
        return value
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def rows_of_spark(df) -> list[tuple]:
    return [normalize(r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [normalize(r) for r in con.execute(sql).fetchall()]


def duck_columns(con, sql: str) -> list[str]:
    return [d[0] for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]


def same_rows(left: list[tuple], right: list[tuple]) -> tuple[bool, str]:
    """Multiset equality, with a short report of the first differences."""
    key = repr
    a, b = sorted(left, key=key), sorted(right, key=key)
    if a == b:
        return True, ""
    from collections import Counter

    ca, cb = Counter(map(key, a)), Counter(map(key, b))
    only_a = list((ca - cb).elements())[:3]
    only_b = list((cb - ca).elements())[:3]
    return False, f"{len(a)} vs {len(b)} rows\nonly in result: {only_a}\nonly in reference: {only_b}"
