"""Compare a job's rows with a DuckDB statement over the same raw tables."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

RAW_TABLES = ("user_events", "raw_tracks", "user_profiles", "api_responses", "run_dates", "landing_log")


def normalise(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, decimal.Decimal):
        return int(value) if value == value.to_integral_value() else float(value)
    if hasattr(value, "asDict"):
        return tuple(normalise(v) for v in value)
    return value


def duckdb_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return [tuple(normalise(v) for v in row) for row in con.execute(sql).fetchall()]


def spark_rows(df) -> list[tuple]:
    return [tuple(normalise(v) for v in row) for row in df.collect()]


def diff(ours: list[tuple], expected: list[tuple], limit: int = 5) -> str:
    a, b = Counter(ours), Counter(expected)
    if a == b:
        return ""
    extra = list((a - b).items())[:limit]
    missing = list((b - a).items())[:limit]
    return (f"{len(ours)} rows vs {len(expected)} expected; "
            f"unexpected {extra}; missing {missing}")
