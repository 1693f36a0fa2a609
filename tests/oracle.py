"""Compare a Spark result with reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "municipalities", "data_sources", "case_reports", "disease_feed", "station_lines", "weather_payloads",
    "weather_observations", "catalog_responses", "weekly_cases", "weekly_weather",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def normalize(rows, digits: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str, digits: int = 6) -> tuple[bool, str]:
    """Return (equal, message): same column names, same rows in any order."""
    res = con.execute(sql)
    duck_cols = [d[0] for d in res.description]
    duck_rows = normalize(res.fetchall(), digits)
    spark_rows = normalize([tuple(r) for r in spark_df.collect()], digits)
    if list(spark_df.columns) != duck_cols:
        return False, f"columns differ: {spark_df.columns} vs {duck_cols}"
    if spark_rows == duck_rows:
        return True, f"{len(spark_rows)} rows equal"
    duck_set, spark_set = set(duck_rows), set(spark_rows)
    only_s = [r for r in spark_rows if r not in duck_set][:3]
    only_d = [r for r in duck_rows if r not in spark_set][:3]
    return False, f"{len(spark_rows)} vs {len(duck_rows)} rows; spark-only {only_s}; sql-only {only_d}"
