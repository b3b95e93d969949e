"""Row comparison between Spark results and DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "feedwatch" / "operators" / "sql"
TABLES = ["batches", "trains", "updates", "checks", "landed_files", "minute_updates"]


def normal(v):
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.10g}")
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows_of(records) -> list[tuple]:
    out = [tuple(normal(v) for v in r) for r in records]
    return sorted(out, key=repr)


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(tables_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def assert_same(spark_df, tables_dir: str, name: str):
    cols, expected = duckdb_rows(tables_dir, reference_sql(name))
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = rows_of(spark_df.collect())
    want = rows_of(expected)
    assert len(got) == len(want), (name, len(got), len(want))
    assert got == want, name
