"""Order-insensitive comparison of a Spark result with DuckDB SQL over the
same Parquet tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = (
    "profit_lots", "unmatched_sales", "manual_purchases", "tax_rates", "period_locks", "client_master",
    "branches", "trade_book", "daily_tax_summary", "journal_book",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


def norm(v):
    if isinstance(v, Decimal):
        return ("d", v.normalize() if v != 0 else Decimal(0))
    if isinstance(v, float):
        return ("f", round(v, 9))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("d", Decimal(v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("t", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(norm(x) for x in v))
    return ("s", v)


def rows_of_spark(df, columns: list[str]) -> Counter:
    return Counter(tuple(norm(r[c]) for c in columns) for r in df.select(*columns).collect())


def rows_of_sql(con, sql: str) -> tuple[list[str], Counter]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, Counter(tuple(norm(v) for v in row) for row in res.fetchall())


def diff(df, con, sql: str) -> tuple[list[str], Counter, Counter]:
    """Columns and rows only in Spark, rows only in SQL."""
    cols, expected = rows_of_sql(con, sql)
    missing = [c for c in cols if c not in df.columns]
    assert not missing, f"columns {missing} absent from the result {df.columns}"
    got = rows_of_spark(df, cols)
    return cols, got - expected, expected - got
