"""Default parameters derived from the tables.

When a run is not given a day, it uses the latest day present in the table
it reports on. Each default is a single aggregate over one column, so the
scan reads that column only. A table without dates yields NO_DAY, a day
before any data, so the run selects nothing and returns an empty result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


NO_DAY = dt.date(1, 1, 1)


def latest(df: DataFrame, column: str) -> dt.date:
    return df.select(F.max(F.to_date(F.col(column))).alias("d")).first()["d"] or NO_DAY


def earliest(df: DataFrame, column: str) -> dt.date:
    return df.select(F.min(F.to_date(F.col(column))).alias("d")).first()["d"] or NO_DAY


def quarter_start(d: dt.date) -> dt.date:
    return dt.date(d.year, 3 * ((d.month - 1) // 3) + 1, 1)


def span(df: DataFrame, column: str) -> tuple[dt.date, dt.date]:
    """Earliest and latest day of a column, in one pass."""
    r = df.select(F.min(F.to_date(F.col(column))).alias("a"), F.max(F.to_date(F.col(column))).alias("b")).first()
    return r["a"] or NO_DAY, r["b"] or NO_DAY

