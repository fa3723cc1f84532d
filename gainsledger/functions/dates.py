"""Calendar helpers. Business dates are dates; entry times are timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gainsledger.functions.codes import col


def day_of(ts: Column | str) -> Column:
    """The calendar day of a timestamp."""
    return F.to_date(col(ts))


def month_start(d: Column | str) -> Column:
    return F.trunc(col(d), "month")


def quarter_start(d: Column | str) -> Column:
    return F.trunc(col(d), "quarter")


def quarter_end(d: Column | str) -> Column:
    return F.date_sub(F.add_months(quarter_start(d), 3), 1)


def midnight(d: Column | str) -> Column:
    """A date as a timestamp at 00:00, without time zone."""
    return col(d).cast("timestamp_ntz")


def as_date(value) -> Column:
    """A Python date or ISO string as a date literal."""
    return F.lit(str(value)).cast("date")
