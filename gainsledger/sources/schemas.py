"""Declared schemas of the withholding tables, as the upstream feeds deliver them."""

from __future__ import annotations

from pyspark.sql import types as T

_D2 = T.DecimalType(15, 2)
_L2 = T.DecimalType(10, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PROFIT_LOTS = _struct(
    ("trans_id", T.LongType()), ("client_id", T.LongType()), ("term", T.StringType()),
    ("buy_date", T.DateType()), ("security", T.StringType()), ("isin", T.StringType()),
    ("buy_qty", T.IntegerType()), ("buy_value", _D2), ("sale_date", T.DateType()),
    ("sale_qty", T.IntegerType()), ("sale_value", _D2), ("holding_days", T.IntegerType()),
    ("profit", _D2), ("euser", T.StringType()), ("last_updated_on", T.TimestampNTZType()),
    ("buy_expense", _D2), ("purchase_brokerage", _D2), ("purchase_service_tax", _D2),
    ("purchase_exchange_levy", _D2), ("purchase_stamp_duty", _D2), ("sale_brokerage", _D2),
    ("sale_service_tax", _D2), ("sale_exchange_levy", _D2), ("sale_stamp_duty", _D2),
    ("sell_expense", _D2), ("created_date", T.TimestampNTZType()), ("active", T.IntegerType()),
    ("description", T.StringType()),
)

UNMATCHED_SALES = _struct(
    ("trans_id", T.LongType()), ("client_id", T.LongType()), ("sale_date", T.DateType()),
    ("security", T.StringType()), ("isin", T.StringType()), ("qty", T.IntegerType()),
    ("sell_value", T.LongType()), ("profit", T.LongType()), ("other_charges", T.DecimalType(18, 3)),
    ("euser", T.StringType()), ("last_updated_on", T.TimestampNTZType()),
)

MANUAL_PURCHASES = _struct(
    ("trans_id", T.LongType()), ("client_id", T.StringType()), ("entered_at", T.TimestampNTZType()),
    ("purchase_date", T.DateType()), ("security", T.StringType()), ("isin", T.StringType()),
    ("qty", T.IntegerType()), ("value", T.LongType()), ("brokerage", _D2), ("service_tax", _D2),
    ("to_levy", _D2), ("stamp_duty", _D2), ("euser", T.StringType()),
    ("last_updated_on", T.TimestampNTZType()), ("buy_expense", _D2),
)

TAX_RATES = _struct(
    ("term", T.StringType()), ("band", T.StringType()), ("fiscal_year", T.StringType()),
    ("tax_rate", T.DecimalType(5, 2)), ("surcharge", T.DecimalType(5, 2)),
    ("cess", T.DecimalType(5, 2)), ("total_tax_rate", T.DecimalType(5, 2)),
)

PERIOD_LOCKS = _struct(
    ("lock_id", T.LongType()), ("year", T.IntegerType()), ("month", T.IntegerType()),
    ("active", T.IntegerType()),
)

CLIENT_MASTER = _struct(
    ("client_id", T.LongType()), ("name", T.StringType()), ("client_type", T.StringType()),
    ("location", T.StringType()), ("trade_code", T.StringType()), ("pan", T.StringType()),
    ("dob", T.DateType()), ("email", T.StringType()),
)

BRANCHES = _struct(("location", T.StringType()), ("email", T.StringType()), ("branch_name", T.StringType()))

TRADE_BOOK = _struct(
    ("trade_no", T.LongType()), ("client_id", T.LongType()), ("trade_date", T.TimestampNTZType()),
    ("security", T.StringType()), ("isin", T.StringType()), ("buy_sell", T.StringType()),
    ("qty", T.IntegerType()), ("rate", T.DecimalType(15, 4)), ("product", T.StringType()),
    ("series_code", T.StringType()), ("exchange", T.StringType()),
)

LEDGER_AMOUNTS = (
    "st_profit", "lt_profit", "setoff_st", "setoff_lt", "profit", "opening_st", "opening_lt",
    "adjusted_st", "adjusted_lt", "closing_st", "closing_lt", "taxable_gain", "st_tax", "lt_tax",
    "st_tax_pct", "lt_tax_pct",
)

DAILY_TAX_SUMMARY = _struct(
    ("client_id", T.LongType()), ("sale_date", T.DateType()), *[(c, _L2) for c in LEDGER_AMOUNTS]
)

JOURNAL_BOOK = _struct(
    ("trans_id", T.LongType()), ("client", T.StringType()), ("client_code", T.StringType()),
    ("trans_sale_date", T.TimestampNTZType()), ("total_tax", _L2), ("description", T.StringType()),
    ("lock", T.IntegerType()),
)

SCHEMAS: dict[str, T.StructType] = {
    "profit_lots": PROFIT_LOTS,
    "unmatched_sales": UNMATCHED_SALES,
    "manual_purchases": MANUAL_PURCHASES,
    "tax_rates": TAX_RATES,
    "period_locks": PERIOD_LOCKS,
    "client_master": CLIENT_MASTER,
    "branches": BRANCHES,
    "trade_book": TRADE_BOOK,
    "daily_tax_summary": DAILY_TAX_SUMMARY,
    "journal_book": JOURNAL_BOOK,
}

# The ledger and journal as this engine stores them: amounts widened to
# decimal(18,2) so that no day's gain overflows.
_M = T.DecimalType(18, 2)
STORED_LEDGER = _struct(("client_id", T.LongType()), ("sale_date", T.DateType()), *[(c, _M) for c in LEDGER_AMOUNTS])
STORED_JOURNAL = T.StructType([
    T.StructField(f.name, _M if f.name == "total_tax" else f.dataType, True) for f in JOURNAL_BOOK.fields
])
