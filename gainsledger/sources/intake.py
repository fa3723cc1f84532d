"""Loading upstream feeds: schema checks, code normalisation and quarantine.

Each intake returns every input row with a `reject_reason` (null when the
row is accepted). The intake jobs in `gainsledger.plans.jobs` then store
accepted rows, partitioned for the date filters the jobs apply, and rejected
rows in a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gainsledger.functions import codes, dates


def lots_intake(lots: DataFrame) -> DataFrame:
    """Matched lots with canonical terms and normalised securities.

    Rejected: no client, no sale date, or an unrecognised term. Rows that
    repeat another lot's content under a new id are kept.
    """
    kind = codes.term_kind("term")
    reason = (
        F.when(F.col("client_id").isNull(), F.lit("no_client"))
        .when(F.col("sale_date").isNull(), F.lit("no_sale_date"))
        .when(kind.isNull(), F.lit("bad_term"))
    )
    return lots.withColumn("term", codes.canonical_term("term")).withColumn(
        "security", codes.code("security")
    ).withColumn("reject_reason", reason)


def unmatched_intake(unmatched: DataFrame) -> DataFrame:
    """Unmatched sales with normalised securities; rows without client or sale
    date are rejected. Sales with a non-positive value or quantity are
    accepted and later priced as unpaired."""
    reason = (
        F.when(F.col("client_id").isNull(), F.lit("no_client"))
        .when(F.col("sale_date").isNull(), F.lit("no_sale_date"))
    )
    return unmatched.withColumn("security", codes.code("security")).withColumn("reject_reason", reason)


def manual_reject_reason() -> Column:
    """Why a hand-entered purchase cannot price a sale, or null: a client id
    that is not a whole number, a missing or non-positive quantity (pricing
    divides by it), or no entry time."""
    return (
        F.when(codes.id_from_text("client_id").isNull(), F.lit("bad_client"))
        .when(F.col("qty").isNull() | (F.col("qty") <= 0), F.lit("bad_qty"))
        .when(F.col("entered_at").isNull(), F.lit("no_entry_time"))
    )


def manual_purchase_intake(manual: DataFrame) -> DataFrame:
    """Hand-entered purchases with the client id read as a number and a
    reject reason (see `manual_reject_reason`)."""
    cid = codes.id_from_text("client_id")
    reason = manual_reject_reason()
    return manual.withColumn("client_id", cid).withColumn("security", codes.code("security")).withColumn(
        "value", F.col("value").cast("long")
    ).withColumn("reject_reason", reason)


def trade_book_intake(trades: DataFrame) -> DataFrame:
    """Distinct trades with normalised side, security and product and their
    calendar day. Rejected: no client, or a side other than S or B."""
    side = codes.code("buy_sell")
    reason = (
        F.when(F.col("client_id").isNull(), F.lit("no_client"))
        .when(side.isNull() | ~side.isin("S", "B"), F.lit("bad_side"))
    )
    return trades.distinct().select(
        "trade_no", "client_id", dates.day_of("trade_date").alias("trade_day"), "trade_date",
        codes.code("security").alias("security"), "isin", side.alias("side"), "qty", "rate",
        codes.code("product").alias("product"), "series_code", "exchange", reason.alias("reject_reason"),
    )


# DuckDB statements of every intake row with its reject reason, over the
# tables as views under their own names.

LOTS_INTAKE_SQL = """
SELECT trans_id, client_id,
       CASE upper(trim(term)) WHEN 'SHORT TERM' THEN 'Short Term' WHEN 'LONG TERM' THEN 'Long Term' ELSE term END AS term,
       sale_date, upper(trim(security)) AS security, profit,
       CASE WHEN client_id IS NULL THEN 'no_client' WHEN sale_date IS NULL THEN 'no_sale_date'
            WHEN term IS NULL OR upper(trim(term)) NOT IN ('SHORT TERM', 'LONG TERM') THEN 'bad_term' END AS reject_reason
FROM profit_lots
"""

UNMATCHED_INTAKE_SQL = """
SELECT trans_id, client_id, sale_date, upper(trim(security)) AS security, qty, sell_value, profit, other_charges,
       CASE WHEN client_id IS NULL THEN 'no_client' WHEN sale_date IS NULL THEN 'no_sale_date' END AS reject_reason
FROM unmatched_sales
"""

MANUAL_PURCHASE_INTAKE_SQL = """
SELECT trans_id, cid AS client_id, entered_at, purchase_date, upper(trim(security)) AS security, isin, qty,
       CAST(value AS BIGINT) AS value, buy_expense,
       CASE WHEN cid IS NULL THEN 'bad_client' WHEN qty IS NULL OR qty <= 0 THEN 'bad_qty'
            WHEN entered_at IS NULL THEN 'no_entry_time' END AS reject_reason
FROM (SELECT *, CASE WHEN regexp_matches(trim(client_id), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(client_id) AS BIGINT) END
             AS cid FROM manual_purchases)
"""

TRADE_BOOK_INTAKE_SQL = """
SELECT trade_no, client_id, CAST(trade_date AS DATE) AS trade_day, upper(trim(security)) AS security,
       upper(trim(buy_sell)) AS side, qty, rate, upper(trim(product)) AS product, series_code,
       CASE WHEN client_id IS NULL THEN 'no_client'
            WHEN buy_sell IS NULL OR upper(trim(buy_sell)) NOT IN ('S', 'B') THEN 'bad_side' END AS reject_reason
FROM (SELECT DISTINCT * FROM trade_book)
"""
