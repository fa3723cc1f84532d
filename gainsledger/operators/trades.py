"""Joining the trade book to sales: trade attributes of lots and the
reconciliation of lots against sell trades.

Trades are aggregated to one row per client, security and trade time before
they meet the sales, so the join never multiplies rows and the trade side
shrinks before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gainsledger.functions import codes, dates


def trade_attributes(trades: DataFrame) -> DataFrame:
    """Greatest product and series code per client, security and trade time.

    Both are compared trimmed and upper-cased and chosen independently; nulls
    are skipped. Only trades stamped at midnight count, since no other can
    match a sale day.
    """
    return (
        trades.filter(F.col("client_id").isNotNull() & (F.col("trade_date") == dates.midnight(dates.day_of("trade_date"))))
        .groupBy("client_id", codes.code("security").alias("_security"), F.col("trade_date").alias("_trade_time"))
        .agg(
            F.max(codes.code("product")).alias("product"),
            F.max(codes.code("series_code")).alias("series_code"),
        )
    )


def with_trade_attributes(rows: DataFrame, trades: DataFrame) -> DataFrame:
    """Adds `product` and `series_code` of the client's trades in the row's
    security stamped exactly at midnight of its sale day. A trade carrying a
    time of day does not match, by rule; both are null without a
    match."""
    attrs = trade_attributes(trades)
    keyed = rows.withColumn("_security", codes.code("security")).withColumn(
        "_trade_time", dates.midnight("sale_date")
    )
    return keyed.join(attrs, ["client_id", "_security", "_trade_time"], "left").drop("_security", "_trade_time")


def trades_between(trades: DataFrame, start: Column, end: Column) -> DataFrame:
    """Trades stamped from the midnight of `start` to that of `end`; the filter reaches the scan."""
    return trades.filter(F.col("trade_date").between(dates.midnight(start), dates.midnight(end)))


def lot_trade_attributes(lots: DataFrame, trades: DataFrame) -> DataFrame:
    """Each matched lot with the product and series code of its sale's trades."""
    base = lots.select("trans_id", "client_id", "sale_date", "security")
    return with_trade_attributes(base, trades).select(
        "trans_id", "client_id", "sale_date", "security", "product", "series_code"
    )


def sell_trade_days(trades: DataFrame) -> DataFrame:
    """Distinct client, security and calendar day of sell trades."""
    return (
        trades.filter(codes.is_sell("buy_sell") & F.col("client_id").isNotNull())
        .select("client_id", codes.code("security").alias("_security"), dates.day_of("trade_date").alias("sale_date"))
        .distinct()
    )


def trade_lot_reconciliation(lots: DataFrame, trades: DataFrame) -> DataFrame:
    """Matched lots whose sale has no sell trade on its day."""
    l = lots.filter(F.col("client_id").isNotNull() & F.col("sale_date").isNotNull()).select(
        "trans_id", "client_id", "sale_date", "security", codes.code("security").alias("_security")
    )
    missing = l.join(sell_trade_days(trades), ["client_id", "_security", "sale_date"], "left_anti")
    return missing.select("trans_id", "client_id", "sale_date", "security")


def daily_client_activity(lots: DataFrame, unmatched: DataFrame, trades: DataFrame) -> DataFrame:
    """Per client and day, counts of lots, unmatched sales and sell trades.

    The three sources are stacked and counted in one aggregate, so each is
    read once and the result needs a single shuffle.
    """
    def tagged(df: DataFrame, day, l: int, u: int, t: int) -> DataFrame:
        return df.select(
            "client_id", day.alias("day"), F.lit(l).alias("l"), F.lit(u).alias("u"), F.lit(t).alias("t")
        )

    stacked = (
        tagged(lots, F.col("sale_date"), 1, 0, 0)
        .unionByName(tagged(unmatched, F.col("sale_date"), 0, 1, 0))
        .unionByName(tagged(trades.filter(codes.is_sell("buy_sell")), dates.day_of("trade_date"), 0, 0, 1))
    )
    return (
        stacked.filter(F.col("client_id").isNotNull() & F.col("day").isNotNull())
        .groupBy("client_id", "day")
        .agg(F.sum("l").cast("long").alias("lots"), F.sum("u").cast("long").alias("unmatched"),
             F.sum("t").cast("long").alias("sell_trades"))
    )


# DuckDB statements of what the trade queries return, over the tables as
# views under their own names.

LOT_TRADE_ATTRIBUTES_SQL = """
WITH tr AS (SELECT client_id, upper(trim(security)) AS sec, trade_date, max(upper(trim(product))) AS product,
                   max(upper(trim(series_code))) AS series_code
            FROM trade_book GROUP BY 1, 2, 3)
SELECT l.trans_id, l.client_id, l.sale_date, l.security, tr.product, tr.series_code
FROM profit_lots l LEFT JOIN tr ON tr.client_id = l.client_id AND tr.sec = upper(trim(l.security))
 AND tr.trade_date = CAST(l.sale_date AS TIMESTAMP)
"""

TRADE_LOT_RECONCILIATION_SQL = """
SELECT trans_id, client_id, sale_date, security FROM profit_lots l
WHERE client_id IS NOT NULL AND sale_date IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM trade_book t WHERE t.client_id = l.client_id AND upper(trim(t.security)) = upper(trim(l.security))
   AND upper(trim(t.buy_sell)) = 'S' AND CAST(t.trade_date AS DATE) = l.sale_date)
"""

DAILY_CLIENT_ACTIVITY_SQL = """
WITH s AS (
  SELECT client_id, sale_date AS day, 1 AS l, 0 AS u, 0 AS t FROM profit_lots
  UNION ALL SELECT client_id, sale_date, 0, 1, 0 FROM unmatched_sales
  UNION ALL SELECT client_id, CAST(trade_date AS DATE), 0, 0, 1 FROM trade_book WHERE upper(trim(buy_sell)) = 'S')
SELECT client_id, day, CAST(sum(l) AS BIGINT) AS lots, CAST(sum(u) AS BIGINT) AS unmatched,
       CAST(sum(t) AS BIGINT) AS sell_trades
FROM s WHERE client_id IS NOT NULL AND day IS NOT NULL GROUP BY 1, 2
"""
