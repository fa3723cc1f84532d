"""Approximate aggregates for dashboards over the full trade book and lots.

They use mergeable sketches that combine on the map side, so their memory
per task does not grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gainsledger.functions import codes, dates

# log2 of the HLL sketch size: about 0.8% relative standard error. Small
# cardinalities are kept as exact coupon lists inside the sketch.
SELLERS_LG_K = 14

# percentile_approx accuracy: the rank error is at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10_000


def approx_daily_sellers(trades: DataFrame) -> DataFrame:
    """Approximate distinct selling clients per trade day (HLL sketches).

    Trades are first reduced to distinct client-days, so that the sketches,
    which sort their input, see one row for each."""
    sells = trades.filter(codes.is_sell("buy_sell") & F.col("trade_date").isNotNull())
    return sells.select(dates.day_of("trade_date").alias("trade_day"), "client_id").distinct().groupBy("trade_day").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("client_id"), SELLERS_LG_K)).alias("sellers")
    )


def approx_holding_quantiles(lots: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile holding days per term."""
    kind = codes.term_kind("term")
    l = lots.filter(kind.isNotNull() & F.col("holding_days").isNotNull()).withColumn("_kind", kind)
    g = l.groupBy("_kind").agg(
        F.count(F.lit(1)).alias("lots"),
        F.percentile_approx("holding_days", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("_q"),
    )
    return g.select(
        F.when(F.col("_kind") == "ST", F.lit(codes.SHORT_TERM)).otherwise(F.lit(codes.LONG_TERM)).alias("term"),
        "lots",
        F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def approx_top_sold_securities(trades: DataFrame, k: int = 20) -> DataFrame:
    """The k securities with the largest sold quantity.

    The per-security sums are combined on the map side and the k largest
    are taken with a per-partition top-k and a merge, so the result is
    exact while costing no more than a sketch: the number of securities
    is small next to the number of trades.
    """
    sells = trades.filter(codes.is_sell("buy_sell") & F.col("security").isNotNull())
    totals = sells.groupBy(codes.code("security").alias("security")).agg(
        F.coalesce(F.sum(F.col("qty").cast("long")), F.lit(0)).cast("long").alias("sold_qty")
    )
    return totals.orderBy(F.desc("sold_qty"), F.asc("security")).limit(k)


# DuckDB statement of the exact top 20, over the trade book as a view.

APPROX_TOP_SOLD_SECURITIES_SQL = """
SELECT upper(trim(security)) AS security, CAST(coalesce(sum(qty), 0) AS BIGINT) AS sold_qty
FROM trade_book WHERE upper(trim(buy_sell)) = 'S' AND security IS NOT NULL
GROUP BY 1 ORDER BY sold_qty DESC, security ASC LIMIT 20
"""
