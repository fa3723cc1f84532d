"""Exact money arithmetic against Python's decimal module on many values,
including negatives, zero divisors and exact halves."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from gainsledger.functions import money


def _half_away(x: Decimal, places: int) -> Decimal:
    q = Decimal(1).scaleb(-places)
    return x.quantize(q, rounding=ROUND_HALF_UP)


def test_ratio_rounds_half_away_from_zero(spark):
    rnd = random.Random(7)
    rows = [(rnd.randint(-10**9, 10**9), rnd.choice([rnd.randint(-999, 999), 2, 4, 8, 1000])) for _ in range(3000)]
    rows += [(5, 10), (-5, 10), (15, 10), (-15, 10), (1, 0), (0, 7), (2_000_000_001, 2)]
    df = spark.createDataFrame(rows, "n long, d long")
    out = df.select("n", "d", money.ratio(F.col("n").cast("decimal(20,0)"), F.col("d"), 3).alias("r3"),
                    money.ratio(F.col("n").cast("decimal(20,0)"), F.col("d"), 2).alias("r2")).collect()
    for r in out:
        if r["d"] == 0:
            assert r["r3"] is None and r["r2"] is None
            continue
        exact = Decimal(r["n"]) / Decimal(r["d"])
        assert r["r3"] == _half_away(Decimal(r["n"]) / Decimal(r["d"]), 3), r
        assert r["r2"] == _half_away(exact, 2), r


def test_integer_division_truncates_toward_zero(spark):
    df = spark.createDataFrame([(7, 2), (-7, 2), (7, -2), (-7, -2), (5, 0)], "a long, b long")
    got = [r[0] for r in df.select(money.int_div(F.col("a"), F.col("b"))).collect()]
    assert got == [3, -3, -3, 3, None]


def test_tax_on_a_gain_is_rounded_to_paise(spark):
    df = spark.createDataFrame([(Decimal("1000.05"),), (Decimal("0.00"),), (Decimal("-5.00"),), (None,)],
                               "g decimal(18,2)")
    low, high = F.lit(Decimal("15.60")), F.lit(Decimal("17.94"))
    got = [r[0] for r in df.select(money.tax_on(F.col("g"), low, high)).collect()]
    assert got == [Decimal("156.01"), Decimal("0.00"), Decimal("0.00"), Decimal("0.00")]
