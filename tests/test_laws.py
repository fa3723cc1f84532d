"""Identities the results must satisfy, checked on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gainsledger.functions import codes
from gainsledger.plans import runs
from gainsledger.sources.tables import Tables


@pytest.fixture(params=["sf", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_daily_sums_add_up_to_known_term_profit(spark, folder):
    lots = Tables(spark, folder).profit_lots.filter(
        F.col("client_id").isNotNull() & F.col("sale_date").isNotNull() & codes.term_kind("term").isNotNull())
    total = lots.agg(F.sum("profit")).first()[0] or 0
    g = runs.daily_gains(spark, folder).agg(F.sum(F.col("st_profit") + F.col("lt_profit"))).first()[0]
    assert g == total


def test_setoff_keeps_the_day_total(spark, folder):
    bad = runs.same_day_setoff(spark, folder).filter(
        (F.col("setoff_st") + F.col("setoff_lt") != F.col("st_profit") + F.col("lt_profit"))
        | ((F.col("lt_profit") > 0) & (F.col("setoff_lt") < 0)))
    assert bad.count() == 0


def test_coverage_counts_every_sale_once(spark, folder):
    bad = runs.manual_purchase_coverage(spark, folder).filter(
        F.col("fully_paired") + F.col("partly_paired") + F.col("unpaired") != F.col("sales"))
    assert bad.count() == 0


def test_priced_rows_keep_the_sale_quantity(spark, folder):
    sales = Tables(spark, folder).unmatched_sales.filter(
        (F.col("qty") > 0) & F.col("client_id").isNotNull() & F.col("sale_date").isNotNull())
    per_sale = runs.resolve_unmatched(spark, folder).groupBy("trans_id").agg(F.sum("qty").alias("q"))
    bad = sales.join(per_sale, "trans_id", "left").filter(~F.col("q").eqNullSafe(F.col("qty")))
    assert bad.count() == 0


def test_ledger_balances_are_consistent(spark, folder):
    bad = runs.tax_ledger(spark, folder).filter(
        (F.col("taxable_gain") != F.col("adjusted_st") + F.col("adjusted_lt"))
        | (F.col("profit") != F.col("st_profit") + F.col("lt_profit")))
    assert bad.count() == 0
