"""Accuracy of the approximate dashboards, and the shape of the physical
plans: filters reach the Parquet scan and no Python runs in a query."""

from __future__ import annotations

from pyspark.sql import functions as F

from gainsledger.functions import codes, dates
from gainsledger.operators.upkeep import ALL_CLIENTS
from gainsledger.plans import runs
from gainsledger.sources.tables import Tables


def test_daily_sellers_within_tolerance(spark, sf):
    t = Tables(spark, sf)
    est = {r[0]: r[1] for r in runs.approx_daily_sellers(spark, sf).collect()}
    exact = {r[0]: r[1] for r in t.trade_book.filter(codes.is_sell("buy_sell") & F.col("trade_date").isNotNull())
             .groupBy(dates.day_of("trade_date")).agg(F.countDistinct("client_id")).collect()}
    assert set(est) == set(exact)
    ok = sum(1 for d, n in exact.items() if abs(est[d] - n) <= 0.05 * n)
    assert ok >= 0.95 * len(exact)
    assert all(est[d] == n for d, n in exact.items() if n < 20)


def test_holding_quantiles_are_real_values_near_the_rank(spark, sf):
    lots = Tables(spark, sf).profit_lots
    out = {r["term"]: r for r in runs.approx_holding_quantiles(spark, sf).collect()}
    for term, r in out.items():
        vals = sorted(x[0] for x in lots.filter((F.upper(F.trim("term")) == term.upper())
                                                & F.col("holding_days").isNotNull()).select("holding_days").collect())
        assert r["lots"] == len(vals)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in vals
            target = q * len(vals)
            lo, hi = vals.index(v), len(vals) - 1 - vals[::-1].index(v)
            assert lo - 0.01 * len(vals) <= target <= hi + 1 + 0.01 * len(vals)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_filter_reaches_the_scan(spark, sf):
    plan = _plan(runs.daily_gains(spark, sf, "2023-04-01", "2023-06-30"))
    assert "PushedFilters" in plan and "sale_date" in plan.split("PushedFilters")[1][:400]


def test_no_python_in_query_plans(spark, sf):
    for q in (runs.tax_ledger, runs.transaction_detail_report, runs.resolve_unmatched, runs.quarterly_statement):
        plan = _plan(q(spark, sf))
        assert "PythonUDF" not in plan and "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_scans_read_only_needed_columns(spark, sf):
    plan = _plan(runs.daily_gains(spark, sf))
    schema = plan.split("ReadSchema:")[1].split("\n")[0]
    assert "description" not in schema and "euser" not in schema


def test_no_query_gathers_its_rows_in_one_task(spark, sf):
    import inspect

    for name, fn in inspect.getmembers(runs, inspect.isfunction):
        if fn.__module__ != runs.__name__ or name.startswith("_"):
            continue
        plan = _plan(fn(spark, sf, client_id=ALL_CLIENTS) if name == "locked_rows_at_risk" else fn(spark, sf))
        assert "CartesianProduct" not in plan and "PythonUDF" not in plan, name
        # Only the new lock id, a maximum over the small lock table, is global.
        if name != "set_period_lock":
            assert "SinglePartition" not in plan, name
