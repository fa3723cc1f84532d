"""The carry-forward fold and the full ledger against a plain Python replay
of the same rules, one client-quarter at a time, in date order."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from gainsledger.operators import ledger
from gainsledger.plans import runs

Z = Decimal(0)
CENT = Decimal("0.01")


def replay(days):
    """Balances of one client-quarter; `days` are (date, S, L, dS, dL) in
    date order. Returns {date: (oS, oL, aS, aL, cS, cL, taxable)}."""
    cS = cL = pL = Z
    prev_month = None
    out = {}
    for d, _s, _l, dS, dL in days:
        if prev_month is not None and prev_month != d.month:
            oS, oL = min(cS, Z), min(cL, Z)
        else:
            oS, oL = cS, cL
        aS, aL = dS, dL
        if oL >= 0 and aL < 0:
            D = oL + aL
            if D >= 0:
                aL = Z
                if aS < 0 and aS + oS < 0:
                    z = D + aS + oS
                    aS, aL = min(z, Z), max(z, Z)
                elif aS < 0 and aS + oS > 0:
                    aS, oS = aS + oS, Z
            else:
                aL = cL = D
        if oL < 0 and aL != 0:
            aL = cL = aL + pL
        if aS < 0 or (oS < 0 and aS > 0):
            aS = cS = aS + oS
        if oL >= 0 and aL >= 0 and dL > 0:
            cL = oL + aL
        if oS >= 0 and aS >= 0 and dS > 0:
            cS = oS + aS
        out[d] = (oS, oL, aS, aL, cS, cL, aS + aL)
        pL = aL
        prev_month = d.month
    return out


def quarter_of(d: dt.date) -> tuple[int, int]:
    return d.year, (d.month - 1) // 3


def replay_all(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[(r["client_id"], quarter_of(r["sale_date"]))].append(
            (r["sale_date"], r["st_profit"], r["lt_profit"], r["setoff_st"], r["setoff_lt"]))
    out = {}
    for (client, _), days in groups.items():
        for d, v in replay(sorted(days)).items():
            out[(client, d)] = v
    return out


BAL = ["opening_st", "opening_lt", "adjusted_st", "adjusted_lt", "closing_st", "closing_lt", "taxable_gain"]


def _spark_balances(df):
    return {(r["client_id"], r["sale_date"]): tuple(r[c] for c in BAL) for r in df.collect()}


def _setoff_frame(spark, rows):
    schema = "client_id bigint, sale_date date, st_profit decimal(18,2), lt_profit decimal(18,2)"
    return ledger.same_day_setoff(spark.createDataFrame(rows, schema))


def D(x) -> Decimal:
    return Decimal(str(x)).quantize(CENT)


def test_fold_on_built_days(spark):
    d = dt.date
    rows = [
        # gain, then an LT loss smaller than the LT opening, then a month change with a loss carried
        (1, d(2023, 4, 3), D(1000), D(500)), (1, d(2023, 4, 10), D(-200), D(-300)),
        (1, d(2023, 4, 20), D(-900), D(50)), (1, d(2023, 5, 2), D(100), D(-800)),
        (1, d(2023, 6, 30), D(0), D(0)), (1, d(2023, 7, 3), D(70), D(-10)),
        # an ST loss against a same-day LT gain, and an LT loss wiping the opening
        (2, d(2023, 1, 5), D(-300), D(200)), (2, d(2023, 1, 6), D(400), D(-1000)),
        (2, d(2023, 2, 1), D(-50), D(600)), (2, d(2023, 3, 31), D(10), D(-5)),
        # a single loss day and a day of zeros
        (3, d(2024, 10, 1), D(-10), D(-20)), (4, d(2024, 12, 31), D(0), D(0)),
    ]
    setoff = _setoff_frame(spark, rows)
    got = _spark_balances(ledger.carry_forward(setoff))
    want = replay_all(setoff.collect())
    assert got == want


def test_fold_matches_replay_on_tables(spark, sf):
    setoff = runs.same_day_setoff(spark, sf)
    got = _spark_balances(ledger.carry_forward(setoff))
    assert got == replay_all(setoff.collect())


def test_fold_does_not_depend_on_partitioning(spark, sf):
    setoff = runs.same_day_setoff(spark, sf)
    a = _spark_balances(ledger.carry_forward(setoff.repartition(3)))
    b = _spark_balances(ledger.carry_forward(setoff.repartition(17, "sale_date")))
    assert a == b


def _r2(x: Decimal) -> Decimal:
    return x.quantize(CENT, rounding=ROUND_HALF_UP) if x >= 0 else -((-x).quantize(CENT, rounding=ROUND_HALF_UP))


def test_tax_ledger_taxes_match_replay(spark, sf):
    card = ledger.rate_card(runs._t(spark, sf).tax_rates).filter(F.col("fiscal_year") == "2023-2024").first()

    def tax(g, low, high):
        if g is None or g <= 0:
            return Z
        return _r2(g * (high if g > 5_000_000 else low) / 100)

    for r in runs.tax_ledger(spark, sf, fiscal_year="2023-2024").collect():
        st = tax(r["adjusted_st"], card["st_low"], card["st_high"])
        lt = tax(r["adjusted_lt"], card["lt_low"], card["lt_high"])
        if r["opening_lt"] > 0 and r["setoff_lt"] < 0:
            st = -abs(tax(r["opening_lt"], card["lt_low"], card["lt_high"]) - st)
        if r["opening_st"] > 0 and r["setoff_st"] < 0:
            st = st - tax(r["opening_st"], card["st_low"], card["st_high"])
        assert (r["st_tax"], r["lt_tax"]) == (st, lt), r
        assert r["taxable_gain"] == r["adjusted_st"] + r["adjusted_lt"]
        assert r["setoff_st"] + r["setoff_lt"] == r["st_profit"] + r["lt_profit"]


def test_all_clients_equal_single_clients(spark, sf):
    t = runs._t(spark, sf)
    args = (t.profit_lots, t.unmatched_sales, t.manual_purchases, t.period_locks, t.tax_rates, "2023-12-29")
    whole = ledger.tax_ledger(*args)
    some = [r["client_id"] for r in whole.select("client_id").distinct().orderBy("client_id").limit(3).collect()]
    for c in some:
        one = ledger.tax_ledger(*args, client_id=c).collect()
        assert sorted(map(tuple, one)) == sorted(map(tuple, whole.filter(F.col("client_id") == c).collect()))


def test_year_with_repeated_rate_keys_is_rejected(spark, sf):
    import pytest

    with pytest.raises(ledger.DuplicateRates):
        runs.tax_ledger(spark, sf, to_date="2022-03-31", fiscal_year="2021-2022")


def test_default_run_leaves_rejected_years_untaxed(spark, odd):
    from gainsledger.plans import jobs

    card = {r["fiscal_year"]: r["duplicate"] for r in runs.rate_card(spark, odd).collect()}
    out = runs.tax_ledger(spark, odd).collect()
    for r in out:
        year = jobs.fiscal_year_of(r["sale_date"])
        if card.get(year):
            assert r["st_tax"] is None or r["adjusted_st"] <= 0
        assert r["taxable_gain"] == r["adjusted_st"] + r["adjusted_lt"]
    assert any(card.get(jobs.fiscal_year_of(r["sale_date"])) is False for r in out)
