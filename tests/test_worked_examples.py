"""Hand-traced examples of the ledger and of cost recovery, run through the
operators on built rows with the standard 2023-2024 rates."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from gainsledger.operators import cost_basis, ledger
from gainsledger.sources import schemas

# Total withholding rates of fiscal year 2023-2024, in percent: term, band,
# base rate, surcharge, cess, total.
RATES = [
    ("Short Term", "> 50,00,000", "2023-2024", "15.00", "15.00", "4.00", "17.94"),
    ("Short Term", "<= 50,00,000", "2023-2024", "15.00", "0.00", "4.00", "15.60"),
    ("Long Term", "> 50,00,000", "2023-2024", "10.00", "15.00", "4.00", "11.96"),
    ("Long Term", "<= 50,00,000", "2023-2024", "10.00", "0.00", "4.00", "10.40"),
]


def frame(spark, schema, rows):
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([{n: r.get(n) for n in names} for r in rows], schema)


def rates(spark):
    keys = ["term", "band", "fiscal_year", "tax_rate", "surcharge", "cess", "total_tax_rate"]
    return frame(spark, schemas.TAX_RATES, [
        {k: (Decimal(v) if i > 2 else v) for i, (k, v) in enumerate(zip(keys, r))} for r in RATES])


def d(md: str) -> dt.date:
    return dt.date.fromisoformat(f"2023-{md}")


# case, day, S, L, oS, oL, aS, aL, cS, cL, st_tax, lt_tax
LEDGER_CASES = """
V1 07-03 1000 0 0 0 1000 0 1000 0 156.00 0
V1 07-04 500 0 1000 0 500 0 1500 0 78.00 0
V1 07-05 -600 0 1500 0 900 0 900 0 -93.60 0
V1 07-06 -2000 0 900 0 -1100 0 -1100 0 -140.40 0
V1 08-01 1500 0 -1100 0 400 0 400 0 62.40 0
V1 09-01 100 0 0 0 100 0 100 0 15.60 0
V2 07-03 -300 1000 0 0 0 700 0 700 0 72.80
V3 07-03 -1000 300 0 0 -700 0 -700 0 0 0
V3 10-02 100 0 0 0 100 0 100 0 15.60 0
V4 07-03 1000 -300 0 0 1000 -300 1000 -300 156.00 0
V5 07-03 5000000 0 0 0 5000000 0 5000000 0 780000.00 0
V5 07-04 5000000.01 0 5000000 0 5000000.01 0 10000000.01 0 897000.00 0
V6 07-03 0 1000 0 0 0 1000 0 1000 0 104.00
V6 07-04 0 -400 0 1000 0 0 0 1000 -104.00 0
V6 07-05 0 -400 0 1000 0 0 0 1000 -104.00 0
V7 07-03 0 -500 0 0 0 -500 0 -500 0 0
V7 07-04 100 0 0 -500 100 0 100 -500 15.60 0
V7 07-05 0 800 100 -500 0 800 100 800 0 83.20
V8 07-03 1000 0 0 0 1000 0 1000 0 156.00 0
V8 08-01 0 200 0 0 0 200 1000 200 0 20.80
V8 08-02 -400 0 1000 200 600 0 600 200 -62.40 0
V9 07-03 100 1000 0 0 100 1000 100 1000 15.60 104.00
V9 07-04 -900 -400 100 1000 -100 0 -100 1000 -119.60 0
V10 07-03 1000 1000 0 0 1000 1000 1000 1000 156.00 104.00
V10 07-04 -300 -400 0 1000 700 0 1000 1000 -5.20 0
V11 07-03 100 1000 0 0 100 1000 100 1000 15.60 104.00
V11 07-04 -300 -400 100 1000 0 400 100 1000 -119.60 41.60
V12 07-03 1000 500 0 0 1000 500 1000 500 156.00 52.00
"""


def _ledger_cases():
    out = []
    for line in LEDGER_CASES.strip().splitlines():
        case, day, *nums = line.split()
        out.append((case, d(day), *[Decimal(x) for x in nums]))
    return out


def test_ledger_cases(spark):
    cases = _ledger_cases()
    ids = {c: i + 1 for i, c in enumerate(sorted({c[0] for c in cases}))}
    lots = []
    for case, day, S, L, *_ in cases:
        for term, amount in (("Short Term", S), ("Long Term", L)):
            lots.append({"trans_id": len(lots) + 1, "client_id": ids[case], "term": term, "sale_date": day,
                         "profit": amount})
    lots_df = frame(spark, schemas.PROFIT_LOTS, lots)
    none_u = frame(spark, schemas.UNMATCHED_SALES, [])
    none_m = frame(spark, schemas.MANUAL_PURCHASES, [])
    none_l = frame(spark, schemas.PERIOD_LOCKS, [])
    out = ledger.tax_ledger(lots_df, none_u, none_m, none_l, rates(spark), "2023-12-31", "2023-2024",
                            start="2023-07-01")
    got = {(r["client_id"], r["sale_date"]): r for r in out.collect()}
    for case, day, S, L, oS, oL, aS, aL, cS, cL, st_tax, lt_tax in cases:
        r = got[(ids[case], day)]
        assert (r["st_profit"], r["lt_profit"]) == (S, L), case
        assert (r["opening_st"], r["opening_lt"], r["adjusted_st"], r["adjusted_lt"]) == (oS, oL, aS, aL), (case, day)
        assert (r["closing_st"], r["closing_lt"]) == (cS, cL), (case, day)
        assert (r["st_tax"], r["lt_tax"]) == (st_tax, lt_tax), (case, day)


T = dt.datetime


def _sale(tid, sec, qty, value, charges, profit=0):
    return {"trans_id": tid, "client_id": 1, "sale_date": d("07-10"), "security": sec, "qty": qty,
            "sell_value": value, "other_charges": Decimal(charges), "profit": profit}


def _purchase(entered):
    return {"trans_id": 90, "client_id": "1", "entered_at": entered, "purchase_date": d("06-01"),
            "security": "ABC", "qty": 4, "value": 302, "buy_expense": Decimal("2.00")}


def _resolve(spark, sales, entered=T(2023, 7, 11), locks=()):
    p = cost_basis.earliest_purchase(
        frame(spark, schemas.UNMATCHED_SALES, sales), frame(spark, schemas.MANUAL_PURCHASES, [_purchase(entered)]),
        frame(spark, schemas.PERIOD_LOCKS, [{"lock_id": i, "year": 2023, "month": m, "active": 1}
                                             for i, m in enumerate(locks)]))
    return {(r["trans_id"], r["row_kind"]): r for r in cost_basis.resolve_unmatched(p).collect()}


def _values(r):
    return (r["qty"], r["proceeds"], r["cost"], r["sale_expense"], r["buy_expense"], r["profit"], r["term"])


def test_cost_recovery_cases(spark):
    got = _resolve(spark, [_sale(1, "ABC", 10, 1005, "10.000"), _sale(2, "ABC", 3, 450, "3.000"),
                           _sale(3, "XYZ", 5, 500, "1.000", profit=499)])
    D = Decimal
    assert _values(got[(1, "matched")]) == (4, D("402.00"), D("300.00"), D("4.000"), D("2.000"), D("96.000"), "LT")
    assert got[(1, "matched")]["holding_days"] == 39
    assert _values(got[(1, "residual")]) == (6, D("600.00"), D("0.00"), D("6.000"), D("0.000"), D("594.000"), "ST")
    assert _values(got[(2, "matched")]) == (3, D("450.00"), D("225.00"), D("3.000"), D("1.500"), D("220.500"), "LT")
    assert _values(got[(3, "unpaired")]) == (5, D("500.00"), D("0.00"), D("1.000"), D("0.000"), D("499.000"), "ST")


def test_one_purchase_matches_two_copies_in_full(spark):
    got = _resolve(spark, [_sale(1, "ABC", 3, 450, "3.000"), _sale(2, "ABC", 3, 450, "3.000")])
    assert [got[(i, "matched")]["qty"] for i in (1, 2)] == [3, 3]
    lot = frame(spark, schemas.PROFIT_LOTS, [{"trans_id": 7, "client_id": 1, "term": "Long Term",
                                              "sale_date": d("07-10"), "profit": Decimal("1.00")}])
    sales = frame(spark, schemas.UNMATCHED_SALES, [_sale(1, "ABC", 3, 450, "3.000"), _sale(2, "ABC", 3, 450, "3.000")])
    p = cost_basis.earliest_purchase(sales, frame(spark, schemas.MANUAL_PURCHASES, [_purchase(T(2023, 7, 11))]),
                                     frame(spark, schemas.PERIOD_LOCKS, []))
    g = ledger.add_unmatched_gains(ledger.daily_gains(lot), cost_basis.resolve_unmatched(p)).first()
    assert g["recovered_lt"] == Decimal("441.00") and g["lt_profit"] == Decimal("442.00")


@pytest.mark.parametrize("entered, locks, paired", [
    (T(2023, 9, 30, 10), (), False),
    (T(2023, 8, 5), (), True),
    (T(2023, 8, 5), (7,), False),
])
def test_entry_time_against_the_window(spark, entered, locks, paired):
    got = _resolve(spark, [_sale(2, "ABC", 3, 450, "3.000")], entered, locks)
    assert ((2, "matched") in got) == paired


def test_exact_unit_price_option(spark):
    sales = frame(spark, schemas.UNMATCHED_SALES, [_sale(1, "ABC", 10, 1005, "10.000")])
    p = cost_basis.earliest_purchase(sales, frame(spark, schemas.MANUAL_PURCHASES, [_purchase(T(2023, 7, 11))]),
                                     frame(spark, schemas.PERIOD_LOCKS, []))
    rows = {r["row_kind"]: r for r in cost_basis.resolve_unmatched(p, exact_unit_price=True).collect()}
    # 4 of 302 for 4 shares costs 302.00; 6 of 1005 for 10 shares sell for 603.00
    assert rows["matched"]["cost"] == Decimal("302.00") and rows["matched"]["profit"] == Decimal("94.000")
    assert rows["residual"]["proceeds"] == Decimal("603.00") and rows["residual"]["profit"] == Decimal("597.000")
