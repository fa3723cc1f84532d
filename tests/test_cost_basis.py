"""Pricing unmatched sales on small built rows, including the awkward ones:
a purchase covering part of a sale, a purchase entered after the window's
last midnight, ties, null purchase dates, padded ids and codes."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from gainsledger.operators import cost_basis
from gainsledger.sources import schemas

T = dt.datetime
D = dt.date


def frame(spark, schema, rows):
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([{n: r.get(n) for n in names} for r in rows], schema)


def sale(tid, client, day, sec, qty, value, charges, profit=0):
    return {"trans_id": tid, "client_id": client, "sale_date": day, "security": sec, "qty": qty,
            "sell_value": value, "other_charges": Decimal(str(charges)), "profit": profit}


def buy(tid, client, entered, pdate, sec, qty, value, expense):
    return {"trans_id": tid, "client_id": client, "entered_at": entered, "purchase_date": pdate, "security": sec,
            "qty": qty, "value": value, "buy_expense": None if expense is None else Decimal(str(expense))}


def priced(spark, sales, buys, locks=()):
    u = frame(spark, schemas.UNMATCHED_SALES, sales)
    m = frame(spark, schemas.MANUAL_PURCHASES, buys)
    lk = frame(spark, schemas.PERIOD_LOCKS, [dict(lock_id=i, year=y, month=mo, active=a)
                                              for i, (y, mo, a) in enumerate(locks)])
    return cost_basis.earliest_purchase(u, m, lk)


def test_partial_cover_prorates_and_leaves_a_residual(spark):
    p = priced(spark, [sale(1, 7, D(2023, 5, 10), "abc ", 10, 1000, "12.345")],
               [buy(50, " 7 ", T(2023, 4, 2, 9), D(2023, 1, 1), "ABC", 4, 303, "2.50")])
    m = cost_basis.matched_portion(p).first()
    # proceeds 4*1000/10 = 400; cost 4 * (303 div 4) = 300; sale expense 4*12.345/10 = 4.938
    assert (m["qty"], m["proceeds"], m["cost"]) == (4, Decimal("400.00"), Decimal("300.00"))
    assert (m["sale_expense"], m["buy_expense"]) == (Decimal("4.938"), Decimal("2.500"))
    assert m["profit"] == Decimal("92.562")
    r = cost_basis.residual_quantity(p).first()
    # remainder 6 at 1000 div 10 = 100 each; expense 6*12.345/10 = 7.407
    assert (r["qty"], r["proceeds"], r["sale_expense"], r["profit"]) == (
        6, Decimal("600.00"), Decimal("7.407"), Decimal("592.593"))
    rows = cost_basis.resolve_unmatched(p).collect()
    assert sorted(x["row_kind"] for x in rows) == ["matched", "residual"]
    assert sum(x["qty"] for x in rows) == 10


def test_window_ends_at_midnight_and_locked_month_narrows_it(spark):
    sales = [sale(1, 7, D(2023, 5, 10), "X", 1, 10, 0), sale(2, 7, D(2023, 8, 10), "X", 1, 10, 0)]
    buys = [
        buy(60, "7", T(2023, 6, 30, 0, 0), D(2023, 1, 1), "X", 1, 5, 0),   # last midnight of the second quarter: inside
        buy(61, "7", T(2023, 9, 30, 10, 0), D(2023, 1, 1), "X", 1, 5, 0),  # later on the last day: outside
        buy(62, "7", T(2023, 7, 15), D(2023, 2, 1), "X", 1, 5, 0),         # third quarter, but outside the locked August
    ]
    p = {r["trans_id"]: r for r in priced(spark, sales, buys, locks=[(2023, 8, 1)]).collect()}
    assert p[1]["purchase_id"] == 60 and not p[1]["locked"]
    assert p[2]["locked"] and p[2]["purchase_id"] is None and not p[2]["paired"]


def test_null_purchase_date_wins_and_ties_go_to_lowest_id(spark):
    sales = [sale(1, 7, D(2023, 5, 10), "X", 1, 10, 0), sale(2, 8, D(2023, 5, 10), "X", 1, 10, 0)]
    buys = [
        buy(71, "7", T(2023, 4, 5), D(2022, 1, 1), "X", 1, 5, 0),
        buy(72, "7", T(2023, 4, 6), None, "X", 1, 5, 0),
        buy(82, "8", T(2023, 4, 5), D(2022, 1, 1), "X", 1, 5, 0),
        buy(81, "8", T(2023, 4, 6), D(2022, 1, 1), "X", 1, 5, 0),
    ]
    p = {r["trans_id"]: r["purchase_id"] for r in priced(spark, sales, buys).collect()}
    assert p == {1: 72, 2: 81}


def test_unpairable_sales_keep_their_stored_profit(spark):
    sales = [sale(1, 7, D(2023, 5, 10), "X", 5, 0, "1.5", profit=-3),
             sale(2, 7, D(2023, 5, 10), "X", None, 100, 0, profit=9)]
    buys = [buy(90, "7", T(2023, 4, 5), D(2022, 1, 1), "X", 10, 50, 1)]
    p = priced(spark, sales, buys)
    rows = {r["trans_id"]: r for r in cost_basis.sales_without_purchase(p).collect()}
    assert set(rows) == {1, 2}
    assert rows[1]["profit"] == Decimal("-3.000") and rows[2]["qty"] is None


def test_one_purchase_prices_many_sales(spark):
    sales = [sale(i, 7, D(2023, 5, i), "X", 2, 20, 0) for i in range(1, 6)]
    buys = [buy(90, "7", T(2023, 4, 5), D(2022, 1, 1), "X", 1, 8, "0.30")]
    m = cost_basis.matched_portion(priced(spark, sales, buys)).collect()
    assert len(m) == 5 and all(r["cost"] == Decimal("8.00") for r in m)


def test_report_threshold_counts_at_least_one_day(spark):
    sales = [sale(1, 7, D(2023, 5, 10), "X", 1, 10, 0)]
    buys = [buy(90, "7", T(2023, 4, 5), D(2023, 5, 10), "X", 1, 5, 0)]
    p = priced(spark, sales, buys)
    assert cost_basis.classify_term(p, 0).first()[1:] == (0, "ST")
    assert cost_basis.classify_term(p, 1).first()[1:] == (1, "ST")
