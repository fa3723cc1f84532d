"""First-in, first-out matching against a plain replay of the queue, and the
reports built on it, over trades made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, deque
from decimal import Decimal
from gainsledger.plans import runs


def trade(day: str, side: str, qty: int | None, rate: str | None = "10", security: str | None = "ABC", client: int | None = 7, no: int = 1) -> dict:
    return {"trade_no": no, "client_id": client, "trade_date": f"{day} 00:00:00", "security": security, "buy_sell": side, "qty": qty, "rate": rate}


def replay(trades: list[dict]) -> Counter:
    """Shares by client, security, sale and purchase day, one share at a time."""
    out = Counter()
    for key in {(t["client_id"], t["security"]) for t in trades}:
        held = deque()
        mine = sorted((t for t in trades if (t["client_id"], t["security"]) == key), key=lambda t: (t["trade_date"][:10], t["buy_sell"]))
        for t in mine:  # purchases sort before the day's sales
            day = dt.date.fromisoformat(t["trade_date"][:10])
            for _ in range(t["qty"]):
                if t["buy_sell"] == "B":
                    held.append(day)
                else:
                    out[(*key, day, held.popleft() if held else None)] += 1
    return out


def test_matches_a_replay_of_the_queue(spark, tables):
    rng = random.Random(4)
    trades = [trade(f"2024-01-{rng.randint(1, 20):02d}", rng.choice("BS"), rng.randint(1, 9), "10", rng.choice("XYZ"), rng.randint(1, 12), i)
              for i in range(900)]
    got = {(r.client_id, r.security, r.sell_day, r.buy_day): r.qty for r in runs.fifo_purchase_matching(spark, tables(trade_book=trades)).collect()}
    assert got == dict(replay(trades)) and None in {k[3] for k in got}


def test_odd_trades_and_values(spark, tables):
    folder = tables(trade_book=[
        trade("2024-01-01", "B", 2, "10", " abc"), trade("2024-01-01", "b ", 1, "11"), trade("2024-01-01", "b ", 1, "11"),
        trade("2024-01-03", "S", 5, "20"), trade("2024-01-04", "B", 5, None), trade("2024-01-05", "S", 1, "8"),
        trade("2024-01-05", "X", 1), trade("2024-01-05", "S", 0), trade("2024-01-05", "S", None), trade("2024-01-05", "S", 4, client=None),
        trade("2024-01-05", "S", 4, security=None)])
    got = sorted((str(r.sell_day), str(r.buy_day), r.qty, r.sell_value, r.buy_value, r.holding_days)
                 for r in runs.fifo_purchase_matching(spark, folder).collect())
    assert got == [("2024-01-03", "2024-01-01", 3, Decimal("60.00"), Decimal("31.00"), 2), ("2024-01-03", "None", 2, Decimal("40.00"), None, None),
                   ("2024-01-05", "2024-01-04", 1, Decimal("8.00"), None, 1)]


def test_trade_book_ledger_splits_terms_by_days_held(spark, tables):
    folder = tables(trade_book=[trade("2023-01-02", "B", 10), trade("2024-01-02", "B", 10), trade("2024-02-05", "S", 15, "30"), trade("2024-02-06", "S", 7, "20")])
    got = {str(r.sale_date): (float(r.st_profit), float(r.lt_profit), float(r.st_tax), float(r.lt_tax)) for r in runs.trade_book_ledger(spark, folder).collect()}
    # On the second day 5 shares bought at 10 go, and 2 more without a holding at zero cost
    assert got == {"2024-02-05": (100.0, 200.0, 15.0, 20.0), "2024-02-06": (90.0, 0.0, 13.5, 0.0)}


def test_holdings_are_valued_in_months_without_trades(spark, tables):
    folder = tables(trade_book=[
        trade("2024-01-02", "B", 10, None), trade("2024-02-06", "B", 1, "12.5", client=8), trade("2024-04-01", "S", 10, "20"),
        trade("2024-04-01", "S", 10, "21", client=9, no=2)])
    got = {(r.client_id, str(r.month_end)): (r.securities, r.shares, float(r.market_value), r.unpriced) for r in runs.holding_valuation(spark, folder).collect()}
    assert got == {(7, "2024-01-31"): (1, 10, 0.0, 1), (7, "2024-02-29"): (1, 10, 125.0, 0), (7, "2024-03-31"): (1, 10, 125.0, 0),
                   (8, "2024-02-29"): (1, 1, 12.5, 0), (8, "2024-03-31"): (1, 1, 12.5, 0), (8, "2024-04-30"): (1, 1, 21.0, 0)}


def test_mistyped_purchase_stands_out(spark, tables):
    bought = {"client_id": " 7", "entered_at": "2024-02-01 00:00:00", "purchase_date": "2024-01-20", "security": "abc", "qty": 10}
    folder = tables(trade_book=[trade("2024-01-02", "B", 1, "9"), trade("2024-01-10", "S", 1, "10"), trade("2024-01-21", "S", 1, "99")],
                    manual_purchases=[bought | {"trans_id": i, "value": v} for i, v in enumerate((150, 151, 49, 100, None))]
                    + [bought | {"trans_id": 9, "value": 500, "purchase_date": "2024-01-01"}])
    got = {(r.trans_id, float(r.deviation_pct), float(r.market_price)) for r in runs.purchase_price_outliers(spark, folder).collect()}
    assert got == {(1, 51.0, 10.0), (2, -51.0, 10.0)}


def test_pricing_rules_change_only_repriced_sales(spark, tables):
    lots = [{"trans_id": i, "client_id": c, "term": "Short Term", "sale_date": "2024-02-05", "profit": "0"} for i, c in ((1, 7), (2, 8))]
    folder = tables(profit_lots=lots, unmatched_sales=[{"trans_id": 5, "client_id": 7, "sale_date": "2024-02-05", "security": "XYZ", "qty": 3, "sell_value": 1000, "profit": 1000, "other_charges": 0}],
                    manual_purchases=[{"trans_id": 9, "client_id": "7", "entered_at": "2024-02-02 00:00:00", "purchase_date": "2024-02-04", "security": "XYZ", "qty": 6, "value": 1001, "buy_expense": "0"}])

    def impact(**rules):
        return {r.client_id: (float(r.tax_current), float(r.tax_alternative), float(r.difference)) for r in runs.pricing_rule_impact(spark, folder, **rules).collect()}

    # Cost 3 * 166 against 500.5; held one day: long-term at 10 % for the ledger, short-term at 15 % otherwise
    assert impact() == {7: (50.2, 74.93, 24.73), 8: (0.0, 0.0, 0.0)}
    assert impact(exact_unit_price=False, max_short_days=0) == {7: (50.2, 50.2, 0.0), 8: (0.0, 0.0, 0.0)}


def test_long_chain_of_shared_values_is_one_family(spark, tables):
    chain = [{"client_id": i, "pan": f"p{i // 2}", "email": f" E{(i + 1) // 2}@x"} for i in range(2, 60)]
    crowd = [{"client_id": i, "pan": "none", "email": ""} for i in range(100, 111)]
    got = {r.client_id: (r.family_id, r.members) for r in runs.client_families(spark, tables(client_master=chain + crowd)).collect()}
    assert got == {i: (2, 58) for i in range(2, 60)} | {i: (i, 1) for i in range(100, 111)}
