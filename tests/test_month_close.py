"""Closing a month, and the stored ledger as earlier publications left it,
over a few rows made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gainsledger.operators.ledger import DuplicateRates
from gainsledger.plans import jobs, runs
from gainsledger.sources.store import Change, TableStore
from tests.made_up import RATES, lot, taxes

SALE = {"trans_id": 5, "client_id": 7, "sale_date": "2024-02-05", "security": "XYZ", "isin": "I", "qty": 10, "sell_value": 1000,
        "profit": 1000, "other_charges": 0}


def purchase(i: int, entered: str) -> dict:
    return {"trans_id": i, "client_id": "7", "entered_at": entered, "purchase_date": "2024-02-05", "security": "XYZ", "qty": 10, "value": 400, "buy_expense": "0"}


def contents(store: TableStore, *names: str) -> list:
    return [sorted(map(str, store.read(n).collect())) for n in names]


def test_closed_month_takes_only_its_own_purchases(spark, tables, scratch):
    lots = [lot(1, "2024-02-05", "0"), lot(2, "2024-03-05", "500")]
    late = tables(profit_lots=lots, unmatched_sales=[SALE], manual_purchases=[purchase(9, "2024-03-02 10:00:00")])
    open_quarter = runs.tax_ledger(spark, late).filter("sale_date = '2024-02-05'")
    assert taxes(open_quarter) == {(7, "2024-02-05"): 90.0}
    assert taxes(jobs.month_close_run(spark, late, 2024, 2, f"{scratch}/a")) == {(7, "2024-02-05"): 150.0}
    stored = TableStore(spark, f"{scratch}/a")
    assert [(r.year, r.month) for r in stored.read("period_locks").filter("active = 1").collect()] == [(2024, 2)]
    assert [(float(r.total_tax), r.lock) for r in stored.read("journal_book").collect()] == [(150.0, 1)]


def test_closing_again_changes_no_row(spark, tables, scratch):
    posted = {"trans_id": 1, "client": "7", "trans_sale_date": "2024-02-06 00:00:00", "total_tax": "11"}
    folder = tables(profit_lots=[lot(1, "2024-02-05", "1000"), lot(2, "2024-02-06", "2000"), lot(3, "2024-02-07", "3000")],
                    journal_book=[posted | {"lock": 1}, posted | {"trans_id": 2, "trans_sale_date": "2024-02-07 00:00:00"},
                                  posted | {"trans_id": 3, "trans_sale_date": "2024-02-20 00:00:00"}],
                    daily_tax_summary=[{"client_id": 7, "sale_date": "2024-02-05", "st_tax": "1"}, {"client_id": 8, "sale_date": "2024-02-05", "st_tax": "2"}])
    jobs.month_close_run(spark, folder, store_base=f"{scratch}/s")
    store = TableStore(spark, f"{scratch}/s")
    journal = {(str(r.trans_sale_date)[:10], float(r.total_tax), r.lock) for r in store.read("journal_book").collect()}
    assert journal == {("2024-02-05", 150.0, 1), ("2024-02-06", 11.0, 1), ("2024-02-07", 450.0, 1), ("2024-02-20", 11.0, None)}
    assert taxes(store.read("daily_tax_summary")) == {(7, "2024-02-05"): 150.0, (7, "2024-02-06"): 300.0, (7, "2024-02-07"): 450.0, (8, "2024-02-05"): 2.0}
    before = contents(store, "daily_tax_summary", "journal_book")
    jobs.month_close_run(spark, folder, store_base=f"{scratch}/s")
    assert contents(TableStore(spark, f"{scratch}/s"), "daily_tax_summary", "journal_book") == before


def test_failed_close_changes_nothing(spark, tables, scratch):
    folder = tables(profit_lots=[lot(1, "2024-02-05", "1000")], tax_rates=RATES + RATES[:1])
    with pytest.raises(DuplicateRates):
        jobs.month_close_run(spark, folder, store_base=f"{scratch}/s")
    assert TableStore(spark, f"{scratch}/s").publication == 0


def test_of_two_writers_one_fails(spark, scratch):
    rows = spark.range(3)
    TableStore(spark, scratch).publish({"t": Change(rows)})
    first, second = TableStore(spark, scratch), TableStore(spark, scratch)
    assert first.publication == second.publication == 1
    second._newest = lambda: 1  # both looked before either wrote
    assert first.publish({"t": Change(rows.filter("id > 0"))}) == 1
    assert second.publish({"t": Change(rows.filter("id > 1"))}) == 0
    assert isinstance(second.last_error, FileExistsError)
    assert TableStore(spark, scratch).read("t").count() == 2


def test_publications_stay_readable(spark, tables, scratch):
    old = [{"client_id": 7, "sale_date": "2024-02-05", "st_tax": "1"}, {"client_id": 8, "sale_date": "2023-11-01", "st_tax": "2"}]
    folder, base = tables(profit_lots=[lot(1, "2024-02-05", "1000")], daily_tax_summary=old), f"{scratch}/s"
    expected = [(7, 1.0, 150.0, 149.0)]

    def changes(*publications):
        found = jobs.ledger_as_of(spark, folder, *publications, store_base=base)
        return [(r.client_id, float(r.old_tax or 0), float(r.new_tax or 0), float(r.change)) for r in found.collect()]

    assert changes() == expected
    store = TableStore(spark, base)
    first, last = int(store.marks()["publication:daily_tax_summary delivered"]), store.publication
    jobs.purge_all_clients(spark, folder, end="2024-02-05", store_base=base)
    assert changes(first, last) == expected and changes(first, first) == []
    assert changes(last, TableStore(spark, base).publication) == [(7, 150.0, 0.0, -150.0)]
    assert taxes(TableStore(spark, base, first).read("daily_tax_summary").filter(F.col("client_id") == 7)) == {(7, "2024-02-05"): 1.0}
