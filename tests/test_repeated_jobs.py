"""Jobs run more than once on one store, over a few rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from gainsledger.operators import trades
from gainsledger.plans import jobs, runs
from gainsledger.sources.schemas import SCHEMAS
from gainsledger.sources.store import Change, TableStore
from tests.made_up import lot, taxes


def test_backfill_keeps_other_days_and_resumes_inside_a_quarter(spark, tables, scratch):
    folder = tables(profit_lots=[lot(1, "2024-02-05", "1000"), lot(2, "2024-02-15", "2000"), lot(3, "2024-03-20", "3000")])
    whole = {(7, "2024-02-05"): 150.0, (7, "2024-02-15"): 300.0, (7, "2024-03-20"): 450.0}
    jobs.historical_ledger_backfill(spark, folder, "2024-02-01", "2024-03-31", store_base=f"{scratch}/a")
    again = jobs.historical_ledger_backfill(spark, folder, "2024-02-14", "2024-02-16", store_base=f"{scratch}/a")
    assert taxes(again) == {(7, "2024-02-15"): 300.0}
    assert taxes(TableStore(spark, f"{scratch}/a").read("daily_tax_summary")) == whole
    first = jobs.historical_ledger_backfill(spark, folder, "2024-01-01", "2024-02-10", store_base=f"{scratch}/b")
    assert taxes(first) == {(7, "2024-02-05"): 150.0}
    assert taxes(jobs.historical_ledger_backfill(spark, folder, "2024-01-01", "2024-03-31", store_base=f"{scratch}/b")) == whole


def test_entered_purchase_lowers_the_tax_and_the_posting_follows(spark, tables, scratch):
    sale = {"trans_id": 5, "client_id": 7, "sale_date": "2024-02-05", "security": "XYZ", "isin": "I", "qty": 10, "sell_value": 1000, "profit": 1000, "other_charges": 0}
    folder, store = tables(profit_lots=[lot(1, "2024-02-05", "0")], unmatched_sales=[sale]), f"{scratch}/s"
    assert taxes(jobs.daily_withholding_run(spark, folder, "2024-02-05", store_base=store)) == {(7, "2024-02-05"): 150.0}
    assert [float(r.total_tax) for r in TableStore(spark, store).read("journal_book").collect()] == [150.0]
    bought = spark.createDataFrame([("7", "XYZ", "I", 1000.9, dt.date(2024, 2, 5), 10, 0), ("x", "XYZ", "I", 1.0, None, 10, 0)],
                                   "client_id string, security string, isin string, amount double, purchase_date date, qty int, buy_expense int")
    after = jobs.enter_manual_purchase(spark, folder, bought, "2024-02-06 10:30:00", store_base=store).collect()
    assert [(r.trans_id > 0, r.client_id, r.value, str(r.entered_at)) for r in after] == [(True, "7", 1000, "2024-02-06 10:30:00")]
    assert [r.reject_reason for r in TableStore(spark, store).read("quarantine_manual_purchases").collect()] == ["bad_client"]
    for job in (jobs.daily_withholding_run, jobs.post_day_ledger):
        assert taxes(job(spark, folder, "2024-02-05", store_base=store)) == {(7, "2024-02-05"): 0.0}
    assert TableStore(spark, store).read("journal_book", schema=SCHEMAS["journal_book"]).count() == 0


def test_late_lots_update_a_posted_day_without_repeats(spark, tables, scratch):
    store = f"{scratch}/s"
    jobs.daily_withholding_run(spark, tables(profit_lots=[lot(1, "2024-02-05", "1000")]), "2024-02-05", store_base=store)
    late = tables(profit_lots=[lot(1, "2024-02-05", "1000"), lot(2, "2024-02-05", "500")])
    for _ in range(2):
        assert taxes(jobs.daily_withholding_run(spark, late, "2024-02-05", store_base=store)) == {(7, "2024-02-05"): 225.0}
        assert [float(r.total_tax) for r in TableStore(spark, store).read("journal_book").collect()] == [225.0]


def test_a_locked_month_narrows_the_next_run(spark, tables, scratch):
    sale = {"trans_id": 5, "client_id": 7, "sale_date": "2024-02-05", "security": "XYZ", "qty": 10, "sell_value": 1000, "profit": 1000, "other_charges": 0}
    bought = {"trans_id": 9, "client_id": "7", "entered_at": "2024-03-06 10:00:00", "purchase_date": "2024-02-05", "security": "XYZ", "qty": 10, "value": 1000}
    folder, store = tables(profit_lots=[lot(1, "2024-02-05", "0")], unmatched_sales=[sale], manual_purchases=[bought]), f"{scratch}/s"
    assert taxes(jobs.daily_withholding_run(spark, folder, "2024-02-05", store_base=store)) == {(7, "2024-02-05"): 0.0}
    jobs.set_period_lock(spark, folder, 2024, 2, store_base=store)
    assert taxes(jobs.daily_withholding_run(spark, folder, "2024-02-05", store_base=store)) == {(7, "2024-02-05"): 150.0}


def test_purchase_feeds_add_up_and_count_once(spark, tables, scratch):
    def feed(i: int) -> str:
        return tables(manual_purchases=[{"trans_id": i, "client_id": " 7 ", "entered_at": "2024-02-06 10:00:00", "security": "abc", "qty": 1, "value": i}])

    one, two = feed(1), feed(2)
    for folder in (one, two, two, one):
        jobs.manual_purchase_intake(spark, folder, store_base=f"{scratch}/s")
    stored = TableStore(spark, f"{scratch}/s").read("manual_purchases")
    assert sorted((r.trans_id, r.client_id, r.security) for r in stored.collect()) == [(1, "7", "ABC"), (2, "7", "ABC")]
    assert dict(stored.dtypes)["client_id"] == "string"


def test_lock_counts_only_postings_it_locks(spark, tables, scratch):
    folder = tables(journal_book=[{"trans_id": 1, "client": "7", "trans_sale_date": "2024-02-05 10:30:00", "total_tax": 5}])
    requests = spark.createDataFrame([(7, dt.date(2024, 2, 5))], "client_id long, day date")
    assert [(r.matched_rows, r.status) for r in jobs.journal_lock_run(spark, folder, requests, store_base=f"{scratch}/s").collect()] == [(0, 0)]


def test_every_client_must_be_asked_for_by_name(spark, tables):
    folder = tables(profit_lots=[lot(1, "2024-02-05", "1000")])
    for job in (jobs.purge_for_recompute, jobs.recompute_after_manual_entry, runs.locked_rows_at_risk):
        with pytest.raises(ValueError):
            job(spark, folder)


def test_detail_report_covers_sales_outside_the_lots_days(spark, tables):
    sales = [{"trans_id": i, "client_id": 7, "sale_date": day, "security": "XYZ", "qty": 1, "sell_value": 10, "profit": 10, "other_charges": 0}
             for i, day in enumerate(("2024-01-02", "2024-03-02"))]
    report = runs.transaction_detail_report(spark, tables(profit_lots=[lot(1, "2024-02-05", "1000")], unmatched_sales=sales))
    assert [(str(r.sale_date), float(r.tax_amount)) for r in report.collect()] == [("2024-01-02", 1.5), ("2024-02-05", 150.0), ("2024-03-02", 1.5)]


def test_date_filters_reach_the_trade_and_purchase_scans(spark, sf):
    plan = runs.daily_transactions_report(spark, sf, "2024-02-05")._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(trade_date,2024-02-05T00:00)" in plan
    plan = runs.tax_ledger(spark, sf, to_date="2024-02-05", fiscal_year="2023-2024")._jdf.queryExecution().executedPlan().toString()
    assert "entered_at#" in plan and "< 2024-04-01 00:00:00)" in plan


def test_store_reads_days_by_month_and_refuses_strays_and_stale_writers(spark, scratch):
    rows = spark.createDataFrame([(1, dt.date(2024, 2, 5)), (2, dt.date(2024, 3, 1))], "id long, d date")
    store = TableStore(spark, f"{scratch}/s")
    assert store.publish({"t": Change(rows, "d", grain="day")}) == 1
    assert [r.id for r in store.read("t", ["2024-02"]).collect()] == [1]
    assert store.publish({"t": Change(rows, "d", ["2024-02"], grain="day")}) == 0
    assert "outside the replaced months" in str(store.last_error)
    other = TableStore(spark, f"{scratch}/s")
    assert other.marks() and store.publish({}, marks={"a": "1"}) == 1
    assert other.publish({}, marks={"b": "1"}) == 0 and "another job" in str(other.last_error)


def test_only_midnight_trades_give_attributes(spark):
    rows = spark.createDataFrame([(7, "abc", dt.datetime(2024, 2, 5), "P", "S"), (7, "abc", dt.datetime(2024, 2, 5, 9), "Z", "Z")],
                                 "client_id long, security string, trade_date timestamp_ntz, product string, series_code string")
    assert [(r.product, r.series_code) for r in trades.trade_attributes(rows).collect()] == [("P", "S")]
