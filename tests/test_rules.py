"""The rule options and the edge behaviours of the withholding rules, on
small built rows: postings on a day owing both taxes, locked postings in a
purge, the band cliff at 5,000,000 and ledger replay prefixes."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from gainsledger.operators import journal, ledger, upkeep
from gainsledger.plans import runs
from gainsledger.sources import schemas


def frame(spark, schema, rows):
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([{n: r.get(n) for n in names} for r in rows], schema)


# A client made up for the test.
CLIENTS = [{"client_id": 5, "name": "A", "client_type": "NROCM", "location": "BR01  ", "trade_code": "T5 "}]


def ledger_row(day, st_tax, lt_tax, st_pct, lt_pct):
    return {"client_id": 5, "sale_date": day, "st_tax": Decimal(st_tax), "lt_tax": Decimal(lt_tax),
            "st_tax_pct": Decimal(st_pct), "lt_tax_pct": Decimal(lt_pct)}


def test_both_taxes_post_three_rows_unless_single_posting(spark):
    day = dt.date(2024, 5, 2)
    rows = frame(spark, schemas.DAILY_TAX_SUMMARY, [ledger_row(day, "10.00", "5.00", "15.60", "10.40")])
    clients = frame(spark, schemas.CLIENT_MASTER, CLIENTS)
    out = {r["kind"]: r for r in journal.journal_entries(rows, clients, day).collect()}
    assert set(out) == {"combined", "st", "lt"}
    assert out["combined"]["total_tax"] == Decimal("15.00")
    assert out["combined"]["description"] == (
        "on Long term capital gain tax 10.40 and on Short term capital gain tax 15.60")
    assert out["st"]["client_code"] == "BR01T5"
    single = journal.journal_entries(rows, clients, day, single_posting=True).collect()
    assert [r["kind"] for r in single] == ["combined"]


def test_refund_posts_only_split_rows_and_a_zero_rate_is_left_out(spark):
    day = dt.date(2024, 5, 3)
    rows = frame(spark, schemas.DAILY_TAX_SUMMARY, [ledger_row(day, "-7.50", "0", "0", "0")])
    clients = frame(spark, schemas.CLIENT_MASTER, CLIENTS)
    out = journal.journal_entries(rows, clients, day).collect()
    assert [(r["kind"], r["total_tax"], r["description"]) for r in out] == [
        ("st", Decimal("-7.50"), "on Short term capital gain tax 0.00")]


def test_purge_keeps_locked_postings_only_when_asked(spark):
    end = dt.date(2024, 6, 28)
    at = dt.datetime(2024, 6, 28)
    j = frame(spark, schemas.JOURNAL_BOOK, [
        {"trans_id": 1, "client": " 5", "trans_sale_date": at, "total_tax": Decimal("3.00"), "lock": 1},
        {"trans_id": 2, "client": "5", "trans_sale_date": at, "total_tax": Decimal("4.00"), "lock": None},
        {"trans_id": 3, "client": "6", "trans_sale_date": at, "total_tax": Decimal("4.00"), "lock": None},
    ])
    empty_l = frame(spark, schemas.DAILY_TAX_SUMMARY, [])
    empty_u = frame(spark, schemas.UNMATCHED_SALES, [])
    _, kept, _, removed = upkeep.purge_for_recompute(empty_l, j, empty_u, end, end, client_id=5)
    assert sorted(r["trans_id"] for r in kept.collect()) == [3]
    assert sorted(r["trans_id"] for r in removed.collect()) == [1, 2]
    _, kept, _, _ = upkeep.purge_for_recompute(empty_l, j, empty_u, end, end, client_id=5, respect_locks=True)
    assert sorted(r["trans_id"] for r in kept.collect()) == [1, 3]


def test_band_is_a_cliff_on_the_day_amount(spark, sf):
    rates = runs._t(spark, sf).tax_rates
    card = ledger.rate_card(rates).filter(F.col("fiscal_year") == "2023-2024").first()
    rows = frame(spark, schemas.DAILY_TAX_SUMMARY, [
        {"client_id": 1, "sale_date": dt.date(2023, 6, 1), "adjusted_st": Decimal("5000000.00"),
         "adjusted_lt": Decimal("5000000.01")},
    ])
    r = ledger.apply_rates(rows, rates).first()
    assert r["st_tax_pct"] == card["st_low"] and r["lt_tax_pct"] == card["lt_high"]
    assert r["lt_tax"] == (Decimal("5000000.01") * card["lt_high"] / 100).quantize(Decimal("0.01"))


def test_shorter_posting_date_gives_a_prefix(spark, sf):
    long = runs.tax_ledger(spark, sf, to_date="2023-09-29", fiscal_year="2023-2024")
    short = runs.tax_ledger(spark, sf, to_date="2023-08-17", fiscal_year="2023-2024")
    want = long.filter(F.col("sale_date") <= "2023-08-17")
    assert sorted(map(tuple, short.collect())) == sorted(map(tuple, want.collect()))


def test_manual_purchase_entry_truncates_value_and_stamps_time(spark):
    manual = frame(spark, schemas.MANUAL_PURCHASES, [])
    new = spark.createDataFrame([(41, "7", "X", 3, Decimal("100.99"))], "trans_id bigint, client_id string, "
                                "security string, qty int, value decimal(10,2)")
    stamp = dt.datetime(2024, 1, 2, 15, 30)
    r = upkeep.add_manual_purchases(manual, new, stamp).first()
    assert (r["trans_id"], r["value"], r["entered_at"]) == (41, 100, stamp)
    import pytest

    with pytest.raises(ValueError):
        upkeep.add_manual_purchases(manual, new.drop("trans_id"), stamp)
