"""The versioned store and the jobs that write through it: a change is
seen whole or not at all, months are replaced one at a time, and reruns
give the same tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from gainsledger.plans import jobs, runs
from gainsledger.sources.store import Change, TableStore


def test_publish_replaces_only_listed_months(spark, scratch):
    store = TableStore(spark, scratch)
    rows = spark.createDataFrame([(1, dt.date(2023, 1, 5)), (2, dt.date(2023, 2, 5))], "id int, d date")
    assert store.publish({"t": Change(rows, "d", spread=["id"])}) == 1
    feb = spark.createDataFrame([(3, dt.date(2023, 2, 9))], "id int, d date")
    assert store.publish({"t": Change(feb, "d", ["2023-02"], spread=["id"])}) == 1
    assert sorted(r["id"] for r in store.read("t").collect()) == [1, 3]
    empty = spark.createDataFrame([], "id int, d date")
    assert store.publish({"t": Change(empty, "d", ["2023-01"])}) == 1
    assert sorted(r["id"] for r in store.read("t").collect()) == [3]


def test_failed_publish_changes_nothing(spark, scratch):
    store = TableStore(spark, scratch)
    rows = spark.createDataFrame([(1, dt.date(2023, 1, 5))], "id int, d date")
    store.publish({"a": Change(rows, "d"), "b": Change(rows)})
    bad = rows.select((F.col("id") / F.lit(0)).cast("int").alias("id"), "d")  # division by zero fails the write
    assert store.publish({"a": Change(rows.withColumn("id", F.lit(9)), "d"), "b": Change(bad)}) == 0
    assert [r["id"] for r in store.read("a").collect()] == [1]


def test_daily_run_twice_posts_once(spark, sf, scratch):
    first = sorted(map(tuple, jobs.daily_withholding_run(spark, sf, store_base=scratch).collect()))
    store = TableStore(spark, scratch)
    journal_rows = store.read("journal_book").count()
    again = sorted(map(tuple, jobs.daily_withholding_run(spark, sf, store_base=scratch).collect()))
    assert first == again and len(first) > 0
    assert store.read("journal_book").count() == journal_rows
    day = first[0][1]
    computed = runs.tax_ledger(spark, sf, to_date=day, fiscal_year=jobs.fiscal_year_of(day))
    posted = set(first)
    # every computed row is posted; stored rows of other clients on that day stay
    assert set(map(tuple, computed.filter(F.col("sale_date") == day).collect())) <= posted


def test_backfill_resumes_after_finished_quarters(spark, sf, scratch):
    a = jobs.historical_ledger_backfill(spark, sf, start="2023-04-01", end="2023-09-30", store_base=scratch)
    marks = TableStore(spark, scratch).marks()
    assert {"backfill:2023-04-01", "backfill:2023-07-01"} <= set(marks)
    b = jobs.historical_ledger_backfill(spark, sf, start="2023-04-01", end="2023-09-30", store_base=scratch)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_purge_then_recompute_restores_the_day(spark, sf, scratch):
    out = jobs.recompute_all_clients(spark, sf, store_base=scratch)
    day = out.first()["sale_date"]
    store = TableStore(spark, scratch)
    assert store.read("daily_tax_summary").filter(F.col("sale_date") == day).count() == out.count()
    again = jobs.recompute_all_clients(spark, sf, store_base=scratch)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, again.collect()))


def test_recompute_prices_a_sale_with_a_new_purchase(spark, sf, scratch):
    from decimal import Decimal

    from gainsledger.operators import cost_basis
    from gainsledger.sources.tables import Tables

    t = Tables(spark, sf)
    paired = cost_basis.earliest_purchase(t.unmatched_sales, t.manual_purchases, t.period_locks)
    target = paired.filter(~F.col("paired") & (F.col("sell_value") > 0) & (F.col("qty") > 0)
                           & F.col("security").isNotNull()).orderBy("sale_date", "trans_id").first()
    day = target["sale_date"]
    # Staff entries made up for the test: one usable purchase for that sale,
    # one with no quantity, which must be quarantined.
    new = spark.createDataFrame(
        [(1_000_000_001, f" {target['client_id']} ", day, target["security"], target["qty"], 1000, Decimal("5.00")),
         (1_000_000_002, str(target["client_id"]), day, target["security"], 0, 1000, Decimal("5.00"))],
        "trans_id bigint, client_id string, purchase_date date, security string, qty int, value bigint, "
        "buy_expense decimal(15,2)")
    entered = dt.datetime.combine(day, dt.time(0, 0))
    jobs.recompute_after_manual_entry(spark, sf, client_id=target["client_id"], start=day, end=day,
                                      new_purchases=new, entered_at=entered, store_base=scratch)
    store = TableStore(spark, scratch)
    manual = store.read("manual_purchases")
    assert manual.filter(F.col("trans_id") == 1_000_000_001).count() == 1
    assert manual.filter(F.col("trans_id") == 1_000_000_002).count() == 0
    q = store.read("quarantine_manual_purchases").collect()
    assert [(r["trans_id"], r["reject_reason"]) for r in q] == [(1_000_000_002, "bad_qty")]
    repaired = cost_basis.earliest_purchase(store.read("unmatched_sales"), manual, t.period_locks)
    assert repaired.filter(F.col("trans_id") == target["trans_id"]).first()["purchase_id"] == 1_000_000_001


def test_backfill_equals_the_replayed_ledger(spark, sf, scratch):
    out = jobs.historical_ledger_backfill(spark, sf, start="2024-01-01", end="2024-06-30", store_base=scratch)
    want = runs.tax_ledger(spark, sf, to_date="2024-06-30", start="2024-01-01", fiscal_year=None)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, want.collect()))


def test_post_day_replaces_by_client_and_day(spark, sf, scratch):
    from gainsledger.sources.tables import Tables

    day = dt.date(2024, 3, 28)
    out = jobs.post_day_ledger(spark, sf, day=day, store_base=scratch)
    computed = runs.tax_ledger(spark, sf, to_date=day, fiscal_year=jobs.fiscal_year_of(day)).filter(
        F.col("sale_date") == day)
    stored = Tables(spark, sf).daily_tax_summary
    kept = stored.join(computed.select("client_id", "sale_date"), ["client_id", "sale_date"], "left_anti")
    want = kept.select(*[F.col(c).cast("decimal(18,2)") if c not in ("client_id", "sale_date") else F.col(c)
                         for c in stored.columns]).unionByName(computed)
    assert sorted(map(tuple, out.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    again = jobs.post_day_ledger(spark, sf, day=day, store_base=scratch)
    assert again.count() == out.count()


def test_lock_run_locks_matched_rows_and_leaves_the_rest(spark, sf, scratch):
    from gainsledger.functions import codes
    from gainsledger.sources.tables import Tables

    journal_in = Tables(spark, sf).journal_book
    day = journal_in.select(F.max("trans_sale_date")).first()[0].date()
    requests = journal_in.filter(F.to_date("trans_sale_date") == day).select(
        codes.id_from_text("client").alias("client_id"), F.lit(day).alias("day")).distinct()
    status = jobs.journal_lock_run(spark, sf, requests, store_base=scratch)
    assert status.filter(F.col("status") == 1).count() == requests.count()
    after = TableStore(spark, scratch).read("journal_book")
    joined = journal_in.alias("a").join(after.alias("b"), "trans_id")
    assert joined.count() == journal_in.count()
    on_day = F.to_date(F.col("a.trans_sale_date")) == day
    assert joined.filter(on_day & ~F.col("b.lock").eqNullSafe(F.lit(1))).count() == 0
    assert joined.filter(~on_day & ~F.col("a.lock").eqNullSafe(F.col("b.lock"))).count() == 0


def test_an_emptied_table_stays_empty(spark, scratch):
    from pyspark.sql import types as T

    store = TableStore(spark, scratch)
    rows = spark.createDataFrame([(1, dt.date(2023, 1, 5))], "id int, d date")
    store.publish({"t": Change(rows, "d")})
    store.publish({"t": Change(rows.limit(0), "d", ["2023-01"])})
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("d", T.DateType())])
    again = TableStore(spark, scratch)
    assert again.has("t") and again.read("t", schema=schema).count() == 0
    again.seed("t", rows, "d")
    assert again.read("t", schema=schema).count() == 0


def test_backfill_in_groups_of_quarters_matches_one_at_a_time(spark, sf, scratch):
    import os

    one = jobs.historical_ledger_backfill(spark, sf, start="2023-02-15", end="2024-02-10",
                                          store_base=os.path.join(scratch, "one"))
    four = jobs.historical_ledger_backfill(spark, sf, start="2023-02-15", end="2024-02-10",
                                           store_base=os.path.join(scratch, "four"), quarters_per_job=4)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, four.collect()))
    want = runs.tax_ledger(spark, sf, to_date="2024-02-10", start="2023-01-01", fiscal_year=None).filter(
        F.col("sale_date") >= "2023-02-15")
    assert sorted(map(tuple, four.collect())) == sorted(map(tuple, want.collect()))
