"""Streaming jobs end where the batch queries are, and a rerun on the same
checkpoint neither repeats nor loses rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from gainsledger.operators import clients
from gainsledger.plans import runs
from gainsledger.sources.tables import Tables, table_path
from gainsledger.streaming import feeds


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_streaming_gains_equal_batch_and_survive_a_rerun(spark, sf, scratch):
    once = rows(feeds.streaming_daily_gains(spark, sf, store_base=scratch))
    assert once == rows(runs.daily_gains(spark, sf))
    assert rows(feeds.streaming_daily_gains(spark, sf, store_base=scratch)) == once


def test_late_file_updates_past_days(spark, sf, scratch):
    # A feed folder that first holds some lots and later receives the rest.
    feed = os.path.join(scratch, "feed")
    lots = Tables(spark, sf).profit_lots
    early, late = lots.filter(F.col("trans_id") % 2 == 0), lots.filter(F.col("trans_id") % 2 == 1)
    early.write.parquet(table_path(feed, "profit_lots"))
    base = os.path.join(scratch, "job")
    feeds.streaming_daily_gains(spark, feed, store_base=base)
    late.write.mode("append").parquet(table_path(feed, "profit_lots"))
    final = feeds.streaming_daily_gains(spark, feed, store_base=base)
    assert rows(final) == rows(runs.daily_gains(spark, sf))


def test_selling_clients_stream_equals_daily_lists(spark, sf, scratch):
    t = Tables(spark, sf)
    streamed = feeds.streaming_selling_clients(spark, sf, store_base=scratch)
    days = [r[0] for r in streamed.select("trade_day").distinct().orderBy("trade_day").limit(5).collect()]
    for d in days:
        want = sorted(r[0] for r in clients.selling_clients(t.trade_book, t.client_master, d).collect())
        got = sorted(r[0] for r in streamed.filter(F.col("trade_day") == d).select("client_id").collect())
        assert got == want
    assert streamed.count() == streamed.distinct().count()
    again = feeds.streaming_selling_clients(spark, sf, store_base=scratch)
    assert again.count() == streamed.count()


def test_notices_are_delivered_once(spark, sf, scratch):
    t = Tables(spark, sf)
    first = feeds.streaming_unmatched_notices(spark, sf, store_base=scratch)
    n = first.count()
    assert n == first.select("trans_id").distinct().count()
    batch = clients.route_to_branch(t.unmatched_sales, t.client_master, t.branches)
    assert n == batch.count()
    assert feeds.streaming_unmatched_notices(spark, sf, store_base=scratch).count() == n


def test_ledger_updates_equal_the_replayed_ledger(spark, sf, scratch):
    stored = feeds.streaming_ledger_updates(spark, sf, store_base=scratch)
    lots = Tables(spark, sf).profit_lots
    keys = lots.filter(F.col("client_id").isNotNull() & F.col("sale_date").isNotNull()).select(
        "client_id", "sale_date").distinct()
    got = rows(stored.join(keys, ["client_id", "sale_date"], "left_semi"))
    want = rows(runs.tax_ledger(spark, sf, fiscal_year=None))
    assert got == want


def test_replayed_batch_is_not_added_twice(spark, sf, scratch):
    first = rows(feeds.streaming_daily_gains(spark, sf, store_base=scratch))
    # Forget that the last micro-batch committed, as after a stop between
    # publishing and committing: the restart replays it.
    commits = os.path.join(scratch, "checkpoint", "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    assert rows(feeds.streaming_daily_gains(spark, sf, store_base=scratch)) == first


def _split_feed(spark, sf, scratch, table, id_column):
    # A feed folder that first holds half of a table and later receives the rest.
    feed = os.path.join(scratch, "feed")
    for name in ("client_master", "branches"):
        getattr(Tables(spark, sf), name).write.parquet(table_path(feed, name))
    rows_ = getattr(Tables(spark, sf), table)
    early, late = rows_.filter(F.col(id_column) % 2 == 0), rows_.filter(F.col(id_column) % 2 == 1)
    early.write.parquet(table_path(feed, table))
    return feed, late


def test_notices_after_a_late_file_cover_every_sale_once(spark, sf, scratch):
    feed, late = _split_feed(spark, sf, scratch, "unmatched_sales", "trans_id")
    base = os.path.join(scratch, "job")
    feeds.streaming_unmatched_notices(spark, feed, store_base=base)
    late.write.mode("append").parquet(table_path(feed, "unmatched_sales"))
    out = feeds.streaming_unmatched_notices(spark, feed, store_base=base)
    t = Tables(spark, sf)
    want = clients.route_to_branch(t.unmatched_sales, t.client_master, t.branches).select(
        "trans_id", "client_id", "sale_date", "security", "location", "branch_email", "client_code")
    assert rows(out) == rows(want)


def test_sellers_after_a_late_file_add_only_missing_rows(spark, sf, scratch):
    feed, late = _split_feed(spark, sf, scratch, "trade_book", "trade_no")
    base = os.path.join(scratch, "job")
    feeds.streaming_selling_clients(spark, feed, store_base=base)
    late.write.mode("append").parquet(table_path(feed, "trade_book"))
    out = feeds.streaming_selling_clients(spark, feed, store_base=base)
    whole = feeds.streaming_selling_clients(spark, sf, store_base=os.path.join(scratch, "whole"))
    assert rows(out) == rows(whole)
    assert out.count() == out.distinct().count()
