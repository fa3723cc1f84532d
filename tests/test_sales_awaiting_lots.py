"""Sales without an answer from upstream are reported once, whatever the order of files and restarts."""

from __future__ import annotations

import os

import pytest

from gainsledger.streaming.alerts import sales_awaiting_lots


def sell(day: str, security: str = "ABC", client: int | None = 7, side: str = "S") -> dict:
    return {"client_id": client, "security": security, "trade_date": f"{day} 10:30:00", "buy_sell": side, "qty": 1}


def lot(day: str, arrived: str | None, security: str = "ABC") -> dict:
    return {"client_id": 7, "security": security, "sale_date": day, "created_date": arrived}


def unmatched(day: str, arrived: str | None, security: str = "ABC", client: int | None = 7) -> dict:
    return {"client_id": client, "security": security, "sale_date": day, "last_updated_on": arrived}


def add(spark, more: str, feed: str) -> None:
    """More files for the three tables of a feed."""
    for name in ("trade_book", "profit_lots", "unmatched_sales"):
        spark.read.parquet(f"{more}/{name}.parquet").write.mode("append").parquet(f"{feed}/{name}.parquet")


def found(alerts) -> list[tuple]:
    return sorted((r.security, str(r.trade_day), str(r.deadline)) for r in alerts.collect())


def test_only_sales_unanswered_at_their_deadline_are_reported(spark, tables, scratch):
    folder = tables(
        trade_book=[sell("2024-03-01"), sell("2024-03-01", " abc ", side=" s "), sell("2024-03-04"), sell("2024-03-05"), sell("2024-03-06"),
                    sell("2024-03-07"), sell("2024-03-08", side="B"), sell("2024-03-08", client=None), sell("2024-03-29"), sell("2024-03-30")],
        profit_lots=[lot("2024-03-04", "2024-03-06 23:59:59", "abc"), lot("2024-03-05", "2024-03-08 00:00:00"), lot("2024-03-07", None)],
        unmatched_sales=[unmatched("2024-03-06", "2024-03-07 08:00:00"), unmatched("2024-03-06", "2024-04-01 00:00:00", client=None)])
    assert found(sales_awaiting_lots(spark, folder, scratch)) == [
        ("ABC", "2024-03-01", "2024-03-04"),  # sold twice, no answer
        ("ABC", "2024-03-05", "2024-03-08"),  # answered at the deadline, which is too late
        ("ABC", "2024-03-07", "2024-03-10"),  # the answer has no arrival time
        ("ABC", "2024-03-29", "2024-04-01"),  # due now; the sale of the 30th still waits
    ]


@pytest.mark.parametrize("files_per_batch", [1, 1000])
def test_alerts_are_given_once_over_restarts(spark, tables, scratch, files_per_batch):
    base = os.path.join(scratch, "job")
    feed = tables(trade_book=[sell("2024-03-01"), sell("2024-03-28")], unmatched_sales=[unmatched("2024-02-01", "2024-03-29 00:00:00", "XYZ")])

    def run():
        return found(sales_awaiting_lots(spark, feed, base, files_per_batch=files_per_batch))

    first = [("ABC", "2024-03-01", "2024-03-04")]
    assert run() == first
    assert run() == first
    # A late answer doesn't take the alert back, and the other sale falls due in a month without new trades.
    add(spark, tables(profit_lots=[lot("2024-03-01", "2024-04-02 00:00:00")]), feed)
    both = [*first, ("ABC", "2024-03-28", "2024-03-31")]
    assert run() == both
    # Stopped after publishing and before the stream noted it: the last micro-batch comes again.
    commits = os.path.join(base, "checkpoint", "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        os.remove(os.path.join(commits, name))
    assert run() == both
    # A trade read late, for a month already settled.
    add(spark, tables(trade_book=[sell("2024-03-01"), sell("2024-03-02")]), feed)
    assert run() == sorted([*both, ("ABC", "2024-03-02", "2024-03-05")])


def test_an_answer_read_in_a_later_batch_counts(spark, tables, scratch):
    folder = tables(trade_book=[sell("2024-03-01")], unmatched_sales=[unmatched("2024-03-20", "2024-03-22 00:00:00")])
    add(spark, tables(profit_lots=[lot("2024-03-01", "2024-03-02 00:00:00")]), folder)
    assert found(sales_awaiting_lots(spark, folder, scratch, files_per_batch=1)) == []
