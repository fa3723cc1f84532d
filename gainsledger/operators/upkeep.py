"""Maintenance of the stored tables: locking journal rows,
purging before a recomputation, period locks and manual purchase entry.

Each operator returns the new contents of the tables it changes; the jobs in
`gainsledger.plans` publish them together through a versioned store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gainsledger.functions import codes, dates


#: Given as a client id, stands for every client.
ALL_CLIENTS = "all clients"


def lock_journal(journal: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Locks the journal rows of processed client-days.

    `requests` holds (client_id, day). Returns the new journal, with lock = 1
    on every row of a requested client-day (already locked rows included) and
    every other row unchanged, and one status row per distinct request:
    matched_rows and status 1 when anything matched, else 0.
    """
    req = requests.select(F.col("client_id").cast("long"), F.col("day").cast("date")).distinct()
    keyed = journal.withColumn("_cid", codes.id_from_text("client"))
    rk = req.select(F.col("client_id").alias("_cid"), dates.midnight("day").alias("trans_sale_date"),
                    F.lit(True).alias("_hit"))
    j = keyed.join(rk, ["_cid", "trans_sale_date"], "left")
    new_journal = j.select(
        *[F.when(F.col("_hit"), F.lit(1)).otherwise(F.col("lock")).cast("int").alias("lock") if c == "lock" else F.col(c)
          for c in journal.columns]
    )
    counts = keyed.join(rk, ["_cid", "trans_sale_date"], "left_semi").groupBy(
        F.col("_cid").alias("client_id"), dates.day_of("trans_sale_date").alias("day")
    ).agg(F.count(F.lit(1)).alias("matched_rows"))
    status = req.join(counts, ["client_id", "day"], "left").select(
        "client_id", "day", F.coalesce("matched_rows", F.lit(0)).cast("long").alias("matched_rows"),
        F.when(F.col("matched_rows") > 0, 1).otherwise(0).cast("int").alias("status"),
    )
    return new_journal, status


def _removed(test: Column) -> Column:
    """A row is removed only when its test is true; a null test keeps it."""
    return F.coalesce(test, F.lit(False))


def purge_for_recompute(ledger: DataFrame, journal: DataFrame, unmatched: DataFrame, start, end,
                        client_id=None, all_clients: bool = False, respect_locks: bool = False):
    """Removes a client's ledger and journal rows of `end` and its unmatched
    sales from `start` to `end`, before recomputation.

    Returns (ledger, journal, unmatched, removed): the three reduced tables and
    one row per removed row tagged by table. All clients must be asked for
    explicitly. Locked journal rows are removed too unless `respect_locks`.
    """
    if client_id is None and not all_clients:
        raise ValueError("give a client_id or all_clients=True")
    e, s = dates.as_date(end), dates.as_date(start)

    def mine(c: Column) -> Column:
        return F.lit(True) if all_clients else (c == F.lit(client_id))

    l_test = _removed(mine(F.col("client_id")) & (F.col("sale_date") == e))
    j_test = _removed(mine(codes.id_from_text("client")) & (F.col("trans_sale_date") == dates.midnight(e)))
    if respect_locks:
        j_test = j_test & ~F.coalesce(F.col("lock") == 1, F.lit(False))
    u_test = _removed(mine(F.col("client_id")) & F.col("sale_date").between(s, e))
    removed = (
        ledger.filter(l_test).select(F.lit("ledger").alias("table_name"), "client_id",
                                     F.col("sale_date").alias("day"), F.lit(None).cast("long").alias("trans_id"))
        .unionByName(journal.filter(j_test).select(
            F.lit("journal").alias("table_name"), codes.id_from_text("client").alias("client_id"),
            dates.day_of("trans_sale_date").alias("day"), "trans_id"))
        .unionByName(unmatched.filter(u_test).select(
            F.lit("unmatched").alias("table_name"), "client_id", F.col("sale_date").alias("day"), "trans_id"))
    )
    return ledger.filter(~l_test), journal.filter(~j_test), unmatched.filter(~u_test), removed


def set_period_lock(period_locks: DataFrame, year: int, month: int) -> DataFrame:
    """Deactivates every lock and adds one active lock for `year`/`month`.

    The new lock id is one more than the largest existing id, computed as an
    aggregate inside the plan.
    """
    old = period_locks.select("lock_id", "year", "month", F.lit(0).cast("int").alias("active"))
    new = period_locks.agg((F.coalesce(F.max("lock_id"), F.lit(0)) + 1).cast("long").alias("lock_id")).select(
        "lock_id", F.lit(year).cast("int").alias("year"), F.lit(month).cast("int").alias("month"),
        F.lit(1).cast("int").alias("active"),
    )
    return old.unionByName(new)


def add_manual_purchases(manual: DataFrame, new_rows: DataFrame, entered_at) -> DataFrame:
    """Appends purchases entered by staff, stamped with the entry time.

    Amounts are truncated to whole rupees, as the purchase table stores them;
    columns absent from `new_rows` are null. Each new row must carry its
    `trans_id`, the id the entry system gave it.
    """
    if "trans_id" not in new_rows.columns:
        raise ValueError("new purchases need a trans_id column")
    stamp = F.lit(str(entered_at)).cast("timestamp_ntz")
    cols = []
    for f in manual.schema.fields:
        if f.name == "entered_at":
            cols.append(stamp.alias("entered_at"))
        elif f.name in new_rows.columns:
            c = F.col(f.name)
            if f.name == "value":
                c = c.cast(T.DecimalType(38, 6)).cast("long")
            cols.append(c.cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return manual.unionByName(new_rows.select(*cols))


# DuckDB statements of the new lock table and of the rows a purge removes,
# over the tables as views under their own names, with the default
# parameters of the jobs: the month of the last unmatched sale, and every
# client's rows of the stored ledger's last day with unmatched sales from
# that day's quarter start.

SET_PERIOD_LOCK_SQL = """
WITH d AS (SELECT max(sale_date) AS day FROM unmatched_sales)
SELECT lock_id, year, month, CAST(0 AS INTEGER) AS active FROM period_locks
UNION ALL
SELECT CAST(coalesce((SELECT max(lock_id) FROM period_locks), 0) + 1 AS BIGINT), CAST(year(d.day) AS INTEGER),
       CAST(month(d.day) AS INTEGER), CAST(1 AS INTEGER) FROM d
"""

PURGE_FOR_RECOMPUTE_SQL = """
WITH d AS (SELECT max(sale_date) AS e, CAST(date_trunc('quarter', max(sale_date)) AS DATE) AS s FROM daily_tax_summary)
SELECT 'ledger' AS table_name, client_id, sale_date AS day, CAST(NULL AS BIGINT) AS trans_id
FROM daily_tax_summary, d WHERE sale_date = d.e
UNION ALL
SELECT 'journal', CASE WHEN regexp_matches(trim(client), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(client) AS BIGINT) END,
       CAST(trans_sale_date AS DATE), trans_id
FROM journal_book, d WHERE trans_sale_date = CAST(d.e AS TIMESTAMP)
UNION ALL
SELECT 'unmatched', client_id, sale_date, trans_id FROM unmatched_sales, d WHERE sale_date BETWEEN d.s AND d.e
"""
