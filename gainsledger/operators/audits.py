"""Data-quality audits and input checks over the withholding tables.

Each audit is a single pass of filters and aggregates. Where a check needs
neighbouring days it looks only within a client-month, so a client holding a
large share of the rows still spreads over many small groups.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gainsledger.functions import codes, dates, money
from gainsledger.functions.money import MONEY


def _sum0(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0))


def _or0(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0))


def client_quarter_gains(lots: DataFrame) -> DataFrame:
    """Per client and quarter: lot profit by term, lot count and sale days."""
    kind = codes.term_kind("term")
    return (
        lots.filter(F.col("client_id").isNotNull() & F.col("sale_date").isNotNull())
        .groupBy("client_id", dates.quarter_start("sale_date").alias("quarter_start"))
        .agg(
            money.money(_sum0(F.when(kind == "ST", F.col("profit")))).alias("st_profit"),
            money.money(_sum0(F.when(kind == "LT", F.col("profit")))).alias("lt_profit"),
            F.count(F.lit(1)).alias("lots"),
            F.countDistinct("sale_date").alias("sale_days"),
        )
    )


def lot_profit_audit(lots: DataFrame) -> DataFrame:
    """Lots whose stored profit differs from proceeds less cost and expenses."""
    expected = money.money(F.col("sale_value") - F.col("buy_value") - F.col("buy_expense") - F.col("sell_expense"))
    inputs = ["profit", "sale_value", "buy_value", "buy_expense", "sell_expense"]
    present = F.lit(True)
    for c in inputs:
        present = present & F.col(c).isNotNull()
    l = lots.filter(present).withColumn("expected", expected)
    return l.filter(F.col("profit") != F.col("expected")).select(
        "trans_id", "profit", "expected", money.money(F.col("profit") - F.col("expected")).alias("difference")
    )


BUY_PARTS = ("purchase_brokerage", "purchase_service_tax", "purchase_exchange_levy", "purchase_stamp_duty")
SELL_PARTS = ("sale_brokerage", "sale_service_tax", "sale_exchange_levy", "sale_stamp_duty")


def expense_component_check(lots: DataFrame) -> DataFrame:
    """Lots whose buy or sell expense differs from the sum of its charges."""
    def parts(cols) -> Column:
        total = F.lit(0)
        for c in cols:
            total = total + F.coalesce(F.col(c), F.lit(0))
        return total

    buy_gap = money.money(F.col("buy_expense") - parts(BUY_PARTS))
    sell_gap = money.money(F.col("sell_expense") - parts(SELL_PARTS))
    out = lots.select("trans_id", buy_gap.alias("buy_gap"), sell_gap.alias("sell_gap"))
    return out.filter(
        (F.col("buy_gap").isNotNull() & (F.col("buy_gap") != 0)) | (F.col("sell_gap").isNotNull() & (F.col("sell_gap") != 0))
    )


def security_isin_conflicts(lots: DataFrame, unmatched: DataFrame, manual: DataFrame, trades: DataFrame) -> DataFrame:
    """Securities recorded with more than one ISIN across the four tables.

    Rows are first counted per security and ISIN, so that the sets of ISINs
    are built from one row for each pair.
    """
    def pairs(df: DataFrame) -> DataFrame:
        return df.select(codes.code("security").alias("security"), F.trim("isin").alias("isin"))

    allp = pairs(lots).unionByName(pairs(unmatched)).unionByName(pairs(manual)).unionByName(pairs(trades))
    valid = allp.filter(
        F.col("security").isNotNull() & (F.col("security") != "") & F.col("isin").isNotNull() & (F.col("isin") != "")
    )
    counted = valid.groupBy("security", "isin").agg(F.count(F.lit(1)).alias("_n"))
    g = counted.groupBy("security").agg(
        F.array_sort(F.collect_list("isin")).alias("isins"), F.sum("_n").cast("long").alias("row_count")
    )
    return g.filter(F.size("isins") >= 2)


def holding_band(days: Column) -> Column:
    """Holding-period band of a lot."""
    return (
        F.when(days.isNull() | (days < 0), F.lit("unknown"))
        .when(days <= 30, F.lit("0-30"))
        .when(days <= 90, F.lit("31-90"))
        .when(days <= 365, F.lit("91-365"))
        .when(days <= 730, F.lit("366-730"))
        .otherwise(F.lit("731+"))
    )


def holding_period_profile(lots: DataFrame) -> DataFrame:
    """Count and profit of lots by term and holding-period band."""
    kind = codes.term_kind("term")
    term = F.when(kind == "ST", F.lit(codes.SHORT_TERM)).when(kind == "LT", F.lit(codes.LONG_TERM)).otherwise("other")
    return lots.groupBy(term.alias("term"), holding_band(F.col("holding_days")).alias("band")).agg(
        F.count(F.lit(1)).alias("lots"), money.money(_sum0(F.col("profit"))).alias("profit")
    )


def inactive_lots_in_gains(lots: DataFrame) -> DataFrame:
    """Client-days whose gains include lots flagged inactive."""
    return (
        lots.filter((F.col("active") == 0) & F.col("client_id").isNotNull() & F.col("sale_date").isNotNull())
        .groupBy("client_id", "sale_date")
        .agg(F.count(F.lit(1)).alias("inactive_lots"), money.money(_sum0(F.col("profit"))).alias("inactive_profit"))
    )


UNMATCHED_CONTENT = ("client_id", "sale_date", "isin", "qty", "sell_value", "profit", "other_charges")


def repeated_unmatched_uploads(unmatched: DataFrame) -> DataFrame:
    """Unmatched sales whose content was loaded more than once.

    Copies are counted first; ids are gathered for repeated content only."""
    keyed = unmatched.withColumn("_security", codes.code("security"))
    keys = [*UNMATCHED_CONTENT, "_security"]
    repeated = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= 2).select(
        *[F.col(k).alias(f"{k}_") for k in keys])
    same = reduce(and_, (F.col(k).eqNullSafe(F.col(f"{k}_")) for k in keys))
    return keyed.join(repeated, same, "left_semi").groupBy(*keys).agg(
        F.min("trans_id").alias("first_id"), F.count(F.lit(1)).alias("copies"),
        F.array_sort(F.collect_list("trans_id")).alias("ids"),
    ).select("first_id", "copies", "ids")


def ledger_duplicate_days(ledger: DataFrame) -> DataFrame:
    """Client-days stored more than once, with whether the copies agree."""
    versions = ledger.groupBy(*ledger.columns).agg(F.count(F.lit(1)).alias("_n"))
    g = versions.groupBy("client_id", "sale_date").agg(
        F.sum("_n").cast("long").alias("copies"), F.count(F.lit(1)).alias("distinct_versions")
    )
    return g.filter(F.col("copies") >= 2).withColumn("conflicting", F.col("distinct_versions") > 1)


def ledger_continuity_breaks(ledger: DataFrame) -> DataFrame:
    """Stored days whose opening differs from the previous day's closing in
    the same month.

    Client-days holding conflicting versions are left out. Rows are
    partitioned once by client and month, which serves both the per-day
    de-duplication and the previous-day lookup.
    """
    rows = ledger.filter(F.col("sale_date").isNotNull()).withColumn("_month", dates.month_start("sale_date"))
    per_day = (
        rows.repartition("client_id", "_month")
        .groupBy("client_id", "_month", "sale_date")
        .agg(F.collect_set(F.struct(*ledger.columns)).alias("_v"))
        .filter(F.size("_v") == 1)
        .select("client_id", "_month", "sale_date", F.col("_v")[0].alias("r"))
    )
    w = Window.partitionBy("client_id", "_month").orderBy("sale_date")
    j = per_day.select(
        "client_id", "sale_date",
        F.lag("sale_date").over(w).alias("prev_date"),
        F.col("r.opening_st").alias("o_st"), F.col("r.opening_lt").alias("o_lt"),
        F.lag("r.closing_st").over(w).alias("pc_st"), F.lag("r.closing_lt").over(w).alias("pc_lt"),
    ).filter(F.col("prev_date").isNotNull())
    out = j.select(
        "client_id", "sale_date", "prev_date",
        (~F.col("o_st").eqNullSafe(F.col("pc_st"))).alias("break_st"),
        (~F.col("o_lt").eqNullSafe(F.col("pc_lt"))).alias("break_lt"),
    )
    return out.filter(F.col("break_st") | F.col("break_lt"))


def journal_ledger_reconciliation(journal: DataFrame, ledger: DataFrame) -> DataFrame:
    """Client-days where posted journal amounts differ from the ledger's tax.

    Both sides are stacked and summed in one aggregate instead of a full
    outer join; a side with no rows counts 0.
    """
    j = journal.select(
        codes.id_from_text("client").alias("client_id"), dates.day_of("trans_sale_date").alias("sale_date"),
        F.col("total_tax").cast(MONEY).alias("_j"), F.lit(None).cast(MONEY).alias("_l"),
    ).filter(F.col("client_id").isNotNull())
    l = ledger.distinct().select(
        "client_id", "sale_date", F.lit(None).cast(MONEY).alias("_j"),
        (F.coalesce("st_tax", F.lit(0)) + F.coalesce("lt_tax", F.lit(0))).cast(MONEY).alias("_l"),
    )
    g = j.unionByName(l).groupBy("client_id", "sale_date").agg(
        money.money(_sum0(F.col("_j"))).alias("journal_total"), money.money(_sum0(F.col("_l"))).alias("ledger_total")
    )
    return g.filter(F.col("journal_total") != F.col("ledger_total")).withColumn(
        "difference", money.money(F.col("journal_total") - F.col("ledger_total"))
    )


def ledger_drift(stored: DataFrame, computed: DataFrame) -> DataFrame:
    """Client-days where the stored ledger no longer agrees with a fresh
    computation of the ledger from today's inputs.

    Each distinct stored version of a client-day is compared with the
    computed row on st_tax, lt_tax, adjusted_st and adjusted_lt (nulls equal
    to nulls). status is 'differs', 'not_computed' (stored but no computed
    row: the day lost its lots, or the row has no client or date) or
    'not_stored' (computed but never posted).
    """
    vals = ["st_tax", "lt_tax", "adjusted_st", "adjusted_lt"]
    s = stored.distinct().select("client_id", "sale_date", *[F.col(v).cast(MONEY).alias(f"stored_{v}") for v in vals],
                                 F.lit(True).alias("_s"))
    c = computed.select("client_id", "sale_date", *[F.col(v).cast(MONEY).alias(f"computed_{v}") for v in vals],
                        F.lit(True).alias("_c"))
    j = s.join(c, ["client_id", "sale_date"], "full")
    same = F.lit(True)
    for v in vals:
        same = same & F.col(f"stored_{v}").eqNullSafe(F.col(f"computed_{v}"))
    status = (F.when(F.col("_c").isNull(), F.lit("not_computed")).when(F.col("_s").isNull(), F.lit("not_stored"))
              .when(~same, F.lit("differs")))
    return j.withColumn("status", status).filter(F.col("status").isNotNull()).select(
        "client_id", "sale_date", *[f"stored_{v}" for v in vals], *[f"computed_{v}" for v in vals], "status")


def ledger_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Client-days whose withheld tax differs between two states of the stored
    ledger, with both taxes; one is null if that state has no such day. Exactly
    repeated rows count once, and a null tax counts 0."""
    def tax(rows: DataFrame, name: str) -> DataFrame:
        known = rows.distinct().filter(F.col("client_id").isNotNull() & F.col("sale_date").isNotNull())
        return known.groupBy("client_id", "sale_date").agg(
            money.money(F.sum(_or0("st_tax") + _or0("lt_tax"))).alias(name))

    both = tax(old, "old_tax").join(tax(new, "new_tax"), ["client_id", "sale_date"], "full")
    return both.filter(~F.col("old_tax").eqNullSafe(F.col("new_tax"))).withColumn(
        "change", money.money(_or0("new_tax") - _or0("old_tax")))


def repeated_journal_postings(journal: DataFrame) -> DataFrame:
    """Journal postings recorded more than once for the same client, day,
    amount and description."""
    g = journal.groupBy(
        F.trim("client").alias("client"), dates.day_of("trans_sale_date").alias("sale_date"), "total_tax", "description"
    ).agg(F.count(F.lit(1)).alias("copies"), F.count(F.when(F.col("lock") == 1, 1)).alias("locked"))
    return g.filter(F.col("copies") >= 2)


def journal_refunds_by_month(journal: DataFrame) -> DataFrame:
    """Per month, the count and total of refund postings."""
    return (
        journal.filter(F.col("total_tax") < 0)
        .groupBy(dates.month_start(dates.day_of("trans_sale_date")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("refunds"),
            money.money(F.sum("total_tax")).alias("refund_total"),
            F.countDistinct(F.trim("client")).alias("clients"),
        )
    )


def unmatched_only_days(lots: DataFrame, unmatched: DataFrame) -> DataFrame:
    """Client-days with unmatched sales but no matched lot."""
    u = (
        unmatched.filter(F.col("client_id").isNotNull() & F.col("sale_date").isNotNull())
        .groupBy("client_id", "sale_date")
        .agg(F.count(F.lit(1)).alias("sales"), _sum0(F.col("sell_value")).cast("long").alias("sell_value"))
    )
    return u.join(lots.select("client_id", "sale_date").distinct(), ["client_id", "sale_date"], "left_anti")


def branch_unmatched_summary(unmatched: DataFrame, clients: DataFrame) -> DataFrame:
    """Per branch and sale day: count, value and clients of unmatched sales.

    Sales are first summed per client and day, so the client join and the
    branch aggregate see one row per client-day however skewed the sales.
    """
    per_client = unmatched.groupBy("client_id", "sale_date").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("sell_value").alias("_v")
    )
    loc = clients.select("client_id", codes.code("location").alias("branch"))
    j = per_client.join(loc, "client_id", "left")
    return j.groupBy("branch", "sale_date").agg(
        F.sum("_n").cast("long").alias("sales"),
        _sum0(F.col("_v")).cast("long").alias("sell_value"),
        F.count("client_id").alias("clients"),
    )


def locked_rows_at_risk(journal: DataFrame, end, client_id=None, all_clients: bool = False) -> DataFrame:
    """Locked postings a purge for recomputation of `end` would delete."""
    if client_id is None and not all_clients:
        raise ValueError("give a client_id or all_clients=True")
    cond = (F.col("lock") == 1) & (F.col("trans_sale_date") == dates.midnight(dates.as_date(end)))
    if not all_clients:
        cond = cond & (codes.id_from_text("client") == F.lit(client_id))
    return journal.filter(cond).select("trans_id", "client", "trans_sale_date", "total_tax", "description")


def replay_scope(lots: DataFrame, unmatched: DataFrame, manual: DataFrame, cutoff) -> DataFrame:
    """Client-quarters to recompute because inputs arrived or changed after
    `cutoff`, with the sources that marked them."""
    t = F.lit(str(cutoff)).cast("timestamp_ntz")
    marks = (
        lots.filter((F.col("created_date") > t) | (F.col("last_updated_on") > t))
        .select("client_id", dates.quarter_start("sale_date").alias("quarter_start"), F.lit("lots").alias("source"))
        .unionByName(
            unmatched.filter(F.col("last_updated_on") > t).select(
                "client_id", dates.quarter_start("sale_date").alias("quarter_start"), F.lit("unmatched").alias("source")
            )
        )
        .unionByName(
            manual.filter(F.col("entered_at") > t).select(
                codes.id_from_text("client_id").alias("client_id"),
                dates.quarter_start(dates.day_of("entered_at")).alias("quarter_start"),
                F.lit("manual").alias("source"),
            )
        )
    )
    return (
        marks.filter(F.col("client_id").isNotNull() & F.col("quarter_start").isNotNull())
        .groupBy("client_id", "quarter_start")
        .agg(F.array_sort(F.collect_set("source")).alias("sources"))
    )


# DuckDB statements of what the audits return, over the tables as views
# under their own names. Tests compare the operators with them.

_KIND = "CASE upper(trim(term)) WHEN 'SHORT TERM' THEN 'ST' WHEN 'LONG TERM' THEN 'LT' END"

CLIENT_QUARTER_GAINS_SQL = f"""
SELECT client_id, CAST(date_trunc('quarter', sale_date) AS DATE) AS quarter_start,
       CAST(coalesce(sum(CASE WHEN {_KIND} = 'ST' THEN profit END), 0) AS DECIMAL(18,2)) AS st_profit,
       CAST(coalesce(sum(CASE WHEN {_KIND} = 'LT' THEN profit END), 0) AS DECIMAL(18,2)) AS lt_profit,
       count(*) AS lots, count(DISTINCT sale_date) AS sale_days
FROM profit_lots WHERE client_id IS NOT NULL AND sale_date IS NOT NULL
GROUP BY 1, 2
"""

LOT_PROFIT_AUDIT_SQL = """
SELECT trans_id, profit, CAST(sale_value - buy_value - buy_expense - sell_expense AS DECIMAL(18,2)) AS expected,
       CAST(profit - (sale_value - buy_value - buy_expense - sell_expense) AS DECIMAL(18,2)) AS difference
FROM profit_lots
WHERE profit IS NOT NULL AND sale_value IS NOT NULL AND buy_value IS NOT NULL AND buy_expense IS NOT NULL
  AND sell_expense IS NOT NULL AND profit <> sale_value - buy_value - buy_expense - sell_expense
"""

EXPENSE_COMPONENT_CHECK_SQL = """
SELECT * FROM (
  SELECT trans_id,
    CAST(buy_expense - (coalesce(purchase_brokerage, 0) + coalesce(purchase_service_tax, 0)
         + coalesce(purchase_exchange_levy, 0) + coalesce(purchase_stamp_duty, 0)) AS DECIMAL(18,2)) AS buy_gap,
    CAST(sell_expense - (coalesce(sale_brokerage, 0) + coalesce(sale_service_tax, 0)
         + coalesce(sale_exchange_levy, 0) + coalesce(sale_stamp_duty, 0)) AS DECIMAL(18,2)) AS sell_gap
  FROM profit_lots)
WHERE coalesce(buy_gap, 0) <> 0 OR coalesce(sell_gap, 0) <> 0
"""

SECURITY_ISIN_CONFLICTS_SQL = """
WITH p AS (
  SELECT upper(trim(security)) AS s, trim(isin) AS i FROM profit_lots
  UNION ALL SELECT upper(trim(security)), trim(isin) FROM unmatched_sales
  UNION ALL SELECT upper(trim(security)), trim(isin) FROM manual_purchases
  UNION ALL SELECT upper(trim(security)), trim(isin) FROM trade_book)
SELECT s AS security, list_sort(list(DISTINCT i)) AS isins, count(*) AS row_count
FROM p WHERE s IS NOT NULL AND s <> '' AND i IS NOT NULL AND i <> ''
GROUP BY s HAVING count(DISTINCT i) >= 2
"""

HOLDING_PERIOD_PROFILE_SQL = f"""
SELECT CASE {_KIND} WHEN 'ST' THEN 'Short Term' WHEN 'LT' THEN 'Long Term' ELSE 'other' END AS term,
       CASE WHEN holding_days IS NULL OR holding_days < 0 THEN 'unknown' WHEN holding_days <= 30 THEN '0-30'
            WHEN holding_days <= 90 THEN '31-90' WHEN holding_days <= 365 THEN '91-365'
            WHEN holding_days <= 730 THEN '366-730' ELSE '731+' END AS band,
       count(*) AS lots, CAST(coalesce(sum(profit), 0) AS DECIMAL(18,2)) AS profit
FROM profit_lots GROUP BY 1, 2
"""

INACTIVE_LOTS_IN_GAINS_SQL = """
SELECT client_id, sale_date, count(*) AS inactive_lots, CAST(coalesce(sum(profit), 0) AS DECIMAL(18,2)) AS inactive_profit
FROM profit_lots WHERE active = 0 AND client_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY 1, 2
"""

REPEATED_UNMATCHED_UPLOADS_SQL = """
SELECT min(trans_id) AS first_id, count(*) AS copies, list_sort(list(trans_id)) AS ids
FROM unmatched_sales
GROUP BY client_id, sale_date, upper(trim(security)), isin, qty, sell_value, profit, other_charges
HAVING count(*) >= 2
"""

LEDGER_DUPLICATE_DAYS_SQL = """
WITH c AS (SELECT client_id, sale_date, count(*) AS copies FROM daily_tax_summary GROUP BY 1, 2),
v AS (SELECT client_id, sale_date, count(*) AS distinct_versions
      FROM (SELECT DISTINCT * FROM daily_tax_summary) GROUP BY 1, 2)
SELECT c.client_id, c.sale_date, c.copies, v.distinct_versions, v.distinct_versions > 1 AS conflicting
FROM c JOIN v ON c.client_id IS NOT DISTINCT FROM v.client_id AND c.sale_date IS NOT DISTINCT FROM v.sale_date
WHERE c.copies >= 2
"""

LEDGER_CONTINUITY_BREAKS_SQL = """
WITH d AS (SELECT DISTINCT * FROM daily_tax_summary WHERE sale_date IS NOT NULL),
n AS (SELECT *, count(*) OVER (PARTITION BY client_id, sale_date) AS versions FROM d),
p AS (
  SELECT client_id, sale_date, opening_st, opening_lt,
         lag(sale_date) OVER w AS prev_date, lag(closing_st) OVER w AS pc_st, lag(closing_lt) OVER w AS pc_lt
  FROM n WHERE versions = 1 WINDOW w AS (PARTITION BY client_id ORDER BY sale_date))
SELECT client_id, sale_date, prev_date,
       opening_st IS DISTINCT FROM pc_st AS break_st, opening_lt IS DISTINCT FROM pc_lt AS break_lt
FROM p
WHERE prev_date IS NOT NULL AND date_trunc('month', prev_date) = date_trunc('month', sale_date)
  AND (opening_st IS DISTINCT FROM pc_st OR opening_lt IS DISTINCT FROM pc_lt)
"""

JOURNAL_LEDGER_RECONCILIATION_SQL = """
WITH j AS (
  SELECT CAST(trim(client) AS BIGINT) AS client_id, CAST(trans_sale_date AS DATE) AS sale_date,
         CAST(coalesce(sum(total_tax), 0) AS DECIMAL(18,2)) AS journal_total
  FROM journal_book WHERE regexp_matches(trim(client), '^[+-]?[0-9]+$') GROUP BY 1, 2),
l AS (
  SELECT client_id, sale_date, CAST(sum(coalesce(st_tax, 0) + coalesce(lt_tax, 0)) AS DECIMAL(18,2)) AS ledger_total
  FROM (SELECT DISTINCT * FROM daily_tax_summary) GROUP BY 1, 2),
b AS (
  SELECT coalesce(j.client_id, l.client_id) AS client_id, coalesce(j.sale_date, l.sale_date) AS sale_date,
         coalesce(j.journal_total, 0) AS journal_total, coalesce(l.ledger_total, 0) AS ledger_total
  FROM j FULL OUTER JOIN l ON j.client_id IS NOT DISTINCT FROM l.client_id AND j.sale_date IS NOT DISTINCT FROM l.sale_date)
SELECT client_id, sale_date, CAST(journal_total AS DECIMAL(18,2)) AS journal_total,
       CAST(ledger_total AS DECIMAL(18,2)) AS ledger_total,
       CAST(journal_total - ledger_total AS DECIMAL(18,2)) AS difference
FROM b WHERE journal_total <> ledger_total
"""

REPEATED_JOURNAL_POSTINGS_SQL = """
SELECT trim(client) AS client, CAST(trans_sale_date AS DATE) AS sale_date, total_tax, description,
       count(*) AS copies, count(*) FILTER (WHERE lock = 1) AS locked
FROM journal_book GROUP BY 1, 2, 3, 4 HAVING count(*) >= 2
"""

JOURNAL_REFUNDS_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', trans_sale_date) AS DATE) AS month, count(*) AS refunds,
       CAST(sum(total_tax) AS DECIMAL(18,2)) AS refund_total, count(DISTINCT trim(client)) AS clients
FROM journal_book WHERE total_tax < 0 GROUP BY 1
"""

UNMATCHED_ONLY_DAYS_SQL = """
SELECT client_id, sale_date, count(*) AS sales, CAST(coalesce(sum(sell_value), 0) AS BIGINT) AS sell_value
FROM unmatched_sales u
WHERE client_id IS NOT NULL AND sale_date IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM profit_lots l WHERE l.client_id = u.client_id AND l.sale_date = u.sale_date)
GROUP BY 1, 2
"""

BRANCH_UNMATCHED_SUMMARY_SQL = """
SELECT upper(trim(c.location)) AS branch, u.sale_date, count(*) AS sales,
       CAST(coalesce(sum(u.sell_value), 0) AS BIGINT) AS sell_value, count(DISTINCT u.client_id) AS clients
FROM unmatched_sales u LEFT JOIN client_master c ON c.client_id = u.client_id
GROUP BY 1, 2
"""

LOCKED_ROWS_AT_RISK_SQL = """
SELECT trans_id, client, trans_sale_date, total_tax, description FROM journal_book
WHERE lock = 1 AND trans_sale_date = CAST(CAST((SELECT max(trans_sale_date) FROM journal_book) AS DATE) AS TIMESTAMP)
"""

REPLAY_SCOPE_SQL = """
WITH t AS (SELECT CAST(date_trunc('quarter', max(sale_date)) AS TIMESTAMP) AS cutoff FROM profit_lots),
m AS (
  SELECT client_id, CAST(date_trunc('quarter', sale_date) AS DATE) AS q, 'lots' AS src FROM profit_lots, t
  WHERE created_date > t.cutoff OR last_updated_on > t.cutoff
  UNION ALL
  SELECT client_id, CAST(date_trunc('quarter', sale_date) AS DATE), 'unmatched' FROM unmatched_sales, t
  WHERE last_updated_on > t.cutoff
  UNION ALL
  SELECT CASE WHEN regexp_matches(trim(client_id), '^[+-]?[0-9]+$') THEN CAST(trim(client_id) AS BIGINT) END,
         CAST(date_trunc('quarter', entered_at) AS DATE), 'manual' FROM manual_purchases, t
  WHERE entered_at > t.cutoff)
SELECT client_id, q AS quarter_start, list_sort(list(DISTINCT src)) AS sources
FROM m WHERE client_id IS NOT NULL AND q IS NOT NULL GROUP BY 1, 2
"""


def _ledger_drift_sql() -> str:
    from gainsledger.operators.ledger import TAX_LEDGER_SQL

    vals = ["st_tax", "lt_tax", "adjusted_st", "adjusted_lt"]
    sv = ", ".join(f"CAST({v} AS DECIMAL(18,2)) AS stored_{v}" for v in vals)
    cv = ", ".join(f"CAST({v} AS DECIMAL(18,2)) AS computed_{v}" for v in vals)
    same = " AND ".join(f"s.stored_{v} IS NOT DISTINCT FROM c.computed_{v}" for v in vals)
    return f"""
WITH s AS (SELECT client_id, sale_date, {sv}, true AS _s FROM (SELECT DISTINCT * FROM daily_tax_summary)),
c AS (SELECT client_id, sale_date, {cv}, true AS _c FROM ({TAX_LEDGER_SQL})),
j AS (
  SELECT coalesce(s.client_id, c.client_id) AS client_id, coalesce(s.sale_date, c.sale_date) AS sale_date,
         {", ".join(f"s.stored_{v}" for v in vals)}, {", ".join(f"c.computed_{v}" for v in vals)},
         CASE WHEN c._c IS NULL THEN 'not_computed' WHEN s._s IS NULL THEN 'not_stored'
              WHEN NOT ({same}) THEN 'differs' END AS status
  FROM s FULL OUTER JOIN c ON s.client_id = c.client_id AND s.sale_date = c.sale_date)
SELECT * FROM j WHERE status IS NOT NULL
"""


LEDGER_DRIFT_SQL = _ledger_drift_sql()
