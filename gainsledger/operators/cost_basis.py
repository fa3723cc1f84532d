"""Cost recovery for unmatched sales.

A sale that reached the ledger without a purchase is priced against a purchase
entered by staff: the candidate must belong to the same client and security
and must have been entered inside the sale's search window (its month when
that month is locked, otherwise its calendar quarter). The candidate with the
earliest purchase date wins; it is not used up, so one purchase may price many
sales. The matched part of the sale is prorated, the uncovered remainder is
carried at zero cost, and sales without a winner keep their stored profit.

All steps run as joins and aggregates over every client at once. Purchases
are first reduced to the earliest one per client, security and entry month;
the winner search then joins each distinct (client, security, window) once
rather than each sale, so a client or security holding a large share of the
rows never lands whole in one task and no sale fans out over candidates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gainsledger.functions import codes, dates, money
from gainsledger.rules import LEDGER_MAX_SHORT_DAYS, REPORT_MAX_SHORT_DAYS


def active_lock_months(period_locks: DataFrame) -> DataFrame:
    """Distinct (year, month) pairs closed for purchase entry.

    The result is bounded by the calendar (at most twelve rows per year), so it
    is safe to broadcast whatever the size of the lock table.
    """
    return (
        period_locks.filter((F.col("active") == 1) & F.col("year").isNotNull() & F.col("month").isNotNull())
        .select(F.col("year").alias("_lock_year"), F.col("month").alias("_lock_month"))
        .distinct()
        .withColumn("_locked", F.lit(True))
    )


def purchase_window(sales: DataFrame, period_locks: DataFrame) -> DataFrame:
    """Adds the entry-time window in which a sale's purchase is searched.

    The window is the sale's calendar month if that month holds an active
    lock, else its calendar quarter. Both ends are midnight timestamps and
    inclusive, so an entry made later on the last day falls outside, by
    rule. Adds `locked`, `window_start` and `window_end`.
    """
    locks = F.broadcast(active_lock_months(period_locks))
    s = sales.filter(F.col("sale_date").isNotNull())
    joined = s.join(
        locks,
        (F.year(s["sale_date"]) == locks["_lock_year"]) & (F.month(s["sale_date"]) == locks["_lock_month"]),
        "left",
    )
    locked = F.coalesce(F.col("_locked"), F.lit(False))
    start = F.when(locked, dates.month_start("sale_date")).otherwise(dates.quarter_start("sale_date"))
    end = F.when(locked, F.last_day("sale_date")).otherwise(dates.quarter_end("sale_date"))
    return joined.select(
        *[s[c] for c in s.columns],
        locked.alias("locked"),
        dates.midnight(start).alias("window_start"),
        dates.midnight(end).alias("window_end"),
    )


def candidate_purchases(manual: DataFrame) -> DataFrame:
    """Hand-entered purchases that can price a sale, keyed for the search."""
    return manual.select(
        codes.id_from_text("client_id").alias("_client"),
        codes.code("security").alias("_security"),
        dates.quarter_start(dates.day_of("entered_at")).alias("_quarter"),
        "entered_at",
        F.col("trans_id").alias("purchase_id"),
        "purchase_date",
        F.col("qty").alias("purchase_qty"),
        F.col("value").alias("purchase_value"),
        F.col("buy_expense").alias("purchase_expense"),
    ).filter(
        F.col("_client").isNotNull() & F.col("_security").isNotNull()
        & F.col("entered_at").isNotNull() & (F.col("purchase_qty") > 0)
    )


def _pairable(sales: DataFrame) -> Column:
    return (F.col("sell_value") > 0) & (F.col("qty") > 0)


def purchase_buckets(manual: DataFrame) -> DataFrame:
    """The best candidate purchase per client, security and month of entry.

    Windows are whole months or whole quarters that end at the midnight
    starting their last day, so a purchase's fate depends only on its entry
    month and on whether it was entered after that midnight (`_late`). The
    earliest purchase of each such bucket is found with a `min` that combines
    on the map side, so even a client and security holding a large share of
    all purchases reduce to at most two rows per month before any join.
    """
    cands = candidate_purchases(manual)
    order = F.struct(
        F.col("purchase_date").isNotNull().alias("has_date"),
        F.col("purchase_date").alias("d"),
        F.col("purchase_id").alias("id"),
        "purchase_qty", "purchase_value", "purchase_expense",
    )
    entry_day = dates.day_of("entered_at")
    late = F.col("entered_at") > dates.midnight(F.last_day(entry_day))
    return cands.groupBy(
        "_client", "_security", "_quarter", dates.month_start(entry_day).alias("_month"), late.alias("_late")
    ).agg(F.min(order).alias("_w"))


def earliest_purchase(sales: DataFrame, manual: DataFrame, period_locks: DataFrame) -> DataFrame:
    """Each unmatched sale with the hand-entered purchase it is priced against.

    One row per sale with a client and a sale date: the sale's own columns, its
    window, a normalised `_security`, a `paired` flag and the winner's
    `purchase_id`, `purchase_date`, `purchase_qty`, `purchase_value` and
    `purchase_expense` (all null when unpaired). Only sales with a positive
    value and quantity are paired. The winner has the earliest purchase date,
    a null date first, ties going to the lowest purchase id.

    Each distinct (client, security, window) meets the purchase buckets of
    its quarter: a bucket lies in the window when its month does, except that
    purchases entered after the last midnight of the window's last month fall
    outside, by rule.
    """
    s = purchase_window(sales.filter(F.col("client_id").isNotNull()), period_locks).withColumn(
        "_security", codes.code("security")
    )
    windows = (
        s.filter(_pairable(s) & F.col("_security").isNotNull())
        .select(
            F.col("client_id").alias("_client"), "_security",
            dates.quarter_start(dates.day_of("window_start")).alias("_quarter"),
            "window_start", "window_end",
        )
        .distinct()
    )
    buckets = purchase_buckets(manual)
    # A window never crosses a quarter, so the quarter of the entry is an
    # equi-key; each key holds at most six buckets.
    first_month = dates.day_of("window_start")
    last_month = dates.month_start(dates.day_of("window_end"))
    hits = windows.join(buckets, ["_client", "_security", "_quarter"]).filter(
        (F.col("_month") >= first_month) & (F.col("_month") <= last_month)
        & ~(F.col("_late") & (F.col("_month") == last_month))
    )
    winners = hits.groupBy("_client", "_security", "window_start", "window_end").agg(F.min("_w").alias("_w"))
    w = winners.select(
        F.col("_client").alias("client_id"), "_security", "window_start", "window_end",
        F.col("_w.id").alias("purchase_id"), F.col("_w.d").alias("purchase_date"),
        F.col("_w.purchase_qty").alias("purchase_qty"), F.col("_w.purchase_value").alias("purchase_value"),
        F.col("_w.purchase_expense").alias("purchase_expense"),
        F.lit(True).alias("_found"),
    )
    joined = s.join(w, ["client_id", "_security", "window_start", "window_end"], "left")
    paired = F.coalesce(_pairable(joined) & F.col("_found"), F.lit(False))
    pcols = ["purchase_id", "purchase_date", "purchase_qty", "purchase_value", "purchase_expense"]
    return joined.select(
        *[c for c in s.columns],
        paired.alias("paired"),
        *[F.when(paired, F.col(c)).alias(c) for c in pcols],
    )


def holding_days(sale_date: Column, purchase_date: Column, max_short_days: int) -> Column:
    """Calendar days held; the report threshold counts at least one day."""
    days = F.datediff(sale_date, purchase_date)
    if max_short_days >= REPORT_MAX_SHORT_DAYS:
        days = F.when(days.isNotNull(), F.greatest(days, F.lit(1)))
    return days


def term_for(days: Column, max_short_days: int) -> Column:
    return F.when(days > max_short_days, F.lit("LT")).otherwise(F.lit("ST"))


def _matched_values(p: DataFrame, exact_unit_price: bool = False) -> dict[str, Column]:
    """Prorated values of the matched part of a paired sale.

    Sale quantity Q, value V (whole rupees), charges X; winner quantity q,
    value v, expense x. Proceeds and sale expense are prorated by q / Q when
    the purchase does not cover the sale; the cost uses the whole-rupee unit
    cost v div q as the rules require.
    """
    Q, V, X = F.col("qty"), F.col("sell_value"), F.col("other_charges")
    q, v, x = F.col("purchase_qty"), F.col("purchase_value"), F.col("purchase_expense")
    m = F.least(Q, q)
    full = Q <= q
    dec0 = T.DecimalType(38, 0)
    proceeds3 = F.when(full, V.cast(money.MONEY3)).otherwise(money.ratio(q.cast(dec0) * V, Q, 3))
    if exact_unit_price:
        cost = money.ratio(m.cast(dec0) * v, q, 3).cast(money.MONEY3)
    else:
        cost = (m.cast(dec0) * money.int_div(v, q.cast("long"))).cast(money.MONEY)
    sale_expense = F.when(full, X).otherwise(money.ratio(q * X, Q, 3)).cast(money.MONEY3)
    buy_expense = money.ratio(m * x, q, 3).cast(money.MONEY3)
    profit = money.r3(proceeds3 - cost - sale_expense - buy_expense).cast(money.MONEY3)
    return {
        "qty": m.cast("int"),
        "proceeds": money.r2(proceeds3).cast(money.MONEY),
        "cost": money.r2(cost).cast(money.MONEY),
        "sale_expense": sale_expense,
        "buy_expense": buy_expense,
        "profit": profit,
    }


def _residual_values(p: DataFrame, exact_unit_price: bool = False) -> dict[str, Column]:
    """The uncovered remainder r = Q - q of a paired sale, at zero cost."""
    Q, V, X = F.col("qty"), F.col("sell_value"), F.col("other_charges")
    r = Q - F.col("purchase_qty")
    if exact_unit_price:
        proceeds = money.ratio(r.cast(T.DecimalType(38, 0)) * V, Q, 3).cast(money.MONEY3)
    else:
        proceeds = (r.cast("long") * money.int_div(V, Q.cast("long"))).cast(money.MONEY)
    sale_expense = money.ratio(r * X, Q, 3).cast(money.MONEY3)
    return {
        "qty": r.cast("int"),
        "proceeds": money.r2(proceeds).cast(money.MONEY),
        "sale_expense": sale_expense,
        "profit": (proceeds - sale_expense).cast(money.MONEY3),
    }


def matched_portion(paired: DataFrame, exact_unit_price: bool = False) -> DataFrame:
    """The priced, matched part of each paired sale."""
    p = paired.filter("paired")
    v = _matched_values(p, exact_unit_price)
    return p.select("trans_id", *[c.alias(n) for n, c in v.items()])


def residual_quantity(paired: DataFrame, exact_unit_price: bool = False) -> DataFrame:
    """Zero-cost row for the quantity a paired sale's purchase does not cover."""
    p = paired.filter(F.col("paired") & (F.col("qty") > F.col("purchase_qty")))
    v = _residual_values(p, exact_unit_price)
    return p.select("trans_id", *[c.alias(n) for n, c in v.items()])


def sales_without_purchase(paired: DataFrame) -> DataFrame:
    """Unpaired sales at zero cost with their stored profit."""
    p = paired.filter(~F.col("paired"))
    return p.select(
        "trans_id", "client_id", "sale_date", "qty",
        F.col("sell_value").cast(money.MONEY).alias("proceeds"),
        F.col("other_charges").cast(money.MONEY3).alias("sale_expense"),
        F.col("profit").cast(money.MONEY3).alias("profit"),
    )


def classify_term(paired: DataFrame, max_short_days: int = LEDGER_MAX_SHORT_DAYS) -> DataFrame:
    """Holding days and ST/LT label of each matched portion."""
    p = paired.filter("paired")
    days = holding_days(F.col("sale_date"), F.col("purchase_date"), max_short_days)
    return p.select("trans_id", days.cast("int").alias("holding_days"), term_for(days, max_short_days).alias("term"))


RESOLVED_FIELDS = [
    ("row_kind", T.StringType()), ("qty", T.IntegerType()), ("buy_qty", T.IntegerType()),
    ("proceeds", money.MONEY), ("cost", money.MONEY), ("sale_expense", money.MONEY3),
    ("buy_expense", money.MONEY3), ("profit", money.MONEY3), ("purchase_id", T.LongType()),
    ("purchase_date", T.DateType()), ("holding_days", T.IntegerType()), ("term", T.StringType()),
]


def _row(values: dict[str, Column]) -> Column:
    return F.struct(*[values[n].cast(t).alias(n) for n, t in RESOLVED_FIELDS])


def resolve_unmatched(paired: DataFrame, max_short_days: int = LEDGER_MAX_SHORT_DAYS,
                      carry: tuple[str, ...] = (), exact_unit_price: bool = False) -> DataFrame:
    """Every unmatched sale priced as one or two rows.

    A paired sale gives a 'matched' row and, when its purchase covers only part
    of it, a 'residual' row; an unpaired sale gives one 'unpaired' row carrying
    its stored profit. All three come from one pass over the paired sales.
    `carry` names further sale columns to keep on every row, so reports need
    not join back to the sales.
    """
    mv = _matched_values(paired, exact_unit_price)
    rv = _residual_values(paired, exact_unit_price)
    days = holding_days(F.col("sale_date"), F.col("purchase_date"), max_short_days)
    zero_days = F.lit(1 if max_short_days >= REPORT_MAX_SHORT_DAYS else 0)
    nul = {n: F.lit(None) for n in ("purchase_id", "purchase_date")}
    matched = _row({
        "row_kind": F.lit("matched"), **mv, "buy_qty": mv["qty"],
        "purchase_id": F.col("purchase_id"), "purchase_date": F.col("purchase_date"),
        "holding_days": days, "term": term_for(days, max_short_days),
    })
    residual = _row({
        "row_kind": F.lit("residual"), **rv, "buy_qty": F.lit(0), "cost": F.lit(0), "buy_expense": F.lit(0),
        **nul, "holding_days": zero_days, "term": F.lit("ST"),
    })
    unpaired = _row({
        "row_kind": F.lit("unpaired"), "qty": F.col("qty"), "buy_qty": F.lit(0),
        "proceeds": F.col("sell_value"), "cost": F.lit(0), "sale_expense": F.col("other_charges"),
        "buy_expense": F.lit(0), "profit": F.col("profit"), **nul,
        "holding_days": zero_days, "term": F.lit("ST"),
    })
    rows = F.array(
        F.when(F.col("paired"), matched),
        F.when(F.col("paired") & (F.col("qty") > F.col("purchase_qty")), residual),
        F.when(~F.col("paired"), unpaired),
    )
    return paired.select(
        "trans_id", "client_id", "sale_date", "security", *carry,
        F.inline(F.filter(rows, lambda r: r.isNotNull())),
    ).select("trans_id", "row_kind", "client_id", "sale_date", "security", *[n for n, _ in RESOLVED_FIELDS[1:]],
             *carry)


def manual_purchase_coverage(paired: DataFrame) -> DataFrame:
    """Per sale month: sales fully, partly or not paired with a purchase."""
    full = F.col("paired") & (F.col("qty") <= F.col("purchase_qty"))
    part = F.col("paired") & (F.col("qty") > F.col("purchase_qty"))
    g = paired.groupBy(dates.month_start("sale_date").alias("month")).agg(
        F.count(F.lit(1)).alias("sales"),
        F.count(F.when(full, 1)).alias("fully_paired"),
        F.count(F.when(part, 1)).alias("partly_paired"),
        F.count(F.when(~F.col("paired"), 1)).alias("unpaired"),
    )
    return g.withColumn("coverage", ((F.col("fully_paired") + F.col("partly_paired")) / F.col("sales")).cast("double"))


def unpaired_sales_aging(paired: DataFrame, clients: DataFrame) -> DataFrame:
    """Per client, unmatched sales still without a usable purchase."""
    agg = paired.filter(~F.col("paired")).groupBy("client_id").agg(
        F.count(F.lit(1)).alias("sales"),
        F.coalesce(F.sum("sell_value"), F.lit(0)).cast("long").alias("sell_value"),
        F.min("sale_date").alias("oldest"),
    )
    loc = clients.select("client_id", codes.code("location").alias("location"))
    return agg.join(loc, "client_id", "left").select("client_id", "location", "sales", "sell_value", "oldest")


# DuckDB statements of what the cost-recovery steps return, over the tables
# as views under their own names. Tests compare the operators with them.


def _rounded_ratio_sql(scaled_numerator: str, denominator: str, places: int) -> str:
    """Exact numerator / denominator rounded half away from zero, where the
    numerator is already multiplied by 10**places and whole."""
    n, d = f"CAST({scaled_numerator} AS HUGEINT)", f"CAST({denominator} AS HUGEINT)"
    mag = f"((abs({n}) * 2 + abs({d})) // (2 * abs({d})))"
    signed = f"(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -{mag} ELSE {mag} END)"
    unit = "0." + "0" * (places - 1) + "1"
    return f"(CASE WHEN {d} <> 0 THEN CAST(CAST({signed} AS DECIMAL(38,0)) * {unit} AS DECIMAL(38,{places})) END)"


PAIRED_SALES_SQL = """
WITH locks AS (
  SELECT DISTINCT year, month FROM period_locks WHERE active = 1 AND year IS NOT NULL AND month IS NOT NULL),
windowed AS (
  SELECT u.*, l.year IS NOT NULL AS locked,
    CAST(CASE WHEN l.year IS NOT NULL THEN date_trunc('month', u.sale_date)
              ELSE date_trunc('quarter', u.sale_date) END AS DATE) AS wstart,
    CASE WHEN l.year IS NOT NULL THEN last_day(u.sale_date)
         ELSE CAST(date_trunc('quarter', u.sale_date) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) END AS wend
  FROM unmatched_sales u LEFT JOIN locks l ON l.year = year(u.sale_date) AND l.month = month(u.sale_date)
  WHERE u.sale_date IS NOT NULL),
sales AS (
  SELECT * EXCLUDE (wstart, wend), CAST(wstart AS TIMESTAMP) AS window_start, CAST(wend AS TIMESTAMP) AS window_end
  FROM windowed),
cands AS (
  SELECT trans_id AS pid,
         CASE WHEN regexp_matches(trim(client_id), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(client_id) AS BIGINT) END AS cid,
         upper(trim(security)) AS sec, entered_at, purchase_date AS pdate, qty AS pq, value AS pv, buy_expense AS px
  FROM manual_purchases WHERE qty > 0),
ranked AS (
  SELECT s.trans_id AS sid, c.*,
         row_number() OVER (PARTITION BY s.trans_id ORDER BY c.pdate ASC NULLS FIRST, c.pid) AS rn
  FROM sales s JOIN cands c ON c.cid = s.client_id AND c.sec = upper(trim(s.security))
   AND c.entered_at BETWEEN s.window_start AND s.window_end
  WHERE s.sell_value > 0 AND s.qty > 0),
paired AS (
  SELECT s.*, r.pid IS NOT NULL AS paired, r.pid AS purchase_id, r.pdate AS purchase_date, r.pq AS purchase_qty,
         r.pv AS purchase_value, r.px AS purchase_expense
  FROM sales s LEFT JOIN (SELECT * FROM ranked WHERE rn = 1) r ON r.sid = s.trans_id
  WHERE s.client_id IS NOT NULL)
"""

PURCHASE_WINDOW_SQL = PAIRED_SALES_SQL + """
SELECT trans_id, client_id, sale_date, locked, window_start, window_end FROM sales
"""

EARLIEST_PURCHASE_SQL = PAIRED_SALES_SQL + """
SELECT trans_id, purchase_id, purchase_date, purchase_qty, purchase_value FROM paired
"""

_PROCEEDS3 = ("CASE WHEN qty <= purchase_qty THEN CAST(sell_value AS DECIMAL(38,3)) ELSE "
              + _rounded_ratio_sql("CAST(purchase_qty AS HUGEINT) * sell_value * 1000", "qty", 3) + " END")
_SALE_EXPENSE = ("CASE WHEN qty <= purchase_qty THEN CAST(other_charges AS DECIMAL(38,3)) ELSE "
                 + _rounded_ratio_sql("purchase_qty * other_charges * 1000", "qty", 3) + " END")
_BUY_EXPENSE = _rounded_ratio_sql("least(qty, purchase_qty) * purchase_expense * 1000", "purchase_qty", 3)
_COST = "CAST(least(qty, purchase_qty) * (purchase_value // purchase_qty) AS DECIMAL(38,2))"

MATCHED_PORTION_SQL = PAIRED_SALES_SQL + f"""
, m AS (
  SELECT trans_id, least(qty, purchase_qty) AS m_qty, {_PROCEEDS3} AS p3, {_COST} AS cost,
         {_SALE_EXPENSE} AS sx, {_BUY_EXPENSE} AS bx
  FROM paired WHERE paired)
SELECT trans_id, CAST(m_qty AS INTEGER) AS qty, CAST(round(p3, 2) AS DECIMAL(18,2)) AS proceeds,
       CAST(cost AS DECIMAL(18,2)) AS cost, CAST(sx AS DECIMAL(18,3)) AS sale_expense,
       CAST(bx AS DECIMAL(18,3)) AS buy_expense, CAST(round(p3 - cost - sx - bx, 3) AS DECIMAL(18,3)) AS profit
FROM m
"""

_RESIDUAL_SALE_EXPENSE = _rounded_ratio_sql("(qty - purchase_qty) * other_charges * 1000", "qty", 3)

RESIDUAL_QUANTITY_SQL = PAIRED_SALES_SQL + f"""
, r AS (
  SELECT trans_id, qty - purchase_qty AS r_qty,
         CAST((qty - purchase_qty) * (sell_value // qty) AS DECIMAL(38,2)) AS proceeds,
         {_RESIDUAL_SALE_EXPENSE} AS sx
  FROM paired WHERE paired AND qty > purchase_qty)
SELECT trans_id, CAST(r_qty AS INTEGER) AS qty, CAST(proceeds AS DECIMAL(18,2)) AS proceeds,
       CAST(sx AS DECIMAL(18,3)) AS sale_expense, CAST(proceeds - sx AS DECIMAL(18,3)) AS profit
FROM r
"""

SALES_WITHOUT_PURCHASE_SQL = PAIRED_SALES_SQL + """
SELECT trans_id, client_id, sale_date, qty, CAST(sell_value AS DECIMAL(18,2)) AS proceeds,
       CAST(other_charges AS DECIMAL(18,3)) AS sale_expense, CAST(profit AS DECIMAL(18,3)) AS profit
FROM paired WHERE NOT paired
"""

CLASSIFY_TERM_SQL = PAIRED_SALES_SQL + """
SELECT trans_id, CAST(date_diff('day', purchase_date, sale_date) AS INTEGER) AS holding_days,
       CASE WHEN date_diff('day', purchase_date, sale_date) > 0 THEN 'LT' ELSE 'ST' END AS term
FROM paired WHERE paired
"""

def resolved_sales_sql(max_short_days: int = LEDGER_MAX_SHORT_DAYS, carry: str = "") -> str:
    """DuckDB statement of resolve_unmatched under a holding-day threshold;
    `carry` lists further sale columns, each followed by a comma."""
    days = "date_diff('day', purchase_date, sale_date)"
    if max_short_days >= REPORT_MAX_SHORT_DAYS:
        days = f"(CASE WHEN {days} IS NOT NULL THEN greatest({days}, 1) END)"
    zero_days = 1 if max_short_days >= REPORT_MAX_SHORT_DAYS else 0
    return PAIRED_SALES_SQL + f"""
SELECT {carry} trans_id, 'matched' AS row_kind, client_id, sale_date, security,
       CAST(least(qty, purchase_qty) AS INTEGER) AS qty, CAST(least(qty, purchase_qty) AS INTEGER) AS buy_qty,
       CAST(round({_PROCEEDS3}, 2) AS DECIMAL(18,2)) AS proceeds, CAST({_COST} AS DECIMAL(18,2)) AS cost,
       CAST({_SALE_EXPENSE} AS DECIMAL(18,3)) AS sale_expense, CAST({_BUY_EXPENSE} AS DECIMAL(18,3)) AS buy_expense,
       CAST(round({_PROCEEDS3} - {_COST} - {_SALE_EXPENSE} - {_BUY_EXPENSE}, 3) AS DECIMAL(18,3)) AS profit,
       purchase_id, purchase_date, CAST({days} AS INTEGER) AS holding_days,
       CASE WHEN {days} > {max_short_days} THEN 'LT' ELSE 'ST' END AS term
FROM paired WHERE paired
UNION ALL
SELECT {carry} trans_id, 'residual', client_id, sale_date, security, CAST(qty - purchase_qty AS INTEGER), 0,
       CAST((qty - purchase_qty) * (sell_value // qty) AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2)),
       CAST({_RESIDUAL_SALE_EXPENSE} AS DECIMAL(18,3)), CAST(0 AS DECIMAL(18,3)),
       CAST((qty - purchase_qty) * (sell_value // qty) - {_RESIDUAL_SALE_EXPENSE} AS DECIMAL(18,3)),
       NULL, NULL, {zero_days}, 'ST'
FROM paired WHERE paired AND qty > purchase_qty
UNION ALL
SELECT {carry} trans_id, 'unpaired', client_id, sale_date, security, qty, 0,
       CAST(sell_value AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2)), CAST(other_charges AS DECIMAL(18,3)),
       CAST(0 AS DECIMAL(18,3)), CAST(profit AS DECIMAL(18,3)), NULL, NULL, {zero_days}, 'ST'
FROM paired WHERE NOT paired
"""


RESOLVE_UNMATCHED_SQL = resolved_sales_sql()

MANUAL_PURCHASE_COVERAGE_SQL = PAIRED_SALES_SQL + """
SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, count(*) AS sales,
       count(*) FILTER (WHERE paired AND qty <= purchase_qty) AS fully_paired,
       count(*) FILTER (WHERE paired AND qty > purchase_qty) AS partly_paired,
       count(*) FILTER (WHERE NOT paired) AS unpaired,
       CAST(count(*) FILTER (WHERE paired) AS DOUBLE) / count(*) AS coverage
FROM paired GROUP BY 1
"""

UNPAIRED_SALES_AGING_SQL = PAIRED_SALES_SQL + """
SELECT p.client_id, upper(trim(c.location)) AS location, count(*) AS sales,
       CAST(coalesce(sum(p.sell_value), 0) AS BIGINT) AS sell_value, min(p.sale_date) AS oldest
FROM paired p LEFT JOIN client_master c ON c.client_id = p.client_id
WHERE NOT p.paired GROUP BY 1, 2
"""
