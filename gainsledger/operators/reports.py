"""Statements and reports over lots, priced sales and the stored ledger.

Per-period roll-ups take boundary values (the month's first opening, last
closing) with `max_by` over a (date, value) key inside the same aggregate
that sums the flows, so each report reads the ledger once and shuffles once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gainsledger.functions import codes, dates, money
from gainsledger.functions.money import MONEY, RATE
from gainsledger.operators import ledger as ledger_ops
from gainsledger.operators import trades as trade_ops
from gainsledger.rules import DEFAULT_FISCAL_YEAR


def first_value(v: str, d: str = "sale_date") -> Column:
    """Value on the earliest date; the greatest when several rows share it."""
    return F.max_by(F.col(v), F.struct(-F.unix_date(F.col(d)), F.col(v)))


def last_value(v: str, d: str = "sale_date") -> Column:
    """Value on the latest date; the greatest when several rows share it."""
    return F.max_by(F.col(v), F.struct(F.unix_date(F.col(d)), F.col(v)))


def _m0(c: Column) -> Column:
    return F.coalesce(c, F.lit(0)).cast(MONEY)


def quarterly_statement(ledger: DataFrame, day, client_id=None) -> DataFrame:
    """Three rows per client for the calendar quarter of `day`, one per month.

    The whole quarter counts, including days after `day`. Opening comes from
    the month's earliest row, closing and rate from its latest; gains and tax
    are summed. Months without rows are zero-filled.
    """
    d = dates.as_date(day)
    qs, qe = dates.quarter_start(d), dates.quarter_end(d)
    rows = ledger.filter(F.col("sale_date").between(qs, qe) & F.col("client_id").isNotNull())
    if client_id is not None:
        rows = rows.filter(F.col("client_id") == F.lit(client_id))
    rows = rows.distinct()
    agg = rows.groupBy("client_id", dates.month_start("sale_date").alias("month_start")).agg(
        first_value("opening_st").alias("opening_st"), last_value("closing_st").alias("closing_st"),
        F.sum("setoff_st").alias("gain_st"), F.sum("st_tax").alias("tax_st"), last_value("st_tax_pct").alias("pct_st"),
        first_value("opening_lt").alias("opening_lt"), last_value("closing_lt").alias("closing_lt"),
        F.sum("setoff_lt").alias("gain_lt"), F.sum("lt_tax").alias("tax_lt"), last_value("lt_tax_pct").alias("pct_lt"),
    )
    spine = rows.select("client_id").distinct().select(
        "client_id", F.explode(F.array(qs, F.add_months(qs, 1), F.add_months(qs, 2))).alias("month_start")
    )
    j = spine.join(agg, ["client_id", "month_start"], "left")
    vals = ["opening_st", "closing_st", "gain_st", "tax_st", "pct_st",
            "opening_lt", "closing_lt", "gain_lt", "tax_lt", "pct_lt"]
    return j.select(
        "client_id", F.quarter("month_start").alias("quarter"), F.month("month_start").alias("month"),
        F.date_format("month_start", "MMMM").alias("month_name"),
        *[_m0(F.col(v)).alias(v) for v in vals],
    )


def returns_report(ledger: DataFrame, clients: DataFrame, start, end) -> DataFrame:
    """Each client's last stored rows of each month in range, kept when a
    term's adjusted gain is positive. The last day is picked before the gain
    test, so a month ending on a loss drops out."""
    rows = ledger.filter(F.col("sale_date").between(dates.as_date(start), dates.as_date(end))).withColumn(
        "month", dates.month_start("sale_date")
    )
    w = Window.partitionBy("client_id", "month")
    last = rows.withColumn("_last", F.max("sale_date").over(w)).filter(F.col("sale_date") == F.col("_last"))
    kept = last.filter((F.col("adjusted_st") > 0) | (F.col("adjusted_lt") > 0))
    j = kept.join(clients.select("client_id", "pan", "name"), "client_id")
    return j.select(
        "client_id", "month", "sale_date", "pan", "name",
        money.money(F.col("adjusted_st")).alias("adjusted_st"), money.money(F.col("adjusted_lt")).alias("adjusted_lt"),
        money.money(F.greatest(F.coalesce("adjusted_st", F.lit(0)), F.lit(0))).alias("st_gain"),
        money.money(F.greatest(F.coalesce("adjusted_lt", F.lit(0)), F.lit(0))).alias("lt_gain"),
        money.money(F.col("st_tax")).alias("st_tax"), money.money(F.col("lt_tax")).alias("lt_tax"),
    )


RATE_PARTS = ("tax_rate", "surcharge", "total_tax_rate")


def rate_parts(rates: DataFrame, fiscal_year: str = DEFAULT_FISCAL_YEAR) -> DataFrame:
    """Base rate, surcharge and total rate of each term and band of one year,
    one row; a part is null when its key is missing or repeated."""
    term, band = codes.code("term"), codes.code("band")
    aggs = []
    for name, (t, b) in ledger_ops.RATE_KEYS.items():
        hit = (term == t) & (band == b)
        aggs.append(F.count(F.when(hit, 1)).alias(f"_n_{name}"))
        for p in RATE_PARTS:
            aggs.append(F.max(F.when(hit, F.col(p))).alias(f"_{p}_{name}"))
    g = rates.filter(F.trim("fiscal_year") == fiscal_year).groupBy(F.trim("fiscal_year").alias("fiscal_year")).agg(*aggs)
    return g.select(
        "fiscal_year",
        *[F.when(F.col(f"_n_{n}") == 1, F.col(f"_{p}_{n}")).cast(RATE).alias(f"{n}_{p}")
          for n in ledger_ops.RATE_KEYS for p in RATE_PARTS],
    )


def _split(tax: Column, setoff: Column, term: str) -> dict[str, Column]:
    high = setoff > money.BAND_LIMIT

    def part(p: str) -> Column:
        return F.when(high, F.col(f"{term}_high_{p}")).otherwise(F.col(f"{term}_low_{p}"))

    total = part("total_tax_rate")
    base = money.money(money.ratio(tax * (part("tax_rate") * 100), total * 100, 2))
    surcharge = money.money(money.r2(base * part("surcharge") / 100))
    cess = money.money(tax - base - surcharge)
    return {f"{term}_base": base, f"{term}_surcharge": surcharge, f"{term}_cess": cess}


def monthly_summary(ledger: DataFrame, rates: DataFrame, fiscal_year: str = DEFAULT_FISCAL_YEAR) -> DataFrame:
    """Monthly roll-up per client with each term's tax split into base,
    surcharge and cess. The band is that of the month's summed set-off gain.
    Rows without a sale date belong to no month and are left out."""
    rows = ledger.filter(F.col("sale_date").isNotNull()).distinct()
    flows = ["st_profit", "lt_profit", "setoff_st", "setoff_lt"]
    g = rows.groupBy("client_id", dates.month_start("sale_date").alias("month")).agg(
        *[F.sum(c).alias(c) for c in flows],
        first_value("opening_st").alias("opening_st"), first_value("opening_lt").alias("opening_lt"),
        last_value("closing_st").alias("closing_st"), last_value("closing_lt").alias("closing_lt"),
        last_value("adjusted_st").alias("adjusted_st"), last_value("adjusted_lt").alias("adjusted_lt"),
        F.sum("st_tax").alias("st_tax"), F.sum("lt_tax").alias("lt_tax"),
    )
    parts = rate_parts(rates, fiscal_year)
    j = g.withColumn("fiscal_year", F.lit(fiscal_year)).join(F.broadcast(parts), "fiscal_year", "left")
    st = _split(F.col("st_tax"), F.col("setoff_st"), "st")
    lt = _split(F.col("lt_tax"), F.col("setoff_lt"), "lt")
    keep = flows + ["opening_st", "opening_lt", "closing_st", "closing_lt", "adjusted_st", "adjusted_lt",
                    "st_tax", "lt_tax"]
    return j.select(
        "client_id", "month", *[money.money(F.col(c)).alias(c) for c in keep],
        *[c.alias(n) for n, c in {**st, **lt}.items()],
    )


def row_tax(kind: Column, profit: Column, scale: int = 6) -> dict[str, Column]:
    """A row's own rate and unrounded tax, the band chosen from its profit
    alone (rate columns must be attached). Unknown terms give nulls. `scale`
    is the profit's decimals and four more: two of the rate, two of the percent."""
    low_band = profit <= money.BAND_LIMIT
    pct = (
        F.when(kind == "ST", F.when(low_band, F.col("st_low")).otherwise(F.col("st_high")))
        .when(kind == "LT", F.when(low_band, F.col("lt_low")).otherwise(F.col("lt_high")))
    ).cast(RATE)
    amount = (profit * pct * F.lit("0.01").cast(T.DecimalType(3, 2))).cast(T.DecimalType(38, scale))
    return {"tax_pct": pct, "tax_amount": F.when(pct.isNotNull(), amount)}


def lot_row_tax(lots: DataFrame, rates: DataFrame, fiscal_year: str = DEFAULT_FISCAL_YEAR) -> DataFrame:
    """Per matched lot, the detail report's rate and unrounded tax."""
    r = ledger_ops.with_rates(lots.select("trans_id", "client_id", "sale_date", "term", "profit"), rates, fiscal_year)
    t = row_tax(codes.term_kind("term"), F.col("profit"))
    return r.select("trans_id", "client_id", "sale_date", "profit", t["tax_pct"].alias("tax_pct"),
                    t["tax_amount"].alias("tax_amount"))


def top_withholding_clients(ledger: DataFrame, k: int = 10, start=None, end=None) -> DataFrame:
    """The k clients with the most net tax withheld over a date range; rows
    without a client id belong to no client and are left out.

    The top k are taken with a per-partition top-k and a merge; only those k
    rows are gathered and numbered.
    """
    rows = ledger
    if start is not None:
        rows = rows.filter(F.col("sale_date") >= dates.as_date(start))
    if end is not None:
        rows = rows.filter(F.col("sale_date") <= dates.as_date(end))
    net = rows.filter(F.col("client_id").isNotNull()).distinct().groupBy("client_id").agg(
        money.money(F.sum(F.coalesce("st_tax", F.lit(0)) + F.coalesce("lt_tax", F.lit(0)))).alias("net_tax")
    )
    top = net.orderBy(F.desc("net_tax"), F.asc_nulls_first("client_id")).limit(k)
    # The k rows are numbered inside one array: a bounded set, ranked without
    # a window over the whole result.
    entries = F.struct((-F.col("net_tax")).alias("o"), F.col("client_id").alias("c"), F.col("net_tax").alias("n"))
    ranked = top.agg(F.array_sort(F.collect_list(entries)).alias("a")).select(F.posexplode("a"))
    return ranked.select((F.col("pos") + 1).cast("int").alias("position"), F.col("col.c").alias("client_id"),
                         F.col("col.n").alias("net_tax"))


def quarterly_withholding_certificate(ledger: DataFrame, clients: DataFrame) -> DataFrame:
    """Per client and calendar quarter, what a withholding certificate states:
    the client's PAN and name, the quarter's set-off gains per term and the
    tax withheld per term and in total. Exact repeated ledger rows count once;
    quarters where the net tax withheld is zero issue no certificate."""
    rows = ledger.filter(F.col("client_id").isNotNull() & F.col("sale_date").isNotNull()).distinct()
    g = rows.groupBy("client_id", dates.quarter_start("sale_date").alias("quarter_start")).agg(
        money.money(F.coalesce(F.sum("setoff_st"), F.lit(0))).alias("gain_st"),
        money.money(F.coalesce(F.sum("setoff_lt"), F.lit(0))).alias("gain_lt"),
        money.money(F.coalesce(F.sum("st_tax"), F.lit(0))).alias("tax_st"),
        money.money(F.coalesce(F.sum("lt_tax"), F.lit(0))).alias("tax_lt"),
    ).withColumn("tax_total", money.money(F.col("tax_st") + F.col("tax_lt"))).filter(F.col("tax_total") != 0)
    return g.join(clients.select("client_id", "pan", "name"), "client_id").select(
        "client_id", "quarter_start", "pan", "name", "gain_st", "gain_lt", "tax_st", "tax_lt", "tax_total"
    )


def branch_withholding_summary(ledger: DataFrame, clients: DataFrame) -> DataFrame:
    """Per branch and month, the tax withheld from the branch's clients, the
    refunds among it and the number of clients taxed, for branch statements
    and reconciliation. The branch is the client's location, trimmed and
    upper-cased (null when the client is unknown). Exact repeated ledger rows
    count once; a row's net tax is st_tax + lt_tax, a null term counting 0.

    Ledger rows are summed per client and month first, so the join with the
    client master and the branch aggregate see one row per client-month
    however many days a client holds.
    """
    rows = ledger.filter(F.col("sale_date").isNotNull()).distinct()
    net = F.coalesce(F.col("st_tax"), F.lit(0)) + F.coalesce(F.col("lt_tax"), F.lit(0))
    per_client = rows.groupBy("client_id", dates.month_start("sale_date").alias("month")).agg(
        F.sum(F.coalesce(F.col("st_tax"), F.lit(0))).alias("_st"),
        F.sum(F.coalesce(F.col("lt_tax"), F.lit(0))).alias("_lt"),
        F.sum(F.when(net < 0, net).otherwise(0)).alias("_refund"),
        F.max(net != 0).alias("_taxed"),
    )
    loc = clients.select("client_id", codes.code("location").alias("branch"))
    j = per_client.join(loc, "client_id", "left")
    return j.groupBy("branch", "month").agg(
        money.money(F.sum("_st")).alias("st_tax"),
        money.money(F.sum("_lt")).alias("lt_tax"),
        money.money(F.sum(F.col("_st") + F.col("_lt"))).alias("net_tax"),
        money.money(F.sum("_refund")).alias("refunds"),
        F.count(F.when(F.col("_taxed"), F.col("client_id"))).alias("clients_taxed"),
    )


def quarter_end_balances(ledger: DataFrame) -> DataFrame:
    """Each client's closing balances on its last ledger day of each quarter."""
    g = ledger.filter(F.col("sale_date").isNotNull()).groupBy(
        "client_id", dates.quarter_start("sale_date").alias("quarter_start")
    ).agg(
        F.max("sale_date").alias("last_day"),
        last_value("closing_st").alias("closing_st"),
        last_value("closing_lt").alias("closing_lt"),
    )
    return g.select("client_id", "quarter_start", "last_day",
                    money.money(F.col("closing_st")).alias("closing_st"),
                    money.money(F.col("closing_lt")).alias("closing_lt"))


def upper_band_days(ledger: DataFrame) -> DataFrame:
    """Stored days whose adjusted gain in either term takes the higher band."""
    hs = F.coalesce(F.col("adjusted_st") > money.BAND_LIMIT, F.lit(False))
    hl = F.coalesce(F.col("adjusted_lt") > money.BAND_LIMIT, F.lit(False))
    return ledger.filter(hs | hl).distinct().select(
        "client_id", "sale_date",
        money.money(F.col("adjusted_st")).alias("adjusted_st"), money.money(F.col("adjusted_lt")).alias("adjusted_lt"),
        hs.alias("high_st"), hl.alias("high_lt"),
    )


def _with_client(rows: DataFrame, clients: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    c = clients.select(
        "client_id", F.col("name").alias("client_name"), "trade_code",
        codes.client_code("location", "trade_code").alias("client_code"), *extra,
    )
    return rows.join(c, "client_id")


def term_code(term: Column) -> Column:
    """'LG' for a long-term row, 'SG' for anything else."""
    return F.when(codes.term_kind(term) == "LT", F.lit("LG")).otherwise(F.lit("SG"))


def daily_transactions_report(lots: DataFrame, unmatched: DataFrame, clients: DataFrame, trades: DataFrame,
                              day, client_id=None) -> DataFrame:
    """A day's lots plus its raw unmatched sales per client, with client
    details and product. Manual purchases are ignored; identical rows appear
    once."""
    d = dates.as_date(day)
    l = lots.filter(F.col("sale_date") == d)
    u = unmatched.filter(F.col("sale_date") == d)
    if client_id is not None:
        l = l.filter(F.col("client_id") == F.lit(client_id))
        u = u.filter(F.col("client_id") == F.lit(client_id))
    lot_rows = l.select(
        "client_id", "buy_qty", "buy_value", "buy_date", "sale_date", "trans_id",
        term_code(F.col("term")).alias("term_code"), "sale_qty", "sale_value", "isin", "security",
    )
    sale_rows = u.select(
        "client_id", F.lit(0).alias("buy_qty"), F.lit(0).cast(T.DecimalType(15, 2)).alias("buy_value"),
        F.col("sale_date").alias("buy_date"), "sale_date", "trans_id", F.lit("SG").alias("term_code"),
        F.col("qty").alias("sale_qty"), F.col("sell_value").cast(T.DecimalType(15, 2)).alias("sale_value"),
        "isin", "security",
    )
    rows = trade_ops.with_trade_attributes(lot_rows.unionByName(sale_rows), trade_ops.trades_between(trades, d, d))
    out = _with_client(rows, clients).select(
        "client_name", "trade_code", "client_code", "client_id", "buy_qty", "buy_value", "buy_date", "sale_date",
        "trans_id", "term_code", "sale_qty", "sale_value", "isin", "security", "product",
    )
    return out.distinct()


def transaction_detail_report(lots: DataFrame, resolved: DataFrame, clients: DataFrame,
                              trades: DataFrame, rates: DataFrame, start, end, client_id=None,
                              fiscal_year: str | None = DEFAULT_FISCAL_YEAR) -> DataFrame:
    """Lots plus priced unmatched sales over a date range, each with client
    details, holding days, its own rate and unrounded tax, by sale date.

    `resolved` is the output of resolve_unmatched under the report threshold,
    carrying the sales' `isin`.
    Priced rows carry id 0 and the sale date when they have no purchase date,
    so identical priced rows collapse into one, by rule.
    """
    s, e = dates.as_date(start), dates.as_date(end)
    l = lots.filter(F.col("sale_date").between(s, e))
    r = resolved.filter(F.col("sale_date").between(s, e))
    if client_id is not None:
        l = l.filter(F.col("client_id") == F.lit(client_id))
        r = r.filter(F.col("client_id") == F.lit(client_id))
    lot_rows = l.select(
        "client_id", "buy_qty", "buy_value", "buy_date", "sale_date", "trans_id", codes.term_kind("term").alias("_kind"),
        term_code(F.col("term")).alias("term_code"), "sale_qty", "sale_value", "isin", "security",
        F.col("holding_days"), F.col("profit").cast(money.MONEY3).alias("profit"),
        F.col("buy_expense").cast(money.MONEY3).alias("buy_expense"),
        F.col("sell_expense").cast(money.MONEY3).alias("sell_expense"),
    )
    priced = r.select(
        "client_id", F.col("buy_qty"), F.col("cost").cast(T.DecimalType(15, 2)).alias("buy_value"),
        F.coalesce("purchase_date", "sale_date").alias("buy_date"), "sale_date", F.lit(0).cast("long").alias("trans_id"),
        F.col("term").alias("_kind"), F.when(F.col("term") == "LT", "LG").otherwise("SG").alias("term_code"),
        F.col("qty").alias("sale_qty"), F.col("proceeds").cast(T.DecimalType(15, 2)).alias("sale_value"),
        "isin", "security", "holding_days", "profit",
        F.col("buy_expense"), F.col("sale_expense").alias("sell_expense"),
    )
    rows = trade_ops.with_trade_attributes(lot_rows.unionByName(priced), trade_ops.trades_between(trades, s, e))
    rated = ledger_ops.with_rates(_with_client(rows, clients, ("pan",)), rates, fiscal_year)
    t = row_tax(F.col("_kind"), F.col("profit"), scale=7)
    out = rated.select(
        "client_name", "trade_code", "client_code", "client_id", "pan", "buy_qty", "buy_value", "buy_date",
        "sale_date", "trans_id", "term_code", "sale_qty", "sale_value", "isin", "security", "product",
        "series_code", "holding_days", "profit", "buy_expense", "sell_expense",
        t["tax_pct"].alias("tax_pct"), t["tax_amount"].alias("tax_amount"),
    ).distinct()
    # Rows are ordered by sale date; the further keys only make the order
    # repeatable and let the range partitioner split a day holding many rows.
    return out.orderBy(F.asc_nulls_first("sale_date"), "client_id", "trans_id", "security", "buy_date",
                       "term_code", "sale_qty", "profit")


# DuckDB statements of what the reports return, over the tables as views
# under their own names, with the default parameters of the runs: the stored
# ledger's last day, its whole span, fiscal year 2023-2024 and k = 10.

def _rates_of_2023(value: str) -> str:
    from gainsledger.operators.ledger import _rate

    keys = {"st_low": ("SHORT TERM", "<= 50,00,000"), "st_high": ("SHORT TERM", "> 50,00,000"),
            "lt_low": ("LONG TERM", "<= 50,00,000"), "lt_high": ("LONG TERM", "> 50,00,000")}
    cols = ", ".join(f"CAST({_rate(t, b, value)} AS DECIMAL(5,2)) AS {k}_{value}" for k, (t, b) in keys.items())
    return f"SELECT {cols} FROM tax_rates WHERE trim(fiscal_year) = '2023-2024'"


QUARTERLY_STATEMENT_SQL = """
WITH d AS (SELECT CAST(date_trunc('quarter', max(sale_date)) AS DATE) AS qs FROM daily_tax_summary),
r AS (SELECT DISTINCT t.* FROM daily_tax_summary t, d
      WHERE t.client_id IS NOT NULL AND t.sale_date >= d.qs AND t.sale_date < d.qs + INTERVAL 3 MONTH),
b AS (SELECT client_id, CAST(date_trunc('month', sale_date) AS DATE) AS ms, min(sale_date) AS f, max(sale_date) AS l
      FROM r GROUP BY 1, 2),
a AS (
  SELECT b.client_id, b.ms,
         max(r.opening_st) FILTER (WHERE r.sale_date = b.f) AS opening_st,
         max(r.closing_st) FILTER (WHERE r.sale_date = b.l) AS closing_st,
         sum(r.setoff_st) AS gain_st, sum(r.st_tax) AS tax_st,
         max(r.st_tax_pct) FILTER (WHERE r.sale_date = b.l) AS pct_st,
         max(r.opening_lt) FILTER (WHERE r.sale_date = b.f) AS opening_lt,
         max(r.closing_lt) FILTER (WHERE r.sale_date = b.l) AS closing_lt,
         sum(r.setoff_lt) AS gain_lt, sum(r.lt_tax) AS tax_lt,
         max(r.lt_tax_pct) FILTER (WHERE r.sale_date = b.l) AS pct_lt
  FROM r JOIN b ON b.client_id = r.client_id AND b.ms = CAST(date_trunc('month', r.sale_date) AS DATE)
  GROUP BY 1, 2),
spine AS (SELECT DISTINCT r.client_id, CAST(d.qs + to_months(CAST(i.range AS INTEGER)) AS DATE) AS ms
          FROM r, d, range(3) i)
SELECT s.client_id, CAST(quarter(s.ms) AS INTEGER) AS quarter, CAST(month(s.ms) AS INTEGER) AS month,
       strftime(s.ms, '%B') AS month_name,
       CAST(coalesce(a.opening_st, 0) AS DECIMAL(18,2)) AS opening_st,
       CAST(coalesce(a.closing_st, 0) AS DECIMAL(18,2)) AS closing_st,
       CAST(coalesce(a.gain_st, 0) AS DECIMAL(18,2)) AS gain_st,
       CAST(coalesce(a.tax_st, 0) AS DECIMAL(18,2)) AS tax_st,
       CAST(coalesce(a.pct_st, 0) AS DECIMAL(18,2)) AS pct_st,
       CAST(coalesce(a.opening_lt, 0) AS DECIMAL(18,2)) AS opening_lt,
       CAST(coalesce(a.closing_lt, 0) AS DECIMAL(18,2)) AS closing_lt,
       CAST(coalesce(a.gain_lt, 0) AS DECIMAL(18,2)) AS gain_lt,
       CAST(coalesce(a.tax_lt, 0) AS DECIMAL(18,2)) AS tax_lt,
       CAST(coalesce(a.pct_lt, 0) AS DECIMAL(18,2)) AS pct_lt
FROM spine s LEFT JOIN a ON a.client_id = s.client_id AND a.ms = s.ms
"""

RETURNS_REPORT_SQL = """
WITH r AS (SELECT *, CAST(date_trunc('month', sale_date) AS DATE) AS month FROM daily_tax_summary
           WHERE sale_date BETWEEN (SELECT min(sale_date) FROM daily_tax_summary)
                               AND (SELECT max(sale_date) FROM daily_tax_summary)),
l AS (SELECT *, max(sale_date) OVER (PARTITION BY client_id, month) AS last FROM r)
SELECT l.client_id, l.month, l.sale_date, c.pan, c.name,
       CAST(l.adjusted_st AS DECIMAL(18,2)) AS adjusted_st, CAST(l.adjusted_lt AS DECIMAL(18,2)) AS adjusted_lt,
       CAST(greatest(coalesce(l.adjusted_st, 0), 0) AS DECIMAL(18,2)) AS st_gain,
       CAST(greatest(coalesce(l.adjusted_lt, 0), 0) AS DECIMAL(18,2)) AS lt_gain,
       CAST(l.st_tax AS DECIMAL(18,2)) AS st_tax, CAST(l.lt_tax AS DECIMAL(18,2)) AS lt_tax
FROM l JOIN client_master c ON c.client_id = l.client_id
WHERE l.sale_date = l.last AND (l.adjusted_st > 0 OR l.adjusted_lt > 0)
"""


def _monthly_summary_sql() -> str:
    from gainsledger.operators.cost_basis import _rounded_ratio_sql

    def split(term: str, setoff: str) -> str:
        def part(p: str) -> str:
            return f"(CASE WHEN {setoff} > 5000000 THEN {term}_high_{p} ELSE {term}_low_{p} END)"

        tax = f"{term}_tax"
        base = _rounded_ratio_sql(f"CAST({tax} * 100 AS HUGEINT) * CAST({part('tax_rate')} * 100 AS HUGEINT)",
                                  f"CAST({part('total_tax_rate')} * 100 AS HUGEINT)", 2)
        base2 = f"CAST({base} AS DECIMAL(18,2))"
        sur = f"CAST(round({base2} * {part('surcharge')} * 0.01, 2) AS DECIMAL(18,2))"
        return (f"{base2} AS {term}_base, {sur} AS {term}_surcharge, "
                f"CAST({tax} - {base2} - {sur} AS DECIMAL(18,2)) AS {term}_cess")

    parts = ", ".join(f"({_rates_of_2023(v)}) AS p_{v}" for v in ("tax_rate", "surcharge", "total_tax_rate"))
    return f"""
WITH r AS (SELECT DISTINCT * FROM daily_tax_summary WHERE sale_date IS NOT NULL),
b AS (SELECT client_id, CAST(date_trunc('month', sale_date) AS DATE) AS month, min(sale_date) AS f,
             max(sale_date) AS l FROM r GROUP BY 1, 2),
g AS (
  SELECT b.client_id, b.month,
         sum(st_profit) AS st_profit, sum(lt_profit) AS lt_profit, sum(setoff_st) AS setoff_st,
         sum(setoff_lt) AS setoff_lt,
         max(opening_st) FILTER (WHERE r.sale_date = b.f) AS opening_st,
         max(opening_lt) FILTER (WHERE r.sale_date = b.f) AS opening_lt,
         max(closing_st) FILTER (WHERE r.sale_date = b.l) AS closing_st,
         max(closing_lt) FILTER (WHERE r.sale_date = b.l) AS closing_lt,
         max(adjusted_st) FILTER (WHERE r.sale_date = b.l) AS adjusted_st,
         max(adjusted_lt) FILTER (WHERE r.sale_date = b.l) AS adjusted_lt,
         sum(st_tax) AS st_tax, sum(lt_tax) AS lt_tax
  FROM r JOIN b ON b.client_id IS NOT DISTINCT FROM r.client_id
   AND b.month IS NOT DISTINCT FROM CAST(date_trunc('month', r.sale_date) AS DATE)
  GROUP BY 1, 2),
rates AS (SELECT * FROM {parts}),
j AS (SELECT * FROM g LEFT JOIN rates ON true)
SELECT client_id, month,
       CAST(st_profit AS DECIMAL(18,2)) AS st_profit, CAST(lt_profit AS DECIMAL(18,2)) AS lt_profit,
       CAST(setoff_st AS DECIMAL(18,2)) AS setoff_st, CAST(setoff_lt AS DECIMAL(18,2)) AS setoff_lt,
       CAST(opening_st AS DECIMAL(18,2)) AS opening_st, CAST(opening_lt AS DECIMAL(18,2)) AS opening_lt,
       CAST(closing_st AS DECIMAL(18,2)) AS closing_st, CAST(closing_lt AS DECIMAL(18,2)) AS closing_lt,
       CAST(adjusted_st AS DECIMAL(18,2)) AS adjusted_st, CAST(adjusted_lt AS DECIMAL(18,2)) AS adjusted_lt,
       CAST(st_tax AS DECIMAL(18,2)) AS st_tax, CAST(lt_tax AS DECIMAL(18,2)) AS lt_tax,
       {split('st', 'setoff_st')}, {split('lt', 'setoff_lt')}
FROM j
"""


MONTHLY_SUMMARY_SQL = _monthly_summary_sql()

LOT_ROW_TAX_SQL = f"""
WITH c AS ({_rates_of_2023('total_tax_rate')})
SELECT trans_id, client_id, sale_date, profit, pct AS tax_pct,
       CAST(profit * pct * 0.01 AS DECIMAL(38,6)) AS tax_amount
FROM (
  SELECT l.*, CAST(CASE upper(trim(term))
           WHEN 'SHORT TERM' THEN CASE WHEN profit <= 5000000 THEN st_low_total_tax_rate ELSE st_high_total_tax_rate END
           WHEN 'LONG TERM' THEN CASE WHEN profit <= 5000000 THEN lt_low_total_tax_rate ELSE lt_high_total_tax_rate END
         END AS DECIMAL(5,2)) AS pct
  FROM profit_lots l LEFT JOIN c ON true)
"""

TOP_WITHHOLDING_CLIENTS_SQL = """
WITH n AS (SELECT client_id, CAST(sum(coalesce(st_tax, 0) + coalesce(lt_tax, 0)) AS DECIMAL(18,2)) AS net_tax
           FROM (SELECT DISTINCT * FROM daily_tax_summary WHERE client_id IS NOT NULL) GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY net_tax DESC, client_id ASC NULLS FIRST) AS INTEGER) AS position,
       client_id, net_tax
FROM n ORDER BY position LIMIT 10
"""

QUARTER_END_BALANCES_SQL = """
WITH r AS (SELECT * FROM daily_tax_summary WHERE sale_date IS NOT NULL),
b AS (SELECT client_id, CAST(date_trunc('quarter', sale_date) AS DATE) AS qs, max(sale_date) AS last_day
      FROM r GROUP BY 1, 2)
SELECT b.client_id, b.qs AS quarter_start, b.last_day,
       CAST(max(r.closing_st) AS DECIMAL(18,2)) AS closing_st, CAST(max(r.closing_lt) AS DECIMAL(18,2)) AS closing_lt
FROM b JOIN r ON r.client_id IS NOT DISTINCT FROM b.client_id AND r.sale_date = b.last_day
GROUP BY 1, 2, 3
"""

UPPER_BAND_DAYS_SQL = """
SELECT client_id, sale_date, CAST(adjusted_st AS DECIMAL(18,2)) AS adjusted_st,
       CAST(adjusted_lt AS DECIMAL(18,2)) AS adjusted_lt,
       coalesce(adjusted_st > 5000000, false) AS high_st, coalesce(adjusted_lt > 5000000, false) AS high_lt
FROM (SELECT DISTINCT * FROM daily_tax_summary) WHERE adjusted_st > 5000000 OR adjusted_lt > 5000000
"""

DAILY_TRANSACTIONS_REPORT_SQL = """
WITH d AS (SELECT max(sale_date) AS day FROM profit_lots),
rows AS (
  SELECT client_id, buy_qty, buy_value, buy_date, sale_date, trans_id,
         CASE WHEN upper(trim(term)) = 'LONG TERM' THEN 'LG' ELSE 'SG' END AS term_code,
         sale_qty, sale_value, isin, security
  FROM profit_lots, d WHERE sale_date = d.day
  UNION ALL
  SELECT client_id, 0, CAST(0 AS DECIMAL(15,2)), sale_date, sale_date, trans_id, 'SG', qty,
         CAST(sell_value AS DECIMAL(15,2)), isin, security
  FROM unmatched_sales, d WHERE sale_date = d.day),
tr AS (SELECT client_id, upper(trim(security)) AS sec, trade_date, max(upper(trim(product))) AS product
       FROM trade_book GROUP BY 1, 2, 3)
SELECT DISTINCT c.name AS client_name, c.trade_code, rtrim(c.location) || rtrim(c.trade_code) AS client_code,
       r.client_id, r.buy_qty, r.buy_value, r.buy_date, r.sale_date, r.trans_id, r.term_code, r.sale_qty,
       r.sale_value, r.isin, r.security, tr.product
FROM rows r JOIN client_master c ON c.client_id = r.client_id
LEFT JOIN tr ON tr.client_id = r.client_id AND tr.sec = upper(trim(r.security))
 AND tr.trade_date = CAST(r.sale_date AS TIMESTAMP)
"""

QUARTERLY_WITHHOLDING_CERTIFICATE_SQL = """
WITH g AS (
  SELECT client_id, CAST(date_trunc('quarter', sale_date) AS DATE) AS quarter_start,
         CAST(coalesce(sum(setoff_st), 0) AS DECIMAL(18,2)) AS gain_st,
         CAST(coalesce(sum(setoff_lt), 0) AS DECIMAL(18,2)) AS gain_lt,
         CAST(coalesce(sum(st_tax), 0) AS DECIMAL(18,2)) AS tax_st,
         CAST(coalesce(sum(lt_tax), 0) AS DECIMAL(18,2)) AS tax_lt
  FROM (SELECT DISTINCT * FROM daily_tax_summary WHERE client_id IS NOT NULL AND sale_date IS NOT NULL)
  GROUP BY 1, 2)
SELECT g.client_id, g.quarter_start, c.pan, c.name, g.gain_st, g.gain_lt, g.tax_st, g.tax_lt,
       CAST(g.tax_st + g.tax_lt AS DECIMAL(18,2)) AS tax_total
FROM g JOIN client_master c ON c.client_id = g.client_id
WHERE g.tax_st + g.tax_lt <> 0
"""


def _transaction_detail_report_sql() -> str:
    from gainsledger.operators.cost_basis import resolved_sales_sql
    from gainsledger.operators.ledger import RATE_CARD_SQL
    from gainsledger.rules import REPORT_MAX_SHORT_DAYS

    resolved = resolved_sales_sql(REPORT_MAX_SHORT_DAYS, "isin,")
    kept = ", ".join(f"CASE WHEN NOT duplicate THEN {k} END AS {k}" for k in ("st_low", "st_high", "lt_low", "lt_high"))
    return f"""
WITH span AS (SELECT min(sale_date) AS s, max(sale_date) AS e FROM profit_lots),
r AS ({resolved}),
card AS (SELECT fiscal_year AS fy, {kept} FROM ({RATE_CARD_SQL})),
rows AS (
  SELECT client_id, buy_qty, buy_value, buy_date, sale_date, trans_id,
         CASE upper(trim(term)) WHEN 'SHORT TERM' THEN 'ST' WHEN 'LONG TERM' THEN 'LT' END AS kind,
         CASE WHEN upper(trim(term)) = 'LONG TERM' THEN 'LG' ELSE 'SG' END AS term_code,
         sale_qty, sale_value, isin, security, holding_days, CAST(profit AS DECIMAL(18,3)) AS profit,
         CAST(buy_expense AS DECIMAL(18,3)) AS buy_expense, CAST(sell_expense AS DECIMAL(18,3)) AS sell_expense
  FROM profit_lots, span WHERE sale_date BETWEEN span.s AND span.e
  UNION ALL
  SELECT client_id, buy_qty, CAST(cost AS DECIMAL(15,2)), coalesce(purchase_date, sale_date), sale_date,
         CAST(0 AS BIGINT), term, CASE WHEN term = 'LT' THEN 'LG' ELSE 'SG' END, qty,
         CAST(proceeds AS DECIMAL(15,2)), isin, security, holding_days, profit, buy_expense, sale_expense
  FROM r, span WHERE sale_date BETWEEN span.s AND span.e),
tr AS (SELECT client_id, upper(trim(security)) AS sec, trade_date, max(upper(trim(product))) AS product,
              max(upper(trim(series_code))) AS series_code
       FROM trade_book GROUP BY 1, 2, 3),
j AS (
  SELECT c.name AS client_name, c.trade_code, rtrim(c.location) || rtrim(c.trade_code) AS client_code, w.client_id,
         c.pan, w.buy_qty, w.buy_value, w.buy_date, w.sale_date, w.trans_id, w.term_code, w.sale_qty, w.sale_value,
         w.isin, w.security, tr.product, tr.series_code, w.holding_days, w.profit, w.buy_expense, w.sell_expense,
         w.kind, CASE WHEN month(w.sale_date) >= 4 THEN year(w.sale_date) ELSE year(w.sale_date) - 1 END AS fy_start
  FROM rows w JOIN client_master c ON c.client_id = w.client_id
  LEFT JOIN tr ON tr.client_id = w.client_id AND tr.sec = upper(trim(w.security))
   AND tr.trade_date = CAST(w.sale_date AS TIMESTAMP)),
k AS (
  SELECT j.*, CAST(CASE j.kind
           WHEN 'ST' THEN CASE WHEN j.profit <= 5000000 THEN card.st_low ELSE card.st_high END
           WHEN 'LT' THEN CASE WHEN j.profit <= 5000000 THEN card.lt_low ELSE card.lt_high END END
         AS DECIMAL(5,2)) AS tax_pct
  FROM j LEFT JOIN card ON card.fy = CAST(j.fy_start AS VARCHAR) || '-' || CAST(j.fy_start + 1 AS VARCHAR))
SELECT DISTINCT client_name, trade_code, client_code, client_id, pan, buy_qty, buy_value, buy_date, sale_date,
       trans_id, term_code, sale_qty, sale_value, isin, security, product, series_code, holding_days, profit,
       buy_expense, sell_expense, tax_pct, CAST(profit * tax_pct * 0.01 AS DECIMAL(38,7)) AS tax_amount
FROM k
"""


TRANSACTION_DETAIL_REPORT_SQL = _transaction_detail_report_sql()

BRANCH_WITHHOLDING_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT * FROM daily_tax_summary WHERE sale_date IS NOT NULL),
p AS (
  SELECT client_id, CAST(date_trunc('month', sale_date) AS DATE) AS month,
         sum(coalesce(st_tax, 0)) AS st, sum(coalesce(lt_tax, 0)) AS lt,
         sum(CASE WHEN coalesce(st_tax, 0) + coalesce(lt_tax, 0) < 0
                  THEN coalesce(st_tax, 0) + coalesce(lt_tax, 0) ELSE 0 END) AS refund,
         bool_or(coalesce(st_tax, 0) + coalesce(lt_tax, 0) <> 0) AS taxed
  FROM r GROUP BY 1, 2)
SELECT upper(trim(c.location)) AS branch, p.month, CAST(sum(p.st) AS DECIMAL(18,2)) AS st_tax,
       CAST(sum(p.lt) AS DECIMAL(18,2)) AS lt_tax, CAST(sum(p.st + p.lt) AS DECIMAL(18,2)) AS net_tax,
       CAST(sum(p.refund) AS DECIMAL(18,2)) AS refunds,
       count(p.client_id) FILTER (WHERE p.taxed) AS clients_taxed
FROM p LEFT JOIN client_master c ON c.client_id = p.client_id
GROUP BY 1, 2
"""
