"""The withholding ledger.

For each client and sale day the ledger sums short- and long-term gains,
adds gains recovered from unmatched sales, nets a short-term loss against the
same day's long-term gain, carries balances from day to day within the
calendar quarter, and taxes the adjusted gain at banded rates, refunding tax
when a loss follows a positive opening balance.

The carry-forward is a state machine: each day's branch depends on the
previous day's result, so no window function can express it. It runs as one
`aggregate` over each client-quarter's days sorted by date. A group holds at
most one row per calendar day of the quarter (92), whatever the number of
lots behind it, so even a client holding a large share of all sales yields
small groups.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gainsledger.functions import codes, dates, money
from gainsledger.functions.money import MONEY, RATE, money as as_money, zero
from gainsledger.rules import DEFAULT_FISCAL_YEAR, LEDGER_MAX_SHORT_DAYS

LEDGER_COLUMNS = [
    "client_id", "sale_date", "st_profit", "lt_profit", "setoff_st", "setoff_lt", "profit",
    "opening_st", "opening_lt", "adjusted_st", "adjusted_lt", "closing_st", "closing_lt",
    "taxable_gain", "st_tax", "lt_tax", "st_tax_pct", "lt_tax_pct",
]


def _in_range(c: Column, start, end) -> Column:
    cond = F.lit(True)
    if start is not None:
        cond = cond & (c >= dates.as_date(start))
    if end is not None:
        cond = cond & (c <= dates.as_date(end))
    return cond


def daily_gains(lots: DataFrame, start=None, end=None, client_id=None) -> DataFrame:
    """Short- and long-term profit of matched lots per client and sale day.

    A lot with an unrecognised term still creates the day's row but counts in
    neither sum; null profits are skipped and an empty sum is 0.
    """
    cond = F.col("client_id").isNotNull() & F.col("sale_date").isNotNull() & _in_range(F.col("sale_date"), start, end)
    if client_id is not None:
        cond = cond & (F.col("client_id") == F.lit(client_id))
    kind = codes.term_kind("term")
    return (
        lots.filter(cond)
        .groupBy("client_id", "sale_date")
        .agg(
            as_money(F.coalesce(F.sum(F.when(kind == "ST", F.col("profit"))), F.lit(0))).alias("st_profit"),
            as_money(F.coalesce(F.sum(F.when(kind == "LT", F.col("profit"))), F.lit(0))).alias("lt_profit"),
        )
    )


def recovered_gains(resolved: DataFrame) -> DataFrame:
    """Per client and day, each term's recovered profit from priced unmatched sales.

    A term's total is rounded to paise and kept only when positive; recovered
    losses are dropped, by rule.
    """
    g = resolved.groupBy("client_id", "sale_date").agg(
        money.r2(F.sum(F.when(F.col("term") == "ST", F.col("profit")))).alias("_st"),
        money.r2(F.sum(F.when(F.col("term") == "LT", F.col("profit")))).alias("_lt"),
    )
    return g.select(
        "client_id", "sale_date",
        as_money(F.when(F.col("_st") > 0, F.col("_st")).otherwise(0)).alias("recovered_st"),
        as_money(F.when(F.col("_lt") > 0, F.col("_lt")).otherwise(0)).alias("recovered_lt"),
    )


def add_unmatched_gains(daily: DataFrame, resolved: DataFrame) -> DataFrame:
    """Daily gains after adding recovered profit from unmatched sales.

    Only days that already have a lot keep a row: recovered gains on a day
    with no lot never reach the ledger, by rule.
    """
    rec = recovered_gains(resolved)
    j = daily.join(rec, ["client_id", "sale_date"], "left")
    rs = F.coalesce(F.col("recovered_st"), zero())
    rl = F.coalesce(F.col("recovered_lt"), zero())
    return j.select(
        "client_id", "sale_date",
        as_money(F.col("st_profit") + rs).alias("st_profit"),
        as_money(F.col("lt_profit") + rl).alias("lt_profit"),
        rs.alias("recovered_st"), rl.alias("recovered_lt"),
    )


def offset_loss(st: Column, lt: Column) -> tuple[Column, Column]:
    """Both terms' gains after a short-term loss is netted against a long-term
    gain. A long-term loss never reduces a short-term gain."""
    cross = (st < 0) & (lt > 0)
    return (as_money(F.when(cross, F.least(st + lt, zero())).otherwise(st)),
            as_money(F.when(cross, F.greatest(st + lt, zero())).otherwise(lt)))


def same_day_setoff(daily: DataFrame) -> DataFrame:
    """Nets a day's short-term loss against its long-term gain."""
    st, lt = offset_loss(F.col("st_profit"), F.col("lt_profit"))
    return daily.select(
        "client_id", "sale_date", "st_profit", "lt_profit", st.alias("setoff_st"), lt.alias("setoff_lt"),
        as_money(F.col("st_profit") + F.col("lt_profit")).alias("profit"),
    )


def _let(values: dict[str, Column], body: Callable[[Column], Column]) -> Column:
    """Binds named values once so later steps can reuse them without copying
    the expression tree (column expressions have no local variables)."""
    bound = F.array(F.struct(*[v.alias(k) for k, v in values.items()]))
    return F.element_at(F.transform(bound, body), 1)


_BALANCES = [
    "opening_st", "opening_lt", "adjusted_st", "adjusted_lt", "closing_st", "closing_lt", "taxable_gain",
]


def _m(c: Column) -> Column:
    return c.cast(MONEY)


def _carry_step(acc: Column, x: Column) -> Column:
    """One day of the carry-forward state machine.

    State: closing balances cS, cL, the previous day's adjusted long-term value
    pL and the previous day's month. Steps, in order:
    1 opening balances (a new month keeps only losses, but the closing balances
    themselves are not reset); 3 a long-term loss against a non-negative
    long-term opening, possibly netting the short-term side; 4 a long-term
    amount after a negative opening adds the previous adjusted value; 5 the
    short-term carry; 6 and 7 gains accumulate into the closing balances.
    """
    zero_ = zero()
    new_month = acc["prev_month"].isNotNull() & (acc["prev_month"] != x["month"])
    cS, cL = acc["cS"], acc["cL"]
    opening = {
        "oS": _m(F.when(new_month, F.when(cS < 0, cS).otherwise(zero_)).otherwise(cS)),
        "oL": _m(F.when(new_month, F.when(cL < 0, cL).otherwise(zero_)).otherwise(cL)),
    }

    def after_opening(o: Column) -> Column:
        oS, oL, dS, dL = o["oS"], o["oL"], x["setoff_st"], x["setoff_lt"]
        D = oL + dL
        c3 = (oL >= 0) & (dL < 0)
        c3a = c3 & (D >= 0)
        c3a1 = c3a & (dS < 0) & (dS + oS < 0)
        c3a2 = c3a & (dS < 0) & (dS + oS > 0)
        z = D + dS + oS
        step3 = {
            "oS": _m(F.when(c3a2, zero_).otherwise(oS)),
            "aS": _m(F.when(c3a1, F.when(z < 0, z).otherwise(zero_)).when(c3a2, dS + oS).otherwise(dS)),
            "aL": _m(F.when(c3a1, F.when(z > 0, z).otherwise(zero_)).when(c3a, zero_).when(c3, D).otherwise(dL)),
            "cL": _m(F.when(c3 & (D < 0), D).otherwise(cL)),
        }

        def after_step3(s: Column) -> Column:
            oS3, aS3, aL3, cL3 = s["oS"], s["aS"], s["aL"], s["cL"]
            c4 = (oL < 0) & (aL3 != 0)
            aL4 = _m(F.when(c4, aL3 + acc["pL"]).otherwise(aL3))
            step4 = {"aL": aL4, "cL": _m(F.when(c4, aL3 + acc["pL"]).otherwise(cL3))}

            def after_step4(t: Column) -> Column:
                aL4_, cL4 = t["aL"], t["cL"]
                c5 = ((oS3 < 0) & (aS3 != 0)) | ((oS3 >= 0) & (aS3 < 0))
                aS5 = _m(F.when(c5, aS3 + oS3).otherwise(aS3))
                cS5 = _m(F.when(c5, aS3 + oS3).otherwise(cS))

                def after_step5(u: Column) -> Column:
                    aS5_, cS5_ = u["aS"], u["cS"]
                    cL6 = _m(F.when((oL >= 0) & (aL4_ >= 0) & (dL > 0), oL + aL4_).otherwise(cL4))
                    cS7 = _m(F.when((oS3 >= 0) & (aS5_ >= 0) & (dS > 0), oS3 + aS5_).otherwise(cS5_))
                    row = F.struct(
                        x["sale_date"].alias("sale_date"),
                        x["st_profit"].alias("st_profit"), x["lt_profit"].alias("lt_profit"),
                        x["setoff_st"].alias("setoff_st"), x["setoff_lt"].alias("setoff_lt"),
                        x["profit"].alias("profit"),
                        oS3.alias("opening_st"), oL.alias("opening_lt"),
                        aS5_.alias("adjusted_st"), aL4_.alias("adjusted_lt"),
                        cS7.alias("closing_st"), cL6.alias("closing_lt"),
                        _m(aS5_ + aL4_).alias("taxable_gain"),
                    )
                    return F.struct(
                        cS7.alias("cS"), cL6.alias("cL"), aL4_.alias("pL"),
                        x["month"].alias("prev_month"),
                        F.concat(acc["rows"], F.array(row)).alias("rows"),
                    )

                return _let({"aS": aS5, "cS": cS5}, after_step5)

            return _let(step4, after_step4)

        return _let(step3, after_step3)

    return _let(opening, after_opening)


def carry_forward(setoff: DataFrame) -> DataFrame:
    """Opening, adjusted and closing balances per client and day.

    Input: one row per client and day with st_profit, lt_profit, setoff_st,
    setoff_lt and profit. Balances restart at zero each calendar quarter;
    within it a loss crosses month ends and a gain does not.
    """
    day = F.struct(
        F.col("sale_date"), F.month("sale_date").alias("month"),
        *[_m(F.col(c)).alias(c) for c in ("st_profit", "lt_profit", "setoff_st", "setoff_lt", "profit")],
    )
    groups = setoff.groupBy("client_id", dates.quarter_start("sale_date").alias("quarter_start")).agg(
        F.array_sort(F.collect_list(day)).alias("days")
    )
    template = F.struct(
        F.lit(None).cast("date").alias("sale_date"),
        *[zero().alias(c) for c in ("st_profit", "lt_profit", "setoff_st", "setoff_lt", "profit")],
        *[zero().alias(c) for c in _BALANCES],
    )
    init = F.struct(
        zero().alias("cS"), zero().alias("cL"), zero().alias("pL"),
        F.lit(None).cast("int").alias("prev_month"),
        F.filter(F.array(template), lambda r: F.lit(False)).alias("rows"),
    )
    folded = groups.select("client_id", F.aggregate("days", init, _carry_step)["rows"].alias("rows"))
    return folded.select("client_id", F.inline("rows"))


# The rate master's term and band labels, trimmed and upper-cased: the lower
# band holds gains up to 50,00,000 (5,000,000) on the day, the upper band more.
RATE_KEYS = {
    "st_low": ("SHORT TERM", "<= 50,00,000"),
    "st_high": ("SHORT TERM", "> 50,00,000"),
    "lt_low": ("LONG TERM", "<= 50,00,000"),
    "lt_high": ("LONG TERM", "> 50,00,000"),
}


def rate_card(rates: DataFrame) -> DataFrame:
    """The four total withholding rates of each fiscal year.

    A rate is null when its term and band have no row, or more than one row,
    in that year; `duplicate` flags years with a repeated key.
    """
    term, band = codes.code("term"), codes.code("band")
    aggs = []
    for name, (t, b) in RATE_KEYS.items():
        hit = (term == t) & (band == b)
        aggs.append(F.count(F.when(hit, 1)).alias(f"_n_{name}"))
        aggs.append(F.max(F.when(hit, F.col("total_tax_rate"))).alias(f"_r_{name}"))
    g = rates.groupBy(F.trim("fiscal_year").alias("fiscal_year")).agg(*aggs)
    return g.select(
        "fiscal_year",
        *[F.when(F.col(f"_n_{n}") == 1, F.col(f"_r_{n}")).cast(RATE).alias(n) for n in RATE_KEYS],
        F.greatest(*[F.col(f"_n_{n}") > 1 for n in RATE_KEYS]).alias("duplicate"),
    )


class DuplicateRates(ValueError):
    """A fiscal year holds more than one rate for a term and band."""


def require_unique_rates(card: DataFrame, fiscal_years: str | list[str] = DEFAULT_FISCAL_YEAR) -> None:
    """Rejects fiscal years whose rate keys repeat, before any tax is computed.

    The card holds one row per fiscal year, so the check reads at most one row.
    """
    years = [fiscal_years] if isinstance(fiscal_years, str) else list(fiscal_years)
    rows = card.filter(F.col("fiscal_year").isin(*years) & F.col("duplicate")).select("fiscal_year").take(1)
    if rows:
        raise DuplicateRates(f"fiscal year {rows[0]['fiscal_year']} repeats a rate key")


def fiscal_year_of(d: Column) -> Column:
    """The fiscal year (April to March) holding a date, as '2023-2024'."""
    y = F.when(F.month(d) >= 4, F.year(d)).otherwise(F.year(d) - 1)
    return F.concat(y.cast("string"), F.lit("-"), (y + 1).cast("string"))


def with_rates(df: DataFrame, rates: DataFrame, fiscal_year: str | None = DEFAULT_FISCAL_YEAR,
               date_column: str = "sale_date") -> DataFrame:
    """Attaches a fiscal year's four rates to every row.

    With `fiscal_year=None` each row takes the rates of the fiscal year of its
    own `date_column`, and a year whose rate keys repeat is rejected whole:
    its four rates are null, so no tax is computed from it. The card holds one
    row per fiscal year, a size bounded by the calendar rather than the data,
    so it is broadcast; a year without rates leaves them null. With a given
    year the card is one row, joined to every row as a broadcast scalar.
    """
    card = rate_card(rates)
    if fiscal_year is None:
        card = card.select("fiscal_year", *[F.when(~F.col("duplicate"), F.col(k)).alias(k) for k in RATE_KEYS])
    card = card.drop("duplicate").withColumnRenamed("fiscal_year", "_fy")
    if fiscal_year is None:
        key = fiscal_year_of(F.col(date_column))
    else:
        card = card.filter(F.col("_fy") == fiscal_year)
        key = F.lit(fiscal_year)
    return df.withColumn("_fy", key).join(F.broadcast(card), "_fy", "left").drop("_fy")


def _st(g: Column) -> Column:
    return money.tax_on(g, F.col("st_low"), F.col("st_high"))


def _lt(g: Column) -> Column:
    return money.tax_on(g, F.col("lt_low"), F.col("lt_high"))


def taxes(adjusted_st: Column, adjusted_lt: Column) -> dict[str, Column]:
    """Tax and rate per term on the adjusted gains (rate columns must be attached)."""
    return {
        "st_tax": _st(adjusted_st),
        "lt_tax": _lt(adjusted_lt),
        "st_tax_pct": money.pct_on(adjusted_st, F.col("st_low"), F.col("st_high")),
        "lt_tax_pct": money.pct_on(adjusted_lt, F.col("lt_low"), F.col("lt_high")),
    }


def reversed_st_tax(st_tax: Column, opening_st: Column, opening_lt: Column, setoff_st: Column, setoff_lt: Column) -> Column:
    """Short-term tax after refunds for losses that follow a positive opening.

    A long-term loss after a positive long-term opening refunds that opening's
    tax, and the refund is written to the short-term tax, by rule.
    """
    after_lt = F.when((opening_lt > 0) & (setoff_lt < 0), -F.abs(_lt(opening_lt) - st_tax)).otherwise(st_tax)
    after_st = F.when((opening_st > 0) & (setoff_st < 0), after_lt - _st(opening_st)).otherwise(after_lt)
    return as_money(after_st)


def apply_rates(ledger: DataFrame, rates: DataFrame, fiscal_year: str = DEFAULT_FISCAL_YEAR) -> DataFrame:
    """Recomputes each stored row's tax and rate per term from its adjusted gains."""
    r = with_rates(ledger, rates, fiscal_year)
    t = taxes(F.col("adjusted_st"), F.col("adjusted_lt"))
    return r.select(
        "client_id", "sale_date",
        as_money(F.col("adjusted_st")).alias("adjusted_st"), as_money(F.col("adjusted_lt")).alias("adjusted_lt"),
        *[c.alias(n) for n, c in t.items()],
    )


def reverse_tax(ledger: DataFrame, rates: DataFrame, fiscal_year: str = DEFAULT_FISCAL_YEAR) -> DataFrame:
    """Per stored row, the short-term tax after reversals, and the long-term tax."""
    r = with_rates(ledger, rates, fiscal_year)
    t = taxes(F.col("adjusted_st"), F.col("adjusted_lt"))
    st = reversed_st_tax(t["st_tax"], F.col("opening_st"), F.col("opening_lt"), F.col("setoff_st"), F.col("setoff_lt"))
    return r.select("client_id", "sale_date", st.alias("st_tax"), t["lt_tax"].alias("lt_tax"))


def ledger_taxes(balances: DataFrame, rates: DataFrame, fiscal_year: str | None = DEFAULT_FISCAL_YEAR) -> DataFrame:
    """The 18-column ledger from carried balances: taxes, rates and reversals."""
    r = with_rates(balances, rates, fiscal_year)
    t = taxes(F.col("adjusted_st"), F.col("adjusted_lt"))
    st = reversed_st_tax(t["st_tax"], F.col("opening_st"), F.col("opening_lt"), F.col("setoff_st"), F.col("setoff_lt"))
    out = {**{c: F.col(c) for c in LEDGER_COLUMNS[:14]}, "st_tax": st, "lt_tax": t["lt_tax"],
           "st_tax_pct": t["st_tax_pct"], "lt_tax_pct": t["lt_tax_pct"]}
    return r.select(*[(v if k in ("client_id", "sale_date") else as_money(v)).alias(k) for k, v in out.items()])


def ledger_span(to_date, start=None) -> tuple[str, str]:
    """The dates a ledger run covers: from the quarter start of `start` (or of
    `to_date`) through `to_date`."""
    first = _dt.date.fromisoformat(str(start or to_date))
    q = _dt.date(first.year, 3 * ((first.month - 1) // 3) + 1, 1)
    return q.isoformat(), str(to_date)


def tax_ledger(
    lots: DataFrame,
    unmatched: DataFrame,
    manual: DataFrame,
    period_locks: DataFrame,
    rates: DataFrame,
    to_date,
    fiscal_year: str | None = DEFAULT_FISCAL_YEAR,
    client_id=None,
    start=None,
    exact_unit_price: bool = False,
    max_short_days: int = LEDGER_MAX_SHORT_DAYS,
) -> DataFrame:
    """The full withholding ledger from quarter start to `to_date`.

    One row per client and sale day with a lot, in the stored ledger's 18
    columns. `client_id=None` computes every client at once; `start` extends
    the run back over whole earlier quarters. Each quarter is replayed from
    the inputs, so a row depends only on its own and earlier days.
    """
    from gainsledger.operators import cost_basis

    first, last = ledger_span(to_date, start)
    daily = daily_gains(lots, first, last, client_id)
    sales = unmatched.filter(_in_range(F.col("sale_date"), first, last))
    if client_id is not None:
        sales = sales.filter(F.col("client_id") == F.lit(client_id))
    # A sale is priced by purchases entered in its own quarter only.
    entered = manual.filter((F.col("entered_at") >= dates.midnight(dates.as_date(first)))
                            & (F.col("entered_at") < dates.midnight(F.date_add(dates.quarter_end(dates.as_date(last)), 1))))
    resolved = cost_basis.resolve_unmatched(cost_basis.earliest_purchase(sales, entered, period_locks),
                                            max_short_days, exact_unit_price=exact_unit_price)
    gains = add_unmatched_gains(daily, resolved).drop("recovered_st", "recovered_lt")
    balances = carry_forward(same_day_setoff(gains))
    return ledger_taxes(balances, rates, fiscal_year)


# DuckDB statements of what the ledger steps return, over the tables as
# views under their own names. Tests compare the operators with them.

_KIND = "CASE upper(trim(term)) WHEN 'SHORT TERM' THEN 'ST' WHEN 'LONG TERM' THEN 'LT' END"

DAILY_GAINS_SQL = f"""
SELECT client_id, sale_date,
       CAST(coalesce(sum(CASE WHEN {_KIND} = 'ST' THEN profit END), 0) AS DECIMAL(18,2)) AS st_profit,
       CAST(coalesce(sum(CASE WHEN {_KIND} = 'LT' THEN profit END), 0) AS DECIMAL(18,2)) AS lt_profit
FROM profit_lots WHERE client_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY 1, 2
"""

SAME_DAY_SETOFF_SQL = f"""
WITH g AS ({DAILY_GAINS_SQL})
SELECT client_id, sale_date, st_profit, lt_profit,
       CAST(CASE WHEN st_profit < 0 AND lt_profit > 0 THEN least(st_profit + lt_profit, 0) ELSE st_profit END
            AS DECIMAL(18,2)) AS setoff_st,
       CAST(CASE WHEN st_profit < 0 AND lt_profit > 0 THEN greatest(st_profit + lt_profit, 0) ELSE lt_profit END
            AS DECIMAL(18,2)) AS setoff_lt,
       CAST(st_profit + lt_profit AS DECIMAL(18,2)) AS profit
FROM g
"""


def _add_unmatched_gains_sql() -> str:
    from gainsledger.operators.cost_basis import RESOLVE_UNMATCHED_SQL

    resolved = RESOLVE_UNMATCHED_SQL.strip()
    return f"""
WITH g AS ({DAILY_GAINS_SQL}),
r AS ({resolved}),
t AS (
  SELECT client_id, sale_date, round(sum(CASE WHEN term = 'ST' THEN profit END), 2) AS st,
         round(sum(CASE WHEN term = 'LT' THEN profit END), 2) AS lt
  FROM r GROUP BY 1, 2)
SELECT g.client_id, g.sale_date,
       CAST(g.st_profit + CASE WHEN t.st > 0 THEN t.st ELSE 0 END AS DECIMAL(18,2)) AS st_profit,
       CAST(g.lt_profit + CASE WHEN t.lt > 0 THEN t.lt ELSE 0 END AS DECIMAL(18,2)) AS lt_profit,
       CAST(CASE WHEN t.st > 0 THEN t.st ELSE 0 END AS DECIMAL(18,2)) AS recovered_st,
       CAST(CASE WHEN t.lt > 0 THEN t.lt ELSE 0 END AS DECIMAL(18,2)) AS recovered_lt
FROM g LEFT JOIN t ON t.client_id = g.client_id AND t.sale_date = g.sale_date
"""


ADD_UNMATCHED_GAINS_SQL = _add_unmatched_gains_sql()


def _rate(term: str, band: str, value: str = "total_tax_rate") -> str:
    hit = f"upper(trim(term)) = '{term}' AND upper(trim(band)) = '{band}'"
    return f"CASE WHEN count(*) FILTER (WHERE {hit}) = 1 THEN max({value}) FILTER (WHERE {hit}) END"


def _rate_count(term: str, band: str) -> str:
    return f"count(*) FILTER (WHERE upper(trim(term)) = '{term}' AND upper(trim(band)) = '{band}')"


RATE_CARD_SQL = f"""
SELECT trim(fiscal_year) AS fiscal_year,
       CAST({_rate('SHORT TERM', '<= 50,00,000')} AS DECIMAL(5,2)) AS st_low,
       CAST({_rate('SHORT TERM', '> 50,00,000')} AS DECIMAL(5,2)) AS st_high,
       CAST({_rate('LONG TERM', '<= 50,00,000')} AS DECIMAL(5,2)) AS lt_low,
       CAST({_rate('LONG TERM', '> 50,00,000')} AS DECIMAL(5,2)) AS lt_high,
       ({_rate_count('SHORT TERM', '<= 50,00,000')} > 1 OR {_rate_count('SHORT TERM', '> 50,00,000')} > 1
        OR {_rate_count('LONG TERM', '<= 50,00,000')} > 1 OR {_rate_count('LONG TERM', '> 50,00,000')} > 1)
         AS duplicate
FROM tax_rates GROUP BY 1
"""


def tax_sql(g: str, low: str, high: str) -> str:
    rate = f"(CASE WHEN {g} > 5000000 THEN {high} ELSE {low} END)"
    return f"CAST(CASE WHEN {g} > 0 THEN round({g} * {rate} * 0.01, 2) ELSE 0 END AS DECIMAL(18,2))"


def _pct_sql(g: str, low: str, high: str) -> str:
    return f"CAST(CASE WHEN {g} > 0 THEN (CASE WHEN {g} > 5000000 THEN {high} ELSE {low} END) ELSE 0 END AS DECIMAL(5,2))"


_CARD_2023 = f"card AS (SELECT * FROM ({RATE_CARD_SQL}) WHERE fiscal_year = '2023-2024')"

APPLY_RATES_SQL = f"""
WITH {_CARD_2023}
SELECT client_id, sale_date, CAST(adjusted_st AS DECIMAL(18,2)) AS adjusted_st,
       CAST(adjusted_lt AS DECIMAL(18,2)) AS adjusted_lt,
       {tax_sql('adjusted_st', 'st_low', 'st_high')} AS st_tax, {tax_sql('adjusted_lt', 'lt_low', 'lt_high')} AS lt_tax,
       {_pct_sql('adjusted_st', 'st_low', 'st_high')} AS st_tax_pct, {_pct_sql('adjusted_lt', 'lt_low', 'lt_high')} AS lt_tax_pct
FROM daily_tax_summary LEFT JOIN card ON true
"""

REVERSE_TAX_SQL = f"""
WITH {_CARD_2023},
t AS (
  SELECT d.*, card.*, {tax_sql('adjusted_st', 'st_low', 'st_high')} AS st0,
         {tax_sql('adjusted_lt', 'lt_low', 'lt_high')} AS lt0
  FROM daily_tax_summary d LEFT JOIN card ON true),
a AS (
  SELECT *, CASE WHEN opening_lt > 0 AND setoff_lt < 0
                 THEN -abs({tax_sql('opening_lt', 'lt_low', 'lt_high')} - st0) ELSE st0 END AS st1
  FROM t)
SELECT client_id, sale_date,
       CAST(CASE WHEN opening_st > 0 AND setoff_st < 0 THEN st1 - {tax_sql('opening_st', 'st_low', 'st_high')}
                 ELSE st1 END AS DECIMAL(18,2)) AS st_tax,
       lt0 AS lt_tax
FROM a
"""


def _carry_step_sql(src: str, cS: str, cL: str, pL: str, prev_month: str) -> str:
    """One day of the carry-forward as nested selects over `src`, which holds
    the day's set-off row; the state comes in as expressions."""
    return f"""
SELECT *, CASE WHEN oS3 >= 0 AND aS5 >= 0 AND setoff_st > 0 THEN oS3 + aS5 ELSE cS5 END AS cS7,
       CASE WHEN oL >= 0 AND aL4 >= 0 AND setoff_lt > 0 THEN oL + aL4 ELSE cL4 END AS cL6
FROM (
  SELECT *, CASE WHEN c5 THEN aS3 + oS3 ELSE aS3 END AS aS5, CASE WHEN c5 THEN aS3 + oS3 ELSE cS END AS cS5
  FROM (
    SELECT *, aS3 < 0 OR (oS3 < 0 AND aS3 > 0) AS c5,
           CASE WHEN oL < 0 AND aL3 <> 0 THEN aL3 + pL ELSE aL3 END AS aL4,
           CASE WHEN oL < 0 AND aL3 <> 0 THEN aL3 + pL ELSE cL3 END AS cL4
    FROM (
      SELECT *,
        CASE WHEN c3a2 THEN 0 ELSE oS END AS oS3,
        CASE WHEN c3a1 THEN least(oL + setoff_lt + setoff_st + oS, 0) WHEN c3a2 THEN setoff_st + oS
             ELSE setoff_st END AS aS3,
        CASE WHEN c3a1 THEN greatest(oL + setoff_lt + setoff_st + oS, 0) WHEN c3a THEN 0
             WHEN c3 THEN oL + setoff_lt ELSE setoff_lt END AS aL3,
        CASE WHEN c3 AND oL + setoff_lt < 0 THEN oL + setoff_lt ELSE cL END AS cL3
      FROM (
        SELECT *, c3 AND oL + setoff_lt >= 0 AS c3a,
               c3 AND oL + setoff_lt >= 0 AND setoff_st < 0 AND setoff_st + oS < 0 AS c3a1,
               c3 AND oL + setoff_lt >= 0 AND setoff_st < 0 AND setoff_st + oS > 0 AS c3a2
        FROM (
          SELECT *, oL >= 0 AND setoff_lt < 0 AS c3
          FROM (
            SELECT d.*, {cS} AS cS, {cL} AS cL, {pL} AS pL,
                   CASE WHEN {prev_month} IS NOT NULL AND {prev_month} <> month(d.sale_date)
                        THEN least({cS}, 0) ELSE {cS} END AS oS,
                   CASE WHEN {prev_month} IS NOT NULL AND {prev_month} <> month(d.sale_date)
                        THEN least({cL}, 0) ELSE {cL} END AS oL
            FROM {src}))))))
"""


_STEP_OUT = ("client_id, q, rn, sale_date, st_profit, lt_profit, setoff_st, setoff_lt, profit, "
             "oS3, oL, aS5, aL4, cS7, cL6")


def _carry_forward_sql() -> str:
    setoff = f"""
SELECT client_id, sale_date, st_profit, lt_profit,
       CAST(CASE WHEN st_profit < 0 AND lt_profit > 0 THEN least(st_profit + lt_profit, 0) ELSE st_profit END
            AS DECIMAL(18,2)) AS setoff_st,
       CAST(CASE WHEN st_profit < 0 AND lt_profit > 0 THEN greatest(st_profit + lt_profit, 0) ELSE lt_profit END
            AS DECIMAL(18,2)) AS setoff_lt,
       CAST(st_profit + lt_profit AS DECIMAL(18,2)) AS profit
FROM ({ADD_UNMATCHED_GAINS_SQL})"""
    zero = "CAST(0 AS DECIMAL(18,2))"
    base = _carry_step_sql("(SELECT * FROM days WHERE rn = 1) d", zero, zero, zero, "CAST(NULL AS BIGINT)")
    step = _carry_step_sql(
        "(SELECT s.*, w.cS7 AS w_cs, w.cL6 AS w_cl, w.aL4 AS w_pl, month(w.sale_date) AS w_m "
        "FROM walk w JOIN days s ON s.client_id = w.client_id AND s.q = w.q AND s.rn = w.rn + 1) d",
        "d.w_cs", "d.w_cl", "d.w_pl", "d.w_m")
    return f"""
WITH RECURSIVE days AS (
  SELECT *, date_trunc('quarter', sale_date) AS q,
         row_number() OVER (PARTITION BY client_id, date_trunc('quarter', sale_date) ORDER BY sale_date) AS rn
  FROM ({setoff})),
walk AS (
  SELECT {_STEP_OUT} FROM ({base})
  UNION ALL
  SELECT {_STEP_OUT} FROM ({step}))
SELECT client_id, sale_date, st_profit, lt_profit, setoff_st, setoff_lt, profit,
       CAST(oS3 AS DECIMAL(18,2)) AS opening_st, CAST(oL AS DECIMAL(18,2)) AS opening_lt,
       CAST(aS5 AS DECIMAL(18,2)) AS adjusted_st, CAST(aL4 AS DECIMAL(18,2)) AS adjusted_lt,
       CAST(cS7 AS DECIMAL(18,2)) AS closing_st, CAST(cL6 AS DECIMAL(18,2)) AS closing_lt,
       CAST(aS5 + aL4 AS DECIMAL(18,2)) AS taxable_gain
FROM walk
"""


CARRY_FORWARD_SQL = _carry_forward_sql()


def _tax_ledger_sql() -> str:
    kept = ", ".join(f"CASE WHEN NOT duplicate THEN {k} END AS {k}" for k in RATE_KEYS)
    fy = ("CAST(CASE WHEN month(sale_date) >= 4 THEN year(sale_date) ELSE year(sale_date) - 1 END AS VARCHAR) || '-' || "
          "CAST(CASE WHEN month(sale_date) >= 4 THEN year(sale_date) + 1 ELSE year(sale_date) END AS VARCHAR)")
    return f"""
WITH c AS ({CARRY_FORWARD_SQL}),
card AS (SELECT fiscal_year AS fy, {kept} FROM ({RATE_CARD_SQL})),
j AS (SELECT c.*, card.st_low, card.st_high, card.lt_low, card.lt_high FROM c LEFT JOIN card ON card.fy = {fy}),
t AS (
  SELECT *, {tax_sql('adjusted_st', 'st_low', 'st_high')} AS st0, {tax_sql('adjusted_lt', 'lt_low', 'lt_high')} AS lt0
  FROM j),
a AS (
  SELECT *, CASE WHEN opening_lt > 0 AND setoff_lt < 0
                 THEN -abs({tax_sql('opening_lt', 'lt_low', 'lt_high')} - st0) ELSE st0 END AS st1
  FROM t)
SELECT client_id, sale_date, st_profit, lt_profit, setoff_st, setoff_lt, profit, opening_st, opening_lt,
       adjusted_st, adjusted_lt, closing_st, closing_lt, taxable_gain,
       CAST(CASE WHEN opening_st > 0 AND setoff_st < 0 THEN st1 - {tax_sql('opening_st', 'st_low', 'st_high')}
                 ELSE st1 END AS DECIMAL(18,2)) AS st_tax,
       lt0 AS lt_tax,
       CAST({_pct_sql('adjusted_st', 'st_low', 'st_high')} AS DECIMAL(18,2)) AS st_tax_pct,
       CAST({_pct_sql('adjusted_lt', 'lt_low', 'lt_high')} AS DECIMAL(18,2)) AS lt_tax_pct
FROM a
"""


TAX_LEDGER_SQL = _tax_ledger_sql()
