"""One function per report, check and operator run, over a folder of tables.

Every function takes the Spark session and the folder holding the tables,
reads what it needs with declared schemas and returns a lazy DataFrame.
Parameters left out fall back to the defaults in `plans.defaults`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gainsledger.operators import (
    approx, audits, clients, cost_basis, families, holdings, journal, ledger, reports, settlement, trades, upkeep,
)
from gainsledger.plans import defaults
from gainsledger.rules import DEFAULT_FISCAL_YEAR, LEDGER_MAX_SHORT_DAYS, REPORT_MAX_SHORT_DAYS
from gainsledger.sources import intake
from gainsledger.sources.tables import Tables


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


# --- cost recovery -------------------------------------------------------------------------------

def paired_sales(spark: SparkSession, root: str) -> DataFrame:
    """Every unmatched sale with its search window and winning purchase."""
    t = _t(spark, root)
    return cost_basis.earliest_purchase(t.unmatched_sales, t.manual_purchases, t.period_locks)


def purchase_window(spark: SparkSession, root: str) -> DataFrame:
    """Adds the entry-time window in which a sale's purchase is searched."""
    t = _t(spark, root)
    return cost_basis.purchase_window(t.unmatched_sales, t.period_locks).select(
        "trans_id", "client_id", "sale_date", "locked", "window_start", "window_end"
    )


def earliest_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Each unmatched sale with the hand-entered purchase it is priced against."""
    return paired_sales(spark, root).select(
        "trans_id", "purchase_id", "purchase_date", "purchase_qty", "purchase_value"
    )


def matched_portion(spark: SparkSession, root: str) -> DataFrame:
    """The priced, matched part of each paired sale."""
    return cost_basis.matched_portion(paired_sales(spark, root))


def residual_quantity(spark: SparkSession, root: str) -> DataFrame:
    """Zero-cost row for the quantity a paired sale's purchase does not cover."""
    return cost_basis.residual_quantity(paired_sales(spark, root))


def sales_without_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Unpaired sales at zero cost with their stored profit."""
    return cost_basis.sales_without_purchase(paired_sales(spark, root))


def classify_term(spark: SparkSession, root: str, max_short_days: int = LEDGER_MAX_SHORT_DAYS) -> DataFrame:
    """Holding days and ST/LT label of each matched portion."""
    return cost_basis.classify_term(paired_sales(spark, root), max_short_days)


def resolve_unmatched(spark: SparkSession, root: str, max_short_days: int = LEDGER_MAX_SHORT_DAYS) -> DataFrame:
    """Every unmatched sale priced as one or two rows."""
    return cost_basis.resolve_unmatched(paired_sales(spark, root), max_short_days)


def manual_purchase_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per sale month: sales fully, partly or not paired with a purchase."""
    return cost_basis.manual_purchase_coverage(paired_sales(spark, root))


def unpaired_sales_aging(spark: SparkSession, root: str) -> DataFrame:
    """Per client, unmatched sales still without a usable purchase."""
    return cost_basis.unpaired_sales_aging(paired_sales(spark, root), _t(spark, root).client_master)


# --- ledger --------------------------------------------------------------------------------------

def daily_gains(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Short- and long-term profit of matched lots per client and sale day."""
    return ledger.daily_gains(_t(spark, root).profit_lots, start, end)


def same_day_setoff(spark: SparkSession, root: str) -> DataFrame:
    """Nets a day's short-term loss against its long-term gain. Over the daily gains of every lot."""
    return ledger.same_day_setoff(daily_gains(spark, root))


def add_unmatched_gains(spark: SparkSession, root: str) -> DataFrame:
    """Daily gains after adding recovered profit from unmatched sales. Over the daily gains of every
    lot and every priced unmatched sale."""
    resolved = resolve_unmatched(spark, root, LEDGER_MAX_SHORT_DAYS)
    return ledger.add_unmatched_gains(daily_gains(spark, root), resolved)


def carry_forward(spark: SparkSession, root: str) -> DataFrame:
    """Balances of every client-quarter of the whole span, from lots and
    priced unmatched sales."""
    gains = add_unmatched_gains(spark, root).drop("recovered_st", "recovered_lt")
    return ledger.carry_forward(ledger.same_day_setoff(gains))


def rate_card(spark: SparkSession, root: str) -> DataFrame:
    """The four total withholding rates of each fiscal year."""
    return ledger.rate_card(_t(spark, root).tax_rates)


def apply_rates(spark: SparkSession, root: str, fiscal_year: str = DEFAULT_FISCAL_YEAR) -> DataFrame:
    """Recomputes each stored row's tax and rate per term from its adjusted gains. Fiscal year
    2023-2024 unless given."""
    t = _t(spark, root)
    return ledger.apply_rates(t.daily_tax_summary, t.tax_rates, fiscal_year)


def reverse_tax(spark: SparkSession, root: str, fiscal_year: str = DEFAULT_FISCAL_YEAR) -> DataFrame:
    """Per stored row, the short-term tax after reversals, and the long-term tax. Fiscal year
    2023-2024 unless given."""
    t = _t(spark, root)
    return ledger.reverse_tax(t.daily_tax_summary, t.tax_rates, fiscal_year)


def tax_ledger(spark: SparkSession, root: str, to_date=None, fiscal_year: str | None = None,
               client_id=None, start=None) -> DataFrame:
    """The ledger of every client; by default over every quarter from the
    first to the last sale day of the lots, each day taxed at the rates of
    its own fiscal year (pass `fiscal_year` to use one year's rates). A
    fiscal year whose rate keys repeat is rejected before any tax is
    computed: a given year raises `DuplicateRates`; in the default each
    year's rows are taxed only if their year's keys are unique, and carry
    null tax otherwise."""
    t = _t(spark, root)
    lots = t.profit_lots
    if to_date is None:
        first, to_date = defaults.span(lots, "sale_date")
        start = start or first
    rates = t.tax_rates
    if fiscal_year:
        ledger.require_unique_rates(ledger.rate_card(rates), fiscal_year)
    return ledger.tax_ledger(lots, t.unmatched_sales, t.manual_purchases, t.period_locks, rates,
                             to_date, fiscal_year, client_id, start)


def journal_entries(spark: SparkSession, root: str, day=None, single_posting: bool = False) -> DataFrame:
    """Journal postings of posting day `day` from ledger rows; exact repeated ledger rows count
    once. The day defaults to the stored ledger's last day."""
    t = _t(spark, root)
    stored = t.daily_tax_summary
    day = day or defaults.latest(stored, "sale_date")
    return journal.journal_entries(stored, t.client_master, day, single_posting)


def _whole_ledger(t: Tables, **rules) -> DataFrame:
    """The ledger of every quarter, each day at its own fiscal year's rates."""
    first, last = defaults.span(t.profit_lots, "sale_date")
    return ledger.tax_ledger(t.profit_lots, t.unmatched_sales, t.manual_purchases, t.period_locks, t.tax_rates,
                             last, None, start=first, **rules)


def annual_withholding_settlement(spark: SparkSession, root: str) -> DataFrame:
    """Per client and fiscal year, the tax due on the whole year's gains
    against the tax withheld day by day, to settle before filing."""
    t = _t(spark, root)
    return settlement.annual_withholding_settlement(_whole_ledger(t), t.tax_rates)


def pricing_rule_impact(spark: SparkSession, root: str, exact_unit_price: bool = True,
                        max_short_days: int = REPORT_MAX_SHORT_DAYS) -> DataFrame:
    """Per client and quarter, how withheld tax changes when unmatched sales
    are priced by exact unit prices and the report's holding threshold."""
    t = _t(spark, root)
    return settlement.pricing_rule_impact(
        _whole_ledger(t), _whole_ledger(t, exact_unit_price=exact_unit_price, max_short_days=max_short_days))


# --- shares held -------------------------------------------------------------------------------------

def fifo_purchase_matching(spark: SparkSession, root: str) -> DataFrame:
    """Each client's sell trades paired with the oldest shares held: the matched
    lots and unmatched sales of a broker who has only a trade book."""
    return holdings.fifo_purchase_matching(_t(spark, root).trade_book)


def trade_book_ledger(spark: SparkSession, root: str,
                      max_short_days: int = holdings.LISTED_MAX_SHORT_DAYS) -> DataFrame:
    """The withholding ledger from the trade book alone, with sales matched
    first in, first out. Shares held longer than `max_short_days` are
    long-term; each day takes the rates of its own fiscal year."""
    t = _t(spark, root)
    gains = holdings.trade_book_gains(holdings.fifo_purchase_matching(t.trade_book), max_short_days)
    rows = ledger.ledger_taxes(ledger.carry_forward(ledger.same_day_setoff(gains)), t.tax_rates, None)
    return rows.select(*[F.col(c).cast(holdings.VALUE).alias(c) if c in ledger.LEDGER_COLUMNS[2:16] else F.col(c)
                         for c in rows.columns])


def holding_valuation(spark: SparkSession, root: str) -> DataFrame:
    """Market value of the shares each client holds at each month's end, at the
    last known trade price, to foresee gains that will be taxed."""
    trades = _t(spark, root).trade_book
    return holdings.holding_valuation(trades, defaults.latest(holdings.counted_trades(trades), "trade_date"))


def purchase_price_outliers(spark: SparkSession, root: str, max_deviation: int = 50) -> DataFrame:
    """Hand-entered purchases whose unit cost lies more than `max_deviation`
    per cent off the market price at the time, since a mistyped cost changes
    the tax directly."""
    t = _t(spark, root)
    accepted = intake.manual_purchase_intake(t.manual_purchases).filter(F.col("reject_reason").isNull())
    return holdings.purchase_price_outliers(accepted, t.trade_book, max_deviation)


# --- clients and trades ----------------------------------------------------------------------------

def _trade_day(t: Tables, day):
    return day or defaults.latest(t.trade_book, "trade_date")


def selling_clients(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Distinct withheld clients with at least one sell trade on `day`. The day defaults to the
    trade book's last day."""
    t = _t(spark, root)
    return clients.selling_clients(t.trade_book, t.client_master, _trade_day(t, day))


def sold_securities(spark: SparkSession, root: str, day=None, client_id=None) -> DataFrame:
    """Distinct client and security pairs sold by withheld clients on `day`. The day defaults to the
    trade book's last day."""
    t = _t(spark, root)
    return clients.sold_securities(t.trade_book, t.client_master, _trade_day(t, day), client_id)


def client_contacts(spark: SparkSession, root: str, client_id=None) -> DataFrame:
    """Statement mailing details per client with a known branch."""
    t = _t(spark, root)
    return clients.client_contacts(t.client_master, t.branches, client_id)


def statement_dispatch_list(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Selling withheld clients of `day` with the details to mail their statements. The day defaults
    to the trade book's last day."""
    t = _t(spark, root)
    return clients.statement_dispatch_list(t.trade_book, t.client_master, t.branches, _trade_day(t, day))


def unmatched_sales_notice(spark: SparkSession, root: str, day=None) -> DataFrame:
    """A day's unmatched sales with branch, branch email and client code, for mailing to branches.
    Sales of unknown clients or branches are left out. The day defaults to the last unmatched sale
    day."""
    t = _t(spark, root)
    u = t.unmatched_sales
    return clients.unmatched_sales_notice(u, t.client_master, t.branches, day or defaults.latest(u, "sale_date"))


def missing_postings(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Selling withheld clients of `day` with no stored ledger row for it. The day defaults to the
    trade book's last day."""
    t = _t(spark, root)
    return clients.missing_postings(t.trade_book, t.client_master, t.daily_tax_summary, _trade_day(t, day))


def client_master_quality(spark: SparkSession, root: str) -> DataFrame:
    """Clients whose master record lacks an email, PAN, birth date or branch."""
    t = _t(spark, root)
    return clients.client_master_quality(t.client_master, t.branches)


def lot_trade_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Each matched lot with the product and series code of its sale's trades."""
    t = _t(spark, root)
    return trades.lot_trade_attributes(t.profit_lots, t.trade_book)


def trade_lot_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Matched lots whose sale has no sell trade on its day."""
    t = _t(spark, root)
    return trades.trade_lot_reconciliation(t.profit_lots, t.trade_book)


def daily_client_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per client and day, counts of lots, unmatched sales and sell trades."""
    t = _t(spark, root)
    return trades.daily_client_activity(t.profit_lots, t.unmatched_sales, t.trade_book)


# --- reports -----------------------------------------------------------------------------------------

def daily_transactions_report(spark: SparkSession, root: str, day=None, client_id=None) -> DataFrame:
    """A day's lots plus its raw unmatched sales per client, with client details and product. Manual
    purchases are ignored; identical rows appear once. The day defaults to the last lot sale day."""
    t = _t(spark, root)
    lots = t.profit_lots
    day = day or defaults.latest(lots, "sale_date")
    return reports.daily_transactions_report(lots, t.unmatched_sales, t.client_master, t.trade_book, day, client_id)


def transaction_detail_report(spark: SparkSession, root: str, start=None, end=None, client_id=None,
                              fiscal_year: str | None = None) -> DataFrame:
    """Lots and priced unmatched sales; by default over the whole span, each
    row at the rates of its own fiscal year."""
    t = _t(spark, root)
    lots = t.profit_lots
    if start is None or end is None:
        both = lots.select("sale_date").unionByName(t.unmatched_sales.select("sale_date"))
        first, last = defaults.span(both, "sale_date")
        start, end = start or first, end or last
    sales = t.unmatched_sales.filter(F.col("sale_date").between(F.lit(str(start)).cast("date"),
                                                                F.lit(str(end)).cast("date")))
    resolved = cost_basis.resolve_unmatched(
        cost_basis.earliest_purchase(sales, t.manual_purchases, t.period_locks), REPORT_MAX_SHORT_DAYS, ("isin",)
    )
    return reports.transaction_detail_report(lots, resolved, t.client_master, t.trade_book,
                                             t.tax_rates, start, end, client_id, fiscal_year)


def quarterly_statement(spark: SparkSession, root: str, day=None, client_id=None) -> DataFrame:
    """Three rows per client for the calendar quarter of `day`, one per month. The day defaults to
    the stored ledger's last day."""
    t = _t(spark, root)
    stored = t.daily_tax_summary
    return reports.quarterly_statement(stored, day or defaults.latest(stored, "sale_date"), client_id)


def returns_report(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Each client's last stored rows of each month in range, kept when a term's adjusted gain is
    positive. The last day is picked before the gain test, so a month ending on a loss drops out.
    The range defaults to the stored ledger's whole span."""
    t = _t(spark, root)
    stored = t.daily_tax_summary
    start = start or defaults.earliest(stored, "sale_date")
    end = end or defaults.latest(stored, "sale_date")
    return reports.returns_report(stored, t.client_master, start, end)


def monthly_summary(spark: SparkSession, root: str, fiscal_year: str = DEFAULT_FISCAL_YEAR) -> DataFrame:
    """Monthly roll-up per client with each term's tax split into base, surcharge and cess. The band
    is that of the month's summed set-off gain. Rows without a sale date belong to no month and are
    left out. Fiscal year 2023-2024 unless given."""
    t = _t(spark, root)
    return reports.monthly_summary(t.daily_tax_summary, t.tax_rates, fiscal_year)


def lot_row_tax(spark: SparkSession, root: str, fiscal_year: str = DEFAULT_FISCAL_YEAR) -> DataFrame:
    """Per matched lot, the detail report's rate and unrounded tax. Fiscal year 2023-2024 unless
    given."""
    t = _t(spark, root)
    return reports.lot_row_tax(t.profit_lots, t.tax_rates, fiscal_year)


def top_withholding_clients(spark: SparkSession, root: str, k: int = 10, start=None, end=None) -> DataFrame:
    """The k clients with the most net tax withheld over a date range. k is 10 and the range every
    day unless given."""
    return reports.top_withholding_clients(_t(spark, root).daily_tax_summary, k, start, end)


def quarterly_withholding_certificate(spark: SparkSession, root: str) -> DataFrame:
    """Per client and calendar quarter, what a withholding certificate states: the client's PAN and
    name, the quarter's set-off gains per term and the tax withheld per term and in total. Exact
    repeated ledger rows count once; quarters where the net tax withheld is zero issue no
    certificate."""
    t = _t(spark, root)
    return reports.quarterly_withholding_certificate(t.daily_tax_summary, t.client_master)


def branch_withholding_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per branch and month, the tax withheld from the branch's clients, the refunds among it and
    the number of clients taxed, for branch statements and reconciliation. The branch is the
    client's location, trimmed and upper-cased (null when the client is unknown). Exact repeated
    ledger rows count once; a row's net tax is st_tax + lt_tax, a null term counting 0."""
    t = _t(spark, root)
    return reports.branch_withholding_summary(t.daily_tax_summary, t.client_master)


def withholding_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Withheld tax and taxed clients by branch, month and term, with subtotals
    at every level, to reconcile branch figures with the whole."""
    t = _t(spark, root)
    return settlement.withholding_rollup(t.daily_tax_summary, t.client_master)


def client_families(spark: SparkSession, root: str, max_sharers: int = 10) -> DataFrame:
    """Groups of clients connected by a shared PAN or email, however long the
    chain. A value of more than `max_sharers` clients links nobody."""
    return families.client_families(_t(spark, root).client_master, max_sharers)


def quarter_end_balances(spark: SparkSession, root: str) -> DataFrame:
    """Each client's closing balances on its last ledger day of each quarter."""
    return reports.quarter_end_balances(_t(spark, root).daily_tax_summary)


def upper_band_days(spark: SparkSession, root: str) -> DataFrame:
    """Stored days whose adjusted gain in either term takes the higher band."""
    return reports.upper_band_days(_t(spark, root).daily_tax_summary)


# --- audits ------------------------------------------------------------------------------------------

def client_quarter_gains(spark: SparkSession, root: str) -> DataFrame:
    """Per client and quarter: lot profit by term, lot count and sale days."""
    return audits.client_quarter_gains(_t(spark, root).profit_lots)


def lot_profit_audit(spark: SparkSession, root: str) -> DataFrame:
    """Lots whose stored profit differs from proceeds less cost and expenses."""
    return audits.lot_profit_audit(_t(spark, root).profit_lots)


def expense_component_check(spark: SparkSession, root: str) -> DataFrame:
    """Lots whose buy or sell expense differs from the sum of its charges."""
    return audits.expense_component_check(_t(spark, root).profit_lots)


def security_isin_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Securities recorded with more than one ISIN across the four tables."""
    t = _t(spark, root)
    return audits.security_isin_conflicts(t.profit_lots, t.unmatched_sales, t.manual_purchases, t.trade_book)


def holding_period_profile(spark: SparkSession, root: str) -> DataFrame:
    """Count and profit of lots by term and holding-period band."""
    return audits.holding_period_profile(_t(spark, root).profit_lots)


def inactive_lots_in_gains(spark: SparkSession, root: str) -> DataFrame:
    """Client-days whose gains include lots flagged inactive."""
    return audits.inactive_lots_in_gains(_t(spark, root).profit_lots)


def repeated_unmatched_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Unmatched sales whose content was loaded more than once."""
    return audits.repeated_unmatched_uploads(_t(spark, root).unmatched_sales)


def ledger_duplicate_days(spark: SparkSession, root: str) -> DataFrame:
    """Client-days stored more than once, with whether the copies agree."""
    return audits.ledger_duplicate_days(_t(spark, root).daily_tax_summary)


def ledger_continuity_breaks(spark: SparkSession, root: str) -> DataFrame:
    """Stored days whose opening differs from the previous day's closing in the same month."""
    return audits.ledger_continuity_breaks(_t(spark, root).daily_tax_summary)


def journal_ledger_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Client-days where posted journal amounts differ from the ledger's tax."""
    t = _t(spark, root)
    return audits.journal_ledger_reconciliation(t.journal_book, t.daily_tax_summary)


def ledger_drift(spark: SparkSession, root: str) -> DataFrame:
    """Client-days where the stored ledger differs from the ledger recomputed
    from today's inputs over the whole span, each day at its own fiscal
    year's rates."""
    return audits.ledger_drift(_t(spark, root).daily_tax_summary, tax_ledger(spark, root))


def repeated_journal_postings(spark: SparkSession, root: str) -> DataFrame:
    """Journal postings recorded more than once for the same client, day, amount and description."""
    return audits.repeated_journal_postings(_t(spark, root).journal_book)


def journal_refunds_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Per month, the count and total of refund postings."""
    return audits.journal_refunds_by_month(_t(spark, root).journal_book)


def unmatched_only_days(spark: SparkSession, root: str) -> DataFrame:
    """Client-days with unmatched sales but no matched lot."""
    t = _t(spark, root)
    return audits.unmatched_only_days(t.profit_lots, t.unmatched_sales)


def branch_unmatched_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per branch and sale day: count, value and clients of unmatched sales."""
    t = _t(spark, root)
    return audits.branch_unmatched_summary(t.unmatched_sales, t.client_master)


def locked_rows_at_risk(spark: SparkSession, root: str, end=None, client_id=None) -> DataFrame:
    """Locked postings that a purge of `end` (by default the journal's last day) would delete: a client's,
    or every client's if `client_id` is ALL_CLIENTS; one of the two must be given."""
    j = _t(spark, root).journal_book
    end = end or defaults.latest(j, "trans_sale_date")
    return audits.locked_rows_at_risk(j, end, client_id, all_clients=client_id == upkeep.ALL_CLIENTS)


def all_locked_rows_at_risk(spark: SparkSession, root: str, end=None) -> DataFrame:
    """Every client's locked postings that a purge of `end` would delete."""
    return locked_rows_at_risk(spark, root, end, upkeep.ALL_CLIENTS)


def replay_scope(spark: SparkSession, root: str, cutoff=None) -> DataFrame:
    """By default, changes after the start of the last quarter of sales."""
    t = _t(spark, root)
    lots = t.profit_lots
    if cutoff is None:
        cutoff = f"{defaults.quarter_start(defaults.latest(lots, 'sale_date'))} 00:00:00"
    return audits.replay_scope(lots, t.unmatched_sales, t.manual_purchases, cutoff)


# --- approximate dashboards ------------------------------------------------------------------------

def approx_daily_sellers(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct selling clients per trade day (HLL sketches)."""
    return approx.approx_daily_sellers(_t(spark, root).trade_book)


def approx_holding_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile holding days per term."""
    return approx.approx_holding_quantiles(_t(spark, root).profit_lots)


def approx_top_sold_securities(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k securities with the largest sold quantity."""
    return approx.approx_top_sold_securities(_t(spark, root).trade_book, k)
