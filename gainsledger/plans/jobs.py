"""Jobs that change stored tables: the nightly withholding run, the historical
backfill, recomputation after manual entry, posting, locking, purging,
period locks and feed intake.

Every job reads its inputs from a folder of tables, writes through a
`TableStore` (by default a fresh store under the cluster's shared checkpoint
folder; pass `store_base` to keep state between runs) and returns the
result read back from the store. A job publishes all the tables it changes
in one manifest, so a stop part-way leaves the previous state in force, and
rerunning it gives the same tables: postings replace by client and day, and
finished steps are marked in the manifest and skipped on restart.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gainsledger.functions import codes, dates
from gainsledger.operators import audits, journal, ledger, upkeep
from gainsledger.plans import defaults
from gainsledger.rules import Rules
from gainsledger.sources import intake, schemas
from gainsledger.sources.store import (
    Change, TableStore, ensure_checkpoint_dir, month_key, month_keys, month_of, scratch_folder, upsert,
)
from gainsledger.sources.tables import Tables

LEDGER = "daily_tax_summary"
JOURNAL = "journal_book"
ALL_CLIENTS = upkeep.ALL_CLIENTS
UNMATCHED = "unmatched_sales"
MANUAL = "manual_purchases"
LOCKS = "period_locks"
LOTS = "profit_lots"
WITHDRAWN = "withdrawn_lots"

# How each stored table is partitioned (by the month of a date column) and
# ordered into write tasks.
LAYOUT = {
    LEDGER: ("sale_date", ["client_id"]),
    JOURNAL: ("trans_sale_date", ["client"]),
    UNMATCHED: ("sale_date", ["client_id", "trans_id"]),
    MANUAL: ("entered_at", ["client_id", "trans_id"]),
    LOTS: ("sale_date", ["client_id", "trans_id"]),
    "trade_book": ("trade_day", ["client_id", "trade_no"]),
}

# Journal ids of new postings are built from the posting day, the client and
# the kind of posting, so a rerun gives the same ids. Client ids must stay
# below 10**10.
_KIND_NO = {"combined": 1, "st": 2, "lt": 3}


def _store(spark: SparkSession, purpose: str, store_base: str | None) -> TableStore:
    return TableStore(spark, store_base or scratch_folder(spark, purpose))


_WIDENED = {"daily_tax_summary": schemas.STORED_LEDGER, "journal_book": schemas.STORED_JOURNAL}


def _seed(store: TableStore, t: Tables, *names: str) -> None:
    """Loads the input tables a job changes into its store, once. The ledger
    and journal are stored with widened amounts."""
    for name in names:
        col, spread = LAYOUT.get(name, (None, []))
        rows = getattr(t, name)
        if name in _WIDENED:
            rows = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in _WIDENED[name].fields])
        if not store.has(name):
            store.seed(name, rows, col, spread)
            if name == MANUAL:
                store.publish({}, marks={_batch_mark(rows): "loaded"})


def _batch_mark(purchases: DataFrame) -> str:
    """Names a purchase feed by its content, so that a store takes it in once."""
    row = purchases.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*purchases.columns).cast("decimal(20,0)")).alias("h")).first()
    return f"purchases:{row['n']}:{row['h'] or 0}"


def known_purchases(store: TableStore, t: Tables) -> DataFrame:
    """Hand-entered purchases of the feed and of the store, which holds those
    entered or taken in since. One may be in both: only the earliest purchase
    prices a sale, so a repeat changes nothing."""
    stored, feed = store.read(MANUAL, schema=schemas.MANUAL_PURCHASES), t.manual_purchases
    return feed if stored is None else feed.unionByName(_as_purchases(stored))


def known_lots(store: TableStore, t: Tables) -> DataFrame:
    """The feed's lots without those withdrawn through the store as loaded twice."""
    withdrawn = store.read(WITHDRAWN)
    return t.profit_lots if withdrawn is None else t.profit_lots.join(withdrawn.select("trans_id"), "trans_id", "left_anti")


def known_locks(store: TableStore, t: Tables) -> DataFrame:
    """The period locks last set through the store, or else those of the feed."""
    stored = store.read(LOCKS, schema=schemas.PERIOD_LOCKS)
    return t.period_locks if stored is None else stored


def _as_purchases(rows: DataFrame) -> DataFrame:
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.MANUAL_PURCHASES.fields])


def _scope(client_id):
    """None for all clients, which must be asked for by name."""
    if client_id is None:
        raise ValueError("give a client_id, or ALL_CLIENTS for every client")
    return None if client_id == ALL_CLIENTS else client_id


def fiscal_year_of(d: dt.date) -> str:
    """The Indian fiscal year (April to March) holding date `d`, as '2023-2024'."""
    y = d.year if d.month >= 4 else d.year - 1
    return f"{y}-{y + 1}"


def _checked_rates(t: Tables, fiscal_year: str) -> None:
    ledger.require_unique_rates(ledger.rate_card(t.tax_rates), fiscal_year)


def journal_book_rows(postings: DataFrame) -> DataFrame:
    """Postings in the stored journal's columns, with ids derived from their
    day, client and kind."""
    kind_no = F.coalesce(*[F.when(F.col("kind") == k, F.lit(n)) for k, n in _KIND_NO.items()])
    trans_id = F.unix_date("sale_date").cast("long") * F.lit(10**11) + F.col("client_id") * 10 + kind_no
    return postings.select(
        trans_id.alias("trans_id"),
        F.col("client_id").cast("string").alias("client"),
        "client_code",
        dates.midnight("sale_date").alias("trans_sale_date"),
        F.col("total_tax").cast(schemas.STORED_JOURNAL["total_tax"].dataType).alias("total_tax"),
        "description",
        F.col("lock").cast("int").alias("lock"),
    )


def _as_stored_ledger(rows: DataFrame) -> DataFrame:
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.STORED_LEDGER.fields])


def _post_journal(store: TableStore, postings: DataFrame, ledger_rows: DataFrame, months: list[str]) -> Change:
    """Replaces the unlocked journal rows of the recomputed client-days with
    the new postings; a client-day that no longer owes tax loses its old ones.
    A client-day that already holds a locked posting was
    processed and keeps its rows; no new posting is added to it."""
    old = store.read(JOURNAL, months, schemas.STORED_JOURNAL)
    new = journal_book_rows(postings)
    keyed_old = old.withColumn("_cid", codes.id_from_text("client"))
    posted = ledger_rows.select(F.col("client_id").alias("_cid"), dates.midnight("sale_date").alias("trans_sale_date")).distinct()
    locked = keyed_old.filter(F.col("lock") == 1).select("_cid", "trans_sale_date").distinct()
    kept = keyed_old.join(
        posted.join(locked, ["_cid", "trans_sale_date"], "left_anti"), ["_cid", "trans_sale_date"], "left_anti"
    ).drop("_cid")
    fresh = new.withColumn("_cid", codes.id_from_text("client")).join(
        locked, ["_cid", "trans_sale_date"], "left_anti"
    ).drop("_cid")
    col, spread = LAYOUT[JOURNAL]
    return Change(kept.unionByName(fresh), col, months, spread=spread)


def _day_ledger(store: TableStore, t: Tables, day, fiscal_year: str, rules: Rules, client_id=None,
                unmatched: DataFrame | None = None, manual: DataFrame | None = None) -> DataFrame:
    """The computed ledger rows of `day`, written to the checkpoint folder so
    the ledger and the journal postings reuse them without recomputing.
    """
    return _ledger_between(store, t, day, day, fiscal_year, rules, known_locks(store, t), client_id, unmatched, manual)


def _ledger_between(store: TableStore, t: Tables, first, last, fiscal_year: str, rules: Rules, locks: DataFrame, client_id=None,
                    unmatched: DataFrame | None = None, manual: DataFrame | None = None) -> DataFrame:
    """The computed ledger rows from `first` to `last`, days of one quarter.

    A ledger row exists only for a client with a lot on its day, and
    depends only on that client's quarter, so the quarter is replayed for
    those clients alone: the lots and sales are semi-joined to the days'
    clients before anything is aggregated.
    """
    _checked_rates(t, fiscal_year)
    lots = known_lots(store, t)
    sales = unmatched if unmatched is not None else t.unmatched_sales
    wanted = F.col("sale_date").between(dates.as_date(first), dates.as_date(last))
    sellers = lots.filter(wanted & F.col("client_id").isNotNull()).select("client_id").distinct()
    rows = ledger.tax_ledger(
        lots.join(sellers, "client_id", "left_semi"), sales.join(sellers, "client_id", "left_semi"),
        manual if manual is not None else known_purchases(store, t), locks, t.tax_rates,
        last, fiscal_year, client_id, exact_unit_price=rules.exact_unit_price, max_short_days=rules.max_short_days,
    ).filter(wanted)
    ensure_checkpoint_dir(store.spark)
    return _as_stored_ledger(rows).checkpoint()


def daily_withholding_run(spark: SparkSession, root: str, day=None, fiscal_year: str | None = None,
                          store_base: str | None = None, rules: Rules = Rules()) -> DataFrame:
    """Nightly job: computes every client's quarter-to-date ledger up to
    `day` (by default the last sale day of the lots), then posts that day's
    ledger rows and journal postings together. Returns the day's posted
    ledger rows. A rerun posts the day anew, with late lots, purchases and
    locks, and adds nothing twice."""
    t = Tables(spark, root)
    day = day or defaults.latest(t.profit_lots, "sale_date")
    fiscal_year = fiscal_year or fiscal_year_of(dt.date.fromisoformat(str(day)))
    store = _store(spark, "daily_withholding_run", store_base)
    _seed(store, t, LEDGER, JOURNAL)
    rows = _day_ledger(store, t, day, fiscal_year, rules)
    months = [month_key(day)]
    col, spread = LAYOUT[LEDGER]
    ledger_change = upsert(store, LEDGER, rows, ["client_id", "sale_date"], col, months, spread)
    postings = journal.postings(rows, t.client_master, rules.single_posting)
    changes = {LEDGER: ledger_change, JOURNAL: _post_journal(store, postings, rows, months)}
    if store.publish(changes, label=f"daily run of {day}") != 1:
        raise RuntimeError(f"posting {day} failed; the stored tables are unchanged") from store.last_error
    return store.read(LEDGER, [month_key(day)], schemas.STORED_LEDGER).filter(F.col("sale_date") == dates.as_date(day))


def post_day_ledger(spark: SparkSession, root: str, day=None, fiscal_year: str | None = None,
                    store_base: str | None = None, rules: Rules = Rules()) -> DataFrame:
    """Upserts the computed ledger rows of `day` (by default the last sale
    day of the lots) into the stored ledger, replacing by client and day, and
    returns the stored ledger."""
    t = Tables(spark, root)
    day = day or defaults.latest(t.profit_lots, "sale_date")
    fiscal_year = fiscal_year or fiscal_year_of(dt.date.fromisoformat(str(day)))
    store = _store(spark, "post_day_ledger", store_base)
    _seed(store, t, LEDGER)
    rows = _day_ledger(store, t, day, fiscal_year, rules)
    col, spread = LAYOUT[LEDGER]
    change = upsert(store, LEDGER, rows, ["client_id", "sale_date"], col, [month_key(day)], spread)
    if store.publish({LEDGER: change}) != 1:
        raise RuntimeError(f"posting {day} failed; the stored ledger is unchanged") from store.last_error
    return store.read(LEDGER, schema=schemas.STORED_LEDGER)


def quarters(first: dt.date, last: dt.date) -> list[dt.date]:
    """First days of the calendar quarters from the one holding `first` to the
    one holding `last`."""
    q = defaults.quarter_start(first)
    out = []
    while q <= last:
        out.append(q)
        m = q.month + 3
        q = dt.date(q.year + (m > 12), (m - 1) % 12 + 1, 1)
    return out


def _quarter_last(q: dt.date) -> dt.date:
    return dt.date(q.year + (q.month + 3 > 12), (q.month + 2) % 12 + 1, 1) - dt.timedelta(days=1)


def _covered(q: dt.date, first: dt.date, last: dt.date) -> tuple[str, str]:
    """The days of the quarter from `q` that a backfill from `first` to `last` computes."""
    return str(max(q, first)), str(min(_quarter_last(q), last))


def _mark(store: TableStore, q: dt.date, first: dt.date, last: dt.date) -> str:
    """The covered days together with those covered before, if the two leave no gap."""
    start, end = _covered(q, first, last)
    before = store.marks().get(f"backfill:{q}", "").split("..")
    if len(before) == 2 and start <= str(dt.date.fromisoformat(before[1]) + dt.timedelta(days=1)) and before[0] <= end:
        start, end = min(start, before[0]), max(end, before[1])
    return f"{start}..{end}"


def historical_ledger_backfill(spark: SparkSession, root: str, start=None, end=None, fiscal_year: str | None = None,
                               store_base: str | None = None, quarters_per_job: int = 1,
                               rules: Rules = Rules()) -> DataFrame:
    """Rebuilds the stored ledger for every client and day from `start` to
    `end` (by default the whole span of the lots), one calendar quarter at a
    time, or `quarters_per_job` pending quarters per Spark job for long
    backfills. Each quarter is published with a mark naming the days it
    covers, so a restarted run skips the quarters that need no further day.
    Stored rows of other days stay as they are. Each quarter uses
    the rates of its own fiscal year unless `fiscal_year` is given. A quarter
    whose fiscal year repeats a rate key is not computed: it is marked
    rejected and retried by the next run, after the rates are corrected.
    Returns the rebuilt rows from `start` to `end`."""
    t = Tables(spark, root)
    lots = t.profit_lots
    first = dt.date.fromisoformat(str(start)) if start else defaults.earliest(lots, "sale_date")
    last = dt.date.fromisoformat(str(end)) if end else defaults.latest(lots, "sale_date")
    store = _store(spark, "historical_ledger_backfill", store_base)
    if first == defaults.NO_DAY:
        return spark.createDataFrame([], schemas.STORED_LEDGER)
    col, spread = LAYOUT[LEDGER]
    card = ledger.rate_card(t.tax_rates)
    repeated = {r["fiscal_year"] for r in card.filter("duplicate").select("fiscal_year").collect()}
    pending, rejected = [], []
    for q in quarters(first, last):
        wanted, covered = _covered(q, first, last), store.marks().get(f"backfill:{q}", "").split("..")
        if len(covered) == 2 and covered[0] <= wanted[0] and wanted[1] <= covered[1]:
            continue
        fy = fiscal_year or fiscal_year_of(q)
        if fy in repeated:
            store.publish({}, marks={f"backfill:{q}": f"rejected: fiscal year {fy} repeats a rate key"})
            rejected.append(str(q))
            continue
        pending.append(q)
    step = max(1, quarters_per_job)
    for i in range(0, len(pending), step):
        group = pending[i:i + step]
        g_last = min(_quarter_last(group[-1]), last)
        # Only the group's quarters are read, each replayed from its own first
        # day; rows are kept from `first` on.
        read, keep = F.lit(False), F.lit(False)
        for q in group:
            q_end = dates.as_date(min(_quarter_last(q), last))
            read = read | F.col("sale_date").between(dates.as_date(q), q_end)
            keep = keep | F.col("sale_date").between(dates.as_date(max(q, first)), q_end)
        rows = ledger.tax_ledger(known_lots(store, t).filter(read), t.unmatched_sales.filter(read), known_purchases(store, t),
                                 known_locks(store, t), t.tax_rates, g_last, fiscal_year, start=group[0],
                                 exact_unit_price=rules.exact_unit_price, max_short_days=rules.max_short_days).filter(keep)
        months = sorted({m for q in group for m in month_keys(max(q, first), min(_quarter_last(q), last))})
        old = store.read(LEDGER, months)
        rows = _as_stored_ledger(rows)
        change = Change(rows if old is None else old.filter(~keep).unionByName(rows), col, months, spread=spread)
        if store.publish({LEDGER: change}, marks={f"backfill:{q}": _mark(store, q, first, last) for q in group}) != 1:
            raise RuntimeError(
                f"backfill from {group[0]} failed; earlier quarters stay published") from store.last_error
    out = store.read(LEDGER, month_keys(first, last))
    if out is None:
        return spark.createDataFrame([], schemas.STORED_LEDGER)
    rebuilt = F.col("sale_date").between(dates.as_date(first), dates.as_date(last))
    return out.filter(rebuilt & ~dates.quarter_start("sale_date").cast("string").isin(rejected))


def purge_for_recompute(spark: SparkSession, root: str, start=None, end=None, client_id=None,
                        store_base: str | None = None, rules: Rules = Rules()) -> DataFrame:
    """Removes a client's (or, given ALL_CLIENTS, every client's) ledger
    and journal rows of `end` and unmatched sales from `start` to `end`, and
    publishes the three reduced tables together. By default `end` is the
    stored ledger's last day and `start` its quarter start. Returns the
    removed rows tagged by table; raises when publishing fails, in which case
    nothing was removed."""
    status, removed = purge_and_publish(spark, root, start, end, client_id, store_base, rules)
    if status != 1:
        raise RuntimeError("the purge was not published; the stored tables are unchanged")
    return removed


def purge_all_clients(spark: SparkSession, root: str, start=None, end=None, store_base: str | None = None) -> DataFrame:
    """The purge of `purge_for_recompute` for every client."""
    return purge_for_recompute(spark, root, start, end, ALL_CLIENTS, store_base)


def purge_and_publish(spark: SparkSession, root: str, start=None, end=None, client_id=None,
                      store_base: str | None = None, rules: Rules = Rules()) -> tuple[int, DataFrame]:
    """The purge of `purge_for_recompute`, reporting success 1 or failure 0
    with the removed rows."""
    client_id = _scope(client_id)
    t = Tables(spark, root)
    end = end or defaults.latest(t.daily_tax_summary, "sale_date")
    start = start or defaults.quarter_start(dt.date.fromisoformat(str(end)))
    store = _store(spark, "purge_for_recompute", store_base)
    _seed(store, t, LEDGER, JOURNAL, UNMATCHED)
    return _purge(store, start, end, client_id, rules)


def _purge(store: TableStore, start, end, client_id, rules: Rules) -> tuple[int, DataFrame]:
    end_months = [month_key(end)]
    span_months = month_keys(start, end)
    old_l = store.read(LEDGER, end_months, schemas.STORED_LEDGER)
    old_j = store.read(JOURNAL, end_months, schemas.STORED_JOURNAL)
    old_u = store.read(UNMATCHED, span_months, schemas.UNMATCHED_SALES)
    new_l, new_j, new_u, removed = upkeep.purge_for_recompute(
        old_l, old_j, old_u, start, end, client_id, all_clients=client_id is None,
        respect_locks=rules.respect_locks,
    )
    ensure_checkpoint_dir(store.spark)
    removed = removed.checkpoint()
    changes = {
        LEDGER: Change(new_l, LAYOUT[LEDGER][0], end_months, spread=LAYOUT[LEDGER][1]),
        JOURNAL: Change(new_j, LAYOUT[JOURNAL][0], end_months, spread=LAYOUT[JOURNAL][1]),
        UNMATCHED: Change(new_u, LAYOUT[UNMATCHED][0], span_months, spread=LAYOUT[UNMATCHED][1]),
    }
    return store.publish(changes), removed


def recompute_after_manual_entry(spark: SparkSession, root: str, client_id=None, start=None, end=None,
                                 new_purchases: DataFrame | None = None, entered_at=None,
                                 fiscal_year: str | None = None, store_base: str | None = None,
                                 rules: Rules = Rules()) -> DataFrame:
    """After staff enter missing purchases: appends them (if given), purges
    the client's posted rows of `end` and unmatched sales from `start` to
    `end`, reloads those sales from the upstream feed, recomputes the ledger
    to `end` and posts its rows and journal postings. The purge, the reload
    and the postings are published together. ALL_CLIENTS means every
    client; `end` defaults to the last unmatched sale day and `start` to its
    quarter start. Returns the recomputed ledger rows of `end`."""
    client_id = _scope(client_id)
    t = Tables(spark, root)
    feed = t.unmatched_sales
    end = end or defaults.latest(feed, "sale_date")
    start = start or defaults.quarter_start(dt.date.fromisoformat(str(end)))
    fiscal_year = fiscal_year or fiscal_year_of(dt.date.fromisoformat(str(end)))
    store = _store(spark, "recompute_after_manual_entry", store_base)
    _seed(store, t, LEDGER, JOURNAL, UNMATCHED, MANUAL)
    changes: dict[str, Change] = {}
    manual = known_purchases(store, t)
    if new_purchases is not None:
        # New entries are stamped, then checked: a purchase that cannot price
        # a sale goes to quarantine with its reason instead of the table.
        stamped = upkeep.add_manual_purchases(manual.limit(0), new_purchases, entered_at)
        ensure_checkpoint_dir(spark)
        stamped = stamped.withColumn("reject_reason", intake.manual_reject_reason()).checkpoint()
        accepted = stamped.filter(F.col("reject_reason").isNull()).drop("reject_reason")
        manual = manual.unionByName(accepted)
        changes |= _added_purchases(store, accepted, stamped.filter(F.col("reject_reason").isNotNull()),
                                    [month_key(entered_at)])

    s, e = dates.as_date(start), dates.as_date(end)

    def scope(c: Column) -> Column:
        return F.lit(True) if client_id is None else c == F.lit(client_id)

    end_months, span_months = [month_key(end)], month_keys(start, end)
    stored_u = store.read(UNMATCHED, schema=schemas.UNMATCHED_SALES)
    in_range = F.coalesce(scope(F.col("client_id")) & F.col("sale_date").between(s, e), F.lit(False))
    reloaded = stored_u.filter(~in_range).unionByName(feed.filter(in_range))
    col, spread = LAYOUT[UNMATCHED]
    in_span = month_of(F.col(col)).isin(*span_months)
    changes[UNMATCHED] = Change(reloaded.filter(in_span), col, span_months, spread=spread)

    rows = _day_ledger(store, t, end, fiscal_year, rules, client_id, unmatched=reloaded, manual=manual)
    old_l = store.read(LEDGER, end_months, schemas.STORED_LEDGER)
    old_j = store.read(JOURNAL, end_months, schemas.STORED_JOURNAL)
    l_purged, j_purged, _, _ = upkeep.purge_for_recompute(
        old_l, old_j, stored_u.limit(0), start, end, client_id, all_clients=client_id is None,
        respect_locks=rules.respect_locks,
    )
    l_new = l_purged.join(rows.select("client_id", "sale_date").distinct(), ["client_id", "sale_date"], "left_anti")
    col, spread = LAYOUT[LEDGER]
    changes[LEDGER] = Change(l_new.unionByName(rows), col, end_months, spread=spread)
    postings = journal_book_rows(journal.postings(rows, t.client_master, rules.single_posting))
    locked = j_purged.filter(F.col("lock") == 1).select(codes.id_from_text("client").alias("_cid"),
                                                         "trans_sale_date").distinct()
    fresh = postings.withColumn("_cid", codes.id_from_text("client")).join(
        locked, ["_cid", "trans_sale_date"], "left_anti").drop("_cid")
    col, spread = LAYOUT[JOURNAL]
    changes[JOURNAL] = Change(j_purged.unionByName(fresh), col, end_months, spread=spread)
    if store.publish(changes) != 1:
        raise RuntimeError("recomputation failed; the stored tables are unchanged") from store.last_error
    return store.read(LEDGER, end_months, schemas.STORED_LEDGER).filter(
        (F.col("sale_date") == e) & scope(F.col("client_id")))


def recompute_all_clients(spark: SparkSession, root: str, start=None, end=None, store_base: str | None = None) -> DataFrame:
    """The recomputation of `recompute_after_manual_entry` for every client."""
    return recompute_after_manual_entry(spark, root, ALL_CLIENTS, start, end, store_base=store_base)


def _added_purchases(store: TableStore, accepted: DataFrame, rejected: DataFrame, months: list[str]) -> dict[str, Change]:
    """Appends accepted purchases, entered in the given months, and quarantines the others."""
    col, spread = LAYOUT[MANUAL]
    old, old_q = store.read(MANUAL, months, schemas.MANUAL_PURCHASES), store.read(f"quarantine_{MANUAL}")
    accepted = _as_purchases(accepted)
    return {
        MANUAL: Change(accepted if old is None else _as_purchases(old).unionByName(accepted), col, months, spread=spread),
        f"quarantine_{MANUAL}": Change(rejected if old_q is None else old_q.unionByName(rejected)),
    }


def enter_manual_purchase(spark: SparkSession, root: str, purchases: DataFrame, entered_at,
                          store_base: str | None = None) -> DataFrame:
    """Records purchases that staff enter for unmatched sales, without
    recomputing anything; the next ledger run on the store uses them.

    `purchases` holds client_id, security, isin, amount, purchase_date, qty
    and buy_expense. Each gets an id above all existing ones. A purchase that
    the intake would reject is quarantined with its reason. Returns the
    purchase table afterwards."""
    t = Tables(spark, root)
    store = _store(spark, "enter_manual_purchase", store_base)
    _seed(store, t, MANUAL)
    stored = store.read(MANUAL, schema=schemas.MANUAL_PURCHASES)
    last_id = stored.agg(F.coalesce(F.max("trans_id"), F.lit(0)).alias("id")).first()["id"]
    new = purchases.withColumnRenamed("amount", "value").withColumn("trans_id", F.monotonically_increasing_id() + last_id + 1)
    ensure_checkpoint_dir(spark)
    stamped = upkeep.add_manual_purchases(stored.limit(0), new, entered_at)
    stamped = stamped.withColumn("reject_reason", intake.manual_reject_reason()).checkpoint()
    changes = _added_purchases(store, stamped.filter(F.col("reject_reason").isNull()).drop("reject_reason"),
                               stamped.filter(F.col("reject_reason").isNotNull()), [month_key(entered_at)])
    if store.publish(changes) != 1:
        raise RuntimeError("the purchases were not recorded") from store.last_error
    return store.read(MANUAL, schema=schemas.MANUAL_PURCHASES).select(
        "trans_id", "client_id", "entered_at", "purchase_date", "security", "isin", "qty", "value", "buy_expense")


def journal_lock_run(spark: SparkSession, root: str, requests: DataFrame, store_base: str | None = None) -> DataFrame:
    """Locks the journal postings of processed client-days and rewrites the
    journal with them; returns one status row per distinct request.

    `requests` holds (client_id, day). Only the months of the requested days
    are rewritten.
    """
    t = Tables(spark, root)
    store = _store(spark, "journal_lock_run", store_base)
    _seed(store, t, JOURNAL)
    req = requests.select(F.col("client_id").cast("long"), F.col("day").cast("date")).distinct()
    ensure_checkpoint_dir(spark)
    req = req.checkpoint()
    # The months touched are bounded by the calendar, not by the data.
    months = [r[0] for r in req.select(month_of(F.col("day")).alias("m")).distinct().collect() if r[0] is not None]
    old = store.read(JOURNAL, months, schemas.STORED_JOURNAL)
    new_journal, status = upkeep.lock_journal(old, req)
    status = status.checkpoint()
    col, spread = LAYOUT[JOURNAL]
    if store.publish({JOURNAL: Change(new_journal, col, months, spread=spread)}) != 1:
        raise RuntimeError("locking failed; the journal is unchanged") from store.last_error
    return status


def set_period_lock(spark: SparkSession, root: str, year: int | None = None, month: int | None = None,
                    store_base: str | None = None) -> DataFrame:
    """Deactivates every period lock, adds one active lock for `year` and
    `month` (by default the month of the last unmatched sale; none when there
    is no unmatched sale) and replaces the lock table. Returns the new lock
    table."""
    t = Tables(spark, root)
    if year is None or month is None:
        d = defaults.latest(t.unmatched_sales, "sale_date")
        year, month = (None, None) if d == defaults.NO_DAY else (d.year, d.month)
    store = _store(spark, "set_period_lock", store_base)
    _seed(store, t, LOCKS)
    old = store.read(LOCKS, schema=schemas.PERIOD_LOCKS)
    if year is None:
        # No month to lock: every lock is deactivated and none is added.
        new = old.withColumn("active", F.lit(0).cast("int"))
    else:
        new = upkeep.set_period_lock(old, year, month)
    if store.publish({LOCKS: Change(new)}) != 1:
        raise RuntimeError("the lock table is unchanged") from store.last_error
    return store.read(LOCKS, schema=schemas.PERIOD_LOCKS)


def month_close_run(spark: SparkSession, root: str, year: int | None = None, month: int | None = None,
                    store_base: str | None = None, rules: Rules = Rules()) -> DataFrame:
    """Closes a month, by default that of the last sale day of the lots.

    The month is locked for purchase entry, so that its unmatched sales are
    priced against purchases entered in the month itself, and its ledger is
    computed under that lock. The ledger rows replace the stored ones of their
    client and day. Their client-days' journal rows are posted anew, unless
    one was locked before, and then locked. Locks, ledger and journal are
    published together. Closing the month again changes no ledger or journal
    row; a fiscal year that repeats a rate key raises `DuplicateRates` and
    changes nothing. Returns the month's ledger rows.
    """
    t = Tables(spark, root)
    if year is None or month is None:
        latest = defaults.latest(t.profit_lots, "sale_date")
        if latest == defaults.NO_DAY:
            return spark.createDataFrame([], schemas.STORED_LEDGER)
        year, month = latest.year, latest.month
    first = dt.date(year, month, 1)
    last = dt.date(year + month // 12, month % 12 + 1, 1) - dt.timedelta(days=1)
    _checked_rates(t, fiscal_year_of(first))
    store = _store(spark, "month_close_run", store_base)
    _seed(store, t, LEDGER, JOURNAL, LOCKS)
    locks = upkeep.set_period_lock(known_locks(store, t), year, month)
    rows = _ledger_between(store, t, first, last, fiscal_year_of(first), rules, locks)
    months = [month_key(first)]
    col, spread = LAYOUT[LEDGER]
    postings = _post_journal(store, journal.postings(rows, t.client_master, rules.single_posting), rows, months)
    postings.rows, _ = upkeep.lock_journal(postings.rows, rows.select("client_id", F.col("sale_date").alias("day")))
    changes = {LOCKS: Change(locks), LEDGER: upsert(store, LEDGER, rows, ["client_id", "sale_date"], col, months, spread), JOURNAL: postings}
    if store.publish(changes, label=f"close of {months[0]}") != 1:
        raise RuntimeError(f"closing {months[0]} failed; the stored tables are unchanged") from store.last_error
    return rows


def ledger_as_of(spark: SparkSession, root: str, earlier: int | None = None, later: int | None = None,
                 store_base: str | None = None) -> DataFrame:
    """Client-days whose withheld tax differs between two publications of the
    stored ledger, with old and new tax, so that corrections can be audited.

    Publications are numbered; `TableStore.publication` gives the number a
    job left. By default the ledger as delivered is compared with that of the
    last day's nightly run, which is made if the store has none. Months that
    both publications share are not read. `TableStore(spark, base, number)`
    reads every table as a publication left it.
    """
    store = _store(spark, "ledger_as_of", store_base)
    if later is None:
        t = Tables(spark, root)
        day = defaults.latest(t.profit_lots, "sale_date")
        if f"publication:daily run of {day}" not in store.marks():
            daily_withholding_run(spark, root, day, store_base=store.base)
            store = TableStore(spark, store.base)
        later = int(store.marks()[f"publication:daily run of {day}"])
    if earlier is None:
        earlier = int(store.marks()[f"publication:{LEDGER} delivered"])
    old, new = TableStore(spark, store.base, earlier), TableStore(spark, store.base, later)
    return audits.ledger_changes(old.read_unless_shared(LEDGER, new, schemas.STORED_LEDGER),
                                 new.read_unless_shared(LEDGER, old, schemas.STORED_LEDGER))


def _intake(spark: SparkSession, store: TableStore, name: str, checked: DataFrame, columns: list[str]) -> DataFrame:
    """Publishes accepted rows as `name`, partitioned by month, and rejected
    rows as `quarantine_<name>`, together; returns every row read back with
    its reject reason."""
    col, spread = LAYOUT[name]
    grain = "day" if name == "trade_book" else "month"
    accepted = checked.filter(F.col("reject_reason").isNull()).drop("reject_reason")
    rejected = checked.filter(F.col("reject_reason").isNotNull())
    changes = {name: Change(accepted, col, spread=spread, grain=grain), f"quarantine_{name}": Change(rejected)}
    if store.publish(changes) != 1:
        raise RuntimeError(f"intake of {name} failed; nothing was published") from store.last_error
    back = store.read(name, schema=accepted.schema).withColumn("reject_reason", F.lit(None).cast("string"))
    return back.unionByName(store.read(f"quarantine_{name}", schema=rejected.schema)).select(*columns)


def lots_intake(spark: SparkSession, root: str, store_base: str | None = None) -> DataFrame:
    """Loads matched lots with schema checks, stores accepted lots by sale
    month and quarantines the rest."""
    t = Tables(spark, root)
    checked = intake.lots_intake(t.profit_lots)
    return _intake(spark, _store(spark, "lots_intake", store_base), "profit_lots", checked,
                   ["trans_id", "client_id", "term", "sale_date", "security", "profit", "reject_reason"])


def unmatched_intake(spark: SparkSession, root: str, store_base: str | None = None) -> DataFrame:
    """Loads unmatched sales with schema checks, stores accepted sales by sale
    month and quarantines rows without client or date."""
    t = Tables(spark, root)
    checked = intake.unmatched_intake(t.unmatched_sales)
    return _intake(spark, _store(spark, "unmatched_intake", store_base), UNMATCHED, checked,
                   ["trans_id", "client_id", "sale_date", "security", "qty", "sell_value", "profit",
                    "other_charges", "reject_reason"])


def manual_purchase_intake(spark: SparkSession, root: str, store_base: str | None = None) -> DataFrame:
    """Validates hand-entered purchases, appends accepted ones to the
    purchase table and quarantines the rest. A feed that the store has taken
    in before adds nothing. Returns the feed's rows with their reject
    reason."""
    feed = Tables(spark, root).manual_purchases
    store, mark = _store(spark, "manual_purchase_intake", store_base), _batch_mark(feed)
    checked = intake.manual_purchase_intake(feed)
    if mark not in store.marks():
        accepted = checked.filter(F.col("reject_reason").isNull()).drop("reject_reason")
        entered = accepted.select(month_of(F.col("entered_at")).alias("m")).distinct().collect()  # bounded by the calendar
        changes = _added_purchases(store, accepted, checked.filter(F.col("reject_reason").isNotNull()), sorted(r["m"] for r in entered))
        if store.publish(changes, marks={mark: "loaded"}) != 1:
            raise RuntimeError("intake of purchases failed; nothing was published") from store.last_error
    return checked.select("trans_id", "client_id", "entered_at", "purchase_date", "security", "isin", "qty", "value",
                          "buy_expense", "reject_reason")


def trade_book_intake(spark: SparkSession, root: str, store_base: str | None = None) -> DataFrame:
    """Loads the trade book without exact repeats, stores accepted trades by
    trade day and quarantines the rest."""
    t = Tables(spark, root)
    checked = intake.trade_book_intake(t.trade_book)
    return _intake(spark, _store(spark, "trade_book_intake", store_base), "trade_book", checked,
                   ["trade_no", "client_id", "trade_day", "security", "side", "qty", "rate", "product",
                    "series_code", "reject_reason"])


# DuckDB statements of what the job runs return with their default
# parameters, over the input tables as views under their own names.

def _stored(alias: str = "") -> str:
    p = f"{alias}." if alias else ""
    cols = [f"CAST({p}{f.name} AS DECIMAL(18,2)) AS {f.name}" if f.name not in ("client_id", "sale_date")
            else f"{p}{f.name}" for f in schemas.STORED_LEDGER.fields]
    return ", ".join(cols)


def _computed_on(day_sql: str) -> str:
    from gainsledger.operators.ledger import TAX_LEDGER_SQL

    return f"SELECT t.* FROM ({TAX_LEDGER_SQL}) t WHERE t.sale_date = ({day_sql})"


_LAST_LOT_DAY = "SELECT max(sale_date) FROM profit_lots"

POST_DAY_LEDGER_SQL = f"""
WITH c AS ({_computed_on(_LAST_LOT_DAY)})
SELECT {_stored('s')} FROM daily_tax_summary s
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.client_id = s.client_id AND c.sale_date = s.sale_date)
UNION ALL
SELECT {_stored()} FROM c
"""

DAILY_WITHHOLDING_RUN_SQL = f"""
SELECT * FROM ({POST_DAY_LEDGER_SQL}) WHERE sale_date = ({_LAST_LOT_DAY})
"""

RECOMPUTE_AFTER_MANUAL_ENTRY_SQL = f"""
SELECT {_stored()} FROM ({_computed_on("SELECT max(sale_date) FROM unmatched_sales")})
"""


def _backfill_sql() -> str:
    from gainsledger.operators.ledger import RATE_CARD_SQL, TAX_LEDGER_SQL

    fy = ("CAST(CASE WHEN month(sale_date) >= 4 THEN year(sale_date) ELSE year(sale_date) - 1 END AS VARCHAR) || '-' || "
          "CAST(CASE WHEN month(sale_date) >= 4 THEN year(sale_date) + 1 ELSE year(sale_date) END AS VARCHAR)")
    return f"""
SELECT {_stored()} FROM ({TAX_LEDGER_SQL})
WHERE {fy} NOT IN (SELECT fiscal_year FROM ({RATE_CARD_SQL}) WHERE duplicate)
"""


HISTORICAL_LEDGER_BACKFILL_SQL = _backfill_sql()
