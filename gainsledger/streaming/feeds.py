"""Structured Streaming jobs over the arriving withholding feeds.

Each job reads a table folder as a stream of files and keeps a result table
current. Progress lives in the query's checkpoint under the store folder,
so a restarted query neither skips nor repeats a file:

* daily gains keep no stream state: each micro-batch's sums are added to
  the months it touches of a month-partitioned table, published together
  with the batch id, so a replayed batch is skipped;
* notices and selling clients go to Spark's file sink, which commits each
  micro-batch once through its own log;
* ledger updates recompute, in each micro-batch, every client-quarter that
  the batch's lots, unmatched sales or purchases touch, and replace those
  client-quarters in the stored ledger.

Late rows for any past day are accepted, so no watermark drops state; the
only stream state kept is one entry per day and selling client, the size
of that result itself.

The registered runs process everything present and stop
(`availableNow`); a service would use a processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gainsledger.functions import codes, dates, money
from gainsledger.operators import clients, ledger
from gainsledger.plans.jobs import LAYOUT, LEDGER, _as_stored_ledger, _seed, known_locks, known_lots, known_purchases
from gainsledger.sources.store import Change, TableStore, ensure_checkpoint_dir, month_of, scratch_folder
from gainsledger.sources.schemas import STORED_LEDGER
from gainsledger.sources.tables import Tables, stream_table


def _base(spark: SparkSession, purpose: str, store_base: str | None) -> str:
    return store_base or scratch_folder(spark, purpose)


def _run(writer) -> None:
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _months_of(df: DataFrame, column: str) -> list[str]:
    """Distinct months of a micro-batch; bounded by the calendar."""
    return [r[0] for r in df.select(month_of(F.col(column)).alias("m")).distinct().collect() if r[0] is not None]


GAINS = "daily_gains"


def streaming_daily_gains(spark: SparkSession, root: str, store_base: str | None = None) -> DataFrame:
    """Daily short- and long-term lot profit per client, kept current as lots
    arrive, late ones included. Returns the result table.

    The stream keeps no state: each micro-batch sums its own lots per client
    and day and adds them to the stored sums of the months it touches. The
    micro-batch id is published with the sums, in the same manifest, so a
    batch replayed after a failure is recognised and not added twice.
    """
    base = _base(spark, "streaming_daily_gains", store_base)
    store = TableStore(spark, f"{base}/tables")
    lots = stream_table(spark, root, "profit_lots")
    kind = codes.term_kind("term")
    parts = lots.filter(F.col("client_id").isNotNull() & F.col("sale_date").isNotNull()).select(
        "client_id", "sale_date",
        F.when(kind == "ST", F.col("profit")).alias("_st"), F.when(kind == "LT", F.col("profit")).alias("_lt"),
    )

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        if int(store.marks().get("batch", "-1")) >= batch_id:
            return
        ensure_checkpoint_dir(spark)
        delta = batch.groupBy("client_id", "sale_date").agg(
            money.money(F.coalesce(F.sum("_st"), F.lit(0))).alias("st_profit"),
            money.money(F.coalesce(F.sum("_lt"), F.lit(0))).alias("lt_profit"),
        ).checkpoint()
        months = _months_of(delta, "sale_date")
        if months:
            old = store.read(GAINS, months)
            both = delta if old is None else old.unionByName(delta)
            merged = both.groupBy("client_id", "sale_date").agg(
                money.money(F.sum("st_profit")).alias("st_profit"), money.money(F.sum("lt_profit")).alias("lt_profit"))
            changes = {GAINS: Change(merged, "sale_date", months, spread=["client_id"])}
        else:
            changes = {}
        if store.publish(changes, marks={"batch": str(batch_id)}) != 1:
            raise RuntimeError(f"micro-batch {batch_id} was not published") from store.last_error

    _run(parts.writeStream.option("checkpointLocation", f"{base}/checkpoint").foreachBatch(add_batch))
    out = store.read(GAINS)
    if out is None:
        return spark.createDataFrame([], "client_id bigint, sale_date date, st_profit decimal(18,2), "
                                         "lt_profit decimal(18,2)")
    return out.select("client_id", "sale_date", "st_profit", "lt_profit")


def streaming_unmatched_notices(spark: SparkSession, root: str, store_base: str | None = None) -> DataFrame:
    """Routes each arriving unmatched sale to its client's branch with the
    branch email and client code; each sale is delivered once."""
    base = _base(spark, "streaming_unmatched_notices", store_base)
    t = Tables(spark, root)
    sales = stream_table(spark, root, "unmatched_sales").select("trans_id", "client_id", "sale_date", "security")
    routed = clients.route_to_branch(sales, t.client_master, t.branches).select(
        "trans_id", "client_id", "sale_date", "security", "location", "branch_email", "client_code"
    )
    sink = f"{base}/notices"
    _run(routed.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", f"{base}/checkpoint").option("path", sink))
    return spark.read.parquet(sink)


def streaming_selling_clients(spark: SparkSession, root: str, store_base: str | None = None) -> DataFrame:
    """Per trade day, the withheld-type clients that sold, maintained from the
    trade stream. Repeated trades are dropped in the stream's state."""
    base = _base(spark, "streaming_selling_clients", store_base)
    t = Tables(spark, root)
    withheld = clients.withheld_clients(t.client_master).select("client_id").distinct()
    trades = stream_table(spark, root, "trade_book")
    sells = trades.filter(codes.is_sell("buy_sell") & F.col("client_id").isNotNull()
                          & F.col("trade_date").isNotNull()).select(
        dates.day_of("trade_date").alias("trade_day"), "client_id"
    )
    pairs = sells.dropDuplicates(["trade_day", "client_id"]).join(withheld, "client_id")
    sink = f"{base}/sellers"
    _run(pairs.select("trade_day", "client_id").writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", f"{base}/checkpoint").option("path", sink))
    return spark.read.parquet(sink)


def streaming_ledger_updates(spark: SparkSession, root: str, store_base: str | None = None,
                             fiscal_year: str | None = None) -> DataFrame:
    """Keeps the stored ledger current as lots, unmatched sales and manual
    purchases arrive: each micro-batch recomputes the client-quarters it
    touches from the current tables and replaces them in the stored ledger.
    Each quarter takes the rates of its own fiscal year unless `fiscal_year`
    is given. Returns the stored ledger."""
    base = _base(spark, "streaming_ledger_updates", store_base)
    store = TableStore(spark, base)  # purchases and locks that jobs keep there count too
    t = Tables(spark, root)
    _seed(store, t, LEDGER)

    def touches(name: str, client, day) -> DataFrame:
        return stream_table(spark, root, name).select(
            client.alias("client_id"), dates.quarter_start(day).alias("quarter_start")
        )

    touched = (
        touches("profit_lots", F.col("client_id"), F.col("sale_date"))
        .unionByName(touches("unmatched_sales", F.col("client_id"), F.col("sale_date")))
        .unionByName(touches("manual_purchases", codes.id_from_text("client_id"), dates.day_of("entered_at")))
        .filter(F.col("client_id").isNotNull() & F.col("quarter_start").isNotNull())
    )

    def recompute(batch: DataFrame, batch_id: int) -> None:
        ensure_checkpoint_dir(spark)
        keys = batch.distinct().checkpoint()
        # The quarters touched are bounded by the calendar; their date ranges
        # reach the Parquet scans, so a batch of late rows for one old quarter
        # reads that quarter only.
        quarters = sorted(r[0] for r in keys.select("quarter_start").distinct().collect())
        if not quarters:
            return
        months = sorted({m for q in quarters for m in _quarter_months(str(q))})

        def in_quarters(c):
            cond = F.lit(False)
            for q in quarters:
                cond = cond | c.between(F.lit(str(q)).cast("date"), dates.quarter_end(F.lit(str(q)).cast("date")))
            return cond

        def touched_rows(df: DataFrame) -> DataFrame:
            d = df.filter(in_quarters(F.col("sale_date")))
            return d.join(keys, (d["client_id"] == keys["client_id"])
                          & (dates.quarter_start(d["sale_date"]) == keys["quarter_start"]), "left_semi")

        last_day = spark.range(1).select(dates.quarter_end(F.lit(str(quarters[-1])).cast("date")).alias("d")).first()["d"]
        rows = ledger.tax_ledger(touched_rows(known_lots(store, t)), touched_rows(t.unmatched_sales), known_purchases(store, t),
                                 known_locks(store, t), t.tax_rates, last_day, fiscal_year, start=quarters[0])
        fresh = _as_stored_ledger(rows)
        old = store.read(LEDGER, months, STORED_LEDGER)
        kept = old.withColumn("quarter_start", dates.quarter_start("sale_date")).join(
            keys, ["client_id", "quarter_start"], "left_anti").drop("quarter_start")
        col, spread = LAYOUT[LEDGER]
        if store.publish({LEDGER: Change(kept.unionByName(fresh), col, months, spread=spread)},
                         marks={"batch": str(batch_id)}) != 1:
            raise RuntimeError(f"micro-batch {batch_id} was not published") from store.last_error

    _run(touched.writeStream.option("checkpointLocation", f"{base}/checkpoint").foreachBatch(recompute))
    return store.read(LEDGER, schema=STORED_LEDGER)


def _quarter_months(month: str) -> list[str]:
    y, m = int(month[:4]), int(month[5:7])
    return [f"{y:04d}-{m + i:02d}" for i in range(3)]


# DuckDB statements of each stream's final result once every file present
# has been read, over the tables as views under their own names.

def _streaming_sql() -> dict[str, str]:
    from gainsledger.operators.ledger import DAILY_GAINS_SQL, TAX_LEDGER_SQL
    from gainsledger.plans.jobs import _stored

    sellers = """
SELECT DISTINCT CAST(t.trade_date AS DATE) AS trade_day, t.client_id FROM trade_book t
WHERE upper(trim(t.buy_sell)) = 'S' AND t.client_id IS NOT NULL AND t.trade_date IS NOT NULL
  AND t.client_id IN (SELECT client_id FROM client_master WHERE upper(trim(client_type)) = 'NROCM')
"""
    notices = """
SELECT u.trans_id, u.client_id, u.sale_date, u.security, b.location AS location, b.email AS branch_email,
       rtrim(c.location) || rtrim(c.trade_code) AS client_code
FROM unmatched_sales u JOIN client_master c ON c.client_id = u.client_id
JOIN branches b ON upper(trim(b.location)) = upper(trim(c.location))
"""
    ledger_updates = f"""
WITH touched AS (
  SELECT client_id, CAST(date_trunc('quarter', sale_date) AS DATE) AS q FROM profit_lots
  UNION SELECT client_id, CAST(date_trunc('quarter', sale_date) AS DATE) FROM unmatched_sales
  UNION SELECT CASE WHEN regexp_matches(trim(client_id), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(client_id) AS BIGINT) END,
               CAST(date_trunc('quarter', entered_at) AS DATE) FROM manual_purchases)
SELECT {_stored('s')} FROM daily_tax_summary s
WHERE NOT EXISTS (SELECT 1 FROM touched k WHERE k.client_id = s.client_id
                  AND k.q = CAST(date_trunc('quarter', s.sale_date) AS DATE))
UNION ALL
SELECT {_stored()} FROM ({TAX_LEDGER_SQL})
"""
    return {"gains": DAILY_GAINS_SQL, "sellers": sellers, "notices": notices, "ledger": ledger_updates}


_SQL = _streaming_sql()
STREAMING_DAILY_GAINS_SQL = _SQL["gains"]
STREAMING_SELLING_CLIENTS_SQL = _SQL["sellers"]
STREAMING_UNMATCHED_NOTICES_SQL = _SQL["notices"]
STREAMING_LEDGER_UPDATES_SQL = _SQL["ledger"]
