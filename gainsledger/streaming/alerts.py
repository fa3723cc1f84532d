"""Alerts on sales that upstream has forgotten.

Every sale in the trade stream should come back from upstream as a matched lot
or as an unmatched sale; without either, its tax is never computed. The job
keeps, for each client, security and day, whether shares were sold and when the
first answer arrived, and reports the sales still unanswered at their deadline.

Watermarks would drop whatever is read late, so an alert could depend on the
order of the files. The job therefore stores what it has seen, month by month,
and decides only after reading all that is present. What a micro-batch adds is
published together with its number, and alerts together with the months they
settle, so a job stopped anywhere goes on without losing or repeating one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gainsledger.functions import codes, dates
from gainsledger.sources.store import Change, TableStore, ensure_checkpoint_dir
from gainsledger.sources.tables import stream_table
from gainsledger.streaming.feeds import _base, _months_of, _run

SALES, ALERTS = "awaited_sales", "unanswered_sales"
KEY = ["client_id", "security", "trade_day"]


def _arrivals(spark: SparkSession, root: str, files_per_batch: int) -> DataFrame:
    """Sell trades, and the lots and unmatched sales that answer them, as one stream."""

    def rows(name: str, day: str, sold: bool, arrived) -> DataFrame:
        stream = stream_table(spark, root, name, files_per_batch)
        if sold:
            stream = stream.where(codes.is_sell("buy_sell"))
        return stream.select("client_id", codes.code("security").alias("security"), dates.day_of(day).alias("trade_day"),
                             F.lit(sold).alias("sold"), arrived.cast("timestamp_ntz").alias("arrived"))

    return (rows("trade_book", "trade_date", True, F.lit(None))
            .unionByName(rows("profit_lots", "sale_date", False, F.col("created_date")))
            .unionByName(rows("unmatched_sales", "sale_date", False, F.col("last_updated_on"))))


def _publish(store: TableStore, changes: dict[str, Change], marks: dict[str, str]) -> None:
    if store.publish(changes, marks=marks) != 1:
        raise RuntimeError("awaited sales were not published") from store.last_error


def _open_months(store: TableStore) -> set[str]:
    """Months with sales that no alert run has settled yet."""
    return set(filter(None, store.marks().get("open", "").split(",")))


def _give_alerts(store: TableStore, wait_days: int) -> None:
    """Adds the alerts now due to those given before, and closes months whose deadlines have all passed."""
    latest, months = store.marks().get("latest"), sorted(_open_months(store))
    if not latest or not months:
        return
    now = F.lit(latest).cast("timestamp_ntz")
    sales = store.read(SALES, months).where("sold").withColumn("deadline", F.date_add("trade_day", wait_days))
    deadline = dates.midnight("deadline")
    alerts = sales.where((deadline <= now) & (F.col("arrived").isNull() | (F.col("arrived") >= deadline))).select(*KEY, "deadline")
    given = store.read(ALERTS, months)
    if given is not None:
        given = given.select(*alerts.columns)
        alerts = given.unionByName(alerts.join(given, KEY, "left_anti"))
    waiting = sales.where(deadline > now)
    _publish(store, {ALERTS: Change(alerts, "trade_day", months, spread=["client_id"])},
             {"open": ",".join(_months_of(waiting, "trade_day"))})


def sales_awaiting_lots(spark: SparkSession, root: str, store_base: str | None = None, wait_days: int = 3,
                        files_per_batch: int = 1000) -> DataFrame:
    """Sales for which neither a lot nor an unmatched sale arrived within
    `wait_days` days: client_id, security, trade_day, deadline.

    The deadline is the start of the day `wait_days` after the trade. Time is
    the latest arrival read so far, so a sale whose deadline lies beyond it
    waits. Trades without client, security or day are left out, and an answer
    without an arrival time is none. An alert once given stays, even if an
    answer comes later. Returns all alerts given so far.
    """
    base = _base(spark, "sales_awaiting_lots", store_base)
    store = TableStore(spark, f"{base}/tables")

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        if int(store.marks().get("batch", "-1")) >= batch_id:
            return
        ensure_checkpoint_dir(spark)
        seen = batch.groupBy(*KEY).agg(F.max("sold").alias("sold"), F.min("arrived").alias("arrived"),
                                       F.max("arrived").alias("latest")).checkpoint()
        latest = seen.agg(F.max("latest").cast("string")).first()[0]
        marks = {"batch": str(batch_id), "latest": max(latest or "", store.marks().get("latest", ""))}
        added = seen.drop("latest").dropna(subset=KEY)
        months = _months_of(added, "trade_day")
        changes = {}
        if months:
            old = store.read(SALES, months)
            both = added if old is None else added.unionByName(old.select(*added.columns))
            merged = both.groupBy(*KEY).agg(F.max("sold").alias("sold"), F.min("arrived").alias("arrived"))
            changes[SALES] = Change(merged, "trade_day", months, spread=["client_id"])
            marks["open"] = ",".join(sorted(_open_months(store) | set(months)))
        _publish(store, changes, marks)

    _run(_arrivals(spark, root, files_per_batch).writeStream.option("checkpointLocation", f"{base}/checkpoint").foreachBatch(add_batch))
    _give_alerts(store, wait_days)
    alerts = store.read(ALERTS)
    if alerts is None:
        return spark.createDataFrame([], "client_id bigint, security string, trade_day date, deadline date")
    return alerts.select(*KEY, "deadline")


#: The alerts once every file present has been read, with three days to wait.
SALES_AWAITING_LOTS_SQL = """
WITH answers AS (
  SELECT client_id, upper(trim(security)) AS security, sale_date, created_date AS arrived FROM profit_lots
  UNION ALL SELECT client_id, upper(trim(security)), sale_date, last_updated_on FROM unmatched_sales)
SELECT DISTINCT t.client_id, upper(trim(t.security)) AS security, CAST(t.trade_date AS DATE) AS trade_day,
       CAST(t.trade_date AS DATE) + 3 AS deadline
FROM trade_book t
WHERE upper(trim(t.buy_sell)) = 'S' AND t.client_id IS NOT NULL AND t.security IS NOT NULL
  AND CAST(t.trade_date AS DATE) + 3 <= (SELECT max(arrived) FROM answers)
  AND NOT EXISTS (SELECT 1 FROM answers a WHERE a.client_id = t.client_id AND a.security = upper(trim(t.security))
                  AND a.sale_date = CAST(t.trade_date AS DATE) AND a.arrived < CAST(t.trade_date AS DATE) + 3)
"""
