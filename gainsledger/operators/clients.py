"""Client selection and enrichment: who sold on a day, how to reach them, and
which branch must chase their unmatched sales.

Day filters compare the trade timestamp with a half-open range of midnights
instead of casting it, so they reach the Parquet scan as pushed filters.
Branch tables are joined without a broadcast hint; Spark broadcasts them
when their measured size is under its broadcast threshold and falls back to
a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gainsledger.functions import codes, dates


def on_day(ts: Column | str, day) -> Column:
    """True when a timestamp falls on calendar day `day`, at any time of day."""
    start = dates.midnight(dates.as_date(day))
    end = dates.midnight(F.date_add(dates.as_date(day), 1))
    c = codes.col(ts)
    return (c >= start) & (c < end)


def withheld_clients(clients: DataFrame) -> DataFrame:
    """Clients of the type subject to withholding."""
    return clients.filter(codes.code("client_type") == codes.WITHHELD_CLIENT_TYPE)


def sells_on(trades: DataFrame, day) -> DataFrame:
    """Sell trades of one calendar day."""
    return trades.filter(on_day("trade_date", day) & codes.is_sell("buy_sell") & F.col("client_id").isNotNull())


def selling_clients(trades: DataFrame, clients: DataFrame, day) -> DataFrame:
    """Distinct withheld clients with at least one sell trade on `day`."""
    sellers = sells_on(trades, day).select("client_id")
    return withheld_clients(clients).select("client_id").join(sellers, "client_id", "left_semi")


def sold_securities(trades: DataFrame, clients: DataFrame, day, client_id=None) -> DataFrame:
    """Distinct client and security pairs sold by withheld clients on `day`.

    Securities are compared trimmed and upper-cased; a null security is its
    own row.
    """
    sells = sells_on(trades, day)
    if client_id is not None:
        sells = sells.filter(F.col("client_id") == F.lit(client_id))
    pairs = sells.select("client_id", codes.code("security").alias("security")).distinct()
    return pairs.join(withheld_clients(clients).select("client_id"), "client_id", "left_semi")


def branch_of(clients: DataFrame, branches: DataFrame, how: str = "inner") -> DataFrame:
    """Clients joined to their branch by location, trimmed and ignoring case."""
    b = branches.select(
        codes.code("location").alias("_branch_key"),
        F.col("location").alias("branch_location"),
        F.col("email").alias("branch_email"),
    )
    c = clients.withColumn("_branch_key", codes.code("location"))
    return c.join(b, "_branch_key", how).drop("_branch_key")


def statement_password(pan: Column, dob: Column, client_type: Column) -> Column:
    """Password protecting a client's statement.

    For personal client types: the first four PAN characters and the birth
    day and month (ddMM), '0101' when the birth date is unknown; for other
    types the whole PAN. A null PAN gives null.
    """
    personal = codes.code(client_type).isin(*codes.PERSONAL_PASSWORD_TYPES)
    dm = F.coalesce(F.date_format(dob, "ddMM"), F.lit("0101"))
    return F.when(personal, F.concat(F.substring(pan, 1, 4), dm)).otherwise(pan)


def client_contacts(clients: DataFrame, branches: DataFrame, client_id=None) -> DataFrame:
    """Statement mailing details per client with a known branch."""
    c = clients if client_id is None else clients.filter(F.col("client_id") == F.lit(client_id))
    j = branch_of(c, branches)
    return j.select(
        "client_id",
        F.coalesce(F.col("email"), F.lit("")).alias("client_email"),
        "location", "client_type", "branch_email",
        F.col("name").alias("client_name"),
        codes.client_code("location", "trade_code").alias("client_code"),
        statement_password(F.col("pan"), F.col("dob"), F.col("client_type")).alias("statement_password"),
    )


def statement_dispatch_list(trades: DataFrame, clients: DataFrame, branches: DataFrame, day) -> DataFrame:
    """Selling withheld clients of `day` with the details to mail their statements."""
    sellers = selling_clients(trades, clients, day)
    contacts = client_contacts(clients, branches)
    return contacts.join(sellers, "client_id", "left_semi").select(
        "client_id", "client_email", "branch_email", "client_name", "client_code", "statement_password"
    )


def unmatched_sales_notice(unmatched: DataFrame, clients: DataFrame, branches: DataFrame, day) -> DataFrame:
    """A day's unmatched sales with branch, branch email and client code, for
    mailing to branches. Sales of unknown clients or branches are left out."""
    sales = unmatched.filter(F.col("sale_date") == dates.as_date(day))
    return route_to_branch(sales, clients, branches)


def route_to_branch(sales: DataFrame, clients: DataFrame, branches: DataFrame) -> DataFrame:
    """Unmatched sales joined to their client's branch."""
    c = branch_of(
        clients.select("client_id", F.col("location").alias("_client_location"), "trade_code",
                       F.col("location")),
        branches,
    )
    j = sales.join(c.drop("location"), "client_id")
    return j.select(
        *[sales[x] for x in sales.columns],
        F.col("branch_location").alias("location"),
        "branch_email", "trade_code",
        codes.client_code("_client_location", "trade_code").alias("client_code"),
    )


def missing_postings(trades: DataFrame, clients: DataFrame, ledger: DataFrame, day) -> DataFrame:
    """Selling withheld clients of `day` with no stored ledger row for it."""
    per_client = sells_on(trades, day).groupBy("client_id").agg(F.count(F.lit(1)).alias("sell_trades"))
    posted = ledger.filter(F.col("sale_date") == dates.as_date(day)).select("client_id")
    return (
        per_client.join(withheld_clients(clients).select("client_id"), "client_id", "left_semi")
        .join(posted, "client_id", "left_anti")
        .select("client_id", "sell_trades")
    )


def client_master_quality(clients: DataFrame, branches: DataFrame) -> DataFrame:
    """Clients whose master record lacks an email, PAN, birth date or branch."""
    known = branches.select(codes.code("location").alias("_branch_key"), F.lit(True).alias("_known")).distinct()
    j = clients.withColumn("_branch_key", codes.code("location")).join(known, "_branch_key", "left")
    def blank(c: str) -> Column:
        return F.col(c).isNull() | (F.trim(F.col(c)) == "")

    out = j.select(
        "client_id",
        blank("email").alias("no_email"),
        blank("pan").alias("no_pan"),
        F.col("dob").isNull().alias("no_dob"),
        F.col("_known").isNull().alias("no_branch"),
    )
    return out.filter("no_email OR no_pan OR no_dob OR no_branch")


# DuckDB statements of what the client queries return, over the tables as
# views under their own names; the day is the trade book's last day, or the
# unmatched sales' last day for the notice.

_DAY = "d AS (SELECT CAST(max(trade_date) AS DATE) AS day FROM trade_book)"
_WITHHELD = "SELECT client_id FROM client_master WHERE upper(trim(client_type)) = 'NROCM'"
_SELLS = ("SELECT t.* FROM trade_book t, d WHERE upper(trim(t.buy_sell)) = 'S' AND t.client_id IS NOT NULL "
          "AND CAST(t.trade_date AS DATE) = d.day")

SELLING_CLIENTS_SQL = f"""
WITH {_DAY}, s AS ({_SELLS})
SELECT client_id FROM ({_WITHHELD}) c WHERE client_id IN (SELECT client_id FROM s)
"""

SOLD_SECURITIES_SQL = f"""
WITH {_DAY}, s AS ({_SELLS})
SELECT DISTINCT client_id, upper(trim(security)) AS security FROM s WHERE client_id IN ({_WITHHELD})
"""

CLIENT_CONTACTS_SQL = """
SELECT c.client_id, coalesce(c.email, '') AS client_email, c.location, c.client_type, b.email AS branch_email,
       c.name AS client_name, rtrim(c.location) || rtrim(c.trade_code) AS client_code,
       CASE WHEN upper(trim(c.client_type)) IN ('CL', 'NRO', 'NROCM', 'NRE')
            THEN substr(c.pan, 1, 4) || coalesce(strftime(c.dob, '%d%m'), '0101') ELSE c.pan END AS statement_password
FROM client_master c JOIN branches b ON upper(trim(b.location)) = upper(trim(c.location))
"""

STATEMENT_DISPATCH_LIST_SQL = f"""
WITH {_DAY}, s AS ({_SELLS}), k AS ({CLIENT_CONTACTS_SQL})
SELECT client_id, client_email, branch_email, client_name, client_code, statement_password FROM k
WHERE client_id IN (SELECT client_id FROM s) AND client_id IN ({_WITHHELD})
"""

UNMATCHED_SALES_NOTICE_SQL = """
WITH d AS (SELECT max(sale_date) AS day FROM unmatched_sales)
SELECT u.*, b.location AS location, b.email AS branch_email, c.trade_code,
       rtrim(c.location) || rtrim(c.trade_code) AS client_code
FROM unmatched_sales u JOIN client_master c ON c.client_id = u.client_id
JOIN branches b ON upper(trim(b.location)) = upper(trim(c.location)), d
WHERE u.sale_date = d.day
"""

MISSING_POSTINGS_SQL = f"""
WITH {_DAY}, s AS (SELECT client_id, count(*) AS sell_trades FROM ({_SELLS}) GROUP BY 1)
SELECT s.client_id, s.sell_trades FROM s
WHERE s.client_id IN ({_WITHHELD})
  AND NOT EXISTS (SELECT 1 FROM daily_tax_summary l, d WHERE l.client_id = s.client_id AND l.sale_date = d.day)
"""

CLIENT_MASTER_QUALITY_SQL = """
SELECT * FROM (
  SELECT client_id, email IS NULL OR trim(email) = '' AS no_email, pan IS NULL OR trim(pan) = '' AS no_pan,
         dob IS NULL AS no_dob,
         location IS NULL OR NOT EXISTS (SELECT 1 FROM branches b WHERE upper(trim(b.location)) = upper(trim(c.location)))
           AS no_branch
  FROM client_master c)
WHERE no_email OR no_pan OR no_dob OR no_branch
"""
