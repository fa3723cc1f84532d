"""Journal postings of a posting day, derived from ledger rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gainsledger.functions import codes, dates, money

ST_TEXT = "on Short term capital gain tax "
LT_TEXT = "on Long term capital gain tax "


def pct_text(pct: Column) -> Column:
    """A rate printed with two decimals, as in '15.60'."""
    return pct.cast(T.DecimalType(18, 2)).cast("string")


def combined_description(st_pct: Column, lt_pct: Column) -> Column:
    """Description of a combined posting; a term whose rate truncates to 0 is
    left out with its joining words, and the text is null if both are."""
    st_on = st_pct.cast("int") > 0
    lt_on = lt_pct.cast("int") > 0
    both = F.concat(F.lit(LT_TEXT), pct_text(lt_pct), F.lit(" and " + ST_TEXT), pct_text(st_pct))
    return (
        F.when(st_on & lt_on, both)
        .when(lt_on, F.concat(F.lit(LT_TEXT), pct_text(lt_pct)))
        .when(st_on, F.concat(F.lit(ST_TEXT), pct_text(st_pct)))
    )


def postings(ledger_rows: DataFrame, clients: DataFrame, single_posting: bool = False) -> DataFrame:
    """Combined, short-term and long-term postings of ledger rows.

    The three tests are independent, by rule: a day owing both taxes
    posts a combined row and one row per term, which books the tax twice.
    `single_posting=True` keeps only the combined row on such days.
    """
    j = ledger_rows.join(clients.select("client_id", "location", "trade_code"), "client_id")
    st, lt = F.col("st_tax"), F.col("lt_tax")
    both = (st > 0) & (lt > 0)

    def entry(kind: str, amount: Column, text: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), money.money(amount).alias("total_tax"), text.alias("description"))

    split_ok = ~both if single_posting else F.lit(True)
    rows = F.array(
        F.when(both, entry("combined", st + lt, combined_description(F.col("st_tax_pct"), F.col("lt_tax_pct")))),
        F.when((st != 0) & split_ok, entry("st", st, F.concat(F.lit(ST_TEXT), pct_text(F.col("st_tax_pct"))))),
        F.when((lt != 0) & split_ok, entry("lt", lt, F.concat(F.lit(LT_TEXT), pct_text(F.col("lt_tax_pct"))))),
    )
    out = j.select(
        "client_id", codes.client_code("location", "trade_code").alias("client_code"), "sale_date",
        F.inline(F.filter(rows, lambda r: r.isNotNull())),
    )
    return out.withColumn("lock", F.lit(None).cast("int"))


def journal_entries(ledger: DataFrame, clients: DataFrame, day, single_posting: bool = False) -> DataFrame:
    """Journal postings of posting day `day` from ledger rows; exact repeated
    ledger rows count once."""
    rows = ledger.filter(F.col("sale_date") == dates.as_date(day)).distinct()
    return postings(rows, clients, single_posting)


# DuckDB statement of the day's postings, over the tables as views under
# their own names; the day is the stored ledger's last day.

JOURNAL_ENTRIES_SQL = """
WITH d AS (SELECT max(sale_date) AS day FROM daily_tax_summary),
r AS (SELECT DISTINCT t.* FROM daily_tax_summary t, d WHERE t.sale_date = d.day),
j AS (
  SELECT r.*, rtrim(c.location) || rtrim(c.trade_code) AS client_code,
         CAST(CAST(trunc(st_tax_pct) AS BIGINT) > 0 AS BOOLEAN) AS st_on,
         CAST(CAST(trunc(lt_tax_pct) AS BIGINT) > 0 AS BOOLEAN) AS lt_on
  FROM r JOIN client_master c ON c.client_id = r.client_id)
SELECT client_id, client_code, sale_date, 'combined' AS kind, CAST(st_tax + lt_tax AS DECIMAL(18,2)) AS total_tax,
       CASE WHEN st_on AND lt_on THEN 'on Long term capital gain tax ' || CAST(lt_tax_pct AS VARCHAR)
                 || ' and on Short term capital gain tax ' || CAST(st_tax_pct AS VARCHAR)
            WHEN lt_on THEN 'on Long term capital gain tax ' || CAST(lt_tax_pct AS VARCHAR)
            WHEN st_on THEN 'on Short term capital gain tax ' || CAST(st_tax_pct AS VARCHAR) END AS description,
       CAST(NULL AS INTEGER) AS lock
FROM j WHERE st_tax > 0 AND lt_tax > 0
UNION ALL
SELECT client_id, client_code, sale_date, 'st', CAST(st_tax AS DECIMAL(18,2)),
       'on Short term capital gain tax ' || CAST(st_tax_pct AS VARCHAR), CAST(NULL AS INTEGER)
FROM j WHERE st_tax <> 0
UNION ALL
SELECT client_id, client_code, sale_date, 'lt', CAST(lt_tax AS DECIMAL(18,2)),
       'on Long term capital gain tax ' || CAST(lt_tax_pct AS VARCHAR), CAST(NULL AS INTEGER)
FROM j WHERE lt_tax <> 0
"""
