"""Normalisation of the text codes the input tables carry.

Codes are compared ignoring case and surrounding spaces, so
every comparison here goes through :func:`code`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Term labels as stored upstream, and the short codes used inside the engine.
SHORT_TERM = "Short Term"
LONG_TERM = "Long Term"

# Client types whose statement password is built from PAN and birth date.
PERSONAL_PASSWORD_TYPES = ("CL", "NRO", "NROCM", "NRE")

# The client type whose sales are subject to withholding.
WITHHELD_CLIENT_TYPE = "NROCM"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code(c: Column | str) -> Column:
    """Trimmed, upper-cased text; the canonical form of a code."""
    return F.upper(F.trim(col(c)))


def term_kind(c: Column | str) -> Column:
    """'ST' or 'LT' for a recognised term label, else null."""
    k = code(c)
    return F.when(k == SHORT_TERM.upper(), F.lit("ST")).when(k == LONG_TERM.upper(), F.lit("LT"))


def canonical_term(c: Column | str) -> Column:
    """The stored spelling of a recognised term; other values stay as read."""
    k = term_kind(c)
    return F.when(k == "ST", F.lit(SHORT_TERM)).when(k == "LT", F.lit(LONG_TERM)).otherwise(col(c))


def client_code(location: Column | str, trade_code: Column | str) -> Column:
    """Branch plus trade code, each right-trimmed; null if either is null."""
    return F.concat(F.rtrim(col(location)), F.rtrim(col(trade_code)))


def id_from_text(c: Column | str) -> Column:
    """A client id held as text, trimmed and read as a whole number, else null."""
    t = F.trim(col(c))
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("long"))


def is_sell(buy_sell: Column | str) -> Column:
    return code(buy_sell) == "S"
