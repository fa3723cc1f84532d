"""Options that change how the engine reads the rules of the withholding ledger.

The defaults keep the withholding rules as they stand, including behaviour
that looks unintended; each option documents what it changes.
"""

from __future__ import annotations

from dataclasses import dataclass

# The fiscal year whose rates are used when none is given.
DEFAULT_FISCAL_YEAR = "2023-2024"

# Holding-day thresholds: a recovered sale held more days than this is long-term.
LEDGER_MAX_SHORT_DAYS = 0
REPORT_MAX_SHORT_DAYS = 1


@dataclass(frozen=True)
class Rules:
    """Ledger and posting options.

    max_short_days: a priced unmatched sale held more calendar days than this is
        long-term. The ledger uses 0, the transaction detail report 1.
    single_posting: when a day owes both taxes the default posts a combined
        journal row and also one row per term, which books the tax twice. True
        keeps only the combined row.
    respect_locks: when True, purging for recomputation keeps locked journal
        postings; by default they are deleted.
    exact_unit_price: the cost of a priced sale uses the whole-rupee unit
        cost (purchase value integer-divided by quantity), and the uncovered
        remainder the whole-rupee unit price. True prices both exactly, to a
        tenth of a paisa.
    """

    max_short_days: int = LEDGER_MAX_SHORT_DAYS
    single_posting: bool = False
    respect_locks: bool = False
    exact_unit_price: bool = False

