"""Rows of the withholding tables, made up for the tests of the jobs."""

from __future__ import annotations

RATES = [
    {"term": term, "band": band, "fiscal_year": year, "total_tax_rate": rate}
    for year in ("2023-2024", "2024-2025")
    for term, band, rate in (("Short Term", "<= 50,00,000", "15.00"), ("Short Term", "> 50,00,000", "17.00"),
                             ("Long Term", "<= 50,00,000", "10.00"), ("Long Term", "> 50,00,000", "12.00"))
]


def lot(i: int, day: str, profit: str, client: int = 7) -> dict:
    return {"trans_id": i, "client_id": client, "term": "Short Term", "security": "ABC", "sale_date": day, "profit": profit, "sale_qty": 1}


def taxes(ledger) -> dict:
    return {(r.client_id, str(r.sale_date)): float(r.st_tax) for r in ledger.collect()}
