"""DataFrame-to-DataFrame operators of the withholding engine.

* `cost_basis`: pricing unmatched sales against hand-entered purchases.
* `ledger`: daily gains, set-off, the quarter carry-forward, rates and refunds.
* `journal`: postings of a day's ledger rows.
* `reports`: statements, summaries and the transaction listings.
* `clients`, `trades`: who sold, how to reach them, trade attributes.
* `audits`: data-quality checks and reconciliations.
* `approx`: sketch-based dashboards.
* `upkeep`: new contents of stored tables after posting, locking, purging.

Each module also holds `<QUERY>_SQL` constants: DuckDB statements of what
its queries return, used by the tests.
"""
