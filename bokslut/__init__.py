"""bokslut: double-entry bookkeeping reports for many companies at once, on Spark.

Raw book tables (transactions, splits, accounts, invoices, customers, vendors,
fiscal years and interchange-file headers) of any number of companies go in;
a cleaned ledger, balance sheets, profit-and-loss statements, monthly VAT
reports, numbered vouchers, audit tables and SIE4 interchange files come out.
Every company is told apart by ``book_id``, which is part of every join key,
group key and ordering.
"""

from bokslut.config import LedgerConfig, DEFAULT_CONFIG
from bokslut.sources.tables import Books, read_books

__all__ = ["LedgerConfig", "DEFAULT_CONFIG", "Books", "read_books"]
