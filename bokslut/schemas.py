"""Declared schemas of the raw book tables; nothing is inferred on read."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, B, D = StringType(), LongType(), IntegerType(), BooleanType(), DateType()

TXNS = _s(
    ("guid", S), ("book_id", S), ("currency_guid", S), ("num", S),
    ("post_date", S), ("enter_date", S), ("description", S),
)
SPLITS = _s(
    ("guid", S), ("book_id", S), ("tx_guid", S), ("account_guid", S), ("memo", S),
    ("action", S), ("reconcile_state", S), ("reconcile_date", S),
    ("value_num", L), ("value_denom", L), ("quantity_num", L), ("quantity_denom", L),
    ("lot_guid", S),
)
INVOICES = _s(
    ("guid", S), ("book_id", S), ("id", S), ("date_opened", S), ("date_posted", S),
    ("notes", S), ("active", B), ("owner_type", I), ("owner_guid", S),
    ("post_txn", S), ("post_lot", S), ("post_acc", S),
)
ACCOUNTS = _s(
    ("guid", S), ("book_id", S), ("name", S), ("account_type", S),
    ("commodity_guid", S), ("code", S), ("parent_guid", S), ("description", S),
    ("hidden", B), ("placeholder", B),
)
PARTIES = _s(
    ("guid", S), ("book_id", S), ("id", S), ("name", S), ("active", B), ("notes", S),
)
FISCAL_YEARS = _s(("book_id", S), ("year_code", I), ("start_date", D), ("end_date", D))
BOOK_HEADERS = _s(("book_id", S), ("line_no", I), ("line", S))

# Table name -> (schema, identity columns). Rows sharing an identity are copies
# of one record; a differing copy is a conflict.
TABLES: dict[str, tuple[StructType, tuple[str, ...]]] = {
    "txns": (TXNS, ("book_id", "guid")),
    "splits": (SPLITS, ("book_id", "guid")),
    "accounts": (ACCOUNTS, ("book_id", "guid")),
    "invoices": (INVOICES, ("book_id", "guid")),
    "customers": (PARTIES, ("book_id", "guid")),
    "book_vendors": (PARTIES, ("book_id", "guid")),
    "fiscal_years": (FISCAL_YEARS, ("book_id", "year_code")),
    "book_headers": (BOOK_HEADERS, ("book_id", "line_no")),
}
