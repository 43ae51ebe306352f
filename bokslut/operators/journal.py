"""The raw journal: transactions, their splits, accounts, matching invoices and owners.

A transaction matches an invoice when the invoice's ``post_txn`` is the
transaction, its ``post_lot`` is the split's lot, or its ``id`` equals the
transaction's ``num``. Only the lot is a matter of single splits. So invoices
are matched to transactions by narrow key rows, and the splits themselves,
which lie with their transaction already, are not moved for it.

A split matching *k* invoices appears *k* times in the journal and its amount
counts *k* times in every report; an invoice matching in several ways counts
once. NULL never matches, while '' equals '' (an invoice with id '' matches
every transaction whose ``num`` is '').
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bokslut.functions.parsing import code_number, posting_day, posting_time
from bokslut.sources.tables import Books

INVOICE_ATTRS = ["invoice_id", "customer_id", "customer_name", "vendor_id", "vendor_name"]


def transaction_splits(books: Books) -> DataFrame:
    """Every transaction with each of its splits; a split-less one gets NULL split columns.

    Splits whose transaction does not exist in the same book are dropped.
    Both sides arrive hash-partitioned on (book_id, transaction guid), so the
    join adds no shuffle.
    """
    t = books.txns.select("book_id", F.col("guid").alias("txn_guid"), "num", "post_date",
                          "enter_date", "description")
    s = books.splits.select("book_id", F.col("tx_guid").alias("txn_guid"),
                            F.col("guid").alias("split_guid"), "account_guid", "lot_guid", "memo",
                            "value_num", "quantity_denom")
    return t.join(s, ["book_id", "txn_guid"], "left")


def accounts_by_guid(books: Books) -> DataFrame:
    return books.accounts.select("book_id", F.col("guid").alias("account_guid"), "name",
                                 "account_type", "code", F.lit(True).alias("account_found"))


def split_accounts(books: Books) -> DataFrame:
    """Each split with its account's name, type and raw code text (NULL when none in the book)."""
    s = books.splits.select("book_id", F.col("guid").alias("split_guid"), "tx_guid",
                            "account_guid", "lot_guid", "memo", "value_num", "quantity_denom")
    return s.join(accounts_by_guid(books), ["book_id", "account_guid"], "left")


def invoice_owners(books: Books) -> DataFrame:
    """Invoices with the owner resolved as a customer and as a vendor of the same book."""
    inv = books.invoices.select("book_id", F.col("guid").alias("invoice_guid"),
                                F.col("id").alias("invoice_id"), "post_txn", "post_lot", "owner_guid")
    cust = books.customers.select("book_id", F.col("guid").alias("owner_guid"),
                                  F.col("id").alias("customer_id"), F.col("name").alias("customer_name"))
    vend = books.vendors.select("book_id", F.col("guid").alias("owner_guid"),
                                F.col("id").alias("vendor_id"), F.col("name").alias("vendor_name"))
    return inv.join(cust, ["book_id", "owner_guid"], "left").join(vend, ["book_id", "owner_guid"], "left")


def _match_keys(invoices: DataFrame, kind: str, key: str) -> DataFrame:
    """Invoices by one way of matching; NULL never matches."""
    return invoices.where(F.col(key).isNotNull()).select(
        "book_id", F.lit(kind).alias("kind"), F.col(key).alias("key"), "invoice_guid", "post_txn", "post_lot", *INVOICE_ATTRS)


def _transaction_invoices(books: Books) -> DataFrame:
    """Each (transaction, invoice) where some split may match, once, with what tells which splits do.

    An invoice posted by the transaction (``by_txn``) matches all its splits. So its
    other ways to the same transaction are left out before rows are moved. Transactions
    need not exist: the join with them drops the others. A hot key (such as the number
    '' of one large book) is split by adaptive skew-join handling.
    """
    def build() -> DataFrame:
        invoices = invoice_owners(books)
        numbers = books.txns if books.txn_rows is None else books.txn_rows
        lots = books.splits if books.split_rows is None else books.split_rows
        keys = (numbers.where(F.col("num").isNotNull())
                .select("book_id", F.lit("num").alias("kind"), F.col("num").alias("key"), F.col("guid").alias("txn_guid"))
                .unionByName(lots.where(F.col("lot_guid").isNotNull()).select(
                    "book_id", F.lit("lot").alias("kind"), F.col("lot_guid").alias("key"), F.col("tx_guid").alias("txn_guid"))))
        wanted = _match_keys(invoices, "num", "invoice_id").unionByName(_match_keys(invoices, "lot", "post_lot"))
        columns = ["book_id", "txn_guid", "invoice_guid", "post_lot", *INVOICE_ATTRS]
        others = keys.join(wanted, ["book_id", "kind", "key"]).where(F.col("post_txn").isNull() | (F.col("txn_guid") != F.col("post_txn")))
        posted = invoices.where(F.col("post_txn").isNotNull()).withColumnRenamed("post_txn", "txn_guid")
        return (others.select(*columns, F.lit(False).alias("by_txn")).unionByName(posted.select(*columns, F.lit(True).alias("by_txn")))
                .repartition("book_id", "txn_guid").distinct())
    return books.memo("matches", build)


def _with_invoices(rows: DataFrame, books: Books, how: str) -> DataFrame:
    """Rows of transactions and splits (with ``num`` and ``lot_guid``), each with every invoice that it matches."""
    m = _transaction_invoices(books).withColumnsRenamed({"book_id": "m_book", "txn_guid": "m_txn"})
    matches = m["by_txn"] | (rows["num"] == m["invoice_id"]) | (rows["lot_guid"] == m["post_lot"])
    return rows.join(m, (rows["book_id"] == m["m_book"]) & (rows["txn_guid"] == m["m_txn"]) & matches, how).drop("m_book", "m_txn")


def invoice_matches(books: Books) -> DataFrame:
    """Every (transaction, split, invoice) that matches, with the ways it matches."""
    by_lot, by_num = [F.coalesce(F.col(own) == F.col(invoices), F.lit(False)).alias(name) for name, own, invoices in
                      (("by_lot", "lot_guid", "post_lot"), ("by_num", "num", "invoice_id"))]
    found = _with_invoices(transaction_splits(books).select("book_id", "txn_guid", "split_guid", "num", "lot_guid"), books, "inner")
    return found.select("book_id", "txn_guid", "split_guid", "invoice_guid", *INVOICE_ATTRS, "by_txn", by_lot, by_num).distinct().drop(*INVOICE_ATTRS)


def journal(books: Books) -> DataFrame:
    """The raw journal: one row per transaction, split and matched invoice (or none).

    Values are raw (post_date and code stay text, no line-feed removal).
    Extra columns: ``account_guid``, ``lot_guid``, ``num``,
    ``account_found`` (the split's account exists in the book), and ``code_num``,
    ``post_day`` and ``post_time``, parsed once per account and transaction.
    """
    def build() -> DataFrame:
        # Attach accounts to splits before the left join to transactions, so the
        # account join never sees the NULL keys of split-less transactions.
        split_rows = books.splits.select(
            "book_id", F.col("tx_guid").alias("txn_guid"), F.col("guid").alias("split_guid"),
            "account_guid", "lot_guid", "memo", "value_num", "quantity_denom"
        ).join(accounts_by_guid(books).withColumn("code_num", code_number(F.col("code"))), ["book_id", "account_guid"], "left")
        t = books.txns.select("book_id", F.col("guid").alias("txn_guid"), "num", "post_date", "enter_date", "description",
                              posting_day(F.col("post_date")).alias("post_day"), posting_time(F.col("post_date")).alias("post_time"))
        rows = t.join(split_rows, ["book_id", "txn_guid"], "left")
        return _with_invoices(rows, books, "left").drop("by_txn", "post_lot")
    return books.memo("journal", build)


JOURNAL_COLUMNS = ["book_id", "txn_guid", "split_guid", "invoice_guid", "post_date", "enter_date",
                   "description", "memo", "value_num", "quantity_denom", "name", "account_type",
                   "code", "invoice_id", "customer_id", "customer_name", "vendor_id", "vendor_name"]
