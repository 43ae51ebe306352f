"""Vouchers: current-year transactions grouped, numbered and laid out as lines.

A transaction with a NULL description forms no voucher (it still counts in
balances and objects). Vouchers are numbered 1..N per book in order of
posting day, description and transaction guid, by binary code-point order;
the transaction's own number plays no part. Rejected splits are not lines,
so a voucher's balance can differ from zero; such vouchers are still
exported and listed in an audit table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bokslut.operators.ledger import current_year_full
from bokslut.operators.numbering import number_by_steps, number_small_groups
from bokslut.operators.statements import AMOUNT
from bokslut.sources.tables import Books


def voucher_rows(books: Books) -> DataFrame:
    return current_year_full(books).where(F.col("description").isNotNull())


def vouchers(books: Books) -> DataFrame:
    """One row per voucher: post day, description, line count and balance."""
    return books.memo("vouchers", lambda: voucher_rows(books)
                      .groupBy("book_id", "tx_guid", "post_date", "description")
                      .agg(F.count(F.lit(1)).alias("n_lines"),
                           F.sum("value").cast(AMOUNT).alias("balance")))


def _numbered_vouchers(books: Books) -> DataFrame:
    """Vouchers with ver_no and ``lines_before``, the number of lines of the book's earlier vouchers."""
    return books.memo("numbered_vouchers", lambda: number_by_steps(
        vouchers(books), ["book_id"], "post_date", ["description", "tx_guid"], "ver_no", "n_lines", "lines_before"))


def voucher_numbers(books: Books) -> DataFrame:
    """Vouchers with ver_no 1..N per book, independent of partitioning."""
    return _numbered_vouchers(books).drop("lines_before")


def numbered_voucher_lines(books: Books) -> DataFrame:
    """Voucher lines with ``book_line``, their 1..n index across the whole book.

    Lines are numbered within their voucher in (code, split guid, invoice guid
    with NULL first) order; the lines of earlier vouchers come before them.
    """
    def build() -> DataFrame:
        nums = _numbered_vouchers(books).select("book_id", "tx_guid", "ver_no", "lines_before")
        lines = number_small_groups(voucher_rows(books), ["book_id", "tx_guid"], [
            "code", "split_guid", F.col("invoice_guid").asc_nulls_first()], "line_no")
        return lines.join(nums, ["book_id", "tx_guid"]).select(
            "book_id", "ver_no", "line_no", "tx_guid", "split_guid", "invoice_guid", "code", "value", "memo",
            "customer_id", "vendor_id", "invoice_id", "post_date",
            (F.col("lines_before") + F.col("line_no")).alias("book_line"))
    return books.memo("voucher_lines", build)


def voucher_lines(books: Books) -> DataFrame:
    """Each line of a numbered voucher with its position inside the voucher.

    Lines are ordered by code, split guid, then invoice guid (NULL first).
    """
    return numbered_voucher_lines(books).drop("book_line")


def imbalanced_vouchers(books: Books) -> DataFrame:
    """Numbered vouchers whose lines sum to more than the tolerance in absolute value."""
    tol = F.lit(books.config.imbalance_tolerance).cast("decimal(10,4)")
    return voucher_numbers(books).where(F.abs("balance") > tol).select(
        "book_id", "ver_no", "tx_guid", "balance")
