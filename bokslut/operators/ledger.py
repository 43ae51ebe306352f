"""From the raw journal to the cleaned ledger, its rejects and the current year.

Every journal row is checked in a fixed order: a split exists, its account
exists, the account has a code, the code is numeric, the transaction has a
posting date, the date parses, the divisor is not zero. The first failing
check names the reject reason; one bad row never stops the other rows or
books. Accepted rows posted on or before the end of the book's current
fiscal year (year_code 0) form the ledger; there is no lower date bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bokslut.functions.parsing import code_number, code_reason, date_reason, posting_day, split_value
from bokslut.functions.text import strip_line_feeds
from bokslut.operators.journal import journal
from bokslut.sources.tables import Books

TEXT_COLUMNS = ["description", "memo", "name", "account_type", "invoice_id", "customer_id",
                "customer_name", "vendor_id", "vendor_name"]

LEDGER_COLUMNS = ["book_id", "split_guid", "invoice_guid", "tx_guid", "post_date", "enter_date",
                  "description", "memo", "name", "account_type", "code", "invoice_id",
                  "customer_id", "customer_name", "vendor_id", "vendor_name", "value"]


def account_codes(books: Books) -> DataFrame:
    """Each account's code text parsed to an account number, with a reason when it fails."""
    return books.accounts.select("book_id", "guid", "code",
                                 code_number(F.col("code")).alias("code_num"),
                                 code_reason(F.col("code")).alias("reason"))


def posting_dates(books: Books) -> DataFrame:
    """Each transaction's posting day, with a reason when it is missing or unparsable."""
    return books.txns.select("book_id", "guid", "post_date",
                             posting_day(F.col("post_date")).alias("post_day"),
                             date_reason(F.col("post_date")).alias("reason"))


def split_amounts(books: Books) -> DataFrame:
    """Each split's exact amount value_num / quantity_denom, NULL for a zero divisor."""
    return books.splits.select("book_id", "guid", "tx_guid",
                               split_value(F.col("value_num"), F.col("quantity_denom")).alias("value"),
                               F.when(F.col("quantity_denom") == 0, F.lit("zero_divisor")).alias("reason"))


def reject_reason() -> F.Column:
    return F.coalesce(
        F.when(F.col("split_guid").isNull(), F.lit("no_split")),
        F.when(F.col("account_found").isNull(), F.lit("no_account")),
        F.when(F.col("code").isNull() | (F.col("code") == ""), F.lit("no_code")),
        F.when(F.col("code_num").isNull(), F.lit("bad_code")),
        F.when(F.col("post_date").isNull(), F.lit("no_date")),
        F.when(F.col("post_day").isNull(), F.lit("bad_date")),
        F.when(F.col("quantity_denom") == 0, F.lit("zero_divisor")),
    )


def checked_journal(books: Books) -> DataFrame:
    """The journal with the reject reason and the parsed values of every row."""
    def build() -> DataFrame:
        return journal(books).withColumns({
            "reason": reject_reason(),
            "value": split_value(F.col("value_num"), F.col("quantity_denom")),
        })
    return books.memo("checked_journal", build)


def keep_journal(books: Books) -> None:
    """Build the checked journal once for reports that also count what is not in the ledger.

    It is written (see ``Books.stored``) in place of the ledger, which is then read from it.
    """
    books.stored("checked_journal", lambda: checked_journal(books))
    books.use("ledger", build_ledger(books))


def clean_text(books: Books) -> DataFrame:
    """Journal rows with line feeds deleted from the text columns."""
    return journal(books).select(
        "book_id", "txn_guid", "split_guid", "invoice_guid",
        *[strip_line_feeds(F.col(c)).alias(c) for c in TEXT_COLUMNS])


def rejected_rows(books: Books) -> DataFrame:
    """Journal rows that cannot enter the ledger, over all dates, with the first reason."""
    return checked_journal(books).where(F.col("reason").isNotNull()).select(
        "book_id", "txn_guid", "split_guid", "invoice_guid", "reason", "post_date",
        "description", "code", "value_num", "quantity_denom")


def current_periods(books: Books) -> DataFrame:
    """(book_id, year0_start, year0_end): the current fiscal year of each book."""
    return books.fiscal_years.where(F.col("year_code") == 0).select(
        "book_id", F.col("start_date").alias("year0_start"), F.col("end_date").alias("year0_end"))


def build_ledger(books: Books) -> DataFrame:
    """The ledger with helper columns ``post_time``, ``year0_start``, ``year0_end``, ``lot_guid``."""
    ok = checked_journal(books).where(F.col("reason").isNull())
    rows = ok.join(current_periods(books), "book_id").where(F.col("post_day") <= F.col("year0_end"))
    return rows.select(
        "book_id", "split_guid", "invoice_guid", F.col("txn_guid").alias("tx_guid"),
        F.col("post_day").alias("post_date"), "enter_date",
        *[strip_line_feeds(F.col(c)).alias(c) for c in ["description", "memo", "name", "account_type"]],
        F.col("code_num").alias("code"),
        *[strip_line_feeds(F.col(c)).alias(c) for c in
          ["invoice_id", "customer_id", "customer_name", "vendor_id", "vendor_name"]],
        "value", "post_time", "year0_start", "year0_end", "lot_guid")


def ledger_full(books: Books) -> DataFrame:
    """The ledger (see ``build_ledger``), built once for all reports on the same books."""
    return books.stored("ledger", lambda: build_ledger(books))


def ledger(books: Books) -> DataFrame:
    """Accepted journal rows up to the current fiscal year's end, parsed and cleaned."""
    return ledger_full(books).select(*LEDGER_COLUMNS)


def current_year_full(books: Books) -> DataFrame:
    return books.memo("current_year", lambda: ledger_full(books).where(
        F.col("post_date") >= F.col("year0_start")))


def current_year(books: Books) -> DataFrame:
    """Ledger rows of the current fiscal year; they alone feed objects and vouchers."""
    return current_year_full(books).select(*LEDGER_COLUMNS)
