"""Job entry points: each reads the book tables under a path and returns one report.

Every function takes ``(spark, path)``, where ``path`` holds the raw tables as
``<name>.parquet``, and returns a DataFrame over all books found there.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from bokslut.operators import account_tree as T
from bokslut.operators import audits as A
from bokslut.operators import journal as J
from bokslut.operators import ledger as L
from bokslut.operators import number_series as N
from bokslut.operators import objects as O
from bokslut.operators import receivables as R
from bokslut.operators import statements as S
from bokslut.operators import vat as V
from bokslut.operators import vouchers as W
from bokslut.plans import sie as X
from bokslut.plans import sie_check as C
from bokslut.sources.tables import read_books

log = logging.getLogger(__name__)


def _books(spark: SparkSession, path: str):
    return read_books(spark, path)


def _stored_books(spark: SparkSession, path: str):
    """Books whose ledger is written once first, for reports that sort and number it.

    The copy goes to the shared work folder (see ``work_root``).
    """
    return read_books(spark, path, materialize=True)


# Journal and ledger -------------------------------------------------------

def journal(spark: SparkSession, path: str) -> DataFrame:
    return J.journal(_books(spark, path)).select(*J.JOURNAL_COLUMNS)


def transaction_splits(spark: SparkSession, path: str) -> DataFrame:
    return J.transaction_splits(_books(spark, path)).select(
        "book_id", "txn_guid", "split_guid", "account_guid", "lot_guid", "memo", "value_num",
        "quantity_denom", "post_date", "num", "description")


def split_accounts(spark: SparkSession, path: str) -> DataFrame:
    return J.split_accounts(_books(spark, path)).select(
        "book_id", "split_guid", "account_guid", "name", "account_type", "code")


def invoice_matches(spark: SparkSession, path: str) -> DataFrame:
    return J.invoice_matches(_books(spark, path))


def clean_text(spark: SparkSession, path: str) -> DataFrame:
    return L.clean_text(_books(spark, path))


def account_codes(spark: SparkSession, path: str) -> DataFrame:
    return L.account_codes(_books(spark, path))


def posting_dates(spark: SparkSession, path: str) -> DataFrame:
    return L.posting_dates(_books(spark, path))


def split_amounts(spark: SparkSession, path: str) -> DataFrame:
    return L.split_amounts(_books(spark, path))


def rejected_rows(spark: SparkSession, path: str) -> DataFrame:
    return L.rejected_rows(_books(spark, path))


def ledger(spark: SparkSession, path: str) -> DataFrame:
    return L.ledger(_books(spark, path))


def current_year(spark: SparkSession, path: str) -> DataFrame:
    return L.current_year(_books(spark, path)).select(
        "book_id", "split_guid", "invoice_guid", "tx_guid", "post_date", "description", "memo",
        "code", "invoice_id", "customer_id", "customer_name", "vendor_id", "vendor_name", "value")


# Statements ---------------------------------------------------------------

def fiscal_periods(spark: SparkSession, path: str) -> DataFrame:
    return S.fiscal_periods(_books(spark, path))


def chart_of_accounts(spark: SparkSession, path: str) -> DataFrame:
    return S.chart_of_accounts(_books(spark, path))


def used_accounts(spark: SparkSession, path: str) -> DataFrame:
    return S.used_accounts(_books(spark, path))


def opening_balances(spark: SparkSession, path: str) -> DataFrame:
    return S.opening_balances(_books(spark, path))


def closing_balances(spark: SparkSession, path: str) -> DataFrame:
    return S.closing_balances(_books(spark, path))


def profit_loss(spark: SparkSession, path: str) -> DataFrame:
    return S.profit_loss(_books(spark, path))


def dense_balances(spark: SparkSession, path: str) -> DataFrame:
    return S.dense_balances(_books(spark, path))


def trial_balance(spark: SparkSession, path: str) -> DataFrame:
    return S.trial_balance(_books(spark, path))


def balance_summary(spark: SparkSession, path: str) -> DataFrame:
    return S.balance_summary(_books(spark, path))


def net_result(spark: SparkSession, path: str) -> DataFrame:
    return S.net_result(_books(spark, path))


def net_result_percentiles(spark: SparkSession, path: str) -> DataFrame:
    return S.net_result_percentiles(_books(spark, path))


def account_monthly_movements(spark: SparkSession, path: str) -> DataFrame:
    return S.account_monthly_movements(_books(spark, path))


# VAT ----------------------------------------------------------------------

def vat_debit_credit(spark: SparkSession, path: str) -> DataFrame:
    return V.vat_debit_credit(_books(spark, path))


def vat_totals(spark: SparkSession, path: str) -> DataFrame:
    return V.vat_totals(_books(spark, path))


def vat_month_net(spark: SparkSession, path: str) -> DataFrame:
    return V.vat_month_net(_books(spark, path))


# Objects and vouchers -----------------------------------------------------

def invoice_objects(spark: SparkSession, path: str) -> DataFrame:
    return O.invoice_objects(_books(spark, path))


def customer_invoices(spark: SparkSession, path: str) -> DataFrame:
    return O.customer_invoices(_books(spark, path))


def vendor_bills(spark: SparkSession, path: str) -> DataFrame:
    return O.vendor_bills(_books(spark, path))


def customer_objects(spark: SparkSession, path: str) -> DataFrame:
    return O.customer_objects(_books(spark, path))


def vendor_objects(spark: SparkSession, path: str) -> DataFrame:
    return O.vendor_objects(_books(spark, path))


def unowned_invoices(spark: SparkSession, path: str) -> DataFrame:
    return O.unowned_invoices(_books(spark, path))


def dimension_objects(spark: SparkSession, path: str) -> DataFrame:
    return O.dimension_objects(_stored_books(spark, path))


def vouchers(spark: SparkSession, path: str) -> DataFrame:
    return W.vouchers(_books(spark, path))


def voucher_numbers(spark: SparkSession, path: str) -> DataFrame:
    return W.voucher_numbers(_stored_books(spark, path)).select(
        "book_id", "ver_no", "tx_guid", "post_date", "description")


def voucher_lines(spark: SparkSession, path: str) -> DataFrame:
    return W.voucher_lines(_stored_books(spark, path)).drop("post_date")


def imbalanced_vouchers(spark: SparkSession, path: str) -> DataFrame:
    return W.imbalanced_vouchers(_stored_books(spark, path))


# Interchange-file lines ---------------------------------------------------

def header_scan(spark: SparkSession, path: str) -> DataFrame:
    """Header lines as stored; books of the fiscal periods without any are logged as a warning."""
    books = _books(spark, path)
    missing = [r.book_id for r in X.books_without_header(books).orderBy("book_id").toLocalIterator()]
    if missing:
        log.warning("books without header lines: %s", ", ".join(missing))
    return books.headers.select("book_id", "line_no", "line")


def sie_accounts(spark: SparkSession, path: str) -> DataFrame:
    return X.sie_accounts(_books(spark, path))


def sie_opening(spark: SparkSession, path: str) -> DataFrame:
    return X.sie_opening(_books(spark, path))


def sie_closing(spark: SparkSession, path: str) -> DataFrame:
    return X.sie_closing(_books(spark, path))


def sie_results(spark: SparkSession, path: str) -> DataFrame:
    return X.sie_results(_books(spark, path))


def sie_dimensions(spark: SparkSession, path: str) -> DataFrame:
    return X.sie_dimensions(_books(spark, path))


def sie_objects(spark: SparkSession, path: str) -> DataFrame:
    return X.sie_objects(_stored_books(spark, path))


def sie_transactions(spark: SparkSession, path: str) -> DataFrame:
    return X.sie_transactions(_stored_books(spark, path))


def sie_vouchers(spark: SparkSession, path: str) -> DataFrame:
    return X.sie_vouchers(_stored_books(spark, path))


def sie_document(spark: SparkSession, path: str) -> DataFrame:
    return X.sie_document(_stored_books(spark, path))


# Audits and analyses ------------------------------------------------------

def account_class_conflicts(spark: SparkSession, path: str) -> DataFrame:
    return A.account_class_conflicts(_books(spark, path))


def duplicate_account_codes(spark: SparkSession, path: str) -> DataFrame:
    return A.duplicate_account_codes(_books(spark, path))


def invoice_id_collisions(spark: SparkSession, path: str) -> DataFrame:
    return A.invoice_id_collisions(_books(spark, path))


def raw_imbalances(spark: SparkSession, path: str) -> DataFrame:
    return A.raw_imbalances(_books(spark, path))


def header_period_conflicts(spark: SparkSession, path: str) -> DataFrame:
    return A.header_period_conflicts(_books(spark, path))


def orphan_splits(spark: SparkSession, path: str) -> DataFrame:
    return A.orphan_splits(_books(spark, path))


def backdated_entries(spark: SparkSession, path: str) -> DataFrame:
    return A.backdated_entries(_books(spark, path))


def multi_match_splits(spark: SparkSession, path: str) -> DataFrame:
    return A.multi_match_splits(_books(spark, path))


def open_invoices(spark: SparkSession, path: str) -> DataFrame:
    return A.open_invoices(_books(spark, path))


def customer_sales(spark: SparkSession, path: str) -> DataFrame:
    return A.customer_sales(_books(spark, path))


def vendor_purchases(spark: SparkSession, path: str) -> DataFrame:
    return A.vendor_purchases(_books(spark, path))


def settlement_groups(spark: SparkSession, path: str) -> DataFrame:
    return A.settlement_groups(_books(spark, path))


def book_audit_summary(spark: SparkSession, path: str) -> DataFrame:
    return A.book_audit_summary(_stored_books(spark, path))


def account_daily_balances(spark: SparkSession, path: str) -> DataFrame:
    return S.account_daily_balances(_stored_books(spark, path))


def voucher_number_gaps(spark: SparkSession, path: str) -> DataFrame:
    return N.voucher_number_gaps(_books(spark, path))


def interchange_check(spark: SparkSession, path: str) -> DataFrame:
    return C.interchange_check(_stored_books(spark, path))


def vat_return(spark: SparkSession, path: str) -> DataFrame:
    return V.vat_return(_books(spark, path))


def aged_receivables(spark: SparkSession, path: str) -> DataFrame:
    return R.aged_receivables(_books(spark, path))


def payment_times(spark: SparkSession, path: str) -> DataFrame:
    return R.payment_times(_books(spark, path))


def account_tree_balances(spark: SparkSession, path: str) -> DataFrame:
    return T.account_tree_balances(_books(spark, path))


def cash_flow(spark: SparkSession, path: str) -> DataFrame:
    return S.cash_flow(_books(spark, path))


def unusual_vouchers(spark: SparkSession, path: str) -> DataFrame:
    return A.unusual_vouchers(_stored_books(spark, path))
