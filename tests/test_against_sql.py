"""Each report equals its plain-SQL statement on the sf0.01 and odd table sets."""

from __future__ import annotations

import os

import pytest

from bokslut.operators import account_tree_sql as TQ
from bokslut.operators import audits_sql as AQ
from bokslut.operators import journal_sql as JQ
from bokslut.operators import number_series_sql as NQ
from bokslut.operators import objects_sql as OQ
from bokslut.operators import receivables_sql as RQ
from bokslut.operators import statements_sql as SQ
from bokslut.operators import vat_sql as VQ
from bokslut.operators import vouchers_sql as WQ
from bokslut.operators.sql import with_ledger
from bokslut.plans import exports, jobs
from bokslut.plans import rollover_sql as LQ
from bokslut.plans import sie_sql as XQ
from tests.compare import assert_same_rows
from tests.conftest import data_dir

CASES = {
    "journal": (jobs.journal, JQ.JOURNAL_SQL),
    "transaction_splits": (jobs.transaction_splits, JQ.TRANSACTION_SPLITS_SQL),
    "split_accounts": (jobs.split_accounts, JQ.SPLIT_ACCOUNTS_SQL),
    "invoice_matches": (jobs.invoice_matches, JQ.INVOICE_MATCHES_SQL),
    "clean_text": (jobs.clean_text, JQ.CLEAN_TEXT_SQL),
    "account_codes": (jobs.account_codes, JQ.ACCOUNT_CODES_SQL),
    "posting_dates": (jobs.posting_dates, JQ.POSTING_DATES_SQL),
    "split_amounts": (jobs.split_amounts, JQ.SPLIT_AMOUNTS_SQL),
    "rejected_rows": (jobs.rejected_rows, JQ.REJECTED_ROWS_SQL),
    "ledger": (jobs.ledger, JQ.LEDGER_SQL),
    "current_year": (jobs.current_year, JQ.CURRENT_YEAR_SQL),
    "fiscal_periods": (jobs.fiscal_periods, SQ.FISCAL_PERIODS_SQL),
    "chart_of_accounts": (jobs.chart_of_accounts, SQ.CHART_OF_ACCOUNTS_SQL),
    "used_accounts": (jobs.used_accounts, SQ.USED_ACCOUNTS_SQL),
    "opening_balances": (jobs.opening_balances, SQ.OPENING_BALANCES_SQL),
    "closing_balances": (jobs.closing_balances, SQ.CLOSING_BALANCES_SQL),
    "profit_loss": (jobs.profit_loss, SQ.PROFIT_LOSS_SQL),
    "dense_balances": (jobs.dense_balances, SQ.DENSE_BALANCES_SQL),
    "trial_balance": (jobs.trial_balance, SQ.TRIAL_BALANCE_SQL),
    "balance_summary": (jobs.balance_summary, SQ.BALANCE_SUMMARY_SQL),
    "net_result": (jobs.net_result, SQ.NET_RESULT_SQL),
    "account_monthly_movements": (jobs.account_monthly_movements, SQ.ACCOUNT_MONTHLY_MOVEMENTS_SQL),
    "vat_debit_credit": (jobs.vat_debit_credit, VQ.VAT_DEBIT_CREDIT_SQL),
    "vat_totals": (jobs.vat_totals, VQ.VAT_TOTALS_SQL),
    "vat_month_net": (jobs.vat_month_net, VQ.VAT_MONTH_NET_SQL),
    "invoice_objects": (jobs.invoice_objects, OQ.INVOICE_OBJECTS_SQL),
    "customer_invoices": (jobs.customer_invoices, OQ.CUSTOMER_INVOICES_SQL),
    "vendor_bills": (jobs.vendor_bills, OQ.VENDOR_BILLS_SQL),
    "customer_objects": (jobs.customer_objects, OQ.CUSTOMER_OBJECTS_SQL),
    "vendor_objects": (jobs.vendor_objects, OQ.VENDOR_OBJECTS_SQL),
    "unowned_invoices": (jobs.unowned_invoices, OQ.UNOWNED_INVOICES_SQL),
    "dimension_objects": (jobs.dimension_objects, OQ.DIMENSION_OBJECTS_SQL),
    "vouchers": (jobs.vouchers, WQ.VOUCHERS_SQL),
    "voucher_numbers": (jobs.voucher_numbers, WQ.VOUCHER_NUMBERS_SQL),
    "voucher_lines": (jobs.voucher_lines, WQ.VOUCHER_LINES_SQL),
    "imbalanced_vouchers": (jobs.imbalanced_vouchers, WQ.IMBALANCED_VOUCHERS_SQL),
    "header_scan": (jobs.header_scan, AQ.HEADER_SCAN_SQL),
    "sie_dimensions": (jobs.sie_dimensions, AQ.SIE_DIMENSIONS_SQL),
    "account_class_conflicts": (jobs.account_class_conflicts, AQ.ACCOUNT_CLASS_CONFLICTS_SQL),
    "duplicate_account_codes": (jobs.duplicate_account_codes, AQ.DUPLICATE_ACCOUNT_CODES_SQL),
    "invoice_id_collisions": (jobs.invoice_id_collisions, AQ.INVOICE_ID_COLLISIONS_SQL),
    "raw_imbalances": (jobs.raw_imbalances, AQ.RAW_IMBALANCES_SQL),
    "header_period_conflicts": (jobs.header_period_conflicts, AQ.HEADER_PERIOD_CONFLICTS_SQL),
    "orphan_splits": (jobs.orphan_splits, AQ.ORPHAN_SPLITS_SQL),
    "backdated_entries": (jobs.backdated_entries, AQ.BACKDATED_ENTRIES_SQL),
    "multi_match_splits": (jobs.multi_match_splits, AQ.MULTI_MATCH_SPLITS_SQL),
    "open_invoices": (jobs.open_invoices, AQ.OPEN_INVOICES_SQL),
    "customer_sales": (jobs.customer_sales, AQ.CUSTOMER_SALES_SQL),
    "vendor_purchases": (jobs.vendor_purchases, AQ.VENDOR_PURCHASES_SQL),
    "sie_accounts": (jobs.sie_accounts, XQ.SIE_ACCOUNTS_SQL),
    "sie_opening": (jobs.sie_opening, XQ.SIE_OPENING_SQL),
    "sie_closing": (jobs.sie_closing, XQ.SIE_CLOSING_SQL),
    "sie_results": (jobs.sie_results, XQ.SIE_RESULTS_SQL),
    "sie_objects": (jobs.sie_objects, XQ.SIE_OBJECTS_SQL),
    "sie_transactions": (jobs.sie_transactions, XQ.SIE_TRANSACTIONS_SQL),
    "sie_vouchers": (jobs.sie_vouchers, XQ.SIE_VOUCHERS_SQL),
    "sie_document": (jobs.sie_document, XQ.SIE_DOCUMENT_SQL),
    "vat_return": (jobs.vat_return, VQ.VAT_RETURN_SQL),
    "aged_receivables": (jobs.aged_receivables, RQ.AGED_RECEIVABLES_SQL),
    "payment_times": (jobs.payment_times, RQ.PAYMENT_TIMES_SQL),
    "account_tree_balances": (jobs.account_tree_balances, TQ.ACCOUNT_TREE_BALANCES_SQL),
    "cash_flow": (jobs.cash_flow, SQ.CASH_FLOW_SQL),
    "unusual_vouchers": (jobs.unusual_vouchers, AQ.UNUSUAL_VOUCHERS_SQL),
    "book_rollover": (exports.book_rollover_job, LQ.OPENING_LINES_SQL),
    "interchange_check": (jobs.interchange_check, XQ.INTERCHANGE_CHECK_SQL),
    "account_daily_balances": (jobs.account_daily_balances, SQ.ACCOUNT_DAILY_BALANCES_SQL),
    "voucher_number_gaps": (jobs.voucher_number_gaps, NQ.VOUCHER_NUMBER_GAPS_SQL),
}

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, name, scale):
    job, sql = CASES[name]
    path = os.path.normpath(data_dir(scale))
    assert_same_rows(job(spark, path), path, with_ledger(sql))
