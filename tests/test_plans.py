"""Physical plans: no nested-loop or cartesian join, no row-at-a-time Python, no global window."""

from __future__ import annotations

import re

import pytest

from bokslut.operators.audits import book_audit_summary
from bokslut.operators.journal import journal
from bokslut.operators.ledger import checked_journal, ledger_full
from bokslut.plans import exports, jobs
from bokslut.sources.tables import read_books
from tests.conftest import data_dir

PLANNED = ["journal", "invoice_matches", "ledger", "rejected_rows", "closing_balances", "dense_balances",
           "trial_balance", "vat_debit_credit", "dimension_objects", "voucher_numbers", "voucher_lines",
           "sie_document", "open_invoices", "customer_sales", "backdated_entries"]


@pytest.mark.parametrize("name", PLANNED)
def test_plan_shape(spark, name, capsys):
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    df.explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    windows = re.findall(r"\(\d+\) Window\nArguments: (.*)", plan)
    for args in windows:
        spec = re.search(r" AS _we\d+#\d+L?\], \[([^\]]*)\]", args)
        assert spec and spec.group(1).strip(), "window without partition columns"
    assert "PushedFilters" in plan or "FileScan" in plan


def test_matching_invoices_does_not_move_splits_again(spark, capsys):
    jobs.ledger(spark, data_dir("sf0.001")).explain(mode="formatted")
    plan = capsys.readouterr().out
    moved = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[([^\]]*)\]", plan)
    assert sum("memo#" in columns for columns in moved) == 1


def test_matches_are_moved_without_splits(spark, capsys):
    """What tells which splits match is in the splits themselves."""
    jobs.ledger(spark, data_dir("sf0.001")).explain(mode="formatted")
    plan = capsys.readouterr().out
    moved = [columns for columns in re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[([^\]]*)\]", plan) if "txn_guid#" in columns]
    assert moved and not any("invoice_guid#" in columns and "split_guid#" in columns for columns in moved)


def test_audit_summary_builds_the_journal_once(spark):
    books = read_books(spark, data_dir("sf0.001"), materialize=True)
    book_audit_summary(books)
    for rows in (checked_journal(books), ledger_full(books)):
        assert all("/bokslut-tables/" in file or "fiscal_years" in file for file in rows.inputFiles())


def test_calendar_periods_are_a_stored_table(spark, scratch, monkeypatch):
    seen = []
    monkeypatch.setattr(exports, "all_reports", lambda books, out: seen.append(books))
    monkeypatch.setattr(exports, "document", lambda release, books: None)
    exports.calendar_year_run(spark, data_dir("sf0.001"), write_headers(scratch), 2024, scratch)
    assert all("/bokslut-tables/periods-" in file for file in seen[0].fiscal_years.inputFiles())


def write_headers(folder: str) -> str:
    """A header file made up for the test."""
    with open(f"{folder}/a_header.se", "w") as f:
        f.write("#FLAGGA 0\n")
    return folder


def test_matches_carry_only_what_reports_show(spark):
    """Every match is moved with its invoice's columns, so an owner's guid, which no report reads, is left out."""
    assert "owner_guid" not in journal(read_books(spark, data_dir("sf0.001"))).columns
