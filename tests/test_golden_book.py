"""The hand-made book: every stage gives the values worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest

from bokslut.plans import exports, jobs
from bokslut.sources.tables import read_books
from tests.conftest import current_files
from tests.golden import GOLDEN_DOCUMENT, golden_rows, write_tables


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    return write_tables(spark, golden_rows(), folder)


def test_counts(spark, golden):
    assert jobs.journal(spark, golden).count() == 20
    assert jobs.rejected_rows(spark, golden).count() == 2
    assert jobs.ledger(spark, golden).count() == 16
    reasons = {r.reason for r in jobs.rejected_rows(spark, golden).collect()}
    assert reasons == {"no_split", "no_code"}


def test_vat(spark, golden):
    got = sorted((r.code, r.month.isoformat(), r.debit, r.credit, r.total)
                 for r in jobs.vat_debit_credit(spark, golden).collect())
    assert got == [(2611, "2024-01-31", Decimal("0"), Decimal("-250"), Decimal("-250")),
                   (2641, "2024-02-29", Decimal("100"), Decimal("-25"), Decimal("75"))]


def test_summary_and_net_result(spark, golden):
    summary = {r.year_code: (r.assets, r.equity_liabilities, r.computed_result)
               for r in jobs.balance_summary(spark, golden).collect()}
    assert summary[0] == (Decimal("26140"), Decimal("-25550"), Decimal("590"))
    assert summary[-1] == (Decimal("24900"), Decimal("-25000"), Decimal("-100"))
    net = {r.year_code: r.value for r in jobs.net_result(spark, golden).collect()}
    assert net == {0: Decimal("-700"), -1: Decimal("100")}


def test_imbalanced_voucher(spark, golden):
    rows = jobs.imbalanced_vouchers(spark, golden).collect()
    assert [(r.ver_no, r.balance) for r in rows] == [(5, Decimal("-10"))]


def test_document(spark, golden):
    doc = jobs.sie_document(spark, golden).orderBy("line_no").collect()
    assert [r.line_no for r in doc] == list(range(1, len(doc) + 1))
    assert "".join(r.line + "\n" for r in doc) == GOLDEN_DOCUMENT


def test_files(spark, golden, scratch):
    books = read_books(spark, golden, materialize=True)
    balans = exports.write_balance_csv(books, scratch).collect()
    assert sorted((r.year_label, r.code, r.value) for r in balans if r.year_label == 2024)[:2] == [
        (2024, "1510", "0.00"), (2024, "1930", "26140.00")]
    assert len([r for r in balans if r.year_label == 2024]) == 6
    assert len([r for r in balans if r.year_label == 2023]) == 2
    result = exports.write_result_csv(books, scratch).collect()
    assert sorted((r.year_label, r.code) for r in result) == [(2023, "6570"), (2024, "3000"), (2024, "5410")]

    ledger_rows = exports.write_ledger_csv(books, scratch).orderBy("row_no").collect()
    assert [r.row_no for r in ledger_rows] == list(range(1, 17))
    assert ledger_rows[0].post_date == "20221231" and ledger_rows[-1].post_date == "20241231"
    assert ledger_rows[4].description == "Faktura 1"

    stats = exports.write_sie_file(books, scratch).collect()
    assert [(r.year_label, r.n_lines) for r in stats] == [(2024, GOLDEN_DOCUMENT.count("\n"))]
    assert current_files(spark, scratch)["g", "sie", 0] == GOLDEN_DOCUMENT.encode()

    bad = exports.write_sie_cp437(books, scratch).collect()
    assert bad == []
    assert current_files(spark, scratch)["g", "sie_cp437", 0] == GOLDEN_DOCUMENT.encode("cp437")
    assert "åäöÅÄÖ".encode("cp437") == bytes.fromhex("868494 8f8e99".replace(" ", ""))
