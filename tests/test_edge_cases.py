"""Corner cases: each is a small change to the hand-made book."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bokslut.functions.formatting import money
from bokslut.plans import exports, jobs
from bokslut.sources.tables import read_books
from tests.conftest import current_files
from tests.golden import TRANSACTIONS, golden_rows, write_tables


def _book(spark, scratch, **changes):
    return write_tables(spark, golden_rows(**changes), scratch)


def _replace_tx(guid, **fields):
    out = []
    for g, num, post, desc, legs in TRANSACTIONS:
        if g == guid:
            num = fields.get("num", num)
            post = fields.get("post", post)
            desc = fields.get("desc", desc)
            legs = fields.get("legs", legs)
        out.append((g, num, post, desc, legs))
    return out


def test_number_match_on_split_less_transaction(spark, scratch):
    path = _book(spark, scratch, transactions=_replace_tx("t9", num="B7"))
    rej = {r.reason: r.invoice_guid for r in jobs.rejected_rows(spark, path).collect()}
    assert rej["no_split"] == "i2"


def test_colliding_invoice_ids_count_twice(spark, scratch):
    rows = golden_rows()
    invoices = rows["invoices"] + [("i3", "g", "B7", "2024-03-01", None, "", True, 4, "v1", None, None, None)]
    path = write_tables(spark, golden_rows(invoices=invoices), scratch)
    ledger = jobs.ledger(spark, path).where(F.col("tx_guid") == "t6").collect()
    assert len(ledger) == 6
    closing = {(r.year_code, r.code): r.value for r in jobs.closing_balances(spark, path).collect()}
    assert closing[(0, 2641)] == Decimal("50")  # +100 from t5, -25 twice from t6


def test_empty_invoice_id_matches_empty_numbers(spark, scratch):
    rows = golden_rows()
    invoices = rows["invoices"] + [("i0", "g", "", "2024-01-01", None, "", True, 2, "c1", None, None, None)]
    path = write_tables(spark, golden_rows(invoices=invoices), scratch)
    m = jobs.invoice_matches(spark, path).where(F.col("invoice_guid") == "i0").collect()
    assert {r.txn_guid for r in m} == {"t1", "t2", "t4", "t5", "t7", "t8", "t9"}
    assert all(r.by_num and not r.by_txn and not r.by_lot for r in m)
    lines = [r.line for r in jobs.sie_transactions(spark, path).collect()]
    assert not any('"10" ""' in line for line in lines)


def test_divisor_is_quantity_denom_and_rounding_is_half_even(spark):
    out = spark.range(1).select(money(F.lit(Decimal("0.125")).cast("decimal(28,8)")).alias("a"),
                                money(F.lit(Decimal("-0.001")).cast("decimal(28,8)")).alias("b")).first()
    assert (out.a, out.b) == ("0.12", "0.00")
    from bokslut.functions.parsing import split_value
    v = spark.range(1).select(split_value(F.lit(1250).cast("long"), F.lit(1000).cast("long")).alias("v")).first()
    assert v.v == Decimal("1.25")


def test_may_to_april_years(spark, scratch):
    fiscal = [("g", 0, dt.date(2023, 5, 1), dt.date(2024, 4, 30)),
              ("g", -1, dt.date(2022, 5, 1), dt.date(2023, 4, 30))]
    path = _book(spark, scratch, fiscal=fiscal)
    closing = {(r.year_code, r.code): r.value for r in jobs.closing_balances(spark, path).collect()}
    assert closing[(-1, 1930)] == Decimal("25000")
    assert closing[(0, 1930)] == Decimal("26150")  # t7 (December 2024) is after the year end
    books = read_books(spark, path, materialize=True)
    labels = {r.year_label for r in exports.write_balance_csv(books, scratch + "/out").collect()}
    assert labels == {2023, 2024}


def test_null_description_forms_no_voucher(spark, scratch):
    path = _book(spark, scratch, transactions=_replace_tx("t4", desc=None))
    assert jobs.vouchers(spark, path).count() == 4
    closing = {(r.year_code, r.code): r.value for r in jobs.closing_balances(spark, path).collect()}
    assert closing[(0, 1930)] == Decimal("26140")


def test_memo_quoting_and_shared_codes(spark, scratch):
    legs = [("a1930", -1000, None), ("ax", 1000, None)]
    txs = _replace_tx("t7", legs=legs)
    rows = golden_rows(transactions=txs)
    splits = [list(s) for s in rows["splits"]]
    splits[15][4] = None          # s16: NULL memo
    splits[8][4] = 'a "b"'        # s09: memo with quotes
    rows["splits"] = [tuple(s) for s in splits]
    rows["accounts"] = rows["accounts"] + [("a1930b", "g", "Avista", "BANK", "cur", "1930.5", None, "", False, False)]
    rows["splits"].append(("s99", "g", "t4", "a1930b", "", "n", "n", None, 500, 100, 500, 100, None))
    rows["splits"].append(("s98", "g", "t4", "a1930", "", "n", "n", None, -500, 100, -500, 100, None))
    path = write_tables(spark, rows, scratch)
    lines = [r.line for r in jobs.sie_document(spark, path).collect()]
    assert '#KONTO 1930 "Avista"' in lines
    assert not any(line.startswith('#KONTO 1930 "Bank"') for line in lines)
    assert '#TRANS 1930 {} 1250.00 20240210 "a \\"b\\""' in lines
    assert '#TRANS 1930 {} -10.00 20241231 ""' in lines


def test_codes_and_dates(spark, scratch):
    rows = golden_rows()
    accounts = rows["accounts"] + [
        ("a0100", "g", "Liten", "ASSET", "cur", "0100", None, "", False, False),
        ("aabc", "g", "Fel", "ASSET", "cur", "ABC", None, "", False, False)]
    txs = TRANSACTIONS + [
        ("t10", "", "20241231230000", "Kompakt", [("a0100", 100, None), ("aabc", -100, None)]),
        ("t11", "", None, "Inget datum", [("a1930", 100, None), ("a3000", -100, None)]),
        ("t12", "", "2024-04-31 10:00:00", "Fel datum", [("a1930", 100, None), ("a3000", -100, None)]),
    ]
    rows = golden_rows(transactions=txs, accounts=accounts)
    splits = [list(s) for s in rows["splits"]]
    splits[0][11] = 0  # s01: zero divisor
    rows["splits"] = [tuple(s) for s in splits]
    path = write_tables(spark, rows, scratch)
    codes = {r.guid: (r.code_num, r.reason) for r in jobs.account_codes(spark, path).collect()}
    assert codes["a0100"] == (100, None) and codes["aabc"] == (None, "bad_code") and codes["ax"] == (None, "no_code")
    reasons = {(r.txn_guid, r.split_guid): r.reason for r in jobs.rejected_rows(spark, path).collect()}
    assert {v for (t, _), v in reasons.items() if t == "t11"} == {"no_date"}
    assert {v for (t, _), v in reasons.items() if t == "t12"} == {"bad_date"}
    assert reasons[("t1", "s01")] == "zero_divisor"
    assert [v for (t, _), v in reasons.items() if t == "t10"] == ["bad_code"]
    day = {r.guid: r.post_day for r in jobs.posting_dates(spark, path).collect()}
    assert day["t10"] == dt.date(2024, 12, 31)


def test_old_vat_and_unowned_invoice(spark, scratch):
    txs = TRANSACTIONS + [("t13", "X9", "2022-03-01 10:00:00", "Gammal moms",
                           [("a2611", -500, None), ("a1930", 500, None)])]
    rows = golden_rows(transactions=txs)
    rows["invoices"] = rows["invoices"] + [("i9", "g", "X9", "2024-05-01", None, "", True, 3, "j1", None, None, None)]
    txs2 = txs + [("t14", "X9", "2024-05-02 10:00:00", "Jobb", [("a1930", 100, None), ("a3000", -100, None)])]
    rows = golden_rows(transactions=txs2, invoices=rows["invoices"])
    path = write_tables(spark, rows, scratch)
    months = {(r.code, r.month.isoformat()) for r in jobs.vat_totals(spark, path).collect()}
    assert (2611, "2022-03-31") in months
    assert [r.invoice_id for r in jobs.unowned_invoices(spark, path).collect()] == ["X9"]
    doc = [r.line for r in jobs.sie_document(spark, path).collect()]
    assert not any('"X9"' in line and line.startswith("#OBJEKT") for line in doc)
    assert '#TRANS 1930 {"10" "X9"} 1.00 20240502 ""' in doc


def test_unencodable_memo_skips_code_page_copy(spark, scratch):
    rows = golden_rows()
    splits = [list(s) for s in rows["splits"]]
    splits[8][4] = "Euro €"  # s09
    rows["splits"] = [tuple(s) for s in splits]
    path = write_tables(spark, rows, scratch)
    books = read_books(spark, path, materialize=True)
    out = scratch + "/out"
    bad = exports.write_sie_cp437(books, out).collect()
    assert len(bad) == 1 and "€" in bad[0].line
    assert current_files(spark, out) == {}
    exports.write_sie_file(books, out)
    assert "Euro €" in current_files(spark, out)["g", "sie", 0].decode()


def test_missing_header_fails_before_writing(spark, scratch):
    rows = golden_rows()
    rows["fiscal_years"] = rows["fiscal_years"] + [("h", 0, dt.date(2024, 1, 1), dt.date(2024, 12, 31))]
    path = write_tables(spark, rows, scratch)
    out = scratch + "/out"
    with pytest.raises(exports.MissingHeaders, match="h"):
        exports.annual_report_run(spark, path, out, ["g", "h"])
    assert not os.path.exists(out)
    assert {r.book_id for r in exports.annual_report_run(spark, path, out).collect()} == {"g"}
