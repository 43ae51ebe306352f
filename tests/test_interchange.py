"""Interchange files read back: the hand-made book, fields full of quotes, broken lines, files cut anywhere."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

import pytest

from bokslut.plans import exports, jobs
from bokslut.sources.interchange import import_documents, read_lines, write_import
from bokslut.sources.tables import read_books
from tests.golden import GOLDEN_DOCUMENT, TRANSACTIONS, golden_rows, write_tables


def _write(folder, book, text, encoding="utf-8"):
    os.makedirs(os.path.join(folder, f"book_id={book}"), exist_ok=True)
    with open(os.path.join(folder, f"book_id={book}", "file.se"), "w", encoding=encoding, newline="") as f:
        f.write(text)


@pytest.mark.parametrize("encoding", ["utf-8", "cp437"])
def test_hand_made_document(spark, scratch, encoding):
    _write(scratch, "g", GOLDEN_DOCUMENT, encoding)
    got = import_documents(read_lines(spark, scratch, encoding))
    lines = sorted(got.voucher_lines.collect(), key=lambda r: (r.ver_no, r.line_no))
    assert len(lines) == 12 and tuple(lines[3])[2:] == (2, 1, dt.date(2024, 2, 10), "Anskaffning", 2440, D("-500.00"), "", None, "V1", "B7")
    assert [r.line for r in got.header.orderBy("file_line").collect()] == ["#FLAGGA 0", "#SIETYP 4", '#FNAMN "g"']
    assert (got.accounts.count(), got.balances.count(), got.dimensions.count(), got.objects.count()) == (9, 30, 3, 4)
    assert {(r.dim, r.object_id, r.label) for r in got.objects.collect()} >= {(8, "K1", "Kund: Åkeri AB")}
    assert {r.value for r in got.balances.where("kind = 'UB' AND year_code = 0 AND code = 1930").collect()} == {D("26140.00")}
    assert got.unreadable.count() == 0


BROKEN = """#FLAGGA 0



#KONTO 1930 "Bank"

#VER A 1 20240101 "a \\" } \r {"
{
#TRANS 1930 {"8" "0\\"1" "10" " } "} 1.00 20240101 "\\"\\""
#TRANS 1930 {} 1,00 20240101 "comma"
#TRANS 1930 {} -2.00 20240101 "x\\y\\\\" z"
#TRANS 1930 {} -2.00 20240101 "no end\\"
}
#TRANS 1930 {} 9.00 20240101 "outside"
#VER A 2 20240231 "no such day"
{
#TRANS 1930 {} 3.00 20240101 "lost with its heading"
}
#VER A 3 20240301 ""
{
#TRANS -5 {"9" ""} 4.00 20240301 "last"
}"""


def test_broken_lines_are_reported_and_cost_only_themselves(spark, scratch):
    _write(scratch, "b", BROKEN)  # a made-up file with faults; its header ends in two blank lines
    got = import_documents(read_lines(spark, scratch))
    lines = sorted(got.voucher_lines.collect(), key=lambda r: (r.ver_no, r.line_no))
    assert [(r.ver_no, r.line_no, r.description, r.code, r.memo, r.customer_id, r.vendor_id, r.invoice_id) for r in lines] == [
        (1, 1, 'a " } \r {', 1930, '""', '0"1', None, " } "), (1, 3, 'a " } \r {', 1930, 'x\\y\\" z', None, None, None),
        (3, 1, "", -5, "last", None, None, None)]
    assert [r.file_line for r in got.unreadable.orderBy("file_line").collect()] == [10, 12, 15]
    assert [r.line for r in got.header.orderBy("file_line").collect()] == ["#FLAGGA 0", "", ""]


def test_files_cut_into_blocks_anywhere(spark, scratch):
    many = [(f"t{i:04d}", "", "2024-03-01 10:59:00", f"Post {i}", [("a1930", i, None), ("a3000", -i, None), ("a3000", 0, None)][:1 + i % 3])
            for i in range(300)]
    rows = golden_rows(transactions=TRANSACTIONS + many)
    path = write_tables(spark, rows, os.path.join(scratch, "tables"))
    files = os.path.join(scratch, "out")
    exports.write_sie_file(read_books(spark, path, materialize=True), files)
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "777")
    try:
        lines = read_lines(spark, f"{files}/sie")
        assert lines.select("block").distinct().count() > 20
        got = write_import(spark, f"{files}/sie", os.path.join(scratch, "imported"))
    finally:
        spark.conf.set(key, before)
    columns = ["ver_no", "line_no", "code", "memo", "customer_id", "vendor_id", "invoice_id"]
    want = jobs.voucher_lines(spark, path).selectExpr("value", *columns).collect()
    assert sorted(map(str, ((r.amount, *(r[c] for c in columns)) for r in got.voucher_lines.collect()))) == sorted(
        map(str, ((r.value.quantize(D("0.01")), *(r[c] for c in columns)) for r in want)))
    assert got.unreadable.count() == 0
