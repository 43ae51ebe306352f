"""Runs replace what their books had, all at once; others keep theirs; files are whole whatever tasks wrote them."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from pyspark.sql import functions as F

from bokslut.plans import exports
from bokslut.sinks.files import write_files
from bokslut.sinks.releases import current_outputs
from bokslut.sources.tables import read_books
from tests.conftest import current_files
from tests.golden import GOLDEN_DOCUMENT, TRANSACTIONS, golden_rows, write_tables


def _manifest(df):
    return sorted((r.book_id, r.file, r.year_label, r.n_lines) for r in df.collect())


def test_yearly_run_per_book_set(spark, scratch):
    a, b = golden_rows("g"), golden_rows("h")
    path = write_tables(spark, {k: a[k] + b[k] for k in a}, os.path.join(scratch, "tables"))
    out = os.path.join(scratch, "out")
    first = _manifest(exports.annual_report_run(spark, path, out, ["g"]))
    assert {f for _, f, _, _ in first} == {"ledger", "balans", "resultat", "moms", "moms_total", "sie", "sie_cp437"}
    assert ("g", "ledger", 2024, 16) in first
    assert ("g", "sie", 2024, GOLDEN_DOCUMENT.count("\n")) in first
    assert ("g", "balans", 2023, 2) in first and ("g", "balans", 2024, 6) in first
    assert all(book == "g" for book, _, _, _ in first)

    exports.annual_report_run(spark, path, out, ["h"])
    files = current_files(spark, out)
    assert {book for book, _, _ in files} == {"g", "h"} and len(files) == 18
    assert files["h", "sie", 0] == GOLDEN_DOCUMENT.replace('"g"', '"h"').encode()

    again = _manifest(exports.annual_report_run(spark, path, out, ["g"]))
    assert again == first
    assert current_files(spark, out) == files
    assert files["g", "sie_cp437", 0] == GOLDEN_DOCUMENT.encode("cp437")


def _vat_files(spark, scratch, name, transactions, out):
    books = read_books(spark, write_tables(spark, golden_rows(transactions=transactions), os.path.join(scratch, name)))
    return exports.write_vat_csv(books, out).collect()


def test_book_without_rows_loses_its_earlier_ones(spark, scratch):
    out = os.path.join(scratch, "out")
    assert len(_vat_files(spark, scratch, "a", TRANSACTIONS, out)) == 2
    assert _vat_files(spark, scratch, "b", TRANSACTIONS[:2], out) == []
    assert current_files(spark, out) == {("g", "moms", 0): b"code,month,Debit,Kredit\n"}


def test_stopped_run_changes_nothing(spark, scratch, monkeypatch):
    books = read_books(spark, write_tables(spark, golden_rows(), os.path.join(scratch, "tables")), materialize=True)
    out = os.path.join(scratch, "out")
    exports.statements_export(books, out)
    before = current_files(spark, out)
    less = read_books(spark, write_tables(spark, golden_rows(transactions=TRANSACTIONS[:3]), os.path.join(scratch, "less")), materialize=True)
    with monkeypatch.context() as m:
        m.setattr(exports, "net_result", lambda books: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            exports.statements_export(less, out)
    assert current_files(spark, out) == before
    exports.statements_export(less, out)
    after = current_files(spark, out)
    assert after.keys() == before.keys() and after != before
    assert {r.version for r in current_outputs(spark, out).collect()} == {2}
    assert current_outputs(spark, out, 1).count() == current_outputs(spark, out).count()


def test_two_periods_that_end_in_one_year_have_files_of_their_own(spark, scratch):
    fiscal = [("g", 0, dt.date(2024, 7, 1), dt.date(2024, 12, 31)), ("g", -1, dt.date(2023, 1, 1), dt.date(2024, 6, 30))]
    books = read_books(spark, write_tables(spark, golden_rows(fiscal=fiscal), os.path.join(scratch, "tables")))
    rows = exports.write_balance_csv(books, os.path.join(scratch, "out")).collect()
    assert {(r.year_label, r.year_code) for r in rows} == {(2024, 0), (2024, -1)}
    assert {(r.year_code, r.value) for r in rows if r.code == "1930"} == {(0, "26140.00"), (-1, "26150.00")}
    assert len(current_files(spark, os.path.join(scratch, "out"))) == 2


def test_books_without_header_do_not_stop_interchange_files(spark, scratch):
    a, b = golden_rows("g"), golden_rows("h", headers=[])
    books = read_books(spark, write_tables(spark, {k: a[k] + b[k] for k in a}, os.path.join(scratch, "tables")), materialize=True)
    out = os.path.join(scratch, "out")
    with pytest.raises(exports.MissingHeaders, match="h"):
        exports.write_sie_file(books, out, all_books=True)
    assert not os.path.exists(out)
    assert [(r.book_id, r.n_bytes) for r in exports.write_sie_file(books, out).collect()] == [("g", len(GOLDEN_DOCUMENT.encode()))]
    assert [r.book_id for r in spark.read.parquet(f"{out}/without_header").collect()] == ["h"]


def test_files_joined_from_many_tasks(spark, scratch):
    """Made-up book ids with characters that mean something in paths; one book spread over all tasks."""
    ids = ["one/large:book", "å ä=1", "007", "empty"]
    n = [5000, 3, 1, 0]
    lines = [(b, 2024, 0, i, f"{b} {i} é") for b, k in zip(ids, n) for i in range(k)]
    files = spark.createDataFrame([(b, 2024, 0) for b in ids], "book_id string, year_label int, year_code int")
    df = spark.createDataFrame(lines, "book_id string, year_label int, year_code int, k int, line string").repartition(7)
    folders = [os.path.join(scratch, name) for name in ("files", "parts", "list")]
    merge = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merge, "false")
    try:
        written = write_files(df, files, [F.desc("k")], *folders, suffix="_x.txt", header="top", encoding="cp437").collect()
    finally:
        spark.conf.set(merge, "true")
    for r in written:
        own = [f"{r.book_id} {i} é" for i in reversed(range(n[ids.index(r.book_id)]))]
        assert open(r.path, "rb").read() == "".join(f"{line}\n" for line in ["top", *own]).encode("cp437")
        assert (r.n_lines, r.n_bytes) == (len(own), os.path.getsize(r.path))
    assert len(written) == 4 and not os.path.exists(folders[1])
    assert spark.read.parquet(f"{folders[2]}/stretches").where("book_id = 'one/large:book'").select("task").distinct().count() > 1
    spark.read.schema("value string, book_id string").text(folders[0]).createOrReplaceTempView("read_back")
    assert {r.book_id for r in spark.sql("SELECT DISTINCT book_id FROM read_back").collect()} == set(ids)


def test_interchange_export_takes_all_books_with_headers(spark, scratch):
    a, b = golden_rows("g"), golden_rows("h", headers=[])
    path = write_tables(spark, {k: a[k] + b[k] for k in a}, os.path.join(scratch, "headed"))
    lines = exports.interchange_export_job(spark, path).orderBy("line_no").collect()
    assert "".join(f"{r.line}\n" for r in lines) == GOLDEN_DOCUMENT and {r.book_id for r in lines} == {"g"}
