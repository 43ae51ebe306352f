"""Whole report stages: build the tables, write the files, return what was written.

Stage 1 (ledger): ledger CSV per book plus the reject audit table; the
ledger is kept as a Parquet table for the later stages. Stage 2
(statements): balance and result CSV per book and period, with summaries.
Stage 3 (VAT): two monthly VAT CSV reports per book. Stage 4 (interchange):
the SIE4 document per book in UTF-8 and, where every line encodes, in code
page 437. The yearly run does all four.

Each run replaces the outputs of its own books, all at once when it is done
(see ``bokslut.sinks.releases``); those of other books stay as they are.
"""

from __future__ import annotations

import logging
import os
import uuid
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bokslut.functions.formatting import iso_day, money, yyyymmdd
from bokslut.operators.ledger import build_ledger, checked_journal, ledger_full, rejected_rows
from bokslut.operators.statements import (AMOUNT, balance_summary, calendar_periods, closing_balances, net_result,
                                          periods, profit_loss)
from bokslut.operators.vat import vat_debit_credit, vat_totals
from bokslut.operators.vouchers import imbalanced_vouchers
from bokslut.plans.rollover import roll_over
from bokslut.plans.sie import books_without_header, cp437_encodable, header_books, sie_document
from bokslut.session import work_root
from bokslut.sinks.files import READ_CSV_OPTIONS, csv_line, number_file_rows
from bokslut.sinks.releases import Release
from bokslut.sources.headers import read_header_files
from bokslut.sources.tables import Books, books_from_raw, read_books, read_raw, read_table

log = logging.getLogger(__name__)

LEDGER_CSV_COLUMNS = ["post_date", "enter_date", "description", "tx_guid", "memo", "name", "account_type",
                      "code", "invoice_id", "customer_id", "customer_name", "vendor_id", "vendor_name",
                      "value"]


class MissingHeaders(ValueError):
    """Some books of the run have no interchange-file header; nothing was written."""


def run_books(books: Books) -> DataFrame:
    """The books of a run: those with fiscal periods."""
    return books.fiscal_years.select("book_id").distinct()


def require_headers(books: Books) -> None:
    """Fail, naming the books, when a book of the run has no header lines."""
    names = [r.book_id for r in books_without_header(books).orderBy("book_id").toLocalIterator()]
    if names:
        raise MissingHeaders("books without header lines: " + ", ".join(names))


def headed_books(books: Books) -> Books:
    """The books with header lines: those of a run for which nobody names any. The log names the others."""
    names = [r.book_id for r in books_without_header(books).orderBy("book_id").toLocalIterator()]
    if names:
        log.warning("books without header lines are left out: %s", ", ".join(names))
    return replace(books, fiscal_years=books.fiscal_years.join(header_books(books), "book_id", "left_semi"), _cache={})


def period_files(books: Books) -> DataFrame:
    """(book_id, year_label, year_code) of every period: what statements are written for."""
    return periods(books).select("book_id", F.year("end_date").alias("year_label"), "year_code")


def year_files(books: Books) -> DataFrame:
    """The same for current years only: what all other files are written for."""
    return period_files(books).where("year_code = 0")


def _alone(books: Books, out: str, write: Callable[[Release, Books], DataFrame]) -> DataFrame:
    """One stage as a run of its own."""
    release = Release(run_books(books), out)
    rows = write(release, books)
    release.publish()
    return rows


# Single files -------------------------------------------------------------

def ledger_csv(release: Release, books: Books) -> DataFrame:
    rows = ledger_full(books).select(
        "book_id", yyyymmdd(F.col("post_date")).alias("post_date"), "enter_date", "description", "tx_guid", "memo", "name",
        "account_type", F.col("code").cast("string").alias("code"), "invoice_id", "customer_id", "customer_name", "vendor_id",
        "vendor_name", F.col("value").cast("string").alias("value"), "post_time", "split_guid", "invoice_guid")
    lines = rows.withColumn("line", csv_line(LEDGER_CSV_COLUMNS)).join(year_files(books), "book_id")
    release.files("ledger", lines, year_files(books), ["post_time", "split_guid", "invoice_guid"], ".csv", ",".join(LEDGER_CSV_COLUMNS))
    back = release.read_csv("ledger", LEDGER_CSV_COLUMNS, READ_CSV_OPTIONS)
    return number_file_rows(back, ["book_id"]).select("book_id", "row_no", *LEDGER_CSV_COLUMNS)


def _statement_csv(release: Release, books: Books, name: str, rows: DataFrame) -> DataFrame:
    """'code,value' per book and period. Both periods of a book can end in one calendar year, so files are told apart by both."""
    text = rows.select("book_id", "year_code", F.col("code").alias("order"), F.col("code").cast("string").alias("code"),
                       money(F.col("value")).alias("value"))
    lines = text.withColumn("line", csv_line(["code", "value"])).join(period_files(books), ["book_id", "year_code"])
    release.files(name, lines, period_files(books), ["order"], f"-{name}.csv", "code,value")
    return release.read_csv(name, ["code", "value"], READ_CSV_OPTIONS).select("book_id", "year_label", "year_code", "code", "value")


def balance_csv(release: Release, books: Books) -> DataFrame:
    return _statement_csv(release, books, "balans", closing_balances(books))


def result_csv(release: Release, books: Books) -> DataFrame:
    return _statement_csv(release, books, "resultat", profit_loss(books))


def _vat_csv(release: Release, books: Books, name: str, rows: DataFrame, amounts: dict[str, str]) -> DataFrame:
    columns = ["code", "month", *amounts]
    text = rows.select("book_id", F.col("code").alias("_code"), F.col("month").alias("_month"), F.col("code").cast("string").alias("code"),
                       iso_day(F.col("month")).alias("month"), *[money(F.col(c)).alias(a) for a, c in amounts.items()])
    lines = text.withColumn("line", csv_line(columns)).join(year_files(books), "book_id")
    release.files(name, lines, year_files(books), ["_code", "_month"], f"-{name.replace('_', '-')}.csv", ",".join(columns))
    return release.read_csv(name, columns, READ_CSV_OPTIONS).select("book_id", *columns)


def vat_csv(release: Release, books: Books) -> DataFrame:
    return _vat_csv(release, books, "moms", vat_debit_credit(books), {"Debit": "debit", "Kredit": "credit"})


def vat_total_csv(release: Release, books: Books) -> DataFrame:
    return _vat_csv(release, books, "moms_total", vat_totals(books), {"value": "value"})


def document(release: Release, books: Books) -> DataFrame:
    """The interchange documents, built once per run and stored, since files and checks read them several times."""
    def build() -> DataFrame:
        return release.table("sie_lines", sie_document(books))
    return books.memo(f"sie_lines-{release.run}", build)


def _document_files(release: Release, books: Books, name: str, suffix: str, left_out: DataFrame, encoding: str) -> DataFrame:
    files = year_files(books).join(header_books(books), "book_id", "left_semi").join(left_out, "book_id", "left_anti")
    return release.files(name, document(release, books).join(files, "book_id"), files, ["line_no"], suffix, encoding=encoding)


def sie_file(release: Release, books: Books) -> DataFrame:
    """One UTF-8 interchange file per book with header lines; the other books are listed in a table."""
    missing = release.table("without_header", books_without_header(books))
    n = missing.count()
    if n:
        log.warning("%d books without header lines get no interchange file; they are in the table without_header", n)
    written = _document_files(release, books, "sie", ".se", missing, "utf-8")
    return written.select("book_id", "year_label", "n_lines", "n_bytes")


def sie_cp437(release: Release, books: Books) -> DataFrame:
    """Code page 437 copies of the books whose every line encodes; returns the lines that do not."""
    bad = release.table("not_in_cp437", document(release, books).where(~cp437_encodable(F.col("line"))))
    _document_files(release, books, "sie_cp437", "_cp437.se", bad.select("book_id").distinct(), "cp437")
    return bad.select("book_id", "line_no", "line")


def write_ledger_csv(books: Books, out: str) -> DataFrame:
    """Ledger CSV per book in posting-time order; returns the files read back."""
    return _alone(books, out, ledger_csv)


def write_balance_csv(books: Books, out: str) -> DataFrame:
    """'code,value' closing balances per book and period, named by the period's end year."""
    return _alone(books, out, balance_csv)


def write_result_csv(books: Books, out: str) -> DataFrame:
    """'code,value' profit-and-loss movements per book and period, named by end year."""
    return _alone(books, out, result_csv)


def write_vat_csv(books: Books, out: str) -> DataFrame:
    """'code,month,Debit,Kredit' per book, by code then month."""
    return _alone(books, out, vat_csv)


def write_vat_total_csv(books: Books, out: str) -> DataFrame:
    """'code,month,value' net VAT per book, by code then month."""
    return _alone(books, out, vat_total_csv)


def write_sie_file(books: Books, out: str, all_books: bool = False) -> DataFrame:
    """One UTF-8 interchange file per book (named by book and year-0 end year).

    Books without header lines get none; with ``all_books`` (for a set of books that
    someone asked for) they stop the run before anything is written.
    """
    if all_books:
        require_headers(books)
    return _alone(books, out, sie_file)


def write_sie_cp437(books: Books, out: str) -> DataFrame:
    """Code page 437 copies of the books whose every line encodes; returns the lines that do not."""
    return _alone(books, out, sie_cp437)


# Stages -------------------------------------------------------------------

def ledger_stage(release: Release, books: Books) -> DataFrame:
    """Write the ledger CSV and the reject table; keep the ledger as a table."""
    books.stored("checked_journal", lambda: checked_journal(books))
    books.use("ledger", release.table("ledger_table", build_ledger(books)))
    release.table("rejects", rejected_rows(books))
    ledger_csv(release, books)
    return ledger_full(books).select("book_id", "split_guid", "invoice_guid", "tx_guid", "post_date", "description", "memo",
                                     "code", "invoice_id", "customer_id", "vendor_id", "value")


def statements_stage(release: Release, books: Books) -> DataFrame:
    """Balance and result CSV files, plus summary and net-result tables."""
    balance_csv(release, books)
    result_csv(release, books)
    release.table("balance_summary", balance_summary(books))
    release.table("net_result", net_result(books))
    bal = closing_balances(books).withColumn("statement", F.lit("balans"))
    res = profit_loss(books).withColumn("statement", F.lit("resultat"))
    return bal.unionByName(res).join(period_files(books), ["book_id", "year_code"]).select(
        "book_id", "statement", "year_label", "code", F.col("value").cast(AMOUNT))


def vat_stage(release: Release, books: Books) -> DataFrame:
    """The two monthly VAT CSV reports."""
    vat_csv(release, books)
    vat_total_csv(release, books)
    return vat_debit_credit(books)


def interchange_stage(release: Release, books: Books) -> DataFrame:
    """Interchange files in UTF-8 and code page 437, and the imbalanced vouchers."""
    sie_file(release, books)
    sie_cp437(release, books)
    release.table("imbalanced_vouchers", imbalanced_vouchers(books))
    return document(release, books)


def ledger_export(books: Books, out: str) -> DataFrame:
    return _alone(books, out, ledger_stage)


def statements_export(books: Books, out: str) -> DataFrame:
    return _alone(books, out, statements_stage)


def vat_report_export(books: Books, out: str) -> DataFrame:
    return _alone(books, out, vat_stage)


def interchange_export(books: Books, out: str) -> DataFrame:
    """Stage 4 alone; fails before writing anything when a book has no header."""
    require_headers(books)
    return _alone(books, out, interchange_stage)


REPORT_FILES = ["ledger", "balans", "resultat", "moms", "moms_total", "sie", "sie_cp437"]


def all_reports(books: Books, out: str) -> Release:
    """All four stages as one run, whose outputs become current together."""
    release = Release(run_books(books), out)
    for stage in (ledger_stage, statements_stage, vat_stage, interchange_stage):
        stage(release, books)
    release.publish()
    return release


def annual_report_run(spark: SparkSession, path: str, out: str, book_ids: list[str] | None = None) -> DataFrame:
    """The yearly run over a set of books, from raw tables to files.

    By default these are all books with header lines. Fails before writing anything
    when a book that was asked for has none. Returns a manifest: one row per written
    file with its data-line count.
    """
    books = read_books(spark, path, book_ids, materialize=True)
    if book_ids is None:
        books = headed_books(books)
    else:
        require_headers(books)
    files = all_reports(books, out).written().where(F.col("path").isNotNull() & F.col("file").isin(REPORT_FILES))
    return files.select("book_id", "file", "year_label", "n_lines")


def calendar_year_run(spark: SparkSession, path: str, headers: str, year: int, out: str,
                      book_ids: list[str] | None = None) -> DataFrame:
    """The yearly run from raw tables, a folder of ``<book_id>_header.se`` files and a calendar year.

    For every book with transactions the current year is ``year`` and the previous one
    the year before. Books without a header file get all files but the document, and are
    listed in the table ``without_header``. Returns the lines of the written documents.
    """
    raw = {name: read_table(spark, path, name, book_ids) for name in
           ("txns", "splits", "accounts", "invoices", "customers", "book_vendors")}
    # Written first, so that Spark sees how small the table is and does not move the ledger to join it.
    place = f"{work_root(spark)}/bokslut-tables/periods-{uuid.uuid4().hex}"
    calendar_periods(raw["txns"], year).write.parquet(place)
    raw["fiscal_years"] = spark.read.parquet(place)
    raw["book_headers"] = read_header_files(spark, headers).join(raw["fiscal_years"], "book_id", "left_semi")
    books = books_from_raw(raw, materialize=True)
    return document(all_reports(books, out), books)


# Jobs of (spark, path) ----------------------------------------------------

def default_output(spark: SparkSession, path: str) -> str:
    """The place below the shared work folder where jobs on the tables of ``path`` keep their outputs."""
    return f"{work_root(spark)}/bokslut-out/{os.path.basename(os.path.normpath(path))}"


def _job_books(spark: SparkSession, path: str) -> Books:
    return read_books(spark, path, materialize=True)


def ledger_csv_job(spark: SparkSession, path: str) -> DataFrame:
    return write_ledger_csv(_job_books(spark, path), default_output(spark, path))


def balance_csv_job(spark: SparkSession, path: str) -> DataFrame:
    return write_balance_csv(_job_books(spark, path), default_output(spark, path))


def result_csv_job(spark: SparkSession, path: str) -> DataFrame:
    return write_result_csv(_job_books(spark, path), default_output(spark, path))


def vat_csv_job(spark: SparkSession, path: str) -> DataFrame:
    return write_vat_csv(_job_books(spark, path), default_output(spark, path))


def vat_total_csv_job(spark: SparkSession, path: str) -> DataFrame:
    return write_vat_total_csv(_job_books(spark, path), default_output(spark, path))


def sie_file_job(spark: SparkSession, path: str) -> DataFrame:
    return write_sie_file(_job_books(spark, path), default_output(spark, path))


def sie_cp437_job(spark: SparkSession, path: str) -> DataFrame:
    return write_sie_cp437(_job_books(spark, path), default_output(spark, path))


def ledger_export_job(spark: SparkSession, path: str) -> DataFrame:
    return ledger_export(_job_books(spark, path), default_output(spark, path))


def statements_export_job(spark: SparkSession, path: str) -> DataFrame:
    return statements_export(_job_books(spark, path), default_output(spark, path))


def vat_report_export_job(spark: SparkSession, path: str) -> DataFrame:
    return vat_report_export(_job_books(spark, path), default_output(spark, path))


def interchange_export_job(spark: SparkSession, path: str) -> DataFrame:
    return interchange_export(headed_books(_job_books(spark, path)), default_output(spark, path))


def annual_report_run_job(spark: SparkSession, path: str) -> DataFrame:
    return annual_report_run(spark, path, default_output(spark, path))


def book_rollover_job(spark: SparkSession, path: str) -> DataFrame:
    return roll_over(read_raw(spark, path), f"{default_output(spark, path)}/next-year")
