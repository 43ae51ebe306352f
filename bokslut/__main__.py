"""Command line: ``python -m bokslut <command> ...``.

Commands:
  run     --tables PATH --out PATH [--books a,b]   the yearly run: ledger, statements,
          [--headers FOLDER --year YEAR]            VAT reports and interchange files
  ingest  --tables PATH --out PATH                  raw tables to per-book Parquet tables
  sqlite  --files FOLDER --out PATH                 SQLite book files to raw Parquet tables

With --headers (a folder of <book>_header.se files) and --year, the run needs neither
period nor header tables: the current year is that calendar year.

Spark settings (master, memory, spark.checkpoint.dir) come from spark-submit
or the environment as usual.
"""

from __future__ import annotations

import argparse
import sys

from bokslut.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="bokslut", description="Bookkeeping reports for many books on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="yearly run over a set of books")
    run.add_argument("--tables", required=True, help="folder with <table>.parquet raw tables")
    run.add_argument("--out", required=True, help="output folder; the run replaces what its books have there")
    run.add_argument("--books", default=None, help="comma-separated book ids (default: all)")
    run.add_argument("--headers", default=None, help="folder of <book>_header.se files, in place of the header table")
    run.add_argument("--year", type=int, default=None, help="calendar year to report, in place of the period table")
    ing = sub.add_parser("ingest", help="ingest raw tables into per-book tables")
    ing.add_argument("--tables", required=True)
    ing.add_argument("--out", required=True)
    sq = sub.add_parser("sqlite", help="read SQLite book files into raw tables")
    sq.add_argument("--files", required=True, help="folder of <book>.sqlite book files")
    sq.add_argument("--out", required=True)
    args = parser.parse_args(argv)
    if args.command == "run" and (args.headers is None) != (args.year is None):
        parser.error("--headers and --year go together")

    spark = build_session()
    if args.command == "run":
        from bokslut.plans.exports import annual_report_run, calendar_year_run
        from bokslut.sinks.releases import current_outputs
        books = args.books.split(",") if args.books else None
        if args.headers:
            calendar_year_run(spark, args.tables, args.headers, args.year, args.out, books)
        else:
            annual_report_run(spark, args.tables, args.out, books)
        current_outputs(spark, args.out).where("n_lines IS NOT NULL").select(
            "book_id", "file", "year_label", "year_code", "n_lines", "path").orderBy("book_id", "file", "year_code").show(1000, truncate=False)
    elif args.command == "ingest":
        from bokslut.sources.ingest import ingest_books
        ingest_books(spark, args.tables, args.out).orderBy("table_name", "book_id").show(1000, truncate=False)
    elif args.command == "sqlite":
        from bokslut.sources.sqlite import read_sqlite_books
        for name, df in read_sqlite_books(spark, args.files).items():
            (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("book_id").parquet(f"{args.out}/{name}.parquet"))
    return 0


if __name__ == "__main__":
    sys.exit(main())
