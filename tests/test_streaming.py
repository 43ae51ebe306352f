"""The maintained ledger equals the batch ledger, whatever the arrival order."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from bokslut.operators.ledger import ledger_full
from bokslut.operators.statements import closing_balances
from bokslut.schemas import SPLITS, TXNS
from bokslut.session import work_root
from bokslut.sources.tables import SPLIT_COLUMNS, TXN_COLUMNS, read_books
from bokslut.streaming.jobs import ledger_stream
from bokslut.streaming.ledger_stream import PARTS, maintained_books, run
from tests.compare import spark_rows
from tests.golden import golden_rows, write_tables

LEDGER_KEY = ["book_id", "split_guid", "invoice_guid", "tx_guid", "post_date", "code", "value"]


def _arrival_files(spark, rows, folder, chunks):
    """Write txns and splits as numbered files, one chunk of row indexes per file."""
    for table, schema in [("txns", TXNS), ("splits", SPLITS)]:
        os.makedirs(os.path.join(folder, table), exist_ok=True)
    for i, (t_idx, s_idx) in enumerate(chunks):
        for table, schema, idx in [("txns", TXNS, t_idx), ("splits", SPLITS, s_idx)]:
            data = [rows[table][j] for j in idx]
            (spark.createDataFrame(data, schema).coalesce(1).write
             .parquet(os.path.join(folder, table, f"{i:03d}")))


def _stream(spark, folder, table, schema):
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(os.path.join(folder, table)))


def test_late_repeated_and_out_of_order_rows(spark, scratch):
    rows = golden_rows()
    static_path = write_tables(spark, rows, os.path.join(scratch, "static"))
    static = read_books(spark, static_path)
    n_t, n_s = len(rows["txns"]), len(rows["splits"])
    # Splits of later transactions first, transactions late, some rows repeated.
    chunks = [([], list(range(10, n_s))),
              ([0, 1, 2], list(range(0, 5))),
              ([6, 7, 7, 8], [4, 5, 6]),
              ([3, 4, 5, 0], list(range(7, 10)) + [12])]
    arrivals = os.path.join(scratch, "arrivals")
    _arrival_files(spark, rows, arrivals, chunks[:2])
    state = os.path.join(scratch, "state")
    run(spark, _stream(spark, arrivals, "txns", TXNS), _stream(spark, arrivals, "splits", SPLITS), static, state)
    # Stop, more files arrive, restart from the checkpoint.
    for i, chunk in enumerate(chunks[2:], start=2):
        for table, schema, idx in [("txns", TXNS, chunk[0]), ("splits", SPLITS, chunk[1])]:
            data = [rows[table][j] for j in idx]
            spark.createDataFrame(data, schema).coalesce(1).write.parquet(os.path.join(arrivals, table, f"{i:03d}"))
    ls = run(spark, _stream(spark, arrivals, "txns", TXNS), _stream(spark, arrivals, "splits", SPLITS), static,
             state)
    assert n_t == 9
    books = maintained_books(spark, ls, static)
    want = read_books(spark, static_path)
    got_rows = sorted(spark_rows(ledger_full(books).select(*LEDGER_KEY)), key=str)
    want_rows = sorted(spark_rows(ledger_full(want).select(*LEDGER_KEY)), key=str)
    assert got_rows == want_rows and len(got_rows) == 16
    assert sorted(spark_rows(closing_balances(books)), key=str) == sorted(spark_rows(closing_balances(want)), key=str)


def test_rerun_without_new_input_changes_nothing(spark, scratch):
    rows = golden_rows()
    static_path = write_tables(spark, rows, os.path.join(scratch, "static"))
    static = read_books(spark, static_path)
    arrivals = os.path.join(scratch, "arrivals")
    _arrival_files(spark, rows, arrivals, [(list(range(9)), list(range(19)))])
    state = os.path.join(scratch, "state")
    first = run(spark, _stream(spark, arrivals, "txns", TXNS), _stream(spark, arrivals, "splits", SPLITS),
                static, state)
    n1 = first.current_ledger(spark).count()
    again = run(spark, _stream(spark, arrivals, "txns", TXNS), _stream(spark, arrivals, "splits", SPLITS),
                static, state)
    assert again.current_ledger(spark).count() == n1 == 16
    assert spark.read.parquet(os.path.join(state, "touched")).select("batch_id").distinct().count() == 1
    assert again.current_ledger(spark).where(F.col("value").isNull()).count() == 0


def test_arrivals_are_stored_with_the_columns_that_reports_use(spark, scratch):
    """Others, such as the state of reconciliation, would be sorted and written for nothing."""
    rows = golden_rows()
    static = read_books(spark, write_tables(spark, rows, os.path.join(scratch, "static")))
    files, state = os.path.join(scratch, "files"), os.path.join(scratch, "state")
    _arrival_files(spark, rows, files, [(list(range(9)), list(range(19)))])
    run(spark, _stream(spark, files, "txns", TXNS), _stream(spark, files, "splits", SPLITS), static, state)
    stored = spark.read.parquet(os.path.join(state, "arrivals")).schema
    assert stored["t"].dataType.names == TXN_COLUMNS and stored["s"].dataType.names == SPLIT_COLUMNS


def test_tables_of_several_part_files(spark, scratch):
    rows = golden_rows()
    path = write_tables(spark, rows | {"txns": [], "splits": []}, os.path.join(scratch, "parts"))
    spark.createDataFrame(rows["txns"], TXNS).repartition(3).write.mode("overwrite").parquet(f"{path}/txns.parquet")
    (spark.createDataFrame(rows["splits"], SPLITS).repartition(2).write.mode("overwrite").partitionBy("book_id")
     .parquet(f"{path}/splits.parquet"))
    want = spark_rows(ledger_full(read_books(spark, path)).select(*LEDGER_KEY))
    got = spark_rows(ledger_stream(spark, path).select(*LEDGER_KEY))
    assert sorted(got, key=str) == sorted(want, key=str) and len(got) == 16


def test_waiting_files_are_one_batch_and_books_share_folders(spark, scratch):
    """Forty books, made up from one."""
    books = [golden_rows(f"g{i}") for i in range(40)]
    path = write_tables(spark, {k: [r for b in books for r in b[k]] for k in books[0]}, os.path.join(scratch, "books"))
    txns = spark.read.parquet(f"{path}/txns.parquet").cache()
    assert txns.count() == 360
    txns.repartition(6).write.mode("overwrite").parquet(f"{path}/txns.parquet")
    assert ledger_stream(spark, path).count() == 40 * 16
    state = glob.glob(f"{work_root(spark)}/bokslut-stream/*/books-*/ledger_stream")
    newest = max(state, key=os.path.getmtime)
    assert len(glob.glob(f"{newest}/touched/batch_id=*")) == 1
    assert len([d for d, _, files in os.walk(newest) if any(f.endswith(".parquet") for f in files)]) <= 2 * PARTS + 2
