"""Stream jobs of (spark, path): the raw files under ``path`` arrive as the streams.

``txns.parquet`` and ``splits.parquet``, each a file or a folder of part files, are
read with a file-stream source (in file order); the other tables are static. All files
that wait are one batch: each batch reads back what is stored of its transactions, so a
batch for every file would read that once per file. State and checkpoint live below the
shared work folder, fixed per input and job, so a rerun resumes instead of
starting over. Each job returns its report over the maintained ledger once
all available input has been processed.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bokslut.operators.statements import closing_balances
from bokslut.operators.vat import vat_totals
from bokslut.operators.vouchers import vouchers
from bokslut.schemas import SPLITS, TXNS
from bokslut.session import work_root
from bokslut.sources.tables import read_books
from bokslut.streaming.ledger_stream import maintained_books, run


def file_stream(spark: SparkSession, folder: str, table: str, schema) -> DataFrame:
    """The files of one table. A stream reads folders only, so a table of one file is picked by its name."""
    name = f"{table}.parquet"
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}")
    reader = spark.readStream.schema(schema)
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return reader.parquet(path.toString())
    return reader.option("pathGlobFilter", name).parquet(folder)


def _maintained(spark: SparkSession, path: str, job: str):
    static = read_books(spark, path)
    place = hashlib.sha256(path.rstrip("/").encode()).hexdigest()[:16]  # folders of one name stay apart
    state = f"{work_root(spark)}/bokslut-stream/v3/{os.path.basename(os.path.normpath(path))}-{place}/{job}"
    ls = run(spark, file_stream(spark, path, "txns", TXNS), file_stream(spark, path, "splits", SPLITS),
             static, state)
    return maintained_books(spark, ls, static)


def ledger_stream(spark: SparkSession, path: str) -> DataFrame:
    books = _maintained(spark, path, "ledger_stream")
    from bokslut.operators.ledger import ledger_full
    return ledger_full(books).select("book_id", "split_guid", "invoice_guid", "tx_guid", "post_date", "code",
                                     "value")


def closing_balances_stream(spark: SparkSession, path: str) -> DataFrame:
    return closing_balances(_maintained(spark, path, "closing_balances_stream"))


def vat_totals_stream(spark: SparkSession, path: str) -> DataFrame:
    return vat_totals(_maintained(spark, path, "vat_totals_stream"))


def imbalance_alerts_stream(spark: SparkSession, path: str) -> DataFrame:
    books = _maintained(spark, path, "imbalance_alerts_stream")
    tol = F.lit(books.config.imbalance_tolerance).cast("decimal(10,4)")
    return vouchers(books).where(F.abs("balance") > tol).select("book_id", "tx_guid", "post_date", "balance")
