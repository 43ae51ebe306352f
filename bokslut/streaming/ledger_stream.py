"""The ledger, maintained from streams of transactions and splits.

Transactions and splits arrive in any order, late and repeated; accounts,
invoices, parties and fiscal periods are static. A transaction's ledger rows
depend only on its own transaction row, its splits and the static tables, so
each micro-batch:

1. stores the arrived rows under ``<state>/arrivals/batch_id=<n>``, by table
   and part (overwritten if the batch is replayed). A book is in one of a fixed
   number of parts, so the number of files does not grow with that of the books;
2. recomputes the ledger rows of every transaction the batch touched, from its
   own rows and those that earlier batches stored of these transactions, into
   ``<state>/ledger/batch_id=<n>``, and records the touched keys in
   ``<state>/touched/batch_id=<n>``.

The current ledger takes, per transaction, the rows of the latest batch that
touched it. No watermark is set, so no row is dropped for lateness; a split
arriving before its transaction joins it when the transaction comes; repeats
are removed by key. The checkpoint makes a restart resume after the last
committed batch, and a replayed batch rewrites its own folders, so rows are
neither lost nor counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bokslut.operators.ledger import ledger_full
from bokslut.schemas import SPLITS, TXNS
from bokslut.sources.tables import SPLIT_COLUMNS, TXN_COLUMNS, Books, books_from_raw

PARTS = 16  # of the stored arrivals; a batch reads back only those that hold its books

# Arrivals are moved, sorted and stored with the columns that reports use.
TXN_ROW, SPLIT_ROW = [StructType([schema[c] for c in columns]) for schema, columns in ((TXNS, TXN_COLUMNS), (SPLITS, SPLIT_COLUMNS))]


def arrivals(txns: DataFrame, splits: DataFrame) -> DataFrame:
    """One stream of tagged arrivals, so both tables advance in the same micro-batches."""
    t_struct, s_struct = F.struct(*TXN_COLUMNS), F.struct(*SPLIT_COLUMNS)
    return (txns.select(F.lit("txn").alias("kind"), t_struct.alias("t"), F.lit(None).cast(SPLIT_ROW).alias("s"))
            .unionByName(splits.select(F.lit("split").alias("kind"), F.lit(None).cast(TXN_ROW).alias("t"),
                                       s_struct.alias("s"))))


class LedgerState:
    """Folders of one maintained ledger below ``state``."""

    def __init__(self, state: str):
        self.state = state.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.state}/{name}"

    def _arrived(self, spark: SparkSession, kind: str) -> DataFrame:
        """Stored rows of one table, with ``batch_id`` and ``part``."""
        name, schema = {"txn": ("t", TXN_ROW), "split": ("s", SPLIT_ROW)}[kind]
        stored = f"{name} {schema.simpleString()}, batch_id long, kind string, part int"
        return spark.read.schema(stored).parquet(self.path("arrivals")).where(F.col("kind") == kind).select(f"{name}.*", "batch_id", "part")

    def process(self, batch: DataFrame, batch_id: int, static_raw: dict[str, DataFrame], config) -> None:
        spark = batch.sparkSession
        part = F.pmod(F.hash(F.coalesce("t.book_id", "s.book_id")), F.lit(PARTS)).alias("part")
        (batch.select("*", part).write.mode("overwrite").partitionBy("kind", "part")
         .parquet(f"{self.path('arrivals')}/batch_id={batch_id}"))
        t, s = self._arrived(spark, "txn"), self._arrived(spark, "split")
        txns, splits = [df.where(F.col("batch_id") == batch_id) for df in (t, s)]
        (txns.select("book_id", F.col("guid").alias("tx_guid"), "part").unionByName(splits.select("book_id", "tx_guid", "part"))
         .distinct().write.mode("overwrite").parquet(f"{self.path('touched')}/batch_id={batch_id}"))
        if batch_id > 0:
            touched = spark.read.parquet(f"{self.path('touched')}/batch_id={batch_id}")
            parts = [r.part for r in touched.select("part").distinct().collect()]
            touched = touched.select("book_id", "tx_guid")
            earlier = (F.col("batch_id") < batch_id) & F.col("part").isin(parts)
            txns = txns.unionByName(t.where(earlier).join(touched.withColumnRenamed("tx_guid", "guid"), ["book_id", "guid"], "left_semi"))
            splits = splits.unionByName(s.where(earlier).join(touched, ["book_id", "tx_guid"], "left_semi"))
        rows = ledger_full(books_from_raw(dict(static_raw, txns=txns, splits=splits), config))
        rows.write.mode("overwrite").parquet(f"{self.path('ledger')}/batch_id={batch_id}")

    def current_ledger(self, spark: SparkSession) -> DataFrame:
        """Ledger rows of each transaction from the latest batch that touched it."""
        touched, rows = [spark.read.parquet(self.path(name)) for name in ("touched", "ledger")]
        if touched.agg(F.max("batch_id")).first()[0] == 0:
            return rows.drop("batch_id")
        latest = touched.groupBy("book_id", "tx_guid").agg(F.max("batch_id").alias("batch_id"))
        return rows.join(latest, ["book_id", "tx_guid", "batch_id"], "left_semi").drop("batch_id")


def run(spark: SparkSession, txns: DataFrame, splits: DataFrame, static: Books, state: str,
        available_now: bool = True, timeout_s: float | None = None) -> LedgerState:
    """Run the maintained-ledger stream; with ``available_now`` it stops once input is consumed."""
    ls = LedgerState(state)
    static_raw = {
        "accounts": static.accounts, "invoices": static.invoices, "customers": static.customers,
        "book_vendors": static.vendors, "fiscal_years": static.fiscal_years, "book_headers": static.headers,
    }
    writer = (arrivals(txns, splits).writeStream
              .foreachBatch(lambda df, i: ls.process(df, i, static_raw, static.config))
              .option("checkpointLocation", ls.path("_checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination(timeout_s)
    return ls


def maintained_books(spark: SparkSession, ls: LedgerState, static: Books) -> Books:
    """Books whose ledger is the maintained one; every ledger report can run on it."""
    books = Books(txns=static.txns, splits=static.splits, accounts=static.accounts, invoices=static.invoices,
                  customers=static.customers, vendors=static.vendors, fiscal_years=static.fiscal_years,
                  headers=static.headers, config=static.config)
    books.use("ledger", ls.current_ledger(spark))
    return books
