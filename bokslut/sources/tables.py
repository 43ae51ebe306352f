"""Read the raw book tables of many companies with declared schemas.

Each table is read from ``<path>/<name>.parquet``: a file, a folder of files, or
the loads that :mod:`bokslut.sources.ingest` wrote there.
Repeated transaction and split rows (copies sharing their identity columns)
are kept once.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from typing import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bokslut.config import DEFAULT_CONFIG, LedgerConfig
from bokslut.schemas import TABLES
from bokslut.session import work_root
from bokslut.sinks.releases import has_releases, read_current


def read_table(spark: SparkSession, path: str, name: str,
               books: Iterable[str] | None = None) -> DataFrame:
    """One raw table with its declared schema, optionally limited to some books.

    Of ingested tables, each book's latest load is read. The book filter is a
    plain predicate on ``book_id`` so that it reaches the Parquet scan
    (row-group skipping, or partition pruning on ingested tables).
    """
    schema, _ = TABLES[name]
    path = path.rstrip("/")
    if has_releases(spark, path):
        df = read_current(spark, path, f"{name}.parquet", schema)
    else:
        df = spark.read.schema(schema).parquet(f"{path}/{name}.parquet")
    if books is not None:
        df = df.where(F.col("book_id").isin(list(books)))
    return df


@dataclass
class Books:
    """The raw tables of a set of books, with repeated rows removed."""

    txns: DataFrame
    splits: DataFrame
    accounts: DataFrame
    invoices: DataFrame
    customers: DataFrame
    vendors: DataFrame
    fiscal_years: DataFrame
    headers: DataFrame
    config: LedgerConfig = field(default=DEFAULT_CONFIG)
    # The rows of transactions and splits as read, copies included, for matching: it
    # needs few of their columns and removes copies itself.
    txn_rows: DataFrame | None = None
    split_rows: DataFrame | None = None
    # When true, the ledger is written once as a Parquet table in the shared
    # work folder (``spark.checkpoint.dir``) before the reports that read it
    # many times. This cuts its lineage, so later sorts and range samples do not
    # recompute the joins, and a lost executor costs only a re-read.
    materialize: bool = False
    _cache: dict = field(default_factory=dict, repr=False)

    def memo(self, key: str, build):
        """Build a derived DataFrame once per Books object (same plan, reused)."""
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    def stored(self, key: str, build):
        """Like :meth:`memo`, but written to and read back from the work folder
        when ``materialize`` is set."""
        def make() -> DataFrame:
            df = build()
            if not self.materialize:
                return df
            path = f"{work_root(df.sparkSession)}/bokslut-tables/{key}-{uuid.uuid4().hex}"
            df.write.parquet(path, compression="zstd")  # guids hardly shrink under the default
            return df.sparkSession.read.parquet(path)
        return self.memo(key, make)

    def use(self, key: str, df: DataFrame) -> None:
        """Serve a derived table (such as the ledger) from an already written copy."""
        self._cache[key] = df


# Columns of transactions and splits that the reports use. Copies of a row
# are removed with a plain DISTINCT over exactly these columns, so every report
# branch shares one de-duplicated table (and its shuffle) per run.
TXN_COLUMNS = ["book_id", "guid", "num", "post_date", "enter_date", "description"]
SPLIT_COLUMNS = ["book_id", "guid", "tx_guid", "account_guid", "lot_guid", "memo", "value_num",
                 "quantity_denom"]


def books_from_raw(raw: dict[str, DataFrame], config: LedgerConfig = DEFAULT_CONFIG,
                   materialize: bool = False) -> Books:
    """Books from raw DataFrames keyed by table name (already typed).

    Transactions and splits may arrive more than once; a repeated row is an
    exact copy, so DISTINCT removes it. Transactions are hash-partitioned on
    (book_id, guid) and splits on (book_id, tx_guid) while doing so, which is
    also the key of their join. Every other table holds each identity once.
    """
    txns = raw["txns"].select(*TXN_COLUMNS).repartition("book_id", "guid").distinct()
    splits = raw["splits"].select(*SPLIT_COLUMNS).repartition("book_id", "tx_guid").distinct()
    return Books(
        txns=txns,
        splits=splits,
        accounts=raw["accounts"],
        invoices=raw["invoices"],
        customers=raw["customers"],
        vendors=raw["book_vendors"],
        fiscal_years=raw["fiscal_years"],
        headers=raw["book_headers"],
        config=config,
        txn_rows=raw["txns"],
        split_rows=raw["splits"],
        materialize=materialize,
    )


def read_raw(spark: SparkSession, path: str, books: Iterable[str] | None = None) -> dict[str, DataFrame]:
    """All eight raw tables, as read (no copies removed)."""
    wanted = list(books) if books is not None else None
    return {name: read_table(spark, path, name, wanted) for name in TABLES}


def read_books(spark: SparkSession, path: str, books: Iterable[str] | None = None,
               config: LedgerConfig = DEFAULT_CONFIG, materialize: bool = False) -> Books:
    """Read and de-duplicate the book tables under ``path``."""
    return books_from_raw(read_raw(spark, path, books), config, materialize)
