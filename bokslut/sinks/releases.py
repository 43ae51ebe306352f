"""Runs that replace the outputs of their books in one step, and the list of current outputs.

A run writes into folders of its own, ``<out>/<name>/run=<run>``, where nobody looks
yet. When everything is there, it appends its outputs to the list ``<out>/current``
as a single file. From then on the run's books have these outputs and no earlier
ones, also where the run has none for a book; other books keep theirs. A run that
stops before that changes nothing, and starting it again gives the same outputs.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from bokslut.sinks.files import FILE_KEYS, read_files, write_files

# One row per file, or per table and book. A row without a run's path says that the
# book was in the run and has no such output.
OUTPUTS = ("version long, run string, book_id string, file string, year_label int, year_code int, path string, "
           "n_lines long, n_bytes long, sha256 string")

ROWS_IN_FILE = 1_000_000  # of a table with a folder for each book


def has_releases(spark: SparkSession, out: str) -> bool:
    try:
        spark.read.schema(OUTPUTS).parquet(f"{out}/current")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def all_outputs(spark: SparkSession, out: str) -> DataFrame:
    """Every row of the list, of earlier runs too; empty where no run has finished."""
    if has_releases(spark, out):
        return spark.read.schema(OUTPUTS).parquet(f"{out}/current")
    return spark.createDataFrame([], OUTPUTS)


def latest_version(spark: SparkSession, out: str) -> int:
    return all_outputs(spark, out).agg(F.max("version")).first()[0] or 0


def current_outputs(spark: SparkSession, out: str, version: int | None = None) -> DataFrame:
    """What each book has now, or had after an earlier ``version`` of the list."""
    rows = all_outputs(spark, out)
    if version is not None:
        rows = rows.where(F.col("version") <= version)
    latest = F.max(F.struct("version", "run")).over(Window.partitionBy("book_id", "file"))
    return rows.withColumn("_latest", latest).where(
        (F.col("_latest.run") == F.col("run")) & F.col("path").isNotNull()).drop("_latest")


def read_current(spark: SparkSession, out: str, name: str, schema: StructType) -> DataFrame:
    """A table that runs wrote, with the rows that are current for each book."""
    current = current_outputs(spark, out).where(F.col("file") == name).select("run", "book_id").distinct()
    rows = spark.read.schema(StructType([*schema.fields, StructField("run", StringType())])).parquet(f"{out}/{name}")
    return rows.join(current, ["run", "book_id"], "left_semi").drop("run")


class Release:
    """The outputs of one run over ``books`` (a table with ``book_id``)."""

    def __init__(self, books: DataFrame, out: str):
        self.spark, self.out, self.run = books.sparkSession, out.rstrip("/"), f"r{uuid.uuid4().hex}"
        self.names: list[str] = []
        self.listings: list[DataFrame] = []
        path = f"{self.folder('listings')}/books"
        books.select("book_id").distinct().write.parquet(path)
        self.books = self.spark.read.parquet(path)

    def folder(self, name: str) -> str:
        return f"{self.out}/{name}/run={self.run}"

    def files(self, name: str, lines: DataFrame, files: DataFrame, order: list[str | Column], suffix: str, header: str = "",
              encoding: str = "utf-8") -> DataFrame:
        """Write one file for each row of ``files`` (see ``write_files``); returns what was written."""
        written = write_files(lines, files, order, self.folder(name), f"{self.out}/parts/{self.run}-{name}",
                              f"{self.folder('listings')}/{name}", suffix, header, encoding)
        self.names.append(name)
        self.listings.append(written.withColumn("file", F.lit(name)))
        return written

    def read_csv(self, name: str, columns: list[str], options: dict[str, str]) -> DataFrame:
        return read_files(self.spark, f"{self.out}/{name}", self.run, "csv", columns, options)

    def table(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a table that has a ``book_id``; returns it as written."""
        rows.write.parquet(self.folder(name))
        self._list_table(name)
        return self.spark.read.schema(rows.schema).parquet(self.folder(name))

    def table_by_book(self, name: str, rows: DataFrame, key: list[str]) -> None:
        """Write a table with a folder for each book.

        Opening a file takes longer than writing a small book into it, so books are dealt
        to a fixed number of tasks, however small the table. A large book is dealt to
        several by its ``key``. The number of files of each book is sent to all tasks.
        """
        tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        sizes = rows.groupBy("book_id").agg(F.ceil(F.count(F.lit(1)) / ROWS_IN_FILE).alias("_files"))
        (rows.join(F.broadcast(sizes), "book_id").withColumn("_file", F.pmod(F.xxhash64(*key), F.col("_files")))
         .repartition(tasks, "book_id", "_file").drop("_files", "_file").write.partitionBy("book_id").parquet(self.folder(name)))
        self._list_table(name)

    def _list_table(self, name: str) -> None:
        self.names.append(name)
        self.listings.append(self.books.select("book_id", F.lit(name).alias("file"), F.lit(self.folder(name)).alias("path")))

    def written(self) -> DataFrame:
        """The files and tables of this run, as they are listed."""
        rows = self.books.select("book_id", F.explode(F.array(*map(F.lit, self.names))).alias("file"))
        for listing in self.listings:
            rows = rows.unionByName(listing, allowMissingColumns=True)
        for column in [*FILE_KEYS[1:], "path", "n_lines", "n_bytes", "sha256"]:
            if column not in rows.columns:
                rows = rows.withColumn(column, F.lit(None))
        return rows

    def publish(self) -> None:
        """Make all of it current at once."""
        version = latest_version(self.spark, self.out) + 1
        rows = self.written().withColumns({"version": F.lit(version), "run": F.lit(self.run)})
        columns = [field.split() for field in OUTPUTS.split(", ")]
        (rows.select(*[F.col(name).cast(kind).alias(name) for name, kind in columns]).repartition(1)
         .write.mode("append").parquet(f"{self.out}/current"))
