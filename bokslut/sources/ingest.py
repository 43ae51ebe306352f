"""Ingest raw book tables of many companies into per-book Parquet tables.

Each table is read with its declared schema. Rows sharing an identity
((book_id, guid); (book_id, year_code) for fiscal years; (book_id, line_no)
for header lines) are copies of one record when their content is equal and
a conflict otherwise. Copies are written once; every row of a conflicting
identity goes to a quarantine table with its table name (``<table>_conflicts``).

A load replaces all that was there of its books, in every table and at once when it
is done (see ``bokslut.sinks.releases``), also where a book has no rows left. Other
books stay as they are.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bokslut.schemas import TABLES
from bokslut.session import work_root
from bokslut.sinks.releases import Release
from bokslut.sources.tables import read_table


def ingest_table(release: Release, raw: DataFrame, name: str) -> DataFrame:
    """Ingest one table; returns (table_name, book_id, rows_read, rows_written, repeats, quarantined).

    Rows are moved once by identity, which brings copies and other versions of a record
    together. Each different row is then stored with the number of its copies and of the
    record's versions, and all outputs and counts are read from there.
    """
    schema, key = TABLES[name]
    path = f"{work_root(raw.sparkSession)}/bokslut-tables/ingest-{uuid.uuid4().hex}"
    versions = F.count(F.lit(1)).over(Window.partitionBy(*key))
    identified = reduce(and_, [F.col(k).isNotNull() for k in key])
    (raw.repartition(*key).groupBy(*schema.names).agg(F.count(F.lit(1)).alias("_copies"))
     .withColumn("_versions", F.when(identified, versions).otherwise(0)).write.parquet(path, compression="zstd"))
    rows = raw.sparkSession.read.parquet(path)
    clean, conflict = F.col("_versions") == 1, F.col("_versions") > 1
    copies = F.explode(F.sequence(F.lit(1), F.col("_copies")))
    release.table_by_book(f"{name}.parquet", rows.where(clean).select(*schema.names), key)
    release.table(f"{name}_conflicts", rows.where(conflict).select(*schema.names, copies.alias("_copy")).drop("_copy").withColumn("table_name", F.lit(name)))

    def total(value: Column, where: Column) -> Column:
        return F.sum(F.when(where, value).otherwise(0))

    stats = rows.groupBy("book_id").agg(F.sum("_copies").alias("rows_read"), total(F.lit(1), clean).alias("rows_written"),
                                        total(F.col("_copies"), conflict).alias("quarantined"))
    return stats.select(
        F.lit(name).alias("table_name"), "book_id", "rows_read", "rows_written",
        (F.col("rows_read") - F.col("quarantined") - F.col("rows_written")).alias("repeats"),
        "quarantined")


def ingest_books(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Ingest all eight raw tables from ``source`` into ``out``; returns the per-book counts."""
    raw = {name: read_table(spark, source, name) for name in TABLES}
    ids = None
    for table in raw.values():
        ids = table.select("book_id") if ids is None else ids.unionByName(table.select("book_id"))
    release, result = Release(ids, out), None
    for name in TABLES:
        stats = ingest_table(release, raw[name], name)
        result = stats if result is None else result.unionByName(stats)
    release.publish()
    return result
