"""Read interchange files (SIE4) back into tables, as when a company's books are handed on.

A file can be larger than a task can hold, so its lines are read in blocks, and what a
line belongs to is found by counting: every line gets the number of headings, entries
and closing braces up to it, first within its block and then with those of the blocks
before. An entry belongs to the heading with its count, and its place in the voucher is
the difference of the two counts of entries.

A quoted field ends at the next quote that has no backslash before it; within it a
backslash and quote stand for a quote. Nothing else is changed. Lines that do not follow
the layout are reported, and an unreadable heading takes its voucher's entries with it.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bokslut.plans.sie import CP437_UPPER
from bokslut.session import work_root
from bokslut.sinks.releases import Release

log = logging.getLogger(__name__)

QUOTED = r'"([^"\\]*+(?:\\"?+[^"\\]*+)*+)"'  # takes a quote after a backslash, and never gives it back
DIMENSIONS = {"customer_id": 8, "vendor_id": 9, "invoice_id": 10}
OBJECTS = "".join(rf'(?: ?"{dim}" {QUOTED})?' for dim in DIMENSIONS.values())
AMOUNT, DAY, CODE = r"(-?[0-9]+\.[0-9]{2})", "([0-9]{8})", "(-?[0-9]+)"

# Layouts of the lines by their first word. Groups hold the fields.
LAYOUTS = {
    "#VER": rf"^#VER A ([0-9]+) {DAY} {QUOTED}\z",
    "#TRANS": rf"^#TRANS {CODE} \{{{OBJECTS}\}} {AMOUNT} {DAY} {QUOTED}\z",
    "#KONTO": rf"^#KONTO {CODE} {QUOTED}\z",
    "#IB": rf"^#IB {CODE} {CODE} {AMOUNT}\z",
    "#UB": rf"^#UB {CODE} {CODE} {AMOUNT}\z",
    "#RES": rf"^#RES {CODE} {CODE} {AMOUNT}\z",
    "#OBJEKT": rf"^#OBJEKT ([0-9]+) {QUOTED} {QUOTED}\z",
    "#DIM": r"^#DIM ([0-9]+) (.*)\z",
    "{": r"^\{\z",
    "}": r"^\}\z",
    "": r"^\z",
}
DAYS = {"#VER": 2, "#TRANS": 6}  # groups that must be days of the calendar
BALANCES = ["#IB", "#UB", "#RES"]
SECTIONS = ["#KONTO", *BALANCES, "#DIM"]  # the first of them follows the header
COUNTED = {"n_ver": "#VER", "n_trans": "#TRANS", "n_end": "}"}


@dataclass
class Interchange:
    """Tables of the files of many companies, each with ``book_id`` and ``file_line``, the line's number in its file."""

    voucher_lines: DataFrame
    header: DataFrame
    accounts: DataFrame
    balances: DataFrame
    dimensions: DataFrame
    objects: DataFrame
    unreadable: DataFrame


def read_lines(spark: SparkSession, folder: str, encoding: str = "utf-8") -> DataFrame:
    """(book_id, block, at, line) of files in folders named ``book_id=<book>``, as the exports write them.

    Lines end at line feeds only. ``at`` rises within a block of a file.
    """
    files = spark.read.schema("value string, book_id string").option("lineSep", "\n").text(folder)
    line = F.col("value")
    if encoding == "cp437":  # a byte is a character; Latin-1 gives each byte one that can be replaced
        line = F.translate(F.decode(line.cast("binary"), "ISO-8859-1"), bytes(range(128, 256)).decode("latin-1"), CP437_UPPER)
    elif encoding != "utf-8":
        raise ValueError(f"interchange files are in utf-8 or cp437, not {encoding}")
    return files.select("book_id", F.col("_metadata.file_block_start").alias("block"),
                        F.monotonically_increasing_id().alias("at"), line.alias("line"))


def numbered_lines(lines: DataFrame) -> DataFrame:
    """Add ``kind`` (the first word), ``file_line`` and the counts of ``COUNTED`` up to each line, over its whole file."""
    names = ["file_line", *COUNTED]
    marked = lines.withColumn("kind", F.substring_index("line", " ", 1)).withColumns(
        {"file_line": F.lit(1)} | {name: F.expr(f"int(substring_index(line, ' ', 1) = '{kind}')") for name, kind in COUNTED.items()})
    blocks = marked.groupBy("book_id", "block").agg(*[F.sum(n).alias(n) for n in names])
    earlier = Window.partitionBy("book_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("book_id", "block", *[F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"{n}_before") for n in names])
    so_far = Window.partitionBy("book_id", "block").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    return marked.withColumns({n: F.sum(n).over(so_far) for n in names}).join(blocks, ["book_id", "block"]).select(
        "book_id", "line", "kind", *[(F.col(n) + F.col(f"{n}_before")).alias(n) for n in names])


def field(kind: str, group: int) -> Column:
    return F.regexp_extract("line", LAYOUTS[kind], group)


def quoted_field(kind: str, group: int) -> Column:
    return F.replace(field(kind, group), F.lit('\\"'), F.lit('"'))


def day(kind: str) -> Column:
    return F.try_to_date(field(kind, DAYS[kind]), "yyyyMMdd")


def readable() -> Column:
    known = F.lit(False)
    for kind, layout in LAYOUTS.items():
        fits = F.col("line").rlike(layout)
        known = F.when(F.col("kind") == kind, fits & day(kind).isNotNull() if kind in DAYS else fits).otherwise(known)
    return known


def import_documents(lines: DataFrame) -> Interchange:
    """Tables of interchange files, given as lines (see ``read_lines``), one file for each book.

    The header is what stands before the first section, copied as it is. The lines are
    stored once in the shared work folder with what they belong to; every table is then
    a filter of them.
    """
    spark = lines.sparkSession
    path = f"{work_root(spark)}/interchange-{uuid.uuid4().hex}"
    rows = numbered_lines(lines)
    section = F.when(F.col("kind").isin(SECTIONS), F.struct("file_line", "kind"))
    starts = rows.groupBy("book_id").agg(F.min(section).alias("section"))
    # A blank line ends each section; without accounts four more sections are empty, too.
    blanks = F.when(F.col("section.kind") == "#KONTO", 1).otherwise(5)
    in_header = F.coalesce(F.col("file_line") < F.col("section.file_line") - blanks, F.lit(True))
    (rows.join(starts, "book_id").withColumn("kind", F.when(in_header, "header").when(readable(), F.col("kind")).otherwise("unreadable"))
     .drop("section").write.parquet(path))
    rows = spark.read.parquet(path)

    def table(kinds: list[str], **columns: Column) -> DataFrame:
        return rows.where(F.col("kind").isin(kinds)).select("book_id", "file_line", *[c.alias(n) for n, c in columns.items()])

    vouchers = rows.where(F.col("kind") == "#VER").select(
        "book_id", "n_ver", field("#VER", 1).cast("long").alias("ver_no"), day("#VER").alias("ver_date"),
        quoted_field("#VER", 3).alias("description"), F.col("n_trans").alias("trans_before"), F.col("n_end").alias("ends_before"))
    entries = rows.where(F.col("kind") == "#TRANS").join(vouchers, ["book_id", "n_ver"]).where("n_end = ends_before")
    ids = [F.nullif(quoted_field("#TRANS", 2 + i), F.lit("")).alias(name) for i, name in enumerate(DIMENSIONS)]
    part = F.split("line", " ")
    return Interchange(
        voucher_lines=entries.select(
            "book_id", "file_line", "ver_no", (F.col("n_trans") - F.col("trans_before")).alias("line_no"), "ver_date", "description",
            field("#TRANS", 1).cast("long").alias("code"), field("#TRANS", 5).cast("decimal(38,2)").alias("amount"),
            quoted_field("#TRANS", 7).alias("memo"), *ids),
        header=table(["header"], line=F.col("line")),
        accounts=table(["#KONTO"], code=field("#KONTO", 1).cast("long"), name=quoted_field("#KONTO", 2)),
        balances=table(BALANCES, kind=F.expr("substring(kind, 2)"), year_code=part[1].cast("int"), code=part[2].cast("long"),
                       value=part[3].cast("decimal(38,2)")),
        dimensions=table(["#DIM"], dim=field("#DIM", 1).cast("int"), name=field("#DIM", 2)),
        objects=table(["#OBJEKT"], dim=field("#OBJEKT", 1).cast("int"), object_id=quoted_field("#OBJEKT", 2), label=quoted_field("#OBJEKT", 3)),
        unreadable=table(["unreadable"], line=F.col("line")))


def write_import(spark: SparkSession, files: str, out: str, encoding: str = "utf-8") -> Interchange:
    """Import the files below ``files`` and write each table to ``out``, in place of what its books had there."""
    tables = import_documents(read_lines(spark, files, encoding))
    release = Release(tables.header.select("book_id"), out)
    stored = Interchange(**{f.name: release.table(f.name, getattr(tables, f.name)) for f in fields(Interchange)})
    if not stored.unreadable.isEmpty():
        log.warning("some lines could not be read; they are in the table unreadable")
    release.publish()
    return stored
