"""Gaps and repeats in the numbers that companies give their transactions.

A number is a series (such as 'F2024-') followed by digits. Within a book, fiscal
year and series each number should be used once, and none be left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bokslut.functions.parsing import posting_day
from bokslut.operators.statements import periods
from bokslut.sources.tables import Books

SERIES = ["book_id", "year_code", "series"]
STRETCH = 65536  # numbers that one window looks at


def numbered_transactions(books: Books) -> DataFrame:
    """Transactions of the reported years whose number ends in digits (18 at most), parted into series and number."""
    digits = F.regexp_extract("num", r"([0-9]+)\z", 1)
    t = books.txns.select("book_id", "guid", "num", posting_day(F.col("post_date")).alias("day"), digits.alias("digits"))
    t = t.where(F.length("digits").between(1, 18)).join(periods(books), "book_id").where(
        F.col("day").between(F.col("start_date"), F.col("end_date")))
    return t.select("book_id", "year_code", "guid", "num",
                    F.expr("left(num, length(num) - length(digits))").alias("series"), F.col("digits").cast("long").alias("number"))


def voucher_number_gaps(books: Books) -> DataFrame:
    """Transactions whose number is used ``n_same`` times, or follows ``missing_before`` unused ones.

    The next lower number in use is looked for within a stretch of numbers, and
    for the first of a stretch in the stretches before, so a long series is
    shared between tasks.
    """
    rows = numbered_transactions(books)
    used = rows.groupBy(*SERIES, "number").agg(F.count("*").alias("n_same")).withColumn(
        "stretch", F.floor(F.col("number") / STRETCH))
    last = used.groupBy(*SERIES, "stretch").agg(F.max("number").alias("last"))
    last = last.select(*SERIES, "stretch", F.lag("last").over(Window.partitionBy(*SERIES).orderBy("stretch")).alias("last_before"))
    lower = F.coalesce(F.lag("number").over(Window.partitionBy(*SERIES, "stretch").orderBy("number")), "last_before")
    found = used.join(last, [*SERIES, "stretch"]).select(
        *SERIES, "number", "n_same", F.coalesce(F.col("number") - lower - 1, F.lit(0)).alias("missing_before"))
    return rows.join(found.where("n_same > 1 OR missing_before > 0"), [*SERIES, "number"]).select(
        "book_id", "year_code", "guid", "num", "series", "number", "n_same", "missing_before")
