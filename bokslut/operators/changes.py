"""What changed between two loads of the same books."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bokslut.operators.statements import AMOUNT, dense_balances, periods
from bokslut.sources.tables import Books


def closed_year_changes(earlier: Books, later: Books, loaded_on: dt.date) -> DataFrame:
    """Opening, closing and result figures of years closed by ``loaded_on``, the earlier load's day, that differ.

    A figure that a load lacks is 0 there. Late entries, corrected postings and
    changed account codes all show up; postings that cancel out do not.
    """
    zero = F.lit(0).cast(AMOUNT)

    def figures(books: Books, before: bool) -> DataFrame:
        value = F.col("value")
        return dense_balances(books).select("book_id", "kind", "year_code", "code", (value if before else zero).alias("before"),
                                            (zero if before else value).alias("after"))

    both = figures(earlier, True).unionByName(figures(later, False)).groupBy("book_id", "kind", "year_code", "code").agg(
        F.sum("before").cast(AMOUNT).alias("value_before"), F.sum("after").cast(AMOUNT).alias("value_after"))
    closed = periods(later).where(F.col("end_date") < F.lit(loaded_on)).select("book_id", "year_code")
    return both.where("value_before != value_after").join(closed, ["book_id", "year_code"]).select(
        "book_id", "kind", "year_code", "code", "value_before", "value_after",
        (F.col("value_after") - F.col("value_before")).cast(AMOUNT).alias("change"))
