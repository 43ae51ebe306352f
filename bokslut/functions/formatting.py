"""Rendering amounts and dates for files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def money(c: Column) -> Column:
    """Amount with two decimals, rounded half-even, '.' as point, no grouping.

    Decimal rendering never yields '-0.00': -0.001 gives '0.00'.
    """
    return F.bround(c, 2).cast("decimal(38,2)").cast("string")


def yyyymmdd(d: Column) -> Column:
    return F.date_format(d, "yyyyMMdd")


def iso_day(d: Column) -> Column:
    return F.date_format(d, "yyyy-MM-dd")
