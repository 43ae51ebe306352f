"""Text cleaning and quoting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def strip_line_feeds(c: Column) -> Column:
    """Delete every line feed; nothing is put in its place and '\\r' stays."""
    return F.replace(c, F.lit("\n"), F.lit(""))


def strip_line_feeds_in(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.withColumns({c: strip_line_feeds(F.col(c)) for c in columns})


def sie_quote(c: Column) -> Column:
    """Text wrapped in double quotes for an interchange-file field.

    A '"' inside is written as '\\"'; NULL is written as an empty field.
    """
    return F.concat(F.lit('"'), F.replace(F.coalesce(c, F.lit("")), F.lit('"'), F.lit('\\"')), F.lit('"'))
