"""Gapless row numbers 1..n per group, without putting a whole group in one task.

A ``row_number()`` window partitioned by book sends each book to a single
task; one large book would then hold up the whole job. ``number_by_steps``
numbers rows within smaller steps (a book's days) and adds what earlier steps
hold. ``number_rows`` is for orders without such steps: rows are
range-partitioned and sorted, written once with their partition and their
position in it, and each partition's rows get the number of rows before it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bokslut.session import work_root


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_by_steps(df: DataFrame, by: list[str], step: str, order: list[str | Column], name: str,
                    size: str | None = None, before: str | None = None) -> DataFrame:
    """Add ``name`` = 1..n within each ``by`` group, ascending by ``step``, then ``order``.

    With ``size`` and ``before``, the sum of the column ``size`` over all earlier
    rows of the group is added as ``before``. ``order`` must be total within a
    step. Nothing depends on how rows are partitioned.
    """
    within = Window.partitionBy(*by, step).orderBy(*[_as_col(o) for o in order])
    earlier = Window.partitionBy(*by).orderBy(step).rowsBetween(Window.unboundedPreceding, -1)
    previous = within.rowsBetween(Window.unboundedPreceding, -1)
    amount = F.col(size) if size else F.lit(0)

    def so_far(value: Column) -> Column:
        return F.coalesce(value, F.lit(0))

    steps = df.groupBy(*by, step).agg(F.count(F.lit(1)).alias("_rows"), F.sum(amount).alias("_size")).select(
        *by, step, so_far(F.sum("_rows").over(earlier)).alias("_rows"), so_far(F.sum("_size").over(earlier)).alias("_size"))
    numbered = df.withColumn("_row", F.row_number().over(within)).withColumn("_own", so_far(F.sum(amount).over(previous)))
    out = numbered.join(steps, [*by, step]).withColumn(name, (F.col("_rows") + F.col("_row")).cast("long"))
    if before:
        out = out.withColumn(before, (F.col("_size") + F.col("_own")).cast("long"))
    return out.drop("_rows", "_size", "_row", "_own")


def number_rows(df: DataFrame, by: list[str], order: list[str | Column], name: str) -> DataFrame:
    """Add ``name`` = 1..n within each ``by`` group, ascending by ``order``.

    ``order`` must be a total order within a group (end it with a unique key).
    The sorted rows are written to the shared work folder: borders of range
    partitions are sampled anew each time they are computed, so counts and rows
    must come from one copy.
    """
    keys = [F.col(c) for c in by] + [_as_col(o) for o in order]
    path = f"{work_root(df.sparkSession)}/bokslut-tables/numbered-{uuid.uuid4().hex}"
    (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
     .withColumn("_pid", F.spark_partition_id())
     .withColumn("_idx", F.monotonically_increasing_id()).write.parquet(path))
    tagged = df.sparkSession.read.parquet(path)
    spans = tagged.groupBy(*by, "_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_idx").alias("_first"))
    earlier = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    out = tagged.join(spans.select(*by, "_pid", "_first", "_offset"), [*by, "_pid"])
    return (out.withColumn(name, (F.col("_offset") + F.col("_idx") - F.col("_first") + 1).cast("long"))
            .drop("_pid", "_idx", "_first", "_offset", "_n"))


def number_small_groups(df: DataFrame, by: list[str], order: list[str | Column], name: str) -> DataFrame:
    """``row_number`` window for groups whose size is bounded by the domain.

    Used for sections such as the chart of accounts of one book (at most one
    row per account code) or the lines of one transaction.
    """
    w = Window.partitionBy(*by).orderBy(*[_as_col(o) for o in order])
    return df.withColumn(name, F.row_number().over(w).cast("long"))
