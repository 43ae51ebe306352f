"""Balances of accounts with all their sub-accounts, as a tree of accounts shows them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bokslut.functions.parsing import posting_day, split_value
from bokslut.operators.ledger import current_periods
from bokslut.operators.statements import AMOUNT
from bokslut.session import work_root
from bokslut.sources.tables import Books


def accounts_below(books: Books) -> DataFrame:
    """(book_id, above, below) for every account and each one under it, over any number of steps.

    Each round joins the paths found so far with each other, so their length doubles.
    An account is never below itself, also where parents form a circle.
    """
    spark = books.accounts.sparkSession
    root = f"{work_root(spark)}/bokslut-tables/account-tree-{uuid.uuid4().hex}"
    guids = books.accounts.select("book_id", F.col("guid").alias("above"))
    paths = books.accounts.select("book_id", F.col("parent_guid").alias("above"), F.col("guid").alias("below")).join(
        guids, ["book_id", "above"], "left_semi")
    known, step = -1, 0
    while True:
        paths.distinct().write.parquet(f"{root}/{step}")
        paths = spark.read.parquet(f"{root}/{step}")
        n = paths.count()
        if n == known:
            return paths.where("above != below")
        known, step = n, step + 1
        further = paths.select("book_id", F.col("above").alias("middle"), "below")
        paths = paths.unionByName(paths.withColumnRenamed("below", "middle").join(further, ["book_id", "middle"]).drop("middle"))


def account_tree_balances(books: Books) -> DataFrame:
    """Each account's own balance at the end of the current year, and that of it and all accounts below it.

    All postings count as the books hold them, whatever the account's code; only splits
    without a transaction or a valid amount are left out.
    """
    days = books.txns.select("book_id", F.col("guid").alias("tx_guid"), posting_day(F.col("post_date")).alias("day"))
    posted = books.splits.select("book_id", "tx_guid", F.col("account_guid").alias("guid"),
                                 split_value(F.col("value_num"), F.col("quantity_denom")).alias("value"))
    until = posted.join(days, ["book_id", "tx_guid"]).join(current_periods(books), "book_id").where("day <= year0_end")
    sums = until.groupBy("book_id", "guid").agg(F.sum("value").cast(AMOUNT).alias("own"))
    zero = F.lit(0).cast(AMOUNT)
    own = books.accounts.select("book_id", "guid").join(current_periods(books).select("book_id"), "book_id").join(
        sums, ["book_id", "guid"], "left").select("book_id", "guid", F.coalesce("own", zero).alias("own_balance"))
    below = accounts_below(books).join(own.withColumnRenamed("guid", "below"), ["book_id", "below"]).groupBy(
        "book_id", F.col("above").alias("guid")).agg(F.sum("own_balance").alias("others"), F.count("*").alias("n_below"))
    return own.join(below, ["book_id", "guid"], "left").select(
        "book_id", "guid", "own_balance", (F.col("own_balance") + F.coalesce("others", zero)).cast(AMOUNT).alias("total_balance"),
        F.coalesce("n_below", F.lit(0)).alias("n_below"))
