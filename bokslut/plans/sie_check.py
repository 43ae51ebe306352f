"""Check that the sections of each book's interchange document agree with each other.

The sections come from different sums (balances from the whole history, vouchers
from the current year's described transactions), and each amount is rounded on its
own when it is printed. Whoever reads the document can only add up what is printed,
so that is what is compared here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bokslut.operators.statements import dense_balances
from bokslut.operators.vouchers import voucher_lines
from bokslut.plans.sie import header_books
from bokslut.sources.tables import Books

PRINTED = "decimal(38,2)"


def printed(value: Column) -> Column:
    return F.bround(value, 2).cast(PRINTED)


def interchange_check(books: Books) -> DataFrame:
    """(book_id, rule, subject, expected, found) for each rule a book's document breaks.

    ``voucher``: the lines of a voucher sum to 0. ``closing``: an account's closing
    balance is its opening one plus its voucher lines. ``result``: an account's result
    is the sum of its voucher lines. ``opening``: an account opens with the balance it
    closed the previous year with.
    """
    lines = voucher_lines(books).select("book_id", "ver_no", "code", printed(F.col("value")).alias("amount"))
    zero = F.lit(0).cast(PRINTED)
    vouchers = lines.groupBy("book_id", "ver_no").agg(F.sum("amount").alias("found")).select(
        "book_id", F.lit("voucher").alias("rule"), F.col("ver_no").cast("string").alias("subject"), zero.alias("expected"), "found")

    def figure(kind: str, year_code: int) -> Column:
        return F.max(F.when((F.col("kind") == kind) & (F.col("year_code") == year_code), printed(F.col("value"))))

    posted = lines.groupBy("book_id", "code").agg(F.sum("amount").alias("posted"))
    accounts = dense_balances(books).groupBy("book_id", "code").agg(
        figure("IB", 0).alias("opening"), figure("UB", 0).alias("closing"), figure("RES", 0).alias("result"),
        figure("UB", -1).alias("last_closing")).join(posted, ["book_id", "code"], "left").fillna(0, ["posted"])
    rules = [("closing", F.col("opening") + F.col("posted"), "closing"), ("result", F.col("posted"), "result"),
             ("opening", F.col("last_closing"), "opening")]
    checks = accounts.select("book_id", F.col("code").cast("string").alias("subject"), F.inline(F.array(*[
        F.struct(F.lit(rule).alias("rule"), expected.cast(PRINTED).alias("expected"), F.col(found).alias("found"))
        for rule, expected, found in rules])))
    return (vouchers.unionByName(checks).where("expected != found").join(header_books(books), "book_id", "left_semi")
            .select("book_id", "rule", "subject", F.col("expected").cast(PRINTED), F.col("found").cast(PRINTED)))
