"""What customers owe and how long they take to pay, from the lots that tie payments to invoices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bokslut.functions.text import strip_line_feeds
from bokslut.operators.ledger import current_periods, ledger_full
from bokslut.operators.statements import AMOUNT
from bokslut.sources.tables import Books


def customer_lots(books: Books) -> DataFrame:
    """Customers' invoices with what is open of their lot, and the first and last day it was posted to.

    A split counts once, however many invoices it matches. Invoices whose lot has no
    split in the ledger are absent.
    """
    splits = (ledger_full(books).where(F.col("lot_guid").isNotNull())
              .groupBy("book_id", "lot_guid", "split_guid").agg(F.first("value").alias("value"), F.first("post_date").alias("day")))
    lots = splits.groupBy("book_id", "lot_guid").agg(
        F.sum("value").cast(AMOUNT).alias("open_amount"), F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    invoices = books.invoices.select("book_id", F.col("post_lot").alias("lot_guid"), F.col("owner_guid").alias("customer_guid"))
    customers = books.customers.select("book_id", F.col("guid").alias("customer_guid"), strip_line_feeds(F.col("id")).alias("customer_id"),
                                       strip_line_feeds(F.col("name")).alias("customer_name"))
    return invoices.join(lots, ["book_id", "lot_guid"]).join(customers, ["book_id", "customer_guid"])


def aged_receivables(books: Books) -> DataFrame:
    """What each customer owes at the end of the current year, by days since the invoice was posted."""
    age = F.datediff("year0_end", "first_day")
    open_ones = customer_lots(books).where("open_amount != 0").join(current_periods(books), "book_id").withColumn("age", age)

    def owed(which: Column) -> Column:
        return F.sum(F.when(which, F.col("open_amount")).otherwise(F.lit(0).cast(AMOUNT))).cast(AMOUNT)

    days = F.col("age")
    return open_ones.groupBy("book_id", "customer_guid", "customer_id", "customer_name").agg(
        owed(days <= 30).alias("days_0_30"), owed(days.between(31, 60)).alias("days_31_60"), owed(days.between(61, 90)).alias("days_61_90"),
        owed(days > 90).alias("days_over_90"), F.sum("open_amount").cast(AMOUNT).alias("total"), F.count("*").alias("n_invoices"))


def payment_times(books: Books) -> DataFrame:
    """Days from the posting of an invoice to its last payment, over each customer's settled invoices."""
    settled = customer_lots(books).where("open_amount = 0").withColumn("days", F.datediff("last_day", "first_day"))
    return settled.groupBy("book_id", "customer_guid").agg(
        F.count("*").alias("n_invoices"), F.avg("days").alias("mean_days"), F.median("days").alias("median_days"), F.max("days").alias("max_days"))
