"""Customers, vendors and invoices of the current year: the interchange-file objects.

Dimension 8 lists customers, 9 vendors and 10 invoices (customer invoices
and vendor bills). An invoice whose owner is neither a customer nor a vendor
gets no object, though voucher lines still name it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bokslut.operators.ledger import current_year_full
from bokslut.operators.numbering import number_rows
from bokslut.sources.tables import Books


def invoice_objects(books: Books) -> DataFrame:
    """Distinct (invoice_id, customer_id, vendor_id) of current-year rows with an invoice id."""
    return books.memo("invoice_objects", lambda: current_year_full(books)
                      .where(F.col("invoice_id").isNotNull())
                      .select("book_id", "invoice_id", "customer_id", "vendor_id").distinct())


def customer_invoices(books: Books) -> DataFrame:
    return invoice_objects(books).where(F.col("customer_id").isNotNull()).select(
        "book_id", "invoice_id", "customer_id")


def vendor_bills(books: Books) -> DataFrame:
    return invoice_objects(books).where(F.col("vendor_id").isNotNull()).select(
        "book_id", "invoice_id", "vendor_id")


def unowned_invoices(books: Books) -> DataFrame:
    """Current-year invoice ids whose owner resolves to no customer or vendor."""
    return invoice_objects(books).where(
        F.col("customer_id").isNull() & F.col("vendor_id").isNull()).select("book_id", "invoice_id")


def customer_objects(books: Books) -> DataFrame:
    return (current_year_full(books)
            .where(F.col("customer_id").isNotNull() & F.col("customer_name").isNotNull())
            .select("book_id", "customer_id", "customer_name").distinct())


def vendor_objects(books: Books) -> DataFrame:
    return (current_year_full(books)
            .where(F.col("vendor_id").isNotNull() & F.col("vendor_name").isNotNull())
            .select("book_id", "vendor_id", "vendor_name").distinct())


def dimension_objects(books: Books) -> DataFrame:
    """Ordered object list: customers, vendors, customer invoices, vendor bills.

    Within each group by object id then label, in binary code-point order;
    identical (kind, id, label) rows appear once.
    """
    def build() -> DataFrame:
        def group(df: DataFrame, rank: int, kind: str, dim: int, id_col: str, label: F.Column) -> DataFrame:
            return df.select("book_id", F.lit(rank).alias("_rank"), F.lit(kind).alias("kind"),
                             F.lit(dim).alias("dim"), F.col(id_col).alias("object_id"),
                             label.alias("label"))
        # Object labels of the interchange file (Swedish): customer, vendor,
        # customer invoice, vendor invoice.
        parts = [
            group(customer_objects(books), 1, "customer", 8, "customer_id",
                  F.concat(F.lit("Kund: "), F.col("customer_name"))),
            group(vendor_objects(books), 2, "vendor", 9, "vendor_id",
                  F.concat(F.lit("Leverantör: "), F.col("vendor_name"))),
            group(customer_invoices(books), 3, "customer_invoice", 10, "invoice_id",
                  F.concat(F.lit("Kundfaktura: #"), F.col("invoice_id"))),
            group(vendor_bills(books), 4, "vendor_bill", 10, "invoice_id",
                  F.concat(F.lit("Leverantörsfaktura: #"), F.col("invoice_id"))),
        ]
        objs = parts[0]
        for p in parts[1:]:
            objs = objs.unionByName(p)
        objs = objs.distinct()
        numbered = number_rows(objs, ["book_id"], ["_rank", "object_id", "label"], "position")
        return numbered.select("book_id", "position", "kind", "dim", "object_id", "label")
    return books.memo("dimension_objects", build)
