"""SIE4 interchange document as ordered lines per book.

Each section is a DataFrame of (book_id, position, line); the document is
their union with a section number and blank separators, numbered 1..n per
book. Nothing is concatenated into one string: a book's document stays a
distributed table of lines until a writer puts it into files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bokslut.functions.formatting import money, yyyymmdd
from bokslut.functions.text import sie_quote
from bokslut.operators.numbering import number_small_groups
from bokslut.operators.objects import dimension_objects
from bokslut.operators.statements import chart_of_accounts, dense_balances
from bokslut.operators.vouchers import numbered_voucher_lines, voucher_lines, voucher_numbers
from bokslut.sources.tables import Books

# The three dimensions of the interchange file: 8 customer, 9 vendor, 10 invoice
# (names in Swedish, as the format's users expect them).
DIMENSION_LINES = ["#DIM 8 Kund", "#DIM 9 Leverantör", "#DIM 10 Faktura"]

# Characters code page 437 can represent: ASCII and its 128 upper characters,
# taken from Python's own codec.
CP437_UPPER = bytes(range(128, 256)).decode("cp437")
CP437_CHARS = "".join(chr(i) for i in range(128)) + CP437_UPPER


def _lines(df: DataFrame, line: Column) -> DataFrame:
    return df.select("book_id", "position", line.alias("line"))


# Sections whose size per book is bounded by the chart of accounts (or the
# header): numbered together by one window per (book, section).
HEADER, ACCOUNTS, OPENING, CLOSING, RESULTS = 0, 1, 2, 3, 4


def small_sections(books: Books) -> DataFrame:
    """(book_id, section, position, line) of the header, #KONTO, #IB, #UB and #RES lines.

    Each section orders by (k1, k2): header by line number; accounts by code;
    balances and results year 0 first, then year -1, each by code.
    """
    def build() -> DataFrame:
        header = books.headers.select("book_id", F.lit(HEADER).alias("section"), F.col("line_no").cast("long").alias("k1"),
                                      F.lit(0).cast("long").alias("k2"), "line")
        coa = chart_of_accounts(books).select(
            "book_id", F.lit(ACCOUNTS).alias("section"), F.col("code").alias("k1"), F.lit(0).cast("long").alias("k2"),
            F.concat(F.lit("#KONTO "), F.col("code").cast("string"), F.lit(" "), sie_quote(F.col("name"))).alias("line"))
        dense = dense_balances(books)
        section = (F.when(F.col("kind") == "IB", F.lit(OPENING)).when(F.col("kind") == "UB", F.lit(CLOSING))
                   .otherwise(F.lit(RESULTS)))
        bal = dense.select("book_id", section.alias("section"), (-F.col("year_code")).cast("long").alias("k1"),
                           F.col("code").alias("k2"),
                           F.concat_ws(" ", F.concat(F.lit("#"), F.col("kind")), F.col("year_code").cast("string"),
                                       F.col("code").cast("string"), money(F.col("value"))).alias("line"))
        rows = header.unionByName(coa).unionByName(bal)
        return number_small_groups(rows, ["book_id", "section"], ["k1", "k2"], "position").select(
            "book_id", "section", "position", "line")
    return books.memo("small_sections", build)


def _section(books: Books, section: int) -> DataFrame:
    return small_sections(books).where(F.col("section") == section).select("book_id", "position", "line")


def sie_accounts(books: Books) -> DataFrame:
    """'#KONTO <code> "<name>"' per used code, by ascending code."""
    return _section(books, ACCOUNTS)


def sie_opening(books: Books) -> DataFrame:
    return _section(books, OPENING)


def sie_closing(books: Books) -> DataFrame:
    return _section(books, CLOSING)


def sie_results(books: Books) -> DataFrame:
    return _section(books, RESULTS)


def sie_dimensions(books: Books) -> DataFrame:
    """The three fixed dimension lines for every book of the fiscal periods."""
    dims = F.array(*[F.struct(F.lit(i + 1).cast("long").alias("position"), F.lit(t).alias("line"))
                     for i, t in enumerate(DIMENSION_LINES)])
    return (books.fiscal_years.select("book_id").distinct()
            .select("book_id", F.inline(dims)))


def sie_objects(books: Books) -> DataFrame:
    objs = dimension_objects(books)
    return _lines(objs, F.concat(F.lit("#OBJEKT "), F.col("dim").cast("string"), F.lit(" "),
                                 sie_quote(F.col("object_id")), F.lit(" "), sie_quote(F.col("label"))))


def _object_pair(dim: str, c: Column) -> Column:
    return F.when(c != "", F.concat(F.lit(f'"{dim}" '), sie_quote(c)))


def transaction_line(code: Column, customer_id: Column, vendor_id: Column, invoice_id: Column,
                     value: Column, day: Column, memo: Column) -> Column:
    """'#TRANS <code> {<objects>} <amount> <YYYYMMDD> "<memo>"'."""
    objects = F.concat_ws(" ", _object_pair("8", customer_id), _object_pair("9", vendor_id),
                          _object_pair("10", invoice_id))
    return F.concat(F.lit("#TRANS "), code.cast("string"), F.lit(" {"), objects, F.lit("} "),
                    money(value), F.lit(" "), yyyymmdd(day), F.lit(" "), sie_quote(memo))


def sie_transactions(books: Books) -> DataFrame:
    vl = voucher_lines(books)
    return vl.select("book_id", "ver_no", "line_no", transaction_line(
        F.col("code"), F.col("customer_id"), F.col("vendor_id"), F.col("invoice_id"),
        F.col("value"), F.col("post_date"), F.col("memo")).alias("line"))


def sie_vouchers(books: Books) -> DataFrame:
    """'#VER A <n> <YYYYMMDD> "<description>"', '{', the #TRANS lines, '}' per voucher.

    Positions follow from the book-wide line index g of each #TRANS line:
    voucher v starts at 3(v-1) + (first g of v), a #TRANS line sits at
    3(v-1) + g + 2 and the closing brace at 3(v-1) + (last g of v) + 3. No
    further sort of the book is needed.
    """
    def build() -> DataFrame:
        vl = numbered_voucher_lines(books)
        base = 3 * (F.col("ver_no") - 1)
        trans = vl.select("book_id", (base + F.col("book_line") + 2).alias("position"), transaction_line(
            F.col("code"), F.col("customer_id"), F.col("vendor_id"), F.col("invoice_id"),
            F.col("value"), F.col("post_date"), F.col("memo")).alias("line"))
        span = vl.groupBy("book_id", "ver_no").agg(F.min("book_line").alias("first"),
                                                  F.max("book_line").alias("last"))
        v = voucher_numbers(books).join(span, ["book_id", "ver_no"])
        heading = F.concat(F.lit("#VER A "), F.col("ver_no").cast("string"), F.lit(" "),
                           yyyymmdd(F.col("post_date")), F.lit(" "), sie_quote(F.col("description")))
        blocks = v.select("book_id", F.inline(F.array(
            F.struct((base + F.col("first")).alias("position"), heading.alias("line")),
            F.struct((base + F.col("first") + 1).alias("position"), F.lit("{").alias("line")),
            F.struct((base + F.col("last") + 3).alias("position"), F.lit("}").alias("line")))))
        return blocks.unionByName(trans).select("book_id", F.col("position").cast("long"), "line")
    return books.memo("sie_vouchers", build)


def header_books(books: Books) -> DataFrame:
    return books.headers.select("book_id").distinct()


def books_without_header(books: Books) -> DataFrame:
    """Books of the fiscal periods that have no header lines."""
    return books.fiscal_years.select("book_id").distinct().join(header_books(books), "book_id", "left_anti")


def sie_document(books: Books) -> DataFrame:
    """(book_id, line_no, line): the whole interchange document of every book with a header.

    Sections in order: header, accounts, opening, closing and result balances,
    dimensions, objects, vouchers; a blank line follows each of the first
    seven, even an empty one. A line's number is the size of the earlier
    sections (plus their blank lines) and its position in its own section.
    """
    def build() -> DataFrame:
        n_fixed = 7
        lines = small_sections(books)
        for i, s in [(5, sie_dimensions(books)), (6, sie_objects(books)), (7, sie_vouchers(books))]:
            lines = lines.unionByName(s.select("book_id", F.lit(i).alias("section"), "position", "line"))
        lines = lines.join(header_books(books), "book_id", "left_semi")
        sizes = lines.where(F.col("section") < n_fixed).groupBy("book_id", "section").agg(
            F.count(F.lit(1)).alias("n"))
        grid = header_books(books).select(
            "book_id", F.explode(F.sequence(F.lit(0), F.lit(n_fixed))).alias("section"))
        sizes = grid.join(sizes, ["book_id", "section"], "left").withColumn(
            "n", F.coalesce(F.col("n"), F.lit(0)))
        earlier = Window.partitionBy("book_id").orderBy("section").rowsBetween(Window.unboundedPreceding, -1)
        offsets = sizes.withColumn("offset", F.coalesce(F.sum(F.col("n") + 1).over(earlier), F.lit(0)))
        blanks = offsets.where(F.col("section") < n_fixed).select(
            "book_id", (F.col("offset") + F.col("n") + 1).alias("line_no"), F.lit("").alias("line"))
        body = lines.join(offsets.select("book_id", "section", "offset"), ["book_id", "section"]).select(
            "book_id", (F.col("offset") + F.col("position")).alias("line_no"), "line")
        return body.unionByName(blanks).select("book_id", F.col("line_no").cast("long"), "line")
    return books.memo("sie_document", build)


def cp437_encodable(line: Column) -> Column:
    """True when every character of the line exists in code page 437."""
    return F.length(F.translate(line, CP437_CHARS, "")) == 0


def sie_cp437_failures(books: Books) -> DataFrame:
    """Document lines holding a character code page 437 cannot represent."""
    return sie_document(books).where(~cp437_encodable(F.col("line")))
