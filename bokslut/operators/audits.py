"""Audit and analysis tables over the raw books and the ledger.

These checks explain why reports look the way they do: accounts whose type
contradicts their code class, codes shared by several accounts, invoice ids
that collide, transactions that do not balance before any row is rejected,
splits pointing nowhere, entries made after their period closed, and so on.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bokslut.functions.parsing import ISO_PATTERN, code_number, posting_day, split_value
from bokslut.operators.journal import invoice_matches
from bokslut.operators.ledger import checked_journal, keep_journal, ledger_full, rejected_rows
from bokslut.operators.objects import unowned_invoices
from bokslut.operators.statements import AMOUNT, periods
from bokslut.operators.vouchers import imbalanced_vouchers, voucher_rows, vouchers
from bokslut.session import work_root
from bokslut.sources.tables import Books

# Account types whose accounts belong to the profit-and-loss statement.
RESULT_TYPES = ["INCOME", "EXPENSE"]


def account_class_conflicts(books: Books) -> DataFrame:
    """Accounts whose declared type disagrees with the class their code gives."""
    cfg = books.config
    a = books.accounts.withColumn("code_num", code_number(F.col("code"))).where(F.col("code_num").isNotNull())
    type_class = F.when(F.col("account_type").isin(RESULT_TYPES), "result").otherwise("balance")
    code_class = F.when(F.col("code_num") < cfg.result_from, "balance").otherwise("result")
    return (a.select("book_id", "guid", "code_num", "account_type", type_class.alias("type_class"),
                     code_class.alias("code_class"))
            .where(F.col("type_class") != F.col("code_class")))


def duplicate_account_codes(books: Books) -> DataFrame:
    """Account numbers held by two or more accounts of a book, used or not."""
    a = books.accounts.withColumn("code_num", code_number(F.col("code"))).where(F.col("code_num").isNotNull())
    return (a.groupBy("book_id", "code_num")
            .agg(F.count(F.lit(1)).alias("n_accounts"), F.min("name").alias("min_name"),
                 F.max("name").alias("max_name"))
            .where(F.col("n_accounts") >= 2))


def invoice_id_collisions(books: Books) -> DataFrame:
    """Invoice ids shared by several invoices of one book (drafts included)."""
    return (books.invoices.where(F.col("id").isNotNull())
            .groupBy("book_id", "id")
            .agg(F.count(F.lit(1)).alias("n_invoices"), F.countDistinct("owner_guid").alias("n_owners"))
            .where(F.col("n_invoices") >= 2))


def raw_imbalances(books: Books) -> DataFrame:
    """Transactions whose raw splits do not sum to zero, before any row is rejected.

    Splits with a zero divisor are left out of the sum and counted.
    """
    s = books.splits.join(books.txns.select("book_id", F.col("guid").alias("tx_guid")),
                          ["book_id", "tx_guid"], "left_semi")
    zero_div = F.col("quantity_denom") == 0
    return (s.groupBy("book_id", F.col("tx_guid").alias("txn_guid"))
            .agg(F.coalesce(F.sum(split_value(F.col("value_num"), F.col("quantity_denom"))),
                            F.lit(0)).cast(AMOUNT).alias("imbalance"),
                 F.count(F.when(zero_div, 1)).alias("n_zero_divisor"))
            .where((F.col("imbalance") != 0) | (F.col("n_zero_divisor") > 0)))


def header_period_conflicts(books: Books) -> DataFrame:
    """'#RAR' header lines whose dates differ from the book's fiscal period (or that have none)."""
    rar = r"^#RAR (-?[0-9]+) ([0-9]{8}) ([0-9]{8})$"
    text = F.regexp_replace(F.col("line"), "\r$", "")
    h = books.headers.withColumn("_t", text).where(F.col("_t").rlike(rar)).select(
        "book_id", "line_no", "line",
        F.regexp_extract("_t", rar, 1).try_cast("int").alias("year_code"),
        F.try_to_date(F.regexp_extract("_t", rar, 2), "yyyyMMdd").alias("header_start"),
        F.try_to_date(F.regexp_extract("_t", rar, 3), "yyyyMMdd").alias("header_end"))
    j = h.join(periods(books), ["book_id", "year_code"], "left")
    same = F.col("header_start").eqNullSafe(F.col("start_date")) & F.col("header_end").eqNullSafe(F.col("end_date"))
    return j.where(F.col("start_date").isNull() | ~same).select(
        "book_id", "line_no", "line", "year_code", "header_start", "header_end", "start_date", "end_date")


def orphan_splits(books: Books) -> DataFrame:
    """Splits whose transaction or account does not exist in the same book."""
    t = books.txns.select("book_id", F.col("guid").alias("tx_guid"), F.lit(True).alias("_t"))
    a = books.accounts.select("book_id", F.col("guid").alias("account_guid"), F.lit(True).alias("_a"))
    s = books.splits.select("book_id", F.col("guid").alias("split_guid"), "tx_guid", "account_guid")
    j = s.join(t, ["book_id", "tx_guid"], "left").join(a, ["book_id", "account_guid"], "left")
    reason = (F.when(F.col("_t").isNull(), F.lit("no_transaction"))
              .when(F.col("_a").isNull(), F.lit("no_account")))
    return j.select("book_id", "split_guid", reason.alias("reason")).where(F.col("reason").isNotNull())


def backdated_entries(books: Books) -> DataFrame:
    """Transactions entered after the end of the fiscal period they are posted into."""
    enter = F.col("enter_date")
    t = books.txns.select(
        "book_id", "guid", posting_day(F.col("post_date")).alias("post_day"),
        F.when(enter.rlike(ISO_PATTERN), F.try_to_date(F.substring(enter, 1, 10), "yyyy-MM-dd")).alias("enter_day"))
    t = t.where(F.col("post_day").isNotNull() & F.col("enter_day").isNotNull())
    j = t.join(periods(books), "book_id").where(
        F.col("post_day").between(F.col("start_date"), F.col("end_date"))
        & (F.col("enter_day") > F.col("end_date")))
    return j.select("book_id", "guid", "year_code", "post_day", "enter_day",
                    F.datediff("enter_day", "end_date").alias("days_late"))


def multi_match_splits(books: Books) -> DataFrame:
    """Splits matching two or more invoices, whose amount therefore counts more than once."""
    return (invoice_matches(books).where(F.col("split_guid").isNotNull())
            .groupBy("book_id", "split_guid", "txn_guid")
            .agg(F.countDistinct("invoice_guid").alias("n_invoices"))
            .where(F.col("n_invoices") >= 2))


def open_invoices(books: Books) -> DataFrame:
    """Invoices whose lot does not net to zero in the ledger: outstanding items.

    Each ledger split counts once, however many invoices it matches.
    """
    splits = (ledger_full(books).where(F.col("lot_guid").isNotNull())
              .select("book_id", "split_guid", "lot_guid", "value").dropDuplicates(["book_id", "split_guid"]))
    lots = splits.groupBy("book_id", "lot_guid").agg(F.sum("value").cast(AMOUNT).alias("open_amount"),
                                                     F.count(F.lit(1)).alias("n_splits"))
    inv = books.invoices.where(F.col("post_lot").isNotNull()).select(
        "book_id", F.col("guid").alias("invoice_guid"), F.col("id").alias("invoice_id"), "owner_guid",
        F.col("post_lot").alias("lot_guid"))
    return inv.join(lots, ["book_id", "lot_guid"]).where(F.col("open_amount") != 0).select(
        "book_id", "invoice_guid", "invoice_id", "owner_guid", "open_amount", "n_splits")


def _party_amounts(books: Books, id_col: str) -> DataFrame:
    led = ledger_full(books).where(F.col(id_col).isNotNull() & (F.col("code") >= books.config.result_from))
    daily = led.groupBy("book_id", id_col, "invoice_id", "post_date").agg(F.sum("value").alias("value"))
    j = daily.join(periods(books), "book_id").where(
        F.col("post_date").between(F.col("start_date"), F.col("end_date")))
    return j.groupBy("book_id", "year_code", id_col).agg(
        F.sum("value").cast(AMOUNT).alias("value"), F.countDistinct("invoice_id").alias("n_invoices"))


def customer_sales(books: Books) -> DataFrame:
    """Profit-and-loss amounts tagged with each customer per book and fiscal year (sales negative)."""
    return _party_amounts(books, "customer_id")


def vendor_purchases(books: Books) -> DataFrame:
    """Profit-and-loss amounts tagged with each vendor per book and fiscal year (costs positive)."""
    return _party_amounts(books, "vendor_id")


def unusual_vouchers(books: Books) -> DataFrame:
    """Vouchers that combine accounts, in debit and credit, as no other company does.

    ``pattern`` lists a voucher's accounts with the sign of their sum. Vouchers are
    counted per book and pattern first, so a pattern that all companies use is no burden.
    """
    splits = voucher_rows(books).groupBy("book_id", "tx_guid", "split_guid").agg(F.first("code").alias("code"), F.first("value").alias("value"))
    sums = splits.groupBy("book_id", "tx_guid", "code").agg(F.sum("value").cast(AMOUNT).alias("value"))
    sides = F.array_sort(F.collect_list(F.when(F.col("value") != 0, F.struct("code", F.when(F.col("value") > 0, "+").otherwise("-").alias("side")))))
    found = sums.groupBy("book_id", "tx_guid").agg(
        sides.alias("sides"), F.coalesce(F.sum(F.when(F.col("value") > 0, F.col("value"))), F.lit(0)).cast(AMOUNT).alias("amount")).select(
        "book_id", "tx_guid", "amount", F.array_join(F.transform("sides", lambda s: F.concat(s["code"].cast("string"), s["side"])), " ").alias("pattern"))
    per_book = found.groupBy("book_id", "pattern").agg(F.count("*").alias("n_same"))
    own = per_book.groupBy("pattern").agg(F.count("*").alias("n_books"), F.first("book_id").alias("book_id"), F.first("n_same").alias("n_same"))
    return found.join(own.where("n_books = 1").drop("n_books"), ["book_id", "pattern"]).select("book_id", "tx_guid", "pattern", "n_same", "amount")


def settlement_groups(books: Books) -> DataFrame:
    """Connected groups of transactions linked through shared invoice lots.

    Every transaction points to the smallest guid it knows of: each round it
    takes the smallest one its lots' transactions point to, and then follows
    that one's own pointer. Pointers so reach twice as far each round, and long
    chains need few of them. Rounds go on until nothing changes; each is written
    to the shared work folder, which keeps its plan short. A hot lot is combined
    before the shuffle, never gathered. The smallest guid names the group.
    """
    spark = books.txns.sparkSession
    root = f"{work_root(spark)}/bokslut-tables/settlement-{uuid.uuid4().hex}"

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    edges = kept(books.splits.where(F.col("lot_guid").isNotNull())
                 .select("book_id", F.col("tx_guid").alias("txn_guid"), "lot_guid")
                 .join(books.txns.select("book_id", F.col("guid").alias("txn_guid")), ["book_id", "txn_guid"],
                       "left_semi").distinct(), "edges")
    labels = kept(edges.select("book_id", "txn_guid", F.col("txn_guid").alias("label")).distinct(), "0")
    step, changed = 0, True
    while changed:
        step += 1
        lots = edges.join(labels, ["book_id", "txn_guid"]).groupBy("book_id", "lot_guid").agg(F.min("label").alias("least"))
        near = edges.join(lots, ["book_id", "lot_guid"]).groupBy("book_id", "txn_guid").agg(F.min("least").alias("least"))
        # What a transaction points to learns of the smaller guid too, so that both ends of a chain move.
        told = labels.join(near, ["book_id", "txn_guid"]).select("book_id", F.col("label").alias("txn_guid"), "least")
        hooked = kept(near.unionByName(told).groupBy("book_id", "txn_guid").agg(F.min("least").alias("label")), f"{step}-near")
        ahead = hooked.select("book_id", F.col("txn_guid").alias("label"), F.col("label").alias("next"))
        new = kept(hooked.join(ahead, ["book_id", "label"]).select("book_id", "txn_guid", F.col("next").alias("label")), f"{step}")
        changed = not new.join(labels, ["book_id", "txn_guid", "label"], "left_anti").isEmpty()
        labels = new
    sizes = labels.groupBy("book_id", "label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, ["book_id", "label"]).select(
        "book_id", "txn_guid", F.col("label").alias("group_guid"), "group_size")


def book_audit_summary(books: Books, cp437_failures: DataFrame | None = None) -> DataFrame:
    """One audit line per book: row counts, imbalances, unowned invoices, header and encoding status."""
    from bokslut.plans.sie import sie_cp437_failures

    def counted(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("book_id").agg(F.count(F.lit(1)).alias(name))

    keep_journal(books)
    fails = cp437_failures if cp437_failures is not None else sie_cp437_failures(books)
    out = books.fiscal_years.select("book_id").distinct()
    names = []
    for df, name in [(checked_journal(books), "journal_rows"), (rejected_rows(books), "rejected_rows"),
                     (ledger_full(books), "ledger_rows"), (vouchers(books), "vouchers"),
                     (imbalanced_vouchers(books), "imbalanced_vouchers"),
                     (unowned_invoices(books), "unowned_invoices")]:
        out = out.join(counted(df, name), "book_id", "left")
        names.append(name)
    hdr = books.headers.select("book_id").distinct().withColumn("has_header", F.lit(True))
    bad = fails.select("book_id").distinct().withColumn("_bad", F.lit(True))
    out = out.join(hdr, "book_id", "left").join(bad, "book_id", "left")
    has_header = F.coalesce(F.col("has_header"), F.lit(False))
    return out.select("book_id", *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names],
                      has_header.alias("has_header"),
                      (has_header & F.col("_bad").isNull()).alias("cp437_ok"))
