"""Balance sheets, profit-and-loss statements and their summaries per fiscal year.

All period figures come from one account rollup. The ledger is first reduced
to one row per (book, account code, day), which bounds the rows per book by
codes x days, and only that reduced table is joined to the book's fiscal
periods; each period then takes three conditional sums:

* opening: rows before the period starts (balance accounts);
* closing: rows up to the period end, all history (balance accounts);
* movement: rows inside the period, both ends included (result accounts).

A sum is NULL when no row falls in range (the account is absent from the
sparse statements), and 0 in the zero-filled shape the interchange file uses.
Accounts are classified by code only, never by account type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bokslut.operators.ledger import current_periods, ledger_full
from bokslut.sources.tables import Books

AMOUNT = "decimal(38,8)"


def periods(books: Books) -> DataFrame:
    return books.fiscal_years.select("book_id", "year_code", "start_date", "end_date")


def fiscal_periods(books: Books) -> DataFrame:
    """Each book's periods labelled by end year and checked for consistency.

    A book is valid when it has exactly one current (0) and one previous (-1)
    period, each starting no later than it ends, the previous ending before the
    current starts.
    """
    raw = books.fiscal_years
    two = F.col("year_code").isin(0, -1)
    per_book = raw.groupBy("book_id").agg(
        F.count(F.when(F.col("year_code") == 0, 1)).alias("n0"),
        F.count(F.when(F.col("year_code") == -1, 1)).alias("n1"),
        F.min(F.when(F.col("year_code") == 0, F.col("start_date"))).alias("s0"),
        F.min(F.when(F.col("year_code") == -1, F.col("end_date"))).alias("e1"),
        F.min(F.when(two, (F.col("start_date") <= F.col("end_date")).cast("int"))).alias("ordered"))
    valid = ((F.col("n0") == 1) & (F.col("n1") == 1)
             & (F.col("ordered") == 1) & (F.col("e1") < F.col("s0")))
    return raw.join(per_book.select("book_id", valid.alias("valid")), "book_id").select(
        "book_id", "year_code", "start_date", "end_date",
        F.year("end_date").alias("year_label"), "valid")


def calendar_periods(book_ids: DataFrame, year: int) -> DataFrame:
    """Current (0) and previous (-1) calendar-year periods for each book of ``book_ids``.

    For books whose fiscal year is the calendar year and that have no
    fiscal_years rows of their own.
    """
    years = F.array(F.struct(F.lit(0).alias("year_code"), F.lit(year).alias("y")),
                    F.struct(F.lit(-1).alias("year_code"), F.lit(year - 1).alias("y")))
    return (book_ids.select("book_id").distinct().select("book_id", F.inline(years))
            .select("book_id", F.col("year_code").cast("int"),
                    F.make_date(F.col("y"), F.lit(1), F.lit(1)).alias("start_date"),
                    F.make_date(F.col("y"), F.lit(12), F.lit(31)).alias("end_date")))


def daily_movements(books: Books) -> DataFrame:
    """Ledger sums per (book, code, posting day): the input of every period figure."""
    return books.stored("daily", lambda: ledger_full(books).groupBy("book_id", "code", "post_date").agg(
        F.sum("value").alias("value"), F.count(F.lit(1)).alias("n_rows")))


def account_rollup(books: Books) -> DataFrame:
    """(book_id, year_code, code, start_date, end_date, opening, closing, movement).

    One row per used code and period of its book; NULL sums mean no rows in range.
    """
    def build() -> DataFrame:
        d = daily_movements(books).join(periods(books), "book_id")
        before = F.col("post_date") < F.col("start_date")
        upto = F.col("post_date") <= F.col("end_date")
        inside = F.col("post_date").between(F.col("start_date"), F.col("end_date"))
        return d.groupBy("book_id", "year_code", "code", "start_date", "end_date").agg(
            F.sum(F.when(before, F.col("value"))).cast(AMOUNT).alias("opening"),
            F.sum(F.when(upto, F.col("value"))).cast(AMOUNT).alias("closing"),
            F.sum(F.when(inside, F.col("value"))).cast(AMOUNT).alias("movement"))
    return books.memo("rollup", build)


def _is_balance(books: Books) -> F.Column:
    return F.col("code") < books.config.result_from


def opening_balances(books: Books) -> DataFrame:
    return account_rollup(books).where(_is_balance(books) & F.col("opening").isNotNull()).select(
        "book_id", "year_code", "code", F.col("opening").alias("value"))


def closing_balances(books: Books) -> DataFrame:
    return account_rollup(books).where(_is_balance(books) & F.col("closing").isNotNull()).select(
        "book_id", "year_code", "code", F.col("closing").alias("value"))


def profit_loss(books: Books) -> DataFrame:
    return account_rollup(books).where(~_is_balance(books) & F.col("movement").isNotNull()).select(
        "book_id", "year_code", "code", F.col("movement").alias("value"))


def dense_balances(books: Books) -> DataFrame:
    """Zero-filled IB and UB for every used balance code and RES for every used result code."""
    r = account_rollup(books)
    zero = F.lit(0).cast(AMOUNT)
    bal = r.where(_is_balance(books))
    res = r.where(~_is_balance(books))
    return (bal.select("book_id", F.lit("IB").alias("kind"), "year_code", "code",
                       F.coalesce("opening", zero).alias("value"))
            .unionByName(bal.select("book_id", F.lit("UB").alias("kind"), "year_code", "code",
                                    F.coalesce("closing", zero).alias("value")))
            .unionByName(res.select("book_id", F.lit("RES").alias("kind"), "year_code", "code",
                                    F.coalesce("movement", zero).alias("value"))))


def trial_balance(books: Books) -> DataFrame:
    """Opening, movement and closing per used code and period (opening 0 for result codes)."""
    zero = F.lit(0).cast(AMOUNT)
    r = account_rollup(books)
    opening = F.when(_is_balance(books), F.coalesce("opening", zero)).otherwise(zero)
    movement = F.coalesce("movement", zero)
    return r.select("book_id", "year_code", "code", opening.cast(AMOUNT).alias("opening"),
                    movement.alias("movement"), (opening + movement).cast(AMOUNT).alias("closing"))


def balance_summary(books: Books) -> DataFrame:
    """Closing totals below 2000, from 2000 to 2999, and their sum, per book and period."""
    cfg = books.config
    cb = closing_balances(books)
    sums = cb.groupBy("book_id", "year_code").agg(
        F.sum(F.when(F.col("code") < cfg.first_group_below, F.col("value"))).alias("a"),
        F.sum(F.when(F.col("code") >= cfg.first_group_below, F.col("value"))).alias("e"))
    zero = F.lit(0).cast(AMOUNT)
    a = F.coalesce("a", zero).cast(AMOUNT)
    e = F.coalesce("e", zero).cast(AMOUNT)
    return periods(books).join(sums, ["book_id", "year_code"], "left").select(
        "book_id", "year_code", a.alias("assets"), e.alias("equity_liabilities"),
        (a + e).cast(AMOUNT).alias("computed_result"))


def net_result(books: Books) -> DataFrame:
    """Sum of profit-and-loss movements per book and period; negative means profit."""
    sums = profit_loss(books).groupBy("book_id", "year_code").agg(F.sum("value").alias("v"))
    return periods(books).join(sums, ["book_id", "year_code"], "left").select(
        "book_id", "year_code", F.coalesce("v", F.lit(0)).cast(AMOUNT).alias("value"))


def chart_of_accounts(books: Books) -> DataFrame:
    """One name per used code: the smallest in binary code-point order."""
    return ledger_full(books).groupBy("book_id", "code").agg(F.min("name").alias("name"))


def used_accounts(books: Books) -> DataFrame:
    return ledger_full(books).select("book_id", "code").distinct().withColumn(
        "class", F.when(_is_balance(books), F.lit("balance")).otherwise(F.lit("result")))


def account_monthly_movements(books: Books) -> DataFrame:
    """Movement per book, code and calendar month (labelled by its last day), all history."""
    return daily_movements(books).groupBy("book_id", "code", F.last_day("post_date").alias("month")).agg(
        F.sum("value").cast(AMOUNT).alias("value"), F.sum("n_rows").cast("long").alias("n_rows"))


def account_daily_balances(books: Books) -> DataFrame:
    """Movement and running balance of every used balance account on every day of the current year.

    Earlier postings are added up on the day before the year starts. Each
    account has a row of nothing for every day, so days without postings are there too.
    """
    moves = daily_movements(books).where(_is_balance(books)).join(current_periods(books), "book_id")
    eve = F.date_sub("year0_start", 1)
    calendar = moves.select("book_id", "code", "year0_start", "year0_end").distinct().select(
        "book_id", "code", F.explode(F.sequence("year0_start", "year0_end")).alias("day"), F.lit(0).cast(AMOUNT).alias("value"))
    days = moves.select("book_id", "code", F.greatest("post_date", eve).alias("day"), F.col("value").cast(AMOUNT).alias("value"))
    per_day = days.unionByName(calendar).repartition("book_id", "code").groupBy("book_id", "code", "day").agg(
        F.sum("value").cast(AMOUNT).alias("movement"))
    so_far = Window.partitionBy("book_id", "code").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (per_day.withColumn("balance", F.sum("movement").over(so_far).cast(AMOUNT)).join(current_periods(books), "book_id")
            .where(F.col("day") >= F.col("year0_start")).select("book_id", "code", "day", "movement", "balance"))


def cash_flow(books: Books) -> DataFrame:
    """Where the money on cash and bank accounts came from (above 0) and went, per month and counter account.

    A row without a code holds what a month's transactions leave unexplained, as when
    one of their splits was rejected.
    """
    is_cash = F.col("code").between(*books.config.cash_codes)
    sums = ledger_full(books).groupBy("book_id", "tx_guid", "post_date", "code").agg(F.sum("value").alias("value"))
    touched = F.max(is_cash).over(Window.partitionBy("book_id", "tx_guid"))
    moved = sums.withColumn("touched", touched).where("touched").withColumn("month", F.last_day("post_date"))
    per_code = moved.groupBy("book_id", "month", "code").agg(F.sum("value").alias("value"))
    rest = per_code.groupBy("book_id", "month").agg(F.sum("value").alias("value")).where("value != 0")
    return per_code.where(~is_cash).select("book_id", "month", "code", (-F.col("value")).cast(AMOUNT).alias("value")).unionByName(
        rest.select("book_id", "month", F.lit(None).cast("long").alias("code"), F.col("value").cast(AMOUNT)))


def net_result_percentiles(books: Books, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of net results across books, per year.

    ``percentile_approx`` merges per-partition sketches, so no book set is
    gathered in one place; accuracy 10000 bounds the rank error by 1/10000 of n.
    """
    nr = net_result(books).withColumn("v", F.col("value").cast("double"))
    return nr.groupBy("year_code").agg(
        F.count(F.lit(1)).alias("n_books"),
        F.percentile_approx("v", 0.1, accuracy).alias("p10"),
        F.percentile_approx("v", 0.5, accuracy).alias("p50"),
        F.percentile_approx("v", 0.9, accuracy).alias("p90"))
