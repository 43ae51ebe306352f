"""Daily balances, number gaps, document checks and changes of closed years, on the hand-made book."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

from pyspark.sql import functions as F

from bokslut.operators import statements
from bokslut.operators.changes import closed_year_changes
from bokslut.operators.number_series import STRETCH, voucher_number_gaps
from bokslut.plans import jobs
from bokslut.plans.sie_check import interchange_check
from bokslut.sources.tables import read_books
from tests.conftest import data_dir
from tests.golden import TRANSACTIONS, golden_rows, write_tables


def _books(spark, scratch, name="tables", **changes):
    return read_books(spark, write_tables(spark, golden_rows(**changes), os.path.join(scratch, name)))


def test_document_check_finds_the_one_imbalance(spark, scratch):
    assert [tuple(r) for r in interchange_check(_books(spark, scratch)).collect()] == [("g", "voucher", "5", D("0.00"), D("-10.00"))]
    unnamed = [t if t[0] != "t3" else (*t[:3], None, t[4]) for t in TRANSACTIONS]  # forms no voucher
    rows = interchange_check(_books(spark, scratch, "unnamed", transactions=unnamed)).collect()
    assert {(r.rule, r.subject) for r in rows} == {
        ("voucher", "4"), ("closing", "1510"), ("closing", "2611"), ("result", "3000")}
    assert interchange_check(_books(spark, scratch, "bare", headers=[])).count() == 0


def test_daily_balances_of_the_hand_made_book(spark, scratch):
    books = _books(spark, scratch)
    got = {(r.code, r.day.isoformat()): (r.movement, r.balance) for r in statements.account_daily_balances(books).collect()}
    assert len(got) == 6 * 366
    assert [got[1930, f"2024-{d}"][1] for d in ("02-09", "02-10", "12-31")] == [D(24900), D(26150), D(26140)]
    assert got[1930, "2024-01-01"] == (D(0), D(24900))


def test_daily_balances_start_and_end_at_the_statements(spark):
    path = data_dir("sf0.01")
    daily = jobs.account_daily_balances(spark, path)
    ends = daily.groupBy("book_id", "code").agg(F.min_by(F.col("balance") - F.col("movement"), "day").alias("first"),
                                                F.max_by("balance", "day").alias("last")).collect()
    opening, closing = ({(r.book_id, r.code): r.value for r in job(spark, path).where("year_code = 0").collect()}
                        for job in (jobs.opening_balances, jobs.closing_balances))
    assert ends and all(r.first == opening.get((r.book_id, r.code), 0) and r["last"] == closing.get((r.book_id, r.code), 0)
                        for r in ends)


def test_gaps_and_repeats_of_numbers(spark, scratch):
    def made(nums, day="2024-03-01 10:59:00"):
        return [(f"{day[:4]}-{i}", num, day, "x", []) for i, num in enumerate(nums)]

    far = STRETCH * 3 + 1
    nums = ["1", "2", "002", "5", "F2024-017", "F2024-18", "F2024-0020", "f2024-25", "no digits", "", "5 ", "9" * 19,
            "Z1", f"Z{far}", f"Z{far + 1}"]
    rows = voucher_number_gaps(_books(spark, scratch, transactions=(
        made(nums) + made(["4", "7"], "2023-03-01 10:59:00") + made(["9"], "2025-03-01 10:59:00") + made(["9"], "2024-02-31 10:59:00")))).collect()
    assert sorted((r.year_code, r.num, r.series, r.number, r.n_same, r.missing_before) for r in rows) == [
        (-1, "7", "", 7, 1, 2), (0, "002", "", 2, 2, 0), (0, "2", "", 2, 2, 0), (0, "5", "", 5, 1, 2),
        (0, "F2024-0020", "F2024-", 20, 1, 1), (0, f"Z{far}", "Z", far, 1, far - 2)]


def test_changes_of_closed_years(spark, scratch):
    before = _books(spark, scratch, "before")
    assert closed_year_changes(before, _books(spark, scratch, "same"), dt.date(2025, 6, 1)).count() == 0
    late = [("t0", "", "2022-05-01 10:59:00", "Late", [("a1930", 700, None), ("a6570", -700, None)]),
            ("t10", "", "2024-05-01 10:59:00", "Still open year", [("a1930", 1, None), ("a6570", -1, None)]),
            ("t11", "", "2023-05-01 10:59:00", "Cancels out", [("a2611", 5, None), ("a2611", -5, None)])]
    after = _books(spark, scratch, "after", transactions=TRANSACTIONS + late)
    got = {tuple(r)[1:] for r in closed_year_changes(before, after, dt.date(2024, 7, 1)).collect()}
    assert got == {("IB", -1, 1930, D(25000), D(25007), D(7)), ("UB", -1, 1930, D(24900), D(24907), D(7))}
