"""VAT return, receivables, payment times, cash flow, account tree and unusual vouchers on made-up books."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

import pytest

from bokslut.plans import jobs
from tests.golden import CODES, TRANSACTIONS, golden_rows, write_tables

SETTLED = [("t20", "", "2024-02-12 10:00:00", "Moms", [("a2611", 25000, None), ("a2641", -7500, None), ("a2650", -17500, None)])]
PART_PAID = [("t21", "", "2024-11-30 10:00:00", "Faktura 2", [("a1510", 9000, "L3"), ("a3000", -9000, None)]),
             ("t22", "", "2024-12-05 10:00:00", "Delbetalning", [("a1510", -4000, "L3"), ("a1930", 4000, None)])]


@pytest.fixture(scope="module")
def path(spark, tmp_path_factory):
    invoices = golden_rows()["invoices"] + [("i3", "g", "F3", "2024-11-30", "2024-11-30", "", True, 2, "c1", "t21", "L3", "a1510")]
    accounts = golden_rows()["accounts"] + [("a2650", "g", "Moms", "LIABILITY", "cur", "2650", None, "", False, False)]
    a = golden_rows(transactions=TRANSACTIONS + SETTLED + PART_PAID, invoices=invoices, accounts=accounts)
    b = golden_rows("h", transactions=[("u1", "", "2024-03-01 10:00:00", "Hyra", [("a5410", 100, None), ("a1930", -100, None)]),
                                       ("u2", "", "2024-03-02 10:00:00", "Hyra", [("a5410", 300, None), ("a1930", -300, None)])])
    return write_tables(spark, {k: a[k] + b[k] for k in a}, os.path.join(str(tmp_path_factory.mktemp("money")), "tables"))


def test_vat_return_leaves_settlements_out(spark, path):
    assert [tuple(r) for r in jobs.vat_return(spark, path).collect()] == [("g", dt.date(2024, 3, 31), D(250), D(75), D(175))]


def test_receivables_and_payment_times(spark, path):
    r = jobs.aged_receivables(spark, path).collect()
    assert [tuple(x) for x in r] == [("g", "c1", "K1", "Åkeri AB", D(0), D(50), D(0), D(0), D(50), 1)]  # 31 days old
    assert [tuple(x) for x in jobs.payment_times(spark, path).collect()] == [("g", "c1", 1, 40.0, 40.0, 40)]


def test_cash_flow_adds_up_to_the_movement_of_cash(spark, path):
    rows = {(r.book_id, r.month.isoformat(), r.code): r.value for r in jobs.cash_flow(spark, path).collect()}
    assert rows["g", "2024-02-29", 1510] == D(1250) and rows["h", "2024-03-31", 5410] == D(-4)
    assert rows["g", "2024-12-31", None] == D(-10)  # a rejected split
    movements = jobs.account_monthly_movements(spark, path).where("code = 1930").collect()
    for m in movements:
        assert m.value == sum(v for (book, month, _), v in rows.items() if (book, month) == (m.book_id, m.month.isoformat()))


def test_unusual_vouchers_are_those_of_one_book(spark, path):
    rows = jobs.unusual_vouchers(spark, path).collect()
    assert {(r.tx_guid, r.pattern, r.n_same, r.amount) for r in rows if r.book_id == "h"} == {
        ("u1", "1930- 5410+", 2, D(1)), ("u2", "1930- 5410+", 2, D(3))}
    assert {r.pattern for r in rows if r.tx_guid == "t3"} == {"1510+ 2611- 3000-"}


def test_tree_of_accounts_with_a_circle_and_a_lost_parent(spark, scratch):
    parents = {1510: "a1930", 1930: "top", 2081: "a2440", 2440: "a2081", 2611: "a2081", 3000: "gone"}
    accounts = [(f"a{c}", "g", name, "ASSET", "cur", str(c), parents.get(c), "", False, False) for c, name in CODES.items()]
    accounts.append(("top", "g", "Root", "ROOT", "cur", "", None, "", False, True))
    got = {r.guid: (r.own_balance, r.total_balance, r.n_below) for r in jobs.account_tree_balances(
        spark, write_tables(spark, golden_rows(accounts=accounts), scratch)).collect()}
    assert got["top"] == (D(0), D(26140), 2) and got["a1930"] == (D(26140), D(26140), 1)
    assert got["a2081"] == (D(-25000), D(-25625), 2) and got["a2440"] == (D(-375), D(-25625), 2)
    assert got["a3000"] == (D(-1000), D(-1000), 0)
