"""Header files, calendar periods and the SQLite book reader."""

from __future__ import annotations

import datetime as dt
import os
import sqlite3

from bokslut.operators.statements import calendar_periods


def test_calendar_periods(spark):
    books = spark.createDataFrame([("a",), ("b",), ("a",)], "book_id string")
    got = sorted(tuple(r) for r in calendar_periods(books, 2024).collect())
    assert got[0] == ("a", -1, dt.date(2023, 1, 1), dt.date(2023, 12, 31))
    assert len(got) == 4
