"""Ingest keeps copies once and quarantines conflicts; numbering ignores partitioning."""

from __future__ import annotations

import glob
import os
from types import SimpleNamespace

import pytest

from pyspark.sql import functions as F

from bokslut.operators.audits import settlement_groups
from bokslut.operators.numbering import number_rows
from bokslut.plans import jobs
from bokslut.sources.ingest import ingest_books
from bokslut.sources.tables import read_books
from tests.conftest import data_dir
from tests.golden import golden_rows, write_tables


def test_ingest_counts_copies_and_conflicts(spark, scratch):
    rows = golden_rows()
    rows["txns"] = rows["txns"] + [rows["txns"][0], rows["txns"][0]]          # two exact copies
    t1 = list(rows["txns"][1])
    t1[6] = "Avgift (changed)"                                                  # a conflicting version
    rows["txns"] = rows["txns"] + [tuple(t1)]
    src = write_tables(spark, rows, os.path.join(scratch, "src"))
    out = os.path.join(scratch, "out")
    stats = {(r.table_name, r.book_id): r for r in ingest_books(spark, src, out).collect()}
    t = stats[("txns", "g")]
    assert (t.rows_read, t.quarantined, t.rows_written, t.repeats) == (12, 2, 8, 2)
    assert stats[("splits", "g")].rows_written == 19
    books = read_books(spark, out)
    assert books.txns.count() == 8
    again = {(r.table_name, r.book_id): r for r in ingest_books(spark, src, out).collect()}
    assert again[("txns", "g")].rows_written == 8
    assert read_books(spark, out).txns.count() == 8


def test_load_replaces_all_rows_of_its_books(spark, scratch):
    """A customer becomes a conflict, so its book has none left; a book that is not in the load keeps what it had."""
    out, a, b = os.path.join(scratch, "out"), golden_rows("g"), golden_rows("h")
    ingest_books(spark, write_tables(spark, {k: a[k] + b[k] for k in a}, os.path.join(scratch, "both")), out)
    a["customers"] = [("c1", "g", "K1", name, True, "") for name in ("Åkeri AB", "Another name")]
    stats = {(r.table_name, r.book_id): r for r in ingest_books(spark, write_tables(spark, a, os.path.join(scratch, "one")), out).collect()}
    c = stats["customers", "g"]
    assert (c.rows_read, c.rows_written, c.repeats, c.quarantined) == (2, 0, 0, 2)
    books = read_books(spark, out)
    assert [r.book_id for r in books.customers.collect()] == ["h"]
    assert {(r.book_id, r["count"]) for r in books.txns.groupBy("book_id").count().collect()} == {("g", 9), ("h", 9)}
    assert read_books(spark, out, ["h"]).customers.count() == 1


def test_books_of_a_small_table_are_dealt_to_several_tasks(spark, scratch):
    """Forty books, made up from one. Opening their files takes the time, so one task must not open them all."""
    books = [golden_rows(f"g{i}") for i in range(40)]
    src = write_tables(spark, {k: [r for b in books for r in b[k]] for k in books[0]}, os.path.join(scratch, "src"))
    out = os.path.join(scratch, "out")
    assert ingest_books(spark, src, out).where("repeats + quarantined = 0").count() == 40 * 8
    files = glob.glob(f"{out}/accounts.parquet/run=*/book_id=*/part-*")
    assert len(files) == 40 and len({os.path.basename(f).split("-")[1] for f in files}) > 4
    assert read_books(spark, out).accounts.count() == 40 * len(books[0]["accounts"])


def test_numbering_is_gapless_and_independent_of_partitioning(spark):
    path = data_dir("sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ["1", "7"]:
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted((r.book_id, r.ver_no, r.tx_guid)
                                  for r in jobs.voucher_numbers(spark, path).collect()))
        assert results[0] == results[1]
        per_book = {}
        for b, v, _ in results[0]:
            per_book.setdefault(b, []).append(v)
        assert all(sorted(v) == list(range(1, len(v) + 1)) for v in per_book.values())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_number_rows_spreads_a_large_group(spark):
    df = spark.range(0, 5000).select((F.col("id") % 3 == 0).cast("int").alias("g"), F.col("id"))
    df = df.withColumn("g", F.when(F.col("id") < 4000, F.lit(0)).otherwise(F.col("g")))
    out = number_rows(df.repartition(5), ["g"], ["id"], "n")
    got = {(r.g, r.id): r.n for r in out.collect()}
    for g in (0, 1):
        ids = sorted(i for (gg, i) in got if gg == g)
        assert [got[(g, i)] for i in ids] == list(range(1, len(ids) + 1))


def test_adding_a_book_leaves_other_books_unchanged(spark, scratch):
    one = write_tables(spark, golden_rows(), os.path.join(scratch, "one"))
    a, b = golden_rows("g"), golden_rows("h")
    both = write_tables(spark, {k: a[k] + b[k] for k in a}, os.path.join(scratch, "both"))
    first = sorted(tuple(r) for r in jobs.sie_document(spark, one).collect())
    second = sorted(tuple(r) for r in jobs.sie_document(spark, both).where(F.col("book_id") == "g").collect())
    assert first == second
    assert read_books(spark, both).txns.select("book_id").distinct().count() == 2


@pytest.mark.parametrize("partitions, merged", [("8", "true"), ("40", "false")])
def test_lines_and_objects_are_complete_with_all_columns(spark, partitions, merged):
    """Every column is read, so that no plan can number a copy of the rows that is not the one returned."""
    settings = {"spark.sql.shuffle.partitions": partitions, "spark.sql.adaptive.coalescePartitions.enabled": merged}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        path = data_dir("sf0.1")
        lines = jobs.voucher_lines(spark, path).toPandas()
        assert len(lines) == jobs.current_year(spark, path).join(
            jobs.vouchers(spark, path).select("book_id", "tx_guid"), ["book_id", "tx_guid"]).count()
        per_voucher = lines.groupby(["book_id", "ver_no"]).line_no.agg(["min", "max", "count", "nunique"])
        assert (per_voucher["min"] == 1).all() and (per_voucher["max"] == per_voucher["count"]).all()
        assert (per_voucher["nunique"] == per_voucher["count"]).all()
        for rows, number in ((lines.drop_duplicates(["book_id", "tx_guid"]), "ver_no"),
                             (jobs.dimension_objects(spark, path).toPandas(), "position"),
                             (jobs.sie_document(spark, path).toPandas(), "line_no")):
            per_book = rows.groupby("book_id")[number].agg(["min", "max", "count", "nunique"])
            assert (per_book["min"] == 1).all() and (per_book["max"] == per_book["count"]).all()
            assert (per_book["nunique"] == per_book["count"]).all()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_settlement_groups_follow_long_chains(spark):
    n = 230
    lots = [("b", f"t{i:04d}", f"l{k:04d}") for i in range(n) for k in (i, i + 1)]
    splits = spark.createDataFrame(lots, "book_id string, tx_guid string, lot_guid string")
    txns = spark.createDataFrame([("b", f"t{i:04d}") for i in range(n)], "book_id string, guid string")
    groups = settlement_groups(SimpleNamespace(splits=splits, txns=txns)).collect()
    assert {(r.group_guid, r.group_size) for r in groups} == {("t0000", n)} and len(groups) == n
