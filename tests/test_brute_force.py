"""Reports without a SQL statement, checked against brute-force Python on real tables."""

from __future__ import annotations

import math

import duckdb

from bokslut.plans import jobs
from tests.conftest import data_dir


def _union_find_groups(path: str) -> dict[tuple[str, str], tuple[str, int]]:
    con = duckdb.connect()
    edges = con.execute(f"""
        SELECT DISTINCT s.book_id, s.tx_guid, s.lot_guid
        FROM read_parquet('{path}/splits.parquet') s
        WHERE s.lot_guid IS NOT NULL AND EXISTS (
            SELECT 1 FROM read_parquet('{path}/txns.parquet') t WHERE t.book_id = s.book_id AND t.guid = s.tx_guid)
    """).fetchall()
    parent: dict = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for book, tx, lot in edges:
        a, b = find(("t", book, tx)), find(("l", book, lot))
        if a != b:
            parent[a] = b
    members: dict = {}
    for book, tx, _ in edges:
        members.setdefault(find(("t", book, tx)), set()).add((book, tx))
    out = {}
    for group in members.values():
        smallest = min(tx for _, tx in group)
        for book, tx in group:
            out[(book, tx)] = (smallest, len(group))
    return out


def test_settlement_groups_match_union_find(spark):
    path = data_dir("sf0.01")
    got = {(r.book_id, r.txn_guid): (r.group_guid, r.group_size)
           for r in jobs.settlement_groups(spark, path).collect()}
    assert got == _union_find_groups(path)


def test_percentiles_within_one_percent_rank(spark):
    path = data_dir("sf0.1")
    values: dict = {}
    for r in jobs.net_result(spark, path).collect():
        values.setdefault(r.year_code, []).append(float(r.value))
    for r in jobs.net_result_percentiles(spark, path).collect():
        v = sorted(values[r.year_code])
        n = len(v)
        assert r.n_books == n
        for q, got in [(0.1, r.p10), (0.5, r.p50), (0.9, r.p90)]:
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert v[lo - 1] <= got <= v[hi - 1]


def test_audit_summary_counts_its_parts(spark):
    path = data_dir("sf0.01")
    summary = {r.book_id: r for r in jobs.book_audit_summary(spark, path).collect()}

    def per_book(df):
        return {r.book_id: r["count"] for r in df.groupBy("book_id").count().collect()}

    for name, job in [("journal_rows", jobs.journal), ("rejected_rows", jobs.rejected_rows),
                      ("ledger_rows", jobs.ledger), ("vouchers", jobs.vouchers),
                      ("imbalanced_vouchers", jobs.imbalanced_vouchers)]:
        counts = per_book(job(spark, path))
        assert all(summary[b][name] == counts.get(b, 0) for b in summary), name
    bad = {r.book_id for r in jobs.sie_document(spark, path).collect() if any(
        ch not in (bytes(range(128, 256)).decode("cp437") + "".join(map(chr, range(128)))) for ch in r.line)}
    assert {b for b, r in summary.items() if not r.cp437_ok} == bad | {b for b, r in summary.items()
                                                                          if not r.has_header}
