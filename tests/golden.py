"""A small hand-made book with known results (book 'g', fiscal years 2024 and 2023).

All names, numbers and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from bokslut.schemas import TABLES

CODES = {1510: "Kundfordringar", 1930: "Bank", 2081: "Aktiekapital", 2440: "Leverantörsskulder",
         2611: "Utgående moms", 2641: "Ingående moms", 3000: "Försäljning", 5410: "Inventarier",
         6570: "Bankkostnader", 7010: "Löner"}

# (guid, num, post_date, description, [(account guid, value_num, lot)])
TRANSACTIONS = [
    ("t1", "", "2022-12-31 10:59:00", "Start", [("a1930", 2500000, None), ("a2081", -2500000, None)]),
    ("t2", "", "2023-12-31 10:59:00", "Avgift", [("a6570", 10000, None), ("a1930", -10000, None)]),
    ("t3", "000001", "2024-01-01 10:59:00", "Faktura\n 1",
     [("a1510", 125000, "L1"), ("a2611", -25000, None), ("a3000", -100000, None)]),
    ("t4", "", "2024-02-10 10:59:00", "Betalning", [("a1510", -125000, "L1"), ("a1930", 125000, None)]),
    ("t5", "", "2024-02-10 10:59:00", "Anskaffning",
     [("a2440", -50000, "L2"), ("a2641", 10000, None), ("a5410", 40000, None)]),
    ("t6", "B7", "2024-02-29 10:59:00", "Retur",
     [("a2440", 12500, None), ("a2641", -2500, None), ("a5410", -10000, None)]),
    ("t7", "", "2024-12-31 23:59:59", "Okänd", [("a1930", -1000, None), ("ax", 1000, None)]),
    ("t8", "", "2025-01-01 00:00:00", "Nästa år", [("a1930", 100, None), ("a3000", -100, None)]),
    ("t9", "", "2024-06-01 10:59:00", "Tom", []),
]


def _type(code: int) -> str:
    if code < 2000:
        return "ASSET"
    if code < 3000:
        return "LIABILITY"
    if code < 4000:
        return "INCOME"
    return "EXPENSE"


def golden_rows(book: str = "g", transactions=None, invoices=None, headers=None, fiscal=None,
                accounts=None, customers=None, vendors=None) -> dict[str, list[tuple]]:
    """Rows of the eight raw tables, in declared column order."""
    txs = TRANSACTIONS if transactions is None else transactions
    txns, splits, n = [], [], 0
    for guid, num, post, desc, legs in txs:
        txns.append((guid, book, "cur", num, post, post, desc))
        for acc, value, lot in legs:
            n += 1
            splits.append((f"s{n:02d}", book, guid, acc, "", "n", "n", None, value, 100, value, 100, lot))
    accs = accounts if accounts is not None else (
        [(f"a{c}", book, name, _type(c), "cur", str(c), None, "", False, False) for c, name in CODES.items()]
        + [("ax", book, "Obalans", "BANK", "cur", "", None, "", False, False)])
    invs = invoices if invoices is not None else [
        ("i1", book, "000001", "2024-01-01", "2024-01-01", "", True, 2, "c1", "t3", "L1", "a1510"),
        ("i2", book, "B7", "2024-02-10", "2024-02-10", "", True, 4, "v1", "t5", "L2", "a2440"),
    ]
    return {
        "txns": txns,
        "splits": splits,
        "accounts": accs,
        "invoices": invs,
        "customers": customers if customers is not None else [("c1", book, "K1", "Åkeri AB", True, "")],
        "book_vendors": vendors if vendors is not None else [("v1", book, "V1", "Verktyg AB", True, "")],
        "fiscal_years": fiscal if fiscal is not None else [
            (book, 0, dt.date(2024, 1, 1), dt.date(2024, 12, 31)),
            (book, -1, dt.date(2023, 1, 1), dt.date(2023, 12, 31))],
        "book_headers": headers if headers is not None else [
            (book, 1, "#FLAGGA 0"), (book, 2, "#SIETYP 4"), (book, 3, f'#FNAMN "{book}"')],
    }


def write_tables(spark, rows: dict[str, list[tuple]], folder: str) -> str:
    """Write the rows as <folder>/<table>.parquet with the declared schemas."""
    for name, data in rows.items():
        schema, _ = TABLES[name]
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


GOLDEN_DOCUMENT = """#FLAGGA 0
#SIETYP 4
#FNAMN "g"

#KONTO 1510 "Kundfordringar"
#KONTO 1930 "Bank"
#KONTO 2081 "Aktiekapital"
#KONTO 2440 "Leverantörsskulder"
#KONTO 2611 "Utgående moms"
#KONTO 2641 "Ingående moms"
#KONTO 3000 "Försäljning"
#KONTO 5410 "Inventarier"
#KONTO 6570 "Bankkostnader"

#IB 0 1510 0.00
#IB 0 1930 24900.00
#IB 0 2081 -25000.00
#IB 0 2440 0.00
#IB 0 2611 0.00
#IB 0 2641 0.00
#IB -1 1510 0.00
#IB -1 1930 25000.00
#IB -1 2081 -25000.00
#IB -1 2440 0.00
#IB -1 2611 0.00
#IB -1 2641 0.00

#UB 0 1510 0.00
#UB 0 1930 26140.00
#UB 0 2081 -25000.00
#UB 0 2440 -375.00
#UB 0 2611 -250.00
#UB 0 2641 75.00
#UB -1 1510 0.00
#UB -1 1930 24900.00
#UB -1 2081 -25000.00
#UB -1 2440 0.00
#UB -1 2611 0.00
#UB -1 2641 0.00

#RES 0 3000 -1000.00
#RES 0 5410 300.00
#RES 0 6570 0.00
#RES -1 3000 0.00
#RES -1 5410 0.00
#RES -1 6570 100.00

#DIM 8 Kund
#DIM 9 Leverantör
#DIM 10 Faktura

#OBJEKT 8 "K1" "Kund: Åkeri AB"
#OBJEKT 9 "V1" "Leverantör: Verktyg AB"
#OBJEKT 10 "000001" "Kundfaktura: #000001"
#OBJEKT 10 "B7" "Leverantörsfaktura: #B7"

#VER A 1 20240101 "Faktura 1"
{
#TRANS 1510 {"8" "K1" "10" "000001"} 1250.00 20240101 ""
#TRANS 2611 {"8" "K1" "10" "000001"} -250.00 20240101 ""
#TRANS 3000 {"8" "K1" "10" "000001"} -1000.00 20240101 ""
}
#VER A 2 20240210 "Anskaffning"
{
#TRANS 2440 {"9" "V1" "10" "B7"} -500.00 20240210 ""
#TRANS 2641 {"9" "V1" "10" "B7"} 100.00 20240210 ""
#TRANS 5410 {"9" "V1" "10" "B7"} 400.00 20240210 ""
}
#VER A 3 20240210 "Betalning"
{
#TRANS 1510 {"8" "K1" "10" "000001"} -1250.00 20240210 ""
#TRANS 1930 {} 1250.00 20240210 ""
}
#VER A 4 20240229 "Retur"
{
#TRANS 2440 {"9" "V1" "10" "B7"} 125.00 20240229 ""
#TRANS 2641 {"9" "V1" "10" "B7"} -25.00 20240229 ""
#TRANS 5410 {"9" "V1" "10" "B7"} -100.00 20240229 ""
}
#VER A 5 20241231 "Okänd"
{
#TRANS 1930 {} -10.00 20241231 ""
}
"""
