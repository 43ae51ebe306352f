"""Spans of personal data against plain regular expressions. All addresses and numbers are made up for the test."""

import random
import re

from pyspark.sql import functions as F

from bokslut.llm.privacy import by_form, masked, personal_data

FORMS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def passes(kind, match):
    digits = [int(c) for c in re.sub("[^0-9]", "", match)]
    if kind == "ip":
        return all(int(p) <= 255 for p in match.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def expected(text):
    found = [(m.start(), k, m.end(), kind) for k, (kind, form) in enumerate(FORMS.items())
             for m in re.finditer(form, text or "", re.A) if passes(kind, m.group())]
    return [tuple(f) for f in sorted(found)]


def test_same_spans_as_regular_expressions(spark):
    rng = random.Random(9)
    parts = ["a.b@c.de", "x@y", "@", "é", "😀", " ", "-", "+", "1", "4111 1111 1111 1111", "4111-1111-1111-1112", ".", "0",
             "+46 (8) 123-45 67", "10.0.0.255", "256.1.1.1", "_", "%", "1.2.3", "+1", "\n", "a"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(3000)]
    texts += ["", "1" * 30_000, "a@" + "b." * 20_000 + "c", "+1" + " (" * 20_000 + "2", "a" * 60_000, "1 " * 20_000]
    df = spark.createDataFrame([(t,) for t in texts], "text string").select("text", by_form(F.col("text")).alias("s"))
    for row in df.collect():
        assert [tuple(s) for s in row.s] == expected(row.text), row.text[:80]


def test_terms_that_reveal_an_entity_are_protected_everywhere(spark):
    filler = "the and with from that this was for".split()
    rng = random.Random(1)
    rows = [(i, f"{rng.choice(filler)} {i} Zorblatt wrote from zb@example.org {' '.join(rng.choices(filler, k=6))}", 0)
            for i in range(12)]
    rows += [(100 + i, " ".join(rng.choices(filler, k=30)), 0) for i in range(200)]
    rows += [(400, "met Zorblatt, today", 0), (401, None, 0), (None, "", 0), (402, "copy ann@example.org Unique", 0)]
    rows += [(402, "copy ann@example.org Unique", 0)] * 9
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    out = personal_data(docs, threshold=0.85)
    assert out.columns == ["doc_id", "text", "spans"]
    got = {r.doc_id: r.masked for r in out.withColumn("masked", masked(F.col("text"), F.col("spans"))).collect()}
    assert out.count() == len(rows)
    assert got[400] == "met [NAME], today"
    assert got[402] == "copy [EMAIL] Unique"
    assert got[401] is None and got[None] == ""
    assert "Zorblatt" not in got[3] and "[EMAIL]" in got[3] and "from" in got[3]
    assert personal_data(docs.limit(0)).count() == 0
