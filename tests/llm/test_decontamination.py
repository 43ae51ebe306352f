"""Passages found by the index equal those of a plain search through every document."""

import random
import re

from bokslut.llm.decontamination import find_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(text, items, width):
    words, hit, named = plain_words(text), set(), set()
    for item, item_text in items:
        terms = plain_words(item_text)
        for i in range(max(1, len(terms) - width + 1)) if terms else ():
            window = terms[i:i + width]
            for at in range(len(words) - len(window) + 1):
                if words[at:at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    named.add(None if item is None else str(item))
    return len(words), hit, named


def test_same_passages_as_a_plain_search(spark):
    rng = random.Random(5)
    vocabulary = ["a", "b", "É", "é", "c3", "D"]

    def text(n):
        return "".join(rng.choice(vocabulary) + rng.choice([" ", "-", "\n", ". "]) for _ in range(n))

    items = [(i, text(rng.randint(1, 9))) for i in range(12)] + [(3, "a b"), (None, "c3 c3 c3 c3"), (77, None), (78, " ,")]
    docs = [(i % 50, text(rng.choice([0, 3, 30, 200])), 1) for i in range(120)] + [(None, None, None), (1, "", 1)]
    got = find_passages(spark.createDataFrame(docs, "doc_id long, text string, matches int").repartition(3),
                        spark.createDataFrame(items, "item_id long, text string"), width=4, block_words=20).collect()
    assert len(got) == len(docs)
    for row in got:
        n, hit, named = brute_force(row.text, items, 4)
        assert row.n_words == n
        assert {i for m in row.matches for i in range(m.start, m.end)} == hit
        assert {m.item_id for m in row.matches} == named


def test_words_slightly_off_their_place_match_with_slack(spark):
    docs = spark.createDataFrame([(1, "x one two extra three four y"), (2, "four three two one"), (3, "one two three four")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(9, "one two three four")], "item_id long, text string")
    got = {r.doc_id: [m.exact for m in r.matches] for r in find_passages(docs, items, width=4, slack=1).collect()}
    assert got == {1: [False], 2: [], 3: [True]}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one")], "doc_id long, text string")
    items = spark.createDataFrame([(9, "one")], "item_id long, text string")
    assert [r.matches for r in find_passages(docs, items.limit(0)).collect()] == [[]]
    assert find_passages(docs.limit(0), items).count() == 0
