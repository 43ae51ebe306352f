"""Quality counts against plain counting, and limits that follow a source's own texts."""

import random
import re

from bokslut.llm.quality import quality

SCHEMA = "doc_id long, text string, lang string, source string, n int, n_words int"
SPACE = " \t\n\v\f\r"


def brute_force(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if line.strip(SPACE)]
    repeats = sum(line in lines[:i] for i, line in enumerate(lines))
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), repeats, len(covered))


def test_counts_equal_plain_counting(spark):
    rng = random.Random(5)
    texts = [None, "", " \n\t", "a", "a b", "a a a a", "x y z x y z", "é ü |\n\né ü |\n é ü |", "# \r\n# \r\n#"]
    texts += ["".join(rng.choice(["ab ", "ä ", "c\n", "d\n", "#", "&&  ", "e ", "\t"]) for _ in range(rng.randint(1, 90)))
              for _ in range(120)]
    rows = [(i, t, rng.choice(["en", None]), rng.choice(["a", "b", None]), 0, 0) for i, t in enumerate(texts)] * 2
    got = quality(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    found = sorted((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got)
    assert found == sorted((r[0], *brute_force(r[1])) for r in rows)
    for r in got:
        assert r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words)
        assert not (r.base_failed and r.kept)


def test_limits_follow_each_source(spark):
    """Tables of prices are normal in one source and odd in the other."""
    rng = random.Random(3)

    def text(symbols):
        words = ["".join(rng.choices("abcdefgh", k=rng.randint(3, 7))) for _ in range(80)]
        return " ".join(w + "$" * (rng.random() < symbols) for w in words)

    rows = [(i, text(0.5 if i % 2 else 0.0), "en", "shop" if i % 2 else "news", 0, 0) for i in range(400)]
    rows += [(1000, text(0.5), "en", "news", 0, 0), (1001, text(0.5), "en", "shop", 0, 0),
             (1002, text(0.0), "xx", "few texts", 0, 0), (1003, " ".join(["a" * 60 + str(i) for i in range(80)]), "xx", "new", 0, 0)]
    got = {r.doc_id: r for r in quality(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(got[i].kept for i in range(400))
    assert (got[1000].kept, got[1000].outside) == (False, ["symbols"])
    assert got[1001].kept and got[1002].kept
    assert got[1003].outside == ["word_length"]


def test_empty_table_and_texts_without_words(spark):
    assert quality(spark.createDataFrame([], SCHEMA)).count() == 0
    only = quality(spark.createDataFrame([(1, None, None, None, 0, 0), (None, "", "en", "a", 0, 0)], SCHEMA)).collect()
    assert [(r.n_words, r.base_failed, r.kept, r.outside) for r in only] == [(0, True, False, [])] * 2
