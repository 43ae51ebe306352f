"""Repeated windows removed from small corpora, against a count of every window."""

import random
from collections import Counter

import pytest

from bokslut.llm.passages import without_repeats


def brute_force(texts, size):
    split = [(t or "").split() for t in texts]
    count = Counter(tuple(w[i:i + size]) for w in split for i in range(len(w) - size + 1))
    for words in split:
        gone = {i + k for i in range(len(words) - size + 1) if count[tuple(words[i:i + size])] > 1 for k in range(size)}
        yield len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.mark.parametrize("size, sketch_bits", [(5, 20), (12, 20), (12, 7), (1, 20)])
def test_same_words_left_as_by_counting(spark, size, sketch_bits):
    rng = random.Random(size)
    shared = [" ".join(rng.choices("abcdefghij", k=rng.randint(size, 3 * size))) for _ in range(5)]
    texts = [None, "", " \n ", "a", "x " * 60]
    for _ in range(150):
        parts = [" ".join(rng.choices("abcdefghijklmnopÉ", k=rng.randint(0, 40))) for _ in range(3)]
        if rng.random() < 0.4:
            parts.insert(1, rng.choice(shared))
        texts.append("\t".join(parts))
    texts += texts[7:9] + [None]
    rows = [(i % 140, t, 1) for i, t in enumerate(texts)]
    got = without_repeats(spark.createDataFrame(rows, "doc_id long, text string, key int").repartition(4),
                          size, sketch_bits).collect()
    expected = [(r[0], *e) for r, e in zip(rows, brute_force(texts, size))]
    assert sorted(map(tuple, got)) == sorted(expected)


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
