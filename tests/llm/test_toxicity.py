"""The string-kernel classifier on texts made up for the test (its insults are nonsense stems and mild words)."""

import random

import pytest
from pyspark.sql import functions as F

from bokslut.llm.toxicity import toxicity, words_of

INSULTS = ["blorgest", "blorgung", "blorgant", "blorgino", "numpty", "twerpish"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    syllables = ["an", "the", "ti", "on", "er", "re", "ing", "at", "es", "or"]

    def sentence(insult=None):
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(rng.randint(5, 60))]
        for _ in range(2 if insult else 0):
            words.insert(rng.randrange(len(words)), insult)
        return " ".join(words)

    return [(i, sentence(rng.choice(INSULTS) if i % 5 == 0 else None), int(i % 5 == 0)) for i in range(900)]


def test_held_out_and_disguised_insults(spark, texts):
    odd = [(2001, "tion the n u m p t y and n u m p t y", 1), (2002, "the nump.ty on er nu-mpty", 1),
           (2003, "thering blorgerti blorgatis on", 1), (2004, "", 0), (2005, None, 0), (2006, "tion " * 5000, 0)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in texts + [(i, t, y) for i, t, y in odd]],
                                 "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, y) for i, _, y in texts] + [(1, None), (None, 1)], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in toxicity(docs, labels, learn_from=F.col("doc_id") % 3 != 1).collect()}
    held_out = [(got[i] >= 0.7) == bool(y) for i, _, y in texts if i % 3 == 1]
    assert sum(held_out) / len(held_out) > 0.97
    assert {i: got[i] >= 0.7 for i, _, _ in odd} == {i: bool(y) for i, _, y in odd}


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None)], "doc_id long, text string")
    scores = [r.score for r in toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int")).collect()]
    assert len(scores) == 3 and max(scores) < 0.1


def test_words():
    assert words_of("The i d i o m , (x) \n") == {"the", "i", "d", "o", "m", "idiom", "x"}
