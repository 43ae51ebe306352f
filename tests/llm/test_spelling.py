"""Spelling variants against comparing every word with every other."""

import random
import re
from collections import Counter

import pytest

from bokslut.llm.spelling import grams, spelling_variants

SCHEMA = "text string, word int, n string"


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(texts):
    count = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in count.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in words if one_apart(w, v)] for w in words}
    form = {w: min(near[w], key=lambda v: (-words[v], v), default=None) for w in words}
    form = {w: f if f and words[f] >= 2 * words[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, n, len(near[w]), form[w] or "", words.get(form[w], 0), root(w)) for w, n in words.items())


def changed(rng, word, letters):
    at = rng.randrange(len(word))
    return rng.choice([word[:at] + word[at + 1:], word[:at] + rng.choice(letters) + word[at:],
                       word[:at] + rng.choice(letters) + word[at + 1:]])


@pytest.mark.parametrize("letters", ["ab", "abcdeéÀß", "abcdefghijklmnopqrstuvwxyz"])
def test_same_variants_as_comparing_all(spark, letters):
    rng = random.Random(len(letters))
    words = ["".join(rng.choices(letters, k=rng.randint(4, 9))) for _ in range(60)]
    for _ in range(3):  # changes of changed words, for forms that have forms
        words += [changed(rng, w, letters) for w in rng.sample(words, len(words) // 2)]
    texts = [None, "", "12 34", "a" * 3000 + " " + "aaaaa " * 9 + "aaaaaa " * 4]
    texts += [" ".join([w] * int(3 ** rng.uniform(0, 5))) + rng.choice([". ", "7", "\n"]) + rng.choice(words).upper() for w in words]
    got = spelling_variants(spark.createDataFrame([(t, 1, "x") for t in texts], SCHEMA).repartition(5)).collect()
    assert sorted((r.word, r.n, r.n_near, r.form or "", r.form_n or 0, r.root) for r in got) == brute_force(texts)


def test_change_touches_no_more_grams_than_counted():
    rng = random.Random(1)
    frequent = {g for size in (2, 3, 4) for g in ("".join(rng.choices("<ab>", k=size)) for _ in range(40))}
    for _ in range(3000):
        word = "".join(rng.choices("ab", k=rng.randint(5, 9)))
        found, touched = grams(word, frequent)
        assert touched < len(found)
        assert len(set(found) & set(grams(changed(rng, word, "ab"), frequent)[0])) >= len(found) - touched


def test_empty_table_and_short_words(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert spelling_variants(empty).count() == 0
    with pytest.raises(ValueError):
        spelling_variants(empty, least_letters=4)
