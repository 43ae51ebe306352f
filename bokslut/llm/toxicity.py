"""Toxicity of texts from a support vector machine over a subsequence string kernel.

Two strings are alike as far as they share subsequences of three characters
that lie close together, each worth less the wider it is spread. So an insult is
still known with characters put in, left out or spaced apart, and a new word
built from a known stem is too.

Labels are given for whole texts, so training first asks which words carry the
label: words that hardly occur in clean texts, taken greedily until each toxic
text has one. The machine is fitted on such words against words of clean texts in
the space that a few hundred landmark strings span (the Nyström method), and
refitted with the words it got wrong. As the kernel is a product of subsequence
weights, the fitted function is one weight per subsequence, and scoring needs no
landmarks. A text's score is a calibrated function of its two worst words.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from sys import intern

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bokslut.llm.texts import id_and_text, small_batches

DECAY, SPREAD = 0.7, 6  # worth of each further character a subsequence spans; most it may span
LETTERS = 128           # character codes: 0 fills up, 1 is any character rare in training, 2 marks both ends
PIECE, STEP = 24, 16    # longer words are scored in overlapping pieces
FLOOR = -0.5            # margins below this count as this
SPACED = re.compile(r"(?<!\S)(?:\S[ \t]){3,}\S(?!\S)")
NO_LETTERS = re.compile(r"[\W_]+")
GAPS = [(i, j) for j in range(2, SPREAD) for i in range(1, j)]


def words_of(text: str | None) -> set[str]:
    """Distinct lower-cased words without punctuation; letters set apart by spaces count as a word."""
    text = (text or "").lower()
    words = {w if w.isalnum() else NO_LETTERS.sub("", w) for w in set(text.split())}
    words.update(NO_LETTERS.sub("", found) for found in SPACED.findall(text))
    words.discard("")
    return words


def disguised(word: str) -> list[str]:
    """The word, and what it looks like with a letter put in."""
    middle = len(word) // 2
    return [word, word[:middle] + "x" + word[middle:], word[:middle - 1] + "e" + word[middle - 1:]] if len(word) > 3 else [word]


@dataclass(frozen=True)
class Alphabet:
    codes: dict[int, int]

    def features(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and normalised worths of the subsequences of each word, one row per word."""
        width = max(max(map(len, words)) + 2, SPREAD)
        codes = np.zeros((len(words), width), np.int32)
        for row, word in zip(codes, words):
            row[:len(word) + 2] = [2, *[self.codes.get(c, 1) for c in map(ord, word)], 2]
        ids, worth = [], []
        for i, j in GAPS:
            a, b, c = codes[:, :width - j], codes[:, i:width - j + i], codes[:, j:]
            ids.append((a * LETTERS + b) * LETTERS + c)
            worth.append((c > 0) * np.float32(DECAY ** j))
        ids, worth = np.concatenate(ids, axis=1), np.concatenate(worth, axis=1)
        return ids, worth / np.maximum(np.sqrt((worth ** 2).sum(axis=1, keepdims=True)), 1e-6)


@dataclass(frozen=True)
class Model:
    """A weight per subsequence, the bias, and the calibration of a text's two largest margins."""

    alphabet: Alphabet
    weights: np.ndarray
    bias: float
    calibration: np.ndarray

    def margins(self, words: list[str]) -> np.ndarray:
        """How far each word lies on the toxic side."""
        pieces = [[w[i:i + PIECE] for i in range(0, max(1, len(w) - PIECE + STEP), STEP)] for w in words]
        flat = [p for own in pieces for p in own]
        out = np.empty(len(flat), np.float32)
        order = np.argsort([len(p) for p in flat], kind="stable")  # equally long ones share a table
        for at in range(0, len(flat), 4096):
            part = order[at:at + 4096]
            ids, worth = self.alphabet.features([flat[i] for i in part])
            out[part] = (self.weights[ids] * worth).sum(axis=1) + self.bias
        return np.maximum.reduceat(out, np.cumsum([0, *map(len, pieces[:-1])])) if words else out

    def score(self, worst: np.ndarray) -> np.ndarray:
        """Chance of the toxic label from rows of the two largest margins."""
        return 1 / (1 + np.exp(-np.clip(worst @ self.calibration[:2] + self.calibration[2], -30, 30)))


def telling_words(toxic: list[set[str]], clean: Counter, n_clean: int) -> list[str]:
    """Words that carry the label: those in too many toxic texts for chance, and one for each text at least.

    Copies of a toxic text share all its rare words, so a word counts as many
    texts as differ from each other in over half their words.
    """
    places: dict[str, list[int]] = defaultdict(list)
    for k, words in enumerate(toxic):
        for word in words:
            places[word].append(k)
    rare = {w: at for w, at in places.items() if clean[w] / n_clean < 0.02 * len(at) / len(toxic)}
    share = len(toxic) / (len(toxic) + n_clean)
    as_frequent = Counter(len(places.get(w, ())) + clean[w] for w in places.keys() | clean.keys())

    def apart(at: list[int]) -> int:
        found: list[set[str]] = []
        for k in at[:40]:
            if all(2 * len(toxic[k] & other) < len(toxic[k] | other) for other in found):
                found.append(toxic[k])
        return len(found)

    chosen = [w for w, at in rare.items()
              if len(at) > 2 and share ** len(at) * as_frequent[len(at) + clean[w]] < 0.05
              and share ** (n := apart(at)) * as_frequent[n] < 0.05]
    left_open = set(range(len(toxic))) - {k for w in chosen for k in places[w]}
    while left_open:
        left = Counter(w for k in left_open for w in toxic[k] if w in rare)
        best = max(left, key=lambda w: (left[w], len(rare[w]), w), default=None)
        if best is None or left[best] < 2 and chosen:
            break
        chosen.append(best)
        left_open -= set(places[best])
    return chosen


def squared_hinge(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss, by Newton steps; the last is the bias."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    w = np.zeros(x.shape[1])
    for _ in range(25):
        wrong = y * (x @ w) < 1
        a = x[wrong] * weight[wrong, None]
        new = np.linalg.solve(a.T @ x[wrong] + penalty * np.eye(len(w)), a.T @ y[wrong])
        if np.allclose(new, w, atol=1e-5):
            break
        w = new
    return w


def fit_words(alphabet: Alphabet, toxic: list[str], clean: list[str], landmarks: int) -> tuple[np.ndarray, float]:
    """Subsequence weights and bias of the machine that parts the two lists."""
    share = [toxic[::max(1, len(toxic) * 2 // landmarks)], clean[::max(1, len(clean) * 2 // landmarks)]]
    ids, worth = alphabet.features(share[0] + share[1])
    used, column = np.unique(ids, return_inverse=True)
    table = np.zeros((len(used) + 1, len(ids)), np.float32)  # subsequences by landmark
    np.add.at(table, (column.reshape(ids.shape), np.arange(len(ids))[:, None]), worth)

    def kernel(words: list[str]) -> np.ndarray:
        ids, worth = alphabet.features(words)
        at = np.minimum(np.searchsorted(used, ids), len(used) - 1)
        at[used[at] != ids] = len(used)
        out = np.zeros((len(words), table.shape[1]), np.float32)
        for k in range(ids.shape[1]):
            out += table[at[:, k]] * worth[:, k, None]
        return out

    values, vectors = np.linalg.eigh(kernel(share[0] + share[1]).astype(float))
    kept = values > 1e-4
    root = vectors[:, kept] / np.sqrt(values[kept])
    words = toxic + clean
    x = np.vstack([kernel(words[i:i + 2048]) @ root for i in range(0, len(words), 2048)])
    y = np.repeat([1.0, -1.0], [len(toxic), len(clean)])
    w = squared_hinge(x, y, np.where(y > 0, max(1.0, len(clean) / len(toxic) / 4), 1.0))
    weights = np.zeros(LETTERS ** 3, np.float32)
    weights[used] = table[:-1] @ (root @ w[:-1])
    return weights, float(w[-1])


def worst_two(words: set[str], margins: dict[str, float]) -> list[float]:
    return sorted([FLOOR, FLOOR, *(margins[w] for w in words.intersection(margins))])[-2:]


def train(rows: list[tuple[str | None, int]], landmarks: int = 200, rounds: int = 3) -> Model:
    """Fit on four fifths of labelled texts and calibrate on all of them."""
    texts = [(set(map(intern, words_of(text))), label) for text, label in rows]  # texts share their words' memory
    toxic = [w for k, (w, label) in enumerate(texts) if label and w and k % 5]
    clean_texts = [w for k, (w, label) in enumerate(texts) if not label and k % 5]
    clean = Counter(w for words in clean_texts for w in words)
    common = Counter(c for w in clean.keys() | set().union(*toxic) for c in w[:PIECE])
    alphabet = Alphabet({ord(c): i for i, (c, _) in enumerate(common.most_common(LETTERS - 3), start=3)})
    never = Model(alphabet, np.zeros(LETTERS ** 3, np.float32), FLOOR, np.array([0.0, 0.0, -5.0]))
    if not toxic or not clean:
        return never
    telling = [v for w in telling_words(toxic, clean, len(clean_texts)) for v in disguised(w) if v == w or v not in clean]
    ordered = sorted(clean, key=lambda w: (-clean[w], w))
    against = dict.fromkeys(ordered[:2000] + ordered[2000::max(1, len(ordered) // 6_000)])
    suspects = list(set().union(*toxic) - clean.keys())
    for _ in range(rounds):
        weights, bias = fit_words(alphabet, [w[:PIECE] for w in telling], [w[:PIECE] for w in against], landmarks)
        model = Model(alphabet, weights, bias, never.calibration)
        margin = model.margins(ordered)
        against |= dict.fromkeys(ordered[i] for i in np.argsort(-margin)[:2000] if margin[i] > -0.8)
    margins = {w: float(m) for known in (ordered, suspects) for w, m in zip(known, model.margins(known)) if m > FLOOR}
    rest = list(set().union(*(w for w, _ in texts[::5])) - clean.keys() - set(suspects))
    margins |= {w: float(m) for w, m in zip(rest, model.margins(rest)) if m > FLOOR}
    x = np.array([worst_two(words, margins) for words, _ in texts])
    y = np.array([1.0 if label else 0.0 for _, label in texts])
    x, w = np.hstack([x, np.ones((len(x), 1))]), np.zeros(3)
    for _ in range(30):  # logistic regression by Newton steps
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3), x.T @ (y - p) - 0.1 * w)
    return Model(alphabet, weights, bias, w)


def labelled_sample(docs: DataFrame, labels: DataFrame, learn_from: Column | None, most: int, id_col: str,
                    text_col: str, label_col: str) -> list[tuple[str, int]]:
    """Texts with their label, for at most ``most`` ids of either label, taken by a hash of the id."""
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    known = (known if learn_from is None else known.where(learn_from)).groupBy(id_col).agg(F.max(label_col).alias("label"))
    ids = [r for value in ("label = 1", "label = 0") for r in known.where(value).select(
        F.col(id_col).cast("long"), "label").orderBy(F.xxhash64(id_col), id_col).limit(most).collect()]
    chosen = F.broadcast(docs.sparkSession.createDataFrame(ids, "doc_id long, label long"))  # 2 * most rows at most
    rows = id_and_text(docs, id_col, text_col).where(F.length("text") > 0).join(chosen, "doc_id")
    return sorted((r.text, r.label) for r in rows.select("text", "label").toLocalIterator())


def toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, sample: int = 2500,
             id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> DataFrame:
    """All columns of ``docs`` and ``score`` (0 to 1, the chance of the label).

    ``labels`` gives ids and labels; those that meet ``learn_from`` (a condition on
    the id) are learned from, at most ``sample`` ids of each label. Null and empty texts have a low score, and so has everything if one of
    the labels does not occur. Repeated rows score alike, and a column of ``docs``
    named ``score`` is replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(
        train(labelled_sample(docs, labels, learn_from, sample, id_col, text_col, label_col)))
    out = docs.withColumn("score", F.lit(0.0))
    text_at, score_at = out.columns.index(text_col), out.columns.index("score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[str] = set()
        margins: dict[str, float] = {}
        bad: set[str] = set()
        for batch in small_batches(batches, text_col):
            texts = [words_of(t) for t in batch.column(text_at).to_pylist()]
            if len(seen) > 500_000:
                seen, margins, bad = set(), {}, set()
            new = list(set().union(*texts) - seen)
            seen.update(new)
            margins.update((w, m) for w, m in zip(new, model.value.margins(new).tolist()) if m > FLOOR)
            bad.update(margins)
            worst = np.array([sorted([FLOOR, FLOOR, *map(margins.__getitem__, words & bad)])[-2:] for words in texts])
            yield batch.set_column(score_at, "score", pa.array(model.value.score(worst)))

    return out.mapInArrow(run, T.StructType([T.StructField(f.name, f.dataType) for f in out.schema]))
