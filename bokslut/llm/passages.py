"""Remove passages that occur more than once in a corpus, counted in windows of consecutive words.

1. A count-min sketch: each window is counted under its representative, the
   smallest hash among the short runs of words in it (equal windows have equal
   ones, and neighbours share theirs, so there are few). Tasks sum the cells of
   their own texts, Spark merges them, and what goes back to the tasks is one
   bit per cell: whether it counts two or more. Its size is fixed by
   ``sketch_bits``.
2. A cell never counts less than the windows in it, so windows with a cell below
   two occur once. All others are grouped exactly, by a 128-bit hash, and only
   those that turn out to occur once after all are sent back to their texts.

A sketch that is small for the corpus lets more windows through to the second
step, which costs time; it never loses a repeated one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bokslut.llm.texts import small_batches
from bokslut.session import work_root

RUN = 8  # words in the runs that represent a window (fewer in shorter windows)
# Odd multipliers of the two polynomial hashes, their inverses modulo 2^64, and those of the sketch's rows.
BASES = [np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)]
INVERSES = [np.uint64(pow(int(b), -1, 2 ** 64)) for b in BASES]
ROWS = [np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F)]


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def run_hashes(words: np.ndarray, size: int, k: int) -> np.ndarray:
    """A hash of the ``size`` words from each position on, all computed from one running sum."""
    n = len(words)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers(BASES[k], n), dtype=np.uint64)])
    return (total[size:] - total[:n - size + 1]) * powers(INVERSES[k], n - size + 1)


def sliding(values: np.ndarray, size: int, least: bool) -> np.ndarray:
    """The smallest (or largest) of each ``size`` neighbouring values, by doubling."""
    pick, reach = np.minimum if least else np.maximum, 1
    while reach < size:
        step = min(reach, size - reach)
        values = pick(values[:len(values) - step], values[step:])
        reach += step
    return values


class Windows:
    """The windows of a few texts: which positions start one, and their representatives."""

    def __init__(self, texts: list[str | None], size: int):
        self.words = [(t or "").encode("utf-8", "replace").split() for t in texts]
        self.size, self.run = size, min(RUN, size)
        self.lengths = np.array([len(w) for w in self.words], np.int64)
        self.first = np.concatenate([[0], np.cumsum(self.lengths)])
        n = int(self.first[-1])
        self.hashes = np.empty(n, np.uint64)
        for words, at in zip(self.words, self.first):
            self.hashes[at:at + len(words)] = np.fromiter(
                map(xxhash.xxh64_intdigest, words, repeat(0)), np.uint64, len(words))
        count = max(0, n - size + 1)
        left = np.repeat(self.first[1:], self.lengths)[:count] - np.arange(count)
        self.starts = left >= size  # whether a window that starts here ends in the same text
        if count:
            runs = run_hashes(self.hashes, self.run, 0)
            self.runs = (runs ^ (runs >> np.uint64(32))) | np.uint64(1)  # 0 stands for no window
            self.least = sliding(self.runs, size - self.run + 1, True)

    def representatives(self) -> np.ndarray:
        """Hashes of the runs that represent some window, one for each place where they stand."""
        if not self.starts.any():
            return np.empty(0, np.uint64)
        spread = self.size - self.run
        edge = np.zeros(spread, np.uint64)
        largest = sliding(np.concatenate([edge, np.where(self.starts, self.least, 0), edge]), spread + 1, False)
        return self.runs[(largest == self.runs) & (largest > 0)]

    def suspected(self, bits: np.ndarray, sketch_bits: int) -> np.ndarray:
        """Positions of windows whose cells all count two or more."""
        at = np.flatnonzero(self.starts)
        if not len(at):
            return at
        seen = np.ones(len(at), bool)
        for cell in cells(self.least[at], sketch_bits):
            seen &= bits[cell >> np.uint64(6)] >> (cell & np.uint64(63)) & np.uint64(1) == 1
        return at[seen]


def cells(hashes: np.ndarray, sketch_bits: int) -> Iterator[np.ndarray]:
    """The cell of each hash in each row of the sketch; rows lie one after the other."""
    for row, factor in enumerate(ROWS):
        yield ((hashes * factor) >> np.uint64(65 - sketch_bits)) + np.uint64(row << (sketch_bits - 1))


def repeated_cells(texts: DataFrame, size: int, sketch_bits: int) -> np.ndarray:
    """One bit per cell of the sketch of all texts: whether it counts two or more."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, max_bytes=8_000_000):
            found = Windows(batch.column(batch.schema.get_field_index("text")).to_pylist(), size).representatives()
            cell, n = np.unique(np.concatenate(list(cells(found, sketch_bits))), return_counts=True)
            yield pa.RecordBatch.from_pydict({"cell": cell.astype(np.int64), "n": n.astype(np.int64)})

    merged = texts.mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).where("n > 1")
    packed = (merged.groupBy(F.shiftright("cell", 6).alias("at"))
              .agg(F.bit_or(F.expr("shiftleft(1L, cast(cell & 63 as int))")).alias("bits")).toArrow())
    bits = np.zeros(1 << (sketch_bits - 6), np.int64)
    bits[packed["at"].to_numpy()] = packed["bits"].to_numpy()
    return bits.view(np.uint64)


def without_repeats(docs: DataFrame, size: int = 35, sketch_bits: int = 27, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (the words left, joined by spaces) per row.

    Words are what stands between white space. A word goes if it lies in a
    window of ``size`` consecutive words that also starts anywhere else, in the
    same text or another; every occurrence goes. Texts with fewer words than
    that, null texts among them, keep all they have. Repeated rows are repeats of
    each other. ``2 ** sketch_bits`` bits are sent to the tasks.
    """
    work_root(docs.sparkSession)
    texts = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].cast("string").alias("text"))
    texts = texts.withColumn("key", F.xxhash64("doc_id", "text"))
    sketch = docs.sparkSession.sparkContext.broadcast(repeated_cells(texts, size, sketch_bits))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            windows = Windows(batch.column(1).to_pylist(), size)
            at = windows.suspected(sketch.value, sketch_bits)
            if len(at):
                text = np.searchsorted(windows.first, at, side="right") - 1
                hashes = [run_hashes(windows.hashes, size, k)[at].view(np.int64) for k in range(2)]
                keys = batch.column(2).to_numpy(zero_copy_only=False)[text]
                yield pa.RecordBatch.from_pydict({"a": hashes[0], "b": hashes[1], "key": keys,
                                                  "at": (at - windows.first[text]).astype(np.int32)})

    once = (texts.mapInArrow(suspects, "a long, b long, key long, at int").groupBy("a", "b")
            .agg(F.count("*").alias("n"), F.min("key").alias("key"), F.min("at").alias("at")).where("n = 1")
            .groupBy("key").agg(F.collect_list("at").alias("once")))

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            windows = Windows(batch.column(1).to_pylist(), size)
            repeated = np.zeros(len(windows.hashes) + 1, np.int64)
            repeated[windows.suspected(sketch.value, sketch_bits)] = 1
            for first, places in zip(windows.first, batch.column(2).to_pylist()):
                if places:
                    repeated[first + np.array(places)] = 0
            cover = repeated.copy()  # +1 where a repeated window starts, -1 after its last word
            cover[size:] -= repeated[:len(repeated) - size] if len(repeated) > size else 0
            gone = np.cumsum(cover)[:-1] > 0
            left, removed = [], []
            for words, first in zip(windows.words, windows.first):
                own = gone[first:first + len(words)]
                removed.append(int(own.sum()))
                left.append(b" ".join([words[i] for i in np.flatnonzero(~own)] if removed[-1] else words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(windows.lengths), pa.array(removed, pa.int64()),
                 pa.array(left, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "n_removed", "kept"])

    return (texts.join(once, "key", "left").select("doc_id", "text", "once")
            .mapInArrow(kept, "doc_id long, n_words long, n_removed long, kept string"))
