"""Find passages of benchmark items in training documents with positional inverted indexes.

Documents are indexed where they lie: each task keeps, for a few megabytes of
text at a time, the positions of every word that the benchmark uses, sorted by
(word, position). A window of consecutive item words is looked up from its
rarest word: that word's positions give the places where the window could
start, and the position lists of the other words, moved by their offset in the
window and taken from rare to common, strike places out. With a slack, words
may lie that many positions off their place (a proximity match).

Only the benchmark travels, in blocks of bounded size; documents are read once
and not shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bokslut.llm.texts import small_batches

# Words are runs of letters, digits and anything outside ASCII; A-Z count as a-z.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
                   for c in range(256))
MATCHES = "array<struct<item_id: string, start: int, end: int, exact: boolean>>"
# Places looked at together; bounds the memory of a lookup, not what it finds.
PLACES = 2_000_000


def words_of(text: str) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(WORD_BYTES).split()


@dataclass(frozen=True)
class TestSet:
    """Windows over benchmark items as rows of word numbers, -1 after the end of a short one."""

    items: list[str | None]
    words: dict[bytes, int]
    windows: np.ndarray
    item_of: np.ndarray


def test_set(rows: list[tuple[str | None, list[bytes]]], width: int) -> TestSet:
    numbers: dict[bytes, int] = {}
    windows, item_of = [], []
    for k, (_, words) in enumerate(rows):
        ids = [numbers.setdefault(w, len(numbers)) for w in words]
        for i in range(max(1, len(ids) - width + 1)):
            windows.append(ids[i:i + width] + [-1] * (width - len(ids)))
            item_of.append(k)
    return TestSet([i for i, _ in rows], numbers, np.array(windows, np.int64).reshape(-1, width), np.array(item_of))


class PositionIndex:
    """Positions of the test set's words in a list of documents."""

    def __init__(self, docs: list[list[bytes]], words: dict[bytes, int], gap: int):
        lengths = np.array([len(d) for d in docs], np.int64)
        # Documents lie apart by ``gap`` positions, so that no window reaches into the next one.
        self.starts = np.concatenate([[0], np.cumsum(lengths + gap)]) + gap
        self.span = int(self.starts[-1]) + gap
        ids = [np.fromiter(map(words.get, d, repeat(-1)), np.int64, len(d)) for d in docs]
        keys = [i[i >= 0] * self.span + (np.flatnonzero(i >= 0) + s) for i, s in zip(ids, self.starts)]
        self.postings = np.sort(np.concatenate(keys)) if keys else np.empty(0, np.int64)
        self.bounds = np.searchsorted(self.postings, np.arange(len(words) + 1) * self.span)

    def find(self, windows: np.ndarray, slack: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Places (window row, position of its first word) where every word is within ``slack`` of its place."""
        counts = np.append(np.diff(self.bounds), np.iinfo(np.int64).max)[windows]  # -1 takes the appended one
        order = np.argsort(counts, axis=1, kind="stable")
        fewest = np.take_along_axis(counts, order[:, :1], 1)[:, 0]
        rows, places = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        live = np.flatnonzero(fewest)
        parts = np.cumsum(fewest[live]) // PLACES
        for part in np.split(live, np.flatnonzero(np.diff(parts)) + 1):
            row = np.repeat(part, fewest[part])
            nth = np.arange(len(row)) - np.repeat(np.cumsum(fewest[part]) - fewest[part], fewest[part])
            rarest = windows[row, order[row, 0]]
            place = self.postings[self.bounds[rarest] + nth] - rarest * self.span - order[row, 0]
            for k in range(1, windows.shape[1]):
                offset = order[row, k]
                word = windows[row, offset]
                wanted = word * self.span + place + offset
                at = np.searchsorted(self.postings, wanted - slack)
                near = self.postings[np.minimum(at, len(self.postings) - 1)]
                keep = (word < 0) | (at < len(self.postings)) & (near >= wanted - slack) & (near <= wanted + slack)
                row, place = row[keep], place[keep]
            rows.append(row)
            places.append(place)
        return np.concatenate(rows), np.concatenate(places)


def passages(index: PositionIndex, tests: TestSet, lengths: np.ndarray, slack: int) -> dict[int, list[dict]]:
    """Matches by document; windows of one item that touch are joined to one passage."""
    out: dict[int, list[dict]] = defaultdict(list)
    exact: set[tuple[int, int]] = set()
    size = (tests.windows >= 0).sum(axis=1)
    for slop in sorted({0, slack}):
        row, place = index.find(tests.windows, slop)
        doc = np.searchsorted(index.starts, place + slop, side="right") - 1
        item, start = tests.item_of[row], place - index.starts[doc]
        end = start + size[row]
        runs: list[list[int]] = []
        for k in np.lexsort((start, item, doc)):
            d, i, a, b = int(doc[k]), int(item[k]), max(0, int(start[k])), min(int(end[k]), int(lengths[doc[k]]))
            if slop and (d, i) in exact:
                continue
            if runs and runs[-1][:2] == [d, i] and a <= runs[-1][3]:
                runs[-1][3] = max(b, runs[-1][3])
            else:
                runs.append([d, i, a, b])
        for d, i, a, b in runs:
            if not slop:
                exact.add((d, i))
            out[d].append({"item_id": tests.items[i], "start": a, "end": b, "exact": not slop})
    return out


def blocks_of(benchmark: DataFrame, id_col: str, text_col: str, most: int) -> Iterator[list]:
    """The benchmark's items with their words, in lists of about ``most`` words."""
    block, size = [], 0
    for item, text in benchmark.select(F.col(id_col).cast("string"), F.col(text_col).cast("string")).toLocalIterator():
        if words := words_of(text or ""):
            block.append((item, words))
            size += len(words)
        if size >= most:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_passages(docs: DataFrame, benchmark: DataFrame, width: int = 10, slack: int = 0, id_col: str = "doc_id",
                  text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
                  block_words: int = 500_000) -> DataFrame:
    """All columns of ``docs`` with ``n_words`` and ``matches``: the passages of benchmark items in each row.

    A match is exact if ``width`` consecutive item words (or all words of a
    shorter item) follow each other in the document; ``start`` and ``end`` count
    words. With ``slack`` over 0, items without an exact match in a row also
    match where each word of a window is at most that far off its place.

    Null texts have no words and no matches, on either side; an item without an
    id still matches, with a null ``item_id``. Repeated rows are searched alike.
    Columns of ``docs`` named as the two new ones are replaced. The benchmark is
    sent out in blocks of ``block_words`` words, each searched in turn.
    """
    sc = docs.sparkSession.sparkContext
    out = docs.withColumn("n_words", F.lit(0).cast("long")).withColumn("matches", F.array().cast(MATCHES))
    names = out.columns
    text_at, words_at, matches_at = names.index(text_col), names.index("n_words"), names.index("matches")

    def searched(tests) -> callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches, text_col, 8_000_000):
                split = [words_of(t or "") for t in batch.column(text_at).to_pylist()]
                lengths = np.array([len(w) for w in split], np.int64)
                columns = list(batch.columns)
                if tests is not None:
                    index = PositionIndex(split, tests.value.words, width + slack)
                    found = passages(index, tests.value, lengths, slack)
                    if found:
                        columns[matches_at] = pa.array(
                            [old + found.get(i, []) for i, old in enumerate(columns[matches_at].to_pylist())],
                            batch.schema.field(matches_at).type)
                columns[words_at] = pa.array(lengths)
                yield pa.RecordBatch.from_arrays(columns, names=names)
        return run

    blocks = [sc.broadcast(test_set(b, width)) for b in blocks_of(benchmark, item_col, item_text_col, block_words)]
    for block in blocks or [None]:
        out = out.mapInArrow(searched(block), T.StructType([T.StructField(f.name, f.dataType) for f in out.schema]))
    return out
