"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Fingerprints are cut into groups of bits that tend to be equal together. By the
generalised pigeonhole principle, if two fingerprints differ in at most ``d``
bits and the groups' thresholds t satisfy sum(t + 1) = d + 1, some group differs
in at most its own t bits (a threshold of -1 leaves a group out). The thresholds
are those with the least work, found by dynamic programming over the number of
probes and the number of candidate pairs that the bits' statistics, taken over
all fingerprints, lead to expect. Each fingerprint is stored under its groups'
values and probes all values within the threshold; pairs found are verified on
all 64 bits.

Documents with equal fingerprints are one class: only distinct fingerprints are
compared, however many copies a document has.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bokslut.llm.components import connected_components
from bokslut.llm.texts import id_and_text, lower_words, small_batches
from bokslut.session import work_root

BITS = 64


def fingerprint(words: list[bytes], shingle: int = 4, seed: int = 42) -> int:
    """A bit is 1 if it is set in over half of the shingles' XXH64 hashes; 0 without words."""
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if n > 1 else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), np.uint64, n)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``fp`` (the fingerprint as a signed long) per row; null texts have no words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [fingerprint(lower_words(t), shingle) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], names=["doc_id", "fp"])
    return id_and_text(docs, id_col, text_col).mapInArrow(run, "doc_id long, fp long")


@dataclass(frozen=True)
class BitStatistics:
    """Number of fingerprints, share of ones per bit, and correlation of bits."""

    n: int
    ones: np.ndarray
    correlation: np.ndarray


def bit_statistics(fps: DataFrame) -> BitStatistics:
    """Gathered over all rows; each task sends one 64 x 64 table of counts, summed by Spark."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            total += bits.T @ bits
        yield pa.RecordBatch.from_pydict({"cell": np.arange(BITS * BITS, dtype=np.int32), "n": total.ravel()})

    both = np.zeros(BITS * BITS)
    for cell, n in fps.select("fp").mapInArrow(run, "cell int, n double").groupBy("cell").agg(F.sum("n")).collect():
        both[cell] = n
    n, both = fps.count(), both.reshape(BITS, BITS)
    ones = both.diagonal() / max(n, 1)
    spread = np.sqrt(ones * (1 - ones))
    correlation = (both / max(n, 1) - np.outer(ones, ones)) / np.maximum(np.outer(spread, spread), 1e-9)
    return BitStatistics(n, ones, np.abs(correlation))


def bit_groups(correlation: np.ndarray, parts: int) -> list[list[int]]:
    """Cut the bits into groups of about equal size, each grown by the bit most correlated with it."""
    free, out = set(range(BITS)), []
    for k in range(parts):
        group = [max(free, key=lambda b: correlation[b, list(free)].sum())]
        free.remove(group[0])
        while len(group) < BITS // parts + (k < BITS % parts):
            group.append(max(free, key=lambda b: correlation[b, group].sum()))
            free.remove(group[-1])
        out.append(sorted(group))
    return out


def thresholds(groups: list[list[int]], stats: BitStatistics, distance: int) -> tuple[float, list[int]]:
    """The least expected work and each group's threshold, for sum(t + 1) = distance + 1."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for group in groups:
        differ = np.zeros(len(group) + 1)  # chance that two fingerprints differ in so many bits of the group
        differ[0] = 1
        for p in 2 * stats.ones[group] * (1 - stats.ones[group]):
            differ[1:] = differ[1:] * (1 - p) + differ[:-1] * p
            differ[0] *= 1 - p
        work, probes, pairs = [0.0], 0, 0.0
        for t in range(min(distance, len(group)) + 1):
            probes += comb(len(group), t)
            pairs += stats.n ** 2 * differ[t]
            work.append(stats.n * probes + pairs)
        found: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for t, more in enumerate(work, start=-1):
                total = used + t + 1
                if total <= distance + 1 and (total not in found or cost + more < found[total][0]):
                    found[total] = cost + more, [*chosen, t]
        best = found
    return best[distance + 1]


def links(fps: DataFrame, distance: int = 4) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints, a < b, at most ``distance`` bits apart."""
    stats = bit_statistics(fps)
    plans = [(groups, *thresholds(groups, stats, distance))
             for groups in (bit_groups(stats.correlation, parts) for parts in range(2, distance + 2))]
    groups, _, chosen = min(plans, key=lambda p: p[1])

    def signed(bits: tuple[int, ...]) -> int:
        value = sum(1 << b for b in bits)
        return value - (1 << BITS) if value >> (BITS - 1) else value

    def probe(part: int, value: Column, flips: list[int]) -> Column:
        return F.transform(F.lit(flips).cast("array<bigint>"), lambda flip: F.struct(
            F.lit(part).alias("part"), value.bitwiseXOR(flip).alias("value")))

    stored, probes = [], []
    for k, (group, most) in enumerate(zip(groups, chosen)):
        if most >= 0:
            own = F.col("fp").bitwiseAND(F.lit(signed(tuple(group))))
            stored.append(F.struct(F.lit(k).alias("part"), own.alias("value")))
            flips = [signed(bits) for t in range(most + 1) for bits in combinations(group, t)]
            probes.append(probe(k, own, flips))
    kept = fps.select(F.col("fp").alias("b"), F.inline(F.array(*stored)))
    probing = fps.select(F.col("fp").alias("a"), F.inline(F.concat(*probes)))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    return (probing.join(kept, (probing["part"] == kept["part"]) & (probing["value"] == kept["value"])
                         & (F.col("a") < F.col("b")) & near).select("a", "b").distinct())


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, distance: int = 4, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """``doc_id``, ``fp`` and ``component_id`` per row of ``docs``.

    ``component_id`` is the smallest id reachable over fingerprints at most
    ``distance`` bits apart, the row's own included. Null and empty texts have
    fingerprint 0 and are linked like others; null ids take no part in the
    smallest. Repeated rows each get a row; an empty table gives none.
    """
    work_root(docs.sparkSession)
    found = fingerprints(docs, shingle, id_col, text_col).checkpoint()
    classes = found.groupBy("fp").agg(F.min("doc_id").alias("first_id")).checkpoint()
    roots = connected_components(links(classes, distance))
    linked = classes.join(roots, classes["fp"] == roots["node"])
    least = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    moved = linked.join(least, "root").select("fp", F.col("component_id").alias("reached"))
    classes = classes.join(moved, "fp", "left").select(
        "fp", F.coalesce("reached", "first_id").alias("component_id"))
    return found.join(classes, "fp").select("doc_id", "fp", "component_id")
