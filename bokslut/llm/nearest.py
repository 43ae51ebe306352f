"""The k vectors with the largest inner product for each query vector, exactly.

Vectors travel in blocks. For a block of queries against a block of vectors, the
inner product of two vectors is at most the sum over segments of length l of
``l * (mean * mean + deviation * deviation)`` (equivalently, their distance is at
least that of the segment statistics). Bounds from a few long segments come first,
then from more and shorter ones; products are computed only for pairs whose
bound reaches the k-th best product known.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEVELS = (4, 16)  # segments per vector, coarse to fine
BLOCK = 1024      # vectors in a block
BLOCKS = "size int, ids binary, vectors binary"


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack (id, array of doubles) rows of equal length together, as floor(256 * x)."""
    def packed(size: int, rows: list) -> pa.RecordBatch:
        vectors = np.floor(256 * np.array([v for _, v in rows], np.float64))
        return pa.RecordBatch.from_pydict({"size": pa.array([size], pa.int32()), "ids": [np.array(
            [i for i, _ in rows], np.int64).tobytes()], "vectors": [vectors.tobytes()]})

    waiting: dict[int, list] = defaultdict(list)
    for batch in batches:
        for key, vector in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            rows = waiting[len(vector)]
            rows.append((key, vector))
            if len(rows) == BLOCK:
                yield packed(len(vector), waiting.pop(len(vector)))
    for size, rows in waiting.items():
        yield packed(size, rows)


def statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Segment means and deviations, scaled so that a product of two rows bounds the vectors' own."""
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    return np.hstack([f(p, axis=1)[:, None] * np.sqrt(p.shape[1]) for f in (np.mean, np.std) for p in parts])


def best_pairs(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
               k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of queries and vectors, and products, of every pair that can be among a query's k best here."""
    bound = statistics(queries, LEVELS[0]) @ statistics(vectors, LEVELS[0]).T
    own = query_ids[:, None] == ids[None, :]
    bound[own] = -np.inf
    first = np.argpartition(-bound, min(k, len(ids)) - 1, axis=1)[:, :k]
    known = np.einsum("qd,qkd->qk", queries, vectors[first])
    known[np.take_along_axis(own, first, 1)] = -np.inf
    least = known.min(axis=1) if first.shape[1] == k else np.full(len(queries), -np.inf)
    slack = 1e-9 * np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max() + 1e-6  # of rounding
    q, v = np.nonzero((bound >= (least - slack)[:, None]) & ~own)
    for level in LEVELS[1:]:
        a, b = statistics(queries, level), statistics(vectors, level)
        keep = np.concatenate([np.einsum("pd,pd->p", a[q[i:i + 65536]], b[v[i:i + 65536]]) >= (least - slack)[q[i:i + 65536]]
                               for i in range(0, len(q), 65536)] or [np.empty(0, bool)])
        q, v = q[keep], v[keep]
    product = np.concatenate([np.einsum("pd,pd->p", queries[q[i:i + 65536]], vectors[v[i:i + 65536]])
                              for i in range(0, len(q), 65536)] or [np.empty(0)])
    keep = product >= least[q]
    return q[keep], v[keep], product[keep]


def search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                size, *data = (c[row].as_py() for c in batch.columns)
                query_ids, ids = np.frombuffer(data[0], np.int64), np.frombuffer(data[2], np.int64)
                queries, vectors = (np.frombuffer(d).reshape(-1, size) for d in (data[1], data[3]))
                q, v, product = best_pairs(query_ids, queries, ids, vectors, k)
                order = np.lexsort((ids[v], -product, q))
                nth = np.arange(len(order)) - np.searchsorted(q[order], q[order])
                order = order[nth < k]
                yield pa.RecordBatch.from_pydict({"query_id": query_ids[q[order]], "vec_id": ids[v[order]],
                                                  "score": product[order].astype(np.int64)})
    return run


def nearest(vectors: DataFrame, queries: Column, k: int = 5, parts: int = 32, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the k best vectors for each query.

    Queries are the rows of ``vectors`` that meet the condition; each is compared
    with every row of another id and equal length, by the inner product of
    floor(256 * x); ties go to the smaller id. Rows without an id, a vector or a
    finite component take no part, and neither do empty vectors. Repeated
    candidates count each, repeated queries once. ``parts`` is the number of tasks
    that share the vectors; queries are sent to each of them in blocks.
    """
    value = F.col(vector_col)
    whole = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(id_col).isNotNull() & (F.size(value) > 0) & whole)
    columns = [F.col(id_col).cast("long").alias("id"), value.cast("array<double>").alias("vector")]
    stored = (rows.select(*columns).mapInArrow(blocks, BLOCKS)
              .withColumn("part", (F.abs(F.xxhash64("ids")) % parts).cast("int")))
    asked = (rows.where(queries).select(*columns).distinct().mapInArrow(blocks, BLOCKS)
             .select("size", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"),
                     F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")))
    found = (stored.join(asked, ["part", "size"]).select("size", "query_ids", "queries", "ids", "vectors")
             .mapInArrow(search(k), "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
