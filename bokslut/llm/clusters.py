"""Lloyd's clustering with bounds that spare most distance calculations, and the same result.

For every vector the distances to all centroids are kept as they were when last
calculated. Where the centroids stood then is known, since all rounds' centroids are
kept; so a centroid's distance has changed by at most the length of its whole way
since, start to end. That is never more, and mostly less, than the sum of its steps.
A vector whose own centroid is nearest under these bounds stays; others are compared
with all centroids again, exactly.

Components are whole numbers and distances are compared as such, so neither the order
of rows nor their partitions change a result.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bokslut.session import work_root

BLOCK = 4096  # vectors that travel as one row
LARGEST = 2 ** 27  # of components: squared differences of 64 pairs still add up within 64 bits
STATE = "ids binary, known binary, vectors binary, nearest binary, seen binary, distances binary"


def blocks(size: int):
    """Pack (id, components) rows into blocks that no centroid has been compared with."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                ids, vectors = part.column(0), part.column(1).flatten().to_numpy().astype(np.int32)
                n = part.num_rows
                yield as_row(ids.fill_null(0).to_numpy(), ids.is_valid().to_numpy(zero_copy_only=False), vectors.reshape(n, size),
                             np.zeros(n, np.int16), np.full(n, -1, np.int16), np.empty((n, 0), np.float32))
    return run


def as_row(*arrays: np.ndarray) -> pa.RecordBatch:
    names = [field.split()[0] for field in STATE.split(", ")]
    return pa.RecordBatch.from_pydict({name: [a.tobytes()] for name, a in zip(names, arrays)})


def read_rows(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[list[np.ndarray]]:
    kinds = [np.int64, np.bool_, np.int32, np.int16, np.int16, np.float32]
    for batch in batches:
        for row in range(batch.num_rows):
            arrays = [np.frombuffer(c[row].as_py(), kind) for c, kind in zip(batch.columns, kinds)]
            n = len(arrays[0])
            arrays[2] = arrays[2].reshape(n, size)
            arrays[5] = arrays[5].reshape(n, -1)
            yield arrays


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact, in whole numbers (see ``LARGEST``)."""
    out = np.empty((len(vectors), len(centroids)), np.int64)
    for k, centroid in enumerate(centroids):
        away = vectors - centroid
        out[:, k] = np.einsum("nd,nd->n", away, away)
    return out


def may_change(nearest: np.ndarray, seen: np.ndarray, distances: np.ndarray, history: np.ndarray) -> np.ndarray:
    """Whether the bounds leave room for another centroid than the nearest one so far."""
    way = np.linalg.norm(history - history[-1], axis=2)[seen]  # of each centroid since the vector was compared
    rows = np.arange(len(nearest))
    farthest = distances[rows, nearest] + way[rows, nearest]
    closest = distances - way
    closest[rows, nearest] = np.inf
    return ~(farthest * (1 + 1e-5) < closest.min(axis=1) * (1 - 1e-5))  # more than stored distances are rounded by


def assign(history: np.ndarray, size: int):
    """Compare with the last centroids of the history what the bounds do not settle."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = len(history) - 1
        for ids, known, vectors, nearest, seen, distances in read_rows(batches, size):
            nearest, seen = nearest.copy(), seen.copy()
            if now == 0:
                distances, open_rows = np.empty((len(ids), history.shape[1]), np.float32), np.arange(len(ids))
            else:
                distances, open_rows = distances.copy(), np.flatnonzero(may_change(nearest, seen, distances, history))
            exact = squared_distances(vectors[open_rows], history[-1])
            nearest[open_rows], seen[open_rows] = exact.argmin(axis=1), now  # of equal ones the first
            distances[open_rows] = np.sqrt(exact)
            yield as_row(ids, known, vectors, nearest, seen, distances)
    return run


def sums(k: int, size: int):
    """Each cluster's number of vectors and sum of components, added up over a task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, size + 1), np.int64)
        for _, _, vectors, nearest, _, _ in read_rows(batches, size):
            for c in np.unique(nearest):
                own = vectors[nearest == c]
                total[c] += np.append(own.sum(axis=0, dtype=np.int64), len(own))
        yield pa.RecordBatch.from_pydict({
            "cluster": np.repeat(np.arange(k, dtype=np.int32), size + 1),
            "component": np.tile(np.arange(size + 1, dtype=np.int32), k), "total": total.ravel()})
    return run


def moved(assigned: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The rounded-down mean of each cluster; an empty one keeps its centroid."""
    k, size = centroids.shape
    total = np.zeros((k, size + 1), object)  # Python's whole numbers, which have no largest
    for cluster, component, value in (assigned.mapInArrow(sums(k, size), "cluster int, component int, total long")
                                      .groupBy("cluster", "component").agg(F.sum(F.col("total").cast("decimal(38,0)"))).collect()):
        total[cluster, component] = int(value)
    return np.array([[int(x // row[-1]) for x in row[:-1]] if row[-1] else old.tolist()
                     for row, old in zip(total, centroids)], np.int64)


def clusters(vectors: DataFrame, k: int = 8, rounds: int = 10, size: int = 64, scale: int = 1024, seed: int = 3,
             id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, DataFrame]:
    """``vec_id``, ``cluster`` and ``distance`` of each vector; ``cluster``, ``centroid`` and ``inertia`` of each cluster.

    Components become ``floor(scale * x)``; distances are squared. Vectors of another
    length than ``size``, null ones and those with a null or non-finite component are
    left out; so are those with a scaled component of ``LARGEST`` or more on either side,
    whose distances could not be exact. Clusters start at the k vectors with the smallest
    SHA-256 of ``<seed>:<id>``, or at all of them if there are fewer; rows without an id
    are assigned but start none. Of equally near clusters the first is taken. Repeated
    rows count each. With no vectors both results are empty.
    """
    spark = vectors.sparkSession
    value = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale))
    whole = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < LARGEST))  # NaN is above all
    rows = vectors.where((F.size(vector_col) == size) & whole).select(
        F.col(id_col).cast("long").alias("id"), value.cast("array<int>").alias("vector"))
    first = (rows.where("id IS NOT NULL").orderBy(F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("id").cast("string")), 256), "vector")
             .limit(k).collect())
    folder = f"{work_root(spark)}/clusters-{uuid.uuid4().hex}"
    history = np.array([r.vector for r in first], np.int64).reshape(1, len(first), size)

    state = rows.mapInArrow(blocks(size), STATE).persist(StorageLevel.DISK_ONLY)
    for _ in range(rounds if first else 0):
        before, state = state, state.mapInArrow(assign(history, size), STATE).persist(StorageLevel.DISK_ONLY)
        history = np.concatenate([history, moved(state, history[-1])[None]])
        before.unpersist()
    final = history[-1]

    def results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, known, vectors, nearest, _, _ in read_rows(batches, size):
            away = vectors - final[nearest]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, mask=~known), pa.array(nearest.astype(np.int32)),
                 pa.array(np.einsum("nd,nd->n", away, away))], names=["vec_id", "cluster", "distance"])

    (state.mapInArrow(assign(history, size), STATE) if first else state.limit(0)).mapInArrow(results, "vec_id long, cluster int, distance long").write.parquet(folder)
    state.unpersist()
    assigned = spark.read.parquet(folder)
    places = spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(final)], "cluster int, centroid array<long>")
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia"))
    return assigned, places.join(inertia, "cluster", "left").fillna(0, ["inertia"])
