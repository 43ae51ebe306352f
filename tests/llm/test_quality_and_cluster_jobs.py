"""The jobs over whole tables: columns, digests and sums as plain Python gives them."""

import hashlib
import random

from bokslut.llm import queries
from tests.llm.test_clusters import lloyd
from tests.llm.test_quality import brute_force


def test_cluster_job(spark, scratch):
    rng = random.Random(2)
    rows = [(i, [rng.choice((-0.5, 0.25)) + rng.gauss(0, 0.1) for _ in range(64)], "") for i in range(90)] + [(90, [0.0] * 63, "")]
    spark.createDataFrame([r[:2] for r in rows], "vec_id long, embedding array<double>").write.parquet(f"{scratch}/embeddings.parquet")
    expected, centroids = lloyd(rows, 8, 10, 64, 1024, 3)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    own = [sum(d for _, c, d in expected if c == n) for n in range(8)]
    got = queries.vector_clusters(spark, scratch)
    assert got.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        ((i, c, d, own[c], sum(own), digests[c]) for i, c, d in expected), key=str)


def test_quality_job(spark, scratch):
    texts = [None, "a b c " * 30, " ".join(f"word{i}" for i in range(60)), "# | #\n" * 20]
    spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string"
                          ).write.parquet(f"{scratch}/documents.parquet")
    got = sorted(tuple(r)[:8] for r in queries.quality_verdicts(spark, scratch).collect())
    assert [r[:6] for r in got] == [(i, *brute_force(t)) for i, t in enumerate(texts)]
    assert [r[6] for r in got] == [True, True, False, True] and not any(r[7] for r in got if r[6])
