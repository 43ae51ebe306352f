"""Best inner products against a comparison of all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from bokslut.llm.nearest import nearest


@pytest.mark.parametrize("size", [3, 64])
def test_same_as_all_pairs(spark, size):
    rng = np.random.default_rng(size)
    vectors = np.round(rng.normal(size=(1500, size)) * 0.2, 1 if size == 3 else 6)  # few values: many ties
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    odd = [(5000, None, 1), (5050, [None] * size, 1), (5100, [float("nan")] * size, 1), (None, [1.0] * size, 1),
           (5150, [], 1), (5200, [1.0] * (size + 1), 1)]
    got = nearest(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score int"),
                  F.col("vec_id") % 50 == 0, k=5, parts=3).collect()
    whole = np.floor(256 * vectors).astype(int)
    expected = []
    for q in range(0, 1500, 50):
        score = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(1500), -score)) if i != q][:5]
        expected += [(q, r, int(i), int(score[i])) for r, i in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == expected


def test_fewer_than_k_and_empty(spark):
    df = spark.createDataFrame([(0, [1.0]), (7, [2.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in nearest(df, F.col("vec_id") == 0).collect()] == [(0, 1, 7, 256 * 512)]
    assert nearest(df.limit(0), F.col("vec_id") == 0).count() == 0
