import numpy as np
import pytest
from pyspark.sql import functions as F

from postgrain.llm import topk


def _brute_force(vectors, k):
    rows = [(i, np.floor(np.array(v, dtype=np.float64) * 64).astype(int)) for i, v in vectors]
    out = []
    for q, x in rows:
        if q % 20 == 0:
            best = sorted((-int(x @ y), i) for i, y in rows if i != q)[:k]
            out += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    return sorted(out)


@pytest.mark.parametrize("size", [1, 3e4, 1e6])
def test_equals_brute_force(spark, monkeypatch, size):
    rng = np.random.default_rng(2)
    v = rng.normal(size=(700, 8)).astype(np.float32)
    v[300:420] = v[17]  # ties
    v[5] *= 30
    v *= np.float32(size)  # scores beyond 2^43 and beyond 2^53
    vectors = [(i, x.tolist()) for i, x in enumerate(v)]
    # Made up for the test: vectors that take no part.
    odd = [(1000, None), (1020, []), (1040, [None] * 8), (1060, [float("nan")] * 8), (1080, [float("inf")] * 8),
           (1100, [1.0]), (None, [1.0] * 8)]
    df = spark.createDataFrame(vectors + odd, "vec_id int, embedding array<float>").withColumn("v", F.lit(1))
    monkeypatch.setattr(topk, "QUERY_BLOCK", 20)
    monkeypatch.setattr(topk, "CANDIDATE_BLOCK", 150)
    monkeypatch.setattr(topk, "STEP", 16)
    got = topk.top_inner_products(topk.whole_vectors(df), F.col("vec_id") % 20 == 0, k=5)
    assert sorted(tuple(r) for r in got.collect()) == _brute_force(vectors, 5)


def test_few_and_no_vectors(spark):
    few = [(i, [float(i), 1.0]) for i in (0, 1, 20)]
    df = spark.createDataFrame(few, "vec_id long, embedding array<float>")
    got = topk.top_inner_products(topk.whole_vectors(df), F.col("vec_id") % 20 == 0)
    assert sorted(tuple(r) for r in got.collect()) == _brute_force(few, 20)
    assert topk.top_inner_products(topk.whole_vectors(df.limit(0)), F.col("vec_id") % 20 == 0).count() == 0
