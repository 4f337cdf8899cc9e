import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from bizcal.llm import top_k
from bizcal.llm.jobs import nearest_embeddings


def expected(rows, k, asks):
    out = []
    for q, v in rows.items():
        if asks(q):
            scored = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in rows.items() if i != q)
            out += [(q, n, i, -s) for n, (s, i) in enumerate(scored[:k], 1)]
    return sorted(out)


def test_equals_comparing_all(spark, monkeypatch):
    monkeypatch.setattr(top_k, "PER_BUCKET", 60)
    monkeypatch.setattr(top_k, "PER_BLOCK", 20)
    rng = np.random.default_rng(1)
    rows = {i: (rng.integers(-9, 10, 6) * rng.choice([1, 1, 1, 5])).tolist() for i in range(300)}
    rows |= {i: rows[0] for i in range(300, 340)} | {400: [0] * 6, 402: [], 404: [100]}  # ties, no length, short ones
    odd = [(500, None), (502, [1.0, None]), (504, [float("nan")]), (506, [float("inf")]), (None, [1.0]), (0, [float(x) for x in rows[0]])]
    data = [(i, [float(x) for x in v]) for i, v in rows.items()] + odd
    vectors = spark.createDataFrame(data, "vec_id long, embedding array<double>").withColumn("score", F.lit(1))
    got = top_k.exact_top_k(vectors, F.col("vec_id") % 2 == 0, 7).collect()
    assert sorted(map(tuple, got)) == expected(rows, 7, lambda i: i % 2 == 0)
    assert top_k.exact_top_k(vectors.limit(0), F.col("vec_id") % 2 == 0, 7).count() == 0


def test_pruning_keeps_all_results():
    rng = np.random.default_rng(2)
    data = np.floor(64 * (c := rng.normal(size=(400, 8))) / np.linalg.norm(c, axis=1)[:, None])
    frame = pd.DataFrame({"id": range(400), "vector": list(data), "length": np.linalg.norm(data, axis=1)})
    for floor in (-np.inf, 500.0, 2500.0, 3600.0):
        got = top_k.search_bucket(frame[:50].assign(threshold=floor), frame, 5)
        for q in range(50):
            scores = data @ data[q]
            want = sorted((-s, i) for i, s in enumerate(scores) if i != q and s >= floor)[:5]
            assert [(-r.score, r.vec_id) for r in got[got.query_id == q].itertuples()] == want


def test_embeddings_table(spark, sf001):
    table = spark.read.parquet(f"{sf001}/embeddings.parquet").collect()
    rows = {r.vec_id: [int(np.floor(64 * float(x))) for x in r.embedding] for r in table}
    got = nearest_embeddings(spark, sf001).select("query_id", "rank", "vec_id", "score").collect()
    assert sorted(map(tuple, got)) == expected(rows, 20, lambda i: i % 20 == 0)
