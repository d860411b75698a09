"""Recall against brute force, and exact ranks where all vectors are candidates."""

import numpy as np
from pyspark.sql import functions as F

from fiberlens.llm import neighbors


def brute(ids: np.ndarray, vectors: np.ndarray, query: int, k: int) -> list[int]:
    score = vectors.astype(float) @ vectors[list(ids).index(query)].astype(float)
    return [int(i) for i in ids[np.lexsort((ids, -score))] if i != query][:k]


def frame(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(4)


def test_recall(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "BLOCK_VECTORS", 2500)
    rng = np.random.default_rng(8)
    centers = rng.normal(size=(10, 32))
    vectors = (centers[rng.integers(0, 10, 6000)] * 0.5 + rng.normal(size=(6000, 32))).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    found = neighbors.nearest(frame(spark, [(i, v.tolist()) for i, v in enumerate(vectors)]), F.col("vec_id") % 50 == 0, 20).collect()
    got = {}
    for r in found:
        got.setdefault(r.query_id, set()).add(r.vec_id)
        assert abs(r.score - float(vectors[r.query_id].astype(float) @ vectors[r.vec_id].astype(float))) < 1e-12
    assert len(got) == 120 and all(len(v) == 20 for v in got.values())
    recall = np.mean([len(v & set(brute(np.arange(6000), vectors, q, 20))) / 20 for q, v in got.items()])
    assert recall >= 0.9


def test_odd_vectors_and_ties(spark):
    nan, inf = float("nan"), float("inf")
    same = [(i, [1.0, 0.5]) for i in range(100, 150)]
    odd = [(0, None), (5, [nan, 1.0]), (10, [inf, 1.0]), (15, [0.0, 0.0]), (25, [None, 1.0]), (None, [1.0, 1.0]), (35, [])]
    rows = [*same, *odd, (1, [2.0, 0.0]), (2, [-1.0, 0.0]), (20, [1.0, 0.0])]
    found = neighbors.nearest(frame(spark, rows), F.col("vec_id") % 5 == 0, 3).orderBy("query_id", "rank").collect()
    good = [r for r in rows if r[0] in (1, 2, 20) or r in same]
    ids, vectors = np.array([i for i, _ in good]), np.array([v for _, v in good])
    want = [(q, n, v) for q in sorted(i for i in ids.tolist() if i % 5 == 0) for n, v in enumerate(brute(ids, vectors, q, 3), 1)]
    assert [(r.query_id, r["rank"], r.vec_id) for r in found] == want


def test_repeated_rows_do_not_hide_neighbours(spark):
    rows = [(20, [1.0, 0.0])] * 30 + [(25, [1.0, 0.0]), (3, [0.5, 0.5]), (4, [0.25, 0.0]), (5, [0.1, 0.1]), (5, [9.0, 9.0])]
    found = neighbors.nearest(frame(spark, rows), F.col("vec_id") == 20, 3).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(25, 1.0), (3, 0.5), (4, 0.25)]


def test_exact_search_over_blocks_batches_and_lengths(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "BLOCK_VECTORS", 70)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "9")
    rng = np.random.default_rng(2)
    vectors = np.round(rng.normal(size=(300, 7)), 1).astype(np.float32)
    short = np.round(rng.normal(size=(40, 3)), 1).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate([*vectors, *short])]
    found = neighbors.nearest(frame(spark, rows), F.col("vec_id") % 10 == 0, 20, share=1.0).orderBy("query_id", "rank").collect()
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    got = {}
    for r in found:
        got.setdefault(r.query_id, []).append(r.vec_id)
    for q in range(0, 340, 10):
        ids, same = (np.arange(300), vectors) if q < 300 else (np.arange(300, 340), short)
        score = (same.astype(float) * same[q - ids[0]].astype(float)).sum(axis=1)
        assert got[q] == [int(i) for i in ids[np.lexsort((ids, -score))] if i != q][:20]


def test_few_and_no_vectors(spark):
    two = frame(spark, [(1, [1.0]), (2, [2.0])])
    assert [(r.query_id, r.vec_id) for r in neighbors.nearest(two, F.col("vec_id") == 1, 20).collect()] == [(1, 2)]
    assert neighbors.nearest(two.limit(0), F.lit(True), 20).count() == 0
