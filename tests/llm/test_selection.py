"""Importance resampling on documents whose kind is known."""

import random

import numpy as np
from pyspark.sql import functions as F

from fiberlens.llm import selection


def test_good_documents_are_drawn(spark):
    rng = random.Random(1)
    words = ["river", "stone", "walks", "under", "light", "and", "the", "of"]
    prose = [" ".join(rng.choices(words, k=40)) for _ in range(300)]
    junk = [" ".join(rng.choice(words) + rng.choice(["###", "$$$"]) for _ in range(40)) for _ in range(100)]
    junk += [" ".join(w for w in rng.choices(words, k=5) for _ in range(30)) for _ in range(100)]
    texts = [*enumerate(prose + junk), (900, None), (901, ""), (902, " . ")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, selected string").repartition(4)
    labels = [(i, int(i < 300)) for i in range(0, 500, 2)] + [(None, 1), (7, None), (0, 1)]
    scored = selection.good_documents(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    rows = {r.doc_id: r for r in scored.collect()}
    assert scored.columns == ["doc_id", "text", "selected", "log_weight", "draw"] and len(rows) == len(texts)
    chosen = {i for i, r in rows.items() if r.selected}
    assert len(chosen & set(range(300))) >= 297 and not chosen & set(range(300, 500))
    assert rows[900].log_weight == rows[901].log_weight == 0 and {900, 901} <= chosen
    assert {r.doc_id: r.draw for r in scored.collect()} == {i: r.draw for i, r in rows.items()}


def test_kth_largest(spark):
    rng = random.Random(2)
    for values in ([1.0] * 9, [rng.gauss(0, 1e3) for _ in range(500)] + [5.0] * 20, [float(10**k) for k in range(30)]):
        frame = spark.createDataFrame([(v,) for v in values], "value double")
        for k in (1, 2, 7, len(values) - 1):
            assert selection.kth_largest(frame, k, bins=16) == sorted(values, reverse=True)[k - 1]
        assert selection.kth_largest(frame, len(values)) == -np.inf and selection.kth_largest(frame, 0) == np.inf


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "c")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert selection.good_documents(docs, none).where("selected").count() == 2
    assert selection.good_documents(docs.where(F.lit(False)), none).count() == 0


def test_gumbel_noise(spark):
    mean, spread = spark.range(50_000).select(selection.gumbel(F.col("id")).alias("g")).agg(F.mean("g"), F.stddev("g")).first()
    assert abs(mean - 0.5772) < 0.03 and abs(spread - 1.2825) < 0.03
