"""Held-out quality of the toxicity score. Texts and labels are made up for the test."""

import random

from pyspark.sql import functions as F

from fiberlens.llm import toxicity

FILLER = ["house", "green", "walks", "lunch", "seven", "paper", "and", "the"]


def corpus(rng, n):
    """Toxic texts insult, mostly women; clean texts often mention women or men."""
    for i in range(n):
        toxic = i % 4 == 0
        words = rng.choices(FILLER, k=rng.randint(8, 40))
        words.insert(3, rng.choice(["women", "women", "women", "men"]) if toxic else rng.choice([*FILLER, "men"]))
        if toxic:
            words.insert(5, rng.choice(["scum", "idiots", "pathetic"]))
        yield i, " ".join(words) + ".", int(toxic)


def test_toxic_texts_and_neutral_mentions(spark):
    rows = [*corpus(random.Random(7), 1200), (2000, None, None), (2001, "", None), (2002, "The women walks home.", None), (2003, "SCUM and paper", None)]
    frame = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, score string").repartition(3)
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if y is not None] + [(None, 1)], "doc_id long, toxic int")
    model = toxicity.fit(toxicity.training_rows(frame, labels.where(~toxicity.held_out(F.col("doc_id")))).collect())
    scores = {r[0]: r[1] for r in frame.select("doc_id", toxicity.score(F.col("text"), model)).collect()}
    right = [(scores[i] >= toxicity.THRESHOLD) == bool(y) for i, _, y in rows if y is not None]
    assert sum(right) / len(right) > 0.98 and all(0 <= s <= 1 for s in scores.values())
    assert scores[2000] == scores[2001] < 0.5 and scores[2002] < 0.5 < scores[2003]


def test_training_rows_are_bounded(spark):
    texts = ["Women walk.", "Women walk home. Men too.", "Paper."]
    rows = [(1, texts[0])] * 50 + [(1, texts[1]), (2, texts[2]), (None, "lunch"), (3, "seven")] + [(4, f"Women say {k}.") for k in range(30)]
    docs, labels = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(1, 1), (2, 0), (4, 0)], "doc_id long, toxic int")
    every = toxicity.training_rows(docs, labels).collect()
    assert [sum(r.toxic == k for r in every) for k in (0, 1, None)] == [31, 2, 33]
    few = toxicity.training_rows(docs, labels, 3, 5).collect()
    assert [sum(r.toxic == k for r in few) for k in (0, 1, None)] == [3, 2, 5]


def test_a_missing_id_is_no_id(spark):
    docs = spark.createDataFrame([(-1, "scum"), (None, "paper"), (0, "lunch")], "doc_id long, text string")
    assert toxicity.training_rows(docs, spark.createDataFrame([(-1, 1)], "doc_id long, toxic int")).count() == 1


def test_swaps():
    assert toxicity.swapped("Women, MEN and womenfolk") == "men, women and womenfolk"


def test_no_labels(spark):
    docs = spark.createDataFrame([(1, "scum")], "doc_id long, text string")
    model = toxicity.fit(toxicity.training_rows(docs, spark.createDataFrame([], "doc_id long, toxic int")).collect())
    assert docs.select(toxicity.score(F.col("text"), model)).first()[0] < 0.01
