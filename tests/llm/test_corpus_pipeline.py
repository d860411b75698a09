"""The corpus pipeline on small tables with known contents. All texts are made up."""

import os
import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, selected string, copies string, component_id string"
WORDS = {
    "en": ["river", "stone", "walks", "under", "light", "the", "of", "morning"], "de": ["fluss", "stein", "unter", "der", "licht", "morgen"],
    "es": ["piedra", "camina", "bajo", "luz", "el", "noche"], "fr": ["pierre", "marche", "sous", "la", "nuit", "les"],
}
LEAK = "which of these seven planets turns fastest around its own axis"


def write(spark, folder, docs, labels, benchmark):
    spark.createDataFrame(docs, COLUMNS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def stages(spark, folder):
    """The documents after each stage, by its name."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{folder}/after-{number}")
        out[name] = docs = spark.read.parquet(f"{folder}/after-{number}")
    return out


def test_each_stage_takes_effect(spark, scratch_dir):
    rng = random.Random(4)
    texts = {i: (lang, " ".join(rng.choices(WORDS[lang], k=rng.randint(40, 90)))) for i, lang in enumerate(rng.choices(list(WORDS), [6, 2, 1, 1], k=300))}
    junk = {i: ("en", " ".join(rng.choice(["$$$", "###", "@@@"]) + str(k % 7) for k in range(200))) for i in range(400, 430)}
    copies = {i: texts[i - 500] for i in range(500, 510)}
    leaks = {i: ("en", f"{texts[i - 500][1][:150]} {LEAK} {texts[i - 590][1]}") for i in range(600, 605)}
    odd = [(None, texts[0][1], None), (700, None, None), (701, "", "en"), (702, "stone " * 20_000, "en")]
    docs = [(i, text, lang) for part in (texts, junk, copies, leaks) for i, (lang, text) in part.items()] + odd
    labels = [(i, int(i < 400), 0) for i in [*texts, *junk]] + [(None, 1, None), (3, None, None)]
    write(spark, scratch_dir, [(i, t, lang, None, None, "own", "own", "own") for i, t, lang in docs], labels, [(1, LEAK), (2, None)])
    after = stages(spark, scratch_dir)
    good, single, clean, mixed, packed = ([r.doc_id for r in frame.select("doc_id").collect()] for frame in after.values())
    assert set(texts) <= set(good) and not set(junk) & set(good)
    assert set(texts) <= set(single) and not set(copies) & set(single) and len(single) == len(set(single))
    assert set(single) - set(clean) == set(leaks)
    assert set(clean) == set(mixed) and len(mixed) > len(clean)
    assert sorted(mixed, key=str) == sorted(packed, key=str)
    for frame in list(after.values())[:-1]:
        assert frame.columns == [c.split()[0] for c in COLUMNS.split(", ")]
        assert frame.where("selected = 'own' and copies = 'own' and component_id = 'own'").count() == frame.count()


@pytest.mark.parametrize("docs", [[], [(1, "only one", "en", None, None, None, None, None)], [(None,) * 8] * 3])
def test_few_documents(spark, scratch_dir, docs):
    write(spark, scratch_dir, docs, [], [])
    packed = [r.doc_id for r in corpus_pipeline.run(spark, scratch_dir).collect()]
    assert set(packed) == {d[0] for d in docs} and len(packed) >= len(docs)  # mixing may repeat a document


def test_sample_tables(spark):
    root = os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set")
    rows = corpus_pipeline.run(spark, os.path.join(root, "sf0.001")).orderBy("start").collect()
    starts = [0]
    for r in rows:
        starts.append(starts[-1] + r.n_tokens)
    assert rows and [r.start for r in rows] == starts[:-1]
