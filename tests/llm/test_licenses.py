"""Licence notices against a plain-Python comparison of every block with every template."""

import math
import random
import re

import pytest

from fiberlens.llm import licenses
from fiberlens.llm.licenses import Template

GAP = re.compile(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text: str | None) -> list[str]:
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return [w for w in GAP.split(lowered) if w]


def expected(text: str | None, templates) -> tuple:
    words, places, of_phrases, labels, score = split(text), set(), set(), set(), 0.0
    step = max(len(split(t.text)) for t in templates)
    for number, t in enumerate(templates):
        wanted = split(t.text)
        if t.share is None:
            found = {(k, number) for k in range(len(words) - len(wanted) + 1) if words[k : k + len(wanted)] == wanted}
            places |= found
            best = 1.0 if found else 0.0
            of_phrases |= {t.label} if found else set()
        else:
            blocks = [set(words[k : k + 2 * step]) for k in range(0, len(words), step)]
            shared = max((len(b & set(wanted)) for b in blocks), default=0)
            best = shared / len(set(wanted)) if shared >= math.ceil(t.share * len(set(wanted)) - 1e-9) else 0.0
        if best:
            labels.add(t.label)
            score = max(score, best)
    return len(words), sorted(places), sorted(of_phrases), sorted(labels), score


@pytest.mark.parametrize("templates", [
    licenses.TEMPLATES,
    (Template("x", "a b", None), Template("y", "b a b", None), Template("z", "c d e f a g", 0.5), Template("x", "h", 1.0)),
])
def test_matches_plain_version(spark, templates):
    rng = random.Random(len(templates))
    pool = sorted({w for t in templates for w in split(t.text)}) + ["word", "é", "x1"]
    texts = [None, "", " .,\n", "MIT LICENSE", "mit\nlicense, the Apache-License: Mit license", "mitlicense mit", "mit é license"]
    for _ in range(120):
        pieces = []
        for _ in range(rng.randint(0, 12)):
            piece = rng.choice(templates).text.split() if rng.random() < 0.5 else rng.choices(pool, k=rng.randint(1, 40))
            pieces += [w for w in piece if rng.random() > 0.1]
        texts.append(" ".join(pieces))
    frame = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, label string").repartition(3)
    found = licenses.notices(frame, templates).collect()
    assert len(found) == len(texts)
    for r in found:
        got = (r.n_words, sorted((p["at"], p["template"]) for p in r.places), r.phrase_labels, r.labels, r.score)
        assert got == expected(texts[r.doc_id], templates)


def test_repeated_rows_and_no_rows(spark):
    rows = [(1, "MIT license")] * 2 + [(1, "MIT license, MIT license"), (None, "x"), (None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((r.n_words, len(r.places)) for r in licenses.notices(frame).collect()) == [(0, 0), (1, 0), (2, 1), (4, 2)]
    assert licenses.notices(frame.limit(0)).count() == 0
