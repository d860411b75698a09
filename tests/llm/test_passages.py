"""Removed passages against a plain-Python version."""

import hashlib
import random
import re

import pytest

from fiberlens.llm import passages


def expected(docs: list[tuple[int | None, str | None]], size: int) -> dict:
    words = [(float("inf") if i is None else i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in docs]
    first: dict[tuple, float] = {}
    for i, w in words:
        for k in range(len(w) - size + 1):
            key = tuple(w[k : k + size])
            first[key] = min(first.get(key, i), i)
    out = {}
    for (i, _), (order, w) in zip(docs, words, strict=True):
        gone = {k + j for k in range(len(w) - size + 1) if first[tuple(w[k : k + size])] < order for j in range(size)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        out[i] = (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


@pytest.mark.parametrize("size,first", [(13, 7), (3, 3), (4, 1), (20, 4)])
def test_matches_plain_version(spark, size, first):
    rng = random.Random(size)
    vocabulary = ["a", "b,", "Ünï", "of", "the", "x" * 40, "日本語"]
    shared = [[rng.choice(vocabulary) for _ in range(n)] for n in (12, 13, 14, 30, 200)]
    docs: list[tuple[int | None, str | None]] = [(900, None), (901, ""), (902, " \n\t "), (None, " ".join(shared[3]))]
    for i in rng.sample(range(800), 60):
        words = [w for _ in range(rng.randint(0, 4)) for w in (*rng.choice(shared), *rng.choices(vocabulary, k=rng.randint(0, 9)))]
        docs.append((i, rng.choice([" ", "\n", "\r\n "]).join(words)))
    docs.append((850, " ".join(w for s in shared for w in s) + " end" * 5000))
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, n_words int").repartition(5)
    left = passages.without_repeats(frame, size, first).collect()
    got = {r.doc_id: (r.n_words, r.n_removed, hashlib.sha256(r.text.encode()).hexdigest()) for r in left}
    assert len(left) == len(docs) and got == expected(docs, size)


def test_empty_table(spark):
    assert passages.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
