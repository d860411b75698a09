"""Spelling variants against a comparison of all pairs."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fiberlens.llm import spelling


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def expected(occurrences: list[str], letters: int, count: int, ratio: int) -> set:
    n = {w: k for w, k in Counter(occurrences).items() if len(w) >= letters and k >= count}
    near = {w: sorted((v for v in n if one_apart(w, v)), key=lambda v: (-n[v], v)) for w in n}
    form = {w: v[0] if v and n[v[0]] >= ratio * n[w] else None for w, v in near.items()}

    def root(w: str) -> str:
        while form[w]:
            w = form[w]
        return w

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


@pytest.mark.parametrize("cell_words,frontier,ratio", [(50_000, 500_000, 10), (20, 50, 2)])
def test_matches_all_pairs(spark, monkeypatch, cell_words, frontier, ratio):
    monkeypatch.setattr(spelling, "FRONTIER", frontier)
    monkeypatch.setattr(spelling.near_words, "__defaults__", (cell_words,))
    rng = random.Random(cell_words)
    bases = ["".join(rng.choices("abcdeñÿÀz", k=rng.randint(3, 9))) for _ in range(25)] + ["a" * 300, "aaaa", "aaaaa"]
    words = []
    for k in range(220):
        word = rng.choice(bases if k % 3 else words or bases)
        at = rng.randrange(len(word) + 1)
        word = word[:at] + rng.choice(["", "b", "ñ", "日"]) + word[at + rng.randrange(2) :]
        words += [word] * rng.choice([1, 2, 3, 20, 200])
    frame = spark.createDataFrame([(w, 1) for w in [*words, None, ""]], "word string, n int").repartition(4)
    found = spelling.variants(frame, 4, 2, ratio).select("word", "form", "root", "n", "n_near", "form_n").collect()
    assert len(found) == len({r.word for r in found})
    assert {tuple(r) for r in found} == expected(words, 4, 2, ratio)


def test_no_words(spark):
    assert spelling.variants(spark.createDataFrame([], "word string")).count() == 0


def test_long_words(spark):
    texts = spark.createDataFrame([("Ärgerlich ABCDEFGhi-abcdef\nseventy×7 x",), (None,), ("",)], "text string")
    assert [r[0] for r in texts.select(spelling.long_words(F.col("text"))).collect()] == [["Ärgerlich", "abcdefghi", "seventy×"], [], []]
