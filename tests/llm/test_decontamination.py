"""Benchmark hits against a plain-Python version."""

import random
import re

from fiberlens.llm import decontamination


def plain_words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected(text: str | None, items: list[tuple[int, str | None]], size: int) -> tuple[int, set, set]:
    words, hit, found = plain_words(text), set(), set()
    for item, item_text in items:
        w = plain_words(item_text)
        n = min(size, len(w))
        for k in range(len(w) - n + 1 if n else 0):
            for at in range(len(words) - n + 1):
                if words[at : at + n] == w[k : k + n]:
                    hit |= set(range(at + 1, at + n + 1))
                    found.add(item)
    return len(words), hit, found


def test_matches_plain_version(spark):
    rng = random.Random(3)
    vocabulary = ["One", "two", "É", "é", "x1", "naïve", "THE"]
    item = lambda n: " ".join(rng.choices(vocabulary, k=n))
    items = [(k, item(n)) for k, n in enumerate([10, 11, 25, 10, 4, 3])] + [(6, None), (7, ""), (8, "!?"), (2, item(12))]
    items.append((9, items[0][1]))
    docs = [(100, None, 1), (101, "", 2), (102, "...", 3), (103, "clean " * 3000, 4)]
    for i in range(40):
        parts = [rng.choice([items[rng.randrange(6)][1], item(rng.randint(0, 6))]) for _ in range(rng.randint(1, 4))]
        docs.append((i, rng.choice([" ", "--", ",\n"]).join(parts).replace(" ", rng.choice([" ", "; "])), i))
    frame = spark.createDataFrame(docs, "doc_id long, text string, n_words long").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.n_words, set(r.hit_words), set(r.hit_items)) for r in decontamination.contamination(frame, benchmark).collect()}
    assert got == {i: expected(t, items, 10) for i, t, _ in docs}
    clean = decontamination.clean_documents(frame, benchmark)
    assert clean.columns == frame.columns
    assert {r.doc_id for r in clean.collect()} == {i for i, (_, hit, _) in got.items() if not hit}
    for r in decontamination.clean_spans(frame, benchmark).collect():
        original = next(t for i, t, _ in docs if i == r.doc_id)
        left = [w for k, w in enumerate(plain_words(original), 1) if k not in got[r.doc_id][1]]
        assert plain_words(r.text) == left and (r.text == original or got[r.doc_id][1])


def test_many_windows_and_many_hits(spark, monkeypatch):
    """A full hash set, and more hits than are sent to every task, change nothing."""
    words = [f"w{k}" for k in range(3000)]
    benchmark = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    docs = spark.createDataFrame([(k, " ".join(words[k : k + 9 + k % 2])) for k in range(0, 2900)], "doc_id long, text string")
    for bound in (1, 1 << 26):
        monkeypatch.setattr(decontamination, "LEAST_SLOTS", min(bound, 1 << 10))
        monkeypatch.setattr(decontamination, "MOST_SLOTS", max(bound, 1 << 10))
        monkeypatch.setattr(decontamination, "FEW_HITS", bound)
        assert {r.doc_id for r in decontamination.clean_documents(docs, benchmark).collect()} == set(range(0, 2900, 2))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.clean_documents(docs, none).count() == 2
    assert decontamination.clean_documents(docs.limit(0), none).count() == 0


def test_rows_without_id_or_with_the_same(spark):
    """Such rows are told apart by their texts, and columns named like the result's stay."""
    leak = "one two three four five six seven eight nine ten"
    rows = [(None, leak, "a"), (None, "fine", "b"), (None, None, "c"), (5, f"x {leak} y", "d"), (5, "fine too", "e"), (5, f"x {leak} y", "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, hit_words string")
    benchmark = spark.createDataFrame([(1, leak)], "item_id long, text string")
    assert decontamination.contamination(docs, benchmark).count() == len(rows)
    assert {r.hit_words for r in decontamination.clean_documents(docs, benchmark).collect()} == {"b", "c", "e"}
    spans = decontamination.clean_spans(docs, benchmark)
    assert spans.columns == docs.columns
    left = {r.hit_words: r.text for r in spans.collect()}
    assert left == {"a": "", "b": "fine", "c": None, "d": "x y", "e": "fine too", "f": "x y"}
