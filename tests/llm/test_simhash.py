"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from fiberlens.llm import simhash


def expected_print(text: str | None, size: int = 3) -> int:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[k : k + size]) for k in range(max(len(words) - size + 1, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def expected_groups(prints: dict[int, int], distance: int) -> dict[int, int]:
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= distance and group[a] < group[b]:
                    group[b], changed = group[a], True
    return group


def test_fingerprints_and_groups(spark):
    texts = {
        1: None, 2: "", 3: " \t\n", 4: "One", 5: "one", 6: "one  two", 7: "ONE\ttwo", 8: "É one two three", 9: "é one two three",
        10: "a b c d e " * 4000, 11: "x" * 70_000, 12: "\x0b a\x0c b\r\nc ", 13: "a b c",
    }
    rows = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, fingerprint string")
    got = {r[0]: (r[1] % (1 << 64), r[2]) for r in simhash.near_duplicates(rows).collect()}
    prints = {i: expected_print(t) for i, t in texts.items()}
    groups = expected_groups(prints, 3)
    assert got == {i: (prints[i], groups[i]) for i in texts}
    kept = {r.doc_id for r in simhash.one_of_each(rows).collect()}
    assert kept == set(groups.values())


@pytest.mark.parametrize("distance", [0, 1, 3, 5])
@pytest.mark.parametrize("most", [8, 20_000])
def test_links_connect_all_close_prints(spark, distance, most):
    """Also where a key holds more entries than are compared at once."""
    rng = random.Random(distance)
    prints = set()
    for _ in range(12):
        one = rng.getrandbits(64)
        for _ in range(rng.choice([1, 2, 3, 15])):
            prints.add(one)
            for bit in rng.sample(range(64), rng.randint(1, 4)):
                one ^= 1 << bit
    base = rng.getrandbits(64)
    prints |= {base ^ (k << 3) for k in range(40)}
    ids = dict(enumerate(sorted(prints)))
    signed = {i: p - (1 << 64) if p >= 1 << 63 else p for i, p in ids.items()}
    frame = spark.createDataFrame([(p,) for p in signed.values()], "print long")
    found = {(r.src, r.dst) for r in simhash.links(frame, distance, most).collect()}
    assert all(((a ^ b) % (1 << 64)).bit_count() <= distance for a, b in found)
    number = {p: i for i, p in signed.items()}
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in found:
            low = min(group[number[a]], group[number[b]])
            for n in (number[a], number[b]):
                if group[n] != low:
                    group[n], changed = low, True
    assert group == expected_groups(ids, distance)


@pytest.mark.parametrize("spilled", [1, 2, 3])
def test_a_large_key_is_held_whole_across_batches(spark, spilled):
    """Also the last few entries, when the next batch starts with them."""
    rows = [(1, 1 << k) for k in range(10 + spilled)] + [(2, 0), (2, 1)]
    settings = {"spark.sql.execution.arrow.maxRecordsPerBatch": "10", "spark.sql.shuffle.partitions": "1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = simhash._keyed_links(spark.createDataFrame(rows, "key long, print long"), 3, 8).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sorted(r.held for r in found if r.held is not None) == [1 << k for k in range(10 + spilled)]
    assert [{r.src, r.dst} for r in found if r.held is None] == [{0, 1}]


@pytest.mark.parametrize("low", [0, 32])
def test_a_large_key_is_split_on_bits_that_differ(spark, low):
    """Fingerprints that share one half and differ in the other are dealt over many keys."""
    rng = random.Random(low)
    prints = [(rng.getrandbits(31) << (32 - low) | 5 << low,) for _ in range(300)]
    frame = spark.createDataFrame(prints, "print long")
    shared = simhash._keys([(low, low + 32)])[0]
    entries = simhash._split(frame.withColumn("held_key", shared), 3)
    sizes = [r["count"] for r in entries.groupBy("key").count().collect()]
    assert sum(sizes) == 300 * 32
    assert max(sizes) < 10


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(empty).where(F.col("doc_id").isNotNull()).count() == 0
