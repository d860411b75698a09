"""The tree of common beginnings against a plain-Python version. All turns are made up."""

import hashlib
import random

import pytest

from fiberlens.llm import trie

COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def expected(conversations: dict[int, list[tuple[str, str]]]) -> set:
    members: dict[tuple, list[int]] = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.add((min(convs), len(node), parent, len(convs), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def nodes(spark, conversations, shuffled=random.Random(1)):
    rows = [(c, k, r, t, "x") for c, turns in conversations.items() for k, (r, t) in enumerate(turns)]
    shuffled.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, path string").repartition(3)
    found = trie.prefix_nodes(turns, spark.createDataFrame([(c,) for c in conversations], "conv_id long")).select(*COLUMNS).collect()
    got = {tuple(r) for r in found}
    assert len(got) == len(found)
    return got


@pytest.mark.parametrize("shard_turns,run_bits", [(10, 1), (40, 16), (100_000, 3)])
def test_matches_plain_version(spark, monkeypatch, shard_turns, run_bits):
    monkeypatch.setattr(trie, "SHARD_TURNS", shard_turns)
    monkeypatch.setattr(trie, "RUN_BITS", run_bits)
    rng = random.Random(shard_turns)
    turns = [("user", "a b"), ("assistant", "a b"), ("user", ""), ("", "user a  b\n"), ("user", "日本 é")]
    conversations = {rng.randrange(-50, 5000): [rng.choice(turns) for _ in range(rng.randrange(6))] for _ in range(150)}
    conversations |= {10_000 + k: [turns[0]] * 3 for k in range(40)} | {20_000: [turns[1]] * 60, 20_001: [turns[1]] * 59}
    assert nodes(spark, conversations) == expected(conversations)


def test_long_conversations_over_many_shards(spark, monkeypatch):
    monkeypatch.setattr(trie, "SHARD_TURNS", 5)
    conversations = {k: [("user", "x")] * (30 + k) + [("user", str(k))] for k in range(20)}
    assert nodes(spark, conversations) == expected(conversations)


def test_nulls_ties_and_repeated_rows(spark):
    rows = [(1, None, None, "b c"), (1, 0, "user", None), (2, 5, "", "b c"), (2, 6, "user", ""), (3, 1, "u", "x"), (3, 1, "u", "x"), (None, 1, "u", "y")]
    found = trie.prefix_nodes(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).select(*COLUMNS).collect()
    both = [("", "b c"), ("user", "")]
    assert {tuple(r) for r in found} == expected({1: both, 2: both, 3: [("u", "x")] * 2})


def test_no_conversations(spark):
    assert trie.prefix_nodes(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
