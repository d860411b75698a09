"""The tree of common beginnings of conversations.

Conversations that begin with the same turns share a way from the root, so the tree tells
where they part, which beginnings many of them have, and how many words need processing
only once. A turn is encoded as a fixed number of bytes, and a conversation as the string
of its turns. Strings are dealt into shards by range, so that those with a common
beginning lie together.

Each shard numbers its turns with a dictionary and inserts its conversations into a
ternary search tree, medians first, which keeps the tree balanced. One pass from the
youngest node to the oldest sums up members, leaves and savings without recursion. Only
nodes on the way to a shard's first and last conversation can occur in other shards as
well. What a shard knows of those two ways goes on to the next level, where far fewer
shards merge them in the same manner, until one is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiberlens.workspace import checkpoint_root

#: Turns of a shard, on average.
SHARD_TURNS = 100_000
#: Conversations whose ids are joined into one text at once: 2 to this power.
RUN_BITS = 16

#: Bytes of an encoded turn: a digest of role and text, and the text's number of words.
_DIGEST, _COUNT = 16, 4
_TURN = _DIGEST + _COUNT
_NONE = 2**63 - 1

_NODES = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, end_id long"
#: Nodes, or the ways (path, values) that are left to merge. A node that other shards refer
#: to has a key; one that hangs off such a node has that one's key in parent_key.
_OUT = f"{_NODES}, key binary, parent_key binary, path binary, values array<array<bigint>>"


def _turn(role: Column, text: Column) -> Column:
    """A turn's encoding as hexadecimal digits."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    whole = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    n_words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    return F.concat(F.substring(F.sha2(whole.cast("binary"), 256), 1, 2 * _DIGEST), F.lpad(F.hex(n_words), 2 * _COUNT, "0"))


def encoded(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per conversation of ``turns`` (conv_id, turn, role, text) and ``conversations``
    (conv_id): conv_id and path, its encoded turns by turn number, null first."""
    pieces = turns.select("conv_id", F.struct("turn", _turn(F.col("role"), F.col("text")).alias("code")).alias("piece"))
    if conversations is not None:
        pieces = pieces.unionByName(conversations.select("conv_id", F.lit(None).cast(pieces.schema["piece"].dataType).alias("piece")))
    ordered = F.sort_array(F.collect_list("piece"))["code"]
    return pieces.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.unhex(F.array_join(ordered, "")).alias("path")
    )


class _Tree:
    """A ternary search tree: siblings are a binary search tree by ``symbol``, and ``down``
    leads to a node's children. Nodes are numbered as they are made, so each one's number is
    greater than its parent's. Node 0 is the root."""

    def __init__(self) -> None:
        self.symbol, self.left, self.right, self.down, self.parent, self.words = [-1], [0], [0], [0], [0], [0]
        #: Conversations, smallest of them, smallest that ends here, children, leaves, savings.
        self.values: tuple[list[int], ...] = ([0], [_NONE], [_NONE], [0], [0], [0])

    def _new(self, symbol: int, parent: int, words: int) -> int:
        for column, value in zip((self.symbol, self.left, self.right, self.down, self.parent, self.words), (symbol, 0, 0, 0, parent, words), strict=True):
            column.append(value)
        for column, value in zip(self.values, (0, _NONE, _NONE, 0, 0, 0), strict=True):
            column.append(value)
        return len(self.symbol) - 1

    def insert(self, symbols: list[int], words: list[int]) -> list[int]:
        """The nodes on the way, from the root; those missing are made."""
        way = [0]
        for symbol, n_words in zip(symbols, words, strict=True):
            parent = way[-1]
            at = self.down[parent]
            if not at:
                at = self.down[parent] = self._new(symbol, parent, n_words)
            while self.symbol[at] != symbol:
                side = self.left if symbol < self.symbol[at] else self.right
                if not side[at]:
                    side[at] = self._new(symbol, parent, n_words)
                at = side[at]
            way.append(at)
        return way

    def add(self, node: int, values: list[int]) -> None:
        for k, value in enumerate(values):
            column = self.values[k]
            column[node] = min(column[node], value) if k in (1, 2) else column[node] + value

    def sum_up(self, shared: set[int]) -> None:
        """Completes all nodes but the ``shared`` ones, which keep only what lies outside
        other shared nodes."""
        n_convs, first, _, n_children, n_leaves, saved = self.values
        for node in range(len(self.symbol) - 1, -1, -1):
            if node in shared:
                continue
            n_leaves[node] = n_leaves[node] if n_children[node] else 1
            saved[node] += (n_convs[node] - 1) * self.words[node]
            if node:
                self.add(self.parent[node], [n_convs[node], first[node], _NONE, 1, n_leaves[node], saved[node]])


def _medians(n: int) -> Iterator[int]:
    """The numbers below ``n``, the middle one of each range first."""
    ranges = [(0, n)]
    while ranges:
        low, high = ranges.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += [(middle + 1, high), (low, middle)]


def _keys(path: bytes) -> list[bytes]:
    """A digest of each beginning of an encoded conversation, from none of its turns to all."""
    digest, out = hashlib.sha256(), [hashlib.sha256().digest()]
    for at in range(0, len(path), _TURN):
        digest.update(path[at : at + _TURN])
        out.append(digest.digest())
    return out


def _merged(paths: list[bytes], values: list[list[list[int]]], first_level: bool, last_level: bool) -> pa.RecordBatch:
    """The nodes of a shard's sorted ``paths``, and the ways that it shares. A path's values
    belong to its last nodes."""
    turns = [[p[at : at + _TURN] for at in range(0, len(p), _TURN)] for p in paths]
    number = {turn: k for k, turn in enumerate(sorted({t for path in turns for t in path}))}
    tree, depth, keys = _Tree(), {0: 0}, {}
    ways: dict[int, list[int]] = {}
    for k in _medians(len(paths)):
        way = tree.insert([number[t] for t in turns[k]], [int.from_bytes(t[_DIGEST:], "big") for t in turns[k]])
        for node, own in zip(way[len(way) - len(values[k][0]) :], zip(*values[k], strict=True), strict=True):
            tree.add(node, list(own))
        ends = not last_level and k in (0, len(paths) - 1)
        if ends:
            ways[k] = way
        if ends or not first_level:
            keys.update(zip(way, _keys(paths[k]), strict=True))
        depth.update(zip(way, range(len(way)), strict=True))
    shared = {node for way in ways.values() for node in way}
    tree.sum_up(shared)

    done = [node for node in range(len(tree.symbol)) if node not in shared]
    n_convs, first, end, n_children, n_leaves, saved = tree.values
    out = {
        "conv_id": [first[k] for k in done], "depth": [depth[k] for k in done],
        "parent_conv_id": [first[tree.parent[k]] if k and tree.parent[k] not in shared else None for k in done],
        "n_convs": [n_convs[k] for k in done], "n_children": [n_children[k] for k in done], "n_leaves": [n_leaves[k] for k in done],
        "saved_tokens": [saved[k] for k in done], "end_id": [None if end[k] == _NONE else end[k] for k in done],
        "key": [None if first_level else keys[k] for k in done],
        "parent_key": [keys[tree.parent[k]] if k and tree.parent[k] in shared else None for k in done],
        "path": [None] * len(done), "values": [None] * len(done),
    }
    told: set[int] = set()
    for k, way in sorted(ways.items()):
        own = [node for node in way if node not in told]
        told.update(own)
        if own:
            for name, column in out.items():
                column.append({"path": paths[k], "values": [[column[node] for node in own] for column in tree.values]}.get(name))
    kinds = {"key": pa.binary(), "parent_key": pa.binary(), "path": pa.binary(), "values": pa.list_(pa.list_(pa.int64()))}
    return pa.RecordBatch.from_pydict({name: pa.array(column, kinds.get(name, pa.int64())) for name, column in out.items()})


def _with(rows: DataFrame, key: str, table: DataFrame) -> DataFrame:
    """``rows`` with the columns of ``table`` for their ``key``. Rows without one, often most
    of them, stay out of the join, where they would all meet in one task."""
    without = rows.where(F.col(key).isNull())
    return rows.where(F.col(key).isNotNull()).join(table, key, "left").unionByName(without, allowMissingColumns=True)


def _end_digests(paths: DataFrame) -> DataFrame:
    """Per different path: end_id, its smallest conversation, and ends_sha256. Ids are joined
    into texts of bounded length first, which are then digested in order, one at a time."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = end = digest = None
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if row["key"] == key:
                    digest.update(b"," + row["ids"].encode())
                    continue
                if digest:
                    found.append((end, digest.hexdigest()))
                key, end, digest = row["key"], row["first_id"], hashlib.sha256(row["ids"].encode())
            yield pa.RecordBatch.from_pydict({"end_id": pa.array([f[0] for f in found], pa.int64()), "ends_sha256": pa.array([f[1] for f in found], pa.string())})
        if digest:
            yield pa.RecordBatch.from_pydict({"end_id": [end], "ends_sha256": [digest.hexdigest()]})

    runs = paths.groupBy(F.sha2("path", 256).alias("key"), F.shiftright("conv_id", RUN_BITS).alias("run")).agg(
        F.min("conv_id").alias("first_id"), F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )
    return runs.repartition("key").sortWithinPartitions("key", "run").mapInArrow(digests, "end_id long, ends_sha256 string")


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the tree of ``turns`` (conv_id, turn, role, text), whose columns are:

    * conv_id, depth: the smallest conversation that begins with the node's turns, and their number;
    * parent_conv_id: the parent's conv_id, null for the root;
    * n_convs, n_children, n_leaves: conversations that begin so, children, and childless nodes below (or the node itself);
    * saved_tokens: words that needn't be processed again, the node's own and those below;
    * end_id, ends_sha256: the smallest conversation that ends here, or null, and the SHA-256 digest of the
      ids of all that do, in numerical order, separated by commas.

    ``conversations`` (conv_id) may list some that have no turns; they end at the root. A
    null role or text reads as ''. Turns of one number, null being the first, are ordered by
    a digest of their content; repeated rows are repeated turns. Rows without conv_id take no
    part. Without conversations there are no nodes. A conversation's encoded turns must fit
    into one row."""
    checkpoint_root(turns.sparkSession)
    paths = encoded(turns, conversations).checkpoint()
    zero = F.array(F.lit(0).cast("long"))
    ends = paths.groupBy("path").agg(F.count("*").alias("n"), F.min("conv_id").alias("first"))
    left = ends.select("path", F.array(F.array("n"), F.array("first"), F.array("first"), zero, zero, zero).alias("values")).checkpoint()
    levels, last = [], False
    while not last:
        n, n_turns = left.agg(F.count("*"), F.sum(F.octet_length("path") / _TURN + 1)).first()
        # Each shard passes on two ways at most, so every level has at most half the last one's.
        shards = min(int((n_turns or 0) // SHARD_TURNS) + 1, n // 4)
        first, last = not levels, shards <= 1

        def merge(batches: Iterator[pa.RecordBatch], first: bool = first, last: bool = last) -> Iterator[pa.RecordBatch]:
            rows = [row for batch in batches for row in batch.to_pylist()]
            if rows:
                yield _merged([row["path"] for row in rows], [row["values"] for row in rows], first, last)

        dealt = left.repartition(1) if last else left.repartitionByRange(shards, "path")
        level = dealt.sortWithinPartitions("path").mapInArrow(merge, _OUT).checkpoint()
        left = level.where("path is not null").select("path", "values")
        levels.append(level.where("path is null").drop("path", "values"))
    nodes = levels[0]
    for level in levels[1:]:
        nodes = nodes.unionByName(level)
    parents = nodes.where("key is not null").select(F.col("key").alias("parent_key"), F.col("conv_id").alias("shared_conv_id"))
    nodes = _with(nodes, "parent_key", parents)
    nodes = _with(nodes, "end_id", _end_digests(paths))
    return nodes.select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "shared_conv_id").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"), "end_id",
    )
