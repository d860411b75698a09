"""Removing passages that repeat across documents.

A window of ``words`` consecutive words is removed wherever the same words also start in
a document with a smaller doc_id. Windows are found level by level: at each level, of
about twice the last level's length, only those windows stay candidates of which a part
of that length also occurs in another document. Parts are chosen by their hash (the
smallest within a window), so equal windows choose equal parts, and neighbouring windows
mostly share one: the first level compares about a quarter of all positions, the last
only windows that most likely repeat.

Documents are gathered into packs of bounded size. A pack sends each value once,
whatever the number of its documents that hold it, and gets one bit back, so a passage
that every document has costs one entry per pack.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiberlens.llm import textscan
from fiberlens.workspace import checkpoint_root

#: Words of a window, and of the parts compared first.
WINDOW_WORDS, FIRST_WORDS = 13, 7
#: Text of a pack, about.
PACK_BYTES = 2 << 20
#: Values that are compared in one group, on average.
GROUP_VALUES = 1_000_000

_PACK = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])
_NO_ID = np.iinfo(np.int64).max


def levels(words: int, first: int) -> list[int]:
    """Lengths to compare: ``first``, doubled until it reaches ``words``."""
    out = [min(first, words)]
    while out[-1] < words:
        out.append(min(2 * out[-1], words))
    return out


def _packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gathers documents into packs (pack, n_words, content)."""
    held: list[pa.RecordBatch] = []
    number, size = TaskContext.get().partitionId() << 32, 0

    def packed() -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        table = pa.Table.from_batches(held, _PACK).combine_chunks()
        with pa.ipc.new_stream(sink, _PACK, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
            writer.write_table(table)
        words = sum(len(textscan.scan(part).start) for column in table["text"].chunks for _, part in textscan.slices(column))
        content = pa.array([sink.getvalue().to_pybytes()], pa.binary())
        return pa.RecordBatch.from_arrays([pa.array([number]), pa.array([words]), content], ["pack", "n_words", "content"])

    for batch in batches:
        for begin, texts in textscan.slices(batch["text"].cast(pa.string())):
            held.append(pa.RecordBatch.from_arrays([batch["doc_id"].slice(begin, len(texts)), texts], schema=_PACK))
            size += texts.nbytes
            if size >= PACK_BYTES:
                yield packed()
                held, number, size = [], number + 1, 0
    if held:
        yield packed()


def _smallest(hashes: np.ndarray, n: int) -> np.ndarray:
    """The smallest of every ``n`` consecutive hashes."""
    span = 1
    while span < n:
        step = min(span, n - span)
        hashes = np.minimum(hashes[:-step], hashes[step:]) if len(hashes) > step else hashes[:0]
        span += step
    return hashes


class _Level(NamedTuple):
    """The values that a pack compares at one level."""

    values: np.ndarray  # different values, ascending
    lowest: np.ndarray  # smallest doc_id that has each
    several: np.ndarray  # whether several documents of the pack have it
    of_window: np.ndarray  # for each candidate window, the number of its value


class _Windows:
    """The windows of a pack that are still candidates."""

    def __init__(self, content: bytes, words: int) -> None:
        table = pa.ipc.open_stream(content).read_all().combine_chunks()
        self.length = words
        self.ids, texts = (pa.concat_arrays(column.chunks) for column in table.columns)
        self.texts = texts.fill_null("")
        self.words = textscan.scan(self.texts)
        self.hashes = textscan.word_hashes(self.words)
        text = textscan.text_of_words(self.words)
        n = max(len(text) - words + 1, 0)
        self.at = np.flatnonzero(text[:n] == text[words - 1 :][:n])
        self.doc = self.ids.fill_null(_NO_ID).to_numpy()[text]

    def compare(self, part_words: int) -> _Level:
        parts = textscan.window_hashes(self.hashes, part_words)
        chosen, doc = _smallest(parts, self.length - part_words + 1)[self.at], self.doc[self.at]
        change = np.ones(len(chosen), bool)
        change[1:] = (chosen[1:] != chosen[:-1]) | (doc[1:] != doc[:-1])
        values, number = np.unique(chosen[change], return_inverse=True)
        order = np.argsort(number, kind="stable")
        docs, first = doc[change][order], np.searchsorted(number[order], np.arange(len(values)))
        lowest = np.minimum.reduceat(docs, first) if len(values) else docs
        highest = np.maximum.reduceat(docs, first) if len(values) else docs
        return _Level(values, lowest, highest != lowest, number[np.cumsum(change) - 1] if len(chosen) else number)

    def keep(self, candidates: np.ndarray) -> None:
        self.at = self.at[candidates]


def _answers(replies: pa.Table, level: int, n: int) -> np.ndarray:
    """The bits that came back for a level's ``n`` values."""
    out = np.zeros(n, bool)
    for row in replies.filter(pc.equal(replies["level"], level)).to_pylist():
        bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=row["n"]).astype(bool)
        out[row["begin"] : row["begin"] + row["n"]] = bits
    return out


def _replayed(content: bytes, replies: pa.Table, words: int, lengths: list[int]) -> tuple[_Windows, _Level | None]:
    """The pack's windows after the levels answered so far, and the last of those."""
    windows, found = _Windows(content, words), None
    for number, length in enumerate(lengths):
        found = windows.compare(length)
        again = _answers(replies, number, len(found.values))
        if length == words:
            # A document with a smaller doc_id has it, in another pack or in this one.
            again = again[found.of_window] | (found.lowest[found.of_window] < windows.doc[windows.at])
        else:
            again = (again | found.several)[found.of_window]
        windows.keep(again)
    return windows, found


def _sent(pack: int, found: _Level, groups: int, last: bool) -> pa.Table:
    """A level's values, cut into groups by value."""
    bounds = np.array([(k << 64) // groups for k in range(1, groups)], np.uint64)
    cuts = np.r_[0, np.searchsorted(found.values, bounds), len(found.values)].tolist()
    full = [k for k in range(groups) if cuts[k] < cuts[k + 1]]
    lists = [[a[cuts[k] : cuts[k + 1]].tobytes() for k in full] for a in (found.values, found.lowest)]
    return pa.table({
        "part": pa.array(full, pa.int64()), "pack": pa.array([pack] * len(full), pa.int64()),
        "begin": pa.array([cuts[k] for k in full], pa.int64()), "hashes": pa.array(lists[0], pa.binary()),
        "lowest": pa.array(lists[1] if last else [None] * len(full), pa.binary()),
    })


def _matched(level: int, last: bool):
    """For the values of one group: whether another pack has each (at the last level: with
    a smaller doc_id)."""

    def match(table: pa.Table) -> pa.Table:
        rows = table.select(["pack", "begin", "hashes", "lowest"]).to_pylist()
        values = np.concatenate([np.frombuffer(r["hashes"], np.uint64) for r in rows])
        order = np.argsort(values, kind="stable")
        first = np.r_[True, values[order][1:] != values[order][:-1]]
        run = np.cumsum(first) - 1
        again = np.empty(len(values), bool)
        if last:
            lowest = np.concatenate([np.frombuffer(r["lowest"], np.int64) for r in rows])[order]
            again[order] = np.minimum.reduceat(lowest, np.flatnonzero(first))[run] < lowest
        else:
            again[order] = (np.bincount(run) > 1)[run]
        sizes = [len(r["hashes"]) // 8 for r in rows]
        bits = np.split(again, np.cumsum(sizes)[:-1])
        told = [k for k, b in enumerate(bits) if b.any()]
        return pa.table({
            "pack": pa.array([rows[k]["pack"] for k in told], pa.int64()), "level": pa.array([level] * len(told), pa.int32()),
            "begin": pa.array([rows[k]["begin"] for k in told], pa.int64()), "n": pa.array([sizes[k] for k in told], pa.int64()),
            "bits": pa.array([np.packbits(bits[k]).tobytes() for k in told], pa.binary()),
        })

    return match


def _without(windows: _Windows) -> pa.Table:
    """The pack's documents without the words of the windows left."""
    words = windows.words
    cover = np.zeros(len(words.start) + 1, np.int64)
    np.add.at(cover, windows.at, 1)
    np.add.at(cover, windows.at + windows.length, -1)
    stays = np.cumsum(cover[:-1]) == 0
    before = np.r_[0, np.cumsum(stays)]
    n_kept = before[words.first[1:]] - before[words.first[:-1]]
    edge = np.zeros(len(words.data) + 1, np.int8)
    edge[words.start[stays]] += 1
    np.subtract.at(edge, words.end[stays], 1)
    keep = np.cumsum(edge[:-1], dtype=np.int8).astype(bool)
    kept = np.flatnonzero(stays)
    leads = before[kept] == np.repeat(before[words.first[:-1]], n_kept)  # first word kept of its text
    gaps = words.start[kept[~leads]] - 1
    data = words.data.copy()
    data[gaps], keep[gaps] = ord(" "), True
    text_at = np.r_[0, np.cumsum(keep)][np.r_[0, np.cumsum(pc.binary_length(windows.texts).to_numpy())].astype(np.int64)]
    texts = pa.Array.from_buffers(
        pa.string(), len(windows.texts), [None, pa.py_buffer(text_at.astype(np.int32)), pa.py_buffer(data[keep])]
    )
    n = np.diff(words.first)
    return pa.table({"doc_id": windows.ids, "n_words": pa.array(n), "n_removed": pa.array(n - n_kept), "text": texts})


def without_repeats(docs: DataFrame, words: int = WINDOW_WORDS, first: int = FIRST_WORDS) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_words, n_removed and text, the words
    that stay, joined by one space. Words are split at ASCII white space and compared
    unchanged. A null text has no words. Rows that repeat a doc_id are one document, so
    they don't remove each other's words; a row without doc_id comes after all others."""
    checkpoint_root(docs.sparkSession)
    packs = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_packs, "pack long, n_words long, content binary").checkpoint()
    total = packs.agg(F.sum("n_words")).first()[0] or 0
    groups = max(1, round(total / 4 / GROUP_VALUES))
    replies = docs.sparkSession.createDataFrame([], "pack long, level int, begin long, n long, bits binary")
    sent = "part long, pack long, begin long, hashes binary, lowest binary"
    lengths = levels(words, first)

    def sender(level: int):
        def send(pack: pa.Table, told: pa.Table) -> pa.Table:
            row = pack.to_pylist()[0]
            windows, _ = _replayed(row["content"], told, words, lengths[:level])
            return _sent(row["pack"], windows.compare(lengths[level]), groups, lengths[level] == words)

        return send

    def send_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                yield from sender(0)(pa.Table.from_batches([batch.slice(k, 1)]), None).to_batches()

    for level, length in enumerate(lengths):
        if level:
            compared = packs.groupBy("pack").cogroup(replies.groupBy("pack")).applyInArrow(sender(level), sent)
        else:
            compared = packs.mapInArrow(send_first, sent)
        answered = compared.groupBy("part").applyInArrow(_matched(level, length == words), replies.schema)
        replies = replies.unionByName(answered).checkpoint()

    def apply(pack: pa.Table, told: pa.Table) -> pa.Table:
        return _without(_replayed(pack.to_pylist()[0]["content"], told, words, lengths)[0])

    result = "doc_id long, n_words long, n_removed long, text string"
    return packs.groupBy("pack").cogroup(replies.groupBy("pack")).applyInArrow(apply, result)


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """How many words each document loses to earlier documents, and a digest of the rest."""
    left = without_repeats(spark.read.parquet(f"{base}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
