"""Packing a tokenised corpus into compressed files, and reading it back.

Token ids are counted over the whole corpus, and get canonical Huffman codes of at most
``CODE_BITS`` bits, so that code lengths alone describe the code and one table decodes
it. Documents are written in ascending doc_id order. A stored row holds the documents
of a slice of the corpus as one run of bits, with the position of every
``BLOCK_TOKENS``-th token, so that blocks decode independently, all of a row's at once.
"""

from __future__ import annotations

import os
import re
import string
import struct
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fiberlens.llm import textscan
from fiberlens.workspace import run_folder

#: Longest code, and tokens between stored positions.
CODE_BITS, BLOCK_TOKENS = 20, 256
#: Bytes that a Python worker uses to remember the ids of words, about.
REMEMBERED_BYTES = 40_000_000
#: Bytes of text in a stored row, about: distinct words are looked up once for each.
ROW_BYTES = 1 << 20
#: Name of the default tokenizer in the folder TOKENIZER_DIR, and the id that ends a document.
TOKENIZER, END_ID = "word_bpe_49k.json", 2

_STORED = "part int, before long, doc_ids array<long>, n_tokens array<long>, positions array<long>, bits binary"
_TOKENISED = "part int, before long, doc_ids array<long>, n_tokens array<long>, planes binary"


def _as_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _byte_letters() -> dict[int, str]:
    """The characters that stand for bytes in byte-level vocabularies: printable ones for
    themselves, the others for the characters from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}


def _marked(characters: str) -> np.ndarray:
    """For every byte, whether it is one of these ASCII characters."""
    return np.isin(np.arange(256), list(characters.encode()))


#: Bytes that part stretches of text (class 0); letters, and the marks that may follow a word.
_STRETCHES = np.where(_marked(" \n"), 0, 1).astype(np.uint8)
_LETTERS, _CAPITALS, _MARKS = _marked(string.ascii_letters), _marked(string.ascii_uppercase), _marked(".,;:!?")


class _Known(dict):
    """Ids of stretches of text between spaces, as bytes; found when first asked for.

    The tokenizer lower-cases, drops white space, splits letters from other characters and
    never joins what it separates. A stretch that is one Latin word, with marks after it
    or not, therefore goes straight to its merge rules; anything else takes the whole way.
    Only what the tokenizer encoded is remembered, so a word is kept once for all its forms.
    """

    WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.merged = self.tokenizer.model.tokenize
        self.letters = _byte_letters()
        self.older: dict[str, bytes] = {}
        self.bytes = 0

    def __missing__(self, stretch: str) -> bytes:
        ids = self.older.get(stretch)
        if ids is None:
            if stretch.isascii() and stretch.isalpha() and stretch.islower():
                spelt = stretch
            elif not (word := self.WORD.fullmatch(stretch)):
                spelt = None
            elif word[2]:
                return self[word[1]] + self[word[2]]
            elif (lowered := stretch.lower()) != stretch:
                return self[lowered]
            else:
                spelt = "".join(map(self.letters.__getitem__, stretch.encode()))
            ids = self.whole(stretch) if spelt is None else _as_bytes([token.id for token in self.merged(spelt)])
        self[stretch] = ids
        self.bytes += 200 + 2 * len(stretch) + len(ids)
        return ids

    def whole(self, text: str) -> bytes:
        return _as_bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def forget(self) -> None:
        """When half of REMEMBERED_BYTES is full, it becomes the older half, and what was in
        that goes. Words in use move back from it when asked for, so they stay known."""
        if self.bytes > REMEMBERED_BYTES // 2:
            self.older = dict(self)
            self.clear()
            self.bytes = 0


class _Encoder:
    """Ids of whole texts."""

    def __init__(self, path: str) -> None:
        self.known = _Known(path)

    def ids(self, texts: list[str], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids, each text's followed by ``end_id``, and their number for each text.

        Each distinct stretch is looked up once, and its ids are copied to all its places."""
        self.known.forget()
        stretches, first = _stretches(pa.array(texts, pa.large_string()))
        coded = stretches.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False)  # much faster than to_pylist
        found = [*map(self.known.__getitem__, distinct), _as_bytes([end_id])]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        which = np.insert(coded.indices.to_numpy(), first[1:], len(found) - 1)
        n = sizes[which]
        ends = np.cumsum(n)
        shift = (np.cumsum(sizes) - sizes)[which] - (ends - n)  # from a place in the result to that in ``found``
        ids = np.frombuffer(b"".join(found), "<u4")[np.repeat(shift, n) + np.arange(n.sum())]
        return ids, np.diff(ends[first[1:] + np.arange(len(texts))], prepend=0)


def _lowered(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with small letters for A-Z. A capital before another character than ASCII
    stays, as both may compose to one, and so do all where special tokens (<|...|>) may be."""
    if b"<|" in data.tobytes():
        return data
    capital = _CAPITALS[data]
    capital[:-1] &= data[1:] < 128
    return data + 32 * capital.view(np.uint8)


def _stretches(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The stretches between spaces and line ends, in small letters, a mark after a plain letter
    set apart; and the first one of each text, with one more entry that closes the last."""
    words = textscan.scan(texts, _STRETCHES)
    ends = np.cumsum(words.end - words.start)
    marked = np.flatnonzero((words.end - words.start > 1) & _MARKS[words.data[words.end - 1]] & _LETTERS[words.data[words.end - 2]])
    ends = np.insert(ends, marked, ends[marked] - 1)
    offsets, data = np.concatenate([[0], ends]), _lowered(words.data)[_STRETCHES[words.data] > 0]
    stretches = pa.Array.from_buffers(pa.large_string(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    return stretches, words.first + np.searchsorted(marked, words.first)


@cache
def _encoder(path: str) -> _Encoder:
    return _Encoder(path)  # kept for all tasks of a worker


class Code(NamedTuple):
    """A canonical code: each id's number of bits (0 if it has none) and its bits."""

    lengths: np.ndarray
    codes: np.ndarray


def code_lengths(counts: np.ndarray, most: int = CODE_BITS) -> np.ndarray:
    """Huffman code lengths of at most ``most`` bits, by package-merge: 0 for a count of 0."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << most:
        raise ValueError(f"{len(used)} ids don't fit codes of {most} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.int64)
    packages, levels = weights[:0], []
    for _ in range(most):
        both = np.concatenate([weights, packages])
        rank = np.argsort(both, kind="stable")
        levels.append(rank < len(weights))
        both = both[rank][: len(both) // 2 * 2]
        packages = both[::2] + both[1::2]
    take = 2 * len(weights) - 2
    for single in reversed(levels):
        n = int(single[:take].sum())
        lengths[order[:n]] += 1
        take = 2 * (take - n)
    return lengths


def canonical(lengths: np.ndarray) -> Code:
    """Codes in ascending order of (length, id)."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    step = np.uint64(1) << (np.uint64(CODE_BITS) - lengths[order].astype(np.uint64))
    codes = np.zeros(len(lengths), np.uint64)
    codes[order] = (np.cumsum(step) - step) >> (np.uint64(CODE_BITS) - lengths[order].astype(np.uint64))
    return Code(lengths, codes)


def pack(ids: np.ndarray, code: Code) -> tuple[bytes, np.ndarray]:
    """The ids' codes as one run of bits, and the position of each block's first bit."""
    length = code.lengths[ids].astype(np.int64)
    at = np.cumsum(length) - length
    word, room = at >> 6, 64 - (at & 63) - length
    bits = code.codes[ids]
    out = np.zeros((int(length.sum()) >> 6) + 2, np.uint64)
    here = np.where(room >= 0, bits << np.maximum(room, 0).astype(np.uint64), bits >> np.maximum(-room, 0).astype(np.uint64))
    first = np.flatnonzero(np.diff(word, prepend=-1))
    out[word[first]] = np.add.reduceat(here, first) if len(first) else here
    over = np.flatnonzero(room < 0)
    out[word[over] + 1] += bits[over] << (64 + room[over]).astype(np.uint64)
    return out.astype(">u8").tobytes(), at[::BLOCK_TOKENS]


def decoding_table(code: Code) -> tuple[np.ndarray, np.ndarray]:
    """For every value of the next CODE_BITS bits: the id they start with, and its length."""
    order = np.lexsort((np.arange(len(code.lengths)), code.lengths))
    order = order[code.lengths[order] > 0]
    spans = 1 << (CODE_BITS - code.lengths[order].astype(np.int64))
    ids, lengths = np.zeros(1 << CODE_BITS, np.uint32), np.ones(1 << CODE_BITS, np.uint8)
    ids[: spans.sum()], lengths[: spans.sum()] = np.repeat(order, spans), np.repeat(code.lengths[order], spans)
    return ids, lengths


def unpack(bits: bytes, positions: np.ndarray, n: int, table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The ``n`` ids of a run of bits. Each step decodes the next token of every block."""
    ids, lengths = table
    eight = np.ndarray((len(bits) - 7,), ">u8", bits, strides=(1,))
    out = np.zeros((len(positions), BLOCK_TOKENS), np.uint32)
    at = positions.astype(np.int64)
    for k in range(min(n, BLOCK_TOKENS)):
        if k == n - BLOCK_TOKENS * (len(positions) - 1):
            at = at[:-1]  # the last block is over
        head = (eight[at >> 3].astype(np.uint64) >> (64 - CODE_BITS - (at & 7)).astype(np.uint64)) & np.uint64((1 << CODE_BITS) - 1)
        out[: len(at), k] = ids[head]
        at = at + lengths[head]
    return out.ravel()[:n]


def _to_planes(ids: np.ndarray) -> bytes:
    """All lowest bytes of the ids, then the next ones, up to the last that isn't 0 throughout:
    so arranged, they compress well."""
    planes = ids.astype("<u4").view(np.uint8).reshape(-1, 4).T
    return planes[: 1 + np.flatnonzero(planes.any(axis=1)).max(initial=0)].tobytes()


def _from_planes(planes: bytes, n: int) -> np.ndarray:
    ids = np.zeros((n, 4), np.uint8)
    given = np.frombuffer(planes, np.uint8).reshape(-1, n)
    ids[:, : len(given)] = given.T
    return ids.view("<u4").ravel()


def _batch(schema: str, row: dict) -> pa.RecordBatch:
    """One row with the columns of ``schema``."""
    kinds = {"int": pa.int32(), "long": pa.int64(), "array<long>": pa.list_(pa.int64()), "binary": pa.binary()}
    columns = dict(column.split(" ") for column in schema.split(", "))
    return pa.RecordBatch.from_arrays([pa.array([row[name]], kinds[kind]) for name, kind in columns.items()], list(columns))


def tokenised(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """The ids of ``docs`` in ascending doc_id order, a slice of documents in each row.

    They are written under the session's checkpoint directory: counting and packing both
    read them there, and the tokenizer, by far the slowest part, runs once."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in batches:
            for begin, texts in textscan.slices(batch["text"], ROW_BYTES):
                ids, n = _encoder(tokenizer).ids(texts.to_pylist(), end_id)
                if len(ids):
                    doc_ids = batch["doc_id"].slice(begin, len(texts)).to_pylist()
                    part = TaskContext.get().partitionId()
                    yield _batch(_TOKENISED, {"part": part, "before": before, "doc_ids": doc_ids, "n_tokens": n, "planes": _to_planes(ids)})
                before += len(ids)

    folder = run_folder(docs.sparkSession, "ids")
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, _TOKENISED).write.option("compression", "zstd").parquet(folder)
    return docs.sparkSession.read.schema(_TOKENISED).parquet(folder)


def _slices_of_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, np.ndarray]]:
    """Each row of ``tokenised`` with its ids."""
    for batch in batches:
        for k in range(len(batch)):
            row = {name: batch[name][k].as_py() for name in ("part", "before", "doc_ids", "n_tokens")}
            yield row, _from_planes(batch["planes"][k].as_py(), sum(row["n_tokens"]))


def count_ids(slices: DataFrame) -> np.ndarray:
    """How often each id occurs in all ``slices``, rows of ``tokenised``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for _, ids in _slices_of_ids(batches):
            found = np.bincount(ids)
            total = np.pad(total, (0, max(0, len(found) - len(total))))
            total[: len(found)] += found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    rows = slices.mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 1, np.int64)
    counts[rows["id"]] = rows["n"]
    return counts


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Write the token files of ``docs`` (doc_id, text) to the new folder ``folder``: the
    packed documents under ``tokens``, the code lengths under ``code``. A null text is
    empty; documents without id come first, and those with equal ids are ordered by text."""
    slices = tokenised(docs, tokenizer, end_id)
    code = canonical(code_lengths(count_ids(slices)))
    used = np.flatnonzero(code.lengths)
    lengths = pa.table({"id": pa.array(used), "bits": pa.array(code.lengths[used].astype(np.int32))})
    docs.sparkSession.createDataFrame(lengths).coalesce(1).write.parquet(f"{folder}/code")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, ids in _slices_of_ids(batches):
            bits, positions = pack(ids, code)
            yield _batch(_STORED, row | {"positions": positions, "bits": bits})

    slices.mapInArrow(packed, _STORED).write.parquet(f"{folder}/tokens")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of token files in their order: doc_id, start (tokens of all documents
    before it), n_tokens and ids (32-bit little-endian integers)."""
    rows = spark.read.parquet(f"{folder}/code").toPandas()
    lengths = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 1, np.uint8)
    lengths[rows["id"]] = rows["bits"]
    code = canonical(lengths)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = decoding_table(code)
        for batch in batches:
            for k in range(len(batch)):
                n = batch["n_tokens"][k].values.to_numpy()
                ids = unpack(batch["bits"][k].as_py(), batch["positions"][k].values.to_numpy(), int(n.sum()), table)
                ends = np.cumsum(n)
                offsets = pa.py_buffer(np.r_[0, 4 * ends].astype(np.int32))
                texts = pa.Array.from_buffers(pa.binary(), len(n), [None, offsets, pa.py_buffer(ids.astype("<u4"))])
                start = pa.array(batch["start"][k].as_py() + ends - n)
                yield pa.RecordBatch.from_arrays([batch["doc_ids"][k].values, start, pa.array(n), texts], ["doc_id", "start", "n_tokens", "ids"])

    stored = spark.read.schema(_STORED).parquet(f"{folder}/tokens")
    # One row for each part, and there are as many as write tasks.
    parts = stored.groupBy("part").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))
    placed = stored.join(F.broadcast(parts), "part").withColumn("start", F.col("part_start") + F.col("before"))
    return placed.select("start", "doc_ids", "n_tokens", "positions", "bits").mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids binary"
    )


def tokens_of(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write ``docs`` to new token files under the session's checkpoint directory, and read
    them back: doc_id, start, n_tokens and ids_crc32, a checksum of the ids."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    folder = run_folder(docs.sparkSession, "tokens")
    write_tokens(docs, folder, tokenizer)
    return read_tokens(docs.sparkSession, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Place, length and checksum of every document in the packed corpus."""
    return tokens_of(spark.read.parquet(f"{base}/documents.parquet"))
