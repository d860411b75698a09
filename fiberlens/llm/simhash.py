"""Near-duplicate documents by SimHash fingerprints.

A document's 64-bit fingerprint takes each bit from the majority of its word shingles'
hashes. To find fingerprints at most ``distance`` bits apart without comparing all
pairs, the 64 bits are cut into ``distance // 2 + 1`` segments: among that many, one
differs by at most one bit. Each fingerprint is therefore indexed under every segment
with every one of its bits left out; two close fingerprints share such a key, and those
that share one are verified on all their bits.

Equal fingerprints are merged first, so copies cost one entry. A key's entries are
linked into a tree, never listed as pairs. Keys with very many entries are split again
in the same way on the bits outside the segment, after which a key can't hold more than
a fixed number of different fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fiberlens.llm import textscan
from fiberlens.operators.graph import connected_components
from fiberlens.workspace import checkpoint_root

#: Words of a shingle, and most differing bits between linked fingerprints.
SHINGLE_WORDS, DISTANCE = 3, 3
#: Entries of one key that are compared at once; a key with more is split.
KEY_ENTRIES = 20_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def _shingles(texts: pa.Array, size: int) -> tuple[list[bytes], np.ndarray]:
    """The shingles of a slice of texts, and how many each text has. A shingle is
    ``size`` words joined by spaces; a text of fewer words is one shingle."""
    words = textscan.scan(texts)
    data, inner = _LOWER[words.data], np.ones(len(words.start), bool)
    inner[words.first[:-1][np.diff(words.first) > 0]] = False
    keep = textscan.SPACED[words.data] != 0
    gaps = words.start[inner] - 1
    data[gaps], keep[gaps] = ord(" "), True
    moved = np.cumsum(keep) - keep
    start = moved[words.start] if len(words.start) else words.start
    end = start + (words.end - words.start)
    n = np.diff(words.first)
    per_text = np.where(n > 0, np.maximum(n - size + 1, 1), 0)
    begin = np.repeat(words.first[:-1] - (np.cumsum(per_text) - per_text), per_text) + np.arange(per_text.sum())
    last = np.minimum(begin + size, np.repeat(words.first[1:], per_text)) - 1
    joined = data[keep].tobytes()
    return [joined[a:b] for a, b in zip(start[begin].tolist(), end[last].tolist(), strict=True)], per_text


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The 64-bit fingerprint of a text as a long: A-Z is lower-cased, words are split at
    ASCII white space, and a bit is 1 if it is set in over half of the shingles' XXH64
    hashes (seed 42), repeats included. Without words, or null: 0."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        from xxhash import xxh64_intdigest

        out = [np.zeros(0, np.int64)]
        for _, part in textscan.slices(texts):
            shingles, n = _shingles(part, shingle_words)
            hashes = np.fromiter((xxh64_intdigest(s, 42) for s in shingles), "<u8", len(shingles))
            prints = np.zeros(len(n), np.uint64)
            full = np.flatnonzero(n)
            if len(full):
                bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                ones = np.add.reduceat(bits, (np.cumsum(n) - n)[full], axis=0, dtype=np.int32)
                prints[full] = np.packbits(2 * ones > n[full, None], axis=1, bitorder="little").view("<u8")[:, 0]
            out.append(prints.view(np.int64))
        return pa.array(np.concatenate(out))

    return of(text)


def _cuts(low: int, high: int, parts: int) -> list[tuple[int, int]]:
    at = [low + (high - low) * k // parts for k in range(parts + 1)]
    return list(zip(at[:-1], at[1:], strict=True))


def _keys(parts: list[tuple[int, int]], *more: Column) -> list[Column]:
    """The keys of column ``print``: for each bit of each part, a hash of the bit's number,
    the part's other bits and the columns ``more``."""
    masks = {bit: ((1 << high) - (1 << low)) & ~(1 << bit) for low, high in parts for bit in range(low, high)}
    signed = {bit: m - (1 << 64) if m >= 1 << 63 else m for bit, m in masks.items()}
    return [F.xxhash64(F.lit(bit), F.col("print").bitwiseAND(F.lit(m)), *more) for bit, m in signed.items()]


def _tree(prints: np.ndarray, distance: int) -> list[np.ndarray]:
    """Links between ``prints`` that connect all that are connected by steps of at most
    ``distance`` bits; at most one link for each but the first."""
    links, left = [], prints
    while len(left) > 1:
        reached, left = left[:1], left[1:]
        while len(reached) and len(left):
            near = np.bitwise_count(left ^ reached[0]) <= distance
            if near.any():
                links.append(np.stack([np.full(near.sum(), reached[0]), left[near]], axis=1))
                reached, left = np.concatenate([reached, left[near]]), left[~near]
            reached = reached[1:]
    return links


def _keyed_links(entries: DataFrame, distance: int, most: int | None) -> DataFrame:
    """Links (src, dst) within each key of ``entries`` (key, print). Where a key has over
    ``most`` entries, they come back unlinked instead, with the key in column src and a
    null dst, and the print in column held."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept_key, kept, over = np.zeros(0, np.int64), np.zeros(0, np.int64), None

        def rows(src: np.ndarray, dst: np.ndarray | None, held: np.ndarray | None) -> pa.RecordBatch:
            none = pa.nulls(len(src), pa.int64())
            columns = [pa.array(src), none if dst is None else pa.array(dst), none if held is None else pa.array(held)]
            return pa.RecordBatch.from_arrays(columns, ["src", "dst", "held"])

        def runs(key: np.ndarray, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
            nonlocal over
            # What is left of a large key, however little.
            if rest := int(np.searchsorted(key, over, "right")) if key[0] == over else 0:
                yield rows(key[:rest], None, prints[:rest])
                key, prints = key[rest:], prints[rest:]
            if not len(key):
                return
            first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
            length = np.diff(np.r_[first, len(key)])
            found = []
            # Pairs, the most frequent case, all at once.
            two = first[length == 2]
            near = np.bitwise_count(prints[two] ^ prints[two + 1]) <= distance
            found.append(np.stack([prints[two[near]], prints[two[near] + 1]], axis=1))
            for at, n in zip(first[length > 2].tolist(), length[length > 2].tolist(), strict=True):
                if most and n > most:
                    over = key[at]
                    yield rows(key[at : at + n], None, prints[at : at + n])
                else:
                    found += _tree(prints[at : at + n], distance)
            found = np.concatenate(found)
            if len(found):
                yield rows(found[:, 0], found[:, 1], None)

        for batch in batches:
            key = np.concatenate([kept_key, batch["key"].to_numpy()])
            prints = np.concatenate([kept, batch["print"].to_numpy()])
            last = int(np.searchsorted(key, key[-1])) if len(key) else 0  # the last key may go on
            if last:
                yield from runs(key[:last], prints[:last])
            kept_key, kept = key[last:], prints[last:]
            if most and len(kept) > most or len(kept) and kept_key[0] == over:
                over = kept_key[0]
                yield rows(kept_key, None, kept)
                kept_key, kept = kept_key[:0], kept[:0]
        if len(kept):
            yield from runs(kept_key, kept)

    dealt = entries.repartition("key").sortWithinPartitions("key")
    return dealt.mapInArrow(link, "src long, dst long, held long")


def _split(held: DataFrame, distance: int) -> DataFrame:
    """Entries (key, print) that split the large keys of ``held`` (held_key, print).

    A large key's fingerprints agree on a segment but one bit, so only halves of the other
    segments can tell them apart. Of those, too, one differs by at most one bit between
    close fingerprints."""
    segments = _cuts(0, 64, distance // 2 + 1)
    halves = _cuts(0, 64, 2 * len(segments))
    # The bit that the key leaves out, found by making the fingerprint's keys again.
    bit = F.array_position(F.array(*_keys(segments)), F.col("held_key")) - 1
    keys = F.lit(None).cast("array<bigint>")
    for low, high in segments:
        others = [(a, b) for a, b in halves if b <= low or a >= high]
        keys = F.when(F.col("bit").between(low, high - 1), F.array(*_keys(others, F.col("held_key"))).cast("array<bigint>")).otherwise(keys)
    return held.withColumn("bit", bit).select("print", F.explode(keys).alias("key"))


def links(prints: DataFrame, distance: int = DISTANCE, most: int = KEY_ENTRIES) -> DataFrame:
    """Links (src, dst) between the distinct longs of column ``print``: every two at most
    ``distance`` bits apart are connected by a chain of links that short."""
    checkpoint_root(prints.sparkSession)
    entries = prints.select("print", F.explode(F.array(*_keys(_cuts(0, 64, distance // 2 + 1)))).alias("key"))
    # With a single segment a key has two fingerprints at most, and nothing to split them on.
    found = _keyed_links(entries, distance, max(most, 2)).checkpoint()
    held = found.where("held is not null").select(F.col("held").alias("print"), F.col("src").alias("held_key"))
    # At a distance of 3, a key has at most 2 ** 18 different fingerprints after the split.
    split = _keyed_links(_split(held, distance), distance, None)
    return found.where("held is null").select("src", "dst").unionByName(split.select("src", "dst"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, fingerprint (long) and component_id, the
    smallest doc_id that can be reached over fingerprints at most ``distance`` bits apart,
    itself included. Rows that repeat a document get the same result again."""
    checkpoint_root(docs.sparkSession)
    printed = docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("print")).checkpoint()
    distinct = printed.groupBy("print").agg(F.min("doc_id").alias("first_id")).checkpoint()
    near = connected_components(links(distinct.select("print"), distance))
    grouped = distinct.join(near.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "component", F.coalesce("component", "print")
    )
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    members = grouped.select("print", "component").join(smallest, "component").select("print", "component_id")
    return printed.join(members, "print").select("doc_id", F.col("print").alias("fingerprint"), "component_id")


def one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """``docs`` without the documents that are near a document with a smaller doc_id, so
    that one of each group stays. Rows with the same doc_id are one document, and stay or
    go together; documents without a doc_id stay."""
    groups = near_duplicates(docs, shingle_words, distance)
    return docs.join(groups.where("doc_id > component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Every document's fingerprint as 16 hexadecimal digits, and its group."""
    groups = near_duplicates(spark.read.parquet(f"{base}/documents.parquet"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
