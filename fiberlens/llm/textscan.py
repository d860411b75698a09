"""Splitting and hashing the words of whole Arrow batches with numpy.

A batch of texts is one byte buffer. Words are found by comparing each byte's class
with its neighbour's, and hashed eight bytes at a time, so the cost per word is a few
array operations and no Python object is made per word. Every hash depends on the text
alone: it is the same in every task, batch and run.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Texts are scanned in slices of about this many bytes, which bounds a task's memory;
#: a longer text makes a slice of its own.
SLICE_BYTES = 1 << 19

_M1 = np.uint64(0x9E3779B97F4A7C15)
_M2 = np.uint64(0xC2B2AE3D27D4EB4F)
_MASKS = np.array([(1 << (8 * k)) - 1 for k in range(8)] + [2**64 - 1], np.uint64)


def _classes(punctuation: int) -> np.ndarray:
    table = np.full(256, 1, np.uint8)
    table[:128] = [1 if chr(c).isalnum() else punctuation for c in range(128)]
    table[[0x20, *range(0x09, 0x0E)]] = 0
    return table


#: Words between ASCII white space; and the same with runs of punctuation set apart.
SPACED, PUNCTUATED = _classes(1), _classes(2)


class Words(NamedTuple):
    """Words of a slice of texts, in order."""

    data: np.ndarray  # the texts' UTF-8 bytes
    start: np.ndarray  # first byte of each word
    end: np.ndarray  # byte after it
    first: np.ndarray  # of each text: its first word; one more entry closes the last


def _offsets(texts: pa.Array) -> np.ndarray:
    """First byte of each text in the batch's buffer, and the byte after the last."""
    if not len(texts):
        return np.zeros(1, np.int64)
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    return np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """(first row, rows) of consecutive slices of about ``most`` bytes; null reads as ''."""
    texts = texts.fill_null("")
    at = _offsets(texts)
    begin = 0
    while begin < len(texts):
        stop = max(begin + 1, int(np.searchsorted(at, at[begin] + most, "right")) - 1)
        yield begin, texts.slice(begin, stop - begin)
        begin = stop


def scan(texts: pa.Array, classes: np.ndarray = SPACED) -> Words:
    """The words of ``texts`` (no nulls): longest runs of bytes of one class but 0."""
    at = _offsets(texts)
    low, high = int(at[0]), int(at[-1])
    data = np.frombuffer(texts.buffers()[2], np.uint8)[low:high] if high > low else np.zeros(0, np.uint8)
    at = at - low
    kind = classes[data]
    edge = np.empty(len(data) + 1, bool)
    edge[0] = edge[-1] = True
    np.not_equal(kind[1:], kind[:-1], out=edge[1:-1])
    edge[at] = True
    cuts = np.flatnonzero(edge)
    start, end = cuts[:-1], cuts[1:]
    full = kind[start] != 0
    start, end = start[full], end[full]
    return Words(data, start, end, np.searchsorted(start, at))


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _M2
    return h ^ (h >> np.uint64(29))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(words.data) + 1,), "<u8", padded, strides=(1,))
    left = words.end - words.start
    h = left.astype(np.uint64) * _M1
    h = _mix((h ^ (eight[words.start] & _MASKS[np.minimum(left, 8)])) * _M1)
    rest, offset = np.flatnonzero(left > 8), 8
    while len(rest):
        more = left[rest] - offset
        h[rest] = _mix((h[rest] ^ (eight[words.start[rest] + offset] & _MASKS[np.minimum(more, 8)])) * _M1)
        offset += 8
        rest = rest[more > 8]
    return h


def window_hashes(hashes: np.ndarray, words: int) -> np.ndarray:
    """Hash of every run of ``words`` consecutive entries. Each round joins two runs of
    the last length, overlapping in the last round where ``words`` is no power of two."""
    span, out = 1, hashes
    while span < words:
        step = min(span, words - span)
        out = _mix(out[:-step] * _M1 + (out[step:] ^ _M2)) if len(out) > step else out[:0]
        span += step
    return out


def text_of_words(words: Words) -> np.ndarray:
    """For each word the number of its text within the slice."""
    return np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))


def sums_by_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``values`` (one entry or row per word) over each text."""
    total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    return total[first[1:]] - total[first[:-1]]
