"""Finding licence notices: an exact set-similarity join of text blocks with templates.

Documents are read in overlapping blocks of words, so that any passage as long as a template
lies within one. A block meets a template if it holds a given share of the template's
different words. Words are ordered by their frequency in the whole corpus, rarest first.
If a block meets a template, then

* it holds one of the template's rarest words, as many as the template can do without and one
  more (prefix filter): only such words are looked for and joined on;
* it has at least as many words as it must share (length filter);
* from the first shared word on, both have enough words left (position filter).

What passes is verified on all words. Some templates are phrases: their words must also
stand next to each other, and each place counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fiberlens.llm import textscan


class Template(NamedTuple):
    """Wording of a licence. ``share`` of its words must stand in a block; a phrase has none
    and must stand as it is."""

    label: str
    text: str
    share: float | None = 0.8


#: Names of licences, and how their notices usually begin or end.
TEMPLATES = (
    Template("mit", "mit license", None),
    Template("apache", "apache license", None),
    Template("gpl", "general public license", None),
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    Template("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    Template("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"),
    Template("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    Template("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    Template("cc-by-nc", "licensed under CC BY-NC 4.0"),
    Template("reserved", "all rights reserved", 1.0),
)

_WORDS = np.array([1 if c >= 128 or chr(c).isalnum() else 0 for c in range(256)], np.uint8)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_BLOCKS = "array<struct<start:long,at:array<int>,word:array<int>,words:array<int>>>"


def _scan(texts: pa.Array) -> textscan.Words:
    """Words of letters, digits and non-ASCII characters, A-Z lower-cased."""
    words = textscan.scan(texts, _WORDS)
    return words._replace(data=_LOWER[words.data])


def _split(text: str) -> list[str]:
    words = _scan(pa.array([text]))
    return [words.data[a:b].tobytes().decode() for a, b in zip(words.start, words.end, strict=True)]


class _Known:
    """Numbers of the words that templates have."""

    def __init__(self, words: list[str]) -> None:
        hashes = textscan.word_hashes(_scan(pa.array([" ".join(words)])))
        self.number = np.argsort(hashes)
        self.hashes = hashes[self.number]

    def find(self, words: textscan.Words) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``words`` are known, and their numbers."""
        hashes = textscan.word_hashes(words)
        near = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        known = np.flatnonzero(self.hashes[near] == hashes)
        return known, self.number[near[known]]


def _by_frequency(texts: DataFrame, words: list[str]) -> list[str]:
    """``words`` by how often they occur in all ``texts`` (text), rarest first."""
    known = _Known(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(len(words), np.int64)
        for batch in batches:
            for _, part in textscan.slices(batch["text"].cast(pa.string())):
                n += np.bincount(known.find(_scan(part))[1], minlength=len(words))
        yield pa.RecordBatch.from_pydict({"word": np.arange(len(words)), "n": n})

    rows = texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    n = {row["word"]: row["n"] for row in rows}
    return [words[k] for k in sorted(range(len(words)), key=lambda k: (n.get(k, 0), words[k]))]


def _blocks(known: _Known, rare: list[int], step: int):
    """Finds the blocks of each document that hold a ``rare`` word: where they start, the
    positions and numbers of their known words, and the different ones in order."""

    def of_slice(texts: pa.Array) -> tuple[np.ndarray, list[list[dict]]]:
        words = _scan(texts)
        at, number = known.find(words)
        text = textscan.text_of_words(words)[at]
        at = at - words.first[text]
        starts = np.isin(number, rare)
        block = at[starts] // step
        owner = np.r_[text[starts], text[starts][block > 0]]
        wanted = np.unique(np.stack([owner, np.r_[block, block[block > 0] - 1]]), axis=1)
        span = int(at.max(initial=0)) + 2 * step + 1
        place = text * span + at
        found: list[list[dict]] = [[] for _ in range(len(texts))]
        for k, b in wanted.T.tolist():
            held = slice(*np.searchsorted(place, [k * span + b * step, k * span + (b + 2) * step]))
            found[k].append({"start": b * step, "at": at[held], "word": number[held], "words": np.unique(number[held])})
        return np.diff(words.first), found

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ints = pa.list_(pa.int32())
        kind = pa.list_(pa.struct([("start", pa.int64()), ("at", ints), ("word", ints), ("words", ints)]))
        for batch in batches:
            for begin, part in textscan.slices(batch["text"].cast(pa.string())):
                n_words, found = of_slice(part)
                ids, hashes = (batch[c].slice(begin, len(part)) for c in ("doc_id", "text_hash"))
                yield pa.RecordBatch.from_arrays([ids, hashes, pa.array(n_words), pa.array(found, kind)], ["doc_id", "text_hash", "n_words", "blocks"])

    return find


def _templates(spark: SparkSession, templates: tuple[Template, ...], order: list[str]) -> tuple[DataFrame, list[int]]:
    """A row for each word that can be the first one shared with a template, and these words."""
    rank = {word: k for k, word in enumerate(order)}
    rows = []
    for number, template in enumerate(templates):
        phrase = [rank[w] for w in _split(template.text)]
        words = sorted(set(phrase))
        least = len(words) if template.share is None else math.ceil(template.share * len(words) - 1e-9)
        prefix = words[: len(words) - least + 1]
        rows += [(w, k, number, template.label, words, phrase, template.share is None, least) for k, w in enumerate(prefix)]
    columns = "rare int, place int, template int, label string, template_words array<int>, phrase array<int>, is_phrase boolean, least int"
    return spark.createDataFrame(rows, columns), sorted({r[0] for r in rows})


def _places(step: int) -> Column:
    """Where a phrase starts in the first half of a block; the next block has the others."""
    n, known = F.size("phrase"), F.size("block.at")

    def stands(k: Column) -> Column:
        first, last = F.element_at("block.at", k), F.element_at("block.at", k + n - 1)
        return (F.slice("block.word", k, n) == F.col("phrase")) & (last - first == n - 1) & (first < F.col("block.start") + step)

    starts = F.when(known >= n, F.filter(F.sequence(F.lit(1), known - n + 1), stands))
    return F.transform(starts, lambda k: F.struct(F.element_at("block.at", k).alias("at"), F.col("template").alias("template")))


def notices(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """Per document of ``docs`` (doc_id, text): doc_id, n_words, places (at, template: each place
    of a phrase, by word from 0, and the phrase's number in ``templates``), phrase_labels, labels
    (of all templates met) and score, the largest share of a template's words in one block, or
    0 if none is met. A null text has no words. Rows with the same doc_id, or none, and the
    same text are one document."""
    parsed = [_split(t.text) for t in templates]
    step = max(map(len, parsed))
    order = _by_frequency(docs, sorted({w for words in parsed for w in words}))
    rare_words, rare = _templates(docs.sparkSession, templates, order)
    found = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        _blocks(_Known(order), rare, step), f"doc_id long, text_hash long, n_words long, blocks {_BLOCKS}"
    )
    blocks = found.select("doc_id", "text_hash", "n_words", F.explode_outer("blocks").alias("block"))
    words = blocks.select("*", F.posexplode_outer("block.words").alias("position", "rare"))
    # A few rows for each template, whatever the size of the corpus.
    pairs = words.join(F.broadcast(rare_words), "rare", "left")
    n_block, n_template = F.size("block.words"), F.size("template_words")
    enough_left = 1 + F.least(n_template - F.col("place") - 1, n_block - F.col("position") - 1) >= F.col("least")
    shared = F.array_intersect("block.words", "template_words")
    meets = (n_block >= F.col("least")) & enough_left & (F.element_at(shared, 1) == F.col("rare")) & (F.size(shared) >= F.col("least"))
    places = F.when(meets & F.col("is_phrase"), _places(step))
    judged = pairs.select("doc_id", "text_hash", "n_words", "label", "is_phrase", places.alias("places"), F.when(meets, F.size(shared) / n_template).alias("share"))
    met = F.when(F.col("is_phrase"), F.size("places") > 0).otherwise(F.col("share").isNotNull())
    return judged.groupBy("doc_id", "text_hash", "n_words").agg(
        F.array_distinct(F.flatten(F.collect_set("places"))).alias("places"),
        F.array_sort(F.collect_set(F.when(met & F.col("is_phrase"), F.col("label")))).alias("phrase_labels"),
        F.array_sort(F.collect_set(F.when(met, F.col("label")))).alias("labels"),
        F.coalesce(F.max(F.when(met, F.col("share"))), F.lit(0.0)).alias("score"),
    ).drop("text_hash")


def license_notices(spark: SparkSession, base: str) -> DataFrame:
    """Where each document names a licence, and which licences its notices belong to."""
    found = notices(spark.read.parquet(f"{base}/documents.parquet"))
    at = F.col("places")["at"]
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min(at).cast("long").alias("first_word"),
        F.array_max(at).cast("long").alias("last_word"), F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score",
    )
