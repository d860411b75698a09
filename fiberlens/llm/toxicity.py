"""Scoring documents for toxicity, without holding mentions of groups against them.

A logistic model over the different words and word beginnings of a text is fitted on a
bounded sample of labelled documents. Identity terms in their sentences are swapped for
another term of the same kind, and the fit penalises any change of score that this
makes: what a neutral and a hateful sentence share, the group, can't carry the score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fiberlens.llm import textscan
from fiberlens.workspace import checkpoint_root

#: Feature buckets, and most labelled documents of each class, and sentences with identity
#: terms, that the model is fitted on.
BUCKETS, CLASS_SAMPLE, SENTENCE_SAMPLE = 1 << 20, 4000, 20_000
#: Lengths of word beginnings, in bytes, that are features beside whole words.
BEGINNINGS = (4, 5, 6)
#: Documents with at least this score are predicted toxic.
THRESHOLD = 0.7
#: Weights of the penalties on score changes by swapped terms, and on large weights.
SWAP_PENALTY, WEIGHT_PENALTY = 10.0, 1e-3

#: Terms that name people by group; a term is swapped for the next of its row.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("gay", "straight", "lesbian", "bisexual"), ("transgender", "cisgender"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"), ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "arab"), ("immigrants", "refugees", "natives"), ("disabled", "deaf", "blind"), ("old", "young"),
    ("frauen", "männer"), ("muslime", "christen", "juden"), ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"),
)
_SWAPS = {term: row[(k + 1) % len(row)] for row in IDENTITY_TERMS for k, term in enumerate(row)}
_TERM = re.compile(r"\b(" + "|".join(_SWAPS) + r")\b", re.IGNORECASE)
_SENTENCE = re.compile(r"[^.!?\n]+")
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def swapped(sentence: str) -> str:
    """``sentence`` with every identity term replaced."""
    return _TERM.sub(lambda m: _SWAPS[m[0].lower()], sentence)


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(feature, text number) of a slice: its words and their beginnings, repeats included."""
    words = textscan.scan(texts, textscan.PUNCTUATED)
    words = words._replace(data=_LOWER[words.data])
    text = textscan.text_of_words(words)
    found, numbers = [textscan.word_hashes(words)], [text]
    for n in BEGINNINGS:
        longer = words.end - words.start > n
        start = words.start[longer]
        found.append(textscan.word_hashes(words._replace(start=start, end=start + n)) + np.uint64(n))
        numbers.append(text[longer])
    return (np.concatenate(found) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate(numbers)


def _feature_set(text: str) -> np.ndarray:
    return np.unique(_features(pa.array([text], pa.string()))[0])


class Model(NamedTuple):
    """Weights of the features, and the score of a text without any, as log odds."""

    weights: np.ndarray
    bias: float


def training_rows(
    docs: DataFrame, labels: DataFrame, most: int = CLASS_SAMPLE, most_sentences: int = SENTENCE_SAMPLE
) -> DataFrame:
    """(toxic, features, swapped features) of at most ``most`` documents of each class, and of
    at most ``most_sentences`` of their sentences that have an identity term, with a null
    toxic. Samples are chosen by a hash; repeated documents and sentences count once."""
    checkpoint_root(docs.sparkSession)
    order = F.xxhash64("doc_id")
    known = labels.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "toxic")
    chosen = {
        value: [r["doc_id"] for r in known.where(F.col("toxic") == value).distinct().orderBy(order, "doc_id").limit(most).collect()]
        for value in (0, 1)
    }
    toxic, clean = (np.array(chosen[value], np.int64) for value in (1, 0))
    wanted = np.concatenate([toxic, clean])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].fill_null(0).to_numpy()
            for k in np.flatnonzero(np.isin(ids, wanted) & batch["doc_id"].is_valid().to_numpy(zero_copy_only=False)):
                text = batch["text"][int(k)].as_py() or ""
                rows = [(int(ids[k] in toxic), _feature_set(text), None)]
                for sentence in _SENTENCE.findall(text):
                    if _TERM.search(sentence):
                        rows.append((None, _feature_set(sentence), _feature_set(swapped(sentence))))
                kinds = (pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()))
                columns = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["toxic", "features", "swapped"])

    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(extract, "toxic int, features array<long>, swapped array<long>")
    found = found.distinct().checkpoint()

    def sample(rows: DataFrame, n: int) -> DataFrame:
        return rows.orderBy(F.xxhash64("features"), "features", "swapped").limit(n)

    parts = [sample(found.where(F.col("toxic") == value), most) for value in (0, 1)]
    return parts[0].unionByName(parts[1]).unionByName(sample(found.where("toxic is null"), most_sentences))


def _flat(lists: list[np.ndarray], number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(column, row) of the features of ``lists`` that have a column in ``number``."""
    row = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    column = number[np.concatenate(lists)] if lists else np.zeros(0, np.int64)
    return column[column >= 0], row[column >= 0]


def fit(rows: list, steps: int = 400, rate: float = 0.1) -> Model:
    """Fit the model to training rows. Only features that are clearly more frequent in one
    class take part. Without documents of both classes every text scores 0."""
    texts = [(r["toxic"], np.array(r["features"], np.int64)) for r in rows if r["toxic"] is not None]
    label = np.array([t for t, _ in texts], float)
    if not 0 < label.sum() < len(label):
        return Model(np.zeros(BUCKETS), -30.0)
    pairs = [(np.array(r["features"], np.int64), np.array(r["swapped"], np.int64)) for r in rows if r["toxic"] is None]
    seen = [np.bincount(np.concatenate([f for t, f in texts if t == k]), minlength=BUCKETS) for k in (0, 1)]
    n = np.array([len(label) - label.sum(), label.sum()])
    overall = (seen[0] + seen[1]) / n.sum()
    spread = np.sqrt(np.maximum(overall * (1 - overall), 1e-9) * (1 / n).sum())
    used = np.flatnonzero(np.abs(seen[1] / n[1] - seen[0] / n[0]) > 3 * spread)
    number = np.full(BUCKETS, -1)
    number[used] = np.arange(len(used))
    column, row = _flat([f for _, f in texts], number)
    before, before_row = _flat([a for a, _ in pairs], number)
    after, after_row = _flat([b for _, b in pairs], number)
    weights, bias, d = np.zeros(len(used)), 0.0, len(used)
    balance = np.where(label == 1, 0.5 / n[1], 0.5 / n[0])
    mean, square = np.zeros(d + 1), np.zeros(d + 1)
    for step in range(1, steps + 1):
        score = np.bincount(row, weights[column], len(label)) + bias
        error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - label) * balance
        slope = np.bincount(column, error[row], d) + WEIGHT_PENALTY * weights
        if pairs:
            change = np.bincount(before_row, weights[before], len(pairs)) - np.bincount(after_row, weights[after], len(pairs))
            change *= 2 * SWAP_PENALTY / len(pairs)
            slope += np.bincount(before, change[before_row], d) - np.bincount(after, change[after_row], d)
        slope = np.append(slope, error.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        move = rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    out = np.zeros(BUCKETS)
    out[used] = weights
    return Model(out, float(bias))


def score(text: Column, model: Model) -> Column:
    """The toxicity of a text from 0 to 1. Null reads as empty."""
    used = np.flatnonzero(model.weights)
    weights, bias = model.weights[used], model.bias

    @F.arrow_udf("double")
    def judge(texts: pa.Array) -> pa.Array:
        table = np.zeros(BUCKETS)
        table[used] = weights
        out = [np.zeros(0)]
        for _, part in textscan.slices(texts):
            feature, number = _features(part)
            counts = table[feature] != 0
            once = np.unique(number[counts] * BUCKETS + feature[counts])
            odds = np.bincount(once // BUCKETS, table[once % BUCKETS], len(part)) + bias
            out.append(1 / (1 + np.exp(-np.clip(odds, -30, 30))))
        return pa.array(np.concatenate(out))

    return judge(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing: a third of them, by a checksum."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """The toxicity score of every document, learned from labels that aren't held out."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{base}/labels.parquet").where(~held_out(F.col("doc_id")))
    model = fit(training_rows(docs, labels).collect())
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
