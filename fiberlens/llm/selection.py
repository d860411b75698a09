"""Choosing documents that read like a target set, by importance resampling.

Two bags of hashed word n-grams (single words, pairs, and a mark for a word said twice
in a row) are counted: one over all documents, one over a bounded sample of documents
labelled good. A document's log weight is the log ratio of its probabilities under the
two models. Adding Gumbel noise to the log weights and keeping the k largest draws k
documents without replacement in proportion to their weights.

The models have a fixed size, so they travel to every task; documents are only scanned,
never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fiberlens.llm import textscan
from fiberlens.workspace import checkpoint_root

#: n-gram buckets of the two models.
BUCKETS = 1 << 16
#: Most labelled documents that the target model is counted from.
TARGET_SAMPLE = 20_000
#: Documents below this log weight have next to no chance of being drawn; the default k
#: is the number of documents above it.
LEAST_LOG_WEIGHT = -10.0


def _ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, int]:
    """(bucket, text number) of each n-gram of a slice, and its number of texts."""
    words = textscan.scan(texts, textscan.PUNCTUATED)
    single, text = textscan.word_hashes(words), textscan.text_of_words(words)
    pair = textscan.window_hashes(single, 2)
    pair[single[1:] == single[:-1]] = 0  # a repeated word, whichever it is
    within = text[1:] == text[:-1]
    grams = np.concatenate([single, pair[within]])
    return (grams % np.uint64(BUCKETS)).astype(np.int64), np.concatenate([text, text[1:][within]]), len(texts)


def labelled_sample(labels: DataFrame, good: Column, most: int = TARGET_SAMPLE) -> np.ndarray:
    """Ids of at most ``most`` labelled rows for which ``good`` holds, chosen by a hash of the id."""
    ids = labels.where(good & F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"))
    rows = ids.distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).collect()
    return np.sort(np.array([r[0] for r in rows], np.int64))


def log_ratios(docs: DataFrame, target: np.ndarray, smoothing: float = 30.0) -> np.ndarray:
    """Per bucket, the log ratio of its share in the documents whose id is in ``target``
    and its share in all ``docs`` (doc_id, text). Both models start from ``smoothing``
    n-grams per bucket, on the scale of the target's counts, so that n-grams too rare to
    judge weigh next to nothing."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            ids = batch["doc_id"]
            wanted = np.isin(ids.fill_null(0).to_numpy(), target) & ids.is_valid().to_numpy(zero_copy_only=False)
            for begin, texts in textscan.slices(batch["text"]):
                bucket, text, _ = _ngrams(texts)
                found[0] += np.bincount(bucket, minlength=BUCKETS)
                found[1] += np.bincount(bucket[wanted[begin + text]], minlength=BUCKETS)
        used = np.flatnonzero(found[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[0][used]), pa.array(found[1][used])], ["bucket", "n", "n_target"])

    counted = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "bucket long, n long, n_target long")
    rows = counted.groupBy("bucket").agg(F.sum("n").alias("n"), F.sum("n_target").alias("n_target")).toPandas()
    total, total_target = rows["n"].sum(), rows["n_target"].sum()
    if not total_target:
        return np.zeros(BUCKETS)
    ratios = np.zeros(BUCKETS)
    expected = rows["n"] * (total_target / total)
    ratios[rows["bucket"]] = np.log((rows["n_target"] + smoothing) / (expected + smoothing))
    return ratios


def log_weight(text: Column, ratios: np.ndarray) -> Column:
    """The log importance weight of a text: the sum of its n-grams' log ratios. An empty
    or null text has weight 1, log weight 0."""

    @F.arrow_udf("double")
    def weigh(texts: pa.Array) -> pa.Array:
        out = []
        for _, part in textscan.slices(texts):
            bucket, number, n = _ngrams(part)
            out.append(np.bincount(number, ratios[bucket], n))
        return pa.array(np.concatenate(out) if out else np.zeros(0))

    return weigh(text)


def gumbel(key: Column, seed: int = 0) -> Column:
    """Standard Gumbel noise that depends on ``key`` and ``seed`` alone, so that a task
    that runs again draws the same."""
    uniform = (F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return -F.log(-F.log(uniform))


def kth_largest(values: DataFrame, k: int, bins: int = 4096) -> float:
    """The k-th largest value of the one double column ``value``, by counting ever
    narrower bins; only bin counts reach the driver. Minus infinity if k is at least the
    number of rows, infinity if k is 0."""
    low, high, n = values.agg(F.min("value"), F.max("value"), F.count("value")).first()
    if k >= n or k <= 0:
        return float("-inf") if k > 0 or n == 0 else float("inf")
    while True:
        width = (high - low) / bins
        if not low < low + width < high:
            return low
        number = F.least(F.floor((F.col("value") - low) / width), F.lit(bins - 1)).alias("bin")
        inside = values.where(F.col("value").between(low, high)).groupBy(number)
        counted = inside.agg(F.count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high"))
        for row in sorted(counted.collect(), reverse=True):
            if k <= row["n"]:
                break
            k -= row["n"]
        low, high = row["low"], row["high"]
        if low == high or row["n"] == k:
            return low


def resample(docs: DataFrame, ratios: np.ndarray, k: int | None = None, seed: int = 0) -> DataFrame:
    """``docs`` with columns log_weight, draw (log weight plus Gumbel noise) and selected
    (draw is among the ``k`` largest; equal draws at the border all are). Without ``k`` as
    many are drawn as have a log weight of at least LEAST_LOG_WEIGHT. Columns of these
    names are replaced."""
    weighed = docs.withColumn("log_weight", log_weight(F.col("text"), ratios))
    weighed = weighed.withColumn("draw", F.col("log_weight") + gumbel(F.col("doc_id"), seed))
    checkpoint_root(docs.sparkSession)
    draws = weighed.select(F.col("draw").alias("value"), "log_weight").checkpoint()
    if k is None:
        k = draws.where(F.col("log_weight") >= LEAST_LOG_WEIGHT).count()
    return weighed.withColumn("selected", F.col("draw") >= kth_largest(draws.select("value"), k))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` weighed against the documents that ``labels`` marks as good."""
    target = labelled_sample(labels, F.col("quality") == 1)
    return resample(docs, log_ratios(docs, target))


def document_selection(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its log importance weight and whether it is selected."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    scored = good_documents(docs, spark.read.parquet(f"{base}/labels.parquet"))
    return scored.select("doc_id", "log_weight", "selected")
