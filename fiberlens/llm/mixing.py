"""Mixing a corpus to target shares of its domains, with soft membership.

A classifier learned from labelled documents gives each document's probability of
belonging to each domain. Every document gets a nonnegative rate, the number of times it
should be read, such that the expected tokens of each domain match the targets. The
rates solve a least-squares problem by projected gradient steps: each step is one
distributed sum over the corpus, and only the domains' totals reach the driver.

Documents with equal probabilities have equal rates, so they are summed up once, before
the steps.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fiberlens.llm import textscan
from fiberlens.workspace import checkpoint_root

#: Buckets of hashed words, most labelled documents learned from, and words of a document
#: that count as independent evidence.
BUCKETS, LABELLED_SAMPLE, EVIDENCE_WORDS = 1 << 15, 10_000, 50
#: Probabilities are rounded to multiples of 1 / STEPS.
STEPS = 100
#: A miss that is worth a warning, as a share of all tokens.
MENTIONED_GAP = 0.001
#: Shares of the mixed corpus by language: smaller languages are read more than once.
LANGUAGE_SHARES = {"en": 0.55, "de": 0.15, "es": 0.15, "fr": 0.15}


def learn_domains(labelled: DataFrame, domains: list[str], most: int = LABELLED_SAMPLE, among: DataFrame | None = None) -> np.ndarray:
    """Per word bucket and domain, the log probability of the word, from at most ``most``
    rows of ``labelled`` (doc_id, text, domain), chosen by a hash of the id. With ``among``
    only rows whose doc_id it lists are chosen. The last row holds the domains' log shares."""
    usable = labelled.where(F.col("domain").isin(domains) & F.col("doc_id").isNotNull())
    # Ids are chosen without their texts, so that no text is shuffled: the few chosen ids,
    # ``most`` at most, go to every task instead.
    ids = usable.select("doc_id") if among is None else usable.select("doc_id").join(among.select("doc_id"), "doc_id", "left_semi")
    chosen = usable.join(F.broadcast(ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)), "doc_id", "left_semi")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, docs = np.zeros((len(domains), BUCKETS), np.int64), np.zeros(len(domains), np.int64)
        for batch in batches:
            number = np.array([domains.index(d) for d in batch["domain"].to_pylist()], np.int64)
            docs += np.bincount(number, minlength=len(domains))
            for begin, texts in textscan.slices(batch["text"]):
                words = textscan.scan(texts, textscan.PUNCTUATED)
                bucket = (textscan.word_hashes(words) % np.uint64(BUCKETS)).astype(np.int64)
                np.add.at(total, (number[begin + textscan.text_of_words(words)], bucket), 1)
        domain, bucket = np.nonzero(np.c_[total, docs])
        n = np.c_[total, docs][domain, bucket]
        yield pa.RecordBatch.from_arrays([pa.array(domain), pa.array(bucket), pa.array(n)], ["domain", "bucket", "n"])

    counted = chosen.select("text", "domain").mapInArrow(count, "domain long, bucket long, n long")
    rows = counted.groupBy("domain", "bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.ones((BUCKETS + 1, len(domains)))
    counts[rows["bucket"], rows["domain"]] += rows["n"]
    return np.log(counts) - np.log(np.r_[np.tile(counts[:-1].sum(axis=0), (BUCKETS, 1)), [np.full(len(domains), counts[-1].sum())]])


def membership(text: Column, model: np.ndarray) -> Column:
    """(n_tokens, shares): a text's words and its probabilities of the domains, as whole
    numbers that sum to STEPS. A text without words has the domains' overall shares."""

    @F.arrow_udf("struct<n_tokens: long, shares: array<int>>")
    def judge(texts: pa.Array) -> pa.Array:
        counts, shares = [np.zeros(0, np.int64)], [np.zeros((0, model.shape[1]), np.int32)]
        for _, part in textscan.slices(texts):
            words = textscan.scan(part, textscan.PUNCTUATED)
            bucket = (textscan.word_hashes(words) % np.uint64(BUCKETS)).astype(np.int64)
            n = np.diff(words.first)
            score = textscan.sums_by_text(model[bucket], words.first)
            score = model[-1] + score * (np.minimum(n, EVIDENCE_WORDS) / np.maximum(n, 1))[:, None]
            likely = np.exp(score - score.max(axis=1, keepdims=True))
            exact = STEPS * likely / likely.sum(axis=1, keepdims=True)
            # Largest remainders are rounded up, so that the sum stays.
            whole = np.floor(exact).astype(np.int32)
            rank = np.argsort(np.argsort(whole - exact, axis=1, kind="stable"), axis=1)
            shares.append(whole + (rank < (STEPS - whole.sum(axis=1))[:, None]).astype(np.int32))
            counts.append(n)
        lists = np.concatenate(shares)
        offsets = pa.array(np.arange(len(lists) + 1, dtype=np.int32) * model.shape[1])
        return pa.StructArray.from_arrays([pa.array(np.concatenate(counts)), pa.ListArray.from_arrays(offsets, pa.array(lists.ravel()))], ["n_tokens", "shares"])

    return judge(text)


def fit_rates(groups: DataFrame, targets: np.ndarray, tolerance: float = 1e-4) -> tuple[list[list[float]], float]:
    """Steps after which the rates of ``groups`` (shares, n_tokens) give the domains the
    expected tokens ``targets``, see ``rate``; and the largest gap that is left, as a share
    of all tokens. Ends when every domain is within ``tolerance`` of its target, or no rates
    come closer."""
    d = len(targets)
    share = [F.get("shares", F.lit(k)) / float(STEPS) for k in range(d)]
    tokens = F.col("n_tokens").cast("double")
    moments = groups.agg(*(F.sum(tokens * share[j] * share[k]) for j in range(d) for k in range(d)), F.sum(tokens)).first()
    if not moments[-1]:
        return [], 0.0
    # Errors are weighed by the inverse of each domain's size, which makes small domains
    # converge as fast as large ones, and steps are as long as the curvature allows.
    gram = np.array(moments[:-1]).reshape(d, d)
    weight = 1 / np.maximum(gram.sum(axis=1), 1e-9)
    root = np.sqrt(weight)
    step = 1 / np.linalg.eigvalsh(root[:, None] * gram * root).max()
    steps: list[list[float]] = []
    last = np.inf
    while True:
        now = groups.agg(*(F.sum(tokens * s * rate(F.col("shares"), steps)) for s in share)).first()
        error = np.array(now) - targets
        worst = np.abs(error / np.maximum(targets, 1)).max()
        if worst <= tolerance or abs(last - worst) < tolerance / 100:
            return steps, float(np.abs(error).max() / max(targets.sum(), 1))
        last = worst
        steps.append((step * weight * error / STEPS).tolist())


def rate(shares: Column, steps: list[list[float]]) -> Column:
    """The rate after ``steps``: it starts at 1, and each step moves it against the domains'
    errors, but never below 0."""
    if not steps:
        return F.lit(1.0)
    moves = F.array(*(F.array(*map(F.lit, s)) for s in steps))
    moved = lambda now, by: F.greatest(
        F.lit(0.0), now - F.aggregate(F.zip_with(shares, by, lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
    )
    return F.aggregate(moves, F.lit(1.0), moved)


def mix(
    docs: DataFrame, model: np.ndarray, weights: list[float], total: float | None = None, seed: int = 0, most_gap: float | None = None
) -> DataFrame:
    """``docs`` with columns n_tokens, shares (probabilities of the domains), rate, and copies:
    how often to read the document, its rate rounded up or down at random so that the
    expected number is the rate. Columns of these names are replaced.

    Domains get ``weights`` of ``total`` expected tokens; by default the total is just
    over the least at which no domain has to lose tokens. Where no rates meet the targets, for
    example because a domain has no documents, the nearest mixture is taken, with a warning;
    if it misses one by over ``most_gap`` of all tokens, a ValueError tells the gap."""
    checkpoint_root(docs.sparkSession)
    judged = docs.withColumn("_membership", membership(F.col("text"), model))
    judged = judged.select(
        *(c for c in docs.columns if c not in ("n_tokens", "shares", "rate", "copies")), "_membership.n_tokens", "_membership.shares"
    )
    groups = judged.groupBy("shares").agg(F.sum("n_tokens").alias("n_tokens")).checkpoint()
    d = len(weights)
    now = groups.agg(*(F.sum(F.col("n_tokens") * F.get("shares", F.lit(k))) / STEPS for k in range(d))).first()
    now, weight = np.array([n or 0 for n in now], float), np.array(weights, float) / sum(weights)
    if total is None:
        total = 1.01 * max((n / w for n, w in zip(now, weight, strict=True) if w > 0), default=0)
    steps, gap = fit_rates(groups, total * weight)
    if gap > MENTIONED_GAP:
        missed = f"the nearest mixture misses a target by {gap:.2%} of all tokens"
        if most_gap is not None and gap > most_gap:
            raise ValueError(missed)
        warnings.warn(missed, stacklevel=2)
    drawn = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)
    rated = judged.withColumn("rate", F.round(rate(F.col("shares"), steps), 6))
    return rated.withColumn("copies", F.floor(F.col("rate") + drawn).cast("int"))


def language_model(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Word probabilities of the languages, from documents that ``labels`` marks as good."""
    labelled = docs.select("doc_id", "text", F.col("lang").alias("domain"))
    return learn_domains(labelled, list(LANGUAGE_SHARES), among=labels.where("quality = 1"))


def mixed_to_languages(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with the copies of each that give the languages their shares."""
    return mix(docs, language_model(docs, labels), list(LANGUAGE_SHARES.values()))


def language_mixture(spark: SparkSession, base: str) -> DataFrame:
    """Every document's language probabilities, rate and copies."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text", "lang")
    mixed = mixed_to_languages(docs, spark.read.parquet(f"{base}/labels.parquet"))
    share = [(F.get("shares", F.lit(k)) / STEPS).alias(f"p_{name}") for k, name in enumerate(LANGUAGE_SHARES)]
    return mixed.select("doc_id", "n_tokens", *share, "rate", "copies")
