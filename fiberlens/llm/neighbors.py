"""Approximate nearest neighbours by inner product, with a hash-prefix forest.

Each tree of the forest hashes vectors to long strings of bits, one for the side of a
random hyperplane each, and keeps them in a sorted array, where vectors with a common
prefix lie together. A query descends to its longest match in every tree, then all trees
ascend together to shorter prefixes until they hold enough candidates, which are scored
exactly.

Vectors are dealt into blocks of bounded size, and each block's forest is built once, by
the task that holds the block. The queries then pass through it in batches, so memory
doesn't grow with their number. Every vector is indexed and sent to one task only; the
stated query set is searched in every block, and the nearest of all blocks are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Trees of a forest, bits of a hash string, and the share of a block that a query's
#: candidates, counted in every tree, add up to at least.
TREES, HASH_BITS, CANDIDATE_SHARE = 40, 20, 0.8
#: Vectors of a block.
BLOCK_VECTORS = 20_000

_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null or zero, all components finite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


class Forest:
    """Sorted hash strings of one block of vectors."""

    def __init__(self, vectors: np.ndarray, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        self.center, self.vectors = vectors.mean(axis=0), vectors
        self.planes = rng.normal(size=(TREES, vectors.shape[1], HASH_BITS)).astype(np.float32)
        strings = [self.strings(vectors, tree) for tree in range(TREES)]
        self.order = [np.argsort(s, kind="stable") for s in strings]
        self.sorted = [s[o] for s, o in zip(strings, self.order, strict=True)]

    def strings(self, vectors: np.ndarray, tree: int) -> np.ndarray:
        bits = (vectors - self.center) @ self.planes[tree] > 0
        return bits @ (1 << np.arange(HASH_BITS - 1, -1, -1, dtype=np.int64))

    def candidates(self, queries: np.ndarray, least: int):
        """For each query, the numbers of the vectors that share its longest prefixes."""
        prefixes = np.arange(HASH_BITS + 1)  # bits left off, from the whole string to none
        ranges = np.empty((2, TREES, len(prefixes), len(queries)), np.int64)
        for tree in range(TREES):
            own = self.strings(queries, tree) >> prefixes[:, None]
            ranges[0, tree] = np.searchsorted(self.sorted[tree], own << prefixes[:, None])
            ranges[1, tree] = np.searchsorted(self.sorted[tree], (own + 1) << prefixes[:, None])
        enough = (ranges[1] - ranges[0]).sum(axis=0) >= min(least, TREES * len(self.vectors))
        level = enough.argmax(axis=0)
        for k in range(len(queries)):
            held = np.zeros(len(self.vectors), bool)
            for tree in range(TREES):
                held[self.order[tree][slice(*ranges[:, tree, level[k], k])]] = True
            yield np.flatnonzero(held)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


class _Block:
    """A block's vectors with their forest, and the search for a batch of queries in it."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, share: float) -> None:
        self.ids, self.exact, self.rough, self.share = ids, vectors, vectors.astype(np.float32), share
        self.forest = Forest(self.rough) if share < 1 else None

    def nearest(self, query_ids: np.ndarray, wanted: np.ndarray, k: int) -> pa.RecordBatch:
        rough = wanted.astype(np.float32)
        everything = np.arange(len(self.ids))
        least = max(int(self.share * len(self.ids)), 2 * TREES * (k + 1))
        candidates = self.forest.candidates(rough, least) if self.forest else (everything for _ in query_ids)
        margin = 1e-5 * np.sqrt((self.exact**2).sum(axis=1).max() * (wanted**2).sum(axis=1))
        out = []
        for q, found in enumerate(candidates):
            found = found[self.ids[found] != query_ids[q]]
            if len(found) > k:
                near = self.rough[found] @ rough[q]
                found = found[near >= np.partition(near, -k)[-k] - margin[q]]
            # Summed row by row, so that equal vectors have equal scores wherever they stand.
            score = (self.exact[found] * wanted[q]).sum(axis=1)
            best = np.lexsort((self.ids[found], -score))[:k]
            out.append((np.full(len(best), query_ids[q]), self.ids[found[best]], score[best]))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out, strict=True)], schema=_FOUND)


def _search(k: int, share: float):
    """Reads blocks in turn, each one's vectors before the queries."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, block = None, [], None
        for batch in batches:
            keys = np.stack([batch[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("length", "block", "is_query")])
            cuts = np.flatnonzero(np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(axis=0), True]) if len(batch) else []
            for begin, end in zip(cuts[:-1], cuts[1:], strict=True):
                ids, vectors = batch["id"].slice(begin, end - begin).to_numpy(), _matrix(batch["embedding"].slice(begin, end - begin))
                *key, is_query = keys[:, begin].tolist()
                if key != current:
                    current, held, block = key, [], None
                if not is_query:
                    held.append((ids, vectors))
                elif held:
                    block = block or _Block(*(np.concatenate(c) for c in zip(*held, strict=True)), share)
                    yield block.nearest(ids, vectors, k)

    return search


def nearest(vectors: DataFrame, queries: Column, k: int, share: float = CANDIDATE_SHARE) -> DataFrame:
    """The ``k`` nearest found of each row of ``vectors`` (vec_id, embedding) for which
    ``queries`` holds: query_id, rank from 1, vec_id and score, the inner product in double
    precision. A row isn't its own neighbour; ties go to the smaller vec_id. Candidates are at
    least ``share`` of a block, counted in every tree; with a share of 1 the search is exact.

    Vectors that aren't ``usable``, or without id, take no part. Of rows with the same vec_id
    only the smallest vector counts. Vectors are compared with those of their own length."""
    known = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    known = known.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min("embedding").alias("embedding"))
    # Of equal vectors only the first ids can be among the nearest.
    copy = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    index = known.withColumn("copy", copy).where(F.col("copy") <= k + 1)
    blocks = max(1, -(-known.count() // BLOCK_VECTORS))
    key = (F.size("embedding").alias("length"), "embedding")
    rows = index.select(F.col("vec_id").alias("id"), *key, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("is_query"))
    asked = known.where(queries).select(
        F.col("vec_id").alias("id"), *key, F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("is_query")
    )
    dealt = rows.unionByName(asked).repartition("length", "block").sortWithinPartitions("length", "block", "is_query")
    found = dealt.mapInArrow(_search(k, share), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbors(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth."""
    return nearest(spark.read.parquet(f"{base}/embeddings.parquet"), F.col("vec_id") % 20 == 0, 20)
