"""Finding and removing benchmark passages in training documents.

Both sides are lower-cased (A-Z) and cut into words of letters, digits and non-ASCII
characters. Every window of ``WINDOW_WORDS`` words of a benchmark item goes into a hash
set, which every task gets; an item of fewer words is one window as a
whole. Documents are scanned window by window against the set, inside their row, and
only windows that it holds are joined with the benchmark on their words, which verifies
them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fiberlens.workspace import checkpoint_root

#: Words of a benchmark window.
WINDOW_WORDS = 10
#: Slots of the hash set, a byte each; a window takes two. There are about 16 slots for each
#: window of the benchmark, between these bounds. A fuller set only lets more windows through
#: to the join.
LEAST_SLOTS, MOST_SLOTS = 1 << 18, 1 << 26
#: Documents with hits whose ids are sent to every task. If there are more, all documents are
#: shuffled instead.
FEW_HITS = 1_000_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: A word of either case with what stands before it, or what follows the last word.
_PIECE = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+|[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+$"


def words(text: Column) -> Column:
    """The normalised words of a text; none for null."""
    lowered = F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)
    return F.array_remove(F.split(lowered, _GAP), "")


def _slots(hashes: Column, n: int) -> list[Column]:
    """Two of ``n`` slots for a window, given its words' hashes."""
    return [F.pmod(F.xxhash64(hashes, F.lit(k)), F.lit(n)).cast("int") for k in range(2)]


def benchmark_windows(benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Every different window of the items (item_id, text): its words and size, and the ids of
    the items that have it. Items without words have none."""
    items = benchmark.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
    items = items.withColumn("size", F.least(F.size("words"), F.lit(size)))
    starts = F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)).alias("at")
    runs = items.select("item_id", "size", "words", starts).select("item_id", "size", F.expr("slice(words, at, size)").alias("window"))
    return runs.groupBy("size", "window").agg(F.collect_set("item_id").alias("items"))


def contamination(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_words, hit_words (numbers, from 1, of the
    words inside any occurrence of a benchmark window) and hit_items (ids of the items
    with such windows), and text_hash, which tells rows without doc_id, or with the same
    one, apart. A null text has no words; an item without id marks words but isn't listed."""
    checkpoint_root(docs.sparkSession)
    windows = benchmark_windows(benchmark, size).checkpoint()
    n_slots = min(max(1 << (16 * windows.count()).bit_length(), LEAST_SLOTS), MOST_SLOTS)
    slots, sizes = bytearray(n_slots), set()
    taken = F.array(*_slots(F.transform("window", lambda w: F.xxhash64(w)), n_slots))
    for row in windows.select("size", F.explode(taken).alias("slot")).distinct().toLocalIterator():
        slots[row["slot"]] = 1
        sizes.add(row["size"])
    known = F.lit(bytes(slots))

    def candidates(n: int) -> Column:
        def held(at: Column) -> Column:
            one, other = (F.substring(known, slot + 1, F.lit(1)) == F.lit(b"\x01") for slot in _slots(F.slice("hashes", at, n), n_slots))
            return one & other

        starts = F.when(F.size("hashes") >= n, F.filter(F.sequence(F.lit(1), F.size("hashes") - n + 1), held))
        return F.transform(starts, lambda at: F.struct(at.alias("at"), F.lit(n).alias("size"), F.slice("words", at, n).alias("window")))

    none = F.array().cast("array<struct<at:int,size:int,window:array<string>>>")
    split = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words(F.col("text")).alias("words"))
    split = split.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    found = F.concat(none, *(F.coalesce(candidates(n), none) for n in sorted(sizes)))
    scanned = split.select("doc_id", "text_hash", F.size("words").alias("n_words"), found.alias("found")).checkpoint()
    exploded = scanned.select("doc_id", "text_hash", F.explode("found").alias("w"))
    real = exploded.select("doc_id", "text_hash", "w.*").join(windows, ["size", "window"])
    covered = F.flatten(F.collect_set(F.sequence(F.col("at"), F.col("at") + F.col("size") - 1)))
    hits = real.groupBy("doc_id", "text_hash").agg(
        F.array_distinct(covered).alias("hit_words"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("hit_items")
    )
    item_ids = F.array().cast(windows.schema["items"].dataType)
    rows = scanned.select("doc_id", "text_hash", "n_words").alias("rows")
    return rows.join(hits.alias("hits"), _same_row("rows", "hits"), "left").select(
        "rows.*", F.coalesce("hit_words", F.array().cast("array<int>")).alias("hit_words"),
        F.coalesce("hit_items", item_ids).alias("hit_items"),
    )


def _same_row(one: str, other: str) -> Column:
    """Whether two tables' rows have one doc_id, or none, and one text."""
    same_id = F.col(f"{one}.doc_id").eqNullSafe(F.col(f"{other}.doc_id"))
    return same_id & (F.col(f"{one}.text_hash") == F.col(f"{other}.text_hash"))


def _hashed(docs: DataFrame) -> DataFrame:
    """``docs`` as one column, doc, beside the columns that tell its rows apart."""
    return docs.select(F.struct(*docs.columns).alias("doc"), "doc_id", F.xxhash64("text").alias("text_hash"))


def clean_documents(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without those that hold a benchmark window."""
    hit = contamination(docs, benchmark, size).where(F.size("hit_words") > 0).select("doc_id", "text_hash").distinct().checkpoint()
    hit = F.broadcast(hit) if hit.count() <= FEW_HITS else hit
    return _hashed(docs).alias("docs").join(hit.alias("hit"), _same_row("docs", "hit"), "left_anti").select("doc.*")


def clean_spans(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without the words inside benchmark windows; other text stays as it is."""
    hit = contamination(docs, benchmark, size).where(F.size("hit_words") > 0)
    hit = hit.dropDuplicates(["doc_id", "text_hash"])
    pieces = F.regexp_extract_all("doc.text", F.lit(_PIECE), F.lit(0))
    left = F.array_join(F.filter(pieces, lambda _, k: ~F.array_contains("hit_words", k + 1)), "")
    text = F.when(F.col("hit_words").isNotNull(), left).otherwise(F.col("doc.text")).alias("text")
    joined = _hashed(docs).alias("docs").join(hit.alias("hit"), _same_row("docs", "hit"), "left")
    return joined.select(*(text if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns))


def benchmark_contamination(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document stand in benchmark passages, and of which items."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    found = contamination(docs, spark.read.parquet(f"{base}/benchmark.parquet"))
    listed = F.array_join(F.array_sort(F.transform("hit_items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.size("hit_words").cast("long").alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"), F.sha2(listed.cast("binary"), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )
