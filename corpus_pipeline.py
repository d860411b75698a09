"""From raw documents to packed training tokens.

Each stage takes the documents that the one before it left, and passes its own on:
documents that read like good ones are kept, one of each group of near copies stays,
documents with benchmark passages go, languages are mixed to their target shares, and
the result is packed into token files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiberlens.llm import decontamination, mixing, selection, simhash, tokenfiles
from fiberlens.workspace import run_folder

#: Copies of a document that are made from one row at a time.
COPIES_AT_ONCE = 1000


def _beside(docs: DataFrame, *needed: str) -> DataFrame:
    """The columns that a stage needs, and whole rows as column doc, so that columns which
    the stage adds never take the place of a document's own."""
    return docs.select(*needed, F.struct(*docs.columns).alias("doc"))


def keep_good(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents drawn by their importance for a corpus like the good ones."""
    drawn = selection.good_documents(_beside(docs, "doc_id", "text"), spark.read.parquet(f"{base}/labels.parquet"))
    return drawn.where("selected").select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The first document of each group of near copies."""
    return simhash.one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without benchmark passages."""
    return decontamination.clean_documents(docs, spark.read.parquet(f"{base}/benchmark.parquet"))


def mix_languages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents as often as the language shares ask for; copies keep their doc_id."""
    mixed = mixing.mixed_to_languages(_beside(docs, "doc_id", "text", "lang"), spark.read.parquet(f"{base}/labels.parquet"))
    # In runs of bounded length, as the only document of a language may be needed very often.
    begun = mixed.where("copies > 0").select("doc", "copies", F.explode(F.sequence(F.lit(0), F.col("copies") - 1, F.lit(COPIES_AT_ONCE))).alias("begin"))
    run_length = F.least(F.col("copies") - F.col("begin"), F.lit(COPIES_AT_ONCE))
    return begun.select("doc", F.explode(F.array_repeat(F.lit(0), run_length))).select("doc.*")


def pack_tokens(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Place, length and checksum of each document in the packed token files."""
    return tokenfiles.tokens_of(docs)


STAGES = [
    ("keep good documents", keep_good),
    ("drop near copies", drop_near_copies),
    ("drop benchmark leaks", drop_benchmark_leaks),
    ("mix languages", mix_languages),
    ("pack tokens", pack_tokens),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages in turn over ``base``'s documents. Each stage's result is written as
    Parquet under the session's checkpoint directory and read again by the next."""
    docs, folder = spark.read.parquet(f"{base}/documents.parquet"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
