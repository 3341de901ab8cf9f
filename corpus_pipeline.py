"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and returns what it keeps, with the columns of
``docs``; the last returns packed pieces. Every result is written before the next
stage reads it, so a lost executor costs at most the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faretrail.llm import decontaminate, packing, quality, queries, secret_scan, simhash
from faretrail.llm.staging import stored


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that fail the base rules or stand out from their language and source."""
    return quality.keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies, the one with the smallest id."""
    return simhash.keep_one_of_each(docs, shingle=3, radius=2)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    return decontaminate.without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Masks secrets in the text and keeps every document."""
    masked = secret_scan.mask_secrets("text", secret_scan.secret_spans(spark, "text", queries.word_vocabulary()))
    changed = docs.withColumn("text", masked)
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(*docs.columns)


def sequence_packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenises the documents and packs them into training sequences."""
    length = queries.SEQUENCE_LENGTH
    return packing.pack(packing.token_pieces(docs, queries.word_vocabulary(), length), length)


STAGES = [
    ("quality rules", quality_rules),
    ("SimHash near-duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("secret scan", secrets),
    ("sequence packing", sequence_packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``."""
    docs = queries.documents(spark, folder)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "corpus_pipeline")
    return docs
