"""Jobs over the ``documents`` and ``benchmark`` tables of a folder, each ``job(spark, folder)``.

Vocabulary files are read from the folder named by the environment variable
``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faretrail.llm import (
    decontaminate,
    hard_negatives,
    jaccard_join,
    language,
    licenses,
    packing,
    pii,
    secret_scan,
    sharding,
    simhash,
    whitening,
)
from faretrail.llm.columns import whole_vector

SEQUENCE_LENGTH = 2048
SHARDS = 16
HOLDOUT_FOLDS = 5


def word_vocabulary() -> str:
    """Path of the byte-pair vocabulary with word ends."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _only(kind: str):
    """Maps a value to itself if it is ``kind``, else to null."""
    return lambda k: F.when(k == kind, k)


def _span_report(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Per document: base spans counted by kind, their checksum, and all spans."""
    base = F.filter("found", lambda s: s["base"])
    of_kind = F.transform(base, lambda s: s["kind"])
    counts = [F.size(F.array_compact(F.transform(of_kind, _only(k)))).cast("long").alias(f"n_{k}") for k in kinds]
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Emails, IP addresses, card and phone numbers of every document, with repeats in part."""
    docs = documents(spark, folder)
    return _span_report(docs.select("doc_id", pii.pii_spans("text", pii.fit_field(docs)).alias("found")), pii.KINDS)


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials, access keys and long hex strings of every document."""
    found = secret_scan.secret_spans(spark, "text", word_vocabulary()).alias("found")
    return _span_report(documents(spark, folder).select("doc_id", found), secret_scan.KINDS)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each document that contains a benchmark item, with the item, score, overlap and place: a row per pair."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return decontaminate.leaks(documents(spark, folder), benchmark, ["doc_id"])


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document names, with the most similar notice lines."""
    return licenses.license_scan(documents(spark, folder))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id of its near-duplicate group."""
    groups = simhash.near_duplicates(documents(spark, folder), shingle=3, radius=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the labels; ``held_out`` marks the rest."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % HOLDOUT_FOLDS
    docs = documents(spark, folder).withColumn("held_out", F.coalesce(fold == 0, F.lit(True)))
    model = language.learn_languages(docs.where(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", language.predict_language(docs, "text", model).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score")


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of equal row count, close in language, source, size and id."""
    body = F.encode(F.coalesce("text", F.lit("")), "utf-8")
    rows = documents(spark, folder).select(
        "doc_id", (F.octet_length(body) + 1).cast("long").alias("size"), F.crc32(body).alias("text_crc32"), "lang", "source"
    )
    placed = sharding.hilbert_shards(rows, ["lang", "source", "size", "doc_id"], SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens in as few sequences of 2048 as found."""
    return packing.pack(packing.token_pieces(documents(spark, folder), word_vocabulary(), SEQUENCE_LENGTH), SEQUENCE_LENGTH)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first four whitened components of every embedding: a row per embedding and component.

    ``deviation`` is the exact squared distance from the mean, times the squared number
    of distinct vectors; null where it exceeds 64 bits.
    """
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", whole_vector("embedding").alias("x"))
    model, distinct = whitening.fit_whitening(vectors, "x", components=4)
    if model is None:
        kinds = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
        return spark.createDataFrame([], kinds)
    from_mean = F.zip_with("x", F.lit(model.sums.tolist()), lambda c, s: F.try_subtract(F.try_multiply(c, F.lit(model.n)), s))
    deviation = F.aggregate(from_mean, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    whitened = vectors.select("vec_id", deviation.alias("deviation"), model.whiten("x").alias("w")).where("w is not null")
    parts = whitened.select("vec_id", "deviation", F.posexplode("w").alias("at", "whitened"))
    return parts.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.lit(model.explained)[F.col("at")].alias("explained"),
        F.lit(whitening.identity_error(model, distinct)).alias("identity_error"),
    )


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth embedding; every seventh embedding is relabelled first."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    vectors = vectors.select(F.col("vec_id").alias("id"), label.alias("label"), whole_vector("embedding").alias("x"))
    return hard_negatives.hard_negatives(vectors, F.col("id") % 100 == 0)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct three-word shingles of every document, and the smallest id of those that share nine tenths of them."""
    return jaccard_join.similar_groups(documents(spark, folder), size=3, percent=90)
