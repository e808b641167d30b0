"""The corpus operators applied to the tables of a data folder, with production parameters.

Each function takes a session and a folder of ``<table>.parquet`` and returns
the operator's result for the whole table, reduced to keys, figures and digests.
Models learn from one part of the rows only; the column ``held_out`` marks the
others, so their accuracy can be measured.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import bpe, language_id, lines, packing, pitman_yor, quality, secrets, simhash, toxicity, vectors
from farebox.llm.sampling import fold, read_table


def tokenizer_ranks(folder: str | None = None) -> bytes:
    """The byte-level vocabulary of 50,256 tokens in a tokenizer folder, by default $TOKENIZER_DIR."""
    return bpe.read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links, component and survivor of every embedding at a cosine of 0.9 or more."""
    return vectors.near_duplicate_vectors(read_table(spark, folder, "embeddings"), least=0.9)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 rows of largest inner product for every twentieth embedding."""
    return vectors.nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, most=20)


def similar_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), words=3, distance=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of what they decode to."""
    return bpe.encode_corpus(read_table(spark, folder, "documents"), tokenizer_ranks(), decoded=True).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 1,024 tokens."""
    pieces = packing.token_pieces(read_table(spark, folder, "documents"), tokenizer_ranks(), capacity=1024, end_id=2)
    return packing.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=1024).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document by a network that learns from two thirds of them."""
    documents = read_table(spark, folder, "documents").withColumn("held_out", fold(F.col("doc_id"), 3) == 1)
    net = language_id.learn_languages(documents.where("not held_out"))
    return language_id.identify_languages(documents.select("doc_id", "text", "held_out"), net).select(
        "doc_id", "held_out", F.col("language.lang").alias("lang_pred"), "language.score")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document by a model that learns from three quarters of the labels."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text").withColumn(
        "held_out", fold(F.col("doc_id"), 4) == 2)
    labels = read_table(spark, folder, "labels")
    model = toxicity.learn_toxicity(documents, labels.where(fold(F.col("doc_id"), 4) != 2))
    return toxicity.score_toxicity(documents, model, "score").select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of every document by a word model that learns from nine tenths of them."""
    held_out = fold(F.col("doc_id"), 10) == 0
    scored = pitman_yor.score_texts(read_table(spark, folder, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score",
                         "score", "spelled_score")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, places and digest of the secrets in every document."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = secrets.find_secrets(documents, secrets.learn_secrets(documents), "found")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s["kind"] != "other")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document by rules that learn from two thirds of the labels."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text").withColumn(
        "held_out", fold(F.col("doc_id"), 3) == 1)
    labels = read_table(spark, folder, "labels")
    model = quality.learn_quality(documents, labels.where(fold(F.col("doc_id"), 3) != 1))
    return quality.score_quality(documents, model, "score").select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def unrepeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document, how many of them others share, and the digest of the text without those."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return lines.drop_repeated_lines(documents, least_documents=3, least_length=20).select(
        "doc_id", "lines.n_lines", "lines.n_dropped", F.sha2("lines.kept", 256).alias("kept_sha256"))
