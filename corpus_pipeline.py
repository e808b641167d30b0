"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept and is written to shared
storage before the next reads it: language identification, quality, removal of
near-duplicates, redaction of secrets, and packing of tokens into sequences.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import language_id, packing, quality, secrets, simhash
from farebox.llm.queries import tokenizer_ranks
from farebox.llm.sampling import read_table
from farebox.session import new_run_dir


log = logging.getLogger(__name__)


def with_row(docs: DataFrame) -> DataFrame:
    """The documents as one column ``row`` beside their ``text``, so that no column added here meets one of theirs."""
    return docs.select(F.struct("*").alias("row"), "text")


def rows_of(found: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` again, with those named in ``changed`` replaced."""
    return found.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that can be told, with ``lang`` set to what the network finds.

    Texts without letters, null and empty ones included, go, as do those that no language
    fits clearly better than chance, which is one in the number of languages. If no document
    says its language, none can be learned, and all documents stay as they are.
    """
    net = language_id.learn_languages(docs)
    if not net.languages:
        log.warning("no document has a language to learn from, so none is rejected for its language")
        return docs
    least = min(0.9, 1.2 / len(net.languages))
    found = language_id.identify_languages(with_row(docs), net, "language")
    known = found.where((F.col("language.lang") != language_id.UNDETERMINED) & (F.col("language.score") >= least))
    return rows_of(known, docs, lang=F.col("language.lang"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the rules learned from ``labels`` score at 0.5 or more.

    Null and empty texts are scored as texts without words. If the labels don't tell good
    documents from bad ones, there are no rules, and all documents stay.
    """
    model = quality.learn_quality(docs, read_table(spark, folder, "labels"))
    if not model.weights:
        log.warning("the labels teach no quality rules, so no document is rejected for its quality")
        return docs
    scored = quality.score_quality(with_row(docs), model, "quality").withColumn("number", F.monotonically_increasing_id())
    # Testing a row number keeps the filter above the projection. Inside the filter, Spark would
    # compute the text's statistics once for every rule that reads them.
    return rows_of(scored.where((F.col("quality") >= 0.5) & (F.col("number") >= 0)), docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates; texts without words form one group.

    Rows are told apart by a number, not by ``doc_id``, so repeated and null ids neither
    lose nor double a document. The numbers depend on how Spark splits the files, which
    can change from one read to the next, so they are stored with the documents first.
    """
    stored = f"{new_run_dir(spark, 'numbered')}/documents"
    docs.select(F.struct("*").alias("row")).withColumn("number", F.monotonically_increasing_id()).write.parquet(stored)
    numbered = spark.read.parquet(stored)
    groups = simhash.near_duplicates(numbered.select("number", "row.text"), words=3, distance=3, key="number")
    return rows_of(numbered.join(groups.where(F.col("number") == F.col("component_id")), "number", "left_semi"), docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with every secret in their texts replaced by a mark; null and empty texts stay as they are."""
    clean = with_row(docs).withColumn("text", secrets.redact_secrets(secrets.learn_secrets(docs), F.col("text")))
    return rows_of(clean, docs, text=F.col("text"), n_chars=F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document's token pieces with their sequence and offset, 1,024 tokens a sequence.

    A null or empty text is one piece, its closing token.
    """
    return packing.pack_pieces(packing.token_pieces(docs, tokenizer_ranks(), capacity=1024, end_id=2), capacity=1024)


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near-duplicates", keep_one_of_each_group),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the last one's table."""
    docs, target = read_table(spark, folder, "documents"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
