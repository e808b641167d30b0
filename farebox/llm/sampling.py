"""Reading tables, splitting rows into folds and drawing bounded labelled samples."""

from __future__ import annotations

import os
from pathlib import Path

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def share_package(spark: SparkSession) -> None:
    """Let Python workers import this package from where the driver did, unless their path already has it."""
    root, environment = str(Path(__file__).resolve().parents[2]), spark.sparkContext.environment
    path = environment.get("PYTHONPATH", "")
    if root not in path.split(os.pathsep):
        environment["PYTHONPATH"] = os.pathsep.join(filter(None, [root, path]))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of a data folder; the operators' Python code is made importable on the way."""
    share_package(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(key: Column, folds: int) -> Column:
    """The row's fold by the CRC-32 of its key as text; a null key counts as empty text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds


def class_sizes(rows: DataFrame, label: str) -> dict:
    """Rows of each non-null value of a label, the most frequent first."""
    top = rows.where(F.col(label).isNotNull()).groupBy(label).count().orderBy(F.desc("count"), label)
    return {row[0]: row[1] for row in top.collect()}


def class_sample(rows: DataFrame, label: str, per_class: int, sizes: dict, seed: int = 17) -> DataFrame:
    """About ``per_class`` random rows of each value in ``sizes``, and never over twice as many in all."""
    shares = {value: min(1.0, per_class / n) for value, n in sizes.items()}
    drawn = rows.sampleBy(label, shares, seed) if shares else rows.limit(0)
    return drawn.limit(2 * per_class * max(1, len(shares)))


def labelled_documents(documents: DataFrame, labels: DataFrame, label: str, per_class: int) -> tuple[DataFrame, dict]:
    """A bounded sample of documents with a 0 or 1 in a column of ``labels``, and how many rows have each.

    The labels are sampled before they meet the documents; what is broadcast holds
    at most ``4 * per_class`` ids, so no text is shuffled.
    """
    known = labels.where(F.col(label).isin(0, 1)).select("doc_id", label)
    sizes = class_sizes(known, label)
    chosen = class_sample(known, label, per_class, sizes)
    found = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").limit(4 * per_class)
    return found, sizes


def collected(sample: DataFrame) -> pd.DataFrame:
    """A bounded sample in pandas, in an order that doesn't depend on the tasks' timing."""
    return sample.toPandas().sort_values(sample.columns[0], kind="stable", ignore_index=True)
