"""Removing lines that many documents share, such as menus, notices and licences.

Every line gets a key: the line without white space at its ends, in lower case. Keys
long enough to say something that occur in several documents lose all their lines but
those of one document. Only hashes and positions of lines are shuffled, never their
text, and a very common line is spread by its documents before it is counted.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.session import new_run_dir

SPACE = " \t\n\x0b\x0c\r"
DROPPED = b"1"


def line_key(line: Column) -> Column:
    """What makes two lines equal: no white space at the ends, A to Z in lower case."""
    return F.translate(F.btrim(line, F.lit(SPACE)), ascii_uppercase, ascii_lowercase)


def text_lines(text: Column) -> Column:
    """A text's lines; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def lines_to_drop(rows: DataFrame, least_documents: int, least_length: int) -> DataFrame:
    """The positions to drop in each text: (doc, digest, positions), for rows of (doc, digest, text).

    The digest tells apart the texts of rows that share a ``doc``.
    """
    spark = rows.sparkSession
    run = new_run_dir(spark, "lines")
    lines = rows.select("doc", "digest", F.posexplode(text_lines(F.col("text"))).alias("position", "line")) \
        .withColumn("line", line_key(F.col("line"))).where(F.length("line") >= least_length)
    # two hashes of 64 bits, since one alone would confuse some of a large corpus's lines
    lines.select("doc", "digest", "position", F.xxhash64("line").alias("first"),
                 F.xxhash64(F.lit("second"), "line").alias("second")).write.parquet(f"{run}/keys")
    keys = spark.read.parquet(f"{run}/keys")
    shared = keys.groupBy("first", "second", "doc").agg(F.lit(1).alias("one")).groupBy("first", "second") \
        .agg(F.count("one").alias("documents"), F.max("doc").alias("keeper")).where(F.col("documents") >= least_documents)
    # joined as a stored table, so a line of very many documents is split over tasks, or the table broadcast
    shared.write.parquet(f"{run}/shared")
    return keys.join(spark.read.parquet(f"{run}/shared"), ["first", "second"]).where(~F.col("doc").eqNullSafe(F.col("keeper"))) \
        .groupBy("doc", "digest").agg(F.sort_array(F.collect_set("position")).alias("positions"))


def drop_repeated_lines(documents: DataFrame, least_documents: int = 3, least_length: int = 20,
                        key: str = "doc_id", into: str = "lines") -> DataFrame:
    """Documents with a column ``into``: the text without repeated lines, and how many lines it had and lost.

    A key of at least ``least_length`` characters found in at least ``least_documents``
    documents keeps its lines in the document with the largest ``key`` only; within that
    document, all of them stay. ``into`` is a struct of ``kept`` text, ``n_lines`` and
    ``n_dropped``, and replaces a column of that name. Rows that share a ``key`` count as one
    document, and so do rows without one, which come before all others. A null text counts
    as an empty one and has one line. No rows give no rows; other columns stay as they are.
    """
    rows = documents.select(F.struct("*").alias("row"), F.col(f"`{key}`").alias("doc"), F.col("text")) \
        .withColumn("digest", F.xxhash64("text"))
    found = lines_to_drop(rows.select("doc", "digest", "text"), least_documents, least_length) \
        .withColumnsRenamed({"doc": "of", "digest": "of_digest"})
    lines = text_lines(F.col("text"))
    marks = F.transform("positions", lambda p, i: F.lpad(
        F.lit(DROPPED.decode()), p - F.coalesce(F.get("positions", i - 1), F.lit(-1)), F.lit("0")))
    # One byte a line up to the last dropped one. Bytes are found by position in constant
    # time, so texts of very many lines take no longer a line than short ones.
    marked = rows.join(found, F.col("doc").eqNullSafe(F.col("of")) & (F.col("digest") == F.col("of_digest")), "left") \
        .withColumn("marks", F.array_join(marks, "").cast("binary"))
    kept = F.when(F.col("marks").isNull(), F.coalesce("text", F.lit(""))).otherwise(F.array_join(F.filter(
        lines, lambda line, i: F.substring("marks", i + 1, F.lit(1)) != F.lit(DROPPED)), "\n"))
    others = [F.col("row")[c].alias(c) for c in documents.columns if c.lower() != into.lower()]
    return marked.select(*others, F.struct(
        kept.alias("kept"), F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(F.size("positions"), F.lit(0)).cast("long").alias("n_dropped")).alias(into))
