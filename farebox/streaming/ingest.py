"""Streaming ingest of export files into Bronze, and daily metrics kept current from it.

Two sources give the same raw rows. ``raw_feed_stream`` follows the raw tables of
a feed folder, whose rows name their export file and its period; new table files
are split over tasks like any Parquet read. ``raw_streams`` follows the export
files themselves: they land under one root per export format, in the raw folder layout
``.../year=YYYY/month=MM/<file>.parquet``. A file stream per format reads each
new file once (the stream checkpoint records which files were taken), the
older format is aligned to the current columns, and every row is stamped
with its file path and the file's folder period. Partial uploads
(``.parquet.part``) never match the file filter.

``ingest_to_bronze`` writes through Spark's Parquet file sink: its commit log
makes each micro-batch visible exactly once, so stopping and restarting the
stream at any point neither repeats nor skips a file.

``daily_metrics_stream`` keeps daily metrics exact while rows arrive, doing
work in proportion to each micro-batch: the batch's rows are deduplicated,
rows whose business hash an earlier batch already stored (in Silver or the
quarantine) are dropped, reading the stored hashes of the batch's periods
only, just the new rows are cleaned, and the batch writes its
Silver rows, quarantined rows and per-day partial sums under its own batch
id. A replayed batch overwrites exactly its own folders, and the daily
metrics are the per-day totals of all partial sums.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox import schemas as S
from farebox.operators import bronze as B
from farebox.operators import clean as C
from farebox.operators import metrics as M
from farebox.operators import star
from farebox.functions.joins import bounded_broadcast
from farebox.plans.warehouse import Warehouse
from farebox.sources import feeds
from farebox.sources.landing import FORMAT_SCHEMAS

PERIOD_PATTERN = r"year=(\d{4})/month=(\d{1,2})/"


def _strip_scheme(path: str) -> str:
    return re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:/*", "/", path).rstrip("/")


def relative_path(file_path: Column, root: str) -> Column:
    """``file_path`` relative to ``root``, whatever URI scheme the file listing used."""
    anchor = re.escape(_strip_scheme(root).lstrip("/")) + "/"
    return F.regexp_replace(file_path, r"^.*?" + anchor, "")


def raw_file_stream(spark: SparkSession, root: str, export_format: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of new export files under ``root`` as current-format raw rows with file and period."""
    reader = (spark.readStream.schema(FORMAT_SCHEMAS[export_format])
              .option("pathGlobFilter", "*" + B.READABLE_SUFFIX)
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    rows = reader.parquet(root)
    if export_format == "legacy":
        rows = B.align_legacy(rows)
    path = F.col("_metadata.file_path")
    return rows.select(
        *S.RAW_TRIP_COLUMNS,
        relative_path(path, root).alias("source_file"),
        F.regexp_extract(path, PERIOD_PATTERN, 1).cast("int").alias("file_year"),
        F.regexp_extract(path, PERIOD_PATTERN, 2).cast("int").alias("file_month"),
    )


def raw_streams(spark: SparkSession, roots: dict[str, str], max_files_per_trigger: int | None = None) -> DataFrame:
    """One stream over every export format's landing root."""
    out = None
    for fmt, root in roots.items():
        part = raw_file_stream(spark, root, fmt, max_files_per_trigger)
        out = part if out is None else out.unionByName(part)
    return out


def raw_feed_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Readable rows of a feed folder's raw tables as they grow, both formats in the current columns.

    Each table may be one Parquet file or a folder of them.
    """
    def follow(table: str, schema: T.StructType) -> DataFrame:
        # a pattern, since a stream takes a plain path for a folder
        return spark.readStream.schema(schema).parquet(f"{folder.rstrip('/')}/{table}.parquet*")

    rows = B.raw_feed(follow("trip_records", feeds.CURRENT_RAW_SCHEMA), follow("legacy_trip_records", feeds.LEGACY_RAW_SCHEMA))
    return rows.where(B.is_readable(F.col("source_file")))


def ingest_to_bronze(raw: DataFrame, bronze_path: str, checkpoint: str) -> None:
    """Land every row of the stream that has arrived and not yet been taken; returns when they are committed."""
    bronze = B.stamp_lineage(raw)
    query = (bronze.writeStream.format("parquet").partitionBy("year", "month")
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(bronze_path))
    query.awaitTermination()


def read_bronze_sink(spark: SparkSession, bronze_path: str) -> DataFrame:
    """The committed rows of a streamed Bronze table."""
    return spark.read.schema(S.BRONZE_SCHEMA).parquet(bronze_path)


def business_hash(columns: list[str]) -> Column:
    """SHA-256 of a row's business values; equal for rows that deduplication treats as equal.

    Nulls get a marker that no value's text can take, and ``+ 0.0`` folds
    -0.0 into 0.0 as grouping does (NaN keeps one text, 'NaN').
    """
    types = dict(S.BRONZE_FIELDS)
    parts = []
    for c in columns:
        v = F.col(c) + F.lit(0.0) if isinstance(types.get(c), T.DoubleType) else F.col(c)
        parts.append(F.coalesce(v.cast("string"), F.lit("\u0000")))
    return F.sha2(F.concat_ws("\u0001", *parts), 256)



def _process_batch(wh: Warehouse, zones: DataFrame, batch: DataFrame, batch_id: int) -> None:
    """Clean the rows of one micro-batch that no earlier batch has seen; write this batch's outputs.

    Every output is written under its own ``batch_id`` partition with a
    dynamic overwrite, so replaying a batch after a failure rewrites exactly
    what the failed attempt wrote, and earlier batches are read with
    ``batch_id < this one``.
    """
    business = [c for c in S.BRONZE_COLUMNS if c not in ("ingestion_timestamp", "source_file")]
    stamped = B.stamp_lineage(batch)
    unique = C.dedupe_business(stamped).withColumn("row_hash", business_hash(business))
    unique = unique.persist()
    try:
        hashes = unique.select("year", "month", "row_hash").distinct()
        touched = [B.period_filter("year", "month", tuple(p)) for p in hashes.select("year", "month").distinct().collect()]
        inside, seen = reduce(Column.__or__, touched, F.lit(False)), None
        for table in ("silver_batches", "quarantine_batches"):
            if wh.exists(table):
                stored = (wh.spark.read.parquet(wh.path(table)).where(inside & (F.col("batch_id") < batch_id))
                          .select("year", "month", "row_hash"))
                hit = stored.join(bounded_broadcast(hashes), ["year", "month", "row_hash"], "left_semi")
                seen = hit if seen is None else seen.unionByName(hit)
        fresh = unique if seen is None else unique.join(bounded_broadcast(seen.distinct()),
                                                        ["year", "month", "row_hash"], "left_anti")
        classified = C.classify(fresh, zones, repeat_free=True).classified
        valid = F.coalesce(F.col(C.VERDICT), F.lit(False))
        silver = classified.where(valid)
        outputs = {
            "silver_batches": silver.select(*S.SILVER_COLUMNS, "row_hash"),
            "quarantine_batches": classified.where(~valid).select(*S.QUARANTINE_COLUMNS, "row_hash"),
            "daily_partials": M.daily_sums(star.fact_trips(star.stage_trips(silver.select(*S.SILVER_COLUMNS)))),
        }
        for table, rows in outputs.items():
            (rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("year", "month", "batch_id")
             .parquet(wh.path(table)))
    finally:
        unique.unpersist()


def daily_metrics_stream(raw: DataFrame, zones: DataFrame, wh: Warehouse, checkpoint: str) -> None:
    """Process every row of the stream that has arrived and bring the daily metrics up to date."""
    query = (raw.writeStream
             .foreachBatch(lambda batch, batch_id: _process_batch(wh, zones, batch, batch_id))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_daily_metrics(wh: Warehouse) -> DataFrame:
    """Daily metrics over every batch processed so far, by date (one row per day)."""
    return M.add_daily_sums(wh.spark.read.parquet(wh.path("daily_partials")))
