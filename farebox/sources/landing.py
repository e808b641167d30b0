"""Batch readers for export files as they land, one folder per period.

Export files sit under ``<root>/year=YYYY/month=MM/``. Only files ending in
``.parquet`` are read (partial ``.parquet.part`` uploads are skipped by the
file filter), each row carries its file's path, and the period is the
folder's, never the trip's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox import schemas as S
from farebox.operators import bronze as B
from farebox.session import path_exists

FORMAT_SCHEMAS = {
    "current": S.struct(S.RAW_TRIP_FIELDS),
    "legacy": S.struct(S.LEGACY_TRIP_FIELDS),
}


def period_folder(root: str, period: tuple[int, int]) -> str:
    return f"{root.rstrip('/')}/year={int(period[0]):04d}/month={int(period[1]):02d}"


def scan_raw(spark: SparkSession, root: str, export_format: str = "current") -> DataFrame:
    """Raw rows of every period under a landing root, in the columns of ``scan_raw_period``; none without the root."""
    if not path_exists(spark, root):
        return scan_raw_period(spark, root, (1, 1), export_format)
    schema = S.struct([*((f.name, f.dataType) for f in FORMAT_SCHEMAS[export_format]), ("year", T.IntegerType()), ("month", T.IntegerType())])
    rows = spark.read.schema(schema).option("pathGlobFilter", "*" + B.READABLE_SUFFIX).parquet(root) \
        .withColumns({"source_file": F.col("_metadata.file_path"), "file_year": F.col("year"), "file_month": F.col("month")})
    if export_format == "legacy":
        rows = B.align_legacy(rows)
    return rows.select(*S.RAW_TRIP_COLUMNS, "source_file", "file_year", "file_month")


def scan_raw_period(spark: SparkSession, root: str, period: tuple[int, int],
                    export_format: str = "current") -> DataFrame:
    """Raw rows of one period's export files in the current columns, with file and folder period.

    A period without a folder has no rows.
    """
    folder, schema = period_folder(root, period), FORMAT_SCHEMAS[export_format]
    if path_exists(spark, folder):
        rows = spark.read.schema(schema).option("pathGlobFilter", "*" + B.READABLE_SUFFIX).parquet(folder) \
            .withColumn("source_file", F.col("_metadata.file_path"))
    else:
        rows = spark.createDataFrame([], schema).withColumn("source_file", F.lit(None).cast("string"))
    if export_format == "legacy":
        rows = B.align_legacy(rows)
    return rows.select(*S.RAW_TRIP_COLUMNS, "source_file",
                       F.lit(int(period[0])).alias("file_year"), F.lit(int(period[1])).alias("file_month"))
