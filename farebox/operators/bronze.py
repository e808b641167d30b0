"""Raw export rows to Bronze: align export formats and stamp lineage.

Bronze keeps every row of every readable export file, values unchanged and
nothing validated, plus four lineage columns: when the row was loaded, which
file it came from, and the file's folder period. The period is never derived
from the trip's own timestamps; late and early rows stay with their file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox import schemas as S

# Suffix of an export file that a Parquet reader of its folder reads; partial
# uploads end in ".parquet.part" and are skipped.
READABLE_SUFFIX = ".parquet"

_TYPES = dict(S.RAW_TRIP_FIELDS)


def align_legacy(df: DataFrame) -> DataFrame:
    """Older-format rows under the current names and types.

    Whole-number doubles and wide integers become the current integer types,
    the lower-case airport fee takes the current name, and the congestion
    pricing fee, which did not exist then, is null. Non-trip columns pass.
    """
    out = []
    for name, dtype in S.RAW_TRIP_FIELDS:
        if name == "Airport_fee":
            out.append(F.col("airport_fee").cast(dtype).alias(name))
        elif name == "cbd_congestion_fee":
            out.append(F.lit(None).cast(dtype).alias(name))
        else:
            out.append(F.col(name).try_cast(dtype).alias(name))
    extra = [c for c in df.columns if c not in set(S.RAW_TRIP_COLUMNS) | {"airport_fee"}]
    return df.select(*out, *extra)


def raw_feed(current: DataFrame, legacy: DataFrame | None = None) -> DataFrame:
    """Both export formats as one frame in the current format, tagged by ``export_format``."""
    cur = current.select(*S.RAW_TRIP_COLUMNS, "source_file", "file_year", "file_month",
                         F.lit("current").alias("export_format"))
    if legacy is None:
        return cur
    old = align_legacy(legacy).select(*S.RAW_TRIP_COLUMNS, "source_file", "file_year", "file_month",
                                      F.lit("legacy").alias("export_format"))
    return cur.unionByName(old)


def is_readable(source_file: Column) -> Column:
    """True for files a Parquet reader of the folder reads (case as written)."""
    return source_file.endswith(READABLE_SUFFIX)


def period_filter(year_col: str, month_col: str, period: tuple[int, int] | None) -> Column:
    if period is None:
        return F.lit(True)
    return (F.col(year_col) == F.lit(period[0])) & (F.col(month_col) == F.lit(period[1]))


def stamp_lineage(df: DataFrame, period: tuple[int, int] | None = None,
                  ingested_at: Column | None = None) -> DataFrame:
    """Bronze rows: trip columns plus ingestion time, source file and period.

    With ``period`` the year and month are that literal period (the rows must
    already be the period's); otherwise they come from the file's folder period.
    """
    ts = ingested_at if ingested_at is not None else F.current_timestamp()
    year = F.lit(period[0]).cast("int") if period else F.col("file_year")
    month = F.lit(period[1]).cast("int") if period else F.col("file_month")
    return df.select(*S.RAW_TRIP_COLUMNS, ts.alias("ingestion_timestamp"), F.col("source_file"),
                     year.alias("year"), month.alias("month"))


def bronze_rows(raw: DataFrame, period: tuple[int, int] | None = None) -> DataFrame:
    """Readable raw rows of ``period`` (or of every period) as Bronze rows."""
    rows = raw.where(is_readable(F.col("source_file")) & period_filter("file_year", "file_month", period))
    return stamp_lineage(rows, period)
