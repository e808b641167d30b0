"""Readers for the input tables of the trip feed.

A feed folder holds one Parquet table per input: the raw trips of the current
and the older export format (one row per row of an export file, with the
file's path and folder period), the zone lookup, the payment dictionary, the
holiday calendar and the scheduler's run requests. Every reader applies an
explicit schema, so a change in a producer's types shows up as an error here
instead of as a silent type change downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from farebox import schemas as S
from farebox.session import path_exists

FILE_FIELDS = [
    ("source_file", T.StringType()),
    ("file_year", T.IntegerType()),
    ("file_month", T.IntegerType()),
]

CURRENT_RAW_SCHEMA = S.struct(S.RAW_TRIP_FIELDS + FILE_FIELDS)
LEGACY_RAW_SCHEMA = S.struct(S.LEGACY_TRIP_FIELDS + FILE_FIELDS)

RUN_REQUESTS_SCHEMA = S.struct([
    ("run_id", T.StringType()),
    ("try_number", T.IntegerType()),
    ("logical_date", T.TimestampNTZType()),
    ("requested_year", T.IntegerType()),
    ("requested_month", T.IntegerType()),
    ("action", T.StringType()),
    ("started_at", T.TimestampNTZType()),
    ("ended_at", T.TimestampNTZType()),
    ("attempt_state", T.StringType()),
])


def _table(spark: SparkSession, folder: str, name: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def current_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows of current-format export files."""
    return _table(spark, folder, "trip_records", CURRENT_RAW_SCHEMA)


def legacy_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows of older-format export files."""
    return _table(spark, folder, "legacy_trip_records", LEGACY_RAW_SCHEMA)


def zones(spark: SparkSession, folder: str) -> DataFrame:
    """Zone lookup: LocationID, Borough, Zone, service_zone; from ``taxi_zones.csv`` if there is no Parquet table."""
    written = f"{folder.rstrip('/')}/taxi_zones"
    if not path_exists(spark, f"{written}.parquet") and path_exists(spark, f"{written}.csv"):
        return read_csv_lookup(spark, f"{written}.csv", S.ZONES_SCHEMA)
    return _table(spark, folder, "taxi_zones", S.ZONES_SCHEMA)


def payment_types(spark: SparkSession, folder: str) -> DataFrame:
    """Payment code dictionary."""
    return _table(spark, folder, "payment_types", S.PAYMENT_TYPES_SCHEMA)


def holidays(spark: SparkSession, folder: str) -> DataFrame:
    """Public holidays by date."""
    return _table(spark, folder, "holidays", S.HOLIDAYS_SCHEMA)


def run_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Scheduler run attempts, one row per attempt."""
    return _table(spark, folder, "run_requests", RUN_REQUESTS_SCHEMA)


def read_csv_lookup(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A quoted CSV lookup or seed with a header row, read with an explicit schema."""
    return spark.read.schema(schema).option("header", True).option("quote", '"').csv(path)
