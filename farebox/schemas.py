"""Column lists and explicit schemas of every stored layer.

Layers are read back with these schemas rather than inferred ones, so a
partition written by an older run, an empty partition, or a missing column
cannot change the types a query sees.
"""

from __future__ import annotations

from pyspark.sql import types as T

PERIOD_COLUMNS = ["year", "month"]

# Money columns of an export, in file order.
MONEY_COLUMNS = [
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
    "total_amount", "congestion_surcharge", "Airport_fee", "cbd_congestion_fee",
]

# The current export format (the twenty trip columns Bronze keeps).
RAW_TRIP_FIELDS = [
    ("VendorID", T.IntegerType()),
    ("tpep_pickup_datetime", T.TimestampNTZType()),
    ("tpep_dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", T.LongType()),
    ("trip_distance", T.DoubleType()),
    ("RatecodeID", T.LongType()),
    ("store_and_fwd_flag", T.StringType()),
    ("PULocationID", T.IntegerType()),
    ("DOLocationID", T.IntegerType()),
    ("payment_type", T.LongType()),
] + [(name, T.DoubleType()) for name in MONEY_COLUMNS]

RAW_TRIP_COLUMNS = [name for name, _ in RAW_TRIP_FIELDS]

# The older export format: wider integer types, doubles for counts, a lower-case
# airport fee and no congestion-pricing fee.
LEGACY_TRIP_FIELDS = [
    ("VendorID", T.LongType()),
    ("tpep_pickup_datetime", T.TimestampNTZType()),
    ("tpep_dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", T.DoubleType()),
    ("trip_distance", T.DoubleType()),
    ("RatecodeID", T.DoubleType()),
    ("store_and_fwd_flag", T.StringType()),
    ("PULocationID", T.LongType()),
    ("DOLocationID", T.LongType()),
    ("payment_type", T.LongType()),
] + [(name, T.DoubleType()) for name in MONEY_COLUMNS[:8]] + [("airport_fee", T.DoubleType())]

LINEAGE_FIELDS = [
    ("ingestion_timestamp", T.TimestampType()),
    ("source_file", T.StringType()),
    ("year", T.IntegerType()),
    ("month", T.IntegerType()),
]

BRONZE_FIELDS = RAW_TRIP_FIELDS + LINEAGE_FIELDS
BRONZE_COLUMNS = [name for name, _ in BRONZE_FIELDS]

# Columns that identify a business row: everything except load lineage.
BUSINESS_COLUMNS = [c for c in BRONZE_COLUMNS if c not in ("ingestion_timestamp", "source_file")]

# Columns turned into 32-bit integers when cleaning.
INT_CAST_COLUMNS = ["VendorID", "passenger_count", "RatecodeID", "PULocationID", "DOLocationID", "payment_type"]

TYPED_FIELDS = [(n, T.IntegerType() if n in INT_CAST_COLUMNS else t) for n, t in BRONZE_FIELDS]

SILVER_FIELDS = TYPED_FIELDS + [
    ("trip_key", T.StringType()),
    ("trip_duration_minutes", T.DoubleType()),
    ("pickup_hour", T.IntegerType()),
    ("fare_per_mile", T.DoubleType()),
    ("pickup_borough", T.StringType()),
    ("pickup_zone", T.StringType()),
    ("dropoff_borough", T.StringType()),
    ("dropoff_zone", T.StringType()),
]
SILVER_COLUMNS = [name for name, _ in SILVER_FIELDS]

QUARANTINE_FIELDS = TYPED_FIELDS + [
    ("trip_key", T.StringType()),
    ("failure_reasons", T.ArrayType(T.StringType())),
]
QUARANTINE_COLUMNS = [name for name, _ in QUARANTINE_FIELDS]

# Silver column -> staging name, in staging order.
STAGING_RENAMES = [
    ("VendorID", "vendor_id"),
    ("tpep_pickup_datetime", "pickup_datetime"),
    ("tpep_dropoff_datetime", "dropoff_datetime"),
    ("passenger_count", "passenger_count"),
    ("trip_distance", "trip_distance"),
    ("RatecodeID", "rate_code_id"),
    ("store_and_fwd_flag", "store_and_fwd_flag"),
    ("PULocationID", "pickup_location_id"),
    ("DOLocationID", "dropoff_location_id"),
    ("payment_type", "payment_type"),
    ("fare_amount", "fare_amount"),
    ("extra", "extra"),
    ("mta_tax", "mta_tax"),
    ("tip_amount", "tip_amount"),
    ("tolls_amount", "tolls_amount"),
    ("improvement_surcharge", "improvement_surcharge"),
    ("total_amount", "total_amount"),
    ("congestion_surcharge", "congestion_surcharge"),
    ("Airport_fee", "airport_fee"),
    ("cbd_congestion_fee", "cbd_congestion_fee"),
    ("trip_duration_minutes", "trip_duration_minutes"),
    ("pickup_hour", "pickup_hour"),
    ("fare_per_mile", "fare_per_mile"),
    ("pickup_borough", "pickup_borough"),
    ("pickup_zone", "pickup_zone"),
    ("dropoff_borough", "dropoff_borough"),
    ("dropoff_zone", "dropoff_zone"),
    ("year", "year"),
    ("month", "month"),
]

FACT_FIELDS = [
    ("trip_id", T.StringType()),
    ("vendor_id", T.IntegerType()),
    ("pickup_datetime", T.TimestampNTZType()),
    ("dropoff_datetime", T.TimestampNTZType()),
    ("pickup_date", T.DateType()),
    ("pickup_hour", T.IntegerType()),
    ("passenger_count", T.IntegerType()),
    ("trip_distance", T.DoubleType()),
    ("trip_duration_minutes", T.DoubleType()),
    ("rate_code_id", T.IntegerType()),
    ("store_and_fwd_flag", T.StringType()),
    ("pickup_location_id", T.IntegerType()),
    ("dropoff_location_id", T.IntegerType()),
    ("payment_type_id", T.IntegerType()),
    ("fare_amount", T.DoubleType()),
    ("fare_per_mile", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
    ("airport_fee", T.DoubleType()),
    ("cbd_congestion_fee", T.DoubleType()),
    ("year", T.IntegerType()),
    ("month", T.IntegerType()),
]
FACT_COLUMNS = [name for name, _ in FACT_FIELDS]

# The ten columns both trip keys hash, in hashing order (Silver names, fact names).
KEY_COLUMNS_SILVER = [
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID",
    "fare_amount", "passenger_count", "trip_distance", "total_amount", "tip_amount",
]
KEY_COLUMNS_FACT = [
    "vendor_id", "pickup_datetime", "dropoff_datetime", "pickup_location_id", "dropoff_location_id",
    "fare_amount", "passenger_count", "trip_distance", "total_amount", "tip_amount",
]

ZONES_SCHEMA = T.StructType([
    T.StructField("LocationID", T.IntegerType()),
    T.StructField("Borough", T.StringType()),
    T.StructField("Zone", T.StringType()),
    T.StructField("service_zone", T.StringType()),
])

DIM_LOCATION_SCHEMA = T.StructType([
    T.StructField("location_id", T.IntegerType()),
    T.StructField("borough", T.StringType()),
    T.StructField("zone", T.StringType()),
    T.StructField("service_zone", T.StringType()),
    T.StructField("borough_sort_order", T.IntegerType()),
])

PAYMENT_TYPES_SCHEMA = T.StructType([
    T.StructField("payment_type_id", T.LongType()),
    T.StructField("payment_type_description", T.StringType()),
])

HOLIDAYS_SCHEMA = T.StructType([
    T.StructField("holiday_date", T.DateType()),
    T.StructField("holiday_name", T.StringType()),
])

RUN_LOG_FIELDS = [
    ("run_id", T.StringType()),
    ("run_date", T.TimestampType()),
    ("source_year", T.IntegerType()),
    ("source_month", T.IntegerType()),
    ("records_ingested", T.LongType()),
    ("records_processed", T.LongType()),
    ("records_quarantined", T.LongType()),
    ("records_loaded", T.LongType()),
    ("pipeline_status", T.StringType()),
    ("processing_time_seconds", T.DoubleType()),
]


def struct(fields) -> T.StructType:
    """A StructType from (name, type) pairs; every field nullable."""
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


BRONZE_SCHEMA = struct(BRONZE_FIELDS)
SILVER_SCHEMA = struct(SILVER_FIELDS)
QUARANTINE_SCHEMA = struct(QUARANTINE_FIELDS)
FACT_SCHEMA = struct(FACT_FIELDS)
RUN_LOG_SCHEMA = struct(RUN_LOG_FIELDS)
