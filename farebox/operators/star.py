"""Staging view, trip fact and the dimensions of the star schema.

Dimensions are small by construction (265 zones, seven payment codes, one row
per calendar day), and every join to them goes through ``bounded_broadcast``,
so star queries over the fact never shuffle the fact for a join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox import schemas as S
from farebox.functions.joins import bounded_broadcast
from farebox.functions.keys import surrogate_key

# Display order of boroughs in dashboards; any other borough sorts last (9).
BOROUGH_ORDER = ["Manhattan", "Queens", "Brooklyn", "Bronx", "Staten Island", "EWR", "Unknown", "N/A"]

CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END_EXCLUSIVE = dt.date(2030, 12, 31)


def stage_trips(silver: DataFrame, *others: str) -> DataFrame:
    """Silver under staging names, with any ``others`` as they are; lineage and ``trip_key`` are not carried."""
    return silver.select(*[F.col(src).alias(dst) for src, dst in S.STAGING_RENAMES], *others)


def fact_trips(staging: DataFrame, *others: str) -> DataFrame:
    """Trip fact: surrogate ``trip_id``, ``pickup_date``, ``payment_type_id``; no zone names."""
    out = staging.withColumns({
        "trip_id": surrogate_key(staging, S.KEY_COLUMNS_FACT),
        "pickup_date": F.to_date("pickup_datetime"),
        "payment_type_id": F.col("payment_type"),
    })
    return out.select(*S.FACT_COLUMNS, *others)


def dim_location(zones: DataFrame) -> DataFrame:
    """Zones renamed, with ``borough_sort_order`` (exact, case-sensitive match)."""
    order = F.lit(len(BOROUGH_ORDER) + 1)
    for rank, name in reversed(list(enumerate(BOROUGH_ORDER, start=1))):
        order = F.when(F.col("Borough") == F.lit(name), F.lit(rank)).otherwise(order)
    return zones.select(
        F.col("LocationID").alias("location_id"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"),
        F.col("service_zone"),
        order.cast("int").alias("borough_sort_order"),
    )


def dim_payment_type(payment_types: DataFrame) -> DataFrame:
    """The payment dictionary as the payment dimension."""
    return payment_types.select("payment_type_id", "payment_type_description")


def date_spine(spark: SparkSession, start: dt.date = CALENDAR_START,
               end_exclusive: dt.date = CALENDAR_END_EXCLUSIVE) -> DataFrame:
    """One row per day in [start, end_exclusive)."""
    last = end_exclusive - dt.timedelta(days=1)
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(last), F.expr("interval 1 day"))).alias("date_day"))


def dim_date(spine: DataFrame, holidays: DataFrame) -> DataFrame:
    """Calendar attributes of each day, with holiday name and flag.

    ``day_of_week`` runs Sunday = 1 to Saturday = 7. Holidays outside the
    spine are ignored; a date listed twice keeps one name.
    """
    hol = (holidays.where(F.col("holiday_date").isNotNull())
           .groupBy("holiday_date").agg(F.min("holiday_name").alias("holiday_name")))
    days = spine.join(bounded_broadcast(hol, remember=True), spine["date_day"] == hol["holiday_date"], "left")
    month_name = F.date_format("date_day", "MMMM")
    return days.select(
        "date_day",
        F.year("date_day").alias("year"),
        F.month("date_day").alias("month"),
        F.dayofmonth("date_day").alias("day"),
        F.dayofweek("date_day").alias("day_of_week"),
        F.date_format("date_day", "EEEE").alias("day_name"),
        month_name.alias("month_name"),
        F.dayofweek("date_day").isin(1, 7).alias("is_weekend"),
        F.col("holiday_name").isNotNull().alias("is_holiday"),
        F.col("holiday_name"),
        (F.year("date_day") * 100 + F.month("date_day")).alias("year_month"),
        F.concat_ws(" ", month_name, F.date_format("date_day", "yyyy")).alias("year_month_label"),
    )


def star_join(fact: DataFrame, dim_date_df: DataFrame | None = None, dim_location_df: DataFrame | None = None,
              dim_payment_df: DataFrame | None = None, role: str = "pickup") -> DataFrame:
    """Left-join the fact to the dimensions given, each broadcast after a size check.

    ``role`` picks the location key: pickup (the active link of every measure)
    or dropoff. Location columns are prefixed with the role.
    """
    out = fact
    if dim_date_df is not None:
        d = bounded_broadcast(dim_date_df.withColumnRenamed("date_day", "__date_day"), remember=True)
        out = out.join(d, out["pickup_date"] == d["__date_day"], "left").drop("__date_day")
    if dim_location_df is not None:
        key = f"{role}_location_id"
        loc = dim_location_df.select(
            F.col("location_id").alias("__location_id"),
            F.col("borough").alias(f"{role}_borough"),
            F.col("zone").alias(f"{role}_zone"),
            F.col("service_zone").alias(f"{role}_service_zone"),
            F.col("borough_sort_order").alias(f"{role}_borough_sort_order"),
        )
        loc = bounded_broadcast(loc, remember=True)
        out = out.join(loc, out[key] == loc["__location_id"], "left").drop("__location_id")
    if dim_payment_df is not None:
        p = bounded_broadcast(dim_payment_df.withColumnRenamed("payment_type_id", "__payment_type_id"), remember=True)
        out = out.join(p, out["payment_type_id"] == p["__payment_type_id"], "left").drop("__payment_type_id")
    return out
