"""How busy zones and cabs are and how long rides take, by hour."""

from __future__ import annotations

import datetime as dt
from statistics import median

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.session import shared_dir

WEEK = 7 * 24
HOUR = 3_600_000_000  # microseconds


def _clock_time(hours: Column) -> Column:
    """The clock time that lies so many hours after 1970 began."""
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(hours=hours.cast("int"))


def _micros(time: Column) -> Column:
    """Microseconds since 1970 on the clock, whatever the session's time zone."""
    return F.unix_timestamp(time) * 1_000_000 + ((F.date_part(F.lit("SECOND"), time) % 1) * 1_000_000).cast("long")


def travel_times(fact: DataFrame) -> DataFrame:
    """Per pickup zone, dropoff zone and hour of the day: trips, and the median and 90th percentile of their minutes.

    Both percentiles are exact, interpolated between neighbours. Equal durations are counted
    before the shuffle, so a busy pair of zones arrives as at most one row per distinct duration.
    """
    zones = ["pickup_location_id", "dropoff_location_id", "pickup_hour"]
    counted = fact.groupBy(*zones, "trip_duration_minutes").agg(F.count(F.lit(1)).alias("rides"))
    at = F.percentile("trip_duration_minutes", F.array(F.lit(0.5), F.lit(0.9)), F.col("rides"))
    return counted.groupBy(*zones).agg(F.sum("rides").alias("trips"), at.alias("at")).select(
        *zones, "trips", F.get("at", F.lit(0)).alias("median_minutes"), F.get("at", F.lit(1)).alias("p90_minutes"))


def hourly_demand(fact: DataFrame, weeks: int = 4) -> DataFrame:
    """Pickups per zone and clock hour, quiet hours included, beside the mean of the same hour in the ``weeks`` before.

    ``usual_trips`` is null where the fact doesn't reach back that far. Trips are first counted per
    zone and hour, and stored; each count is then also added to the hours that look back on it, so
    the grid, the counts and the earlier weeks meet in one aggregate instead of in joins.
    """
    shared_dir(fact.sparkSession)
    hour = F.floor(F.unix_timestamp("pickup_datetime") / 3600)
    counts = fact.groupBy(F.col("pickup_location_id").alias("location_id"), hour.alias("hour")).agg(F.count(F.lit(1)).alias("trips")) \
        .checkpoint()
    first, last = counts.agg(F.min("hour"), F.max("hour")).first()
    if first is None:
        first, last = 0, -1
    none = F.lit(0).cast("long")
    grid = counts.select("location_id").distinct().select(
        "location_id", F.explode(F.sequence(F.lit(first), F.lit(max(first, last)))).alias("hour"), none.alias("trips"), none.alias("before"))
    earlier = counts.select("location_id", F.explode(F.array(*[F.col("hour") + WEEK * w for w in range(1, weeks + 1)])).alias("hour"),
                            none.alias("trips"), F.col("trips").alias("before"))
    found = grid.unionByName(counts.withColumn("before", none)).unionByName(earlier.where(F.col("hour") <= last)) \
        .groupBy("location_id", "hour").agg(F.sum("trips").alias("trips"), F.sum("before").alias("before"))
    return found.select(
        "location_id", _clock_time(F.col("hour")).alias("hour_start"),
        "trips", F.when(F.col("hour") - WEEK * weeks >= first, F.col("before") / weeks).alias("usual_trips"))


def cabs_in_use(fact: DataFrame) -> DataFrame:
    """Cabs under way per clock hour: at its start, at its busiest moment, and their minutes within the hour.

    A trip counts from its pickup up to, not including, its dropoff; rows equal in ``trip_id`` and
    both times are one trip, and trips that don't end after they start count nowhere. Hours run from
    the first pickup to the last. Trips are not copied into the hours they cover: each only adds one
    at its pickup and takes one off at its dropoff, so days-long trips cost no more than short ones.
    """
    shared_dir(fact.sparkSession)
    trips = fact.where("pickup_datetime < dropoff_datetime").select(
        "trip_id", _micros(F.col("pickup_datetime")).alias("start"), _micros(F.col("dropoff_datetime")).alias("end")).distinct()
    changes = trips.select(F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change"), F.lit(1).alias("pickups")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("pickups")))).alias("c")).select("c.*")
    moments = changes.groupBy("at").agg(F.sum("change").alias("change"), F.sum("pickups").alias("pickups")) \
        .withColumn("hour", F.floor(F.col("at") / HOUR))
    so_far = F.sum("change").over(Window.partitionBy("hour").orderBy("at"))
    hours = moments.withColumn("so_far", so_far).groupBy("hour").agg(
        F.sum("change").alias("change"), F.sum("pickups").alias("pickups"), F.max("so_far").alias("top"),
        F.sum(F.when(F.col("at") == F.col("hour") * HOUR, F.col("change")).otherwise(0)).alias("at_start"),
        F.sum(F.col("change") * ((F.col("hour") + 1) * HOUR - F.col("at"))).alias("micros")).checkpoint()
    first, last = hours.where("pickups > 0").agg(F.min("hour"), F.max("hour")).first()
    if first is None:
        first, last = 0, -1
    # one row per clock hour however many trips there are, so a single task can add them up
    before = F.coalesce(F.sum("change").over(Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    every = fact.sparkSession.range(first, last + 1).withColumnRenamed("id", "hour").join(hours, "hour", "left") \
        .na.fill(0).withColumn("before", before)
    at_start = F.col("before") + F.col("at_start")
    return every.select(_clock_time(F.col("hour")).alias("hour_start"), at_start.alias("cabs_at_start"),
                        F.greatest(at_start, F.col("before") + F.col("top")).alias("peak_cabs"),
                        ((F.col("before") * HOUR + F.col("micros")) / 60_000_000).alias("busy_minutes"))


def forecast_demand(history: DataFrame, start: dt.datetime, hours: int, weeks: int = 4, stretches: int = 3) -> DataFrame:
    """Expected pickups per zone for each of the ``hours`` from ``start`` on: location_id, hour_start, forecast_trips.

    Every zone of ``history`` gets a forecast. Up to ``stretches`` stretches of ``weeks`` weeks before
    ``start`` are used, as far as the history reaches back. A zone is expected to share the whole city's
    rhythm of the week; its own rhythm counts as much as the zones' differences go beyond chance. The
    level is that of the median stretch, so one odd month doesn't carry over. Pickups from ``start`` on
    are ignored.
    """
    shared_dir(history.sparkSession)
    zero = int((start - dt.datetime(1970, 1, 1)).total_seconds()) // 3600
    hour = F.floor(F.unix_timestamp("pickup_datetime") / 3600) - zero
    cells = history.select(F.col("pickup_location_id").alias("location_id"), hour.alias("hour")).where("hour < 0") \
        .groupBy("location_id", F.pmod("hour", F.lit(WEEK)).alias("slot"), F.floor((-1 - F.col("hour")) / (WEEK * weeks)).alias("age")) \
        .agg(F.count(F.lit(1)).alias("trips")).checkpoint()
    used = max(1, min(stretches, cells.agg(F.max("age")).first()[0] or 0))
    recent = cells.where(F.col("age") < used)
    totals = {r["age"]: r["trips"] for r in recent.groupBy("age").agg(F.sum("trips").alias("trips")).collect()}
    seen = max(1, sum(totals.values()))
    level = median(totals.get(age, 0) for age in range(used)) / seen / weeks  # turns sums over all stretches into trips a week

    slots = F.broadcast(recent.groupBy("slot").agg(F.sum("trips").alias("city")))  # at most one row per hour of the week
    trips = F.sum(F.when(F.col("age") < used, F.col("trips")).otherwise(0))
    grid = cells.groupBy("location_id").agg(trips.alias("zone")).withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(WEEK - 1))))
    own = recent.groupBy("location_id", "slot").agg(F.sum("trips").alias("own"))
    expected = grid.join(slots, "slot", "left").join(own, ["location_id", "slot"], "left").na.fill(0) \
        .withColumn("usual", F.col("zone") * F.col("city") / seen).checkpoint()
    beyond, squares = expected.agg(F.sum((F.col("own") - F.col("usual")) ** 2 - F.col("usual")), F.sum(F.col("usual") ** 2)).first()
    differ = max(0.0, beyond / squares) if squares else 0.0
    trust = differ * F.col("usual") / (differ * F.col("usual") + 1)
    return expected.withColumn("hour", F.explode(F.sequence(F.col("slot"), F.lit(hours + WEEK), F.lit(WEEK)))).where(F.col("hour") < hours) \
        .select("location_id", _clock_time(F.col("hour") + zero).alias("hour_start"),
                ((F.col("usual") + trust * (F.col("own") - F.col("usual"))) * level).alias("forecast_trips"))
