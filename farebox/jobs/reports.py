"""Report jobs over the trip feed: dashboard cards and charts, daily metrics, star joins.

Each job takes a session and a feed folder (one Parquet table per input, see
``sources.feeds``), derives the layers it needs with ``plans.layers`` and
returns a DataFrame. Nothing is collected; the caller decides what to do with
the result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.joins import bounded_broadcast
from farebox.jobs.loads import build_all, feed_inputs, new_warehouse
from farebox.operators import demand
from farebox.operators import metrics as M
from farebox.operators import star
from farebox.operators.bronze import period_filter
from farebox.plans.layers import FeedLayers
from farebox.plans.warehouse import Period, Warehouse

# The dashboard's month slicer choices and the revenue chart's month range.
SLICER_MONTHS = ["January 2026", "February 2026", "March 2026", "April 2026", "May 2026"]
REVENUE_MONTHS = (202601, 202605)


def _layers(spark: SparkSession, feed: str) -> FeedLayers:
    return FeedLayers(spark, feed)


def kpi_total_revenue(spark: SparkSession, feed: str) -> DataFrame:
    """Card: sum of total_amount over every fact row."""
    return M.kpi_total_revenue(_layers(spark, feed).fact)


def kpi_total_trips(spark: SparkSession, feed: str) -> DataFrame:
    """Card: distinct non-null trip_id values."""
    return M.kpi_total_trips(FeedLayers(spark, feed, keep_repeats=True).fact)


def kpi_avg_fare(spark: SparkSession, feed: str) -> DataFrame:
    """Card: fare sum over rows with a trip_id."""
    return M.kpi_avg_fare(_layers(spark, feed).fact)


def approx_distinct_trips(spark: SparkSession, feed: str) -> DataFrame:
    """HyperLogLog estimate of distinct trips, one partial sketch per task."""
    return M.approx_distinct_trips(FeedLayers(spark, feed, keep_repeats=True).fact)


def trips_by_borough(spark: SparkSession, feed: str) -> DataFrame:
    layers = _layers(spark, feed)
    return M.trips_by_borough(layers.fact, layers.dim_location)


def trips_by_hour(spark: SparkSession, feed: str) -> DataFrame:
    return M.trips_by_hour(_layers(spark, feed).fact)


def revenue_by_month(spark: SparkSession, feed: str) -> DataFrame:
    layers = _layers(spark, feed)
    return M.revenue_by_month(layers.fact, layers.dim_date, *REVENUE_MONTHS)


def month_slicer_options(spark: SparkSession, feed: str) -> DataFrame:
    return M.month_options(_layers(spark, feed).dim_date, SLICER_MONTHS)


def kpis_by_selected_month(spark: SparkSession, feed: str) -> DataFrame:
    layers = _layers(spark, feed)
    return M.slicer_kpis(layers.fact, layers.dim_date, SLICER_MONTHS)


def revenue_by_payment_type(spark: SparkSession, feed: str) -> DataFrame:
    """Trips, revenue and tips per payment code, codes missing from the dictionary included."""
    layers = _layers(spark, feed)
    per_code = (layers.fact.groupBy("payment_type_id")
                .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("total_revenue"),
                     F.sum("tip_amount").alias("total_tips")))
    names = bounded_broadcast(layers.dim_payment_type.withColumnRenamed("payment_type_id", "__code"), remember=True)
    out = per_code.join(names, per_code["payment_type_id"] == names["__code"], "left")
    return out.select("payment_type_id", "payment_type_description", "trips", "total_revenue", "total_tips")


def weekend_holiday_metrics(spark: SparkSession, feed: str) -> DataFrame:
    """Trips, revenue and average fare by (is_weekend, is_holiday) of the pickup date."""
    layers = _layers(spark, feed)
    per_day = (layers.fact.groupBy("pickup_date")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("rev"),
                    F.sum("fare_amount").alias("fare")))
    days = bounded_broadcast(layers.dim_date.select("date_day", "is_weekend", "is_holiday"), remember=True)
    joined = per_day.join(days, per_day["pickup_date"] == days["date_day"], "left")
    return (joined.groupBy("is_weekend", "is_holiday")
            .agg(F.sum("n").cast("long").alias("trips"), F.sum("rev").alias("total_revenue"),
                 F.try_divide(F.sum("fare"), F.sum("n").cast("double")).alias("avg_fare")))


def zone_pickup_ranking(spark: SparkSession, feed: str) -> DataFrame:
    """Pickup zones ranked by trips (ties by location ID), with revenue and share of all trips.

    The fact is reduced to one row per pickup location before anything else;
    the share total and the ranking windows then run over those few rows
    (at most one per location code), not over trips.
    """
    layers = _layers(spark, feed)
    per_zone = (layers.fact.groupBy("pickup_location_id")
                .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("total_revenue"))
                .withColumn("__all", F.sum("trips").over(Window.partitionBy())))
    loc = bounded_broadcast(layers.dim_location.select("location_id", "zone", "borough"), remember=True)
    joined = per_zone.join(loc, per_zone["pickup_location_id"] == loc["location_id"], "inner")
    ranked = Window.orderBy(F.desc("trips"), F.asc("location_id"))
    return joined.select(
        "location_id", "zone", "borough", "trips", "total_revenue",
        (F.col("trips") / F.col("__all")).alias("share"),
        F.row_number().over(ranked).cast("int").alias("trip_rank"),
    )


def airport_trip_summary(spark: SparkSession, feed: str) -> DataFrame:
    """Per period: trips touching an airport zone, fares, distances, airport fees, airport pickups."""
    layers = _layers(spark, feed)
    airports = bounded_broadcast(layers.dim_location.where(F.col("service_zone") == "Airport")
                                 .select(F.col("location_id").alias("__airport")).distinct(), remember=True)
    pu = airports.withColumnRenamed("__airport", "__pu_airport")
    do = airports.withColumnRenamed("__airport", "__do_airport")
    fact = layers.fact
    marked = (fact.join(pu, fact["pickup_location_id"] == pu["__pu_airport"], "left")
              .join(do, fact["dropoff_location_id"] == do["__do_airport"], "left"))
    airport = marked.where(F.col("__pu_airport").isNotNull() | F.col("__do_airport").isNotNull())
    return (airport.groupBy("year", "month")
            .agg(F.count(F.lit(1)).alias("trips"), F.avg("fare_amount").alias("avg_fare"),
                 F.avg("trip_distance").alias("avg_trip_distance"), F.sum("airport_fee").alias("airport_fees"),
                 F.count_if(F.col("__pu_airport").isNotNull()).alias("pickup_trips")))


def daily_metrics_by_borough(spark: SparkSession, feed: str) -> DataFrame:
    """Daily trips, revenue and mean fare per pickup borough."""
    layers = _layers(spark, feed)
    per = (layers.fact.groupBy("pickup_date", "pickup_location_id")
           .agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("rev"),
                F.sum("fare_amount").alias("fare"), F.count("fare_amount").alias("fares")))
    loc = bounded_broadcast(layers.dim_location.select("location_id", "borough"), remember=True)
    joined = per.join(loc, per["pickup_location_id"] == loc["location_id"], "inner")
    return (joined.groupBy("pickup_date", "borough")
            .agg(F.sum("n").cast("long").alias("trips"), F.sum("rev").alias("total_revenue"),
                 F.try_divide(F.sum("fare"), F.sum("fares").cast("double")).alias("avg_fare")))


def duration_histogram(spark: SparkSession, feed: str) -> DataFrame:
    return M.duration_bins(_layers(spark, feed).fact)


def borough_flow_matrix(spark: SparkSession, feed: str) -> DataFrame:
    """Trips, revenue and mean distance between pickup and dropoff boroughs."""
    layers = _layers(spark, feed)
    per = (layers.fact.groupBy("pickup_location_id", "dropoff_location_id")
           .agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("rev"),
                F.sum("trip_distance").alias("dist"), F.count("trip_distance").alias("dists")))
    loc = layers.dim_location.select("location_id", "borough")
    pu = bounded_broadcast(loc.select(F.col("location_id").alias("__pu"), F.col("borough").alias("pickup_borough")), remember=True)
    do = bounded_broadcast(loc.select(F.col("location_id").alias("__do"), F.col("borough").alias("dropoff_borough")), remember=True)
    joined = (per.join(pu, per["pickup_location_id"] == pu["__pu"], "left")
              .join(do, per["dropoff_location_id"] == do["__do"], "left"))
    return (joined.groupBy("pickup_borough", "dropoff_borough")
            .agg(F.sum("n").cast("long").alias("trips"), F.sum("rev").alias("total_revenue"),
                 F.try_divide(F.sum("dist"), F.sum("dists").cast("double")).alias("avg_trip_distance")))


def hourly_weekday_heatmap(spark: SparkSession, feed: str) -> DataFrame:
    """Trips and average fare by weekday (Sunday = 1) and pickup hour."""
    layers = _layers(spark, feed)
    per = (layers.fact.groupBy("pickup_date", "pickup_hour")
           .agg(F.count(F.lit(1)).alias("n"), F.sum("fare_amount").alias("fare")))
    days = bounded_broadcast(layers.dim_date.select("date_day", "day_of_week"), remember=True)
    joined = per.join(days, per["pickup_date"] == days["date_day"], "inner")
    return (joined.groupBy("day_of_week", "pickup_hour")
            .agg(F.sum("n").cast("long").alias("trips"),
                 F.try_divide(F.sum("fare"), F.sum("n").cast("double")).alias("avg_fare")))


def measure_by_attribute(spark: SparkSession, feed: str) -> DataFrame:
    """A dashboard matrix: trips, revenue, tips and average fare by payment type and weekend
    flag, for Manhattan pickups in the first quarter of 2026 (filters other visuals set)."""
    layers = _layers(spark, feed)
    dims = {"date": layers.dim_date, "location": layers.dim_location, "payment": layers.dim_payment_type}
    return M.measure_by(
        layers.fact, ["payment_type_description", "is_weekend"],
        {"trips": M.trips_measure(), "total_revenue": F.sum("total_amount"), "total_tips": F.sum("tip_amount"),
         "avg_fare": M.avg_fare_measure()},
        dims, [F.col("pickup_borough") == "Manhattan", F.col("year_month").between(202601, 202603)])


def star_join_pickup(spark: SparkSession, feed: str) -> DataFrame:
    """Each fact row with its date, pickup location and payment attributes."""
    layers = _layers(spark, feed)
    out = star.star_join(layers.fact, layers.dim_date, layers.dim_location, layers.dim_payment_type)
    return out.select("trip_id", "pickup_date", "year_month", "year_month_label", "day_of_week", "is_weekend",
                      "is_holiday", "pickup_location_id", "pickup_borough", "pickup_zone",
                      F.col("pickup_borough_sort_order").alias("borough_sort_order"), "payment_type_id",
                      "payment_type_description", "pickup_hour", "fare_amount", "total_amount")


def star_join_dropoff_role(spark: SparkSession, feed: str) -> DataFrame:
    """Each fact row with the location dimension in its dropoff role."""
    layers = _layers(spark, feed)
    out = star.star_join(layers.fact, dim_location_df=layers.dim_location, role="dropoff")
    return out.select("trip_id", "dropoff_location_id", "dropoff_borough", "dropoff_zone", "dropoff_service_zone")


def dim_date_build(spark: SparkSession, feed: str) -> DataFrame:
    return _layers(spark, feed).dim_date


def dim_location_build(spark: SparkSession, feed: str) -> DataFrame:
    return _layers(spark, feed).dim_location


def dim_payment_type_build(spark: SparkSession, feed: str) -> DataFrame:
    return _layers(spark, feed).dim_payment_type


def staging_trips(spark: SparkSession, feed: str) -> DataFrame:
    return _layers(spark, feed).staging


def speed_by_hour(spark: SparkSession, feed: str) -> DataFrame:
    """Average trip speed (miles per hour of meter time) by pickup hour, a congestion view.

    Speed is total distance over total duration of the hour's trips, so long
    trips weigh in proportion to their time; trips without a positive
    duration are left out of both sums.
    """
    fact = _layers(spark, feed).fact.where(F.col("trip_duration_minutes") > 0)
    return (fact.groupBy("pickup_hour")
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("trip_distance").alias("miles"),
                 (F.sum("trip_duration_minutes") / F.lit(60.0)).alias("hours"))
            .select("pickup_hour", "trips", "miles", "hours",
                    F.try_divide(F.col("miles"), F.col("hours")).alias("avg_mph"))
            .orderBy("pickup_hour"))


def tip_share_by_payment_type(spark: SparkSession, feed: str) -> DataFrame:
    """Per period and payment code: trips, tips, fares and tips as a share of fares."""
    layers = _layers(spark, feed)
    per = (layers.fact.groupBy("year", "month", "payment_type_id")
           .agg(F.count(F.lit(1)).alias("trips"), F.sum("tip_amount").alias("total_tips"),
                F.sum("fare_amount").alias("total_fares")))
    names = bounded_broadcast(layers.dim_payment_type.withColumnRenamed("payment_type_id", "__code"), remember=True)
    out = per.join(names, per["payment_type_id"] == names["__code"], "left")
    return out.select("year", "month", "payment_type_id", "payment_type_description", "trips", "total_tips",
                      "total_fares", F.try_divide(F.col("total_tips"), F.col("total_fares")).alias("tip_share"))


def zone_travel_times(spark: SparkSession, feed: str) -> DataFrame:
    """How long rides between two zones take at each hour of the day: median and 90th percentile."""
    return demand.travel_times(_layers(spark, feed).fact)


def zone_hour_demand(spark: SparkSession, feed: str) -> DataFrame:
    """Pickups in every zone and hour, beside the usual number for that weekday and hour."""
    return demand.hourly_demand(_layers(spark, feed).fact)


def cabs_in_use_by_hour(spark: SparkSession, feed: str) -> DataFrame:
    """How many cabs carry passengers at once in each hour, to size the fleet."""
    return demand.cabs_in_use(_layers(spark, feed).fact)


def zone_demand_forecast(spark: SparkSession, feed: str, period: Period = (2026, 5)) -> DataFrame:
    """Hourly pickups in every zone of a month, forecast from the months before, beside those that came."""
    fact = _layers(spark, feed).fact
    start = dt.datetime(*period, 1)
    hours = int((dt.datetime(period[0] + period[1] // 12, period[1] % 12 + 1, 1) - start).total_seconds()) // 3600
    forecast = demand.forecast_demand(fact.where(F.col("year") * 100 + F.col("month") < period[0] * 100 + period[1]), start, hours)
    came = fact.where(period_filter("year", "month", period)).groupBy(
        F.col("pickup_location_id").alias("location_id"), F.date_trunc("hour", "pickup_datetime").cast("timestamp_ntz").alias("hour_start")) \
        .agg(F.count(F.lit(1)).alias("trips"))
    return forecast.join(came, ["location_id", "hour_start"], "left").select(
        "location_id", "hour_start", F.coalesce("trips", F.lit(0)).cast("long").alias("trips"), "forecast_trips")


def dashboard_page_refresh(spark: SparkSession, feed: str) -> DataFrame:
    """Cards and charts of the dashboard's first page for every month a user can pick, stored as one table."""
    wh, layers = new_warehouse(spark, "dashboard"), _layers(spark, feed)
    build_all(wh, feed_inputs(spark, feed))
    wh.overwrite(layers.dim_location, "dim_location")
    wh.overwrite(layers.dim_date, "dim_date")
    return refresh_page(wh)


def refresh_page(wh: Warehouse) -> DataFrame:
    """Replace the table ``dashboard_page`` by one made from the stored fact and dimensions alone."""
    locations, dates = (wh.spark.read.parquet(wh.path(t)) for t in ("dim_location", "dim_date"))
    wh.overwrite(M.dashboard_page(wh.read("fact"), locations, dates, SLICER_MONTHS, *REVENUE_MONTHS), "dashboard_page")
    return wh.spark.read.parquet(wh.path("dashboard_page"))
