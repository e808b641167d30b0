"""Daily metrics and dashboard measures over the trip fact.

Every measure is a grouped aggregate (partial on the map side, final after
one shuffle on the grouping key) joined to broadcast dimensions. Group keys
are low-cardinality report attributes (date, hour, borough, zone, month), so
the shuffled data is one partial row per key and task, whatever the fact size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.joins import bounded_broadcast
from farebox.operators.clean import split_repeats


def daily_trip_metrics(fact: DataFrame, date_col: str = "pickup_date", out_col: str = "pickup_date") -> DataFrame:
    """Per day, ascending: trips, revenue and mean fare, distance and duration."""
    return (fact.groupBy(F.col(date_col).alias(out_col))
            .agg(F.count(F.lit(1)).alias("trip_count"),
                 F.sum("total_amount").alias("total_revenue"),
                 F.avg("fare_amount").alias("avg_fare"),
                 F.avg("trip_distance").alias("avg_trip_distance"),
                 F.avg("trip_duration_minutes").alias("avg_trip_duration_minutes"))
            .orderBy(out_col))


# Columns averaged per day, and the name of each mean.
DAILY_MEANS = {"fare_amount": "avg_fare", "trip_distance": "avg_trip_distance", "trip_duration_minutes": "avg_trip_duration_minutes"}


def daily_sums(fact: DataFrame) -> DataFrame:
    """What the daily metrics are made of, per load period and pickup date: parts that can be added up."""
    return fact.groupBy("year", "month", "pickup_date").agg(
        F.count(F.lit(1)).alias("trip_count"), F.sum("total_amount").alias("total_revenue"),
        *[x for c in DAILY_MEANS for x in (F.sum(c).alias(f"sum_{c}"), F.count(c).alias(f"n_{c}"))])


def add_daily_sums(parts: DataFrame) -> DataFrame:
    """The daily metrics, by date, from the parts of ``daily_sums``."""
    per_day = parts.groupBy("pickup_date").agg(
        F.sum("trip_count").cast("long").alias("trip_count"), F.sum("total_revenue").alias("total_revenue"),
        *[F.try_divide(F.sum(f"sum_{c}"), F.sum(f"n_{c}").cast("double")).alias(mean) for c, mean in DAILY_MEANS.items()])
    return per_day.orderBy("pickup_date")


def daily_metrics_silver(silver: DataFrame) -> DataFrame:
    """The same daily measures straight from Silver, keyed by ``trip_date``."""
    return daily_trip_metrics(silver.withColumn("__trip_date", F.to_date("tpep_pickup_datetime")),
                              date_col="__trip_date", out_col="trip_date")


def trips_measure() -> Column:
    """Dashboard trip count: fact rows with a non-null ``trip_id``."""
    return F.count("trip_id")


def avg_fare_measure() -> Column:
    """Sum of fare over trips counted by ``trips_measure``; null when there are none."""
    return F.try_divide(F.sum("fare_amount"), F.count("trip_id").cast("double"))


def kpi_total_revenue(fact: DataFrame) -> DataFrame:
    return fact.agg(F.sum("total_amount").alias("total_revenue"))


def kpi_total_trips(fact: DataFrame) -> DataFrame:
    return fact.agg(F.count_distinct("trip_id").alias("total_trips"))


def kpi_avg_fare(fact: DataFrame) -> DataFrame:
    return fact.agg(avg_fare_measure().alias("avg_fare"))


def approx_distinct_trips(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``trip_id``s (relative standard deviation ``rsd``)."""
    return fact.agg(F.approx_count_distinct("trip_id", rsd).cast("long").alias("approx_trips"))


def trips_by_borough(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Trips per pickup borough in display order.

    The fact is first reduced to counts per pickup location (one shuffle of at
    most one row per location and task), and only those few rows meet the
    dimension.
    """
    per_zone = fact.groupBy("pickup_location_id").agg(trips_measure().alias("trips"))
    loc = bounded_broadcast(dim_location.select("location_id", "borough", "borough_sort_order"), remember=True)
    joined = per_zone.join(loc, per_zone["pickup_location_id"] == loc["location_id"], "inner")
    return (joined.groupBy("borough", "borough_sort_order")
            .agg(F.sum("trips").cast("long").alias("trips"))
            .where(F.col("trips") > 0)
            .orderBy("borough_sort_order", "borough"))


def monthly_zone_trips(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Trips and revenue per load period and pickup zone, with the zone's names."""
    per = fact.groupBy("year", "month", F.col("pickup_location_id").alias("location_id")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("total_revenue"))
    return per.join(bounded_broadcast(dim_location.select("location_id", "borough", "zone")), "location_id", "left").select(
        "year", "month", "location_id", "borough", "zone", "trips", "total_revenue")


def trips_by_hour(fact: DataFrame) -> DataFrame:
    """Trips per pickup hour, busiest first, ties by hour."""
    return (fact.where(F.col("pickup_hour").isNotNull())
            .groupBy("pickup_hour").agg(trips_measure().alias("trips"))
            .where(F.col("trips") > 0)
            .orderBy(F.desc("trips"), F.asc("pickup_hour")))


def month_options(dim_date: DataFrame, labels: list[str]) -> DataFrame:
    """The slicer's month choices: distinct labels from ``labels`` with their ``year_month``."""
    return (dim_date.where(F.col("year_month_label").isin(labels))
            .select("year_month", "year_month_label").distinct().orderBy("year_month"))


def revenue_by_month(fact: DataFrame, dim_date: DataFrame, lo: int, hi: int) -> DataFrame:
    """Revenue per calendar month in [lo, hi] (yyyymm), zero for months without trips."""
    months = (dim_date.where(F.col("year_month").between(lo, hi))
              .groupBy("year_month").agg(F.min("year_month_label").alias("year_month_label")))
    lo_date = F.to_date(F.lit(f"{lo // 100:04d}-{lo % 100:02d}-01"))
    hi_date = F.last_day(F.to_date(F.lit(f"{hi // 100:04d}-{hi % 100:02d}-01")))
    revenue = (fact.where(F.col("pickup_date").between(lo_date, hi_date))
               .groupBy((F.year("pickup_date") * 100 + F.month("pickup_date")).alias("__ym"))
               .agg(F.sum("total_amount").alias("__rev")))
    out = months.join(revenue, months["year_month"] == revenue["__ym"], "left")
    return (out.select("year_month", "year_month_label",
                       F.coalesce(F.col("__rev"), F.lit(0.0)).alias("total_revenue"))
            .orderBy("year_month"))


def slicer_kpis(fact: DataFrame, dim_date: DataFrame, labels: list[str], stored: bool = False) -> DataFrame:
    """Revenue, distinct trips and average fare under each slicer choice and under none.

    One pass: the fact is grouped by month and trip_id, then rolled up to months
    and to the whole. A ``stored`` fact, which is cheap to read again, is summed by
    month at once, and only keys that may be repeated are grouped, to take their
    repeats off the count.
    """
    options = month_options(dim_date, labels)
    opts = bounded_broadcast(options.select(F.col("year_month").alias("__ym"), "year_month_label"), remember=True)
    tagged = fact.withColumn("__ym", F.year("pickup_date") * 100 + F.month("pickup_date"))
    if stored:
        _, suspects = split_repeats(tagged.where(F.col("trip_id").isNotNull()).select("__ym", "trip_id"))
        repeats = suspects.groupBy("__ym", "trip_id").agg((1 - F.count(F.lit(1))).alias("ids"))
        sums = tagged.groupBy("__ym").agg(F.sum("total_amount").alias("rev"), F.sum("fare_amount").alias("fare"),
                                          F.count("trip_id").alias("ids"), F.count("trip_id").alias("rows"))
        per_month = sums.unionByName(repeats.drop("trip_id"), allowMissingColumns=True) \
            .groupBy("__ym").agg(*[F.sum(c).alias(c) for c in ("rev", "fare", "ids", "rows")])
    else:
        by_id = (tagged.groupBy("__ym", "trip_id")
                 .agg(F.sum("total_amount").alias("rev"), F.sum("fare_amount").alias("fare"),
                      F.count(F.lit(1)).alias("n")))
        per_month = (by_id.groupBy("__ym")
                     .agg(F.sum("rev").alias("rev"), F.sum("fare").alias("fare"),
                          F.count("trip_id").alias("ids"),
                          F.sum(F.when(F.col("trip_id").isNotNull(), F.col("n"))).alias("rows")))
    chosen = (opts.join(per_month, "__ym", "left")
              .select("year_month_label", "rev", "fare", "ids", "rows"))
    # a trip_id covers the pickup time, so no trip counts in two months
    everything = per_month.agg(*[F.sum(c).alias(c) for c in ("rev", "fare", "ids", "rows")]) \
        .select(F.lit(None).cast("string").alias("year_month_label"), "rev", "fare", "ids", "rows")
    both = chosen.unionByName(everything)
    return both.select(
        "year_month_label",
        F.col("rev").alias("total_revenue"),
        F.coalesce(F.col("ids"), F.lit(0)).cast("long").alias("total_trips"),
        F.try_divide(F.col("fare"), F.col("rows").cast("double")).alias("avg_fare"),
    )


def dashboard_page(fact: DataFrame, dim_location: DataFrame, dim_date: DataFrame, labels: list[str], lo: int, hi: int) -> DataFrame:
    """Every number of the dashboard's first page under each slicer choice and under none (a null label).

    Rows are (year_month_label, visual, category, value): the three cards without category, trips per
    borough and per hour, and revenue per month from ``lo`` to ``hi`` (yyyymm). For the two trip charts
    the fact is counted once per month, zone and hour; only those counts are repeated per choice.
    The fact is read several times, so it should be stored.
    """
    month = (F.year("pickup_date") * 100 + F.month("pickup_date")).alias("year_month")
    counts = fact.groupBy(month, "pickup_location_id", "pickup_hour").agg(trips_measure().alias("trips"))
    options = bounded_broadcast(month_options(dim_date, labels))
    none = F.lit(None).cast("string")
    chosen = counts.join(options, "year_month", "left").withColumn(
        "year_month_label", F.explode(F.array_distinct(F.array(none, "year_month_label"))))
    places = bounded_broadcast(dim_location.select(F.col("location_id").alias("pickup_location_id"), "borough"))

    def chart(rows: DataFrame, visual: str, category: Column) -> DataFrame:
        return rows.groupBy("year_month_label", F.lit(visual).alias("visual"), category.cast("string").alias("category")) \
            .agg(F.sum("trips").cast("double").alias("value")).where("value > 0")

    cards = slicer_kpis(fact, dim_date, labels, stored=True).select("year_month_label", F.explode(F.array(*[
        F.struct(F.lit(c).alias("visual"), none.alias("category"), F.col(c).cast("double").alias("value"))
        for c in ("total_revenue", "total_trips", "avg_fare")])).alias("card")).select("year_month_label", "card.*")
    revenue = revenue_by_month(fact, dim_date, lo, hi).select(
        F.explode(F.array(none, "year_month_label")).alias("choice"), F.lit("revenue_by_month").alias("visual"),
        F.col("year_month_label").alias("category"), F.col("total_revenue").alias("value")) \
        .where(F.col("choice").isNull() | F.col("choice").isin(labels)).withColumnRenamed("choice", "year_month_label")
    return cards.unionByName(chart(chosen.join(places, "pickup_location_id"), "trips_by_borough", F.col("borough"))) \
        .unionByName(chart(chosen.where("pickup_hour is not null"), "trips_by_hour", F.col("pickup_hour"))).unionByName(revenue)


def measure_by(fact: DataFrame, by: list[str], measures: dict[str, Column],
               dims: dict[str, DataFrame] | None = None, filters: list[Column] | None = None) -> DataFrame:
    """Any measure by any attribute of the broadcast-joined star, under filters.

    ``dims`` may hold ``date``, ``location`` and ``payment``; only those
    named are joined. ``filters`` are other visuals' selections, applied
    before grouping.
    """
    from farebox.operators.star import star_join
    dims = dims or {}
    star = star_join(fact, dims.get("date"), dims.get("location"), dims.get("payment"))
    for f in filters or []:
        star = star.where(f)
    return star.groupBy(*by).agg(*[m.alias(name) for name, m in measures.items()])


def duration_bins(df: DataFrame, width: int = 5, col: str = "trip_duration_minutes") -> DataFrame:
    """Trips per ``width``-minute duration bin (floor; null stays null)."""
    bin_col = (F.floor(F.col(col) / F.lit(float(width))) * F.lit(width)).cast("long")
    return df.groupBy(bin_col.alias("duration_bin")).agg(F.count(F.lit(1)).alias("trips"))
