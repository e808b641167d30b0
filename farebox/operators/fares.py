"""What a trip should cost, learned from earlier trips.

The estimate for a trip is the median fare of comparable trips: same rate code, about the
same distance and duration. A few absurd trips cannot move a median, wherever they lie.
Trips without enough company are compared more loosely, step by step, up to all trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.joins import bounded_broadcast

# What comparable trips have in common, from strict to loose.
LEVELS = (("rate", "miles", "minutes"), ("rate", "miles"), ("miles",), ())


def _step(value: Column, width: float) -> Column:
    """The number of the step a positive value lies in; each step reaches ``width`` times higher than the last."""
    bounded = F.least(F.greatest(value, F.lit(0.1)), F.lit(1000.0))
    return F.when(value.isNull() | F.isnan(value), "none").otherwise(F.floor(F.log(bounded) / F.log(F.lit(width))).cast("string"))


def comparable(trips: DataFrame, level: tuple[str, ...]) -> Column:
    """A name shared by trips that are comparable at a level."""
    parts = {"rate": F.coalesce(F.col("rate_code_id").cast("string"), F.lit("none")), "miles": _step(F.col("trip_distance"), 1.1),
             "minutes": _step(F.col("trip_duration_minutes"), 1.25)}
    return F.concat_ws("/", F.lit(str(len(level))), *[parts[p] for p in level])


def learn_fares(trips: DataFrame, least_trips: int = 20) -> DataFrame:
    """(comparable, fare): the median fare of every kind of trip seen at least ``least_trips`` times, and of all.

    Its rows are bounded by the steps of distance and duration and the rate codes, not by the trips.
    Null and NaN fares teach nothing.
    """
    known = trips.where(F.col("fare_amount").isNotNull() & ~F.isnan("fare_amount"))
    kinds = known.select("fare_amount", F.explode(F.array(*[comparable(trips, level) for level in LEVELS])).alias("comparable"))
    return kinds.groupBy("comparable").agg(F.percentile_approx("fare_amount", 0.5, 1000).alias("fare"), F.count(F.lit(1)).alias("trips")) \
        .where((F.col("trips") >= least_trips) | (F.col("comparable") == "0")).select("comparable", "fare")


def estimate_fares(trips: DataFrame, learned: DataFrame) -> DataFrame:
    """Trips with ``estimated_fare`` from the strictest level that was learned; 0 if nothing was."""
    fares = bounded_broadcast(learned)
    for i, level in enumerate(LEVELS):
        kind = fares.select(F.col("comparable").alias(f"__kind{i}"), F.col("fare").alias(f"__fare{i}"))
        trips = trips.join(kind, comparable(trips, level) == F.col(f"__kind{i}"), "left")
    found = F.coalesce(*[F.col(f"__fare{i}") for i in range(len(LEVELS))], F.lit(0.0))
    return trips.withColumn("estimated_fare", found).drop(*[f"__{x}{i}" for x in ("kind", "fare") for i in range(len(LEVELS))])
