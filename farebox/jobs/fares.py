"""Jobs that learn what trips cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.jobs.loads import build_all, feed_inputs, new_warehouse
from farebox.operators import fares
from farebox.operators.bronze import period_filter
from farebox.plans.warehouse import Period


def fare_estimates_new_month(spark: SparkSession, feed: str, period: Period = (2026, 5)) -> DataFrame:
    """Estimate every fare of a period from what all earlier periods taught.

    What was learned stays in the warehouse table ``fare_model``, from which any later
    month can be estimated too.
    """
    wh = new_warehouse(spark, "fares")
    build_all(wh, feed_inputs(spark, feed))
    earlier = F.col("year") * 100 + F.col("month") < period[0] * 100 + period[1]
    wh.overwrite(fares.learn_fares(wh.read("fact").where(earlier)), "fare_model")
    trips = wh.read("fact").where(period_filter("year", "month", period))
    return fares.estimate_fares(trips, wh.read("fare_model")).select("trip_id", "fare_amount", "estimated_fare")
