"""Data-quality jobs over the trip feed: cleaning outcomes, data tests, reconciliation.

Like the report jobs, each takes a session and a feed folder and derives the
layers it needs; a job returning violations passes when it returns no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.rules import standard_rules
from farebox.operators import bronze as B
from farebox.operators import quality as Q
from farebox.operators.audit import column_profile, repeat_sources
from farebox.jobs.loads import build_all, feed_inputs, new_warehouse
from farebox.plans.checks import complete_months, publish_fact
from farebox.plans.layers import FeedLayers, StoredLayers
from farebox.plans.loads import key_collisions


def _layers(spark: SparkSession, feed: str) -> FeedLayers:
    return FeedLayers(spark, feed)


def _stored(spark: SparkSession, feed: str, fact: bool = True) -> StoredLayers:
    """The layers as a load of every period leaves them in storage."""
    wh = new_warehouse(spark, "stored-checks")
    build_all(wh, feed_inputs(spark, feed), fact=fact)
    return StoredLayers(wh, feed)


def raw_file_inventory(spark: SparkSession, feed: str) -> DataFrame:
    """Every export file named in the feed: period, format, rows, and whether a reader sees it."""
    raw = _layers(spark, feed).raw
    return (raw.groupBy("source_file", "export_format")
            .agg(F.min("file_year").alias("year"), F.min("file_month").alias("month"),
                 F.count(F.lit(1)).alias("rows"))
            .select("source_file", "year", "month", "export_format", "rows",
                    B.is_readable(F.col("source_file")).alias("readable")))


def duplicate_rows_by_period(spark: SparkSession, feed: str) -> DataFrame:
    """Per period: Bronze rows, distinct business rows and the repeats cleaning removes."""
    return Q.duplicate_counts(_layers(spark, feed).bronze)


def trip_key_collisions(spark: SparkSession, feed: str) -> DataFrame:
    """Trip keys shared by several valid rows, per period."""
    return key_collisions(_layers(spark, feed).silver)


def failure_reason_counts(spark: SparkSession, feed: str) -> DataFrame:
    """Quarantined rows per period and reason, with their share of the period's Bronze rows."""
    layers = _layers(spark, feed)
    per_reason = (layers.quarantine.select("year", "month", F.explode("failure_reasons").alias("reason"))
                  .groupBy("year", "month", "reason").agg(F.count(F.lit(1)).alias("rows")))
    bronze = layers.bronze.groupBy("year", "month").agg(F.count(F.lit(1)).alias("__bronze"))
    return (per_reason.join(bronze, ["year", "month"], "left")
            .select("year", "month", "reason", "rows",
                    F.try_divide(F.col("rows").cast("double"), F.col("__bronze").cast("double")).alias("share")))


def failure_reason_combinations(spark: SparkSession, feed: str) -> DataFrame:
    """Quarantined rows per period by their exact reason list (joined with ',')."""
    q = _layers(spark, feed).quarantine
    return (q.groupBy("year", "month", F.array_join("failure_reasons", ",").alias("reasons"))
            .agg(F.count(F.lit(1)).alias("rows")))


def late_rows_by_day(spark: SparkSession, feed: str) -> DataFrame:
    """Rows quarantined only for a month mismatch, by file period and pickup date, early or late."""
    q = _layers(spark, feed).quarantine
    only_month = q.where(F.col("failure_reasons") == F.array(F.lit("pickup_month_mismatch")))
    first_day = F.make_date(F.col("year"), F.col("month"), F.lit(1))
    return (only_month.groupBy("year", "month", F.to_date("tpep_pickup_datetime").alias("pickup_date"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select("year", "month", "pickup_date",
                    F.when(F.col("pickup_date") < first_day, "late").otherwise("early").alias("direction"),
                    "rows"))


def vendor_quarantine_rates(spark: SparkSession, feed: str) -> DataFrame:
    """Per period and vendor: repeat-free rows, rejected rows and the rejected share."""
    classified = _layers(spark, feed).cleaned.classified
    rejected = ~F.coalesce(F.col("__verdict"), F.lit(False))
    return (classified.groupBy("year", "month", "VendorID")
            .agg(F.count(F.lit(1)).alias("checked_rows"), F.count_if(rejected).alias("quarantined_rows"))
            .withColumn("quarantine_rate", F.col("quarantined_rows") / F.col("checked_rows")))


def reconcile_period_gate(spark: SparkSession, feed: str) -> DataFrame:
    """Per stored Bronze period: Bronze = Silver + quarantine (+ removed repeats)."""
    layers = _stored(spark, feed, fact=False)
    return Q.reconcile_periods(layers.bronze, layers.silver, layers.quarantine)


def layer_counts_by_period(spark: SparkSession, feed: str) -> DataFrame:
    """Rows per period in stored Bronze, Silver, quarantine and fact, in one aggregate."""
    layers = _stored(spark, feed)
    return Q.layer_counts_wide(layers.bronze, layers.silver, layers.quarantine, layers.fact)


def fact_silver_reconciliation(spark: SparkSession, feed: str) -> DataFrame:
    """Per period: the stored fact holds the stored Silver trips (same rows and revenue)."""
    return fact_matches_silver(_stored(spark, feed))


def fact_matches_silver(layers: FeedLayers | StoredLayers) -> DataFrame:
    """Rows and revenue per period in Silver and in the fact, and whether they agree."""
    tagged = (layers.silver.select(F.lit("silver").alias("layer"), "year", "month", "total_amount")
              .unionByName(layers.fact.select(F.lit("fact").alias("layer"), "year", "month", "total_amount")))
    per = tagged.groupBy("year", "month").agg(
        F.count_if(F.col("layer") == "silver").alias("silver_rows"),
        F.count_if(F.col("layer") == "fact").alias("fact_rows"),
        F.sum(F.when(F.col("layer") == "silver", F.col("total_amount"))).alias("silver_revenue"),
        F.sum(F.when(F.col("layer") == "fact", F.col("total_amount"))).alias("fact_revenue"))
    same_rev = ((F.col("silver_revenue").isNull() & F.col("fact_revenue").isNull())
                | (F.abs(F.col("silver_revenue") - F.col("fact_revenue"))
                   <= F.lit(1e-6) * F.greatest(F.abs("silver_revenue"), F.abs("fact_revenue"))))
    return per.withColumn("matched", (F.col("silver_rows") == F.col("fact_rows")) & F.coalesce(same_rev, F.lit(False)))


def _models(layers: FeedLayers) -> dict:
    return {"dim_location": (layers.dim_location, "location_id"), "dim_date": (layers.dim_date, "date_day"),
            "fact_trips": (layers.fact, "trip_id")}


def check_unique_keys(spark: SparkSession, feed: str) -> DataFrame:
    return Q.unique_key_violations(_models(_layers(spark, feed)))


def check_not_null_keys(spark: SparkSession, feed: str) -> DataFrame:
    return Q.null_key_violations(_models(_layers(spark, feed)))


def check_relationships(spark: SparkSession, feed: str) -> DataFrame:
    layers = _layers(spark, feed)
    links = [("pickup_location_id", layers.dim_location, "location_id"),
             ("dropoff_location_id", layers.dim_location, "location_id"),
             ("payment_type_id", layers.dim_payment_type, "payment_type_id")]
    return Q.relationship_violations(layers.fact, links)


def check_fare_expression(spark: SparkSession, feed: str) -> DataFrame:
    return Q.fare_violations(_layers(spark, feed).fact)


def star_schema_data_tests(spark: SparkSession, feed: str) -> DataFrame:
    layers = _layers(spark, feed)
    results = Q.fact_tests(layers.fact, layers.dim_location, layers.dim_payment_type)
    return Q.star_schema_tests(results, layers.dim_location, layers.dim_date)


def rule_failure_counts(spark: SparkSession, feed: str) -> DataFrame:
    """Repeat-free rows of every period for which each standard rule is false."""
    from farebox.operators.clean import rule_false_counts as counts
    layers = _layers(spark, feed)
    return counts(layers.bronze, layers.zones, standard_rules())


def quarantine_repeat_sources(spark: SparkSession, feed: str) -> DataFrame:
    """Pairs of export files of a period that hold the same rows, to find exports that were sent again."""
    return repeat_sources(_layers(spark, feed).bronze)


def bronze_column_profile(spark: SparkSession, feed: str) -> DataFrame:
    """Nulls, NaNs and range of every export column per period, to see when an export changes."""
    return column_profile(_layers(spark, feed).bronze)


def publish_tested_fact(spark: SparkSession, feed: str) -> DataFrame:
    """Publish the stored fact without the rows that fail its data tests; every row with the tests it fails."""
    layers = _stored(spark, feed)
    rows = publish_fact(layers.warehouse, layers.fact, layers.dim_location, layers.dim_date, layers.dim_payment_type)
    return rows.select("trip_id", "year", "month", "payment_type_id", "fare_amount", "total_amount", "failed_tests")


def boundary_trips_recovered(spark: SparkSession, feed: str) -> DataFrame:
    """Trips found in a neighbouring month's file and added to their own month, to complete month-end figures."""
    layers = _stored(spark, feed)
    return complete_months(layers.warehouse, layers.zones).select(
        "trip_id", "file_year", "file_month", "year", "month", "pickup_date", "total_amount")
