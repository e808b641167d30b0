"""Clustering and trend jobs over the trip fact.

The sample is the 5,000 trips with the smallest ``trip_id``: repeatable, and
a top-n over the fact rather than a random draw. Clusters are learned on the
sample's standardized distance, fare and duration; the labelled sample and
its centroids are stored under the shared folder, and the same centroids
label every fact trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators import ml
from farebox.plans.layers import FeedLayers
from farebox.session import new_run_dir

SAMPLE_SIZE = 5000


def _sample(spark: SparkSession, feed: str, n: int | None = SAMPLE_SIZE) -> DataFrame:
    return ml.sample_lowest_ids(FeedLayers(spark, feed).fact, n)


def sample_trips_hash(spark: SparkSession, feed: str) -> DataFrame:
    """The 5,000 fact trips with the smallest trip_id, with the three clustering features."""
    return _sample(spark, feed)


def standardize_features(spark: SparkSession, feed: str) -> DataFrame:
    """The sample's features as z-scores (population deviation, zero deviation read as 1).

    The sample is checkpointed first, so the statistics and the scaled rows
    come from the same rows even when several trips share the cut's trip_id.
    """
    sample = _sample(spark, feed).checkpoint()
    scaling = ml.fit_scaling(sample)
    return scaling.apply(sample).select("trip_id", *[f"z_{f}" for f in ml.FEATURES])


def _features(spark: SparkSession, feed: str) -> DataFrame:
    """Every fact trip's features, cleaned once and stored for all that follows."""
    return _sample(spark, feed, None).checkpoint()


def cluster_sample(spark: SparkSession, feed: str, store: bool = True,
                   trips: DataFrame | None = None) -> tuple[DataFrame, ml.Clustering]:
    """Cluster the sample (of ``trips``, if given); store labels and centroids under a fresh run folder when ``store``."""
    sample = (_sample(spark, feed) if trips is None else ml.sample_lowest_ids(trips, SAMPLE_SIZE)).checkpoint()
    model = ml.kmeans(sample)
    labelled = model.assign(sample).select("trip_id", *ml.FEATURES, "cluster")
    if store:
        root = new_run_dir(spark, "trip-clusters")
        labelled.write.mode("overwrite").parquet(f"{root}/trip_clusters")
        centroids = spark.createDataFrame(
            [(i, *c) for i, c in enumerate(model.centroids)],
            "cluster int, " + ", ".join(f"z_{f} double" for f in ml.FEATURES))
        centroids.write.mode("overwrite").parquet(f"{root}/trip_cluster_centroids")
        labelled = spark.read.parquet(f"{root}/trip_clusters")
    return labelled, model


def kmeans_trip_clusters(spark: SparkSession, feed: str) -> DataFrame:
    """The clustered sample: trip_id, unscaled features and cluster 0-3 (by mean distance)."""
    return cluster_sample(spark, feed)[0]


def kmeans_full_fact(spark: SparkSession, feed: str) -> DataFrame:
    """Every fact trip clustered on the whole fact's standardized features."""
    fact = _features(spark, feed)
    model = ml.kmeans(fact)
    return model.assign(fact).select("trip_id", *ml.FEATURES, "cluster")


def cluster_profile(spark: SparkSession, feed: str) -> DataFrame:
    """Size and mean unscaled features of each sample cluster."""
    labelled, _ = cluster_sample(spark, feed)
    return (labelled.groupBy("cluster")
            .agg(F.count(F.lit(1)).alias("trips"), F.avg("trip_distance").alias("mean_trip_distance"),
                 F.avg("fare_amount").alias("mean_fare_amount"),
                 F.avg("trip_duration_minutes").alias("mean_trip_duration_minutes")))


def cluster_scatter_points(spark: SparkSession, feed: str) -> DataFrame:
    """Distinct (cluster, distance, fare) chart points with the sample rows behind each."""
    labelled, _ = cluster_sample(spark, feed)
    return labelled.groupBy("cluster", "trip_distance", "fare_amount").agg(F.count(F.lit(1)).alias("rows"))


def assign_clusters_to_fact(spark: SparkSession, feed: str) -> DataFrame:
    """Every fact trip labelled with the nearest sample centroid, scaled by the sample's statistics."""
    fact = _features(spark, feed)
    _, model = cluster_sample(spark, feed, trips=fact)
    return model.assign(fact).select("trip_id", *ml.FEATURES, "cluster")


def fare_distance_trend(spark: SparkSession, feed: str) -> DataFrame:
    """Least-squares fare on distance over the sample."""
    return ml.trend(_sample(spark, feed))


def fare_distance_trend_points(spark: SparkSession, feed: str) -> DataFrame:
    """The chart's trend: each distinct (distance, fare) point counts once."""
    return ml.trend(_sample(spark, feed), distinct_points=True)
