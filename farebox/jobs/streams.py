"""Streaming jobs over the raw tables of a feed folder.

Each job takes what has arrived, keeps its progress in a stream checkpoint under
the shared folder, and returns the stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.jobs.loads import new_warehouse
from farebox.sources import feeds
from farebox.streaming import ingest


def bronze_stream_ingest(spark: SparkSession, feed: str) -> DataFrame:
    """Bronze as the stream of raw rows builds it, by each file's folder period."""
    wh = new_warehouse(spark, "bronze-stream")
    ingest.ingest_to_bronze(ingest.raw_feed_stream(spark, feed), wh.path("bronze"), wh.path("checkpoint"))
    return ingest.read_bronze_sink(spark, wh.path("bronze"))


def streaming_daily_trip_metrics(spark: SparkSession, feed: str) -> DataFrame:
    """Daily trip metrics kept current by the stream of raw rows."""
    wh = new_warehouse(spark, "daily-stream")
    ingest.daily_metrics_stream(ingest.raw_feed_stream(spark, feed), feeds.zones(spark, feed), wh, wh.path("checkpoint"))
    return ingest.read_daily_metrics(wh)
