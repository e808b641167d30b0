"""Streams end in the tables of a batch load, whatever order rows arrive in and wherever they stop."""

import pathlib

import pytest
from pyspark.sql import functions as F

from farebox.jobs import loads, streams
from farebox.operators.metrics import daily_trip_metrics
from farebox.plans import loads as L
from farebox.plans.layers import FeedLayers
from farebox.session import new_run_dir
from farebox.sources import feeds
from farebox.sources.landing import period_folder
from farebox.streaming import ingest
from tests.compare import same_rows
from tests.conftest import feed
from tests.frames import same_multiset

FILE_COLUMNS = ("source_file", "file_year", "file_month")


def land(trips, root, period):
    """Write one period's readable rows as export files; a partial upload beside them must never be read."""
    folder = period_folder(root, period)
    rows = trips.where((F.col("file_year") == period[0]) & (F.col("file_month") == period[1])
                       & F.col("source_file").endswith(".parquet"))
    rows.drop(*FILE_COLUMNS).write.mode("append").parquet(folder)
    # made up for the test: not a Parquet file, so reading it would fail
    (pathlib.Path(folder.removeprefix("file:")) / "late.parquet.part").write_bytes(b"unfinished")


def test_streamed_bronze_equals_the_batch_plan(spark):
    assert same_multiset(streams.bronze_stream_ingest(spark, feed("sf0.001")), FeedLayers(spark, feed("sf0.001")).bronze)


def test_tables_stored_as_folders_stream_too(spark):
    folder = new_run_dir(spark, "folder-feed")
    feeds.current_trips(spark, feed("sf0.001")).repartition(3).write.parquet(f"{folder}/trip_records.parquet")
    feeds.legacy_trips(spark, feed("sf0.001")).write.parquet(f"{folder}/legacy_trip_records.parquet")
    assert same_multiset(streams.bronze_stream_ingest(spark, folder), FeedLayers(spark, feed("sf0.001")).bronze)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_streamed_daily_metrics_equal_the_batch_plan(spark, scale):
    got = [tuple(r) for r in streams.streaming_daily_trip_metrics(spark, feed(scale)).collect()]
    ok, why = same_rows(got, [tuple(r) for r in daily_trip_metrics(FeedLayers(spark, feed(scale)).fact).collect()])
    assert ok, why


def test_restarted_streams_take_each_landed_file_once(spark):
    """Files arrive in three waves; the last sends a whole period again, whose trips must still count once."""
    base, wh = new_run_dir(spark, "landing"), loads.new_warehouse(spark, "landed-stream")
    roots = {"current": f"{base}/current", "legacy": f"{base}/legacy"}
    current, legacy = feeds.current_trips(spark, feed("sf0.001")), feeds.legacy_trips(spark, feed("sf0.001"))
    zones, taken = feeds.zones(spark, feed("sf0.001")), 0
    for period, old in (((2026, 1), (2025, 8)), ((2025, 11), (2025, 7)), ((2026, 1), (2025, 9))):
        land(current, roots["current"], period)
        land(legacy, roots["legacy"], old)
        raw = ingest.raw_streams(spark, roots, max_files_per_trigger=2)
        ingest.ingest_to_bronze(raw, wh.path("bronze"), wh.path("bronze-progress"))
        ingest.daily_metrics_stream(raw, zones, wh, wh.path("daily-progress"))
        bronze = ingest.read_bronze_sink(spark, wh.path("bronze")).count()
        assert bronze > taken
        taken = bronze
    layers = FeedLayers(spark, feed("sf0.001"))
    ym = F.col("year") * 100 + F.col("month")
    arrived = ym.isin(202601, 202511, 202507, 202508, 202509)
    assert taken == layers.bronze.where(arrived).count() + layers.bronze.where(ym == 202601).count()
    got = [tuple(r) for r in ingest.read_daily_metrics(wh).collect()]
    ok, why = same_rows(got, [tuple(r) for r in daily_trip_metrics(layers.fact.where(arrived)).collect()])
    assert ok, why


def test_landed_files_load_in_batch_and_missing_periods_are_empty(spark):
    base, wh = new_run_dir(spark, "landing"), loads.new_warehouse(spark, "landed-batch")
    roots = {"current": f"{base}/current", "legacy": f"{base}/legacy"}
    land(feeds.current_trips(spark, feed("sf0.001")), roots["current"], (2026, 1))
    bronze = FeedLayers(spark, feed("sf0.001")).bronze.where("year = 2026 and month = 1")
    assert L.ingest_landed(wh, roots, (2026, 1)) == bronze.count()
    assert same_multiset(wh.read("bronze"), bronze, drop=("ingestion_timestamp", "source_file"))
    assert L.ingest_landed(wh, roots, (2026, 2)) == 0


def test_zone_lookup_from_csv(spark):
    folder, zones = new_run_dir(spark, "csv-feed"), feeds.zones(spark, feed("sf0.001"))
    zones.write.option("header", True).csv(f"{folder}/taxi_zones.csv")
    assert same_multiset(feeds.zones(spark, folder), zones)
