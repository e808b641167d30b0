"""Physical plans keep filters at the scan, broadcast the dimensions and stay on the JVM."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from farebox.jobs import loads, reports
from farebox.operators import bronze as B
from farebox.operators import clean
from farebox.plans.layers import FeedLayers
from farebox.plans.loads import upsert_by_key
from tests.conftest import feed


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def layers(spark):
    return FeedLayers(spark, feed("sf0.001"))


def test_period_reads_push_filters_to_the_raw_scan(layers):
    text = plan_text(B.bronze_rows(layers.raw, (2026, 1)))
    assert "EqualTo(file_year,2026)" in text and "EqualTo(file_month,1)" in text
    assert "StringEndsWith(source_file,.parquet)" in text


def test_stored_period_reads_prune_partitions(spark):
    wh = loads.new_warehouse(spark, "plan-check")
    loads.build_all(wh, loads.feed_inputs(spark, feed("sf0.001")), fact=False)
    text = plan_text(wh.read("silver", (2026, 1)).select("trip_key"))
    assert "PartitionFilters" in text and "year" in text.split("PartitionFilters")[1].split("\n")[0]
    assert "ReadSchema: struct<trip_key:string>" in text


def test_cleaning_broadcasts_the_zone_lookup(layers):
    text = plan_text(layers.silver)
    assert text.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in text


def test_reports_join_dimensions_by_broadcast_without_python(spark):
    for job in (reports.trips_by_borough, reports.star_join_pickup, reports.hourly_weekday_heatmap):
        text = plan_text(job(spark, feed("sf0.001")))
        assert "BroadcastHashJoin" in text, job.__name__
        assert "SortMergeJoin" not in text, job.__name__
        assert "EvalPython" not in text and "PythonUDF" not in text, job.__name__


def test_report_scans_read_only_needed_columns(spark):
    wh = loads.new_warehouse(spark, "plan-columns")
    loads.build_all(wh, loads.feed_inputs(spark, feed("sf0.001")))
    from farebox.operators import metrics as M
    text = plan_text(M.trips_by_hour(wh.read("fact")))
    assert "ReadSchema: struct<trip_id:string,pickup_hour:int>" in text


def test_stored_cleaning_dedupes_without_sorting(spark, layers):
    text = plan_text(clean.classify_files(layers.bronze, layers.zones).silver)
    sorted_by = re.findall(r"\) SortAggregate\nInput.*\nKeys \[\d+\]: \[(\w+)#", text)
    assert set(sorted_by) <= {"LocationID"}, "only the small zone lookup may be sorted"
    assert "GreaterThan(trip_distance,0.0)" in text, "rules on raw columns should reach the scan"


def test_each_half_of_the_cleaning_hashes_its_own_rows_and_reads_stored_repeats(layers):
    cleaned = clean.classify_files(layers.bronze, layers.zones)
    for half in (cleaned.silver, cleaned.quarantine):
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            half.select("trip_key").explain("extended")
        plan = buf.getvalue().split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
        above, below = plan.split("Join", 1)
        assert "sha2(" in above and "sha2(" not in below, "keys are hashed after the rows are split"
        assert "LeftSemi" not in plan, "repeated rows are looked for once, not for each half"
    unique = clean.dedupe_business(layers.bronze.withColumn("source_file", F.xxhash64("source_file")))
    assert "SortAggregate" not in plan_text(unique)


def test_distinct_counts_skip_the_removal_of_repeats(spark):
    for job in (reports.kpi_total_trips, reports.approx_distinct_trips):
        assert "mta_tax" not in plan_text(job(spark, feed("sf0.001"))), job.__name__
    assert "mta_tax" in plan_text(reports.kpi_total_revenue(spark, feed("sf0.001")))


def test_an_upsert_counts_its_keys_once(spark, layers):
    merged, rejected = upsert_by_key(layers.raw.withColumn("trip_id", F.col("source_file")), layers.raw.withColumn("trip_id", F.col("source_file")))
    assert "Aggregate" not in plan_text(merged) + plan_text(rejected)


def test_periods_are_written_without_sorting_and_compressed_well(spark):
    wh = loads.new_warehouse(spark, "plan-writes")
    rows = spark.range(6).selectExpr("id", "2026 as year", "cast(id % 3 as int) + 1 as month")
    wh.replace_periods(rows, "trips")
    assert int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")) > 1
    files = wh.read("trips", schema=rows.schema).inputFiles()
    assert files and all(name.endswith(".zstd.parquet") for name in files)


def test_one_stored_period_is_read_by_several_tasks(spark):
    wh = loads.new_warehouse(spark, "row-groups")
    rows = spark.range(0, 3_000_000, 1, 1).select(F.rand(1).alias("fare"), F.lit(2026).alias("year"), F.lit(1).alias("month"))
    assert wh.replace_period(rows, "fares", (2026, 1)) == 3_000_000
    stored = spark.read.parquet(wh.path("fares"))
    assert len(stored.inputFiles()) == 1
    assert stored.select("fare", F.spark_partition_id().alias("task")).groupBy("task").agg(F.max("fare")).count() > 1
