"""Rule boundaries on hand-written trips (made up for the test, one change per row)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farebox import schemas as S
from farebox.functions.keys import key_text
from farebox.operators import clean as C
from farebox.operators import metrics as M

NAN = float("nan")
BASE = dict(VendorID=1, tpep_pickup_datetime=dt.datetime(2026, 1, 15, 10, 0, 0),
            tpep_dropoff_datetime=dt.datetime(2026, 1, 15, 10, 20, 30), passenger_count=1, trip_distance=3.5,
            RatecodeID=1, store_and_fwd_flag="N", PULocationID=10, DOLocationID=20, payment_type=1,
            fare_amount=15.0, extra=0.0, mta_tax=0.5, tip_amount=2.0, tolls_amount=0.0,
            improvement_surcharge=1.0, total_amount=19.5, congestion_surcharge=0.0, Airport_fee=0.0,
            cbd_congestion_fee=0.0, ingestion_timestamp=dt.datetime(2026, 2, 1), source_file="f.parquet",
            year=2026, month=1)

# (label, changes, expected reasons; [] means valid)
CASES = [
    ("zero fare", dict(fare_amount=0.0), []),
    ("null passengers", dict(passenger_count=None), []),
    ("placeholder zone 264", dict(PULocationID=264), []),
    ("placeholder zone 265", dict(DOLocationID=265), []),
    ("ends next month", dict(tpep_pickup_datetime=dt.datetime(2026, 1, 31, 23, 50),
                             tpep_dropoff_datetime=dt.datetime(2026, 2, 1, 0, 10)), []),
    ("zero distance", dict(trip_distance=0.0), ["trip_distance_not_positive"]),
    ("negative distance", dict(trip_distance=-1.2), ["trip_distance_not_positive"]),
    ("NaN distance", dict(trip_distance=NAN), ["trip_distance_not_positive"]),
    ("null distance", dict(trip_distance=None), ["trip_distance_not_positive"]),
    ("negative fare", dict(fare_amount=-0.01), ["fare_amount_negative"]),
    ("NaN fare", dict(fare_amount=NAN), ["fare_amount_negative"]),
    ("null fare", dict(fare_amount=None), ["fare_amount_negative"]),
    ("dropoff equals pickup", dict(tpep_dropoff_datetime=dt.datetime(2026, 1, 15, 10, 0, 0)),
     ["pickup_not_before_dropoff"]),
    ("clock year 2009", dict(tpep_pickup_datetime=dt.datetime(2009, 1, 15, 10, 0),
                             tpep_dropoff_datetime=dt.datetime(2009, 1, 15, 10, 20)),
     ["pickup_year_implausible", "pickup_month_mismatch"]),
    ("previous month", dict(tpep_pickup_datetime=dt.datetime(2025, 12, 31, 23, 59, 59)),
     ["pickup_month_mismatch"]),
    ("zone 0", dict(PULocationID=0), ["invalid_pickup_location_id"]),
    ("zone 266", dict(DOLocationID=266), ["invalid_dropoff_location_id"]),
    ("gap in lookup", dict(PULocationID=50), ["invalid_pickup_location_id"]),
    ("null location", dict(DOLocationID=None), ["invalid_dropoff_location_id"]),
    ("null pickup", dict(tpep_pickup_datetime=None),
     ["pickup_not_before_dropoff", "pickup_year_implausible", "pickup_month_mismatch"]),
]


@pytest.fixture(scope="module")
def zones(spark):
    rows = [(i, "Manhattan", f"Zone {i}", "Yellow Zone") for i in range(1, 266) if i != 50]
    return spark.createDataFrame(rows, S.ZONES_SCHEMA)


@pytest.fixture(scope="module")
def cleaned(spark, zones):
    rows = []
    for i, (label, change, _) in enumerate(CASES):
        row = dict(BASE, **change)
        row["VendorID"] = 100 + i  # one distinct row per case
        rows.append(tuple(row[c] for c in S.BRONZE_COLUMNS))
    bronze = spark.createDataFrame(rows, S.BRONZE_SCHEMA)
    return C.classify(bronze, zones)


def test_every_case_lands_in_one_half_with_its_reasons(cleaned):
    valid = {r["VendorID"] for r in cleaned.silver.collect()}
    rejected = {r["VendorID"]: r["failure_reasons"] for r in cleaned.quarantine.collect()}
    for i, (label, _, reasons) in enumerate(CASES):
        vendor = 100 + i
        if reasons:
            assert vendor not in valid, label
            assert rejected[vendor] == reasons, label
        else:
            assert vendor in valid, label
            assert vendor not in rejected, label


def test_repeats_collapse_but_payment_variants_stay(spark, zones):
    copy = dict(BASE, source_file="resent.parquet", ingestion_timestamp=dt.datetime(2026, 3, 1))
    variant = dict(BASE, payment_type=2)
    rows = [tuple(r[c] for c in S.BRONZE_COLUMNS) for r in (BASE, copy, variant)]
    silver = C.classify(spark.createDataFrame(rows, S.BRONZE_SCHEMA), zones).silver.collect()
    assert len(silver) == 2
    assert len({r["trip_key"] for r in silver}) == 1


def test_nan_and_null_repeats_count_once(spark, zones):
    row = dict(BASE, trip_distance=NAN, passenger_count=None)
    rows = [tuple(row[c] for c in S.BRONZE_COLUMNS)] * 3
    unique = C.dedupe_business(spark.createDataFrame(rows, S.BRONZE_SCHEMA))
    assert unique.count() == 1


def test_only_repeated_rows_are_compared_as_a_whole(spark, zones):
    rows = [BASE, dict(BASE, source_file="again.parquet"), dict(BASE, fare_amount=99.0, source_file="once.parquet")]
    bronze = spark.createDataFrame([tuple(r[c] for c in S.BRONZE_COLUMNS) for r in rows], S.BRONZE_SCHEMA)
    single, others = C.split_repeats(bronze)
    assert [r["source_file"] for r in single.collect()] == ["once.parquet"]
    assert {r["source_file"] for r in others.collect()} == {BASE["source_file"], "again.parquet"}
    single, others = C.split_repeats(bronze, most=0)
    assert (single.count(), others.count()) == (0, 3), "too many repeats to ship: every row is compared"
    silver = C.classify_files(bronze, zones).silver.collect()
    assert len(silver) == 2 and "once.parquet" in {r["source_file"] for r in silver}
    assert all(r["source_file"] for r in silver)


def test_duration_truncates_each_end_to_whole_seconds(spark, zones):
    row = dict(BASE, tpep_pickup_datetime=dt.datetime(2026, 1, 15, 10, 0, 0, 900000),
               tpep_dropoff_datetime=dt.datetime(2026, 1, 15, 10, 0, 1, 100000))
    silver = C.classify(spark.createDataFrame([tuple(row[c] for c in S.BRONZE_COLUMNS)], S.BRONZE_SCHEMA),
                        zones).silver.first()
    assert silver["trip_duration_minutes"] == pytest.approx(1 / 60)
    assert silver["pickup_hour"] == 10
    assert silver["fare_per_mile"] == pytest.approx(15.0 / 3.5)


def test_key_text_follows_spark_casts(spark):
    df = spark.createDataFrame([(1e7, 1e-4, 12.5, 3.0, dt.datetime(2026, 1, 2, 3, 4, 5, 600000))],
                               "a double, b double, c double, d double, t timestamp_ntz")
    types = {f.name: f.dataType for f in df.schema.fields}
    got = df.select(*[key_text(F.col(c), types[c]).alias(c) for c in df.columns]).first()
    assert tuple(got) == ("1.0E7", "1.0E-4", "12.5", "3.0", "2026-01-02 03:04:05")


def test_duration_bins_floor(spark):
    df = spark.createDataFrame([(4.99,), (5.0,), (-0.1,), (None,)], "trip_duration_minutes double")
    got = {r["duration_bin"]: r["trips"] for r in M.duration_bins(df).collect()}
    assert got == {0: 1, 5: 1, -5: 1, None: 1}


def test_landing_reader_skips_partial_uploads(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq
    from farebox.sources.landing import scan_raw_period
    table = pa.table({"VendorID": pa.array([1, 2], pa.int32()),
                      "trip_distance": pa.array([1.5, 2.5], pa.float64())})
    folder = tmp_path / "year=2026" / "month=01"
    folder.mkdir(parents=True)
    pq.write_table(table, str(folder / "export.parquet"))
    pq.write_table(table, str(folder / "export.parquet.part"))
    got = scan_raw_period(spark, str(tmp_path), (2026, 1)).collect()
    assert len(got) == 2
    assert {(r["file_year"], r["file_month"]) for r in got} == {(2026, 1)}
    assert all(r["source_file"].endswith("export.parquet") for r in got)
    assert all(r["fare_amount"] is None for r in got)


def test_layers_with_equal_counts_are_told_apart(spark):
    from farebox.operators.audit import compare_layers
    columns = "fare double, year int, month int"
    expected = spark.createDataFrame([(1.0, 2026, 1), (1.0, 2026, 1), (2.0, 2026, 2), (None, 2026, 2)], columns)
    stored = spark.createDataFrame([(3.0, 2026, 1), (3.0, 2026, 1), (None, 2026, 2), (2.0, 2026, 2)], columns)
    found = compare_layers({"fact": expected}, {"fact": stored}, expected.select("year", "month").distinct())
    assert {tuple(r) for r in found.collect()} == {("fact", 2026, 1, 2, 2, 2, 2, False), ("fact", 2026, 2, 2, 2, 0, 0, True)}


def test_merge_actions_label_every_key(spark):
    from farebox.plans.loads import merge_actions
    target = spark.createDataFrame([("a", 2026, 1), ("b", 2026, 1), ("z", 2026, 2)], "k string, year int, month int")
    source = spark.createDataFrame([("b", 2026, 1), ("c", 2026, 1)], "k string, year int, month int")
    got = {r["k"]: r["action"] for r in merge_actions(target, source, "k", (2026, 1)).collect()}
    assert got == {"a": "delete", "b": "update", "c": "insert"}
