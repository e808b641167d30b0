"""Fare estimates, hourly demand and publishing, on rows made up for the tests or against plain figures."""

import datetime as dt
from statistics import median

import pytest
from pyspark.sql import functions as F

from farebox.jobs import fares as jobs
from farebox.jobs import quality, reports
from farebox.operators import demand, fares
from farebox.operators import metrics as M
from farebox.operators import quality as Q
from farebox.plans.layers import FeedLayers
from tests.conftest import feed


def test_fares_of_a_new_month_are_estimated_from_earlier_ones(spark):
    rows = jobs.fare_estimates_new_month(spark, feed("sf0.01"))
    fact = FeedLayers(spark, feed("sf0.01")).fact
    usual = median(r[0] for r in fact.where("year * 100 + month < 202605").select("fare_amount").collect())
    assert rows.count() == fact.where("year = 2026 and month = 5").count()
    off, off_usual = rows.agg(F.avg(F.abs(F.col("fare_amount") - F.col("estimated_fare"))), F.avg(F.abs(F.col("fare_amount") - usual))).first()
    assert off <= off_usual / 4


def test_absurd_trips_and_missing_values_leave_estimates_sane(spark):
    # made-up trips: 100 usual ones of 2 miles, 30 of 2 miles for 9,000 dollars, and odd inputs to estimate
    kind = "rate_code_id int, trip_distance double, trip_duration_minutes double, fare_amount double"
    trips = [(1, 2.0, 10.0, 12.0 + i % 3) for i in range(100)] + [(1, 2.0, 10.0, 9000.0)] * 30 + [(1, 2.0, 10.0, None), (1, 2.0, 10.0, float("nan"))]
    learned = fares.learn_fares(spark.createDataFrame(trips, kind))
    odd = spark.createDataFrame([(1, 2.0, 10.0, 1.0), (None, None, None, 1.0), (7, float("nan"), float("inf"), 1.0), (1, 5e6, 1e9, 1.0)], kind)
    assert [r.estimated_fare for r in fares.estimate_fares(odd, learned).collect()] == [13.0] * 4
    assert fares.estimate_fares(odd, learned.limit(0)).agg(F.sum("estimated_fare")).first()[0] == 0


def test_demand_covers_quiet_hours_and_looks_back_by_weeks(spark):
    start = dt.datetime(2026, 3, 1, 5, 30)
    pickups = [(1, start + dt.timedelta(hours=168 * w)) for w in (0, 0, 1, 3, 4, 4, 4)] + [(2, start + dt.timedelta(hours=2))]
    fact = spark.createDataFrame(pickups, "pickup_location_id int, pickup_datetime timestamp_ntz")
    found = {(r.location_id, r.hour_start): (r.trips, r.usual_trips) for r in demand.hourly_demand(fact).collect()}
    hour = start.replace(minute=0)
    assert len(found) == 2 * (4 * 168 + 1) and sum(n for n, _ in found.values()) == len(pickups)
    assert found[1, hour + dt.timedelta(weeks=4)] == (3, 1.0) and found[2, hour + dt.timedelta(weeks=4)] == (0, 0.0)
    assert found[1, hour + dt.timedelta(weeks=3)] == (1, None)
    assert demand.hourly_demand(fact.limit(0)).count() == 0


def test_cabs_are_counted_at_every_moment(spark):
    at = lambda text: dt.datetime.fromisoformat("2026-03-01 " + text)
    rides = [("a", at("05:10"), at("05:40")), ("a", at("05:10"), at("05:40")), ("b", at("05:40"), at("07:00")),
             ("c", at("06:59:59.500000"), at("09:30")), ("d", at("08:00"), at("08:00")), ("e", None, at("08:00")), ("f", at("08:20"), at("08:50"))]
    fact = spark.createDataFrame(rides, "trip_id string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")
    found = [tuple(r) for r in demand.cabs_in_use(fact).orderBy("hour_start").collect()]
    assert found == [(at("05:00"), 0, 1, 50.0), (at("06:00"), 1, 2, pytest.approx(60 + 0.5 / 60)), (at("07:00"), 1, 1, 60.0),
                     (at("08:00"), 1, 2, 90.0)]
    assert demand.cabs_in_use(fact.limit(0)).count() == 0


def test_forecast_beats_last_weeks_mean_and_ignores_the_month_itself(spark):
    rows = reports.zone_demand_forecast(spark, feed("sf0.01")).toPandas()
    fact = FeedLayers(spark, feed("sf0.01")).fact
    start = dt.datetime(2026, 5, 1)
    past = fact.where("year * 100 + month < 202605").select("pickup_location_id", "pickup_datetime").toPandas()
    assert len(rows) == past["pickup_location_id"].nunique() * 744 and (rows["forecast_trips"] >= 0).all()
    past["ago"] = (start - past["pickup_datetime"]).dt.total_seconds() / 3600
    last = past[past["ago"] <= 672]
    usual = last.groupby(["pickup_location_id", (-last["ago"] // 1 % 168).astype(int)]).size() / 4
    slot = ((rows["hour_start"] - start).dt.total_seconds() / 3600 % 168).astype(int)
    plain = [usual.get(k, 0.0) for k in zip(rows["location_id"], slot, strict=True)]
    assert ((rows["trips"] - rows["forecast_trips"]) ** 2).mean() <= 0.9 * ((rows["trips"] - plain) ** 2).mean()
    known = fact.where("year * 100 + month < 202605")
    same = [demand.forecast_demand(f, start, 24).agg(F.sum("forecast_trips")).first()[0] for f in (known, known.union(fact.where("month = 5")))]
    assert same[0] == pytest.approx(same[1]) and demand.forecast_demand(fact.limit(0), start, 24).count() == 0


def test_published_trips_pass_every_test(spark, monkeypatch):
    made = []
    build = quality.new_warehouse
    monkeypatch.setattr(quality, "new_warehouse", lambda *a: made.append(build(*a)) or made[-1])
    rows = quality.publish_tested_fact(spark, feed("sf0.01"))
    wh = made[0]
    results = spark.read.parquet(wh.path("published_fact_tests")).collect()
    assert len(results) == 10 and all(r["passed"] for r in results)
    published, held_back = wh.read("published_fact"), wh.read("held_back_trips")
    assert sorted(published.columns) == sorted(wh.read("fact").columns)
    assert published.count() + held_back.count() == rows.count() == wh.read("fact").count()
    assert held_back.where("size(failed_tests) = 0").count() == 0 < held_back.count()


def test_repeated_keys_of_a_stored_fact_are_counted_per_period(spark):
    trips = [(2026, 1, "a"), (2026, 1, "a"), (2026, 1, "b"), (2026, 2, "a"), (2026, 2, None), (2026, 2, None), (2026, 3, "c"), (2026, 3, "c"), (2026, 3, "c")]
    fact = spark.createDataFrame(trips, "year int, month int, trip_id string").selectExpr(
        "*", "make_date(year, month, 1) as pickup_date", "5D as fare_amount", "1 as pickup_location_id", "1 as dropoff_location_id", "1 as payment_type_id")
    places, codes = spark.sql("select 1 as location_id"), spark.sql("select 1 as payment_type_id")
    whole, short = (Q.fact_tests(fact, places, codes, stored=stored) for stored in (False, True))
    assert sorted(whole.collect()) == sorted(short.collect())
    found = {r["month"]: r["failures"] for r in short.collect() if r["test_name"] == "unique_fact_trips_trip_id"}
    assert found == {1: 1, 2: 0, 3: 1}


def test_cards_of_a_stored_fact_count_repeated_trips_once(spark):
    trips = [(1, "a", 10.0), (1, "a", 10.0), (1, "b", 4.0), (1, None, 1.0), (2, "c", None), (2, "d", 2.0), (2, "d", 3.0), (2, "d", 3.0), (3, None, 7.0)]
    fact = spark.createDataFrame(trips, "month int, trip_id string, fare_amount double").selectExpr(
        "*", "make_date(2026, month, 5) as pickup_date", "fare_amount * 2 as total_amount")
    dates = spark.createDataFrame([(202600 + m, f"month {m}") for m in range(1, 5)], "year_month int, year_month_label string")
    labels = [f"month {m}" for m in range(1, 5)]
    plain, short = ({r["year_month_label"]: tuple(r)[1:] for r in M.slicer_kpis(fact, dates, labels, stored=stored).collect()} for stored in (False, True))
    assert plain == short
    assert {label: r[1] for label, r in short.items()} == {"month 1": 2, "month 2": 2, "month 3": 0, "month 4": 0, None: 4}
