"""Stored-layer jobs end in the same tables as the lazy whole-feed plan."""

import pytest
from pyspark.sql import functions as F

from farebox.jobs import loads, quality
from farebox.operators import clean as C
from farebox.operators import metrics as M
from farebox.operators import quality as Q
from farebox.plans import loads as L
from farebox.plans import pipeline as P
from farebox.plans import warehouse
from farebox.plans.layers import FeedLayers, StoredLayers
from tests.conftest import feed
from tests.compare import same_rows
from tests.frames import same_multiset

SCALE = "sf0.001"


@pytest.fixture(scope="module")
def layers(spark):
    return FeedLayers(spark, feed(SCALE))


def _period(df, year, month):
    return df.where((F.col("year") == year) & (F.col("month") == month))


def _counts(df):
    return {(r["layer"], r["year"], r["month"]): r["rows"] for r in df.collect()}


@pytest.fixture(scope="module")
def full_counts(layers):
    out = {}
    for name in ("bronze", "silver", "quarantine", "fact"):
        for r in getattr(layers, name).groupBy("year", "month").count().collect():
            out[(name, r["year"], r["month"])] = r["count"]
    return out


def test_bronze_ingest_period_is_the_periods_readable_rows(spark, layers):
    got = loads.bronze_ingest_period(spark, feed(SCALE))
    assert same_multiset(got, _period(layers.bronze, 2026, 1))
    assert got.where(F.col("source_file").endswith(".part")).count() == 0


def test_bronze_backfill_equals_every_readable_row(spark, layers):
    got = loads.bronze_backfill_all_periods(spark, feed(SCALE))
    assert same_multiset(got, layers.bronze)
    assert got.where(F.col("year").isNull()).count() == 0


def test_silver_and_quarantine_of_one_period(spark, layers):
    assert same_multiset(loads.silver_clean_period(spark, feed(SCALE)), _period(layers.silver, 2026, 1))
    assert same_multiset(loads.quarantine_period(spark, feed(SCALE)), _period(layers.quarantine, 2026, 1))


def test_rule_change_rerun_removes_long_trips_of_that_period_only(spark, layers):
    got = loads.silver_rerun_after_rule_change(spark, feed(SCALE))
    jan = (F.col("year") == 2026) & (F.col("month") == 1)
    expected = layers.silver.where(~jan | (F.col("trip_distance") <= 500))
    assert same_multiset(got, expected)


def test_fact_builds_and_reloads_match_the_plan(spark, layers):
    assert same_multiset(loads.fact_trips_full_build(spark, feed(SCALE)), layers.fact, drop=())
    assert same_multiset(loads.fact_load_period(spark, feed(SCALE)), layers.fact, drop=())


def test_upsert_by_trip_id_against_a_python_version(spark, layers):
    got = loads.fact_upsert_by_trip_id(spark, feed(SCALE))
    ym = F.col("year") * 100 + F.col("month")
    target = [r.asDict() for r in layers.fact.where(ym.between(202510, 202601)).collect()]
    source = [r.asDict() for r in layers.fact.where(ym.between(202601, 202602)).collect()]
    seen = {}
    for r in source:
        seen[r["trip_id"]] = seen.get(r["trip_id"], 0) + 1
    accepted = [r for r in source if seen[r["trip_id"]] == 1]
    replaced = {r["trip_id"] for r in accepted}
    expected = [r for r in target if r["trip_id"] not in replaced] + accepted
    key = lambda r: tuple(str(r[c]) for c in sorted(r))
    assert sorted(map(key, (r.asDict() for r in got.collect()))) == sorted(map(key, expected))


def test_delete_removes_the_period_from_every_layer(spark, full_counts):
    got = _counts(loads.delete_period_all_layers(spark, feed(SCALE)))
    expected = {k: v for k, v in full_counts.items() if (k[1], k[2]) != (2025, 7)}
    assert got == expected


def test_out_of_order_backfill_equals_an_in_order_load(spark, full_counts):
    assert _counts(loads.out_of_order_backfill(spark, feed(SCALE))) == full_counts


def test_replaying_run_requests_ends_with_every_period_loaded_once(spark, full_counts):
    assert _counts(loads.run_requests_replay(spark, feed(SCALE))) == full_counts


def test_rerun_and_restart_leave_one_clean_load(spark, full_counts):
    rerun = {r["layer"]: r["rows"] for r in loads.period_rerun_idempotent(spark, feed(SCALE)).collect()}
    assert rerun == {layer: full_counts.get((layer, 2026, 1), 0) for layer in rerun}
    restart = {r["layer"]: r["rows"] for r in loads.restart_after_killed_attempt(spark, feed(SCALE)).collect()}
    assert restart == {layer: full_counts.get((layer, 2026, 5), 0) for layer in restart}


def test_monthly_chain_reports_every_step(spark, layers, full_counts):
    steps = {r["step"]: (r["status"], r["rows"]) for r in loads.monthly_load_end_to_end(spark, feed(SCALE)).collect()}
    repeats = layers.fact.groupBy("trip_id").count().where("count > 1").count()
    other = sum(r["failures"] for r in quality.star_schema_data_tests(spark, feed(SCALE)).collect()
                if r["test_name"] != "unique_fact_trips_trip_id")
    failures = repeats + other
    assert steps == {
        "bronze": ("ok", full_counts[("bronze", 2026, 2)]), "silver": ("ok", full_counts[("silver", 2026, 2)]),
        "gate": ("ok", None), "fact": ("ok", full_counts[("fact", 2026, 2)]),
        "marts": ("ok", layers.fact.select("pickup_date").distinct().count()),
        "data_tests": ("failed", failures) if failures else ("ok", 0), "run_log": ("skipped", None) if failures else ("ok", 1)}


@pytest.fixture(scope="module")
def loaded(spark):
    wh = loads.new_warehouse(spark, "loaded")
    loads.build_all(wh, loads.feed_inputs(spark, feed(SCALE)))
    return wh


def test_monthly_results_follow_the_fact_and_read_only_what_changed(spark, loaded):
    seen = []

    def rows(fact):
        seen.append(sorted(tuple(p) for p in fact.select("year", "month").distinct().collect()))
        return fact.groupBy("year", "month").count()

    total, every = loaded.read("fact").count(), loaded.period_folders("fact")
    for change in (None, None, (2026, 2)):
        if change:
            L.load_fact_period(loaded, change)
        assert P.results_by_period(loaded, "row_counts", rows).agg(F.sum("count")).first()[0] == total
    P.results_by_period(loaded, "row_counts", rows, "other keys")
    assert seen == [every, [], [(2026, 2)], every]


def test_tests_and_metrics_notice_what_other_runs_changed(spark, layers):
    wh, inputs = loads.new_warehouse(spark, "changes"), loads.feed_inputs(spark, feed(SCALE))
    loads.build_all(wh, inputs)

    def agree():
        """The results kept by period equal those of the whole tables; returns the failures by test."""
        P.build_marts(wh, spark, inputs)
        fact, location, date, payment = wh.read("fact"), *(spark.read.parquet(wh.path(f"dim_{d}")) for d in ("location", "date", "payment_type"))
        anew = Q.fact_tests(fact, location, payment).where("test_name not like 'unique%'").select("test_name", "failures")
        found = {r["test_name"]: r["failures"] for r in P.data_tests(wh).collect()}
        assert found == {r["test_name"]: r["failures"] for r in Q.star_schema_tests(
            anew.unionByName(Q.repeated_keys(fact)), location, date).collect()}
        ok, why = same_rows(*[[tuple(r) for r in t.collect()] for t in (
            spark.read.parquet(wh.path("daily_trip_metrics")), M.daily_trip_metrics(fact))])
        assert ok, why
        return found

    negative, orphans = "expression_fact_trips_fare_amount_nonnegative", "relationships_fact_trips_payment_type_id"
    before = agree()
    wh.replace_period(wh.read("fact", (2025, 11)).withColumn("fare_amount", F.lit(-1.0)), "fact", (2025, 11), reads_target=True)
    changed = wh.read("fact", (2025, 11)).count()
    assert agree()[negative] == before[negative] + changed
    inputs.payment_types = inputs.payment_types.where("payment_type_id != 2")
    assert agree()[orphans] == before[orphans] + wh.read("fact").where("payment_type_id = 2").count() > before[orphans]
    # a period whose trips belong to another one, as a load without the month rule gives: keys repeat across periods
    moved = wh.read("fact", (2025, 12)).withColumns({"year": F.lit(2025), "month": F.lit(11)})
    wh.replace_period(moved, "fact", (2025, 11), reads_target=True)
    assert agree()["unique_fact_trips_trip_id"] > before["unique_fact_trips_trip_id"]
    L.delete_period(wh, (2025, 11))
    agree()


def test_only_runs_with_passing_tests_are_logged(spark):
    period, inputs = (2026, 1), loads.feed_inputs(spark, feed(SCALE))
    once = C.dedupe_business(inputs.raw.where("payment_type != 9 and fare_amount >= 0"), ignore=("source_file", "payment_type", "export_format"))
    for raw, logged in ((once, 1), (once.withColumn("payment_type", F.lit(9).cast("long")), 0)):
        wh = loads.new_warehouse(spark, "log")
        P.run_period(wh, P.Inputs(raw, inputs.zones, inputs.payment_types, inputs.holidays), period, "short", with_marts=False)
        assert wh.read("pipeline_runs").count() == 0
        P.run_period(wh, P.Inputs(raw, inputs.zones, inputs.payment_types, inputs.holidays), period, "whole")
        assert wh.read("fact").count() > 0 and wh.read("pipeline_runs").count() == logged


def test_fact_periods_older_than_their_bronze_are_stale(spark):
    wh, inputs = loads.new_warehouse(spark, "freshness"), loads.feed_inputs(spark, feed(SCALE))
    stale = lambda: {r["month"]: r["stale"] for r in Q.period_freshness(wh.read("bronze"), wh.latest_loads("fact")).collect()}
    for month in (1, 2):
        L.ingest_bronze(wh, inputs.raw, (2026, month))
    assert stale() == {1: True, 2: True}
    L.load_fact_period(wh, (2026, 1))  # from an empty Silver: a load all the same
    assert stale() == {1: False, 2: True}
    L.delete_period(wh, (2026, 1), ("fact",))
    assert stale() == {1: True, 2: True}
    L.clean_period(wh, inputs.zones, (2026, 2))
    L.load_fact_period(wh, (2026, 2))
    assert stale() == {1: True, 2: False}
    L.ingest_bronze(wh, inputs.raw, (2026, 2))
    assert stale() == {1: True, 2: True}


@pytest.mark.parametrize("killed_at", ["silver-files", "silver", "quarantine-files", "quarantine"])
def test_a_killed_migration_is_made_good_by_the_next_load(spark, layers, killed_at, monkeypatch):
    wh, inputs = loads.new_warehouse(spark, "migration"), loads.feed_inputs(spark, feed(SCALE))
    loads.build_all(wh, inputs, fact=False)
    old = {}
    for table, column in (("silver", "trip_key"), ("quarantine", "failure_reasons")):
        rows = wh.stage(wh.read(table).drop(column), "old")
        rows.write.mode("overwrite").partitionBy("year", "month").parquet(wh.path(table))
        old[table] = rows.count()

    def killed(session, path):
        if f"/{killed_at.partition('-')[0]}/" in path:
            if not killed_at.endswith("files"):
                create(session, path)
            raise KeyboardInterrupt
        create(session, path)

    create = warehouse.create_file
    monkeypatch.setattr(warehouse, "create_file", killed)
    with pytest.raises(KeyboardInterrupt):
        L.clean_period(wh, inputs.zones, (2026, 1))
    assert {table: wh.read(table).count() for table in old} == old
    monkeypatch.undo()
    L.clean_period(wh, inputs.zones, (2026, 1))
    for _ in range(2):
        assert not L.needs_rebuild(wh)
        assert same_multiset(wh.read("silver"), layers.silver, drop=("ingestion_timestamp", "source_file"))
        assert same_multiset(wh.read("quarantine"), layers.quarantine, drop=("ingestion_timestamp", "source_file"))
        L.clean_period(wh, inputs.zones, (2026, 3))


def test_a_reload_replaces_stale_and_absent_fact_rows(spark, loaded, layers):
    period = (2026, 1)
    stale = _period(loaded.read("fact"), *period).withColumn("fare_amount", F.lit(-1.0))
    loaded.replace_period(stale, "fact", period, reads_target=True)
    assert not same_multiset(loaded.read("fact"), layers.fact, drop=())
    L.load_fact_period(loaded, period)
    assert same_multiset(loaded.read("fact"), layers.fact, drop=())
    loaded.clear_period("fact", period)
    L.load_fact_period(loaded, period)
    assert same_multiset(loaded.read("fact"), layers.fact, drop=())


def test_a_row_of_another_period_leaves_the_stored_one_as_it_was(spark, loaded):
    before = loaded.read("fact", (2025, 11)).count()
    mixed = loaded.read("fact").where("year = 2025 and month in (10, 11)")
    with pytest.raises(Exception, match="takes only rows of period 2025-11"):
        loaded.replace_period(mixed, "fact", (2025, 11), reads_target=True)
    with pytest.raises(Exception, match="takes only rows of period 2025-11"):
        loaded.replace_period(loaded.stage(mixed), "fact", (2025, 11))
    assert loaded.read("fact", (2025, 11)).count() == before > 0


@pytest.mark.parametrize("step", ["bronze", "silver", "gate", "fact"])
def test_a_load_stopped_after_any_step_is_made_good_by_the_next(spark, loaded, step):
    period, inputs = (2025, 12), loads.feed_inputs(spark, feed(SCALE))
    kept = [c for c in loaded.read("fact").columns if c != "ingestion_timestamp"]
    before = loaded.stage(loaded.read("fact", period).select(kept))
    loads.L.delete_period(loaded, period)
    with pytest.raises(loads.P.Stopped):
        loads.P.run_period(loaded, inputs, period, "stopped", stop_after=step, with_marts=False)
    loads.P.run_period(loaded, inputs, period, "next", with_marts=False)
    after = loaded.read("fact", period).select(kept)
    assert before.count() > 0 and before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty()


def test_gate_and_reconciliation_notice_lost_rows(spark, loaded):
    """Runs last on the shared warehouse, since it removes a period's Silver rows."""
    assert all(r["passed"] for r in P.gate(loaded, (2025, 12)).collect())
    loaded.clear_period("silver", (2025, 12))
    assert not any(r["passed"] for r in P.gate(loaded, (2025, 12)).collect())
    matched = {(r["year"], r["month"]): r["matched"] for r in
               quality.fact_matches_silver(StoredLayers(loaded, feed(SCALE))).collect()}
    assert [period for period, same in matched.items() if not same] == [(2025, 12)]


def test_any_error_marks_its_step_failed_and_later_ones_skipped(spark):
    inputs = loads.feed_inputs(spark, feed(SCALE))
    inputs.zones = inputs.zones.drop("Borough")
    steps = P.run_period(loads.new_warehouse(spark, "broken"), inputs, (2026, 1), "broken")
    assert [status for _, status, _ in steps] == ["ok", "failed"] + ["skipped"] * 5


def test_cleaning_reports_counts_and_shared_keys(spark, layers, full_counts):
    wh = loads.clean_one_period(loads.new_warehouse(spark, "reports"), loads.feed_inputs(spark, feed(SCALE)), (2026, 1))
    counts = {r["layer"]: r["rows"] for r in spark.read.parquet(wh.path("load_reports")).collect()}
    assert counts == {layer: full_counts[(layer, 2026, 1)] for layer in ("silver", "quarantine")}
    assert same_multiset(spark.read.parquet(wh.path("shared_trip_keys")), L.key_collisions(_period(layers.silver, 2026, 1)))


def test_run_log_row_holds_the_four_counts(spark, full_counts):
    row = loads.log_load_run(spark, feed(SCALE)).collect()
    assert len(row) == 1
    r = row[0]
    assert (r["source_year"], r["source_month"]) == (2026, 1)
    assert r["records_ingested"] == full_counts[("bronze", 2026, 1)]
    assert r["records_loaded"] == full_counts[("fact", 2026, 1)]
    assert r["processing_time_seconds"] > 0


def test_registered_names_see_later_writes(spark, layers):
    got = {r["table_name"]: r["row_count"] for r in loads.register_layer_tables(spark, feed(SCALE)).collect()}
    assert got["bronze_taxi_trips"] == layers.bronze.count()
    assert got["pipeline_runs"] == 0


def test_daily_tables_match(spark, layers):
    daily = [tuple(r) for r in loads.daily_trip_metrics_build(spark, feed(SCALE)).collect()]
    from_silver = [tuple(r) for r in loads.daily_metrics_from_silver(spark, feed(SCALE)).collect()]
    ok, why = same_rows(daily, from_silver)
    assert ok, why
    assert [r[0] for r in daily] == sorted(r[0] for r in daily)


def test_reconciliation_passes_after_a_clean_load(spark):
    gate = quality.reconcile_period_gate(spark, feed(SCALE)).collect()
    assert gate and all(r["passed"] for r in gate)
    assert all(r["matched"] for r in quality.fact_silver_reconciliation(spark, feed(SCALE)).collect())
