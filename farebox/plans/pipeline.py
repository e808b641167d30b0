"""The monthly chain and the replay of scheduler run requests.

``run_period`` runs one period through every layer in a fixed order and
reports each step. A failed step, whatever the error, stops the chain and marks
the later steps ``skipped``. Because every write replaces whole periods, a rerun after a
failure or a kill needs no cleanup: it rewrites what the stopped attempt
left behind.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.rules import Rule, standard_rules
from farebox.operators import metrics as M
from farebox.operators import quality as Q
from farebox.operators import star
from farebox.operators.bronze import is_readable, period_filter
from farebox.plans import loads as L
from farebox.plans.warehouse import Period, Warehouse

log = logging.getLogger(__name__)

STEPS = ("bronze", "silver", "gate", "fact", "marts", "data_tests", "run_log")


class StepFailed(RuntimeError):
    """A step of the chain did not pass."""


class Stopped(RuntimeError):
    """The run was stopped on purpose (a simulated kill or failure)."""


@dataclass
class Inputs:
    """What a load reads: raw rows of both formats and the lookups; only marts need the last two."""

    raw: DataFrame
    zones: DataFrame
    payment_types: DataFrame | None = None
    holidays: DataFrame | None = None
    rules: list[Rule] = field(default_factory=standard_rules)


def results_by_period(wh: Warehouse, table: str, build: Callable[[DataFrame], DataFrame], depends: str = "") -> DataFrame:
    """Bring a table of results per period in line with the stored fact, and return it.

    Every result is kept with the version of the fact's period it was made from,
    and with ``depends``, which names the state of anything else it rests on.
    ``build`` sees the fact's rows of those periods whose result is missing or was
    made from something else, whichever run changed it and however that run ended.
    A monthly run so costs in proportion to its month. Results of periods that left
    the fact go.
    """
    versions = wh.versions("fact")
    # a period stored by other means has no version, so its result never counts as current
    wanted = {p: f"{versions.get(p, uuid.uuid4().hex)}/{depends}" for p in wh.period_folders("fact")}

    def kept() -> dict[Period, str]:
        if not wh.exists(table):
            return {}
        return {(r["year"], r["month"]): r["made_from"] for r in wh.read(table).select("year", "month", "made_from").distinct().collect()}

    before = kept()
    todo = [p for p, source in wanted.items() if before.get(p) != source]
    sources = F.create_map(*[F.lit(x) for (y, m), source in wanted.items() for x in (y * 100 + m, source)]) if wanted else F.lit(None)
    built = build(wh.read("fact").where(reduce(Column.__or__, [period_filter("year", "month", p) for p in todo], F.lit(False))))
    if todo:
        wh.replace_periods(built.withColumn("made_from", sources[F.col("year") * 100 + F.col("month")]), table)
    now = kept()
    for outdated in (p for p in now if now[p] != wanted.get(p)):
        wh.clear_period(table, outdated)
    return wh.read(table, schema=built.schema)


def build_marts(wh: Warehouse, spark: SparkSession, inputs: Inputs) -> int:
    """Rebuild the dimensions and bring the daily metrics up to date; returns the table's daily rows."""
    wh.overwrite(star.dim_location(inputs.zones), "dim_location")
    wh.overwrite(star.dim_payment_type(inputs.payment_types), "dim_payment_type")
    wh.overwrite(star.dim_date(star.date_spine(spark), inputs.holidays), "dim_date")
    wh.overwrite(M.add_daily_sums(results_by_period(wh, "daily_sums", M.daily_sums)), "daily_trip_metrics")
    return spark.read.parquet(wh.path("daily_trip_metrics")).count()


def data_tests(wh: Warehouse) -> DataFrame:
    """The ten tests over the stored fact and dimensions; only periods that changed since their last test are read."""
    location, date, payment = (wh.spark.read.parquet(wh.path(t)) for t in ("dim_location", "dim_date", "dim_payment_type"))
    keys = Q.key_fingerprint({"location_id": location, "payment_type_id": payment})
    results = results_by_period(wh, "fact_tests", lambda fact: Q.fact_tests(fact, location, payment, stored=True), keys) \
        .select("test_name", "failures")
    if not results.where((F.col("test_name") == Q.STRAY_TRIPS) & (F.col("failures") > 0)).isEmpty():
        results = results.where("test_name != 'unique_fact_trips_trip_id'").unionByName(Q.repeated_keys(wh.read("fact")))
    return Q.star_schema_tests(results, location, date)


def gate(wh: Warehouse, period: Period) -> DataFrame:
    """Bronze = Silver + quarantine + removed repeats for the period."""
    return Q.reconcile_periods(wh.read("bronze", period), wh.read("silver", period), wh.read("quarantine", period))


def run_period(wh: Warehouse, inputs: Inputs, period: Period, run_id: str,
               stop_after: str | None = None, with_marts: bool = True) -> list[tuple[str, str, int | None]]:
    """Run the monthly chain for one period; returns (step, status, rows) per step.

    ``stop_after`` names a step after which the run stops as if killed, to
    exercise restarts; the steps after it are not run and not reported. Without
    marts there are no data tests either, so the run isn't logged as a success.
    """
    spark = wh.spark
    started = time.monotonic()
    report: list[tuple[str, str, int | None]] = []

    def stop_here(step: str) -> bool:
        return stop_after == step

    steps = list(STEPS) if with_marts else ["bronze", "silver", "gate", "fact"]
    try:
        for step in steps:
            if step == "bronze":
                rows = L.ingest_bronze(wh, inputs.raw, period)
            elif step == "silver":
                rows = L.clean_period(wh, inputs.zones, period, inputs.rules).valid_rows
            elif step == "gate":
                if not all(r["passed"] for r in gate(wh, period).collect()):
                    raise StepFailed("gate")
                rows = None
            elif step == "fact":
                rows = L.load_fact_period(wh, period)
            elif step == "marts":
                rows = build_marts(wh, spark, inputs)
            elif step == "data_tests":
                wh.overwrite(data_tests(wh), "data_test_results")
                failures = spark.read.parquet(wh.path("data_test_results")).agg(F.sum("failures")).first()[0]
                if failures:
                    report.append((step, "failed", failures))
                    raise StepFailed(step)
                rows = 0
            else:
                L.log_run(wh, run_id, period, time.monotonic() - started, "SUCCESS")
                rows = 1
            report.append((step, "ok", rows))
            if stop_here(step):
                raise Stopped(step)
    except Stopped:
        raise
    except Exception as failed:
        if not report or report[-1][0] != step:
            report.append((step, "failed", None))
        if not isinstance(failed, StepFailed):
            log.exception("step %s of period %s failed", step, period)
    done = {s for s, _, _ in report}
    report += [(s, "skipped", None) for s in steps if s not in done]
    return report


def step_report(spark: SparkSession, report: list[tuple[str, str, int | None]]) -> DataFrame:
    return spark.createDataFrame(report, "step string, status string, rows bigint")


def periods_to_load(wh: Warehouse, raw: DataFrame) -> list[Period]:
    """Periods with readable raw rows and no fact rows, in time order."""
    have = wh.read("fact").select("year", "month").distinct()
    raw_periods = (raw.where(is_readable(F.col("source_file")))
                   .select(F.col("file_year").alias("year"), F.col("file_month").alias("month")).distinct())
    todo = raw_periods.join(have, ["year", "month"], "left_anti").orderBy("year", "month").collect()
    return [(r["year"], r["month"]) for r in todo]


def replay_requests(wh: Warehouse, inputs: Inputs, requests: DataFrame,
                    stop_steps: dict[str, str] | None = None) -> list[dict]:
    """Apply scheduler attempts in ``started_at`` order.

    A load with a period runs the chain for it; a load without one runs it for
    every period with raw rows and no fact rows, oldest first; a delete
    removes the period from the four layers, or from the first if it was stopped. Attempts that ended ``failed`` or
    ``killed`` are replayed as runs stopped part way (after the step named in
    ``stop_steps`` for that state); their retries then run in full. The run
    list is a handful of control rows, so it is read on the driver.
    """
    stop_steps = stop_steps or {"failed": "silver", "killed": "bronze"}
    log = []
    for attempt in requests.orderBy("started_at", "run_id", "try_number").collect():
        state = attempt["attempt_state"]
        stop = stop_steps.get(state)
        if attempt["action"] == "delete":
            L.delete_period(wh, (attempt["requested_year"], attempt["requested_month"]), L.LAYERS if stop is None else L.LAYERS[:1])
            log.append({"run_id": attempt["run_id"], "period": (attempt["requested_year"],
                                                                 attempt["requested_month"]), "state": state})
            continue
        if attempt["requested_year"] is None or attempt["requested_month"] is None:
            targets = periods_to_load(wh, inputs.raw)
        else:
            targets = [(attempt["requested_year"], attempt["requested_month"])]
        for period in targets:
            try:
                report = run_period(wh, inputs, period, attempt["run_id"], stop_after=stop)
            except Stopped:
                report = [("stopped", state, None)]
            log.append({"run_id": attempt["run_id"], "period": period, "state": state, "report": report})
            if stop is not None:
                break
    return log


def layer_period_counts(wh: Warehouse) -> DataFrame:
    """Rows per (layer, year, month) of the four stored layers; periods without rows are absent."""
    return Q.layer_counts({layer: wh.read(layer) for layer in L.LAYERS}).where(F.col("rows") > 0)
