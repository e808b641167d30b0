"""Load jobs: the stored-layer writes of the monthly pipeline, run against a fresh warehouse.

Each job builds a warehouse in a new folder under the shared checkpoint
folder, performs the writes its name says, and returns what it reads back,
so a result always reflects the stored tables rather than the plan that
wrote them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox import schemas as S
from farebox.functions.rules import insert_after, max_distance, standard_rules
from farebox.operators import bronze as B
from farebox.operators import clean as C
from farebox.operators import metrics as M
from farebox.operators import star
from farebox.plans import loads as L
from farebox.plans import pipeline as P
from farebox.plans.catalog import register_tables
from farebox.plans.warehouse import Period, Warehouse
from farebox.session import new_run_dir
from farebox.sources import feeds
from farebox.sources.landing import scan_raw

DEFAULT_PERIOD: Period = (2026, 1)

# Periods in the scrambled order of an out-of-order backfill.
BACKFILL_ORDER: list[Period] = [(2026, 3), (2026, 1), (2025, 10), (2026, 5), (2025, 8), (2025, 11), (2026, 2),
                                (2025, 7), (2025, 12), (2026, 4), (2025, 9)]


def feed_inputs(spark: SparkSession, feed: str) -> P.Inputs:
    """Raw rows of both export formats and the three lookups of a feed folder."""
    raw = B.raw_feed(feeds.current_trips(spark, feed), feeds.legacy_trips(spark, feed))
    return P.Inputs(raw, feeds.zones(spark, feed), feeds.payment_types(spark, feed), feeds.holidays(spark, feed))


def new_warehouse(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(spark, new_run_dir(spark, label))


def build_all(wh: Warehouse, inputs: P.Inputs, rules=None, fact: bool = True) -> None:
    """Bronze, Silver, quarantine (and the fact) for every raw period, one write job per layer.

    Each write is a dynamic partition overwrite, so exactly the periods
    present are replaced. Silver and quarantine come from one
    classification of Bronze.
    """
    wh.replace_periods(B.bronze_rows(inputs.raw), "bronze")
    cleaned = C.classify_files(wh.read("bronze"), inputs.zones, rules)
    wh.replace_periods(cleaned.silver, "silver")
    wh.replace_periods(cleaned.quarantine, "quarantine")
    if fact:
        wh.replace_periods(star.fact_trips(star.stage_trips(wh.read("silver"))), "fact")


def first_load(wh: Warehouse, roots: dict[str, str], zones_csv: str, later: list[Period] | None = None) -> None:
    """Fill an empty warehouse from landed export files and the zone lookup as CSV.

    ``roots`` names the landing root of each export format. All periods that have
    landed go through every layer together. Periods in ``later`` are then loaded one
    by one, as each month's load does; one without files stays empty.
    """
    zones = feeds.read_csv_lookup(wh.spark, zones_csv, S.ZONES_SCHEMA)
    wh.overwrite(star.dim_location(zones), "dim_location")
    raw = reduce(DataFrame.unionByName, [scan_raw(wh.spark, root, export_format) for export_format, root in roots.items()])
    build_all(wh, P.Inputs(raw, zones))
    for period in later or []:
        L.ingest_landed(wh, roots, period)
        L.clean_period(wh, zones, period)
        L.load_fact_period(wh, period)


def bronze_ingest_period(spark: SparkSession, feed: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Land one period in Bronze (replacing only it) and return its stored rows.

    The number of rows written is kept in the warehouse table ``load_reports``.
    """
    wh = new_warehouse(spark, "bronze-ingest")
    L.report_rows(wh, period, {"bronze": L.ingest_bronze(wh, feed_inputs(spark, feed).raw, period)})
    return wh.read("bronze", period)


def bronze_backfill_all_periods(spark: SparkSession, feed: str) -> DataFrame:
    """Land every raw period of both formats in one partitioned Bronze table.

    All periods go in one job that replaces exactly the periods present.
    """
    wh = new_warehouse(spark, "bronze-backfill")
    wh.replace_periods(B.bronze_rows(feed_inputs(spark, feed).raw), "bronze")
    return wh.read("bronze")


def silver_clean_period(spark: SparkSession, feed: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Clean one Bronze period into Silver and quarantine; return the period's Silver rows.

    The warehouse keeps the valid and quarantined row counts in ``load_reports``
    and the keys that several rows share in ``shared_trip_keys``.
    """
    return clean_one_period(new_warehouse(spark, "silver-clean"), feed_inputs(spark, feed), period).read("silver", period)


def clean_one_period(wh: Warehouse, inputs: P.Inputs, period: Period) -> Warehouse:
    """Land and clean one period, and store what the cleaning reports."""
    L.ingest_bronze(wh, inputs.raw, period)
    report = L.clean_period(wh, inputs.zones, period)
    L.report_rows(wh, period, {"silver": report.valid_rows, "quarantine": report.quarantined_rows})
    wh.overwrite(report.shared_keys, "shared_trip_keys")
    return wh


def quarantine_period(spark: SparkSession, feed: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Clean one Bronze period; return the period's quarantined rows with their reasons."""
    wh = new_warehouse(spark, "quarantine")
    return clean_one_period(wh, feed_inputs(spark, feed), period).read("quarantine", period)


def silver_rerun_after_rule_change(spark: SparkSession, feed: str, period: Period = DEFAULT_PERIOD,
                                   limit: float = 500.0) -> DataFrame:
    """Rerun one period with a maximum-distance rule; stale rows leave Silver, other periods stay."""
    wh = new_warehouse(spark, "rule-change")
    inputs = feed_inputs(spark, feed)
    build_all(wh, inputs, fact=False)
    tightened = insert_after(standard_rules(), max_distance(limit), "trip_distance_not_positive")
    L.clean_period(wh, inputs.zones, period, tightened)
    return wh.read("silver")


def fact_trips_full_build(spark: SparkSession, feed: str) -> DataFrame:
    """Build every layer and the fact, partitioned by period; return the stored fact."""
    wh = new_warehouse(spark, "fact-build")
    build_all(wh, feed_inputs(spark, feed))
    return wh.read("fact")


def fact_load_period(spark: SparkSession, feed: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Reload one period of a built fact twice (delete then insert); return the whole fact."""
    wh = new_warehouse(spark, "fact-load")
    build_all(wh, feed_inputs(spark, feed))
    L.load_fact_period(wh, period)
    L.load_fact_period(wh, period)
    return wh.read("fact")


def fact_upsert_by_trip_id(spark: SparkSession, feed: str) -> DataFrame:
    """Upsert the fact rows of 2026-01 and 2026-02 into a fact of 2025-10 to 2026-01 by trip_id.

    Source rows rejected for a repeated key are kept in the warehouse table ``upsert_rejected``.
    """
    wh = new_warehouse(spark, "fact-upsert")
    build_all(wh, feed_inputs(spark, feed))
    ym = F.col("year") * 100 + F.col("month")
    fact = wh.read("fact")
    wh.replace_periods(fact.where(ym.between(202510, 202601)), "upsert_target")
    target = wh.read("upsert_target", schema=fact.schema)
    merged, rejected = L.upsert_by_key(target, fact.where(ym.between(202601, 202602)))
    wh.replace_table(merged, "upsert_target")
    wh.overwrite(rejected, "upsert_rejected")
    return wh.read("upsert_target", schema=fact.schema)


def delete_period_all_layers(spark: SparkSession, feed: str, period: Period = (2025, 7)) -> DataFrame:
    """Delete one period from the four layers; return rows per layer and remaining period."""
    wh = new_warehouse(spark, "delete-period")
    inputs = feed_inputs(spark, feed)
    build_all(wh, inputs)
    wh.overwrite(M.daily_trip_metrics(wh.read("fact")), "daily_trip_metrics")
    L.delete_period(wh, period)
    return P.layer_period_counts(wh)


def out_of_order_backfill(spark: SparkSession, feed: str) -> DataFrame:
    """Load periods end to end in a scrambled order; return rows per layer and period."""
    wh = new_warehouse(spark, "out-of-order")
    inputs = feed_inputs(spark, feed)
    for period in BACKFILL_ORDER:
        L.ingest_bronze(wh, inputs.raw, period)
        L.clean_period(wh, inputs.zones, period)
        L.load_fact_period(wh, period)
    return P.layer_period_counts(wh)


def _period_layer_rows(wh: Warehouse, period: Period) -> DataFrame:
    counts = P.layer_period_counts(wh).where((F.col("year") == period[0]) & (F.col("month") == period[1]))
    layers = wh.spark.createDataFrame([(layer,) for layer in L.LAYERS], "layer string")
    return (layers.join(counts, "layer", "left")
            .select("layer", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")))


def period_rerun_idempotent(spark: SparkSession, feed: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Run a period's whole chain twice, data tests included; return the period's rows per layer."""
    wh = new_warehouse(spark, "rerun")
    inputs = feed_inputs(spark, feed)
    build_all(wh, inputs)
    for attempt in (1, 2):
        P.run_period(wh, inputs, period, f"rerun-{attempt}")
    return _period_layer_rows(wh, period)


def restart_after_killed_attempt(spark: SparkSession, feed: str, period: Period = (2026, 5)) -> DataFrame:
    """Stop a period's load after its Silver write, load it again; return its rows per layer."""
    wh = new_warehouse(spark, "restart")
    inputs = feed_inputs(spark, feed)
    build_all(wh, inputs)
    L.delete_period(wh, period)
    try:
        P.run_period(wh, inputs, period, "killed", stop_after="silver", with_marts=False)
    except P.Stopped:
        pass
    P.run_period(wh, inputs, period, "retry", with_marts=False)
    return _period_layer_rows(wh, period)


def monthly_load_end_to_end(spark: SparkSession, feed: str, period: Period = (2026, 2),
                            run_id: str = "scheduled__2026-06-01T06:00:00+00:00") -> DataFrame:
    """Run the whole chain for one period with every other period loaded; one row per step."""
    wh = new_warehouse(spark, "monthly")
    inputs = feed_inputs(spark, feed)
    build_all(wh, inputs)
    L.delete_period(wh, period)
    return P.step_report(spark, P.run_period(wh, inputs, period, run_id))


def run_requests_replay(spark: SparkSession, feed: str) -> DataFrame:
    """Replay every scheduler attempt in start order from empty layers; rows per layer and period."""
    wh = new_warehouse(spark, "replay")
    inputs = feed_inputs(spark, feed)
    P.replay_requests(wh, inputs, feeds.run_requests(spark, feed))
    return P.layer_period_counts(wh)


def log_load_run(spark: SparkSession, feed: str,
                 run_id: str = "manual__2026-06-03T14:12:09+00:00", try_number: int = 1) -> DataFrame:
    """Append the run-log row of one successful run, its duration taken from the run request."""
    wh = new_warehouse(spark, "run-log")
    build_all(wh, feed_inputs(spark, feed))
    req = (feeds.run_requests(spark, feed)
           .where((F.col("run_id") == run_id) & (F.col("try_number") == try_number))
           .select("requested_year", "requested_month",
                   F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("ended_at")).alias("micros"))
           .first())
    seconds = req["micros"] / 1e6 if req["micros"] is not None else None
    L.log_run(wh, run_id, (req["requested_year"], req["requested_month"]), seconds, "SUCCESS")
    return wh.read("pipeline_runs").where(F.col("run_id") == run_id)


def register_layer_tables(spark: SparkSession, feed: str) -> DataFrame:
    """Expose the layers and the run log by name (twice, to show it is idempotent); row counts by name.

    The names live in a database of their own per warehouse, so a second
    warehouse in the same session never resolves to the first one's folders.
    """
    wh = new_warehouse(spark, "register")
    inputs = feed_inputs(spark, feed)
    build_all(wh, inputs, fact=False)
    late = (2026, 5)
    L.delete_period(wh, late, ("bronze",))
    database = "farebox_" + wh.root.rstrip("/").rsplit("-", 1)[-1]
    register_tables(wh, database)
    register_tables(wh, database)
    L.ingest_bronze(wh, inputs.raw, late)
    names = register_tables(wh, database)
    counts = None
    for name, qualified in names.items():
        part = spark.table(qualified).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        counts = part if counts is None else counts.unionByName(part)
    return counts


def daily_trip_metrics_build(spark: SparkSession, feed: str) -> DataFrame:
    """Overwrite the daily metrics table from the stored fact; return it by date."""
    wh = new_warehouse(spark, "daily")
    build_all(wh, feed_inputs(spark, feed))
    wh.overwrite(M.daily_trip_metrics(wh.read("fact")), "daily_trip_metrics")
    return spark.read.parquet(wh.path("daily_trip_metrics")).orderBy("pickup_date")


def daily_metrics_from_silver(spark: SparkSession, feed: str) -> DataFrame:
    """Overwrite the Silver-based daily table; return it by date."""
    wh = new_warehouse(spark, "daily-silver")
    build_all(wh, feed_inputs(spark, feed), fact=False)
    wh.overwrite(M.daily_metrics_silver(wh.read("silver")), "daily_trip_metrics_silver")
    return spark.read.parquet(wh.path("daily_trip_metrics_silver")).orderBy("trip_date")
