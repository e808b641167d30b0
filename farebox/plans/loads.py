"""Period loads between stored layers.

Every function here moves one period (or the periods a table lacks) from one
layer to the next and is safe to rerun: the period's rows are replaced, never
appended, so a repeated, killed or out-of-order run ends in the same tables
as one clean run in time order.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox import schemas as S
from farebox.functions.joins import bounded_broadcast
from farebox.functions.rules import Rule
from farebox.operators import bronze as B
from farebox.operators import clean as C
from farebox.operators import star
from farebox.plans.warehouse import Period, Warehouse
from farebox.session import shared_dir
from farebox.sources.landing import scan_raw_period

LAYERS = ("bronze", "silver", "quarantine", "fact")


def ingest_bronze(wh: Warehouse, raw: DataFrame, period: Period) -> int:
    """Land the readable raw rows of ``period`` in Bronze, replacing that period."""
    return wh.replace_period(B.bronze_rows(raw, period), "bronze", period)


def ingest_landed(wh: Warehouse, roots: dict[str, str], period: Period) -> int:
    """Land one period's export files in Bronze from the landing root of each export format.

    A format without a folder for the period adds no rows.
    """
    parts = [scan_raw_period(wh.spark, root, period, export_format) for export_format, root in roots.items()]
    return ingest_bronze(wh, reduce(DataFrame.unionByName, parts), period)


@dataclass
class CleanReport:
    period: Period
    valid_rows: int
    quarantined_rows: int
    shared_keys: DataFrame


def key_collisions(silver: DataFrame) -> DataFrame:
    """Trip keys held by two or more Silver rows, per period, with distinct payment codes."""
    return (silver.groupBy("year", "month", "trip_key")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("payment_type").alias("payment_types"))
            .where(F.col("rows") > 1))


def clean_period(wh: Warehouse, zones: DataFrame, period: Period, rules: list[Rule] | None = None,
                 rebuild: bool = True) -> CleanReport:
    """Clean the Bronze rows of ``period`` into Silver and quarantine, replacing both periods.

    Tables stored in an outdated layout
    are first rebuilt for all periods, unless ``rebuild`` is off because the caller
    has seen to that.
    """
    if rebuild and needs_rebuild(wh):
        rebuild_silver(wh, zones, rules)
    cleaned = C.classify_files(wh.read("bronze", period), zones, rules)
    valid = wh.replace_period(cleaned.silver, "silver", period)
    rejected = wh.replace_period(cleaned.quarantine, "quarantine", period)
    return CleanReport(period, valid, rejected, key_collisions(wh.read("silver", period)))


def load_fact_period(wh: Warehouse, period: Period) -> int:
    """Delete the period from the fact and insert it again from Silver."""
    fact = star.fact_trips(star.stage_trips(wh.read("silver", period)))
    return wh.replace_period(fact, "fact", period)


def missing_periods(source: DataFrame, target: DataFrame) -> DataFrame:
    """Periods with rows in ``source`` and none in ``target``."""
    have = bounded_broadcast(target.select("year", "month").distinct())
    return source.select("year", "month").distinct().join(have, ["year", "month"], "left_anti")


def load_missing_periods(wh: Warehouse) -> list[Period]:
    """Add to the fact each period Silver has and the fact lacks entirely.

    Loaded periods are not refreshed. The list of absent periods is a handful
    of (year, month) pairs, the only thing brought to the driver.
    """
    todo = [(r["year"], r["month"]) for r in
            missing_periods(wh.read("silver"), wh.read("fact")).orderBy("year", "month").collect()]
    for period in todo:
        load_fact_period(wh, period)
    return todo


def upsert_by_key(target: DataFrame, source: DataFrame, key: str = "trip_id") -> tuple[DataFrame, DataFrame]:
    """Update or insert ``source`` rows by ``key`` across the whole target; delete nothing.

    Source rows whose key repeats in the source are rejected (second frame)
    and change nothing. Every other source row replaces all target rows with
    its key or is inserted. Repeated keys are found with one grouped count, so
    copies of a hot key are combined per task before the shuffle, and stored; the
    anti-joins that follow are shuffle joins that AQE splits when one key is
    skewed, or broadcasts when the repeated keys are few. The result is a
    full-table plan; write it with a staged replace because it reads the
    target.
    """
    shared_dir(source.sparkSession)
    repeated = (source.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
                .where(F.col("__n") > 1).select(key).checkpoint())
    repeated = bounded_broadcast(repeated)
    accepted = source.join(repeated, key, "left_anti")
    rejected = source.join(repeated, key, "left_semi")
    keep = target.join(accepted.select(key), key, "left_anti")
    return keep.unionByName(accepted.select(*target.columns)), rejected


def merge_actions(target: DataFrame, source: DataFrame, key: str, period: Period) -> DataFrame:
    """What a period-scoped merge of ``source`` into ``target`` does, per key.

    Within the period, a full outer join on ``key`` labels each key
    ``insert`` (only in the source), ``update`` (in both) or ``delete`` (only
    in the target). After the merge the period holds exactly the source rows,
    which is what ``Warehouse.replace_period`` writes; this frame reports the
    change.
    """
    inside = (F.col("year") == int(period[0])) & (F.col("month") == int(period[1]))
    old = target.where(inside).select(key).distinct().withColumn("__old", F.lit(True))
    new = source.where(inside).select(key).distinct().withColumn("__new", F.lit(True))
    both = old.join(new, key, "full_outer")
    return both.select(key, F.when(F.col("__old").isNull(), "insert").when(F.col("__new").isNull(), "delete")
                       .otherwise("update").alias("action"))


def delete_period(wh: Warehouse, period: Period, layers: tuple[str, ...] = LAYERS) -> None:
    """Remove ``period`` from the given layers; raw files and derived tables stay."""
    for layer in layers:
        if wh.exists(layer):
            wh.clear_period(layer, period)


def stored_columns(wh: Warehouse, table: str) -> list[str]:
    """Columns that the stored files of ``table`` have, read from one file's footer.

    One is enough: a table is only ever rebuilt whole, so its files share a layout.
    """
    if not wh.period_folders(table):
        return []
    return wh.spark.read.parquet(wh.path(table)).columns


def needs_rebuild(wh: Warehouse) -> bool:
    """True when Silver lacks ``trip_key`` or quarantine lacks ``failure_reasons``."""
    silver = stored_columns(wh, "silver")
    quarantine = stored_columns(wh, "quarantine")
    return (bool(silver) and "trip_key" not in silver) or (bool(quarantine) and "failure_reasons" not in quarantine)


def rebuild_silver(wh: Warehouse, zones: DataFrame, rules: list[Rule] | None = None) -> list[Period]:
    """Rewrite Silver and quarantine from every Bronze period in the current schema.

    Periods are cleaned in one plan. Each table is then replaced as a whole, so
    a period only present in the old Silver is dropped and no period Bronze
    holds is lost. A run killed at any point leaves each table as it was or
    complete, and the next run finds the outdated one and rebuilds again.
    """
    cleaned = C.classify_files(wh.read("bronze"), zones, rules)
    wh.replace_table(cleaned.silver, "silver")
    wh.replace_table(cleaned.quarantine, "quarantine")
    return [(r["year"], r["month"]) for r in wh.periods("bronze").orderBy("year", "month").collect()]


def report_rows(wh: Warehouse, period: Period, rows: dict[str, int]) -> None:
    """Keep the rows that a load wrote to each layer in the table ``load_reports``."""
    counts = [(int(period[0]), int(period[1]), layer, count) for layer, count in rows.items()]
    wh.append(wh.spark.createDataFrame(counts, "year int, month int, layer string, rows long"), "load_reports")


def log_run(wh: Warehouse, run_id: str, period: Period, seconds: float | None, status: str,
            run_date=None) -> DataFrame:
    """Append one run-log row with the period's four layer counts; returns the row."""
    tagged = None
    for layer in LAYERS:
        part = wh.read(layer, period).select(F.lit(layer).alias("layer"))
        tagged = part if tagged is None else tagged.unionByName(part)
    totals = tagged.agg(*[F.count_if(F.col("layer") == layer).alias(layer) for layer in LAYERS])
    row = totals.select(
        F.lit(run_id).alias("run_id"),
        (F.lit(run_date) if run_date is not None else F.current_timestamp()).cast("timestamp").alias("run_date"),
        F.lit(int(period[0])).alias("source_year"),
        F.lit(int(period[1])).alias("source_month"),
        F.coalesce(F.col("bronze"), F.lit(0)).cast("long").alias("records_ingested"),
        F.coalesce(F.col("silver"), F.lit(0)).cast("long").alias("records_processed"),
        F.coalesce(F.col("quarantine"), F.lit(0)).cast("long").alias("records_quarantined"),
        F.coalesce(F.col("fact"), F.lit(0)).cast("long").alias("records_loaded"),
        F.lit(status).alias("pipeline_status"),
        F.lit(seconds).cast("double").alias("processing_time_seconds"),
    )
    staged = wh.stage(row, "run-log-row")
    wh.append(staged, "pipeline_runs")
    return staged
