"""What was written to a table's periods, and when.

Every write of a period leaves an event before it starts and another once it is complete,
each in a folder of its own, so loads that run at the same time don't disturb each other.
A period's version is its number of events. Results kept with the version that they were
computed from are out of date as soon as a later write has begun, even if it was killed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.session import path_exists

TABLE = "period_loads"
EVENT = "table string, year int, month int, load_id string, action string, complete boolean, at timestamp"


def record(spark: SparkSession, root: str, table: str, periods: list[tuple[int, int]], load_id: str, action: str,
           complete: bool) -> None:
    """Note that a write (``action`` load or delete) of ``periods`` is about to start, or that it is complete."""
    if periods:
        named = F.array(*[F.struct(F.lit(int(y)).alias("year"), F.lit(int(m)).alias("month")) for y, m in periods])
        spark.range(1).select(
            F.lit(table).alias("table"), F.inline(named), F.lit(load_id).alias("load_id"), F.lit(action).alias("action"),
            F.lit(complete).alias("complete"), F.current_timestamp().alias("at"),
        ).coalesce(1).write.parquet(f"{root}/{TABLE}/event={uuid.uuid4().hex}")


def events(spark: SparkSession, root: str, table: str) -> DataFrame:
    """All events of a table; none if nothing was ever recorded."""
    path = f"{root}/{TABLE}"
    found = spark.read.schema(EVENT).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], EVENT)
    return found.where(F.col("table") == table)


def versions(spark: SparkSession, root: str, table: str) -> dict[tuple[int, int], int]:
    """The version of each recorded period; a handful of numbers."""
    return {(r["year"], r["month"]): r["count"] for r in events(spark, root, table).groupBy("year", "month").count().collect()}


def latest_loads(spark: SparkSession, root: str, table: str) -> DataFrame:
    """(year, month, loaded_at): when each period's latest complete load began; null if it was deleted since.

    The beginning counts, since rows that arrive while a load runs aren't in it.
    """
    writes = events(spark, root, table).groupBy("year", "month", "load_id").agg(
        F.min("at").alias("began"), F.max("action").alias("action"), F.bool_or("complete").alias("complete")).where("complete")
    latest = writes.groupBy("year", "month").agg(F.max(F.struct("began", "action")).alias("last"))
    return latest.select("year", "month", F.when(F.col("last.action") == "load", F.col("last.began")).alias("loaded_at"))
