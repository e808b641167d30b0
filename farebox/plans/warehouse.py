"""Stored layers with period-scoped writes.

Each layer is a Parquet table under one root, partitioned by ``year`` and
``month`` in Spark's own folder layout (``year=2026/month=1``). The unit of
every write is a period:

* ``replace_period`` overwrites exactly one partition folder, and fails before
  touching it if a row belongs to another period. An empty frame
  leaves the period empty, so a rerun that rejects nothing clears stale
  quarantine rows and a delete is a replace with no rows. Other periods are
  never touched.
* ``replace_periods`` overwrites the partitions present in a frame (dynamic
  partition overwrite), for building many periods in one job.
* ``append`` adds rows, for the run log.

Writes go through Spark's file commit protocol: a killed attempt leaves only
uncommitted task output, and rerunning the same period replaces whatever is
there. A frame that reads the table it replaces is first written to a staging
folder under the shared checkpoint folder, so a write never deletes its own
input.

Files are compressed with Zstandard, which halves the hexadecimal keys. A task writes
the files of several periods side by side, so rows need no sort by period. Row groups
are small, because a task reads at least one: so the few files of a single period still
keep all cores busy. For the same reason tables are read in smaller pieces than by default.

Reads use the layer's explicit schema. Columns missing from older files read
as null, which is how a table takes a column that newer sources add.

A table can also be replaced as a whole, beside its old rows: ``replace_table``
writes a new folder and then a marker that makes it the table's current one.
Until the marker exists, readers see the old rows and an unfinished folder counts
for nothing.

Writes of the fact's periods are recorded (``plans.ledger``), so results that
were computed from them are known to be out of date.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox import schemas as S
from farebox.plans import ledger
from farebox.session import child_names, create_file, new_run_dir, path_exists, remove_folder

# Tables whose writes are recorded per period.
RECORDED = ("fact",)

# Periods that a task writes side by side; if it meets more, it sorts the rest of its rows.
OPEN_PERIODS = 24

# Session settings that replace Spark's defaults: (setting, its default, the value used here).
SETTINGS = [("spark.sql.maxConcurrentOutputFileWriters", "0", str(OPEN_PERIODS)),
            ("spark.sql.files.maxPartitionBytes", "134217728b", "32m")]

# How the files of layers and staged frames are written; row groups are of 8 MiB.
FILE_OPTIONS = {"compression": "zstd", "parquet.block.size": str(8 * 1024 * 1024)}

Period = tuple[int, int]

LAYER_SCHEMAS = {
    "bronze": S.BRONZE_SCHEMA,
    "silver": S.SILVER_SCHEMA,
    "quarantine": S.QUARANTINE_SCHEMA,
    "fact": S.FACT_SCHEMA,
    "pipeline_runs": S.RUN_LOG_SCHEMA,
}


@dataclass
class Warehouse:
    """A root folder holding the stored layers and the run log."""

    spark: SparkSession
    root: str

    def __post_init__(self) -> None:
        for setting, default, value in SETTINGS:
            if self.spark.conf.get(setting, default) == default:
                self.spark.conf.set(setting, value)

    def path(self, table: str) -> str:
        """The folder that holds the table's current rows."""
        markers = child_names(self.spark, f"{self.root.rstrip('/')}/_current/{table}")
        return f"{self.root.rstrip('/')}/{max(markers).partition('=')[2] if markers else table}"

    def period_path(self, table: str, period: Period) -> str:
        return f"{self.path(table)}/year={int(period[0])}/month={int(period[1])}"

    def exists(self, table: str) -> bool:
        return path_exists(self.spark, self.path(table))

    def schema_of(self, table: str) -> T.StructType | None:
        return LAYER_SCHEMAS.get(table)

    def read(self, table: str, period: Period | None = None, schema: T.StructType | None = None) -> DataFrame:
        """The stored table, or one period of it.

        For a period of a table with a known schema only that period's folder is listed, so
        loads that replace other periods meanwhile don't disturb the reader.
        """
        schema = schema or self.schema_of(table)
        path = self.path(table)
        if period is not None and schema is not None:
            path = self.period_path(table, period)
        if not path_exists(self.spark, path):
            if schema is None:
                raise FileNotFoundError(self.path(table))
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.option("basePath", self.path(table))
        if schema is not None:
            reader = reader.schema(schema)
        else:
            reader = reader.option("mergeSchema", "true")
        df = reader.parquet(path)
        if period is not None:
            df = df.where((F.col("year") == int(period[0])) & (F.col("month") == int(period[1])))
        return df

    def periods(self, table: str) -> DataFrame:
        """Distinct (year, month) with at least one row."""
        return self.read(table).select("year", "month").distinct()

    def period_folders(self, table: str) -> list[Period]:
        """Periods that have a folder, found without opening a file; some may hold no rows."""
        return self._folders_in(self.path(table))

    def _folders_in(self, path: str) -> list[Period]:
        return sorted((int(y.partition("=")[2]), int(m.partition("=")[2]))
                      for y in child_names(self.spark, path) if y.startswith("year=")
                      for m in child_names(self.spark, f"{path}/{y}") if m.startswith("month="))

    def stage(self, df: DataFrame, label: str = "staged") -> DataFrame:
        """Write ``df`` to a fresh staging folder and read it back, cutting its lineage.

        Used before replacing a table the frame was computed from, and to
        make long plans restartable after an executor loss.
        """
        path = new_run_dir(self.spark, label)
        df.write.mode("overwrite").options(**FILE_OPTIONS).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _record(self, table: str, periods: list[Period], load_id: str, complete: bool, action: str = "load") -> None:
        if table in RECORDED:
            ledger.record(self.spark, self.root.rstrip("/"), table, periods, load_id, action, complete)

    def versions(self, table: str) -> dict[Period, int]:
        """A number for each recorded period that grows with every write."""
        return ledger.versions(self.spark, self.root.rstrip("/"), table)

    def latest_loads(self, table: str) -> DataFrame:
        """(year, month, loaded_at) of each recorded period's latest load."""
        return ledger.latest_loads(self.spark, self.root.rstrip("/"), table)

    @contextmanager
    def staged(self, df: DataFrame, label: str) -> Iterator[DataFrame]:
        """``df`` stored in a staging folder that is removed when the block ends.

        For a frame that several writes read: stored rows are computed once and
        survive the loss of executors.
        """
        path = new_run_dir(self.spark, label)
        df.write.options(**FILE_OPTIONS).parquet(path)
        try:
            yield self.spark.read.schema(df.schema).parquet(path)
        finally:
            remove_folder(self.spark, path)

    def replace_period(self, df: DataFrame, table: str, period: Period, reads_target: bool = False,
                       action: str = "load") -> int:
        """Make the rows of ``df`` in ``period`` the whole content of that period.

        Returns the rows written, counted while writing. A row of another
        period fails the write, and a write that fails or is killed leaves the
        period as it was: Spark moves new files into place only once all are
        written. With ``reads_target`` the frame is staged first because it
        depends on the table being replaced.
        """
        year, month = int(period[0]), int(period[1])
        inside = (F.col("year") == year) & (F.col("month") == month)
        foreign = F.raise_error(F.lit(f"{table} takes only rows of period {year}-{month:02d} here"))
        seen = Observation(f"replace-{table}-{uuid.uuid4().hex[:8]}")
        rows = df.withColumn("month", F.when(inside, F.col("month")).otherwise(foreign)) \
            .observe(seen, F.count(F.lit(1)).alias("rows"))
        if reads_target:
            rows = self.stage(rows, f"stage-{table}")
        load_id = uuid.uuid4().hex
        self._record(table, [(year, month)], load_id, False, action)
        self._overwrite_periods(rows, table)
        written = int(seen.get["rows"])
        if not written:  # a write without rows names no period to replace
            empty = self.spark.createDataFrame([], rows.drop("year", "month").schema)
            empty.write.mode("overwrite").parquet(self.period_path(table, period))
        self._record(table, [(year, month)], load_id, True, action)
        return written

    def replace_periods(self, df: DataFrame, table: str) -> None:
        """Overwrite every period present in ``df``; periods absent from it are kept."""
        load_id, present = uuid.uuid4().hex, []
        if table in RECORDED:
            present = [(r["year"], r["month"]) for r in df.select("year", "month").distinct().collect()]
        self._record(table, present, load_id, False)
        self._overwrite_periods(df, table)
        self._record(table, present, load_id, True)

    def _overwrite_periods(self, df: DataFrame, table: str) -> None:
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**FILE_OPTIONS)
         .partitionBy("year", "month").parquet(self.path(table)))

    def clear_period(self, table: str, period: Period) -> None:
        """Leave ``table`` with no rows for ``period`` (a replace with an empty frame)."""
        schema = self.schema_of(table) or self.read(table).schema
        empty = self.spark.createDataFrame([], schema)
        self.replace_period(empty, table, period, action="delete")

    def replace_table(self, df: DataFrame, table: str) -> None:
        """Make ``df`` the whole content of a table with periods, at once and whatever its old layout.

        The rows go to a new folder. The marker written last makes it current, so a
        write that is killed changes nothing, and one that succeeds leaves no old row.
        ``df`` may read the table.
        """
        root = self.root.rstrip("/")
        markers = child_names(self.spark, f"{root}/_current/{table}")
        number = int(max(markers).partition("=")[0]) + 1 if markers else 1
        folder, load_id = f"{table}-{uuid.uuid4().hex[:12]}", uuid.uuid4().hex
        df.write.options(**FILE_OPTIONS).partitionBy("year", "month").parquet(f"{root}/{folder}")
        periods = sorted({*self.period_folders(table), *self._folders_in(f"{root}/{folder}")})
        self._record(table, periods, load_id, False)
        create_file(self.spark, f"{root}/_current/{table}/{number:06d}={folder}")
        self._record(table, periods, load_id, True)

    def overwrite(self, df: DataFrame, table: str) -> None:
        """Fully rebuild an unpartitioned table (dimensions, daily metrics, cluster labels)."""
        df.write.mode("overwrite").parquet(self.path(table))

    def append(self, df: DataFrame, table: str) -> None:
        df.write.mode("append").parquet(self.path(table))
