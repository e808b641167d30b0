"""Spark session settings and shared storage locations.

Every job in this package runs on a plain SparkSession. The settings below are
the ones the jobs rely on: adaptive query execution (runtime coalescing of
shuffle partitions and skew-join splitting), UTC as the session zone, and ANSI
mode. Event times are TIMESTAMP_NTZ, so results never depend on the zone, but
audit timestamps print in it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

SESSION_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "farebox",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    On a cluster leave ``master`` unset and let the launcher decide; size
    ``shuffle_partitions`` so one partition of the largest shuffle fits in an
    executor's memory (AQE coalesces small ones at runtime).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Intermediate tables, stream checkpoints and run folders live under it, so
    they survive the loss of any executor. There is no fallback to a local
    folder: a job that needs shared storage fails when the setting is absent.
    """
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found.rstrip("/")
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")


def _place(spark: SparkSession, path: str) -> tuple:
    """A path and its file system, in whatever store the path names."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists."""
    place, store = _place(spark, path)
    return store.exists(place)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it doesn't exist."""
    place, store = _place(spark, path)
    return [child.getPath().getName() for child in store.listStatus(place)] if store.exists(place) else []


def file_times(spark: SparkSession, path: str) -> dict[str, int]:
    """The files in a folder with the store's time of their last change in milliseconds; none if it doesn't exist."""
    place, store = _place(spark, path)
    found = store.listStatus(place) if store.exists(place) else []
    return {child.getPath().getName(): child.getModificationTime() for child in found}


def create_file(spark: SparkSession, path: str) -> None:
    """Create an empty file; fails if it exists."""
    place, store = _place(spark, path)
    store.create(place, False).close()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling code made itself."""
    place, store = _place(spark, path)
    store.delete(place, True)


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one run's tables."""
    return f"{shared_dir(spark)}/farebox/{label}-{uuid.uuid4().hex[:12]}"
