"""Dealing groups of rows into tiles of bounded size for comparison in pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deal_tiles(rows: DataFrame, group: list[str], member: str, part_rows: int) -> DataFrame:
    """Add part, low and high: any two rows of a group meet in exactly one tile (group, low, high).

    A group of up to ``part_rows`` rows is one tile. A larger one is split by a
    hash of ``member`` into parts, and each pair of parts is a tile, so however
    large a group grows, no task holds more than two parts of it. Rows of tile
    (p, q) with p < q are to be compared across the parts only.
    """
    large = rows.groupBy(*group).agg(F.ceil(F.count("*") / part_rows).cast("int").alias("parts")).where("parts > 1")
    return (rows.join(large, group, "left")
            .withColumn("parts", F.coalesce("parts", F.lit(1)))
            .withColumn("part", F.pmod(F.xxhash64(member), "parts").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
            .drop("parts", "other"))
