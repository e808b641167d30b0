"""Connected components of a graph given as links, by alternating star operations.

Nodes and links never leave the executors: each round hangs nodes under the
smallest node they can see, and only a count and a checksum reach the driver to
tell whether anything changed. Every round is checkpointed, so lineage stays
short and the joins read plain tables whose hot keys Spark can split.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.session import shared_dir


def star_forest(first: np.ndarray, second: np.ndarray, count: int) -> np.ndarray:
    """Smallest reachable node of each of ``count`` nodes; links go both ways."""
    labels = np.arange(count)
    while len(first):
        lowest = labels.copy()
        np.minimum.at(lowest, first, labels[second])
        np.minimum.at(lowest, second, labels[first])
        lowest = lowest[lowest]
        if (lowest == labels).all():
            break
        labels = lowest
    return labels


def connected_components(links: DataFrame) -> DataFrame:
    """From links (a, b) to (node, root): the smallest node reachable from each node that has a link.

    Links of a node with itself and links with a null end count for nothing; without
    any link the result is empty.
    """
    shared_dir(links.sparkSession)

    def mark(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())

    edges = links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")) \
        .distinct().checkpoint()
    before = mark(edges)
    while before[0]:
        both = edges.union(edges.select("low", "high"))
        lowest = both.groupBy("high").agg(F.least("high", F.min("low")).alias("root")).checkpoint()
        large = both.join(lowest, "high").where("low > high").select(F.col("low").alias("high"), F.col("root").alias("low")) \
            .distinct().checkpoint()
        lowest = large.groupBy("high").agg(F.min("low").alias("root")).checkpoint()
        small = large.join(lowest, "high").where("low != root").select("low", "root")
        edges = small.union(lowest).toDF("high", "low").distinct().checkpoint()
        after = mark(edges)
        if after == before:
            break
        before = after
    return edges.toDF("node", "root").union(edges.select("low", "low").distinct())
