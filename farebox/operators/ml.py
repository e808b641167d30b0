"""Sampling, standardization, k-means clustering and the fare-distance trend.

Clustering runs on Spark as passes over cached standardized features, with
NumPy in the tasks of each Lloyd step: k-means++ seeding and Lloyd steps for all seeded restarts advance
together, one pass per step, and the cheapest run is iterated to a fixed
point (every row at its nearest centroid, every centroid the mean of its
rows). Rows never move between executors; only per-cluster sums, scalars and
the centroids reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = ["trip_distance", "fare_amount", "trip_duration_minutes"]


def sample_lowest_ids(fact: DataFrame, n: int | None = 5000, key: str = "trip_id",
                      columns: list[str] = FEATURES) -> DataFrame:
    """The ``n`` rows with the smallest ``key`` (text order); all rows when ``n`` is None.

    Spark plans ``orderBy().limit(n)`` as a top-n: each task keeps its own n
    smallest rows and only those are merged, so the cost is one scan.
    """
    rows = fact.select(key, *columns)
    return rows if n is None else rows.orderBy(key).limit(n)


@dataclass
class Scaling:
    """Per-feature mean and population deviation (zero replaced by 1)."""

    means: dict[str, float]
    sds: dict[str, float]

    def z(self, name: str, col: Column | None = None) -> Column:
        c = col if col is not None else F.col(name)
        return (c - F.lit(self.means[name])) / F.lit(self.sds[name])

    def apply(self, df: DataFrame, features: list[str] = FEATURES, prefix: str = "z_") -> DataFrame:
        return df.withColumns({f"{prefix}{f}": self.z(f) for f in features})


def fit_scaling(df: DataFrame, features: list[str] = FEATURES) -> Scaling:
    """Means and population deviations in one aggregate; a zero or undefined deviation becomes 1."""
    stats = df.agg(*[F.avg(f).alias(f"m_{f}") for f in features],
                   *[F.stddev_pop(f).alias(f"s_{f}") for f in features]).first()
    means = {f: float(stats[f"m_{f}"]) if stats[f"m_{f}"] is not None else 0.0 for f in features}
    sds = {}
    for f in features:
        s = stats[f"s_{f}"]
        sds[f] = float(s) if s not in (None, 0.0) and s == s else 1.0
    return Scaling(means, sds)


def nearest_with_distance(z_cols: list[str], centroids: list[list[float]] | list[list[Column]]) -> Column:
    """Struct (d, c) of the nearest centroid ``c`` and its squared distance ``d``.

    ``least`` over (distance, index) structs compares distances first, so an
    exact tie goes to the lower index; the expression grows linearly with k.
    """
    if len(centroids) == 1:
        return F.struct(_sq_dist(z_cols, centroids[0]).alias("d"), F.lit(0).alias("c"))
    return F.least(*[F.struct(_sq_dist(z_cols, p).alias("d"), F.lit(j).alias("c"))
                     for j, p in enumerate(centroids)])


def nearest(z_cols: list[str], centroids: list[list[float]]) -> Column:
    """Index of the nearest centroid by squared distance; an exact tie goes to the lower index."""
    return nearest_with_distance(z_cols, centroids).getField("c").cast("int")


@dataclass
class Clustering:
    centroids: list[list[float]]  # in standardized space, ordered by cluster number
    scaling: Scaling
    cost: float
    z_cols: list[str]

    def assign(self, df: DataFrame, out: str = "cluster") -> DataFrame:
        """Label rows of ``df`` (unscaled features) with the nearest centroid."""
        scaled = self.scaling.apply(df)
        return scaled.withColumn(out, nearest(self.z_cols, self.centroids)).drop(*self.z_cols)


def _sq_dist(z_cols: list[str], point: list[float] | list[Column]) -> Column:
    away = [F.col(c) - (p if isinstance(p, Column) else F.lit(float(p))) for c, p in zip(z_cols, point)]
    return sum((a * a for a in away), F.lit(0.0))


def lloyd_step(scaled: DataFrame, z_cols: list[str], sets: list[list[list[float]]]) \
        -> tuple[list[list[list[float]]], list[float]]:
    """One Lloyd step for several centroid sets at once.

    Every task assigns its rows to the nearest centroid of each set, a batch of rows at
    a time, and returns one row of sums per set and cluster, so that is all that is
    shuffled. An exact tie goes to the lower index. Returns the new centroid sets (an
    empty cluster keeps its centroid) and each set's cost before the update.
    """
    k, names = len(sets[0]), ["cost", "n", *[f"s{i}" for i in range(len(z_cols))]]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        costs, total = np.zeros(len(sets)), np.zeros((len(sets) * k, len(names) - 1))
        for batch in batches:
            values = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(len(z_cols))]
            members = np.empty((len(sets) * k, batch.num_rows))
            for run, points in enumerate(sets):
                away = [sum((v - p) ** 2 for v, p in zip(values, point)) for point in points]
                least = reduce(np.minimum, away)
                free = np.ones(batch.num_rows, dtype=bool)
                for cluster, distance in enumerate(away):
                    members[run * k + cluster] = mine = (distance == least) & free
                    free &= ~mine
                costs[run] += least.sum()
            total += members @ np.column_stack([np.ones(batch.num_rows), *values])
        runs, clusters = np.indices((len(sets), k), dtype="int32")
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (runs.ravel(), clusters.ravel(), costs.repeat(k) / k, *total.T)], ["run", "cluster", *names])

    parts = scaled.select(*z_cols).mapInArrow(sums, "run int, cluster int, " + ", ".join(f"{name} double" for name in names))
    stats = parts.groupBy("run", "cluster").agg(*[F.sum(name).alias(name) for name in names]).collect()
    found = {(r["run"], r["cluster"]): r for r in stats}
    new_sets, costs = [], []
    for r, cents in enumerate(sets):
        new, cost = [], 0.0
        for c, point in enumerate(cents):
            got = found.get((r, c))
            new.append([got[f"s{i}"] / got["n"] for i in range(len(z_cols))] if got and got["n"] else list(point))
            cost += got["cost"] if got else 0.0
        new_sets.append(new)
        costs.append(cost)
    return new_sets, costs


def seed_plus_plus(scaled: DataFrame, z_cols: list[str], k: int, seeds: list[int]) -> list[list[list[float]]]:
    """k-means++ seeding for every seed at once, in ``k`` passes over the data.

    Each pass draws, per seed, one row with probability proportional to its
    squared distance to the centres chosen so far (uniformly for the first),
    using the exponential-key form of weighted sampling: the row with the
    largest log(u) / weight wins, found with ``max_by`` in one aggregate.
    """
    chosen: list[list[list[float]]] = [[] for _ in seeds]
    point = F.array(*[F.col(c) for c in z_cols])
    for step in range(k):
        keys = {}
        for r, seed in enumerate(seeds):
            u = F.rand(seed * 1009 + step)
            if not chosen[r]:
                keys[f"__k{r}"] = u
            else:
                w = F.least(*[_sq_dist(z_cols, p) for p in chosen[r]]) if len(chosen[r]) > 1 \
                    else _sq_dist(z_cols, chosen[r][0])
                keys[f"__k{r}"] = F.when(w > 0, F.log(u) / w)
        keyed = scaled.select(point.alias("__p"), *[v.alias(n) for n, v in keys.items()])
        row = keyed.agg(*[F.max_by("__p", F.col(f"__k{r}")).alias(f"p{r}") for r in range(len(seeds))]).first()
        for r in range(len(seeds)):
            drawn = row[f"p{r}"]
            chosen[r].append([float(v) for v in drawn] if drawn is not None else list(chosen[r][-1]))
    return chosen


def _moved(old: list[list[float]], new: list[list[float]]) -> float:
    """The largest change of any centroid coordinate, in standard deviations."""
    return max(abs(a - b) for p, q in zip(old, new) for a, b in zip(p, q))


def _by_distance(cents: list[list[float]]) -> list[list[float]]:
    """Clusters in ascending order of mean (standardized) distance, which orders the unscaled means too."""
    return [cents[j] for j in sorted(range(len(cents)), key=lambda j: (cents[j][0], j))]


def kmeans(df: DataFrame, k: int = 4, seeds: list[int] | None = None, features: list[str] = FEATURES,
           scaling: Scaling | None = None, tolerance: float = 1e-7, max_steps: int = 1000) -> Clustering:
    """Best of seeded k-means runs on standardized features, clusters numbered by ascending mean distance.

    All seeded runs advance together: k-means++ seeding for every seed takes
    ``k`` passes, and each Lloyd step for every run is one more pass, so ten
    restarts cost about as many jobs as one. A run ends when a step moves none
    of its centroids by more than ``tolerance`` standard deviations, which does
    not depend on the order in which partial sums meet. Every run is taken to
    its end, and the one with the lowest cost wins. A run that has not ended
    after ``max_steps`` raises an error instead of returning a half-way result.

    ``df`` is read by every pass, so give it as a stored or checkpointed table. What
    fits in memory is kept there, and the rest, or what a lost executor held, is read again.
    """
    seeds = seeds if seeds is not None else list(range(42, 52))
    usable = df.where(F.greatest(*[F.col(f).isNull() | F.isnan(f) for f in features]) == F.lit(False))
    scaling = scaling or fit_scaling(usable, features)
    z_cols = [f"z_{f}" for f in features]
    scaled = scaling.apply(usable, features).select(*z_cols)
    scaled = scaled.persist(StorageLevel.MEMORY_ONLY)
    try:
        sets = seed_plus_plus(scaled, z_cols, k, seeds)
        costs = [float("inf")] * len(sets)
        active, steps = list(range(len(sets))), 0
        while active:
            if steps == max_steps:
                raise RuntimeError(f"k-means runs {active} still move after {max_steps} steps")
            steps += 1
            moved, step_costs = lloyd_step(scaled, z_cols, [sets[r] for r in active])
            going = []
            for r, new, cost in zip(active, moved, step_costs):
                costs[r] = cost
                if _moved(sets[r], new) > tolerance:
                    going.append(r)
                sets[r] = new
            active = going
        best = min(range(len(sets)), key=lambda r: (costs[r], r))
        centroids, cost = _by_distance(sets[best]), costs[best]
    finally:
        scaled.unpersist()
    return Clustering(centroids, scaling, cost, z_cols)


def trend(df: DataFrame, y: str = "fare_amount", x: str = "trip_distance", distinct_points: bool = False) -> DataFrame:
    """Least-squares line of ``y`` on ``x``: n, slope, intercept, r2 (null without two distinct x)."""
    pts = df.select(x, y).where(F.col(x).isNotNull() & F.col(y).isNotNull())
    if distinct_points:
        pts = pts.distinct()
    agg = pts.agg(F.count(F.lit(1)).alias("n"), F.covar_pop(y, x).alias("cxy"), F.var_pop(x).alias("vx"),
                  F.var_pop(y).alias("vy"), F.avg(x).alias("mx"), F.avg(y).alias("my"))
    ok = F.col("vx") > 0
    slope = F.try_divide(F.col("cxy"), F.col("vx"))
    return agg.select(
        F.col("n").cast("long").alias("n"),
        F.when(ok, slope).alias("slope"),
        F.when(ok, F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when(ok, F.try_divide(F.col("cxy") * F.col("cxy"), F.col("vx") * F.col("vy"))).alias("r2"),
    )
