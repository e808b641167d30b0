"""Near-duplicate embeddings and exact nearest neighbours by inner product."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.components import connected_components, star_forest
from farebox.session import shared_dir


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor zero and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; the largest component goes first, so extreme values don't overflow."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _matrix(column: pa.Array | pd.Series) -> np.ndarray:
    if isinstance(column, pd.Series):
        return np.stack(column.to_numpy()).astype(np.float64)
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def train_cells(sample: np.ndarray, cells: int, steps: int = 8, seed: int = 7) -> np.ndarray:
    """Centres of spherical k-means: each step moves a centre to the direction of its members' sum."""
    units = unit_rows(sample)
    random = np.random.default_rng(seed)
    centres = units[random.choice(len(units), min(cells, len(units)), replace=False)]
    for _ in range(steps):
        nearest = np.concatenate([(units[i:i + 4096] @ centres.T).argmax(axis=1) for i in range(0, len(units), 4096)])
        order = np.argsort(nearest, kind="stable")
        present, first = np.unique(nearest[order], return_index=True)
        sums = np.add.reduceat(units[order], first)
        size = np.linalg.norm(sums, axis=1)
        centres[present[size > 1e-9]] = sums[size > 1e-9] / size[size > 1e-9, None]
    return centres.astype(np.float32)


def _gaps(centres: np.ndarray, near: np.ndarray, own: np.ndarray) -> np.ndarray:
    """How far vectors with cosines ``near`` to all centres lie from the planes between their own cell and each other."""
    apart = np.sqrt(np.maximum(1e-12, 2 - 2 * centres[own] @ centres.T))
    return (np.take_along_axis(near, own[:, None], 1) - near) / apart


def cell_reach(centres: np.ndarray, sample: np.ndarray, least: float, recall: float, pairs: int = 20_000,
               seed: int = 11) -> float:
    """How close to a cell's border a vector must lie to be compared with the vectors behind it.

    Two unit vectors on different sides of a plane have a cosine below ``least`` if one is
    farther than sqrt(1 - least ** 2) from it. That reach loses nothing and is used for a
    ``recall`` of 1. In many dimensions hardly any pair needs it, so otherwise pairs are
    made at a cosine of exactly ``least``, the hardest case: sampled vectors, each moved
    towards another one. The reach is the smallest at which the wanted share of them meets.
    """
    exact = (1 - least ** 2) ** 0.5 if 0 < least < 1 else float(least <= 0)
    if recall >= 1 or not 0 < least < 1 or len(sample) < 2 or len(centres) < 2:
        return exact
    centres, units, random = unit_rows(centres.astype(np.float64)), unit_rows(sample), np.random.default_rng(seed)
    needed = []
    for _ in range(-(-pairs // 1000)):
        first, towards = units[random.integers(len(units), size=(2, 1000))]
        aside = towards - (towards * first).sum(axis=1, keepdims=True) * first
        length = np.linalg.norm(aside, axis=1)
        first, aside = first[length > 1e-6], aside[length > 1e-6] / length[length > 1e-6, None]
        both = np.stack([first, least * first + exact * aside]) @ centres.T
        own = both.argmax(axis=2)
        order, rows = own.argmin(axis=0), np.arange(len(first))  # the one in the earlier cell visits the other's
        needed.append(_gaps(centres, both[order, rows], own[order, rows])[rows, own[1 - order, rows]])
    needed = np.concatenate(needed)
    return min(exact, float(np.quantile(needed, recall))) if len(needed) else exact


def cells_in_reach(centres: np.ndarray, vector: Column, reach: float) -> Column:
    """A vector's own cell, the one with the nearest centre, then all later cells whose border is within ``reach``."""
    centres = unit_rows(centres.astype(np.float64))

    @F.arrow_udf("array<int>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            counts, cells = [np.zeros(1, np.int64)], [np.empty(0, np.int64)]
            for start in range(0, len(batch), 1024):
                near = unit_rows(_matrix(batch[start:start + 1024])) @ centres.T
                own = near.argmax(axis=1)
                visited = (np.arange(len(centres)) > own[:, None]) & (_gaps(centres, near, own) <= reach + 1e-6)
                np.put_along_axis(visited, own[:, None], True, 1)  # the first one, as all others come later
                counts.append(visited.sum(axis=1))
                cells.append(np.nonzero(visited)[1])
            yield pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)), pa.int32()),
                                           pa.array(np.concatenate(cells), pa.int32()))

    return find(vector)


def deal_cells(rows: DataFrame, part_rows: int) -> DataFrame:
    """Add part, low and high: each of a cell's own vectors meets every other one there in exactly one tile.

    A cell's own vectors and its guests are split by a hash into parts of about
    ``part_rows``. Two parts are a tile unless both are guests, who meet elsewhere.
    """
    sizes = rows.groupBy("cell").agg(F.ceil(F.count_if("owned") / part_rows).cast("int").alias("own"),
                                     F.ceil(F.count_if(~F.col("owned")) / part_rows).cast("int").alias("guests"))
    spread = F.xxhash64("id")
    return rows.join(F.broadcast(sizes.where("own > 0")), "cell") \
        .withColumn("part", F.when(F.col("owned"), F.pmod(spread, "own"))
                    .otherwise(F.col("own") + F.pmod(spread, F.greatest("guests", F.lit(1)))).cast("int")) \
        .withColumn("other", F.explode(F.sequence(
            F.lit(0), F.col("own") + F.when(F.col("owned"), F.col("guests")).otherwise(0) - 1))) \
        .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other")) \
        .select("id", "vector", "copies", "cell", "part", "low", "high")


def similar_in_tile(tile: pa.Table, least: float) -> pa.Table:
    """For every vector of one tile with a link: how many links count here, and the smallest vector it reaches."""
    tile = tile.sort_by([("part", "ascending"), ("id", "ascending")]).combine_chunks()
    units, copies = unit_rows(_matrix(tile["vector"].combine_chunks())), tile["copies"].to_numpy()
    count, low = len(tile), tile["low"][0].as_py()
    across = low != tile["high"][0].as_py()
    split = int((tile["part"].to_numpy() == low).sum()) if across else count
    links, root = np.zeros(count), np.arange(count)
    step = max(1, (1 << 20) // count)  # bounds the memory however many vectors are similar
    for start in range(0, split, step):
        to = split if across else start
        first, second = np.nonzero(units[start:min(start + step, split)] @ units[to:].T >= least)
        first, second = first + start, second + to
        if not across:
            first, second = first[first < second], second[first < second]
        if len(first):
            links += np.bincount(first, copies[second], count) + np.bincount(second, copies[first], count)
            root = star_forest(np.append(np.arange(count), first), np.append(root, second), count)
    ids, told = tile["id"].to_numpy(), links > 0
    return pa.table({"id": ids[told], "links": links[told].astype(np.int64), "other": ids[root[told]]})


def near_duplicate_vectors(embeddings: DataFrame, least: float = 0.9, key: str = "vec_id", vector: str = "embedding",
                           recall: float = 0.99, cell_rows: int = 1024, most_cells: int = 4096,
                           part_rows: int = 8192) -> DataFrame:
    """Each vector's number of links (cosine >= ``least``), its component's smallest key, and whether it is kept.

    Spherical k-means, fitted to at most about 16 vectors a cell, gives cells. Each
    vector is compared with those of its own cell and of every other cell whose border
    is near. How near is chosen so that at least a share of ``recall`` of the pairs whose
    cosine is just ``least`` meet (see ``cell_reach``); more similar pairs are found more
    surely, and equal vectors always. A ``recall`` of 1 misses no pair, but in many
    dimensions it compares almost all of them. No pair below ``least`` is ever linked.
    Equal vectors are compared once and counted as often as they occur. Null,
    zero and non-finite vectors have no links and are kept; vectors of different
    lengths are never linked.
    """
    shared_dir(embeddings.sparkSession)
    rows = embeddings.select(F.col(key).alias("key"), F.when(usable(F.col(vector)), F.col(vector)).alias("vector"))
    distinct = rows.where("vector is not null").groupBy("vector").agg(F.min("key").alias("id"), F.count("*").alias("copies")) \
        .checkpoint()
    found = None
    for size, count in distinct.groupBy(F.size("vector").alias("size")).count().orderBy("size").collect():
        same = distinct.where(F.size("vector") == size)
        cells = max(1, min(most_cells, count // cell_rows))
        sample = same.sample(min(1.0, 16 * cells / count + 0.01), 5).limit(32 * cells + 100).select("vector").toPandas()
        known = _matrix(sample["vector"]) if len(sample) else np.ones((1, size))
        centres = train_cells(known, cells)
        reach = cell_reach(centres, known, least, recall)
        dealt = same.select("id", "vector", "copies", F.posexplode(cells_in_reach(centres, F.col("vector"), reach))
                            .alias("place", "cell")).withColumn("owned", F.col("place") == 0)
        links = deal_cells(dealt, part_rows).groupBy("cell", "low", "high").applyInArrow(
            lambda tile: similar_in_tile(tile, least), "id long, links long, other long")
        found = links if found is None else found.union(links)
    if found is None:
        return rows.select(F.col("key").alias(key), F.lit(0).cast("long").alias("n_links"),
                           F.col("key").alias("component_id"), F.lit(True).alias("kept"))
    found = found.checkpoint()
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    classes = distinct.join(counts, "id", "left").join(roots, F.col("id") == F.col("node"), "left").select(
        F.col("vector").alias("same"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        F.coalesce("root", "id").alias("root")).checkpoint()
    component = F.coalesce("root", "key")
    return rows.join(classes, F.col("vector") == F.col("same"), "left").select(
        F.col("key").alias(key), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("key") == component, F.lit(True)).alias("kept"))


def quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whole numbers from -127 to 127 and each row's scale; half a scale bounds a component's error."""
    scale = np.abs(vectors).max(axis=1) / 127
    return np.rint(vectors / scale[:, None]).astype(np.int8), scale


class NearestRows:
    """The ``most`` rows of largest inner product for each of a block of queries, kept while rows stream past."""

    def __init__(self, queries: np.ndarray, ids: np.ndarray, most: int) -> None:
        self.queries, self.ids, self.most = queries, ids, most
        small, self.scale = quantised(queries)
        # products of small whole numbers are exact in floating point; up to 1,040 components single precision is enough
        self.small = small.astype(np.float32 if queries.shape[1] <= 1040 else np.float64)
        self.reach = self.scale * np.abs(self.small).sum(axis=1, dtype=np.float64)
        self.query, self.row, self.score = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        self.floor = np.full(len(queries), -np.inf)  # the worst of a query's best rows, once it has enough

    def add(self, rows: np.ndarray, ids: np.ndarray) -> None:
        """Products of 8-bit copies, with a strict bound on their error, tell which rows need an exact one."""
        small, scale = quantised(rows)
        rough = (self.small @ small.T.astype(self.small.dtype)).astype(np.float64) * self.scale[:, None] * scale
        error = (self.scale[:, None] / 2 * np.abs(rows).sum(axis=1) + self.reach[:, None] * scale / 2) * (1 + 1e-9)
        own = self.ids[:, None] == ids
        rough[own], error[own] = -np.inf, 0
        bound = self.floor
        if len(rows) > self.most:
            bound = np.maximum(bound, np.partition(rough - error, -self.most, axis=1)[:, -self.most])
        query, row = np.nonzero((rough + error >= bound[:, None]) & ~own)
        score = np.einsum("ij,ij->i", self.queries[query], rows[row])
        query, row, score = np.append(self.query, query), np.append(self.row, ids[row]), np.append(self.score, score)
        order = np.lexsort((row, -score, query))
        query, row, score = query[order], row[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        last = rank == self.most - 1
        self.floor[query[last]] = score[last]
        self.query, self.row, self.score = query[rank < self.most], row[rank < self.most], score[rank < self.most]


def search_tiles(batches: Iterator[pa.RecordBatch], most: int, step: int = 1024) -> Iterator[pa.RecordBatch]:
    """Best rows of each tile's queries. Rows come tile by tile, each tile's queries first.

    Only a tile's queries and ``step`` other rows are in memory at a time.
    """
    tile, asking, ids, best = None, [], [], None

    def found() -> Iterator[pa.RecordBatch]:
        if best is not None and len(best.query):
            yield pa.RecordBatch.from_pydict({"query_id": best.ids[best.query], "id": best.row, "score": best.score})

    for batch in batches:
        marks = np.stack([batch[name].to_numpy(zero_copy_only=False).astype(np.int64)
                          for name in ("size", "block", "query_block", "asks")])
        starts = np.flatnonzero(np.append(True, (marks[:, 1:] != marks[:, :-1]).any(axis=0)))
        for start, end in zip(starts, np.append(starts[1:], len(batch)), strict=True):
            *place, asks = marks[:, start].tolist()
            if place != tile:
                yield from found()
                tile, asking, ids, best = place, [], [], None
            part = batch.slice(start, end - start)
            keys = part["id"].to_numpy()
            if asks:
                asking.append(_matrix(part["vector"]))
                ids.append(keys)
            elif asking:
                best = best or NearestRows(np.concatenate(asking), np.concatenate(ids), most)
                for at in range(0, len(part), step):
                    best.add(_matrix(part["vector"].slice(at, step)), keys[at:at + step])
    yield from found()


def merge_best(batches: Iterator[pd.DataFrame], most: int) -> Iterator[pd.DataFrame]:
    """Ranks of each query's best rows by a heap; rows come query by query."""
    asked, heap = None, []

    def ranked() -> list[tuple]:
        return [(asked, rank, -row, score) for rank, (score, row) in enumerate(sorted(heap, reverse=True), 1)]

    names = ["query_id", "rank", "id", "score"]
    for batch in batches:
        done = []
        for query, row, score in zip(batch["query_id"].tolist(), batch["id"].tolist(), batch["score"].tolist(), strict=True):
            if query != asked:
                done += ranked()
                asked, heap = query, []
            if len(heap) < most:
                heapq.heappush(heap, (score, -row))
            elif (score, -row) > heap[0]:
                heapq.heapreplace(heap, (score, -row))
        yield pd.DataFrame(done, columns=names)
    yield pd.DataFrame(ranked(), columns=names)


def nearest_neighbours(embeddings: DataFrame, is_query: Column, most: int = 20, key: str = "vec_id",
                       vector: str = "embedding", query_rows: int = 8192, blocks: int = 32) -> DataFrame:
    """Each query's ``most`` rows of largest inner product: query_id, rank, key and score.

    Queries are dealt into blocks of about ``query_rows`` and all rows into ``blocks``
    blocks; each pair of blocks is a tile. A tile multiplies 8-bit copies of its vectors,
    whose rounding error has a strict bound, drops every pair that cannot be among the
    best, and computes the others in double precision, so no neighbour is lost. It
    streams its rows past its queries and passes on ``most`` rows a query, however many
    rows it has; heaps merge the tiles' findings. Ties go to the smaller key. Null, zero
    and non-finite vectors take no part, and only vectors of equal length are compared.
    """
    rows = embeddings.where(usable(F.col(vector)) & F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), F.size(vector).alias("size"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"))
    query_blocks = max(1, -(-rows.where("is_query").count() // query_rows))
    spread = F.xxhash64("id")
    candidates = rows.select("id", "vector", "size", F.lit(False).alias("asks"), F.pmod(spread, F.lit(blocks)).alias("block"),
                             F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("query_block"))
    queries = rows.where("is_query").select(
        "id", "vector", "size", F.lit(True).alias("asks"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"),
        F.pmod(spread, F.lit(query_blocks)).cast("int").alias("query_block"))
    tile = ["size", "block", "query_block"]
    found = candidates.unionByName(queries).repartition(*tile).sortWithinPartitions(*tile, F.desc("asks")).mapInArrow(
        lambda batches: search_tiles(batches, most), "query_id long, id long, score double")
    return found.repartition("query_id").sortWithinPartitions("query_id").mapInPandas(
        lambda batches: merge_best(batches, most), "query_id long, rank int, id long, score double").withColumnRenamed("id", key)
