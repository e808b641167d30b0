"""SimHash near-duplicates by an index over byte positions.

Two 64-bit fingerprints that differ in at most three bits share at least five of
their eight bytes in place. The bytes fall into two halves of four, so five
shared ones always include three in one half: an index over the eight choices of
three bytes within a half misses no pair. For each pair that meets in the index
the shared positional bytes are tallied, pairs below the guaranteed minimum are
dropped, and the rest are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.components import connected_components, star_forest
from farebox.llm.tiles import deal_tiles
from farebox.session import shared_dir

POSITIONS = [[4 * half + p for p in chosen] for half in (0, 1) for chosen in combinations(range(4), 3)]


def text_fingerprint(text: str | None, words: int, block: int = 1 << 16) -> int:
    """Majority of the XXH64 hashes of a whole text's word shingles, as a signed 64-bit number.

    A-Z are lower-cased and ASCII white space separates words. Fewer words than
    a shingle are one shingle; a text without words has fingerprint 0.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    shingles = zip(*(found[k:] for k in range(words)), strict=False) if len(found) >= words else iter([found])
    ones, total = np.zeros(64, np.int64), max(1, len(found) - words + 1)
    join, digest = b" ".join, xxhash.xxh64_intdigest
    for start in range(0, total, block):
        hashes = np.fromiter((digest(join(s), 42) for s, _ in zip(shingles, range(min(block, total - start)), strict=False)),
                             "<u8", min(block, total - start))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, words: int = 3) -> Column:
    @F.arrow_udf("long")
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([text_fingerprint(t.as_py(), words) for t in texts], pa.int64())

    return compute.asNondeterministic()(text)


def linked_pairs(prints: np.ndarray, parts: np.ndarray, across: bool, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs in a tile that differ in at most ``distance`` bits."""
    left = parts == parts.min() if across else slice(None)
    right = ~left if across else slice(None)
    places = np.arange(len(prints))
    differ = prints[left, None] ^ prints[None, right]
    shared = sum(((differ >> np.uint64(8 * p)) & np.uint64(255)) == 0 for p in range(8))
    first, second = np.nonzero(shared >= 8 - distance)
    close = np.bitwise_count(differ[first, second]) <= distance
    first, second = places[left][first[close]], places[right][second[close]]
    return (first, second) if across else (first[first < second], second[first < second])


def fingerprint_links(prints: DataFrame, distance: int = 3, part_rows: int = 1024) -> DataFrame:
    """Links (a, b) that connect all distinct values of ``fingerprint`` within ``distance`` bits of each other.

    Each tile yields a link from every linked value to the smallest it reaches
    there, not all pairs, so a large group gives as many links as members.
    """
    if not 0 <= distance <= 3:
        raise ValueError("the index finds all pairs up to a distance of 3 bits")
    masks = F.array(*[F.struct(F.lit(k).alias("choice"), F.lit(
        int(np.uint64(sum(255 << 8 * p for p in chosen)).astype(np.int64))).alias("mask")) for k, chosen in enumerate(POSITIONS)])
    postings = prints.select("fingerprint", F.explode(masks).alias("m")).select(
        "fingerprint", "m.choice", F.col("fingerprint").bitwiseAND(F.col("m.mask")).alias("shared"))
    tiles = deal_tiles(postings, ["choice", "shared"], "fingerprint", part_rows)
    keys = ["choice", "shared", "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            rest = table if rest is None else pa.concat_tables([rest, table])
            starts = _tile_starts(rest, keys)
            yield from _compare_tiles(rest.slice(0, starts[-1]), starts[:-1], distance)
            rest = rest.slice(starts[-1]).combine_chunks()
        if rest is not None:
            yield from _compare_tiles(rest, np.array([0]), distance)

    return tiles.select(*keys, "part", "fingerprint").repartition(*keys).sortWithinPartitions(*keys) \
        .mapInArrow(compare, "a long, b long")


def _tile_starts(rows: pa.Table, keys: list[str]) -> np.ndarray:
    """Where each tile of sorted rows starts."""
    new = np.zeros(len(rows), bool)
    new[:1] = True
    for key in keys:
        values = rows.column(key).to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def _compare_tiles(rows: pa.Table, starts: np.ndarray, distance: int) -> Iterator[pa.RecordBatch]:
    prints = rows.column("fingerprint").to_numpy().view(np.uint64)
    parts, across = rows.column("part").to_numpy(), rows.column("low").to_numpy() != rows.column("high").to_numpy()
    ends, found = np.append(starts[1:], len(rows)), []
    for start, end in zip(starts[ends - starts > 1].tolist(), ends[ends - starts > 1].tolist(), strict=True):
        tile = prints[start:end]
        if across[start] and parts[start:end].min() == parts[start:end].max():
            continue
        root = star_forest(*linked_pairs(tile, parts[start:end], across[start], distance), len(tile))
        linked = np.flatnonzero(root != np.arange(len(tile)))
        found.append(np.stack([tile[linked], tile[root[linked]]]))
    if found:
        links = np.concatenate(found, axis=1).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(links[0]), pa.array(links[1])], ["a", "b"])


def near_duplicates(documents: DataFrame, words: int = 3, distance: int = 3, key: str = "doc_id") -> DataFrame:
    """Each document's key, ``fingerprint`` (64-bit number) and ``component_id``.

    The component is the smallest key reachable over links of at most
    ``distance`` differing bits. Texts without words (null ones too) share
    fingerprint 0 and are linked like any others. Null keys keep their rows and
    never name a component unless all its keys are null.
    """
    shared_dir(documents.sparkSession)
    prints = documents.select(key, fingerprint(F.col("text"), words).alias("fingerprint")).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min(key).alias("smallest"))
    roots = connected_components(fingerprint_links(distinct, distance))
    rooted = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "smallest", F.coalesce("root", "fingerprint").alias("root")).checkpoint()
    named = rooted.groupBy("root").agg(F.min("smallest").alias("component_id"))
    classes = rooted.join(named, "root").select("fingerprint", "component_id").checkpoint()
    return prints.join(classes, "fingerprint").select(key, "fingerprint", "component_id")
