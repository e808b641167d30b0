"""Best-fit packing of tokenized documents into sequences of a fixed length.

All pieces are packed together by best-fit decreasing, where a segment tree over the
remaining capacities finds the tightest open sequences in logarithmic time. Only lengths
matter for that, so the plan is made on how often each length occurs, for whole runs of
equal pieces and equal sequences at once, and then dealt out to the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.bpe import text_ids
from farebox.session import new_run_dir


class OpenSequences:
    """Open sequences by remaining capacity, as ranges (first, number), in a segment tree that counts the ranges."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.ranges: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def add(self, remaining: int, first: int, number: int) -> None:
        if remaining and number:
            self.ranges[remaining].append((first, number))
            self._change(remaining, 1)

    def take_tightest(self, length: int) -> tuple[int, int, int] | None:
        """Remove and return (remaining capacity, first, number) of the fullest sequences that still have room."""
        node = self.leaves + length
        while not self.counts[node]:
            while node & 1:  # a right child: nothing more to its right below this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.counts[2 * node] else 2 * node + 1
        remaining = node - self.leaves
        self._change(remaining, -1)
        return remaining, *self.ranges[remaining].pop()

    def _change(self, remaining: int, by: int) -> None:
        node = self.leaves + remaining
        while node:
            self.counts[node] += by
            node >>= 1


def best_fit(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go, for ``counts`` of pieces by length; longer ones are placed first.

    Rows are (length, piece, each, sequence, offset): from the numbered ``piece`` of that length
    on, every sequence from ``sequence`` on takes ``each`` pieces, the first at ``offset``. The tightest
    sequence stays the tightest until it is full, so it takes as many equal pieces as it can.
    """
    plan, opened, tree = [], 0, OpenSequences(capacity)
    for length in sorted(counts, reverse=True):
        piece, end = 0, counts[length]
        while piece < end:
            found = tree.take_tightest(length)
            if found is None:
                found = capacity, opened, -(-(end - piece) // (capacity // length))
                opened += found[2]
            remaining, first, number = found
            each = remaining // length
            full = min(number, (end - piece) // each)
            rest = end - piece - full * each if full < number else 0
            plan.append((length, piece, each, first, capacity - remaining))
            piece += full * each + rest
            tree.add(remaining - each * length, first, full)
            if rest:
                tree.add(remaining - rest * length, first + full, 1)
            tree.add(remaining, first + full + (rest > 0), number - full - (rest > 0))
    return np.array(plan, np.int64).reshape(-1, 5)


def token_pieces(documents: DataFrame, ranks: bytes, capacity: int = 1024, end_id: int = 2,
                 key: str = "doc_id") -> DataFrame:
    """Each document's ids and a closing ``end_id``, cut into pieces only where it exceeds ``capacity``.

    Returns key, piece (from 0), start, length and ids (little-endian unsigned
    32-bit binary). All pieces but the first have full length. A null or empty
    text is the closing id alone.
    """
    end = end_id.to_bytes(4, "little")
    fields = [("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())]

    @F.arrow_udf("array<struct<piece: int, start: long, length: long, ids: binary>>")
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            counts, columns = [], [[], [], [], []]
            for text in texts:
                ids = text_ids(ranks, text.as_py()) + end
                total = len(ids) // 4
                first = total % capacity or capacity
                starts = [0, *range(first, total, capacity)]
                ends = [*starts[1:], total]
                counts.append(len(starts))
                columns[0] += range(len(starts))
                columns[1] += starts
                columns[2] += [b - a for a, b in zip(starts, ends, strict=True)]
                columns[3] += [ids[4 * a:4 * b] for a, b in zip(starts, ends, strict=True)]
            pieces = pa.StructArray.from_arrays(
                [pa.array(c, kind) for c, (_, kind) in zip(columns, fields, strict=True)], [name for name, _ in fields])
            yield pa.ListArray.from_arrays(pa.array(np.cumsum([0, *counts]), pa.int32()), pieces)

    return documents.select(key, F.explode(cut(F.col("text"))).alias("cut")).select(key, "cut.*")


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add sequence_id and offset to rows with a ``length`` from 1 to ``capacity``.

    Pieces of a sequence lie side by side from offset 0, and there are as many sequences as
    best-fit decreasing over all pieces needs. Columns named ``sequence_id`` or ``offset`` are
    replaced. No rows give no rows. The plan's size depends on ``capacity``, not on the rows.
    """
    spark, stored = pieces.sparkSession, f"{new_run_dir(pieces.sparkSession, 'pieces')}/pieces"
    others = [c for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    # sorted by length, so a task's pieces of one length have consecutive numbers, and stored, so they keep them
    pieces.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"), "length").sortWithinPartitions("length") \
        .withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.spark_partition_id()).write.parquet(stored)
    numbered = spark.read.parquet(stored)
    held = numbered.groupBy("length", "part").agg(F.min("at").alias("first"), F.count("*").alias("held")).checkpoint()
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = held.select("length", "part", (F.coalesce(F.sum("held").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    counts = {row["length"]: row["n"] for row in held.groupBy("length").agg(F.sum("held").alias("n")).collect()}
    plan = best_fit(counts, capacity)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    keys = (plan[:, 0] << 48) + plan[:, 1]

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for lengths, numbers in batches:
            length, number = lengths.to_numpy(zero_copy_only=False).astype(np.int64), numbers.to_numpy(zero_copy_only=False)
            _, piece, each, first, offset = plan[np.searchsorted(keys, (length << 48) + number, side="right") - 1].T
            yield pa.StructArray.from_arrays([pa.array(first + (number - piece) // each), pa.array(offset + (number - piece) % each * length)],
                                             ["sequence_id", "offset"])

    placed = numbered.join(starts, ["length", "part"]).withColumn("place", place(F.col("length"), F.col("at") + F.col("shift")))
    return placed.select(*[F.col("row")[c].alias(c) for c in others], "place.*")
