"""A manifest of a dataset that proves each row's place in it: Merkle trees with witnesses.

Each source has a tree over its rows, and one more tree joins the sources' roots into
the dataset's root. A row's witness lists the digests beside its path, so anyone who
holds the row, its witness and the root can check the row without the rest of the data.

Trees grow by appending. Nodes come in order; a run of siblings that is full becomes a
node of the next level, and the witnesses of everything below it are extended by the
siblings. A task does this for one block of consecutive rows, which is a whole subtree.
The blocks' roots are then appended in the same way, level of blocks by level of blocks,
so no task or driver ever holds more than one block, however large a source is.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.session import new_run_dir


def row_digest(*columns: str) -> Column:
    """SHA-256 of a row's values as text, each after its length in bytes; a null is written as ``-``."""
    texts = [F.col(f"`{c}`").cast("string") for c in columns]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                                     for t in texts]).cast("binary"), 256))


def joined_digest(digests: list[bytes]) -> bytes:
    """SHA-256 of digests written in hexadecimal, one after the other."""
    return sha256("".join([d.hex() for d in digests]).encode()).digest()


class Subtree:
    """A tree that takes its leaves one by one and keeps a witness for each.

    A witness holds, level by level, the numbers of siblings to the left and to the right
    as one byte each, then those siblings' digests of 32 bytes.
    """

    def __init__(self, arity: int):
        self.arity, self.witnesses = arity, []
        self.open = [[]]  # by level: the run not yet full, as (digest, first leaf, leaf after the last)

    def append(self, digest: bytes) -> None:
        self.witnesses.append([])
        self._add(0, (digest, len(self.witnesses) - 1, len(self.witnesses)))

    def _add(self, level: int, node: tuple[bytes, int, int]) -> None:
        if level == len(self.open):
            self.open.append([])
        self.open[level].append(node)
        if len(self.open[level]) == self.arity:
            self._close(level)

    def _close(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        digests = [digest for digest, _, _ in run]
        for i, (_, first, end) in enumerate(run):
            step = bytes([i, len(run) - 1 - i]) + b"".join(digests[:i] + digests[i + 1:])
            for leaf in range(first, end):
                self.witnesses[leaf].append(step)
        self._add(level + 1, (joined_digest(digests), run[0][1], run[-1][2]))

    def finish(self, levels: int | None = None) -> bytes:
        """The root at height ``levels``, or where a single node is left if that is None."""
        level = 0
        while level < levels if levels is not None else len(self.open) > level + 1 or len(self.open[level]) > 1:
            if level < len(self.open) and self.open[level]:
                self._close(level)
            level += 1
        return self.open[level][0][0]


def fold_witness(leaf: bytes, witness: bytes) -> bytes:
    """The root that a leaf and its witness lead to."""
    at = 0
    while at < len(witness):
        left, right = witness[at], witness[at + 1]
        ends = range(at + 2, at + 2 + 32 * (left + right), 32)
        beside = [witness[i:i + 32] for i in ends]
        leaf = joined_digest([*beside[:left], leaf, *beside[left:]])
        at += 2 + 32 * (left + right)
    return leaf


def witness_digests(witness: bytes) -> list[bytes]:
    """The digests in a witness, from the leaf's siblings to those below the root, left to right."""
    at, found = 0, []
    while at < len(witness):
        end = at + 2 + 32 * (witness[at] + witness[at + 1])
        found += [witness[i:i + 32] for i in range(at + 2, end, 32)]
        at = end
    return found


def _stored(rows: DataFrame) -> DataFrame:
    path = f"{new_run_dir(rows.sparkSession, 'manifest')}/nodes"
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def number_nodes(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place`` (from 0) in the order of ``order`` within each ``tree``, and ``size``, the tree's nodes.

    The rows are sorted across all tasks and stored; what a task holds of a tree is
    counted, and the counts before it give where its part starts.
    """
    placed = _stored(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                     .withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.spark_partition_id()))
    parts = placed.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("held"))
    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("tree", "part", (F.coalesce(F.sum("held").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                          F.sum("held").over(Window.partitionBy("tree")).alias("size"))
    return placed.join(starts, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def grow_blocks(nodes: DataFrame, arity: int, levels: int) -> DataFrame:
    """Add to nodes of (tree, place, size, digest) their ``block``, ``witness`` within it and the block's ``top``."""
    most = arity ** levels
    rows = nodes.withColumn("block", F.floor(F.col("place") / most))
    schema = T.StructType([*rows.schema, T.StructField("witness", T.BinaryType()), T.StructField("top", T.BinaryType())])

    def grow(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        tree = Subtree(arity)
        for digest in block.column("digest").to_pylist():
            tree.append(digest)
        top = tree.finish(levels if block.column("size")[0].as_py() > most else None)
        return block.append_column("witness", pa.array(map(b"".join, tree.witnesses), pa.binary())) \
            .append_column("top", pa.array([top] * len(block), pa.binary()))

    return rows.groupBy("tree", "block").applyInArrow(grow, schema)


def grow_trees(nodes: DataFrame, arity: int, levels: int) -> tuple[list[DataFrame], DataFrame]:
    """All levels of blocks over numbered nodes, and (tree, place = 0, top) with each tree's root."""
    grown = [_stored(grow_blocks(nodes, arity, levels))]
    while True:
        tops = grown[-1].groupBy("tree", "block").agg(F.first("top").alias("digest"), F.first("size").alias("size")) \
            .select("tree", F.col("block").alias("place"), F.ceil(F.col("size") / arity ** levels).alias("size"), "digest")
        if tops.where("size > 1").isEmpty():
            return grown, tops.select("tree", "place", F.col("digest").alias("subroot"))
        grown.append(_stored(grow_blocks(tops, arity, levels)))


def extend_witnesses(grown: list[DataFrame], above: DataFrame, found: list[str]) -> DataFrame:
    """Nodes of the lowest level with their witnesses extended by those ``above`` their blocks, and the columns ``found`` there."""
    for nodes in reversed(grown):
        upper = above.select("tree", F.col("place").alias("block"), F.col("witness").alias("upper"), *found)
        above = nodes.join(upper, ["tree", "block"]).withColumn("witness", F.concat("witness", "upper"))
    return above


def build_manifest(rows: DataFrame, group: str = "source", key: str = "doc_id", leaf: str = "leaf",
                   arity: int = 3, levels: int = 7) -> DataFrame:
    """Rows with their ``leaf`` digest (binary), plus ``subroot``, ``root`` and ``witness``, all binary.

    The rows of a ``group`` are the leaves of a tree in ascending order of ``key``; the trees'
    roots, in order of ``group`` by bytes, are the leaves of the last one. Every ``arity``
    consecutive nodes have a common parent, and so has what is left over, until one node remains.
    A block holds ``arity ** levels`` rows. Null groups form a tree that comes first, and null keys
    come first in theirs; rows with equal keys follow their digests, so repeated rows are leaves
    each. No rows give no rows. Columns named ``subroot``, ``root`` or ``witness`` are replaced.
    """
    added = ("subroot", "root", "witness")
    others = [c for c in rows.columns if c.lower() not in added]
    # a letter before the name keeps a null group apart from one named by empty text
    tree = F.coalesce(F.concat(F.lit("s"), F.col(f"`{group}`").cast("string")), F.lit(""))
    leaves = _stored(rows.select(tree.alias("tree"), F.col(f"`{key}`").alias("key"), F.col(f"`{leaf}`").alias("digest"),
                                 F.struct(*[F.col(f"`{c}`") for c in others]).alias("row")))
    grown, subroots = grow_trees(number_nodes(leaves, ["key", "digest"]), arity, levels)
    # the last tree's leaves are the trees themselves
    last = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("subroot").alias("digest"))
    top, roots = grow_trees(number_nodes(last, ["name"]), arity, levels)
    whole = roots.select("tree", "place", F.lit(b"").alias("witness"), F.col("subroot").alias("root"))
    above = extend_witnesses(top, whole, ["root"]).select(
        F.col("name").alias("tree"), F.lit(0).alias("place"), "witness", F.col("digest").alias("subroot"), "root")
    placed = extend_witnesses(grown, above, ["subroot", "root"])
    return placed.select(*[F.col("row")[c].alias(c) for c in others], *added)


def folded_root(leaf: Column, witness: Column) -> Column:
    """The root that a leaf digest and a witness lead to: the manifest's, if the row is unchanged. Null for null."""

    @F.arrow_udf(T.BinaryType())
    def fold(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for leaves, witnesses in batches:
            yield pa.array([None if d is None or w is None else fold_witness(d, w)
                            for d, w in zip(leaves.to_pylist(), witnesses.to_pylist(), strict=True)], pa.binary())

    return fold(leaf, witness)


def witness_digest(witness: Column) -> Column:
    """One digest for all digests in a witness; null for null."""

    @F.arrow_udf(T.BinaryType())
    def digest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([None if w is None else joined_digest(witness_digests(w)) for w in batch.to_pylist()], pa.binary())

    return digest(witness)
