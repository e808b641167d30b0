"""Byte-level BPE: whole corpora encoded word by distinct word, and decoding.

Texts are split into pre-tokens and gathered in blocks. A block lists each of
its distinct pre-tokens once and keeps the text as positions in that list. The
lists are shuffled by word, so that every distinct word meets in one place and
is encoded once; its ids go back to each block, which puts them in the words'
positions. A frequent word is one entry per block, however often it occurs, so
no word makes a hot partition.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same splits in the standard library's faster dialect. They agree on Latin texts
# without the characters that the last pattern finds.
_FAST = re.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+""")
_EXACT = regex.compile(PATTERN)
_UNSURE = re.compile("[\x1c-\x1f\xb2\xb3\xb9\xbc-\xbe]|[^\x00-ɏ]")


def pre_tokens(text: str) -> list[str]:
    return (_EXACT if _UNSURE.search(text) else _FAST).findall(text)


def read_ranks(path: str) -> bytes:
    """A rank file's content; under a megabyte, so tasks get it with their code."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=4)
def token_ranks(ranks: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}


@lru_cache(maxsize=4)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=token_ranks(ranks), special_tokens={})


def text_ids(ranks: bytes, text: str | None) -> bytes:
    """A whole text's ids as little-endian unsigned 32-bit bytes; none for a null text."""
    return encoding(ranks).encode_to_numpy(text or "").astype("<u4", copy=False).tobytes()


@lru_cache(maxsize=4)
def token_lengths(ranks: bytes) -> np.ndarray:
    lengths = np.zeros(max(token_ranks(ranks).values()) + 1, np.int64)
    for token, rank in token_ranks(ranks).items():
        lengths[rank] = len(token)
    return lengths


def encode_words(ranks: bytes, words: list[bytes]) -> dict[bytes, bytes]:
    """Each pre-token's ids as little-endian unsigned 32-bit bytes.

    Latin words with a leading space split the same way side by side, so they are
    encoded in one call; the tokens' lengths tell where each word's ids end.
    """
    plain = [w for w in words if w[0] == 32 and max(w) < 0xC9 and w[1:].decode().isalpha()]
    ids = encoding(ranks).encode_to_numpy(b"".join(plain).decode())
    token_ends = np.cumsum(token_lengths(ranks)[ids])
    ends = 4 * (np.searchsorted(token_ends, np.cumsum([len(w) for w in plain], dtype=np.int64)) + 1)
    joined = ids.astype("<u4", copy=False).tobytes()
    found = {w: joined[start:end] for w, start, end in zip(plain, [0, *ends.tolist()], ends.tolist(), strict=False)}
    return found | {w: text_ids(ranks, w.decode()) for w in words if w not in found}


class _Slots(dict):
    """Numbers words in the order in which they first occur."""

    def __missing__(self, word: str) -> int:
        found = self[word] = len(self)
        return found


def _shrink(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def _restore(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)


def pack_numbers(values: np.ndarray) -> bytes:
    """Unsigned numbers, one byte plane after the other: the high planes all but vanish when compressed."""
    return _shrink(np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes())


def unpack_numbers(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(_restore(data), np.uint8).reshape(4, -1).T).view("<u4").ravel()


def pack_bytes(parts: list[bytes]) -> bytes:
    lengths = pack_numbers(np.fromiter(map(len, parts), np.int64, len(parts)))
    return len(lengths).to_bytes(8, "little") + lengths + _shrink(b"".join(parts))


def unpack_bytes(data: bytes) -> list[bytes]:
    at = 8 + int.from_bytes(data[:8], "little")
    ends = np.cumsum(unpack_numbers(data[8:at]), dtype=np.int64).tolist()
    joined = _restore(data[at:])
    return [joined[start:end] for start, end in zip([0, *ends], ends, strict=False)]


def word_blocks(rows: DataFrame, split: Callable[[str], list], block_tokens: int = 2_000_000) -> DataFrame:
    """Documents (key long, learns boolean, text) gathered in blocks that list each distinct word once.

    ``split`` gives a text's words as bytes or text. A block has the documents' keys, flags and
    numbers of words, the packed words, and each text's words as packed places in that list.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        keys, flags, counts, slots, words, size = [], [], [], [], _Slots(), 0

        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({
                "block": pa.array([number], pa.int64()), "keys": pa.array([keys], pa.list_(pa.int64())),
                "learns": pa.array([flags], pa.list_(pa.bool_())), "counts": pa.array([counts], pa.list_(pa.int32())),
                "places": pa.array([pack_numbers(np.concatenate([*slots, np.empty(0, np.uint32)]))], pa.binary()),
                "words": pa.array([pack_bytes([w.encode() if isinstance(w, str) else w for w in words])], pa.binary())})

        for batch in batches:
            for key, learns, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), strict=True):
                found = split(text.as_py() or "")
                keys.append(key)
                flags.append(learns)
                counts.append(len(found))
                slots.append(np.fromiter(map(words.__getitem__, found), np.uint32, len(found)))
                size += len(found)
                if size >= block_tokens:
                    yield block()
                    number += 1
                    keys, flags, counts, slots, words, size = [], [], [], [], _Slots(), 0
        if keys:
            yield block()

    return rows.select("key", "learns", "text").mapInArrow(
        pack, "block long, keys array<long>, learns array<boolean>, counts array<int>, places binary, words binary",
    ).repartition("block")


def words_by_bucket(blocks: DataFrame) -> DataFrame:
    """The blocks' word lists dealt by word: every distinct word is in one bucket, whatever its block.

    Rows are (bucket, block, slots, words, counts), the last being how often each
    word occurs in the block's documents that are flagged as learning.
    """
    buckets = 2 * int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words = np.array(unpack_bytes(row["words"]), object)
                # equal words get equal buckets in every process, unlike Python's own hash
                bucket = np.fromiter(map(crc32, words), np.int64, len(words)) % buckets
                learns = np.repeat(np.array(row["learns"], bool), row["counts"])
                counts = np.bincount(unpack_numbers(row["places"])[learns], minlength=len(words))
                order = np.argsort(bucket, kind="stable")
                present, first = np.unique(bucket[order], return_index=True)
                parts = np.split(order, first[1:]) if len(order) else []
                yield pa.RecordBatch.from_pydict({
                    "bucket": pa.array(present, pa.int32()), "block": pa.array([row["block"]] * len(parts), pa.int64()),
                    "slots": pa.array([pack_numbers(p) for p in parts], pa.binary()),
                    "words": pa.array([pack_bytes(words[p].tolist()) for p in parts], pa.binary()),
                    "counts": pa.array([pack_numbers(counts[p]) for p in parts], pa.binary())})

    return blocks.mapInArrow(deal, "bucket int, block long, slots binary, words binary, counts binary") \
        .repartition("bucket").sortWithinPartitions("bucket")


def encode_corpus(documents: DataFrame, ranks: bytes, key: str = "doc_id", block_tokens: int = 2_000_000,
                  decoded: bool = False) -> DataFrame:
    """Each document's ``key`` and its ``ids`` as little-endian unsigned 32-bit binary, without special tokens.

    Null and empty texts get empty ids; repeated and null keys keep their rows. Keys have to
    be whole numbers. With ``decoded`` there is also a column of that name with the bytes that
    the ids stand for, made by the same Python process, so a core never needs two.
    """
    rows = documents.select(F.col(key).cast("long").alias("key"), F.lit(False).alias("learns"), "text")
    blocks = word_blocks(rows, pre_tokens, block_tokens)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, known = None, {}
        for batch in batches:
            found = []
            for now, packed in zip(batch.column(0).to_pylist(), batch.column(3), strict=True):
                if now != bucket:  # rows come bucket by bucket, and no word is in two
                    bucket, known = now, {}
                words = unpack_bytes(packed.as_py())
                known |= encode_words(ranks, [w for w in words if w not in known])
                found.append(pack_bytes(list(map(known.__getitem__, words))))
            yield pa.RecordBatch.from_arrays([batch.column(1), batch.column(2), pa.array(found, pa.binary())],
                                             ["block", "slots", "ids"])

    encoded = words_by_bucket(blocks).mapInArrow(encode, "block long, slots binary, ids binary")

    def assemble(texts: pa.Table, words: pa.Table) -> pa.Table:
        ids: dict[int, bytes] = {}
        for slots, found in zip(words.column("slots"), words.column("ids"), strict=True):
            ids.update(zip(unpack_numbers(slots.as_py()).tolist(), unpack_bytes(found.as_py()), strict=True))
        keys, joined = [], []
        for row in texts.to_pylist():
            places = unpack_numbers(row["places"])
            ends = np.cumsum(row["counts"]).tolist()
            keys += row["keys"]
            joined += [b"".join(map(ids.__getitem__, places[start:end].tolist()))
                       for start, end in zip([0, *ends], ends, strict=False)]
        found = {key: pa.array(keys, pa.int64()), "ids": pa.array(joined, pa.binary())}
        if decoded:
            found["decoded"] = pa.array((token_bytes(ranks, x) for x in joined), pa.binary())
        return pa.table(found)

    return blocks.groupBy("block").cogroup(encoded.groupBy("block")).applyInArrow(
        assemble, f"`{key}` long, ids binary" + ", decoded binary" * decoded)


@lru_cache(maxsize=4)
def token_table(ranks: bytes) -> dict[int, bytes]:
    return {rank: token for token, rank in token_ranks(ranks).items()}


def token_bytes(ranks: bytes, ids: bytes) -> bytes:
    """What a text's ids (little-endian unsigned 32-bit) stand for, by the token-byte table."""
    return b"".join(map(token_table(ranks).__getitem__, np.frombuffer(ids, "<u4").tolist()))


def decode_ids(ranks: bytes, ids: Column) -> Column:
    """The bytes that ids (little-endian unsigned 32-bit binary) stand for; null for null."""

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([None if x is None else token_bytes(ranks, x) for x in batch.to_pylist()], pa.binary())

    return decode(ids)
