"""Text probabilities by a hierarchical Pitman-Yor model of words after words, and of their spelling.

A word is a customer in the restaurant of the word before it. Each new table there
sends a customer to the restaurant of all words, the parent of every context. The dish
of each new table of that one is spelled by further restaurants: each context of three
symbols is one, whose parent is the context of the last two, shared by all contexts that
end so, and so on up to the restaurant without context. Seatings are sampled sweep by
sweep, each given the totals of the one before, and probabilities are averaged over the
sweeps after the first.

Preceding words share 65,536 restaurants by a hash, so a common word has nearly its own
and what a restaurant holds in all fits on every executor. Counts of words in their
contexts stay on the executors, dealt into buckets by word: however common a word is, it
has at most one row per restaurant there. Only totals of restaurants and the counts of
sequences of four symbols, at most 64 to the fourth power, reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.bpe import pack_bytes, pack_numbers, unpack_bytes, unpack_numbers, word_blocks
from farebox.session import shared_dir

DISCOUNT, STRENGTH = 0.5, 1.0  # of the spelling restaurants
CONTEXT_BITS = 16  # of the number of a preceding word's restaurant


def text_words(text: str) -> list[bytes]:
    """Words between ASCII white space with A-Z in lower case, and an empty one for the text's end."""
    return [*text.encode().lower().split(), b""]


def seat(customers: np.ndarray, opening: np.ndarray, discount: float, random: np.random.Generator) -> np.ndarray:
    """Sampled number of tables for each dish with so many customers.

    ``opening`` weighs a new table for the dish against the seats taken. A dish's
    customers arrive in parties of up to a sixteenth of those seated, so the
    number of steps grows with the logarithm of the counts.
    """
    tables = (customers > 0).astype(np.int64)
    seated = tables.copy()
    waiting = np.flatnonzero(customers > seated)
    while len(waiting):
        party = np.minimum(customers[waiting] - seated[waiting], np.maximum(1, seated[waiting] // 16))
        weight = opening[waiting]
        tables[waiting] += random.binomial(party, weight / (weight + seated[waiting] - discount * tables[waiting]))
        seated[waiting] += party
        waiting = waiting[customers[waiting] > seated[waiting]]
    return tables


def _symbols() -> tuple[np.ndarray, np.ndarray]:
    """Each byte's symbol, from 0 to 63, and how many bytes share it.

    The space, the letters a-z and the commonest leading byte of accented letters
    have their own; digits, other ASCII characters and other leading bytes share
    one each, and the 64 continuation bytes share 32.
    """
    symbols = np.full(256, 28)
    symbols[32] = 0
    symbols[97:123] = np.arange(1, 27)
    symbols[48:58] = 27
    symbols[128:192] = 32 + np.arange(64) % 32
    symbols[192:] = 30
    symbols[0xC3] = 29
    return symbols, np.bincount(symbols, minlength=64)[symbols]


SYMBOLS, SHARED_BY = _symbols()
BITS, CONTEXT = 6, 3


@dataclass
class Level:
    """Restaurants of all contexts of one length."""

    codes: np.ndarray  # sorted sequences of a context and the symbol after it
    added: np.ndarray  # what each adds to the parent's probability
    contexts: np.ndarray  # sorted contexts
    fallback: np.ndarray  # weight of the parent's probability in each; 1 in contexts never seen

    def probability(self, codes: np.ndarray, parent: np.ndarray) -> np.ndarray:
        def found(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, otherwise: float) -> np.ndarray:
            place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            return np.where(keys[place] == wanted, values[place], otherwise)

        return found(self.contexts, self.fallback, codes >> BITS, 1.0) * parent + found(self.codes, self.added, codes, 0.0)


@dataclass
class Spelling:
    """Symbol probabilities after up to three symbols; each level's parent has a context shorter by the first."""

    levels: list[Level]

    @classmethod
    def sampled(cls, codes: np.ndarray, customers: np.ndarray, random: np.random.Generator) -> Spelling:
        """Seat the customers of all levels; a level's tables are its parent's customers."""
        if not len(codes):
            return cls([])
        keys = [np.unique(codes & (1 << BITS * (k + 1)) - 1) for k in range(CONTEXT + 1)]
        up = [np.searchsorted(keys[k - 1], keys[k] & (1 << BITS * k) - 1) for k in range(1, CONTEXT + 1)]
        tables = [np.ones(len(k), np.int64) for k in keys]
        for _ in range(3):
            levels, before = [], np.full(1 << BITS, 1 / (1 << BITS))[keys[0]]
            for k, own in enumerate(keys):
                count = customers if k == CONTEXT else np.bincount(up[k], tables[k + 1], len(own)).astype(np.int64)
                contexts, context = np.unique(own >> BITS, return_inverse=True)
                opening = (STRENGTH + DISCOUNT * np.bincount(context, tables[k])[context]) * before
                tables[k] = seat(count, opening, DISCOUNT, random)
                total = STRENGTH + np.bincount(context, count)
                fallback = (STRENGTH + DISCOUNT * np.bincount(context, tables[k])) / total
                added = (count - DISCOUNT * tables[k]) / total[context]
                levels.append(Level(own, added, contexts, fallback))
                if k < CONTEXT:
                    before = (added + fallback[context] * before)[up[k]]
        return cls(levels)

    def probabilities(self, words: list[bytes]) -> np.ndarray:
        codes, word, shared = word_codes(words)
        codes, place = np.unique(codes, return_inverse=True)
        found = np.full(len(codes), 1 / (1 << BITS))
        for k, level in enumerate(self.levels):
            found = level.probability(codes & (1 << BITS * (k + 1)) - 1, found)
        return np.exp(np.bincount(word, np.log(found)[place] - shared, len(words)))


def word_codes(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each byte of the words, and the space that ends each: its symbol with the three before it as one
    number, its word, and the logarithm of how many bytes share the symbol."""
    pad = b" " * CONTEXT
    data = np.frombuffer(pad + pad.join(words) + b" ", np.uint8)
    symbols = SYMBOLS[data]
    codes = sum(symbols[k:len(data) - CONTEXT + k] << BITS * (CONTEXT - k) for k in range(CONTEXT + 1))
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    word = np.repeat(np.arange(len(words)), lengths)
    at = np.arange(len(word)) + (CONTEXT - 1) * word  # the other spaces between words only fill contexts
    return codes[at], word, np.log(SHARED_BY[data[CONTEXT:][at]])


@dataclass
class Bucket:
    """Words of one bucket and how often each follows which contexts in the training texts."""

    number: int
    words: list[bytes]
    codes: np.ndarray  # sorted; a word's place here and the context it follows, as one number
    counts: np.ndarray

    @property
    def word(self) -> np.ndarray:
        return self.codes >> CONTEXT_BITS

    @property
    def context(self) -> np.ndarray:
        return self.codes & (1 << CONTEXT_BITS) - 1

    @classmethod
    def read(cls, row: dict) -> Bucket:
        word = np.repeat(np.arange(row["n_words"]), unpack_numbers(row["sizes"]))
        return cls(row["bucket"], unpack_bytes(row["words"]), word << CONTEXT_BITS | unpack_numbers(row["contexts"]),
                   unpack_numbers(row["counts"]).astype(np.int64))


@dataclass
class Sweep:
    """A seating of all words: sampled again from its seed wherever a bucket's tables are needed."""

    seed: int
    given: Spelling  # the spelling, tables of words and tables of contexts that the seating was sampled from
    given_tables: int
    given_contexts: np.ndarray
    tables: int = 0
    contexts: np.ndarray | None = None
    spelling: Spelling | None = None  # sampled from this seating's tables
    known: float = 0.0  # what the spelling gives to all training words together


@dataclass
class WordModel:
    tokens: int
    distinct: int
    discount: float  # of the restaurant of all words
    context_discount: float
    customers: np.ndarray  # of each context
    sweeps: list[Sweep]

    def seated(self, sweep: Sweep, bucket: Bucket) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tables of each word in each context, and each word's customers and tables among all words."""
        random = np.random.default_rng([sweep.seed, bucket.number])
        word, size = bucket.word, len(bucket.words)
        opening = (STRENGTH + self.discount * sweep.given_tables) * sweep.given.probabilities(bucket.words)
        least = np.maximum(np.bincount(word, minlength=size) - self.discount, 0)  # a customer from each context
        parent = (least + opening) / (STRENGTH + sweep.given_contexts.sum())
        weight = STRENGTH + self.context_discount * sweep.given_contexts[bucket.context]
        inner = seat(bucket.counts, weight * parent[word], self.context_discount, random)
        customers = np.bincount(word, inner, size).astype(np.int64)
        return inner, customers, seat(customers, opening, self.discount, random)

    def scorer(self, bucket: Bucket) -> tuple[np.ndarray, Callable[[np.ndarray], np.ndarray]]:
        """What spelling adds to the log10 of each word's probability, and a function for log10 of words in contexts.

        That function takes codes as a bucket has them. All words unknown from training are one
        event; spelling tells how likely the word is among them.
        """
        known = np.bincount(bucket.word, minlength=len(bucket.words)) > 0
        parts, one, each = [], 0.0, np.zeros(len(known))
        for sweep in self.sweeps:
            inner, customers, tables = self.seated(sweep, bucket)
            new, spelled = STRENGTH + self.discount * sweep.tables, sweep.spelling.probabilities(bucket.words)
            other = max(1e-12, 1 - sweep.known)
            among_all = (customers - self.discount * tables + new * np.where(known, spelled, other)) / (STRENGTH + sweep.contexts.sum())
            total = STRENGTH + self.customers
            parts.append(((bucket.counts - self.context_discount * inner) / total[bucket.context],
                          (STRENGTH + self.context_discount * sweep.contexts) / total, among_all))
            one, each = one + new * other, each + new * spelled

        def score(codes: np.ndarray) -> np.ndarray:
            place = np.minimum(np.searchsorted(bucket.codes, codes), max(0, len(bucket.codes) - 1))
            seen = bucket.codes[place] == codes if len(bucket.codes) else np.zeros(len(codes), bool)
            found = np.zeros(len(codes))
            for added, fallback, among_all in parts:
                found += fallback[codes & (1 << CONTEXT_BITS) - 1] * among_all[codes >> CONTEXT_BITS]
                found[seen] += added[place[seen]]
            return np.log10(found / len(parts))

        return np.where(known, 0.0, np.minimum(0.0, np.log10(each / one))), score


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size says, one range after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _block_codes(row: dict, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A block's distinct codes (a word's slot and the context it follows), each token's place among them,
    and where each slot's codes start and how many they are. A text's first word follows the end of another."""
    hashes = np.fromiter(map(crc32, words), np.int64, len(words)) >> 32 - CONTEXT_BITS
    places = unpack_numbers(row["places"]).astype(np.int64)
    before = np.concatenate([[crc32(b"") >> 32 - CONTEXT_BITS], hashes[places[:-1]]])[:len(places)]
    codes, token = np.unique(places << CONTEXT_BITS | before, return_inverse=True)
    sizes = np.bincount(codes >> CONTEXT_BITS, minlength=len(words))
    return codes, token, np.cumsum(sizes) - sizes, sizes


def contexts_by_bucket(blocks: DataFrame, buckets: int) -> DataFrame:
    """The blocks' words dealt by word, each with the contexts it follows and how often in learning documents."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words = unpack_bytes(row["words"])
                codes, token, starts, sizes = _block_codes(row, words)
                counts = np.bincount(token[np.repeat(np.array(row["learns"], bool), row["counts"])], minlength=len(codes))
                bucket = np.fromiter(map(crc32, words), np.int64, len(words)) % buckets
                order = np.argsort(bucket, kind="stable")
                present, first = np.unique(bucket[order], return_index=True)
                found = {c: [] for c in ("slots", "words", "sizes", "contexts", "counts")}
                for slots in np.split(order, first[1:]):
                    own = _ranges(starts[slots], sizes[slots])
                    found["slots"].append(pack_numbers(slots))
                    found["words"].append(pack_bytes([words[i] for i in slots.tolist()]))
                    found["sizes"].append(pack_numbers(sizes[slots]))
                    found["contexts"].append(pack_numbers(codes[own] & (1 << CONTEXT_BITS) - 1))
                    found["counts"].append(pack_numbers(counts[own]))
                yield pa.RecordBatch.from_pydict({"bucket": pa.array(present, pa.int32()), "block": pa.array([row["block"]] * len(present), pa.int64())}
                                                 | {c: pa.array(v, pa.binary()) for c, v in found.items()})

    return blocks.mapInArrow(deal, "bucket int, block long, slots binary, words binary, sizes binary, contexts binary, counts binary") \
        .repartition("bucket").sortWithinPartitions("bucket")


def _bucket_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per bucket with each of its words once and its counts in all blocks."""

    def added(codes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        every, place = np.unique(np.concatenate(codes), return_inverse=True)
        return [every], [np.bincount(place, np.concatenate(counts), len(every)).astype(np.int64)]

    def row(bucket: int, places: dict[bytes, int], codes: list[np.ndarray], counts: list[np.ndarray]) -> pa.RecordBatch:
        (codes,), (counts,) = added(codes, counts)
        sizes = np.bincount(codes >> CONTEXT_BITS, minlength=len(places))
        return pa.RecordBatch.from_pydict({
            "bucket": pa.array([bucket], pa.int32()), "n_words": pa.array([len(places)], pa.int64()),
            "words": pa.array([pack_bytes(list(places))], pa.binary()), "sizes": pa.array([pack_numbers(sizes)], pa.binary()),
            "contexts": pa.array([pack_numbers(codes & (1 << CONTEXT_BITS) - 1)], pa.binary()),
            "counts": pa.array([pack_numbers(counts)], pa.binary()), "tokens": [int(counts.sum())],
            **{name: [int((of == n).sum())] for name, of, n in (
                ("once", sizes, 1), ("twice", sizes, 2), ("pairs_once", counts, 1), ("pairs_twice", counts, 2))},
            "distinct": [int((sizes > 0).sum())]})

    bucket, places, codes, counts, waiting = None, {}, [], [], 0
    for batch in batches:
        for r in batch.to_pylist():
            if r["bucket"] != bucket:
                if places:
                    yield row(bucket, places, codes, counts)
                bucket, places, codes, counts, waiting = r["bucket"], {}, [], [], 0
            slots = np.fromiter((places.setdefault(w, len(places)) for w in unpack_bytes(r["words"])), np.int64)
            found, often = np.repeat(slots, unpack_numbers(r["sizes"])) << CONTEXT_BITS | unpack_numbers(r["contexts"]), unpack_numbers(r["counts"])
            codes.append(found[often > 0])
            counts.append(often[often > 0])
            waiting += len(codes[-1])
            if waiting > max(1 << 20, len(codes[0])):
                (codes, counts), waiting = added(codes, counts), 0
    if places:
        yield row(bucket, places, codes, counts)


VOCABULARY = ("bucket int, n_words long, words binary, sizes binary, contexts binary, counts binary, tokens long, "
              "once long, twice long, pairs_once long, pairs_twice long, distinct long")


def _sums(vocabulary: DataFrame, values: Callable[[Bucket], dict[str, np.ndarray]], size: int) -> dict[str, np.ndarray]:
    """Sums over all buckets of arrays with ``size`` numbers, added up within each task first."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                for name, found in values(Bucket.read(row)).items():
                    totals[name] = totals.get(name, 0) + found
        for name, found in totals.items():
            at = np.flatnonzero(found)
            yield pa.RecordBatch.from_pydict({"name": [name] * len(at), "at": at, "total": found[at].astype(np.float64)})

    rows = vocabulary.mapInArrow(add, "name string, at long, total double").groupBy("name", "at").agg(F.sum("total").alias("total")).toPandas()
    return {name: np.bincount(part["at"], part["total"], size) for name, part in rows.groupby("name")}


def learn_words(vocabulary: DataFrame, sweeps: int = 3) -> WordModel:
    """Sample ``sweeps`` seatings of the vocabulary's words and keep all but the first."""
    tokens, distinct, *few = (x or 0 for x in vocabulary.agg(*[
        F.sum(c) for c in ("tokens", "distinct", "once", "twice", "pairs_once", "pairs_twice")]).first())
    discount, inner = (min(0.95, max(0.05, once / max(1, once + 2 * twice))) for once, twice in (few[:2], few[2:]))
    contexts, nothing = 1 << CONTEXT_BITS, np.zeros(1 << CONTEXT_BITS)
    start = _sums(vocabulary, lambda b: {"customers": np.bincount(b.context, b.counts, contexts),
                                         "tables": np.bincount(b.context, minlength=contexts)}, contexts)
    model = WordModel(tokens, distinct, discount, inner, start.get("customers", nothing), [])
    spelling, tables, seated = Spelling([]), distinct, start.get("tables", nothing)
    for number in range(sweeps):
        sweep = Sweep(number, spelling, tables, seated)

        def spelled(batches: Iterator[pa.RecordBatch], sweep: Sweep = sweep) -> Iterator[pa.RecordBatch]:
            in_contexts = np.zeros(contexts)
            for batch in batches:
                for row in batch.to_pylist():
                    bucket = Bucket.read(row)
                    inner, _, outer = model.seated(sweep, bucket)
                    in_contexts += np.bincount(bucket.context, inner, contexts)
                    codes, word, _ = word_codes(bucket.words)
                    present, place = np.unique(codes, return_inverse=True)
                    totals = np.bincount(place, outer[word], len(present)).astype(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(np.append(present, -1)), pa.array(np.append(totals, outer.sum()))],
                                                     ["code", "tables"])
            used = np.flatnonzero(in_contexts)
            yield pa.RecordBatch.from_arrays([pa.array(-2 - used), pa.array(in_contexts[used].astype(np.int64))], ["code", "tables"])

        found = vocabulary.mapInArrow(spelled, "code long, tables long") \
            .groupBy("code").agg(F.sum("tables").alias("tables")).where("tables > 0").toPandas().sort_values("code")
        codes, totals = found["code"].to_numpy(np.int64), found["tables"].to_numpy(np.int64)
        tables, seated = int(totals[codes == -1].sum()), np.bincount(-2 - codes[codes < -1], totals[codes < -1], contexts)
        spelling = Spelling.sampled(codes[codes >= 0], totals[codes >= 0], np.random.default_rng([number, 1]))
        sweep.tables, sweep.contexts, sweep.spelling = tables, seated, spelling
        if number or sweeps == 1:
            mass = _sums(vocabulary, lambda b, spelling=spelling: {"known": np.array([
                spelling.probabilities(b.words)[np.unique(b.word)].sum()])}, 1)
            sweep.known = float(mass["known"][0]) if mass else 0.0
            model.sweeps.append(sweep)
    return model


def score_texts(documents: DataFrame, learns: Column, key: str = "doc_id") -> DataFrame:
    """Score every whole text by a model learned from the documents where ``learns`` is true.

    Returns the key, n_tokens (words and the end), n_known (those that occur in
    training texts), train_tokens, base_score (smoothed word frequencies) and
    score, both log10 of the text's probability where all words unknown from
    training are one event. In spelled_score each of those must be spelled, which
    makes it the better measure against gibberish. Null and empty texts are an end
    alone; repeated and null keys keep their rows. Keys have to be whole numbers.
    """
    spark = documents.sparkSession
    shared_dir(spark)
    rows = documents.select(F.col(key).cast("long").alias("key"), F.coalesce(learns, F.lit(False)).alias("learns"), "text")
    blocks = word_blocks(rows, text_words)
    # the table's partitions grow with it, and so do the buckets; what one holds doesn't
    buckets = max(2 * int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * rows.rdd.getNumPartitions())
    dealt = contexts_by_bucket(blocks, buckets)
    vocabulary = dealt.mapInArrow(_bucket_totals, VOCABULARY).checkpoint()
    model = learn_words(vocabulary)
    smooth = np.log10(model.tokens + 0.1 * (model.distinct + 1))

    def judge(uses: pa.Table, known: pa.Table) -> pa.Table:
        bucket = Bucket.read(known.to_pylist()[0])
        place = dict(zip(bucket.words, range(len(bucket.words)), strict=True))
        often = np.bincount(bucket.word, bucket.counts, len(place))
        spelled, score = model.scorer(bucket)
        of_word = np.stack([often > 0, np.log10(often + 0.1) - smooth, spelled], axis=1)
        scores, pairs = [], []
        for words, sizes, contexts in zip(uses["words"], uses["sizes"], uses["contexts"], strict=True):
            own = np.array(list(map(place.__getitem__, unpack_bytes(words.as_py()))))
            scores.append(of_word[own].tobytes())
            codes = np.repeat(own, unpack_numbers(sizes.as_py())) << CONTEXT_BITS | unpack_numbers(contexts.as_py())
            pairs.append(score(codes).astype(np.float32).tobytes())
        return pa.table({"block": uses["block"], "slots": uses["slots"], "scores": pa.array(scores, pa.binary()),
                         "in_context": pa.array(pairs, pa.binary())})

    judged = dealt.groupBy("bucket").cogroup(vocabulary.groupBy("bucket")).applyInArrow(
        judge, "block long, slots binary, scores binary, in_context binary")

    def add_up(texts: pa.Table, words: pa.Table) -> pa.Table:
        row = texts.to_pylist()[0]  # a block is one row
        codes, token, starts, sizes = _block_codes(row, unpack_bytes(row["words"]))
        scores, in_context = np.empty((len(sizes), 3)), np.empty(len(codes))
        for slots, of_word, of_pair in zip(words["slots"], words["scores"], words["in_context"], strict=True):
            own = unpack_numbers(slots.as_py())
            scores[own] = np.frombuffer(of_word.as_py()).reshape(-1, 3)
            in_context[_ranges(starts[own], sizes[own])] = np.frombuffer(of_pair.as_py(), np.float32)
        counts = np.array(row["counts"])
        first = np.cumsum(counts) - counts
        known, base, spelled = (np.add.reduceat(of[codes >> CONTEXT_BITS][token], first) for of in scores.T)
        score = np.add.reduceat(in_context[token], first)
        return pa.table({
            "key": pa.array(row["keys"], pa.int64()), "n_tokens": pa.array(counts, pa.int64()),
            "n_known": pa.array(known.astype(np.int64)), "base_score": base, "score": score, "spelled_score": score + spelled})

    scored = blocks.groupBy("block").cogroup(judged.groupBy("block")).applyInArrow(
        add_up, "key long, n_tokens long, n_known long, base_score double, score double, spelled_score double")
    return scored.select(F.col("key").alias(key), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
                         "base_score", "score", "spelled_score")
