"""Toxicity scores by a factorization machine over hashed terms.

Each distinct term of a text is a hashed feature with a weight and a short
factor vector. The score adds the weights and, for every pair of terms, the
product of their factors, so a pair such as an insult beside a group's name can
count for more than its parts. The model keeps only the terms that recur in its
bounded training sample; it travels to the tasks as a few megabytes at most.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.sampling import collected, labelled_documents

HASH_BITS = 24
#: ASCII letters in lower case; every other ASCII character but digits becomes a space.
TERM_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


@dataclass
class FactorizationMachine:
    terms: np.ndarray  # sorted hashes of the terms it knows
    intercept: float
    weights: np.ndarray  # one per term, and a last zero for unknown terms
    factors: np.ndarray  # (k, terms + 1)

    def logits(self, columns: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
        """Log odds of ``count`` texts; term ``columns[i]`` occurs in text ``rows[i]``."""
        total = np.bincount(rows, self.weights[columns], count) + self.intercept
        for factor in self.factors:
            value = factor[columns]
            total += 0.5 * (np.bincount(rows, value, count) ** 2 - np.bincount(rows, value ** 2, count))
        return total


def text_terms(text: str | None) -> list[int]:
    """Hashes of the distinct terms of a whole text."""
    found = set((text or "").encode().translate(TERM_BYTES).split())
    return [crc32(term) >> (32 - HASH_BITS) for term in found]


def hashed_terms(texts: pa.Array) -> pa.Array:
    """The distinct hashed terms of each text."""
    return pa.array([text_terms(t.as_py()) for t in texts], pa.list_(pa.int32()))


def train(terms: list[np.ndarray], labels: np.ndarray, base_rate: float, factors: int = 4, epochs: int = 30,
          penalty: float = 1e-3, rare: float = 30.0, seed: int = 3) -> FactorizationMachine:
    """Fit weights and factors by Adam over small batches.

    Every term that occurs in two texts or more takes part, since one that is harmless
    alone may matter in pairs. The penalty grows for terms in fewer than ``rare`` texts,
    which keeps the weights of words small that only happen to lie in toxic ones.
    Without both labels in the sample, the model is the constant ``base_rate``.
    """
    prior = float(np.log((base_rate + 1e-6) / (1 - base_rate + 1e-6)))
    constant = FactorizationMachine(np.empty(0, np.int64), prior, np.zeros(1), np.zeros((factors, 1)))
    share = float(labels.mean()) if len(labels) else 0.0
    if not 0 < share < 1:
        return constant
    rows = np.repeat(np.arange(len(terms)), [len(t) for t in terms])
    known, columns, documents = np.unique(np.concatenate(terms), return_inverse=True, return_counts=True)
    useful = documents > 1
    kept = useful[columns]
    rows, columns = rows[kept], (np.cumsum(useful) - 1)[columns[kept]]
    known = known[useful]
    if not len(known):
        return constant
    shrink = penalty * np.maximum(1, rare / documents[useful])
    starts = np.searchsorted(rows, np.arange(len(terms) + 1))
    random = np.random.default_rng(seed)
    # the first row holds the weights, the others the factors
    value = random.standard_normal((factors + 1, len(known))) * 0.02
    value[0] = 0
    bias, mean, square, step = 0.0, np.zeros_like(value), np.zeros_like(value), 0
    for epoch in range(epochs):
        rate = 0.05 * (1 - 0.9 * epoch / epochs)
        order = random.permutation(len(terms))
        for batch in np.array_split(order, max(1, len(order) // 256)):
            step += 1
            lengths = starts[batch + 1] - starts[batch]
            mine = np.repeat(np.arange(len(batch)), lengths)
            at = columns[np.arange(len(mine)) + np.repeat(starts[batch] - np.cumsum(lengths) + lengths, lengths)]
            logits = FactorizationMachine(known, bias, value[0], value[1:]).logits(at, mine, len(batch))
            error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - labels[batch]) / len(batch)
            gradient = shrink * value
            gradient[0] += np.bincount(at, error[mine], len(known))
            for k, factor in enumerate(value[1:], 1):
                own = factor[at]
                others = np.bincount(mine, own, len(batch))[mine] - own
                gradient[k] += np.bincount(at, error[mine] * others, len(known))
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient ** 2 - square)
            value -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-4)
            bias -= 10 * rate * error.sum()
    bias += prior - float(np.log(share / (1 - share)))
    return FactorizationMachine(known, bias, np.append(value[0], 0.0), np.pad(value[1:], ((0, 0), (0, 1))))


def learn_toxicity(documents: DataFrame, labels: DataFrame, per_class: int = 3000, **settings) -> FactorizationMachine:
    """Train on at most about ``per_class`` documents of each value (0 or 1) of the column ``toxic`` of ``labels``.

    Only the hashes of their distinct terms leave the executors, however long the texts are.
    """
    rows, sizes = labelled_documents(documents, labels, "toxic", per_class)
    sample = collected(rows.select("doc_id", "toxic", F.arrow_udf(hashed_terms, "array<int>")("text").alias("terms")))
    terms = [np.array(t, np.int64) for t in sample["terms"]]
    rate = sizes.get(1, 0) / max(1, sum(sizes.values()))
    return train(terms, sample["toxic"].to_numpy(np.float64), rate, **settings)


def toxicity_of(model: FactorizationMachine, text: Column) -> Column:
    """Probability that a whole text is toxic; null and empty texts get the model's prior."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = np.append(model.terms, 1 << HASH_BITS)  # the last one stands for every unknown term
        for texts in batches:
            found = [text_terms(t.as_py()) for t in texts]
            rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
            terms = np.fromiter(chain.from_iterable(found), np.int64, len(rows))
            place = np.searchsorted(known, terms)
            logits = model.logits(np.where(known[place] == terms, place, len(model.terms)), rows, len(found))
            yield pa.array(1 / (1 + np.exp(-np.clip(logits, -30, 30))), pa.float64())

    return score.asNondeterministic()(text)


def score_toxicity(documents: DataFrame, model: FactorizationMachine, output: str = "toxicity") -> DataFrame:
    """Documents with a toxicity column from 0 to 1; a column of that name is replaced."""
    return documents.withColumn(output, toxicity_of(model, F.col("text")))
