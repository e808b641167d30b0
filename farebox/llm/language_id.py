"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a text's UTF-8 bytes in windows from both sides, gives every
byte position a probability for each language, and the document gets the mean
over its positions. It is trained in numpy by backpropagation through time on a
bounded sample of labelled documents; scoring runs in Arrow batches where the
text is, so only the few kilobytes of weights travel.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.sampling import class_sample, class_sizes, collected

WINDOW = 64
PAD = 256
UNDETERMINED = "und"


@dataclass
class ByteGru:
    """Weights of both reading directions (first axis); H hidden units, C languages."""

    languages: list[str]
    inputs: np.ndarray  # (2, 3H, 257): update gate, reset gate and candidate for every byte
    recurrent: np.ndarray  # (2, 3H, H)
    output: np.ndarray  # (2, C, H)
    bias: np.ndarray  # (C, 1)

    def parameters(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.output, self.bias]


def _step(net: ByteGru, state: np.ndarray, forward: np.ndarray, backward: np.ndarray) -> tuple[np.ndarray, ...]:
    """One step of both directions from states (2, H, B) and the byte that each direction reads now."""
    hidden = state.shape[1]
    gates = net.recurrent @ state
    memory = gates[:, 2 * hidden:]
    given = np.stack([net.inputs[0].take(forward, axis=1), net.inputs[1].take(backward, axis=1)])
    gates = gates[:, :2 * hidden] + given[:, :2 * hidden]
    np.negative(gates, out=gates)
    np.exp(gates, out=gates)
    gates += 1
    np.reciprocal(gates, out=gates)
    update, reset = gates[:, :hidden], gates[:, hidden:]
    candidate = np.tanh(given[:, 2 * hidden:] + reset * memory)
    return candidate + update * (state - candidate), update, reset, memory, candidate


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def position_probabilities(net: ByteGru, columns: np.ndarray) -> np.ndarray:
    """Language probabilities (T, C, B) of every position of B windows, given as (T, B) bytes."""
    length, count = columns.shape
    state = np.zeros((2, net.recurrent.shape[2], count), np.float32)
    scores = np.tile(net.bias, (length, 1, count))
    with np.errstate(over="ignore"):
        for t in range(length):
            back = length - 1 - t
            state = _step(net, state, columns[t], columns[back])[0]
            scores[t] += net.output[0] @ state[0]
            scores[back] += net.output[1] @ state[1]
    return _softmax(scores)


def _gradients(net: ByteGru, columns: np.ndarray, target: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean cross-entropy over all real positions of windows (T, B)."""
    length, count = columns.shape
    hidden = net.recurrent.shape[2]
    states, kept = [np.zeros((2, hidden, count), np.float32)], []
    scores = np.tile(net.bias, (length, 1, count))
    for t in range(length):
        after, *inner = _step(net, states[-1], columns[t], columns[length - 1 - t])
        states.append(after)
        kept.append(inner)
        scores[t] += net.output[0] @ after[0]
        scores[length - 1 - t] += net.output[1] @ after[1]
    error = _softmax(scores)
    error[:, target, np.arange(count)] -= 1
    real = (columns != PAD)[:, None]
    error = (error * real / max(1, real.sum())).astype(np.float32)

    for_recurrent, for_output = np.zeros_like(net.recurrent), np.zeros_like(net.output)
    onward = np.zeros_like(states[0])
    into = np.empty((2, length, count, 3 * hidden), np.float32)
    for t in reversed(range(length)):
        before, (update, reset, memory, candidate) = states[t], kept[t]
        seen = np.stack([error[t], error[length - 1 - t]])
        for_output += seen @ states[t + 1].transpose(0, 2, 1)
        onward = onward + net.output.transpose(0, 2, 1) @ seen
        at_candidate = onward * (1 - update) * (1 - candidate ** 2)
        at_update = onward * (before - candidate) * update * (1 - update)
        at_reset = at_candidate * memory * reset * (1 - reset)
        into[:, t] = np.concatenate([at_update, at_reset, at_candidate], axis=1).transpose(0, 2, 1)
        through = np.concatenate([at_update, at_reset, at_candidate * reset], axis=1)
        for_recurrent += through @ before.transpose(0, 2, 1)
        onward = onward * update + net.recurrent.transpose(0, 2, 1) @ through
    for_inputs = np.zeros_like(net.inputs)
    for side, symbols in enumerate((columns.ravel(), columns[::-1].ravel())):
        order = np.argsort(symbols, kind="stable")
        present, first = np.unique(symbols[order], return_index=True)
        for_inputs[side][:, present] = np.add.reduceat(into[side].reshape(-1, 3 * hidden)[order], first).T
    return [for_inputs, for_recurrent, for_output, error.sum(axis=(0, 2))[:, None]]


def text_windows(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of every window of texts data[start:end], and the text each belongs to."""
    counts = -(-(ends - starts) // WINDOW)
    owner = np.repeat(np.arange(len(starts)), counts)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    return starts[owner] + WINDOW * within, owner


def cut(data: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Windows (WINDOW, B) of bytes; positions past a text's end are PAD."""
    at = first + np.arange(WINDOW)[:, None]
    return np.where(at < end, data[np.minimum(at, len(data) - 1)], PAD)


def excerpts(texts: pa.Array) -> pa.Array:
    """Up to 64 windows of each text, evenly spread over its whole length, as one string of bytes."""
    found = []
    for text in texts:
        data = (text.as_py() or "").encode()
        count = -(-len(data) // WINDOW)
        kept = range(count) if count <= 64 else [i * count // 64 for i in range(64)]
        found.append(b"".join(data[i * WINDOW:(i + 1) * WINDOW] for i in kept))
    return pa.array(found, pa.binary())


def train(sample: pd.DataFrame, text: str, label: str, hidden: int = 6, steps: int = 320,
          batch: int = 192, seed: int = 5) -> ByteGru:
    """Fit the network to random windows of the sample's texts, given as bytes, each language equally often."""
    sample = sample[sample[text].map(len) > 0]
    languages = sorted(sample[label].unique())
    random = np.random.default_rng(seed)

    def draw(*shape: int) -> np.ndarray:
        return (random.standard_normal(shape) * 0.3).astype(np.float32)

    net = ByteGru(languages, draw(2, 3 * hidden, 257), draw(2, 3 * hidden, hidden),
                  draw(2, len(languages), hidden), np.zeros((len(languages), 1), np.float32))
    if len(languages) < 2:
        return net
    encoded = [bytes(t) for t in sample[text]]
    ends = np.cumsum([len(t) for t in encoded])
    data = np.frombuffer(b"".join(encoded), np.uint8)
    first, owner = text_windows(data, np.concatenate([[0], ends[:-1]]), ends)
    language = np.searchsorted(languages, sample[label].to_numpy(str))[owner]
    by_language = [np.flatnonzero(language == k) for k in range(len(languages))]
    mean = [np.zeros_like(p) for p in net.parameters()]
    square = [np.zeros_like(p) for p in net.parameters()]
    for step in range(1, steps + 1):
        picked = np.concatenate([random.choice(rows, -(-batch // len(languages))) for rows in by_language])
        found = _gradients(net, cut(data, first[picked], ends[owner[picked]]), language[picked])
        rate = 0.02 * (1 - 0.9 * step / steps)
        for value, gradient, m, s in zip(net.parameters(), found, mean, square, strict=True):
            m += 0.1 * (gradient - m)
            s += 0.01 * (gradient ** 2 - s)
            value -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    return net


def _pooled(net: ByteGru, texts: pa.Array, block: int = 2048) -> np.ndarray:
    """Mean language probabilities over all positions of each text; zeros for an empty one."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    total = np.zeros((len(texts), len(net.languages)))
    if offsets[-1] == offsets[0]:
        return total
    data = np.frombuffer(texts.buffers()[2], np.uint8)
    starts, ends = offsets[:-1], offsets[1:]
    first, owner = text_windows(data, starts, ends)
    for at in range(0, len(first), block):
        mine = owner[at:at + block]
        windows = cut(data, first[at:at + block], ends[mine])
        sums = (position_probabilities(net, windows) * (windows != PAD)[:, None]).sum(axis=0)
        for k, share in enumerate(sums):
            total[:, k] += np.bincount(mine, share, len(texts))
    return total / np.maximum(1, ends - starts)[:, None]


def language_of(net: ByteGru, text: Column) -> Column:
    """Struct (lang, score) for a text column.

    A null text, one without any letter, or a network that learned no language
    gives ``und`` and score 0. Ties go to the alphabetically first language.
    """

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            if net.languages and len(texts):
                shares = _pooled(net, texts.cast(pa.string()).fill_null(""))
                best = shares.argmax(axis=1)
                lang, score = np.array(net.languages, object)[best], np.clip(shares.max(axis=1), 0, 1)
            else:
                lang, score = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
            yield pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score, pa.float64())],
                                             ["lang", "score"])

    has_letter = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    found = predict.asNondeterministic()(text)
    return F.when(has_letter, found).otherwise(
        F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score")))


def learn_languages(documents: DataFrame, per_language: int = 400, most: int = 25_600) -> ByteGru:
    """Train on at most about ``per_language`` documents of every value of ``lang``.

    With many languages each has fewer, so that all together are about ``most``. Of each
    document, at most 4 KB leave the executors.
    """
    rows = documents.select("doc_id", "text", "lang").where("text is not null")
    sizes = class_sizes(rows, "lang")
    per_language = min(per_language, max(1, most // max(1, len(sizes))))
    drawn = class_sample(rows, "lang", per_language, sizes)
    sample = collected(drawn.select("doc_id", "lang", F.arrow_udf(excerpts, "binary")("text").alias("text")))
    return train(sample, "text", "lang")


def identify_languages(documents: DataFrame, net: ByteGru, output: str = "language") -> DataFrame:
    """Documents with a struct column (lang, score); a column of that name is replaced."""
    return documents.withColumn(output, language_of(net, F.col("text")))
