"""Finding secrets: fixed patterns plus a character convolutional network.

Three patterns find assigned credentials, access keys and long hexadecimal
strings; their findings always stand. Every other long token, and every shorter one
that mixes letters and digits, is a candidate that the network judges with the
characters around it. It is to find secrets that no pattern knows, so it learns from
values without their keyword: those of the patterns' findings and random ones of many
forms, set in the places of ordinary tokens. Unmarked tokens that look random may be
secrets and don't count as ordinary. The threshold keeps a required share of held-out
hidden values.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.sampling import class_sample, class_sizes, collected
from farebox.session import shared_dir

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
TOKEN = re.compile(r"(?<![A-Za-z0-9+/_.=@-])(?:[A-Za-z0-9+/_.=@-]{16,}"
                   r"|(?=[A-Za-z+/_.=@-]*[0-9])(?=[0-9+/_.=@-]*[A-Za-z])[A-Za-z0-9+/_.=@-]{8,15})")
VALUE = re.compile(r"[A-Za-z0-9+/_.=@-]*")
KINDS = ("assign", "access", "hex", "other")

# the same patterns on bytes tell quickly whether a text needs a closer look
_KEYWORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
_TOKEN_BYTES = re.compile(TOKEN.pattern.encode())

BEFORE, AFTER, WIDTH = 24, 40, 5
LOWER, UPPER, DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
FORMS = (DIGITS + "abcdef", LOWER + DIGITS, UPPER + DIGITS, LOWER + UPPER + DIGITS, LOWER + UPPER + DIGITS + "+/",
         LOWER + UPPER + DIGITS + "_-")
_TURNS = re.compile(r"(?=[0-9][A-Za-z]|[A-Za-z][0-9]|[a-z][A-Z])")
SPANS = "array<struct<kind: string, start: int, end: int>>"
CANDIDATES = "array<struct<kind: string, start: int, end: int, around: string>>"


def base_spans(text: str) -> list[tuple[str, int, int, int]]:
    """Findings of the fixed patterns as (kind, start, end, start of the value), ordered by start, then kind."""
    found = [("assign", *m.span(), m.start(2)) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    found += [("access", *m.span(), m.start()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    found += [("hex", *m.span(), m.start()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def text_candidates(text: str | None) -> list[tuple[str, int, int, str]]:
    """Base findings and all other long tokens of a whole text, each with the characters around its value.

    Positions count code points; a null text has no candidates.
    """
    raw = (text or "").encode()
    if not _TOKEN_BYTES.search(raw):
        lowered = raw.lower()
        if not any(word in lowered for word in _KEYWORDS):
            return []
    found = base_spans(text)
    taken = [(start, end) for _, start, end, _ in found]
    for m in TOKEN.finditer(text):
        if not any(start < m.end() and m.start() < end for start, end in taken):
            found.append(("other", *m.span(), m.start()))
    found.sort(key=lambda s: (s[1], KINDS.index(s[0])))
    return [(kind, start, end, text[max(0, value - BEFORE):value].rjust(BEFORE, "\0") + text[value:value + AFTER])
            for kind, start, end, value in found]


@dataclass
class CharacterNet:
    filters: np.ndarray  # (WIDTH, 128, F): what each character adds at each place of a filter
    bias: np.ndarray  # (F,)
    output: np.ndarray  # (2F,): strongest response before and within the value
    intercept: np.ndarray  # (1,)
    threshold: float = 0.5
    scale: float = 1.0
    shift: float = 0.0

    def parameters(self) -> list[np.ndarray]:
        return [self.filters, self.bias, self.output, self.intercept]

    def pooled(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Strongest responses (N, 2, F) and where they were."""
        length = symbols.shape[1] - WIDTH + 1
        response = self.bias + sum(self.filters[k][symbols[:, k:k + length]] for k in range(WIDTH))
        parts = [response[:, :BEFORE - WIDTH + 1], response[:, BEFORE - WIDTH + 1:]]
        where = np.stack([part.argmax(axis=1) for part in parts], axis=1)
        where[:, 1] += BEFORE - WIDTH + 1
        best = np.stack([part.max(axis=1) for part in parts], axis=1)
        return np.maximum(best, 0), where

    def logits(self, symbols: np.ndarray) -> np.ndarray:
        return self.pooled(symbols)[0].reshape(len(symbols), -1) @ self.output + self.intercept[0]

    def probabilities(self, around: list[str], block: int = 1024) -> np.ndarray:
        """Scores of candidates, computed block by block since one takes about 12 KB of memory."""
        logits = [self.logits(encode(around[at:at + block])) for at in range(0, len(around), block)]
        return 1 / (1 + np.exp(-np.clip(self.scale * np.concatenate([*logits, np.empty(0)]) + self.shift, -30, 30)))


def encode(around: list[str]) -> np.ndarray:
    """Characters as codes 0 to 127; all beyond ASCII share the last."""
    padded = "".join(a.ljust(BEFORE + AFTER, "\0") for a in around)
    codes = np.frombuffer(padded.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.minimum(codes, 127).reshape(len(around), BEFORE + AFTER).astype(np.int64)


def looks_random(token: str) -> bool:
    """Whether letters, capitals and digits take turns as often as in keys, and more often than in names."""
    return len(_TURNS.findall(token)) >= max(3, len(token) / 6)


def random_value(random: np.random.Generator) -> str:
    """A random value in one of the forms that keys have, some with a short prefix or in three parts."""
    form = FORMS[random.integers(len(FORMS))]

    def part(least: int, most: int) -> str:
        while True:
            found = "".join(form[i] for i in random.integers(len(form), size=random.integers(least, most)))
            if looks_random(found):
                return found

    kind = random.integers(4)
    if kind == 0:
        return "".join(LOWER[i] for i in random.integers(26, size=random.integers(2, 5))) + "_-"[random.integers(2)] + part(12, 40)
    return ".".join(part(12, 30) for _ in range(3)) if kind == 1 else part(10, 44)


def hidden_secrets(ordinary: list[str], values: list[str], random: np.random.Generator) -> list[str]:
    """The surroundings of ordinary tokens with a secret in each one's place: a third from ``values``, if any."""
    found = []
    for around in ordinary:
        value = values[random.integers(len(values))] if values and random.random() < 1 / 3 else random_value(random)
        rest = around[VALUE.match(around, BEFORE).end():]
        found.append((around[:BEFORE] + value + rest)[:BEFORE + AFTER])
    return found


def train(around: list[str], is_secret: np.ndarray, filters: int = 12, epochs: int = 10, recall: float = 0.98,
          seed: int = 23) -> CharacterNet:
    """Fit on four fifths of the candidates; calibrate and set the threshold on the rest.

    With fewer than ten secrets or ten others there is nothing to learn from,
    and the network adds no spans.
    """
    random = np.random.default_rng(seed)
    net = CharacterNet(random.standard_normal((WIDTH, 128, filters)) * 0.1, np.zeros(filters),
                       random.standard_normal(2 * filters) * 0.3, np.zeros(1), threshold=2.0)
    if min(is_secret.sum(), (~is_secret).sum()) < 10:
        return net
    symbols, order = encode(around), random.permutation(len(around))
    held, learned = order[::5], np.setdiff1d(order, order[::5])
    mean = [np.zeros_like(p) for p in net.parameters()]
    square = [np.zeros_like(p) for p in net.parameters()]
    step = 0
    for _ in range(epochs):
        for batch in np.array_split(random.permutation(learned), max(1, len(learned) // 128)):
            step += 1
            best, where = net.pooled(symbols[batch])
            flat = best.reshape(len(batch), -1)
            error = 1 / (1 + np.exp(-np.clip(flat @ net.output + net.intercept[0], -30, 30))) - is_secret[batch]
            error /= len(batch)
            back = (error[:, None] * net.output).reshape(best.shape) * (best > 0)
            for_filters = np.zeros_like(net.filters)
            lanes = np.broadcast_to(np.arange(filters), where.shape)
            for k in range(WIDTH):
                seen = symbols[batch][np.arange(len(batch))[:, None, None], where + k]
                np.add.at(for_filters[k], (seen, lanes), back)
            gradients = [for_filters, back.sum(axis=(0, 1)), flat.T @ error, error.sum(keepdims=True)]
            for value, gradient, m, s in zip(net.parameters(), gradients, mean, square, strict=True):
                m += 0.1 * (gradient - m)
                s += 0.01 * (gradient ** 2 - s)
                value -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    logits, truth = net.logits(symbols[held]), is_secret[held].astype(float)
    for _ in range(200):  # a logistic curve over the held-out logits makes the scores probabilities
        error = 1 / (1 + np.exp(-np.clip(net.scale * logits + net.shift, -30, 30))) - truth
        net.scale = max(0.05, net.scale - 0.05 * float((error * logits).mean()))
        net.shift -= 0.5 * float(error.mean())
    scores = net.probabilities([around[i] for i in held])
    found = np.sort(scores[truth == 1])
    net.threshold = min(0.5, float(found[int((1 - recall) * len(found))])) if len(found) else 0.5
    return net


def secret_candidates(text: Column) -> Column:
    """Array of a text's base findings and other long tokens, with the characters around each value."""
    fields = ("kind", "start", "end", "around")

    @F.arrow_udf(CANDIDATES)
    def find(texts: pa.Array) -> pa.Array:
        found = [[dict(zip(fields, c, strict=True)) for c in text_candidates(t)] for t in texts.to_pylist()]
        return pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                                   ("around", pa.string())])))

    return find(text)


def learn_secrets(documents: DataFrame, per_class: int = 3000, most_documents: int = 50_000) -> CharacterNet:
    """Train on at most about ``per_class`` ordinary tokens and as many hidden secrets.

    They are drawn from about ``most_documents`` random documents, or all if there are fewer.
    """
    shared_dir(documents.sparkSession)  # checkpoints go to the folder that all executors share
    share = min(1.0, most_documents / max(1, documents.count()))
    rows = documents.sample(share, 19).select(F.explode(secret_candidates(F.col("text"))).alias("c")).select(
        "c.around", (F.col("c.kind") != "other").cast("int").alias("secret")).checkpoint()
    sample = collected(class_sample(rows, "secret", per_class, class_sizes(rows, "secret")))
    tokens = [VALUE.match(around, BEFORE).group() for around in sample["around"]]
    marked = sample["secret"].to_numpy() == 1
    ordinary = [around for around, token, secret in zip(sample["around"], tokens, marked, strict=True)
                if not secret and not looks_random(token)]
    values = [token for token, secret in zip(tokens, marked, strict=True) if secret and looks_random(token)]
    hidden = hidden_secrets(ordinary, values, np.random.default_rng(29))
    return train(ordinary + hidden, np.arange(2 * len(ordinary)) >= len(ordinary))


def _judged(net: CharacterNet, texts: list[str | None]) -> list[list[tuple[str, int, int]]]:
    """Every text's base findings and the other candidates that reach the threshold."""
    candidates = [text_candidates(t) for t in texts]
    scores = iter(net.probabilities([c[3] for found in candidates for c in found if c[0] == "other"]))
    return [[c[:3] for c in found if c[0] != "other" or next(scores) >= net.threshold] for found in candidates]


def find_secrets(documents: DataFrame, net: CharacterNet, output: str = "secrets") -> DataFrame:
    """Documents with an array of spans (kind, start, end), by start, then kind; empty for null and empty texts.

    Positions count code points and ``end`` is exclusive. A column named like
    the output is replaced.
    """

    @F.arrow_udf(SPANS)
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            spans = [[{"kind": k, "start": s, "end": e} for k, s, e in found] for found in _judged(net, texts.to_pylist())]
            yield pa.array(spans, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return documents.withColumn(output, judge.asNondeterministic()(F.col("text")))


def redacted(text: str, spans: list[tuple[str, int, int]], mark: str = "[SECRET]") -> str:
    """The text with every span replaced; overlapping spans give one mark."""
    parts, at = [], 0
    for _, start, end in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact_secrets(net: CharacterNet, text: Column) -> Column:
    """The text without its secrets; null stays null."""

    @F.arrow_udf("string")
    def redact(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            plain = texts.to_pylist()
            yield pa.array([redacted(t, spans) if spans else t for t, spans in zip(plain, _judged(net, plain), strict=True)],
                           pa.string())

    return redact.asNondeterministic()(text)
