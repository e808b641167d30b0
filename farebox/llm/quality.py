"""Document quality by a sparse ensemble of rules over text statistics.

Small decision trees propose rules (conjunctions of comparisons on statistics),
a lasso-penalised logistic regression keeps the few that matter, and those
become one Spark column expression. Scoring therefore runs inside the JVM with
no Python at all; only fitting, on a bounded labelled sample of statistics,
happens in numpy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.sampling import collected, labelled_documents

#: A rule is a set of (statistic, is_above, threshold) comparisons that must all hold.
Rule = frozenset[tuple[str, bool, float]]


@dataclass
class RuleEnsemble:
    intercept: float
    weights: dict[Rule, float]


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a whole text, each 0 for a null or empty one."""
    text = F.coalesce(text, F.lit(""))
    words = F.split(text, " ")
    count = F.greatest(F.size(words), F.lit(1)).cast("double")

    def per_word(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)) / count

    return {
        "words": count,
        "word_length": F.length(text) / count,
        "distinct_words": F.size(F.array_distinct(words)) / count,
        "capital_pairs": per_word("[A-Z][A-Z]"),
        "symbols": per_word(r"[!#$%&*+<=>@\\^_`{|}~]"),
    }


def _grow(values: np.ndarray, target: np.ndarray, names: list[str], depth: int, rule: Rule,
          random: np.random.Generator, least: int) -> list[Rule]:
    """Rules of every node below one tree node, split by squared error on a few random statistics."""
    if depth == 0 or len(target) < 2 * least or target.min() == target.max():
        return []
    best = (1e-9, None)
    base = target.mean()
    for k in random.choice(len(names), min(len(names), 4), replace=False):
        column = values[:, k]
        for threshold in np.unique(np.quantile(column, np.linspace(0.02, 0.98, 25))):
            above = column > threshold
            n = int(above.sum())
            if least <= n <= len(column) - least:
                high = target[above].mean()
                low = (base * len(column) - high * n) / (len(column) - n)
                gain = n * (len(column) - n) / len(column) ** 2 * (high - low) ** 2
                if gain > best[0]:
                    best = (gain, (k, float(threshold)))
    if best[1] is None:
        return []
    k, threshold = best[1]
    found = []
    for is_above in (False, True):
        part = (values[:, k] > threshold) == is_above
        # a tighter bound on the same side replaces the looser one above it
        deeper = frozenset(c for c in rule if c[:2] != (names[k], is_above)) | {(names[k], is_above, threshold)}
        found += [deeper, *_grow(values[part], target[part], names, depth - 1, deeper, random, least)]
    return found


def _holds(rule: Rule, values: np.ndarray, names: list[str]) -> np.ndarray:
    return np.all([(values[:, names.index(name)] > at) == is_above for name, is_above, at in rule], axis=0)


def train(values: np.ndarray, labels: np.ndarray, names: list[str], base_rate: float, trees: int = 12,
          depth: int = 3, penalty: float = 4e-3, steps: int = 600, seed: int = 11) -> RuleEnsemble:
    """Fit the ensemble; without both labels it is the constant ``base_rate``."""
    prior = float(np.log((base_rate + 1e-6) / (1 - base_rate + 1e-6)))
    share = float(labels.mean()) if len(labels) else 0.0
    if not 0 < share < 1:
        return RuleEnsemble(prior, {})
    random = np.random.default_rng(seed)
    rules: dict[Rule, None] = {}
    for _ in range(trees):
        rows = random.choice(len(labels), max(1, min(len(labels) * 2 // 3, 2000)), replace=False)
        rules |= dict.fromkeys(_grow(values[rows], labels[rows], names, depth, frozenset(), random,
                                     max(3, len(rows) // 200)))
    if not rules:
        return RuleEnsemble(prior, {})
    held = np.stack([_holds(rule, values, names) for rule in rules], axis=1).astype(np.float64)
    scale = held.std(axis=0) + 0.05
    held /= scale
    # accelerated proximal gradient steps for the lasso-penalised logistic loss
    weights, bias, step = np.zeros(held.shape[1]), 0.0, 4 / (np.linalg.norm(held, 2) ** 2 / len(held) + 1)
    ahead, momentum = weights, 1.0
    for _ in range(steps):
        error = 1 / (1 + np.exp(-np.clip(held @ ahead + bias, -30, 30))) - labels
        moved = ahead - step * (held.T @ error) / len(held)
        after = np.sign(moved) * np.maximum(np.abs(moved) - step * penalty, 0)
        following = (1 + np.sqrt(1 + 4 * momentum ** 2)) / 2
        ahead = after + (momentum - 1) / following * (after - weights)
        weights, momentum = after, following
        bias -= 2 * error.mean()
    bias += prior - float(np.log(share / (1 - share)))
    return RuleEnsemble(float(bias), {rule: float(w / s) for rule, w, s in zip(rules, weights, scale, strict=True) if w})


def learn_quality(documents: DataFrame, labels: DataFrame, per_class: int = 4000, **settings) -> RuleEnsemble:
    """Train on at most about ``per_class`` documents of each value (0 or 1) of the column ``quality`` of ``labels``."""
    statistics = text_statistics(F.col("text"))
    rows, sizes = labelled_documents(documents, labels, "quality", per_class)
    sample = collected(rows.select("doc_id", "quality", *[c.alias(name) for name, c in statistics.items()]))
    rate = sizes.get(1, 0) / max(1, sum(sizes.values()))
    values = sample[list(statistics)].to_numpy(np.float64)
    return train(values, sample["quality"].to_numpy(np.float64), list(statistics), rate, **settings)


def score_quality(documents: DataFrame, model: RuleEnsemble, output: str = "quality") -> DataFrame:
    """Documents with a quality column from 0 to 1; a column of that name is replaced.

    Null and empty texts are scored by the same rules, on statistics of an empty text.
    """
    used = {name for rule in model.weights for name, _, _ in rule}
    # plain columns, not a struct: the optimizer then computes each statistic once a row
    held = {f"{output}: {name}": c for name, c in text_statistics(F.col("text")).items() if name in used}
    logit = F.lit(model.intercept)
    for rule, weight in model.weights.items():
        condition = F.lit(True)
        for name, is_above, at in sorted(rule):
            value = F.col(f"`{output}: {name}`")
            condition &= (value > at) if is_above else (value <= at)
        logit += F.when(condition, weight).otherwise(0.0)
    return documents.withColumns(held).withColumn(output, 1 / (1 + F.exp(-logit))).drop(*held)
