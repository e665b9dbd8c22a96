"""A quality classifier learned from trusted documents and unlabelled web text."""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.shipping import column_function
from tillroll.llm.texts import as_bytes, uniform_hash

#: Training reads at most so many trusted and so many unlabelled documents.
POSITIVES = 10_000
UNLABELLED = 20_000
#: Each measure is cut into so many ranges of equal frequency.
RANGES = 12
#: The estimated prior is lowered by this factor, since learning stops once chance brings the risk on negatives to zero.
CAUTION = 0.97

CAPITALS = bytes(range(65, 91))
DIGITS = b"0123456789"
STOPS = b".,;:"
SHOUTS = b"!?"
SYMBOLS = b"#$%&*+/<=>@[\\]^_`{|}~"


def measures(text: bytes) -> list[float]:
    """Properties of a text's form: length, characters, repetition and lines; zeros for an empty text."""
    words, lines = text.split(), [line for line in text.split(b"\n") if line.strip()]
    n, size = max(1, len(words)), max(1, len(text))
    share = lambda characters: (len(text) - len(text.translate(None, characters))) / size
    return [
        np.log1p(len(words)),
        size / n,
        share(CAPITALS),
        share(DIGITS),
        share(STOPS),
        share(SHOUTS),
        share(SYMBOLS),
        np.log1p(len(set(words))) / np.log1p(n),
        sum(map(eq, words, words[1:])) / n,
        len(set(lines)) / max(1, len(lines)),
        np.log1p(n / max(1, len(lines))),
    ]


@dataclass
class QualityModel:
    """Adds up a weight for the range that each measure falls into."""

    edges: np.ndarray  # measure x (RANGES - 1)
    weights: np.ndarray  # measure x RANGES, flat
    bias: float
    prior: float

    def one_hot(self, rows: np.ndarray) -> np.ndarray:
        ranges = np.stack([np.searchsorted(edge, column, "right") for edge, column in zip(self.edges, rows.T)], axis=1)
        return (ranges[:, :, None] == np.arange(RANGES)).reshape(len(rows), -1).astype(np.float64)

    def score(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.one_hot(rows) @ self.weights + self.bias, -30, 30)))


def minimise_risk(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float | None, steps: int = 600, penalty: float = 1e-4
) -> tuple[np.ndarray, float]:
    """Weights of a logistic model by gradient steps (Adam) on the whole sample.

    With a prior, the risk is the non-negative unbiased one: prior x loss of
    positives as positive, plus the loss of unlabelled texts as negative less
    prior x loss of positives as negative. That difference estimates the loss
    on negatives; once it falls below zero the model is overfitting, and a step
    only undoes that. Without a prior, unlabelled texts count as negative.
    """
    x = np.vstack([positives, unlabelled])
    x = np.hstack([x, np.ones((len(x), 1))])
    p = np.arange(len(x)) < len(positives)
    weights = first = second = np.zeros(x.shape[1])
    for step in range(1, steps + 1):
        margin = np.clip(x @ weights, -30, 30)
        chance = 1 / (1 + np.exp(-margin))
        as_positive = np.where(p, chance - 1, 0) / len(positives)
        if prior is None:
            pull = as_positive / 2 + np.where(p, 0, chance) / len(unlabelled) / 2
        else:
            loss = np.logaddexp(0, margin)
            negative = loss[~p].mean() - prior * loss[p].mean()
            on_negatives = np.where(p, -prior * chance / len(positives), chance / len(unlabelled))
            pull = prior * as_positive + on_negatives if negative >= 0 else -on_negatives
        slope = x.T @ pull + penalty * np.append(weights[:-1], 0)
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        weights = weights - 0.05 * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def estimate_prior(positives: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of positives among unlabelled texts, from scores that tell the two samples apart.

    Above any score lie at least prior x (share of positives above it) of the
    unlabelled texts, and about as many where no negatives score so high. So
    the smallest ratio of the shares, with a margin for chance, is the prior.
    """
    cuts = np.unique(np.quantile(positives, np.linspace(0, 0.9, 91)))
    above = lambda scores: 1 - np.searchsorted(np.sort(scores), cuts, "left") / len(scores)
    chance = np.sqrt(np.log(20) / 2) * (len(positives) ** -0.5 + len(unlabelled) ** -0.5)
    p, u = above(positives), above(unlabelled)
    best = np.argmin((u + chance) / p)
    return float(np.clip(u[best] / p[best], 0.01, 0.99))


def _sample(docs: DataFrame, ids: DataFrame, most: int, key: str, text: str) -> np.ndarray:
    """Measures of the ``most`` documents whose ids have the lowest hashes."""

    @column_function("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array([measures(t.as_py() or b"") for t in texts], pa.list_(pa.float64()))

    draw = uniform_hash(F.col("id"))
    # Half as many again as needed pass on average, so the sort doesn't grow with the corpus.
    lowest = ids.filter(draw * ids.count() < 1.5 * most).orderBy(draw, "id").limit(most)
    rows = docs.join(F.broadcast(lowest), docs[key] == lowest["id"], "left_semi")
    return np.array(sorted(row[0] for row in rows.select(measured(as_bytes(docs[text]))).collect()))


def train_quality(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text") -> QualityModel:
    """Learn what trusted documents look like, from them and from ``docs`` as they come.

    ``trusted`` has the keys of good documents. Both samples are of bounded
    size: POSITIVES and UNLABELLED documents. Labels of bad documents are not
    needed. Without at least two trusted documents, every text scores 0.5.
    """
    ids = docs.select(docs[key].alias("id"))
    positives = _sample(docs, ids.join(trusted.select(trusted[key].alias("id")), "id", "left_semi"), POSITIVES, key, text)
    if len(positives) < 2:
        n = len(measures(b""))
        return QualityModel(np.zeros((n, RANGES - 1)), np.zeros(n * RANGES), 0.0, 0.5)
    unlabelled = _sample(docs, ids, UNLABELLED, key, text)
    edges = np.quantile(unlabelled, np.arange(1, RANGES) / RANGES, axis=0).T
    model = QualityModel(edges, np.zeros(0), 0.0, 0.5)
    p, u = model.one_hot(positives), model.one_hot(unlabelled)
    estimates = []
    for half in (0, 1):  # the other half is judged, as a model is surer of what it has learned from
        weights, bias = minimise_risk(p[half::2], u[half::2], None, penalty=1e-3)
        estimates.append(estimate_prior(p[1 - half :: 2] @ weights + bias, u[1 - half :: 2] @ weights + bias))
    model.prior = float(np.mean(estimates))
    model.weights, model.bias = minimise_risk(p, u, CAUTION * model.prior)
    return model


def quality_score(text: Column, model: QualityModel) -> Column:
    """The estimated chance, 0 to 1, that a text is good; null texts count as empty. Whole texts are read."""

    @column_function("double")
    def score(texts: pa.Array) -> pa.Array:
        rows = np.array([measures(t.as_py() or b"") for t in texts]).reshape(len(texts), -1)
        return pa.array(model.score(rows) if len(rows) else [], pa.float64())

    return score(as_bytes(text))
