"""A quality score learned from trusted documents and unlabelled web text.

Nobody labels enough bad text, so the classifier learns from documents known to
be good and from others of which a known share is good. The risk of calling
good text bad is measured on the former; the risk of calling bad text good is
what the unlabelled text shows beyond its share of good text. That difference
can't be negative in truth, and steps that push it below zero are turned back.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.samples import hashed_sample
from tillwise.llm.words import mix, word_blocks

_BYTES = np.arange(256)
_CLASSES = [
    (_BYTES >= 65) & (_BYTES <= 90),  # capitals
    (_BYTES >= 48) & (_BYTES <= 57),  # digits
    np.isin(_BYTES, list(b".,;:?'\"()-")),  # punctuation
    _BYTES == ord("!"),
    np.isin(_BYTES, list(b"#*$%&|<>=+_~^@/\\[]{}`")),  # symbols
    _BYTES == 10,  # line ends
    _BYTES >= 128,  # beyond ASCII
]
FEATURES = len(_CLASSES) + 7

#: An estimated prior is lowered by this factor: one that is too high makes bad text pass, one that is too low only dulls the scores of good text.
CAUTION = 0.9


def style_features(texts: pa.Array) -> np.ndarray:
    """Shares of kinds of characters, words and repeats in each text; all 0 for one without words."""
    out = [np.zeros((0, FEATURES))]
    for _, block in word_blocks(texts):
        n, words, size = len(block), np.diff(block.first), np.maximum(1, np.diff(block.offsets))
        text, length = block.text_of_word(), block.ends - block.starts
        per_word = np.maximum(1, words)
        columns = [np.diff(np.r_[0, np.cumsum(c[block.data])][block.offsets]) / size for c in _CLASSES]
        columns += [np.log1p(words), np.bincount(text, length, n) / per_word, np.bincount(text[length > 20], minlength=n) / per_word]
        same = (block.hashes[1:] == block.hashes[:-1]) & (text[1:] == text[:-1])
        columns.append(np.bincount(text[1:][same], minlength=n) / per_word)
        for width in (1, 3):
            hashes, at = block.shingles(width)
            _, first = np.unique(mix(hashes + text[at].astype(np.uint64)), return_index=True)
            columns.append((np.bincount(text[at], minlength=n) - np.bincount(text[at[first]], minlength=n)) / per_word)
        columns.append(columns[-2] / np.maximum(1, np.log1p(words)))
        features = np.stack(columns, axis=1)
        features[words == 0] = 0
        out.append(features)
    return np.concatenate(out)


@dataclass
class QualityModel:
    """A network with one hidden layer over scaled features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]

    def margins(self, features: np.ndarray) -> np.ndarray:
        return _forward(self.weights, np.clip((features - self.mean) / self.scale, -8, 8))[1]

    def score(self, text: str | Column) -> Column:
        """Probability that a text is good, from 0 to 1; null and empty texts are scored as texts without words."""
        return F.arrow_udf(lambda texts: pa.array(1 / (1 + np.exp(-np.clip(self.margins(style_features(texts)), -50, 50)))), "double")(text)


def _forward(weights: list[np.ndarray], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh(x @ weights[0] + weights[1])
    return hidden, hidden @ weights[2] + weights[3][0]


def fit_network(positive: np.ndarray, unlabelled: np.ndarray, prior: float, hidden: int = 24, steps: int = 3000, rate: float = 0.01, batch: int = 512) -> QualityModel:
    """Minimise the non-negative unbiased risk under the logistic loss."""
    both = np.concatenate([positive, unlabelled])
    mean, scale = both.mean(axis=0), both.std(axis=0) + 1e-6
    positive, unlabelled = (np.clip((x - mean) / scale, -8, 8) for x in (positive, unlabelled))
    random = np.random.default_rng(5)
    weights = [random.normal(0, 0.3, (positive.shape[1], hidden)), np.zeros(hidden), random.normal(0, 0.3, hidden), np.zeros(1)]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    negative_risk = 0.1
    for step in range(1, steps + 1):
        p, u = (x[random.integers(0, len(x), batch)] for x in (positive, unlabelled))
        x = np.concatenate([p, u])
        h, margin = _forward(weights, x)
        good = 1 / (1 + np.exp(-np.clip(margin, -50, 50)))
        as_bad = np.logaddexp(0, margin)
        # averaged over steps, since one batch alone often lies below zero by chance
        negative_risk += 0.02 * (as_bad[batch:].mean() - prior * as_bad[:batch].mean() - negative_risk)
        slope = np.r_[-prior * good[:batch], good[batch:]] / batch  # of the risk of calling bad text good
        if negative_risk < 0:
            slope = -slope
        else:
            slope[:batch] -= prior * (1 - good[:batch]) / batch
        back = slope[:, None] * weights[2] * (1 - h * h)
        slopes = [x.T @ back + 1e-4 * weights[0], back.sum(axis=0), h.T @ slope + 1e-4 * weights[2], slope.sum(keepdims=True)]
        now = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for w, g, a, b in zip(weights, slopes, first, second, strict=True):
            a += 0.1 * (g - a)
            b += 0.001 * (g * g - b)
            w -= now * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.999**step)) + 1e-8)
    return QualityModel(mean, scale, weights)


def fit_quality(docs: DataFrame, labels: DataFrame, prior: float | None = None, max_rows: int = 20_000, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Fit on about ``max_rows`` documents labelled 1 and as many whose label isn't looked at.

    ``prior`` is the share of good text in ``docs``; without one it is estimated
    as the share of 1 among ``labels`` times CAUTION. Null labels and ids are ignored, and a
    document labelled both ways isn't trusted. Without any document labelled 1,
    every text scores the prior.
    """
    labels = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).alias("label")).dropna().groupBy("doc_id").agg(F.min("label").alias("label"))
    if prior is None:
        prior = CAUTION * (labels.agg(F.avg("label")).first()[0] or 0.5)
    trusted = hashed_sample(labels.where("label = 1").select("doc_id"), max_rows, "doc_id")
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    features = F.arrow_udf(lambda texts: pa.array(style_features(texts).tolist(), pa.list_(pa.float64())), "array<double>")

    def measured(rows: DataFrame) -> np.ndarray:
        found = rows.select(features("text").alias("f")).toArrow()["f"].combine_chunks()
        return found.flatten().to_numpy().reshape(-1, FEATURES)

    positive = measured(docs.join(F.broadcast(trusted), "doc_id"))  # at most about max_rows ids
    unlabelled = measured(hashed_sample(docs, max_rows, "doc_id"))
    prior = min(0.99, max(0.01, prior))
    if not len(positive):
        flat = [np.zeros((FEATURES, 1)), np.zeros(1), np.zeros(1), np.array([np.log(prior / (1 - prior))])]
        return QualityModel(np.zeros(FEATURES), np.ones(FEATURES), flat)
    return fit_network(positive, unlabelled, prior)
