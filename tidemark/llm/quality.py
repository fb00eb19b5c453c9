"""A text quality classifier learned from trusted positives and unlabelled text.

Positive-unlabelled learning: there are documents known to be good and a mass of documents of
unknown quality, of which an estimated share is good. A logistic model minimises the non-negative unbiased risk, which counts the unlabelled documents as bad and
takes back what the good ones among them add to that.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.text import texts

PUNCTUATION = [b".,;:", b"!?", b"'\"()-", b"#*$%&|<>", b"@/\\_=~^+{}[]`"]
FEATURES = ["lower", "upper", "digit", "newline", "space", "other_bytes", "sentence_marks", "exclamations",
            "quotes", "symbols", "code_marks", "log_words", "word_length", "long_words", "capital_words",
            "marked_words", "same_as_before", "near_repeats", "distinct", "repeated_lines"]
NEAR = 12
BINS = 10
SLACK = 0.05  # how far the estimated risk of bad text may fall below 0 before steps turn back


def features(text: bytes) -> list[float]:
    """Shares and means that describe how a text is written, from all of it; all 0 for an empty one."""
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    n, size = len(words), len(text)
    lengths = np.fromiter(map(len, words), np.int64, n)
    ids = np.fromiter(map(hash, words), np.int64, n)  # compared within this text only
    near = np.zeros(n, bool)
    for back in range(2, min(NEAR, n - 1) + 1):
        near[back:] |= ids[back:] == ids[:-back]
    lines = [line for line in text.split(b"\n") if line.strip()]
    ends = np.fromiter((w[-1] for w in words), np.uint8, n)
    starts = np.fromiter((w[0] for w in words), np.uint8, n)
    letters = ((ends >= 97) & (ends <= 122)) | ((ends >= 65) & (ends <= 90)) | (ends >= 128)
    return [counts[97:123].sum() / size, counts[65:91].sum() / size, counts[48:58].sum() / size,
            counts[10] / size, counts[32] / size, counts[128:].sum() / size,
            *(counts[list(marks)].sum() / size for marks in PUNCTUATION),
            float(np.log(n)), float(lengths.mean()), float((lengths > 20).mean()),
            float(((starts >= 65) & (starts <= 90)).mean()), float(1 - letters.mean()),
            float((ids[1:] == ids[:-1]).mean()) if n > 1 else 0.0, float(near.mean()),
            len(np.unique(ids)) / n, 1 - len(set(lines)) / len(lines)]


@dataclass(frozen=True)
class Model:
    """Bin edges per feature, a weight per feature and bin, and the estimated share of good text."""

    edges: np.ndarray
    weights: np.ndarray
    bias: float
    prior: float

    def score(self, x: np.ndarray) -> np.ndarray:
        return _sigmoid(_binned(x, self.edges) @ self.weights + self.bias)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(z / 2))


def _binned(x: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """One column per feature and bin, 1 where the value lies in it."""
    out = np.zeros((len(x), len(edges), BINS), np.float32)
    for j, e in enumerate(edges):
        out[np.arange(len(x)), j, np.searchsorted(e, x[:, j], side="right")] = 1
    return out.reshape(len(x), -1)


def _minimise(gradient, size: int, steps: int = 300, rate: float = 0.05) -> np.ndarray:
    """Adam with a falling step length, from zero."""
    w, m, v = np.zeros(size), np.zeros(size), np.zeros(size)
    for t in range(1, steps + 1):
        g = gradient(w.astype(np.float32))
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        w -= rate * (1 - t / (steps + 1)) * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-8)
    return w


def fit_rows(positive: np.ndarray, unlabelled: np.ndarray, prior: float, penalty: float = 1e-3) -> Model:
    """Fit on the features of trusted positives and of unlabelled documents (rows by features).

    Without one of them nothing can be learned, and every text scores 0.5.
    """
    count = len(FEATURES)
    both = np.concatenate([positive.reshape(-1, count), unlabelled.reshape(-1, count)])
    if not len(positive) or not len(unlabelled):
        return Model(np.zeros((count, BINS - 1)), np.zeros(count * BINS), 0.0, prior)
    edges = np.quantile(both, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    # Rare values matter most for quality: the outer edges lie far out.
    edges[:, 0], edges[:, -1] = np.quantile(both, 0.02, axis=0), np.quantile(both, 0.98, axis=0)
    edges = np.sort(edges, axis=1)
    one = lambda x: np.hstack([_binned(x, edges), np.ones((len(x), 1), np.float32)])
    p, u = one(positive), one(unlabelled)


    def risk_gradient(w: np.ndarray) -> np.ndarray:
        zp, zu = p @ w, u @ w
        good = -(1 - _sigmoid(zp)) @ p * (prior / len(p))
        bad = _sigmoid(zu) @ u / len(u) - _sigmoid(zp) @ p * (prior / len(p))
        risk_of_bad = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        return (good + bad if risk_of_bad >= -SLACK else -bad) + penalty * w

    w = _minimise(risk_gradient, p.shape[1])
    return Model(edges, w[:-1], float(w[-1]), prior)


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def _features(text: pa.Array) -> pa.Array:
    return pa.array([features(t) for t in texts(text)], pa.list_(pa.float64()))


def fit(docs: DataFrame, trusted: DataFrame, prior: float, most_rows: int = 20_000) -> Model:
    """Fit on a random sample of at most about ``most_rows`` trusted and as many unlabelled documents.

    ``trusted`` holds the doc_id of documents known to be good, and ``prior`` is the estimated share
    of good ones among all. The sample is drawn by hash of
    the id, so it is the same in every run. Repeated ids count once among the trusted.
    """
    def sampled(rows: DataFrame, salt: str) -> DataFrame:
        share = min(1.0, most_rows / max(1, rows.count()))
        return rows.where(F.pmod(F.xxhash64(F.lit(salt), "doc_id"), F.lit(1 << 20)) < F.lit(int(share * (1 << 20))))

    good = F.broadcast(sampled(trusted.select("doc_id").distinct(), "trusted"))  # at most about most_rows ids
    wanted = [docs.select("doc_id", "text").join(good, "doc_id"), sampled(docs.select("doc_id", "text"), "unlabelled")]
    columns = [rows.select(_features("text").alias("x")).toArrow()["x"].combine_chunks() for rows in wanted]
    positive, unlabelled = [np.asarray(c.flatten()).reshape(-1, len(FEATURES)) for c in columns]
    return fit_rows(positive, unlabelled, prior)


def quality_score(text: Column | str, model: Model) -> Column:
    """The chance, from 0 to 1, that a text is good. A null text scores as an empty one."""
    @F.arrow_udf(T.DoubleType())
    def score(text: pa.Array) -> pa.Array:
        rows = np.array([features(t) for t in texts(text)]).reshape(-1, len(FEATURES))
        return pa.array(model.score(rows))

    return score(text)
