"""Text quality by positive-unlabelled learning.

Trusted good texts are the positives; the rest of the corpus is unlabelled and
holds good and bad texts. A small network minimises the non-negative unbiased
risk: the positives' loss weighted by the class prior, plus the unlabelled
texts' loss as negatives less the positives' share in it, which is kept from
falling below zero. The prior is estimated from the data: where scores are
high, all texts are good, so the unlabelled and positive tails' ratio tends to it.

Features are shares of byte-class trigrams (how letters, digits, blanks and
symbols follow each other) and of repeated words; they know no language,
source or id.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import buffers, hash_words, pieces

#: Most texts (in expectation) that the classifier is fitted on.
SAMPLE = 40_000
HIDDEN = 16
_CLASSES = 8
_REPEATS = 4
N_FEATURES = _CLASSES**3 + _REPEATS


def _byte_classes() -> np.ndarray:
    """Lower case, upper case, digit, blank, line end, sentence mark, other symbol, non-ASCII."""
    kind = np.full(256, 6)
    kind[128:] = 7
    for members, k in ((range(97, 123), 0), (range(65, 91), 1), (range(48, 58), 2), (b" \t", 3), (b"\n\r\x0b\x0c", 4), (b".,;:'\"()-", 5)):
        kind[list(members)] = k
    return kind.astype(np.int64)


_KIND = _byte_classes()


def features(texts: pa.Array) -> np.ndarray:
    """One row of ``N_FEATURES`` numbers for each text; zeros for an empty one."""
    out = np.zeros((len(texts), N_FEATURES), np.float32)
    for at, end in pieces(texts, 1 << 20):
        data, offsets = buffers(texts[at:end])
        kind, rows = _KIND[data], np.diff(offsets)
        code = kind[:-2] * _CLASSES**2 + kind[1:-1] * _CLASSES + kind[2:]
        row = np.repeat(np.arange(end - at), rows)
        inside = row[:-2] == row[2:]
        counts = np.bincount(row[:-2][inside] * _CLASSES**3 + code[inside], minlength=(end - at) * _CLASSES**3)
        out[at:end, : _CLASSES**3] = np.sqrt(counts.reshape(end - at, -1) / np.maximum(rows - 2, 1)[:, None])
        words, starts = hash_words(data, offsets)
        for k in range(_REPEATS):
            owner = np.repeat(np.arange(end - at), np.diff(starts))
            step = k + 1
            again = (words[step:] == words[:-step]) & (owner[step:] == owner[:-step])
            out[at:end, _CLASSES**3 + k] = np.sqrt(np.bincount(owner[step:][again], minlength=end - at) / np.maximum(np.diff(starts), 1))
    return out


def _steps(x: np.ndarray) -> np.ndarray:
    """Features as whole steps from 0 to 255, a quarter of the size."""
    return np.rint(255 * x).astype(np.uint8)


def _numbers(x: np.ndarray) -> np.ndarray:
    return x / 255 if x.dtype == np.uint8 else x


@dataclass
class Network:
    """One hidden layer of rectified units and a logistic output."""

    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def start(cls, seed: int = 3) -> Network:
        rng = np.random.default_rng(seed)
        hidden = rng.normal(0, N_FEATURES**-0.5, (N_FEATURES, HIDDEN)) * 3
        return cls(hidden, np.zeros(HIDDEN), rng.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1))

    def margin(self, x: np.ndarray) -> np.ndarray:
        rows = [np.maximum(_numbers(x[at : at + 4096]) @ self.hidden + self.hidden_bias, 0) for at in range(0, len(x), 4096)]
        return np.concatenate([np.zeros((0, HIDDEN)), *rows]) @ self.output + self.output_bias[0]

    def gradient(self, x: np.ndarray, by_margin: np.ndarray) -> list[np.ndarray]:
        active = x @ self.hidden + self.hidden_bias
        back = (active > 0) * (by_margin[:, None] * self.output)
        return [x.T @ back, back.sum(axis=0), np.maximum(active, 0).T @ by_margin, np.array([by_margin.sum()])]

    def parts(self) -> list[np.ndarray]:
        return [self.hidden, self.hidden_bias, self.output, self.output_bias]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500, batch: int = 512) -> Network:
    """Minimise the non-negative unbiased risk of logistic loss with Adam."""
    model, rng = Network.start(), np.random.default_rng(5)
    first = [np.zeros_like(p) for p in model.parts()]
    second = [np.zeros_like(p) for p in model.parts()]
    for step in range(1, steps + 1):
        p, u = (_numbers(x[rng.integers(0, len(x), batch)]) for x in (positive, unlabelled))
        mp, mu = model.margin(p), model.margin(u)
        negative = np.logaddexp(0, mu).mean() - prior * np.logaddexp(0, mp).mean()
        as_negative = [g - prior * h for g, h in zip(model.gradient(u, _sigmoid(mu) / batch), model.gradient(p, _sigmoid(mp) / batch), strict=True)]
        if negative < 0:
            grads = [-g for g in as_negative]
        else:
            grads = [g + prior * h for g, h in zip(as_negative, model.gradient(p, (_sigmoid(mp) - 1) / batch), strict=True)]
        rate = 0.01 * min(1.0, 2 * (1 - step / (steps + 1)))
        for part, g, m, v in zip(model.parts(), grads, first, second, strict=True):
            g = g + 1e-4 * part
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            part -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return model


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of positives among unlabelled scores: the least ratio of upper tails, with a margin for chance."""
    ratios = []
    for cut in np.quantile(positive, np.linspace(0.01, 0.5, 25)):
        tails = [(x >= cut).mean() for x in (positive, unlabelled)]
        chance = sum((t * (1 - t) / len(x)) ** 0.5 for t, x in zip(tails, (positive, unlabelled), strict=True))
        ratios.append((tails[1] + chance) / tails[0])
    return float(np.clip(min(ratios), 0.05, 0.98))


def cross_estimated_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """The mean prior of two halves, each scored by a network fitted on the other."""
    found = []
    for half in (0, 1):
        rough = fit(positive[half::2], unlabelled[half::2], 0.5, steps=400)
        found.append(estimate_prior(*(rough.margin(x[1 - half :: 2]) for x in (positive, unlabelled))))
    return float(np.mean(found))


def train(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", sample: int = SAMPLE) -> Network:
    """Fit on a sample of about ``sample`` texts by hash of the id.

    ``labels`` has the ids of trusted positives; all other texts of the sample
    are unlabelled. Without two texts of each kind the network stays untrained.
    """
    source = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("body")).where("doc is not null")
    share = min(1.0, sample / max(1, source.count()))
    drawn = source.where(F.pmod(F.xxhash64("doc"), F.lit(1 << 20)) < int(share * (1 << 20)))
    vector = F.arrow_udf(lambda texts: pa.array([x.tobytes() for x in _steps(features(texts))], pa.binary()), "binary")
    trusted = labels.select(F.col(doc_id).alias("doc"), F.lit(True).alias("trusted")).distinct()
    rows = drawn.select("doc", vector("body").alias("x")).join(trusted, "doc", "left").select("x", F.col("trusted").isNotNull()).toArrow()
    if not rows.num_rows:
        return Network.start()
    x = np.concatenate([buffers(chunk)[0] for chunk in rows.column(0).chunks]).reshape(-1, N_FEATURES)
    known = rows.column(1).to_numpy()
    positive, unlabelled = x[known], x[~known]
    if min(len(positive), len(unlabelled)) < 2:
        return Network.start()
    return fit(positive, unlabelled, cross_estimated_prior(positive, unlabelled))


def quality(model: Network, text: Column) -> Column:
    """The probability that a text is good; empty and null texts score as a text without features."""
    score = F.arrow_udf(lambda texts: pa.array(_sigmoid(model.margin(features(texts))), pa.float64()), "double")
    return score.asNondeterministic()(text)
