"""Language identification by nearest centroids.

A text is its byte trigrams, ASCII letters lower-cased and everything else but
letters taken as one blank, hashed into ``BUCKETS`` numbers. Their counts are damped, weighted by how
few texts have them and scaled to length one. Each language has several
centroids, found by clustering, since a language's texts differ by topic and
kind. A text takes the language of the centroid with the greatest cosine. It is
rejected if it lies further from that centroid than nearly all texts of the
language that the model was fitted on.

Trigram frequencies are counted over all texts; centroids are fitted on a
sample of about ``SAMPLE`` texts of each language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import buffers, pieces

BUCKETS = 1 << 14
#: Texts of a language that its centroids are fitted on.
SAMPLE = 1000
CENTROIDS = 4
#: Share of a language's own texts that lie within its greatest accepted distance.
WITHIN = 0.995
UNKNOWN = "und"

_LETTER = np.full(256, 32, np.uint8)
_LETTER[97:123] = _LETTER[65:91] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


def trigrams(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For slices of the texts: the first row, and rows, buckets and counts of the trigrams in them."""
    for at, end in pieces(texts, 1 << 20):
        data, offsets = buffers(texts[at:end])
        lengths = np.diff(offsets)
        # A blank before and after every text lets short ones have trigrams too.
        letters = np.insert(_LETTER[data], np.repeat(offsets, 2)[1:-1], 32).astype(np.uint32)
        row = np.repeat(np.arange(end - at), lengths + 2)
        # Of several blanks in a row only the first counts.
        fresh = np.ones(len(letters), bool)
        fresh[1:] = (letters[1:] != 32) | (letters[:-1] != 32) | (row[1:] != row[:-1])
        letters, row = letters[fresh], row[fresh]
        code = (letters[:-2] << 16) | (letters[1:-1] << 8) | letters[2:]
        bucket = (code * np.uint32(2654435761)) >> np.uint32(32 - 14)
        inside = row[:-2] == row[2:]
        keys, counts = np.unique(row[:-2][inside] * BUCKETS + bucket[inside], return_counts=True)
        yield at, keys // BUCKETS, keys % BUCKETS, counts


@dataclass
class Centroids:
    """Trigram weights, unit centroids (one a column), their languages and the least accepted cosines."""

    weights: np.ndarray
    centres: np.ndarray
    languages: list[str]
    least: np.ndarray

    def nearest(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The column of the nearest centroid of each text and its cosine; -1 and 0 without trigrams."""
        column, cosine = np.full(len(texts), -1), np.zeros(len(texts))
        for at, rows, buckets, counts in trigrams(texts):
            if len(rows) and self.languages:
                first = np.flatnonzero(np.diff(rows, prepend=-1))
                value = np.log1p(counts) * self.weights[buckets]
                length = np.sqrt(np.add.reduceat(value**2, first))
                near = np.stack([np.add.reduceat(value * c[buckets], first) for c in self.centres.T], axis=1)
                near /= np.maximum(length, 1e-12)[:, None]
                column[at + rows[first]] = near.argmax(axis=1)
                cosine[at + rows[first]] = near.max(axis=1)
        return column, np.clip(cosine, 0, 1)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=-1, keepdims=True), 1e-12)


def cluster(vectors: np.ndarray, parts: int, rounds: int = 12, seed: int = 7) -> np.ndarray:
    """Unit centres of up to ``parts`` groups of unit vectors by cosine."""
    rng = np.random.default_rng(seed)
    centres = vectors[rng.integers(len(vectors), size=1)]
    while len(centres) < parts:
        # The next centre is drawn among vectors that are far from all others.
        far = np.clip(1 - (vectors @ centres.T).max(axis=1), 0, None).astype(float) ** 2
        if far.sum() < 1e-9:
            break
        centres = np.vstack([centres, vectors[rng.choice(len(vectors), p=far / far.sum())]])
    for _ in range(rounds):
        group = (vectors @ centres.T).argmax(axis=1)
        centres = np.stack([_unit(vectors[group == k].sum(axis=0)) if (group == k).any() else centres[k] for k in range(len(centres))])
    return centres


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, texts = np.zeros(BUCKETS, np.int64), 0
    for batch in batches:
        texts += len(batch)
        for _, _, buckets, _ in trigrams(batch.column("text")):
            total += np.bincount(buckets, minlength=BUCKETS)
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array([-1, *seen]), pa.array([texts, *total[seen]])], ["bucket", "texts"])


def _vectors(texts: pa.Array) -> pa.Array:
    """Damped trigram counts of each text as half-precision bytes."""
    out = []
    for _, end in ((a, b) for a, b in pieces(texts, 1 << 20)):
        size = end - len(out)
        dense = np.zeros((size, BUCKETS), np.float16)
        for at, rows, buckets, counts in trigrams(texts[end - size : end]):
            dense[at + rows, buckets] = np.log1p(counts)
        out += [row.tobytes() for row in dense]
    return pa.array(out, pa.binary())


def train_centroids(
    docs: DataFrame, text: str = "text", lang: str = "lang", sample: int = SAMPLE, centroids: int = CENTROIDS
) -> Centroids:
    """Learn the centroids of every language in ``lang``; null texts and languages teach nothing.

    The sample takes about ``sample`` texts of each language by a hash of the
    whole row, so the model does not depend on the layout of the table.
    """
    rows = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang"), F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns]).alias("draw"))
    rows = rows.where("text IS NOT NULL AND lang IS NOT NULL")
    known = rows.select("text").mapInArrow(_document_frequencies, "bucket long, texts long").groupBy("bucket").agg(F.sum("texts").alias("n"))
    frequency = np.zeros(BUCKETS + 1)
    for r in known.collect():
        frequency[r.bucket] = r.n
    weights = np.log((1 + frequency[-1]) / (1 + frequency[:-1])) + 1

    def fit(texts: pa.Table) -> pa.Table:
        data = np.concatenate([buffers(c)[0] for c in texts.column("x").chunks])
        x = _unit(data.view(np.float16).reshape(-1, BUCKETS) * weights.astype(np.float32))
        x = x[x.any(axis=1)]
        found = cluster(x, centroids) if len(x) else x
        least = np.quantile((x @ found.T).max(axis=1), 1 - WITHIN) if len(x) else 1.0
        return pa.table({"lang": [texts.column("lang")[0].as_py()] * len(found), "centre": list(found), "least": [float(least)] * len(found)})

    shares = rows.groupBy("lang").agg((F.least(F.lit(1.0), sample / F.count("*")) * (1 << 20)).alias("share"))
    drawn = rows.join(shares, "lang").where(F.pmod("draw", F.lit(1 << 20)) < F.col("share"))
    vectors = drawn.select("lang", F.arrow_udf(_vectors, "binary")("text").alias("x"))
    fitted = vectors.groupBy("lang").applyInArrow(fit, "lang string, centre array<float>, least double").collect()
    fitted.sort(key=lambda r: (r.lang, r.centre))
    centres = np.array([r.centre for r in fitted]).reshape(-1, BUCKETS).T
    return Centroids(weights, centres, [r.lang for r in fitted], np.array([r.least for r in fitted]))


def find_languages(docs: DataFrame, model: Centroids, text: str = "text", must_choose: bool = False) -> DataFrame:
    """Add ``language``, ``similarity`` (0 to 1) and ``rejected`` to every row.

    A null text and one without a letter are ``und`` with a similarity of 0. So is
    a text that is too far from all centroids, unless ``must_choose`` is set; then
    it has the nearest language and ``rejected`` alone says so. Without any
    centroid all texts are ``und``.
    """

    def nearest(texts: pa.Array) -> pa.Array:
        column, cosine = model.nearest(texts)
        names = np.array([*model.languages, UNKNOWN], object)[column]
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(cosine), pa.array(cosine < np.array([*model.least, 2.0])[column])],
            ["language", "similarity", "rejected"],
        )

    find = F.arrow_udf(nearest, "language string, similarity double, rejected boolean").asNondeterministic()
    lettered = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    found = docs.select("*", F.struct(lettered.alias("lettered"), find(F.col(text)).alias("near")).alias("_found"))
    near = F.col("_found.near")
    chosen = F.col("_found.lettered") & (F.lit(must_choose) | ~near.rejected)
    return found.select(
        *[F.col(f"`{c}`") for c in docs.columns],
        F.when(chosen, near.language).otherwise(F.lit(UNKNOWN)).alias("language"),
        F.when(F.col("_found.lettered"), near.similarity).otherwise(0.0).alias("similarity"),
        (near.rejected | ~F.col("_found.lettered")).alias("rejected"),
    )
