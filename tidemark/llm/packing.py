"""Packing of tokenised texts into training sequences by vector best fit.

A sequence has three capacities: tokens, documents and attention cost (the sum
of squared piece lengths). Pieces are placed longest first; each goes to the
open sequence that keeps every capacity and leaves the smallest weighted norm
of residual capacity, or opens a new one. Pieces are dealt at random into
groups of a fixed size that are packed side by side, so that each group has the
length mix of the whole and no task grows with the input.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP = 8192
WEIGHTS = (1.0, 0.01, 0.01)
END_OF_DOCUMENT = 0
#: Split pattern and special token of the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space of this length makes the split pattern run out of stack.
_LONG_BLANK = re.compile(r"\s{50000}")
SPECIAL = {"<|endoftext|>": 50256}
_PIECES = "doc long, piece int, start long, length long, ids_crc32 long"


@lru_cache(maxsize=1)
def encoder(folder: str):
    """The encoder of the byte-level vocabulary ``byte_bpe_50k`` in a tokenizer folder."""
    import tiktoken

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)


@lru_cache(maxsize=1)
def patient_encoder(folder: str):
    """A slower encoder of the same vocabulary, for texts that the other one's split pattern cannot take."""
    import tokenizers

    return tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))


def token_ids(text: str | None, folder: str) -> np.ndarray:
    """A text's token ids and the end-of-document id."""
    text = text or ""
    if _LONG_BLANK.search(text):
        return np.array([*patient_encoder(folder).encode(text, add_special_tokens=False).ids, END_OF_DOCUMENT], np.uint32)
    encode = encoder(folder)
    special = any(token in text for token in SPECIAL)
    ids = encode.encode(text, allowed_special="all") if special else encode.encode_ordinary(text)
    return np.array([*ids, END_OF_DOCUMENT], np.uint32)


def cut(n: int, length: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: full ones, after a shorter first one."""
    first = n % length or length
    return [(0, first)] + [(at, length) for at in range(first, n, length)]


def best_fit(lengths: np.ndarray, capacity: tuple[float, float, float], weights: tuple[float, float, float]) -> tuple[np.ndarray, np.ndarray]:
    """Each piece's sequence (from 0) and its offset there."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    full, scale = np.array(capacity, float), np.array(weights, float) / np.square(np.array(capacity, float))
    left, names = np.zeros((3, 0)), np.zeros(0, np.int64)
    opened, shortest = 0, lengths.min() if len(lengths) else 0
    for k in np.argsort(-lengths, kind="stable"):
        need = np.array([lengths[k], 1.0, float(lengths[k]) ** 2])
        after = left - need[:, None]
        fits = (after >= 0).all(axis=0)
        if fits.any():
            norm = scale @ np.square(after)
            at = int(np.argmin(np.where(fits, norm, np.inf)))
            offset[k] = full[0] - left[0, at]
            left[:, at] = after[:, at]
            sequence[k] = names[at]
            if left[0, at] < shortest or left[1, at] < 1:
                left, names = np.delete(left, at, axis=1), np.delete(names, at)
        else:
            sequence[k], rest = opened, full - need
            if (rest[:2] >= (shortest, 1)).all():
                left, names = np.column_stack([left, rest]), np.append(names, opened)
            opened += 1
    return sequence, offset


def _cut_rows(folder: str, length: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, text in zip(batch.column("doc").to_pylist(), batch.column("body"), strict=True):
                ids = token_ids(text.as_py(), folder).astype("<u4")
                out += [(doc, k, at, n, zlib.crc32(ids[at : at + n])) for k, (at, n) in enumerate(cut(len(ids), length))]
            names = ("doc", "piece", "start", "length", "ids_crc32")
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            columns = zip(*out, strict=True) if out else [()] * 5
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return rows


def pack(
    docs: DataFrame,
    tokenizers: str,
    doc_id: str = "doc_id",
    text: str = "text",
    length: int = 2048,
    most_documents: int | None = None,
    attention: int | None = None,
    weights: tuple[float, float, float] = WEIGHTS,
) -> DataFrame:
    """Where each piece of each text stands in the packed training sequences.

    A document is its token ids and one end-of-document id; a null or empty
    text is that id alone. Documents over ``length`` tokens are cut into pieces.
    Returns for each piece the id, ``piece``, ``start`` in its document,
    ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit integers),
    ``sequence_id`` and ``offset``. By default the capacities for documents and
    attention never bind; a piece that alone exceeds the attention capacity gets
    its own sequence. Rows with null or repeated ids are packed like others.
    """
    capacity = (length, most_documents or length, attention or length * length)
    source = docs.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("body"))
    pieces = source.mapInArrow(_cut_rows(tokenizers, length), _PIECES).checkpoint()
    groups = 1 + pieces.count() // GROUP

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = best_fit(rows["length"].to_numpy(), capacity, weights)
        return rows.assign(sequence_id=(int(rows["group"].iloc[0]) << 32) + sequence, offset=offset).drop(columns="group")

    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc", "piece", "ids_crc32"), F.lit(groups)))
    placed = dealt.groupBy("group").applyInPandas(place, _PIECES + ", sequence_id long, offset long")
    return placed.withColumnRenamed("doc", doc_id)


def sequences(docs: DataFrame, placed: DataFrame, tokenizers: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The packed sequences themselves: sequence_id and its token ids, for texts with distinct ids."""

    def ids_of(texts: pa.Array, starts: pa.Array, lengths: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), starts.to_pylist(), lengths.to_pylist(), strict=True)
        return pa.array([token_ids(t, tokenizers)[at : at + n].astype(np.int32) for t, at, n in rows], pa.list_(pa.int32()))

    ids = F.arrow_udf(ids_of, "array<int>")
    texts = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("body"))
    pieces = placed.join(texts, placed[doc_id] == texts["doc"]).select("sequence_id", "offset", ids("body", "start", "length").alias("ids"))
    parts = pieces.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    return parts.select("sequence_id", F.flatten("parts.ids").alias("ids"))
