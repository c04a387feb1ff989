"""Vectorised word hashing over Arrow batches.

A word is a maximal run of bytes other than ASCII white space (blank and
0x09-0x0D), ASCII letters lower-cased. Every word becomes one 64-bit hash, so
operators work on plain integer arrays instead of Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, for n positions at least."""
    global _powers
    if len(_powers[0]) < n:
        size = max(CHUNK + 1, n)
        tables = []
        for factor in (_BASE, _INVERSE):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        _powers = (tables[0], tables[1])
    return _powers


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text or binary column and the offsets of its rows (null: empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("" if pa.types.is_string(texts.type) or pa.types.is_large_string(texts.type) else b"")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None and data.size else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def _cuts(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pieces of about CHUNK bytes that end at white space, or at the end."""
    at = 0
    while at < len(data):
        end = min(len(data), at + CHUNK)
        while end < len(data) and not _SPACE[data[end]]:
            later = np.flatnonzero(_SPACE[data[end : end + 4096]])
            end = min(len(data), end + (int(later[0]) if len(later) else 4096))
        yield at, end
        at = end


def hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the offset of each row's first word."""
    hashes, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    row_starts = offsets[:-1][np.diff(offsets) > 0]
    for at, end in _cuts(data):
        text = _LOWER[data[at:end]]
        word = ~_SPACE[text]
        fresh = np.zeros(len(text) + 1, bool)
        lo, hi = np.searchsorted(row_starts, (at, end))
        fresh[row_starts[lo:hi] - at] = True
        before = np.concatenate([[False], word])
        after = np.concatenate([word, [False]])
        first = np.flatnonzero(after & (~before | fresh))
        last = np.flatnonzero(before & (~after | fresh))
        power, inverse = _power_tables(len(text) + 1)
        total = np.zeros(len(text) + 1, np.uint64)
        np.cumsum((text.astype(np.uint64) + np.uint64(1)) * power[: len(text)], dtype=np.uint64, out=total[1:])
        hashes.append(mix((total[last] - total[first]) * inverse[first]))
        starts.append(first + at)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def hash_word(word: bytes) -> int:
    """The hash of a single word."""
    data = np.frombuffer(word, np.uint8)
    return int(hash_words(data, np.array([0, len(data)]))[0][0])


def pieces(texts: pa.Array, limit: int = 4 * CHUNK) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` text bytes; a longer text stands alone."""
    _, offsets = buffers(texts)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield at, end
        at = end


def slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of a few megabytes of text."""
    for batch in batches:
        for at, end in pieces(batch.column(column)):
            yield batch.slice(at, end - at)


def windows(words: np.ndarray, offsets: np.ndarray, positions: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words at the given positions of every window inside a row.

    Returns the hash at each window start and whether the window stays inside
    its row; both have one entry for every word that starts a window of the
    whole array.
    """
    span = positions[-1] + 1
    count = max(0, len(words) - span + 1)
    total = np.zeros(count, np.uint64)
    for k, position in enumerate(positions):
        total += words[position : position + count] * np.uint64(pow(_BASE, k + 1, 1 << 64))
    row_end = np.repeat(offsets[1:], np.diff(offsets))[:count]
    return mix(total), np.arange(count) + span <= row_end
