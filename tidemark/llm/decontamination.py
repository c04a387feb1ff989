"""Benchmark passages inside training texts, found by spaced seeds.

A spaced seed hashes only some word positions of a window, so a hit survives
substitutions at the others. The seeds of all benchmark items form a small
index; every window of every document looks itself up there. Around each hit
the document and the item are compared word by word along their common
alignment, and of the stretches that agree in four of five words the one with most
agreeing words counts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import rows_where
from tidemark.llm.words import buffers, hash_words, pieces, windows

#: Word positions that each seed reads; every other position may differ.
SEEDS = ((0, 1, 3, 6, 8, 9), (0, 2, 3, 7, 9, 11), (0, 1, 4, 5, 7, 10), (0, 1, 2, 3, 4, 5))
LEAST_WORDS = 13
SHORTEST_ITEM = 8
SLICE_WORDS = 500_000
_OVERLAPS = "array<struct<item_id: long, first_word: long, n_words: long, n_matched: long>>"


class SeedIndex:
    """The spaced-seed hashes of benchmark items and the items' own words."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids = np.array([i for i, _ in items], np.int64)
        self.words, self.offsets = hash_words(*buffers(pa.array([t for _, t in items], pa.string())))
        self.seeds = []
        for seed in SEEDS:
            hashes, inside = windows(self.words, self.offsets, seed)
            at = np.flatnonzero(inside)
            order = np.argsort(hashes[at])
            taken = np.zeros(1 << 20, bool)
            taken[hashes[at] >> np.uint64(44)] = True
            self.seeds.append((hashes[at][order], at[order], taken))

    def alignments(self, words: np.ndarray, offsets: np.ndarray) -> set[tuple[int, int, int]]:
        """(row, item, word of the row at which the item would begin) of every seed hit."""
        found = set()
        for seed, (keys, places, taken) in zip(SEEDS, self.seeds, strict=True):
            hashes, inside = windows(words, offsets, seed)
            likely = np.flatnonzero(taken[hashes >> np.uint64(44)] & inside)
            low, high = (np.searchsorted(keys, hashes[likely], side) for side in ("left", "right"))
            hits = np.repeat(likely, high - low)
            nth = np.arange(len(hits)) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
            place = places[np.repeat(low, high - low) + nth]
            row = np.searchsorted(offsets, hits, "right") - 1
            item = np.searchsorted(self.offsets, place, "right") - 1
            begin = hits - offsets[row] - (place - self.offsets[item])
            found.update(zip(row.tolist(), item.tolist(), begin.tolist(), strict=True))
        return found

    def overlap(self, text: np.ndarray, item: int, begin: int) -> tuple[int, int, int]:
        """First word, length and matches of the stretch with most agreeing words among those where four of five agree."""
        passage = self.words[self.offsets[item] : self.offsets[item + 1]]
        low, high = max(0, begin), min(len(text), begin + len(passage))
        same = text[low:high] == passage[low - begin : high - begin]
        score = np.concatenate([[0], np.cumsum(np.where(same, 1, -4))])
        matches = np.concatenate([[0], np.cumsum(same)])
        # The first start from which the score has not fallen gives each end its most matches.
        starts = np.searchsorted(-np.minimum.accumulate(score), -score, "left")
        end = int(np.argmax(matches - matches[starts]))
        agreeing = starts[end] + np.flatnonzero(same[starts[end] : end])
        if not len(agreeing):
            return low, 0, 0
        return low + int(agreeing[0]), int(agreeing[-1] - agreeing[0]) + 1, len(agreeing)


def _finder(index: SeedIndex, least: int):
    def find(texts: pa.Array) -> pa.Array:
        out = []
        for at, end in pieces(texts):
            words, offsets = hash_words(*buffers(texts[at:end]))
            rows: list[dict] = [{} for _ in range(end - at)]
            for row, item, begin in sorted(index.alignments(words, offsets)):
                first, length, matched = index.overlap(words[offsets[row] : offsets[row + 1]], item, begin)
                key = int(index.ids[item])
                needed = min(least, max(SHORTEST_ITEM, int(index.offsets[item + 1] - index.offsets[item])))
                if matched >= needed and matched > rows[row].get(key, (0, 0, 0))[2]:
                    rows[row][key] = (first, length, matched)
            out += [[dict(zip(("item_id", "first_word", "n_words", "n_matched"), (k, *v), strict=True)) for k, v in r.items()] for r in rows]
        names = ("item_id", "first_word", "n_words", "n_matched")
        return pa.array(out, pa.list_(pa.struct([(n, pa.int64()) for n in names])))

    return find


def benchmark_overlaps(text: Column, benchmark: DataFrame, item_id: str = "item_id", item_text: str = "text", least: int = LEAST_WORDS) -> Column:
    """A column with the benchmark items that each text overlaps, an empty list for a clean text.

    An overlap is a stretch of a text and an item in which at least four of
    five words agree (ASCII case and white space aside) and at least ``least``
    do; the best one is given for each item. Of an item with fewer words all must
    agree, and items under ``SHORTEST_ITEM`` words cannot overlap. Null and empty texts and items overlap with nothing. Items that
    share an id count as one. The index is held by every task in slices of about
    ``SLICE_WORDS`` words; a larger benchmark takes more passes, not more memory.
    """
    items = benchmark.select(F.col(item_id).cast("long").alias("id"), F.col(item_text).alias("words")).where("id is not null and words is not null")
    total = items.agg(F.sum(F.size(F.split("words", r"\s+")))).first()[0] or 0
    slices = 1 + total // SLICE_WORDS
    found = []
    for k in range(slices):
        part = items.where(F.pmod(F.xxhash64("id", "words"), F.lit(slices)) == k).collect()
        find = F.arrow_udf(_finder(SeedIndex([tuple(r) for r in part]), least), _OVERLAPS).asNondeterministic()
        found.append(find(text))
    return F.concat(*found)


def contaminated(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each text and benchmark item that overlap: id, item and the overlap."""
    overlap = docs.select(F.col(doc_id), F.explode(benchmark_overlaps(F.col(text), benchmark)).alias("overlap"))
    return overlap.select(F.col(doc_id), "overlap.*")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows whose text overlaps no benchmark item, all columns as they are."""
    return rows_where(docs, F.size(benchmark_overlaps(F.col(text), benchmark)), "value = 0")
