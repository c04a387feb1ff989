"""Removal of lines that repeat across documents.

The hashes of all repeated lines are split into shards. Each shard is a
minimal perfect hash with dense arrays beside it: a fingerprint that tells
foreign lines apart, the number of documents that hold the line and the first
of them. The documents' line hashes visit the shard they belong to and probe
its arrays; lines found there are dropped everywhere but in the first document.
A shard that many lines visit (one line can stand in a third of all documents)
is copied, and its visitors are dealt over the copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tidemark.llm import perfect_hash

BLANKS = b" \t\n\x0b\x0c\r"
SHARD_KEYS = 1 << 16
VISITORS = 1 << 17


def line_key(line: bytes) -> bytes:
    """A line without white space at its ends, ASCII letters lower-cased."""
    return line.strip(BLANKS).lower()


def _long_enough(key: bytes, least: int) -> bool:
    return len(key) >= least and (len(key) >= 4 * least or len(key.decode("utf-8", "replace")) >= least)


def _keys_of(text: bytes | None, least: int) -> set[bytes]:
    keys = map(line_key, (text or b"").split(b"\n"))
    return {xxhash.xxh3_128_digest(key) for key in keys if _long_enough(key, least)}


def _hashes(digests: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    both = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
    return both[:, 0], both[:, 1]


def _line_rows(docs: DataFrame, least: int, copies: np.ndarray | None = None) -> DataFrame:
    """One row for each document and distinct line key; with copies, also the shard copy to visit."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = [], []
            for doc, text in zip(batch.column("doc").to_pylist(), batch.column("body"), strict=True):
                keys = _keys_of(text.as_py(), least)
                ids += [doc] * len(keys)
                found += keys
            key, mark = _hashes(found)
            columns = {"doc": pa.array(ids, pa.int64()), "key": key, "mark": mark}
            if copies is not None:
                shard = (key.view(np.uint64) % np.uint64(len(copies))).astype(np.int64)
                columns |= {"shard": shard, "copy": np.array(ids, np.int64) % copies[shard]}
            yield pa.record_batch(columns)

    extra = "" if copies is None else ", shard long, copy long"
    return docs.mapInArrow(rows, "doc long, key long, mark long" + extra)


def _build(copies: np.ndarray):
    def build(shard: pd.DataFrame) -> pd.DataFrame:
        """A shard's perfect hash and arrays, once for each of its copies."""
        keys, number = shard["key"].to_numpy().view(np.uint64), shard["shard"].iloc[0]
        levels = perfect_hash.build(keys)
        order = np.argsort(perfect_hash.lookup(levels, keys))
        bits, sizes = perfect_hash.pack(levels)
        arrays = [shard[c].to_numpy(np.int64)[order].tobytes() for c in ("mark", "holders", "first")]
        return pd.DataFrame([(number, copy, bits, sizes, *arrays) for copy in range(copies[number])])

    return build


_INDEX = "shard long, copy long, bits binary, sizes array<long>, mark binary, holders binary, first binary"


def _probe(lines: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
    """The lines that stand in an earlier document too."""
    if lines.empty or index.empty:
        return pd.DataFrame({"doc": pd.Series(dtype="int64"), "mark": pd.Series(dtype="int64")})
    held = index.iloc[0]
    at = perfect_hash.lookup(perfect_hash.unpack(held["bits"], held["sizes"]), lines["key"].to_numpy().view(np.uint64))
    known = np.frombuffer(held["mark"], np.int64)[at] == lines["mark"].to_numpy()
    later = np.frombuffer(held["first"], np.int64)[at] != lines["doc"].to_numpy()
    return lines.loc[(at >= 0) & known & later, ["doc", "mark"]]


def _without(texts: pa.Array, least: pa.Array, drops: pa.Array) -> pa.Array:
    out = []
    for text, shortest, drop in zip(texts, least.to_pylist(), drops, strict=True):
        text, drop = text.as_py(), set(drop.as_py() or ())
        lines = (text or b"").split(b"\n")
        kept = lines
        if drop:
            keys = map(line_key, lines)
            gone = [_long_enough(k, shortest) and int(_hashes([xxhash.xxh3_128_digest(k)])[1][0]) in drop for k in keys]
            kept = [line for line, x in zip(lines, gone, strict=True) if not x]
        joined = None if text is None else b"\n".join(kept).decode("utf-8", "replace")
        out.append({"text": joined, "n_lines": len(lines), "n_dropped": len(lines) - len(kept)})
    return pa.array(out, pa.struct([("text", pa.string()), ("n_lines", pa.int64()), ("n_dropped", pa.int64())]))


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least: int = 10) -> DataFrame:
    """Drop lines found in several documents from all but the one with the smallest id.

    Lines are compared by ``line_key``; keys under ``least`` code points stay.
    Returns the input's columns, the text without the dropped lines, and
    ``n_lines`` (before) and ``n_dropped``, which replace columns of those
    names. A null or empty text counts as one empty line and stays as it is;
    rows without an id keep all lines and do not count as holders; rows that
    share an id count as one document. An empty table gives an empty table.
    """
    source = docs.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).cast("binary").alias("body")).where("doc is not null")
    seen = Observation()
    repeated = (
        _line_rows(source, least)
        .groupBy("key")
        .agg(F.min("mark").alias("mark"), F.count("*").alias("holders"), F.min("doc").alias("first"), F.max("doc").alias("last"))
        .observe(seen, F.count("*").alias("keys"), F.coalesce(F.sum("holders"), F.lit(0)).alias("lines"))
        .where("first < last")
        .drop("last")
        .checkpoint()
    )
    shards = max(1, -(-repeated.count() // SHARD_KEYS))
    index = repeated.withColumn("shard", (F.expr("pmod(cast(key as decimal(20)) + 18446744073709551616, 18446744073709551616)") % shards).cast("long"))
    copies = np.full(shards, 1 + seen.get["lines"] // shards // VISITORS, np.int64)
    for shard, holders in index.groupBy("shard").agg(F.sum("holders")).collect():
        copies[shard] += holders // VISITORS
    index = index.groupBy("shard").applyInPandas(_build(copies), _INDEX)
    found = _line_rows(source, least, copies).groupBy("shard", "copy").cogroup(index.groupBy("shard", "copy")).applyInPandas(_probe, "doc long, mark long")
    drops = found.groupBy("doc").agg(F.collect_set("mark").alias("drops"))
    added = ("n_lines", "n_dropped")
    kept = [F.col(f"d.`{c}`") for c in docs.columns if c not in added]
    joined = docs.alias("d").join(drops.alias("r"), F.col(f"d.`{doc_id}`") == F.col("r.doc"), "left")
    without = F.arrow_udf(_without, "struct<text: string, n_lines: long, n_dropped: long>")
    cleaned = joined.select(*kept, without(F.col(f"d.`{text}`").cast("binary"), F.lit(least), F.col("r.drops")).alias("cleaned line result"))
    out = [F.col(f"`cleaned line result`.text").alias(text) if c == text else F.col(f"`{c}`") for c in docs.columns if c not in added]
    return cleaned.select(*out, *(F.col(f"`cleaned line result`.{c}") for c in added))
