"""Near-duplicate texts by word shingles: MinHash banding finds them, exact Jaccard similarity decides.

Every text gets a signature of minimum hashes, cut into bands. Texts that agree
in a band are candidates; the bands are as long as the chance to meet a pair at
the threshold in one of them allows for the target recall. Each bucket links its members to the first and
last node only, so a bucket of any size gives a linear number of edges, and a
bit sketch drops edges between texts far apart. This gathers most similar texts.

No similar pair is left to chance: with all shingles in one order, the first few of
two similar texts have one in common. Texts of different components that share such a
shingle, and whose parity bits allow for the threshold, join their components. Each
component is then compared exactly, pair by pair, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.words import buffers, hash_words, mix, slices, windows

TREES = 20
DEPTH = 8
BLOCK = 1024
SKETCH_SLACK = 5.0
#: Bits that hold the parities of a text's shingle counts.
PARITY = 2048
#: About how many texts show which shingles are common, and how many of these are told apart.
SAMPLE, COMMON = 20_000, 1 << 18


def prefix_length(threshold: float, recall: float, trees: int = TREES, depth: int = DEPTH) -> int:
    """The longest label prefix by which the forest meets a pair at the threshold with the target recall."""
    length = depth
    while length > 1 and 1 - (1 - threshold**length) ** trees < recall:
        length -= 1
    return length


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and each text's offset; a shorter text is one shingle, an empty one none."""
    hashes, inside = windows(words, offsets, tuple(range(size)))
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    owners, found = [owner[: len(hashes)][inside]], [hashes[inside]]
    for row in np.flatnonzero((np.diff(offsets) > 0) & (np.diff(offsets) < size)):
        whole = words[offsets[row] : offsets[row + 1]]
        found.append(windows(whole, np.array([0, len(whole)]), tuple(range(len(whole))))[0])
        owners.append(np.array([row]))
    owner, found = np.concatenate(owners), np.concatenate(found)
    order = np.argsort(owner, kind="stable")
    return found[order], np.searchsorted(owner[order], np.arange(len(offsets)))


def text_keys(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One hash for each text's word sequence."""
    place = np.arange(len(words)) - np.repeat(offsets[:-1], np.diff(offsets))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(words + mix(place.astype(np.uint64))), dtype=np.uint64)])
    return mix(sums[offsets[1:]] - sums[offsets[:-1]] + np.diff(offsets).astype(np.uint64)).view(np.int64)


def _distinct(shingles: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text and the hash of every distinct shingle, by text."""
    owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    shingles = shingles[starts[0] : starts[-1]]
    order = np.lexsort((shingles, owner))
    owner, shingles = owner[order], shingles[order]
    fresh = np.ones(len(owner), bool)
    fresh[1:] = (owner[1:] != owner[:-1]) | (shingles[1:] != shingles[:-1])
    return owner[fresh], shingles[fresh]


def _parities(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Whether an odd number of a text's distinct shingles falls on each bit.

    Two texts differ in at least as many shingles as in bits.
    """
    found = [np.zeros((0, PARITY // 8), np.uint8)]
    for at in range(0, len(starts) - 1, 256):
        some = starts[at : at + 257]
        owner, hashes = _distinct(shingles, some)
        cells = owner * PARITY + (hashes % np.uint64(PARITY)).astype(np.int64)
        odd = np.bincount(cells, minlength=(len(some) - 1) * PARITY) & 1
        found.append(np.packbits(odd.astype(bool).reshape(-1, PARITY), axis=1))
    return np.concatenate(found).view(np.int64)


def _sampled_shingles(size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "body"):
            _, hashes = _distinct(*shingle_hashes(*hash_words(*buffers(batch.column("body"))), size))
            yield pa.record_batch({"shingle": hashes.view(np.int64)})

    return rows


def _first_shingles(size: int, threshold: float, common: np.ndarray):
    """The shingles of each text of which two similar texts share one: rare ones first, then ``common`` ones, the most common last."""
    by_hash = np.argsort(common)
    ordered = common[by_hash]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "body"):
            words, offsets = hash_words(*buffers(batch.column("body")))
            owner, hashes = _distinct(*shingle_hashes(words, offsets, size))
            rank = np.zeros(len(hashes), np.int64)
            if len(ordered):
                at = np.minimum(np.searchsorted(ordered, hashes), len(ordered) - 1)
                rank = np.where(ordered[at] == hashes, len(ordered) - by_hash[at], 0)
            order = np.lexsort((hashes, rank, owner))
            count = np.bincount(owner, minlength=batch.num_rows)
            place = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
            first = place <= count[owner] * (1 - threshold) + 1e-3
            owner, place = owner[first], place[first]
            yield pa.record_batch(
                {
                    "shingle": hashes[order][first].view(np.int64),
                    "node": text_keys(words, offsets)[owner],
                    "size": count[owner].astype(np.int32),
                    "place": place.astype(np.int32),
                }
            )

    return rows


def _signature_rows(size: int, trees: int, prefix: int):
    rng = np.random.default_rng(7)
    factors = rng.integers(0, 1 << 31, trees * prefix, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    masks = rng.integers(0, 1 << 32, trees * prefix, dtype=np.uint32)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "body"):
            words, offsets = hash_words(*buffers(batch.column("body")))
            shingles, starts = shingle_hashes(words, offsets, size)
            filled = np.flatnonzero(np.diff(starts) > 0)
            low = (shingles >> np.uint64(32)).astype(np.uint32)
            least = np.zeros((len(filled), trees * prefix), np.uint32)
            for k in range(trees * prefix if len(filled) else 0):
                least[:, k] = np.minimum.reduceat((low ^ masks[k]) * factors[k], starts[filled])
            labels = np.zeros((len(filled), trees), np.uint64)
            for k in range(prefix):
                labels = mix(labels + least[:, k::prefix] + np.arange(trees, dtype=np.uint64))
            bits = np.zeros((len(filled), 128), np.uint8)
            bits[:, : min(128, trees * prefix)] = (mix(least) >> np.uint64(40)).astype(np.uint8)[:, :128] & 1
            sketch = np.packbits(bits, axis=1).view(np.int64).reshape(-1, 2)
            trees_of = pa.ListArray.from_arrays(np.arange(len(filled) + 1, dtype=np.int32) * trees, labels.view(np.int64).ravel())
            full = [np.full(batch.num_rows, 0, np.int64) for _ in range(2)]
            for k in range(2):
                full[k][filled] = sketch[:, k]
            at = pa.array(np.where(np.diff(starts) > 0, np.cumsum(np.diff(starts) > 0) - 1, 0), mask=np.diff(starts) == 0)
            parity = pa.array(_parities(shingles, starts).ravel())
            yield pa.record_batch(
                {
                    "doc": batch.column("doc"),
                    "node": pa.array(text_keys(words, offsets), mask=np.diff(starts) == 0),
                    "s0": full[0],
                    "s1": full[1],
                    "labels": trees_of.take(at) if len(filled) else pa.nulls(batch.num_rows, pa.list_(pa.int64())),
                    "parity": pa.ListArray.from_arrays(np.arange(batch.num_rows + 1, dtype=np.int32) * (PARITY // 64), parity),
                }
            )

    return rows


def _similar(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which pairs of shingle sets reach the Jaccard threshold (not with themselves)."""
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    owner, column = owner[shared], column[shared]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], np.cumsum(np.diff(column[order], prepend=-1) > 0) - 1
    common = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        lo, hi = np.searchsorted(column, (at, at + 4096))
        present = np.zeros((len(sets), 4096), np.float32)
        present[owner[lo:hi], column[lo:hi] - at] = 1
        common += present @ present.T
    similar = common * (1 + threshold) >= threshold * (size[:, None] + size[None, :]) - 1e-3
    np.fill_diagonal(similar, False)
    return similar


def _local_roots(linked: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """The smallest node that each node reaches by links."""
    root, top = nodes.copy(), np.iinfo(np.int64).max
    while True:
        best = np.minimum(root, np.where(linked, root[None, :], top).min(axis=1))
        if (best == root).all():
            return root
        root = best


def _verify(threshold: float, size: int):
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for (_, one, two), group in rows.groupby(["component", "one", "two"], sort=False):
            words, offsets = hash_words(*buffers(pa.array(group["body"], pa.binary())))
            right = text_keys(words, offsets) == group["node"].to_numpy()
            shingles, starts = shingle_hashes(words, offsets, size)
            group = group[right].drop_duplicates("node")
            if len(group) < 2:
                continue
            kept = np.flatnonzero(right)[~pd.Series(text_keys(words, offsets)[right]).duplicated().to_numpy()]
            linked = _similar([np.unique(shingles[starts[k] : starts[k + 1]]) for k in kept], threshold)
            if one != two:
                block = group["block"].to_numpy()
                linked &= block[:, None] != block[None, :]
            nodes = group["node"].to_numpy()
            links = linked @ group["copies"].to_numpy()
            out.append(pd.DataFrame({"node": nodes, "links": links, "root": _local_roots(linked, nodes)})[linked.any(axis=1)])
        return pd.concat(out) if out else pd.DataFrame({c: pd.Series(dtype="int64") for c in ("node", "links", "root")})

    return compare


def _joined(source: DataFrame, known: DataFrame, groups: DataFrame, threshold: float, size: int) -> DataFrame:
    """Pairs of components (``one``, ``two``) that may hold a similar pair between them; none that does is missing."""
    share = min(1.0, SAMPLE / max(1, known.count()))
    seen = source.sample(share, 7).mapInArrow(_sampled_shingles(size), "shingle long").groupBy("shingle").count().where("count > 2")
    common = seen.orderBy(F.desc("count"), "shingle").limit(COMMON).select("shingle").toArrow()
    common = common.column("shingle").to_numpy().view(np.uint64)
    entries = source.where("doc is not null").mapInArrow(
        _first_shingles(size, threshold, common), "shingle long, node long, size int, place int"
    )
    alike = Window.partitionBy("shingle")
    shared = entries.withColumn("low", F.min("node").over(alike)).withColumn("high", F.max("node").over(alike)).where("low < high")
    shared = shared.select(*entries.columns).distinct().join(groups.select("node", "component"), "node")
    shared = shared.withColumn("low", F.min("component").over(alike)).withColumn("high", F.max("component").over(alike))
    shared = shared.where("low < high").select(*entries.columns, "component").checkpoint()
    # What two texts share begins with their first common shingle, so neither can share more than it has from there on.
    most = F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place"))
    both = F.col("a.size") + F.col("b.size")
    pairs = (
        shared.alias("a")
        .join(shared.alias("b"), (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.component") < F.col("b.component")))
        .where(most * (1 + threshold) >= both * threshold - 1e-3)
        .select(F.col("a.node").alias("node"), F.col("b.node").alias("other"), F.col("a.component").alias("one"), F.col("b.component").alias("two"), both.alias("both"))
        .distinct()
    )
    bits = known.groupBy("node").agg(F.any_value("parity").alias("parity"))
    apart = F.aggregate(F.zip_with("p", "q", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, x: total + x)
    return (
        pairs.join(bits.toDF("node", "p"), "node")
        .join(bits.toDF("other", "q"), "other")
        .where(apart * (1 + threshold) <= F.col("both") * (1 - threshold) + 2e-3)
        .select("one", "two")
        .distinct()
    )


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = 0.8, size: int = 5, recall: float = 0.999
) -> DataFrame:
    """Classes of texts that are linked by near-duplicate pairs.

    Two texts are linked when the Jaccard similarity of their sets of
    ``size``-word shingles is at least ``threshold``; a text of fewer words is
    one shingle. Returns one row for each input row: the id, ``class_id`` (the
    smallest id reachable by links, its own included) and ``n_links`` (other
    rows linked directly, copies included). Texts without a word link with
    nothing. Rows without an id have no class and no links. Rows that share an
    id stay separate rows; their texts link as usual.
    """
    prefix = prefix_length(threshold, recall)
    source = docs.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).cast("binary").alias("body"))
    signed = source.mapInArrow(
        _signature_rows(size, TREES, prefix), "doc long, node long, s0 long, s1 long, labels array<long>, parity array<long>"
    ).checkpoint()
    known = signed.where("doc is not null and node is not null")
    nodes = known.groupBy("node").agg(F.min("doc").alias("first"), F.count("*").alias("copies"), F.min("s0").alias("s0"), F.min("s1").alias("s1"))
    entries = known.groupBy("node").agg(F.any_value("labels").alias("labels")).select("node", F.explode("labels").alias("label"))
    entries = entries.checkpoint()
    buckets = entries.groupBy("label").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    pairs = entries.join(buckets, "label").select("node", F.explode(F.array("low", "high")).alias("other"))
    pairs = pairs.where("node != other").distinct()
    bits = TREES * prefix
    expected = bits * (1 - threshold) / 2
    furthest = int(expected + SKETCH_SLACK * (expected * (1 + threshold) / 2) ** 0.5)
    sketch = nodes.select("node", "s0", "s1")
    near = (
        pairs.join(sketch, "node")
        .join(sketch.toDF("other", "t0", "t1"), "other")
        .where(F.bit_count(F.col("s0").bitwiseXOR(F.col("t0"))) + F.bit_count(F.col("s1").bitwiseXOR(F.col("t1"))) <= furthest)
    )
    groups = nodes.join(components(near.select("node", "other")), "node", "left")
    groups = groups.select("node", F.coalesce("component", "node").alias("component"), "first", "copies").checkpoint()
    merged = components(_joined(source, known, groups, threshold, size)).toDF("component", "merged")
    members = groups.join(merged, "component", "left").select("node", F.coalesce("merged", "component").alias("component"), "first", "copies")
    blocks = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.count("*").alias("texts"))
    blocks = blocks.where("texts > 1").drop("texts")
    dealt = (
        members.join(blocks, "component")
        .withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("*", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"))
    )
    bins = max(1, -(-dealt.count() // BLOCK))
    dealt = dealt.withColumn("bin", F.pmod(F.xxhash64("component", "one", "two"), F.lit(bins)))
    verified = (
        source.join(dealt, source["doc"] == dealt["first"])
        .select("bin", "component", "one", "two", "block", "node", "copies", "body")
        .groupBy("bin")
        .applyInPandas(_verify(threshold, size), "node long, links long, root long")
        .checkpoint()
    )
    classes = components(verified.select("node", "root")).join(nodes.select("node", "first"), "node")
    smallest = classes.groupBy("component").agg(F.min("first").alias("class"))
    linked = (
        nodes.select("node", "first", "copies")
        .join(verified.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(classes.join(smallest, "component").select("node", "class"), "node", "left")
        .select("node", F.coalesce("class", "first").alias("class"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    )
    own = signed.select("doc", F.when(F.col("doc").isNotNull(), F.col("node")).alias("node"))
    return own.join(linked, "node", "left").select(
        F.col("doc").alias(doc_id), F.coalesce("class", "doc").alias("class_id"), F.coalesce("links", F.lit(0)).alias("n_links")
    )
