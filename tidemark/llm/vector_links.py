"""Near-duplicate vectors by product quantisation.

Coarse centroids split the vectors into inverted lists; inside its list a vector
is kept as short codes of its residual, one for each subspace. A vector visits
its own list and those whose border is near. How near is measured: neighbours at
exactly the wanted cosine are made for the sampled vectors, and the margin is the
one that finds the wanted share of them. In a list, distances to all codes come
from lookup tables; a code stays a candidate when the distance less the code's own
error is within reach, so that no neighbour is lost to quantisation. The
candidates' exact cosine in double precision decides.

Lists keep their size as vectors grow in number. Each of the coarse centroids is
divided by one shared set of residual centroids, so that a sample of fixed size can
describe any number of lists, and finding a vector's lists stays cheap.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import components

#: Most vectors (in expectation) that centroids and codes are fitted on.
SAMPLE = 20_000
#: Vectors to a list on average, coarse centroids before lists are divided, subspaces of a code and codes of each.
LIST, COARSE, SUBSPACES, CODES = 1000, 1024, 8, 64
#: Most vectors of a side that are compared in one task.
BLOCK = 4096


def k_means(x: np.ndarray, k: int, rounds: int = 8, seed: int = 1) -> np.ndarray:
    """Centroids of the rows of x, at most k."""
    rng = np.random.default_rng(seed)
    centres = x[rng.choice(len(x), min(k, len(x)), replace=False)].copy()
    for _ in range(rounds):
        nearest = np.argmin((centres**2).sum(axis=1) - 2 * x @ centres.T, axis=1)
        counts = np.bincount(nearest, minlength=len(centres))
        order = np.argsort(nearest, kind="stable")
        filled = np.flatnonzero(counts)
        centres[filled] = np.add.reduceat(x[order], np.searchsorted(nearest[order], filled)) / counts[filled, None]
    return centres


def _borders(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """How far each row of x is from the border to each centre's cell; 0 for its own."""
    squares = (centres**2).sum(axis=1)
    distance = squares - 2 * x @ centres.T
    own = np.argmin(distance, axis=1)
    between = np.sqrt(np.maximum(squares[:, None] + squares[None, :] - 2 * centres @ centres.T, 1e-12))
    return (distance - distance[np.arange(len(x)), own][:, None]) / (2 * between[own])


@dataclass
class Index:
    """Coarse centroids, the residual centroids that divide each of them, and the codebook of each subspace."""

    coarse: np.ndarray
    fine: np.ndarray
    books: list[np.ndarray]

    @classmethod
    def fit(cls, x: np.ndarray, lists: int, coarse: int = COARSE) -> Index:
        centres = k_means(x, min(lists, coarse))
        residual = x - centres[np.argmin(_borders(x, centres), axis=1)]
        parts = -(-lists // len(centres))
        fine = k_means(residual, parts) if parts > 1 else np.zeros((1, x.shape[1]))
        residual = residual - fine[np.argmin(_borders(residual, fine), axis=1)]
        return cls(centres, fine, [k_means(part, CODES) for part in np.array_split(residual, min(SUBSPACES, x.shape[1]), axis=1)])

    @property
    def lists(self) -> int:
        return len(self.coarse) * len(self.fine)

    def centre(self, which: int) -> np.ndarray:
        return self.coarse[which // len(self.fine)] + self.fine[which % len(self.fine)]

    def homes(self, x: np.ndarray) -> np.ndarray:
        """The list that each vector belongs to."""
        first = np.argmin(_borders(x, self.coarse), axis=1)
        return first * len(self.fine) + np.argmin(_borders(x - self.coarse[first], self.fine), axis=1)

    def visits(self, x: np.ndarray, margin: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a row of x and a list whose border lies within the margin."""
        row, first = np.nonzero(_borders(x, self.coarse) <= margin)
        at, second = np.nonzero(_borders(x[row] - self.coarse[first], self.fine) <= margin)
        return row[at], first[at] * len(self.fine) + second

    def margin(self, x: np.ndarray, threshold: float, recall: float) -> float:
        """The margin at which the given share of the farthest neighbours meet, one visiting the other's list.

        Each neighbour lies at the threshold's cosine, half of them towards another
        vector of x and half in a random direction.
        """
        rng = np.random.default_rng(2)
        towards = np.concatenate([x[rng.permutation(len(x))], rng.normal(size=x.shape)])
        x = np.concatenate([x, x])
        towards -= (towards * x).sum(axis=1, keepdims=True) * x
        length = np.linalg.norm(towards, axis=1, keepdims=True)
        near = threshold * x + (1 - threshold**2) ** 0.5 * towards / np.maximum(length, 1e-12)

        def needed(one: np.ndarray, other: np.ndarray) -> np.ndarray:
            first, second = np.divmod(self.homes(other), len(self.fine))
            row = np.arange(len(one))
            return np.maximum(_borders(one, self.coarse)[row, first], _borders(one - self.coarse[first], self.fine)[row, second])

        return float(np.quantile(np.minimum(needed(x, near), needed(near, x)), recall)) + 1e-6

    def encode(self, x: np.ndarray, which: int) -> tuple[np.ndarray, np.ndarray]:
        """Codes of vectors of one list, and how far each is from what its code stands for."""
        codes, error = [], np.zeros(len(x))
        for book, part in zip(self.books, np.array_split(x - self.centre(which), len(self.books), axis=1), strict=True):
            codes.append(np.argmin((book**2).sum(axis=1) - 2 * part @ book.T, axis=1))
            error += np.square(part - book[codes[-1]]).sum(axis=1)
        return np.stack(codes), np.sqrt(error)

    def distances(self, x: np.ndarray, codes: np.ndarray, which: int) -> np.ndarray:
        """Distances from vectors to coded ones, by lookup in a table for each subspace."""
        total = np.zeros((len(x), codes.shape[1]), np.float32)
        for book, part, code in zip(self.books, np.array_split(x - self.centre(which), len(self.books), axis=1), codes, strict=True):
            table = np.square(part).sum(axis=1)[:, None] + (book**2).sum(axis=1) - 2 * part @ book.T
            total += table.astype(np.float32)[:, code]
        return np.sqrt(np.maximum(total, 0))


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), np.float64).reshape(len(vectors), -1)


def _fitted(x: np.ndarray, width: int) -> np.ndarray:
    """Rows cut or filled with zeros to a width, which brings no two of them farther apart."""
    return np.pad(x[:, :width], ((0, 0), (0, max(0, width - x.shape[1]))))


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors with a direction, as bytes; the others have null."""
    for batch in batches:
        out = []
        for vector in batch.column("vector"):
            values = vector.as_py()
            x = np.array([np.nan if v is None else v for v in values or [0.0]], np.float64)
            out.append(_unit(x[None])[0].tobytes() if np.isfinite(x).all() and x.any() else None)
        yield pa.record_batch({"id": batch.column("id"), "unit": pa.array(out, pa.binary())})


def _visit_rows(index: Index, margin: float):
    width = index.coarse.shape[1]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, 2048) for at in range(0, batch.num_rows, 2048)):
                units = part.column("unit").to_pylist()
                x = np.concatenate([_fitted(np.frombuffer(u, np.float64)[None], width) for u in units])
                size = np.array([len(u) for u in units], np.int64) * index.lists
                row, which = index.visits(x, margin)
                home = index.homes(x)
                starts = np.searchsorted(row, np.arange(len(x) + 1)).astype(np.int32)
                visited = pa.ListArray.from_arrays(pa.array(starts), pa.array((size[row] + which).astype(np.int64)))
                taken = part.take(pa.array(row))
                yield pa.record_batch({
                    "node": taken.column("node"), "copies": taken.column("copies"), "unit": taken.column("unit"),
                    "list": size[row] + which, "home": (size + home)[row], "visited": visited.take(pa.array(row)),
                })

    return rows


def _compare(index: Index, threshold: float, reach: float):
    width = index.coarse.shape[1]

    def links(cell: pd.DataFrame) -> pd.DataFrame:
        homes = cell[cell["side"] == 0]
        guests = cell[cell["side"] == 1]
        if homes.empty or guests.empty:
            return pd.DataFrame({c: pd.Series(dtype="int64") for c in ("node", "links", "root")})
        which, y = int(cell["list"].iloc[0]) % index.lists, _matrix(homes["unit"])
        codes, error = index.encode(_fitted(y, width), which)
        ids, weights = homes["node"].to_numpy(), homes["copies"].to_numpy()
        linked = np.zeros((len(guests), len(homes)), bool)
        for at in range(0, len(guests), 512):
            part = guests.iloc[at : at + 512]
            x = _matrix(part["unit"])
            row, column = np.nonzero(index.distances(_fitted(x, width), codes, which) <= reach + error + 1e-3)
            for k in range(0, len(row), 1 << 16):
                r, c = row[k : k + (1 << 16)], column[k : k + (1 << 16)]
                linked[at + r, c] = (np.einsum("ij,ij->i", x[r], y[c]) >= threshold) & (part["node"].to_numpy()[r] != ids[c])
        top = np.iinfo(np.int64).max
        guest_root, home_root = guests["node"].to_numpy().copy(), ids.copy()
        while True:
            before = guest_root.sum() + home_root.sum()
            for k in np.flatnonzero(linked.any(axis=1)):
                near = linked[k]
                guest_root[k] = min(guest_root[k], home_root[near].min(initial=top))
                home_root[near] = np.minimum(home_root[near], guest_root[k])
            if guest_root.sum() + home_root.sum() == before:
                break
        # A home that visits its guest's list counts the link there, any other counts it here.
        from_home, guest_weights = np.zeros(len(homes), np.int64), guests["copies"].to_numpy()
        places = {place: np.flatnonzero(guests["home"].to_numpy() == place) for place in guests["home"].unique()}
        for k in np.flatnonzero(linked.any(axis=0)):
            elsewhere = set(homes["visited"].iloc[k])
            from_home[k] = sum(guest_weights[rows] @ linked[rows, k] for place, rows in places.items() if place not in elsewhere)
        found = pd.DataFrame({"node": guests["node"].to_numpy(), "links": linked @ weights, "root": guest_root})[linked.any(axis=1)]
        joined = pd.DataFrame({"node": ids, "links": from_home, "root": home_root})[linked.any(axis=0)]
        return pd.concat([found, joined])

    return links


def linked_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", threshold: float = 0.95, recall: float = 0.99) -> DataFrame:
    """Links between vectors with a cosine of at least ``threshold``, and their components.

    Returns for each row the id, ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest id reachable by links, its own included) and
    ``kept`` (whether that is its own). Vectors that are null, empty, zero or hold
    null or non-finite components link with nothing, and so do rows without an id.
    Vectors of different lengths never link.

    ``recall`` is the share of neighbours at exactly the threshold that are to meet in
    a list; nearer ones are found more often. With 1 every list that can hold a
    neighbour is visited and no link is missed, at a cost that can reach all pairs.
    """
    source = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    rows = source.mapInArrow(_usable, "id long, unit binary").checkpoint()
    sizes = rows.where("id is not null and unit is not null").groupBy(F.length("unit").alias("size")).count()
    common = sizes.orderBy(F.desc("count"), "size").first()
    alone = rows.select(F.col("id").alias(vec_id), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    if not common:
        return alone
    usable = F.col("id").isNotNull() & F.col("unit").isNotNull()
    nodes = rows.where(usable).groupBy("unit").agg(F.min("id").alias("node"), F.count("*").alias("copies")).checkpoint()
    count = nodes.count()
    alike = nodes.where(F.length("unit") == common["size"]).select("unit")
    drawn = alike.where(F.pmod(F.xxhash64("unit"), F.lit(1 << 20)) <= int(min(1.0, SAMPLE / count) * (1 << 20))).toPandas()
    sample = _matrix(drawn["unit"] if len(drawn) else alike.limit(1).toPandas()["unit"])
    index, reach = Index.fit(sample, 1 + count // LIST), (2 - 2 * threshold) ** 0.5
    margin = reach + 1e-6 if recall >= 1 else min(reach + 1e-6, index.margin(sample, threshold, recall))
    visits = nodes.mapInArrow(_visit_rows(index, margin), "node long, copies long, unit binary, list long, home long, visited array<long>").checkpoint()
    blocks = visits.groupBy("list").agg(
        F.ceil(F.count_if(F.col("home") == F.col("list")) / BLOCK).cast("int").alias("homes"), F.ceil(F.count("*") / BLOCK).cast("int").alias("guests")
    )
    placed = visits.join(blocks, "list")
    own, other = (F.pmod(F.xxhash64("node"), F.greatest(n, F.lit(1))).cast("int") for n in ("homes", "guests"))
    as_home = placed.where("home = list and guests > 0").select("*", F.lit(0).alias("side"), own.alias("one"), F.explode(F.sequence(F.lit(0), F.col("guests") - 1)).alias("two"))
    as_guest = placed.where("homes > 0").select("*", F.lit(1).alias("side"), F.explode(F.sequence(F.lit(0), F.col("homes") - 1)).alias("one"), other.alias("two"))
    cells = as_home.unionByName(as_guest).select("list", "one", "two", "side", "node", "copies", "unit", "home", "visited")
    found = cells.groupBy("list", "one", "two").applyInPandas(_compare(index, threshold, reach), "node long, links long, root long").checkpoint()
    reached = components(found.select("node", "root"))
    known = (
        nodes.select("unit", "node", "copies")
        .join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(reached, "node", "left")
        .select("unit", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "node").alias("component"))
    )
    own_unit = rows.select("id", F.when(usable, F.col("unit")).alias("unit"))
    out = own_unit.join(known, "unit", "left").select("id", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("component", "id").alias("component"))
    return out.select(F.col("id").alias(vec_id), F.col("links").alias("n_links"), F.col("component").alias("component_id"), F.coalesce(F.col("id") == F.col("component"), F.lit(True)).alias("kept"))
