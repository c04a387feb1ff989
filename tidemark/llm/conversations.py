"""Repair of damaged conversations at the least cost.

A whole conversation is an optional system turn followed by pairs of a user's
and an assistant's turn. Turns can be kept, given another role, deleted, or
inserted without text. All ways to do so form a lattice: a node is a number of
turns read and the last role written, an edge is one edit. The cheapest path is
found from both ends: two heaps grow towards each other until no crossing can
be as cheap as the best one, and of all equally cheap paths the one whose edits,
written as a word, come first is taken.

Conversations are searched in blocks of ``BLOCK`` turns, between all roles that
a block can begin and end with, and the blocks' paths are joined. So a very long
conversation is spread over tasks, and a task holds only a letter or two a turn.
The texts stay out of the search; they are read once, in order, to apply it.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.ordinal import ordinal

BLOCK = 128
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: What an undeleted truncated turn adds.
TRUNCATED_COST = 3
#: The initial of the last role written; "" before the first.
STATES = ("", "s", "u", "a")
ROLES = {"u": "user", "a": "assistant"}
#: Conversations may end with nothing or with an assistant's turn.
ENDS = ("", "a")
_WHITE = " \t\n\x0b\f\r"


def following(state: str) -> str:
    """The initial of the role that comes after ``state``."""
    return "a" if state == "u" else "u"


def _edits(state: str, turn: str, fault: str) -> Iterator[tuple[str, int, str]]:
    """Letter, cost and next state of each edit that uses up a turn; ``fault`` is b, d, t or - for none."""
    yield DELETE, COSTS[DELETE], state
    if fault not in "bd":
        more = TRUNCATED_COST if fault == "t" else 0
        if turn == following(state) or (turn == "s" and state == ""):
            yield KEEP, COSTS[KEEP] + more, turn
        yield REROLE, COSTS[REROLE] + more, following(state)


@lru_cache(100_000)
def cheapest(turns: str, faults: str, start: str, end: str) -> tuple[int, str] | None:
    """Cost and letters of the best edits that lead from state ``start`` to ``end``; None if there are none."""
    size = len(turns)

    def onwards(at: int, state: str):
        yield INSERT, COSTS[INSERT], (at, following(state))
        if at < size:
            for letter, cost, new in _edits(state, turns[at], faults[at]):
                yield letter, cost, (at + 1, new)

    def backwards(at: int, state: str):
        for old in STATES:
            if following(old) == state:
                yield INSERT, COSTS[INSERT], (at, old)
            if at:
                for letter, cost, new in _edits(old, turns[at - 1], faults[at - 1]):
                    if new == state:
                        yield letter, cost, (at - 1, old)

    # Edits without cost use up a turn, so equal costs are settled in the order of turns.
    ahead, behind = [(0, 0, "", (0, start))], [(0, 0, "", (size, end))]
    from_start: dict[tuple[int, str], tuple[int, str]] = {}
    from_end: dict[tuple[int, str], tuple[int, str]] = {}
    best = None
    while ahead and behind and (best is None or ahead[0][0] + behind[0][0] <= best):
        forward = ahead[0][0] <= behind[0][0]
        heap, settled, other = (ahead, from_start, from_end) if forward else (behind, from_end, from_start)
        cost, _, letters, node = heapq.heappop(heap)
        if node in settled:
            continue
        settled[node] = (cost, letters)
        if node in other:
            best = min(cost + other[node][0], cost + other[node][0] if best is None else best)
        for letter, more, new in (onwards if forward else backwards)(*node):
            if new not in settled:
                heapq.heappush(heap, (cost + more, new[0] if forward else -new[0], letters + letter if forward else letter + letters, new))
            if new in other:
                total = cost + more + other[new][0]
                best = total if best is None else min(best, total)
    crossings = [
        (cost + more + from_end[new][0], letters + letter + from_end[new][1])
        for node, (cost, letters) in from_start.items()
        for letter, more, new in onwards(*node)
        if new in from_end
    ]
    crossings += [(cost + from_end[node][0], letters + from_end[node][1]) for node, (cost, letters) in from_start.items() if node in from_end]
    return min(crossings, default=None)


Paths = dict[tuple[str, str], tuple[int, str]]


def block_paths(turns: str, faults: str, first: bool) -> Paths:
    """The best edits of a block for every state before and after it."""
    found = {(a, b): cheapest(turns, faults, a, b) for a in (STATES[:1] if first else STATES) for b in STATES}
    return {ends: path for ends, path in found.items() if path is not None}


def join_paths(left: Paths, right: Paths) -> Paths:
    """The best edits of two neighbouring blocks."""
    joined: Paths = {}
    for (a, b), (cost, letters) in left.items():
        for end in STATES:
            if (b, end) in right:
                path = (cost + right[b, end][0], letters + right[b, end][1])
                joined[a, end] = min(path, joined.get((a, end), path))
    return joined


def _all_joined(blocks: list[Paths]) -> Paths:
    while len(blocks) > 1:
        pairs = [join_paths(*blocks[k : k + 2]) for k in range(0, len(blocks) - 1, 2)]
        blocks = pairs + blocks[2 * len(pairs) :]
    return blocks[0]


_PATHS = "array<struct<start: string, end: string, cost: int, letters: string>>"


def _search(first: pa.Array, turns: pa.Array, faults: pa.Array) -> pa.Array:
    found = [
        [{"start": a, "end": b, "cost": cost, "letters": letters} for (a, b), (cost, letters) in block_paths(t, f, one).items()]
        for one, t, f in zip(first.to_pylist(), turns.to_pylist(), faults.to_pylist(), strict=True)
    ]
    kind = pa.struct([("start", pa.string()), ("end", pa.string()), ("cost", pa.int32()), ("letters", pa.string())])
    return pa.array(found, pa.list_(kind))


def _decide(conversations: pa.Array) -> pa.Array:
    out = []
    for blocks in conversations.to_pylist():
        paths = _all_joined([{(p["start"], p["end"]): (p["cost"], p["letters"]) for p in b["paths"]} for b in blocks])
        cost, audit = min(paths["", end] for end in ENDS if ("", end) in paths)
        out.append({"cost": cost, "audit": audit})
    return pa.array(out, pa.struct([("cost", pa.int64()), ("audit", pa.string())]))


def _turns(turns: DataFrame) -> DataFrame:
    """The turns with null roles and texts as one blank, and what orders them."""
    text = F.coalesce("text", F.lit(" "))
    return turns.where("conv_id IS NOT NULL").select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit(" ")).alias("role"),
        F.left(text, F.lit(32)).alias("opening"),
        F.md5(text.cast("binary")).alias("digest"),
        text.alias("text"),
    )


def _order() -> list[Column]:
    """Turns of a conversation in order; equal numbers go by role and text."""
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.col("opening"), F.col("digest")]


def find_repairs(turns: DataFrame, block: int = BLOCK) -> DataFrame:
    """The faults and the cheapest repair of every conversation in ``turns`` (conv_id, turn, role, text).

    Turns are taken by number, nulls first, then by role and text. ``gaps`` counts
    the numbers missing between the least and the greatest. A turn counts for its
    first fault: ``blank``, ``duplicate`` (role and text have been seen before in
    the conversation) or ``truncated`` (no sentence mark at the end). ``illegal``
    counts neighbours whose roles cannot follow each other. Blank and duplicate
    turns must be deleted. ``audit`` has the initials of the edits in order, and
    ``cost`` what they cost. Null roles and texts are one blank; turns without a
    conversation are left out.
    """
    last = F.right(F.rtrim("text", F.lit(_WHITE)), F.lit(1))
    rows = _turns(turns).select(
        "conv_id", "turn", "role", "opening", "digest", F.when(last == "", "b").when(last.isin(".", "!", "?"), "-").otherwise("t").alias("fault")
    )
    rows = ordinal(rows, ["conv_id"], _order(), "at")
    said = ["conv_id", "role", "digest"]
    repeated = rows.groupBy(*said).agg(F.min("at").alias("first"), F.count("*").alias("times")).where("times > 1").drop("times")
    rows = rows.join(repeated, said, "left").select(
        "conv_id",
        "turn",
        "at",
        F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("-").alias("initial"),
        F.when((F.col("fault") != "b") & (F.col("at") > F.col("first")), "d").otherwise(F.col("fault")).alias("fault"),
    )
    in_order = F.array_sort(F.collect_list(F.struct("at", "initial", "fault"))).alias("rows")
    blocks = rows.groupBy("conv_id", F.floor((F.col("at") - 1) / block).alias("block")).agg(in_order)
    blocks = blocks.select("conv_id", "block", F.array_join("rows.initial", "").alias("roles"), F.array_join("rows.fault", "").alias("faults"))
    search = F.arrow_udf(_search, _PATHS)
    blocks = blocks.withColumn("paths", search(F.col("block") == 0, "roles", "faults"))
    whole = blocks.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("block", "roles", "faults", "paths"))).alias("blocks"))
    decided = whole.select(
        "conv_id",
        F.array_join("blocks.roles", "").alias("roles"),
        F.array_join("blocks.faults", "").alias("faults"),
        F.arrow_udf(_decide, "cost long, audit string")(F.col("blocks")).alias("repair"),
    )

    def count(fault: str):
        return F.length(F.regexp_replace("faults", f"[^{fault}]", "")).cast("long")

    # Each place where two roles may meet is one match of their border.
    legal = F.regexp_count("roles", F.lit("(?=su|ua|au)")).cast("long")
    turns_seen = rows.groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).cast("long").alias("gaps"))
    return decided.join(turns_seen, "conv_id").select(
        "conv_id",
        F.coalesce("gaps", F.lit(0).cast("long")).alias("gaps"),
        count("b").alias("blank"),
        count("d").alias("duplicate"),
        count("t").alias("truncated"),
        (F.length("roles") - 1 - legal).cast("long").alias("illegal"),
        "repair.cost",
        "repair.audit",
    )


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns after the edits in ``repairs``: conv_id, position (from 1), role and text.

    Each conversation lies in one partition in order. Its texts pass one by one.
    """
    blank = [F.lit("").alias(c) for c in ("role", "opening", "digest")]
    no_turn = F.lit(None).cast(turns.schema["turn"].dataType).alias("turn")
    edits = repairs.select("conv_id", no_turn, *blank, F.col("audit").alias("text"), F.lit(0).alias("kind"))
    rows = edits.unionByName(_turns(turns).withColumn("kind", F.lit(1)))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "kind", *_order())

    def applied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, state, position = "", 0, "", 0
        for batch in batches:
            out: list[tuple] = []

            def write(conversation, role: str, text: str) -> None:
                nonlocal position, state
                position, state = position + 1, role[:1]
                out.append((conversation, position, role, text))

            def insert(conversation) -> None:
                nonlocal at
                while at < len(audit) and audit[at] == INSERT:
                    write(conversation, ROLES[following(state)], "")
                    at += 1

            for conversation, role, text, kind in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text", "kind")), strict=True):
                if kind == 0:
                    audit, at, state, position = text, 0, "", 0
                else:
                    edit, at = audit[at], at + 1
                    if edit != DELETE:
                        write(conversation, role if edit == KEEP else ROLES[following(state)], text)
                insert(conversation)
            columns = list(zip(*out, strict=True)) if out else [()] * 4
            kinds = [batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["conv_id", "position", "role", "text"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    return rows.select("conv_id", "role", "text", "kind").mapInArrow(applied, f"conv_id {kind}, position long, role string, text string")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation's lines ``role:text``, for the rows of :func:`repaired_turns` as they lie."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest, done = None, None, []
        kind = pa.string()
        for batch in batches:
            kind = batch.schema.field("conv_id").type
            for conversation, position, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if position == 1:
                    if digest is not None:
                        done.append((last, digest.hexdigest()))
                    last, digest = conversation, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            yield _pairs(done, kind)
            done = []
        if digest is not None:
            yield _pairs([(last, digest.hexdigest())], kind)

    def _pairs(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], kind), pa.array([r[1] for r in rows], pa.string())], ["conv_id", "sha256"])

    kind = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.select("conv_id", "position", "role", "text").mapInArrow(digests, f"conv_id {kind}, sha256 string")
