"""Conversation repair against trying every edit."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache

import pytest

from tidemark.llm.conversations import cheapest, find_repairs
from tidemark.llm.queries import conversation_repairs


def _fits(written: str) -> bool:
    return re.fullmatch("(s?(ua)+)?", written) is not None


def _every_repair(rows):
    """The cheapest (cost, letters, roles and texts) over all edits, tried one after another."""
    size = len(rows)

    @cache
    def best(at, written, spare):
        # Only the last role and whether there is one matter for what may follow.
        found = []
        if at == size and written in ("", "a"):
            found.append((0, "", ()))
        role = "assistant" if written == "u" else "user"
        if spare:
            cost, letters, turns = best(at, role[0], spare - 1)
            found.append((cost + 3, "I" + letters, ((role, ""), *turns)))
        if at < size:
            turn_role, text, fault = rows[at]
            cost, letters, turns = best(at + 1, written, 2)
            found.append((cost + 4, "D" + letters, turns))
            if fault in "-t":
                more = 3 * (fault == "t")
                cost, letters, turns = best(at + 1, role[0], 2)
                found.append((cost + 3 + more, "R" + letters, ((role, text), *turns)))
                if turn_role[:1] == role[0] or (turn_role[:1] == "s" and not written):
                    cost, letters, turns = best(at + 1, turn_role[:1], 2)
                    found.append((cost + more, "K" + letters, ((turn_role, text), *turns)))
        return min(found, default=(10**9, "", ()))

    return best(0, "", 2)


def _by_hand(turns):
    rows = sorted(((t is not None, t or 0, r or " ", x if x is not None else " ") for t, r, x in turns))
    seen, marked = set(), []
    for _, _, role, text in rows:
        end = re.findall(r"[^\x20\x09-\x0D]", text)[-1:]
        fault = "b" if not end else "d" if (role, text) in seen else "-" if end[0] in ".!?" else "t"
        seen.add((role, text))
        marked.append((role, text, fault))
    numbers = [t for t, _, _ in turns if t is not None]
    faults = [f for _, _, f in marked]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(marked, marked[1:]))
    cost, audit, kept = _every_repair(marked)
    assert _fits("".join(role[0] for role, _ in kept))
    digest = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in kept).encode()).hexdigest()
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    return (gaps, faults.count("b"), faults.count("d"), faults.count("t"), illegal, cost, audit, digest)


def test_search_from_both_ends_equals_trying_every_edit():
    rng = random.Random(2)
    for _ in range(1500):
        size = rng.randrange(9)
        turns = "".join(rng.choice("uuuaaas-") for _ in range(size))
        faults = "".join(rng.choice("-----tbd") for _ in range(size))
        found = min(path for end in ("", "a") if (path := cheapest(turns, faults, "", end)))
        assert found == _every_repair(tuple((t, "", f) for t, f in zip(turns, faults, strict=True)))[:2]


def test_conversations_equal_the_repair_by_hand(spark):
    # Made-up turns, damaged on purpose.
    rng = random.Random(3)
    roles = ["user", "user", "assistant", "assistant", "system", "tool", None]
    texts = ["Yes.", "No!", "Why?\n ", "so far", " \t\n", "", None, "Fine.  ", "ok)"]
    talks = {k: [(rng.choice([*range(12), None]), rng.choice(roles), rng.choice(texts[: rng.choice((4, 9))]) ) for _ in range(rng.randrange(1, 10))] for k in range(150)}
    talks[900] = [(k, ("user", "assistant")[k % 2], f"Turn {k}" + "." * (k % 50 > 0)) for k in range(220) if k % 90]
    talks[901] = [(0, "user", "word " * 200_000 + "."), (1, "assistant", "x" * 1_000_000)]
    talks[None] = [(None, "user", "Yes.")]
    rows = [(k, *t, "further") for k, turns in talks.items() for t in turns]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, at string").repartition(5)
    got = {r[0]: tuple(r)[1:] for r in conversation_repairs(table).collect()}
    del talks[None]
    assert got.keys() == talks.keys()
    for k in talks:
        assert got[k] == _by_hand(talks[k]), talks[k][:10]
    in_small_blocks = {r.conv_id: (r.cost, r.audit) for r in find_repairs(table, block=3).collect()}
    assert in_small_blocks == {k: row[5:7] for k, row in got.items()}


def test_no_conversations(spark):
    assert conversation_repairs(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []


@pytest.mark.parametrize("audit, turns", [("KK", "ua"), ("IK", "a"), ("KI", "u"), ("KKK", "sua"), ("D", "s")])
def test_small_repairs(audit, turns):
    assert min(p for end in ("", "a") if (p := cheapest(turns, "-" * len(turns), "", end)))[1] == audit
